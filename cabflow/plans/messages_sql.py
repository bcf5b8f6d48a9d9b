"""Reference SQL (DuckDB dialect) for the trip event message jobs."""

_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

#: Every message decoded by the event rules; ``obj`` marks JSON objects.
_DECODED_SQL = rf"""
WITH j AS (
  SELECT topic, "partition", "offset", log_time, value,
         coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS obj,
         CASE WHEN json_valid(value) THEN value END AS jv
  FROM topic_messages
), k AS (
  SELECT topic, "partition", "offset", log_time, value, NOT obj AS malformed,
    CASE WHEN obj THEN jv->>'$.vendor_id' END AS vendor_id,
    CASE WHEN obj THEN jv->>'$.pickup_datetime' END AS pickup_datetime,
    CASE WHEN obj THEN jv->>'$.dropoff_datetime' END AS dropoff_datetime,
    CASE WHEN obj THEN jv->>'$.passenger_count' END AS passenger_count,
    CASE WHEN obj THEN jv->>'$.trip_distance' END AS trip_distance,
    CASE WHEN obj THEN jv->>'$.pickup_longitude' END AS pickup_longitude,
    CASE WHEN obj THEN jv->>'$.pickup_latitude' END AS pickup_latitude,
    CASE WHEN obj THEN jv->>'$.rate_code' END AS rate_code,
    CASE WHEN obj THEN jv->>'$.store_and_fwd_flag' END AS store_and_fwd_flag,
    CASE WHEN obj THEN jv->>'$.dropoff_longitude' END AS dropoff_longitude,
    CASE WHEN obj THEN jv->>'$.dropoff_latitude' END AS dropoff_latitude,
    CASE WHEN obj THEN jv->>'$.payment_type' END AS payment_type,
    CASE WHEN obj THEN jv->>'$.fare_amount' END AS fare_amount,
    CASE WHEN obj THEN jv->>'$.surcharge' END AS surcharge,
    CASE WHEN obj THEN jv->>'$.mta_tax' END AS mta_tax,
    CASE WHEN obj THEN jv->>'$.tip_amount' END AS tip_amount,
    CASE WHEN obj THEN jv->>'$.tolls_amount' END AS tolls_amount,
    CASE WHEN obj THEN jv->>'$.total_amount' END AS total_amount,
    CASE WHEN obj THEN jv->>'$.timestamp' END AS timestamp
  FROM j
), t AS (
  SELECT topic, "partition", "offset", log_time, value, malformed, vendor_id, rate_code,
    store_and_fwd_flag, payment_type,
    regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g') AS pickup_datetime,
    regexp_replace(dropoff_datetime, '^\s+|\s+$', '', 'g') AS dropoff_datetime,
    regexp_replace(passenger_count, '^\s+|\s+$', '', 'g') AS passenger_count,
    regexp_replace(trip_distance, '^\s+|\s+$', '', 'g') AS trip_distance,
    regexp_replace(pickup_longitude, '^\s+|\s+$', '', 'g') AS pickup_longitude,
    regexp_replace(pickup_latitude, '^\s+|\s+$', '', 'g') AS pickup_latitude,
    regexp_replace(dropoff_longitude, '^\s+|\s+$', '', 'g') AS dropoff_longitude,
    regexp_replace(dropoff_latitude, '^\s+|\s+$', '', 'g') AS dropoff_latitude,
    regexp_replace(fare_amount, '^\s+|\s+$', '', 'g') AS fare_amount,
    regexp_replace(surcharge, '^\s+|\s+$', '', 'g') AS surcharge,
    regexp_replace(mta_tax, '^\s+|\s+$', '', 'g') AS mta_tax,
    regexp_replace(tip_amount, '^\s+|\s+$', '', 'g') AS tip_amount,
    regexp_replace(tolls_amount, '^\s+|\s+$', '', 'g') AS tolls_amount,
    regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS total_amount,
    regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS timestamp
  FROM k
), decoded AS (
  SELECT topic, "partition", "offset", log_time, value, malformed, vendor_id,
    CASE WHEN regexp_full_match(pickup_datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]')
         THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS pickup_datetime,
    CASE WHEN regexp_full_match(dropoff_datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]')
         THEN try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS dropoff_datetime,
    CASE WHEN regexp_full_match(passenger_count, {_DEC})
          AND TRY_CAST(passenger_count AS DECIMAL(38,10)) = floor(TRY_CAST(passenger_count AS DECIMAL(38,10)))
         THEN TRY_CAST(TRY_CAST(passenger_count AS DECIMAL(38,10)) AS INTEGER) END AS passenger_count,
    CASE WHEN regexp_full_match(trip_distance, {_DEC}) THEN TRY_CAST(trip_distance AS DOUBLE) END AS trip_distance,
    CASE WHEN regexp_full_match(pickup_longitude, {_DEC}) THEN TRY_CAST(pickup_longitude AS DOUBLE) END AS pickup_longitude,
    CASE WHEN regexp_full_match(pickup_latitude, {_DEC}) THEN TRY_CAST(pickup_latitude AS DOUBLE) END AS pickup_latitude,
    rate_code, store_and_fwd_flag,
    CASE WHEN regexp_full_match(dropoff_longitude, {_DEC}) THEN TRY_CAST(dropoff_longitude AS DOUBLE) END AS dropoff_longitude,
    CASE WHEN regexp_full_match(dropoff_latitude, {_DEC}) THEN TRY_CAST(dropoff_latitude AS DOUBLE) END AS dropoff_latitude,
    payment_type,
    CASE WHEN regexp_full_match(fare_amount, {_DEC}) THEN TRY_CAST(fare_amount AS DECIMAL(10,2)) END AS fare_amount,
    CASE WHEN regexp_full_match(surcharge, {_DEC}) THEN TRY_CAST(surcharge AS DECIMAL(10,2)) END AS surcharge,
    CASE WHEN regexp_full_match(mta_tax, {_DEC}) THEN TRY_CAST(mta_tax AS DECIMAL(10,2)) END AS mta_tax,
    CASE WHEN regexp_full_match(tip_amount, {_DEC}) THEN TRY_CAST(tip_amount AS DECIMAL(10,2)) END AS tip_amount,
    CASE WHEN regexp_full_match(tolls_amount, {_DEC}) THEN TRY_CAST(tolls_amount AS DECIMAL(10,2)) END AS tolls_amount,
    CASE WHEN regexp_full_match(total_amount, {_DEC}) THEN TRY_CAST(total_amount AS DECIMAL(10,2)) END AS total_amount,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]\.[0-9]{{3}}')
         THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S.%g') END AS timestamp
  FROM t
), classified AS (
  SELECT *,
    CASE WHEN malformed THEN 'malformed'
         WHEN timestamp IS NULL THEN 'no_timestamp'
         WHEN pickup_latitude IS NULL OR pickup_longitude IS NULL THEN 'no_pickup'
         WHEN NOT (pickup_latitude > 40 AND pickup_latitude < 41 AND pickup_longitude > -74
                   AND pickup_longitude < -73) THEN 'outside_box' END AS reason,
    CASE topic WHEN 'cars' THEN 'stream_cars' WHEN 'users' THEN 'stream_users' END AS target_topic
  FROM decoded
)
"""

DECODE_TOPIC_MESSAGES_SQL = _DECODED_SQL + """
SELECT * EXCLUDE (value, reason, target_topic) FROM classified"""

REJECTED_MESSAGES_SQL = _DECODED_SQL + """
SELECT topic, "partition", "offset", reason, value FROM classified WHERE reason IS NOT NULL"""

REJECT_REASON_COUNTS_SQL = _DECODED_SQL + """
SELECT topic, coalesce(reason, 'accepted') AS outcome, count(*) AS messages FROM classified GROUP BY 1, 2"""

ACTIVITY_OVER_TIME_SQL = _DECODED_SQL + """
SELECT topic, date_trunc('hour', timestamp) AS hour_start, count(*) AS events,
       avg(trip_distance) AS mean_distance, coalesce(sum(passenger_count), 0) AS passengers
FROM classified WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

REPEATED_MESSAGES_SQL = """
SELECT topic, value, count(*) AS copies, min("offset") AS first_offset
FROM topic_messages GROUP BY 1, 2 HAVING count(*) >= 2"""

#: Accepted events routed to their serving table (the clean stream's content).
STREAM_CLEAN_TOPICS_SQL = _DECODED_SQL + """
SELECT target_topic, "partition", "offset", timestamp, trip_distance, pickup_longitude,
       pickup_latitude, dropoff_longitude, dropoff_latitude
FROM classified WHERE reason IS NULL"""

STREAM_ACTIVITY_WINDOWS_SQL = _DECODED_SQL + """
SELECT target_topic, time_bucket(INTERVAL 10 MINUTE, timestamp) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, timestamp) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS events, count(trip_distance) AS distance_count, sum(trip_distance) AS distance_sum
FROM classified WHERE reason IS NULL GROUP BY 1, 2, 3"""

STREAM_PICKUP_DENSITY_SQL = _DECODED_SQL + """
SELECT target_topic, CAST(floor(round(pickup_latitude * 1000000) / 10000) AS INTEGER) AS cell_y,
       CAST(floor(round(pickup_longitude * 1000000) / 10000) AS INTEGER) AS cell_x,
       count(*) AS events, avg(trip_distance) AS mean_distance
FROM classified WHERE reason IS NULL GROUP BY 1, 2, 3"""

STREAM_DISTANCE_HISTOGRAM_SQL = _DECODED_SQL + """
SELECT target_topic, CAST(floor(trip_distance) AS BIGINT) AS bucket, count(*) AS events
FROM classified WHERE reason IS NULL GROUP BY 1, 2"""

STREAM_RADIUS_WATCH_SQL = _DECODED_SQL + """, d AS (
  SELECT "partition", "offset", timestamp, 2 * 6371008.8 * asin(least(1.0, sqrt(
      pow(sin(radians(pickup_latitude - 40.74861) / 2), 2)
      + cos(radians(40.74861)) * cos(radians(pickup_latitude))
        * pow(sin(radians(pickup_longitude - (-73.98441)) / 2), 2)))) AS distance_m
  FROM classified WHERE reason IS NULL AND target_topic = 'stream_cars'
)
SELECT * FROM d WHERE distance_m <= 16093.44"""

STREAM_INDEX_DOCUMENTS_SQL = _DECODED_SQL + """, new_docs AS (
  SELECT target_topic AS topic, target_topic || ':' || "partition" || ':' || "offset" AS doc_id,
         epoch_ms(log_time) AS version, left(target_topic, length(target_topic) - 1) AS doc_type,
         {'lat': pickup_latitude, 'lon': pickup_longitude} AS pick_location,
         CASE WHEN dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
              THEN {'lat': dropoff_latitude, 'lon': dropoff_longitude} END AS drop_location,
         trip_distance, timestamp, CAST(NULL AS INTEGER) AS seat_available, CAST(NULL AS VARCHAR) AS user_name
  FROM classified WHERE reason IS NULL
), all_docs AS (
  SELECT * FROM trip_documents WHERE topic IN ('stream_cars', 'stream_users')
  UNION ALL SELECT * FROM new_docs
)
SELECT * FROM all_docs QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) = 1"""

STREAM_REJECT_RATE_WINDOWS_SQL = _DECODED_SQL + """
SELECT topic, time_bucket(INTERVAL 10 MINUTE, log_time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, log_time) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS messages, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NOT NULL) / count(*) AS reject_share
FROM classified GROUP BY 1, 2, 3"""

NUMBER_TRIP_DOCUMENTS_SQL = _DECODED_SQL + """
SELECT target_topic, "partition", "offset",
       CAST(row_number() OVER (ORDER BY log_time, target_topic, "partition", "offset") AS VARCHAR) AS doc_id
FROM classified WHERE reason IS NULL"""

STREAM_PICKUP_SPELLS_SQL = _DECODED_SQL + """, events AS (
  SELECT target_topic, CAST(floor(round(pickup_latitude * 1000000) / 10000) AS INTEGER) AS cell_y,
         CAST(floor(round(pickup_longitude * 1000000) / 10000) AS INTEGER) AS cell_x, timestamp
  FROM classified WHERE reason IS NULL
), marked AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER w >= INTERVAL 10 MINUTE, true) AS fresh
  FROM events WINDOW w AS (PARTITION BY target_topic, cell_y, cell_x ORDER BY timestamp)
), spells AS (
  SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY target_topic, cell_y, cell_x ORDER BY timestamp
                                              ROWS UNBOUNDED PRECEDING) AS spell FROM marked
)
SELECT target_topic, cell_y, cell_x, min(timestamp) AS spell_start, max(timestamp) AS spell_end, count(*) AS events
FROM spells GROUP BY target_topic, cell_y, cell_x, spell"""
