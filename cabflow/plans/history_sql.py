"""Reference SQL (DuckDB dialect) for the historical-trip jobs.

Each constant states in plain SQL what the Spark job of the same name
returns, over tables registered as views under their own names; the tests
run both and compare.
"""

#: trip_history typed by the strict parsing rules.
TYPED_TRIPS_SQL = r"""
WITH t AS (
  SELECT
    nullif(regexp_replace(vendor_id, '^\s+|\s+$', '', 'g'), '') AS vendor_id,
    nullif(regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g'), '') AS pickup_datetime,
    nullif(regexp_replace(dropoff_datetime, '^\s+|\s+$', '', 'g'), '') AS dropoff_datetime,
    nullif(regexp_replace(passenger_count, '^\s+|\s+$', '', 'g'), '') AS passenger_count,
    nullif(regexp_replace(trip_distance, '^\s+|\s+$', '', 'g'), '') AS trip_distance,
    nullif(regexp_replace(pickup_longitude, '^\s+|\s+$', '', 'g'), '') AS pickup_longitude,
    nullif(regexp_replace(pickup_latitude, '^\s+|\s+$', '', 'g'), '') AS pickup_latitude,
    nullif(regexp_replace(rate_code, '^\s+|\s+$', '', 'g'), '') AS rate_code,
    nullif(regexp_replace(store_and_fwd_flag, '^\s+|\s+$', '', 'g'), '') AS store_and_fwd_flag,
    nullif(regexp_replace(dropoff_longitude, '^\s+|\s+$', '', 'g'), '') AS dropoff_longitude,
    nullif(regexp_replace(dropoff_latitude, '^\s+|\s+$', '', 'g'), '') AS dropoff_latitude,
    nullif(regexp_replace(payment_type, '^\s+|\s+$', '', 'g'), '') AS payment_type,
    nullif(regexp_replace(fare_amount, '^\s+|\s+$', '', 'g'), '') AS fare_amount,
    nullif(regexp_replace(surcharge, '^\s+|\s+$', '', 'g'), '') AS surcharge,
    nullif(regexp_replace(mta_tax, '^\s+|\s+$', '', 'g'), '') AS mta_tax,
    nullif(regexp_replace(tip_amount, '^\s+|\s+$', '', 'g'), '') AS tip_amount,
    nullif(regexp_replace(tolls_amount, '^\s+|\s+$', '', 'g'), '') AS tolls_amount,
    nullif(regexp_replace(total_amount, '^\s+|\s+$', '', 'g'), '') AS total_amount
  FROM trip_history
), typed AS (
  SELECT
    vendor_id,
    CASE WHEN regexp_full_match(pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
         THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS pickup_datetime,
    CASE WHEN regexp_full_match(dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
         THEN try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS dropoff_datetime,
    CASE WHEN regexp_full_match(passenger_count, '[+-]?[0-9]+') THEN TRY_CAST(passenger_count AS INTEGER) END AS passenger_count,
    CASE WHEN regexp_full_match(trip_distance, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trip_distance AS DOUBLE) END AS trip_distance,
    CASE WHEN regexp_full_match(pickup_longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(pickup_longitude AS DOUBLE) END AS pickup_longitude,
    CASE WHEN regexp_full_match(pickup_latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(pickup_latitude AS DOUBLE) END AS pickup_latitude,
    rate_code,
    store_and_fwd_flag,
    CASE WHEN regexp_full_match(dropoff_longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(dropoff_longitude AS DOUBLE) END AS dropoff_longitude,
    CASE WHEN regexp_full_match(dropoff_latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(dropoff_latitude AS DOUBLE) END AS dropoff_latitude,
    payment_type,
    CASE WHEN regexp_full_match(fare_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fare_amount AS DECIMAL(10,2)) END AS fare_amount,
    CASE WHEN regexp_full_match(surcharge, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(surcharge AS DECIMAL(10,2)) END AS surcharge,
    CASE WHEN regexp_full_match(mta_tax, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(mta_tax AS DECIMAL(10,2)) END AS mta_tax,
    CASE WHEN regexp_full_match(tip_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tip_amount AS DECIMAL(10,2)) END AS tip_amount,
    CASE WHEN regexp_full_match(tolls_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tolls_amount AS DECIMAL(10,2)) END AS tolls_amount,
    CASE WHEN regexp_full_match(total_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(total_amount AS DECIMAL(10,2)) END AS total_amount
  FROM t
)
"""

TYPED_HISTORY_SCAN_SQL = TYPED_TRIPS_SQL + "SELECT * FROM typed"

#: Typed rows with their duration in minutes (through 32-bit float).
_TIMED_SQL = TYPED_TRIPS_SQL + r""", timed AS (
  SELECT *, CAST(CAST(date_diff('second', pickup_datetime, dropoff_datetime) / 60.0 AS FLOAT) AS DOUBLE) AS time_delta
  FROM typed
), clean AS (
  SELECT pickup_datetime, CAST(hour(pickup_datetime) AS INTEGER) AS pick_up_hour,
         coalesce(passenger_count, 1) AS passenger_count,
         pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, time_delta
  FROM timed
  WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
    AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
    AND pickup_latitude > 40 AND pickup_latitude < 41 AND pickup_longitude > -74 AND pickup_longitude < -73
    AND dropoff_latitude > 40 AND dropoff_latitude < 41 AND dropoff_longitude > -74 AND dropoff_longitude < -73
    AND time_delta > 1.0
)
"""

CLEAN_HISTORY_TRIPS_SQL = _TIMED_SQL + """
SELECT pick_up_hour, passenger_count, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, time_delta FROM clean"""

HISTORY_CLEANING_FUNNEL_SQL = _TIMED_SQL + r""", flags AS (
  SELECT
    (pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND pickup_longitude IS NOT NULL
     AND pickup_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL) AS c2,
    coalesce(pickup_latitude > 40 AND pickup_latitude < 41 AND pickup_longitude > -74 AND pickup_longitude < -73, false) AS c3,
    coalesce(dropoff_latitude > 40 AND dropoff_latitude < 41 AND dropoff_longitude > -74 AND dropoff_longitude < -73, false) AS c4,
    coalesce(time_delta > 1.0, false) AS c5
  FROM timed
)
SELECT 1 AS step, 'input' AS stage, count(*) AS rows FROM flags
UNION ALL SELECT 2, 'complete', count(*) FILTER (WHERE c2) FROM flags
UNION ALL SELECT 3, 'pickup_in_box', count(*) FILTER (WHERE c2 AND c3) FROM flags
UNION ALL SELECT 4, 'dropoff_in_box', count(*) FILTER (WHERE c2 AND c3 AND c4) FROM flags
UNION ALL SELECT 5, 'longer_than_minute', count(*) FILTER (WHERE c2 AND c3 AND c4 AND c5) FROM flags
"""

REPEATED_HISTORY_ROWS_SQL = """
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       pickup_longitude, pickup_latitude, rate_code, store_and_fwd_flag, dropoff_longitude,
       dropoff_latitude, payment_type, fare_amount, surcharge, mta_tax, tip_amount,
       tolls_amount, total_amount, count(*) AS copies
FROM trip_history
GROUP BY ALL
HAVING count(*) >= 2
"""

HISTORY_TRIPS_PER_DAY_SQL = _TIMED_SQL + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(passenger_count) AS passengers, avg(time_delta) AS mean_minutes
FROM clean GROUP BY 1"""

LOCATION_DENSITY_SQL = _TIMED_SQL + """
SELECT point, cell_y, cell_x, count(*) AS trips, avg(time_delta) AS mean_minutes FROM (
  SELECT 'pickup' AS point, CAST(floor(round(pickup_latitude * 1000000) / 10000) AS INTEGER) AS cell_y,
         CAST(floor(round(pickup_longitude * 1000000) / 10000) AS INTEGER) AS cell_x, time_delta FROM clean
  UNION ALL
  SELECT 'dropoff', CAST(floor(round(dropoff_latitude * 1000000) / 10000) AS INTEGER),
         CAST(floor(round(dropoff_longitude * 1000000) / 10000) AS INTEGER), time_delta FROM clean
) GROUP BY ALL"""

DISTANCE_HISTOGRAM_SQL = TYPED_TRIPS_SQL + """
SELECT floor(round(trip_distance * 100) / 50) * 0.5 AS bucket_start, count(*) AS trips
FROM typed GROUP BY 1"""

PASSENGER_HISTOGRAM_SQL = TYPED_TRIPS_SQL + """
SELECT passenger_count, count(*) AS trips FROM typed GROUP BY 1"""

DURATION_STATS_BY_HOUR_SQL = _TIMED_SQL + """
SELECT pick_up_hour, count(*) AS trips, min(time_delta) AS min_minutes,
       avg(time_delta) AS mean_minutes, max(time_delta) AS max_minutes
FROM clean GROUP BY 1"""

STATS_BY_VENDOR_SQL = TYPED_TRIPS_SQL + """
SELECT upper(vendor_id) AS vendor, count(*) AS trips, count(trip_distance) AS with_distance,
       avg(trip_distance) AS mean_distance, avg(CAST(total_amount AS DOUBLE)) AS mean_total
FROM typed GROUP BY 1"""

HOUR_OF_WEEK_ACTIVITY_SQL = _TIMED_SQL + """
SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, pick_up_hour, count(*) AS trips,
       avg(time_delta) AS mean_minutes
FROM clean GROUP BY 1, 2"""

OD_CELL_FLOWS_SQL = _TIMED_SQL + """
SELECT CAST(floor(round(pickup_latitude * 1000000) / 10000) AS INTEGER) AS from_y,
       CAST(floor(round(pickup_longitude * 1000000) / 10000) AS INTEGER) AS from_x,
       CAST(floor(round(dropoff_latitude * 1000000) / 10000) AS INTEGER) AS to_y,
       CAST(floor(round(dropoff_longitude * 1000000) / 10000) AS INTEGER) AS to_x,
       count(*) AS trips, avg(time_delta) AS mean_minutes
FROM clean GROUP BY 1, 2, 3, 4"""

TOP_PICKUP_CELLS_SQL = _TIMED_SQL + """, cells AS (
  SELECT CAST(floor(round(pickup_latitude * 1000000) / 10000) AS INTEGER) AS cell_y,
         CAST(floor(round(pickup_longitude * 1000000) / 10000) AS INTEGER) AS cell_x,
         count(*) AS trips
  FROM clean GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, cell_y, cell_x) AS INTEGER) AS rank, cell_y, cell_x, trips
FROM cells ORDER BY trips DESC, cell_y, cell_x LIMIT 20"""

TRIP_ARC_DISTANCES_SQL = TYPED_TRIPS_SQL + """
SELECT pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, trip_distance,
       2 * 6371008.8 * asin(least(1.0, sqrt(
         pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
         + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
           * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)))) AS arc_m
FROM typed
WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL"""

R2_HOUR_BASELINE_SQL = _TIMED_SQL + """, h AS (
  SELECT pick_up_hour, avg(time_delta) AS m FROM clean GROUP BY 1
), o AS (SELECT avg(time_delta) AS m FROM clean)
SELECT count(*) AS trips,
       CASE WHEN count(*) = 0 OR sum(pow(c.time_delta - o.m, 2)) = 0 THEN NULL
            ELSE 1 - sum(pow(c.time_delta - h.m, 2)) / sum(pow(c.time_delta - o.m, 2)) END AS r2
FROM clean c JOIN h USING (pick_up_hour) CROSS JOIN o"""

FARE_STATS_BY_PAYMENT_SQL = TYPED_TRIPS_SQL + """
SELECT CASE upper(payment_type) WHEN 'CASH' THEN 'CSH' WHEN 'CREDIT' THEN 'CRD' ELSE upper(payment_type) END AS payment,
       count(*) AS trips, avg(CAST(fare_amount AS DOUBLE)) AS mean_fare, avg(CAST(tip_amount AS DOUBLE)) AS mean_tip,
       CASE WHEN sum(CAST(total_amount AS DOUBLE)) FILTER (tip_amount IS NOT NULL) = 0 THEN NULL
            ELSE sum(CAST(tip_amount AS DOUBLE)) FILTER (total_amount IS NOT NULL) / sum(CAST(total_amount AS DOUBLE)) FILTER (tip_amount IS NOT NULL) END AS tip_share
FROM typed GROUP BY 1"""

ADAPTIVE_MAP_TILES_SQL = _TIMED_SQL + """, points AS (
  SELECT CAST(round(pickup_latitude * 1000000) AS BIGINT) - 40000000 AS y,
         CAST(round(pickup_longitude * 1000000) AS BIGINT) + 74000000 AS x, time_delta FROM clean
), tiles AS (
  SELECT level, y >> (20 - level) AS tile_y, x >> (20 - level) AS tile_x, count(*) AS trips, avg(time_delta) AS mean_minutes
  FROM points, (SELECT CAST(range AS INTEGER) AS level FROM range(21)) GROUP BY ALL
)
SELECT t.* FROM tiles t LEFT JOIN tiles p
  ON p.level = t.level - 1 AND p.tile_y = t.tile_y >> 1 AND p.tile_x = t.tile_x >> 1
WHERE (t.trips <= 1000 OR t.level = 20) AND (t.level = 0 OR p.trips > 1000)"""
