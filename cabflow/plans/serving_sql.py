"""Reference SQL (DuckDB dialect) for the serving-table and rider-request jobs."""

#: Current documents: the latest version of each document id.
_CURRENT_SQL = """
WITH cur AS (
  SELECT * FROM trip_documents
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) = 1
)
"""

#: Great-circle distance (metres) from the sample centre to a document's pickup.
_SAMPLE_DISTANCE = """2 * 6371008.8 * asin(least(1.0, sqrt(
    pow(sin(radians(pick_location.lat - 40.74861) / 2), 2)
    + cos(radians(40.74861)) * cos(radians(pick_location.lat))
      * pow(sin(radians(pick_location.lon - (-73.98441)) / 2), 2))))"""

CURRENT_DOCUMENTS_SQL = _CURRENT_SQL + "SELECT * FROM cur"

DOCUMENT_REVISIONS_SQL = """
WITH v AS (SELECT DISTINCT doc_id, version, trip_distance FROM trip_documents),
agg AS (
  SELECT doc_id, count(*) AS versions, min(version) AS first_version, max(version) AS last_version,
         arg_min({'d': trip_distance}, version).d AS first_distance, arg_max({'d': trip_distance}, version).d AS last_distance
  FROM v GROUP BY doc_id HAVING count(*) >= 2
)
SELECT *, first_distance IS DISTINCT FROM last_distance AS changed FROM agg
"""

RELOAD_SERVING_TABLE_SQL = _CURRENT_SQL + """
SELECT doc_id, doc_type, pick_location, drop_location, trip_distance, timestamp, seat_available
FROM cur WHERE topic = 'stream_cars'"""

RADIUS_FILTER_DOCUMENTS_SQL = _CURRENT_SQL + f"""
SELECT doc_id, timestamp, {_SAMPLE_DISTANCE} AS distance_m
FROM cur WHERE topic = 'stream_cars' AND {_SAMPLE_DISTANCE} <= 16093.44"""

RADIUS_SEARCH_CARS_SQL = _CURRENT_SQL + f""", m AS (
  SELECT doc_id, {_SAMPLE_DISTANCE} AS distance_m
  FROM cur WHERE topic = 'stream_cars' AND {_SAMPLE_DISTANCE} <= 16093.44
)
SELECT CAST(row_number() OVER (ORDER BY distance_m, doc_id) AS INTEGER) AS rank, doc_id, distance_m,
       (SELECT count(*) FROM m) AS matches
FROM m ORDER BY distance_m, doc_id LIMIT 3"""

RADIUS_MATCH_COUNT_SQL = _CURRENT_SQL + f"""
SELECT topic, count(*) FILTER (WHERE {_SAMPLE_DISTANCE} <= 16093.44) AS matches
FROM cur GROUP BY topic"""

RADIUS_SEARCH_TIME_WINDOW_SQL = _CURRENT_SQL + f"""
SELECT doc_id, timestamp, {_SAMPLE_DISTANCE} AS distance_m
FROM cur WHERE topic = 'stream_cars' AND {_SAMPLE_DISTANCE} <= 16093.44
  AND timestamp >= TIMESTAMP '2016-10-02 00:00:00' AND timestamp < TIMESTAMP '2016-10-03 00:00:00'"""

DOCUMENT_DENSITY_SQL = _CURRENT_SQL + """
SELECT topic, CAST(floor(round(pick_location.lat * 1000000) / 10000) AS INTEGER) AS cell_y,
       CAST(floor(round(pick_location.lon * 1000000) / 10000) AS INTEGER) AS cell_x,
       count(*) AS documents, avg(trip_distance) AS mean_distance
FROM cur GROUP BY 1, 2, 3"""

DOCUMENT_ACTIVITY_OVER_TIME_SQL = _CURRENT_SQL + """
SELECT topic, date_trunc('hour', timestamp) AS hour_start, count(*) AS documents,
       count(*) FILTER (WHERE drop_location IS NOT NULL AND drop_location.lat IS NOT NULL
                        AND drop_location.lon IS NOT NULL) AS with_drop
FROM cur GROUP BY 1, 2"""

#: Distinct requests with parsed radius (metres) and hits.
_REQUESTS_SQL = r"""
WITH req AS (
  SELECT * FROM ride_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1
), terms AS (
  SELECT *, nullif(regexp_replace(search_radius, '^\s+|\s+$', '', 'g'), '') AS rt,
         coalesce(max_hits, 3) AS hits FROM req
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(rt, '(?i)([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*(m|km|mi|mile|miles)')
         THEN CAST(regexp_extract(rt, '^([0-9]+(\.[0-9]*)?|\.[0-9]+)', 1) AS DOUBLE)
              * CASE lower(regexp_extract(rt, '(?i)(m|km|mi|mile|miles)$', 1))
                  WHEN 'm' THEN 1.0 WHEN 'km' THEN 1000.0 ELSE 1609.344 END
    END AS radius_m
  FROM terms
)
"""

PARSE_SEARCH_RADIUS_SQL = _REQUESTS_SQL + """
SELECT request_id, search_radius AS radius_text, radius_m, CAST(hits AS INTEGER) AS hits FROM parsed"""

#: Every probe and car pair with its distance (brute force, for checking).
_PAIRS_SQL = _REQUESTS_SQL + """, cur AS (
  SELECT * FROM trip_documents
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) = 1
), probes AS (
  SELECT request_id, requested_at, pickup_latitude AS lat, pickup_longitude AS lon,
         coalesce(radius_m, 16093.44) AS radius_m, hits
  FROM parsed WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
), cars AS (
  SELECT doc_id, pick_location.lat AS dlat, pick_location.lon AS dlon FROM cur
  WHERE topic = 'stream_cars' AND pick_location.lat IS NOT NULL AND pick_location.lon IS NOT NULL
), pairs AS (
  SELECT p.*, c.doc_id, 2 * 6371008.8 * asin(least(1.0, sqrt(
      pow(sin(radians(c.dlat - p.lat) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(c.dlat)) * pow(sin(radians(c.dlon - p.lon) / 2), 2)))) AS distance_m
  FROM probes p CROSS JOIN cars c
)
"""

CARS_NEAR_RIDERS_SQL = _PAIRS_SQL + """
SELECT request_id, CAST(rank AS INTEGER) AS rank, doc_id, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_m, doc_id) AS rank
  FROM pairs WHERE distance_m <= radius_m
) WHERE rank <= hits"""

NEAREST_CAR_PER_REQUEST_SQL = _PAIRS_SQL + """
SELECT request_id, doc_id, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_m, doc_id) AS rank FROM pairs
) WHERE rank = 1"""

UNSERVED_REQUESTS_SQL = _PAIRS_SQL + """
SELECT request_id, requested_at, radius_m FROM probes
WHERE request_id NOT IN (SELECT request_id FROM pairs WHERE distance_m <= radius_m)"""

CELL_SUPPLY_DEMAND_SQL = _CURRENT_SQL + """, req AS (
  SELECT DISTINCT request_id, pickup_latitude, pickup_longitude FROM ride_requests
  WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
), cells AS (
  SELECT CAST(floor(round(pickup_latitude * 1000000) / 10000) AS INTEGER) AS cell_y,
         CAST(floor(round(pickup_longitude * 1000000) / 10000) AS INTEGER) AS cell_x, 1 AS r, 0 AS c FROM req
  UNION ALL
  SELECT CAST(floor(round(pick_location.lat * 1000000) / 10000) AS INTEGER),
         CAST(floor(round(pick_location.lon * 1000000) / 10000) AS INTEGER), 0, 1
  FROM cur WHERE topic = 'stream_cars' AND pick_location.lat IS NOT NULL AND pick_location.lon IS NOT NULL
)
SELECT cell_y, cell_x, sum(r) AS requests, sum(c) AS cars FROM cells GROUP BY 1, 2"""

STREAM_DASHBOARD_TOTALS_SQL = """
WITH newest AS (
  SELECT * FROM (SELECT DISTINCT * FROM trip_documents)
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) = 1
)
SELECT topic, date_trunc('hour', timestamp) AS hour_start,
       CAST(floor(round(pick_location.lat * 1000000) / 10000) AS INTEGER) AS cell_y,
       CAST(floor(round(pick_location.lon * 1000000) / 10000) AS INTEGER) AS cell_x,
       count(*) AS documents, count(trip_distance) AS distance_count, sum(trip_distance) AS distance_sum
FROM newest GROUP BY ALL"""

SHARED_RIDE_PARTNERS_SQL = """
WITH r AS (
  SELECT DISTINCT request_id, requested_at, pickup_latitude AS a, pickup_longitude AS b,
         dropoff_latitude AS c, dropoff_longitude AS d FROM ride_requests
  WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
    AND dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
), pairs AS (
  SELECT x.request_id, y.request_id AS partner_id,
    2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(y.a - x.a) / 2), 2)
      + cos(radians(x.a)) * cos(radians(y.a)) * pow(sin(radians(y.b - x.b) / 2), 2)))) AS pickup_m,
    2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(y.c - x.c) / 2), 2)
      + cos(radians(x.c)) * cos(radians(y.c)) * pow(sin(radians(y.d - x.d) / 2), 2)))) AS dropoff_m
  FROM r x JOIN r y ON x.request_id <> y.request_id
   AND y.requested_at BETWEEN x.requested_at - INTERVAL 30 MINUTE AND x.requested_at + INTERVAL 30 MINUTE
)
SELECT request_id, partner_id, pickup_m, dropoff_m FROM pairs
WHERE pickup_m <= 1609.344 AND dropoff_m <= 1609.344
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY pickup_m + dropoff_m, partner_id) = 1"""
