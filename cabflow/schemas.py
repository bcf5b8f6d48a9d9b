"""Column lists and schemas of the trip data model."""

from __future__ import annotations

from pyspark.sql import types as T

#: The 18 columns of a historical trip file, in file order.
TRIP_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "pickup_longitude", "pickup_latitude", "rate_code",
    "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude", "payment_type",
    "fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount",
]

TEXT_COLUMNS = ["vendor_id", "rate_code", "store_and_fwd_flag", "payment_type"]
TIME_COLUMNS = ["pickup_datetime", "dropoff_datetime"]
COUNT_COLUMNS = ["passenger_count"]
NUMBER_COLUMNS = ["trip_distance", "pickup_longitude", "pickup_latitude",
                  "dropoff_longitude", "dropoff_latitude"]
MONEY_COLUMNS = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount"]
COORDINATE_COLUMNS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

MONEY_TYPE = T.DecimalType(10, 2)


def _typed_field(name: str) -> T.StructField:
    if name in TIME_COLUMNS:
        return T.StructField(name, T.TimestampNTZType())
    if name in COUNT_COLUMNS:
        return T.StructField(name, T.IntegerType())
    if name in NUMBER_COLUMNS:
        return T.StructField(name, T.DoubleType())
    if name in MONEY_COLUMNS:
        return T.StructField(name, MONEY_TYPE)
    return T.StructField(name, T.StringType())


#: Raw trip rows: every column is text, as read from a header CSV file.
RAW_TRIP_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRIP_COLUMNS])

#: Typed trip rows.
TRIP_SCHEMA = T.StructType([_typed_field(c) for c in TRIP_COLUMNS])

#: Keys of a trip event message: the trip columns plus the producer's clock.
EVENT_KEYS = TRIP_COLUMNS + ["timestamp"]

#: Topic envelope: one message of a topic partition.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("log_time", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

GEO_POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

#: Write log of the geo serving tables: one row per document write.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("pick_location", GEO_POINT),
    T.StructField("drop_location", GEO_POINT),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("seat_available", T.IntegerType()),
    T.StructField("user_name", T.StringType()),
])

#: Fields that only prediction documents have.
PREDICTION_FIELDS = [T.StructField("predicted_timedelta", T.FloatType()), T.StructField("@hour", T.IntegerType())]

#: Serving tables that clean trip events go to.
TRIP_TABLES = ["stream_cars", "stream_users"]

#: Declared columns of each serving table (besides topic and version).
SERVING_TABLE_COLUMNS = {
    "stream_cars": ["doc_id", "doc_type", "pick_location", "drop_location", "trip_distance",
                    "timestamp", "seat_available"],
    "stream_users": ["doc_id", "doc_type", "pick_location", "drop_location", "trip_distance",
                     "timestamp", "user_name"],
    "predictions": ["doc_id", "doc_type", "pick_location", "drop_location", "predicted_timedelta", "@hour"],
}

#: Rider requests.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("search_radius", T.StringType()),
    T.StructField("max_hits", T.IntegerType()),
])

#: Raw lines of CSV files.
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
