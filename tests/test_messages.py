"""Decoding trip event messages, the stream rules and the history-to-events round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cabflow.operators.messages import classify, decode
from cabflow.operators.trips import type_trips
from cabflow.plans.messages import replay_events
from cabflow.schemas import ENVELOPE_SCHEMA, TRIP_COLUMNS

# Made-up messages for the tests, including deliberately truncated and corrupted values.
T0 = dt.datetime(2016, 10, 3, 0, 0, 0)
GOOD = ('{"vendor_id":"VTS","pickup_datetime":"2013-01-01 10:00:00","dropoff_datetime":'
        '"2013-01-01 10:10:00","passenger_count":2,"trip_distance":1.5,"pickup_longitude":-73.98,'
        '"pickup_latitude":40.75,"rate_code":1,"store_and_fwd_flag":"N","dropoff_longitude":-73.95,'
        '"dropoff_latitude":40.7,"payment_type":"CRD","fare_amount":8.5,"surcharge":0.5,"mta_tax":0.5,'
        '"tip_amount":1,"tolls_amount":0,"total_amount":10.5,"timestamp":"2016-10-02 23:59:59.123"}')


def envelopes(spark, values):
    rows = [("cars", 0, 1_000_000 + i, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_quoting_key_order_and_extra_keys_do_not_matter(spark):
    quoted = GOOD.replace('"trip_distance":1.5', '"trip_distance":"1.5"').replace(
        '"passenger_count":2', '"passenger_count":"2"')
    reordered = '{"timestamp":"2016-10-02 23:59:59.123",' + GOOD[1:].replace(',"timestamp":"2016-10-02 23:59:59.123"', "")
    extra = GOOD[:-1] + ',"note":"' + "é" * 3000 + '"}'
    rows = decode(envelopes(spark, [GOOD, quoted, reordered, extra])).drop("offset").collect()
    assert len({tuple(r) for r in rows}) == 1
    assert rows[0].trip_distance == 1.5 and rows[0].passenger_count == 2
    assert str(rows[0].total_amount) == "10.50"
    assert rows[0].timestamp == dt.datetime(2016, 10, 2, 23, 59, 59, 123000)


def test_malformed_and_missing_values(spark):
    values = [GOOD[:40], "", "ping", "[1, 2]", "12",
              GOOD.replace('"pickup_latitude":40.75', '"pickup_latitude":"None"'),
              GOOD.replace('"pickup_latitude":40.75', '"pickup_latitude":"NaN"'),
              GOOD.replace('"pickup_latitude":40.75,', ""),
              GOOD.replace('"timestamp":"2016-10-02 23:59:59.123"', '"timestamp":null'),
              GOOD.replace('"timestamp":"2016-10-02 23:59:59.123"', '"timestamp":"yesterday"'),
              GOOD.replace('"pickup_longitude":-73.98', '"pickup_longitude":-74.0'),
              GOOD.replace('"dropoff_latitude":40.7', '"dropoff_latitude":null'),
              GOOD.replace('"passenger_count":2', '"passenger_count":2.5')]
    rows = classify(decode(envelopes(spark, values))).orderBy("offset").collect()
    reasons = [r.reason for r in rows]
    assert reasons == ["malformed"] * 5 + ["no_pickup"] * 3 + ["no_timestamp"] * 2 + \
        ["outside_box", None, None]
    assert all(r.vendor_id is None for r in rows[:5])
    assert rows[11].dropoff_latitude is None and rows[12].passenger_count is None
    assert rows[11].target_topic == "stream_cars"


def test_a_value_is_one_complete_object(spark):
    values = [GOOD + " x", GOOD + GOOD, GOOD + "," + GOOD, GOOD + ',"end of value"', "\n\t" + GOOD, GOOD + " \n"]
    rows = decode(envelopes(spark, values)).orderBy("offset").collect()
    assert [r.malformed for r in rows] == [True] * 4 + [False] * 2
    assert [r.vendor_id for r in rows] == [None] * 4 + ["VTS"] * 2


def test_numbers_keep_their_text_and_repeated_keys_are_read(spark):
    # Made-up messages for the test: numbers in unusual forms, digits inside texts, a repeated key.
    values = ['{"rate_code":1.50,"vendor_id":1e2,"payment_type":"CRD 1, -2","trip_distance": -0.50}',
              '{"rate_code":1,"rate_code":"2","vendor_id":"a\\\\","trip_distance":7}', '{"rate_code":01}', '{"rate_code":1.}']
    rows = decode(envelopes(spark, values)).orderBy("offset").collect()
    assert [r.malformed for r in rows] == [False, False, True, True]
    assert (rows[0].rate_code, rows[0].vendor_id, rows[0].payment_type, rows[0].trip_distance) == ("1.50", "1e2", "CRD 1, -2", -0.5)
    assert (rows[1].rate_code, rows[1].vendor_id, rows[1].trip_distance) == ("2", "a\\", 7.0)


def test_replayed_history_decodes_to_the_typed_rows(spark, small):
    typed = type_trips(spark.read.parquet(f"{small}/trip_history.parquet"))
    events = replay_events(typed, F.lit("2016-10-03 12:00:00.250").cast("timestamp_ntz"))
    env = events.select("topic", F.lit(0).alias("partition"),
                        F.monotonically_increasing_id().alias("offset"),
                        F.lit(T0).alias("log_time"), "value")
    back = decode(env).where(~F.col("malformed")).select(*TRIP_COLUMNS)
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0
    share = events.where(F.col("topic") == "cars").count() / events.count()
    n = events.count()
    assert abs(share - 0.5) <= 3 * (0.25 / n) ** 0.5
    stamps = decode(env).select("timestamp").distinct().collect()
    assert stamps == [(dt.datetime(2016, 10, 3, 12, 0, 0, 250000),)]


def test_replay_topics_are_stable_across_layouts(spark, small):
    from cabflow.plans.messages import replay_history_to_topics
    first = replay_history_to_topics(spark, small, clock="2016-10-03 12:00:00")
    counts = {r.topic: r["count"] for r in first.groupBy("topic").count().collect()}
    n = sum(counts.values())
    assert abs(counts["cars"] / n - 0.5) <= 3 * (0.25 / n) ** 0.5
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        again = replay_history_to_topics(spark, small, clock="2016-10-03 12:00:00")
        assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_preview_shows_the_first_messages_of_each_topic(spark, small):
    from cabflow.plans.messages import preview_topic
    log = spark.read.parquet(f"{small}/topic_messages.parquet")
    first = {t: sorted((r.partition, r.offset) for r in log.where(F.col("topic") == t).collect())[:5] for t in ("cars", "users")}
    shown = preview_topic(spark, small)
    assert {(r.topic, r.partition, r.offset) for r in shown.collect()} == {(t, *p) for t, ps in first.items() for p in ps}
    decoded = decode(log, keep=["topic", "partition", "offset"])
    assert shown.exceptAll(decoded).count() == 0


def test_ids_go_on_in_a_later_run(spark, small, scratch):
    from cabflow.plans.messages import number_trip_documents
    log = spark.read.parquet(f"{small}/topic_messages.parquet").toPandas().sort_values(["log_time", "topic", "partition", "offset"])
    half = len(log) // 2
    spark.createDataFrame(log[:half], ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic_messages.parquet")
    early = {tuple(r) for r in number_trip_documents(spark, scratch).collect()}
    spark.createDataFrame(log[half:], ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic_messages.parquet")
    both = {tuple(r) for r in number_trip_documents(spark, scratch).collect()}
    assert early < both == {tuple(r) for r in number_trip_documents(spark, small).collect()}
    assert sorted(int(r[3]) for r in both) == list(range(1, len(both) + 1))
