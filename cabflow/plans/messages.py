"""Jobs over trip event messages read from the topic log ``topic_messages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cabflow.functions.text import format_event_time
from cabflow.operators import messages as M
from cabflow.operators.numbering import numbered
from cabflow.operators.trips import type_trips
from cabflow.plans.serving import hour_start
from cabflow.session import job_dir, run_dir
from cabflow.sources import topics
from cabflow.sources.serving import path_exists, write_once
from cabflow.sources.tables import read_table, topic_messages

#: Input topics of the live producer.
INPUT_TOPICS = ["cars", "users"]


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded, with its envelope columns."""
    return M.decode(topic_messages(spark, folder))


def decode_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every trip event message into typed fields, marking malformed values."""
    return decoded_messages(spark, folder)


def classified_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages with their reject reason (null when accepted), raw value kept."""
    env = topic_messages(spark, folder)
    return M.classify(M.decode(env, keep=["topic", "partition", "offset", "log_time", "value"]))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the stream cleaning rejects, with the first reason and the raw value."""
    return (classified_messages(spark, folder).where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "value"))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic and cleaning outcome ('accepted' or a reject reason)."""
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    return (classified_messages(spark, folder).groupBy("topic", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("messages")))


def preview_topic(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A few decoded messages of each topic.

    The rank filter becomes a per-task group limit before the shuffle, so at most
    ``n`` rows per topic and task are exchanged however large a topic is.
    """
    env = read_table(spark, folder, "topic_messages")
    first = Window.partitionBy("topic").orderBy("partition", "offset")
    picked = env.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= n).drop("_n")
    return M.decode(picked, keep=["topic", "partition", "offset"])


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message values delivered more than once on a topic, with copies and first offset."""
    return (topic_messages(spark, folder).groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"))
            .where(F.col("copies") >= 2))


def event_lag_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Lag from producer time to log time per topic: count, late count and percentiles."""
    dec = decoded_messages(spark, folder).where(F.col("timestamp").isNotNull())
    lag = M.event_lag_seconds()
    return (dec.withColumn("lag", lag).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("lag") > 60).alias("late_messages"),
                 F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("p"))
            .select("topic", "messages", "late_messages", F.col("p")[0].alias("p50_lag"),
                    F.col("p")[1].alias("p99_lag")))


def activity_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events per topic and hour of event time, with mean distance and passengers."""
    dec = decoded_messages(spark, folder).where(F.col("timestamp").isNotNull())
    return (dec.groupBy("topic", hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.avg("trip_distance").alias("mean_distance"),
                 F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers")))


def replay_events(typed: DataFrame, clock: Column | None = None, seed: int = 7,
                  topic_names: list[str] = INPUT_TOPICS,
                  position: list[Column] | None = None) -> DataFrame:
    """Turn typed trip rows into (topic, value) events as the live producer would.

    ``position`` is each row's file name and its index in that file.  As many
    neighbouring rows as there are topics get one topic each, in an order drawn by
    hashing the file name, the rows' place and ``seed``.  The topics are thus equally
    large, independent of the rows' content, and the same on every rerun, whatever the
    cluster layout and wherever the files lie.
    Without a position a seeded random draw is used, stable for the same layout.
    ``clock`` is the producer time (default: now).
    """
    clock = clock if clock is not None else F.localtimestamp()
    if position:
        file, row = position
        count = F.lit(len(topic_names))
        turn = F.pmod(F.xxhash64(file, F.floor(row / count), F.lit(seed)), count)
        pick = F.pmod(turn + row, count).cast("int")
    else:
        pick = F.floor(F.rand(seed) * len(topic_names)).cast("int")
    names = F.array(*[F.lit(t) for t in topic_names])
    return typed.select(F.element_at(names, pick + 1).alias("topic"),
                        M.trip_event_value(format_event_time(clock)).alias("value"))


def replay_history_to_topics(spark: SparkSession, folder: str, clock: str | None = None) -> DataFrame:
    """Backfill every historical row as a JSON event on topic cars or users.

    The messages are written as a folder of envelopes (one subfolder per topic);
    the published messages are returned.
    """
    clock_col = F.lit(clock).cast("timestamp_ntz") if clock else None
    raw = read_table(spark, folder, "trip_history").select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    typed = type_trips(raw, keep=["_file", "_row"])
    events = replay_events(typed, clock_col, position=[F.col("_file"), F.col("_row")])
    out = f"{run_dir(spark, 'replay_history', folder)}/topics"
    topics.write_messages(events, out)
    return topics.read_messages(spark, out)


def number_trip_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Give every clean trip event its document id in order of arrival: 1, 2, 3 and so on over both topics.

    Each run numbers the events that arrived after those numbered before, and goes on after
    the last id given.  Returns the ids of all runs.
    """
    ids = f"{job_dir(spark, 'number_trip_documents', folder)}/ids"
    arrival = ["log_time", "target_topic", "partition", "offset"]
    events = classified_messages(spark, folder).where(F.col("reason").isNull()).select(*arrival)
    last = None
    if path_exists(spark, ids):
        spark.catalog.refreshByPath(ids)
        last = spark.read.parquet(ids).agg(F.max("number").alias("n"), F.max(F.struct(*arrival)).alias("at")).first()
        given = [F.lit(last["at"][c]).cast(events.schema[c].dataType).alias(c) for c in arrival]
        events = events.where(F.struct(*arrival) > F.struct(*given))
    if last is None or not events.isEmpty():
        first = last["n"] + 1 if last else 1
        write_once(numbered(events, arrival, first=first), f"{ids}/first={first}")
        spark.catalog.refreshByPath(ids)
    return spark.read.parquet(ids).select("target_topic", "partition", "offset", F.col("number").cast("string").alias("doc_id"))
