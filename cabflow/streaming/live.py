"""Streaming jobs whose earlier results change when late or newer input arrives.

Live matching keeps cars, requests and answers as tables by day.  A micro-batch searches
cars for its new requests, and searches its new cars for the requests already answered,
so an answer is corrected however late a car event arrives.  Dashboard totals subtract a
document's replaced version.  Pickup spells are put together from the first and last
event of every ten-minute slot, so a late event can join two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cabflow.functions.geo import grid_cell
from cabflow.functions.time import epoch_micros
from cabflow.operators.requests import search_probes
from cabflow.operators.search import search_by_levels
from cabflow.schemas import DOCUMENT_SCHEMA, REQUEST_SCHEMA
from cabflow.session import job_dir
from cabflow.sources.serving import latest_snapshot, path_exists, write_once
from cabflow.streaming.jobs import accepted_stream
from cabflow.streaming.runner import (AVAILABLE_NOW, COMPACT_EVERY, compact_rows, latest_rows, request_stream, start,
                                      table_stream, upsert_batches)

#: Seconds before a request in which a car must have been seen.
MATCH_WINDOW_S = 600
WINDOW_MICROS = MATCH_WINDOW_S * 1_000_000

CAR_SCHEMA = "partition int, offset bigint, timestamp timestamp_ntz, lat double, lon double, batch int, day date"
PROBE_SCHEMA = ("probe_id bigint, lat double, lon double, radius_m double, hits int, requested_at timestamp_ntz, "
                "batch int, day date")
ANSWER_SCHEMA = ("day date, request_id bigint, hits int, "
                 "matches array<struct<distance_m: double, partition: int, offset: bigint, timestamp: timestamp_ntz>>")


def _days(rows: DataFrame, later: int) -> list:
    """Days in ``rows`` and as many days after (or, if negative, before) each; never more than the calendar has."""
    near = F.explode(F.array("day", F.date_add("day", later)))
    return [r.day for r in rows.select(near.alias("day")).distinct().collect()]


def match_recent_cars(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """The nearest cars seen in the ten minutes before each request, up to its hits.

    ``requests`` has the columns of ``search_probes``; ``cars`` has partition, offset,
    timestamp, lat, lon.  Returns probe_id, distance_m and the car's position in its log.
    """
    until = epoch_micros("requested_at")
    probes = requests.select("probe_id", "lat", "lon", "radius_m", "hits", until.alias("until")).withColumn(
        "slots", F.array(F.floor((F.col("until") - WINDOW_MICROS) / F.lit(WINDOW_MICROS)), F.floor(F.col("until") / F.lit(WINDOW_MICROS))))
    cands = cars.select(F.struct("partition", "offset", "timestamp").alias("doc_id"), "lat", "lon",
                        epoch_micros("timestamp").alias("at")).withColumn("slot", F.floor(F.col("at") / F.lit(WINDOW_MICROS)))
    slots = cands.select("slot").distinct()
    waiting = (probes.withColumn("slot", F.explode("slots")).join(slots, "slot", "left_semi").drop("slot")
               .dropDuplicates(["probe_id"]))
    found = search_by_levels(waiting.checkpoint(), cands.checkpoint(),
                             F.col("at").between(F.col("until") - WINDOW_MICROS, F.col("until")))
    return found.select("probe_id", "distance_m", "doc_id.*")


def _answers(requests: DataFrame, found: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Answer rows from new matches and, if given, the earlier answers of the same requests."""
    rows = found.join(requests.select("probe_id", "day", "hits"), "probe_id").withColumnRenamed("probe_id", "request_id")
    match = ["distance_m", "partition", "offset", "timestamp"]
    if earlier is not None:
        kept = earlier.join(rows.select("day", "request_id").distinct(), ["day", "request_id"], "left_semi")
        rows = rows.unionByName(kept.select("day", "request_id", "hits", F.inline("matches")))
    nearest = Window.partitionBy("day", "request_id", "hits").orderBy("distance_m", "partition", "offset")
    return (rows.withColumn("rank", F.row_number().over(nearest)).where("rank <= hits")
            .groupBy("day", "request_id", "hits").agg(F.sort_array(F.collect_list(F.struct(*match))).alias("matches")))


def stream_match_live_cars(spark: SparkSession, folder: str, trigger: str = AVAILABLE_NOW,
                           car_broker: dict[str, str] | None = None,
                           request_broker: dict[str, str] | None = None) -> DataFrame:
    """Answer each rider request with the nearest cars seen around it in the last ten minutes.

    Requests and car events are one stream with one checkpoint.  Once both have drained, the
    answers are those of a search over all of them, in whatever order they came.
    """
    out = job_dir(spark, "stream_match_live_cars", folder)
    keys = ["day", "request_id"]
    cars = (accepted_stream(spark, folder, car_broker).where(F.col("target_topic") == "stream_cars")
            .select("partition", "offset", "timestamp", "pickup_latitude", "pickup_longitude"))
    arriving = cars.unionByName(request_stream(spark, folder, request_broker), allowMissingColumns=True)

    def stored(name: str, schema: str, days: list) -> DataFrame:
        spark.catalog.refreshByPath(f"{out}/{name}")
        return spark.read.schema(schema).parquet(f"{out}/{name}").where(F.col("day").isin(days))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            seen = batch.where("request_id is null").select(
                "partition", "offset", "timestamp", F.col("pickup_latitude").alias("lat"), F.col("pickup_longitude").alias("lon"))
            write_once(seen.withColumn("day", F.to_date("timestamp")), f"{out}/cars/batch={batch_id}", partition_by=["day"])
            asked = search_probes(batch.where("request_id is not null").select(*REQUEST_SCHEMA.names)).where("hits > 0")
            asked = asked.withColumn("day", F.to_date("requested_at"))
            if path_exists(spark, f"{out}/requests"):
                # A retry of a request that was already asked is the same request.
                before = stored("requests", PROBE_SCHEMA, _days(asked, 0)).where(F.col("batch") < batch_id)
                asked = asked.join(before.select("day", "probe_id"), ["day", "probe_id"], "left_anti")
            write_once(asked, f"{out}/requests/batch={batch_id}", partition_by=["day"])
        finally:
            batch.unpersist()
        if path_exists(spark, f"{out}/answers/batch={batch_id}/_SUCCESS"):
            return
        new_requests = spark.read.schema(PROBE_SCHEMA).parquet(f"{out}/requests").where(F.col("batch") == batch_id)
        new_cars = spark.read.schema(CAR_SCHEMA).parquet(f"{out}/cars").where(F.col("batch") == batch_id)
        nearby = stored("cars", CAR_SCHEMA, _days(new_requests, -1)).where(F.col("batch") <= batch_id)
        answers = _answers(new_requests, match_recent_cars(new_requests, nearby))
        if batch_id > 0:
            days = _days(new_cars, 1)
            earlier = stored("requests", PROBE_SCHEMA, days).where(F.col("batch") < batch_id)
            given = latest_rows(spark, f"{out}/answers", keys, ANSWER_SCHEMA).where(F.col("day").isin(days))
            answers = answers.unionByName(_answers(earlier, match_recent_cars(earlier, new_cars), given))
        write_once(answers, f"{out}/answers/batch={batch_id}")
        compact_rows(spark, f"{out}/answers", keys, batch_id)

    start(arriving.writeStream.foreachBatch(sink), f"{out}/checkpoint", trigger)
    answers = latest_rows(spark, f"{out}/answers", keys, ANSWER_SCHEMA)
    return (answers.select("request_id", F.posexplode("matches").alias("place", "m"))
            .select("request_id", (F.col("place") + 1).alias("rank"), "m.partition", "m.offset", "m.timestamp", "m.distance_m"))


CELL_KEYS = ["topic", "hour", "cell_y", "cell_x"]
CHANGE_SCHEMA = "topic string, hour bigint, cell_y int, cell_x int, documents bigint, distance_count bigint, distance_sum double"
CHANGE_COLUMNS = [*CELL_KEYS, "documents", "distance_count", "distance_sum"]
VERSION_COLUMNS = ["doc_id", "version", *CELL_KEYS, "trip_distance"]
#: Documents share this many entries of the state, as each entry costs far more than a document in it.
STATE_ENTRIES = 1024
HOUR_MICROS = 3_600_000_000


def replace_versions(key: tuple, writes: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the newest writes of some documents change: their former places lose them, their new places gain them."""
    frames = [frame[VERSION_COLUMNS] for frame in writes]
    old = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else frames[0].head(0)
    rows = pd.concat([old, *frames], ignore_index=True) if len(old) else pd.concat(frames, ignore_index=True)
    newest = rows.sort_values("version", ascending=False, kind="stable").drop_duplicates("doc_id")
    gained = newest[newest.index >= len(old)]
    if gained.empty:
        return
    table, sink = pa.Table.from_pandas(newest, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    lost = old[old["doc_id"].isin(gained["doc_id"])]
    changes = pd.concat([lost.assign(documents=-1), gained.assign(documents=1)]) if len(lost) else gained.assign(documents=1)
    changes["distance_count"] = changes["documents"] * changes["trip_distance"].notna()
    changes["distance_sum"] = changes["documents"] * changes["trip_distance"].astype(float).fillna(0.0)
    yield changes[CHANGE_COLUMNS].astype({"hour": "Int64", "cell_y": "Int32", "cell_x": "Int32"})


def _totals(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """Sum of all changes: the newest snapshot plus the batches after it."""
    spark.catalog.refreshByPath(table)
    rows = spark.read.schema(CHANGE_SCHEMA + ", batch int").parquet(table)
    if upto is not None:
        rows = rows.where(F.col("batch") <= upto)
    snapshot = latest_snapshot(spark, table)
    if snapshot is not None:
        rows = rows.where(F.col("batch") > snapshot).drop("batch").unionByName(
            spark.read.parquet(f"{table}.snapshots/upto={snapshot}"))
    sums = [F.sum(c).alias(c) for c in ("documents", "distance_count", "distance_sum")]
    return rows.groupBy(*CELL_KEYS).agg(*sums).where("documents > 0")


def stream_dashboard_totals(spark: SparkSession, folder: str, trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Current documents and distance per table, hour and pickup cell, kept right from changes alone.

    Spark's state holds the current version of each document, a group of documents per entry,
    so a batch touches only the groups that it writes to, and the totals are never recounted.
    """
    out = job_dir(spark, "stream_dashboard_totals", folder)
    writes = table_stream(spark, folder, "trip_documents", DOCUMENT_SCHEMA).select(
        "doc_id", "version", "topic", F.floor(epoch_micros("timestamp") / F.lit(HOUR_MICROS)).alias("hour"),
        grid_cell("pick_location.lat").alias("cell_y"), grid_cell("pick_location.lon").alias("cell_x"), "trip_distance",
        F.pmod(F.xxhash64("doc_id"), F.lit(STATE_ENTRIES)).alias("entry"))
    changes = writes.groupBy("entry").applyInPandasWithState(
        replace_versions, CHANGE_SCHEMA, "versions binary", "append", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        sums = [F.sum(c).alias(c) for c in ("documents", "distance_count", "distance_sum")]
        write_once(batch.groupBy(*CELL_KEYS).agg(*sums), f"{out}/table/batch={batch_id}")
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            write_once(_totals(spark, f"{out}/table", batch_id), f"{out}/table.snapshots/upto={batch_id}")

    start(changes.writeStream.foreachBatch(sink), f"{out}/checkpoint", trigger)
    if not path_exists(spark, f"{out}/table"):
        totals = spark.createDataFrame([], CHANGE_SCHEMA)
    else:
        totals = _totals(spark, f"{out}/table")
    hour = F.timestamp_micros(F.col("hour") * HOUR_MICROS).cast("timestamp_ntz")
    return totals.select("topic", hour.alias("hour_start"), "cell_y", "cell_x", "documents", "distance_count",
                         F.when(F.col("distance_count") > 0, F.col("distance_sum")).alias("distance_sum"))


def join_slots(slots: DataFrame, keys: list[str], gap_s: float) -> DataFrame:
    """Unbroken spells from the first and last event of each slot.

    ``slots``: ``keys``, first, last and events, for slots no longer than ``gap_s``.  Slots
    join while less than ``gap_s`` lies between the last event of one and the first of the next.
    """
    in_order = Window.partitionBy(*keys).orderBy("first")
    broken = epoch_micros("first") - epoch_micros(F.lag("last").over(in_order)) >= int(gap_s * 1e6)
    return (slots.withColumn("_new", F.coalesce(broken, F.lit(True)).cast("int"))
            .withColumn("_spell", F.sum("_new").over(in_order)).groupBy(*keys, "_spell")
            .agg(F.min("first").alias("spell_start"), F.max("last").alias("spell_end"), F.sum("events").alias("events"))
            .drop("_spell"))


def stream_pickup_spells(spark: SparkSession, folder: str, trigger: str = AVAILABLE_NOW,
                         broker: dict[str, str] | None = None) -> DataFrame:
    """Unbroken spells of pickups per table and 0.01-degree cell: each event within ten minutes of the last.

    The stream keeps the first and last event of every ten-minute slot.  Events of one slot
    always belong together, so the spells follow from the slots, however late events come.
    """
    out = job_dir(spark, "stream_pickup_spells", folder)
    keys = ["target_topic", "cell_y", "cell_x"]
    slots = (accepted_stream(spark, folder, broker)
             .groupBy("target_topic", grid_cell("pickup_latitude").alias("cell_y"), grid_cell("pickup_longitude").alias("cell_x"),
                      F.window("timestamp", f"{MATCH_WINDOW_S} seconds").alias("w"))
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("events"))
             .select(*keys, F.col("w.start").alias("slot"), "first", "last", "events"))
    writer = slots.writeStream.outputMode("update").foreachBatch(upsert_batches(f"{out}/table", [*keys, "slot"]))
    start(writer, f"{out}/checkpoint", trigger)
    schema = ("target_topic string, cell_y int, cell_x int, slot timestamp_ntz, first timestamp_ntz, last timestamp_ntz, "
              "events bigint")
    return join_slots(latest_rows(spark, f"{out}/table", [*keys, "slot"], schema), keys, MATCH_WINDOW_S)
