"""Trip CSV files, serving tables and empty stream batches."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from cabflow.operators.trips import type_trips
from cabflow.schemas import TRIP_COLUMNS
from cabflow.sources import serving
from cabflow.sources.trip_csv import read_trip_csv


def test_csv_file_round_trip(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/trip_history.parquet")
    raw.write.option("header", True).csv(f"{scratch}/csv")
    back = read_trip_csv(spark, f"{scratch}/csv")
    assert back.columns == TRIP_COLUMNS
    # Text written unquoted as empty reads back as null, as a null does.
    assert type_trips(back).exceptAll(type_trips(raw)).count() == 0
    assert back.count() == raw.count()


def test_reload_replaces_table_without_deleting(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/trip_documents.parquet").where("topic = 'stream_users'")
    first = serving.reload_table(spark, docs, scratch, "stream_users", "serving_test_users").count()
    second = serving.reload_table(spark, docs.limit(3), scratch, "stream_users", "serving_test_users")
    assert "user_name" in second.columns and "seat_available" not in second.columns
    assert second.count() == 3 and first == docs.count()
    assert len([d for d in os.listdir(f"{scratch}/stream_users") if d.startswith("snapshot-")]) == 2


def test_compaction_keeps_current_documents(spark, small, scratch):
    from pyspark.sql import functions as F
    from cabflow.operators.documents import current_documents
    log = spark.read.parquet(f"{small}/trip_documents.parquet").where("topic = 'stream_cars'")
    table = f"{scratch}/stream_cars"
    serving.create_if_absent(spark, table, "stream_cars", log)
    docs = current_documents(log)
    ids = [r.doc_id for r in docs.select("doc_id").orderBy("doc_id").limit(20).collect()]
    newer = (docs.where(F.col("doc_id").isin(ids)).withColumn("version", F.col("version") + 1)
             .withColumn("trip_distance", F.lit(99.0)))
    serving.write_batch(newer, table, "stream_cars", 0)
    before = sorted(map(tuple, serving.read_current(spark, table).collect()), key=str)
    serving.compact(spark, table, 0)
    assert serving.latest_snapshot(spark, table) == 0
    after = sorted(map(tuple, serving.read_current(spark, table).collect()), key=str)
    assert before == after
    newest = (docs.where(F.col("doc_id").isin(ids[:5])).withColumn("version", F.col("version") + 2)
              .withColumn("trip_distance", F.lit(7.0)))
    serving.write_batch(newest, table, "stream_cars", 1)
    current = serving.read_current(spark, table)
    assert current.count() == len(before) == docs.count()
    assert current.where("trip_distance = 7.0").count() == 5
    assert current.where("trip_distance = 99.0").count() == 15
