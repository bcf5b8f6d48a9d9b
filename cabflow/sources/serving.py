"""Geo serving tables stored as Parquet.

A serving table is a folder of write batches, ``batch=<n>``, each holding
documents with a ``version``.  Writing batch ``n`` again replaces exactly that
batch, so a replayed stream batch is idempotent; readers resolve the latest
version of every document.  Reloading a table writes a fresh snapshot folder
and re-points the catalog table at it, so nothing is ever deleted in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from cabflow.operators.documents import conform, current_documents
from cabflow.schemas import DOCUMENT_SCHEMA


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def create_if_absent(spark: SparkSession, table_dir: str, table: str,
                     initial: DataFrame | None = None) -> None:
    """Create a serving table with its declared schema unless it already exists.

    ``initial`` documents (for instance an existing write log) become batch -1.
    A first write that was interrupted is done again.
    """
    seed = initial if initial is not None else spark.createDataFrame([], DOCUMENT_SCHEMA)
    write_once(conform(seed, table), f"{table_dir}/batch=-1")


def write_once(df: DataFrame, path: str, fmt: str = "parquet",
               partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` unless a complete write is already there.

    Stream batches are deterministic under replay, so a batch that committed
    before a restart is skipped.  Only an incomplete leftover of an earlier
    attempt of the same batch (no ``_SUCCESS`` marker) is replaced.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_batch(docs: DataFrame, table_dir: str, table: str, batch_id: int) -> None:
    """Write one batch of documents of a serving table (idempotent per batch id)."""
    write_once(conform(docs, table), f"{table_dir}/batch={batch_id}")


def _list_names(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def latest_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    """Last batch covered by the newest complete snapshot of a serving table, or None."""
    done = [int(n.split("=", 1)[1]) for n in _list_names(spark, f"{table_dir}.snapshots")
            if n.startswith("upto=") and path_exists(spark, f"{table_dir}.snapshots/{n}/_SUCCESS")]
    return max(done) if done else None


def _log_since_snapshot(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """Write log of a serving table: the newest snapshot plus the batches after it."""
    spark.catalog.refreshByPath(table_dir)
    log = spark.read.parquet(table_dir)
    if upto is not None:
        log = log.where(F.col("batch") <= upto)
    snap = latest_snapshot(spark, table_dir)
    if snap is None:
        return log.drop("batch")
    base = spark.read.parquet(f"{table_dir}.snapshots/upto={snap}")
    return log.where(F.col("batch") > snap).drop("batch").unionByName(base)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current documents of a serving table: the latest version of each doc_id."""
    return current_documents(_log_since_snapshot(spark, table_dir))


def compact(spark: SparkSession, table_dir: str, upto: int) -> None:
    """Snapshot the current documents as of batch ``upto``; later reads start from it.

    Nothing is deleted: older batches stay in place and readers skip them by
    their batch number.
    """
    current = current_documents(_log_since_snapshot(spark, table_dir, upto))
    write_once(current, f"{table_dir}.snapshots/upto={upto}")


def reload_table(spark: SparkSession, docs: DataFrame, root: str, table: str,
                 catalog_name: str | None = None) -> DataFrame:
    """Drop a serving table if present and rebuild it from ``docs`` with its declared columns.

    The snapshot goes to a new folder below ``root``; the catalog table
    ``catalog_name`` (default ``serving_<table>``) is dropped and re-created on it,
    refreshed, and read back.
    """
    name = catalog_name or f"serving_{table}"
    snapshot = f"{root}/{table}/snapshot-{uuid.uuid4().hex}"
    conform(docs, table, with_meta=False).write.parquet(snapshot)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=snapshot, source="parquet")
    spark.catalog.refreshTable(name)
    return spark.table(name)
