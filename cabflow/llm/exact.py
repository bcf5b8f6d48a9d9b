"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256 digest.  A new batch is grouped
by digest and anti-joined with the index by a sort-merge join, which reads the index in
place, and what is new is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from cabflow.session import run_dir
from cabflow.sources.tables import read_table

#: Texts with more than this share of all rows are joined by broadcast; there are fewer than 1,000 of them.
LARGE_SHARE = 0.001


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """Create the digest index at ``path``, or open the one that is there; returns its table name.

    An existing index must be opened with the number of buckets that it was made with.
    """
    name = "text_digests_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def mark_copies(docs: DataFrame, index: str, buckets: int) -> DataFrame:
    """Decide which document of each text stays, and add the new texts to the index.

    ``docs`` has doc_id and text; other columns are not read.  Returns one row per row of
    ``docs``: doc_id, keep_id (the document that stays), group_size (rows of this batch with
    the same text), kept and text_sha256.  Of a text that is new to the index the largest
    doc_id stays; of one that it knows, none of this batch does.  A null text equals an empty
    one.  Null ids stay only where a text has no other.  Rows that repeat both id and text are
    one document, so they stay or go together.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256))
    rows = docs.select(F.col("doc_id").cast("bigint"), digest.alias("digest")).checkpoint()
    groups = (rows.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count(F.lit(1)).alias("group_size"))
              .repartition(buckets, "digest").checkpoint())
    known = spark.table(index)
    new = groups.join(known.hint("merge"), "digest", "left_anti").select("digest", F.col("newest").alias("keep_id"))
    new = new.checkpoint()
    old = groups.join(known.hint("merge"), "digest").select("digest", "group_size", "keep_id", F.lit(False).alias("new")).checkpoint()
    new.repartition(buckets, "digest").write.insertInto(index)
    found = groups.join(new, "digest").select("digest", "group_size", "keep_id", F.lit(True).alias("new")).unionByName(old)
    return attach(rows, found)


def attach(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join every row with its group, without gathering the rows of a large group in one task."""
    total = rows.count()
    large = F.col("group_size") > LARGE_SHARE * total
    groups = groups.checkpoint()
    few = F.broadcast(groups.where(large))
    joined = rows.join(few, "digest").unionByName(
        rows.join(few.select("digest"), "digest", "left_anti").join(groups.where(~large), "digest"))
    return joined.select("doc_id", "keep_id", "group_size", (F.col("new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def mark_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stays, found with a new index."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = open_index(spark, f"{run_dir(spark, 'text_digests', folder)}/index", buckets)
    return mark_copies(read_table(spark, folder, "documents"), index, buckets)
