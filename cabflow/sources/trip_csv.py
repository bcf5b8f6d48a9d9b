"""Historical trip CSV files.

``read_trip_csv`` reads header CSV files with the explicit 18-column text
schema (never inferred); typing happens afterwards with strict parsers so one
bad value nulls one field instead of failing the job.  ``read_lines`` reads the same
files line by line, for the lenient scan that reports bad lines by file and number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cabflow.schemas import RAW_TRIP_SCHEMA


def read_trip_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read header CSV trip files as 18 nullable text columns."""
    return (spark.read.schema(RAW_TRIP_SCHEMA)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", True)
            .csv(paths))


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files as file_name, line_no (from 1 in each file) and line.

    Lines end at a line feed; a carriage return before it stays in ``line``.  Files are
    read in blocks by many tasks.  A first, cheap pass counts the lines of each block, and
    a line's number is its place in the block plus the lines of the blocks before it.
    Both passes divide the files in the same way, since they read the same listing.
    """
    place = F.monotonically_increasing_id()
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line")).withColumn("_place", place)
    blocks = lines.groupBy("_path", "_block").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_block", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(blocks, ["_path", "_block"]).select("file_name", (F.col("_place") + F.col("_shift")).alias("line_no"), "line")
