"""Named Parquet tables in a folder: trip_history, history_lines, topic_messages, ..."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def trip_history(spark: SparkSession, folder: str) -> DataFrame:
    """Raw historical trip rows: 18 nullable text columns."""
    return read_table(spark, folder, "trip_history")


def history_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of trip CSV files: file_name, line_no, line."""
    return read_table(spark, folder, "history_lines")


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Trip event envelopes: topic, partition, offset, log_time, value."""
    return read_table(spark, folder, "topic_messages")


def trip_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write log of the geo serving tables."""
    return read_table(spark, folder, "trip_documents")


def ride_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Rider requests."""
    return read_table(spark, folder, "ride_requests")
