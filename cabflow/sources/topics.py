"""Topic logs: reading envelopes and publishing messages.

Locally, and wherever no broker connector is installed, a topic log is a
folder of Parquet envelopes partitioned by topic.  With ``fmt='kafka'`` the
same calls use Spark's Kafka source and sink (options such as
``kafka.bootstrap.servers`` are passed through); that path needs the Kafka
connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession



def write_messages(messages: DataFrame, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Publish (topic, value) messages: one message per row."""
    out = messages.select("topic", "value")
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).save()
        return
    out.write.mode(mode).partitionBy("topic").format(fmt).options(**(options or {})).save(path)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Read published (topic, value) messages back."""
    if fmt == "kafka":
        raw = spark.read.format("kafka").options(**(options or {})).load()
        return raw.selectExpr("topic", "CAST(value AS STRING) AS value")
    return spark.read.format(fmt).options(**(options or {})).load(path).select("topic", "value")


def stream_envelopes(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A streaming frame of envelopes (topic, partition, offset, log_time, value) from Kafka.

    ``options`` are the Kafka source options, such as ``kafka.bootstrap.servers``
    and ``subscribe`` (``cars,users`` reads both input topics as one stream).
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.selectExpr("topic", "partition", "offset",
                          "CAST(timestamp AS TIMESTAMP_NTZ) AS log_time",
                          "CAST(value AS STRING) AS value")
