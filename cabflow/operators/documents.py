"""Geo documents of the serving tables: resolving the write log and shaping documents.

A serving table is kept as an append-only write log: every write carries a
``version`` and the current table is the latest version of each document.
Resolution is an aggregation with ``max_by``, which combines map-side, so a
document rewritten many times never gathers its history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cabflow.functions.time import epoch_millis
from cabflow.schemas import DOCUMENT_SCHEMA, PREDICTION_FIELDS, SERVING_TABLE_COLUMNS

DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields]


def current_documents(log: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Latest version of each document of a write log, all columns as written.

    Documents are keyed by (topic, doc_id): each topic is its own serving table,
    and keeping the topic in the key lets a filter on the topic reach the scan.
    Identical repeated writes collapse; writes with equal id and version are
    identical by contract, so there are no ties.
    """
    key = key or ["topic", "doc_id"]
    others = [c for c in log.columns if c not in key]
    latest = F.max_by(F.struct(*others), "version")
    return log.groupBy(*key).agg(latest.alias("d")).select(*key, "d.*").select(*log.columns)


def point(lat: Column | str, lon: Column | str) -> Column:
    """A geo point {lat, lon}; null when either coordinate is null."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.struct(lat.cast("double").alias("lat"), lon.cast("double").alias("lon")))


def doc_type(topic: Column | str) -> Column:
    """Document type: the table name without its last letter (``stream_cars`` -> ``stream_car``)."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.substring(t, F.lit(1), F.length(t) - 1)


def trip_documents_from_events(events: DataFrame) -> DataFrame:
    """Geo documents from clean trip events.

    Expects target_topic, partition, offset, log_time, timestamp, trip_distance and the
    four coordinates.  The id is ``table:partition:offset`` of the source message, so a
    replayed message rewrites the same document, and the version is its log time in
    epoch milliseconds.
    """
    topic = F.col("target_topic")
    return events.select(
        topic.alias("topic"),
        F.concat_ws(":", topic, F.col("partition").cast("string"), F.col("offset").cast("string")).alias("doc_id"),
        epoch_millis("log_time").alias("version"),
        doc_type(topic).alias("doc_type"),
        point("pickup_latitude", "pickup_longitude").alias("pick_location"),
        point("dropoff_latitude", "dropoff_longitude").alias("drop_location"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.lit(None).cast("int").alias("seat_available"),
        F.lit(None).cast("string").alias("user_name"),
    )


def conform(docs: DataFrame, table: str, with_meta: bool = True) -> DataFrame:
    """Give documents exactly the declared columns and types of a serving table."""
    fields = {f.name: f.dataType for f in [*DOCUMENT_SCHEMA.fields, *PREDICTION_FIELDS]}
    cols = (["topic"] if with_meta else []) + SERVING_TABLE_COLUMNS[table] + (["version"] if with_meta else [])
    return docs.select(*[(F.col(c) if c in docs.columns else F.lit(None)).cast(fields[c]).alias(c)
                         for c in cols])


def revisions(log: DataFrame) -> DataFrame:
    """Documents written in more than one version, with first and last distance.

    Identical repeated writes count once.  ``changed`` compares the first and last
    distance null-safely: a null and a number differ, two nulls are equal.
    """
    versions = (log.groupBy("doc_id", "version")
                .agg(F.first("trip_distance", ignorenulls=False).alias("trip_distance")))
    first = F.min_by(F.struct("trip_distance"), "version")["trip_distance"]
    last = F.max_by(F.struct("trip_distance"), "version")["trip_distance"]
    per_doc = (versions.groupBy("doc_id")
               .agg(F.count(F.lit(1)).alias("versions"), F.min("version").alias("first_version"),
                    F.max("version").alias("last_version"), first.alias("first_distance"),
                    last.alias("last_distance")))
    return (per_doc.where(F.col("versions") >= 2)
            .withColumn("changed", ~F.col("first_distance").eqNullSafe(F.col("last_distance"))))
