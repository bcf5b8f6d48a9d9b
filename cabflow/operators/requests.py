"""Rider requests: search radius, hit limit and search probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cabflow.functions.radius import DEFAULT_HITS, DEFAULT_RADIUS_M, radius_metres


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; repeated requests are identical retries."""
    return requests.dropDuplicates(["request_id"])


def with_search_terms(requests: DataFrame) -> DataFrame:
    """Add radius_m (metres, null when unparseable) and hits (max_hits, default 3)."""
    return requests.withColumns({
        "radius_m": radius_metres("search_radius"),
        "hits": F.coalesce(F.col("max_hits"), F.lit(DEFAULT_HITS)).cast("int"),
    })


def search_probes(requests: DataFrame, default_radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Distinct requests with a pickup point, as probes of the many-point search."""
    terms = with_search_terms(distinct_requests(requests))
    return (terms.where(F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull())
            .select(F.col("request_id").alias("probe_id"),
                    F.col("pickup_latitude").alias("lat"), F.col("pickup_longitude").alias("lon"),
                    F.coalesce(F.col("radius_m"), F.lit(default_radius_m)).alias("radius_m"),
                    "hits", "requested_at"))


def candidate_points(docs: DataFrame, location: str = "pick_location") -> DataFrame:
    """Documents with a complete point, as candidates of the many-point search."""
    return (docs.where(F.col(f"{location}.lat").isNotNull() & F.col(f"{location}.lon").isNotNull())
            .select("doc_id", F.col(f"{location}.lat").alias("lat"),
                    F.col(f"{location}.lon").alias("lon")))
