"""Jobs over the geo serving tables, resolved from their write log ``trip_documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cabflow.functions.geo import MILE_M, equirectangular_m, haversine_m
from cabflow.operators import documents as D
from cabflow.operators.arrange import file_extents, write_by_place
from cabflow.operators.explore import with_cells
from cabflow.operators.requests import distinct_requests
from cabflow.operators.search import nearest_k, within_radius
from cabflow.session import job_dir, run_dir, table_path
from cabflow.sources import serving
from cabflow.sources.tables import ride_requests, trip_documents

#: The sample search: centre, radius (10 miles) and number of hits.
SAMPLE_LAT = 40.74861
SAMPLE_LON = -73.98441
SAMPLE_RADIUS_M = 10 * MILE_M
SAMPLE_HITS = 3
#: Relative distance error accepted by the approximate radius filter.
SLOPPY_ERROR = 0.005


def hour_start(c: str):
    """Timestamp truncated to the hour, kept zone-free."""
    col = F.col(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                                F.lit(0), F.lit(0))


def current(spark: SparkSession, folder: str, topic: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Current documents of the write log, optionally of one serving table.

    With ``columns``, documents have only these besides topic, doc_id and version, and only they are shuffled.
    The log is refreshed first, so writes that landed since it was last read are seen.
    """
    spark.catalog.refreshByPath(table_path(folder, "trip_documents"))
    log = trip_documents(spark, folder)
    docs = D.current_documents(log if columns is None else log.select("topic", "doc_id", "version", *columns))
    return docs.where(F.col("topic") == topic) if topic else docs


def current_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every document id in the write log."""
    return current(spark, folder)


def document_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written in several versions, with how their distance changed."""
    return D.revisions(trip_documents(spark, folder))


def reload_serving_table(spark: SparkSession, folder: str, topic: str = "stream_cars") -> DataFrame:
    """Drop and rebuild one serving table from the write log's current documents."""
    docs = current(spark, folder, topic)
    return serving.reload_table(spark, docs, job_dir(spark, "serving_reload", folder), topic)


def radius_filter_documents(spark: SparkSession, folder: str, topic: str = "stream_cars",
                            lat: float = SAMPLE_LAT, lon: float = SAMPLE_LON,
                            radius_m: float = SAMPLE_RADIUS_M) -> DataFrame:
    """Current documents of a table within a radius of a point, with their distance."""
    found = within_radius(current(spark, folder, topic), lat, lon, radius_m)
    return found.select("doc_id", "timestamp", "distance_m")


def radius_search_cars(spark: SparkSession, folder: str, topic: str = "stream_cars",
                       lat: float = SAMPLE_LAT, lon: float = SAMPLE_LON,
                       radius_m: float = SAMPLE_RADIUS_M, hits: int = SAMPLE_HITS) -> DataFrame:
    """The sample search: the nearest documents within the radius and the total match count.

    The serving table is refreshed before it is searched.
    """
    docs = current(spark, folder, topic)
    return nearest_k(within_radius(docs, lat, lon, radius_m), hits)


def radius_match_count(spark: SparkSession, folder: str, lat: float = SAMPLE_LAT,
                       lon: float = SAMPLE_LON, radius_m: float = SAMPLE_RADIUS_M) -> DataFrame:
    """Current documents within the sample radius, per serving table (0 when none)."""
    d = haversine_m(F.lit(lat), F.lit(lon), F.col("pick_location.lat"), F.col("pick_location.lon"))
    return (current(spark, folder).groupBy("topic")
            .agg(F.count_if(F.coalesce(d <= radius_m, F.lit(False))).alias("matches")))


def radius_search_sloppy(spark: SparkSession, folder: str, topic: str = "stream_cars",
                         lat: float = SAMPLE_LAT, lon: float = SAMPLE_LON,
                         radius_m: float = SAMPLE_RADIUS_M) -> DataFrame:
    """Approximate radius filter with a planar distance (error well under 0.5% here)."""
    found = within_radius(current(spark, folder, topic), lat, lon, radius_m,
                          distance=equirectangular_m, slack=SLOPPY_ERROR)
    return found.select("doc_id", "distance_m")


def radius_search_time_window(spark: SparkSession, folder: str, topic: str = "stream_cars",
                              lat: float = SAMPLE_LAT, lon: float = SAMPLE_LON,
                              radius_m: float = SAMPLE_RADIUS_M,
                              start: str = "2016-10-02 00:00:00",
                              end: str = "2016-10-03 00:00:00") -> DataFrame:
    """Current documents within the radius whose event time lies in [start, end)."""
    docs = current(spark, folder, topic)
    in_window = ((F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
                 & (F.col("timestamp") < F.lit(end).cast("timestamp_ntz")))
    return within_radius(docs.where(in_window), lat, lon, radius_m).select("doc_id", "timestamp", "distance_m")


def document_density(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents and mean distance per table and 0.01-degree pickup cell."""
    docs = with_cells(current(spark, folder), "pick_location.lat", "pick_location.lon")
    return (docs.groupBy("topic", "cell_y", "cell_x")
            .agg(F.count(F.lit(1)).alias("documents"), F.avg("trip_distance").alias("mean_distance")))


def document_activity_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents per table and hour of event time, and how many have a drop-off."""
    has_drop = (F.col("drop_location").isNotNull() & F.col("drop_location.lat").isNotNull()
                & F.col("drop_location.lon").isNotNull())
    return (current(spark, folder).groupBy("topic", hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("documents"), F.count_if(has_drop).alias("with_drop")))


def cell_supply_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Rider requests next to current cars per 0.01-degree pickup cell.

    Both sides are tagged and unioned, then aggregated once: one shuffle, no join.
    """
    req = distinct_requests(ride_requests(spark, folder))
    req = req.where(F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull())
    demand = with_cells(req, "pickup_latitude", "pickup_longitude").select(
        "cell_y", "cell_x", F.lit(1).alias("r"), F.lit(0).alias("c"))
    cars = with_cells(current(spark, folder, "stream_cars"), "pick_location.lat", "pick_location.lon")
    supply = cars.where(F.col("cell_y").isNotNull() & F.col("cell_x").isNotNull()).select(
        "cell_y", "cell_x", F.lit(0).alias("r"), F.lit(1).alias("c"))
    return (demand.unionByName(supply).groupBy("cell_y", "cell_x")
            .agg(F.sum("r").cast("bigint").alias("requests"), F.sum("c").cast("bigint").alias("cars")))


def arrange_documents_by_place(spark: SparkSession, folder: str, topic: str = "stream_cars", files: int = 64) -> DataFrame:
    """Write one serving table's current documents to files of neighbouring documents; returns each file's extent.

    ``operators.arrange.search_arranged`` then searches the table through these extents.
    """
    out = run_dir(spark, "arrange_documents", folder)
    docs = D.conform(current(spark, folder, topic), topic, with_meta=False)
    docs.write.parquet(f"{out}/current")
    write_by_place(spark.read.parquet(f"{out}/current"), out, files)
    extents = file_extents(spark, out)
    extents.write.parquet(f"{out}/extents")
    return spark.read.parquet(f"{out}/extents")
