"""Jobs over the historical trip table: typing, cleaning and dashboard summaries.

Each job reads ``trip_history`` from ``folder``.  Typing is a pure projection
and cleaning a filter, so the Parquet scan reads only the columns a job uses,
and every summary is a single map-side-combined aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cabflow.functions.geo import haversine_m
from cabflow.operators import city, explore
from cabflow.operators.csv_lines import classify_lines
from cabflow.operators.trips import (clean_trips, cleaning_funnel, repeated_rows,
                                     type_trips, typed_columns)
from cabflow.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from cabflow.session import run_dir
from cabflow.sources.tables import history_lines, trip_history


def typed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip_history row typed (lazy; no table written)."""
    return type_trips(trip_history(spark, folder))


def typed_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Type every raw trip row and publish the typed rows as a Parquet table.

    Returns the published table.  Downstream consumers can read it with
    predicate pushdown on typed columns, which the raw text does not allow.
    """
    out = f"{run_dir(spark, 'typed_history', folder)}/trips"
    typed_trips(spark, folder).write.parquet(out)
    return spark.read.schema(TRIP_SCHEMA).parquet(out)


def clean_history(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Clean trips with their feature columns (plus ``keep`` typed columns)."""
    return clean_trips(typed_trips(spark, folder), keep=keep)


def clean_history_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The batch cleaning rules applied to historical trips: the model's feature table."""
    return clean_history(spark, folder)


def history_cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each cleaning stage, to validate raw files."""
    return cleaning_funnel(typed_trips(spark, folder))


def repeated_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows stored more than once, exactly as text, with their copy count."""
    return repeated_rows(trip_history(spark, folder).select(*TRIP_COLUMNS))


def history_trips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily clean trips, passengers and mean minutes."""
    return explore.trips_per_day(clean_history(spark, folder, keep=["pickup_datetime"]))


def location_density(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per 0.01-degree cell for pickup and drop-off points."""
    return explore.location_density(clean_history(spark, folder))


def distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """All typed rows per half-mile bucket of stated distance."""
    hist = explore.value_histogram(typed_trips(spark, folder), explore.half_mile_bucket())
    return hist.withColumnRenamed("bucket", "bucket_start")


def passenger_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """All typed rows per passenger count, missing counts apart."""
    hist = explore.value_histogram(typed_trips(spark, folder), F.col("passenger_count"))
    return hist.withColumnRenamed("bucket", "passenger_count")


def duration_stats_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count, minimum, mean and maximum clean trip minutes per pickup hour."""
    return explore.minutes_by_hour(clean_history(spark, folder))


def stats_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vendor trips, distances and totals over all typed rows."""
    return explore.vendor_stats(typed_trips(spark, folder))


def hour_of_week_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips and mean minutes per weekday and pickup hour."""
    return explore.hour_of_week(clean_history(spark, folder, keep=["pickup_datetime"]))


def od_cell_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per pickup-cell and drop-off-cell pair."""
    return explore.od_cell_flows(clean_history(spark, folder))


def top_pickup_cells(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The twenty busiest pickup cells of clean trips."""
    return explore.top_cells(clean_history(spark, folder), n)


def duration_percentiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of clean trip minutes per hour."""
    return explore.minute_percentiles_by_hour(clean_history(spark, folder))


def distinct_pickup_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct 0.001-degree pickup cells per month."""
    return explore.distinct_cells_per_month(clean_history(spark, folder, keep=["pickup_datetime"]))


def trip_arc_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Stated distance next to the great-circle distance of every located trip."""
    coords = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    located = typed_columns(typed_trips(spark, folder), coords + ["trip_distance"]).dropna(subset=coords)
    return located.select(*coords, "trip_distance",
                          haversine_m("pickup_latitude", "pickup_longitude",
                                      "dropoff_latitude", "dropoff_longitude").alias("arc_m"))


def r2_hour_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """R-squared of the hour-mean predictor over clean trips.

    Per-hour means form a table of at most 24 rows, broadcast back to the trips;
    no trip is ever gathered by key.
    """
    clean = clean_history(spark, folder).select("pick_up_hour", "time_delta")
    hours = clean.groupBy("pick_up_hour").agg(F.count(F.lit(1)).alias("n"),
                                              F.sum("time_delta").alias("s"))
    overall = F.sum("s").over(Window.partitionBy()) / F.sum("n").over(Window.partitionBy())
    hours = hours.select("pick_up_hour", (F.col("s") / F.col("n")).alias("hour_mean"),
                         overall.alias("overall_mean"))
    scored = clean.join(F.broadcast(hours), "pick_up_hour")
    sse = F.sum(F.pow(F.col("time_delta") - F.col("hour_mean"), 2))
    sst = F.sum(F.pow(F.col("time_delta") - F.col("overall_mean"), 2))
    return scored.agg(F.count(F.lit(1)).alias("trips"),
                      F.when(sst > 0, 1 - sse / sst).alias("r2"))


def ingest_lines(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Type raw CSV lines and write two tables below ``out``.

    The typed rows are the table ``lines/status=ok``; the rejected lines, with their reason
    and raw text, are the table ``quarantine``.  Both keep file_name and line_no.  Returns both.
    """
    spark = lines.sparkSession
    # One pass parses all lines; only the few rejected ones are copied to their own table.
    classify_lines(lines).write.partitionBy("status").parquet(f"{out}/lines")
    found = spark.read.parquet(f"{out}/lines")
    (found.where(F.col("status") == "quarantined").select("file_name", "line_no", "reason", "line")
     .write.parquet(f"{out}/quarantine"))
    trips = found.where(F.col("status") == "ok").select("file_name", "line_no", *TRIP_COLUMNS)
    return trips, spark.read.parquet(f"{out}/quarantine")


def history_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient scan of raw trip CSV lines with the explicit trip schema.

    Typed rows and quarantined lines go to a table each.  Returns every classified line:
    file_name, line_no, status, reason and the typed columns.
    """
    trips, bad = ingest_lines(history_lines(spark, folder), run_dir(spark, "history_csv_ingest", folder))
    trips = trips.withColumns({"status": F.lit("ok"), "reason": F.lit(None).cast("string")})
    bad = bad.withColumn("status", F.lit("quarantined"))
    return trips.unionByName(bad.drop("line"), allowMissingColumns=True).select(
        "file_name", "line_no", "status", "reason", *TRIP_COLUMNS)


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV lines the lenient trip scan rejects, with file, line number and reason."""
    classified = classify_lines(history_lines(spark, folder))
    return (classified.where(F.col("status") == "quarantined")
            .select("file_name", "line_no", "reason", "line"))


def fare_stats_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Money per payment type over all typed rows, with spellings of one code merged."""
    return explore.fare_stats(typed_trips(spark, folder))


def forecast_cell_demand(spark: SparkSession, folder: str, start: str = "2013-06-24 00:00:00") -> DataFrame:
    """Expected pickups per cell and hour of the week from ``start``, beside those that occurred."""
    return city.weekly_forecast(clean_history(spark, folder, keep=["pickup_datetime"]), start)


def adaptive_map_tiles(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """Map of clean pickups in square tiles that split only where they hold more than ``limit``."""
    return city.map_tiles(clean_history(spark, folder), limit)


def travel_minutes_from_point(spark: SparkSession, folder: str, lat: float = 40.74861, lon: float = -73.98441,
                              min_trips: int = 5) -> DataFrame:
    """Minutes from the cell of one point to every other cell, chaining the mean times of taxi trips."""
    def cell(x: float) -> int:
        return math.floor(round(x * 1_000_000) / 10_000)
    return city.travel_minutes(od_cell_flows(spark, folder), cell(lat), cell(lon), min_trips)
