"""Dashboard tables: counts and statistics by time, grid cell and value bucket.

Every table is one ``groupBy`` whose aggregates combine map-side, so a hot key
(the taxi stand cell, the busiest vendor) is pre-aggregated in each task before
the shuffle and never arrives whole at one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cabflow.functions.geo import grid_cell


def with_cells(df: DataFrame, lat: str, lon: str, y: str = "cell_y", x: str = "cell_x",
               cells_per_degree: int = 100) -> DataFrame:
    """Add integer grid cells (0.01 degree by default) of a point."""
    return df.withColumns({y: grid_cell(lat, cells_per_degree), x: grid_cell(lon, cells_per_degree)})


def trips_per_day(clean: DataFrame) -> DataFrame:
    """Trips, passengers and mean minutes per pickup date (needs pickup_datetime)."""
    return (clean.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("passenger_count").cast("bigint").alias("passengers"),
                 F.avg("time_delta").alias("mean_minutes")))


def location_density(clean: DataFrame) -> DataFrame:
    """Trips and mean minutes per 0.01-degree cell, for pickup and for drop-off points."""
    points = F.explode(F.array(
        F.struct(F.lit("pickup").alias("point"), F.col("pickup_latitude").alias("lat"),
                 F.col("pickup_longitude").alias("lon")),
        F.struct(F.lit("dropoff").alias("point"), F.col("dropoff_latitude").alias("lat"),
                 F.col("dropoff_longitude").alias("lon"))))
    exploded = clean.select(points.alias("p"), "time_delta").select("p.*", "time_delta")
    return (with_cells(exploded, "lat", "lon")
            .groupBy("point", "cell_y", "cell_x")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("time_delta").alias("mean_minutes")))


def od_cell_flows(clean: DataFrame) -> DataFrame:
    """Trips and mean minutes per pair of pickup cell and drop-off cell."""
    cells = clean.select(grid_cell("pickup_latitude").alias("from_y"),
                         grid_cell("pickup_longitude").alias("from_x"),
                         grid_cell("dropoff_latitude").alias("to_y"),
                         grid_cell("dropoff_longitude").alias("to_x"), "time_delta")
    return (cells.groupBy("from_y", "from_x", "to_y", "to_x")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("time_delta").alias("mean_minutes")))


def top_cells(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest pickup cells, ranked by trips, ties by cell_y then cell_x.

    The limit is taken per partition before the final merge
    (TakeOrderedAndProject), so only ``n`` rows per task reach the last step.
    """
    counts = (with_cells(clean, "pickup_latitude", "pickup_longitude")
              .groupBy("cell_y", "cell_x").agg(F.count(F.lit(1)).alias("trips")))
    top = counts.orderBy(F.desc("trips"), "cell_y", "cell_x").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("trips"), "cell_y", "cell_x"))
    return top.select(rank.cast("int").alias("rank"), "cell_y", "cell_x", "trips")


def minutes_by_hour(clean: DataFrame) -> DataFrame:
    """Count, minimum, mean and maximum minutes per pickup hour."""
    return (clean.groupBy("pick_up_hour")
            .agg(F.count(F.lit(1)).alias("trips"), F.min("time_delta").alias("min_minutes"),
                 F.avg("time_delta").alias("mean_minutes"), F.max("time_delta").alias("max_minutes")))


def minute_percentiles_by_hour(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of minutes per hour (rank error 1/accuracy)."""
    return (clean.groupBy("pick_up_hour")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.percentile_approx("time_delta", [0.5, 0.9], accuracy).alias("p"))
            .select("pick_up_hour", "trips", F.col("p")[0].alias("p50_minutes"),
                    F.col("p")[1].alias("p90_minutes")))


def hour_of_week(clean: DataFrame) -> DataFrame:
    """Trips and mean minutes per weekday (1 Monday .. 7 Sunday) and pickup hour."""
    weekday = ((F.dayofweek("pickup_datetime") + 5) % 7 + 1).cast("int")
    return (clean.groupBy(weekday.alias("weekday"), "pick_up_hour")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("time_delta").alias("mean_minutes")))


def distinct_cells_per_month(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct 0.001-degree pickup cells per month, from mergeable sketches."""
    cell = F.struct(grid_cell("pickup_latitude", 1000), grid_cell("pickup_longitude", 1000))
    return (clean.groupBy(F.trunc(F.to_date("pickup_datetime"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct(cell, relative_sd).alias("cells")))


def value_histogram(df: DataFrame, bucket) -> DataFrame:
    """Rows per bucket value (null bucket included)."""
    return df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("trips"))


def half_mile_bucket(distance: str = "trip_distance"):
    """0.5 * floor(round(distance * 100) / 50): half-mile buckets on whole cents of a mile."""
    return F.floor(F.round(F.col(distance) * 100) / 50) * 0.5


def vendor_stats(typed: DataFrame) -> DataFrame:
    """Trips, trips with a distance, mean distance and mean total per normalised vendor."""
    vendor = F.upper(F.col("vendor_id"))
    return (typed.groupBy(vendor.alias("vendor"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count("trip_distance").alias("with_distance"),
                 F.avg("trip_distance").alias("mean_distance"),
                 F.avg(F.col("total_amount").cast("double")).alias("mean_total")))


#: Spellings of payment types that name the same code (upper-cased text to code).
PAYMENT_SPELLINGS = {"CASH": "CSH", "CREDIT": "CRD"}


def payment_code(c: str = "payment_type"):
    """Payment type upper-cased, with spelled-out names mapped to their codes."""
    up = F.upper(F.col(c))
    mapping = F.create_map(*[F.lit(x) for kv in PAYMENT_SPELLINGS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, up), up)


def fare_stats(typed: DataFrame) -> DataFrame:
    """Trips, mean fare, mean tip and tip share of the total per payment code."""
    fare = F.col("fare_amount").cast("double")
    tip = F.col("tip_amount").cast("double")
    total = F.col("total_amount").cast("double")
    return (typed.groupBy(payment_code().alias("payment"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(fare).alias("mean_fare"),
                 F.avg(tip).alias("mean_tip"),
                 F.try_divide(F.sum(F.when(total.isNotNull(), tip)), F.sum(F.when(tip.isNotNull(), total))).alias("tip_share")))
