"""City planning over clean trips: demand forecasts, map tiles and travel times between cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cabflow.functions.geo import grid_cell
from cabflow.functions.time import epoch_micros

HOUR_MICROS = 3_600_000_000
WEEK_HOURS = 168
#: A week counts half as much in the forecast as one that is this many weeks newer.
HALF_LIFE_WEEKS = 4
#: Deepest level of map tiles; there a tile is one point, a millionth of a degree wide.
POINT_LEVEL = 20


def weekly_forecast(trips: DataFrame, start: str) -> DataFrame:
    """Expected and actual pickups per 0.01-degree cell and hour of the week from ``start``.

    ``trips``: pickup_datetime, pickup_latitude, pickup_longitude.  The forecast of an hour
    is the mean of the same hour in all full weeks before ``start``, newer weeks weighing
    more; hours without pickups count as 0.  With less than one full week, its hours are
    taken as they are.  Every cell with a pickup before ``start`` gets all 168 hours.
    """
    from_start = F.floor((epoch_micros("pickup_datetime") - epoch_micros(F.lit(start).cast("timestamp_ntz"))) / F.lit(HOUR_MICROS))
    hours = trips.select(grid_cell("pickup_latitude").alias("cell_y"), grid_cell("pickup_longitude").alias("cell_x"),
                         from_start.alias("h")).where(F.col("h") < WEEK_HOURS)
    # One row per cell and hour of the week and week; weights need the number of weeks, a single value.
    counts = (hours.groupBy("cell_y", "cell_x", F.pmod("h", F.lit(WEEK_HOURS)).cast("int").alias("hour"),
                            F.floor(F.col("h") / WEEK_HOURS).alias("week")).agg(F.count(F.lit(1)).alias("trips")))
    oldest = hours.agg(F.min("h")).scalar()
    weeks = F.greatest(F.floor(-oldest / F.lit(WEEK_HOURS)), F.lit(1))
    weight = F.pow(F.lit(0.5), (-F.col("week") - 1) / HALF_LIFE_WEEKS)
    q = 0.5 ** (1 / HALF_LIFE_WEEKS)
    all_weights = (1 - F.pow(F.lit(q), weeks)) / (1 - q)
    past = F.when((F.col("week") < 0) & (F.col("week") >= -weeks), F.col("trips") * weight).otherwise(0.0)
    per_hour = counts.groupBy("cell_y", "cell_x", "hour").agg(
        (F.sum(past) / F.first(all_weights)).alias("expected"),
        F.sum(F.when(F.col("week") == 0, F.col("trips")).otherwise(0)).alias("trips"),
        F.max(F.col("week") < 0).alias("known"))
    # At most 168 entries per cell.
    cells = (per_hour.groupBy("cell_y", "cell_x")
             .agg(F.map_from_entries(F.collect_list(F.struct("hour", F.struct("expected", "trips")))).alias("by_hour"),
                  F.max("known").alias("known")).where("known"))
    calendar = cells.select("cell_y", "cell_x", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("hour"))
    found = F.try_element_at("by_hour", F.col("hour"))
    time = F.timestamp_micros(epoch_micros(F.lit(start).cast("timestamp_ntz")) + F.col("hour") * F.lit(HOUR_MICROS))
    return calendar.select("cell_y", "cell_x", time.cast("timestamp_ntz").alias("hour_start"),
                           F.coalesce(found["expected"], F.lit(0.0)).alias("expected"),
                           F.coalesce(found["trips"], F.lit(0)).cast("bigint").alias("trips"))


def map_tiles(trips: DataFrame, limit: int) -> DataFrame:
    """Square tiles that split into quarters while they hold more than ``limit`` pickups.

    ``trips``: pickup_latitude, pickup_longitude, time_delta, all inside the service area.
    Every level is counted in one aggregation over the distinct points.  A tile is part of
    the map if its parent, the sum of it and its neighbours, is above the limit and it is not.
    """
    y = (F.round(F.col("pickup_latitude") * 1_000_000) - 40_000_000).cast("int")
    x = (F.round(F.col("pickup_longitude") * 1_000_000) + 74_000_000).cast("int")
    points = trips.groupBy(y.alias("y"), x.alias("x")).agg(F.count(F.lit(1)).alias("trips"), F.sum("time_delta").alias("minutes"))
    levels = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(POINT_LEVEL))))
    side = F.lit(POINT_LEVEL) - F.col("level")
    tiles = (levels.groupBy("level", F.call_function("shiftright", F.col("y"), side).alias("tile_y"),
                            F.call_function("shiftright", F.col("x"), side).alias("tile_x"))
             .agg(F.sum("trips").alias("trips"), F.sum("minutes").alias("minutes")))
    siblings = Window.partitionBy("level", F.shiftright("tile_y", 1), F.shiftright("tile_x", 1))
    return (tiles.withColumn("_parent", F.sum("trips").over(siblings))
            .where(((F.col("level") == 0) | (F.col("_parent") > limit)) & ((F.col("trips") <= limit) | (F.col("level") == POINT_LEVEL)))
            .select("level", "tile_y", "tile_x", "trips", (F.col("minutes") / F.col("trips")).alias("mean_minutes")))


def travel_minutes(flows: DataFrame, cell_y: int, cell_x: int, min_trips: int) -> DataFrame:
    """Least minutes from one cell to every cell that can be reached over the links between cells.

    ``flows``: from_y, from_x, to_y, to_x, trips, mean_minutes.  Flows of at least
    ``min_trips`` between two different cells are one-way links.  Each step follows the links
    of the cells that got a shorter time in the last one, until none did.
    """
    def cell(y, x):
        return F.struct(y.cast("int").alias("y"), x.cast("int").alias("x"))
    links = flows.where(F.col("trips") >= min_trips).select(
        cell(F.col("from_y"), F.col("from_x")).alias("cell"), cell(F.col("to_y"), F.col("to_x")).alias("to"),
        F.col("mean_minutes").alias("link")).where("cell != to").checkpoint()
    home = cell(F.lit(cell_y), F.lit(cell_x))
    times = flows.sparkSession.range(1).select(home.alias("cell"), F.lit(0.0).alias("minutes"), F.lit(True).alias("shorter"))
    while not times.where("shorter").isEmpty():
        reached = (times.where("shorter").join(links, "cell").groupBy(F.col("to").alias("cell"))
                   .agg(F.min(F.col("minutes") + F.col("link")).alias("new")))
        times = times.drop("shorter").join(reached, "cell", "full").select(
            "cell", F.least("minutes", "new").alias("minutes"),
            F.coalesce(F.col("new") < F.col("minutes"), F.col("minutes").isNull()).alias("shorter")).checkpoint()
    direct = links.where(F.col("cell") == home).select(F.col("to").alias("cell"), F.col("link").alias("direct_minutes"))
    return times.join(direct, "cell", "left").select(F.col("cell.y").alias("cell_y"), F.col("cell.x").alias("cell_x"),
                                                     "minutes", "direct_minutes")
