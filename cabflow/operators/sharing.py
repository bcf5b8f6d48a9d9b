"""Shared rides: for each request, the best other request close in time, start and goal.

Requests are joined by equality on a time slot, a pickup cell and a drop-off cell.  The
search starts with small cells, where a partner found settles a request for good, and
only the others go on to larger ones.  The first cells are small where requests are dense.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cabflow.functions.geo import METRES_PER_DEGREE, MILE_M, haversine_m
from cabflow.functions.time import epoch_micros
from cabflow.operators.search import cell_of, covering_cells

#: Most seconds between two requests that share a car, and most metres between their starts and their goals.
MAX_WAIT_S = 30 * 60
MAX_DETOUR_M = MILE_M
#: How much larger the cells of each further level are, and how many levels there may be.
LEVEL_FACTOR, LEVELS = 4, 6
#: Requests that may share a slot and cells on average at the first level.
CROWD = 2

CELLS = ["slot", "start_y", "start_x", "goal_y", "goal_x"]


def _own_cells(level_m: float, wait_s: float) -> dict[str, Column]:
    start_y, start_x = cell_of("start_lat", "start_lon", 2 * level_m / METRES_PER_DEGREE)
    goal_y, goal_x = cell_of("goal_lat", "goal_lon", 2 * level_m / METRES_PER_DEGREE)
    slot = F.floor(F.col("at") / F.lit(int(2 * wait_s * 1e6)))
    return dict(zip(CELLS, (slot, start_y, start_x, goal_y, goal_x)))


def _all_cells(requests: DataFrame, level_m: float, wait_s: float) -> DataFrame:
    """Each request once for every slot and pair of cells in which a partner may lie."""
    wait = int(wait_s * 1e6)
    out = requests.withColumn("slot", F.explode(F.sequence(
        F.floor((F.col("at") - wait) / F.lit(2 * wait)), F.floor((F.col("at") + wait) / F.lit(2 * wait)))))
    for end in ("start", "goal"):
        out = covering_cells(out.withColumns({"lat": F.col(f"{end}_lat"), "lon": F.col(f"{end}_lon"), "radius_m": F.lit(level_m)}),
                             level_m, 2 * level_m / METRES_PER_DEGREE)
        out = out.withColumnsRenamed({"cy": f"{end}_y", "cx": f"{end}_x"}).drop("lat", "lon", "radius_m", "search_m")
    return out


def best_partners(requests: DataFrame, wait_s: float = MAX_WAIT_S, detour_m: float = MAX_DETOUR_M) -> DataFrame:
    """The request to share a car with, for every request that has one.

    ``requests``: request_id (unique), requested_at and the four coordinates, all non-null.
    Returns request_id, partner_id, pickup_m, dropoff_m: the partner with the smallest sum of
    both distances, ties by partner_id.
    """
    requests = requests.select(
        "request_id", epoch_micros("requested_at").alias("at"), F.col("pickup_latitude").alias("start_lat"),
        F.col("pickup_longitude").alias("start_lon"), F.col("dropoff_latitude").alias("goal_lat"),
        F.col("dropoff_longitude").alias("goal_lon")).checkpoint()
    levels = [detour_m / LEVEL_FACTOR ** k for k in range(LEVELS)]
    used = requests.agg(F.count(F.lit(1)), *[F.approx_count_distinct(F.struct(*_own_cells(m, wait_s).values())) for m in levels]).first()
    first = next((k for k in range(LEVELS) if used[0] <= CROWD * used[k + 1]), LEVELS - 1)
    remaining, results = requests, []
    for level in reversed(levels[:first + 1]):
        own = requests.withColumns(_own_cells(level, wait_s))
        other = own.select(*CELLS, F.col("request_id").alias("partner_id"),
                           *[F.col(c).alias(f"other_{c}") for c in requests.columns if c != "request_id"])
        start = haversine_m("start_lat", "start_lon", "other_start_lat", "other_start_lon")
        goal = haversine_m("goal_lat", "goal_lon", "other_goal_lat", "other_goal_lon")
        pairs = (_all_cells(remaining, level, wait_s).join(other, CELLS)
                 .where((F.col("request_id") != F.col("partner_id")) & (F.abs(F.col("at") - F.col("other_at")) <= int(wait_s * 1e6)))
                 .select("request_id", "partner_id", start.alias("pickup_m"), goal.alias("dropoff_m"))
                 .where((F.col("pickup_m") <= level) & (F.col("dropoff_m") <= level)))
        best = F.min(F.struct((F.col("pickup_m") + F.col("dropoff_m")).alias("sum"), "partner_id", "pickup_m", "dropoff_m"))
        found = pairs.groupBy("request_id").agg(best.alias("b")).select("request_id", "b.*").checkpoint()
        # A sum beyond the level may be beaten by a partner who is far at one end only.
        final = found if level == detour_m else found.where(F.col("sum") <= level)
        results.append(final.drop("sum"))
        remaining = remaining.join(final.select("request_id"), "request_id", "left_anti").checkpoint()
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
