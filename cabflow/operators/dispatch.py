"""Fleet dispatch: at most one car per request and one request per car, nearest pairs first.

Requests at one point with one radius are a group, and so are cars at one point, so a
busy stand is handled as two rows and not as all pairs between them.  Each group of
requests asks its nearest groups of cars for as many cars as it needs.  Cars go to the
nearest who ask, and who is refused asks further away.  A group of cars only ever gives
up a request for a nearer one, so the outcome is the same as taking all pairs in order of
distance.  Groups that run out of known cars search again among those that would take them.

Most pairs are settled before that, block by block of the map: a pair is certain if nothing
outside its block can be nearer to either side.  Only what is left asks and is refused.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cabflow.functions.geo import EARTH_RADIUS_M, haversine_m
from cabflow.operators.numbering import numbered
from cabflow.operators.search import SLACK_M, search_by_levels

#: Groups of cars that a group of requests gets to know in its first search; four times as many in each further one.
NEIGHBOURS = 8
#: Groups that a block holds on average in the first pass.
BLOCK_GROUPS = 64
#: Groups, and distances between them, that a block has at most; what fuller blocks hold asks and is refused.
MOST_GROUPS, MOST_DISTANCES = 1 << 17, 1 << 22
#: Passes over blocks, each twice as wide and high as those before.
BLOCK_PASSES = 8
#: Pairs looked at in a block: so many for each group of requests, and so many at least.
BLOCK_PAIRS, LEAST_PAIRS = 16, 1 << 16
FLOW_SCHEMA = "lat double, lon double, radius_m double, car_lat double, car_lon double, n long"


def _certain_flows(far: np.ndarray, radius: np.ndarray, wanted: np.ndarray, cars: np.ndarray,
                   asking_edge: np.ndarray, car_edge: np.ndarray) -> list[tuple[int, int, int]]:
    """Take pairs of a block nearest first, as long as nothing outside it can matter; lowers ``wanted`` and ``cars``.

    ``far`` has the distance of each request group (row) and car group (column).  Up to its
    edge, a group's nearest partners are all known.  Beyond, it may be taken or not, and so
    may everybody who would get it.
    """
    few = min(far.size, max(BLOCK_PAIRS * len(radius), LEAST_PAIRS)) - 1
    reach = np.partition(far, few, axis=None)[few]
    near = np.flatnonzero((far <= np.minimum(reach, radius[:, None] + SLACK_M)).ravel())
    near = near[np.argsort(far.ravel()[near], kind="stable")]
    sure, car_sure = np.minimum(asking_edge, radius - SLACK_M).tolist(), car_edge.tolist()
    left, free, flows = wanted.tolist(), cars.tolist(), []
    for r, c, d in zip((near // far.shape[1]).tolist(), (near % far.shape[1]).tolist(), far.ravel()[near].tolist()):
        if left[r] and free[c]:
            if d <= sure[r] and d <= car_sure[c]:
                n = min(left[r], free[c])
                left[r], free[c] = left[r] - n, free[c] - n
                flows.append((r, c, n))
            else:
                sure[r], car_sure[c] = min(sure[r], d), min(car_sure[c], d)
    wanted[:], cars[:] = left, free
    return flows


def _settle_block(size: float, shift: float):
    """For blocks ``size`` radians wide: flows that are certain, and the requests and cars that are left."""
    def settle(rows: pa.Table) -> pa.Table:
        lat, lon, radius, car_lat, car_lon, n = (rows.column(c).to_numpy() for c in ("lat", "lon", "radius_m", "car_lat", "car_lon", "n"))
        asking = ~np.isnan(radius)
        if asking.all() or not asking.any():
            return rows.select(["lat", "lon", "radius_m", "car_lat", "car_lon", "n"])
        up, along = rows.column("up").to_numpy(), rows.column("along").to_numpy()
        inside = np.mod(up / size + shift, 1) * size
        beside = np.mod(along / size + shift, 1) * size
        # A block ends where longitudes start again.
        beside = np.minimum.reduce([beside, size - beside, np.pi - np.abs(along), np.full(len(up), np.pi / 2)])
        edge = EARTH_RADIUS_M * np.minimum(np.minimum(inside, size - inside), np.arcsin(np.cos(up) * np.sin(np.maximum(beside, 0)))) - SLACK_M
        a, b, x, y = up[asking][:, None], up[~asking], along[asking][:, None], along[~asking]
        h = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin((y - x) / 2) ** 2
        wanted, cars = n[asking].copy(), n[~asking].copy()
        flows = _certain_flows(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1))), radius[asking], wanted, cars, edge[asking], edge[~asking])
        r, c, taken = np.array(flows, np.int64).reshape(-1, 3).T
        r, c = np.flatnonzero(asking)[r], np.flatnonzero(~asking)[c]
        left = n.copy()
        left[asking], left[~asking] = wanted, cars
        rest = np.flatnonzero(left)
        columns = [np.concatenate((v[r], v[rest])) for v in (lat, lon, radius)] + [np.concatenate((v[c], v[rest])) for v in (car_lat, car_lon)]
        return pa.table({name: pa.array(v, from_pandas=True) for name, v in zip(
            ("lat", "lon", "radius_m", "car_lat", "car_lon", "n"), [*columns, np.concatenate((taken, left[rest]))])})
    return settle


def _settle_blocks(demand: DataFrame, supply: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Certain flows between groups of requests and cars, and the demand and supply that they leave."""
    asking = demand.select("request.lat", "request.lon", "request.radius_m", F.lit(None).cast("double").alias("car_lat"),
                           F.lit(None).cast("double").alias("car_lon"), F.col("wanted").alias("n"))
    rows = asking.unionByName(supply.select(F.col("car.lat").alias("car_lat"), F.col("car.lon").alias("car_lon"), F.col("cars").alias("n")),
                              allowMissingColumns=True)
    lat, lon = (F.radians(F.coalesce(c, f"car_{c}")) for c in ("lat", "lon"))
    # Latitudes beyond a pole and longitudes beyond a full turn are brought back to the map.
    up = F.atan2(F.sin(lat), F.abs(F.cos(lat)))
    along = F.atan2(F.cos(lat) * F.sin(lon), F.cos(lat) * F.cos(lon))
    spots = rows.select(up.alias("up"), along.alias("along")).where("not isnan(up + along)")
    halvings = range(27)
    cells = spots.agg(F.count(F.lit(1)).alias("n"), *(F.approx_count_distinct(F.struct(*(F.floor(F.col(c) / math.pi * (1 << h)) for c in ("up", "along"))))
                                                      .alias(f"h{h}") for h in halvings)).first()
    finest = next((h for h in halvings if cells[f"h{h}"] * BLOCK_GROUPS >= cells["n"]), halvings[-1])
    settled = None
    for k in range(min(BLOCK_PASSES, finest + 1)):
        size, shift = math.pi / (1 << (finest - k)), k / BLOCK_PASSES
        block = [F.floor(F.col(c) / size + shift).alias(f"{c}_block") for c in ("up", "along")]
        placed = rows.withColumns({"up": up, "along": along}).select("*", *block)
        here = Window.partitionBy("up_block", "along_block")
        placed = placed.withColumns({"asking": F.count("radius_m").over(here), "free": F.count("car_lat").over(here)})
        fits = (F.col("asking") + F.col("free") <= MOST_GROUPS) & (F.col("asking") * F.col("free") <= MOST_DISTANCES) & ~F.isnan(F.col("up") + F.col("along"))
        done = placed.where(fits).groupBy("up_block", "along_block").applyInArrow(_settle_block(size, shift), FLOW_SCHEMA)
        done = done.unionByName(placed.where(~fits).select(*done.columns)).checkpoint()
        flows = done.where("radius_m is not null and car_lat is not null")
        settled = flows if settled is None else settled.unionByName(flows)
        rows = done.where("radius_m is null or car_lat is null")
    request, car = F.struct("lat", "lon", "radius_m").alias("request"), F.struct(F.col("car_lat").alias("lat"), F.col("car_lon").alias("lon")).alias("car")
    distance = haversine_m("lat", "lon", "car_lat", "car_lon").alias("distance_m")
    return (settled.select(request, car, distance, F.col("n").alias("taken")),
            rows.where("car_lat is null").select(request, F.col("n").alias("wanted")),
            rows.where("radius_m is null").select(car, F.col("n").alias("cars")))


def _settle(edges: DataFrame) -> DataFrame:
    """Let requests ask and cars refuse until nobody is refused; adds ``taken`` to the edges.

    ``edges``: request, car, distance_m, wanted (size of the request group), cars (size of
    the car group) and cap (the most cars that the request group may still get there).
    """
    asks = Window.partitionBy("request").orderBy("distance_m", "car").rowsBetween(Window.unboundedPreceding, -1)
    asked = Window.partitionBy("car").orderBy("distance_m", "request").rowsBetween(Window.unboundedPreceding, -1)

    def share(total: str, limit: str, order) -> Column:
        before = F.coalesce(F.sum(limit).over(order), F.lit(0))
        return F.least(F.col(limit), F.greatest(F.col(total) - before, F.lit(0)))

    while True:
        # Who was refused altogether never gets a car there.
        edges = (edges.where("cap > 0").withColumn("asked", share("wanted", "cap", asks))
                 .withColumn("taken", share("cars", "asked", asked))
                 .withColumn("refused", F.col("taken") < F.col("asked"))
                 .withColumn("cap", F.when(F.col("refused"), F.col("taken")).otherwise(F.col("cap")))
                 .checkpoint())
        if edges.where("refused").isEmpty():
            return edges.drop("asked", "refused")


def _flows(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """How many cars go from each group of cars to each group of requests."""
    edges, searching, reach, known = None, demand, None, NEIGHBOURS
    while True:
        cands = supply.select(F.col("car").alias("doc_id"), "car.lat", "car.lon")
        if reach is None:
            cands = cands.withColumn("reach_m", F.lit(float("inf")))
        else:
            cands = (cands.join(reach.select(F.col("car").alias("doc_id"), "reach_m"), "doc_id", "left")
                     .withColumn("reach_m", F.coalesce("reach_m", F.lit(float("inf")))).where("reach_m > 0"))
        probes = searching.select(F.col("request").alias("probe_id"), "request.lat", "request.lon", "request.radius_m",
                                  F.lit(known).alias("hits")).checkpoint()
        found = search_by_levels(probes, cands.checkpoint())
        new = (found.select(F.col("probe_id").alias("request"), F.col("doc_id").alias("car"), "distance_m", "rank")
               .join(demand, "request").join(supply, "car")
               .select("request", "car", "distance_m", "wanted", "cars", F.col("cars").alias("cap")).checkpoint())
        more = new.groupBy("request").count().where(F.col("count") == known).select("request").checkpoint()
        edges = _settle(new if edges is None else edges.drop("taken").unionByName(new))
        # Who found fewer cars than asked for knows all that would ever take them.
        served = edges.groupBy("request").agg(F.sum("taken").alias("served"))
        searching = (demand.join(more, "request").join(served, "request", "left")
                     .where("served is null or served < wanted").select("request", "wanted").checkpoint())
        if searching.isEmpty():
            return edges.where("taken > 0").select("request", "car", "distance_m", "taken")
        reach = (edges.where("taken > 0").groupBy("car", "cars")
                 .agg(F.sum("taken").alias("given"), F.max("distance_m").alias("reach_m"))
                 .where("given = cars").select("car", "reach_m"))
        known *= 4


def assign_nearest_first(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Pairs of a request and a car, taken nearest first while both are free.

    ``requests``: request_id, lat, lon, radius_m; ``cars``: doc_id, lat, lon (all non-null,
    ids unique).  Returns request_id, doc_id, distance_m.  Requests without a free car
    within their radius are left out.
    """
    requests = numbered(requests.select("request_id", F.struct("lat", "lon", "radius_m").alias("request")),
                        ["request", "request_id"], "request_no").checkpoint()
    cars = numbered(cars.select("doc_id", F.struct("lat", "lon").alias("car")), ["car", "doc_id"], "car_no").checkpoint()
    demand = requests.groupBy("request").agg(F.count(F.lit(1)).alias("wanted"), F.min("request_no").alias("first_request"))
    supply = cars.groupBy("car").agg(F.count(F.lit(1)).alias("cars"), F.min("car_no").alias("first_car"))
    demand, supply = demand.checkpoint(), supply.checkpoint()
    settled, asking, free = _settle_blocks(demand, supply)
    flows = settled.unionByName(_flows(asking, free)).join(demand, "request").join(supply, "car")
    # Each flow hands out a stretch of consecutive requests of its group, and of cars.
    def given_before(group: str, other: str):
        order = Window.partitionBy(group).orderBy("distance_m", other).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("taken").over(order), F.lit(0))
    flows = flows.select("distance_m", "taken", (F.col("first_request") + given_before("request", "car")).alias("request_no"),
                         (F.col("first_car") + given_before("car", "request")).alias("car_no"))
    pairs = (flows.withColumn("k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("taken") - 1)))
             .select("distance_m", (F.col("request_no") + F.col("k")).alias("request_no"),
                     (F.col("car_no") + F.col("k")).alias("car_no")))
    return (pairs.join(requests.select("request_no", "request_id"), "request_no")
            .join(cars.select("car_no", "doc_id"), "car_no").select("request_id", "doc_id", "distance_m"))
