"""Radius search: documents near one point, and the nearest documents for many points.

One-point search filters on the enclosing latitude/longitude box first (a plain
range predicate the Parquet scan can push down) and then on the exact
great-circle distance, so the result never depends on the box.

Many-point search (each rider request against every car) is an exact k-nearest
search within a radius that never emits all pairs:

* Documents at the very same point are interchangeable for every probe, so only
  the ``max(hits)`` smallest ids per point can ever be returned.  Reducing them
  first (a salted two-step top-k) keeps a taxi stand holding a third of all cars
  from multiplying into every nearby probe.
* Probes at the same point are searched once.
* Documents are divided into tiles of about equally many.  Each probe visits only the tiles
  that can hold its nearest documents, so a document is sent to one place, and a probe to few.

Where pairs must meet further conditions, nearby probes find together, on ever finer cells,
which documents can be among their nearest.  Per cell of probes, the numbers of documents in
the cells around it bound how far its nearest ones are, and cells further away are dropped.
So what is compared follows the number of probes and answers, wherever documents are dense,
sparse or absent.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cabflow.functions.geo import EARTH_RADIUS_M, box_filter, enclosing_box, haversine_m
from cabflow.operators.tiles import SLACK_M, Tiles, divide, nearest_pairs, place_of, places

#: The finest cells are 180 degrees halved this often at most, and hold on average no more documents than this.
MAX_HALVINGS, CELL_DOCS = 26, 8
#: The search starts on cells of which documents fill at most this many.
FIRST_CELLS = 16
#: Salt buckets used when reducing documents that share a point.
POINT_SALTS = 16


def within_radius(docs: DataFrame, lat: float, lon: float, radius_m: float,
                  location: str = "pick_location", distance=haversine_m,
                  prefilter: bool = True, slack: float = 0.0) -> DataFrame:
    """Documents whose ``location`` lies within ``radius_m`` of (lat, lon), with distance_m.

    A null location never matches.  ``slack`` widens only the prefilter box, for
    approximate distances that may exceed the exact one.
    """
    plat, plon = F.col(f"{location}.lat"), F.col(f"{location}.lon")
    out = docs
    if prefilter:
        out = out.where(box_filter(plat, plon, enclosing_box(lat, lon, radius_m * (1 + slack))))
    return (out.withColumn("distance_m", distance(F.lit(lat), F.lit(lon), plat, plon))
            .where(F.col("distance_m") <= radius_m))


def nearest_k(matches: DataFrame, hits: int, id_col: str = "doc_id") -> DataFrame:
    """The ``hits`` nearest matches ranked 1.. by distance then id, with the total match count.

    The top rows come from a per-task top-k merge; the count is a scalar subquery,
    so neither step gathers all matches anywhere.
    """
    total = matches.select(F.count(F.lit(1))).scalar()
    top = matches.orderBy("distance_m", id_col).limit(hits)
    rank = F.row_number().over(Window.orderBy("distance_m", id_col))
    return top.select(rank.cast("int").alias("rank"), id_col, "distance_m",
                      total.cast("bigint").alias("matches"))


def reduce_shared_points(cands: DataFrame, keep: int) -> DataFrame:
    """Keep at most ``keep`` documents per exact point: the smallest ids.

    Tasks drop the others before the shuffle, so a point holding a large share of all
    documents sends at most ``keep`` rows per task.  Where more are kept than Spark limits
    in tasks, a first round on parts of each point does the same.
    """
    rounds = [["lat", "lon"]]
    if keep >= int(cands.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        cands = cands.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(POINT_SALTS)))
        rounds.insert(0, ["lat", "lon", "_salt"])
    for keys in rounds:
        smallest = Window.partitionBy(*keys).orderBy("doc_id")
        cands = cands.withColumn("_r", F.row_number().over(smallest)).where(F.col("_r") <= keep)
    return cands.drop("_salt", "_r")


def _row_width(cy: Column, cell_deg: float) -> Column:
    """Longitude width of the cells in grid row ``cy``: wider towards the poles.

    Cells keep roughly the same ground width at every latitude, so a search box
    near a pole covers a handful of cells rather than every longitude.  Both
    sides compute the width from the row alone, so they always agree.
    """
    edge = F.greatest(F.abs(cy * cell_deg), F.abs((cy + 1) * cell_deg))
    cos_edge = F.cos(F.radians(F.least(edge, F.lit(90.0))))
    return F.least(F.lit(360.0), F.lit(cell_deg) / F.greatest(cos_edge, F.lit(1e-12)))


def _cell_x(lon: Column, cy: Column, cell_deg: float) -> Column:
    return F.floor(lon / _row_width(cy, cell_deg))


def cell_of(lat: str, lon: str, cell_deg: float) -> tuple[Column, Column]:
    """Grid row and column of a point, for cells ``cell_deg`` high and about as wide."""
    cy = F.floor(F.col(lat) / cell_deg)
    return cy, _cell_x(F.col(lon), cy, cell_deg)


def covering_cells(probes: DataFrame, level_m: float, cell_deg: float) -> DataFrame:
    """Explode each probe to the grid cells covering its search box at one level."""
    s = F.least(F.col("radius_m"), F.lit(level_m))
    d = s / F.lit(EARTH_RADIUS_M) * (1 + 1e-9) + F.lit(1e-12)
    dlat = F.degrees(d)
    lat_lo, lat_hi = F.col("lat") - dlat, F.col("lat") + dlat
    ratio = F.sin(d) / F.cos(F.radians("lat"))
    full = (lat_hi >= 90) | (lat_lo <= -90) | (d >= math.pi / 2) | (ratio >= 1)
    dlon = F.when(full, F.lit(360.0)).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))))
    lon_lo, lon_hi = F.col("lon") - dlon, F.col("lon") + dlon
    ys = F.sequence(F.floor(F.greatest(lat_lo, F.lit(-90.0)) / cell_deg),
                    F.floor(F.least(lat_hi, F.lit(90.0)) / cell_deg))
    # A box crossing the antimeridian is two longitude ranges; one reaching a pole is all of them.
    rows = (probes.withColumns({
        "search_m": s,
        "_lo": F.when(full, F.lit(-180.0)).otherwise(F.greatest(lon_lo, F.lit(-180.0))),
        "_hi": F.when(full, F.lit(180.0)).otherwise(F.least(lon_hi, F.lit(180.0))),
        "_wlo": F.when(~full & (lon_lo < -180), lon_lo + 360).when(~full & (lon_hi > 180), F.lit(-180.0)),
        "_whi": F.when(~full & (lon_lo < -180), F.lit(180.0)).when(~full & (lon_hi > 180), lon_hi - 360),
    }).withColumn("cy", F.explode(ys)))
    cy = F.col("cy")
    main = F.sequence(_cell_x(F.col("_lo"), cy, cell_deg), _cell_x(F.col("_hi"), cy, cell_deg))
    extra = F.when(F.col("_wlo").isNotNull(),
                   F.sequence(_cell_x(F.col("_wlo"), cy, cell_deg), _cell_x(F.col("_whi"), cy, cell_deg)))
    xs = F.array_distinct(F.concat(main, F.coalesce(extra, F.array().cast("array<bigint>"))))
    return rows.withColumn("cx", F.explode(xs)).drop("_lo", "_hi", "_wlo", "_whi")


def _real_points(rows: DataFrame) -> DataFrame:
    """Rows whose point has a distance to others; infinite and undefined coordinates have none."""
    return rows.where(~F.isnan(F.sin("lat") + F.sin("lon")))


def _halved(degrees: str, halvings: int) -> Column:
    """Number of a coordinate's cell when 180 degrees are halved so often; each cell has two in the next halving."""
    return F.floor(F.col(degrees) / 180 * F.lit(float(1 << halvings)))


def _middle(halvings: int, y: str = "y", x: str = "x") -> Column:
    return place_of(*((F.col(c) + 0.5) * (180 / (1 << halvings)) for c in (y, x)))


def _straight_m(one: str, other: str) -> Column:
    """Distance of two places through the ground."""
    a, b, c = (F.col(f"{one}.{n}") - F.col(f"{other}.{n}") for n in "abc")
    return F.sqrt(a * a + b * b + c * c)


def _halvings(cands: DataFrame, slot: list[str]) -> tuple[int, int]:
    """The halvings of the first and of the finest cells of a search."""
    cells = [F.approx_count_distinct(F.struct(*slot, _halved("lat", h), _halved("lon", h))).alias(f"h{h}")
             for h in range(MAX_HALVINGS + 1)]
    places = [F.approx_count_distinct(F.struct(_halved("lat", h), _halved("lon", h))).alias(f"p{h}")
              for h in range(MAX_HALVINGS + 1)] if slot else []
    row = cands.agg(F.count(F.lit(1)).alias("docs"), *cells, *places).first()
    finest = next((h for h in range(MAX_HALVINGS) if row[f"h{h}"] * CELL_DOCS >= row["docs"]), MAX_HALVINGS)
    first = max(h for h in range(finest + 1) if h == 0 or row[f"{'p' if slot else 'h'}{h}"] <= FIRST_CELLS)
    return first, finest


def _coarser(cells: DataFrame, slot: list[str], finest: int, halvings: int, sums: list[Column]) -> DataFrame:
    """Put cells together into larger ones; ``far`` stays the most that a point lies from the middle of its cell."""
    if halvings == finest:
        return cells
    up = {c: F.shiftright(c, finest - halvings) for c in ("y", "x")}
    return (cells.withColumnRenamed("middle", "inner").withColumns(up).withColumn("middle", _middle(halvings))
            .withColumn("far", F.col("far") + _straight_m("inner", "middle"))
            .groupBy(*slot, "y", "x").agg(F.first("middle").alias("middle"), F.max("far").alias("far"), *sums))


def nearest_cells(probes: DataFrame, cands: DataFrame, slot: list[str], first: int, finest: int) -> DataFrame:
    """For each finest cell of probes (py, px), the cells (y, x) that hold all their nearest documents.

    ``search_m`` is how far these lie at most.  All distances here go through the ground.
    """
    def cells(points: DataFrame, sums: list[Column]) -> DataFrame:
        far = F.max(_straight_m("place", "middle")).alias("far")
        return (points.withColumn("middle", _middle(finest)).groupBy(*slot, "y", "x")
                .agg(F.first("middle").alias("middle"), far, *sums).checkpoint())

    of_docs = [F.sum("open").alias("open"), F.max("reach_m").alias("reach_m")]
    of_probes = [F.max("wanted").alias("wanted"), F.max("straight_m").alias("straight_m")]
    docs = cells(cands.withColumn("open", (F.col("reach_m") == float("inf")).cast("long")), of_docs)
    asking = cells(probes, of_probes)
    steps = sorted({first, finest, *(h for h in (finest - 1, *range(finest - 2, first, -2)) if h > first)})
    near, before = None, None
    for h in steps:
        there = _coarser(docs, slot, finest, h, of_docs)
        here = _coarser(asking, slot, finest, h, of_probes).withColumnsRenamed({"y": "py", "x": "px", "far": "pfar", "middle": "pmiddle"})
        if near is None:
            few = F.collect_list(F.struct("y", "x", "middle", "far", "open", "reach_m"))
            pairs = here.join(there, slot) if slot else here.select("*", F.inline(there.agg(few).scalar()))
        else:
            up = h - before
            inner = near.select(*slot, *(F.col(c).alias(f"_{c}") for c in ("py", "px", "y", "x")))
            here = here.withColumns({"_py": F.shiftright("py", up), "_px": F.shiftright("px", up)})
            there = there.withColumns({"_y": F.shiftright("y", up), "_x": F.shiftright("x", up)})
            pairs = inner.join(here, [*slot, "_py", "_px"]).join(there, [*slot, "_y", "_x"])
        apart, slack = _straight_m("middle", "pmiddle"), F.col("far") + F.col("pfar") + SLACK_M
        group = Window.partitionBy(*slot, "py", "px")
        nearest = group.orderBy("most").rowsBetween(Window.unboundedPreceding, 0)
        near = (pairs.select(*slot, "py", "px", "y", "x", "wanted", "straight_m", "open", "reach_m",
                             (apart - slack).alias("least"), (apart + slack).alias("most"))
                .where("least <= straight_m and least < reach_m")
                .withColumn("seen", F.sum("open").over(nearest))
                .withColumn("search_m", F.least("straight_m", F.min(F.when(F.col("seen") >= F.col("wanted"), F.col("most"))).over(group)))
                .where("least <= search_m").select(*slot, "py", "px", "y", "x", "search_m"))
        before = h
    return near


def search_by_levels(probes: DataFrame, cands: DataFrame, accept: Column | None = None) -> DataFrame:
    """The nearest documents of every probe, found on ever finer cells.

    ``probes``: probe_id, lat, lon, radius_m, hits (non-null, at least 1).  ``cands``:
    doc_id, lat, lon (non-null).  Ids may be of any type that can be ordered.  If documents
    have a ``reach_m``, they match only probes nearer than that.  ``accept`` is a further
    condition on a pair; it may use distance_m and other columns of both sides.  If documents
    have a ``slot``, only pairs whose probe holds it in its array ``slots`` are compared.
    Returns probe_id, rank (1..), doc_id, distance_m.
    """
    slot = ["slot"] if "slot" in cands.columns else []
    cands = _real_points(cands)
    if "reach_m" not in cands.columns:
        cands = cands.withColumn("reach_m", F.lit(float("inf")))
    first, finest = _halvings(cands, slot)
    cell = {"y": _halved("lat", finest), "x": _halved("lon", finest)}
    cell["place"] = place_of(F.col("lat"), F.col("lon"))
    half_angle = F.least(F.col("radius_m") / (2 * EARTH_RADIUS_M), F.lit(math.pi / 2))
    cands = cands.withColumns(cell)
    remaining = _real_points(probes).withColumns(cell).withColumn("straight_m", 2 * EARTH_RADIUS_M * F.sin(half_angle) + SLACK_M)
    docs = cands.withColumnsRenamed({"lat": "dlat", "lon": "dlon", "place": "dplace"})
    found = ["probe_id", F.col("rank").cast("int").alias("rank"), "doc_id", "distance_m"]
    out, more = None, 1
    while True:
        asking = remaining.withColumn("wanted", F.col("hits") * F.lit(more).cast("long"))
        asking = asking.withColumn("slot", F.explode("slots")) if slot else asking
        near = nearest_cells(asking, cands, slot, first, finest)
        near = near if accept is None else near.checkpoint()
        asking = asking.withColumnsRenamed({"y": "py", "x": "px"})
        # Documents travel to the cells of probes, so a probe's pairs arise and are ranked in one place.
        sent = near.join(docs, [*slot, "y", "x"]).drop("y", "x")
        pairs = (asking.join(sent, [*slot, "py", "px"])
                 .where(_straight_m("place", "dplace") <= F.least("search_m", "straight_m"))
                 .withColumn("distance_m", haversine_m("lat", "lon", "dlat", "dlon"))
                 .where("distance_m <= radius_m and distance_m < reach_m"))
        if accept is not None:
            pairs = pairs.where(accept)
        nearest = Window.partitionBy("py", "px", "probe_id").orderBy("distance_m", "doc_id")
        ranked = pairs.withColumn("rank", F.row_number().over(nearest)).where("rank <= hits")
        if accept is None:
            return ranked.select(*found)
        # Where the condition left too few of the documents that were near enough, more are looked at.
        ranked = ranked.select(*found, "hits").checkpoint()
        seen = (asking.join(near.select(*slot, "py", "px", "search_m").distinct(), [*slot, "py", "px"])
                .where("search_m < straight_m").groupBy("probe_id").agg(F.min("search_m").alias("seen_m")))
        straight = 2 * EARTH_RADIUS_M * F.sin(F.col("distance_m") / (2 * EARTH_RADIUS_M)) + SLACK_M
        full = ranked.where("rank = hits").select("probe_id", straight.alias("last_m"))
        unsettled = seen.join(full, "probe_id", "left").where("last_m is null or last_m > seen_m").select("probe_id").checkpoint()
        settled = ranked.join(unsettled, "probe_id", "left_anti").drop("hits")
        out = settled if out is None else out.unionByName(settled)
        if unsettled.isEmpty():
            return out
        remaining = remaining.join(unsettled, "probe_id", "left_semi").checkpoint()
        more *= 4


def cells_in_reach(points: DataFrame, docs: DataFrame, tiles: Tiles) -> DataFrame:
    """Each of ``points`` (lat, lon, radius_m, hits) with every tile (y, x) of ``docs`` that may hold its nearest ones.

    ``search_m`` is how far these lie at most, through the ground.
    """
    def visit(batches):
        for batch in batches:
            for at in range(0, len(batch) if len(tiles.y) else 0, 1024):
                part = batch.slice(at, 1024)
                lat, lon, radius_m, hits = (part.column(c).to_numpy(zero_copy_only=False) for c in ("lat", "lon", "radius_m", "hits"))
                straight_m = 2 * EARTH_RADIUS_M * np.sin(np.minimum(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2)) + SLACK_M
                row, tile, search_m = tiles.visits(places(lat, lon), straight_m, hits)
                yield pa.RecordBatch.from_pydict({"y": tiles.y[tile], "x": tiles.x[tile], "lat": lat[row], "lon": lon[row],
                                                  "hits": hits[row], "search_m": search_m[row]})

    return points.select("lat", "lon", "radius_m", "hits").mapInArrow(
        visit, "y int, x int, lat double, lon double, hits int, search_m double")


def search_by_tiles(points: DataFrame, cands: DataFrame) -> DataFrame:
    """The nearest documents of every point, found tile by tile.

    ``points``: lat, lon, radius_m, hits, each point once.  ``cands``: doc_id, lat, lon.
    Returns lat, lon, rank (1..), doc_id, distance_m; the last ones may lie beyond the radius by a rounding error.
    """
    docs, tiles = divide(_real_points(cands))
    near = cells_in_reach(_real_points(points), docs, tiles)

    def compare(probes: pa.Table, there: pa.Table) -> pa.Table:
        one, other = nearest_pairs(probes, there)
        found, there = probes.select(["lat", "lon", "hits"]).take(one), there.take(other)
        for name, column in (("doc_id", "doc_id"), ("dlat", "lat"), ("dlon", "lon")):
            found = found.append_column(name, there.column(column))
        return found

    kind = cands.schema["doc_id"].dataType.simpleString()
    pairs = near.groupBy("y", "x").cogroup(docs.groupBy("y", "x")).applyInArrow(
        compare, f"lat double, lon double, hits int, doc_id {kind}, dlat double, dlon double")
    nearest = Window.partitionBy("lat", "lon").orderBy("distance_m", "doc_id")
    return (pairs.withColumn("distance_m", haversine_m("lat", "lon", "dlat", "dlon"))
            .select("lat", "lon", "hits", "doc_id", "distance_m")
            .withColumn("rank", F.row_number().over(nearest).cast("int")).where("rank <= hits").drop("hits"))


def _search_points(probes: DataFrame, cands: DataFrame) -> DataFrame:
    """The nearest documents of each point of ``probes`` (point, radius_m, hits), for the largest radius and limit there.

    Returns point, rank (1..), doc_id, distance_m.
    """
    points = (probes.groupBy("point").agg(F.max("radius_m").alias("radius_m"), F.max("hits").alias("hits"))
              .select("point.lat", "point.lon", "radius_m", "hits"))
    most = probes.agg(F.max("hits")).first()[0] or 1
    cands = reduce_shared_points(cands.select("doc_id", "lat", "lon"), int(most)).checkpoint()
    return search_by_tiles(points, cands).withColumn("point", F.struct("lat", "lon")).drop("lat", "lon")


def nearest_within_radius(probes: DataFrame, cands: DataFrame) -> DataFrame:
    """Exact per-probe nearest documents within each probe's own radius.

    ``probes``: probe_id, lat, lon, radius_m, hits (non-null).  ``cands``: doc_id,
    lat, lon (non-null).  Returns probe_id, rank (1..), doc_id, distance_m for up to
    ``hits`` matches per probe, nearest first, ties by doc_id.  Probes at the same point
    are searched once, with the largest of their radii and limits.
    """
    probes = (probes.select("probe_id", F.struct("lat", "lon").alias("point"), F.col("radius_m").cast("double"),
                            F.col("hits").cast("int")).where(F.col("hits") > 0).checkpoint())
    found = _search_points(probes, cands)
    return (probes.join(found, "point").where((F.col("rank") <= F.col("hits")) & (found.distance_m <= probes.radius_m))
            .select("probe_id", "rank", "doc_id", "distance_m"))


def without_match(probes: DataFrame, cands: DataFrame) -> DataFrame:
    """The ``probes`` for which ``nearest_within_radius`` finds nothing, with all their columns but lat and lon."""
    probes = probes.withColumn("point", F.struct("lat", "lon")).drop("lat", "lon").checkpoint()
    asking = probes.where("hits > 0").select("point", "radius_m", F.lit(1).alias("hits"))
    nearest = _search_points(asking, cands).select(F.col("point").alias("_point"), "distance_m")
    matched = (F.col("point") == F.col("_point")) & (F.col("distance_m") <= F.col("radius_m")) & (F.col("hits") > 0)
    return probes.join(nearest, matched, "left_anti").drop("point")
