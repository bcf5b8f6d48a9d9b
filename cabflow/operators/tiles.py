"""Documents divided into tiles by place, so that each is compared with probes in one tile only.

Strips of latitude hold equally many documents.  TILE neighbouring strips share the lines of
longitude that divide them into cells, so tiles, which are squares of cells, do not overlap.  One document of each cell is a landmark: as a probe's nearest
documents are no further away than its nearest landmarks, it visits few tiles.  Cells are
bounded in number, so tasks can hold the landmarks and extents of all tiles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cabflow.functions.geo import EARTH_RADIUS_M

#: Strips, and cells in each strip, at most; a tile is TILE cells wide and high.
STRIPS, TILE = 256, 8
#: Rank error of the dividing lines is the number of documents over this.
ACCURACY = 4096
#: Tiles whose landmarks bound the distance of a probe's nearest documents.
LOOKED_AT = 4
#: Pairs compared at once.
PAIRS = 1 << 20
#: Room for rounding in distances through the ground.
SLACK_M = 1e-3
#: Width of a row of tiles in the order of all cells, beyond any longitude.
_APART = 1e4


def places(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Points in space, in metres from the middle of the Earth."""
    lat, lon = np.radians(lat), np.radians(lon)
    return EARTH_RADIUS_M * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)


def place_of(lat: Column, lon: Column) -> Column:
    """A point in space, in metres from the middle of the Earth; distances through the ground cost no trigonometry."""
    lat, lon = F.radians(lat), F.radians(lon)
    return F.struct(*((EARTH_RADIUS_M * c).alias(n) for n, c in (
        ("a", F.cos(lat) * F.cos(lon)), ("b", F.cos(lat) * F.sin(lon)), ("c", F.sin(lat)))))


def _lines(column: str) -> Column:
    return F.percentile_approx(column, [i / STRIPS for i in range(1, STRIPS)], ACCURACY)


def _along(lon: np.ndarray) -> np.ndarray:
    return np.clip(lon, -_APART / 2 + 1, _APART / 2 - 1)


def _turn(lon: float) -> np.ndarray:
    """Matrix that turns places about the Earth's axis, so that ``lon`` comes to longitude 0."""
    sin, cos = np.sin(np.radians(lon)), np.cos(np.radians(lon))
    return np.array([[cos, -sin, 0], [sin, cos, 0], [0, 0, 1]])


@dataclass
class Tiles:
    """Extents of all tiles in space, and their landmarks; missing landmarks are infinitely far away.

    Both are turned about the Earth's axis by ``lon`` degrees, to where extents fit most documents closely.
    """

    y: np.ndarray
    x: np.ndarray
    low: np.ndarray
    high: np.ndarray
    landmarks: np.ndarray
    lon: float

    def visits(self, place: np.ndarray, straight_m: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probes and the tiles that may hold their nearest documents, and how far these lie at most, for each probe."""
        place = place @ _turn(self.lon)
        away = sum(np.maximum(np.maximum(self.low[:, k] - place[:, k, None], place[:, k, None] - self.high[:, k]), 0) ** 2 for k in range(3))
        away = np.sqrt(away)
        few = min(LOOKED_AT, len(self.y))
        nearest = np.argpartition(away, few - 1, 1)[:, :few]
        marks = np.sqrt(((self.landmarks[nearest] - place[:, None, None]) ** 2).sum(3)).reshape(len(place), -1)
        marks.sort(1)
        known = np.where(hits <= marks.shape[1], marks[np.arange(len(place)), np.minimum(hits, marks.shape[1]) - 1], np.inf)
        search_m = np.minimum(straight_m, known + SLACK_M)
        return *np.nonzero(away <= search_m[:, None] + SLACK_M), search_m


def divide(docs: DataFrame) -> tuple[DataFrame, Tiles]:
    """Add its tile (y, x) to each of ``docs`` (lat, lon, ...), and describe the tiles."""
    total = docs.agg(F.count(F.lit(1)).alias("n"), _lines("lat").alias("lines"),
                     F.percentile_approx("lon", 0.5).alias("lon")).first()
    strips = max(1, min(STRIPS, int(total.n ** 0.5)))
    chosen = np.arange(1, strips) * STRIPS // strips - 1
    by_lat = np.array(total.lines or [0.0] * (STRIPS - 1))[chosen]

    @F.arrow_udf("int")
    def row_of(lat: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(by_lat, lat.to_numpy(zero_copy_only=False), "right") // TILE, pa.int32())

    by_lon = np.full((-(-strips // TILE), strips - 1), np.inf)
    for tiles in docs.groupBy(row_of("lat").alias("y")).agg(_lines("lon").alias("lines")).collect():
        by_lon[tiles.y] = np.array(tiles.lines)[chosen]
    ends = (np.arange(len(by_lon))[:, None] * _APART + _along(by_lon)).ravel()

    @F.arrow_udf("int")
    def cell_of(lat: pa.Array, lon: pa.Array) -> pa.Array:
        strip = np.searchsorted(by_lat, lat.to_numpy(zero_copy_only=False), "right")
        y = strip // TILE
        before = np.searchsorted(ends, y * _APART + _along(lon.to_numpy(zero_copy_only=False)), "right")
        return pa.array(strip * strips + before - y * (strips - 1), pa.int32())

    tile_of = {"y": F.floor(F.col("cell") / strips / TILE).cast("int"), "x": F.floor(F.col("cell") % strips / TILE).cast("int")}
    docs = docs.withColumn("cell", cell_of("lat", "lon")).withColumns(tile_of).checkpoint()
    placed = docs.withColumn("place", place_of(F.col("lat"), F.col("lon")))
    middle = float(total.lon or 0)
    turned = [sum(F.col(f"place.{c}") * float(by) for c, by in zip("abc", column)) for column in _turn(middle).T]
    extents = (placed.groupBy("y", "x").agg(*(F.min(c) for c in turned), *(F.max(c) for c in turned))
               .toPandas().sort_values(["y", "x"]).to_numpy(float))
    marks = placed.groupBy("cell").agg(F.min("place").alias("mark")).select("cell", "mark.*").toPandas()
    y, x = extents[:, 0].astype(np.int32), extents[:, 1].astype(np.int32)
    row, column = np.divmod(marks["cell"].to_numpy(np.int64), strips)
    landmarks = np.full((len(y), TILE * TILE, 3), np.inf)
    at = np.searchsorted(y.astype(np.int64) * STRIPS + x, row // TILE * STRIPS + column // TILE)
    landmarks[at, row % TILE * TILE + column % TILE] = marks[["a", "b", "c"]].to_numpy(float) @ _turn(middle)
    return docs.drop("cell"), Tiles(y, x, extents[:, 2:5], extents[:, 5:], landmarks, middle)


def nearest_pairs(probes: pa.Table, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``probes`` (lat, lon, hits, search_m) and of ``docs`` (lat, lon) in one tile that are nearest to each other.

    Each probe gets its ``hits`` nearest documents within ``search_m``, and others that are as near but for rounding.
    """
    probe, doc = (places(t.column("lat").to_numpy(), t.column("lon").to_numpy()) for t in (probes, docs))
    hits, search_m = probes.column("hits").to_numpy(), probes.column("search_m").to_numpy()
    # From south to north, a few probes at a time meet only the documents between their own outermost reaches.
    upwards, order = np.argsort(doc[:, 2], kind="stable"), np.argsort(probe[:, 2], kind="stable")
    doc, found, at = doc[upwards], [], 0
    step = max(1, min(64, PAIRS // max(len(doc), 1)))
    for at in range(0, len(order), step):
        rows = order[at:at + step]
        low, high = (probe[rows, 2] - search_m[rows]).min() - SLACK_M, (probe[rows, 2] + search_m[rows]).max() + SLACK_M
        first, last = np.searchsorted(doc[:, 2], [low, high])
        if first == last:
            continue
        apart = np.sqrt(sum((probe[rows, k, None] - doc[first:last, k]) ** 2 for k in range(3)))
        most = min(int(hits[rows].max()), last - first)
        nearest = np.sort(np.partition(apart, most - 1, 1)[:, :most], 1)
        limit = np.where(hits[rows] <= most, nearest[np.arange(len(rows)), np.minimum(hits[rows], most) - 1], np.inf)
        one, other = np.nonzero(apart <= np.minimum(limit, search_m[rows])[:, None] + SLACK_M)
        found.append((rows[one], upwards[first + other]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
