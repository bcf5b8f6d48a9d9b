"""Files of neighbouring documents, so that a radius search reads few of them.

Documents are divided into strips of equal size by longitude, and each strip into equal
files by latitude.  A table of each file's extent tells a search which files it needs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from cabflow.functions.geo import enclosing_box
from cabflow.operators.numbering import numbered
from cabflow.operators.search import within_radius


def write_by_place(docs: DataFrame, path: str, files: int) -> None:
    """Write ``docs`` (doc_id, pick_location, ...) to at most ``files`` files of about equal size, by place.

    Documents without a location share the first files.  Documents at one point are divided
    by their id, so a busy stand does not make a large file.
    """
    strips = max(1, math.isqrt(files))
    rows = files // strips
    total = docs.count()
    if total == 0:
        docs.coalesce(1).write.parquet(f"{path}/documents")
        return
    by_lon = numbered(docs, ["pick_location.lon", "doc_id"], "_n", first=0)
    strip = F.floor(F.col("_n") * strips / F.lit(total)).cast("int")
    by_lat = numbered(by_lon.withColumn("_strip", strip).drop("_n"), ["_strip", "pick_location.lat", "doc_id"], "_n", first=0)
    # Strip s holds the numbers from ceil(s * total / strips).
    begin = F.ceil(F.col("_strip") * total / F.lit(strips))
    size = F.ceil((F.col("_strip") + 1) * total / F.lit(strips)) - begin
    row = F.least(F.floor((F.col("_n") - begin) * rows / size), F.lit(rows - 1))
    (by_lat.withColumn("_file", (F.col("_strip") * rows + row).cast("int")).drop("_strip", "_n")
     .repartitionById(files, F.col("_file")).drop("_file").write.parquet(f"{path}/documents"))


def file_extents(spark: SparkSession, path: str) -> DataFrame:
    """Documents and extent of each file of an arranged table; null extents where no location is known."""
    lat, lon = "pick_location.lat", "pick_location.lon"
    return (spark.read.parquet(f"{path}/documents").groupBy(F.col("_metadata.file_name").alias("file"))
            .agg(F.count(F.lit(1)).alias("documents"), F.min(lat).alias("south"), F.max(lat).alias("north"),
                 F.min(lon).alias("west"), F.max(lon).alias("east")))


def files_near(extents: DataFrame, lat: float, lon: float, radius_m: float) -> list[str]:
    """Names of the files whose extent touches the box around a circle; at most as many as the table has."""
    box = enclosing_box(lat, lon, radius_m)
    touches = (F.col("south") <= box.lat_max) & (F.col("north") >= box.lat_min)
    if box.lon_min is not None:
        touches = touches & (F.col("west") <= box.lon_max) & (F.col("east") >= box.lon_min)
    return [r.file for r in extents.where(touches).select("file").collect()]


def search_arranged(spark: SparkSession, path: str, extents: DataFrame, lat: float, lon: float, radius_m: float) -> DataFrame:
    """Documents of an arranged table within a radius of a point, read only from the files near it."""
    files = files_near(extents, lat, lon, radius_m)
    table = spark.read.parquet(f"{path}/documents")
    if not files:
        return within_radius(table.limit(0), lat, lon, radius_m)
    near = spark.read.schema(table.schema).parquet(*[f"{path}/documents/{f}" for f in files])
    return within_radius(near, lat, lon, radius_m)
