"""Gap-free numbers over a whole table, without sorting it in one task.

Rows are divided into sorted ranges, each range numbers its own rows, and the sizes of
the ranges before it are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: ``monotonically_increasing_id`` holds the partition above this bit and the row below it.
PARTITION_BIT = 33


def numbered(rows: DataFrame, order: list[Column | str], name: str = "number", first: int = 1) -> DataFrame:
    """Add ``name``: each row's place in ``order``, counted from ``first`` without gaps.

    Rows that tie in ``order`` are numbered in any order.  The sorted rows are
    checkpointed, so a task that runs again never gives other numbers.
    """
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", PARTITION_BIT).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, however many rows there are.
    starts = (placed.groupBy(part).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = F.col("_place").bitwiseAND(F.lit((1 << PARTITION_BIT) - 1))
    return (placed.withColumn("_part", F.shiftright("_place", PARTITION_BIT)).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + within + first).drop("_part", "_place", "_start"))
