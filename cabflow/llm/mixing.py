"""Mix sources to target weights along a training curriculum.

Every source has a weight that changes linearly over training.  Its integral
gives the words the source may fill; inverting the cumulative demand places each
pass over a document at a time between 0 and 1, and sorting by that time gives
the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cabflow.functions.rows import evaluate_once
from cabflow.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: How the weight changes over training, for each of WEIGHTS: +0.5 starts at 1.5 times the
#: mean weight and ends at half of it, so the heaviest sources fade and the lightest grow.
SLOPES = (0.5, 0.0, -0.5)
#: Most passes over one source.
MOST_PASSES = 3
#: Parts into which a source's documents are divided for their running word count.
PARTS = 1024


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size), with the source's curriculum slope.

    Targets share all words by weight.  A source is full at MOST_PASSES times its size,
    and the others share what it leaves by their weights.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1
    sizes = (sizes.withColumn("place", place)
             .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("place")))
             .withColumn("slope", F.element_at(F.array(*map(F.lit, SLOPES)), F.col("place")))
             .withColumn("most", F.col("source_size") * MOST_PASSES))
    # The sources that fill up first come first: each is full if its weight's share of what
    # the full ones before it leave is more than it can give.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.when(F.col("most") * weights > left * F.col("weight"), left / weights)
    return (sizes.withColumn("level", level).withColumn("level", F.first("level", ignorenulls=True).over(
                filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "source_size", "slope", F.least(
                F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def training_time(share: Column, slope: Column) -> Column:
    """When a source has given ``share`` of its words: the inverse of t + slope (t - t^2)."""
    up = 1 + slope
    return F.when(slope == 0, share).otherwise(
        2 * share / (up + F.sqrt(F.greatest(up * up - 4 * slope * share, F.lit(0.0)))))


def mix_sources(docs: DataFrame, parts: int = PARTS) -> DataFrame:
    """Add size, source_size, target, taken and positions to ``docs`` (doc_id, text, source).

    ``taken`` is how many of the document's words the mix takes, repeats counted, and
    ``positions`` holds the training time at which each pass over it starts (empty if it
    is not taken).  Within a source, documents follow a hash of their id.  Passes repeat
    until the target is reached, and the last one is cut there, so a source's taken words
    equal its target rounded to a word.  Input columns with the added names are replaced.
    Null sources form one source; documents without words are taken zero times; an empty
    table gives an empty table.
    """
    added = ["size", "source_size", "target", "taken", "positions"]
    keep = [c for c in docs.columns if c not in added]
    order = F.xxhash64("doc_id")
    docs = evaluate_once(docs, keep, {"size": count_words(F.col("text")), "_part": F.pmod(order, F.lit(parts))})
    sums = docs.groupBy("source", "_part").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "_part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_before"))
    plan = sums.join(targets, sums.source.eqNullSafe(targets.source)).select(
        sums.source.alias("_source"), F.col("_part").alias("_plan_part"), "_before", "source_size", "target", "slope")
    # The running count restarts in every part, so no task holds a whole source.
    within = Window.partitionBy("source", "_part").orderBy(order, "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    docs = docs.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    docs = docs.join(plan, docs.source.eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_plan_part")))
    start = F.col("_before") + F.col("_within")
    goal = F.round("target").cast("long")
    starts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), lambda n: n * F.col("source_size") + start),
                      lambda at: (at < goal) & (F.col("size") > 0))
    taken = F.aggregate(starts, F.lit(0).cast("long"), lambda sum_, at: sum_ + F.least(F.col("size"), goal - at))
    positions = F.transform(starts, lambda at: training_time(at / goal, F.col("slope")))
    return docs.select(*keep, "size", "source_size", "target", taken.alias("taken"), positions.alias("positions"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per pass over a taken document, sorted by its ``position`` in training."""
    return (mixed.withColumn("position", F.explode("positions")).drop("positions")
            .orderBy("position", F.xxhash64("doc_id"), "doc_id"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the standard mix takes of every document, sorted by when it is first read."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return (mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken",
                                     F.get("positions", F.lit(0)).alias("first_position"))
            .orderBy(F.col("first_position").asc_nulls_last(), "doc_id"))
