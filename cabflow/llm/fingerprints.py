"""Document fingerprints by one-permutation MinHash.

Every run of five words is hashed once.  The upper bits of the hash choose one of
256 bins and the smallest hash of each bin is kept.  Empty bins borrow from filled
ones in an order fixed per bin, and the fingerprint stores four bits per bin.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cabflow.functions.rows import evaluate_once
from cabflow.sources.tables import read_table

BINS = 256
WORDS = 5
#: Borrowing tries with cheap lookups before the filled bins are ranked.
TRIES = 12
#: Chance that two different four-bit values agree.
CHANCE = 1 / 16
#: Ranges of document ids that are sorted separately, per shuffle partition.
RANGES_PER_PARTITION = 4


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text has one run of all its words, an empty one none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _with(hashes, lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WORDS)]))))


def _bin(value: Column) -> Column:
    return F.shiftright(value, 56) + BINS // 2


def fingerprint(text: Column) -> Column:
    """Sixteen 64-bit words with four bits per bin; all null for a text without words."""
    # One marker per bin, the largest value in it, keeps the place of bins without a hash.
    markers = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                          lambda b: F.shiftleft(b.cast("bigint"), 56).bitwiseOR(F.lit((1 << 56) - 1)))
    smallest = _with(F.sort_array(F.concat(shingles(text), markers)), lambda all_: F.filter(
        all_, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(all_, i - 1)))))
    filled = _with(smallest, lambda bins: F.transform(
        bins, lambda x: F.when(x.bitwiseAND(F.lit((1 << 56) - 1)) != (1 << 56) - 1, x)))
    whole = _with(filled, lambda bins: F.transform(bins, lambda x, i: F.coalesce(
        x, *[F.get(bins, F.pmod(F.xxhash64(i, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(TRIES)],
        F.array_min(F.transform(F.filter(bins, lambda y: y.isNotNull()),
                                lambda y: F.struct(F.xxhash64(i, _bin(y)).alias("rank"), y.alias("y"))))["y"])))
    # Each bin keeps other bits of its hash, so a borrowed hash does not agree by chance everywhere.
    low = F.transform(whole, lambda x, i: F.call_function("shiftright", x, i % 13 * 4).bitwiseAND(F.lit(15)))
    return _with(low, lambda bits: F.transform(F.sequence(F.lit(0), F.lit(BINS // 16 - 1)), lambda word: F.aggregate(
        F.slice(bits, word * 16 + 1, F.lit(16)), F.lit(0).cast("bigint"),
        lambda packed, x: F.shiftleft(packed, 4).bitwiseOR(x))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common five-word runs, corrected for values that agree by chance.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    def different(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    unlike = F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda sum_, x: sum_ + x)
    empty_a, empty_b = F.get(a, F.lit(0)).isNull(), F.get(b, F.lit(0)).isNull()
    return F.when(empty_a | empty_b, (empty_a & empty_b).cast("double")).otherwise(
        F.greatest(F.lit(0.0), (1 - unlike / BINS - CHANCE) / (1 - CHANCE)))


def as_text(packed: Column) -> Column:
    """Hexadecimal text of a fingerprint; zeros for a text without words."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(F.coalesce(x, F.lit(0).cast("bigint"))), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: each column of the document with the next smaller doc_id, after the last the first.

    Ids are divided into ranges that are sorted separately, and the top document of
    each range is copied to the range above.  Null ids come last; equal ids follow
    their text.
    """
    spark = docs.sparkSession
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 10 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    # Ranges are numbered in reading order: the largest ids are range 0.
    place = F.lit(len(cuts))
    if cuts:
        place = F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: F.col("doc_id") <= c)), place)
    docs = docs.withColumn("_range", place)
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text"), F.col("text")]
    tops = (docs.groupBy("_range").agg(F.count("*").alias("rows")).orderBy("_range").collect())
    filled = [r["_range"] for r in tops]
    if not filled:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns]).drop("_range")
    before = {r: filled[i - 1] for i, r in enumerate(filled)}
    first = Window.partitionBy("_range").orderBy(*order)
    heads = (docs.withColumn("_rank", F.row_number().over(first)).where("_rank = 1").drop("_rank")
             .withColumn("_range", F.element_at(F.create_map(*[F.lit(x) for kv in before.items() for x in kv]),
                                                F.col("_range"))))
    both = docs.withColumn("_copy", F.lit(0)).unionByName(heads.withColumn("_copy", F.lit(1)))
    following = Window.partitionBy("_range").orderBy("_copy", *order)
    return (both.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
            .where("_copy = 0").drop("_copy", "_range"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, with their likeness.

    The edit replaces the last third of the characters by the start of the next document,
    in descending order of doc_id.  Null texts count as empty; equal texts have equal
    fingerprints.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = evaluate_once(docs, ["doc_id", "text"], {"packed": fingerprint(F.col("text"))})
    pairs = with_next(docs, ["text", "packed"])
    length = F.length("text").cast("long")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (length - third).cast("int")),
                      F.substring("next_text", F.lit(1), third))
    pairs = evaluate_once(pairs, ["doc_id", "packed", "next_packed"], {"n_chars": length, "edited": edited})
    pairs = evaluate_once(pairs, ["doc_id", "packed", "next_packed", "n_chars"], {
        "edited_sha256": F.sha2("edited", 256), "edited_packed": fingerprint(F.col("edited"))})
    return pairs.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("packed")).alias("fingerprint"),
                        as_text(F.col("edited_packed")).alias("edited_fingerprint"),
                        likeness(F.col("packed"), F.col("edited_packed")).alias("near_edited"),
                        likeness(F.col("packed"), F.col("next_packed")).alias("near_next"))
