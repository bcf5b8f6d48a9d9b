"""Join texts whose sets of five-word runs are at least 80 % alike (Jaccard).

Texts with equal sets are one entry of the join.  Each set is embedded as a row of
MinHash tokens, and a chosen-path tree splits the sets: a node passes a set on to one
child for each of its tokens that the node samples, so similar sets share children.
Small buckets are compared by brute force, large ones are split again, and what is
still large at the deepest level is compared block by block.  Several runs of the
tree reach the target recall.  Sets that may be alike end in one group, and exact
intersections inside the groups decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from cabflow.llm.words import blocks, bound_batches, flat_bytes, mix, released, shingle_hashes, word_hashes
from cabflow.sources.tables import read_table

SIMILARITY = 0.8
TOKENS = 64
#: Runs of the tree. Sets that are just alike enough share a bucket of one run with probability
#: 0.63, 0.47 or 0.37 at depth 1, 2 or 3, so all runs miss such a pair in less than 1 of 250 cases.
RUNS, DEPTH = 12, 3
#: Sets in a bucket that is not split further, and sets per block of a comparison.
BUCKET = BLOCK = 512
#: Share of equal tokens from which sets are compared exactly: four standard deviations below SIMILARITY.
POSSIBLE = 0.6
#: Cells of a dense block of set members.
CELLS = 1 << 22

_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct run hashes of each text."""
    for part in blocks(pa.RecordBatch.from_arrays([column], ["text"])):
        hashes, bounds = shingle_hashes(*word_hashes(*flat_bytes(part.column("text"))))
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])


def _key(own: np.ndarray) -> int:
    """One hash for a whole set; 0 for the empty set."""
    return int(mix(own * np.uint64(0x9E3779B97F4A7C15)).sum().astype(np.int64)) if len(own) else 0


def _tokens(own: np.ndarray) -> bytes:
    """The low bits of one MinHash value per seed."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for low in range(0, len(own), 4096):
        part = own[low:low + 4096, None] * _SEEDS
        least = np.minimum(least, (part ^ (part >> np.uint64(29))).min(0))
    return mix(least).astype(np.uint16).tobytes()


@F.arrow_udf(StructType([StructField("set", LongType()), StructField("tokens", BinaryType())]))
def _embed(text: pa.Array) -> pa.Array:
    rows = [(_key(own), _tokens(own)) for own in _sets(text)]
    return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                       pa.array([r[1] for r in rows], pa.binary())], ["set", "tokens"])


@F.arrow_udf(StructType([StructField("set", LongType()), StructField("runs", BinaryType())]))
def _members(text: pa.Array) -> pa.Array:
    rows = [(_key(own), own.astype(np.uint32).tobytes()) for own in _sets(text)]
    return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                       pa.array([r[1] for r in rows], pa.binary())], ["set", "runs"])


@F.arrow_udf(LongType())
def set_key(text: pa.Array) -> pa.Array:
    """Hash of a text's set of five-word runs; 0 for null and for texts without words."""
    return pa.array([_key(own) for own in _sets(text)], pa.int64())


@F.arrow_udf(ArrayType(LongType()))
def _children(node: pa.Array, tokens: pa.Array) -> pa.Array:
    """The children to which a node passes a set: on average 1 / SIMILARITY of its tokens are sampled."""
    value = np.frombuffer(b"".join(tokens.to_pylist()), np.uint16).reshape(-1, TOKENS).astype(np.uint64)
    place = np.arange(TOKENS, dtype=np.uint64) << np.uint64(16)
    path = mix(node.to_numpy(zero_copy_only=False).view(np.uint64) + np.uint64(1))
    child = mix(path[:, None] ^ mix((value | place) + np.uint64(1)))
    chosen = (child >> np.uint64(32)) < np.uint64(2 ** 32 / (SIMILARITY * TOKENS))
    ends = np.concatenate(([0], np.cumsum(chosen.sum(1))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(mix(child[chosen]).view(np.int64)))


def _buckets(sets: DataFrame) -> DataFrame:
    """Buckets of the tree with more than one set: node, set, size."""
    at = sets.select("set", "tokens", F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1)).cast("array<long>")).alias("node"))
    out = None
    for depth in range(1, DEPTH + 1):
        paths = at.select("set", F.explode(_children("node", "tokens")).alias("node")).checkpoint()
        sizes = paths.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        paths = paths.join(sizes, "node").select("node", "set", "size")
        done = paths if depth == DEPTH else paths.where(F.col("size") <= BUCKET)
        out = done if out is None else out.unionByName(done)
        at = paths.where(F.col("size") > BUCKET).join(sets.select("set", "tokens"), "set")
    return out


def _compare(members: DataFrame, group: str, value: str,
             shared: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Compare all sets of each group; gives set, root and links.

    ``members`` has the group, its size, set, copies and the bytes that ``shared`` turns
    into a matrix of who is alike.  A large group is divided into blocks, and each pair of
    blocks is a comparison of its own, so a task never holds a whole group.  ``root`` is
    the smallest set that is connected to a set within its comparison, and ``links`` is the
    number of copies of all sets like it.
    """
    block_count = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set"), block_count).cast("int")
    partner = F.explode(F.sequence(F.lit(0), block_count - 1))
    pairs = (members.withColumn("_own", own).withColumn("_partner", partner)
             .select(F.xxhash64(group, F.least("_own", "_partner"), F.greatest("_own", "_partner")).alias("pair"),
                     "set", "copies", "_own", (F.col("_own") == F.col("_partner")).alias("same"), value))

    def finish(rows: list[tuple]) -> pa.RecordBatch:
        keys = np.array([r[0] for r in rows], np.int64)
        alike = shared([r[4] for r in rows])
        np.fill_diagonal(alike, False)
        if not rows[0][3]:
            block = np.array([r[2] for r in rows])
            alike &= block[:, None] != block
        root = keys.copy()
        while True:
            least = np.minimum(root, np.where(alike, root, np.iinfo(np.int64).max).min(1))
            if (least == root).all():
                break
            root = least
        links = alike @ np.array([r[1] for r in rows], np.int64)
        found = links > 0
        return pa.RecordBatch.from_pydict({"set": keys[found], "root": root[found], "links": links[found]})

    def compare(batches):
        pair, rows = None, []
        for batch in batches:
            for key, *row in zip(*[c.to_pylist() for c in batch.columns]):
                if key != pair and rows:
                    if len(rows) > 1:
                        yield finish(rows)
                    rows = []
                pair = key
                rows.append(row)
        if len(rows) > 1:
            yield finish(rows)

    return (pairs.repartition("pair").sortWithinPartitions("pair")
            .mapInArrow(lambda batches: released(compare(batches)), "set long, root long, links long"))


def _possible(tokens: list[bytes]) -> np.ndarray:
    value = np.frombuffer(b"".join(tokens), np.uint16).reshape(-1, TOKENS)
    equal = np.zeros((len(value), len(value)), np.uint8)
    for column in value.T:
        equal += column[:, None] == column
    return equal >= POSSIBLE * TOKENS


def _alike(runs: list[bytes]) -> np.ndarray:
    """Exact comparison by the products of membership columns, a block of columns at a time."""
    sizes = np.array([len(r) // 4 for r in runs])
    member, column = np.unique(np.frombuffer(b"".join(runs), np.uint32), return_inverse=True)
    row = np.repeat(np.arange(len(runs)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(1, CELLS // len(runs))
    common = np.zeros((len(runs), len(runs)))
    for low in range(0, len(member), width):
        a, b = np.searchsorted(column, (low, low + width))
        cells = np.zeros((len(runs), min(width, len(member) - low)), np.float32)
        cells[row[a:b], column[a:b] - low] = 1
        common += cells @ cells.T
    return common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-6


def connect(edges: DataFrame) -> DataFrame:
    """Smallest member (root) of the connected component of each set in ``edges`` (set, root)."""
    edges = edges.where("set != root").select("set", "root").distinct()
    both = edges.unionByName(edges.select(F.col("root").alias("set"), F.col("set").alias("root"))).checkpoint()
    labels = both.groupBy("set").agg(F.min("root").alias("root")).select(
        "set", F.least("set", "root").alias("root")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("set").alias("root"), F.col("root").alias("label")), "root").select("set", "label")
        least = (near.unionByName(labels.select("set", F.col("root").alias("label")))
                 .groupBy("set").agg(F.min("label").alias("label")))
        # Follow the label of the label, so long chains shrink by half each time.
        jump = labels.select(F.col("set").alias("label"), F.col("root").alias("further"))
        new = (least.join(jump, "label").join(labels, "set")
               .select("set", F.least("label", "further").alias("new"), "root").checkpoint())
        labels = new.select("set", F.col("new").alias("root"))
        if new.where("new != root").isEmpty():
            return labels


def join_similar(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Similar texts of ``docs`` (doc_id, text): the set of each row, and what the join says of each set.

    The first result has doc_id and set for every row.  The second has one row per set:
    ``class_id``, the smallest doc_id of all texts connected by links; ``n_links``, the
    number of other documents that are alike (copies included); and ``first``, true for the
    set that holds the class's first document.  Null texts and texts without words have
    equal, empty sets and so form one class.  Null ids are used only where a class has no other.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select("doc_id", _embed("text").alias("_s")).select("doc_id", "_s.*").checkpoint()
    sets = (rows.groupBy("set").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"),
                                    F.max("tokens").alias("tokens")).checkpoint())
    wordy = sets.where("set != 0")
    buckets = _buckets(wordy).join(wordy.select("set", "copies", "tokens"), "set")
    groups = connect(_compare(buckets, "node", "tokens", _possible))
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    wanted = groups.join(sizes, "root").join(sets.select("set", "copies", "doc_id"), "set")
    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    members = (wanted.join(texts, F.col("doc_id").eqNullSafe(F.col("_id")))
               .select("root", "size", "set", "copies", _members("text").alias("_m"))
               .where("set = _m.set").select("root", "size", "set", "copies", F.col("_m.runs").alias("runs"))
               .dropDuplicates(["set"]))
    alike = _compare(members, "root", "runs", _alike).checkpoint()
    links = alike.groupBy("set").agg(F.sum("links").alias("links"))
    found = (sets.drop("tokens").join(connect(alike), "set", "left").join(links, "set", "left")
             .withColumn("root", F.coalesce("root", "set")))
    heads = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "set")).alias("head"))
    return rows.select("doc_id", "set"), found.join(heads, "root").select(
        "set", F.col("head.doc_id").alias("class_id"), (F.col("head.set") == F.col("set")).alias("first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of similar texts, once."""
    _, sets = join_similar(docs)
    heads = sets.where("first").select(F.col("set").alias("_set"), F.col("class_id").alias("_class"))
    return (docs.withColumn("_set", set_key("text")).join(heads, "_set")
            .where(F.col("doc_id").eqNullSafe(F.col("_class"))).dropDuplicates(["_set"]).select(*docs.columns))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar texts that each document belongs to, and its number of links."""
    rows, sets = join_similar(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.join(sets, "set").select("doc_id", "class_id", "n_links")
