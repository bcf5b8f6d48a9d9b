"""Remove long strings that already occur earlier in the corpus.

A string of LENGTH bytes is found by the smallest hash of the short runs inside it, its
anchor, so equal strings always meet under the same hash.  Neighbouring strings with the
same anchor form a stretch, and a batch of texts gives a sorted array of stretches.
Arrays are merged like the levels of a logarithmic index: a new one is merge-scanned
against the last level while that is not larger.  Merging finds repeated stretches and
keeps only the earliest of each.  Every string holds SIDE more bytes before or after its
anchor.  Different stretches that agree there are compared string by string in a second
pass of the same kind; all others are done with.

Stretches and strings are equal if 128 bits of their hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType

from cabflow.llm.words import BLOCK_BYTES, bound_batches, flat_bytes, mix, released
from cabflow.sources.tables import read_table

#: Bytes of a repeated string, of the runs inside it, and the most strings in a stretch.
LENGTH, RUN, STRETCH = 100, 48, 64
#: Every string has this many bytes before its anchor, or after it.
SIDE = (LENGTH - RUN) // 2
#: Parts of the index per shuffle partition.  A task holds one part at a time.
PARTS = 2
#: Stretches with one anchor that a task looks at together; of more, all go to the second pass.
CROWD = 64

#: A sorted array of stretches holds one of these for each: the anchor's hash, a hash of all
#: bytes of the stretch and of those before and after its anchor, where it starts, its number
#: of strings, how far in its anchor is, and why it goes to the second pass: another stretch
#: agrees before (LEFT) or after (RIGHT) the anchor, or too many have the anchor (CROWDED).
ENTRY = np.dtype([("run", "u8"), ("content", "u4"), ("left", "u2"), ("right", "u2"), ("doc", "i8"), ("check", "u2"),
                  ("at", "u4"), ("strings", "u1"), ("anchor", "u1"), ("shared", "u1")])
LEFT, RIGHT, CROWDED = 1, 2, 4
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                                   0x27D4EB2F165667C5, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def _doubled(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of all runs of 16, 32 and 64 bytes."""
    out, h, size = {}, mix(data.astype(np.uint64) + np.uint64(1)), 1
    for factor in _FACTORS[:6]:
        h = h[:-size] * factor + h[size:]
        size *= 2
        if size in (16, 32, 64):
            out[size] = h
    return out


def _stretches(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, content and side hashes, text, offset in the text, strings and anchor of each stretch."""
    for low in range(0, len(data), BLOCK_BYTES):
        part = data[low:low + BLOCK_BYTES + LENGTH - 1]
        if len(part) < LENGTH:
            continue
        hashes = _doubled(part)
        runs = least = mix(hashes[32][:-16] * _FACTORS[6] + hashes[16][32:])
        size = 1
        while 2 * size <= LENGTH - RUN + 1:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        last = LENGTH - RUN + 1 - size
        least = np.minimum(least[:-last], least[last:])
        text = np.searchsorted(starts, np.arange(low, low + len(least)), side="right") - 1
        place = np.flatnonzero(np.arange(low, low + len(least)) + LENGTH <= starts[text + 1])
        if not len(place):
            continue
        begins = np.ones(len(place), bool)
        begins[1:] = (least[place[1:]] != least[place[:-1]]) | (place[1:] != place[:-1] + 1)
        # A stretch ends where its run does, so strings that repeat with a short period are not in one stretch.
        begins[1:] |= runs[place[:-1]] == least[place[:-1]]
        since = np.arange(len(place))
        begins |= (since - np.maximum.accumulate(np.where(begins, since, 0))) % STRETCH == 0
        first = place[begins]
        count = np.diff(np.append(np.flatnonzero(begins), len(place)))
        end = first + count + LENGTH - 1 - 64
        content = mix(hashes[64][first] * _FACTORS[0] + hashes[64][(first + end) // 2] * _FACTORS[1]
                      + hashes[64][end] * _FACTORS[2] + count.astype(np.uint64))
        # The anchor is the first run with the smallest hash.  Bytes beyond the text only matter to no string.
        window = first[:, None] + np.arange(LENGTH - RUN + 1)
        anchor = first + (runs[window] == least[first][:, None]).argmax(1)
        short, end = hashes[16], len(hashes[16]) - 1
        left = mix(short[np.maximum(anchor - SIDE, 0)] * _FACTORS[0] + short[np.maximum(anchor - 16, 0)])
        right = mix(short[np.minimum(anchor + RUN, end)] * _FACTORS[0] + short[np.minimum(anchor + RUN + SIDE - 16, end)])
        yield least[first], content, left, right, text[first], first + low - starts[text[first]], count, anchor - first


def _single_strings(data: np.ndarray, starts: np.ndarray, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of the string that starts at each given offset of a text."""
    out = np.zeros(len(at), np.uint64)
    place = starts[row] + at
    for k in range(LENGTH):
        out = out * _FACTORS[0] + data[place + k] + np.uint64(1)
    return mix(out), mix(out * _FACTORS[1] + data[place + LENGTH // 2])


def _entries(run, content, left, right, doc, check, at, strings, anchor) -> np.ndarray:
    out = np.zeros(len(run), ENTRY)
    bits = {"content": 0xFFFFFFFF, "left": 0xFFFF, "right": 0xFFFF}
    for name, values in zip(ENTRY.names, (run, content, left, right, doc, check, at, strings, anchor)):
        out[name] = values & np.uint64(bits[name]) if name in bits else values
    return out


def pack(rows: np.ndarray) -> bytes:
    """Entries as bytes, like bytes of all entries together, which compresses well."""
    return b"".join(np.ascontiguousarray(rows[f]).view(np.uint8).reshape(len(rows), -1).T.tobytes() for f in ENTRY.names)


def unpack(data: bytes) -> np.ndarray:
    """Entries from the bytes that ``pack`` made."""
    rows, at = np.zeros(len(data) // ENTRY.itemsize, ENTRY), 0
    for f in ENTRY.names:
        size = ENTRY[f].itemsize
        planes = np.frombuffer(data, np.uint8, size * len(rows), at).reshape(size, -1)
        rows[f] = np.ascontiguousarray(planes.T).view(ENTRY[f]).ravel()
        at += size * len(rows)
    return rows


def _agree(rows: np.ndarray, side: str) -> np.ndarray:
    """Which entries have the same anchor and the same bytes on one side of it as another."""
    order = np.lexsort((rows[side], rows["run"]))
    run, bytes_ = rows["run"][order], rows[side][order]
    same = (run[1:] == run[:-1]) & (bytes_[1:] == bytes_[:-1])
    out = np.zeros(len(rows), bool)
    out[order] = np.append(same, False) | np.insert(same, 0, False)
    return out


def merge(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two arrays; returns the earliest entry of each stretch, and the later ones.

    Entries that may have single strings in common are marked as shared.
    """
    rows = np.concatenate((a, b))
    rows = rows[np.argsort(rows["run"], kind="stable")]
    same = rows["run"][1:] == rows["run"][:-1]
    tied = np.append(same, False) | np.insert(same, 0, False)
    part = rows[tied]
    if not len(part):
        return rows, part
    what = ("run", "content", "left", "right")
    part = part[np.lexsort([part[f] for f in ("at", "check", "doc", *what[::-1])])]
    place = np.arange(len(part))
    new_run = np.insert(part["run"][1:] != part["run"][:-1], 0, True)
    new = new_run.copy()
    for f in what[1:]:
        new[1:] |= part[f][1:] != part[f][:-1]
    first = part[np.maximum.accumulate(np.where(new, place, 0))]
    # A row given twice is one document, not a copy of itself.
    itself = (part["doc"] == first["doc"]) & (part["check"] == first["check"]) & (part["at"] == first["at"])
    begins = np.flatnonzero(new_run)
    crowded = np.maximum.reduceat(part["shared"], begins) >= CROWDED
    distinct = part[new]
    part["shared"][new] = distinct["shared"] | (_agree(distinct, "left") * LEFT + _agree(distinct, "right") * RIGHT).astype(np.uint8)
    part["shared"][np.repeat(crowded, np.diff(np.append(begins, len(part))))] = CROWDED
    rows[tied] = part
    keep = np.ones(len(rows), bool)
    keep[tied] = new
    return rows[keep], part[~new & ~itself]


class Levels:
    """Sorted arrays whose sizes grow geometrically."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        """Insert a batch; yields the entries found to be repeats."""
        batch, repeated = merge(batch, batch[:0])
        yield repeated
        while self.levels and len(self.levels[-1]) <= 2 * len(batch):
            batch, repeated = merge(self.levels.pop(), batch)
            yield repeated
        self.levels.append(batch)

    def finish(self) -> Iterator[np.ndarray]:
        """Merge all levels into one; yields the entries found to be repeats."""
        while len(self.levels) > 1:
            batch, repeated = merge(self.levels.pop(), self.levels.pop())
            self.levels.append(batch)
            yield repeated


def _blocks(rows: np.ndarray, buckets: int, settled: bool) -> Iterator[pa.RecordBatch]:
    """Cut an array by anchor into packed blocks, one for each bucket.

    Settled entries stay together and travel without their hashes, which nothing compares any more.
    """
    if settled:
        rows = rows.copy()
        for f in ("run", "content", "left", "right"):
            rows[f] = 0
        bucket = np.full(len(rows), len(rows) % buckets, np.int32)
    else:
        bucket = (rows["run"] % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((rows["doc"], bucket))
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(ends)):
        yield pa.RecordBatch.from_pydict({"bucket": pa.array([b], pa.int32()), "settled": [settled],
                                          "rows": pa.array([pack(rows[order[ends[b]:ends[b + 1]]])], pa.binary())})


def _local_arrays(parts: Iterator[np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Merge one task's arrays and cut the result by anchor, so that copies inside a task travel once."""
    index = Levels()
    for part in parts:
        for repeated in index.add(part):
            repeated["shared"] = 0
            yield from _blocks(repeated, buckets, True)
    for repeated in index.finish():
        repeated["shared"] = 0
        yield from _blocks(repeated, buckets, True)
    for level in index.levels:
        # One entry tells other tasks that its anchor is crowded; the rest need no wider search.
        many = np.zeros(len(level), bool)
        many[CROWD:] = level["run"][CROWD:] == level["run"][:-CROWD]
        level["shared"][np.isin(level["run"], np.unique(level["run"][many]))] = CROWDED
        crowded = level["shared"] >= CROWDED
        rest = crowded.copy()
        rest[1:] &= level["run"][1:] == level["run"][:-1]
        rest[:1] = False
        yield from _blocks(level[rest], buckets, True)
        yield from _blocks(level[~rest], buckets, False)


def _merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the arrays of all tasks, bucket by bucket; gives repeats, and the shared entries that are left."""
    def out(rows):
        # Only strings that hold the bytes on which another stretch agrees can be repeated.
        side, strings = rows["anchor"].astype(np.int64) - SIDE, rows["strings"].astype(np.int64)
        skip = np.where(rows["shared"] == RIGHT, np.maximum(side, 0), 0)
        strings = np.where(rows["shared"] == LEFT, np.minimum(strings, side + 1), strings) - skip
        some = strings > 0
        return pa.RecordBatch.from_pydict({
            "doc": pa.array(rows["doc"][some]), "check": pa.array(rows["check"][some].astype(np.int32)),
            "span": pa.array(((rows["at"] + skip) * 256 + strings)[some]), "shared": pa.array(rows["shared"][some] > 0)})

    def rest(index):
        for repeated in index.finish():
            repeated["shared"] = 0
            yield out(repeated)
        for level in index.levels:
            yield out(level[level["shared"] > 0])

    index, bucket = Levels(), None
    for batch in batches:
        for b, settled, data in zip(*[c.to_pylist() for c in batch.columns]):
            if b != bucket:
                yield from rest(index)
                index, bucket = Levels(), b
            if settled:
                yield out(unpack(data))
                continue
            for repeated in index.add(unpack(data)):
                repeated["shared"] = 0
                yield out(repeated)
    yield from rest(index)


def _search(texts: DataFrame, arrays) -> DataFrame:
    """Run ``arrays`` over the texts and merge what its tasks give, by run."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = PARTS * partitions
    return (texts.mapInArrow(lambda batches: released(_local_arrays(arrays(batches), buckets)), "bucket int, settled boolean, rows binary")
            .repartition(partitions, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: released(_merge_buckets(batches)), "doc long, check int, span long, shared boolean"))


def _stretch_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        doc, check = batch.column("doc").to_numpy(), batch.column("check").to_numpy()
        for run, content, left, right, row, at, strings, anchor in _stretches(*flat_bytes(batch.column("text"))):
            yield _entries(run, content, left, right, doc[row], check[row], at, strings, anchor)


def _string_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        doc, check = batch.column("doc").to_numpy(), batch.column("check").to_numpy()
        data, starts = flat_bytes(pa.array(_decompress(batch.column("text")), pa.large_binary()))
        spans = batch.column("spans")
        row = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
        span = spans.flatten().to_numpy()
        for low in range(0, len(span), 10_000):
            part, count = span[low:low + 10_000], span[low:low + 10_000] % 256
            owner = np.repeat(row[low:low + 10_000], count)
            at = np.repeat(part // 256 - np.cumsum(count) + count, count) + np.arange(count.sum())
            run, content = _single_strings(data, starts, owner, at)
            sides = content >> np.uint64(32), content >> np.uint64(48)
            yield _entries(run, content, *sides, doc[owner], check[owner], at, 1, 0)


@F.arrow_udf(BinaryType())
def _compressed(text: pa.Array) -> pa.Array:
    """Texts as they travel to their spans; null stays null."""
    pack_text = zstandard.ZstdCompressor(level=3).compress
    return pa.array([None if t is None else pack_text(t) for t in text.cast(pa.binary()).to_pylist()], pa.binary())


def _decompress(column: pa.Array) -> list[bytes | None]:
    unpack_text = zstandard.ZstdDecompressor().decompress
    return [None if t is None else unpack_text(t) for t in column.to_pylist()]


def cut(text: bytes, spans: list[int]) -> tuple[bytes, int, int]:
    """Drop the strings of all ``spans``; returns the rest, the bytes and the runs removed."""
    span = np.sort(np.array(spans, np.int64))
    begin, end = span // 256, np.maximum.accumulate(span // 256 + span % 256 + LENGTH - 1)
    new = np.insert(begin[1:] > end[:-1], 0, True)
    begin, end = begin[new], np.append(end[:-1][new[1:]], end[-1])
    kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(text)]))
    return kept, len(text) - len(kept), len(begin)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Replace ``text`` in ``docs`` (doc_id, text) by kept (binary), n_removed and n_spans.

    A byte is removed if a string of LENGTH bytes that covers it also starts earlier: in a
    document with a smaller doc_id, or earlier in the same one.  All strings are judged on
    the input.  Of a null text, kept is null.  Null ids come last.  Rows that repeat both id
    and text are one document and are cut alike; other rows with the same id are told apart
    by 16 bits of a hash.  Input columns with the added names are replaced.
    """
    bound_batches(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    identity = {"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)),
                "check": (F.crc32(text) % (1 << 16)).cast("int")}
    texts = docs.select(*[c.alias(name) for name, c in identity.items()], "text")
    found = _search(texts, _stretch_arrays).checkpoint()
    partly = (found.where("shared").groupBy("doc", "check").agg(F.collect_set("span").alias("spans")))
    strings = _search(texts.withColumn("text", _compressed("text")).join(partly, ["doc", "check"]), _string_arrays)
    spans = (found.where("not shared").unionByName(strings.where("not shared"))
             .groupBy("doc", "check").agg(F.collect_list("span").alias("spans")))

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def apply(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [(t, 0, 0) if s is None or t is None else cut(t, s) for t, s in zip(_decompress(text), spans.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.binary(), pa.int64(), pa.int64()))],
            ["kept", "n_removed", "n_spans"])

    keep = [c for c in docs.columns if c not in ("text", "kept", "n_removed", "n_spans")]
    return (docs.select(*keep, _compressed("text").alias("_text"), *[c.alias(f"_{name}") for name, c in identity.items()])
            .join(spans.withColumnsRenamed({"doc": "_doc", "check": "_check", "spans": "_spans"}), ["_doc", "_check"], "left")
            .select(*keep, apply("_text", "_spans").alias("_cut")).select(*keep, "_cut.*"))


def readable(kept: Column) -> Column:
    """What is left of a text as a string, without the halves of characters that were cut."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if b is None else b.decode("utf-8", "ignore") for b in column.to_pylist()], pa.string())
    return decode(kept)


def remove_document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings leaves of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", (F.coalesce(F.octet_length("kept"), F.lit(0)) + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))
