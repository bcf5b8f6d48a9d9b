"""Find benchmark items that leaked into texts, allowing for small edits.

An item of m characters that occurs with at most k edits shares at least
m - q + 1 - k q runs of q characters with its copy, on neighbouring diagonals.
Shared runs are counted in overlapping bands of diagonals, and bands that reach
this number are aligned character by character.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cabflow.llm.words import blocks, bound_batches, flat_bytes, mix
from cabflow.sources.tables import read_table

#: Characters (UTF-8 bytes) per run.
RUN = 10
#: Edits allowed, as a share of an item's length.
EDITS = 0.05
#: Item bytes that one index holds; larger benchmarks are searched in several indexes.
INDEX_BYTES = 1 << 20
_FILTER_BITS = 22

_SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))


def fold(text: bytes) -> bytes:
    """Drop differences of case, in all scripts, and between kinds of ASCII white space."""
    return text.decode(errors="surrogateescape").casefold().encode(errors="surrogateescape").translate(_SPACES)


def _unfolded_end(text: bytes, end: int) -> int:
    """The byte of ``text`` at which its folded form has reached ``end`` bytes; folding can change lengths."""
    if text.isascii():
        return end
    chars = text.decode(errors="surrogateescape")
    size = lambda k: len(chars[:k].casefold().encode(errors="surrogateescape"))
    return len(chars[:bisect_left(range(len(chars)), end, key=size)].encode(errors="surrogateescape"))


def _runs(text: np.ndarray) -> np.ndarray:
    """Hash of the RUN characters that start at each position."""
    if len(text) < RUN:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(text) - RUN + 1, np.uint64)
    wide = text.astype(np.uint64)
    for k in range(RUN):
        out *= np.uint64(0x100000001B3)
        out += wide[k:k + len(out)]
    return mix(out)


def align(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``region``, and where that part ends."""
    place = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, c in enumerate(item):
        step = row + 1
        step[1:] = np.minimum(step[1:], row[:-1] + (region != c))
        row = np.minimum.accumulate(step - place) + place
    return int(row.min()), int(row.argmin())


@dataclass
class LeakIndex:
    """Runs of characters of a bounded set of items."""

    ids: list
    items: list[np.ndarray]

    def __post_init__(self):
        runs = [_runs(item) for item in self.items]
        keys = np.concatenate([*runs, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        place = np.concatenate([*[np.arange(len(r)) for r in runs], np.zeros(0, np.int64)])
        order = np.argsort(keys, kind="stable")
        self.keys, first = np.unique(keys[order], return_index=True)
        self.first, self.owner, self.place = np.append(first, len(keys)), owner[order], place[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - _FILTER_BITS)] = True
        lengths = np.array([len(item) for item in self.items], np.int64)
        # Short items allow fewer edits, so that they must still share a run.
        self.edits = np.maximum(0, np.minimum((EDITS * lengths).astype(np.int64), (lengths - RUN) // RUN))
        self.shared = lengths - RUN + 1 - self.edits * RUN

    def find(self, data: np.ndarray, starts: np.ndarray) -> list[list[dict]]:
        """For each text the items in it: id, edits, and the byte after their copy."""
        found: list[dict[int, dict]] = [{} for _ in starts[1:]]
        texts = [data[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
        own = [fold(text) for text in texts]
        folded = np.frombuffer(b"".join(own), np.uint8)
        starts = np.cumsum([0, *map(len, own)])
        runs = _runs(folded)
        hits = np.flatnonzero(self.filter[runs >> np.uint64(64 - _FILTER_BITS)])
        if len(hits):
            at = np.minimum(np.searchsorted(self.keys, runs[hits]), len(self.keys) - 1)
            exact = self.keys[at] == runs[hits]
            hits, at = hits[exact], at[exact]
            times = self.first[at + 1] - self.first[at]
            entry = np.arange(times.sum()) + np.repeat(self.first[at] - np.concatenate(([0], np.cumsum(times)[:-1])), times)
            owner = self.owner[entry]
            diagonal = np.repeat(hits, times) - self.place[entry] + max(map(len, self.items))
            width = 2 * (self.edits[owner] + 1)
            for shift in (0, 1):
                band = (diagonal + shift * width // 2) // width
                code, count = np.unique(owner * (1 << 40) + band, return_counts=True)
                item = code >> 40
                full = count >= self.shared[item]
                for i, b in zip(item[full].tolist(), (code[full] & ((1 << 40) - 1)).tolist()):
                    self._confirm(i, b, shift, folded, starts, found)
        return [[{**leaks[k], "end": _unfolded_end(text, leaks[k]["end"])} for k in sorted(leaks)]
                for text, leaks in zip(texts, found)]

    def _confirm(self, i: int, band: int, shift: int, folded: np.ndarray, starts: np.ndarray,
                 found: list[dict[int, dict]]) -> None:
        """Align one item with the stretch of text that a band covers, in each text it touches."""
        width, length = 2 * (int(self.edits[i]) + 1), len(self.items[i])
        low = band * width - shift * width // 2 - max(map(len, self.items))
        begin, end = low - int(self.edits[i]), low + width + length + int(self.edits[i])
        text = int(np.searchsorted(starts, max(begin, 0), side="right")) - 1
        while text < len(found) and starts[text] < end:
            a, b = max(begin, int(starts[text])), min(end, int(starts[text + 1]))
            if b - a >= length - self.edits[i]:
                region = folded[a:b]
                exact = region.tobytes().find(self.items[i].tobytes())
                edits, stop = (0, exact + length) if exact >= 0 else align(self.items[i], region)
                best = found[text].get(i)
                if edits <= self.edits[i] and (best is None or edits < best["edits"]):
                    found[text][i] = {"item_id": self.ids[i], "edits": edits, "end": int(a + stop - starts[text])}
            text += 1


def build_indexes(items: DataFrame) -> list[LeakIndex]:
    """Indexes of all of ``items`` (item_id, text), each of about INDEX_BYTES at most.

    Null texts and texts shorter than RUN bytes are left out: they say nothing about a leak.
    """
    bound_batches(items.sparkSession)
    items = items.where(F.octet_length("text") >= RUN).select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // INDEX_BYTES)
    out = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        rows.sort(key=lambda r: (r.item_id is None, r.item_id, r.text))
        if rows:
            out.append(LeakIndex([r.item_id for r in rows],
                                 [np.frombuffer(fold(r.text.encode()), np.uint8) for r in rows]))
    return out


def leaked_items(indexes: list[LeakIndex], text: Column) -> Column:
    """Array of the items found in each whole text (item_id, edits, end); null texts have none."""
    kind = "array<struct<item_id: bigint, edits: int, end: bigint>>"

    def search(index: LeakIndex) -> Column:
        @F.arrow_udf(kind)
        def find(column: pa.Array) -> pa.Array:
            rows = [row for part in blocks(pa.RecordBatch.from_arrays([column], ["text"]))
                    for row in index.find(*flat_bytes(part.column("text")))]
            return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()),
                                                      ("end", pa.int64())])))
        return find(text)
    return F.concat(F.array().cast(kind), *map(search, indexes))


def find_document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it contains."""
    indexes = build_indexes(read_table(spark, folder, "benchmark"))
    return (read_table(spark, folder, "documents")
            .select("doc_id", F.explode(leaked_items(indexes, F.col("text"))).alias("leak"))
            .select("doc_id", "leak.*"))
