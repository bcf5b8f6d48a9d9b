"""Hashing of words and word shingles over whole Arrow text columns at once."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Text bytes handled at once inside a task; numpy temporaries are a few dozen times this.
BLOCK_BYTES = 1 << 19
#: Bytes that Spark hands to a Python worker at once; by default 64 MB, which both sides then hold several times.
BATCH_BYTES = 4 << 20

_BYTE = np.arange(256)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_ALNUM = ((_BYTE >= 48) & (_BYTE <= 57)) | _UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)

#: Byte tables for ``word_hashes``: 0 separates words, other values are hashed.
#: PLAIN splits at ASCII white space; LOOSE also drops ASCII punctuation. Both ignore A-Z case.
PLAIN = np.where(_SPACE, 0, np.where(_UPPER, _BYTE + 32, _BYTE) + 1).astype(np.uint64)
LOOSE = np.where(_ALNUM, PLAIN, 0).astype(np.uint64)


def bound_batches(spark: SparkSession) -> None:
    """Have the session hand texts to Python workers in batches of about BATCH_BYTES."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def give_back() -> None:
    """Return freed memory to the system, since workers wait for further tasks and keep what they freed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def released(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows; once they end, the memory that made them is given back."""
    yield from rows
    give_back()


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def blocks(batch: pa.RecordBatch, column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``size`` text bytes, or one longer row."""
    _, starts = flat_bytes(batch.column(column))
    at = 0
    while at < len(starts) - 1:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
    give_back()


def word_hashes(data: np.ndarray, starts: np.ndarray,
                table: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the n + 1 offsets of each row's words."""
    codes = table[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = starts[:-1][starts[:-1] < starts[1:]]
    begins[rows] = inside[rows]
    first = np.flatnonzero(begins)
    bounds = np.searchsorted(first, starts)
    if not len(first):
        return np.zeros(0, np.uint64), bounds
    place = np.arange(first[0], len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    powers = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    return mix(np.add.reduceat(codes[first[0]:] * powers[place], np.arange(0, 1) if len(first) == 1
                               else first - first[0])), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray,
                   length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``length`` words; a shorter, non-empty row has one run of all its words."""
    counts = np.diff(bounds)
    runs = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    offsets = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], runs)
    end = np.repeat(bounds[1:], runs)
    padded = np.append(words, np.zeros(length, np.uint64))
    out = np.zeros(len(at), np.uint64)
    for k in range(length):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + np.where(at + k < end, padded[at + k], 0)
    return mix(out), offsets
