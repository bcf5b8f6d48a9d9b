"""Align the tokens that two tokenizers make of the same text.

Both tokenizers see each text after one space.  Where a token of A and a token of B end at
the same byte, the text is cut: the tokens between two cuts are a group, and the two that
end there are linked.  Texts are divided at single spaces between words, where both
tokenizers always have a boundary, and all pieces of a batch are merged in lockstep: one
NumPy vector holds where every piece stands in A and in B, each step moves whoever is
behind, and finished pieces leave the vector.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cabflow.llm.words import blocks, bound_batches
from cabflow.session import run_dir
from cabflow.sources.tables import read_table

#: Least characters of a piece of text, except at its end.
PIECE = 600
#: Text bytes tokenized at once inside a task.
BLOCK = 1 << 18

#: How a byte-level BPE divides text before it merges bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups_sha256": "string", "links": "binary"}


def byte_level_vocabulary(tokenizer_json: str) -> list[bytes]:
    """Bytes of every token of a byte-level BPE, by id."""
    # Printable Latin-1 characters stand for themselves, all other bytes for characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    content = json.loads(tokenizer_json)
    entries = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    out = [b""] * (max(entries.values()) + 1)
    for text, i in entries.items():
        out[i] = bytes(byte_of[c] for c in text)
    return out


def piece_vocabulary(model) -> list[bytes]:
    """Bytes of every piece of a SentencePiece model, by id."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All id pairs that can end together, as sorted numbers ``id_a * len(b) + id_b``.

    One of two such tokens is the ending of the other.  So there are at most as many pairs as
    the vocabularies have bytes, however large the corpus is.
    """
    def by_bytes(vocabulary):
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(vocabulary):
            if token:
                ids.setdefault(token, []).append(i)
        return ids
    ids_a, ids_b = by_bytes(a), by_bytes(b)
    found = {i * len(b) + j for i, t in enumerate(a) for k in range(len(t)) for j in ids_b.get(t[k:], ())}
    found |= {i * len(b) + j for j, t in enumerate(b) for k in range(1, len(t)) for i in ids_a.get(t[k:], ())}
    return np.array(sorted(found), np.int64)


def pieces(text: str) -> list[str]:
    """Divide a text at single spaces between two other characters; the spaces are left out."""
    out, start = [], 0
    at = text.find(" ", PIECE)
    while 0 <= at < len(text) - 1:
        if text[at - 1].isspace() or text[at + 1].isspace():
            at = text.find(" ", at + 1)
        else:
            out.append(text[start:at])
            start = at + 1
            at = text.find(" ", start + PIECE)
    return [*out, text[start:]]


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray,
                      bounds_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of A and of B that end together, for all pieces at once.

    ``ends_a`` and ``ends_b`` are the byte offsets where tokens end in their piece; piece k
    has the tokens from ``bounds[k]`` to ``bounds[k + 1]``.
    """
    state = np.stack((bounds_a[:-1], bounds_b[:-1], bounds_a[1:], bounds_b[1:]))
    linked = []
    while True:
        state = state[:, (state[0] < state[2]) & (state[1] < state[3])]
        if not state.shape[1]:
            break
        a, b = ends_a[state[0]], ends_b[state[1]]
        linked.append(state[:2, a == b])
        state[0] += a <= b
        state[1] += b <= a
    if not linked:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    both = np.concatenate(linked, 1)
    return tuple(both[:, np.argsort(both[0], kind="stable")])


def _ends(ids: list[list[int]], size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids, the byte offset of each token's end in its piece, and the n + 1 bounds of the pieces."""
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int64)
    flat = np.fromiter(chain.from_iterable(ids), np.int64, int(bounds[-1]))
    total = np.concatenate(([0], np.cumsum(size[flat])))
    return flat, total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds)), bounds


#: The five decimal digits of every token id, with 0 in place of leading zeros.
_DIGITS = np.array([list(str(i).rjust(5, "\0").encode()) for i in range(100_000)], np.uint8)


def write_groups(a: np.ndarray, b: np.ndarray, place_a: np.ndarray, place_b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text, ``a1,a2|b1;`` and so on, and the offset at which each ends.

    Every token must belong to a group, so the last tokens of both sides are linked.
    """
    cells = np.zeros((len(a) + len(b), 6), np.uint8)
    group_a = np.searchsorted(place_a, np.arange(len(a)))
    group_b = np.searchsorted(place_b, np.arange(len(b)))
    # The tokens of A in a group come after those of B in earlier groups, and before those of B in their own.
    at_a = np.arange(len(a)) + np.concatenate(([0], place_b + 1))[group_a]
    at_b = np.arange(len(b)) + place_a[group_b] + 1
    for at, ids in ((at_a, a), (at_b, b)):
        cells[at, :5], cells[at, 5] = _DIGITS[ids], ord(",")
    cells[at_a[place_a], 5], cells[at_b[place_b], 5] = ord("|"), ord(";")
    used = cells != 0
    return cells[used].tobytes(), np.cumsum(used.sum(1))[at_b[place_b]]


class Aligner:
    """Both tokenizers, loaded once per task."""

    def __init__(self, json_a: str, model_b: bytes):
        import sentencepiece
        import tiktoken
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        self.bytes_a, self.bytes_b = byte_level_vocabulary(json_a), piece_vocabulary(self.b)
        # Merges are ranked by the id of what they make; special tokens are left out, so their strings are text.
        special = {t["id"] for t in json.loads(json_a)["added_tokens"]}
        ranks = {t: i for i, t in enumerate(self.bytes_a) if i not in special}
        self.a = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.size_a, self.size_b = (np.array([len(t) for t in v], np.int64) for v in (self.bytes_a, self.bytes_b))
        self.pairs = possible_links(self.bytes_a, self.bytes_b)

    def align(self, texts: list[str | None]) -> list[tuple]:
        """n_a, n_b, groups as text and links (numbers of ``pairs``) of each text."""
        none = (0, 0, b"", np.zeros(0, np.int32))
        parts = [pieces(t) if t else [] for t in texts]
        flat = [p for part in parts for p in part]
        if not flat:
            return [none] * len(texts)
        all_a = [self.a.encode_ordinary(" " + p) for p in flat]
        all_b = self.b.encode(flat, num_threads=1)
        a, b, counts, piece = [], [], [], 0
        for part in parts:
            first, piece = piece, piece + len(part)
            whole = bool(part) and all(
                b"".join([self.bytes_a[i] for i in x]) == b"".join([self.bytes_b[i] for i in y]) == b" " + p.encode()
                for p, x, y in zip(part, all_a[first:piece], all_b[first:piece]))
            counts.append(len(part) if whole else 0)
            if whole:
                a += all_a[first:piece]
                b += all_b[first:piece]
        if not a:
            return [none] * len(texts)
        (ids_a, ends_a, bounds_a), (ids_b, ends_b, bounds_b) = _ends(a, self.size_a), _ends(b, self.size_b)
        place_a, place_b = merge_in_lockstep(ends_a, ends_b, bounds_a, bounds_b)
        links = np.searchsorted(self.pairs, ids_a[place_a] * len(self.bytes_b) + ids_b[place_b]).astype(np.int32)
        written, ends = write_groups(ids_a, ids_b, place_a, place_b)
        # All offsets of a text follow from those of its first piece and of the next text's.
        starts = np.concatenate(([0], np.cumsum(counts)))
        at_a, at_b = bounds_a[starts], bounds_b[starts]
        link = np.searchsorted(place_a, at_a)
        at = np.concatenate(([0], ends))[link]
        return [(int(at_a[k + 1] - at_a[k]), int(at_b[k + 1] - at_b[k]), written[at[k]:at[k + 1] - 1], links[link[k]:link[k + 1]])
                if counts[k] else none for k in range(len(texts))]


def align_tokens(docs: DataFrame, json_a: str, model_b: bytes) -> DataFrame:
    """Add the alignment of each ``text`` in ``docs`` under two tokenizers.

    n_a, n_b, n_groups and n_links count tokens, groups and links; groups_sha256 is the hash of
    the groups as text (``a1,a2|b1;a3|b2``), and links holds a 32-bit number for each link, its
    place in ``possible_links``.  Null and empty texts, and texts that a tokenizer cannot give
    back byte by byte, have no tokens and an empty hash.  Columns of these names are replaced.
    """
    import hashlib
    bound_batches(docs.sparkSession)
    keep = [c for c in docs.columns if c not in ALIGNED]
    names = [f"c{k}" for k in range(len(keep))]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(json_a, model_b)
        for batch in batches:
            for part in blocks(batch, "_text", BLOCK):
                rows = aligner.align(part.column("_text").to_pylist())
                added = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                         *[pa.array([len(r[3]) for r in rows], pa.int64())] * 2,
                         pa.array([hashlib.sha256(r[2]).hexdigest() if r[0] else "" for r in rows], pa.string()),
                         pa.array([r[3].tobytes() for r in rows], pa.binary())]
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], *added], [*names, *ALIGNED])

    source = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(keep, names)], F.col("text").alias("_text"))
    schema = ", ".join([*[f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in zip(keep, names)],
                        *[f"{n} {t}" for n, t in ALIGNED.items()]])
    return source.mapInArrow(align, schema).select(*[F.col(n).alias(c) for c, n in zip(keep, names)], *ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in the whole table: link, count.

    Every task sends one row per pair that it has seen.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for links in batch.column("links"):
                part = np.bincount(np.frombuffer(links.as_py(), np.int32), minlength=len(total))
                part[:len(total)] += total
                total = part
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"link": pa.array(seen, pa.int64()), "count": pa.array(total[seen], pa.int64())})

    return (aligned.select("links").mapInArrow(count, "link bigint, count bigint")
            .groupBy("link").agg(F.sum("count").alias("count")))


def rate_links(aligned: DataFrame, json_a: str, model_b: bytes) -> DataFrame:
    """Replace ``links`` by n_best and count_sum, which compare each link with the whole table.

    count_sum adds up how often the links' pairs are linked in all texts.  n_best counts the links
    whose pair is the most frequent one of its B token.  The counts sent to the tasks have one
    entry per possible pair, a number fixed by the vocabularies.
    """
    aligner = Aligner(json_a, model_b)
    counts = np.zeros(len(aligner.pairs), np.int64)
    found = count_links(aligned).toPandas()
    counts[found["link"].to_numpy(np.int64)] = found["count"].to_numpy(np.int64)
    token_b = aligner.pairs % len(aligner.bytes_b)
    most = np.zeros(len(aligner.bytes_b), np.int64)
    np.maximum.at(most, token_b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[token_b]))

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def rate(links: pa.Array) -> pa.Array:
        count, best = shared.value
        rows = [np.frombuffer(x.as_py() or b"", np.int32) for x in links]
        return pa.StructArray.from_arrays([pa.array([int(best[x].sum()) for x in rows], pa.int64()),
                                           pa.array([int(count[x].sum()) for x in rows], pa.int64())], ["n_best", "count_sum"])

    keep = [c for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
    return aligned.select(*keep, rate("links").alias("_rated")).select(*keep, "_rated.*")


def align_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level BPE with a SentencePiece model on every document.

    ``tokenizers`` is the folder of the vocabulary files, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        json_a = f.read()
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        model_b = f.read()
    out = run_dir(spark, "token_alignment", folder)
    align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), json_a, model_b).drop("text").write.parquet(out)
    return rate_links(spark.read.parquet(out), json_a, model_b).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
