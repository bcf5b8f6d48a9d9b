"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model over four characters.  Runs
of up to four characters are packed into 64-bit codes, stored in sorted arrays
with one column of log-probabilities per language.  The language with the
lowest cross-entropy per character wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cabflow.llm.quality import held_out
from cabflow.llm.words import blocks, bound_batches
from cabflow.sources.tables import read_table

ORDER = 4
DISCOUNT = 0.75
#: Most training documents per language; a fifth of them calibrate the confidence.
DOCUMENTS_PER_LANGUAGE = 400

_LETTER = np.array([chr(c).isalpha() for c in range(0x10000)])


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised 16-bit characters of all texts, the ends of each text, and whether it has letters.

    Letters are lower-cased and every run of other characters becomes one space.
    Three zeros follow each text, so the next one starts without a context.
    """
    clean = [(t or "").lower().replace("\0", " ") for t in texts]
    gap = "\0" * (ORDER - 1)
    units = np.frombuffer((gap + gap.join([*clean, ""])).encode("utf-16-le", "surrogatepass"), np.uint16)
    letters = _LETTER[units]
    wide = (units >= 0xD800) & (units < 0xE000)
    units = np.where(letters | wide | (units == 0), units, 32).astype(np.uint64)
    keep = np.ones(len(units), bool)
    keep[1:] = (units[1:] != 32) | (units[:-1] != 32)
    units, letters = units[keep], letters[keep]
    gaps = np.flatnonzero(units == 0).reshape(-1, ORDER - 1)
    found = np.concatenate(([0], np.cumsum(letters)))
    has = found[gaps[1:, 0]] > found[gaps[:-1, -1]]
    for i in np.flatnonzero(~has):
        has[i] = any(c.isalpha() for c in clean[i])
    return units, gaps, has


def grams(units: np.ndarray) -> np.ndarray:
    """The code of the four characters that end at each position from the fourth on."""
    code = units[ORDER - 1:].copy()
    for back in range(1, ORDER):
        code |= units[ORDER - 1 - back:len(units) - back] << np.uint64(16 * back)
    return code[code & np.uint64(0xFFFF) != 0]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _tail(keys: np.ndarray, order: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * order) - 1)


class KneserNey:
    """One language's interpolated model, from the counts of its four-character codes."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.keys, self.counts, self.contexts = {}, {}, {}
        for order in range(ORDER, 0, -1):
            at = np.argsort(codes)
            self.keys[order], self.counts[order] = codes[at], counts[at].astype(np.float64)
            context, first = np.unique(codes[at] >> np.uint64(16), return_index=True)
            total = np.add.reduceat(self.counts[order], first) if len(first) else np.zeros(0)
            kinds = np.diff(np.append(first, len(at)))
            self.contexts[order] = context, total, kinds
            # Lower orders count in how many different contexts a character follows.
            codes, counts = np.unique(_tail(codes, order - 1), return_counts=True)

    def probability(self, order: int, codes: np.ndarray) -> np.ndarray:
        """Probability of each code's last character after the ones before it."""
        if order == 0:
            return np.full(len(codes), 1 / 0x10000)
        context, total, kinds = self.contexts[order]
        lower = self.probability(order - 1, _tail(codes, order - 1))
        if not len(context):
            return lower
        at, known = _find(context, codes >> np.uint64(16))
        here, seen = _find(self.keys[order], codes)
        own = np.where(seen, np.maximum(self.counts[order][here] - DISCOUNT, 0), 0)
        return np.where(known, (own + DISCOUNT * kinds[at] * lower) / total[at], lower)

    def backoff(self, order: int, contexts: np.ndarray) -> np.ndarray:
        """Weight of the lower order after each context."""
        context, total, kinds = self.contexts[order]
        if not len(context):
            return np.ones(len(contexts))
        at, known = _find(context, contexts)
        return np.where(known, DISCOUNT * kinds[at] / total[at], 1.0)


@dataclass
class LanguageModel:
    """Sorted code arrays with one log-probability column per language."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]
    backoffs: dict[int, tuple[np.ndarray, np.ndarray]]
    sharpness: float = 20.0
    limit: float = float("inf")

    def log_probabilities(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """A row per code: the log-probability of its last character in each language."""
        if order == 0:
            return np.full((len(codes), len(self.languages)), -np.log(0x10000), np.float32)
        keys, values = self.tables[order]
        at, seen = _find(keys, codes)
        out = values[at] if len(keys) else np.zeros((len(codes), len(self.languages)), np.float32)
        rest = np.flatnonzero(~seen)
        if len(rest):
            contexts, weights = self.backoffs[order]
            back, known = _find(contexts, codes[rest] >> np.uint64(16))
            lower = self.log_probabilities(_tail(codes[rest], order - 1), order - 1)
            if len(contexts):
                lower = lower + np.where(known[:, None], weights[back], 0)
            out[rest] = lower
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and whether it has letters."""
        units, gaps, has = characters(texts)
        codes = grams(units)
        sizes = gaps[1:, 0] - gaps[:-1, -1] - 1
        out = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(sizes)
        if len(full):
            first = np.concatenate(([0], np.cumsum(sizes)[:-1]))[full]
            out[full] = -np.add.reduceat(self.log_probabilities(codes), first, axis=0, dtype=np.float64) / sizes[full, None]
        return out, has

    def confidences(self, entropies: np.ndarray) -> np.ndarray:
        """Calibrated probability of each language."""
        x = -self.sharpness * (entropies - entropies.min(1, keepdims=True))
        return np.exp(x) / np.exp(x).sum(1, keepdims=True)


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Combine the languages' models into shared sorted arrays."""
    names = sorted(counts)
    models = [KneserNey(*counts[name]) for name in names]
    tables, backoffs = {}, {}
    for order in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([m.keys[order] for m in models])) if models else np.zeros(0, np.uint64)
        tables[order] = keys, np.log(np.stack([m.probability(order, keys) for m in models], 1)).astype(np.float32) if models else None
        contexts = np.unique(keys >> np.uint64(16))
        backoffs[order] = contexts, np.log(np.stack([m.backoff(order, contexts) for m in models], 1)).astype(np.float32) if models else None
    return LanguageModel(names, tables, backoffs)


def fit_language_model(docs: DataFrame, most: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on whole texts of at most ``most`` documents per language, chosen by a hash of their id.

    Four fifths of them give the character counts, which Spark adds up; the rest set
    the sharpness of the confidence and the entropy above which a text is rejected.
    """
    bound_batches(docs.sparkSession)
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(F.col("lang").isNotNull()).select("doc_id", "lang")
              .withColumn("pick", F.row_number().over(pick)).where(F.col("pick") <= most))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count(batches):
        for batch in batches:
            for part in blocks(batch):
                names = np.array(part.column("lang").to_pylist(), object)
                texts = np.array(part.column("text").to_pylist(), object)
                for name in set(names.tolist()):
                    codes, n = np.unique(grams(characters(texts[names == name].tolist())[0]), return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([name] * len(codes), pa.string()),
                        "code": pa.array(codes.view(np.int64)), "n": pa.array(n)})

    fitted = F.col("pick") % 5 != 0
    table = (sample.where(fitted).select("lang", "text").mapInArrow(count, "lang string, code long, n long")
             .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    model = build_model({name: (own["code"].to_numpy().view(np.uint64), own["n"].to_numpy())
                         for name, own in table.groupby("lang")})
    trial = sample.where(~fitted).select("lang", entropy_columns(model, F.col("text")).alias("e")).collect()
    trial = [r for r in trial if r.lang in model.languages and r.e.has_letter]
    if trial:
        entropies = np.array([r.e.entropies for r in trial])
        right = entropies[np.arange(len(trial)), [model.languages.index(r.lang) for r in trial]]
        loss = {}
        for sharpness in 2.0 ** np.arange(0, 8):
            x = -sharpness * (entropies - right[:, None])
            loss[float(sharpness)] = np.log(np.exp(np.clip(x, -50, 50)).sum(1)).mean()
        model.sharpness = min(loss, key=loss.get)
        model.limit = float(right.mean() + 6 * right.std())
    return model


def entropy_columns(model: LanguageModel, text: Column) -> Column:
    """Struct of the entropies per language and whether the text has a letter."""
    @F.arrow_udf("struct<entropies: array<double>, has_letter: boolean>")
    def measure(column: pa.Array) -> pa.Array:
        rows = []
        for part in blocks(pa.RecordBatch.from_arrays([column], ["text"])):
            entropies, has = model.entropies(part.column("text").to_pylist())
            rows.append((entropies, has))
        entropies = np.concatenate([e for e, _ in rows] or [np.zeros((0, len(model.languages)))])
        ends = pa.array(np.arange(len(entropies) + 1) * len(model.languages), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(entropies.ravel())),
             pa.array(np.concatenate([h for _, h in rows] or [np.zeros(0, bool)]))],
            ["entropies", "has_letter"])
    return measure(text)


def identify_language(model: LanguageModel, text: Column) -> Column:
    """Struct (lang_pred, score, accepted) for each whole text.

    ``und`` with score 0 for texts that are null or have no letter.  ``accepted`` is
    false where even the best language explains the text worse than its own texts.
    """
    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def identify(column: pa.Array) -> pa.Array:
        names, scores, accepted = [], [], []
        for part in blocks(pa.RecordBatch.from_arrays([column], ["text"])):
            if not model.languages:
                names += ["und"] * len(part)
                scores += [0.0] * len(part)
                accepted += [False] * len(part)
                continue
            entropies, has = model.entropies(part.column("text").to_pylist())
            best = entropies.argmin(1)
            names += [model.languages[b] if h else "und" for b, h in zip(best, has)]
            scores += np.where(has, model.confidences(entropies).max(1), 0).tolist()
            accepted += (has & (entropies.min(1) <= model.limit)).tolist()
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            ["lang_pred", "score", "accepted"])
    return identify(text)


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with models of three quarters of the labelled ids."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out(2, 4)))
    return (docs.select("doc_id", held_out(2, 4).alias("held_out"),
                        identify_language(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))
