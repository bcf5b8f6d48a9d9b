"""Document quality by attention over passages.

A document is a bag of passages.  Each passage is encoded from its character
statistics, a gated attention weighs the passages, and the weighted sum is
classified.  Only documents carry labels; the attention learns which passages
decide them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cabflow.llm.words import blocks, bound_batches, flat_bytes
from cabflow.sources.tables import read_table

PASSAGE_BYTES = 2000
#: Most labelled documents the model is fitted on.
TRAINING_DOCUMENTS = 4000
HIDDEN = 24
EPOCHS = 60

# Characters: each ASCII code on its own, other bytes in eight ranges.
_CHARACTER = np.where(np.arange(256) < 128, np.arange(256), 128 + (np.arange(256) - 128) // 16)
_CODE = np.arange(256)
# Kinds: 0 other symbol, 1 lower, 2 upper, 3 digit, 4 blank, 5 line break, 6 sentence mark, 7 non-ASCII.
_KIND = np.select(
    [(_CODE >= 97) & (_CODE <= 122), (_CODE >= 65) & (_CODE <= 90), (_CODE >= 48) & (_CODE <= 57),
     (_CODE == 32) | (_CODE == 9), (_CODE == 10) | (_CODE == 13), np.isin(_CODE, list(b".,;:'\"()-?")),
     _CODE >= 128], [1, 2, 3, 4, 5, 6, 7], 0)
FEATURES = 136 + 64


def encode_passages(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the first passage of each document.

    Passages divide a whole text evenly; an empty text has one passage of zeros.
    """
    lengths = np.diff(starts)
    parts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    first = np.concatenate(([0], np.cumsum(parts)))
    within = np.arange(len(data)) - np.repeat(starts[:-1], lengths)
    passage = np.repeat(first[:-1], lengths) + within * np.repeat(parts, lengths) // np.maximum(
        1, np.repeat(lengths, lengths))
    kind = _KIND[data]
    pair = 136 + kind[:-1] * 8 + kind[1:]
    cells = int(first[-1]) * FEATURES
    counts = np.bincount(passage * FEATURES + _CHARACTER[data], minlength=cells)
    counts = counts + np.bincount(passage[1:] * FEATURES + pair, minlength=cells)
    counts = counts.reshape(-1, FEATURES).astype(np.float32)
    total = np.maximum(1, counts[:, :136].sum(1, keepdims=True))
    return np.sqrt(counts / total), first[:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the passage encoder, the gated attention and the document classifier."""

    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        w = self.weights
        sizes = np.diff(np.append(first, len(x)))
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
        energy = (content * gate) @ w["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), sizes))
        attention = energy / np.repeat(np.add.reduceat(energy, first), sizes)
        document = np.add.reduceat(attention[:, None] * hidden, first)
        return sizes, hidden, content, gate, attention, document, _sigmoid(
            document @ w["classify"] + w["classify_bias"])

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of good quality per document."""
        return self._forward(x, first)[-1]

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict:
        """Gradients of the mean log loss."""
        w = self.weights
        sizes, hidden, content, gate, attention, document, p = self._forward(x, first)
        error = (p - label) / len(label)
        to_document = np.repeat(error[:, None] * w["classify"], sizes, axis=0)
        to_attention = (hidden * to_document).sum(1)
        mean = np.repeat(np.add.reduceat(attention * to_attention, first), sizes)
        to_energy = attention * (to_attention - mean)
        to_product = to_energy[:, None] * w["attend"]
        to_content = to_product * gate * (1 - content ** 2)
        to_gate = to_product * content * gate * (1 - gate)
        to_hidden = (attention[:, None] * to_document + to_content @ w["content"].T
                     + to_gate @ w["gate"].T) * (1 - hidden ** 2)
        return {"encode": x.T @ to_hidden, "encode_bias": to_hidden.sum(0),
                "content": hidden.T @ to_content, "gate": hidden.T @ to_gate,
                "attend": (content * gate).T @ to_energy, "classify": document.T @ error,
                "classify_bias": error.sum()}


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit on one passage matrix per document; without both classes the score is their base rate."""
    rng = np.random.default_rng(seed)
    rate = (labels.sum() + 1) / (len(labels) + 2) if len(labels) else 0.5
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    model = QualityModel({
        "encode": draw(FEATURES, HIDDEN) * 3, "encode_bias": np.zeros(HIDDEN, np.float32),
        "content": draw(HIDDEN, HIDDEN), "gate": draw(HIDDEN, HIDDEN), "attend": draw(HIDDEN),
        "classify": np.zeros(HIDDEN, np.float32), "classify_bias": np.float32(np.log(rate / (1 - rate)))})
    if len(set(labels.tolist())) < 2:
        return model
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 128):
            part = order[at:at + 128]
            sizes = [len(bags[i]) for i in part]
            slopes = model.gradients(np.concatenate([bags[i] for i in part]),
                                     np.cumsum([0, *sizes[:-1]]), labels[part])
            step += 1
            for k, g in slopes.items():
                g = g + 1e-4 * model.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g ** 2
                model.weights[k] = model.weights[k] - 0.01 * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return model


def fit_quality_model(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``most`` rows of ``labelled`` (text, quality), which the caller has bounded.

    Passages are encoded where the text is read; only their features reach the driver.
    """
    def encode(batches):
        for batch in batches:
            for part in blocks(batch):
                x, first = encode_passages(*flat_bytes(part.column("text")))
                yield pa.RecordBatch.from_pydict({
                    "bag": pa.array([b.tobytes() for b in np.split(x, first[1:])], pa.binary()),
                    "quality": part.column("quality")})

    bound_batches(labelled.sparkSession)
    rows = (labelled.select("text", F.col("quality").cast("int").alias("quality"))
            .mapInArrow(encode, "bag binary, quality int").limit(most).collect())
    rows.sort(key=lambda r: (len(r.bag), bytes(r.bag)))
    return fit([np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES) for r in rows],
               np.array([r.quality for r in rows], np.float32))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Column with the model's score of each whole text; null counts as empty."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = [model.scores(*encode_passages(*flat_bytes(part.column("text"))))
               for part in blocks(pa.RecordBatch.from_arrays([column], ["text"]))]
        return pa.array(np.concatenate(out or [np.zeros(0)]).astype(np.float64))
    return score(text)


def training_rows(docs: DataFrame, labels: DataFrame, usable: Column,
                  most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Texts of at most ``most`` labelled documents, chosen by a hash of their id.

    The choice is made on ids alone, so only chosen texts meet the join; it is
    small enough to broadcast by its fixed bound.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & usable).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out(remainder: int, parts: int) -> Column:
    """Whether crc32 of the document id as text leaves ``remainder`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder,
                      F.lit(False))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document from 0 to 1 with a model fitted on two thirds of the labelled ids.

    Rows with null or empty text are scored as empty texts; repeated rows get equal
    scores; without labels every score is 0.5.
    """
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(training_rows(docs, read_table(spark, folder, "labels"), ~held_out(1, 3)))
    return (docs.select("doc_id", held_out(1, 3).alias("held_out"),
                        quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
