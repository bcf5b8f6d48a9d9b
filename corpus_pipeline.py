"""Prepare a training corpus: filter, deduplicate, decontaminate and mix documents.

``run`` applies the stages in order.  Each stage is written as Parquet below the shared
work folder and read again, so a lost executor or a restart never repeats earlier stages
in one long lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cabflow.llm import leaks, mixing, quality, repeats, similar
from cabflow.session import run_dir
from cabflow.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality model scores 0.5 or more."""
    labelled = quality.training_rows(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), F.lit(True))
    model = quality.fit_quality_model(labelled)
    return docs.where(quality.quality_score(model, F.col("text")) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return similar.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove strings of 100 bytes that occur earlier in the corpus from the texts.

    A cut can fall inside a character; its remaining bytes are dropped.  Documents of
    which nothing is left go.
    """
    cut = repeats.remove_repeats(docs)
    return (cut.withColumn("text", repeats.readable(F.col("kept"))).withColumn("n_chars", F.length("text").cast("long"))
            .where("n_removed = 0 or n_chars > 0").select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    indexes = leaks.build_indexes(read_table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(leaks.leaked_items(indexes, F.col("text"))) == 0)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per pass over a document, in training order."""
    return mixing.in_training_order(mixing.mix_sources(docs))


STAGES = [
    ("quality", drop_poor_documents),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's table."""
    folder = run_dir(spark, "corpus_pipeline", sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
