"""The corpus pipeline: from raw documents to token files for training.

Each stage takes what the one before it kept, written as Parquet, and returns documents with
the same columns; the last one returns what it wrote. ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, jaccard, jobs, mixing, quality
from tidemark.llm.storage import stored


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds good; it learns from the labels."""
    model = quality.train(docs, jobs.graded_labels(spark, sf_dir), jobs.GRADES)
    return quality.select(docs, model, jobs.GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of a weighted mix of all sources, each as often as the mix reads it and
    in its order."""
    return mixing.mixed_documents(docs, mixing.weights_by_order(docs, jobs.SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, in the order of the mix; returns each document's place
    in them."""
    return jobs.encoded(docs, as_written=True)


STAGES = [
    ("quality classifier", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
