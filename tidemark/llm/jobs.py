"""Named jobs over the corpus tables of a folder: ``documents``, ``pages``, ``benchmark``
and ``labels``. Each applies one operator to a whole table and returns a row per document
or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import (decontamination, exact, jaccard, language, lines, mixing, pages, pieces, quality, sharding, token_files)
from tidemark.session import new_work_dir

SHARDS = [f"shard-{i:03d}" for i in range(64)]
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 2
# Grades: 0 for toxic texts, 1 for other poor ones, 2 for good ones.
GRADES, GOOD = 3, 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file, by default from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def graded_labels(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id`` and ``grade`` from the quality and toxicity labels."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, GOOD)
    return table(spark, root, "labels").select("doc_id", grade.alias("grade"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in each document, and how much of it they cover."""
    found = decontamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document, and where in the mix
    it comes first."""
    docs = table(spark, root, "documents")
    return mixing.taken_words(docs, mixing.weights_by_order(docs, SOURCE_WEIGHTS))


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document."""
    return sharding.place(table(spark, root, "documents"), SHARDS)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.near_duplicates(table(spark, root, "documents"), n=3, percent=90)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each web page."""
    return pages.extract(table(spark, root, "pages"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and the one to keep of each."""
    return exact.deduplicate(spark, f"{root}/documents.parquet")


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Each document's expected grade, its chance to be good, and whether that is enough."""
    docs = table(spark, root, "documents")
    model = quality.train(docs, graded_labels(spark, root), GRADES)
    return quality.grade(docs, model, GOOD).withColumn("selected", F.col("p_select") >= 0.5)


def piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return pieces.count_pieces(table(spark, root, "documents"), pieces.byte_vocabulary(tokenizer_json()))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without lines that an earlier line repeats or nearly repeats."""
    return lines.deduplicate_lines(table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them, chosen by a checksum of
    their ids; ``held_out`` marks the others."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language.identify(docs, language.train(docs.where(~held_out).select("text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded(docs: DataFrame, as_written: bool = False) -> DataFrame:
    """Write the token ids of ``docs`` to a new folder of token files, by ``doc_id`` or in the
    order in which the files of ``docs`` hold them, and read them back."""
    path = new_work_dir(docs.sparkSession, "tokens")
    return token_files.read_tokens(token_files.write_tokens(docs, tokenizer_json(), END_OF_TEXT, path, as_written), path)


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of each document's token ids in the written files."""
    return encoded(table(spark, root, "documents"))
