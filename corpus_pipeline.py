"""Turn a table of raw documents into training data, one stage after another.

Each stage takes what its predecessor kept and is written before the next one
starts, so a lost executor costs at most the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import decontamination, language_id, line_dedup, near_dedup, sentence_pieces
from basketlens.session import checkpoint
from basketlens.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in some language, named in ``lang`` where it was missing; those without any letter go."""
    own = {c: f"__own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    labelled = language_id.identify(docs.withColumnsRenamed(own), language_id.fit(docs)).where(F.col("lang_pred") != language_id.UNDETERMINED)
    named = labelled.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score")
    return named.withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return line_dedup.drop_repeated_lines(docs).select(docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    copies = checkpoint(near_dedup.near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("__copy")).distinct())
    return docs.join(copies, F.col("doc_id") == F.col("__copy"), "left_anti")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokenizer's pieces of every document, checked by decoding them."""
    return sentence_pieces.tokenised(docs, sentence_pieces.read_model())


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("tokenization", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the pieces of what is left."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
