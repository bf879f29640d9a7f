"""From raw documents to training sequences: quality rules, repeated lines, near duplicates,
source mixture and packing. Each stage takes the documents that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import mixing, near_duplicates, packing, quality_rules, repeated_lines
from eventlens.llm.common import stored
from eventlens.session import join_path


def quality_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the rules and their host's verdict."""
    return quality_rules.kept_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without later copies of repeated line runs. One that consisted of nothing
    else goes; ``n_chars`` follows the text."""
    left = repeated_lines.without_repeated_lines(docs)
    kept = left.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    size = F.when(F.col("removed_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", size).select(docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document once, those of smaller sources up to twice, nearer to even weights."""
    return mixing.mixed(docs, repeats=2.0).select(docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of the mixture, packed into sequences of 2048."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality rules", quality_filter),
    ("line dedup", line_dedup),
    ("near-duplicate join", near_duplicate_removal),
    ("source mixture", source_mixture),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``; each result is stored before the
    next stage reads it."""
    docs = spark.read.parquet(join_path(root, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
