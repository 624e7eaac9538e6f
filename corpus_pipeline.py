"""From raw documents to token ids, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and works on all documents that the stage before it
kept.  All but the last return the columns of ``documents``; the last returns token ids.  ``run``
applies them to the ``documents`` table of ``base_dir``, writing each stage's result to the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import language, leaks, lines, near_dup, pieces
from wareflow.llm.linking import saved
from wareflow.sources.parquet import table_path


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that have letters; a missing or clearly wrong label gives way to the language found."""
    return language.keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one.

    ``n_chars`` follows the text.  A document of which no line is left goes.
    """
    cleaned = lines.drop_repeated_lines(docs)
    changed = F.col("n_dropped") > 0
    return (cleaned.where(~changed | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("bigint"))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dup.drop_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    return leaks.drop_leaking(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document."""
    return pieces.encode_texts(docs, pieces.load_vocabulary())


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
