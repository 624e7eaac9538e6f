"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, base_dir)``; ``base_dir`` holds ``documents``, ``benchmark``,
``embeddings`` and ``conversations`` as ``<name>.parquet``.  Every row is worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import (chat, hamming, language, leaks, licenses, lines, near_dup, packing, pieces, ranking,
                          secrets, shards)
from wareflow.sources.parquet import table_path


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text again."""
    return pieces.encode_texts(_read(spark, base_dir, "documents"), pieces.load_vocabulary())


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from the labels of three quarters of them."""
    docs = _read(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    sample = language.training_sample(docs.where(~held_out))
    found = language.identify(docs, sample)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest sign codes to each embedding whose id 20 divides, among all embeddings."""
    rows = _read(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), hamming.sign_code(F.col("embedding")).alias("code"))
    return hamming.nearest(rows, rows.where("id % 20 = 0")).withColumnRenamed("id", "vec_id")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Render conversations as training text and return digests read back from it."""
    return chat.read_back(chat.format_turns(conversations))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their runs of two words."""
    return near_dup.find_duplicates(_read(spark, base_dir, "documents"), words=2)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard (of 8) and slot of each document; shards hold equally many rows, give or take one."""
    text = F.encode(F.col("text"), "UTF-8")
    rows = _read(spark, base_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shards.assign_shards(rows, ["doc_id", "text_crc32"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document; a document's source owns it."""
    return secrets.scan_secrets(_read(spark, base_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of each document without lines that repeat an earlier one, and how many were taken out."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License names and notices in each document."""
    return licenses.find_licenses(_read(spark, base_dir, "documents"))


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where documents hold benchmark passages."""
    return leaks.find_leaks(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 documents that rank highest for each benchmark item's words, among all documents."""
    return ranking.search(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_texts(_read(spark, base_dir, "documents"), tokenizer, end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")
