"""Ready-to-run jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm import (
    bpe,
    language,
    language_model,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    rules,
    sharding,
    vector_codes,
    word_index,
)
from hopgraph.llm.storage import held_out
from hopgraph.sources.tables import read_table


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return bpe.encoding_digests(read_table(spark, tables_dir, "documents"), bpe.default_tokenizer())


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 ids."""
    return packing.pack(read_table(spark, tables_dir, "documents"), bpe.default_tokenizer(), with_ids=False)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality.score_documents(documents, labels, held_out(F.col("doc_id"), 3, 1))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model of four fifths of the documents."""
    return language_model.score_texts(read_table(spark, tables_dir, "documents"), held_out(F.col("doc_id"), 5, 1))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents that name theirs."""
    return language.predict_languages(read_table(spark, tables_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without the lines of earlier ones."""
    return line_dedup.kept_line_digests(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 85 percent alike."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    return rules.judge_documents(*(read_table(spark, tables_dir, name) for name in ("documents", "labels")))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near equal size."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"))


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of 16 parts for every complete embedding, and the error they leave."""
    return vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in passages of ten words from benchmark texts."""
    return word_index.contamination(*(read_table(spark, tables_dir, name) for name in ("documents", "benchmark")))
