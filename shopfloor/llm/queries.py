"""Each operator over its whole table, with production parameters.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import scratch_path, warehouse_dir

from . import (decontamination, importance, language_model, packing, personal_data, quality, simhash, spelling,
               token_counts, toxicity, vector_links, vector_search, warc)
from .tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near copies."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it exceeds 4096 tokens.

    Counts of texts seen before come from the warehouse folder, if one is configured.
    """
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                     warehouse_dir(spark, "token-counts"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors of every hundredth vector."""
    return vector_search.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, under word frequencies and under an interpolated bigram model."""
    return language_model.score_texts(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from web archives, repeated payloads stored once."""
    return warc.archive_pages(read_table(spark, folder, "pages"), scratch_path(spark, "archives"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much was edited."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                                         min_words=1)


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the personal data found in it."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, by its text and the record of its source and language."""
    rated = quality.rate_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return rated.select("doc_id", "rating.*")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near duplicates and the smallest id in its group."""
    return vector_links.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def word_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every long word of the documents with the more frequent spelling it is a variant of."""
    return spelling.spelling_variants(read_table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its rank if it was drawn."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
