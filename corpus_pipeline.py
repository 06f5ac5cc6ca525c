"""From raw documents to training sequences, stage by stage.

Every stage takes the session, the documents that its predecessor kept and the folder
of the source tables.  All but the last return documents with the columns they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import decontamination, packing, personal_data, quality, simhash
from shopfloor.llm.queries import tokenizer_file
from shopfloor.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rating = max(docs.columns, key=len) + "_rating"  # longer than any name there is
    rated = quality.rate_documents(docs, read_table(spark, folder, "labels"), rating_col=rating)
    return rated.filter(F.col(rating)["keep"]).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest id.

    Documents without an id stay only if no document with an id is like them, one of each
    group.  Different texts stay, also if they share an id.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = simhash.near_duplicates(rows.select(key.alias("key"), F.col("doc.text").alias("text")), "key")
    kept = groups.filter("key = component_id").select("key.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, whether or not they have an id of their own."""
    digest = F.sha2("text", 256)
    leaked = decontamination.find_passages(docs.select(digest.alias("digest"), "text"),
                                           read_table(spark, folder, "benchmark"), "digest").select("digest").distinct()
    return docs.join(leaked, digest == leaked["digest"], "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaked),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, storing what each one returns."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
