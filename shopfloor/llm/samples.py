"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str,
                    rows_per_class: int) -> DataFrame:
    """``text, label`` of up to ``rows_per_class`` documents for each of the labels 0 and 1.

    The rows with the smallest hashes of their ids are taken, so a rerun takes the same.
    An id that repeats counts once, with its smallest text and label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("id is not null")
    parts = [known.filter(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(rows_per_class) for k in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))  # 2 x rows_per_class rows at most
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
            .groupBy("id").agg(F.min("text").alias("text"), F.min("label").alias("label")).select("text", "label"))
