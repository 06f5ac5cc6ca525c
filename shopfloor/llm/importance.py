"""Sampling documents that resemble a target collection, by importance resampling.

Runs of words are counted in hash buckets.  A bucket that is more frequent in the target
than in the corpus has a positive gain; a document's weight is the mean gain of its runs.
Adding Gumbel noise to the weights and taking the highest scores draws documents without
replacement, in proportion to the exponential of their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rolling_crc import word_run_crcs
from .tables import stored

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024


def _bucket_batches(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Replace the text in each batch's last column by its number of words and the buckets of its word runs."""
    for batch in batches:
        runs = [word_run_crcs(text.as_py(), longest) for text in batch.column(batch.num_columns - 1)]
        found = [np.concatenate(lengths) % np.uint32(buckets) for lengths in runs]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array([len(lengths[0]) for lengths in runs], pa.int64()), pa.array([len(f) for f in found], pa.int64()),
             pa.array([f.astype("<u4").tobytes() for f in found], pa.binary())],
            [*batch.schema.names[:-1], "words", "n_features", "buckets"])


def _count_batches(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in a partition."""
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        for found in batch.column(0):
            total += np.bincount(np.frombuffer(found.as_buffer(), "<u4"), minlength=buckets)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in a table of documents' buckets; ``buckets`` numbers, however many documents."""
    counts = (features.select("buckets").mapInArrow(partial(_count_batches, buckets=buckets), "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(buckets, np.int64)
    total[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much likelier it is in the target than in the corpus, rounded down."""
    buckets, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (in_corpus + buckets) / ((s + 1) * (in_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weight_batches(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = (np.frombuffer(row.as_buffer(), "<u4") for row in batch.column(3))
        weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())],
                                         ["id", "words", "n_features", "weight"])


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, min_words: int = MIN_WORDS, percent: int = PERCENT,
             seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, likelier ones if they resemble the target.

    Features are all runs of 1 to ``longest`` consecutive words; their CRC-32 modulo ``buckets``
    is their bucket.  Returns each document's id, ``n_features``, ``weight``, ``score`` and ``rank``: 1 for the highest
    score of the documents drawn, ties to the smaller id, and NULL for documents not drawn.  The noise
    depends on ``seed`` and the id alone, so a rerun draws the same documents.

    Missing and empty texts have no features and weight 0 and are never drawn, if ``min_words`` is above 0.  Rows that
    repeat count and are drawn one by one; a missing id counts as empty text in the noise and
    comes first in ties.  With an empty target, rare words make a document likelier.
    """
    part = partial(_bucket_batches, longest=longest, buckets=buckets)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    columns = "words long, n_features long, buckets binary"
    features = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                      .mapInArrow(part, f"id {id_type}, {columns}"), "word-runs")
    wanted = target.select(F.col(target_col).alias("text")).mapInArrow(part, columns)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    weighted = features.mapInArrow(partial(_weight_batches, gains=gains), f"id {id_type}, words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")

    # Scores are whole numbers in a range that the logarithms bound (about 110,000 values), so their
    # counts give the places at which each score starts, and only equal scores need sorting.
    able = F.col("words") >= min_words
    per_score = scored.filter(able).groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score"))
    places = per_score.select("score", (F.sum("n").over(above) - F.col("n")).alias("before"),
                              F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("wanted"))
    starts = places.filter("before < wanted").withColumnRenamed("score", "drawn_score")
    placed = scored.join(F.broadcast(starts), able & (F.col("score") == F.col("drawn_score")), "left")
    ties = Window.partitionBy("drawn_score").orderBy("id")
    ranked = placed.filter("before is not null").withColumn("place", F.col("before") + F.row_number().over(ties))
    drawn = ranked.select("id", "n_features", "weight", "score", F.when(F.col("place") <= F.col("wanted"), F.col("place")).alias("rank"))
    rest = placed.filter("before is null").select("id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    return drawn.union(rest).withColumnRenamed("id", id_col)
