"""Token counts of texts, kept in a cache that later runs add to."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT = 4096
_CACHE = "content_digest binary, tokenizer_digest string, n_tokens long"
_TEXTS_AT_ONCE = 256


@lru_cache(maxsize=2)
def _model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def file_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _count_batches(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    model = _model(tokenizer)
    for batch in batches:
        for part in (batch.slice(at, _TEXTS_AT_ONCE) for at in range(0, batch.num_rows, _TEXTS_AT_ONCE)):
            ids = model.encode(part.column(1).to_pylist(), num_threads=1)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(len, ids), pa.int64())],
                                             ["content_digest", "n_tokens"])


def cached_counts(docs: DataFrame, tokenizer: str, cache: str, text_col: str = "text") -> DataFrame:
    """The cache's counts for one tokenizer file, after adding what ``docs`` needs and it lacks.

    ``cache`` is the folder of a Parquet table in shared storage, made on first use.
    Contents are keyed by a digest in which a NULL text is an empty one, tokenizers by
    a digest of their file.  Each missing content is encoded once, however often it
    occurs, and appended.
    """
    spark = docs.sparkSession
    version = file_digest(tokenizer)
    spark.createDataFrame([], _CACHE).write.mode("append").parquet(cache)
    stored = lambda: (spark.read.schema(_CACHE).parquet(cache).filter(F.col("tokenizer_digest") == version)
                      .select("content_digest", "n_tokens"))
    text = F.coalesce(text_col, F.lit(""))
    missing = (docs.select(content_digest(text_col), text.alias("text"))
               .join(stored(), "content_digest", "left_anti").dropDuplicates(["content_digest"]))
    (missing.mapInArrow(partial(_count_batches, tokenizer=tokenizer), "content_digest binary, n_tokens long")
     .select("content_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens")
     .write.mode("append").parquet(cache))
    # Two runs that add the same content at once leave two equal rows.
    return stored().dropDuplicates(["content_digest"])


def content_digest(text_col: str):
    return F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("content_digest")


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = LIMIT) -> DataFrame:
    """Count the tokens of every whole text with a SentencePiece model file.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` (no
    begin or end tokens) and ``over_limit``, whether the tokens exceed ``limit``.  A
    NULL text counts as empty: 0 bytes and 0 tokens.  Repeated rows and NULL ids stay;
    other columns are ignored.
    """
    counts = cached_counts(docs, tokenizer, cache, text_col)
    return (docs.select(F.col(id_col), content_digest(text_col),
                        F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long").alias("n_bytes"))
            .join(counts, "content_digest")
            .select(id_col, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
