"""Toxicity scores from embeddings of character n-grams.

A text is the weighted average of the vectors of its character n-grams, put
through a linear softmax; vectors and softmax are trained together.  A misspelt
word that was never seen still shares most n-grams with its model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import id_remainder, labelled_sample

SIZES = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 4
#: Labelled documents of each class that the model is fitted on, at most.
TRAINING_ROWS = 3000
#: Longer documents are left out of the fitting sample; they are scored like all others.
TRAINING_CHARS = 8000
HELD_OUT = 5

_STEPS, _BATCH, _RATE = 900, 64, 0.05
_CHANCE = 12  # squared standard deviations that an n-gram's count may be off by chance
_BYTES_AT_ONCE = 1 << 22
#: ASCII letters in lower case, digits and all bytes of other letters; the rest separates words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


@dataclass
class ToxicityModel:
    """What is left of the trained model for scoring: one logit and one weight for each n-gram bucket."""

    logits: np.ndarray
    weights: np.ndarray
    bias: float


def ngram_buckets(text: bytes) -> np.ndarray:
    """The hash bucket of every n-gram inside a word; a word's ends count as letters of it."""
    letters = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8)
    spaces = np.concatenate([[0], np.cumsum(letters == 32, dtype=np.int32)])
    hashes, found = letters.astype(np.uint32), []
    for size in range(2, SIZES[-1] + 1):
        if len(letters) < size:
            break
        hashes = hashes[:-1] * np.uint32(0x01000193) + letters[size - 1:]
        if size in SIZES:
            inside = spaces[size - 1:-1] == spaces[1:len(spaces) - size + 1]
            found.append((hashes[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def distinct_buckets(text: bytes, seen: np.ndarray) -> np.ndarray:
    """The distinct buckets of a text; ``seen`` is an all-False flag per bucket, left as it was."""
    seen[ngram_buckets(text)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


def ngram_weights(bags: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much each bucket counts in a text's average: 0 if toxic texts have it about as often as others.

    Without this, a single insult would drown in the average of a long text.
    """
    owner = np.repeat(labels, [len(bag) for bag in bags])
    documents, toxic = (np.bincount(np.concatenate(bags), w, 1 << BUCKET_BITS) for w in (None, owner))
    rate = labels.mean()
    surprise = (toxic - documents * rate) ** 2 / np.maximum(documents * rate * (1 - rate), 1e-9)
    return np.sqrt(np.maximum(surprise - _CHANCE, 0)).astype(np.float32)


def train(texts: list[str], labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit n-gram vectors and softmax by stochastic gradient descent with per-weight rates."""
    buckets = 1 << BUCKET_BITS
    if len(set(labels.tolist())) < 2:  # one class or no rows: nothing to tell apart
        return ToxicityModel(np.zeros(buckets, np.float32), np.ones(buckets, np.float32),
                             float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))))
    flags = np.zeros(buckets, bool)
    bags = [distinct_buckets(t.encode("utf-8", "replace"), flags).astype(np.int32) for t in texts]
    weights = ngram_weights(bags, labels)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (buckets, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias, squares = np.zeros(2, np.float32), np.full((buckets, DIMENSIONS), 1e-8, np.float32)
    softmax_squares, bias_squares = np.full_like(softmax, 1e-8), np.full_like(bias, 1e-8)
    for _ in range(math.ceil(_STEPS * _BATCH / len(bags))):
        order = random.permutation(len(bags))
        for at in range(0, len(order), _BATCH):
            rows = [i for i in order[at:at + _BATCH] if len(bags[i])]
            if not rows:
                continue
            sizes = np.array([len(bags[i]) for i in rows])
            grams = np.concatenate([bags[i] for i in rows])
            starts = np.cumsum(sizes) - sizes
            share = weights[grams]
            share = share / np.repeat(np.add.reduceat(share, starts) + 1e-6, sizes)
            means = np.add.reduceat(vectors[grams] * share[:, None], starts)
            scores = means @ softmax + bias
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            chances[np.arange(len(rows)), labels[rows]] -= 1  # now the gradient of the loss
            back = np.repeat(chances @ softmax.T, sizes, axis=0) * share[:, None]
            step = np.stack([np.bincount(grams, back[:, d], buckets) for d in range(DIMENSIONS)], axis=1)
            used = np.flatnonzero(step[:, 0])
            step = step[used]
            squares[used] += step**2
            vectors[used] -= _RATE * 4 * step / np.sqrt(squares[used])
            for value, total, slope in ((softmax, softmax_squares, means.T @ chances), (bias, bias_squares, chances.sum(0))):
                total += slope**2
                value -= _RATE * slope / np.sqrt(total)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), weights, float(bias[1] - bias[0]))


def score(text: str | None, model: ToxicityModel) -> float:
    """The chance, from 0 to 1, that a text is toxic."""
    data = (text or "").encode("utf-8", "replace")
    seen = np.zeros(len(model.logits), bool)
    total = weight = 0.0
    at = 0
    while at < len(data):  # very long texts go in parts that end between words
        end = at + _BYTES_AT_ONCE
        if end < len(data) and (space := data.rfind(b" ", at, end)) > at:
            end = space
        grams = distinct_buckets(data[at:end], seen)
        share = model.weights[grams]
        total += float(share @ model.logits[grams])
        weight += float(share.sum())
        at = end
    return float(1 / (1 + np.exp(-np.clip(model.bias + total / (weight + 1e-6), -50, 50))))


def _score_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [score(text.as_py(), model) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", held_out: int = HELD_OUT) -> DataFrame:
    """Fit a model on labelled documents and score every whole text with it.

    Rows whose id has a crc32 divisible by ``held_out`` are never learned from, and
    only texts are ever inputs.  The model is fitted on up to ``TRAINING_ROWS``
    documents of each class, of up to ``TRAINING_CHARS`` characters.  Returns one row
    per input row: the id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    0.5 on).  NULL and empty texts get the model's prior score; without labels of both
    classes every text does.  NULL ids count as held out; repeated rows stay.
    """
    known = labels.filter(id_remainder(id_col, held_out) != 0)
    short = docs.filter(F.length(text_col) <= TRAINING_CHARS)
    sample = labelled_sample(short, known, label_col, id_col, text_col, TRAINING_ROWS).toPandas()
    sample = sample.sort_values(["label", "text"])  # the same model whatever order the rows come in
    model = train(sample["text"].tolist(), sample["label"].to_numpy(int))
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(partial(_score_batches, model=model), f"id {id_type}, score double")
            .withColumnRenamed("id", id_col)
            .select(id_col, (id_remainder(id_col, held_out) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
