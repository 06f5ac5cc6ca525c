"""Scoring texts with an interpolated bigram model (deleted interpolation).

The chance of a word mixes three estimates: how often it follows the word before it,
how often it occurs at all, and an equal share for every word, known or not.  The more
often the word before was seen, the more its followers can be trusted, so each
context-frequency class has a mixture of its own.  Expectation-maximisation fits the
mixtures to a share of the training texts whose counts are left out.

Counting and looking up go by shares of the documents.  A share sends each of its
distinct n-grams once, with its count, to the place where that n-gram is summed, and
gets the corpus-wide count back in the same order.  No model is ever held in one place.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import id_remainder
from .tables import stored

#: Texts with this remainder (of DIVISOR) are scored but never learned from.
DIVISOR, HELD_OUT = 7, 2
#: The mixtures are fitted on the training texts with this remainder.
DELETED = 3
#: Text that one task holds at a time, if no single document is longer.
SHARE_BYTES = 16 << 20

_END = np.uint64(0x2545F4914F6CDD1D)
_CLASSES = 24
_BINS = 4  # classes of equal odds per doubling, when fitting the mixtures
_ROUNDS = 60


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, an end after each text, and where each text begins."""
    parts, begins, at = [], [], 0
    for text in texts:
        words = (text or b"").lower().split()
        parts += [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), _END[None]]
        begins.append(at)
        at += len(words) + 1
    return np.concatenate(parts), np.array(begins)


def ngrams(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Keys of all single words (odd), then of all pairs with the word before (even).

    Before a text's first word stands the end of another text.
    """
    before = np.roll(words, 1)
    before[begins] = _END
    pairs = before * np.uint64(0x9E3779B97F4A7C15) + words * np.uint64(0xC2B2AE3D27D4EB4F)
    pairs ^= pairs >> np.uint64(32)
    return np.concatenate([words | np.uint64(1), pairs & ~np.uint64(1)])


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _count_share(table: pa.Table, place_bits: int) -> pa.Table:
    """The distinct n-grams of a share with their counts, a row for each place that sums some."""
    keys, counts = np.unique(ngrams(*tokens(table["text"].to_pylist())), return_counts=True)
    places = (keys >> np.uint64(64 - place_bits)).astype(np.int64) if place_bits else np.zeros(len(keys), np.int64)
    cuts = np.flatnonzero(np.diff(places, prepend=-1))
    ends = np.append(cuts[1:], len(keys))
    return pa.table({
        "place": pa.array(places[cuts], pa.int32()), "share": pa.array([table["share"][0].as_py()] * len(cuts), pa.int32()),
        "keys": pa.array([_pack(keys[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
        "counts": pa.array([counts[a:b].astype("<u4").tobytes() for a, b in zip(cuts, ends)], pa.binary())})


def _sum_place(table: pa.Table) -> pa.Table:
    """Sum the counts of each n-gram and answer every share in the order of its keys.

    ``kept`` counts texts for estimation, ``deleted`` those left out for fitting.
    """
    shares = table["share"].to_numpy()
    keys = [_unpack(data) for data in table["keys"].to_pylist()]
    sizes = np.array([len(k) for k in keys])
    counts = np.concatenate([np.frombuffer(data, "<u4") for data in table["counts"].to_pylist()]).astype(np.int64)
    role = np.repeat(shares % DIVISOR, sizes)
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    kept = np.bincount(where, counts * ((role != HELD_OUT) & (role != DELETED)), len(distinct)).astype(np.int64)
    deleted = np.bincount(where, counts * (role == DELETED), len(distinct)).astype(np.int64)
    words = (distinct & np.uint64(1)).astype(bool)
    totals = {"kept_tokens": kept[words].sum(), "deleted_tokens": deleted[words].sum(),
              "kept_words": (kept[words] > 0).sum(), "words": (kept[words] + deleted[words] > 0).sum()}
    cuts = np.cumsum(sizes)[:-1]
    answers = lambda sums: pa.array([part.astype("<i8").tobytes() if part.max(initial=0) >> 31 else part.astype("<i4").tobytes()
                                     for part in np.split(sums[where], cuts)], pa.binary())
    return pa.table({"place": table["place"], "share": table["share"], "size": pa.array(sizes, pa.int32()),
                     "kept": answers(kept), "deleted": answers(deleted),
                     **{name: pa.array([int(total)] + [0] * (len(sizes) - 1), pa.int64()) for name, total in totals.items()}})


def _looked_up(texts: pa.Table, answers: pa.Table, columns: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """For every token its count, that of the word before, and that of both together; and where texts begin."""
    words, begins = tokens(texts["text"].to_pylist())
    _, where = np.unique(ngrams(words, begins), return_inverse=True)
    answers = answers.sort_by("place")
    read = lambda data, size: np.frombuffer(data, f"<i{len(data) // size}").astype(np.int64)
    counts = sum(np.concatenate([read(d, n) for d, n in zip(answers[c].to_pylist(), answers["size"].to_pylist())])
                 for c in columns)[where]
    single, pair = counts[:len(words)], counts[len(words):]
    before = np.roll(single, 1)
    before[begins] = single[-1]  # the last token is an end, as often as there are texts
    return single, before, pair, begins


def _estimates(single, before, pair, total: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of each context, and both estimates as multiples of the equal share."""
    share = 1 / (words + 1)
    context = np.where(before > 0, np.minimum(np.log2(np.maximum(before, 1)).astype(int) + 1, _CLASSES - 1), 0)
    return context, pair / np.maximum(before, 1) / share, single / max(total, 1) / share


def _odds_of_share(texts: pa.Table, answers: pa.Table, total: int, words: int) -> pa.Table:
    """How many left-out tokens have which context class and (rounded) estimates."""
    if not texts.num_rows:
        return pa.table({c: pa.array([], pa.int32()) for c in ("context", "pair", "single")} | {"n": pa.array([], pa.int64())})
    context, *estimates = _estimates(*_looked_up(texts, answers, ("kept",))[:3], total, words)
    rounded = [np.where(e > 0, np.round(np.log2(np.maximum(e, 1e-12)) * _BINS) + 1000, 0).astype(np.int64) for e in estimates]
    bins, n = np.unique((context << 32) | (rounded[0] << 16) | rounded[1], return_counts=True)
    return pa.table({"context": pa.array(bins >> 32, pa.int32()), "pair": pa.array(bins >> 16 & 0xFFFF, pa.int32()),
                     "single": pa.array(bins & 0xFFFF, pa.int32()), "n": pa.array(n, pa.int64())})


def fit_mixtures(odds: np.ndarray) -> np.ndarray:
    """Weights of pair, single and equal share for each context class, by expectation-maximisation.

    ``odds`` has rows of context class, rounded pair and single estimate, and count.
    Classes without any left-out token take the weights of the next lower one.
    """
    mixtures = np.tile([0.0, 0.9, 0.1], (_CLASSES, 1))
    for context in range(_CLASSES):
        rows = odds[odds[:, 0] == context]
        if not len(rows):
            mixtures[context] = mixtures[max(context - 1, 0)]
            continue
        back = lambda r: np.where(r > 0, 2.0 ** ((r - 1000) / _BINS), 0)
        chances = np.column_stack([back(rows[:, 1]), back(rows[:, 2]), np.ones(len(rows))])
        weights = np.full(3, 1 / 3)
        for _ in range(_ROUNDS):
            parts = chances * weights
            weights = ((parts / parts.sum(axis=1, keepdims=True)) * rows[:, 3:]).sum(axis=0)
            weights /= weights.sum()
        mixtures[context] = (weights * rows[:, 3].sum() + [0, 0.5, 0.5]) / (rows[:, 3].sum() + 1)  # never rule a word out
    mixtures[0, 1:] += mixtures[0, 0] / 2  # an unseen context has no followers
    mixtures[0, 0] = 0
    return mixtures


def _score_share(texts: pa.Table, answers: pa.Table, total: int, words: int, mixtures: np.ndarray) -> pa.Table:
    if not texts.num_rows:
        return pa.table({"id": texts["id"], "n_tokens": pa.array([], pa.int64()), "n_known": pa.array([], pa.int64()),
                         "base_score": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})
    single, before, pair, begins = _looked_up(texts, answers, ("kept", "deleted"))
    context, *estimates = _estimates(single, before, pair, total, words)
    chances = (np.column_stack([*estimates, np.ones(len(single))]) * mixtures[context]).sum(axis=1) / (words + 1)
    per_text = lambda values: np.add.reduceat(values, begins)
    return pa.table({
        "id": texts["id"], "n_tokens": np.diff(np.append(begins, len(single))).astype(np.int64),
        "n_known": per_text((single > 0).astype(np.int64)),
        "base_score": per_text(np.log10((single + 1) / (total + words + 1))), "score": per_text(np.log10(chances))})


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn a language model from most documents and score all of them.

    Texts are lower-cased (A-Z) words separated by ASCII white space, and an end.
    Documents whose id's crc32 leaves ``HELD_OUT`` are not learned from.  Returns one
    row per input row: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (log10 under add-one word
    frequencies) and ``score`` (log10 under this model).  A NULL text counts as empty: an
    end alone.  NULL ids count as empty text in the split; repeated rows count and are
    scored each time; without training texts every word has the same chance.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    splits = max(1, math.ceil(size / DIVISOR / SHARE_BYTES))
    place_bits = math.ceil(math.log2(splits * DIVISOR)) if splits > 1 else 0
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                        (id_remainder(id_col, DIVISOR) + DIVISOR * F.pmod(F.xxhash64(id_col, text_col), F.lit(splits)))
                        .cast("int").alias("share"))
    answers = stored(
        texts.groupBy("share").applyInArrow(lambda share: _count_share(share, place_bits),
                                            "place int, share int, keys binary, counts binary")
        .groupBy("place").applyInArrow(_sum_place, "place int, share int, size int, kept binary, deleted binary, "
                                       "kept_tokens long, deleted_tokens long, kept_words long, words long"), "ngram-counts")
    sums = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("kept_tokens", "deleted_tokens", "kept_words", "words"))).first()
    kept_tokens, deleted_tokens, kept_words, words = sums
    answers = answers.select("place", "share", "size", "kept", "deleted")
    left_out = F.col("share") % DIVISOR == DELETED
    odds = (texts.filter(left_out).groupBy("share").cogroup(answers.filter(left_out).groupBy("share"))
            .applyInArrow(lambda a, b: _odds_of_share(a, b, kept_tokens, kept_words), "context int, pair int, single int, n long")
            .groupBy("context", "pair", "single").agg(F.sum("n").alias("n")).toPandas())  # bounded by the classes and bins
    mixtures = fit_mixtures(odds.to_numpy(np.int64).reshape(-1, 4))
    total = kept_tokens + deleted_tokens
    return (texts.groupBy("share").cogroup(answers.groupBy("share"))
            .applyInArrow(lambda a, b: _score_share(a, b, total, words, mixtures),
                          f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
            .withColumnRenamed("id", id_col)
            .select(id_col, (id_remainder(id_col, DIVISOR) == HELD_OUT).alias("held_out"), "n_tokens", "n_known",
                    F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))
