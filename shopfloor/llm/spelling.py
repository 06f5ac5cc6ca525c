"""Grouping spelling variants: words that differ by one code point, attached to the form people use most.

The words form a trie whose edges are a table.  A frontier of states, each a word with one edit
somewhere on its path, moves down the trie one code point at a time by joining the edges of the
next level; a state that ends where a word ends has found a neighbour.  Edits are only tried in the second half of
a word, where few paths branch off; for the first half the same is done with all words reversed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.session import scratch_path

from .tables import stored

RUN = r"[A-Za-z\x{C0}-\x{FF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH, MIN_COUNT = 7, 2
#: How many times more frequent than a word its form must be.
DOMINANCE = 10
#: Typing errors made up on purpose: one of this many (document, run) pairs loses a code point.
DAMAGE_DIVISOR = 31
#: The trie has one level for each code point up to this length; longer runs are compared by hashes of their edits.
TRIE_LEVELS = 32


def damaged(run: Column, id_col: Column, divisor: int) -> Column:
    """The run, or for one of ``divisor`` (document, run) pairs the run without one code point.

    The CRC-32 of the id and the run decides, so every copy of a pair is treated alike.
    """
    chance = F.crc32(F.concat_ws(":", F.coalesce(id_col.cast("string"), F.lit("")), run).cast("binary"))
    at = (chance % F.length(run)).cast("int")
    shorter = F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))
    return F.when(chance % divisor == 0, shorter).otherwise(run)


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", divisor: int = DAMAGE_DIVISOR) -> DataFrame:
    """``word, n``: the letter runs of all texts, with A-Z lower-cased and some of them damaged, if long and frequent enough."""
    runs = docs.select(F.col(id_col).alias("id"), F.explode(
        F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(RUN), F.lit(0))).alias("run"))
    # Damage only shortens, so shorter runs can go before they are hashed.
    words = runs.filter(F.length("run") >= MIN_LENGTH).select(damaged(F.col("run"), F.col("id"), divisor).alias("word"))
    return (words.groupBy("word").agg(F.count("*").alias("n"))
            .filter((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)))


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The words in both directions, and the edges below the middle of any word.

    A node is the path to it, with its direction in front; an edge is a node, the next code point and whether a word ends there.
    """
    spelled = words.select("word", F.length("word").alias("length"), F.explode(F.array(
        F.struct(F.concat(F.lit(">"), "word").alias("path"), F.floor(F.length("word") / 2).alias("first")),
        F.struct(F.concat(F.lit("<"), F.reverse("word")).alias("path"), F.ceil(F.length("word") / 2).alias("first")),
    )).alias("way")).select("word", "length", "way.*")
    # A neighbour may be one code point shorter, and its last code point is looked up one level higher.
    level = F.explode(F.sequence(F.greatest(F.col("first").cast("int") - 2, F.lit(0)), F.col("length") - 1))
    edges = (spelled.select("path", "length", level.alias("level"))
             .groupBy("level", F.expr("left(path, level + 1)").alias("node"), F.expr("substring(path, level + 2, 1)").alias("next"))
             .agg(F.max(F.col("level") == F.col("length") - 1).alias("ends")))
    return spelled, edges


def trie_neighbours(words: DataFrame) -> DataFrame:
    """``word, near``: pairs of words that differ by one code point, each pair once."""
    spark = words.sparkSession
    spelled, edges = _trie(words)
    spelled, path = stored(spelled, "spelled-words"), scratch_path(spark, "trie-edges")
    edges.write.partitionBy("level").parquet(path)
    edges = spark.read.schema(edges.schema).parquet(path)
    longest = spelled.agg(F.max("length")).first()[0] or 0

    frontier, found = None, []
    for level in range(longest):
        # Words that try their edit here: skip this code point, or put a later one in its place.
        # A pair with a replaced code point is found from its smaller word alone.
        at = lambda start, length=TRIE_LEVELS: F.substring("path", start + 2, length)
        node = F.substring("path", 1, level + 1).alias("node")
        here = spelled.filter((F.col("first") <= level) & (F.col("length") > level))
        replaced = here.select("word", node, F.lit(None).cast("string").alias("next"), at(level, 1).alias("over"),
                               at(level + 1).alias("rest"))
        # In a run of equal code points, skipping the last one stands for all.
        skipped = here.filter((F.col("length") > level + 1) & (at(level, 1) != at(level + 1, 1))).select(
            "word", node, at(level + 1, 1).alias("next"), F.lit(None).cast("string").alias("over"), at(level + 2).alias("rest"))
        last = spelled.filter((F.col("length") == level + 2) & (F.col("first") <= level + 1)).select(
            "word", node, at(level, 1).alias("next"), F.lit(None).cast("string").alias("over"), F.lit("").alias("rest"))
        states = replaced.union(skipped).union(last)
        if frontier is not None:
            states = states.union(frontier.filter("rest != ''").select(
                "word", "node", F.substring("rest", 1, 1).alias("next"), F.lit(None).cast("string").alias("over"),
                F.expr("substring(rest, 2)").alias("rest")))
        edge = edges.filter(F.col("level") == level).select("node", F.col("next").alias("step"), "ends")
        frontier = stored(states.join(edge, "node").filter("step = next or step > over").select(
            "word", F.concat("node", "step").alias("node"), "rest", "ends"), "frontier")
        found.append(frontier.filter("rest = '' and ends").select("word", "node"))
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    spelling = F.expr("substring(node, 2)")
    return pairs.select("word", F.when(F.col("node").startswith("<"), F.reverse(spelling)).otherwise(spelling).alias("near"))


_HASH_BASE = 0x9E3779B97F4A7C15  # odd, so that powers of it can be divided by modulo 2^64


def _edit_hashes(word: str) -> tuple[np.ndarray, np.ndarray]:
    """For each place of a word, a hash of the word without it, and of the word with any code point there."""
    codes = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(codes), _HASH_BASE, np.uint64)])
    terms = codes * powers[:-1]
    before = np.r_[np.uint64(0), np.cumsum(terms)]
    inverse = np.uint64(pow(_HASH_BASE, -1, 1 << 64))
    without = before[:-1] + (before[-1] - before[1:]) * inverse
    return without, before[-1] - terms


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each word, of each word without one of its places, and with one of them open."""
    for batch in batches:
        for number, word in zip(*(column.to_pylist() for column in batch.columns)):
            without, wild = _edit_hashes(word)
            n = len(word)
            hashes = np.concatenate([wild[:1] + np.uint64(ord(word[0])), without, wild]).astype("<u8").view("<i8")
            kinds = np.repeat(["whole", "without", "open"], [1, n, n])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(hashes), number)), pa.array(kinds),
                 pa.array(np.repeat([n, n - 1, n], [1, n, n])), pa.array(np.r_[0, np.zeros(n, int), np.arange(n)]), pa.array(hashes)],
                ["number", "kind", "length", "place", "hash"])


def long_neighbours(words: DataFrame) -> DataFrame:
    """What :func:`trie_neighbours` returns, for words so long that a trie would have too many levels."""
    numbered = stored(words.select(F.monotonically_increasing_id().alias("number"), "word"), "long-words")
    edited = stored(numbered.mapInArrow(_hash_batches, "number long, kind string, length long, place long, hash long"), "edit-hashes")
    of_kind = lambda kind, name: edited.filter(F.col("kind") == kind).select(F.col("number").alias(name), "length", "place", "hash")
    shorter = of_kind("without", "a").drop("place").join(of_kind("whole", "b").drop("place"), ["length", "hash"])
    replaced = of_kind("open", "a").join(of_kind("open", "b"), ["length", "place", "hash"]).filter("a < b")
    pairs = shorter.select("a", "b").union(replaced.select("a", "b")).distinct()
    named = lambda number, name: numbered.select(F.col("number").alias(number), F.col("word").alias(name))
    return pairs.join(named("a", "word"), "a").join(named("b", "near"), "b").filter(
        F.levenshtein("word", "near", 1) == 1).select("word", "near")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word, form`` ends.

    A form is several times as frequent as its word, so chains are short; each pass doubles the steps taken.
    """
    current = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(current.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "roots")
        current = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return current


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", dominance: int = DOMINANCE,
                      divisor: int = DAMAGE_DIVISOR) -> DataFrame:
    """Every word with its neighbours, the form it is a variant of and the root that forms lead to.

    Words are letter runs of at least 7 code points that occur at least twice, after some of them were damaged
    (:func:`count_words`).  Two are near if one code point is inserted, deleted or replaced.  A word's
    form is its most frequent near word, ties to the first in code-point order, if that is ``dominance`` (above 1) times as
    frequent as the word.  Returns ``word, form, root, n, n_near, form_n``.

    Missing and empty texts have no words; repeated rows count each time; a missing id counts as empty text.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its word")
    words = stored(count_words(docs, id_col, text_col, divisor), "word-counts")
    short, long = words.filter(F.length("word") <= TRIE_LEVELS), words.filter(F.length("word") >= TRIE_LEVELS)
    pairs = trie_neighbours(short).union(long_neighbours(long)).distinct()
    both = pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("pair"))
    near = (both.select("pair.*").join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("top")))
    has_form = -F.col("top.order") >= dominance * F.col("n")
    grouped = stored(words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("top.order")).alias("form_n")), "word-forms")
    roots = _last_forms(grouped.filter("form is not null"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
