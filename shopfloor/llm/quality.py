"""Document quality from text evidence and the record of the site a document comes from.

A classifier gives every document a chance of being good.  Sites and the paths
below them get posteriors of their own, shrunk toward what is known one level up:
a site with few documents counts like the whole corpus, one with many like itself.
How strongly to shrink is estimated from the groups (empirical Bayes).
"""

from __future__ import annotations

import math
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .samples import labelled_sample
from .tables import stored

#: Labelled documents of each class that the classifier is fitted on, at most.
TRAINING_ROWS = 5000
THRESHOLD = 0.5

_CLASSES = [bytes(c for c in range(128) if test(chr(c))) for test in (
    str.isupper, str.islower, str.isdigit, "|<>{}[]\\".__contains__, "#$%&*@^~=_+".__contains__, "!?".__contains__,
    ".,;:'\"()-".__contains__)]


def text_evidence(text: str | None) -> np.ndarray:
    """What a text looks like: its length, kinds of characters, word lengths and repetition."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), data.split(b"\n")
    size, count = max(len(data), 1), max(len(words), 1)
    shares = [(len(data) - len(data.translate(None, kind))) / size for kind in _CLASSES]
    repeated = sum(map(eq, words, words[1:])) / count
    varied = len(set(words)) / count
    fresh_lines = len(set(lines)) / len(lines)
    length = math.log1p(count)
    return np.array([length, length**2 / 10, *shares, *(math.sqrt(s) for s in shares), len(data) / count / 10, repeated,
                     math.sqrt(repeated), varied, varied * length, fresh_lines, count / len(lines) / 100, not words], float)


def fit(evidence: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by Newton's method."""
    good = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:
        return np.zeros(evidence.shape[1]), math.log(good / (1 - good))
    mean, spread = evidence.mean(axis=0), evidence.std(axis=0) + 1e-6
    inputs = np.column_stack([(evidence - mean) / spread, np.ones(len(evidence))])
    ridge = np.diag([penalty] * evidence.shape[1] + [1e-6])
    weights = np.zeros(inputs.shape[1])
    for _ in range(15):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - ridge @ weights
        curve = (inputs * (chance * (1 - chance) + 1e-6)[:, None]).T @ inputs + ridge
        weights += np.linalg.solve(curve, slope)
    return weights[:-1] / spread, float(weights[-1] - (weights[:-1] / spread) @ mean)


@F.pandas_udf(ArrayType(DoubleType()))
def _described(texts: pd.Series) -> pd.Series:
    return pd.Series([text_evidence(text).tolist() for text in texts], dtype=object)


def document_chance(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> Column:
    """A column with each document's chance of being good by its text alone."""
    sample = labelled_sample(docs, labels, label_col, id_col, text_col, TRAINING_ROWS)
    rows = sorted((r["label"], *r["evidence"]) for r in sample.select("label", _described("text").alias("evidence")).collect())
    table = np.array(rows, float).reshape(len(rows), 1 + len(text_evidence("")))
    weights, bias = fit(table[:, 1:], table[:, 0])

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        scores = np.array([text_evidence(text) @ weights + bias for text in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(scores, -30, 30))))

    return chance(F.col(text_col))


def _shrinkage(groups: DataFrame) -> Column:
    """How many documents a group's parent counts for, from the spread between and within groups.

    ``groups`` has ``n``, ``total``, ``squares`` and the parent's mean as ``prior``.
    Without a spread between groups the parent counts for everything.
    """
    n, mean = F.col("n"), F.col("total") / F.col("n")
    row = groups.agg(F.count("*").alias("groups"), F.sum(n).alias("n"), F.sum(n * n).alias("nn"),
                     F.sum(F.col("squares") - n * mean * mean).alias("within"),
                     F.sum(n * (mean - F.col("prior")) ** 2).alias("between")).first()
    if not row["n"] or row["n"] <= row["groups"]:
        return F.lit(math.inf)
    within = max(row["within"], 0.0) / (row["n"] - row["groups"])
    between = (row["between"] - (row["groups"] - 1) * within) / max(row["n"] - row["nn"] / row["n"], 1e-9)
    return F.lit(within / between if between > 0 else math.inf)


def _posterior(groups: DataFrame) -> Column:
    weight = _shrinkage(groups)
    return F.when(weight == math.inf, F.col("prior")).otherwise(
        (F.col("total") + weight * F.col("prior")) / (F.col("n") + weight))


def site_posteriors(chances: DataFrame) -> DataFrame:
    """The mean quality of every ``host, path`` as far as its documents can tell.

    ``chances`` has ``host``, ``path`` and ``chance``.  Also returns ``corpus``, the
    mean over all documents.  Only sums per group are shuffled.
    """
    paths = stored(chances.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("chance").alias("total"),
                                                       F.sum(F.col("chance") ** 2).alias("squares")), "paths")
    corpus = paths.agg(F.sum("total") / F.sum("n")).first()[0]
    hosts = (paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
             .withColumn("prior", F.lit(corpus).cast("double")))
    hosts = hosts.select(F.col("host").alias("site"), _posterior(hosts).alias("prior"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).drop("site")
    return paths.select("host", "path", _posterior(paths).alias("site_posterior"), F.lit(corpus).cast("double").alias("corpus"))


def rate_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   host_col: str = "source", path_col: str = "lang", label_col: str = "quality",
                   threshold: float = THRESHOLD, rating_col: str = "rating") -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``rating_col`` beside them.

    It has ``document_chance`` (by the text alone), ``site_posterior`` (of the
    host and path), ``quality`` (both combined, 0 to 1) and ``keep``, whether that
    reaches ``threshold``.  A NULL or empty text is judged as an empty one; NULL hosts
    and paths are groups like any other; repeated rows stay.  Without labels of both
    classes all documents get the same chance.  An existing column of its name is replaced.
    """
    chance = document_chance(docs, labels, id_col, text_col, label_col)
    sites = site_posteriors(docs.select(F.col(host_col).alias("host"), F.col(path_col).alias("path"), chance.alias("chance")))
    sites = stored(sites.select(F.struct("*").alias("__site")), "sites")  # its size is known when the texts are joined
    logit = lambda c: F.log(F.greatest(c, F.lit(1e-9)) / F.greatest(1 - c, F.lit(1e-9)))
    joined = (docs.drop(rating_col).withColumn("__chance", chance)
              .join(sites, F.col(host_col).eqNullSafe(F.col("__site.host")) & F.col(path_col).eqNullSafe(F.col("__site.path"))))
    odds = logit(F.col("__chance")) + logit(F.col("__site.site_posterior")) - logit(F.col("__site.corpus"))
    quality = 1 / (1 + F.exp(-odds))
    return joined.withColumn(rating_col, F.struct(
        F.col("__chance").alias("document_chance"), F.col("__site.site_posterior").alias("site_posterior"),
        quality.alias("quality"), (quality >= threshold).alias("keep"))).drop("__chance", "__site")
