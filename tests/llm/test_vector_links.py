"""Near-duplicate vectors against all pairs compared by numpy."""

import math

import numpy as np
import pytest

from shopfloor.llm import vector_links

SCHEMA = "vec_id long, embedding array<double>, component_id string"


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def all_links(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links per vector, and the smallest position each can reach."""
    linked = vectors @ vectors.T >= vector_links.MIN_COSINE
    np.fill_diagonal(linked, False)
    label, before = np.arange(len(vectors)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
    return linked.sum(axis=1), label


@pytest.fixture(scope="module")
def vectors():
    """Lone vectors, pairs just above the least cosine, one vector repeated often and one dense group of near copies."""
    rng = np.random.default_rng(5)
    lone = unit(rng.standard_normal((1500, 32)))
    aside = rng.standard_normal((1500, 32))
    aside = unit(aside - (aside * lone).sum(axis=1)[:, None] * lone)
    pairs = 0.905 * lone + math.sqrt(1 - 0.905 ** 2) * aside
    dense = unit(lone[3] + 0.04 * rng.standard_normal((2500, 32)))
    return np.concatenate([lone, pairs, np.repeat(lone[9:10], 1200, axis=0), dense])


def test_links_match_all_pairs(spark, vectors):
    rows = [(i, v.tolist(), "other column") for i, v in enumerate(vectors)]
    got = vector_links.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas().sort_values("vec_id")
    links, label = all_links(vectors)
    assert len(got) == len(vectors)
    assert (got.n_links <= links).all() and got.n_links.sum() >= 0.99 * links.sum()
    assert (got.component_id == label).mean() >= 0.99
    assert (got.kept == (got.component_id == got.vec_id)).all()


def test_vectors_without_direction_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [1e300, 1e290]), (4, None), (5, [0.0, 0.0]), (6, [math.nan, 1.0]),
            (7, [None, 1.0]), (8, []), (8, [0.0, 1e-300]), (9, [0.0, 1.0])]
    frame = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = sorted(map(tuple, vector_links.near_duplicate_vectors(frame).collect()))
    assert got == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True),
                   (7, 0, 7, True), (8, 0, 8, True), (8, 1, 8, True), (9, 1, 8, False)]


def test_no_vectors(spark):
    assert vector_links.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
