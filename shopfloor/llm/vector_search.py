"""Exact search for the vectors with the highest inner products, with two cover trees.

Vectors are dealt out evenly, and each part of the queries meets each part of the data in
one task.  There both become cover trees: nodes whose vectors lie within a known radius of
a centre.  The queries of a leaf walk down the data's tree together and leave out every node
whose centre and radius allow no score that beats the worst of those they need.  What
remains is compared in large blocks: vectors that lie about equally far from each other
(as in many dimensions they do) leave little out, and a block costs the least per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

SCALE = 1024
#: Vectors of the data and of the queries that meet in one task, at most about.
DATA_ROWS, QUERY_ROWS = 1 << 19, 1 << 16
#: Fewer vectors are still dealt out over up to this many tasks.
TASKS = 16

#: Data vectors compared at a time, so that the products stay in a core's cache, and those that give the first scores to reach.
_BLOCK, _FIRST = 512, 2048
_DATA_LEAF, _QUERY_LEAF = 2048, 1024
_SHRINK, _CHILDREN, _DEPTH = 0.75, 16, 12


@dataclass
class Node:
    """A cover tree node: the vectors from ``start`` to ``stop`` lie within ``radius`` of ``centre``."""

    start: int
    stop: int
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def cover_tree(vectors: np.ndarray, leaf: int) -> tuple[Node, np.ndarray]:
    """A tree with about ``leaf`` vectors in a leaf, and the order of the vectors to which its nodes refer.

    Children are centred on vectors that are farther apart than a share of the node's radius.  A node gets a few
    of them at a time, and the tree a limited depth, so that building it takes time in proportion to the vectors.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype=float)
    slack = 1e-12 * squares.max()  # for rounding
    order = []

    def grow(rows: np.ndarray, centre: int, start: int, depth: int) -> Node:
        part = vectors if len(rows) == len(vectors) else vectors[rows]
        away = lambda c: np.maximum(squares[rows] - 2.0 * (part @ vectors[c]) + squares[c], 0)
        nearest, owner, chosen = away(centre), np.zeros(len(rows), np.int8), [centre]
        widest = nearest.max()
        node = Node(start, start + len(rows), vectors[centre].astype(float), math.sqrt(widest + slack))
        if len(rows) <= leaf or widest <= slack or not depth:
            order.append(rows)
            return node
        most = min(_CHILDREN, math.ceil(len(rows) / leaf))
        while len(chosen) < most and nearest.max() > _SHRINK ** 2 * widest:
            chosen.append(int(rows[nearest.argmax()]))
            distance = away(chosen[-1])
            owner[distance < nearest] = len(chosen) - 1
            nearest = np.minimum(nearest, distance)
        del part
        for i, c in enumerate(chosen):
            node.children.append(grow(rows[owner == i], c, start, depth - 1))
            start = node.children[-1].stop
        node.centres = np.array([c.centre for c in node.children])
        node.radii = np.array([c.radius for c in node.children])
        return node

    return grow(np.arange(len(vectors)), 0, 0, _DEPTH), np.concatenate(order)


def leaves(node: Node) -> Iterator[Node]:
    if not node.children:
        yield node
    for child in node.children:
        yield from leaves(child)


def highest_scores(queries: Node, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """An upper bound of any inner product between the queries and each data node."""
    sizes = np.linalg.norm(centres, axis=1)
    bound = centres @ queries.centre + np.linalg.norm(queries.centre) * radii + queries.radius * (sizes + radii)
    return bound + 1e-9 * np.abs(bound) + 1e-6


def most_promising(queries: Node, data: Node) -> Node:
    """The leaf reached by always taking the child that allows the highest score."""
    while data.children:
        data = data.children[highest_scores(queries, data.centres, data.radii).argmax()]
    return data


def possible_ranges(queries: Node, data: Node, worst: float) -> list[list[int]]:
    """Where data vectors stand that may score ``worst`` or more; adjacent leaves are one range."""
    ranges, nodes = [], [data]
    while nodes:
        node = nodes.pop()
        if node.children:
            possible = highest_scores(queries, node.centres, node.radii) >= worst
            nodes += [child for child, p in zip(node.children[::-1], possible[::-1]) if p]
        elif ranges and ranges[-1][1] == node.start:
            ranges[-1][1] = node.stop
        else:
            ranges.append([node.start, node.stop])
    return ranges


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of each query's ``k`` best candidates, higher scores first, then smaller ids; and their ranks from 0."""
    order = np.lexsort((ids, -score, query))
    ordered = query[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < k], rank[rank < k]


def _true_places(values: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` for values of which few are true: looks at eight at a time first."""
    whole = len(values) // 8 * 8
    some = np.flatnonzero(values[:whole].view(np.int64) != 0)
    places = np.append((8 * some[:, None] + np.arange(8)).ravel(), np.arange(whole, len(values)))
    return places[values[places]]


def search(points: np.ndarray, node: Node, data: np.ndarray, tree: Node, ids: np.ndarray, k: int,
           lowest: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best data vectors of each query of a leaf, as query numbers, scores and ids.

    The last component of all data is 1: with minus the score to reach as that of a query, whatever is not negative counts.
    """
    queries = np.append(points, np.zeros((len(points), 1), points.dtype), axis=1)
    # As many vectors near the queries reach this score, so the best do.
    first = max(0, min(most_promising(node, tree).start, len(data) - _FIRST))
    scores = queries @ data[first:first + _FIRST].T
    worst = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(points), lowest, points.dtype)
    queries[:, -1] = -worst
    products, reached = np.empty(_BLOCK * len(points), points.dtype), np.empty(_BLOCK * len(points), bool)
    found, waiting = [(np.empty(0, int), np.empty(0, points.dtype), np.empty(0, np.int64))], 0
    for start, stop in possible_ranges(node, tree, float(worst.min())):
        for low in range(start, stop, _BLOCK):
            block = data[low:min(low + _BLOCK, stop)]
            scores = products[:len(block) * len(points)]
            np.matmul(block, queries.T, out=scores.reshape(len(block), -1))
            hits = _true_places(np.greater_equal(scores, 0, out=reached[:len(scores)]))
            if not len(hits):
                continue
            row, query = np.divmod(hits, len(points))
            found.append((query, scores[hits] + worst[query], ids[low + row]))
            waiting += len(hits)
            if waiting > 2 * k * len(points):
                query, score, near = map(np.concatenate, zip(*found))
                best, rank = _best(query, score, near, k)
                found, waiting = [(query[best], score[best], near[best])], 0
                full = best[rank == k - 1]
                worst[query[full]] = score[full]
                queries[:, -1] = -worst
    query, score, near = map(np.concatenate, zip(*found))
    best, _ = _best(query, score, near, k)
    return query[best], score[best], near[best]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return rows


_PACKED = "part int, ids binary, vectors binary, bytes int, square double"


def _packed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The vectors of each part as one row a batch, in the smallest whole numbers that hold them."""
    for batch in batches:
        ids, part = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        vectors = _matrix(batch.column(1), width)
        rows = []
        for number in np.unique(part):
            mine = vectors[part == number]
            size = next((s for s in (2, 4) if -(1 << 8 * s - 1) <= mine.min() and mine.max() < 1 << 8 * s - 1), 8)
            rows.append((number, ids[part == number].astype("<i8").tobytes(), mine.astype(f"<i{size}").tobytes(), size,
                         float(np.square(mine.astype(float)).sum(axis=1).max())))
        types = pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.float64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)],
                                         ["part", "ids", "vectors", "bytes", "square"])


def _unpacked(table: pa.Table, width: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a part; one more component of each vector is 1."""
    ids = np.concatenate([np.frombuffer(i.as_buffer(), "<i8") for i in table["ids"]])
    vectors, start = np.ones((len(ids), width + 1), dtype), 0
    for packed, size in zip(table["vectors"], table["bytes"].to_pylist()):
        rows = np.frombuffer(packed.as_buffer(), f"<i{size}").reshape(-1, width)
        vectors[start:start + len(rows), :width] = rows
        start += len(rows)
    return ids, vectors


def useful_copies(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """All rows but those equal to ``k`` others with smaller ids, which come before them for every query."""
    key = vectors @ np.random.default_rng(0).standard_normal(vectors.shape[1]).astype(vectors.dtype)
    order = np.lexsort((ids, key))
    same = np.append(False, key[order[1:]] == key[order[:-1]])
    at = np.flatnonzero(same)
    for low in range(0, len(at), _BLOCK):
        some = at[low:low + _BLOCK]
        same[some] = (vectors[order[some]] == vectors[order[some - 1]]).all(axis=1)
    place = np.arange(len(order))
    return np.sort(order[place - np.maximum.accumulate(np.where(same, 0, place)) < k])


def _search_part(data: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    """The ``k`` best vectors of a part of the data for each query of a part of the queries."""
    names = ["query_id", "id", "score"]
    if not data.num_rows or not queries.num_rows:
        return pa.table({name: pa.array([], pa.int64()) for name in names})
    square = max(max(side["square"].to_pylist()) for side in (data, queries))
    dtype = np.float32 if square < 1 << 22 else np.float64  # sums of whole numbers below 2^24 are exact in the former
    ids, vectors = _unpacked(data, width, dtype)
    useful = useful_copies(vectors, ids, k + 1)
    if len(useful) < len(ids):
        ids, vectors = ids[useful], vectors[useful]
    tree, order = cover_tree(vectors[:, :width], _DATA_LEAF)
    ids, vectors = ids[order], vectors[order]

    # Equal queries are searched for once, with one more result, as each finds itself.
    query_ids, points = _unpacked(queries, width, dtype)
    points, query_of = np.unique(points[:, :width], axis=0, return_inverse=True)
    query_tree, order = cover_tree(points, _QUERY_LEAF)
    points = points[order]
    near = np.zeros((len(points), k + 1), np.int64)
    scores = np.full((len(points), k + 1), np.nan)
    for leaf in leaves(query_tree):
        for start in range(leaf.start, leaf.stop, _QUERY_LEAF):
            some = points[start:min(start + _QUERY_LEAF, leaf.stop)]
            query, score, found = search(some, leaf, vectors, tree, ids, k + 1, -square - 1)
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            near[order[start + query], rank], scores[order[start + query], rank] = found, score
    near, scores = near[query_of.ravel()], scores[query_of.ravel()]
    others = ~np.isnan(scores) & (near != query_ids[:, None])
    others &= others.cumsum(axis=1) <= k
    columns = np.repeat(query_ids, others.sum(axis=1)), near[others], scores[others].astype(np.int64)
    return pa.table(dict(zip(names, columns)))


def is_finite(vector_col: str) -> Column:
    """Whether every component is a finite number; NULL for a NULL vector."""
    return F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """For each query row the ``k`` other rows with the highest inner products, ties to the smaller id.

    Components count as ``floor(scale * x)``, so scores are exact whole numbers (while
    they stay below 2^53).  Returns ``query_id, rank`` (from 1), the id and ``score``; all
    other rows, if there are fewer than ``k``.  Rows with a NULL id, and vectors that are NULL or
    hold a NULL or non-finite component, take no part.  Shorter vectors count as filled up
    with zeros.  An id that repeats counts once, with the smallest of its vectors, and is a query if any of its rows is.  No queries or no vectors give no rows.
    """
    spark = vectors.sparkSession
    number = F.col(id_col).cast("long")
    whole = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")))
    rows = stored(vectors.filter(number.isNotNull() & is_finite(vector_col))
                  .select(number.alias("id"), whole.alias("vector"), is_query.alias("query"))
                  .groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query")), "vectors")
    width, total, asked = rows.agg(F.max(F.size("vector")), F.count("*"), F.count_if("query")).first()
    if not width or not asked:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    data_parts = max(math.ceil(total / DATA_ROWS), min(TASKS, math.ceil(TASKS * total / DATA_ROWS)))
    query_parts = math.ceil(asked / QUERY_ROWS)
    dealt = lambda some, parts: some.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
                                            ).mapInArrow(partial(_packed, width=width), _PACKED)
    meet = lambda packed, tasks: (packed.withColumn("task", F.explode(tasks))
                                  .repartition(4 * data_parts * query_parts, "task").groupBy("task"))
    part = F.col("part")
    data = meet(dealt(rows, data_parts), F.transform(F.sequence(F.lit(0), F.lit(query_parts - 1)),
                                                     lambda other: part * query_parts + other))
    queries = meet(dealt(rows.filter("query"), query_parts), F.transform(F.sequence(F.lit(0), F.lit(data_parts - 1)),
                                                                         lambda other: other * query_parts + part))
    found = data.cogroup(queries).applyInArrow(lambda a, b: _search_part(a, b, width, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
