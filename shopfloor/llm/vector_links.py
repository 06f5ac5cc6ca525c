"""Near-duplicate vectors, found with a forest of random-projection trees.

Each tree splits the vectors again and again by random directions.  Vectors close to a split go
to both sides, so near vectors seldom part, and several trees make it unlikely that a pair parts
in all of them.  Vectors are compared only within the leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import join_common_keys, stored

MIN_COSINE = 0.9
#: Vectors that are compared with each other at once.
LEAF_ROWS = 1024
#: Vectors of a crowded node from which its splits are chosen; all others follow them.
SAMPLE_ROWS = 8192
#: Levels of splits that are chosen at once.
LEVELS = 6
#: Share of pairs at exactly the least cosine that must meet in a leaf; nearer pairs meet more often.
RECALL = 0.98
#: Half the width of the overlap at a split, in standard deviations of the distance of a pair at the least cosine
#: along a random direction.
OVERLAP = 0.5
#: Share of such pairs that a split parts in spite of the overlap (measured on vectors spread evenly over the sphere).
PARTED = 0.035


def trees_needed(rows: int) -> int:
    """Trees for :data:`RECALL`, given how many splits separate the root from leaves of :data:`LEAF_ROWS`."""
    depth = math.ceil(math.log2(max(rows / LEAF_ROWS, 1))) * 1.3  # overlaps make trees deeper
    together = (1 - PARTED) ** depth
    return 1 if together == 1 else max(2, math.ceil(math.log(1 - RECALL) / math.log(1 - together)))


def _unit_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Vectors as the bytes of unit vectors, filled up with zeros; NULL for those that have no direction."""
    for batch in batches:
        units = []
        for vector in batch.column(1).to_pylist():
            row = np.zeros(width)
            row[:len(vector or ())] = np.array(vector or (), float)  # a missing component becomes NaN
            largest = np.abs(row).max(initial=0.0)
            usable = 0 < largest < math.inf  # scaling by the largest component first keeps its square in range
            units.append((row / largest / np.linalg.norm(row / largest)).tobytes() if usable else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["id", "unit"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = [value.as_buffer() for value in column]
    return np.frombuffer(b"".join(rows), "<f8").reshape(len(rows), -1)


@lru_cache(maxsize=4096)
def _direction(node: int, width: int) -> np.ndarray:
    direction = np.random.default_rng(node).standard_normal(width)
    return direction / np.linalg.norm(direction)


def choose_splits(node: int, units: np.ndarray, rows: float, overlap: float, levels: int = LEVELS) -> dict[int, float]:
    """Where to split a node and those below it, judged by a sample of its vectors that stand for ``rows`` vectors.

    The split is placed where the fewest pairs are left to compare, so it avoids cutting through a dense group.
    A node that no split would relieve stays a leaf.
    """
    if rows <= LEAF_ROWS or not levels or len(units) < 16:
        return {}
    along = np.sort(units @ _direction(node, units.shape[1]))
    cuts = np.quantile(along, np.linspace(0.05, 0.95, 37))
    left = np.searchsorted(along, cuts + overlap, "right") / len(along)
    right = 1 - np.searchsorted(along, cuts - overlap, "left") / len(along)
    best = int(np.argmin(left ** 2 + right ** 2))
    if left[best] ** 2 + right[best] ** 2 > 0.95:
        return {}
    cut, splits = float(cuts[best]), {node: float(cuts[best])}
    side = units @ _direction(node, units.shape[1]) - cut
    for child, part, share in ((2 * node, side <= overlap, left[best]), (2 * node + 1, side >= -overlap, right[best])):
        splits |= choose_splits(child, units[part], rows * share, overlap, levels - 1)
    return splits


def _split_table(sample: pa.Table, overlap: float) -> pa.Table:
    splits = choose_splits(sample["node"][0].as_py(), _matrix(sample["unit"]), sample["rows"][0].as_py(), overlap)
    return pa.table({"node": sample["node"][:1], "nodes": [list(splits)], "cuts": [list(splits.values())]},
                    schema=pa.schema([("node", pa.int64()), ("nodes", pa.list_(pa.int64())), ("cuts", pa.list_(pa.float64()))]))


def _descend_batches(batches: Iterator[pa.RecordBatch], overlap: float) -> Iterator[pa.RecordBatch]:
    """Send each vector from its node down the node's splits, to both sides where it is close to one."""
    for batch in batches:
        units, roots = _matrix(batch.column(1)), batch.column(2).to_numpy()
        rows_out, nodes_out = [], []
        for root in np.unique(roots):
            rows = np.flatnonzero(roots == root)
            first = int(rows[0])
            cuts = dict(zip(batch.column(3)[first].as_py() or (), batch.column(4)[first].as_py() or ()))
            waiting = [(int(root), rows)]
            while waiting:
                node, rows = waiting.pop()
                if node not in cuts or not len(rows):
                    rows_out.append(rows)
                    nodes_out.append(np.full(len(rows), node))
                    continue
                side = units[rows] @ _direction(node, units.shape[1]) - cuts[node]
                waiting += [(2 * node, rows[side <= overlap]), (2 * node + 1, rows[side >= -overlap])]
        rows = np.concatenate(rows_out) if rows_out else np.empty(0, int)
        nodes = np.concatenate(nodes_out) if nodes_out else np.empty(0, int)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                                          pa.array(nodes, pa.int64())], ["key", "unit", "node"])


def plant_forest(units: DataFrame, rows: int, width: int, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``key, node``: the leaves of all trees that each vector of ``key, unit`` belongs to.

    Nodes are numbered like a heap, with the roots of the trees at the top.  Each round splits all crowded nodes by up
    to :data:`LEVELS` levels, so the number of rounds grows with the logarithm of the table.
    """
    overlap = OVERLAP * math.sqrt((2 - 2 * min_cosine) / width)
    trees = trees_needed(rows)
    first = 1 << (trees - 1).bit_length()
    waiting = units.withColumn("node", F.explode(F.sequence(F.lit(first), F.lit(first + trees - 1)).cast("array<long>")))
    leaves = None
    while True:
        sizes = stored(waiting.groupBy("node").agg(F.count("*").alias("rows")), "node-sizes")
        # The hash of the vector itself deals out the sample, so that a rerun chooses the same splits.
        chance = F.pmod(F.xxhash64("key", "node"), F.lit(1 << 30)) / float(1 << 30)
        splits = stored(waiting.join(sizes.filter(F.col("rows") > LEAF_ROWS), "node")
                        .filter(chance * F.col("rows") < SAMPLE_ROWS).select("node", "unit", F.col("rows").cast("double"))
                        .groupBy("node").applyInArrow(lambda sample: _split_table(sample, overlap),
                                                      "node long, nodes array<long>, cuts array<double>")
                        .filter(F.size("nodes") > 0), "splits")
        settled = waiting.join(splits, "node", "left_anti").select("key", "node")
        leaves = settled if leaves is None else leaves.union(settled)
        if splits.isEmpty():
            return leaves
        waiting = stored(waiting.join(splits, "node").select("key", "unit", "node", "nodes", "cuts").mapInArrow(
            partial(_descend_batches, overlap=overlap), "key binary, unit binary, node long"), "tree-nodes")


def _compare_leaf(leaf: pa.Table, min_cosine: float) -> pa.Table:
    """For each vector with links in a leaf: how many rows they lead to, and the first vector it is connected with here.

    A pair that shares several leaves counts in the one with the smallest number.  Where a crowded leaf was cut into
    blocks, only pairs of different blocks count unless the group is a block of its own.
    """
    units = _matrix(leaf["unit"])
    part, single = np.array(leaf["part"]), leaf["single"][0].as_py()
    rough = units.astype("f4")
    linked = rough @ rough.T
    close = np.argwhere(np.abs(linked - min_cosine) < 1e-5)
    linked = linked >= min_cosine
    linked[close[:, 0], close[:, 1]] = np.einsum("ij,ij->i", units[close[:, 0]], units[close[:, 1]]) >= min_cosine
    np.fill_diagonal(linked, False)
    if not single:
        linked &= part[:, None] != part
    some = np.flatnonzero(linked.any(axis=1))
    linked = linked[np.ix_(some, some)]

    node = leaf["node"][0].as_py()
    earlier = [[n for n in leaf["leaves"][int(i)].as_py() if n < node] for i in some]
    numbers = {n: i for i, n in enumerate(sorted({n for row in earlier for n in row}))}
    member = np.zeros((len(some), len(numbers)), "f4")
    for row, nodes in zip(member, earlier):
        row[[numbers[n] for n in nodes]] = 1
    fresh = linked & (member @ member.T == 0)

    label = np.arange(len(some))
    while True:  # the smallest label spreads along links until every connected vector has it
        spread = np.minimum(label, np.where(linked, label, len(some)).min(axis=1, initial=len(some)))
        spread = spread[spread]
        if (spread == label).all():
            break
        label = spread
    keys = leaf["key"].take(pa.array(some))
    return pa.table({"key": keys, "links": fresh @ np.array(leaf["copies"])[some].astype(np.int64),
                     "other": keys.take(pa.array(label))},
                    schema=pa.schema([("key", pa.binary()), ("links", pa.int64()), ("other", pa.binary())]))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` (above 0) and group what links connect.

    Returns for each row its id, ``n_links`` (other rows linked to it directly), ``component_id`` (the smallest id
    reachable by links, its own included) and ``kept`` (whether that is its own id).  No link is false; of pairs at exactly
    the least cosine about 98 % are found, and nearly all that are closer.

    Equal directions are compared once, however many rows have them.  Vectors that are missing, zero or hold a missing
    or non-finite component link with nothing.  Shorter vectors count as filled up with zeros.  Rows
    that repeat an id stay rows of their own.  Ids should not be NULL: such rows keep their links but name no component.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = given.schema["id"].dataType.simpleString()
    width = given.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = stored(given.mapInArrow(partial(_unit_batches, width=max(width, 1)), f"id {id_type}, unit binary")
                  .withColumn("key", F.unhex(F.sha2("unit", 256))), "unit-vectors")
    units = stored(rows.filter("unit is not null").groupBy("key").agg(
        F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("id").alias("least")), "distinct-vectors")
    leaves = stored(plant_forest(units.select("key", "unit"), units.count(), width, min_cosine), "leaves")

    # A leaf that no split could relieve is cut into blocks, and each pair of blocks is a group of its own.
    sizes = leaves.groupBy("node").agg(F.ceil(F.count("*") / (2 * LEAF_ROWS)).cast("int").alias("parts"))
    places = leaves.groupBy("key").agg(F.collect_list("node").alias("leaves"))
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    members = (units.join(places, "key").withColumn("node", F.explode("leaves")).join(sizes, "node").withColumn("part", part)
               .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .withColumns({"low": F.least("part", "other_part"), "high": F.greatest("part", "other_part")}))
    links = stored(members.select("node", "low", "high", "part", (F.col("low") == F.col("high")).alias("single"), "leaves", "key", "unit", "copies")
                   .groupBy("node", "low", "high").applyInArrow(lambda leaf: _compare_leaf(leaf, min_cosine),
                                                                "key binary, links long, other binary"), "vector-links")

    # Components of distinct vectors, each named by its smallest id.
    named = units.select("key", "least", "copies")
    groups = connected_components(links.select("key", "other")).withColumnRenamed("node", "key")
    located = named.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = located.groupBy("component").agg(F.min("least").alias("component_id"))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    result = stored(located.join(least, "component").join(counts, "key", "left").select(
        "key", "component_id", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-groups")
    joined = join_common_keys(rows.select("id", "key"), result, "key", "copies")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
