"""Near-duplicate texts by 64-bit SimHash fingerprints.

Fingerprints within three bits of each other are linked without comparing all
pairs: a fingerprint is cut into two 32-bit segments, so that one of them differs
by one bit at most.  Every segment is indexed once for each of its bits, with
that bit left out; linked fingerprints then meet in at least one bucket of equal
keys, where their full distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Buckets with more fingerprints than this are cut again instead of being linked whole.
RECUT_ABOVE = 4096

_SHINGLES_AT_ONCE = 1 << 16
_SEGMENT = np.uint64(0xFFFFFFFF)


def _bits_set(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits set, highest bit first."""
    lanes = np.unpackbits(hashes.astype(">u8").view(np.uint8)).view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)  # byte counters cannot overflow
    return sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, 0 without any word.

    Words are what ASCII white space separates, A-Z lower-cased; a text with fewer
    words than a shingle counts as one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    ones = np.zeros(64, np.int64)
    while block := list(islice(shingles, _SHINGLES_AT_ONCE)):
        ones += _bits_set(np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in block], np.uint64))
    return int.from_bytes(np.packbits(2 * ones > len(words) - size + 1).tobytes(), "big")


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [text_fingerprint(t, shingle_words) for t in batch.column(1).cast(pa.large_binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "fingerprint"])


def _variants(prints: np.ndarray, key: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The bucket keys of every fingerprint, each with its fingerprint.

    Without ``key``: 2 segments x 32 left-out bits.  With the ``key`` of a bucket
    that was too large, the other segment is cut in the same way into 2 halves x 16
    left-out bits, which leaves 18 free bits, so no bucket exceeds 2^18 members.
    """
    keys = []
    if key is None:
        for segment in range(2):
            part = (prints >> np.uint64(32 * segment)) & _SEGMENT
            keys += [np.uint64((32 * segment + bit) << 32) | (part & ~np.uint64(1 << bit)) for bit in range(32)]
    else:
        other = np.where(key >> np.uint64(37), prints, prints >> np.uint64(32)) & _SEGMENT
        for half in range(2):
            part = (other >> np.uint64(16 * half)) & np.uint64(0xFFFF)
            keys += [key << np.uint64(21) | np.uint64((16 * half + bit) << 16) | (part & ~np.uint64(1 << bit))
                     for bit in range(16)]
    return np.concatenate(keys), np.tile(prints, len(keys))


def _rows(key: np.ndarray | None, first: np.ndarray, second: np.ndarray | None) -> pa.RecordBatch:
    column = lambda x: pa.nulls(len(first), pa.int64()) if x is None else pa.array(x.view(np.int64))
    return pa.RecordBatch.from_arrays([column(key), column(first), column(second)], ["key", "first", "second"])


def _variant_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for at in range(0, len(prints), 4096):
            yield _rows(*_variants(prints[at:at + 4096]), None)


def _spanning_links(prints: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Enough links within ``max_bits`` to connect all fingerprints that such links connect."""
    first, second, rest = [], [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            found = rest[near]
            first += [at] * len(found)
            second += found.tolist()
            reached += list(found)
            rest = rest[~near]
    return first, second


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int, recut_above: int | None) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each bucket; ``batches`` come sorted by key.

    Buckets over ``recut_above`` members come back with finer keys and no second
    fingerprint; they pass through without being gathered.
    """
    keys = prints = np.empty(0, np.uint64)
    passing = None  # the key of an over-full bucket whose end has not come yet
    for batch in chain(batches, [None]):  # None: no bucket goes on
        if batch is not None:
            keys = np.concatenate([keys, batch.column(0).to_numpy().view(np.uint64)])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        if not len(keys):
            continue
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        open_end = batch is not None
        pairs = starts[(sizes == 2) & (starts + 2 < len(keys) + (not open_end))]
        first, second = prints[pairs], prints[pairs + 1]
        near = np.bitwise_count(first ^ second) <= max_bits
        first, second = [first[near]], [second[near]]
        recut = []
        kept = len(keys)
        larger = sizes > 2
        larger[0] |= keys[0] == passing
        larger[-1] |= open_end
        for start, size in zip(starts[larger].tolist(), sizes[larger].tolist()):
            last = open_end and start + size == len(keys)
            members = prints[start:start + size]
            if recut_above is not None and (size > recut_above or keys[start] == passing):
                recut.append(_variants(members, keys[start:start + size]))
                passing = keys[start]
            elif last:
                kept = start
            else:
                a, b = _spanning_links(members, max_bits)
                first.append(np.array(a, np.uint64))
                second.append(np.array(b, np.uint64))
        keys, prints = keys[kept:], prints[kept:]
        yield _rows(None, np.concatenate(first), np.concatenate(second))
        for key, members in recut:
            yield _rows(key, members, None)


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS, recut_above: int = RECUT_ABOVE) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` (0 to 3) bits.

    ``fingerprints`` has one long column.  Returns ``first, second``: not every such
    pair, but enough of them to connect whatever all pairs would connect.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments can only guarantee distances up to 3 bits")
    schema = "key long, first long, second long"
    column = fingerprints.columns[0]
    buckets = fingerprints.filter(F.col(column).isNotNull()).distinct().mapInArrow(_variant_batches, schema)
    found = stored(buckets.repartition("key").sortWithinPartitions("key", "first")
                   .mapInArrow(partial(_link_batches, max_bits=max_bits, recut_above=recut_above), schema), "buckets")
    finer = (found.filter("second is null").repartition("key").sortWithinPartitions("key", "first")
             .mapInArrow(partial(_link_batches, max_bits=max_bits, recut_above=None), schema))
    return found.filter("second is not null").union(finer).select("first", "second").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in its group.  A NULL text counts as empty;
    empty texts share fingerprint zero and are linked like any other.  Rows with a
    NULL id are grouped too, but never name a group that has another id.  Repeated
    rows stay, each with the same result.  Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    prints = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words),
                                f"id {id_type}, fingerprint long"), "fingerprints")
    groups = connected_components(link_fingerprints(prints.select("fingerprint"), max_bits))
    members = (prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
               .join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    least = members.groupBy("component").agg(F.min("id").alias("component_id"))
    named = members.join(least, "component").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select(F.col("id").alias(id_col),
                    F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
