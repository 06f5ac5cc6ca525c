"""Packing tokenised documents into sequences of a fixed length.

Best-two-fit: a sequence is filled greedily, largest piece first; if a gap is
left, its smallest piece gives way to two unpacked pieces that together fill the
wider gap more tightly.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoders import byte_bpe, plain_encoder

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Documents that one task packs together; each such share leaves one sequence part-filled at most.
DOCUMENTS_PER_SHARE = 50_000

_PIECES = "piece int, start long, length long, ids_crc32 long"


def document_ids(text: str | None, tokenizer: str, end_token: int) -> np.ndarray:
    try:
        ids = byte_bpe(tokenizer).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # the fast encoder gives up on white space that goes on for about a million characters
        ids = np.array(plain_encoder(tokenizer).encode(text, add_special_tokens=False).ids, np.int64)
    return np.append(ids, end_token).astype("<u4")


def piece_bounds(length: int, capacity: int) -> list[tuple[int, int]]:
    """Cut a document into full pieces, of which only the first may be shorter."""
    first = length % capacity or capacity
    return [(0, first), *((at, at + capacity) for at in range(first, length, capacity))]


def _piece_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int,
                   end_token: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        source, rows = [], []
        for i, text in enumerate(batch.column(1)):
            ids = document_ids(text.as_py(), tokenizer, end_token)
            for piece, (start, end) in enumerate(piece_bounds(len(ids), capacity)):
                source.append(i)
                rows.append((piece, start, end - start, zlib.crc32(ids[start:end])))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(source, pa.int64())),
             *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64())))],
            ["id", "piece", "start", "length", "ids_crc32"])


class _Pool:
    """Unpacked pieces by length; answers which length fits a gap best."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.order = np.argsort(lengths, kind="stable")
        self.left = np.bincount(lengths, minlength=capacity + 1)
        self.next = np.cumsum(self.left) - self.left
        available = np.where(self.left > 0, np.arange(capacity + 1), 0)
        self.fit = np.maximum.accumulate(available)  # largest available length up to each size, or 0

    def take(self, length: int) -> int:
        self.left[length] -= 1
        if not self.left[length]:
            above = self.fit[length:]
            above[above == length] = self.fit[length - 1]
        return length

    def put_back(self, length: int) -> None:
        self.left[length] += 1
        above = self.fit[length:]
        above[above < length] = length

    def best_two(self, room: int) -> tuple[int, int]:
        """The two available lengths with the largest sum up to ``room``; zeros if there are none."""
        longer = np.flatnonzero(self.left[:room]) if room else np.empty(0, int)
        if not len(longer):
            return 0, 0
        shorter = self.fit[room - longer]
        alone = (shorter == longer) & (self.left[longer] < 2)
        shorter = np.where(alone, self.fit[longer - 1], shorter)
        total = np.where(shorter > 0, longer + shorter, 0)
        best = int(total.argmax())
        return (int(longer[best]), int(shorter[best])) if total[best] else (0, 0)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of every piece; lengths are from 1 to ``capacity``."""
    pool = _Pool(lengths, capacity)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = packed = 0
    while packed < len(lengths):
        filled, gap = [], capacity
        while fit := int(pool.fit[gap]):
            filled.append(pool.take(fit))
            gap -= fit
        if gap and len(filled) > 1:
            pair = pool.best_two(gap + filled[-1])
            if sum(pair) > filled[-1]:
                pool.put_back(filled.pop())
                filled += [pool.take(length) for length in pair]
        at = 0
        for length in filled:
            piece = pool.order[pool.next[length]]
            pool.next[length] += 1
            sequence[piece], offset[piece] = number, at
            at += length
        number += 1
        packed += len(filled)
    return sequence, offset


def _packed_batches(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    # The order of shuffled rows may differ when a task is run again; the result must not.
    table = table.sort_by([(name, "ascending") for name in ("id", "piece", "length", "ids_crc32")])
    sequence, offset = best_two_fit(table["length"].to_numpy(), capacity)
    sequence += TaskContext.get().partitionId() << 40
    table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
    yield from table.to_batches()


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Tokenise documents and place them in as few sequences of ``capacity`` tokens as possible.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``.  Each document
    is its ids and ``end_token``; only documents over ``capacity`` are cut, into full
    pieces after a first one that may be shorter.  Returns per piece the id,
    ``piece``, ``start``, ``length``, ``ids_crc32`` (of the little-endian 32-bit ids),
    ``sequence_id`` and ``offset``.  A NULL or empty text is a document of one token.
    Rows with a NULL id and repeated rows are packed like any other; an empty table
    gives no rows; other columns are ignored.

    Only piece lengths are shuffled, and shares of them are packed independently.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    shares = max(1, math.ceil(docs.count() / DOCUMENTS_PER_SHARE))
    pieces = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .mapInArrow(partial(_piece_batches, tokenizer=tokenizer, capacity=capacity, end_token=end_token),
                          f"id {id_type}, {_PIECES}"))
    return (pieces.repartition(shares, "id", "ids_crc32")
            .mapInArrow(partial(_packed_batches, capacity=capacity),
                        f"id {id_type}, {_PIECES}, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
