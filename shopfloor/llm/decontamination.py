"""Finding passages of benchmark items in documents, also when they were edited.

Comparing edit distances everywhere would be too slow.  A random walk over the
words of a window (the embedding of Chakraborty, Goldenberg and Koucky) turns a small
edit distance into a small Hamming distance: it repeats a word or moves on, as random
bits of the word itself say, so two walks over similar texts soon step together again.
Sampled steps of the walk make up a hash; windows that share one with an item are
candidates, and their exact edit distance decides.  A word that is one edit away from a
word of an item takes part as that word, so single letters that differ do not lead a walk away.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Edits that a passage may have, as a share of the item's characters.
MAX_EDITS = 0.2
RECALL = 0.95
#: Items with fewer words are often too common to tell a leak from chance.
MIN_WORDS = 5
#: Text of the items that are searched for in one pass over the documents.
ITEM_BYTES_PER_PASS = 4 << 20

_STEPS, _SAMPLED = 16, 10
_GRAM = 3
_WIDTHS = (16, 10, 6, 4, 3, 2, 1)  # few, as each one costs walks over all documents
_LEAST_ADVANCE = 6
_HASHES = 2  # of each window; walks differ in where they stay and what they sample
_BYTES_AT_ONCE = 4 << 20
_WORDS_AT_ONCE = 1 << 15
_STARTS_AT_ONCE = 1 << 14  # the arrays of so many walks stay in a core's cache
_END = np.uint64(0)
_SHORTEST, _LONGEST = 3, 40  # characters of words that are compared letter by letter
_REMEMBERED = 1 << 18
_MARK_BITS, _WALK_BITS = 22, 20
_FACTORS = np.random.default_rng(0).integers(1 << 62, 1 << 63, _LONGEST + 1, dtype=np.uint64) | np.uint64(1)


def whole_window_chance(size: int, damaged: int, width: int) -> float:
    """The chance that ``damaged`` random words of ``size`` leave ``width`` words in a row whole."""
    ways = sum((-1) ** (k + 1) * math.comb(damaged + 1, k) * math.comb(size - k * width, damaged)
               for k in range(1, min(damaged + 1, (size - damaged) // width) + 1))
    return ways / math.comb(size, damaged)


def window_width(size: int, max_edits: float, recall: float) -> int:
    """The widest window of which an item of ``size`` words keeps a whole one with the chance ``recall``.

    The share ``max_edits`` of its words, rounded up, is damaged.
    """
    damaged = math.ceil(size * max_edits - 1e-9)
    return next((width for width in _WIDTHS if whole_window_chance(size, damaged, width) >= recall), _WIDTHS[-1])


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def _words_of_all(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts one after another, and how many each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = split.flatten()
    whole = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty word
    return words.filter(whole), np.bincount(pc.list_parent_indices(split).filter(whole), minlength=len(texts))


def _numbers(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)


def _marked(places: np.ndarray, bits: int) -> np.ndarray:
    """A table that is true wherever the first ``bits`` bits of one of ``places`` lead."""
    marks = np.zeros(1 << bits, bool)
    marks[places >> np.uint64(64 - bits)] = True
    return marks


def _shortened(word: bytes) -> list[str]:
    """The word itself and what is left without any one of its characters: words one edit apart share one of these."""
    text = word.decode("utf-8", "replace")
    if not _SHORTEST <= len(text) <= _LONGEST:
        return []
    return [text] + [text[:i] + text[i + 1:] for i in range(len(text))]


def _shortened_sums(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A checksum of each text that ``_shortened`` gives for ``words``, and the row of its word.

    Each character counts times the factor of its position, so equal texts have equal sums.
    """
    texts = b" ".join(words).decode("utf-8", "replace").split(" ")
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = np.flatnonzero((sizes >= _SHORTEST) & (sizes <= _LONGEST))
    if not len(rows):
        return np.empty(0, np.uint64), rows
    sizes = sizes[rows]
    letters = np.frombuffer("".join([texts[row] for row in rows]).encode("utf-32-le"), np.uint32)
    begins = np.cumsum(sizes) - sizes
    position = np.arange(len(letters)) - np.repeat(begins, sizes)
    # Characters after the one left out move forward by one position.
    kept, moved = letters * _FACTORS[position + 1], letters * _FACTORS[position]
    change = np.cumsum(kept - moved) - kept
    rest = np.add.reduceat(moved, begins) - (change + moved)[begins]
    return (np.concatenate([np.add.reduceat(kept, begins), change + np.repeat(rest, sizes)]),
            np.concatenate([rows, np.repeat(rows, sizes)]))


class Symbols(dict):
    """The number by which each word takes part in walks.

    Words of the items have their own.  Another word has that of an item's word one edit away, if there is one.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        own = sorted(vocabulary)
        super().__init__(zip(own, _numbers(own).tolist()))
        self._near: dict[str, int] = {}
        for word, symbol in self.items():
            for text in _shortened(word):
                self._near.setdefault(text, symbol)
        self._marks = np.zeros(1 << _MARK_BITS, bool)
        for first in range(0, len(own), _WORDS_AT_ONCE):
            self._marks |= _marked(_shortened_sums(own[first:first + _WORDS_AT_ONCE])[0], _MARK_BITS)

    def __missing__(self, word: bytes) -> int:
        texts, symbol = _shortened(word), zlib.crc32(word) + 1
        if not self._near.keys().isdisjoint(texts):
            symbol = next(self._near[text] for text in texts if text in self._near)
        if len(self) < _REMEMBERED:
            self[word] = symbol
        return symbol

    def of(self, words: list[bytes]) -> np.ndarray:
        """The numbers of many words; most are seen at once to have no item's word near them."""
        symbols = _numbers(words)
        for first in range(0, len(words), _WORDS_AT_ONCE):
            sums, rows = _shortened_sums(words[first:first + _WORDS_AT_ONCE])
            near = first + np.unique(rows[self._marks[sums >> np.uint64(64 - _MARK_BITS)]])
            symbols[near] = np.fromiter((self[words[row]] for row in near.tolist()), np.uint64, len(near))
        return symbols


def _walk(mixed: np.ndarray, starts: np.ndarray, walk: tuple[np.ndarray, np.ndarray], steps: range,
          sampled: set[int], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Take ``steps`` further; ``walk`` holds the hashes so far and the places reached."""
    keys, at = (part.copy() for part in walk)
    for step in steps:
        word = mixed[at]
        if step >= width:  # no walk leaves its window earlier
            word[at >= starts + width] = _END
        if step in sampled:
            keys ^= word
            keys *= np.uint64(0x100000001B3)
            keys ^= keys >> np.uint64(29)
        word >>= np.uint64(40 + step)
        word &= np.uint64(1)
        at += word.view(np.int64)
    return keys, at


@dataclass
class Walks:
    """Walks through windows of one width: where each began (a row of the starts), its hash so far when it had taken
    as many steps as the window has words, its hash at the end, and the words it advanced."""

    rows: np.ndarray
    begun: np.ndarray
    keys: np.ndarray
    advance: np.ndarray


def walk_keys(hashes: np.ndarray, starts: np.ndarray, repetition: int, widths: list[int],
              begun: dict[int, np.ndarray] | None = None) -> dict[int, Walks]:
    """Random walks from each start, by width of window in words.

    ``hashes`` must go on for ``_STEPS`` values after the last start.  With ``begun``, by width a table of
    the hashes that walks may have so far, only these walks go on.
    """
    random = np.random.default_rng(repetition)
    odd = random.integers(1 << 62, 1 << 63, dtype=np.uint64) | np.uint64(1)
    sampled = set(random.choice(_STEPS, _SAMPLED, replace=False).tolist())
    mixed = hashes * odd
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    rows, shared, taken, walks = np.arange(len(starts)), (np.zeros(len(starts), np.uint64), starts), 0, {}
    for width in sorted(widths):  # windows of all widths share the steps that none can end in
        shared, taken = _walk(mixed, starts, shared, range(taken, width), sampled, width), width
        if begun is not None:
            on = np.flatnonzero(begun[width][shared[0] >> np.uint64(64 - _WALK_BITS)])
            rows, starts, shared = rows[on], starts[on], tuple(part[on] for part in shared)
        keys, ends = _walk(mixed, starts, shared, range(width, _STEPS), sampled, width)
        walks[width] = Walks(rows, shared[0], keys, ends - starts)
    return walks


def _telling(advance: np.ndarray, width: int) -> np.ndarray:
    """Which walks are worth looking up: those that hardly leave a common word would match everywhere."""
    return advance >= min(width, _LEAST_ADVANCE)


@dataclass
class ItemIndex:
    """The hashes of a block of items, by window width and repetition, with item and offset of each.

    ``begun`` has the hashes after as many steps as the width, of all walks through windows at least as wide.
    """

    ids: list
    texts: list[str]
    sizes: list[int]
    tables: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]]
    begun: dict[tuple[int, int], np.ndarray]
    vocabulary: set[bytes]


def index_items(items: list[tuple[object, str | None]], max_edits: float = MAX_EDITS, recall: float = RECALL,
                min_words: int = MIN_WORDS) -> ItemIndex:
    """Index items from each of their words on, so that damage in one place does not hide the rest.

    The shorter an item, the narrower its windows, so that some of them escape the damage.
    """
    words = [(i, w) for i, text in items if len(w := _words(text)) >= max(min_words, 1)]
    width_of = [len(w) if len(w) < MIN_WORDS else window_width(len(w), max_edits, recall) for _, w in words]
    padded = [np.concatenate([_numbers(w), np.zeros(_STEPS, np.uint64)]) for _, w in words]
    base = np.cumsum([0, *map(len, padded)])[:-1]
    tables, begun, widths = {}, defaultdict(list), sorted(set(width_of))
    for width in widths:
        rows = [(k, offset) for k, (_, w) in enumerate(words) if width_of[k] == width
                for offset in range(len(w) - width + 1)]
        item, offset = np.array(rows).T
        starts = base[item] + offset
        for repetition in range(_HASHES):
            walks = walk_keys(np.concatenate(padded), starts, repetition, [w for w in widths if w <= width])
            keys, telling = walks[width].keys, _telling(walks[width].advance, width)
            order = np.argsort(keys, kind="stable")
            order = order[telling[order]]
            tables[width, repetition] = keys[order], item[order], offset[order]
            for reached, walk in walks.items():
                begun[reached, repetition].append(walk.begun[telling])
    return ItemIndex([i for i, _ in words], [b" ".join(w).decode("utf-8", "replace") for _, w in words],
                     [len(w) for _, w in words], tables, {key: np.unique(np.concatenate(found)) for key, found in begun.items()},
                     {word for _, w in words for word in w})


def fewest_edits(item: str, text: str) -> int:
    """The smallest edit distance between ``item`` and any part of ``text``.

    One column of the distance table is a pair of bit vectors (Myers' method).
    """
    if item in text:
        return 0
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = edits
    for c in text:
        equal = places.get(c, 0)
        same = (((equal & up) + up) ^ up) | equal | down
        right, left = down | (~(same | up) & full), up & same
        if right & top:
            edits += 1
        elif left & top:
            edits -= 1
            if edits < best:
                best = edits
        right, left = right << 1 & full, left << 1 & full
        cross = equal | down
        up, down = left | (~(cross | right) & full), right & cross
    return best


def may_hold(item: str, text: str, edits: int) -> bool:
    """False only if no part of ``text`` is within ``edits`` of ``item``: each edit changes at most ``_GRAM`` of its n-grams.

    An n-gram that the item repeats must be repeated in the text, too.
    """
    wanted, grams = (Counter([part[i:i + _GRAM] for i in range(len(part) - _GRAM + 1)]) for part in (item, text))
    shared = sum(min(count, grams[gram]) for gram, count in wanted.items() if gram in grams)
    return shared >= len(item) - _GRAM + 1 - _GRAM * edits


def _candidates(hashes: np.ndarray, starts: np.ndarray, index: ItemIndex) -> np.ndarray:
    """Distinct rows of item and the place where it would begin."""
    found = [np.empty((0, 2), np.int64)]
    likely = {table: _marked(keys, _WALK_BITS) for table, (keys, _, _) in index.tables.items()}
    widths, repeated = (sorted(set(part)) for part in zip(*index.tables)) if index.tables else ([], [])
    begun = {repetition: {width: _marked(index.begun[width, repetition], _WALK_BITS) for width in widths}
             for repetition in repeated}
    for first in range(0, len(starts), _STARTS_AT_ONCE):
        block = starts[first:first + _STARTS_AT_ONCE]
        near = hashes[block[0]:block[-1] + _STEPS + 1]
        for repetition in repeated:
            for width, walks in walk_keys(near, block - block[0], repetition, widths, begun[repetition]).items():
                keys, item, offset = index.tables[width, repetition]
                on = np.flatnonzero(likely[width, repetition][walks.keys >> np.uint64(64 - _WALK_BITS)])
                walked, places = walks.keys[on], block[walks.rows[on]]
                low, high = (np.searchsorted(keys, walked, side) for side in ("left", "right"))
                counts = high - low
                matches = np.arange(counts.sum()) + np.repeat(high - np.cumsum(counts), counts)
                found.append(np.column_stack([item[matches], np.repeat(places, counts) - offset[matches]]))
    return np.unique(np.concatenate(found), axis=0)


def _search(texts: pa.Array, index: ItemIndex, symbols: Symbols, max_edits: float) -> Iterator[tuple[int, int, int]]:
    """Document, item and fewest edits of every passage found in ``texts``."""
    words, sizes = _words_of_all(texts)
    distinct = words.dictionary_encode()
    ends = np.cumsum(sizes + _STEPS)
    begins = ends - sizes - _STEPS
    firsts = np.cumsum(sizes) - sizes
    starts = np.arange(len(words)) + np.repeat(begins - firsts, sizes)
    numbers = symbols.of(distinct.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
    joined = np.zeros(ends[-1], np.uint64)
    joined[starts] = numbers[distinct.indices.to_numpy()]
    best: dict[tuple[int, int], int] = {}
    checked: dict[tuple[int, int], int] = {}
    for item, place in sorted(_candidates(joined, starts, index).tolist(), key=lambda x: (x[1], x[0])):
        size = index.sizes[item]
        slack = math.ceil(size * max_edits) + 1
        doc = min(int(np.searchsorted(ends, place + size // 2, "right")), len(texts) - 1)
        key = (doc, item)
        if best.get(key) == 0 or checked.get(key, -size) + slack // 2 >= place > 0:
            continue  # the part around the last place was searched already
        first = place - int(begins[doc])
        low, high = max(0, first - slack), min(max(0, first) + size + slack, int(sizes[doc]))
        part = " ".join(words.slice(firsts[doc] + low, max(high - low, 0)).to_numpy(zero_copy_only=False))
        checked[key] = place
        most = max_edits * len(index.texts[item])
        if not may_hold(index.texts[item], part, int(most)):
            continue
        edits = fewest_edits(index.texts[item], part)
        if edits <= most:
            best[key] = min(edits, best.get(key, edits))
    for (doc, item), edits in best.items():
        yield doc, item, edits


def _search_batches(batches: Iterator[pa.RecordBatch], index: ItemIndex, max_edits: float,
                    item_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    symbols = Symbols(index.vocabulary)
    for batch in batches:
        sizes = np.cumsum([len(text or "") for text in batch.column(1).to_pylist()])
        cuts = [0, *np.flatnonzero(np.diff(sizes // _BYTES_AT_ONCE)) + 1, batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            rows = list(_search(part.column(1), index, symbols, max_edits))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                 pa.array([index.ids[r[1]] for r in rows], item_type), pa.array([r[2] for r in rows], pa.int32()),
                 pa.array([len(index.texts[r[1]]) for r in rows], pa.int32())], ["id", "item", "edits", "item_chars"])


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[object, str | None]]]:
    block, size = [], 0
    for item in items.toLocalIterator():
        block.append(tuple(item))
        size += len(item[1] or "")
        if size >= ITEM_BYTES_PER_PASS:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", max_edits: float = MAX_EDITS,
                  recall: float = RECALL, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document that holds an item's text with few edits, once per item.

    Words are what ASCII white space separates; the case of A-Z does not matter.
    Returns the document's id, the item's id, ``edits`` (characters changed in the best
    passage, up to ``max_edits`` of the item's length) and ``item_chars``.  NULL and empty
    texts hold nothing, and items of fewer than ``min_words`` words are not searched for.
    A passage is found with the chance ``recall`` or better if at most the share ``max_edits``
    of the item's words differ by more than one character, wherever they are.  Words of one or two
    characters differ once any character does.  Items of fewer than ``MIN_WORDS`` words are found if
    none of their words differs so.
    Repeated documents and items each give their own rows; other columns are ignored.

    Items go to the executors in blocks of bounded size, with a pass over the
    documents for each; documents are never shuffled.
    """
    id_type, item_type = docs.schema[id_col].dataType, items.schema[item_col].dataType
    schema = f"id {id_type.simpleString()}, item {item_type.simpleString()}, edits int, item_chars int"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    passes = [texts.mapInArrow(partial(_search_batches, index=index_items(block, max_edits, recall, min_words), max_edits=max_edits,
                                       item_type=to_arrow_type(item_type)), schema)
              for block in _item_blocks(items.select(item_col, item_text_col))]
    return reduce(DataFrame.union, passes).withColumnsRenamed({"id": id_col, "item": item_col})
