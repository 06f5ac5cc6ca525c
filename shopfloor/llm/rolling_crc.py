"""CRC-32 of any run of words, from running CRCs stored at word boundaries.

CRC-32 is linear over GF(2): ``crc(ab) = shift(crc(a), len(b)) ^ crc(b)``, where
``shift`` multiplies by ``x^(8 len(b))``.  A text scanned once therefore gives the
CRC of any part of it: the CRC at its end, less the shifted CRC at its start.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np

#: Words of lower-case text in UTF-8: everything between ASCII characters that are no letters or digits.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@lru_cache(maxsize=64)
def _shift_tables(power: int) -> np.ndarray:
    """What ``2^power`` zero bytes after a text do to each byte of its CRC: four tables of 256 entries."""
    if power:
        once = _shift_tables(power - 1)
        return _look_up(once, _look_up(once, _register_bytes()))
    # Appending a zero byte moves the register: crc32 with both of its complements taken back.
    values = [crc32(b"\0", int(v) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for v in _register_bytes().ravel()]
    return np.array(values, np.uint32).reshape(4, 256)


def _register_bytes() -> np.ndarray:
    """Every value of each of the four bytes of a register."""
    return np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]


def _look_up(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24])


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC as it adds to that of a text which goes on for ``lengths`` more bytes."""
    crcs = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero(lengths >> power & 1)
        crcs[rows] = _look_up(_shift_tables(power), crcs[rows])
    return crcs


def word_run_crcs(text: str | None, longest: int) -> list[np.ndarray]:
    """CRC-32 of every run of 1, 2, ... ``longest`` consecutive words, joined by single spaces: one array per length.

    Only A-Z are lower-cased; a missing text has no words.
    """
    words = WORD.findall((text or "").encode("utf-8", "replace").lower())
    if not words:
        return [np.empty(0, np.uint32)] * longest
    # One scan stores the running CRC before and after each word of the text with single spaces.
    running = np.fromiter(accumulate((part for word in words for part in (word, b" ")), lambda crc, part: crc32(part, crc),
                                     initial=0), np.uint32, 2 * len(words) + 1)
    before, after = running[:-1:2], running[1::2]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    return [after[n:] ^ shift(before[:len(before) - n], ends[n:] - starts[:len(starts) - n]) if n < len(words) else after[:0]
            for n in range(longest)]
