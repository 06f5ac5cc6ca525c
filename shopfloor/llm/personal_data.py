"""Finding and masking personal data in texts.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.  What
they leave is searched by a semi-Markov conditional random field, which adds
disguised or mistyped ones and secrets such as access tokens.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import best_spans, luhn, trained

#: The order in which kinds are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

# Possessive runs and optional tails find the same matches as the plain patterns
# ``[A-Za-z0-9._%+-]+@...`` and ``[0-9]+(\.[0-9]+)...`` in linear time on long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Places worth a closer look: words with digits in a row, with more such words behind
# them, and addresses spelt with "at".
_NUMBERS = re.compile(r"[0-9]{2}[^\s\"']*(?: [^\s\"']*[0-9]{2}[^\s\"']*)*")
_DISGUISED = re.compile(r"\s[(\[]?(?:at|AT)[)\]]?\s[^\s.]+(?:\.|\s[(\[]?(?:dot|DOT)[)\]]?\s)[A-Za-z]{2,}")
_WORD_START = re.compile(r"[^\s\"'=:]*\Z")
_WORD, _BEFORE, _AFTER = 64, 24, 8
#: Characters that the random field sees at once, and how many of them the next look sees again.
_WINDOW, _OVERLAP = 2048, 256

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by kind and place; matches that fail their check are dropped."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def added_spans(text: str, known: list[Span], model: tuple[np.ndarray, np.ndarray]) -> list[Span]:
    """What the random field finds between the ``known`` spans."""
    found, at = [], 0
    for gap_end, next_at in sorted((start, end) for _, start, end in [*known, ("", len(text), len(text))]):
        gap = at
        hints = [m.span() for pattern in (_NUMBERS, _DISGUISED) for m in pattern.finditer(text, gap, max(gap, gap_end))]
        for start, end in sorted(hints):
            if end <= at:
                continue
            start = _WORD_START.search(text, max(at, start - _WORD), max(at, start)).start()
            left, stop = max(gap, start - _BEFORE), min(gap_end, end + _AFTER)
            seen = left
            while seen < stop:
                right = min(left + _WINDOW, stop)
                # What begins near the end of a window, or behind the hint, is left to the next look, which sees all of it.
                settled = right if right == stop else right - _OVERLAP
                for kind, a, b in best_spans(text[left:right], *model):
                    if max(at, seen) <= left + a < min(settled, end):
                        found.append((kind, left + a, left + b))
                        at = left + b
                seen, left = settled, settled - _BEFORE
        at = max(at, next_at)
    return found


def all_spans(text: str, model: tuple[np.ndarray, np.ndarray]) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and everything, each by kind and place."""
    base = pattern_spans(text)
    return base, sorted(base + added_spans(text, base, model), key=lambda s: (KINDS.index(s[0]), *s[1:]))


def masked(text: str | None, model: tuple[np.ndarray, np.ndarray]) -> str | None:
    parts, at = [], 0
    for kind, start, end in sorted(all_spans(text or "", model)[1], key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def personal_spans(text_col: str) -> Column:
    """A struct of two lists of ``kind:start:end``, comma-joined: ``patterns`` and all ``spans``.

    Places count code points, ends are exclusive; lists go by kind, then start.
    """
    model = trained()
    listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    @F.pandas_udf("patterns string, spans string")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = [[listed(spans) for spans in all_spans(text or "", model)] for text in texts]
        return pd.DataFrame(rows, columns=["patterns", "spans"])

    return describe(F.col(text_col))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per input row: the id, ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` (matches of the fixed patterns), ``base_sha256`` (of their list) and
    ``spans`` (their list with everything the random field adds).  A NULL text counts as
    empty and has empty lists.  NULL ids and repeated rows stay; other columns are ignored.
    """
    found = docs.select(F.col(id_col), personal_spans(text_col).alias("found"))
    matches = F.split("found.patterns", ",")
    count = lambda kind: F.size(F.filter(matches, lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    return found.select(id_col, *map(count, KINDS[:4]), F.sha2("found.patterns", 256).alias("base_sha256"),
                        F.col("found.spans").alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``<email>``.

    Overlapping spans are replaced as one.  NULL texts stay NULL; all rows and columns stay.
    """
    model = trained()

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(text, model) for text in texts], dtype=object)

    return docs.withColumn(text_col, mask(F.col(text_col)))
