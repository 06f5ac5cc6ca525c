"""Parsers for the fiscal period texts found in labor, outside orders and purchase history.

Two parsers read labor periods differently, and both are kept because different
results depend on them:

* the *load* parser (monthly load, outside-service quarters) takes the first
  two-digit token standing alone between word boundaries as the month and the
  last two characters, when both are digits, as the year;
* the *trend* parser (work-order trends) takes the first two and the first four
  digits that directly follow white space, so ``March 2023`` reads as month 20.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions of the two parsers.
LOAD_MONTH_PATTERN = r"\b\d{2}\b"
LOAD_YEAR_PATTERN = r"\d{2}$"
TREND_MONTH_PATTERN = r"(?<=\s)\d{2}"
TREND_YEAR_PATTERN = r"(?<=\s)\d{4}"
# Purchase period keys are all digits: two-digit quarter then four-digit year, e.g. 012023.
PERIOD_KEY_PATTERN = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_month_text(c: Column | str) -> Column:
    """First standalone two-digit token, as text (``'03'``); NULL when absent."""
    return F.regexp_substr(_col(c), F.lit(LOAD_MONTH_PATTERN))


def load_month(c: Column | str) -> Column:
    """The load parser's month as an integer."""
    return load_month_text(c).cast("int")


def load_year_text(c: Column | str) -> Column:
    """Last two characters when both are digits (``'23'``); NULL otherwise."""
    return F.regexp_substr(_col(c), F.lit(LOAD_YEAR_PATTERN))


def month_label(month_text: Column, year_text: Column) -> Column:
    """``'03 23'``: the month's two digits, a space, the two-digit year."""
    return F.concat(month_text, F.lit(" "), year_text)


def quarter_of_month(month: Column) -> Column:
    """``'Q1'``..``'Q4'`` for months 1-12, ``'nan'`` for any other month."""
    return F.when(month.between(1, 12),
                  F.concat(F.lit("Q"), F.ceil(month / F.lit(3)).cast("string"))).otherwise(F.lit("nan"))


def quarter_label(period_text: Column | str, month: Column | None = None) -> Column:
    """``'Q2 23'`` from an outside-order period such as ``'05/2023'``.

    A month outside 1-12 gives ``'nan 23'`` and a missing year ``'Q2 nan'``; a
    period without a month gives NULL.  ``month`` may pass the already parsed
    month so the text is not parsed twice.
    """
    month = load_month(period_text) if month is None else month
    year = F.coalesce(load_year_text(period_text), F.lit("nan"))
    return F.when(month.isNotNull(), F.concat(quarter_of_month(month), F.lit(" "), year))


def trend_month(c: Column | str) -> Column:
    """First two digits directly after white space, as an integer."""
    return F.regexp_substr(_col(c), F.lit(TREND_MONTH_PATTERN)).cast("int")


def trend_year(c: Column | str) -> Column:
    """First four digits directly after white space, as an integer."""
    return F.regexp_substr(_col(c), F.lit(TREND_YEAR_PATTERN)).cast("int")


def is_period_key(c: Column | str) -> Column:
    """True for all-digit purchase period keys; NULL keys are not keys."""
    return F.coalesce(_col(c).rlike(PERIOD_KEY_PATTERN), F.lit(False))


def period_year(c: Column | str) -> Column:
    """Year of a period key: its last four digits (NULL unless the key is all digits)."""
    c = _col(c)
    return F.when(is_period_key(c), F.substring(c, -4, 4).cast("int"))


def period_number(c: Column | str) -> Column:
    """Quarter number of a period key: its first two digits (NULL unless all digits)."""
    c = _col(c)
    return F.when(is_period_key(c), F.substring(c, 1, 2).cast("int"))
