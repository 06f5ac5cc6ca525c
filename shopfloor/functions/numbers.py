"""Numeric expressions: money text, exact sums, NumPy-style rounding and IEEE ratios.

Spark runs with ANSI mode on, so a division by zero raises; the ratio helpers
spell out the floating-point result instead.  Sums that are later rounded are
taken in DECIMAL so the result does not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Exact arithmetic for hours and money: six decimals cover every input column.
EXACT = DecimalType(24, 6)
# Price text carries at most cents; four decimals leave room for sub-cent prices.
PRICE = DecimalType(22, 4)
# Characters removed from price text before it is read as a number.
CURRENCY_CHARS = "$,"
# A valid price once '$' and ',' are gone: sign, digits, optional fraction, spaces around.
PRICE_TEXT_PATTERN = r"^\s*[-+]?[0-9]+(\.[0-9]+)?\s*$"

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A double column as an exact decimal (its shortest decimal value)."""
    return _col(c).cast(EXACT)


def price_digits(c: Column | str) -> Column:
    """Price text without '$' and ','."""
    return F.translate(_col(c), CURRENCY_CHARS, "")


def parse_price(c: Column | str) -> Column:
    """``'$1,234.50'`` -> 1234.5, ``'-$12.50'`` -> -12.5; NULL stays NULL, malformed text fails."""
    return price_digits(c).cast("double")


def parse_price_exact(c: Column | str) -> Column:
    """As :func:`parse_price`, as an exact decimal."""
    return price_digits(c).cast(PRICE)


def is_valid_price_text(c: Column | str) -> Column:
    """True when the text reads as a number once '$' and ',' are removed."""
    return price_digits(c).rlike(PRICE_TEXT_PATTERN)


def round2(c: Column | str) -> Column:
    """Round a double half to even at two places the way NumPy does: ``rint(x*100)/100``."""
    c = _col(c)
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def round2_exact(c: Column | str) -> Column:
    """Round an exact decimal half to even at two places and return a double.

    The value is first rounded to 12 places, which removes the last-digit error
    of a decimal quotient (a mean) so that an exact tie such as 38.035 is seen
    as one.
    """
    return F.bround(F.round(_col(c), 12), 2).cast("double")


# Precision of decimal means: 20 fraction digits.
MEAN = DecimalType(38, 20)


def exact_ratio(total: Column, count: Column) -> Column:
    """``total / count`` for an exact decimal total and an integer count, as a 20-digit decimal."""
    return total.cast(MEAN) / count.cast(DecimalType(19, 0))


def ieee_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b`` with floating-point rules: ``x/0`` is signed infinity, ``0/0`` and NULL give NULL."""
    a, b = _col(a), _col(b)
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when(b != 0, a / b)
            .when(a > 0, F.lit(INF))
            .when(a < 0, F.lit(-INF)))


def rounded_change(value: Column | str, base: Column | str) -> Column:
    """``(value - base) / base`` of decimal amounts, exactly rounded half to even at two places.

    NULL when either side is NULL or ``base`` is 0.
    """
    value, base = exact(value), exact(base)
    return F.when(base != 0, round2_exact((value - base).cast(MEAN) / base))


def finite_or_null(c: Column | str) -> Column:
    """Replace +/-infinity and NaN with NULL."""
    c = _col(c)
    return F.when(F.abs(c) < F.lit(INF), c)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour days from ``start`` to ``end`` (times of day count, no time zone)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))
