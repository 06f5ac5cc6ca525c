"""Row filters: source markers, substrings, trailing time windows and spike guards."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numbers import exact

# The export's marker for "not assigned" in key columns.
MARKER = "#"


def not_marker(column: str, marker: str = MARKER) -> Column:
    """True unless the value is exactly the marker; NULL counts as not a marker."""
    return ~F.col(column).eqNullSafe(marker)


def drop_marker_rows(df: DataFrame, columns: Iterable[str], marker: str = MARKER) -> DataFrame:
    """Drop rows where any listed column is exactly the marker. NULL rows stay."""
    for column in columns:
        df = df.filter(not_marker(column, marker))
    return df


def require_values(df: DataFrame, columns: Iterable[str], marker: str = MARKER) -> DataFrame:
    """Drop rows where any listed column is NULL or the marker."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull() & (F.col(column) != marker))
    return df


def lacks_substring(column: str, text: str) -> Column:
    """True unless the value contains ``text`` (case-sensitive); NULL values pass."""
    return ~F.coalesce(F.col(column).contains(text), F.lit(False))


def trailing_window(df: DataFrame, ts_column: str, days: int,
                    cutoff_column: str = "cutoff") -> DataFrame:
    """Keep rows strictly later than the latest ``ts_column`` minus ``days`` whole days.

    The latest value is a one-row aggregate joined back by broadcast, so the
    cutoff is computed on the executors and no value passes through the driver.
    """
    latest = df.agg(F.max(ts_column).alias("_latest"))
    cutoff = latest.select((F.col("_latest") - F.make_dt_interval(F.lit(days))).alias(cutoff_column))
    return (df.crossJoin(F.broadcast(cutoff))
              .filter(F.col(ts_column) > F.col(cutoff_column)))


def below_spike(value: str, baseline: str, factor: float) -> Column:
    """True when ``value < baseline * factor`` in decimal arithmetic; a NULL baseline fails."""
    return F.coalesce(exact(value) < exact(baseline) * exact(F.lit(factor)), F.lit(False))
