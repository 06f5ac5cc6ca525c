"""Ordered operations: neighbour values, first/last rows per key, period selection.

Neighbour values (previous or next row of the same key) are computed in two
levels so that a hot key does not land in one task: rows are windowed within
``(key, split)`` groups, such as a material's rows within one period, and the
value across a split boundary comes from a small per-split table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.periods import is_period_key, period_number, period_year


def neighbour_value(df: DataFrame, value: str, keys: Sequence[str], split: Sequence[str],
                    split_order: Sequence[str], within_order: Sequence[str],
                    direction: str = "next", alias: str | None = None) -> DataFrame:
    """Add the ``value`` of the next (or previous) row of the same ``keys``.

    Rows are ordered by ``split_order`` and then ``within_order``; ``split``
    columns must be constant within a split and ``split_order`` must order the
    splits.  The first (or last) row of a key gets NULL.  Keys must not be NULL.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    alias = alias or f"{direction}_{value}"
    part = Window.partitionBy(*keys, *split).orderBy(*within_order)
    shift = F.lead if direction == "next" else F.lag
    inner = (df.withColumn("_nb_value", shift(F.col(value)).over(part))
               .withColumn("_nb_found", shift(F.lit(1)).over(part).isNotNull()))
    order = F.struct(*within_order)
    edge = F.min_by(F.col(value), order) if direction == "next" else F.max_by(F.col(value), order)
    edges = df.groupBy(*keys, *split, *split_order).agg(edge.alias("_nb_edge"))
    across = Window.partitionBy(*keys).orderBy(*split_order)
    edges = edges.select(*keys, *split, shift(F.col("_nb_edge")).over(across).alias("_nb_cross"))
    joined = inner.join(edges, [*keys, *split], "left")
    return (joined.withColumn(alias, F.when(F.col("_nb_found"), F.col("_nb_value"))
                                      .otherwise(F.col("_nb_cross")))
                  .drop("_nb_value", "_nb_found", "_nb_cross"))


def with_period_order(df: DataFrame, key: str = "period_key") -> DataFrame:
    """Add ``year`` and ``period`` of an all-digit period key (NULL for other keys)."""
    return df.withColumn("year", period_year(key)).withColumn("period", period_number(key))


def select_period_keys(df: DataFrame, n: int, newest: bool = True, key: str = "period_key") -> list[str]:
    """The ``n`` newest (or oldest) all-digit period keys, ordered by (year, period).

    Only ``n`` keys reach the driver; they then filter scans of period-partitioned
    tables, which prunes the partitions that are not needed.
    """
    keys = (df.select(key).filter(is_period_key(key)).distinct()
              .withColumn("_year", period_year(key)).withColumn("_period", period_number(key)))
    if newest:
        keys = keys.orderBy(F.desc("_year"), F.desc("_period"), F.desc(key))
    else:
        keys = keys.orderBy("_year", "_period", key)
    return [row[0] for row in keys.limit(n).select(key).collect()]


def calendar_positions(calendar: DataFrame) -> DataFrame:
    """Earliest (year, month) per quarter label of the fiscal calendar."""
    return (calendar.filter(F.col("quarter").isNotNull())
                    .groupBy("quarter")
                    .agg(F.min(F.struct("year", "month")).alias("_first"))
                    .select("quarter", F.col("_first.year").alias("first_year"),
                            F.col("_first.month").alias("first_month")))


def quarter_order(first_year: str = "first_year", first_month: str = "first_month",
                  label: str = "quarter") -> list[Column]:
    """Sort columns for quarter labels: calendar order, labels missing from it last by text."""
    return [F.col(first_year).isNull(), F.col(first_year), F.col(first_month), F.col(label)]
