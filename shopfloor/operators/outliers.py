"""Exact quartiles and interquartile-range fences per group.

Prices are first counted per ``(group, price)``, so map-side aggregation
shrinks a hot material to its distinct prices before anything is shuffled.
The order statistics are then found from running counts over the sorted
distinct prices (a window that spills to disk) and picked out with plain
aggregates, so no group's values are ever held in memory at once.  Quartiles
and fences are computed in cents: for prices with at most two decimals every
quartile, IQR and fence is then an exact binary fraction, so a price sitting
exactly on a fence is never misjudged by rounding.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fence width in interquartile ranges.
IQR_FACTOR = 1.5
# Prices are looked up in ranges of so many cents, which hold at most as many distinct prices in whole cents.
RANGE_CENTS = 1000


def price_counts(rows: DataFrame, groups: Sequence[str], price: str = "price") -> DataFrame:
    """``groups + [price, n]``: how often each non-NULL price occurs per group."""
    return (rows.filter(F.col(price).isNotNull())
                .groupBy(*groups, price)
                .agg(F.count(F.lit(1)).alias("n")))


def _cents(price: str) -> F.Column:
    return (F.col(price) * F.lit(100)).cast("double")


def _ranked(counts: DataFrame, groups: Sequence[str], price: str) -> DataFrame:
    """Counts with ``_cents``, ``_upto`` (rows up to this price) and ``_total`` per group.

    A sort-based window over the group's distinct prices: it spills to disk, so
    a group with many distinct prices never has to fit in memory.
    """
    df = counts.withColumn("_cents", _cents(price))
    upto = Window.partitionBy(*groups).orderBy("_cents").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return df.select("*", F.sum("n").over(upto).alias("_upto"),
                     F.sum("n").over(_whole_group(groups)).alias("_total"))


def _whole_group(groups: Sequence[str]) -> Window:
    """The whole group in price order: the running count's sort serves every window."""
    return (Window.partitionBy(*groups).orderBy("_cents")
                  .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))


def _order_statistic(rank: F.Column) -> F.Column:
    """Aggregate: the price (in cents) at a 0-based rank, from ``_ranked`` rows."""
    covers = (rank >= F.col("_upto") - F.col("n")) & (rank < F.col("_upto"))
    return F.max(F.when(covers, F.col("_cents")))


def _ranked_near(counts: DataFrame, groups: Sequence[str], price: str, fractions: Sequence[float]) -> DataFrame:
    """The rows of ``_ranked`` that can hold one of the percentiles, found in two passes.

    The first pass counts the rows of each price range, which says in which few ranges the percentiles
    lie; the second ranks the prices of those ranges alone, each range in a task of its own.  A group with
    millions of distinct prices is thus spread over many tasks.
    """
    cents = counts.select(*groups, "n", _cents(price).alias("_cents"))
    cents = cents.withColumn("_range", F.floor(F.col("_cents") / RANGE_CENTS))
    upto = Window.partitionBy(*groups).orderBy("_range")
    ranges = (cents.groupBy(*groups, "_range").agg(F.sum("n").alias("_held"))
                   .withColumn("_before", F.sum("_held").over(upto) - F.col("_held"))
                   .withColumn("_total", F.sum("_held").over(
                       upto.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    ranks = [edge((F.col("_total") - 1) * F.lit(f)) for f in fractions for edge in (F.floor, F.ceil)]
    held = reduce(or_, [(r >= F.col("_before")) & (r < F.col("_before") + F.col("_held")) for r in ranks])
    within = (Window.partitionBy(*groups, "_range").orderBy("_cents")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (cents.join(ranges.filter(held).drop("_held"), [*groups, "_range"])
                 .withColumn("_upto", F.col("_before") + F.sum("n").over(within)))


def _percentile_columns(ranked: DataFrame, groups: Sequence[str], fractions: Sequence[float]) -> DataFrame:
    """Per group: ``_total`` and ``_q<i>`` (cents), linear between the two nearest order statistics."""
    total = F.col("_total")
    aggs = [F.max("_total").alias("_t")]
    for i, f in enumerate(fractions):
        pos = (total - 1) * F.lit(f)
        aggs += [_order_statistic(F.floor(pos)).alias(f"_lo{i}"), _order_statistic(F.ceil(pos)).alias(f"_hi{i}")]
    per_group = ranked.groupBy(*groups).agg(*aggs)
    for i, f in enumerate(fractions):
        pos = (F.col("_t") - 1) * F.lit(f)
        frac = pos - F.floor(pos)
        per_group = per_group.withColumn(
            f"_q{i}", F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * frac)
    return per_group.drop(*[f"_lo{i}" for i in range(len(fractions))],
                          *[f"_hi{i}" for i in range(len(fractions))])


def quartiles(counts: DataFrame, groups: Sequence[str], price: str = "price",
              fractions: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Linearly interpolated percentiles per group from ``price_counts`` output.

    For ``n`` prices and fraction ``p`` the percentile sits at 0-based position
    ``p (n - 1)`` between the two nearest order statistics.  Returns ``groups``,
    ``prices`` (the count) and one column per fraction, named ``p25``, ``p50``
    and so on.  Columns in ``groups`` must not be NULL.
    """
    per_group = _percentile_columns(_ranked_near(counts, groups, price, fractions), groups, fractions)
    return per_group.select(*groups, F.col("_t").alias("prices"),
                            *[(F.col(f"_q{i}") / F.lit(100.0)).alias(f"p{int(round(f * 100))}")
                              for i, f in enumerate(fractions)])


def with_fences(counts: DataFrame, groups: Sequence[str], price: str = "price",
                factor: float = IQR_FACTOR) -> DataFrame:
    """Add ``lower_fence``, ``upper_fence`` and ``keep`` to ``price_counts`` output.

    ``keep`` is true for prices from ``q1 - factor*IQR`` to ``q3 + factor*IQR``
    inclusive.  The quartiles are window aggregates over the group, so the
    counts are shuffled once, by group, sorted once, and a following
    ``groupBy(groups)`` reuses that partitioning.
    """
    whole = _whole_group(groups)
    df = _ranked(counts, groups, price)
    statistics, quartile = [], {}
    for name, f in (("q1", 0.25), ("q3", 0.75)):
        pos = (F.col("_total") - 1) * F.lit(f)
        statistics += [_order_statistic(F.floor(pos)).over(whole).alias(f"_{name}_lo"),
                       _order_statistic(F.ceil(pos)).over(whole).alias(f"_{name}_hi")]
        quartile[name] = (F.col(f"_{name}_lo")
                          + (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")) * (pos - F.floor(pos)))
    df = df.select("*", *statistics)
    q1, q3 = quartile["q1"], quartile["q3"]
    lower = q1 - F.lit(factor) * (q3 - q1)
    upper = q3 + F.lit(factor) * (q3 - q1)
    return (df.withColumn("_lower", lower).withColumn("_upper", upper)
              .withColumn("keep", (F.col("_cents") >= F.col("_lower")) & (F.col("_cents") <= F.col("_upper")))
              .withColumn("lower_fence", F.col("_lower") / F.lit(100.0))
              .withColumn("upper_fence", F.col("_upper") / F.lit(100.0))
              .drop("_cents", "_upto", "_total", "_lower", "_upper",
                    "_q1_lo", "_q1_hi", "_q3_lo", "_q3_hi"))


def robust_mean(counts: DataFrame, groups: Sequence[str], price: str = "price",
                factor: float = IQR_FACTOR) -> DataFrame:
    """Mean of the prices inside the fences, per group, from ``price_counts`` output.

    The price column should be an exact decimal: the sum is exact and only the
    final division is rounded, in double precision.
    """
    fenced = with_fences(counts, groups, price, factor).filter("keep")
    total = F.sum(F.col(price) * F.col("n")).cast("double")
    return (fenced.groupBy(*groups)
                  .agg((total / F.sum("n")).alias("cost")))
