"""Least-squares trend lines per key, extended to one common step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_forecast(df: DataFrame, keys: Sequence[str], t: str, value: str, carry: Sequence[str] = ()) -> DataFrame:
    """Fit ``value ~ t`` per key over its whole history and extend it to the step after the table's newest.

    The forecast stays within the values the key has had, so a falling price ends at
    its lowest instead of below zero, and old trends do not run away.  Returns
    ``keys``, ``points``, ``slope``, ``last_t``, ``last_value``, the ``carry`` columns
    of the newest row, ``forecast_t`` and ``forecast``; a key with a single point is
    forecast at its value.
    """
    newest = df.agg((F.max(t) + 1).alias("forecast_t"))
    last = F.max_by(F.struct(F.col(value).alias("v"), *[F.col(c) for c in carry]), F.col(t))
    fit = (df.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("points"),
                  F.regr_slope(value, t).alias("slope"), F.regr_intercept(value, t).alias("_intercept"),
                  F.min(value).alias("_lowest"), F.max(value).alias("_highest"),
                  F.max(t).alias("last_t"), last.alias("_last"))
             .crossJoin(F.broadcast(newest)))  # one row
    line = F.col("_intercept") + F.col("slope") * F.col("forecast_t")
    return fit.select(*keys, "points", "slope", "last_t", "forecast_t", F.col("_last.v").alias("last_value"),
                      *[F.col(f"_last.{c}").alias(c) for c in carry],
                      F.when(F.col("slope").isNotNull(), F.greatest("_lowest", F.least("_highest", line)))
                       .otherwise(F.col("_last.v")).alias("forecast"))
