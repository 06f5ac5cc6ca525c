"""Joins, lookups and key checks.

Joins with lookup tables (burden rates, part lists, overrides) carry no
broadcast hint: Spark's planner broadcasts a side whose estimated size, taken
from the file statistics, is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution checks again with the runtime size of each shuffle
stage.  Beyond the threshold the join stays a shuffle (sort-merge) join, so a
lookup table that grows with the data never has to fit in executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, key: str, label: str) -> DataFrame:
    """The same rows; running the plan fails if a key occurs twice (NULL is a key like any other).

    The check is part of the plan and runs where the rows of a key already meet, so it costs one
    sort and never collects keys.  A job that writes the result fails before it replaces anything.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy(key))
    message = F.concat(F.lit(f"{label}: more than one row for {key} "), F.coalesce(F.col(key).cast("string"), F.lit("NULL")))
    return (df.withColumn("_place", place)
              .filter(F.when(F.col("_place") == 1, True).otherwise(F.raise_error(message).cast("boolean")))
              .drop("_place"))


def join_one_to_one(left: DataFrame, right: DataFrame, key: str, labels: tuple[str, str]) -> DataFrame:
    """Left join on a key that must be unique on both sides, NULL matching NULL; fails if it repeats on either."""
    left = one_row_per_key(left, key, labels[0])
    right = one_row_per_key(right, key, labels[1]).withColumnRenamed(key, "_key")
    return left.join(right, left[key].eqNullSafe(right["_key"]), "left").drop("_key")


def usable_rates(rates: DataFrame) -> DataFrame:
    """Burden-rate rows with at least one value, renamed for joining."""
    return (rates.na.drop("all")
                 .select(F.col("activity_key").alias("_rate_key"),
                         F.col("work_center").alias("rate_work_center"),
                         F.col("rate")))


def pair_with_rates(df: DataFrame, rates: DataFrame, key: str = "activity_key") -> DataFrame:
    """Pair each row with every rate row of an equal key (NULL matching NULL).

    Rows without a rate keep NULL ``rate_work_center`` and ``rate``; repeated rate
    rows repeat the row.
    """
    r = usable_rates(rates)
    return df.join(r, df[key].eqNullSafe(r["_rate_key"]), "left").drop("_rate_key")


def exclude_zero_rate(df: DataFrame, rates: DataFrame, key: str = "activity_key",
                      unique: bool = False) -> DataFrame:
    """Drop overhead: pairs whose burden rate is exactly 0.

    By default every matching rate row repeats the row and zero-rate pairs go;
    unmatched rows and NULL rates stay.  With ``unique`` each row stays at most
    once and goes only when it has matches and all of them are 0.
    """
    if not unique:
        return (pair_with_rates(df, rates, key)
                .filter(~F.col("rate").eqNullSafe(0.0))
                .drop("rate_work_center", "rate"))
    overhead = (usable_rates(rates)
                .groupBy("_rate_key")
                .agg(F.bool_and(F.col("rate").eqNullSafe(0.0)).alias("_all_zero"))
                .filter("_all_zero")
                .select("_rate_key"))
    return df.join(overhead, df[key].eqNullSafe(overhead["_rate_key"]), "left_anti")


def exclusion_list(*lists: DataFrame) -> DataFrame:
    """Distinct materials of several part lists (exact text; a NULL entry stays)."""
    combined = None
    for part_list in lists:
        part = part_list.select("material")
        combined = part if combined is None else combined.unionByName(part)
    return combined.distinct()


def remove_listed(df: DataFrame, listed: DataFrame, column: str = "material") -> DataFrame:
    """Anti join on exact text, NULL matching NULL."""
    listed = listed.select(F.col("material").alias("_listed"))
    return df.join(listed, df[column].eqNullSafe(listed["_listed"]), "left_anti")


def keep_listed(df: DataFrame, listed: DataFrame, column: str = "material") -> DataFrame:
    """Semi join on exact text, NULL matching NULL."""
    listed = listed.select(F.col("material").alias("_listed"))
    return df.join(listed, df[column].eqNullSafe(listed["_listed"]), "left_semi")


def apply_overrides(df: DataFrame, overrides: DataFrame, key: str = "material",
                    value: str = "cost") -> DataFrame:
    """Overwrite ``value`` for keys listed in ``overrides``; never inserts rows."""
    o = overrides.select(F.col(key).alias("_okey"), F.col(value).alias("_ovalue"))
    return (df.join(o, df[key] == o["_okey"], "left")
              .withColumn(value, F.coalesce(F.col("_ovalue"), F.col(value)))
              .drop("_okey", "_ovalue"))
