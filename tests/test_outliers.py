"""Quartiles of groups of any size, against numpy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.operators.outliers import price_counts, quartiles


def test_quartiles_match_numpy(spark):
    rng = random.Random(2)
    prices = {f"M{i}": [rng.choice([-3, 0, 5, 999, 1000, 20000, 31999]) * 1.0 + rng.randrange(100) / 100
                        for _ in range(rng.randrange(1, 40))] for i in range(60)}
    prices["same"] = [12.5] * 9
    rows = [(m, f"{p:.2f}") for m, values in prices.items() for p in values] + [("M1", None), ("none", None)]
    df = spark.createDataFrame(rows, "material string, price string").withColumn("price", F.col("price").cast("decimal(18,4)"))
    got = {r[0]: tuple(r)[1:] for r in quartiles(price_counts(df, ["material"]), ["material"]).collect()}
    assert got.keys() == prices.keys()
    for material, values in prices.items():
        assert got[material] == pytest.approx((len(values), *np.percentile(np.round(values, 2), [25, 50, 75])))


def test_a_material_with_many_prices_is_ranked_in_several_tasks(spark):
    n = 200_000
    hot = spark.range(n).select(F.lit("hot").alias("material"), (F.col("id") / 100).cast("decimal(18,4)").alias("price"))
    result = quartiles(price_counts(hot, ["material"]), ["material"])
    assert tuple(result.first()) == pytest.approx(("hot", n, *(f * (n - 1) / 100 for f in (0.25, 0.5, 0.75))))
    plan = result._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # Prices are ranked within a range of a material; only the counts of the ranges are windowed by material.
    assert windows and all("_range" in line for line in windows)
