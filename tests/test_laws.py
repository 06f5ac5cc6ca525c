"""Laws between results, error bounds of the approximate queries and a brute-force forecast check."""

from __future__ import annotations


import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor import queries
from shopfloor.plans import forecast
from shopfloor.sources.schemas import SCHEMAS
from tests.conftest import data_dir

SCALE = "sf0.01"


def collect(name, spark, scale=SCALE):
    return [r.asDict() for r in getattr(queries, name)(spark, data_dir(scale)).collect()]


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_latest_cost_is_a_trend_row_and_single_quarters_never_appear(spark, scale):
    trend = collect("outside_cost_trend", spark, scale)
    latest = collect("outside_cost_latest", spark, scale)
    pairs = {(r["material"], r["cost"]) for r in trend}
    assert all((r["material"], r["cost"]) in pairs for r in latest)
    quarters = {}
    for r in trend:
        quarters[r["material"]] = quarters.get(r["material"], 0) + 1
    assert all(quarters[r["material"]] > 1 for r in latest)


def test_spikes_and_kept_rows_partition_the_trend(spark):
    trend = collect("outside_cost_trend", spark)
    spikes = {(r["quarter"], r["material"]) for r in collect("outside_cost_spikes", spark)}
    kept = {(r["quarter"], r["material"]) for r in trend
            if r["previous_cost"] is not None and r["cost"] < 10 * r["previous_cost"]}
    no_previous = {(r["quarter"], r["material"]) for r in trend if r["previous_cost"] is None}
    assert spikes | kept | no_previous == {(r["quarter"], r["material"]) for r in trend}
    assert not (spikes & kept) and not (spikes & no_previous)


def test_unique_steps_never_raise_a_cost(spark):
    full = {(r["quarter"], r["material"]): r["cost"] for r in collect("outside_cost_trend", spark)}
    for r in collect("outside_cost_trend_unique_steps", spark):
        assert r["cost"] <= full[(r["quarter"], r["material"])] + 1e-9


def test_quote_inputs_equal_their_sources(spark):
    quote = {r["material"]: r for r in collect("quote_cost_inputs", spark)}
    sources = [("material_cost", "cost", "material_cost"), ("outside_cost_latest", "cost", "outside_cost"),
               ("planned_hours", "planned_hours_per_unit", "planned_hours_per_unit")]
    for name, value, column in sources:
        result = {r["material"]: r[value] for r in collect(name, spark)}
        for material, row in quote.items():
            assert row[column] == result.get(material)
        assert set(result) <= set(quote)


def test_cost_override_audit_agrees_with_material_cost(spark):
    cost = {r["material"]: r["cost"] for r in collect("material_cost", spark)}
    for r in collect("cost_override_audit", spark):
        if r["applied"]:
            assert cost[r["material"]] == r["override_cost"]
        else:
            assert r["material"] not in cost


def test_planned_vs_actual_is_built_from_its_inputs(spark):
    planned = {r["material"]: r["planned_hours_per_unit"] for r in collect("planned_hours", spark)}
    trends = [r for r in collect("work_order_trends", spark) if r["hours_per_unit"] is not None]
    for r in collect("planned_vs_actual_hours", spark):
        mine = [t["hours_per_unit"] for t in trends if t["material"] == r["material"]]
        assert r["orders"] == len(mine)
        assert r["actual_hours_per_unit"] == pytest.approx(sum(mine) / len(mine))
        assert r["planned_hours_per_unit"] == planned[r["material"]]


def test_material_hours_trend_sums_the_work_order_rows(spark):
    trends = [r for r in collect("work_order_trends", spark)
              if r["hours_per_unit"] is not None and r["material"] is not None]
    total = {}
    for t in trends:
        key = (t["material"], int(t["fiscal_period"].split()[-1][:4]))
        total[key] = total.get(key, 0) + t["hours_worked"]
    got = {}
    for r in collect("material_hours_trend", spark):
        key = (r["material"], r["year"])
        got[key] = got.get(key, 0) + r["total_hours"]
    assert got.keys() == total.keys()
    assert all(got[k] == pytest.approx(total[k]) for k in got)


def rank_ok(value, values, p):
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return bool(ranks) and min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1


def test_approximate_quartiles_are_within_rank_error(spark):
    prices = {}
    for r in spark.read.schema(SCHEMAS["purchase_history"]).parquet(
            f"{data_dir(SCALE)}/purchase_history.parquet").collect():
        if r.material is not None and r.price_text is not None:
            prices.setdefault(r.material, []).append(float(r.price_text.replace("$", "").replace(",", "")))
    for r in collect("material_price_quartiles_approx", spark):
        values = prices[r["material"]]
        assert r["prices"] == len(values)
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert rank_ok(r[col], values, p)
        assert r["q1"] <= r["median"] <= r["q3"]


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_approximate_distinct_counts_are_within_bounds(spark, scale):
    root = data_dir(scale)
    ph = spark.read.schema(SCHEMAS["purchase_history"]).parquet(f"{root}/purchase_history.parquet")
    vh = spark.read.schema(SCHEMAS["vendor_history"]).parquet(f"{root}/vendor_history.parquet")
    exact_m = {r[0]: r[1] for r in ph.groupBy("period_key").agg(F.count_distinct("material")).collect()}
    exact_v = {r[0]: r[1] for r in vh.groupBy("period_key").agg(F.count_distinct("vendor")).collect()}
    for r in collect("period_material_counts_approx", spark, scale):
        for got, true in ((r["materials"], exact_m[r["period_key"]]), (r["vendors"], exact_v.get(r["period_key"], 0))):
            if true < 100:
                assert got == true
            else:
                assert abs(got - true) <= round(0.05 * true)


def test_forecasts_use_the_whole_history_and_stay_among_paid_prices(spark):
    # Made-up price history: twelve quarters from 2021 on.
    quarters = [f"{q:02d}{y}" for y in (2021, 2022, 2023) for q in (1, 2, 3, 4)]
    prices = {"WAVE": [10, 14] * 6, "FALLING": [100 - 9 * i for i in range(12)], "OLD": [5, 6, 7], "ONCE": [7]}
    rows = [(i, quarters[i], material, f"${price:.2f}") for material, series in prices.items() for i, price in enumerate(series)]
    df = spark.createDataFrame(rows, "row_seq long, period_key string, material string, price_text string")
    got = {r.material: r for r in forecast.purchase_price_forecast(df).collect()}
    slope, start = np.polyfit(range(12), prices["WAVE"], 1)
    assert got["WAVE"].forecast_price == pytest.approx(start + 12 * slope) and got["WAVE"].quarters == 12
    assert got["FALLING"].forecast_price == 1.0  # the line would end below zero
    assert got["OLD"].forecast_price == 7.0 and got["ONCE"].forecast_price == 7.0
    assert {r.forecast_period_key for r in got.values()} == {"012024"}


def test_outside_costs_are_forecast_for_one_common_quarter(spark):
    from shopfloor.plans import outside
    from shopfloor.sources.tables import ParquetSource

    source = ParquetSource(spark, data_dir(SCALE))
    tables = [source.table(name) for name in ("outside_orders", "routing_steps", "fiscal_calendar")]
    costs = {}
    for row in outside.outside_cost_trend(*tables).collect():
        costs.setdefault(row.material, []).append(row.cost)
    got = outside.outside_cost_forecast(*tables).collect()
    assert len({r.forecast_quarter for r in got}) == 1
    assert all(min(costs[r.material]) <= r.forecast_cost <= max(costs[r.material]) for r in got)
