"""Small hand-worked inputs with results worked out by hand, one case per data product."""

from __future__ import annotations

import datetime as dt

import pytest

from shopfloor.functions.numbers import rounded_change
from shopfloor.operators.cleaning import below_spike
from shopfloor.plans import labor, outside, purchasing
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import ParquetSource
from shopfloor.streaming.jobs import LastVendorTable
from tests.conftest import data_dir

INF = float("inf")


def table(spark, name, rows):
    """A DataFrame of ``name``'s schema; rows are dicts, missing columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def bookings(spark, rows):
    out = []
    for seq, r in enumerate(rows, start=1):
        base = {"row_seq": seq, "material": "M1", "work_order": "1", "operation": "0010",
                "activity_key": "K", "work_center": "A", "operation_qty": 1.0, "hours_worked": 1.0,
                "fiscal_period": "Period 01 2023", "end_date": dt.datetime(2023, 1, 1)}
        base.update(r)
        out.append(base)
    return table(spark, "labor_bookings", out)


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


@pytest.fixture
def p1_inputs(spark):
    rates = table(spark, "burden_rates", [
        {"activity_key": "K", "work_center": "A", "rate": 50.0},
        {"activity_key": "Z", "work_center": "B", "rate": 0.0},
    ])
    labor_rows = bookings(spark, [
        {"fiscal_period": "Period 01 2023", "work_order": "1", "activity_key": "K", "operation_qty": 10.0, "hours_worked": 4.0},
        {"fiscal_period": "Period 02 2023", "work_order": "1", "activity_key": "K", "operation_qty": 10.0, "hours_worked": 6.0},
        {"fiscal_period": "Period 03 2023", "work_order": "1", "activity_key": "Z", "operation_qty": 10.0, "hours_worked": 99.0},
        {"fiscal_period": "Period 01 2023", "work_order": "2", "activity_key": "U", "operation_qty": 0.0, "hours_worked": 3.0},
        {"fiscal_period": "Period 03 2023", "material": "M2", "work_order": "3", "operation_qty": 8.0, "hours_worked": 4.0},
        {"fiscal_period": "Period 01 2023", "material": "M2", "work_order": "3", "operation_qty": 5.0, "hours_worked": 10.0},
    ])
    return labor_rows, rates


def test_work_order_trends_hand_case(p1_inputs):
    labor_rows, rates = p1_inputs
    got = rows_of(labor.work_order_trends(labor_rows, rates), "work_order", "fiscal_period", "material",
                  "operation_qty", "hours_worked", "hours_per_unit")
    assert got == [("1", "Period 02 2023", "M1", 10.0, 10.0, 1.0),
                   ("2", "Period 01 2023", None, None, None, None),
                   ("3", "Period 01 2023", "M2", 8.0, 4.0, 0.5)]


def test_planned_hours_hand_case(spark, p1_inputs):
    labor_rows, rates = p1_inputs
    routing = table(spark, "routing_steps", [
        {"material": "M1", "operation": 10, "activity_key": "K", "base_qty": 1.0, "setup": 1.0, "setup_unit": "H", "labor_run": 3.0, "run_unit": "H"},
        {"material": "M1", "operation": 20, "activity_key": "K", "base_qty": 1.0, "setup": 1.0, "setup_unit": "H", "labor_run": 60.0, "run_unit": "MIN"},
        {"material": "M1", "operation": 30, "activity_key": "Z", "base_qty": 1.0, "setup": 9.0, "setup_unit": "H", "labor_run": 9.0, "run_unit": "H"},
        {"material": "M1", "operation": 40, "activity_key": "K", "base_qty": 1.0, "setup": 9.0, "setup_unit": "#", "labor_run": 9.0, "run_unit": "H"},
        {"material": "M8", "operation": 10, "activity_key": "K", "base_qty": 0.0, "setup": 1.0, "setup_unit": "H", "labor_run": 1.0, "run_unit": "H"},
        {"material": "M9", "operation": 10, "activity_key": "K", "base_qty": 4.0, "setup": 1.0, "setup_unit": "H", "labor_run": 1.0, "run_unit": "H"},
    ])
    got = dict(rows_of(labor.planned_hours(routing, labor_rows, rates), "material", "planned_hours_per_unit"))
    assert got["M1"] == pytest.approx(0.9)
    assert got["M8"] == INF
    assert got["M9"] == 0.5
    assert set(got) == {"M1", "M8", "M9"}


@pytest.fixture
def p3_inputs(spark):
    routing = table(spark, "routing_steps", [
        {"material": "M1", "operation": 10, "activity_key": "21-1"},
        {"material": "M1", "operation": 20, "activity_key": "21-2"},
        {"material": "M1", "operation": 30, "activity_key": "10-3"},
        {"material": "M2", "operation": 10, "activity_key": "21-1"},
    ])
    calendar = table(spark, "fiscal_calendar", [
        {"quarter": f"Q{(m + 2) // 3} {y % 100}", "year": y, "month": m} for y in (2022, 2023) for m in range(1, 13)])
    lines = [("11/2022", "M1", "0010", 10.0), ("11/2022", "M1", "0010", 20.0), ("12/2022", "M1", "0020", 5.0),
             ("12/2022", "M1", "0030", 99.0), ("02/2023", "M1", "0010", 25.0), ("05/2023", "M1", "0010", 300.0),
             ("02/2023", "M2", "0010", 7.0)]
    orders = table(spark, "outside_orders", [
        {"po_number": "1", "po_item": i, "fiscal_period": p, "material": m, "operation": o,
         "description": "COATING", "po_amount": price, "po_price": price}
        for i, (p, m, o, price) in enumerate(lines)])
    return orders, routing, calendar


def test_outside_cost_trend_and_latest_hand_case(p3_inputs):
    orders, routing, calendar = p3_inputs
    trend = rows_of(outside.outside_cost_trend(orders, routing, calendar),
                    "quarter", "material", "cost", "previous_cost", "change")
    assert trend == [("Q1 23", "M1", 25.0, 20.0, 0.25), ("Q1 23", "M2", 7.0, None, 0.0),
                     ("Q2 23", "M1", 300.0, 25.0, 11.0), ("Q4 22", "M1", 20.0, None, 0.0)]
    latest = rows_of(outside.outside_cost_latest(orders, routing, calendar), "material", "cost")
    assert latest == [("M1", 25.0)]
    circular = rows_of(outside.outside_cost_latest(orders, routing, calendar, baseline="circular"),
                       "material", "cost")
    assert circular == [("M1", 25.0), ("M2", 7.0)]


def test_purchase_price_trend_hand_case(spark):
    purchases = table(spark, "purchase_history", [
        {"row_seq": 1, "period_key": "012023", "material": "M1", "price_text": "$1,000.00"},
        {"row_seq": 2, "period_key": "012023", "material": "M1", "price_text": "$1,000.00"},
        {"row_seq": 3, "period_key": "022023", "material": "M1", "price_text": "$1,250.00"},
    ])
    got = rows_of(purchasing.purchase_price_trend(purchases), "period_key", "material", "cost",
                  "compared_cost", "change")
    assert got == [("012023", "M1", 1000.0, 1250.0, -0.2), ("022023", "M1", 1250.0, None, 0.0)]
    previous = rows_of(purchasing.purchase_price_trend(purchases, compare_to="previous"),
                       "period_key", "compared_cost", "change")
    assert previous == [("012023", None, 0.0), ("022023", 1000.0, 0.25)]


def test_material_cost_hand_case(spark):
    prices = [("M1", "$10.00"), ("M1", "$11.00"), ("M1", "$12.00"), ("M1", "$100.00"),
              ("M2", "$7.00"), ("M3", "$5.00")]
    rows = [{"row_seq": i, "period_key": "012023", "material": m, "price_text": p}
            for i, (m, p) in enumerate(prices)]
    rows.append({"row_seq": 99, "period_key": "012020", "material": "M1", "price_text": "$999.00"})
    rows += [{"row_seq": 100 + i, "period_key": k, "material": "M4", "price_text": "$1.00"}
             for i, k in enumerate(["022022", "032022", "042022", "042020"])]
    purchases = table(spark, "purchase_history", rows)
    frames = table(spark, "frame_parts", [{"material": "M3"}])
    excluded = table(spark, "excluded_parts", [{"material": "M4"}])
    overrides = table(spark, "cost_overrides", [{"material": "M2", "cost": 9.0}, {"material": "M-absent", "cost": 1.0}])
    got = rows_of(purchasing.material_cost(purchases, frames, excluded, overrides), "material", "cost")
    assert got == [("M1", 11.0), ("M2", 9.0)]


def test_last_vendor_hand_case(spark):
    keys = [f"{q:02d}{y}" for y in (2021, 2022, 2023) for q in (1, 2, 3, 4)]
    vendors = [{"row_seq": i, "period_key": k, "material": "M1", "vendor": f"V{i + 1}"} for i, k in enumerate(keys)]
    vendors.append({"row_seq": 100, "period_key": keys[-1], "material": "M2", "vendor": "V12"})
    vendor_rows = table(spark, "vendor_history", vendors)
    purchases = table(spark, "purchase_history", [
        {"row_seq": i, "period_key": k, "material": "M1", "price_text": "$1.00"} for i, k in enumerate(keys)])
    none = table(spark, "frame_parts", [])
    oldest = rows_of(purchasing.last_vendor(vendor_rows, purchases, none, none), "material", "vendor")
    assert oldest == [("M1", "V10")]
    newest = rows_of(purchasing.last_vendor(vendor_rows, purchases, none, none, window="newest"),
                     "material", "vendor")
    assert newest == [("M1", "V12"), ("M2", "V12")]


def test_last_vendor_fails_without_vendor_rows(spark):
    purchases = table(spark, "purchase_history", [{"row_seq": 1, "period_key": "012023", "material": "M1"}])
    vendor_rows = table(spark, "vendor_history", [{"row_seq": 1, "period_key": "022023", "material": "M1"}])
    none = table(spark, "frame_parts", [])
    with pytest.raises(ValueError, match="012023"):
        purchasing.last_vendor(vendor_rows, purchases, none, none)


def test_changes_and_spikes_are_exact(spark):
    # 0.07 / 2.00 is exactly 0.035, a tie; 0.70 is exactly ten times 0.07.  Doubles miss both.
    row = spark.createDataFrame([(2.07, 2.00, 0.70, 0.07)], "a double, b double, c double, d double")
    got = row.select(rounded_change("a", "b"), below_spike("c", "d", 10.0)).first()
    assert tuple(got) == (0.04, False)


def test_vendors_are_ranked_by_mean_price(spark):
    line = {"po_amount": 1.0, "fiscal_period": "01/2023", "material": "M", "operation": "0010"}
    orders = table(spark, "outside_orders", [
        {**line, "vendor": "Acme ", "po_price": 2.0}, {**line, "vendor": "ACME", "po_price": 4.0, "operation": "10"},
        {**line, "vendor": "Brill", "po_price": 3.0}, {**line, "vendor": "Crown", "po_price": 5.0},
        {**line, "vendor": "Free", "po_price": 0.0}, {**line, "vendor": None, "po_price": 1.0}])
    got = rows_of(outside.vendor_price_comparison(orders), "vendor", "lines", "mean_price", "price_rank")
    assert sorted(got) == [("ACME", 2, 3.0, 1), ("Brill", 1, 3.0, 1), ("Crown", 1, 5.0, 3)]


def test_padded_headers_are_trimmed_and_missing_columns_fail(spark, scratch):
    routing = ParquetSource(spark, data_dir("odd")).table("routing_steps")
    routing.toDF(*[f" {c} " for c in routing.columns]).write.parquet(f"{scratch}/routing_steps")
    for root in (scratch, f"file:{scratch}", f"file://{scratch}"):
        assert sorted(map(str, ParquetSource(spark, root).table("routing_steps").collect())) == sorted(map(str, routing.collect()))
    routing.drop("setup").write.parquet(f"{scratch}/short/routing_steps")
    with pytest.raises(ValueError, match="setup"):
        ParquetSource(spark, f"{scratch}/short").table("routing_steps")


@pytest.mark.parametrize("scheme", ["file:", "file://"])
def test_vendor_table_is_found_again(spark, scratch, scheme):
    vendors = ParquetSource(spark, data_dir("odd")).table("vendor_history")
    first = LastVendorTable(spark, f"{scheme}{scratch}/vendors")
    assert first.current().count() == 0
    merged = first.merge(vendors).count()
    assert LastVendorTable(spark, f"{scheme}{scratch}/vendors").merge(vendors.limit(1)).count() == merged > 1
