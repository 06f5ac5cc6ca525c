"""Quotes, assemblies, open orders and forecasts on small hand-worked cases."""

import datetime

import pytest

from shopfloor.plans import labor, orders, quote
from shopfloor.sources.schemas import SCHEMAS

BILL = "assembly string, component string, pieces int"


def table(spark, name, *rows):
    """Rows of a source table, given by column; others are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


@pytest.fixture(scope="module")
def costs(spark):
    return spark.createDataFrame([("bike", 10.0), ("wheel", 5.0), ("spoke", 0.5), ("bell", None)], "material string, unit_cost double")


def test_assembly_costs_roll_up(spark, costs):
    bill = [("wheel", "spoke", 20), ("bike", "wheel", 1), ("bike", "spoke", 3), ("bike", "wheel", 1), ("bell", "screw", 2)]
    expected = {("bike", 10.0, 2, 2, 10 + 2 * 15 + 1.5), ("wheel", 5.0, 1, 1, 15.0), ("spoke", 0.5, 0, 0, 0.5),
                ("bell", None, 1, 1, 0.0), ("screw", None, 0, 0, 0.0)}
    for rows in (bill, bill[::-1]):
        assert set(map(tuple, quote.assembly_cost(costs, spark.createDataFrame(rows, BILL)).collect())) == expected


@pytest.mark.parametrize("loop", [[("spoke", "spoke", 1)], [("spoke", "wheel", 1)], [("spoke", "bike", 1)]])
def test_a_material_that_contains_itself_fails(spark, costs, loop):
    bill = spark.createDataFrame([("bike", "wheel", 2), ("wheel", "spoke", 20), *loop], BILL)
    with pytest.raises(ValueError, match="contain themselves"):
        quote.assembly_cost(costs, bill)


def test_assembly_without_a_bill(spark, costs):
    rows = quote.assembly_cost(costs, spark.createDataFrame([], BILL)).collect()
    assert sorted((r.material, r.total_cost) for r in rows) == [("bell", 0.0), ("bike", 10.0), ("spoke", 0.5), ("wheel", 5.0)]


@pytest.fixture(scope="module")
def shop(spark):
    """Material M has steps 10, 20 and 30 of 1, 2 and 4 hours a piece; order A is past step 10, order B not begun."""
    steps = [dict(material="M", operation=op, activity_key="K", base_qty=1.0, setup=hours, setup_unit="H", labor_run=0.0, run_unit="H")
             for op, hours in ((10, 1.0), (20, 2.0), (30, 4.0))]
    day = lambda d: datetime.datetime(2024, 5, d)
    bookings = [dict(row_seq=1, material="M", work_order="A", operation="0010", activity_key="K", end_date=day(1), hours_worked=2.0,
                     labor_cost=60.0, overhead_cost=20.0, operation_qty=1.0, fiscal_period="Period 05 2024"),
                dict(row_seq=2, material="M", work_order="A", operation="0010", activity_key="K", end_date=day(4), hours_worked=2.0,
                     operation_qty=1.0, fiscal_period="Period 05 2024")]
    due = datetime.date(2024, 5, 6)
    work_orders = [dict(work_order="A", material="M", order_qty=10.0, due_date=due),
                   dict(work_order="B", material="M", order_qty=1.0, planned_start=datetime.date(2024, 5, 20), due_date=due)]
    return {name: table(spark, name, *rows) for name, rows in (
        ("routing_steps", steps), ("labor_bookings", bookings), ("work_orders", work_orders),
        ("burden_rates", [dict(activity_key="K", work_center="W", rate=1.0)]),
        ("planned_work_centers", [dict(material="M", operation="0020", work_center="W")]))}


def test_open_orders_finish_after_their_typical_days(shop):
    rows = orders.order_finish_forecast(shop["work_orders"], shop["routing_steps"], shop["labor_bookings"]).collect()
    due = datetime.date(2024, 5, 6)
    # Step 10 takes three days; nothing is known of the others.
    assert sorted(map(tuple, rows)) == [("A", "M", 2, 2, datetime.date(2024, 5, 4), due, -2),
                                        ("B", "M", 3, 2, datetime.date(2024, 5, 23), due, 17)]


def test_labor_costs_and_profit(shop):
    # 80 for 4 booked hours is 20 an hour, for 1 + 2 + 4 planned hours.
    routing, bookings, rates = (shop[t] for t in ("routing_steps", "labor_bookings", "burden_rates"))
    cost = labor.planned_labor_cost(routing, bookings, rates)
    assert [tuple(r) for r in cost.collect()] == [("M", 140.0)]
    assert [tuple(r) for r in labor.planned_labor_cost(routing.union(routing), bookings, rates).collect()] == [("M", 140.0)]
    result = labor.labor_profit_and_loss(bookings, rates, cost).collect()
    assert sorted(map(tuple, result), key=str) == [("Period 05 2024", m, 1, 140.0, 80.0, 60.0) for m in ("M", None)]


def test_customer_profit(spark, costs):
    day = datetime.date(2024, 4, 1)
    sales = [(1, day, "wheel", 2.0, 25.0), (1, day, "wheel", 2.0, 25.0), (1, day.replace(month=3), "spoke", 10.0, 4.0), (2, day, "bell", 1.0, 3.0)]
    frame = spark.createDataFrame(sales, "customer long, sold_on date, material string, quantity double, revenue double")
    assert sorted(map(tuple, quote.customer_profit_and_loss(frame, costs).collect())) == [
        (1, 2024, 1, 1, 4.0, 5.0, -1.0), (1, 2024, 2, 2, 50.0, 20.0, 30.0), (2, 2024, 2, 1, 3.0, 0.0, 3.0)]
