"""Bookings stored by week, and step days kept current from the orders that change."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from shopfloor.sources.tables import ParquetSource
from shopfloor.streaming.step_days import StepDaysTable
from tests.conftest import data_dir

SCHEMA = "material string, work_order string, activity_key string, operation string, end_date timestamp_ntz"
START = datetime(2023, 1, 1)


def booking(order, operation, day, hour=8, material="M1"):
    return material, order, "10-A", operation, START + timedelta(days=day, hours=hour)


def test_a_batch_reads_only_weeks_of_the_orders_it_changes(spark, scratch):
    table = StepDaysTable(spark, scratch, 30)
    first = [booking("A", "0010", 0), booking("A", "0020", 2), booking("B", "0010", 10), booking("B", "0020", 14),
             booking("C", "0010", 20), booking("C", "0020", 21)]
    table.merge(spark.createDataFrame(first, SCHEMA), 0)
    late = spark.createDataFrame([booking("C", "0030", 22)], SCHEMA)
    cutoff = START + timedelta(days=-9)
    changed = table.changed_orders(late, 1, cutoff, cutoff + timedelta(days=1))
    assert [r.work_order for r in changed.collect()] == ["C"]
    assert table.weeks_of(changed, cutoff.date()) == {date(2023, 1, 16)}
    # When the window has moved past its first booking, A changes too.
    changed = table.changed_orders(late, 1, cutoff, START + timedelta(days=1))
    assert sorted(r.work_order for r in changed.collect()) == ["A", "C"]


@pytest.fixture
def shop(spark):
    return ParquetSource(spark, data_dir("odd"))
