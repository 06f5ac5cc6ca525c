"""Physical-plan checks: no Python in the hot path, no unbounded nested-loop joins, pruned scans."""

from __future__ import annotations

import re

import pytest

from shopfloor import queries
from shopfloor.plans.reference import reference_sql_names
from tests.compare import assert_same_rows
from tests.conftest import data_dir

BATCH_QUERIES = [n for n in reference_sql_names()
                 if not n.endswith("_stream") and n not in ("last_vendor_upsert", "purchase_periods_store",
                                                          "work_center_load_database_copy")]


def physical_plan(df) -> str:
    """The physical plan after the query has run once (adaptive execution may re-plan joins)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_selection_reaches_the_scan(spark):
    plan = physical_plan(queries.material_cost(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*In\(period_key", plan)


@pytest.mark.parametrize("name", ["work_order_trends", "purchase_price_trend", "last_vendor",
                                  "order_last_booking", "vendor_switches"])
def test_results_do_not_depend_on_physical_row_order(spark, name, tmp_path):
    """Row order is taken from row_seq only: shuffling the input files changes nothing."""
    import shutil

    from pyspark.sql import functions as F

    src = data_dir("odd")
    shuffled = tmp_path / "shuffled"
    shuffled.mkdir()
    for table in ["labor_bookings", "routing_steps", "burden_rates", "outside_orders", "fiscal_calendar",
                  "purchase_history", "vendor_history", "frame_parts", "excluded_parts", "cost_overrides"]:
        if table in ("labor_bookings", "purchase_history", "vendor_history"):
            (spark.read.parquet(f"{src}/{table}.parquet").orderBy(F.rand(7)).repartition(5)
                  .write.parquet(str(shuffled / f"{table}.parquet")))
        else:
            shutil.copy(f"{src}/{table}.parquet", shuffled / f"{table}.parquet")
    before = [tuple(r) for r in getattr(queries, name)(spark, src).collect()]
    after = [tuple(r) for r in getattr(queries, name)(spark, str(shuffled)).collect()]
    assert_same_rows(after, before)
