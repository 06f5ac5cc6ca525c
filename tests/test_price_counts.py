"""Stored price counts: only new or changed periods are read, and costs equal the full computation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopfloor.jobs import price_counts
from shopfloor.plans import purchasing
from shopfloor.sources.tables import ParquetSource, ParquetStore
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture
def shop(spark, scratch):
    """The odd tables, with the purchase history in a folder for each period."""
    odd = ParquetSource(spark, data_dir("odd"))
    odd.table("purchase_history").write.partitionBy("period_key").parquet(f"{scratch}/history")
    return ParquetSource(spark, data_dir("odd"), {"purchase_history": f"{scratch}/history"})


def assert_costs_are_current(spark, shop, store):
    tables = [shop.table(t) for t in ("purchase_history", "frame_parts", "excluded_parts", "cost_overrides")]
    assert_same_rows([tuple(r) for r in store.read(spark, "material_cost").collect()],
                     [tuple(r) for r in purchasing.material_cost(*tables).collect()])


def test_a_refresh_counts_only_periods_that_changed(spark, shop, scratch):
    store, history = ParquetStore(f"{scratch}/out"), f"{scratch}/history"
    newest = purchasing.select_period_keys(shop.table("purchase_history"), 5)
    refresh = lambda: price_counts.material_cost_refresh(spark, shop, store)
    assert refresh() == newest
    assert_costs_are_current(spark, shop, store)
    assert refresh() == []

    rows = shop.table("purchase_history").filter(F.col("period_key") == newest[2])
    late = rows.withColumn("price_text", F.lit("$7.50")).drop("period_key")
    late.write.mode("append").parquet(f"{history}/period_key={newest[2]}")
    assert refresh() == [newest[2]]
    assert_costs_are_current(spark, shop, store)

    late.write.parquet(f"{history}/period_key=042098")
    assert refresh() == ["042098"]
    assert_costs_are_current(spark, shop, store)


def test_counts_of_a_stopped_run_are_not_used(spark, shop, scratch):
    folder = f"{scratch}/counts"
    counts, counted = price_counts.refresh_price_counts(spark, shop, folder)
    state = price_counts.newest_periods(spark, shop, 5)
    # Made-up leftovers of a run that was stopped: counts without the mark of a complete write.
    stale = counts.limit(1).withColumn("n", F.lit(10**6))
    for key, files in state.items():
        stale.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
            f"{folder}/run-stopped/version={key}-{files}")
    again, counted = price_counts.refresh_price_counts(spark, shop, folder)
    assert counted == [] and again.agg(F.max("n")).first()[0] < 10**6


def test_history_without_rows(spark, scratch):
    empty = ParquetSource(spark, data_dir("odd")).table("purchase_history").limit(0)
    empty.write.parquet(f"{scratch}/history")
    source = ParquetSource(spark, data_dir("odd"), {"purchase_history": f"{scratch}/history"})
    price_counts.material_cost_refresh(spark, source, ParquetStore(f"{scratch}/out"))
    assert ParquetStore(f"{scratch}/out").read(spark, "material_cost").count() == 0
