"""Streaming jobs: fed in several files with a restart in between, they end equal to the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopfloor.plans import labor
from shopfloor.sources.booking_days import store_weeks, stored_bookings
from shopfloor.sources.tables import ParquetSource
from shopfloor.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return ParquetSource(spark, data_dir("odd"))


def drop_files(df, folder, order_column, parts):
    """Write ``df`` into ``folder`` as ``parts`` files by ranges of ``order_column``; return writers."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.agg(F.min(order_column), F.max(order_column)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    writers = []
    for i in range(parts):
        chunk = df.filter((F.col(order_column) >= lo + i * step) & (F.col(order_column) < lo + (i + 1) * step))
        path = f"{folder}/part-{i:03d}.parquet"
        writers.append(lambda chunk=chunk, path=path: pq.write_table(chunk.toArrow(), path))
    return writers


def test_order_hours_stream_matches_batch_totals(spark, odd, scratch):
    bookings, rates = odd.table("labor_bookings"), odd.table("burden_rates")
    writers = drop_files(bookings, f"{scratch}/in", "row_seq", 4)
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    for write in writers[:2]:
        write()
    jobs.order_hours_stream(spark, jobs.read_stream(spark, f"{scratch}/in", "labor_bookings", 1), rates, out, cp)
    for write in writers[2:]:
        write()
    final = jobs.order_hours_stream(spark, jobs.read_stream(spark, f"{scratch}/in", "labor_bookings", 1),
                                    rates, out, cp)
    cleaned = labor.cleaned_bookings(bookings, rates)
    expected = (cleaned.filter(F.col("material").isNotNull() & F.col("work_order").isNotNull())
                .groupBy("material", "work_order")
                .agg(F.count(F.lit(1)), F.coalesce(F.sum("hours_worked"), F.lit(0.0)), F.max("row_seq")))
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()], abs_=1e-6)


def test_outside_lines_dedup_stream_keeps_each_line_once(spark, odd, scratch):
    lines = odd.table("outside_orders").withColumn("_k", F.xxhash64(*odd.table("outside_orders").columns))
    writers = drop_files(lines.withColumn("_k", F.abs(F.col("_k") % 1000)), f"{scratch}/stage", "_k", 3)
    for write in writers:
        write()
    os.makedirs(f"{scratch}/in")
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    stage_files = sorted(os.listdir(f"{scratch}/stage"))
    for i, name in enumerate(stage_files):
        table = pq.read_table(f"{scratch}/stage/{name}").drop(["_k"])
        pq.write_table(table, f"{scratch}/in/{name}")
        result = jobs.outside_lines_dedup_stream(
            spark, jobs.read_stream(spark, f"{scratch}/in", "outside_orders", 1), out, cp)
    expected = odd.table("outside_orders").distinct()
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()])


def test_last_vendor_table_merges_periods_in_any_order(spark, odd, scratch):
    vendors = odd.table("vendor_history")
    keys = sorted((r[0] for r in vendors.select("period_key").distinct().collect() if r[0] is not None),
                  reverse=True)
    target = jobs.LastVendorTable(spark, f"{scratch}/target")
    for key in keys:
        target.merge(vendors.filter(F.col("period_key") == key))
    def ordered(items):
        return sorted(items, key=lambda t: tuple((v is None, str(v)) for v in t))

    once = ordered(tuple(r) for r in target.current().collect())
    target.merge(vendors.filter(F.col("period_key") == keys[0]))
    assert ordered(tuple(r) for r in target.current().collect()) == once
    rows = [r for r in vendors.collect() if r.period_key and r.period_key.isdigit()]
    best = {}
    for r in rows:
        rank = (-int(r.period_key[-4:]), -int(r.period_key[:2]), r.row_seq)
        if r.material not in best or rank < best[r.material][0]:
            best[r.material] = (rank, (r.material, r.period_key, r.vendor, r.row_seq))
    assert once == ordered(v[1] for v in best.values())


def test_order_hours_are_the_same_from_a_compacted_log(spark, odd, scratch):
    bookings, rates = odd.table("labor_bookings").limit(300), odd.table("burden_rates")
    for write in drop_files(bookings.orderBy("row_seq"), f"{scratch}/in", "row_seq", 3):
        write()
    results = []
    for name, every in (("plain", 50), ("compacted", 2)):
        stream = jobs.read_stream(spark, f"{scratch}/in", "labor_bookings", 1)
        result = jobs.order_hours_stream(spark, stream, rates, f"{scratch}/{name}", f"{scratch}/{name}-cp", every)
        results.append([tuple(r) for r in result.collect()])
    assert_same_rows(results[1], results[0], abs_=1e-6)
    read = jobs.order_hours_log(spark, f"{scratch}/compacted").select("batch_id").distinct().collect()
    assert {r.batch_id for r in read} <= {1, 2}


def test_weeks_before_the_window_are_not_read(spark, scratch):
    rows = spark.sql("""select 'M' material, 'W' work_order, 'K' activity_key, '0010' operation, d end_date
                        from values (timestamp_ntz '2023-01-01 10:00'), (timestamp_ntz '2023-01-05 10:00'),
                                    (timestamp_ntz '2023-01-09 23:00') as t(d)""")
    assert stored_bookings(spark, f"{scratch}/store", 4) is None
    store_weeks(rows, f"{scratch}/store", F.to_date("end_date"))
    stored = stored_bookings(spark, f"{scratch}/store", 4)
    assert sorted(r.end_date.day for r in stored.collect()) == [5, 9]
    assert not any("2022-12-26" in file for file in stored.inputFiles())
