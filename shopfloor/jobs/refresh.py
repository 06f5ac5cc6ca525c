"""Refresh jobs: compute the data products and replace their output tables.

Each job reads its inputs from a *source* (Parquet folder or database), writes
every output to a *store*, replacing only that output, and returns one row per
table written with the row count read back from the store.  Stores switch to new
rows once all are written, so a run that fails or is stopped part way leaves complete
tables, and a rerun ends with the same ones as an uninterrupted run.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.sequence import calendar_positions
from shopfloor.plans import labor, load, outside, process, purchasing
from shopfloor.sources.database import JdbcStore
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import ParquetStore

log = logging.getLogger(__name__)


class Source(Protocol):
    """Anything that hands out input tables by name (Parquet folder, database)."""

    def table(self, name: str) -> DataFrame: ...


class Store(Protocol):
    """Anything that replaces and reads back output tables by name."""

    def write(self, df: DataFrame, name: str) -> str: ...

    def replace(self, tables: dict[str, DataFrame]) -> None: ...

    def read(self, spark: SparkSession, name: str) -> DataFrame: ...


def written_counts(spark: SparkSession, store: Store, names: Sequence[str]) -> DataFrame:
    """``table_name, row_count`` for tables already written to ``store``, counted from the store."""
    parts = [store.read(spark, name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in names]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def with_retry(task: Callable[[], None], retries: int = 1, name: str = "task",
               delay_seconds: float = 0.0) -> None:
    """Run ``task``; on failure run it again up to ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            task()
            return
        except Exception:
            if attempt == retries:
                raise
            log.warning("%s failed, retrying (%d of %d)", name, attempt + 1, retries, exc_info=True)
            time.sleep(delay_seconds)


def labor_hours_refresh(spark: SparkSession, source: Source, store: Store) -> DataFrame:
    """Replace ``work_order_trends`` and ``planned_hours``, once both are complete.

    Fails before it replaces a table if a work order would have two rows.
    """
    bookings = source.table("labor_bookings")
    routing = source.table("routing_steps")
    rates = source.table("burden_rates")
    store.replace({"work_order_trends": labor.work_order_trends(bookings, rates),
                   "planned_hours": labor.planned_hours(routing, bookings, rates)})
    return written_counts(spark, store, ["work_order_trends", "planned_hours"])


def outside_cost_refresh(spark: SparkSession, source: Source, store: Store,
                         retries: int = 0) -> DataFrame:
    """Write ``outside_cost_trend``, then ``outside_cost_latest`` from the trend rows just written."""
    orders = source.table("outside_orders")
    routing = source.table("routing_steps")
    calendar = source.table("fiscal_calendar")

    def write_trend() -> None:
        store.write(outside.outside_cost_trend(orders, routing, calendar), "outside_cost_trend")

    def write_latest() -> None:
        trend = store.read(spark, "outside_cost_trend").join(calendar_positions(calendar), "quarter", "left")
        store.write(outside.latest_from_trend(trend), "outside_cost_latest")

    with_retry(write_trend, retries, "outside_cost_trend")
    with_retry(write_latest, retries, "outside_cost_latest")
    return written_counts(spark, store, ["outside_cost_trend", "outside_cost_latest"])


def purchasing_refresh(spark: SparkSession, source: Source, store: Store) -> DataFrame:
    """Write the price trend, the material cost and the last vendor.

    Price text is validated and the vendor periods are checked before anything
    is written, so a failing run leaves the previous outputs in place.
    """
    purchases = source.table("purchase_history")
    vendors = source.table("vendor_history")
    frames = source.table("frame_parts")
    excluded = source.table("excluded_parts")
    overrides = source.table("cost_overrides")
    rejects = purchasing.price_text_rejects(purchases).limit(5).collect()
    if rejects:
        raise ValueError(f"unreadable price text, e.g. {[r.price_text for r in rejects]}")
    vendor = purchasing.last_vendor(vendors, purchases, frames, excluded)
    store.replace({"purchase_price_trend": purchasing.purchase_price_trend(purchases),
                   "material_cost": purchasing.material_cost(purchases, frames, excluded, overrides),
                   "last_vendor": vendor})
    return written_counts(spark, store, ["purchase_price_trend", "material_cost", "last_vendor"])


def daily_refresh(spark: SparkSession, source: Source, store: Store, retries: int = 1) -> DataFrame:
    """The daily run: outside costs first, then process days and work-center load.

    Each task is retried once on failure.  Scheduling (once a day, no catch-up
    of missed days) belongs to the caller's scheduler; this is the task body.
    """
    outside_cost_refresh(spark, source, store, retries)
    bookings = source.table("labor_bookings")
    with_retry(lambda: store.write(process.process_days(bookings, source.table("routing_steps")),
                                   "process_days"), retries, "process_days")
    with_retry(lambda: store.write(load.work_center_load(bookings, source.table("burden_rates")),
                                   "work_center_load"), retries, "work_center_load")
    return written_counts(spark, store, ["outside_cost_trend", "outside_cost_latest",
                                         "process_days", "work_center_load"])


def original_database_refresh(spark: SparkSession, source: Source, store: JdbcStore) -> DataFrame:
    """The scheduled jobs on a database with its own names, whose four result tables are replaced together.

    All results are written before any old table goes, so charts and quotes never see results of different
    runs.  Returns one row per column of the tables as they are read back: ``table_name, position`` (from 1),
    ``column_name, row_count, filled`` (values that are not NULL).
    """
    orders, routing, calendar = (source.table(t) for t in ("outside_orders", "routing_steps", "fiscal_calendar"))
    bookings, rates = source.table("labor_bookings"), source.table("burden_rates")
    results = {"outside_cost_trend": outside.outside_cost_trend(orders, routing, calendar),
               "outside_cost_latest": outside.outside_cost_latest(orders, routing, calendar),
               "process_days": process.process_days(bookings, routing),
               "work_center_load": load.work_center_load(bookings, rates)}
    store.replace(results)
    reports = []
    for name in results:
        back, names = store.read(spark, name), store.names[name]
        filled = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(theirs).alias("column_name"), F.count(ours).alias("filled"))
                           for i, (ours, theirs) in enumerate(names.columns.items(), 1)])
        reports.append(back.agg(F.count("*").alias("row_count"), filled.alias("columns"))
                       .select(F.lit(names.name).alias("table_name"), "row_count", F.inline("columns")))
    return reduce(DataFrame.unionByName, reports).select("table_name", "position", "column_name", "row_count", "filled")


# The nine outputs of a full refresh, in the order they are written.
FULL_REFRESH_TABLES = ["work_order_trends", "planned_hours", "outside_cost_trend", "outside_cost_latest",
                       "purchase_price_trend", "material_cost", "last_vendor", "process_days",
                       "work_center_load"]


def full_refresh(spark: SparkSession, source: Source, store: Store) -> DataFrame:
    """Run every job once on the same inputs and report the nine output tables."""
    labor_hours_refresh(spark, source, store)
    outside_cost_refresh(spark, source, store)
    purchasing_refresh(spark, source, store)
    bookings = source.table("labor_bookings")
    store.write(process.process_days(bookings, source.table("routing_steps")), "process_days")
    store.write(load.work_center_load(bookings, source.table("burden_rates")), "work_center_load")
    return written_counts(spark, store, FULL_REFRESH_TABLES)


def work_center_load_database_copy(spark: SparkSession, source: Source, database: Store,
                                   table: str = "work_center_load") -> DataFrame:
    """Replace a database table with the work-center load and read the whole table back."""
    result = load.work_center_load(source.table("labor_bookings"), source.table("burden_rates"))
    database.write(result, table)
    back = database.read(spark, table)
    return back.select("month_label", "work_center", "hours_worked", "monthly_avg_hours")


def store_period_tables(spark: SparkSession, source: Source, root: str) -> DataFrame:
    """Write purchase and vendor history partitioned by ``period_key`` under ``root``.

    The key stays text, so ``012023`` keeps its leading zero; an existing stored
    table is replaced as a whole.  Returns the rows per stored partition, read
    back from the written tables.
    """
    counts, store = [], ParquetStore(root)
    for name in ("purchase_history", "vendor_history"):
        table = source.table(name)
        # Tasks get whole periods, so that small ones are one file; large periods are split.
        store.write(table.hint("rebalance", "period_key"), name, ["period_key"])
        back = store.read(spark, name, table.schema)
        counts.append(back.groupBy("period_key").agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.concat(F.lit(f"{name}/"), F.col("period_key")).alias("table_name"),
                                  "row_count"))
    return counts[0].unionByName(counts[1])


def source_snapshot(spark: SparkSession, source: Source, root: str) -> DataFrame:
    """Copy every source table whole to ``root``, so that all jobs of a run start from the same data.

    All tables are looked up first: one that is missing or lacks a column fails the job
    before anything stored is replaced.  Purchase and vendor history are stored by
    ``period_key``, which stays text.  Returns ``table_name, row_count, column_count``
    of what is read back.
    """
    tables = {name: source.table(name) for name in SCHEMAS}
    reports, store = [], ParquetStore(root)
    for name, table in tables.items():
        if "period_key" in table.columns:
            store.write(table.hint("rebalance", "period_key"), name, ["period_key"])
        else:
            store.write(table, name)
        back = store.read(spark, name, table.schema)
        reports.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(back.columns)).cast("long").alias("column_count")))
    return reduce(DataFrame.unionByName, reports)
