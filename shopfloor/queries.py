"""Entry points: each query reads the shop tables under ``root`` and returns its result.

Every function takes ``(spark, root)``, where ``root`` is a folder holding one
Parquet table per input (``labor_bookings.parquet`` and so on).  Nothing is
computed until the caller acts on the returned DataFrame, except for small
period-key lookups some purchasing queries need to plan their scans.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopfloor.jobs import booking_days, price_counts, refresh
from shopfloor.plans import forecast, labor, orders, outside, purchasing, quote
from shopfloor.session import scratch_path, warehouse_dir
from shopfloor.sources.database import JdbcStore, jdbc_settings
from shopfloor.sources.tables import ParquetSource, ParquetStore
from shopfloor.streaming import jobs


class _Tables:
    def __init__(self, spark: SparkSession, root: str):
        self._source = ParquetSource(spark, root)

    def __getattr__(self, name: str) -> DataFrame:
        return self._source.table(name)


# Labor hours ---------------------------------------------------------------

def work_order_trends(spark: SparkSession, root: str) -> DataFrame:
    """Actual hours per unit for each work order, with the order's fiscal period."""
    t = _Tables(spark, root)
    return labor.work_order_trends(t.labor_bookings, t.burden_rates)


def work_order_trends_unique_rates(spark: SparkSession, root: str) -> DataFrame:
    """Work-order trends with each booking counted at most once against repeated rate rows."""
    t = _Tables(spark, root)
    return labor.work_order_trends(t.labor_bookings, t.burden_rates, unique_rates=True)


def planned_hours(spark: SparkSession, root: str) -> DataFrame:
    """Planned hours per unit for each routed material, overhead steps skipped."""
    t = _Tables(spark, root)
    return labor.planned_hours(t.routing_steps, t.labor_bookings, t.burden_rates)


def planned_hours_unique_rates(spark: SparkSession, root: str) -> DataFrame:
    """Planned hours with each booking and routing step counted at most once against rates."""
    t = _Tables(spark, root)
    return labor.planned_hours(t.routing_steps, t.labor_bookings, t.burden_rates, unique_rates=True)


def planned_vs_actual_hours(spark: SparkSession, root: str) -> DataFrame:
    """Each material's planned hours per unit beside the mean actual hours per unit of its orders."""
    t = _Tables(spark, root)
    return labor.planned_vs_actual_hours(t.routing_steps, t.labor_bookings, t.burden_rates)


def step_hours_variance(spark: SparkSession, root: str) -> DataFrame:
    """Planned against actual hours per unit for each (material, operation) routing step."""
    t = _Tables(spark, root)
    return labor.step_hours_variance(t.routing_steps, t.labor_bookings, t.burden_rates)


def material_hours_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean actual hours per unit per material and fiscal month, from the work-order trends."""
    t = _Tables(spark, root)
    return labor.material_hours_trend(t.labor_bookings, t.burden_rates)


def rated_labor_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every booking paired with its burden-rate rows, zero-rate (overhead) pairs removed."""
    t = _Tables(spark, root)
    return labor.rated_labor_rows(t.labor_bookings, t.burden_rates)


def order_last_booking(spark: SparkSession, root: str) -> DataFrame:
    """Each work order's last booking in export order (largest ``row_seq``)."""
    return labor.order_last_booking(_Tables(spark, root).labor_bookings)


def work_order_quantity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Work orders booked with two or more different operation quantities."""
    return labor.work_order_quantity_conflicts(_Tables(spark, root).labor_bookings)


def work_order_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Whole days from a work order's first to its last booking end, over all its bookings."""
    return labor.work_order_lead_time(_Tables(spark, root).labor_bookings)


def unrouted_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Booked (material, operation) pairs that no routing step lists, with their hours."""
    t = _Tables(spark, root)
    return labor.unrouted_bookings(t.labor_bookings, t.routing_steps)


def labor_booking_checks(spark: SparkSession, root: str) -> DataFrame:
    """How many raw bookings fail each check the jobs rely on (always all nine rows)."""
    return labor.labor_booking_checks(_Tables(spark, root).labor_bookings)


def labor_period_parsing(spark: SparkSession, root: str) -> DataFrame:
    """How the trend parser and the load parser read each distinct labor period text."""
    return labor.labor_period_parsing(_Tables(spark, root).labor_bookings)


def routing_step_repeats(spark: SparkSession, root: str) -> DataFrame:
    """(material, operation) routing steps listed more than once."""
    return labor.routing_step_repeats(_Tables(spark, root).routing_steps)


def burden_rate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Activity keys listed more than once in the burden rates, with the spread of their rates."""
    return labor.burden_rate_conflicts(_Tables(spark, root).burden_rates)


# Process and wait days -----------------------------------------------------


# Work-center load ----------------------------------------------------------


# Outside services ----------------------------------------------------------

def outside_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly outside-service cost per material with the change from its previous quarter."""
    t = _Tables(spark, root)
    return outside.outside_cost_trend(t.outside_orders, t.routing_steps, t.fiscal_calendar)


def outside_cost_trend_unique_steps(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly outside cost trend with repeated routing entries counted once."""
    t = _Tables(spark, root)
    return outside.outside_cost_trend(t.outside_orders, t.routing_steps, t.fiscal_calendar,
                                      unique_steps=True)


def outside_cost_trend_regular_periods(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly outside cost trend without lines posted to months outside 1-12."""
    t = _Tables(spark, root)
    return outside.outside_cost_trend(t.outside_orders, t.routing_steps, t.fiscal_calendar,
                                      regular_periods=True)


def outside_cost_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest outside cost per material for quoting, rejecting tenfold jumps."""
    t = _Tables(spark, root)
    return outside.outside_cost_latest(t.outside_orders, t.routing_steps, t.fiscal_calendar)


def outside_cost_latest_circular(spark: SparkSession, root: str) -> DataFrame:
    """Latest plausible outside cost, a material's first quarter checked against its last."""
    t = _Tables(spark, root)
    return outside.outside_cost_latest(t.outside_orders, t.routing_steps, t.fiscal_calendar,
                                       baseline="circular")


def outside_cost_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Trend rows rejected as spikes: at least ``spike_factor`` times the previous quarter."""
    t = _Tables(spark, root)
    return outside.outside_cost_spikes(t.outside_orders, t.routing_steps, t.fiscal_calendar)


def outside_cost_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-quarter outside-service cost per material, for quotes ahead of a purchase order."""
    t = _Tables(spark, root)
    return outside.outside_cost_forecast(t.outside_orders, t.routing_steps, t.fiscal_calendar)


def outside_operation_prices(spark: SparkSession, root: str) -> DataFrame:
    """The mean outside-service price per quarter, material and operation text."""
    return outside.outside_operation_prices(_Tables(spark, root).outside_orders)


def outside_period_labels(spark: SparkSession, root: str) -> DataFrame:
    """How each distinct outside-order period text parses into month, year and quarter."""
    return outside.outside_period_labels(_Tables(spark, root).outside_orders)


def calendar_quarter_order(spark: SparkSession, root: str) -> DataFrame:
    """Quarter labels of the fiscal calendar in the order of the first month each covers."""
    return outside.calendar_quarter_order(_Tables(spark, root).fiscal_calendar)


def outside_line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Purchase-order lines that occur more than once, identical in every column."""
    return outside.outside_line_repeats(_Tables(spark, root).outside_orders)


def outside_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Outside-order lines per first reason they are left out of the cost trend ('kept' if none)."""
    return outside.outside_line_rejects(_Tables(spark, root).outside_orders)


def unrouted_outside_operations(spark: SparkSession, root: str) -> DataFrame:
    """Outside operations bought for a material whose routing has no such outside step."""
    t = _Tables(spark, root)
    return outside.unrouted_outside_operations(t.outside_orders, t.routing_steps)


def outside_spend_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Outside-service spend per vendor and quarter on the lines the cost trend accepts."""
    return outside.outside_spend_by_vendor(_Tables(spark, root).outside_orders)


# Purchasing ----------------------------------------------------------------

def purchase_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Price history per material, each price compared with the material's next (or previous) price."""
    return purchasing.purchase_price_trend(_Tables(spark, root).purchase_history)


def purchase_price_trend_previous(spark: SparkSession, root: str) -> DataFrame:
    """Price history, each price compared with the material's previous price."""
    return purchasing.purchase_price_trend(_Tables(spark, root).purchase_history, compare_to="previous")


def purchase_price_trend_excluding_frames(spark: SparkSession, root: str) -> DataFrame:
    """Price history without materials listed as frame parts."""
    t = _Tables(spark, root)
    return purchasing.purchase_price_trend(t.purchase_history, frame_parts=t.frame_parts)


def material_cost(spark: SparkSession, root: str) -> DataFrame:
    """Recent mean purchase price per material without outliers, exclusions and overrides applied."""
    t = _Tables(spark, root)
    return purchasing.material_cost(t.purchase_history, t.frame_parts, t.excluded_parts, t.cost_overrides)


def material_cost_excluded(spark: SparkSession, root: str) -> DataFrame:
    """Materials the exclusion lists remove from the material cost, with the cost they would have had."""
    t = _Tables(spark, root)
    return purchasing.material_cost_excluded(t.purchase_history, t.frame_parts, t.excluded_parts)


def cost_override_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each hand-set cost beside the computed cost it replaces, if any."""
    t = _Tables(spark, root)
    return purchasing.cost_override_audit(t.purchase_history, t.frame_parts, t.excluded_parts,
                                          t.cost_overrides)


def material_cost_by_period(spark: SparkSession, root: str) -> DataFrame:
    """The outlier-free mean price per material for every window of ``periods`` consecutive periods."""
    t = _Tables(spark, root)
    return purchasing.material_cost_by_period(t.purchase_history, t.frame_parts, t.excluded_parts)


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Prices of the newest periods outside their material's fences, with the fences."""
    return purchasing.price_outliers(_Tables(spark, root).purchase_history)


def material_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact, linearly interpolated quartiles of each material's prices over the whole history."""
    return purchasing.material_price_quartiles(_Tables(spark, root).purchase_history)


def material_price_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of each material's prices, from mergeable per-task sketches."""
    return purchasing.material_price_quartiles_approx(_Tables(spark, root).purchase_history)


def last_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Vendor of each material's most recent purchase within a window of purchase periods."""
    t = _Tables(spark, root)
    return purchasing.last_vendor(t.vendor_history, t.purchase_history, t.frame_parts, t.excluded_parts)


def last_vendor_newest(spark: SparkSession, root: str) -> DataFrame:
    """Vendor of each material's most recent purchase within the ten newest periods."""
    t = _Tables(spark, root)
    return purchasing.last_vendor(t.vendor_history, t.purchase_history, t.frame_parts, t.excluded_parts,
                                  window="newest")


def vendor_switches(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a material's vendor differs from its vendor in the previous period bought."""
    return purchasing.vendor_switches(_Tables(spark, root).vendor_history)


def purchase_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase period key with its year, quarter number, age rank and size."""
    return purchasing.purchase_periods(_Tables(spark, root).purchase_history)


def excluded_materials(spark: SparkSession, root: str) -> DataFrame:
    """The combined exclusion list, with the lists each material is on."""
    t = _Tables(spark, root)
    return purchasing.excluded_materials(t.frame_parts, t.excluded_parts)


def price_text_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose non-NULL price text cannot be read as a number."""
    return purchasing.price_text_rejects(_Tables(spark, root).purchase_history)


def period_material_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct materials and vendors per purchase period."""
    t = _Tables(spark, root)
    return purchasing.period_material_counts_approx(t.purchase_history, t.vendor_history)


def purchase_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each material's price for the quarter after its latest recorded quarter."""
    return forecast.purchase_price_forecast(_Tables(spark, root).purchase_history)


# Quoting -------------------------------------------------------------------

def quote_cost_inputs(spark: SparkSession, root: str) -> DataFrame:
    """One row per material found in any of the three results, NULL where a result lacks it."""
    t = _Tables(spark, root)
    return quote.quote_cost_inputs(
        purchasing.material_cost(t.purchase_history, t.frame_parts, t.excluded_parts, t.cost_overrides),
        outside.outside_cost_latest(t.outside_orders, t.routing_steps, t.fiscal_calendar),
        labor.planned_hours(t.routing_steps, t.labor_bookings, t.burden_rates))


def _labor_cost(t: _Tables) -> DataFrame:
    return labor.planned_labor_cost(t.routing_steps, t.labor_bookings, t.burden_rates)


def unit_costs(spark: SparkSession, root: str) -> DataFrame:
    """What one unit of each material costs, computed but not stored."""
    t = _Tables(spark, root)
    return quote.quote_unit_cost(
        purchasing.material_cost(t.purchase_history, t.frame_parts, t.excluded_parts, t.cost_overrides),
        outside.outside_cost_latest(t.outside_orders, t.routing_steps, t.fiscal_calendar), _labor_cost(t))


def quote_unit_cost(spark: SparkSession, root: str) -> DataFrame:
    """Replace the quote table with the unit cost of each material and read it back."""
    store = ParquetStore(warehouse_dir(spark, "quotes"))
    store.write(unit_costs(spark, root), "quote_unit_cost")
    return store.read(spark, "quote_unit_cost")


# Jobs that write tables ----------------------------------------------------
#
# Output tables go to the folder named by ``spark.shopfloor.warehouse.dir`` (or a
# new folder below ``spark.checkpoint.dir``); database tables go to the database
# named by ``spark.shopfloor.jdbc.url``.

def labor_hours_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write work-order trends and planned hours; report the rows written."""
    store = ParquetStore(warehouse_dir(spark, "labor_hours_refresh"))
    return refresh.labor_hours_refresh(spark, ParquetSource(spark, root), store)


def purchasing_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the price trend, material cost and last vendor; report the rows written."""
    store = ParquetStore(warehouse_dir(spark, "purchasing_refresh"))
    return refresh.purchasing_refresh(spark, ParquetSource(spark, root), store)


def material_cost_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace the material cost from price counts stored per period, and read it back.

    With a configured warehouse, later runs count only the periods that are new or have changed.
    """
    store = ParquetStore(warehouse_dir(spark, "material_cost_refresh"))
    price_counts.material_cost_refresh(spark, ParquetSource(spark, root), store)
    return store.read(spark, "material_cost")


def process_days_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace the process and wait days from bookings stored by end day, and read them back.

    With a configured warehouse, later runs read only the bookings of the last 210 days.
    """
    store = ParquetStore(warehouse_dir(spark, "process_days_refresh"))
    booking_days.process_days_refresh(spark, ParquetSource(spark, root), store)
    return store.read(spark, "process_days")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run every job once and report the nine output tables."""
    store = ParquetStore(warehouse_dir(spark, "full_refresh"))
    return refresh.full_refresh(spark, ParquetSource(spark, root), store)


def work_center_load_database_copy(spark: SparkSession, root: str) -> DataFrame:
    """Write the work-center load to a database table and read it back."""
    url, props = jdbc_settings(spark, database=f"shopfloor_{uuid.uuid4().hex[:8]}")
    return refresh.work_center_load_database_copy(spark, ParquetSource(spark, root), JdbcStore(url, props))


def purchase_periods_store(spark: SparkSession, root: str) -> DataFrame:
    """Store purchase and vendor history partitioned by period; report rows per period."""
    return refresh.store_period_tables(spark, ParquetSource(spark, root),
                                       warehouse_dir(spark, "purchase_periods_store"))


# Streaming -----------------------------------------------------------------
#
# Each run streams the table's files from the start with a new checkpoint, so
# the returned table reflects the whole input.

def _stream_location(spark: SparkSession, root: str, name: str) -> str:
    return ParquetSource(spark, root).location(name)


def work_center_load_stream(spark: SparkSession, root: str) -> DataFrame:
    """Monthly work-center load kept current from a stream of bookings."""
    work = scratch_path(spark, "work_center_load_stream")
    bookings = jobs.read_stream(spark, _stream_location(spark, root, "labor_bookings"), "labor_bookings")
    return jobs.work_center_load_stream(spark, bookings, _Tables(spark, root).burden_rates,
                                        f"{work}/result", f"{work}/checkpoint")


def order_hours_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running booked hours per work order from a stream of bookings."""
    work = scratch_path(spark, "order_hours_stream")
    bookings = jobs.read_stream(spark, _stream_location(spark, root, "labor_bookings"), "labor_bookings")
    return jobs.order_hours_stream(spark, bookings, _Tables(spark, root).burden_rates,
                                   f"{work}/result", f"{work}/checkpoint")


def outside_lines_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct outside-order line once, from a stream of lines."""
    work = scratch_path(spark, "outside_lines_dedup_stream")
    lines = jobs.read_stream(spark, _stream_location(spark, root, "outside_orders"), "outside_orders")
    return jobs.outside_lines_dedup_stream(spark, lines, f"{work}/result", f"{work}/checkpoint")


def process_days_stream(spark: SparkSession, root: str) -> DataFrame:
    """Process and wait days recomputed as bookings stream in."""
    work = scratch_path(spark, "process_days_stream")
    bookings = jobs.read_stream(spark, _stream_location(spark, root, "labor_bookings"), "labor_bookings")
    return jobs.process_days_stream(spark, bookings, _Tables(spark, root).routing_steps,
                                    f"{work}/result", f"{work}/checkpoint")


def last_vendor_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge vendor history into a last-vendor table one period at a time, then replay the first period."""
    vendors = _Tables(spark, root).vendor_history
    keys = sorted(r[0] for r in vendors.select("period_key").distinct().collect() if r[0] is not None)
    target = jobs.LastVendorTable(spark, scratch_path(spark, "last_vendor_upsert"))
    for key in keys + keys[:1]:
        target.merge(vendors.filter(vendors.period_key == key))
    return target.current().select("material", "period_key", "vendor")


# Planning against what happened ----------------------------------------------

def vendor_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean outside-service price per vendor for the same material and operation, ranked."""
    return outside.vendor_price_comparison(_Tables(spark, root).outside_orders)


def lead_time_adherence(spark: SparkSession, root: str) -> DataFrame:
    """Planned and actual lead time of each work order, and its days late."""
    t = _Tables(spark, root)
    return orders.lead_time_adherence(t.work_orders, t.labor_bookings)


def order_finish_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected finish date of each open work order, and its days late."""
    t = _Tables(spark, root)
    return orders.order_finish_forecast(t.work_orders, t.routing_steps, t.labor_bookings)


def labor_profit_and_loss(spark: SparkSession, root: str) -> DataFrame:
    """Monthly labor profit or loss per material, with a total row for each fiscal period."""
    t = _Tables(spark, root)
    return labor.labor_profit_and_loss(t.labor_bookings, t.burden_rates, _labor_cost(t))
