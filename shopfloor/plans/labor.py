"""Labor hours: actual hours per unit of work orders and planned hours per unit of materials.

Both start from the same *cleaned bookings*: labor rows whose material and work
order are not the ``#`` marker, paired with the burden rate of their activity
key so that overhead activities (rate exactly 0) drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numbers import finite_or_null, ieee_divide
from shopfloor.functions.periods import (load_month, load_month_text, load_year_text,
                                         month_label, trend_month, trend_year)
from shopfloor.operators.cleaning import drop_marker_rows, not_marker, require_values
from shopfloor.operators.relational import exclude_zero_rate, join_one_to_one, pair_with_rates
from shopfloor.sources.tables import trim_column_names

# Run times in this unit are hours; any other unit (or none) means minutes.
HOURS_UNIT = "H"
MINUTES_PER_HOUR = 60.0


def operation_number(column: str = "operation") -> F.Column:
    """Operation text as an integer (``'0010'`` -> 10); NULL when it is not a number."""
    return F.col(column).try_cast("double").cast("long")


def cleaned_bookings(labor: DataFrame, rates: DataFrame, unique_rates: bool = False) -> DataFrame:
    """Bookings with a material and work order, without overhead activities.

    By default a booking repeats once per matching rate row, as a plain lookup
    join does; ``unique_rates`` keeps each booking at most once.
    """
    booked = drop_marker_rows(labor, ["material", "work_order"])
    return exclude_zero_rate(booked, rates, "activity_key", unique=unique_rates)


def order_groups(bookings: DataFrame) -> DataFrame:
    """Hours and last booking of each (material, work order, quantity) in cleaned bookings."""
    # The pass over all bookings uses only fixed-width aggregates (hash aggregation);
    # the choice of the last period is made on the much smaller per-period rows.
    per_period = (bookings.groupBy("material", "work_order", "operation_qty", "fiscal_period")
                          .agg(F.sum("hours_worked").alias("_hours"), F.max("row_seq").alias("_last_seq")))
    return (per_period.groupBy("material", "work_order", "operation_qty")
                      .agg(F.coalesce(F.sum("_hours"), F.lit(0.0)).alias("hours_worked"),
                           F.max(F.struct("_last_seq", "fiscal_period")).alias("_last")))


def order_periods(groups: DataFrame) -> DataFrame:
    """The fiscal period of each order's last booking; orders whose period does not parse are left out."""
    period = F.col("_last.fiscal_period")
    return (groups.groupBy("work_order").agg(F.max("_last").alias("_last"))
                  .filter(trend_month(period).isNotNull() & trend_year(period).isNotNull())
                  .select(period.alias("fiscal_period"), "work_order"))


def usable_group() -> F.Column:
    """Whether a group has its keys and finite hours per unit."""
    return (F.col("material").isNotNull() & F.col("work_order").isNotNull() & F.col("operation_qty").isNotNull()
            & finite_or_null(ieee_divide("hours_worked", "operation_qty")).isNotNull())


def order_hours(groups: DataFrame) -> DataFrame:
    """Each order's hours per unit, from its usable group with the greatest material and then quantity."""
    measures = ["material", "operation_qty", "hours_worked", "hours_per_unit"]
    hours_per_unit = ieee_divide("hours_worked", "operation_qty").alias("hours_per_unit")
    best = F.max(F.struct("material", "operation_qty", "hours_worked", hours_per_unit)).alias("_best")
    return groups.filter(usable_group()).groupBy("work_order").agg(best).select("work_order", *[f"_best.{m}" for m in measures])


def work_order_trends(labor: DataFrame, rates: DataFrame, unique_rates: bool = False) -> DataFrame:
    """Actual hours per unit for each work order, with the order's fiscal period.

    Hours are summed per (material, work order, quantity); per order the group
    with the greatest material and then quantity is reported.  The period is
    that of the order's last booking in export order (largest ``row_seq``);
    orders whose period does not parse are left out, and orders without a
    usable group keep NULL measures.  Everything is aggregation, so a hot work
    order or material is combined map-side and never sits in one window partition.
    Periods and hours are joined one to one: the plan fails if an order repeats on either side.
    """
    groups = order_groups(cleaned_bookings(labor, rates, unique_rates))
    return join_one_to_one(order_periods(groups), order_hours(groups), "work_order", ("order periods", "order hours"))


def planned_steps(routing: DataFrame, labor: DataFrame, rates: DataFrame,
                  unique_rates: bool = False) -> DataFrame:
    """Routing steps with their planned hours per unit (``step_hours``), before the rate exclusion.

    The quantity is the material's mean booked quantity over cleaned bookings
    (every copy counts), else the step's base quantity.  Setup is never
    converted; run time in a unit other than hours is minutes.
    """
    return steps_with_hours(routing, cleaned_bookings(labor, rates, unique_rates)
                            .filter(F.col("material").isNotNull())
                            .groupBy("material").agg(F.avg("operation_qty").alias("_mean_qty")))


def steps_with_hours(routing: DataFrame, quantities: DataFrame) -> DataFrame:
    """:func:`planned_steps` for given mean quantities (``material, _mean_qty``)."""
    steps = trim_column_names(routing).filter(not_marker("setup_unit")).join(quantities, "material", "left")
    quantity = F.coalesce(F.col("_mean_qty"), F.col("base_qty"))
    run_hours = F.when(F.col("run_unit") == HOURS_UNIT, F.col("labor_run")).otherwise(
        F.col("labor_run") / F.lit(MINUTES_PER_HOUR))
    return (steps.withColumn("step_hours", ieee_divide(F.col("setup") + run_hours, quantity))
                 .drop("_mean_qty"))


def planned_hours(routing: DataFrame, labor: DataFrame, rates: DataFrame,
                  unique_rates: bool = False) -> DataFrame:
    """Planned hours per unit for each routed material, overhead steps skipped.

    A step over a zero quantity is infinite and stays so in the sum; missing
    step values are skipped.  Not rounded.
    """
    steps = planned_steps(routing, labor, rates, unique_rates)
    steps = exclude_zero_rate(steps, rates, "activity_key", unique=unique_rates)
    return (steps.filter(F.col("material").isNotNull())
                 .groupBy("material")
                 .agg(F.coalesce(F.sum("step_hours"), F.lit(0.0)).alias("planned_hours_per_unit")))


def planned_vs_actual_hours(routing: DataFrame, labor: DataFrame, rates: DataFrame) -> DataFrame:
    """Each material's planned hours per unit beside the mean actual hours per unit of its orders."""
    planned = planned_hours(routing, labor, rates)
    actual = (work_order_trends(labor, rates)
              .filter(F.col("hours_per_unit").isNotNull() & F.col("material").isNotNull())
              .groupBy("material")
              .agg(F.avg("hours_per_unit").alias("actual_hours_per_unit"),
                   F.count(F.lit(1)).alias("orders")))
    plan = F.col("planned_hours_per_unit")
    usable_plan = plan.isNotNull() & (plan != 0) & (F.abs(plan) < F.lit(float("inf")))
    return (planned.join(actual, "material", "inner")
                   .select("material", "planned_hours_per_unit", "actual_hours_per_unit", "orders",
                           F.when(usable_plan, F.col("actual_hours_per_unit") / plan).alias("ratio")))


def step_hours_variance(routing: DataFrame, labor: DataFrame, rates: DataFrame) -> DataFrame:
    """Planned against actual hours per unit for each (material, operation) routing step.

    ``actual`` is the mean, over the material's reported work orders, of the
    order's booked hours on that operation divided by the order's quantity; an
    order with no bookings on the operation counts 0.

    The bookings are read once: sums per (material, work order, quantity, period, operation) are gathered per
    (material, work order), and the three results that need them are taken from there.
    """
    sums = (cleaned_bookings(labor, rates).withColumn("operation", operation_number())
            .groupBy("material", "work_order", "operation_qty", "fiscal_period", "operation")
            .agg(F.sum("hours_worked").alias("hours_worked"), F.max("row_seq").alias("row_seq"), F.count("*").alias("_rows")))
    # No filter or choice of columns reaches through the lists, so all readers share one scan and shuffle.
    per_order = (sums.groupBy("material", "work_order").agg(F.collect_list(F.struct(*sums.columns)).alias("_sums"))
                     .select(F.inline("_sums")))
    quantities = (per_order.filter(F.col("material").isNotNull() & F.col("operation_qty").isNotNull()).groupBy("material")
                  .agg((F.sum(F.col("operation_qty") * F.col("_rows")) / F.sum("_rows")).alias("_mean_qty")))
    planned = (steps_with_hours(routing, quantities)
               .filter(F.col("material").isNotNull() & F.col("operation").isNotNull())
               .groupBy("material", "operation")
               .agg(F.coalesce(F.sum("step_hours"), F.lit(0.0)).alias("planned")))
    groups = (per_order.groupBy("material", "work_order", "operation_qty")
              .agg(F.coalesce(F.sum("hours_worked"), F.lit(0.0)).alias("hours_worked"),
                   F.max(F.struct("row_seq", "fiscal_period")).alias("_last")))
    best = F.when(usable_group(), F.struct("material", "operation_qty"))
    period = F.col("_last.fiscal_period")
    trends = (groups.groupBy("work_order").agg(F.max("_last").alias("_last"), F.max(best).alias("_best"))
              .filter(F.col("_best").isNotNull() & trend_month(period).isNotNull() & trend_year(period).isNotNull())
              .select("_best.material", "work_order", "_best.operation_qty"))
    orders = trends.groupBy("material").agg(F.count(F.lit(1)).alias("orders"))
    op_hours = (per_order.filter(F.col("operation").isNotNull() & F.col("work_order").isNotNull())
                .groupBy("work_order", "operation")
                .agg(F.coalesce(F.sum("hours_worked"), F.lit(0.0)).alias("_hours")))
    per_unit = (trends.join(op_hours, "work_order", "inner")
                      .groupBy("material", "operation")
                      .agg(F.sum(F.col("_hours") / F.col("operation_qty")).alias("_per_unit")))
    return (planned.join(orders, "material", "inner")
                   .join(per_unit, ["material", "operation"], "left")
                   .select("material", "operation", "planned",
                           (F.coalesce(F.col("_per_unit"), F.lit(0.0)) / F.col("orders")).alias("actual"),
                           "orders"))


def last_booked_operations(labor: DataFrame) -> DataFrame:
    """The greatest operation number booked on each work order, whatever the booking's material or activity."""
    return labor.groupBy("work_order").agg(F.max(operation_number()).alias("last_operation"))


def activity_hour_costs(labor: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labor and overhead cost per booked hour: of each activity key, and one row for all bookings.

    Missing values add nothing, repeated bookings count each time and reversals subtract.  Keys whose hours are not
    above 0 have no cost of their own.
    """
    total = lambda column: F.coalesce(F.sum(column), F.lit(0.0))
    sums = labor.groupBy("activity_key").agg((total("labor_cost") + total("overhead_cost")).alias("cost"),
                                             total("hours_worked").alias("hours"))
    own = (sums.filter(F.col("activity_key").isNotNull() & (F.col("hours") > 0))
               .select("activity_key", (F.col("cost") / F.col("hours")).alias("hour_cost")))
    return own, sums.agg(F.try_divide(F.sum("cost"), F.sum("hours")).alias("any_hour_cost"))


def planned_labor_cost(routing: DataFrame, labor: DataFrame, rates: DataFrame) -> DataFrame:
    """What the planned labor of one unit of each material costs, overhead steps skipped.

    Each (material, operation) counts once, with its greatest finite cost, so repeated routing rows change nothing.
    """
    steps = exclude_zero_rate(planned_steps(routing, labor, rates, unique_rates=True), rates, unique=True)
    own, any_activity = activity_hour_costs(labor)
    cost = F.col("step_hours") * F.coalesce("hour_cost", "any_hour_cost")
    return (steps.filter(F.col("material").isNotNull()).join(own, "activity_key", "left")
                 .crossJoin(F.broadcast(any_activity))  # one row
                 .groupBy("material", "operation").agg(F.max(finite_or_null(cost)).alias("cost"))
                 .filter(F.col("cost").isNotNull()).groupBy("material").agg(F.sum("cost").alias("cost")))


def labor_profit_and_loss(labor: DataFrame, rates: DataFrame, labor_cost: DataFrame) -> DataFrame:
    """What work orders earn at quoted labor cost against what was booked on them, per fiscal period and material.

    ``labor_cost`` holds ``material, cost`` per unit; materials without one earn nothing.  A row with a NULL
    material is the total of its period.
    """
    orders = work_order_trends(labor, rates).filter(F.col("hours_per_unit").isNotNull())
    total = lambda column: F.coalesce(F.sum(column), F.lit(0.0))
    booked = labor.groupBy("work_order", "material").agg((total("labor_cost") + total("overhead_cost")).alias("booked"))
    earned = F.coalesce(F.col("operation_qty") * F.col("cost"), F.lit(0.0))
    results = (orders.join(labor_cost, "material", "left").join(booked, ["work_order", "material"], "left")
                     .groupingSets([["fiscal_period", "material"], ["fiscal_period"]], "fiscal_period", "material")
                     .agg(F.count("*").alias("orders"), F.sum(earned).alias("earned"), total("booked").alias("booked")))
    return results.select("fiscal_period", "material", "orders", "earned", "booked",
                          (F.col("earned") - F.col("booked")).alias("profit"))


def material_hours_trend(labor: DataFrame, rates: DataFrame) -> DataFrame:
    """Mean actual hours per unit per material and fiscal month, from the work-order trends."""
    trends = work_order_trends(labor, rates).filter(
        F.col("material").isNotNull() & F.col("hours_per_unit").isNotNull())
    return (trends.withColumn("year", trend_year("fiscal_period"))
                  .withColumn("month", trend_month("fiscal_period"))
                  .groupBy("material", "year", "month")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.avg("hours_per_unit").alias("mean_hours_per_unit"),
                       F.sum("hours_worked").alias("total_hours")))


def rated_labor_rows(labor: DataFrame, rates: DataFrame) -> DataFrame:
    """Every booking paired with its burden-rate rows, zero-rate (overhead) pairs removed."""
    return (pair_with_rates(labor.select("row_seq", "activity_key"), rates)
            .filter(~F.col("rate").eqNullSafe(0.0))
            .select("row_seq", "rate_work_center", "rate"))


def order_last_booking(labor: DataFrame) -> DataFrame:
    """Each work order's last booking in export order (largest ``row_seq``)."""
    last = F.max(F.struct("row_seq", "fiscal_period", "end_date")).alias("_last")
    return (labor.groupBy("work_order").agg(last)
                 .select("work_order", "_last.row_seq", "_last.fiscal_period", "_last.end_date"))


def work_order_quantity_conflicts(labor: DataFrame) -> DataFrame:
    """Work orders booked with two or more different operation quantities."""
    booked = require_values(labor, ["material", "work_order"])
    return (booked.groupBy("work_order")
                  .agg(F.count_distinct("operation_qty").alias("quantities"),
                       F.min("operation_qty").alias("min_qty"),
                       F.max("operation_qty").alias("max_qty"),
                       F.count(F.lit(1)).alias("bookings"))
                  .filter(F.col("quantities") >= 2))


def work_order_lead_time(labor: DataFrame) -> DataFrame:
    """Whole days from a work order's first to its last booking end, over all its bookings."""
    booked = require_values(labor, ["material", "work_order"]).filter(F.col("end_date").isNotNull())
    return (booked.groupBy("material", "work_order")
                  .agg(F.min("end_date").alias("first_end"), F.max("end_date").alias("last_end"),
                       F.count_distinct("operation").alias("operations"),
                       F.count(F.lit(1)).alias("bookings"))
                  .select("material", "work_order", "first_end", "last_end",
                          F.timestamp_diff("DAY", F.col("first_end"), F.col("last_end")).alias("lead_days"),
                          "operations", "bookings"))


def unrouted_bookings(labor: DataFrame, routing: DataFrame) -> DataFrame:
    """Booked (material, operation) pairs that no routing step lists, with their hours."""
    booked = (require_values(labor, ["material", "work_order", "activity_key"])
              .filter(F.coalesce(F.col("operation").rlike("^[0-9]+$"), F.lit(False)))
              .withColumn("operation", F.col("operation").try_cast("long")))
    steps = routing.select("material", "operation").distinct()
    # Aggregate first: the anti join then sees one row per booked pair, not every booking.
    pairs = (booked.groupBy("material", "operation")
                   .agg(F.count(F.lit(1)).alias("bookings"),
                        F.coalesce(F.sum("hours_worked"), F.lit(0.0)).alias("hours")))
    return pairs.join(steps, ["material", "operation"], "left_anti")


# Names of the booking checks, in report order.
BOOKING_CHECKS = ["material_marker", "material_null", "work_order_marker", "activity_marker",
                  "end_date_null", "period_no_month", "period_special_month", "zero_quantity",
                  "negative_hours"]


def labor_booking_checks(labor: DataFrame) -> DataFrame:
    """How many raw bookings fail each check the jobs rely on (always all nine rows).

    Rows are counted per period text first; the period checks then parse each
    distinct period once.
    """
    row_tests = {
        "material_marker": F.col("material") == "#",
        "material_null": F.col("material").isNull(),
        "work_order_marker": F.col("work_order") == "#",
        "activity_marker": F.col("activity_key") == "#",
        "end_date_null": F.col("end_date").isNull(),
        "zero_quantity": F.col("operation_qty") == 0,
        "negative_hours": F.col("hours_worked") < 0,
    }
    per_period = labor.groupBy("fiscal_period").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.coalesce(test, F.lit(False))).alias(name) for name, test in row_tests.items()])
    month = load_month("fiscal_period")
    period_tests = {
        "period_no_month": month.isNull(),
        "period_special_month": month.isNotNull() & ~month.between(1, 12),
    }
    totals = per_period.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in row_tests],
        *[F.coalesce(F.sum(F.when(test, F.col("_rows"))), F.lit(0)).alias(name)
          for name, test in period_tests.items()])
    return totals.unpivot([], BOOKING_CHECKS, "check", "rows")


def labor_period_parsing(labor: DataFrame) -> DataFrame:
    """How the trend parser and the load parser read each distinct labor period text."""
    periods = labor.select("fiscal_period").distinct()
    month_text = load_month_text("fiscal_period")
    year_text = load_year_text("fiscal_period")
    return periods.select("fiscal_period",
                          trend_month("fiscal_period").alias("trend_month"),
                          trend_year("fiscal_period").alias("trend_year"),
                          month_text.cast("int").alias("load_month"),
                          year_text.alias("load_year"),
                          month_label(month_text, year_text).alias("month_label"))


def routing_step_repeats(routing: DataFrame) -> DataFrame:
    """(material, operation) routing steps listed more than once."""
    return (routing.groupBy("material", "operation")
                   .agg(F.count(F.lit(1)).alias("entries"),
                        F.count_distinct("activity_key").alias("activity_keys"))
                   .filter(F.col("entries") >= 2))


def burden_rate_conflicts(rates: DataFrame) -> DataFrame:
    """Activity keys listed more than once in the burden rates, with the spread of their rates."""
    return (rates.filter(F.col("activity_key").isNotNull())
                 .groupBy("activity_key")
                 .agg(F.count(F.lit(1)).alias("entries"),
                      F.count_distinct("work_center").alias("work_centers"),
                      F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
                      F.bool_or(F.col("rate").isNull()).alias("has_null_rate"))
                 .filter(F.col("entries") >= 2))

