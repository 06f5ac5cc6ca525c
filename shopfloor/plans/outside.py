"""Outside-service (vendor) cost per material and quarter, and the latest plausible cost.

Purchase-order lines for outside services are averaged per quarter, material
and operation, matched to the material's outside routing steps (activity keys
starting ``21-``), summed per quarter and compared with the previous quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numbers import exact, exact_ratio, round2_exact, rounded_change
from shopfloor.functions.periods import load_month, load_year_text, quarter_label
from shopfloor.operators.cleaning import below_spike, lacks_substring, not_marker
from shopfloor.operators.sequence import calendar_positions, quarter_order
from shopfloor.operators.trend import linear_forecast
from shopfloor.plans.labor import operation_number

# Activity keys of outside (vendor) routing steps start with this prefix.
OUTSIDE_STEP_PREFIX = "21-"
# Descriptions of quality rework lines contain this text (case-sensitive).
QUALITY_MARK = "QN"
# Operation texts containing this are not assigned to an operation.
UNASSIGNED_MARK = "Not"
# A quarter's cost must stay below this multiple of the previous one to be quoted.
SPIKE_FACTOR = 10.0


def _amount_and_quality(outside: DataFrame) -> DataFrame:
    return (outside.filter(F.col("po_amount").isNotNull())
                   .filter(lacks_substring("description", QUALITY_MARK)))


def with_quarter(df: DataFrame, regular_periods: bool = False, rows: str | None = None) -> DataFrame:
    """Add ``month`` and ``quarter`` from ``fiscal_period``; rows without a month go.

    With ``regular_periods`` rows posted to months outside 1-12 go too.  On
    aggregated input, ``rows`` names its row-count column; the filter then reads
    it as well, which keeps the period parser above the aggregation.
    """
    df = df.withColumn("month", load_month("fiscal_period"))
    keep = F.col("month").isNotNull()
    if regular_periods:
        keep = keep & F.col("month").between(1, 12)
    if rows is not None:
        keep = F.when(F.col(rows) > 0, keep)
    return df.filter(keep).withColumn("quarter", quarter_label("fiscal_period", F.col("month")))


def accepted_lines(outside: DataFrame, regular_periods: bool = False) -> DataFrame:
    """Lines with a PO amount, no quality mark and a month; adds ``month`` and ``quarter``."""
    return with_quarter(_amount_and_quality(outside), regular_periods)


def operation_means(outside: DataFrame, regular_periods: bool = False) -> DataFrame:
    """Mean PO price per (quarter, material, operation text) with the operation as a number.

    ``'0010'`` and ``'10'`` stay separate groups; unassigned operations and
    groups without a price go.  ``mean_price`` is an exact decimal.  Purchase-
    order lines rarely repeat a (period, material, operation), so the period is
    parsed per line and the lines are aggregated once.
    """
    lines = (accepted_lines(outside, regular_periods)
             .filter(F.col("material").isNotNull() & F.col("operation").isNotNull()))
    means = (lines.groupBy("quarter", "material", "operation")
                  .agg(F.sum(exact("po_price")).alias("_total"), F.count("po_price").alias("_priced"),
                       F.count(F.lit(1)).alias("lines")))
    return (means.filter(F.col("_priced") > 0)
                 .filter(lacks_substring("operation", UNASSIGNED_MARK))
                 .withColumn("mean_price", exact_ratio(F.col("_total"), F.col("_priced")))
                 .withColumn("operation_number", operation_number())
                 .drop("_total", "_priced"))


def outside_operation_prices(outside: DataFrame) -> DataFrame:
    """The mean outside-service price per quarter, material and operation text."""
    return operation_means(outside).select(
        "quarter", "material", "operation", "operation_number", "lines",
        F.col("mean_price").cast("double").alias("mean_price"))


def outside_steps(routing: DataFrame) -> DataFrame:
    """Routing steps of outside services: ``material``, ``operation``."""
    return (routing.filter(F.col("activity_key").startswith(OUTSIDE_STEP_PREFIX))
                   .select("material", "operation"))


def _ordered_trend(outside: DataFrame, routing: DataFrame, calendar: DataFrame,
                   unique_steps: bool = False, regular_periods: bool = False) -> DataFrame:
    """The quarterly trend with its quarter-order columns ``first_year``, ``first_month``."""
    means = operation_means(outside, regular_periods)
    steps = outside_steps(routing).withColumnRenamed("operation", "operation_number")
    if unique_steps:
        matched = means.join(steps.distinct(), ["material", "operation_number"], "left_semi")
    else:
        matched = means.join(steps, ["material", "operation_number"], "inner")
    costs = (matched.filter(not_marker("material"))
                    .groupBy("quarter", "material")
                    .agg(round2_exact(F.sum("mean_price")).alias("cost")))
    positions = calendar_positions(calendar)
    costs = costs.join(positions, "quarter", "left")
    in_time = Window.partitionBy("material").orderBy(*quarter_order())
    prev = F.lag("cost").over(in_time)
    change = (F.when(F.col("previous_cost").isNull(), F.lit(0.0))
               .when(F.col("previous_cost") == 0,
                     F.when(F.col("cost") == 0, F.lit(0.0)))
               .otherwise(rounded_change("cost", "previous_cost")))
    return (costs.withColumn("previous_cost", prev)
                 .withColumn("change", change))


TREND_COLUMNS = ["quarter", "material", "cost", "previous_cost", "change"]


def outside_cost_trend(outside: DataFrame, routing: DataFrame, calendar: DataFrame,
                       unique_steps: bool = False, regular_periods: bool = False) -> DataFrame:
    """Quarterly outside-service cost per material with the change from its previous quarter.

    Quarters are ordered by the fiscal calendar; labels the calendar lacks
    (special periods) come last.  ``unique_steps`` counts each operation mean
    once however often routing lists the step; ``regular_periods`` ignores
    lines posted to months outside 1-12.
    """
    return _ordered_trend(outside, routing, calendar, unique_steps, regular_periods).select(*TREND_COLUMNS)


def latest_from_trend(trend: DataFrame, spike_factor: float = SPIKE_FACTOR,
                      baseline: str = "previous") -> DataFrame:
    """Latest plausible cost per material from ordered trend rows.

    ``baseline='previous'`` checks each quarter against the previous one (a
    material seen once never qualifies); ``'circular'`` checks the first quarter
    against the material's last.
    """
    if baseline == "circular":
        in_time = Window.partitionBy("material").orderBy(*quarter_order())
        whole = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        trend = trend.withColumn(
            "_baseline", F.when(F.row_number().over(in_time) == 1, F.last("cost").over(whole))
                          .otherwise(F.lag("cost").over(in_time)))
    elif baseline == "previous":
        trend = trend.withColumn("_baseline", F.col("previous_cost"))
    else:
        raise ValueError("baseline must be 'previous' or 'circular'")
    survivors = trend.filter(below_spike("cost", "_baseline", spike_factor))
    last = F.max_by(F.col("cost"), F.struct(*quarter_order()))
    return survivors.groupBy("material").agg(last.alias("cost"))


def outside_cost_latest(outside: DataFrame, routing: DataFrame, calendar: DataFrame,
                        spike_factor: float = SPIKE_FACTOR, baseline: str = "previous") -> DataFrame:
    """Latest outside cost per material for quoting, rejecting tenfold jumps."""
    return latest_from_trend(_ordered_trend(outside, routing, calendar), spike_factor, baseline)


def outside_cost_spikes(outside: DataFrame, routing: DataFrame, calendar: DataFrame,
                        spike_factor: float = SPIKE_FACTOR) -> DataFrame:
    """Trend rows rejected as spikes: at least ``spike_factor`` times the previous quarter."""
    trend = outside_cost_trend(outside, routing, calendar)
    spikes = trend.filter(F.col("previous_cost").isNotNull()
                          & ~below_spike("cost", "previous_cost", spike_factor))
    return spikes.select("quarter", "material", "cost", "previous_cost",
                         F.when(F.col("previous_cost") != 0,
                                F.col("cost") / F.col("previous_cost")).alias("ratio"))


def outside_period_labels(outside: DataFrame) -> DataFrame:
    """How each distinct outside-order period text parses into month, year and quarter."""
    periods = outside.select("fiscal_period").distinct()
    parsed = periods.withColumn("month", load_month("fiscal_period"))
    return parsed.select("fiscal_period", "month", load_year_text("fiscal_period").alias("year_text"),
                         quarter_label("fiscal_period", F.col("month")).alias("quarter_label"))


def calendar_quarter_order(calendar: DataFrame) -> DataFrame:
    """Quarter labels of the fiscal calendar in the order of the first month each covers.

    The calendar is a fixed reference table (one row per month), so ranking its
    labels in a single window partition is bounded.
    """
    positions = calendar_positions(calendar)
    rank = F.row_number().over(Window.orderBy("first_year", "first_month", "quarter"))
    return positions.select("quarter", "first_year", "first_month", rank.cast("int").alias("position"))


# Columns of an outside-order line, in table order.
LINE_COLUMNS = ["po_number", "po_item", "fiscal_period", "material", "operation", "description",
                "vendor", "po_qty", "po_amount", "po_price"]


def outside_line_repeats(outside: DataFrame) -> DataFrame:
    """Purchase-order lines that occur more than once, identical in every column."""
    return (outside.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                   .filter(F.col("copies") >= 2))


def outside_line_rejects(outside: DataFrame) -> DataFrame:
    """Outside-order lines per first reason they are left out of the cost trend ('kept' if none)."""
    flags = (outside.groupBy(
        "fiscal_period",
        F.col("po_amount").isNull().alias("_no_amount"),
        F.coalesce(F.col("description").contains(QUALITY_MARK), F.lit(False)).alias("_quality"),
        F.coalesce(F.col("operation").contains(UNASSIGNED_MARK), F.lit(False)).alias("_unassigned"),
        F.col("operation").isNull().alias("_no_operation"))
        .agg(F.count(F.lit(1)).alias("_lines")))
    month = load_month("fiscal_period")
    reason = (F.when(F.col("_no_amount"), "no_amount")
               .when(F.col("_quality"), "quality")
               .when(month.isNull(), "no_month")
               .when(~month.between(1, 12), "special_month")
               .when(F.col("_unassigned"), "not_assigned_operation")
               .when(F.col("_no_operation"), "no_operation")
               .otherwise("kept"))
    return flags.groupBy(reason.alias("reason")).agg(F.sum("_lines").alias("lines"))


def unrouted_outside_operations(outside: DataFrame, routing: DataFrame) -> DataFrame:
    """Outside operations bought for a material whose routing has no such outside step."""
    lines = (accepted_lines(outside)
             .filter(F.col("material").isNotNull() & (F.col("material") != "#"))
             .filter(F.col("operation").isNotNull() & lacks_substring("operation", UNASSIGNED_MARK))
             .withColumn("operation", operation_number())
             .filter(F.col("operation").isNotNull()))
    # Aggregate first: the anti join then sees one row per bought pair, not every line.
    pairs = (lines.groupBy("material", "operation")
                  .agg(F.count(F.lit(1)).alias("lines"), round2_exact(F.sum(exact("po_amount"))).alias("spend")))
    return pairs.join(outside_steps(routing).distinct(), ["material", "operation"], "left_anti")


def outside_spend_by_vendor(outside: DataFrame) -> DataFrame:
    """Outside-service spend per vendor and quarter on the lines the cost trend accepts."""
    material = F.when(F.col("material") != "#", F.col("material"))
    return (accepted_lines(outside)
            .groupBy("quarter", "vendor")
            .agg(F.count(F.lit(1)).alias("lines"), round2_exact(F.sum(exact("po_amount"))).alias("spend"),
                 F.count_distinct(material).alias("materials")))


def outside_cost_forecast(outside: DataFrame, routing: DataFrame, calendar: DataFrame) -> DataFrame:
    """Next-quarter outside-service cost per material, for quotes ahead of a purchase order.

    A line through all of the material's quarterly costs (quarters the calendar
    lists, indexed by its first month) is extended to the quarter after the newest
    one of any material, within the costs the material has had.
    """
    trend = _ordered_trend(outside, routing, calendar).filter(F.col("first_year").isNotNull())
    indexed = trend.withColumn("t", F.col("first_year") * 4 + F.floor((F.col("first_month") - 1) / 3))
    fit = linear_forecast(indexed, ["material"], "t", "cost", carry=["quarter"])
    t = F.col("forecast_t")
    label = F.format_string("Q%d %02d", (t % 4 + 1).cast("int"), (F.floor(t / 4) % 100).cast("int"))
    return fit.select("material", F.col("quarter").alias("last_quarter"), label.alias("forecast_quarter"),
                      F.col("last_value").alias("last_cost"), F.col("forecast").alias("forecast_cost"),
                      F.col("points").alias("quarters"), "slope")


def vendor_price_comparison(outside: DataFrame) -> DataFrame:
    """Mean price of each vendor for the same material and outside operation, cheapest first.

    Lines without a price, vendor, material or operation are no offers.  Names that
    differ in case or outer spaces are one vendor, in the spelling that sorts first.
    """
    lines = (accepted_lines(outside)
             .filter((F.col("po_price") > 0) & (F.col("material") != "#") & F.col("vendor").isNotNull())
             .filter(F.col("operation").isNotNull() & lacks_substring("operation", UNASSIGNED_MARK))
             .select("material", operation_number().alias("operation"), F.trim("vendor").alias("vendor"), "po_price"))
    offers = (lines.groupBy("material", "operation", F.lower("vendor").alias("_name"))
                   .agg(F.min("vendor").alias("vendor"), F.count(F.lit(1)).alias("lines"),
                        F.sum(exact("po_price")).alias("_total"))
                   .withColumn("mean_price", round2_exact(exact_ratio(F.col("_total"), F.col("lines")))))
    cheapest_first = Window.partitionBy("material", "operation").orderBy("mean_price")
    return offers.select("material", "operation", "vendor", "lines", "mean_price",
                         F.rank().over(cheapest_first).alias("price_rank"))
