"""Purchase history: price trends, outlier-free material cost and each part's last vendor.

Purchase and vendor history are stored per period, with all-digit period keys
``QQYYYY`` (``012023`` is the first quarter of 2023), ordered by year and then
quarter.  Period selection happens before anything else, so scans of tables
partitioned by ``period_key`` read only the periods they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numbers import (ieee_divide, is_valid_price_text, parse_price, parse_price_exact, round2,
                                         rounded_change)
from shopfloor.functions.periods import is_period_key, period_number, period_year
from shopfloor.operators.outliers import price_counts, quartiles, robust_mean, with_fences
from shopfloor.operators.relational import (apply_overrides, exclusion_list, keep_listed,
                                            remove_listed)
from shopfloor.operators.sequence import neighbour_value, select_period_keys, with_period_order

# Material cost uses the newest five periods; the last vendor looks at ten.
COST_PERIODS = 5
VENDOR_PERIODS = 10
TREND_COLUMNS = ["period_key", "material", "cost", "compared_cost", "change"]


def period_rows(df: DataFrame) -> DataFrame:
    """Rows with an all-digit period key, with ``year`` and ``period`` added."""
    return with_period_order(df.filter(is_period_key("period_key")))


def price_triples(purchases: DataFrame) -> DataFrame:
    """Distinct (period, material, price text), each with its first ``row_seq``; NULL materials go."""
    triples = (period_rows(purchases)
               .groupBy("period_key", "year", "period", "material", "price_text")
               .agg(F.min("row_seq").alias("row_seq")))
    return triples.filter(F.col("material").isNotNull())


def purchase_price_trend(purchases: DataFrame, compare_to: str = "next",
                         frame_parts: DataFrame | None = None) -> DataFrame:
    """Price history per material, each price compared with the material's next (or previous) price.

    Rows are ordered by (year, period, row_seq) within a material.  The
    comparison uses unrounded prices; ``cost`` and ``change`` are rounded to
    two places, ``compared_cost`` is not.  ``frame_parts`` optionally removes
    listed materials first.
    """
    triples = price_triples(purchases)
    if frame_parts is not None:
        triples = remove_listed(triples, frame_parts.select("material").distinct())
    priced = triples.withColumn("_cost", parse_price("price_text"))
    compared = neighbour_value(priced, "_cost", keys=["material"], split=["period_key"],
                               split_order=["year", "period"], within_order=["row_seq"],
                               direction=compare_to, alias="compared_cost")
    change = F.coalesce(rounded_change("_cost", "compared_cost"), ieee_divide("_cost", "compared_cost"))
    return compared.select("period_key", "material", round2("_cost").alias("cost"), "compared_cost",
                           F.coalesce(change, F.lit(0.0)).alias("change"))


def period_prices(purchases: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the given periods (repeats included) with an exact ``price``; NULL materials go."""
    rows = purchases.filter(F.col("period_key").isin(keys))
    return (rows.filter(F.col("material").isNotNull())
                .withColumn("price", parse_price_exact("price_text")))


def _robust_costs(purchases: DataFrame, keys: list[str]) -> DataFrame:
    counts = price_counts(period_prices(purchases, keys), ["material"])
    return robust_mean(counts, ["material"])


def material_cost_before_overrides(purchases: DataFrame, frame_parts: DataFrame,
                                   excluded_parts: DataFrame, periods: int = COST_PERIODS) -> DataFrame:
    """Outlier-free mean price over the newest ``periods`` periods, exclusions applied."""
    keys = select_period_keys(purchases, periods, newest=True)
    costs = _robust_costs(purchases, keys)
    return remove_listed(costs, exclusion_list(frame_parts, excluded_parts))


def material_cost(purchases: DataFrame, frame_parts: DataFrame, excluded_parts: DataFrame,
                  overrides: DataFrame, periods: int = COST_PERIODS) -> DataFrame:
    """Recent mean purchase price per material without outliers, exclusions and overrides applied."""
    costs = material_cost_before_overrides(purchases, frame_parts, excluded_parts, periods)
    return apply_overrides(costs, overrides).select("material", "cost")


def period_price_counts(purchases: DataFrame, keys: list[str]) -> DataFrame:
    """``period_key, material, price, n`` of the given periods: counts that can be stored and added up later."""
    return price_counts(period_prices(purchases, keys), ["period_key", "material"])


def material_cost_from_counts(counts: DataFrame, frame_parts: DataFrame, excluded_parts: DataFrame,
                              overrides: DataFrame) -> DataFrame:
    """The material cost of the periods whose ``period_price_counts`` are given."""
    merged = counts.groupBy("material", "price").agg(F.sum("n").alias("n"))
    costs = remove_listed(robust_mean(merged, ["material"]), exclusion_list(frame_parts, excluded_parts))
    return apply_overrides(costs, overrides).select("material", "cost")


def material_cost_excluded(purchases: DataFrame, frame_parts: DataFrame, excluded_parts: DataFrame,
                           periods: int = COST_PERIODS) -> DataFrame:
    """Materials the exclusion lists remove from the material cost, with the cost they would have had."""
    keys = select_period_keys(purchases, periods, newest=True)
    costs = _robust_costs(purchases, keys)
    frames = frame_parts.select("material").distinct()
    listed = keep_listed(costs, exclusion_list(frame_parts, excluded_parts))
    on_frames = keep_listed(listed, frames).withColumn("list", F.lit("frame_parts"))
    others = remove_listed(listed, frames).withColumn("list", F.lit("excluded_parts"))
    return on_frames.unionByName(others).select("material", "cost", "list")


def cost_override_audit(purchases: DataFrame, frame_parts: DataFrame, excluded_parts: DataFrame,
                        overrides: DataFrame, periods: int = COST_PERIODS) -> DataFrame:
    """Each hand-set cost beside the computed cost it replaces, if any."""
    computed = material_cost_before_overrides(purchases, frame_parts, excluded_parts, periods)
    audit = overrides.select("material", F.col("cost").alias("override_cost")).join(
        computed.withColumnRenamed("cost", "computed_cost"), "material", "left")
    return audit.select("material", "override_cost", "computed_cost",
                        F.col("computed_cost").isNotNull().alias("applied"))


def price_outliers(purchases: DataFrame, periods: int = COST_PERIODS) -> DataFrame:
    """Prices of the newest periods outside their material's fences, with the fences."""
    keys = select_period_keys(purchases, periods, newest=True)
    rows = period_prices(purchases, keys).filter(F.col("price").isNotNull())
    fenced = with_fences(price_counts(rows, ["material"]), ["material"]).filter(~F.col("keep"))
    return (rows.join(fenced.select("material", "price", "lower_fence", "upper_fence"),
                      ["material", "price"], "inner")
                .select("row_seq", "period_key", "material", F.col("price").cast("double").alias("price"),
                        "lower_fence", "upper_fence"))


def material_price_quartiles(purchases: DataFrame) -> DataFrame:
    """Exact, linearly interpolated quartiles of each material's prices over the whole history."""
    rows = (purchases.filter(F.col("material").isNotNull())
                     .withColumn("price", parse_price_exact("price_text")))
    q = quartiles(price_counts(rows, ["material"]), ["material"])
    return q.select("material", "prices", F.col("p25").alias("q1"), F.col("p50").alias("median"),
                    F.col("p75").alias("q3"))


def material_price_quartiles_approx(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each material's prices, from mergeable per-task sketches."""
    rows = (purchases.filter(F.col("material").isNotNull())
                     .withColumn("price", parse_price("price_text"))
                     .filter(F.col("price").isNotNull()))
    pct = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("material").agg(F.count(F.lit(1)).alias("prices"), pct.alias("_q"))
                .select("material", "prices", F.col("_q")[0].alias("q1"),
                        F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def material_cost_by_period(purchases: DataFrame, frame_parts: DataFrame, excluded_parts: DataFrame,
                            periods: int = COST_PERIODS) -> DataFrame:
    """The outlier-free mean price per material for every window of ``periods`` consecutive periods.

    Each period's price counts are copied into the (at most ``periods``) windows
    that contain the period, so the work grows linearly with the data; the
    windows are then costed exactly like the material cost snapshot.  The
    period ranks come from the distinct period keys, a table bounded by the
    number of quarters.
    """
    ranks = (period_rows(purchases.select("period_key")).distinct()
             .withColumn("_rank", F.row_number().over(Window.orderBy("year", "period", "period_key"))))
    priced = (purchases.filter(is_period_key("period_key") & F.col("material").isNotNull())
                       .withColumn("price", parse_price_exact("price_text")))
    # Count repeats per period first, so only distinct prices are copied into windows.
    counts = (price_counts(priced, ["period_key", "material"])
              .join(F.broadcast(ranks.select("period_key", "_rank")), "period_key"))
    windows = (counts.withColumn("_offset", F.explode(F.sequence(F.lit(0), F.lit(periods - 1))))
                     .withColumn("_window", F.col("_rank") + F.col("_offset"))
                     .filter(F.col("_window") >= periods))
    window_keys = ranks.select(F.col("_rank").alias("_window"), F.col("period_key").alias("_end_key"))
    windows = (windows.join(F.broadcast(window_keys), "_window")
                      .groupBy("_end_key", "material", "price").agg(F.sum("n").alias("n")))
    costs = robust_mean(windows, ["_end_key", "material"])
    costs = remove_listed(costs, exclusion_list(frame_parts, excluded_parts))
    return costs.select(F.col("_end_key").alias("period_key"), "material", "cost")


def last_vendor(vendors: DataFrame, purchases: DataFrame, frame_parts: DataFrame,
                excluded_parts: DataFrame, periods: int = VENDOR_PERIODS,
                window: str = "oldest") -> DataFrame:
    """Vendor of each material's most recent purchase within a window of purchase periods.

    ``window='oldest'`` takes the ten oldest periods of the purchase history
    (the report's established selection); ``'newest'`` the ten newest.  Fails
    when a selected period has no vendor rows.
    """
    if window not in ("oldest", "newest"):
        raise ValueError("window must be 'oldest' or 'newest'")
    keys = select_period_keys(purchases, periods, newest=(window == "newest"))
    rows = with_period_order(vendors.filter(F.col("period_key").isin(keys)))
    present = {r[0] for r in rows.select("period_key").distinct().collect()}
    missing = sorted(set(keys) - present)
    if missing:
        raise ValueError(f"no vendor history for periods {missing}")
    newest_first = F.struct(F.negative("year"), F.negative("period"), F.col("row_seq"))
    chosen = rows.groupBy("material").agg(F.min_by("vendor", newest_first).alias("vendor"))
    return remove_listed(chosen, exclusion_list(frame_parts, excluded_parts)).select("material", "vendor")


def vendor_switches(vendors: DataFrame) -> DataFrame:
    """Periods in which a material's vendor differs from its vendor in the previous period bought."""
    rows = period_rows(vendors).filter(F.col("material").isNotNull())
    per_period = (rows.groupBy("material", "period_key", "year", "period")
                      .agg(F.min_by("vendor", F.col("row_seq")).alias("vendor")))
    in_time = Window.partitionBy("material").orderBy("year", "period", "period_key")
    flagged = (per_period.withColumn("previous_vendor", F.lag("vendor").over(in_time))
                         .withColumn("_has_previous", F.lag(F.lit(1)).over(in_time).isNotNull()))
    return (flagged.filter(F.col("_has_previous") & ~F.col("vendor").eqNullSafe(F.col("previous_vendor")))
                   .select("material", "period_key", "vendor", "previous_vendor"))


def purchase_periods(purchases: DataFrame) -> DataFrame:
    """Each purchase period key with its year, quarter number, age rank and size."""
    per_key = (purchases.groupBy("period_key")
                        .agg(F.count(F.lit(1)).alias("price_rows"),
                             F.count_distinct("material").alias("materials"))
                        .withColumn("year", period_year("period_key"))
                        .withColumn("period", period_number("period_key")))
    newest_first = Window.orderBy(F.col("year").isNull(), F.desc("year"), F.desc("period"),
                                  F.desc("period_key"))
    rank = F.when(F.col("year").isNotNull(), F.row_number().over(newest_first))
    return per_key.select("period_key", "year", "period", rank.cast("int").alias("age_rank"),
                          "price_rows", "materials")


def excluded_materials(frame_parts: DataFrame, excluded_parts: DataFrame) -> DataFrame:
    """The combined exclusion list, with the lists each material is on."""
    tagged = (frame_parts.select("material", F.lit(True).alias("f"), F.lit(False).alias("e"))
              .unionByName(excluded_parts.select("material", F.lit(False).alias("f"), F.lit(True).alias("e"))))
    return (tagged.filter(F.col("material").isNotNull())
                  .groupBy("material")
                  .agg(F.bool_or("f").alias("in_frame_parts"), F.bool_or("e").alias("in_excluded_parts")))


def price_text_rejects(purchases: DataFrame) -> DataFrame:
    """Rows whose non-NULL price text cannot be read as a number."""
    return (purchases.filter(F.col("price_text").isNotNull() & ~is_valid_price_text("price_text"))
                     .select("row_seq", "period_key", "material", "price_text"))


def period_material_counts_approx(purchases: DataFrame, vendors: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct materials and vendors per purchase period.

    HyperLogLog sketches (``hll_sketch_agg``) are built per task and merged, so
    the counts need no shuffle of the distinct values themselves.
    """
    materials = (purchases.groupBy("period_key")
                          .agg(F.count(F.lit(1)).alias("price_rows"),
                               F.hll_sketch_estimate(F.hll_sketch_agg("material", lg_k)).alias("materials")))
    vendor_counts = (vendors.filter(F.col("vendor").isNotNull())
                            .groupBy("period_key")
                            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("vendor", lg_k)).alias("vendors")))
    return (materials.join(vendor_counts, "period_key", "left")
                     .select("period_key", "price_rows", F.coalesce("materials", F.lit(0)).alias("materials"),
                             F.coalesce("vendors", F.lit(0)).alias("vendors")))
