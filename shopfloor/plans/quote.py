"""Quotes: what a unit of each material costs, whole assemblies, and what sales earn against it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.tables import stored


def _side_by_side(parts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per material found in any of several keyed results, NULL where a result lacks it.

    The results are stacked and folded with one aggregation, which costs a single shuffle instead of full outer joins.
    """
    stacked = [df.select("material", *[(F.col(value) if name == own else F.lit(None)).cast("double").alias(name) for name in parts])
               for own, (df, value) in parts.items()]
    return reduce(DataFrame.unionByName, stacked).groupBy("material").agg(*[F.max(name).alias(name) for name in parts])


def quote_cost_inputs(material_cost: DataFrame, outside_cost: DataFrame,
                      planned_hours: DataFrame) -> DataFrame:
    """Material cost, outside-service cost and planned hours of each material, NULL where it has none."""
    return _side_by_side({"material_cost": (material_cost, "cost"), "outside_cost": (outside_cost, "cost"),
                          "planned_hours_per_unit": (planned_hours, "planned_hours_per_unit")})


def quote_unit_cost(material_cost: DataFrame, outside_cost: DataFrame, labor_cost: DataFrame) -> DataFrame:
    """What one unit of each material costs: purchased material, outside services and planned labor, and their sum."""
    costs = ["material_cost", "outside_cost", "labor_cost"]
    table = _side_by_side({name: (df, "cost") for name, df in zip(costs, (material_cost, outside_cost, labor_cost))})
    total = sum((F.coalesce(name, F.lit(0.0)) for name in costs[1:]), F.coalesce(costs[0], F.lit(0.0)))
    known = F.coalesce(*costs).isNotNull() & F.col("material").isNotNull()
    return table.filter(known).withColumn("unit_cost", total)


def assembly_cost(unit_costs: DataFrame, bill: DataFrame) -> DataFrame:
    """Roll the cost of parts up through a bill of materials of any depth.

    ``unit_costs`` has one row per ``material`` with its own ``unit_cost``; ``bill`` says how many ``pieces`` of a
    ``component`` go directly into one ``assembly``.  Repeated rows of the bill add up.  Materials that only the bill names cost
    nothing of their own.  Returns ``material, own_cost, components, levels, total_cost``.

    Works from the parts up: each pass passes on the cost of all materials whose components are complete, so
    the number of passes is the depth of the deepest assembly.  Fails if a material contains itself.
    """
    edges = stored(bill.groupBy("assembly", "component").agg(F.sum("pieces").alias("pieces"))
                       .filter("assembly is not null and component is not null"), "bill")
    named = unit_costs.select("material", F.col("unit_cost").alias("own_cost"))
    others = edges.select(F.explode(F.array("assembly", "component")).alias("material")).distinct()
    nodes = named.unionByName(others.join(named, "material", "left_anti").withColumn("own_cost", F.lit(None).cast("double")))
    direct = edges.groupBy(F.col("assembly").alias("material")).agg(F.count("*").alias("components"))
    state = stored(nodes.join(direct, "material", "left").select(
        "material", "own_cost", F.coalesce("components", F.lit(0)).alias("components"), F.lit(0).alias("levels"),
        F.coalesce("own_cost", F.lit(0.0)).alias("total_cost"), F.coalesce("components", F.lit(0)).alias("waiting")), "assemblies")
    while True:
        # waiting: components whose cost is still to come; -1 once the own cost was passed on.
        left = state.agg(F.count_if(F.col("waiting") == 0), F.count_if(F.col("waiting") > 0)).first()
        if not left[0]:
            if left[1]:
                some = [r[0] for r in state.filter("waiting > 0").select("material").limit(5).collect()]
                raise ValueError(f"materials that contain themselves or such materials, e.g. {some}")
            return state.select("material", "own_cost", "components", "levels", "total_cost")
        complete = state.filter("waiting = 0").select(F.col("material").alias("component"), "levels", "total_cost")
        arriving = edges.join(complete, "component").groupBy(F.col("assembly").alias("material")).agg(
            F.count("*").alias("_arrived"), (F.max("levels") + 1).alias("_levels"),
            F.sum(F.col("pieces") * F.col("total_cost")).alias("_cost"))
        arrived = F.coalesce("_arrived", F.lit(0))
        state = stored(state.join(arriving, "material", "left").select(
            "material", "own_cost", "components", F.greatest("levels", F.coalesce("_levels", F.lit(0))).alias("levels"),
            (F.col("total_cost") + F.coalesce("_cost", F.lit(0.0))).alias("total_cost"),
            F.when(F.col("waiting") <= 0, -1).otherwise(F.col("waiting") - arrived).alias("waiting")), "assemblies")


def customer_profit_and_loss(sales: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Quarterly profit or loss per customer: revenue of sold pieces less what they cost to buy and make.

    ``sales`` has ``customer, sold_on, material, quantity, revenue``; repeated rows are separate sales, and
    pieces of a material without a unit cost cost nothing.
    """
    priced = sales.join(unit_costs.select("material", "unit_cost"), "material", "left")
    return (priced.groupBy("customer", F.year("sold_on").alias("year"), F.quarter("sold_on").alias("quarter"))
                  .agg(F.count("*").alias("sales"), F.sum("revenue").alias("revenue"),
                       F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0.0)).alias("cost"))
                  .withColumn("profit", F.col("revenue") - F.col("cost")))
