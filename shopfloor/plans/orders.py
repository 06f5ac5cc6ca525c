"""Planned and actual dates of work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.plans.labor import operation_number
from shopfloor.plans.process import process_days, usable_bookings


def lead_time_adherence(orders: DataFrame, labor: DataFrame) -> DataFrame:
    """Planned against actual lead time of each order with a due date, in calendar days.

    The actual time runs from an order's first booking to its last; ``days_late`` is
    negative for orders that finished early.  Orders without dated bookings stay.
    """
    booked = (labor.filter(F.col("end_date").isNotNull()).groupBy("work_order")
                   .agg(F.min("end_date").cast("date").alias("first_day"), F.max("end_date").cast("date").alias("last_day")))
    due = orders.filter(F.col("due_date").isNotNull() & (F.col("work_order") != "#"))
    return due.join(booked, "work_order", "left").select(
        "work_order", "material", "due_date", "first_day", "last_day",
        F.date_diff("due_date", "planned_start").alias("planned_days"),
        F.date_diff("last_day", "first_day").alias("actual_days"),
        F.date_diff("last_day", "due_date").alias("days_late"))


def order_finish_forecast(orders: DataFrame, routing: DataFrame, labor: DataFrame) -> DataFrame:
    """When each open work order should be finished, from the typical days of the steps still to do.

    A routed operation is open until it or a later one is booked on the order.  It takes the typical process and wait
    days of its material, the longest if it has several step labels; operations without any take no time and are counted.
    Work goes on from the latest booking of all, or from a later planned start if the order was not begun.
    """
    typical = (process_days(labor, routing, unique_steps=True)
               .groupBy("material", "operation", "step_label").agg(F.sum("days").alias("days"))
               .groupBy("material", "operation").agg(F.max("days").alias("days")))
    steps = (routing.select("material", "operation").distinct().join(typical, ["material", "operation"], "left"))
    today = usable_bookings(labor).agg(F.max("end_date").cast("date").alias("today"))
    booked = labor.groupBy("work_order").agg(F.max(operation_number()).alias("last_operation"), F.lit(True).alias("begun"))
    waiting = (orders.filter(F.col("work_order") != "#").join(booked, "work_order", "left").join(steps, "material")
                     .filter(F.col("last_operation").isNull() | (F.col("operation") > F.col("last_operation")))
                     .groupBy("work_order", "material", "planned_start", "due_date", "begun")
                     .agg(F.count("*").alias("open_operations"), F.count_if(F.col("days").isNull()).alias("unknown_operations"),
                          F.coalesce(F.sum("days"), F.lit(0)).cast("int").alias("days")))
    start = F.when(F.col("begun"), F.col("today")).otherwise(F.greatest("today", "planned_start"))
    return (waiting.crossJoin(F.broadcast(today))  # one row
                   .withColumn("expected_finish", F.date_add(start, F.col("days")))
                   .select("work_order", "material", "open_operations", "unknown_operations", "expected_finish", "due_date",
                           F.date_diff("expected_finish", "due_date").alias("days_late")))
