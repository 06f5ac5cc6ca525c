"""Process and wait days per routing step, kept current from the orders that a batch changes.

An order's days depend on its own bookings inside the trailing window and on nothing else.  The
table therefore holds only sums over orders per step.  For each batch it looks up the orders that
got bookings in the window and those with bookings that have just left it, takes their old days off
the sums and adds their new ones.  An index of each order's first and last day tells which weeks of
stored bookings that needs.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans import process
from shopfloor.sources.booking_days import PROCESS_COLUMNS, read_weeks, store_weeks, week_of
from shopfloor.sources.tables import newest_complete

STEP = ["material", "activity_key", "operation"]
SUMS = "material string, activity_key string, operation long, process_days long, wait_days long, orders long"


def _step_sums(bookings: DataFrame, sign: int) -> DataFrame:
    """The days that orders with these bookings add to each step, or take off it if ``sign`` is -1."""
    steps = process.steps_of_orders(bookings).withColumn("operation", process.operation_number())
    return steps.select(*STEP, *[(F.col(c) * sign).alias(c) for c in ("process_days", "wait_days")],
                        F.lit(sign).cast("long").alias("orders"))


class StepDaysTable:
    """Sums of process and wait days per routing step over the last ``days`` days of bookings.

    Batches are merged in the order of their ids.  A batch that is merged again, because it was
    stopped halfway, starts from the sums before it and so counts once.
    """

    def __init__(self, spark: SparkSession, root: str, days: int = process.LOOKBACK_DAYS):
        self.spark = spark
        self.bookings, self.orders, self.sums, self.latest = (
            f"{root.rstrip('/')}/{name}" for name in ("bookings", "orders", "sums", "latest"))
        self.window = timedelta(days=days)

    def averages(self) -> DataFrame:
        """Mean days per step after the last merge."""
        return self._sums(newest_complete(self.spark, self.sums, "batch_id")).select(
            *STEP, (F.col("process_days") / F.col("orders")).alias("process_avg"),
            (F.col("wait_days") / F.col("orders")).alias("wait_avg"), "orders")

    def _sums(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], SUMS)
        return self.spark.read.schema(SUMS).parquet(f"{self.sums}/batch_id={version}")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Take a batch of usable bookings into the sums."""
        batch = batch.select(*PROCESS_COLUMNS).persist()
        newest = batch.agg(F.max("end_date")).first()[0]
        if newest is not None:
            self._merge(batch, batch_id, newest)
        batch.unpersist()

    def _merge(self, batch: DataFrame, batch_id: int, newest: datetime) -> None:
        version = newest_complete(self.spark, self.sums, "batch_id", batch_id)
        before = newest if version is None else self.spark.read.parquet(f"{self.latest}/batch_id={version}").first()[0]
        latest = max(before, newest)
        old_cutoff, cutoff = before - self.window, latest - self.window
        if version is None:
            old_cutoff = cutoff

        store_weeks(batch, self.bookings, F.to_date("end_date"), batch_id)
        spans = batch.groupBy("work_order").agg(F.to_date(F.min("end_date")).alias("first_day"),
                                                F.to_date(F.max("end_date")).alias("last_day"))
        store_weeks(spans.select("work_order", "first_day", "last_day"), self.orders, F.col("last_day"), batch_id)

        changed = self.changed_orders(batch, batch_id, old_cutoff, cutoff).persist()
        rows = read_weeks(self.spark, self.bookings, self.weeks_of(changed, old_cutoff.date()).__contains__)
        sums = self._sums(version)
        if rows is not None:
            rows = rows.join(changed, "work_order", "left_semi")
            old = rows.filter((F.col("batch_id") < batch_id) & (F.col("end_date") > F.lit(old_cutoff).cast("timestamp_ntz")))
            new = rows.filter(F.col("end_date") > F.lit(cutoff).cast("timestamp_ntz"))
            sums = sums.unionByName(_step_sums(old, -1)).unionByName(_step_sums(new, 1))
        totals = [F.sum(c).alias(c) for c in ("process_days", "wait_days", "orders")]
        self.spark.createDataFrame([(latest,)], "latest timestamp_ntz").write.mode("overwrite").parquet(
            f"{self.latest}/batch_id={batch_id}")
        (sums.groupBy(*STEP).agg(*totals).filter("orders > 0")
             .write.mode("overwrite").parquet(f"{self.sums}/batch_id={batch_id}"))
        changed.unpersist()

    def changed_orders(self, batch: DataFrame, batch_id: int, old_cutoff: datetime, cutoff: datetime) -> DataFrame:
        """Orders with a booking of the batch in the window, or an earlier one that has left it since the last batch."""
        old_cutoff_, cutoff_ = (F.lit(c).cast("timestamp_ntz") for c in (old_cutoff, cutoff))
        orders = batch.filter(F.col("end_date") > cutoff_).select("work_order")
        leaving = read_weeks(self.spark, self.bookings, lambda week: week_of(old_cutoff.date()) <= week <= cutoff.date())
        if leaving is not None and cutoff > old_cutoff:
            orders = orders.union(leaving.filter((F.col("batch_id") < batch_id) & (F.col("end_date") > old_cutoff_)
                                                 & (F.col("end_date") <= cutoff_)).select("work_order"))
        return orders.filter(F.col("work_order").isNotNull()).distinct()

    def weeks_of(self, orders: DataFrame, first: date) -> set[date]:
        """The weeks, from that of the day ``first`` on, between the first and the last booking of any of the orders.

        No more weeks than the window has come to the driver.
        """
        spans = read_weeks(self.spark, self.orders, lambda week: week >= week_of(first))
        if spans is None:
            return set()
        start = F.trunc(F.greatest("first_day", F.lit(first)), "week")
        weeks = F.explode(F.sequence(start, "end_week", F.expr("interval 7 days"))).alias("week")
        return {row.week for row in spans.join(orders, "work_order", "left_semi").select(weeks).distinct().collect()}
