"""Rows stored by the week they end in, so that a job over recent days opens only the files of those weeks.

Weeks keep the number of folders and files small: a window of 210 days lies in 31 of them at most.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources.tables import folder_entries

PROCESS_COLUMNS = ["material", "work_order", "activity_key", "operation", "end_date"]


def week_of(day: date) -> date:
    """The Monday of a day's week."""
    return day - timedelta(days=day.weekday())


def store_weeks(rows: DataFrame, folder: str, end: Column, batch_id: int = 0) -> None:
    """Add rows to ``folder``, below ``end_week=<Monday>/batch_id=<batch_id>``.

    A batch that is written again replaces its own part of each week and nothing else.
    """
    (rows.withColumns({"end_week": F.trunc(end, "week"), "batch_id": F.lit(batch_id)})
         .hint("rebalance", "end_week").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("end_week", "batch_id").parquet(folder))


def stored_weeks(spark: SparkSession, folder: str) -> list[date]:
    """The weeks that ``folder`` has rows of, oldest first, from the names of its folders alone."""
    return sorted(date.fromisoformat(name.split("=", 1)[1]) for name in folder_entries(spark, folder)
                  if name.startswith("end_week="))


def read_weeks(spark: SparkSession, folder: str, wanted: Callable[[date], bool]) -> DataFrame | None:
    """Rows of the stored weeks that are wanted; None if there are none."""
    paths = [f"{folder}/end_week={week}" for week in stored_weeks(spark, folder) if wanted(week)]
    return spark.read.option("basePath", folder).parquet(*paths) if paths else None


def stored_bookings(spark: SparkSession, store: str, days: int) -> DataFrame | None:
    """Bookings of the weeks that the last ``days`` days touch; None if the store is empty."""
    stored = stored_weeks(spark, store)
    if not stored:
        return None
    first = week_of(stored[-1] - timedelta(days=days))
    return read_weeks(spark, store, lambda week: week >= first).select(*PROCESS_COLUMNS)
