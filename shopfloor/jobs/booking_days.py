"""Process and wait days from bookings stored by week: a run opens the files of its window only.

The bookings are the largest table and keep their whole history, of which the job needs the
last 210 days.  They are copied once into a folder per week, under a name made from the state
of the booking files; as long as these stay the same, every later run finds the latest week among
the folder names and reads no other files than those of the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans import process
from shopfloor.sources.booking_days import PROCESS_COLUMNS, store_weeks, stored_bookings
from shopfloor.sources.tables import ParquetSource, ParquetStore, files_state, folder_entries

BOOKINGS = "labor_bookings"


def recent_bookings(spark: SparkSession, source: ParquetSource, folder: str,
                    days: int = process.LOOKBACK_DAYS) -> DataFrame:
    """Usable bookings of the weeks that the last ``days`` days touch, from the copy below ``folder``.

    Makes the copy first if there is none of the present booking files.  A copy that was
    stopped lacks its success mark and is written again.
    """
    copy = f"{folder}/state={files_state(spark, source.location(BOOKINGS))}"
    usable = process.usable_bookings(source.table(BOOKINGS)).select(*PROCESS_COLUMNS)
    if "_SUCCESS" not in folder_entries(spark, copy):
        store_weeks(usable, copy, F.to_date("end_date"))
    recent = stored_bookings(spark, copy, days)
    return usable if recent is None else recent  # without any usable booking there are no days


def process_days_refresh(spark: SparkSession, source: ParquetSource, store: ParquetStore,
                         days: int = process.LOOKBACK_DAYS) -> None:
    """Replace ``process_days``, reading only the bookings of its window."""
    recent = recent_bookings(spark, source, store.path("booking_days"), days)
    store.write(process.process_days(recent, source.table("routing_steps"), days), "process_days")
