"""Structured Streaming versions of the labor, outside-order and vendor jobs.

Every job keeps its progress in a checkpoint folder, so a restart resumes where
the last committed micro-batch ended: no booking is counted twice or skipped.
Results are published from ``foreachBatch`` with idempotent writes (a replayed
batch overwrites what it wrote before), and nothing is dropped for lateness:
late bookings simply update the aggregates they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopfloor.functions.periods import is_period_key
from shopfloor.operators.sequence import with_period_order
from shopfloor.plans import labor as labor_plans
from shopfloor.plans import load, process
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import ParquetStore, folder_entries, newest_complete
from shopfloor.streaming.step_days import StepDaysTable


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files with its declared schema.

    ``path`` may be a folder that files keep arriving in, or a single file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, file = path.rpartition("/")
    if folder_entries(spark, path) == [file]:  # a file lists itself
        reader = reader.option("pathGlobFilter", file)
        path = folder
    return reader.parquet(path)


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``).

    New checkpoints keep their state in RocksDB, on disk, so that it may outgrow the
    executors' memory.
    """
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE_CONF, before)
    query.awaitTermination()


def work_center_load_stream(spark: SparkSession, bookings: DataFrame, rates: DataFrame,
                            output: str, checkpoint: str) -> DataFrame:
    """Keep the monthly work-center load current while bookings arrive.

    The stateful aggregate holds one exact sum per (period text, work center),
    a table bounded by periods times work centers; after each batch the periods
    are parsed and the whole load table is rebuilt from it and replaces the
    result.
    """
    sums, store = load.booked_by_period(bookings, "hours_worked"), ParquetStore(output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        monthly = load.monthly_from_periods(batch)
        store.write(load.load_from_monthly(monthly, rates), "work_center_load")

    _run(spark, sums.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return store.read(spark, "work_center_load")


def order_hours_stream(spark: SparkSession, bookings: DataFrame, rates: DataFrame,
                       output: str, checkpoint: str, compact_every: int = 50) -> DataFrame:
    """Running booked hours per (material, work order), overhead activities excluded.

    Only groups changed by a batch are emitted (update mode) and written to a
    change log keyed by batch id; the current table is the newest version of
    each key in that log.  After every ``compact_every`` batches the current table is
    stored, and changes up to then are not read again.
    """
    cleaned = labor_plans.cleaned_bookings(bookings, rates)
    totals = (cleaned.filter(F.col("material").isNotNull() & F.col("work_order").isNotNull())
              .groupBy("material", "work_order")
              .agg(F.count(F.lit(1)).alias("bookings"),
                   F.coalesce(F.sum("hours_worked"), F.lit(0.0)).alias("hours"),
                   F.max("row_seq").alias("last_row_seq")))
    root = output.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            current_order_hours(spark, root).write.mode("overwrite").parquet(
                f"{root}/compacted/batch_id={batch_id}")

    _run(spark, totals.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return current_order_hours(spark, output)


def order_hours_log(spark: SparkSession, output: str) -> DataFrame:
    """The newest compacted table and the changes since, each row with its ``batch_id``."""
    root = output.rstrip("/")
    compacted = newest_complete(spark, f"{root}/compacted", "batch_id")
    changes = spark.read.parquet(f"{root}/changes")
    if compacted is None:
        return changes
    table = spark.read.parquet(f"{root}/compacted/batch_id={compacted}").withColumn("batch_id", F.lit(compacted))
    return changes.filter(F.col("batch_id") > compacted).unionByName(table)


def current_order_hours(spark: SparkSession, output: str) -> DataFrame:
    """The latest totals per (material, work order)."""
    log = order_hours_log(spark, output)
    latest = F.max_by(F.struct("bookings", "hours", "last_row_seq"), F.col("batch_id")).alias("_row")
    return (log.groupBy("material", "work_order").agg(latest)
               .select("material", "work_order", "_row.bookings", "_row.hours", "_row.last_row_seq"))


def outside_lines_dedup_stream(spark: SparkSession, lines: DataFrame, output: str,
                               checkpoint: str) -> DataFrame:
    """Append each distinct outside-order line once, however far apart its copies arrive.

    The seen lines live in the streaming state store (kept without a watermark,
    since a copy may arrive at any time); the Parquet sink commits each batch
    exactly once.
    """
    distinct = lines.dropDuplicates()
    _run(spark, distinct.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
    return spark.read.schema(SCHEMAS["outside_orders"]).parquet(output)


def process_days_stream(spark: SparkSession, bookings: DataFrame, routing: DataFrame,
                        output: str, checkpoint: str, days: int = process.LOOKBACK_DAYS) -> DataFrame:
    """Process and wait days per routing step, kept current as bookings arrive.

    The trailing window is measured back from the latest end date seen so far, so a booking
    that moves it changes earlier results, and a late one inside it still counts.  Each batch
    recomputes only the orders that it or the moved window changes (:class:`StepDaysTable`).
    """
    table, results = StepDaysTable(spark, output, days), ParquetStore(output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)
        results.write(process.process_days_from_averages(table.averages(), routing), "process_days")

    _run(spark, process.usable_bookings(bookings).writeStream.outputMode("append").foreachBatch(publish), checkpoint)
    return results.read(spark, "process_days")


VENDOR_COLUMNS = ["material", "period_key", "vendor", "row_seq"]


class LastVendorTable:
    """A last-vendor table keyed by material, maintained by merging arriving vendor rows.

    Each merge writes a new version of the table under ``root`` and later reads
    use the newest version, so a stopped merge leaves the previous version
    intact and merging the same rows twice changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = newest_complete(spark, self.root, "version")

    def current(self) -> DataFrame:
        """The newest version of the table (empty before the first merge)."""
        if self.version is None:
            schema = StructType([SCHEMAS["vendor_history"][c] for c in VENDOR_COLUMNS])
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/version={self.version}").select(*VENDOR_COLUMNS)

    def merge(self, arriving: DataFrame) -> DataFrame:
        """Merge rows into the table: a material's row is replaced by a newer one."""
        rows = arriving.filter(is_period_key("period_key")).select(*VENDOR_COLUMNS)
        both = self.current().unionByName(rows)
        ordered = with_period_order(both)
        newest_first = F.struct(F.negative("year"), F.negative("period"), F.col("row_seq"))
        merged = (ordered.groupBy("material")
                         .agg(F.min_by(F.struct("period_key", "vendor", "row_seq"), newest_first).alias("_r"))
                         .select("material", "_r.period_key", "_r.vendor", "_r.row_seq"))
        version = (self.version or 0) + 1
        merged.write.mode("overwrite").parquet(f"{self.root}/version={version}")
        self.version = version
        return self.current()
