"""Price counts stored per purchase period, so that a daily cost refresh reads only what changed.

Past periods hardly ever change, yet the material cost looks at five of them.  How often each
price occurs is therefore stored for every period under a name made of the period and the state
of its files.  A period that is new or was written again has no counts under its present name
and is counted; all others are added up from what is stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.sequence import select_period_keys
from shopfloor.plans import purchasing
from shopfloor.sources.tables import ParquetSource, ParquetStore, files_state, folder_entries

HISTORY = "purchase_history"


def newest_periods(spark: SparkSession, source: ParquetSource, periods: int) -> dict[str, str]:
    """The newest period keys of the purchase history, each with the state of the files that hold it.

    In a table stored by ``period_key`` the folders tell both.  Otherwise the keys are looked up
    in the rows, and any change of the table's files changes the state of every period.
    """
    location = source.location(HISTORY)
    folders = {entry.partition("=")[2]: f"{location}/{entry}" for entry in folder_entries(spark, location)
               if entry.startswith("period_key=")}
    if not folders:
        state = files_state(spark, location)
        return {key: state for key in select_period_keys(source.table(HISTORY), periods)}
    filled = [(key,) for key, folder in folders.items() if folder_entries(spark, folder)]
    keys = select_period_keys(spark.createDataFrame(filled, "period_key string"), periods)
    return {key: files_state(spark, folders[key]) for key in keys}


def _stored_counts(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where the counts of each period and state lie; what a stopped run left behind does not count."""
    found = {}
    for run in folder_entries(spark, folder):
        entries = folder_entries(spark, f"{folder}/{run}")
        if "_SUCCESS" in entries:
            found |= {e.partition("=")[2]: f"{folder}/{run}/{e}" for e in entries if e.startswith("version=")}
    return found


def refresh_price_counts(spark: SparkSession, source: ParquetSource, folder: str,
                         periods: int = purchasing.COST_PERIODS) -> tuple[DataFrame, list[str]]:
    """Price counts of the newest ``periods`` periods, and the keys of those that had to be counted now.

    Counts are only ever added to ``folder``, in a new folder for each run that counts
    something, so runs may be stopped, repeated or overlap.
    """
    purchases = source.table(HISTORY)
    versions = {key: f"{key}-{state}" for key, state in newest_periods(spark, source, periods).items()}
    stored = _stored_counts(spark, folder)
    missing = [key for key, version in versions.items() if version not in stored]
    counts = purchasing.period_price_counts(purchases, missing)
    if missing:
        version = F.create_map(*[F.lit(text) for key in missing for text in (key, versions[key])])
        (counts.withColumn("version", version[F.col("period_key")])
               .write.partitionBy("version").parquet(f"{folder}/run-{uuid.uuid4().hex[:12]}"))
        stored = _stored_counts(spark, folder)
    # A period without any price has no folder.
    paths = [stored[version] for version in versions.values() if version in stored]
    return (spark.read.schema(counts.schema).parquet(*paths) if paths else counts), missing


def material_cost_refresh(spark: SparkSession, source: ParquetSource, store: ParquetStore) -> list[str]:
    """Replace ``material_cost``, reading only purchases of new or changed periods; returns those periods."""
    counts, counted = refresh_price_counts(spark, source, store.path("price_counts"))
    store.write(purchasing.material_cost_from_counts(counts, source.table("frame_parts"), source.table("excluded_parts"),
                                                     source.table("cost_overrides")), "material_cost")
    return counted
