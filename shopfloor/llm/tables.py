"""Reading inputs and storing intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    The copy cuts the lineage: a lost executor costs a reread, not a rerun of
    everything before it.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


#: Keys that more than one in this many rows have are common; so there are fewer than this many of them.
COMMON_SHARE = 1000


def join_common_keys(rows: DataFrame, table: DataFrame, key: str, rows_per_key: str, total: int | None = None) -> DataFrame:
    """Left join of ``rows`` with a table that has one row per key and says in ``rows_per_key`` how many rows have it.

    ``total`` is the number of rows, which are counted if it is not given.

    Common keys are joined by broadcast, so that no task gets all rows of one; all others by shuffle.
    """
    common = F.col(rows_per_key) * COMMON_SHARE > (rows.count() if total is None else total)
    few = F.broadcast(table.filter(common))  # fewer than COMMON_SHARE rows
    rest = rows.join(F.broadcast(few.select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(table.filter(~common), key, "left"))
