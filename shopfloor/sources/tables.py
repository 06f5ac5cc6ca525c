"""Table sources and stores in Parquet folders.

A *source* hands out input tables by name with their declared schema; a *store*
replaces output tables by name.  :mod:`shopfloor.sources.database` has their
counterparts for relational databases.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shopfloor.session import scratch_path
from shopfloor.sources.schemas import SCHEMAS


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip white space around every column name (exported headers are often padded)."""
    return df.toDF(*[name.strip() for name in df.columns])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared working folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _storage(spark: SparkSession, path: str):
    """A Hadoop path and the file system it lies in, which may be any storage Spark can reach."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_entries(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    folder, storage = _storage(spark, path)
    return [status.getPath().getName() for status in storage.listStatus(folder)] if storage.exists(folder) else []


def newest_complete(spark: SparkSession, folder: str, key: str, before: int | None = None) -> int | None:
    """The highest ``<key>=<number>`` below ``folder`` (and ``before``) whose write was completed.

    A write that was stopped has no success mark.
    """
    numbers = sorted((int(name.split("=", 1)[1]) for name in folder_entries(spark, folder)
                      if name.startswith(f"{key}=")), reverse=True)
    return next((n for n in numbers if (before is None or n < before)
                 and "_SUCCESS" in folder_entries(spark, f"{folder}/{key}={n}")), None)


def files_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files at ``path``, which is another one once they change."""
    location, storage = _storage(spark, path)
    files, found = storage.listFiles(location, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:20]


def _parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names of a Parquet file, or of the first file in a folder with the keys it is partitioned by.

    Reads one footer, which takes far less time than letting Spark infer the schema.
    """
    keys = []
    while path.rpartition("/")[2] not in (entries := [e for e in folder_entries(spark, path) if e[0] not in "_."]):
        if not entries:
            raise FileNotFoundError(f"no Parquet files in {path}")
        path = f"{path}/{entries[0]}"
        if "=" in entries[0]:
            keys.append(entries[0].partition("=")[0])
    parquet = spark._jvm.org.apache.parquet.hadoop
    file = parquet.util.HadoopInputFile.fromPath(_storage(spark, path)[0], spark._jsc.hadoopConfiguration())
    reader = parquet.ParquetFileReader.open(file)
    try:
        return [field.getName() for field in reader.getFileMetaData().getSchema().getFields()] + keys
    finally:
        reader.close()


#: The file that names the folder with a stored table's current rows.
CURRENT = "_current"


def current_folder(spark: SparkSession, table: str) -> str | None:
    """The folder with the current rows of a table written by :class:`ParquetStore`; None if there is no such table."""
    if CURRENT not in folder_entries(spark, table):
        return None
    path, storage = _storage(spark, f"{table}/{CURRENT}")
    java = spark._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(storage.open(path)))
    try:
        return f"{table}/{reader.readLine()}"
    finally:
        reader.close()


def _point_to(spark: SparkSession, table: str, folder: str) -> None:
    """Make ``folder`` the current one of a table in a single step: readers see the old rows or the new ones."""
    fs = spark._jvm.org.apache.hadoop.fs
    draft, storage = _storage(spark, f"{table}/_next")
    out = storage.create(draft, True)
    out.write(folder.encode())
    out.close()
    rename = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = fs.FileContext.getFileContext(draft.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(draft, fs.Path(f"{table}/{CURRENT}"), options)


def _parquet_location(spark: SparkSession, root: str, name: str) -> str:
    """``<root>/<name>.parquet`` (a file or folder), else what a store wrote to the folder ``<root>/<name>``."""
    root = root.rstrip("/")
    if name in folder_entries(spark, root):
        return current_folder(spark, f"{root}/{name}") or f"{root}/{name}"
    return f"{root}/{name}.parquet"


@dataclass
class ParquetSource:
    """Reads ``<root>/<name>.parquet`` with the declared schema.

    A table stored as a folder partitioned by ``period_key`` is read the same way;
    the declared schema keeps the key as text, and filters on it prune partitions.
    """

    spark: SparkSession
    root: str
    locations: dict[str, str] = field(default_factory=dict)

    def location(self, name: str) -> str:
        return self.locations.get(name) or _parquet_location(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        path = self.location(name)
        schema = SCHEMAS.get(name)
        if schema is None:
            return self.spark.read.parquet(path)
        # Exported headers are often padded with white space.
        headers = {column.strip(): column for column in _parquet_columns(self.spark, path)}
        missing = [column for column in schema.fieldNames() if column not in headers]
        if missing:
            raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
        as_stored = StructType([StructField(headers[f.name], f.dataType, f.nullable) for f in schema.fields])
        return self.spark.read.schema(as_stored).parquet(path).select(*[F.col(f"`{c}`") for c in as_stored.names]).toDF(*schema.names)


@dataclass
class ParquetStore:
    """Replaces output tables, each in a folder ``<root>/<name>`` of its own.

    Two folders below it take turns, and a small file names the one that holds the current rows.  It is
    switched after everything is written, so a write that fails or is stopped leaves the old table as it was,
    and a reader that started on the old rows can finish until the table is written once more.
    """

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def replace(self, tables: dict[str, DataFrame], partition_by: list[str] | None = None) -> None:
        """Write all tables, then switch to them."""
        written = {}
        for name, df in tables.items():
            current = current_folder(df.sparkSession, self.path(name)) or ""
            written[name] = "rows-b" if current.endswith("/rows-a") else "rows-a"
            df.write.mode("overwrite").partitionBy(*partition_by or ()).parquet(f"{self.path(name)}/{written[name]}")
        for name, folder in written.items():
            _point_to(tables[name].sparkSession, self.path(name), folder)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        self.replace({name: df}, partition_by)
        return self.path(name)

    def read(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
        """The current rows; a ``schema`` keeps the types of partition keys."""
        folder = current_folder(spark, self.path(name))
        if folder is None:
            raise FileNotFoundError(f"there is no table {self.path(name)}")
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(folder)
