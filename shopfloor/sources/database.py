"""Relational databases as table source and store, over JDBC."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopfloor.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class DatabaseTable:
    """A table's name in a database and the names of its columns there, by our names; both are used exactly as written."""

    name: str
    columns: dict[str, str]


class _Database:
    url: str
    properties: dict[str, str]
    names: dict[str, DatabaseTable]

    @property
    def _kind(self) -> str:
        kind = self.url.split(":")[1]
        return "mysql" if kind == "mariadb" else kind

    def _quoted(self, name: str) -> str:
        quote = "`" if self._kind == "mysql" else '"'
        return quote + name.replace(quote, 2 * quote) + quote

    def _table_name(self, name: str, suffix: str = "") -> str:
        """A table as SQL names it: quoted if its exact name was given."""
        return self._quoted(self.names[name].name + suffix) if name in self.names else name + suffix


#: Columns by which large tables are split for reading, best first.
SPLIT_KEYS = ["row_seq", "po_number", "work_order", "material"]


@dataclass
class JdbcSource(_Database):
    """Reads whole database tables.

    Tables with more than ``rows_per_read`` rows are read over several connections.  Each takes a range
    of a key column, and the ranges hold equally many rows: their bounds are quantiles that the database returns
    (rows with equal keys stay together).
    ``names`` maps tables to databases that name them and their columns differently.
    """

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    names: dict[str, DatabaseTable] = field(default_factory=dict)
    rows_per_read: int = 1_000_000
    splits: dict[str, tuple[str, int]] = field(default_factory=dict)

    def _read_properties(self) -> dict[str, str]:
        # Spark's Derby tables hold text as CLOB, which cannot be compared in a WHERE clause,
        # so filters run in Spark instead of being pushed into the query.
        return {"pushDownPredicate": "false", **self.properties} if self._kind == "derby" else self.properties

    def _rows(self, query: str) -> list:
        return self.spark.read.jdbc(self.url, f"({query}) q", properties=self._read_properties()).collect()

    def partitioned_by(self, name: str, column: str, partitions: int) -> "JdbcSource":
        """Read ``name`` in ``partitions`` ranges of ``column``, however many rows it has."""
        self.splits[name] = column, partitions
        return self

    def _ranges(self, table: str, column: str, is_text: bool, partitions: int | None) -> list[str]:
        """Conditions of which every row meets exactly one; none if one connection is enough."""
        rows = int(self._rows(f"SELECT COUNT(*) AS n FROM {table}")[0][0])
        if partitions is None:
            partitions = -(-rows // self.rows_per_read)
        if partitions < 2 or not rows:
            return []
        key = f"CAST({column} AS VARCHAR(1000))" if is_text and self._kind == "derby" else column
        keys = f"SELECT {key} AS k FROM {table} WHERE {column} IS NOT NULL"
        # Derby numbers rows in the order of a subquery; other databases take the order in the window.
        numbered = (f"SELECT k, ROW_NUMBER() OVER () AS r FROM ({keys} ORDER BY 1) s" if self._kind == "derby"
                    else f"SELECT k, ROW_NUMBER() OVER (ORDER BY k) AS r FROM ({keys}) s")
        remainder = f"r % {-(-rows // partitions)}" if self._kind == "sqlserver" else f"MOD(r, {-(-rows // partitions)})"
        found = self._rows(f"SELECT k, r FROM ({numbered}) n WHERE {remainder} = 0")
        # The order of the database counts, which may differ from ours for text.
        bounds = list(dict.fromkeys(row[0] for row in sorted(found, key=lambda row: row[1])))
        if not bounds:
            return []
        escaped = lambda text: text.replace("\\", "\\\\") if self._kind == "mysql" else text
        literal = [f"'{escaped(b).replace(chr(39), 2 * chr(39))}'" if is_text else str(b) for b in bounds]
        return [f"{key} < {literal[0]} OR {column} IS NULL",
                *(f"{key} >= {low} AND {key} < {high}" for low, high in zip(literal, literal[1:])),
                f"{key} >= {literal[-1]}"]

    def table(self, name: str) -> DataFrame:
        """A table with our column names; of a mapped table, the columns that the map holds."""
        table, props = self._table_name(name), self._read_properties()
        df = self.spark.read.jdbc(self.url, table, properties=props)
        stored = self.names[name].columns if name in self.names else {c.strip().lower(): c for c in df.columns}
        key, partitions = self.splits.get(name) or (next((k for k in SPLIT_KEYS if k in stored), None), None)
        if key:
            is_text = isinstance(df.schema[stored[key]].dataType, StringType)
            if ranges := self._ranges(table, self._quoted(stored[key]), is_text, partitions):
                df = self.spark.read.jdbc(self.url, table, predicates=ranges, properties=props)
        df = df.select(*[F.col(self._column(c)).alias(ours) for ours, c in stored.items()])
        schema = SCHEMAS.get(name)
        if schema is None:
            return df
        fields = [f for f in schema.fields if f.name in stored or name not in self.names]
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])

    @staticmethod
    def _column(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"


@dataclass
class JdbcStore(_Database):
    """Replaces database tables.

    Rows are written to a new table beside the old one, which takes its place in one transaction (one statement
    in MySQL) once all are there.  A write that fails or is stopped leaves the old table as it was.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    names: dict[str, DatabaseTable] = field(default_factory=dict)

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Write all tables, then let them take the place of the old ones together."""
        for name, df in tables.items():
            if name in self.names:
                df = df.select(*[F.col(ours).alias(theirs) for ours, theirs in self.names[name].columns.items()])
            df.write.mode("overwrite").jdbc(self.url, self._table_name(name, "_new"), properties=self.properties)
        if tables:
            self._swap(next(iter(tables.values())).sparkSession, list(tables))

    def write(self, df: DataFrame, name: str) -> str:
        self.replace({name: df})
        return name

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        df = spark.read.jdbc(self.url, self._table_name(name), properties=self.properties)
        if name in self.names:
            return df.toDF(*self.names[name].columns)
        return df.toDF(*[c.lower() for c in df.columns])

    def _swap(self, spark: SparkSession, names: list[str]) -> None:
        settings = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            settings.setProperty(key, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(self.url, settings)
        try:
            statement = connection.createStatement()
            old = [name for name in names if self._exists(statement, self._table_name(name))]
            if self._kind == "mysql":
                # Renaming several tables is one atomic statement; what an earlier run left behind goes first.
                for name in old:
                    statement.execute(f"DROP TABLE IF EXISTS {self._table_name(name, '_old')}")
                moves = [f"{self._table_name(n)} TO {self._table_name(n, '_old')}" for n in old]
                moves += [f"{self._table_name(n, '_new')} TO {self._table_name(n)}" for n in names]
                statement.execute(f"RENAME TABLE {', '.join(moves)}")
                for name in old:
                    statement.execute(f"DROP TABLE {self._table_name(name, '_old')}")
                return
            connection.setAutoCommit(False)
            try:
                for name in old:
                    statement.execute(f"DROP TABLE {self._table_name(name)}")
                rename = "RENAME TABLE {} TO {}" if self._kind == "derby" else "ALTER TABLE {} RENAME TO {}"
                for name in names:
                    statement.execute(rename.format(self._table_name(name, "_new"), self._table_name(name)))
                connection.commit()
            except Exception:
                connection.rollback()
                raise
        finally:
            connection.close()

    @staticmethod
    def _exists(statement, table: str) -> bool:
        try:
            statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
            return True
        except Exception:  # databases report a missing table in different ways
            return False


JDBC_URL_CONF = "spark.shopfloor.jdbc.url"
JDBC_PREFIX = "spark.shopfloor.jdbc."


def jdbc_settings(spark: SparkSession, database: str = "shopfloor") -> tuple[str, dict[str, str]]:
    """JDBC url and connection properties from the session configuration.

    ``spark.shopfloor.jdbc.url`` names the database; every other
    ``spark.shopfloor.jdbc.<key>`` becomes a connection property (user, password,
    driver, TLS options such as ``sslmode`` or ``trustStore``).  A local-mode
    session without a url uses an in-memory Derby database inside the JVM.
    """
    url = spark.conf.get(JDBC_URL_CONF, None)
    props: dict[str, str] = {}
    for key, value in spark.sparkContext.getConf().getAll():
        if key.startswith(JDBC_PREFIX) and key != JDBC_URL_CONF:
            props[key[len(JDBC_PREFIX):]] = value
    if not url:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {JDBC_URL_CONF} to the database the jobs use")
        url = f"jdbc:derby:memory:{database};create=true"
        props.setdefault("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver")
    return url, props
