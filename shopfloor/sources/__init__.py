"""Readers and writers: declared schemas, Parquet and JDBC tables."""

from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.database import JdbcSource, JdbcStore
from shopfloor.sources.tables import ParquetSource, ParquetStore

__all__ = ["SCHEMAS", "ParquetSource", "ParquetStore", "JdbcSource", "JdbcStore"]
