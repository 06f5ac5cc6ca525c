"""Command line for the refresh jobs, for a scheduler to call.

    python -m shopfloor.jobs daily --source /data/shop --warehouse /data/out
    python -m shopfloor.jobs full --source /data/shop --warehouse /data/out

``--source`` is a folder of Parquet tables; with ``--jdbc`` the inputs are read
from the database named by ``spark.shopfloor.jdbc.url`` instead.  Parquet
outputs go below ``--warehouse``; with ``--jdbc`` the daily and outside-cost
jobs write database tables.  Prints one line per table written.
"""

from __future__ import annotations

import argparse
import sys

from shopfloor.jobs import refresh
from shopfloor.session import create_session
from shopfloor.sources.database import JdbcSource, JdbcStore, jdbc_settings
from shopfloor.sources.tables import ParquetSource, ParquetStore

JOBS = {
    "labor": refresh.labor_hours_refresh,
    "outside": refresh.outside_cost_refresh,
    "purchasing": refresh.purchasing_refresh,
    "daily": refresh.daily_refresh,
    "full": refresh.full_refresh,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopfloor.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", help="folder of Parquet input tables")
    parser.add_argument("--warehouse", help="folder for Parquet output tables")
    parser.add_argument("--jdbc", action="store_true", help="read inputs from and write outputs to the database")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = create_session(args.master, app_name=f"shopfloor-{args.job}")
    if args.jdbc:
        url, props = jdbc_settings(spark)
        source, store = JdbcSource(spark, url, props), JdbcStore(url, props)
    else:
        if not args.source or not args.warehouse:
            parser.error("--source and --warehouse are required without --jdbc")
        source, store = ParquetSource(spark, args.source), ParquetStore(args.warehouse)
    for row in JOBS[args.job](spark, source, store).collect():
        print(f"{row.table_name}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
