"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is plain SQL (DuckDB dialect) over the input
tables registered as views under their table names.  The test suite runs it
beside the Spark plan and compares the rows.
"""

from __future__ import annotations

from importlib import resources


# Queries that end with the same rows as another query share its SQL.
SAME_RESULT = {
    "material_cost_refresh": "material_cost",
    "work_center_load_stream": "work_center_load",
    "work_center_load_database_copy": "work_center_load",
    "process_days_stream": "process_days",
}


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("shopfloor.plans").joinpath("sql")
    own = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(own + list(SAME_RESULT))


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    source = SAME_RESULT.get(name, name)
    return resources.files("shopfloor.plans").joinpath("sql", f"{source}.sql").read_text()
