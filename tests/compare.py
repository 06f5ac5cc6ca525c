"""Row-set comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb

TABLES = ["labor_bookings", "routing_steps", "planned_work_centers", "burden_rates", "outside_orders", "fiscal_calendar",
          "purchase_history", "vendor_history", "work_orders", "frame_parts", "excluded_parts", "cost_overrides"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4) if math.isfinite(v) else v))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-9,
                     label: str = "") -> None:
    """Same multiset of rows, floats compared with a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{label}: {len(bad)} rows differ, e.g. {bad[:3]}"
