"""Refresh jobs: outputs replace only themselves, reruns are stable, databases round-trip."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from shopfloor.jobs import refresh
from shopfloor.operators.relational import join_one_to_one
from shopfloor.plans import labor, purchasing
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.database import JdbcSource, JdbcStore, jdbc_settings
from shopfloor.sources.tables import ParquetSource, ParquetStore
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def odd(spark):
    return ParquetSource(spark, data_dir("odd"))


def test_labor_hours_refresh_writes_both_tables_and_reruns(spark, odd, scratch):
    store = ParquetStore(scratch)
    first = {r.table_name: r.row_count for r in refresh.labor_hours_refresh(spark, odd, store).collect()}
    again = {r.table_name: r.row_count for r in refresh.labor_hours_refresh(spark, odd, store).collect()}
    assert first == again
    trends = labor.work_order_trends(odd.table("labor_bookings"), odd.table("burden_rates"))
    assert first["work_order_trends"] == trends.count()
    assert_same_rows(rows(store.read(spark, "work_order_trends")), rows(trends))


def test_purchasing_refresh_fails_on_unreadable_price_and_writes_nothing(spark, odd, scratch):
    class Corrupted:
        def table(self, name):
            df = odd.table(name)
            if name == "purchase_history":
                # Made-up malformed price text for the test.
                bad = df.limit(1).withColumn("price_text", F.lit("$12.3.4"))
                return df.unionByName(bad)
            return df

    store = ParquetStore(scratch)
    with pytest.raises(ValueError, match="unreadable price"):
        refresh.purchasing_refresh(spark, Corrupted(), store)
    with pytest.raises(Exception):
        store.read(spark, "purchase_price_trend").count()


def test_price_text_rejects_lists_malformed_text(spark):
    # Made-up price texts for the test: two valid, two malformed, one missing.
    df = spark.createDataFrame(
        [(1, "012023", "M1", "$1,234.50"), (2, "012023", "M1", "-$12.50"), (3, "012023", "M1", "12,3.4.5"),
         (4, "012023", "M1", "$ten"), (5, "012023", "M1", None)],
        "row_seq long, period_key string, material string, price_text string")
    assert [r.row_seq for r in purchasing.price_text_rejects(df).collect()] == [3, 4]


def test_each_output_replaces_only_itself(spark, odd, scratch):
    store = ParquetStore(scratch)
    refresh.labor_hours_refresh(spark, odd, store)
    refresh.purchasing_refresh(spark, odd, store)
    assert store.read(spark, "work_order_trends").count() > 0
    assert store.read(spark, "last_vendor").count() > 0


def test_retry_runs_a_failed_task_once_more():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("first attempt fails")

    refresh.with_retry(flaky, retries=1)
    assert len(calls) == 2
    with pytest.raises(RuntimeError):
        refresh.with_retry(lambda: (_ for _ in ()).throw(RuntimeError("always")), retries=1)


def test_period_store_round_trips_and_keeps_leading_zero(spark, odd, scratch):
    report = refresh.store_period_tables(spark, odd, scratch)
    names = [r.table_name for r in report.collect()]
    assert any(n.startswith("purchase_history/0") for n in names)
    back = ParquetSource(spark, scratch).table("purchase_history")
    assert_same_rows(rows(back), rows(odd.table("purchase_history")), rel=0, abs_=0)
    keys = purchasing.select_period_keys(back, 5)
    assert all(len(k) == 6 for k in keys)


@pytest.fixture
def database(spark):
    url, props = jdbc_settings(spark, database=f"t{uuid.uuid4().hex[:8]}")
    return url, props


@pytest.mark.parametrize("name, key", [("labor_bookings", "row_seq"), ("outside_orders", "po_number"), ("routing_steps", "material")])
def test_split_read_returns_every_row_once_in_even_parts(spark, odd, database, name, key):
    JdbcStore(*database).write(odd.table(name), name)
    df = JdbcSource(spark, *database).partitioned_by(name, key, 4).table(name)
    sizes = df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert 3 <= len(sizes) <= 4 and sizes.max() < 0.5 * sizes.sum()
    assert_same_rows(rows(df), rows(odd.table(name)), rel=0, abs_=0)


def test_split_read_of_odd_keys(spark, database):
    # Made-up keys: quotes, a missing one, one that most rows have.
    keys = ["it's", 'say "x"', "", None, "ä", "Z", "z", "\\"] + ["hot"] * 30
    frame = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "material string, n int")
    JdbcStore(*database).write(frame, "keys")
    got = JdbcSource(spark, *database, rows_per_read=5).table("keys")
    assert got.rdd.getNumPartitions() == 3
    assert_same_rows(rows(got), rows(frame))


def failing(df):
    """The same rows, but reading the last of them fails, as if the run was stopped."""
    broken = F.when(F.monotonically_increasing_id() < 0, 1).otherwise(F.raise_error(F.lit("stopped")).cast("int"))
    return df.unionByName(df.withColumn(df.columns[0], broken))


def test_stopped_write_leaves_all_old_tables(spark, database, scratch):
    old, new = spark.range(100).toDF("n"), spark.range(7).toDF("n")
    for store in (ParquetStore(scratch), JdbcStore(*database)):
        store.replace({"costs": old, "loads": old})
        with pytest.raises(Exception, match="stopped"):
            store.replace({"costs": new, "loads": failing(new.select(F.col("n").cast("int")))})
        assert [store.read(spark, t).count() for t in ("costs", "loads")] == [100, 100]
        reader = store.read(spark, "costs")
        store.replace({"costs": new, "vendors": new})
        assert [store.read(spark, t).count() for t in ("costs", "loads", "vendors")] == [7, 100, 7]
        if isinstance(store, ParquetStore):
            assert reader.count() == 100  # who started on the old rows can finish


def test_a_table_can_be_computed_from_itself(spark, database, scratch):
    for store in (ParquetStore(scratch), JdbcStore(*database)):
        store.write(spark.range(5).toDF("n"), "numbers")
        for _ in range(2):
            store.write(store.read(spark, "numbers").selectExpr("n + 1 AS n"), "numbers")
        assert sorted(rows(store.read(spark, "numbers"))) == [(n,) for n in range(2, 7)]


def test_one_to_one_join_fails_if_a_key_repeats_on_either_side(spark):
    single = spark.createDataFrame([("1", 1), ("2", 2), (None, 3)], "work_order string, a int")
    other = single.withColumnRenamed("a", "b").filter("b != 2")
    join = lambda a, b: rows(join_one_to_one(a, b, "work_order", ("hours", "periods")))
    assert sorted(join(single, other), key=str) == [("1", 1, 1), ("2", 2, None), (None, 3, 3)]
    for repeated in ("1", None):
        extra = spark.createDataFrame([(repeated, 9)], "work_order string, x int")
        with pytest.raises(Exception, match="hours: more than one row for work_order"):
            join(single.union(extra), other)
        with pytest.raises(Exception, match="periods: more than one row for work_order"):
            join(single, other.union(extra))


def test_labor_refresh_replaces_nothing_if_an_order_repeats(spark, odd, scratch, monkeypatch):
    store = ParquetStore(scratch)
    before = {r.table_name: r.row_count for r in refresh.labor_hours_refresh(spark, odd, store).collect()}
    for side in ("order_periods", "order_hours"):
        once = getattr(labor, side)
        with monkeypatch.context() as patch:
            patch.setattr(labor, side, lambda groups: once(groups).union(once(groups)))
            with pytest.raises(Exception, match="more than one row for work_order"):
                refresh.labor_hours_refresh(spark, odd, store)
        assert {name: store.read(spark, name).count() for name in before} == before


def test_database_round_trip_keeps_null_text_and_repeats(spark, odd):
    url, props = jdbc_settings(spark, database=f"t{uuid.uuid4().hex[:8]}")
    store = JdbcStore(url, props)
    store.write(odd.table("outside_orders"), "outside_orders")
    back = JdbcSource(spark, url, props).table("outside_orders")
    assert back.filter(F.col("vendor").isNull() | F.col("operation").isNull()).count() > 0
    assert_same_rows(rows(back), rows(odd.table("outside_orders")), rel=0, abs_=0)


def test_command_line_runs_a_job(spark, scratch, capsys):
    from shopfloor.jobs.__main__ import main

    assert main(["labor", "--source", data_dir("odd"), "--warehouse", scratch]) == 0
    lines = capsys.readouterr().out.strip().split("\n")
    assert {line.split("\t")[0] for line in lines} == {"work_order_trends", "planned_hours"}


def test_snapshot_copies_growing_tables_over_several_connections(spark, odd, scratch):
    url, props = jdbc_settings(spark, database=f"snap_{uuid.uuid4().hex[:8]}")
    for name in SCHEMAS:
        JdbcStore(url, props).write(odd.table(name), name)
    source = JdbcSource(spark, url, props, rows_per_read=200)
    for name in ("labor_bookings", "purchase_history", "outside_orders", "work_orders", "routing_steps", "planned_work_centers"):
        assert source.table(name).rdd.getNumPartitions() > 1
    first = rows(refresh.source_snapshot(spark, source, f"{scratch}/snapshot"))
    assert first == rows(refresh.source_snapshot(spark, source, f"{scratch}/snapshot"))
    assert {r[0]: r[2] for r in first} == {name: len(schema) for name, schema in SCHEMAS.items()}
    copy = ParquetSource(spark, f"{scratch}/snapshot")
    for name in SCHEMAS:
        assert copy.table(name).exceptAll(odd.table(name)).count() == 0 == odd.table(name).exceptAll(copy.table(name)).count()


def test_snapshot_keeps_what_is_stored_if_a_column_is_missing(spark, odd, scratch):
    odd.table("fiscal_calendar").write.parquet(f"{scratch}/fiscal_calendar")
    with pytest.raises(Exception):
        refresh.source_snapshot(spark, ParquetSource(spark, scratch), scratch)
    assert ParquetSource(spark, scratch).table("fiscal_calendar").count() == odd.table("fiscal_calendar").count()
