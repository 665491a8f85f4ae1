"""Runs that stop midway: stored results stay readable, and a rerun gives the uninterrupted result.

The orders and lines are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retail_kpis.model import RAW_SCHEMAS
from retail_kpis.operators.ordering import dense_row_number
from retail_kpis.sources import load, partitions, versions
from retail_kpis.streaming import jobs as streams
from retail_kpis.streaming import state


def _order(spark, order_id, day, updated):
    at = dt.datetime.fromisoformat(updated).replace(tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(order_id, 7, 1, 1, dt.date.fromisoformat(day), "completed", "store", at)],
                                 RAW_SCHEMAS["sales_orders"])


def _line(spark, line_id, order_id, price):
    return spark.createDataFrame([(line_id, order_id, 1, 1, D(price), D("0.00"))], RAW_SCHEMAS["order_lines"])


def test_stopped_write_keeps_the_old_result(spark, tmp_path):
    path = str(tmp_path / "result")
    versions.write_version(spark.range(3), path)
    broken = spark.range(4).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            versions.write_version(broken, path)
        assert versions.read_version(spark, path).count() == 3
    state.upsert_rows(spark, path, spark.range(5, 6), ["id"])
    assert sorted(r.id for r in versions.read_version(spark, path).collect()) == [0, 1, 2, 5]


def test_numbers_not_file_times_tell_versions_apart(spark, tmp_path):
    path = str(tmp_path / "result")
    for n in range(1, 5):
        versions.write_version(spark.range(n), path)
        for marker in (tmp_path / "result").glob("*/_SUCCESS"):
            os.utime(marker, (0, 0))
        assert versions.read_version(spark, path).count() == n
    assert sorted(f.name for f in (tmp_path / "result").iterdir()) == ["3", "4"]


def test_stopped_reload_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    load.reload_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        load.reload_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped")))), path)
    assert versions.read_version(spark, path).count() == 3
    assert load.reload_table(spark.range(9), path).count() == 9


def test_stopped_merge_loses_no_month(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "orders")
    first = _order(spark, 1, "2025-01-05", "2025-01-05 10:00").unionByName(_order(spark, 2, "2025-02-06", "2025-02-06 10:00"))
    state.merge_order_updates(spark, path, first)
    moved = _order(spark, 1, "2025-03-01", "2025-03-01 10:00").unionByName(_order(spark, 3, "2025-01-09", "2025-01-09 10:00"))

    def days():
        return {r.order_id: r.order_date.isoformat() for r in state.read_current_orders(spark, path).collect()}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(partitions, "write_version", stop)
        with pytest.raises(RuntimeError):
            state.merge_order_updates(spark, path, moved)
    assert days() == {1: "2025-01-05", 2: "2025-02-06"}
    for _ in range(3):
        state.merge_order_updates(spark, path, moved)
        assert days() == {1: "2025-03-01", 2: "2025-02-06", 3: "2025-01-09"}
    state.merge_order_updates(spark, path, first.limit(0), replace=True)
    assert days() == {}


def test_history_is_the_same_for_any_batches(spark, tmp_path):
    feed = None
    for order_id, day, updated in [(1, "2025-01-05", "2025-01-05 10:00"), (1, "2025-01-05", "2025-01-07 10:00"), (1, "2025-02-05", "2025-01-06 10:00"),
                                   (2, "2025-02-01", "2025-02-01 10:00"), (3, "2025-01-01", "2025-02-01 10:00")]:
        row = _order(spark, order_id, day, updated)
        feed = row if feed is None else feed.unionByName(row)
    rows = feed.collect()
    found = set()
    for number, split in enumerate([[[0, 1, 2, 3, 4]], [[1, 3], [0], [2, 2, 4]], [[4, 2], [4, 2], [3, 0, 1]]]):
        path = str(tmp_path / str(number))
        for part in split:
            state.merge_order_history(spark, path, spark.createDataFrame([rows[i] for i in part], feed.schema))
        history = state.read_order_history(spark, path).orderBy("order_id", "valid_from").collect()
        found.add(tuple((r.order_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in history))
    assert found == {((1, 5, 6, False), (1, 6, 7, False), (1, 7, None, True), (2, 1, None, True), (3, 1, None, True))}


def test_rerun_after_a_stopped_refresh_counts_a_moved_order_once(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    orders = _order(spark, 1, "2025-01-05", "2025-01-05 10:00").unionByName(_order(spark, 2, "2025-01-06", "2025-01-06 10:00"))
    lines = _line(spark, 1, 1, "5.00").unionByName(_line(spark, 2, 2, "20.00"))
    streams.start_monthly_revenue(spark, folder, orders, lines)
    moved, none = _order(spark, 2, "2025-03-01", "2025-03-01 10:00"), lines.limit(0)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(state, "append_distinct_lines", stop)
        with pytest.raises(RuntimeError):
            streams.incremental_monthly_revenue(spark, folder, moved, none)
    streams.incremental_monthly_revenue(spark, folder, moved, none)
    got = {r.month.isoformat(): r.net_revenue for r in streams.read_monthly_revenue(spark, folder).collect()}
    assert got == {"2025-01-01": D("5.00"), "2025-03-01": D("20.00")}


def test_row_numbers_are_dense_with_columns_outside_the_order(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.col("id").cast("string").alias("other"))
    numbered = dense_row_number(rows, [F.col("key")], "n", partitions=8)
    low, high, different = numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
    assert (low, high, different) == (1, 300_000, 300_000)
