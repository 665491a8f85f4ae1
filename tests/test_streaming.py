"""Merged state tables and streaming jobs on small feeds built here.

The feed rows are made up for the tests. They carry the awkward cases: exact
repeats, a replayed file, a NULL status, two statuses of one order in one
hour, and batches applied in different orders or twice.
"""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from retail_kpis.model import RAW_SCHEMAS
from retail_kpis.sources import versions
from retail_kpis.streaming import jobs as streams
from retail_kpis.streaming import state

d = dt.date.fromisoformat


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def version(order_id, status, updated, order_date="2025-01-01", store=1):
    return (order_id, 7, 1, store, d(order_date), status, "store", ts(updated))


def feed(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["sales_orders"])


def drop_file(spark, rows, folder, name):
    feed(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def current_rows(spark, path):
    df = state.read_current_orders(spark, path).select(
        "order_id", "status", "order_date", F.unix_timestamp("updated_at").alias("updated"), "versions")
    return sorted(tuple(r) for r in df.collect())


A = [version(1, "pending", "2025-01-01 10:00"), version(2, "pending", "2025-01-02 09:00"),
     version(2, "pending", "2025-01-02 09:00")]
B = [version(1, "completed", "2025-01-03 08:00"), version(3, None, "2025-01-03 12:00"),
     version(2, "cancelled", "2025-01-02 08:00", order_date="2024-12-31")]


def test_merge_keeps_latest_version_in_any_batch_order(spark, tmp_path):
    forward, backward, twice = (str(tmp_path / n) for n in ("forward", "backward", "twice"))
    for path, batches in ((forward, [A, B]), (backward, [B, A]), (twice, [A, B, A, B])):
        for rows in batches:
            state.merge_order_updates(spark, path, feed(spark, rows))
    want = current_rows(spark, forward)
    assert want == current_rows(spark, backward) == current_rows(spark, twice)
    # The older version of order 2 sits in another month; the later one wins and the order is stored once.
    assert want == [
        (1, "completed", d("2025-01-01"), int(ts("2025-01-03 08:00").timestamp()), 2),
        (2, "pending", d("2025-01-01"), int(ts("2025-01-02 09:00").timestamp()), 2),
        (3, None, d("2025-01-01"), int(ts("2025-01-03 12:00").timestamp()), 1)]


def test_upsert_rows_replaces_null_keys(spark, tmp_path):
    path = str(tmp_path / "result")
    schema = "status string, n long"
    state.upsert_rows(spark, path, spark.createDataFrame([(None, 1), ("a", 1)], schema), ["status"])
    state.upsert_rows(spark, path, spark.createDataFrame([(None, 5)], schema), ["status"])
    state.upsert_rows(spark, path, spark.createDataFrame([(None, 5)], schema), ["status"])
    got = sorted((r.status or "", r.n) for r in versions.read_version(spark, path).collect())
    assert got == [("", 5), ("a", 1)]


def test_hourly_activity_counts_versions_and_orders(spark, tmp_path):
    source, folder, ckpt = (str(tmp_path / n) for n in ("source", "state", "checkpoint"))
    first = [version(1, "pending", "2025-01-01 10:05"), version(1, "completed", "2025-01-01 10:40"),
             version(2, "pending", "2025-01-01 10:10"), version(2, "pending", "2025-01-01 10:10"),
             version(3, None, "2025-01-01 10:20")]
    second = [version(2, "completed", "2025-01-01 11:15"), version(3, None, "2025-01-01 10:50"),
              version(4, "pending", "2025-01-01 10:30"), version(1, "completed", "2025-01-01 10:40")]
    drop_file(spark, first, source, "part0")
    drop_file(spark, second, source, "part1")
    streams.feed_hourly_activity_stream(spark, f"{source}/*", folder, ckpt, files_per_batch=1)
    # A replayed copy of the second file arrives after a restart and changes nothing.
    drop_file(spark, second, source, "part2")
    streams.feed_hourly_activity_stream(spark, f"{source}/*", folder, ckpt, files_per_batch=1)
    out = streams.read_hourly_activity(spark, folder).select(
        F.unix_timestamp("hour").alias("hour"), F.coalesce("status", F.lit("")).alias("status"), "versions", "orders")
    got = sorted(tuple(r) for r in out.collect())
    ten, eleven = int(ts("2025-01-01 10:00").timestamp()), int(ts("2025-01-01 11:00").timestamp())
    assert got == [(ten, "", 2, 1), (ten, "completed", 1, 1), (ten, "pending", 3, 3), (eleven, "completed", 1, 1)]


def test_late_versions_are_counted(spark, tmp_path):
    source, folder, ckpt = (str(tmp_path / n) for n in ("source", "state", "checkpoint"))
    for i, day in enumerate(["2025-01-09", "2025-01-20", "2025-01-01"]):
        drop_file(spark, [version(1, "pending", f"{day} 10:00"), version(2, "pending", "2025-01-09 10:30")], source, f"part{i}")
        streams.feed_hourly_activity_stream(spark, f"{source}/*", folder, ckpt, files_per_batch=1)
    got = sorted((r.versions, r.orders) for r in streams.read_hourly_activity(spark, folder).collect())
    assert got == [(1, 1), (1, 1), (2, 2)]


def test_incremental_monthly_revenue_matches_a_full_recompute(spark, tmp_path):
    folder = str(tmp_path / "monthly")
    lines_schema = RAW_SCHEMAS["order_lines"]
    orders0 = feed(spark, [version(1, "completed", "2025-01-01 10:00"), version(2, "pending", "2025-02-01 10:00",
                                                                                 order_date="2025-02-01")])
    lines0 = spark.createDataFrame([(1, 1, 1, 2, D("10.00"), D("0.00")), (2, 2, 1, 1, D("5.00"), None)],
                                   lines_schema)
    streams.start_monthly_revenue(spark, folder, orders0, lines0)
    # Order 2 completes; order 1 moves to March; a repeated line and a new line arrive.
    orders1 = feed(spark, [version(2, "completed", "2025-02-02 10:00", order_date="2025-02-01"),
                           version(1, "completed", "2025-03-05 10:00", order_date="2025-03-01")])
    lines1 = spark.createDataFrame([(2, 2, 1, 1, D("5.00"), None), (3, 2, 1, 3, D("1.00"), D("50.00"))],
                                   lines_schema)
    streams.incremental_monthly_revenue(spark, folder, orders1, lines1)
    streams.incremental_monthly_revenue(spark, folder, orders1, lines1)
    got = sorted(tuple(r) for r in streams.read_monthly_revenue(spark, folder).collect())
    assert got == [(d("2025-02-01"), 1, D("6.50")), (d("2025-03-01"), 1, D("20.00"))]
