"""What jobs store and repeat stays in proportion to their input. All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

from retail_kpis import jobs
from retail_kpis.model import RAW_SCHEMAS
from retail_kpis.operators import measures
from retail_kpis.streaming import jobs as streams
from retail_kpis.streaming import mart
from tests.golden import write_extract


def stored_bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def test_line_stream_keeps_no_state_beside_its_table(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "lines", "checkpoint"))
    for part in (range(1, 4), range(2, 6)):
        rows = [(n, 1, 1, 1, Decimal("2.00"), None) for n in [*part, *part]]
        spark.createDataFrame(rows, RAW_SCHEMAS["order_lines"]).write.parquet(f"{source}/from{part[0]}")
        streams.order_lines_stream_append(spark, f"{source}/*", table, checkpoint)
    assert sorted(r.line_id for r in spark.read.parquet(table).collect()) == [1, 2, 3, 4, 5]
    assert not os.path.exists(f"{checkpoint}/state")


def test_indicators_share_revenue_lines(spark, tmp_path, monkeypatch):
    derived = []
    lines = measures.net_revenue_lines
    monkeypatch.setattr(measures, "net_revenue_lines", lambda *a, **k: derived.append(1) or lines(*a, **k))
    folder = write_extract(spark, str(tmp_path / "extract"))
    names = ["monthly_revenue", "channel_mix", "category_margin", "order_totals"]
    out = jobs.publish_indicators(spark, folder, names, folder=str(tmp_path / "published")).collect()
    assert {r.indicator: r.row_count for r in out} == {n: getattr(jobs, n)(spark, folder).count() for n in names}
    # Once for all four when publishing, and once more for category_margin on its own.
    assert len(derived) == 2


def _no_search_for_copies(monkeypatch):
    """Stored lines hold no copies, so looking for some would only shuffle all of them again."""
    def fail(lines):
        raise AssertionError("stored lines are searched for copies")
    monkeypatch.setattr(measures, "distinct_lines", fail)


def _feeds(spark):
    """An order of 2 January with two lines, one of them repeated."""
    at = dt.datetime(2025, 1, 2, 9)
    orders = spark.createDataFrame([(1, 5, None, 3, dt.date(2025, 1, 2), "completed", "store", at)] * 2, RAW_SCHEMAS["sales_orders"])
    lines = spark.createDataFrame([(n, 1, 7, 2, Decimal("1.50"), Decimal("0.00")) for n in (1, 2, 2)], RAW_SCHEMAS["order_lines"])
    return orders, lines


def test_store_month_refresh_shuffles_only_sums_of_stored_lines(spark, tmp_path, monkeypatch):
    orders, lines = _feeds(spark)
    orders.write.parquet(str(tmp_path / "orders"))
    lines.write.parquet(str(tmp_path / "lines"))
    _no_search_for_copies(monkeypatch)
    streams.store_monthly_revenue_stream(spark, str(tmp_path / "orders"), str(tmp_path / "lines"), str(tmp_path / "state"))
    assert [tuple(r) for r in streams.read_store_monthly_revenue(spark, str(tmp_path / "state")).collect()] == [
        (3, dt.date(2025, 1, 1), 1, Decimal("6.00"))]


def test_month_refresh_shuffles_only_sums_of_stored_lines(spark, tmp_path, monkeypatch):
    orders, lines = _feeds(spark)
    _no_search_for_copies(monkeypatch)
    streams.start_monthly_revenue(spark, str(tmp_path), orders, lines.where("line_id = 1"))
    streams.incremental_monthly_revenue(spark, str(tmp_path), orders, lines)
    assert [tuple(r) for r in streams.read_monthly_revenue(spark, str(tmp_path)).collect()] == [(dt.date(2025, 1, 1), 1, Decimal("6.00"))]


def test_daily_sales_refresh_shuffles_stored_lines_once(spark, tmp_path, monkeypatch):
    orders, lines = _feeds(spark)
    customers = spark.createDataFrame([], RAW_SCHEMAS["customers"])
    products = spark.createDataFrame([], RAW_SCHEMAS["products"])
    _no_search_for_copies(monkeypatch)
    mart.refresh_daily_sales(spark, str(tmp_path), orders, lines, customers, products)
    assert [(r.lines, r.units, r.net_revenue) for r in mart.read_daily_sales(spark, str(tmp_path)).collect()] == [(2, 4, Decimal("6"))]
