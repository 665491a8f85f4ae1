"""Column profiles, campaign credit and unpaid orders against plain Python and small cases made up for the tests."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pytest

from retail_kpis import jobs
from retail_kpis.model import RAW_SCHEMAS
from retail_kpis.operators.measures import order_totals
from retail_kpis.plans.paths import campaign_path_credit
from retail_kpis.plans.profile import profile_table
from retail_kpis.sources.tables import Tables
from retail_kpis.streaming import alerts, mart
from tests.golden import ROWS, ts, write_extract


def removal_effects(customer_paths):
    """Removal effects by solving the whole chain once for every campaign left out."""
    names = sorted({c for path, _ in customer_paths for c in path})
    place = {c: i + 1 for i, c in enumerate(names)}
    counts = np.zeros((len(names) + 1, len(names) + 3))  # the last two columns: bought, lost
    for path, bought in customer_paths:
        stops = [0, *(place[c] for c in path), -2 if bought else -1]
        for a, b in zip(stops, stops[1:]):
            counts[a, b] += 1
    steps = counts / counts.sum(axis=1, keepdims=True)

    def reach(removed=None):
        inner, end = steps[:, :-2].copy(), steps[:, -2]
        if removed:
            inner[:, removed] = 0
        return np.linalg.solve(np.eye(len(inner)) - inner, end)[0]

    return {c: 1 - reach(place[c]) / reach() for c in names}


def test_credit_equals_solving_the_chain_without_each_campaign(spark, sf001):
    t = Tables(spark, sf001)
    starts = {r.campaign_id: r.starts_on for r in t.campaigns.collect()}
    revenue = defaultdict(lambda: defaultdict(D))
    for r in order_totals(t.sales_orders, t.order_lines).collect():
        revenue[r.customer_id][r.order_date] += r.net_revenue
    reached = defaultdict(set)
    for r in t.campaign_contacts.collect():
        if r.campaign_id in starts:
            reached[r.customer_id].add((starts[r.campaign_id], r.campaign_id))
    customer_paths, total = [], D(0)
    for customer, contacts in reached.items():
        path = sorted(contacts)
        day = min((d for d in revenue[customer] if d >= path[0][0]), default=None)
        total += revenue[customer][day] if day else 0
        customer_paths.append(([c for start, c in path if not day or start <= day], day is not None))
    want = removal_effects(customer_paths)
    got = jobs.campaign_path_credit(spark, sf001).collect()
    assert {r.campaign_id: r.removal_effect for r in got} == pytest.approx(want)
    assert {r.campaign_id: r.customers for r in got} == {c: sum(c in p for p, _ in customer_paths) for c in want}
    assert sum(r.credited_revenue for r in got) == pytest.approx(float(total))


def test_no_credit_without_purchases(spark):
    def table(name):
        return spark.createDataFrame(ROWS[name], RAW_SCHEMAS[name])

    none = spark.createDataFrame([], "customer_id long, order_date date, net_revenue decimal(38,6)")
    got = campaign_path_credit(table("campaigns"), table("campaign_contacts"), none).collect()
    assert sorted(map(tuple, got)) == [(1, 3, None, 0.0), (3, 2, None, 0.0)]


def test_profile_of_every_kind_of_value(spark):
    rows = [(10, "b", D("2.50"), ts("2025-01-02"), True), (9, " 　", D("12.00"), None, False), (9, "B", None, None, False), (None, None, None, None, None)]
    table = spark.createDataFrame(rows, "a long, b string, c decimal(5,2), d timestamp, e boolean")
    want = [("a", 4, 1, 2, None, 2, "9", "10"), ("b", 4, 1, 3, 1, 1, " 　", "b"), ("c", 4, 2, 2, None, 1, "2.50", "12.00"),
            ("d", 4, 3, 1, None, 1, "2025-01-02 12:00:00.000000", "2025-01-02 12:00:00.000000"), ("e", 4, 1, 2, None, 2, "false", "true")]
    assert sorted(tuple(r)[1:] for r in profile_table(table, "t").collect()) == want
    empty = [(c, 0, 0, 0, 0 if c == "b" else None, 0, None, None) for c in "abcde"]
    assert sorted(tuple(r)[1:] for r in profile_table(table.limit(0), "t").collect()) == empty


def test_late_rows_withdraw_alerts(spark, tmp_path):
    def orders(name, *versions):
        rows = [(i, 7, 1, 1, dt.date(2025, 1, 1), status, "store", ts(day)) for i, status, day in versions]
        spark.createDataFrame(rows, RAW_SCHEMAS["sales_orders"]).write.parquet(f"{tmp_path}/orders/{name}")

    def payments(name, *rows):
        spark.createDataFrame([(i, order, "cash", D(amount), day and dt.date.fromisoformat(day)) for i, order, amount, day in rows],
                              RAW_SCHEMAS["payments"]).write.parquet(f"{tmp_path}/payments/{name}")

    def alerted():
        folder = str(tmp_path / "state")
        alerts.unpaid_order_alerts_stream(spark, f"{tmp_path}/orders/*", f"{tmp_path}/payments/*", folder)
        return sorted(r.order_id for r in alerts.read_unpaid_order_alerts(spark, folder).collect())

    orders("a", *((i, "completed", "2025-01-01") for i in range(1, 6)), (6, "completed", "2025-01-05"))
    payments("a", (1, 1, "5", "2025-01-08"), (2, 2, "5", "2025-01-09"), (3, 3, "0", None))
    assert alerted() == []  # the feed has not reached any deadline
    orders("b", (9, "pending", "2025-01-08"))
    assert alerted() == [2, 3, 4, 5]
    orders("c", (4, "cancelled", "2025-01-08"), (5, "completed", "2024-12-31"), (9, "pending", "2025-01-20"))
    payments("b", (4, 3, "1", None))
    assert alerted() == [2, 5, 6]


def test_only_touched_days_of_the_sales_table_are_written(spark, tmp_path):
    t = Tables(spark, write_extract(spark, str(tmp_path / "extract")))
    folder = str(tmp_path / "mart")
    mart.refresh_daily_sales(spark, folder, t.sales_orders, t.order_lines, t.customers, t.products)
    before = mart.partition_folders(spark, f"{folder}/daily_sales")
    moved = t.sales_orders.where("order_id = 7").selectExpr(
        "order_id", "customer_id", "employee_id", "store_id", "date'2025-05-02' as order_date", "status", "channel",
        "updated_at + interval 1 day as updated_at")
    mart.refresh_daily_sales(spark, folder, moved, t.order_lines.limit(0), t.customers, t.products)
    after = mart.partition_folders(spark, f"{folder}/daily_sales")
    day = (dt.date(2025, 5, 1) - dt.date(1970, 1, 1)).days
    assert day in before and after == {d: n for d, n in before.items() if d != day} | {day + 1: 2}
    rows = mart.read_daily_sales(spark, folder, dt.date(2025, 5, 1), dt.date(2025, 5, 31)).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2025, 5, 2), 1, "store", "regular", 3, 1, 1, D("30"), D("10"))]
