"""Indicator values on the hand-built extract, worked out by hand from the definitions."""

import datetime as dt
from decimal import Decimal as D

import pytest

from retail_kpis import jobs
from tests.golden import write_extract

d = dt.date.fromisoformat
N = None


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_extract(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_lines_sum_to_the_hand_total(spark, golden):
    df = jobs.net_revenue_lines(spark, golden)
    got = rows(df.selectExpr("count(*)", "sum(net_revenue)"))
    assert got == [(9, D("714.995000"))]


def test_monthly_revenue(spark, golden):
    assert sorted(rows(jobs.monthly_revenue(spark, golden))) == [
        (d("2024-01-01"), 2, D("265.00")), (d("2024-02-01"), 1, D("70.00")), (d("2024-03-01"), 1, D("50.00")),
        (d("2025-02-01"), 1, D("285.00")), (d("2025-05-01"), 1, D("30.00")), (d("2025-07-01"), 1, D("15.00")),
        (d("2026-01-01"), 1, D("0.00"))]


def test_top_stores(spark, golden):
    assert rows(jobs.top_stores(spark, golden)) == [(1, "Central", 5, D("380.00")), (2, "Lakeside", 3, D("335.00"))]


def test_channel_mix(spark, golden):
    assert sorted(rows(jobs.channel_mix(spark, golden))) == [
        ("online", 3, D("330.00"), D("46.15")), ("store", 5, D("385.00"), D("53.85"))]


def test_category_margin(spark, golden):
    assert sorted(rows(jobs.category_margin(spark, golden))) == [
        ("Audio", D("530.00"), D("380.00"), D("150.00"), D("28.30")),
        ("Garden", D("140.00"), D("120.00"), D("20.00"), D("14.29")),
        ("Toys", D("45.00"), D("20.00"), D("25.00"), D("55.55"))]


def test_order_status_mix(spark, golden):
    assert sorted(rows(jobs.order_status_mix(spark, golden))) == [
        ("cancelled", 1, D("9.09")), ("completed", 8, D("72.73")), ("pending", 1, D("9.09")),
        ("returned", 1, D("9.09"))]


def test_avg_ticket_by_segment(spark, golden):
    assert sorted(rows(jobs.avg_ticket_by_segment(spark, golden))) == [
        ("new", 1, D("15.00"), D("15.00")), ("regular", 2, D("30.00"), D("15.00")),
        ("vip", 5, D("670.00"), D("134.00"))]


def test_regional_sales(spark, golden):
    assert sorted(rows(jobs.regional_sales(spark, golden))) == [
        ("Metro", 1, 4, 5, D("380.00"), D("380.00"), D("53.15")),
        ("West", 2, 3, 3, D("335.00"), D("167.50"), D("46.85"))]


def test_customer_growth(spark, golden):
    assert sorted(rows(jobs.customer_growth(spark, golden))) == [
        (d("2023-11-01"), 2, 2), (d("2024-01-01"), 2, 4), (d("2025-03-01"), 1, 5)]


def test_store_performance(spark, golden):
    assert sorted(rows(jobs.store_performance(spark, golden))) == [
        (1, "Central", "Metro", 5, D("380.00"), D("76.00"), 1),
        (2, "Lakeside", "West", 3, D("335.00"), D("111.67"), 1),
        (3, "Harbour", "West", 0, D("0.00"), N, 2)]


def test_sales_yoy(spark, golden):
    got = sorted(rows(jobs.sales_yoy(spark, golden)))
    assert len(got) == 7
    assert [r for r in got if r[2] is not None] == [(d("2025-02-01"), D("285.00"), D("70.00"), D("307.14"))]


def test_category_yoy_growth(spark, golden):
    assert rows(jobs.category_yoy_growth(spark, golden)) == [
        ("Audio", D("245.00"), D("285.00"), D("40.00"), D("16.33")),
        ("Garden", D("140.00"), D("0.00"), D("-140.00"), N),
        ("Toys", D("0.00"), D("45.00"), D("45.00"), N)]


def test_repurchase_gap_by_segment(spark, golden):
    assert rows(jobs.repurchase_gap_by_segment(spark, golden)) == [
        ("vip", 2, D("7.5"), 0, 15), ("regular", 1, D("259.0"), 259, 259)]


def test_high_margin_low_volume_counts_every_status(spark, golden):
    assert rows(jobs.high_margin_low_volume(spark, golden)) == [
        (4, "Kite", "Toys", D("66.67"), 2, D("45.00"), D("47.50"), D("5.5")),
        (5, "Atlas", "Books", D("55.00"), 0, D("0.00"), D("47.50"), D("5.5"))]


def test_high_margin_low_volume_completed(spark, golden):
    assert rows(jobs.high_margin_low_volume_completed(spark, golden)) == [
        (4, "Kite", "Toys", D("66.67"), 2, D("45.00"), D("47.50"), D("3.5")),
        (2, "Earbuds", "Audio", D("60.00"), 1, D("45.00"), D("47.50"), D("3.5")),
        (5, "Atlas", "Books", D("55.00"), 0, D("0.00"), D("47.50"), D("3.5"))]


def test_campaign_effectiveness(spark, golden):
    assert rows(jobs.campaign_effectiveness(spark, golden)) == [
        ("social", "both", 1, 0, 0, N, D("800.00"), N),
        ("email", "online", 2, 3, 2, D("66.67"), D("1500.00"), D("750.00")),
        ("sms", "store", 1, 2, 0, D("0.00"), D("300.00"), N)]


def test_unrounded_revenue_agrees_across_indicators(spark, golden):
    from pyspark.sql import functions as F

    from retail_kpis.operators import measures
    from retail_kpis.plans import sales
    from retail_kpis.sources.tables import Tables

    t = Tables(spark, golden)
    totals = measures.order_totals(t.sales_orders, t.order_lines)
    lines = measures.net_revenue_lines(t.sales_orders, t.order_lines)
    a = totals.agg(F.sum("net_revenue")).first()[0]
    b = lines.agg(F.sum("net_revenue")).first()[0]
    c = sales.monthly_unrounded(totals).agg(F.sum("net_revenue")).first()[0]
    assert a == b == c == D("714.995")


def test_customer_lifetime_cohort_value(spark, golden):
    assert sorted(rows(jobs.customer_lifetime_cohort_value(spark, golden))) == [
        (d("2024-01-01"), 0, 1, 1, D("265.00"), D("265.00"), D("265.00")),
        (d("2024-01-01"), 13, 1, 1, D("285.00"), D("550.00"), D("550.00")),
        (d("2024-02-01"), 0, 1, 1, D("70.00"), D("70.00"), D("70.00")),
        (d("2024-02-01"), 1, 1, 1, D("50.00"), D("120.00"), D("120.00")),
        (d("2025-05-01"), 0, 1, 1, D("30.00"), D("30.00"), D("30.00")),
        (d("2025-05-01"), 8, 1, 1, D("0.00"), D("30.00"), D("30.00")),
        (d("2025-07-01"), 0, 1, 1, D("15.00"), D("15.00"), D("15.00"))]


def test_store_channel_share_trend(spark, golden):
    # Store 1 turns from 16.98 % online in January 2024 to none in February; a month
    # without completed revenue (store 2, January 2026) has no share at all.
    assert sorted(rows(jobs.store_channel_share_trend(spark, golden))) == [
        (1, d("2024-01-01"), 2, D("265.00"), D("45.00"), D("16.98"), N, N),
        (1, d("2024-02-01"), 1, D("70.00"), D("0.00"), D("0.00"), D("16.98"), D("-16.98")),
        (1, d("2025-05-01"), 1, D("30.00"), D("0.00"), D("0.00"), N, N),
        (1, d("2025-07-01"), 1, D("15.00"), D("0.00"), D("0.00"), N, N),
        (2, d("2024-03-01"), 1, D("50.00"), D("0.00"), D("0.00"), N, N),
        (2, d("2025-02-01"), 1, D("285.00"), D("285.00"), D("100.00"), N, N),
        (2, d("2026-01-01"), 1, D("0.00"), D("0.00"), N, N, N)]


def test_refund_rate_by_reason_and_store(spark, golden):
    # The refunded order is not completed, yet its return counts against its store's completed revenue.
    assert rows(jobs.refund_rate_by_reason_and_store(spark, golden)) == [
        (1, "defective", 1, D("10.00"), D("380.00"), D("2.63"))]


def test_category_penetration(spark, golden):
    # January 2024 has two completed orders: both hold audio, one also garden.
    assert sorted(rows(jobs.category_penetration(spark, golden))) == [
        (d("2024-01-01"), "Audio", 2, 2, D("100.00")), (d("2024-01-01"), "Garden", 1, 2, D("50.00")),
        (d("2024-02-01"), "Garden", 1, 1, D("100.00")), (d("2024-03-01"), "Garden", 1, 1, D("100.00")),
        (d("2025-02-01"), "Audio", 1, 1, D("100.00")), (d("2025-05-01"), "Toys", 1, 1, D("100.00")),
        (d("2025-07-01"), "Toys", 1, 1, D("100.00")), (d("2026-01-01"), "Audio", 1, 1, D("100.00"))]
