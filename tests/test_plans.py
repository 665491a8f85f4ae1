"""Plan shape: revenue queries stay JVM-side, never form Cartesian products, and push date filters to the scan."""

import pytest

from retail_kpis import jobs
from retail_kpis.sources import load


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["order_totals", "monthly_revenue", "category_yoy_growth", "customer_rfm",
                                  "regional_sales", "high_margin_low_volume", "product_pareto_abc",
                                  "purchase_gaps", "data_quality_report", "campaign_attributed_revenue",
                                  "customer_lifetime_cohort_value", "store_channel_share_trend",
                                  "refund_rate_by_reason_and_store", "category_penetration"])
def test_no_python_and_no_cartesian_product(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_year_filter_reaches_the_scan(spark, sf001):
    text = plan(jobs.category_yoy_growth(spark, sf001))
    assert "PushedFilters" in text and "order_date" in text


def test_lines_are_shuffled_once_for_order_totals(spark, sf001):
    text = jobs.order_totals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    lines_scans = [ln for ln in text.splitlines() if "order_lines" in ln and "FileScan" in ln]
    assert len(lines_scans) == 1


def test_lines_reduce_map_side_before_any_shuffle_on_order(spark, sf001):
    # A hot order or a pile of copied lines must not reach one task: copies are dropped map-side,
    # and the only exchange keyed on order_id alone carries partial per-order sums.
    lines = plan(jobs.order_totals(spark, sf001)).splitlines()
    assert not any("REPARTITION_BY_COL" in ln for ln in lines)
    on_order = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning(order_id#" in ln
                and ", 8)" in ln and "line_id" not in ln]
    assert on_order
    assert any("partial_sum" in lines[i + 1] for i in on_order)
    scan = next(i for i, ln in enumerate(lines) if "FileScan" in ln and "order_lines" in ln)
    above = next(ln for ln in reversed(lines[:scan]) if "Filter" not in ln)
    assert "HashAggregate" in above and "functions=[]" in above


@pytest.mark.parametrize("name", ["reload_table", "duplicate_rows_report", "category_penetration"])
def test_no_task_remembers_its_whole_share_of_the_lines(spark, sf001, name, monkeypatch):
    # Nearly all lines differ, so they are shuffled into parts of bounded size before any are compared.
    monkeypatch.setattr(load, "reload_table", lambda rows, path: rows)
    lines = plan(getattr(jobs, name)(spark, sf001)).splitlines()
    scan = next(i for i, ln in enumerate(lines) if "FileScan" in ln and "order_lines" in ln)
    first = next(ln for ln in reversed(lines[:scan]) if "Aggregate" in ln or "REPARTITION_BY_NUM" in ln)
    assert "REPARTITION_BY_NUM" in first
