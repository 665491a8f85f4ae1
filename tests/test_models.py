"""Model-based indicators and publishing, checked against brute force, held-out data and round trips."""

import datetime as dt
import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from retail_kpis import jobs
from retail_kpis.functions.sqltext import ORDER_TOTALS, REVENUE_LINES, with_
from retail_kpis.sources import publish
from retail_kpis.sources import versions
from retail_kpis.sources.tables import Tables
from retail_kpis.streaming import state
from tests.compare import duckdb_rows
from tests.golden import write_extract


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_extract(spark, str(tmp_path_factory.mktemp("golden_publish")))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def auc(labels, scores) -> float:
    """Area under the ROC curve from average ranks (ties share their rank)."""
    frame = pd.DataFrame({"y": labels, "s": scores})
    frame["r"] = frame["s"].rank(method="average")
    pos = int(frame["y"].sum())
    neg = len(frame) - pos
    return (frame.loc[frame["y"] == 1, "r"].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_campaign_response_model_ranks_held_out_contacts(spark, sf001):
    scored = jobs.campaign_response_model(spark, sf001).toPandas()
    assert list(scored.columns) == ["campaign_id", "customer_id", "responded", "score"]
    assert not scored.duplicated(["campaign_id", "customer_id"]).any()
    assert scored["score"].between(0, 1).all()
    _, starts = duckdb_rows(sf001, "SELECT DISTINCT campaign_id, starts_on FROM campaigns")
    first = dict(starts)
    assert all(first[c] >= dt.date(2026, 1, 1) for c in scored["campaign_id"].unique())
    labels = scored["responded"].astype(int)
    assert 0 < labels.sum() < len(labels)
    # Held-out campaigns: the model must rank responders above non-responders better than chance.
    assert auc(labels, scored["score"]) > 0.55


def test_monthly_revenue_forecast_matches_a_least_squares_refit(spark, sf001):
    got = {(r.store_id, r.month): r.forecast_revenue for r in jobs.monthly_revenue_forecast(spark, sf001).collect()}
    _, monthly = duckdb_rows(sf001, with_(ORDER_TOTALS) + """
        SELECT store_id, date_trunc('month', order_date)::DATE AS month, CAST(sum(net_revenue) AS DOUBLE)
        FROM order_totals WHERE order_date >= DATE '2024-05-01' AND order_date < DATE '2026-05-01' GROUP BY 1, 2""")
    _, stores = duckdb_rows(sf001, "SELECT store_id FROM stores")
    revenue = {(s, m): y for s, m, y in monthly}
    history = [dt.date(2024 + (4 + k) // 12, (4 + k) % 12 + 1, 1) for k in range(24)]
    ahead = [dt.date(2026, 5, 1), dt.date(2026, 6, 1), dt.date(2026, 7, 1)]
    want = {}
    for (store,) in stores:
        y = np.array([revenue.get((store, m), 0.0) for m in history])
        t = np.arange(24, dtype=float)
        slope, intercept = np.polyfit(t, y, 1)
        mean_y = y.mean()
        for k, month in enumerate(ahead):
            same = [y[i] for i, m in enumerate(history) if m.month == month.month]
            index = (sum(same) / len(same)) / mean_y if mean_y > 0 else 1.0
            value = max((intercept + slope * (24 + k)) * index, 0.0)
            want[(store, month)] = Decimal(float(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= Decimal("0.01") for k in want)


def test_product_recommendations_are_new_ranked_products(spark, sf001):
    recs = jobs.product_recommendations(spark, sf001).toPandas()
    assert list(recs.columns) == ["customer_id", "rank", "product_id", "product", "score"]
    _, bought = duckdb_rows(sf001, with_(REVENUE_LINES) + """
        SELECT DISTINCT customer_id, product_id FROM revenue_lines WHERE customer_id IS NOT NULL""")
    bought = set(bought)
    assert not any((c, p) in bought for c, p in zip(recs["customer_id"], recs["product_id"]))
    assert set(recs["customer_id"]) <= {c for c, _ in bought}
    for _, group in recs.groupby("customer_id"):
        group = group.sort_values("rank")
        assert list(group["rank"]) == list(range(1, len(group) + 1)) and len(group) <= 5
        assert group["score"].is_monotonic_decreasing
        assert not group["product_id"].duplicated().any()
    # Every buyer gets a full list as long as others have bought five products that they have not.
    sold = len({p for _, p in bought})
    has = Counter(c for c, _ in bought)
    got = recs.groupby("customer_id").size().to_dict()
    assert all(got.get(c, 0) == min(5, sold - k) for c, k in has.items())


PUBLISHED = {"monthly_revenue": jobs.on_monthly_revenue, "order_status_mix": jobs.on_order_status_mix}


def test_published_tables_read_back_as_computed(spark, golden, tmp_path):
    folder = str(tmp_path / "dashboard")
    tables = Tables(spark, golden)
    first = {r.indicator: (r.action, r.row_count)
             for r in publish.publish_indicators(tables, folder, PUBLISHED).collect()}
    assert first == {"monthly_revenue": ("written", 7), "order_status_mix": ("written", 4)}
    for name in PUBLISHED:
        assert rows(versions.read_version(spark, os.path.join(folder, name))) == rows(getattr(jobs, name)(spark, golden))
    again = {r.indicator: r.action for r in publish.publish_indicators(tables, folder, PUBLISHED).collect()}
    assert again == {"monthly_revenue": "skipped", "order_status_mix": "skipped"}
    forced = publish.publish_indicators(tables, folder, PUBLISHED, ["order_status_mix"], refresh=True).collect()
    assert [(r.indicator, r.action) for r in forced] == [("order_status_mix", "written")]


def test_unknown_indicator_fails_before_writing(spark, golden, tmp_path):
    folder = str(tmp_path / "dashboard")
    with pytest.raises(ValueError):
        publish.publish_indicators(Tables(spark, golden), folder, PUBLISHED, ["monthly_revenue", "no_such"])
    assert not os.path.exists(os.path.join(folder, "monthly_revenue"))


def test_refresh_dashboard_rebuilds_from_current_orders(spark, golden, tmp_path):
    folder = str(tmp_path / "dashboard")
    counts = {r.indicator: r.row_count for r in publish.refresh_dashboard(Tables(spark, golden), folder,
                                                                          PUBLISHED).collect()}
    assert counts == {"monthly_revenue": 7, "order_status_mix": 4}
    for name in PUBLISHED:
        assert rows(versions.read_version(spark, os.path.join(folder, name))) == rows(getattr(jobs, name)(spark, golden))
    assert state.has_orders(spark, os.path.join(folder, "current_orders"))
