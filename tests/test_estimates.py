"""Estimates and mined patterns against exact brute-force answers; models against held-out data."""

import itertools
from collections import Counter

from pyspark.sql import functions as F

from retail_kpis import jobs
from retail_kpis.operators.versions import completed, current_orders
from retail_kpis.sources.tables import Tables


def test_monthly_buyers_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in completed(current_orders(Tables(spark, sf001).sales_orders))
             .groupBy(F.trunc("order_date", "month")).agg(F.count_distinct("customer_id")).collect()}
    got = {r["month"]: r["buyers_approx"] for r in jobs.approx_monthly_buyers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_order_value_quantiles_are_values_of_the_right_rank(spark, sf001):
    values = {}
    for r in jobs.order_totals(spark, sf001).select("channel", "net_revenue").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    for r in jobs.approx_order_value_quantiles(spark, sf001).collect():
        vals = sorted(values[r["channel"]])
        n = len(vals)
        assert r["orders"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_products_meet_the_error_bounds(spark, sf001):
    lines = jobs.net_revenue_lines(spark, sf001).select("product_id").collect()
    exact = Counter(r[0] for r in lines)
    n = len(lines)
    got = {r[0]: r[1] for r in jobs.approx_top_products(spark, sf001).collect()}
    assert all(p in got for p, c in exact.items() if c >= 0.01 * n)
    assert all(exact[p] >= 0.0025 * n and abs(v - exact[p]) <= 0.001 * n for p, v in got.items())


def test_frequent_itemsets_match_brute_force(spark, sf001):
    baskets = {}
    for r in jobs.net_revenue_lines(spark, sf001).select("order_id", "product_id").collect():
        baskets.setdefault(r[0], set()).add(r[1])
    n = len(baskets)
    counts = Counter()
    for items in baskets.values():
        for k in (1, 2, 3):
            counts.update(itertools.combinations(sorted(items), k))
    want = {s: c for s, c in counts.items() if c >= 0.002 * n}
    got = {tuple(r["items"]): r["baskets"] for r in jobs.frequent_itemsets(spark, sf001).collect()}
    assert got == want


def test_product_pairs_match_brute_force(spark, sf001):
    baskets = {}
    for r in jobs.net_revenue_lines(spark, sf001).select("order_id", "product_id").collect():
        baskets.setdefault(r[0], set()).add(r[1])
    pairs = Counter()
    for items in baskets.values():
        pairs.update(itertools.combinations(sorted(items), 2))
    want = {p: c for p, c in pairs.items() if c >= 10}
    got = {(r[0], r[1]): r[2] for r in jobs.product_pairs(spark, sf001).collect()}
    assert got == want


def test_duplicate_candidates_pair_every_lookalike(spark, tmp_path):
    from tests.golden import write_extract

    # Made-up customers: the same person written with other case, padding and decomposed accents.
    people = [(1, "José Pérez", "vip", "Lima", None), (2, "  JOSÉ   pérez ", "new", "lima ", None),
              (3, "josé pérez", "new", "LIMA", None), (4, "José Pérez", "new", "Cusco", None),
              (5, "Ana", "new", None, None), (6, "Ana", "new", None, None)]
    import datetime as dt
    people = [p[:4] + (dt.date(2024, 1, 1),) for p in people]
    folder = write_extract(spark, str(tmp_path), {"customers": people + [people[0]]})
    got = sorted((r[0], r[1]) for r in jobs.duplicate_customer_candidates(spark, folder).collect())
    assert got == [(1, 2), (1, 3), (2, 3)]


def test_kmeans_segments_cover_every_buyer(spark, sf001):
    seg = jobs.customer_kmeans_segments(spark, sf001)
    rfm = jobs.customer_rfm(spark, sf001)
    assert seg.count() == rfm.count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(5))


def test_buyers_in_any_period_are_close(spark, sf001):
    orders = completed(current_orders(Tables(spark, sf001).sales_orders)).where("customer_id is not null")
    rows = [(r.store_id, r.order_date, r.customer_id) for r in orders.select("store_id", "order_date", "customer_id").distinct().collect()]
    got = jobs.buyers_in_any_period(spark, sf001).collect()
    want = {}
    for first, last in {(r.from_date, r.to_date) for r in got}:
        for store, day, customer in rows:
            if first <= day <= last:
                want.setdefault((first, last, store), set()).add(customer)
                want.setdefault((first, last, None), set()).add(customer)
    assert len(got) == len(want)
    assert all(abs(r.buyers_approx / len(want[r.from_date, r.to_date, r.store_id]) - 1) < 0.05 for r in got)
