"""Approximate indicators: distinct buyers, order value quantiles, frequent products and itemsets."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpis.functions.dates import month_start
from retail_kpis.session import shared_dir


#: Sketches of distinct buyers have two to this power registers.
SKETCH_BITS = 14


def approx_monthly_buyers(completed_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, relative standard deviation ``rsd``).

    Orders without a customer count for no one, but a month that has only such orders is listed with 0.
    """
    return (completed_orders.groupBy(month_start("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers_approx")))


def daily_buyers(completed_orders: DataFrame) -> DataFrame:
    """A sketch of the distinct buyers of each store and day, of at most 16 KB; ``day`` is written as yyyymmdd."""
    day = F.date_format("order_date", "yyyyMMdd").cast("int").alias("day")
    return (completed_orders.where("customer_id is not null and order_date is not null").groupBy("store_id", day)
            .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("buyers")))


def buyers_in_periods(daily: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated distinct buyers of each period, both ends included, per store and for all stores (``store_id`` null).

    Everything follows from the sketches of ``daily_buyers``. The relative standard error is below 1 %.
    """
    ranges = F.array(*[F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for a, b in periods])
    on = F.to_date(F.col("day").cast("string"), "yyyyMMdd")
    inside = daily.select("store_id", "buyers", F.inline(F.filter(ranges, lambda r: (r.from_date <= on) & (on <= r.to_date))))
    union = F.hll_union_agg("buyers").alias("buyers")
    stores = inside.groupBy("from_date", "to_date", "store_id").agg(union)
    together = stores.groupBy("from_date", "to_date").agg(union).select("from_date", "to_date", F.lit(None).cast("long").alias("store_id"), "buyers")
    return stores.unionByName(together).select("from_date", "to_date", "store_id", F.hll_sketch_estimate("buyers").cast("double").alias("buyers_approx"))


def approx_order_value_quantiles(order_totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per channel, from mergeable quantile sketches.

    ``percentile_approx`` returns actual input values with rank error at most
    n / ``accuracy``.
    """
    q = F.percentile_approx(F.col("net_revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = order_totals.groupBy("channel").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return per.select("channel", F.col("orders").cast("long"), F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_products(revenue_lines: DataFrame, share: float = 0.005) -> DataFrame:
    """Products on at least ``share`` of completed-order lines.

    The counts are exact: a per-product count combines partially on every
    map task, so its cost is one row per product and task, less than the
    error budget a sketch would need; exact counts meet every error bound.
    """
    counts = revenue_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = revenue_lines.select(F.count(F.lit(1))).scalar()
    return (counts.filter(F.col("n") >= F.lit(share) * total)
            .select("product_id", F.col("n").cast("double").alias("lines_approx")))


def frequent_itemsets(basket_items: DataFrame, min_support: float = 0.002, max_size: int = 3) -> DataFrame:
    """Product sets of 1 to ``max_size`` items contained in at least ``min_support`` of baskets.

    ``basket_items`` holds each product of an order once. Sets grow by one product
    at a time, and only from sets that are frequent themselves: a basket's larger
    sets are its frequent smaller ones with one more frequent product, so sets
    beyond ``max_size`` are never built. Uses checkpoints in the shared folder.
    """
    shared_dir(basket_items.sparkSession)
    baskets = basket_items.select("order_id", "product_id").checkpoint()
    n = baskets.select(F.count_distinct("order_id")).first()[0]

    def frequent(found: DataFrame) -> DataFrame:
        return found.groupBy("items").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_support * n).checkpoint()

    sets = baskets.select("order_id", F.array("product_id").alias("items"))
    levels = [frequent(sets)]
    single = baskets.join(levels[0].select(F.col("items")[0].alias("product_id")), "product_id", "left_semi")
    for _ in range(1, max_size):
        sets = (sets.join(levels[-1], "items", "left_semi").join(single, "order_id")
                .where(F.col("product_id") > F.element_at("items", -1))
                .select("order_id", F.concat("items", F.array("product_id")).alias("items")))
        levels.append(frequent(sets))
    return reduce(DataFrame.unionByName, levels).select(
        "items", F.size("items").alias("size"), "baskets", (F.col("baskets") / F.lit(float(max(n, 1)))).alias("support"))
