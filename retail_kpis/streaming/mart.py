"""The daily sales table that dashboards read, kept current day by day."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpis.functions.money import money_sum
from retail_kpis.functions.sqltext import REVENUE_LINES, with_
from retail_kpis.operators.measures import LINE_COLUMNS, net_revenue_lines
from retail_kpis.operators.versions import ORDER_COLUMNS
from retail_kpis.plans.sales import distinct_customers
from retail_kpis.sources.partitions import partition_folders, read_partitions, replace_partitions
from retail_kpis.sources.writers import read_back
from retail_kpis.streaming import state

KEYS = ["order_date", "store_id", "channel", "segment", "category_id"]
MART = ("order_date date, store_id long, channel string, segment string, category_id long, lines long, units long, "
        "net_revenue decimal(38,6), goods_cost decimal(38,2)")
#: Days since 1970-01-01.
PARTITION = "day"


def daily_sales(revenue_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units, revenue and cost by day, store, channel, customer segment and product category."""
    bought = (revenue_lines.join(distinct_customers(customers).select("customer_id", "segment"), "customer_id", "left")
              .join(products.select("product_id", "category_id", "cost_price"), "product_id", "left"))
    cost = F.col("quantity") * F.col("cost_price")
    return bought.groupBy(*KEYS).agg(
        F.count("*").alias("lines"), F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).cast("long").alias("units"),
        money_sum("net_revenue").alias("net_revenue"), F.coalesce(F.sum(cost), F.lit(0)).cast("decimal(38,2)").alias("goods_cost"))


def _days(orders: DataFrame) -> DataFrame:
    return orders.select(F.unix_date("order_date").alias(PARTITION)).distinct()


def refresh_daily_sales(spark: SparkSession, folder: str, new_orders: DataFrame, new_lines: DataFrame,
                        customers: DataFrame, products: DataFrame) -> None:
    """Take in new rows of both feeds and replace the days of the orders that they name, directly or through a line.

    ``folder`` may be new. An order that moves changes the day it leaves as well. What a stopped run
    has touched is remembered until its days are written; the same rows again change nothing.
    """
    current_path, lines_path, path = (os.path.join(folder, n) for n in ("current_orders", "lines", "daily_sales"))
    touched_path = os.path.join(folder, "touched_days")
    ids = new_orders.select("order_id").unionByName(new_lines.select("order_id")).distinct()
    left = _days(state.read_current_orders(spark, current_path).join(ids, "order_id", "left_semi"))
    left = state.remember_touched(left, touched_path)
    state.merge_order_updates(spark, current_path, new_orders)
    state.append_distinct_lines(spark, lines_path, new_lines.select(*LINE_COLUMNS))
    entered = _days(state.read_current_orders(spark, current_path).join(ids, "order_id", "left_semi"))
    days = state.touched_partitions(left.unionByName(entered), PARTITION)
    dates = F.date_from_unix_date(PARTITION).alias("order_date")
    touched = spark.createDataFrame([(d,) for d in days], f"{PARTITION} int").select(dates)
    months = touched.select(F.trunc("order_date", "month").alias("month")).distinct()
    orders = state.orders_in_months(spark, current_path, months).select(*ORDER_COLUMNS).join(touched, "order_date", "left_semi")
    rows = daily_sales(net_revenue_lines(None, read_back(spark, lines_path), orders=orders, stored_once=True), customers, products)
    replace_partitions(rows.withColumn(PARTITION, F.unix_date("order_date")), path, PARTITION, days)
    state.forget_touched(left, touched_path)


def read_daily_sales(spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The table, or its rows from ``first`` to ``last``, both included; files of other days are not opened."""
    path, epoch = os.path.join(folder, "daily_sales"), dt.date(1970, 1, 1)
    low = (first - epoch).days if first else None
    high = (last - epoch).days if last else None
    days = [d for d in partition_folders(spark, path) if (low is None or d >= low) and (high is None or d <= high)]
    return read_partitions(spark, path, PARTITION, MART, days).drop(PARTITION)


DAILY_SALES_SQL = with_(REVENUE_LINES, "people AS (SELECT DISTINCT customer_id, segment FROM customers)") + """
SELECT order_date, store_id, channel, segment, category_id, count(*)::BIGINT AS lines, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(net_revenue), 0)::DECIMAL(38,6) AS net_revenue, coalesce(sum(quantity * cost_price), 0)::DECIMAL(38,2) AS goods_cost
FROM revenue_lines LEFT JOIN people USING (customer_id) LEFT JOIN products USING (product_id) GROUP BY ALL"""
