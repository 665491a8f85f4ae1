"""Inventory indicators: low stock, dead stock, stock cover and stock value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpis.functions.dates import between_dates
from retail_kpis.functions.money import MONEY, money_sum, ratio, round_money
from retail_kpis.functions.sqltext import REVENUE_LINES, money_sql, ratio_sql, with_

AS_OF = dt.date(2026, 5, 14)


def distinct_inventory(inventory: DataFrame) -> DataFrame:
    """One row per (product, store); stored repeats of a pair are identical."""
    return inventory.dropDuplicates(["product_id", "store_id"])


def low_stock_alerts(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Product-store pairs at or below their minimum stock, with the shortfall."""
    low = distinct_inventory(inventory).filter(F.col("stock_on_hand") <= F.col("stock_minimum"))
    return (low.join(products.select("product_id", F.col("name").alias("product")), "product_id", "left")
            .select("product_id", "store_id", "product", "stock_on_hand", "stock_minimum",
                    (F.col("stock_minimum") - F.col("stock_on_hand")).cast("int").alias("shortfall")))


def _store_product_sales(revenue_lines: DataFrame) -> DataFrame:
    return revenue_lines.groupBy("product_id", "store_id")


def dead_stock(inventory: DataFrame, revenue_lines: DataFrame, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """Stocked pairs with no completed sale at that store in the ``days`` days ending on ``as_of`` (inclusive)."""
    first = as_of - dt.timedelta(days=days - 1)
    sales = _store_product_sales(revenue_lines).agg(
        F.max("order_date").alias("last_sale_date"),
        F.max(between_dates("order_date", first, as_of).cast("int")).alias("recent"))
    stocked = distinct_inventory(inventory).filter(F.col("stock_on_hand") > 0)
    joined = stocked.join(sales, ["product_id", "store_id"], "left")
    return (joined.filter(F.coalesce(F.col("recent"), F.lit(0)) == 0)
            .select("product_id", "store_id", "stock_on_hand", "last_restocked_on", "last_sale_date"))


def stock_cover_days(inventory: DataFrame, revenue_lines: DataFrame, as_of: dt.date = AS_OF,
                     days: int = 28) -> DataFrame:
    """Days of stock left at each pair at the rate of the last ``days`` days of completed sales."""
    first = as_of - dt.timedelta(days=days - 1)
    recent = (revenue_lines.filter(between_dates("order_date", first, as_of))
              .groupBy("product_id", "store_id")
              .agg(F.sum(F.col("quantity").cast("long")).alias("units")))
    joined = distinct_inventory(inventory).join(recent, ["product_id", "store_id"], "left")
    units = F.coalesce("units", F.lit(0)).cast("long")
    cover = F.when(units > 0, ratio(F.col("stock_on_hand").cast("long") * days, units, factor=1, scale=1))
    return joined.select("product_id", "store_id", "stock_on_hand", units.alias("units_28d"),
                         cover.alias("cover_days"))


def inventory_value_by_store(inventory: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Products stocked, units on hand and stock value at cost per store."""
    inv = distinct_inventory(inventory).join(products.select("product_id", "cost_price"), "product_id", "left")
    per = inv.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("products_stocked"), F.sum(F.col("stock_on_hand").cast("long")).alias("units"),
        money_sum(F.col("stock_on_hand") * F.col("cost_price")).alias("value"))
    out = stores.select("store_id", F.col("name").alias("store")).join(per, "store_id", "left")
    return out.select("store_id", "store", F.coalesce("products_stocked", F.lit(0)).cast("long").alias("products_stocked"),
                      F.coalesce("units", F.lit(0)).cast("long").alias("units_on_hand"),
                      round_money(F.coalesce("value", F.lit(0)).cast(MONEY)).alias("stock_value"))


# --- reference SQL (DuckDB over the raw extracts) stating what each indicator returns ---------

_STOCK = "stock AS (SELECT DISTINCT * FROM inventory)"

LOW_STOCK_ALERTS_SQL = """
WITH stock AS (SELECT DISTINCT * FROM inventory)
SELECT s.product_id, s.store_id, p.name AS product, s.stock_on_hand, s.stock_minimum,
       (s.stock_minimum - s.stock_on_hand)::INT AS shortfall
FROM stock s LEFT JOIN products p USING (product_id) WHERE s.stock_on_hand <= s.stock_minimum"""

DEAD_STOCK_SQL = with_(REVENUE_LINES, _STOCK) + """,
sales AS (SELECT product_id, store_id, max(order_date) AS last_sale_date,
                 bool_or(order_date BETWEEN DATE '2026-02-14' AND DATE '2026-05-14') AS recent
          FROM revenue_lines GROUP BY 1, 2)
SELECT product_id, store_id, stock_on_hand, last_restocked_on, last_sale_date
FROM stock LEFT JOIN sales USING (product_id, store_id)
WHERE stock_on_hand > 0 AND NOT coalesce(recent, false)"""

STOCK_COVER_DAYS_SQL = with_(REVENUE_LINES, _STOCK) + f""",
recent AS (SELECT product_id, store_id, sum(quantity) AS units FROM revenue_lines
           WHERE order_date BETWEEN DATE '2026-04-17' AND DATE '2026-05-14' GROUP BY 1, 2)
SELECT product_id, store_id, stock_on_hand, coalesce(units, 0)::BIGINT AS units_28d,
       CASE WHEN coalesce(units, 0) > 0 THEN {ratio_sql('stock_on_hand * 28', 'units', factor=1, scale=1)} END
         AS cover_days
FROM stock LEFT JOIN recent USING (product_id, store_id)"""

INVENTORY_VALUE_BY_STORE_SQL = with_(_STOCK) + f""",
per AS (SELECT store_id, count(*) AS products_stocked, sum(stock_on_hand) AS units,
               sum(stock_on_hand * p.cost_price) AS value
        FROM stock LEFT JOIN products p USING (product_id) GROUP BY store_id)
SELECT s.store_id, s.name AS store, coalesce(products_stocked, 0)::BIGINT AS products_stocked,
       coalesce(units, 0)::BIGINT AS units_on_hand, {money_sql('coalesce(value, 0)')} AS stock_value
FROM stores s LEFT JOIN per USING (store_id)"""
