"""Moving and ordering stock: transfers between stores first, then purchase orders to suppliers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_kpis.functions.dates import between_dates
from retail_kpis.functions.money import round_money
from retail_kpis.functions.sqltext import REVENUE_LINES, money_sql, with_
from retail_kpis.plans.inventory import AS_OF, distinct_inventory, stock_cover_days
from retail_kpis.sources.writers import replace_table
from retail_kpis.session import shared_dir

SALES_DAYS = 28
DEMAND_DAYS = 90
#: Standard deviations of demand to hold in reserve.
SAFETY = 1.65


def plan_stock_transfers(inventory: DataFrame) -> DataFrame:
    """Transfers that cover stores short of a product from stores with units to spare, largest amounts first.

    Laid end to end, the units that stores lack and those that others can spare
    are two rulers for each product. Between two neighbouring marks of either ruler
    lie units of one giving and one receiving store, so one pass over the marks
    gives the transfers without pairing stores.
    """
    surplus = F.col("stock_on_hand").cast("long") - F.col("stock_minimum")
    amounts = (distinct_inventory(inventory).where("stock_minimum is not null")
               .select("product_id", "store_id", (surplus > 0).alias("gives"), F.abs(surplus).alias("amount")).where("amount > 0"))
    served = Window.partitionBy("product_id", "gives").orderBy(F.desc("amount"), "store_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    marks = (amounts.withColumn("mark", F.sum("amount").over(served)).groupBy("product_id", "mark")
             .agg(F.max(F.when(F.col("gives"), F.col("store_id"))).alias("giver"),
                  F.max(F.when(~F.col("gives"), F.col("store_id"))).alias("taker")))
    backwards = Window.partitionBy("product_id").orderBy(F.desc("mark"))
    until_here = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marks.select(
        "product_id", F.last("giver", True).over(until_here).alias("from_store_id"),
        F.last("taker", True).over(until_here).alias("to_store_id"),
        (F.col("mark") - F.lead("mark", 1, 0).over(backwards)).alias("units"),
    ).where("from_store_id is not null and to_store_id is not null")


def plan_replenishment(inventory: DataFrame, revenue_lines: DataFrame, products: DataFrame, suppliers: DataFrame,
                       folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """What to order so that stock stays above its minimum until the delivery arrives.

    Purchase orders go to ``folder/purchase_orders``, in one folder per supplier.
    Pairs that can't be planned go to ``folder/unplanned`` with the reason. A large
    supplier's order is written by several tasks.
    """
    spark = inventory.sparkSession
    shared_dir(spark)
    sold = stock_cover_days(inventory, revenue_lines, as_of, SALES_DAYS).select("product_id", "store_id", "units_28d")
    stock = distinct_inventory(inventory).select("product_id", "store_id", "stock_on_hand", "stock_minimum")
    known = products.select("product_id", "supplier_id", "cost_price", F.lit(True).alias("has_product"))
    delivery = suppliers.select("supplier_id", "delivery_days", F.lit(True).alias("has_supplier"))
    reason = (F.when(F.col("has_product").isNull(), "unknown product").when(F.col("has_supplier").isNull(), "unknown supplier")
              .when(F.col("cost_price").isNull(), "no cost price").when(F.col("delivery_days").isNull(), "no delivery time")
              .when(F.col("delivery_days") <= 0, "delivery time not positive"))
    # In units times the days of sales, which keeps the need a whole number until it is rounded up.
    need = (SALES_DAYS * (F.coalesce("stock_minimum", F.lit(0)).cast("long") - F.col("stock_on_hand"))
            + F.greatest("units_28d", F.lit(0)) * F.col("delivery_days"))
    pairs = (stock.join(sold, ["product_id", "store_id"]).join(known, "product_id", "left").join(delivery, "supplier_id", "left")
             .select("product_id", "store_id", "supplier_id", "cost_price", need.alias("need"), reason.alias("reason")).checkpoint())
    units = F.call_function("div", F.col("need") + (SALES_DAYS - 1), F.lit(SALES_DAYS))
    orders = (pairs.where("reason is null and need > 0").withColumn("order_units", units)
              .select("product_id", "store_id", "supplier_id", "order_units",
                      round_money(F.col("order_units") * F.col("cost_price")).alias("order_cost")))
    replace_table(pairs.where("reason is not null").select("product_id", "store_id", "supplier_id", "reason"),
                  os.path.join(folder, "unplanned"))
    path = os.path.join(folder, "purchase_orders")
    orders.repartitionByRange("supplier_id", "store_id", "product_id").write.partitionBy("supplier_id").parquet(path)
    return spark.read.schema(orders.schema).parquet(path).select(*orders.columns)


def needed_stock(inventory: DataFrame, revenue_lines: DataFrame, products: DataFrame, suppliers: DataFrame,
                 as_of: dt.date = AS_OF, days: int = DEMAND_DAYS) -> DataFrame:
    """Units that cover demand until a delivery arrives in 95 of 100 cases, for every pair of product and store.

    Demand of a day is what was sold, never below 0. ``reason`` says why a pair has no ``needed_units``.
    """
    first = as_of - dt.timedelta(days=days - 1)
    sold = (revenue_lines.where(between_dates("order_date", first, as_of)).groupBy("product_id", "store_id", "order_date")
            .agg(F.sum(F.col("quantity").cast("long")).alias("units")).where("units > 0")
            .groupBy("product_id", "store_id").agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("units")).alias("squares")))
    wait = suppliers.select("supplier_id", "delivery_days", F.lit(True).alias("has_supplier"))
    known = products.select("product_id", "supplier_id", F.lit(True).alias("has_product")).join(wait, "supplier_id", "left")
    reason = (F.when(F.col("has_product").isNull(), "unknown product").when(F.col("has_supplier").isNull(), "unknown supplier")
              .when(F.col("delivery_days").isNull(), "no delivery time").when(F.col("delivery_days") <= 0, "delivery time not positive"))
    units, squares = (F.coalesce(c, F.lit(0)).cast("long") for c in ("units", "squares"))
    spread = F.sqrt((days * squares - units * units).cast("double")) / days
    needed = (units * F.col("delivery_days")).cast("double") / days + SAFETY * spread * F.sqrt(F.col("delivery_days").cast("double"))
    return (distinct_inventory(inventory).join(sold, ["product_id", "store_id"], "left").join(known, "product_id", "left")
            .select(*inventory.columns, units.alias("units_90d"), reason.alias("reason"), F.when(reason.isNull(), needed).alias("needed_units")))


def recompute_stock_minimums(inventory: DataFrame, revenue_lines: DataFrame, products: DataFrame, suppliers: DataFrame,
                             folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Write the inventory with minimums that follow from demand and delivery times, and return both for comparison.

    ``folder/inventory`` has the new minimums, ``folder/kept`` the pairs that keep their old one, with the reason.
    """
    shared_dir(inventory.sparkSession)
    pairs = needed_stock(inventory, revenue_lines, products, suppliers, as_of).checkpoint()
    minimum = F.coalesce(F.ceil("needed_units").cast("int"), F.col("stock_minimum")).alias("stock_minimum")
    replace_table(pairs.select(*[minimum if c == "stock_minimum" else c for c in inventory.columns]), os.path.join(folder, "inventory"))
    replace_table(pairs.where("reason is not null").select("product_id", "store_id", "stock_minimum", "reason"), os.path.join(folder, "kept"))
    return pairs.select("product_id", "store_id", "stock_minimum", "units_90d", "needed_units")


# --- reference SQL (DuckDB over the raw extracts) stating what each plan returns ---------

PLAN_STOCK_TRANSFERS_SQL = """
WITH stock AS (SELECT DISTINCT product_id, store_id, stock_on_hand - stock_minimum AS surplus FROM inventory
               WHERE stock_minimum IS NOT NULL),
spans AS (SELECT product_id, store_id, surplus > 0 AS gives, abs(surplus) AS amount,
                 sum(abs(surplus)) OVER (PARTITION BY product_id, surplus > 0 ORDER BY abs(surplus) DESC, store_id) AS upto
          FROM stock WHERE surplus <> 0)
SELECT g.product_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
       (least(g.upto, t.upto) - greatest(g.upto - g.amount, t.upto - t.amount))::BIGINT AS units
FROM spans g JOIN spans t ON g.product_id = t.product_id AND g.gives AND NOT t.gives
 AND least(g.upto, t.upto) > greatest(g.upto - g.amount, t.upto - t.amount)"""

PLAN_REPLENISHMENT_SQL = with_(REVENUE_LINES) + f""",
recent AS (SELECT product_id, store_id, greatest(sum(quantity), 0) AS units FROM revenue_lines
           WHERE order_date BETWEEN DATE '2026-04-17' AND DATE '2026-05-14' GROUP BY 1, 2),
needs AS (SELECT i.product_id, i.store_id, p.supplier_id, p.cost_price,
                 28 * (coalesce(i.stock_minimum, 0) - i.stock_on_hand) + coalesce(r.units, 0) * s.delivery_days AS need
          FROM (SELECT DISTINCT * FROM inventory) i JOIN products p USING (product_id)
          JOIN suppliers s ON s.supplier_id = p.supplier_id AND s.delivery_days > 0
          LEFT JOIN recent r ON r.product_id = i.product_id AND r.store_id = i.store_id
          WHERE p.cost_price IS NOT NULL)
SELECT product_id, store_id, supplier_id, ((need + 27) // 28)::BIGINT AS order_units,
       {money_sql('((need + 27) // 28) * cost_price')} AS order_cost
FROM needs WHERE need > 0"""


RECOMPUTE_STOCK_MINIMUMS_SQL = with_(REVENUE_LINES, """daily AS (
    SELECT product_id, store_id, greatest(coalesce(sum(quantity), 0), 0) AS units FROM revenue_lines
    WHERE order_date BETWEEN DATE '2026-02-14' AND DATE '2026-05-14' GROUP BY product_id, store_id, order_date)""", """sold AS (
    SELECT product_id, store_id, sum(units) AS n, sum(units * units) AS squares FROM daily GROUP BY ALL)""") + """
SELECT i.product_id, i.store_id, i.stock_minimum, coalesce(n, 0)::BIGINT AS units_90d,
       CASE WHEN delivery_days > 0 THEN coalesce(n, 0) / 90 * delivery_days
            + 1.65::DOUBLE * sqrt(coalesce(squares, 0) / 90 - (coalesce(n, 0) / 90) ** 2) * sqrt(delivery_days) END AS needed_units
FROM (SELECT DISTINCT * FROM inventory) i LEFT JOIN sold s ON s.product_id = i.product_id AND s.store_id = i.store_id
LEFT JOIN products p ON p.product_id = i.product_id LEFT JOIN suppliers USING (supplier_id)"""
