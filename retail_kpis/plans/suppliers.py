"""Suppliers: loading their extract, and what each one's products earn and how often they come back defective."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_kpis.functions.money import MONEY, money_sum, net_amount, pct, round_money
from retail_kpis.functions.sqltext import CURRENT_ORDERS, LINES, NET_AMOUNT, money_sql, ratio_sql, with_
from retail_kpis.operators.measures import distinct_lines
from retail_kpis.sources.writers import reload_table_at

NAME_LENGTH, COUNTRY_LENGTH = 150, 100


def _broken_rules() -> Column:
    rules = {
        "country_length": F.length("country") > COUNTRY_LENGTH,
        "country_null": F.col("country").isNull(),
        "delivery_days_null": F.col("delivery_days").isNull(),
        "delivery_days_positive": F.col("delivery_days") <= 0,
        "name_length": F.length("name") > NAME_LENGTH,
        "name_null": F.col("name").isNull(),
        "rating_null": F.col("rating").isNull(),
        "rating_range": ~F.col("rating").between(1, 5),
    }
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def load_suppliers(suppliers: DataFrame, products: DataFrame, folder: str) -> DataFrame:
    """Write accepted and rejected suppliers under ``folder`` and tell the state of every supplier on file or in use.

    ``suppliers`` may be empty; all suppliers that products name are then missing.
    """
    checked = suppliers.withColumn("broken_rules", _broken_rules())
    accepted = reload_table_at(
        checked.where(F.size("broken_rules") == 0).drop("broken_rules").withColumn("rating", F.col("rating").cast("decimal(3,1)")),
        os.path.join(folder, "accepted"))
    rejected = reload_table_at(checked.where(F.size("broken_rules") > 0), os.path.join(folder, "rejected"))
    none = F.array().cast("array<string>")
    on_file = (accepted.select("supplier_id", F.lit("accepted").alias("state"), none.alias("broken_rules"))
               .unionByName(rejected.select("supplier_id", F.lit("rejected").alias("state"), "broken_rules")))
    named = products.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("products"))
    return on_file.join(named, "supplier_id", "full").select(
        "supplier_id", F.coalesce("state", F.lit("missing")).alias("state"), F.coalesce("broken_rules", none).alias("broken_rules"),
        F.coalesce("products", F.lit(0)).cast("long").alias("products"))


def supplier_scorecard(suppliers: DataFrame, products: DataFrame, orders: DataFrame, order_lines: DataFrame,
                       product_returns: DataFrame) -> DataFrame:
    """Revenue, margin and share of defective lines per supplier, beside delivery time and rating.

    ``orders`` holds current orders. Lines and returns are summed per product
    before they meet the catalogue.
    """
    sold = orders.where(F.col("status").isin("completed", "returned")).select("order_id", "status")
    earns = F.col("status") == "completed"
    lines = (distinct_lines(order_lines).join(sold, "order_id").groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("lines_sold"), money_sum(F.when(earns, net_amount())).alias("net_revenue"),
                  F.sum(F.when(earns, F.col("quantity").cast("long"))).alias("units")))
    defective = (product_returns.where("reason = 'defective'").dropDuplicates().join(sold, "order_id", "left_semi")
                 .groupBy("product_id").agg(F.count(F.lit(1)).alias("defective")))
    per = (products.select("product_id", "supplier_id", "cost_price").join(lines, "product_id", "left")
           .join(defective, "product_id", "left").groupBy("supplier_id")
           .agg(F.count(F.lit(1)).alias("products"), money_sum("net_revenue").alias("net_revenue"),
                money_sum(F.col("units") * F.col("cost_price")).alias("cost"),
                F.sum("lines_sold").alias("lines_sold"), F.sum("defective").alias("defective_returns")))
    out = suppliers.select("supplier_id", "delivery_days", "rating").join(per, "supplier_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("products", "lines_sold", "defective_returns")}
    revenue, cost = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("net_revenue", "cost"))
    return out.select("supplier_id", "delivery_days", "rating", counts["products"].alias("products"),
                      round_money(revenue).alias("net_revenue"), round_money(revenue - cost).alias("gross_margin"),
                      counts["lines_sold"].alias("lines_sold"), counts["defective_returns"].alias("defective_returns"),
                      pct(counts["defective_returns"], counts["lines_sold"]).alias("defective_pct"))


# --- reference SQL (DuckDB over the raw extracts) stating what each query returns ---------

LOAD_SUPPLIERS_SQL = """
WITH checked AS (SELECT supplier_id, list_sort(list_filter([
         CASE WHEN name IS NULL THEN 'name_null' WHEN length(name) > 150 THEN 'name_length' END,
         CASE WHEN country IS NULL THEN 'country_null' WHEN length(country) > 100 THEN 'country_length' END,
         CASE WHEN delivery_days IS NULL THEN 'delivery_days_null' WHEN delivery_days <= 0 THEN 'delivery_days_positive' END,
         CASE WHEN rating IS NULL THEN 'rating_null' WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_range' END],
         lambda x: x IS NOT NULL)) AS broken FROM suppliers),
named AS (SELECT supplier_id, count(*) AS n FROM products GROUP BY 1)
SELECT supplier_id, CASE WHEN broken IS NULL THEN 'missing' WHEN len(broken) > 0 THEN 'rejected' ELSE 'accepted' END AS state,
       coalesce(broken, []::VARCHAR[]) AS broken_rules, coalesce(n, 0)::BIGINT AS products
FROM checked FULL JOIN named USING (supplier_id)"""

SUPPLIER_SCORECARD_SQL = with_(CURRENT_ORDERS, LINES) + f""",
sold AS (SELECT supplier_id, o.status, {NET_AMOUNT} AS net, quantity * cost_price AS cost
         FROM lines JOIN current_orders o USING (order_id) JOIN products USING (product_id)
         WHERE o.status IN ('completed', 'returned')),
earned AS (SELECT supplier_id, count(*) AS n, coalesce(sum(net) FILTER (WHERE status = 'completed'), 0) AS net,
                  coalesce(sum(cost) FILTER (WHERE status = 'completed'), 0) AS cost FROM sold GROUP BY 1),
back AS (SELECT supplier_id, count(*) AS n FROM (SELECT DISTINCT * FROM product_returns) r
         JOIN current_orders o USING (order_id) JOIN products USING (product_id)
         WHERE reason = 'defective' AND o.status IN ('completed', 'returned') GROUP BY 1)
SELECT s.supplier_id, s.delivery_days, s.rating,
       (SELECT count(*) FROM products p WHERE p.supplier_id = s.supplier_id)::BIGINT AS products,
       {money_sql('coalesce(e.net, 0)')} AS net_revenue, {money_sql('coalesce(e.net - e.cost, 0)')} AS gross_margin,
       coalesce(e.n, 0)::BIGINT AS lines_sold, coalesce(b.n, 0)::BIGINT AS defective_returns,
       {ratio_sql('coalesce(b.n, 0)', 'coalesce(e.n, 0)')} AS defective_pct
FROM suppliers s LEFT JOIN earned e USING (supplier_id) LEFT JOIN back b USING (supplier_id)"""
