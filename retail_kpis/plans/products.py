"""Product indicators: hidden gems, best sellers, Pareto classes, below-cost sales, pairs and returns.

Line-level revenue is always summed per product before it meets the product
and category dimensions, so the hottest product is reduced by partial
aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_kpis.functions.money import MONEY, money_sum, net_amount, pct, ratio, round_money
from retail_kpis.functions.sqltext import (CURRENT_ORDERS, LINES, NET_AMOUNT, ORDER_TOTALS, PRODUCT_CATEGORIES,
                                           REVENUE_LINES, money_sql, ratio_sql, with_)
from retail_kpis.operators.measures import distinct_lines
from retail_kpis.operators.ordering import running_total
from retail_kpis.plans.sales import product_categories


def product_sales(lines: DataFrame) -> DataFrame:
    """Units and unrounded net revenue per product of the given lines."""
    net = F.col("net_revenue") if "net_revenue" in lines.columns else net_amount()
    return lines.groupBy("product_id").agg(
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).cast("long").alias("units_sold"),
        money_sum(net).alias("revenue"))


def high_margin_low_volume(products: DataFrame, categories: DataFrame, sales: DataFrame) -> DataFrame:
    """Products at or above the catalogue's median margin and at or below its median units sold.

    ``sales`` holds units_sold and revenue per product_id. Margins are rounded
    to hundredths before the medians; the medians are exact and interpolated
    and are taken over integer hundredths so a midpoint is exact. They are
    computed once as scalar subqueries, not joined to every product.
    """
    catalogue = product_categories(products, categories).select(
        "product_id", "product", "category",
        ratio(F.col("sale_price") - F.col("cost_price"), "sale_price").alias("margin_pct"))
    joined = (catalogue.join(sales, "product_id", "left")
              .select("product_id", "product", "category", "margin_pct",
                      F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
                      F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue")))
    hundredths = (F.col("margin_pct") * 100).cast("long")
    median_margin = joined.select(F.percentile(hundredths, 0.5).alias("m")).scalar()
    median_units = joined.select(F.percentile("units_sold", 0.5).alias("u")).scalar()
    picked = joined.filter((hundredths >= median_margin) & (F.col("units_sold") <= median_units))
    return (picked.select(
        "product_id", "product", "category", F.col("margin_pct").cast("decimal(38,2)"), "units_sold",
        round_money("revenue").alias("revenue"),
        F.round(median_margin.cast("decimal(38,1)") / 100, 2).cast("decimal(38,2)").alias("median_margin_pct"),
        F.round(median_units.cast("decimal(38,6)"), 1).cast("decimal(38,1)").alias("median_units"))
        .orderBy(F.desc("margin_pct"), F.asc("units_sold"), F.asc("product_id")))


def top_products_per_category(revenue_lines: DataFrame, products: DataFrame, categories: DataFrame,
                              n: int = 5) -> DataFrame:
    """The ``n`` products with the highest net revenue within each category name."""
    per = product_sales(revenue_lines).join(
        product_categories(products, categories).select("product_id", "product", "category"), "product_id")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_id")))
    return (per.withColumn("rank", rank).filter(F.col("rank") <= n)
            .select("category", F.col("rank").cast("int"), "product_id", "product",
                    F.col("units_sold").cast("long").alias("units"), round_money("revenue").alias("net_revenue")))


def product_pareto_abc(revenue_lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Classes A, B and C by cumulative share of revenue, best sellers first.

    The running share uses a range-partitioned running total rather than a
    global window, so the catalogue never lands in one task.
    """
    per = (revenue_lines.groupBy("product_id").agg(money_sum("net_revenue").alias("revenue"))
           .filter(F.col("revenue") > 0))
    total = per.select(F.sum("revenue")).scalar()
    running = running_total(per, [F.desc("revenue"), F.asc("product_id")], "revenue", "cum", partitions)
    before = F.col("cum") - F.col("revenue")
    share_before = F.col("_before_pct")
    return (running.withColumn("_before_pct", (before * 100).cast("decimal(38,6)"))
            .select("product_id", round_money("revenue").alias("net_revenue"),
                    ratio("cum", total).alias("cumulative_pct"),
                    F.when(share_before < F.lit(80) * total, "A")
                    .when(share_before < F.lit(95) * total, "B").otherwise("C").alias("abc_class")))


def below_cost_sales(revenue_lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Completed-order lines sold below quantity × catalogue cost, with the margin lost, per category."""
    cats = product_categories(products, categories).select("product_id", "category", "cost_price")
    lines = revenue_lines.select("product_id", "quantity", "net_revenue").join(cats, "product_id")
    cost = (F.col("quantity") * F.col("cost_price")).cast(MONEY)
    below = lines.filter(F.col("net_revenue") < cost)
    per = below.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines_below_cost"), F.sum(F.col("quantity").cast("long")).alias("units"),
        money_sum(cost - F.col("net_revenue")).alias("lost"))
    return per.select("category", F.col("lines_below_cost").cast("long"), F.col("units").cast("long"),
                      round_money("lost").alias("lost_margin"))


def product_pairs(revenue_lines: DataFrame, min_orders: int = 10) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` completed orders.

    ``revenue_lines`` needs only order_id and product_id (basket items will do).

    Apriori pruning: a pair can only reach the threshold if both products do,
    so baskets are cut to frequent products before pairs are formed.
    """
    baskets = revenue_lines.select("order_id", "product_id").distinct()
    n_baskets = baskets.select(F.count_distinct("order_id")).scalar()
    item_counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = item_counts.filter(F.col("n") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .filter(F.col("orders_together") >= min_orders))
    na = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("na"))
    nb = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("nb"))
    out = pairs.join(na, "product_a").join(nb, "product_b")
    return out.select(
        "product_a", "product_b", F.col("orders_together").cast("long"),
        pct("orders_together", n_baskets).alias("support_pct"),
        pct("orders_together", "na").alias("confidence_a_pct"),
        pct("orders_together", "nb").alias("confidence_b_pct"),
        (F.col("orders_together").cast("double") * n_baskets.cast("double")
         / (F.col("na").cast("double") * F.col("nb").cast("double"))).alias("lift"))


def return_rate_by_category(current: DataFrame, order_lines: DataFrame, product_returns: DataFrame,
                            products: DataFrame, categories: DataFrame) -> DataFrame:
    """Returned lines and refunds against lines sold, per category name."""
    sold_orders = current.filter(F.col("status").isin("completed", "returned")).select("order_id")
    sold = (distinct_lines(order_lines).join(sold_orders, "order_id", "left_semi")
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_sold")))
    returns = (product_returns.dropDuplicates(["return_id"]).join(sold_orders, "order_id", "left_semi")
               .groupBy("product_id").agg(F.count(F.lit(1)).alias("returns"),
                                          money_sum("refund_amount").alias("refunds")))
    per_product = sold.join(returns, "product_id", "full")
    joined = per_product.join(product_categories(products, categories).select("product_id", "category"), "product_id")
    per = joined.groupBy("category").agg(
        F.coalesce(F.sum("lines_sold"), F.lit(0)).alias("lines_sold"),
        F.coalesce(F.sum("returns"), F.lit(0)).alias("returns"),
        money_sum("refunds").alias("refund_total"))
    return per.select("category", F.col("lines_sold").cast("long"), F.col("returns").cast("long"),
                      pct("returns", "lines_sold").alias("return_rate_pct"),
                      round_money("refund_total").alias("refund_total"))


def return_reasons(product_returns: DataFrame) -> DataFrame:
    """Returns and refunds per month and stated reason, with the reason's share of the month's returns."""
    per = (product_returns.dropDuplicates(["return_id"])
           .groupBy(F.trunc("returned_on", "month").alias("month"), "reason")
           .agg(F.count(F.lit(1)).alias("returns"), money_sum("refund_amount").alias("refund_total")))
    month_total = F.sum("returns").over(Window.partitionBy("month"))
    return per.select("month", "reason", F.col("returns").cast("long"), round_money("refund_total").alias("refund_total"),
                      pct("returns", month_total).alias("share_pct"))


def refund_exceeds_sale(product_returns: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Returns with no matching sold line, or whose refund exceeds the line's value.

    Line value is the sum of the net amounts of the return's order and
    product, rounded to cents; order status plays no part.
    """
    line_value = (distinct_lines(order_lines).groupBy("order_id", "product_id")
                  .agg(round_money(money_sum(net_amount())).alias("line_value")))
    returns = product_returns.dropDuplicates(["return_id"]).select("return_id", "order_id", "product_id",
                                                                   "refund_amount")
    joined = returns.join(line_value, ["order_id", "product_id"], "left")
    issue = (F.when(F.col("line_value").isNull(), F.lit("no_line"))
             .when(F.col("refund_amount") > F.col("line_value"), F.lit("over_refund")))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("return_id", "order_id", "product_id", F.col("refund_amount").cast("decimal(38,2)"),
                    "line_value", "issue"))


def refund_rate_by_reason_and_store(current: DataFrame, order_totals: DataFrame,
                                    product_returns: DataFrame) -> DataFrame:
    """Returns and refunds per store and stated reason, against the store's completed net revenue.

    A return belongs to the store of its order's current version, whatever the
    order's status; returns of unknown orders drop. Returns are summed per
    (order, reason) before they meet the order table, and store revenue is one
    row per store, so neither join carries more than one row per key of the
    smaller side. The rate is NULL for a store without completed revenue.
    """
    per_order = (product_returns.dropDuplicates(["return_id"]).groupBy("order_id", "reason")
                 .agg(F.count(F.lit(1)).alias("returns"), money_sum("refund_amount").alias("refunds")))
    per = (per_order.join(current.select("order_id", "store_id"), "order_id", "inner")
           .groupBy("store_id", "reason")
           .agg(F.sum("returns").alias("returns"), money_sum("refunds").alias("refunds")))
    revenue = order_totals.groupBy("store_id").agg(money_sum("net_revenue").alias("store_revenue"))
    out = per.join(revenue, "store_id", "left")
    return out.select("store_id", "reason", F.col("returns").cast("long"), round_money("refunds").alias("refund_total"),
                      round_money(F.coalesce("store_revenue", F.lit(0))).alias("store_revenue"),
                      pct("refunds", "store_revenue").alias("refund_rate_pct"))


# --- reference SQL (DuckDB over the raw extracts) stating what each indicator returns ---------

def _hidden_gems_sql(sales_cte: str) -> str:
    return with_(PRODUCT_CATEGORIES, REVENUE_LINES) + f""",
sold AS ({sales_cte}),
catalogue AS (
  SELECT product_id, product, category, {ratio_sql('sale_price - cost_price', 'sale_price')} AS margin_pct,
         coalesce(units, 0)::BIGINT AS units_sold, CAST(coalesce(revenue, 0) AS DECIMAL(38,6)) AS revenue
  FROM product_categories LEFT JOIN sold USING (product_id)),
medians AS (SELECT quantile_cont(CAST(margin_pct * 100 AS BIGINT), 0.5) AS mm,
                   quantile_cont(units_sold, 0.5) AS mu FROM catalogue)
SELECT product_id, product, category, margin_pct, units_sold, {money_sql('revenue')} AS revenue,
       CAST(round(CAST(mm AS DECIMAL(38,1)) / 100, 2) AS DECIMAL(38,2)) AS median_margin_pct,
       CAST(round(CAST(mu AS DECIMAL(38,6)), 1) AS DECIMAL(38,1)) AS median_units
FROM catalogue, medians
WHERE CAST(margin_pct * 100 AS BIGINT) >= mm AND units_sold <= mu
ORDER BY margin_pct DESC, units_sold, product_id"""


HIGH_MARGIN_LOW_VOLUME_SQL = _hidden_gems_sql(
    f"SELECT product_id, sum(quantity) AS units, sum({NET_AMOUNT}) AS revenue FROM lines GROUP BY 1")

HIGH_MARGIN_LOW_VOLUME_COMPLETED_SQL = _hidden_gems_sql(
    "SELECT product_id, sum(quantity) AS units, sum(net_revenue) AS revenue FROM revenue_lines GROUP BY 1")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_(REVENUE_LINES, PRODUCT_CATEGORIES) + f""",
per AS (SELECT product_id, sum(quantity) AS units, coalesce(sum(net_revenue), 0) AS rev
        FROM revenue_lines GROUP BY 1),
ranked AS (SELECT category, product_id, product, units, rev,
                  row_number() OVER (PARTITION BY category ORDER BY rev DESC, product_id) AS rank
           FROM per JOIN product_categories USING (product_id))
SELECT category, rank::INT AS rank, product_id, product, units::BIGINT AS units, {money_sql('rev')} AS net_revenue
FROM ranked WHERE rank <= 5"""

PRODUCT_PARETO_ABC_SQL = with_(REVENUE_LINES) + f""",
per AS (SELECT product_id, sum(net_revenue) AS rev FROM revenue_lines GROUP BY 1 HAVING sum(net_revenue) > 0),
run AS (SELECT product_id, rev, sum(rev) OVER (ORDER BY rev DESC, product_id) AS cum,
               sum(rev) OVER () AS total FROM per)
SELECT product_id, {money_sql('rev')} AS net_revenue, {ratio_sql('cum', 'total')} AS cumulative_pct,
       CASE WHEN (cum - rev) * 100 < 80 * total THEN 'A' WHEN (cum - rev) * 100 < 95 * total THEN 'B' ELSE 'C' END
         AS abc_class
FROM run"""

BELOW_COST_SALES_SQL = with_(REVENUE_LINES, PRODUCT_CATEGORIES) + f"""
SELECT category, count(*)::BIGINT AS lines_below_cost, sum(quantity)::BIGINT AS units,
       {money_sql('sum(quantity * cost_price - net_revenue)')} AS lost_margin
FROM revenue_lines JOIN product_categories USING (product_id)
WHERE net_revenue < quantity * cost_price GROUP BY category"""

PRODUCT_PAIRS_SQL = with_(REVENUE_LINES) + f""",
baskets AS (SELECT DISTINCT order_id, product_id FROM revenue_lines),
n AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
items AS (SELECT product_id, count(*) AS c FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT product_a, product_b, together::BIGINT AS orders_together, {ratio_sql('together', 'n.n')} AS support_pct,
       {ratio_sql('together', 'ia.c')} AS confidence_a_pct, {ratio_sql('together', 'ib.c')} AS confidence_b_pct,
       together::DOUBLE * n.n::DOUBLE / (ia.c::DOUBLE * ib.c::DOUBLE) AS lift
FROM pairs, n, items ia, items ib WHERE ia.product_id = product_a AND ib.product_id = product_b"""

RETURN_RATE_BY_CATEGORY_SQL = with_(CURRENT_ORDERS, LINES, PRODUCT_CATEGORIES) + f""",
sold_orders AS (SELECT order_id FROM current_orders WHERE status IN ('completed', 'returned')),
sold AS (SELECT product_id, count(*) AS lines_sold FROM lines WHERE order_id IN (SELECT order_id FROM sold_orders)
         GROUP BY 1),
ret AS (SELECT product_id, count(*) AS returns, sum(refund_amount) AS refunds
        FROM (SELECT DISTINCT * FROM product_returns) WHERE order_id IN (SELECT order_id FROM sold_orders) GROUP BY 1),
per AS (SELECT coalesce(s.product_id, r.product_id) AS product_id, coalesce(lines_sold, 0) AS lines_sold,
               coalesce(returns, 0) AS returns, refunds FROM sold s FULL JOIN ret r USING (product_id))
SELECT category, sum(lines_sold)::BIGINT AS lines_sold, sum(returns)::BIGINT AS returns,
       {ratio_sql('sum(returns)', 'sum(lines_sold)')} AS return_rate_pct,
       {money_sql('coalesce(sum(refunds), 0)')} AS refund_total
FROM per JOIN product_categories USING (product_id) GROUP BY category"""

RETURN_REASONS_SQL = f"""
WITH r AS (SELECT date_trunc('month', returned_on)::DATE AS month, reason, count(*) AS returns,
                  sum(refund_amount) AS refunds FROM (SELECT DISTINCT * FROM product_returns) GROUP BY 1, 2)
SELECT month, reason, returns::BIGINT AS returns, {money_sql('refunds')} AS refund_total,
       {ratio_sql('returns', 'sum(returns) OVER (PARTITION BY month)')} AS share_pct
FROM r"""

REFUND_EXCEEDS_SALE_SQL = with_(LINES) + f""",
value AS (SELECT order_id, product_id, {money_sql(f'coalesce(sum({NET_AMOUNT}), 0)')} AS line_value
          FROM lines GROUP BY 1, 2),
j AS (SELECT r.return_id, r.order_id, r.product_id, r.refund_amount, v.line_value,
             CASE WHEN v.line_value IS NULL THEN 'no_line' WHEN r.refund_amount > v.line_value THEN 'over_refund' END
               AS issue
      FROM (SELECT DISTINCT * FROM product_returns) r LEFT JOIN value v USING (order_id, product_id))
SELECT return_id, order_id, product_id, CAST(refund_amount AS DECIMAL(38,2)) AS refund_amount, line_value, issue
FROM j WHERE issue IS NOT NULL"""

REFUND_RATE_BY_REASON_AND_STORE_SQL = with_(ORDER_TOTALS) + f""",
per AS (SELECT o.store_id, r.reason, count(*) AS returns, sum(r.refund_amount) AS refunds
        FROM (SELECT DISTINCT * FROM product_returns) r JOIN current_orders o USING (order_id) GROUP BY 1, 2),
rev AS (SELECT store_id, sum(net_revenue) AS store_revenue FROM order_totals GROUP BY 1)
SELECT store_id, reason, returns::BIGINT AS returns, {money_sql('coalesce(refunds, 0)')} AS refund_total,
       {money_sql('coalesce(store_revenue, 0)')} AS store_revenue,
       {ratio_sql('coalesce(refunds, 0)', 'store_revenue')} AS refund_rate_pct
FROM per LEFT JOIN rev USING (store_id)"""
