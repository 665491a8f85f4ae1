"""Sales indicators built on order totals and revenue lines.

Every indicator aggregates before it joins a dimension, so joins carry one row
per store, customer or product rather than one per order or line; this also
keeps hot keys (the flagship store, the walk-in customer, the tote bag) from
concentrating in one task. Windows run only over small aggregates whose size is
bounded by the calendar or by a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_kpis.functions.dates import in_years, month_start
from retail_kpis.functions.money import MONEY, mean, money_sum, pct, round_money
from retail_kpis.functions.sqltext import (CUSTOMERS, ORDER_TOTALS, PRODUCT_CATEGORIES, REVENUE_LINES, money_sql,
                                           ratio_sql, with_)
from retail_kpis.operators.gathering import parts_for


def _totals_by(order_totals: DataFrame, *keys) -> DataFrame:
    return order_totals.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"),
                                           money_sum("net_revenue").alias("net_revenue"))


def _share_of_total(df: DataFrame, value: str) -> DataFrame:
    """Adds ``_total``: the sum of ``value`` over the whole (small, aggregated) frame."""
    return df.withColumn("_total", F.sum(value).over(Window.partitionBy()))


def monthly_revenue(order_totals: DataFrame) -> DataFrame:
    """Completed orders and net revenue per calendar month; empty months are absent."""
    return (_totals_by(order_totals, month_start("order_date").alias("month"))
            .select("month", F.col("orders").cast("long"), round_money("net_revenue").alias("net_revenue")))


def top_stores(order_totals: DataFrame, stores: DataFrame, n: int = 10) -> DataFrame:
    """The n known stores with the highest net revenue; ties by store_id."""
    per_store = _totals_by(order_totals, "store_id")
    return (per_store.join(stores.select("store_id", F.col("name").alias("store")), "store_id", "inner")
            .orderBy(F.desc("net_revenue"), F.asc("store_id"))
            .limit(n)
            .select("store_id", "store", F.col("orders").cast("long"),
                    round_money("net_revenue").alias("net_revenue")))


def channel_mix(order_totals: DataFrame) -> DataFrame:
    """Orders, net revenue and revenue share per channel value as stored."""
    per_channel = _share_of_total(_totals_by(order_totals, "channel"), "net_revenue")
    return per_channel.select("channel", F.col("orders").cast("long"),
                              round_money("net_revenue").alias("net_revenue"),
                              pct("net_revenue", "_total").alias("share_pct"))


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their category name; products of unknown categories drop."""
    return (products.join(categories.select("category_id", F.col("name").alias("category")), "category_id", "inner")
            .select("product_id", F.col("name").alias("product"), "category", "cost_price", "sale_price"))


def category_margin(revenue_lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Realised gross margin per category name: net revenue less quantity × catalogue cost."""
    per_product = revenue_lines.groupBy("product_id").agg(
        money_sum("net_revenue").alias("net_revenue"),
        F.sum(F.col("quantity").cast("long")).alias("units"))
    joined = per_product.join(product_categories(products, categories), "product_id", "inner")
    per_cat = joined.groupBy("category").agg(
        money_sum("net_revenue").alias("net_revenue"),
        money_sum(F.col("units") * F.col("cost_price")).alias("cost"))
    return per_cat.select(
        "category", round_money("net_revenue").alias("net_revenue"), round_money("cost").alias("cost"),
        round_money(F.col("net_revenue") - F.col("cost")).alias("gross_margin"),
        pct(F.col("net_revenue") - F.col("cost"), "net_revenue").alias("margin_pct"))


def order_status_mix(current: DataFrame) -> DataFrame:
    """Current orders per status as stored, with their share of all current orders."""
    per_status = current.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    return (_share_of_total(per_status, "orders")
            .select("status", F.col("orders").cast("long"), pct("orders", "_total").alias("share_pct")))


def distinct_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id (stored repeats of a customer are identical)."""
    return customers.dropDuplicates(["customer_id"])


def avg_ticket_by_segment(order_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Average net revenue per completed order, per customer segment as stored."""
    per_customer = _totals_by(order_totals.filter(F.col("customer_id").isNotNull()), "customer_id")
    joined = per_customer.join(distinct_customers(customers).select("customer_id", "segment"), "customer_id")
    per_seg = joined.groupBy("segment").agg(F.sum("orders").alias("orders"),
                                            money_sum("net_revenue").alias("net_revenue"))
    return per_seg.select("segment", F.col("orders").cast("long"), round_money("net_revenue").alias("net_revenue"),
                          mean("net_revenue", "orders").alias("avg_ticket"))


def regional_sales(order_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores, distinct buyers, orders and net revenue per region; idle stores count."""
    store_region = stores.select("store_id", "region")
    per_store_customer = (order_totals.groupBy("store_id", "customer_id")
                          .agg(F.count(F.lit(1)).alias("orders"), money_sum("net_revenue").alias("net_revenue"))
                          .join(store_region, "store_id", "inner"))
    sales = per_store_customer.groupBy("region").agg(
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("orders").alias("orders"),
        money_sum("net_revenue").alias("net_revenue"))
    store_counts = store_region.groupBy("region").agg(F.count(F.lit(1)).alias("stores"))
    out = store_counts.join(sales, "region", "left").select(
        "region", "stores",
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("net_revenue", F.lit(0)).cast(MONEY).alias("net_revenue"))
    out = _share_of_total(out, "net_revenue")
    return out.select("region", F.col("stores").cast("long"), F.col("buyers").cast("long"),
                      F.col("orders").cast("long"), round_money("net_revenue").alias("net_revenue"),
                      mean("net_revenue", "stores").alias("revenue_per_store"),
                      pct("net_revenue", "_total").alias("share_pct"))


def store_performance(order_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Every store with orders, revenue, average ticket and its rank by revenue within its region."""
    per_store = _totals_by(order_totals, "store_id")
    out = (stores.select("store_id", F.col("name").alias("store"), "region")
           .join(per_store, "store_id", "left")
           .select("store_id", "store", "region",
                   F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                   F.coalesce("net_revenue", F.lit(0)).cast(MONEY).alias("net_revenue")))
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.desc("net_revenue")))
    return out.select("store_id", "store", "region", "orders", round_money("net_revenue").alias("net_revenue"),
                      mean("net_revenue", "orders").alias("avg_ticket"), rank.cast("int").alias("region_rank"))


def monthly_unrounded(order_totals: DataFrame) -> DataFrame:
    return _totals_by(order_totals, month_start("order_date").alias("month"))


def sales_yoy(order_totals: DataFrame) -> DataFrame:
    """Each month's revenue against the same calendar month a year earlier."""
    months = monthly_unrounded(order_totals).select("month", "net_revenue")
    prior = months.select(F.add_months("month", 12).alias("month"), F.col("net_revenue").alias("prior"))
    out = months.join(prior, "month", "left")
    return out.select("month", round_money("net_revenue").alias("net_revenue"),
                      round_money("prior").alias("prior_year_revenue"),
                      pct(F.col("net_revenue") - F.col("prior"), "prior").alias("growth_pct"))


def _year_pivot(df: DataFrame, keys: list[str], base_year: int, target_year: int) -> DataFrame:
    """Sums net_revenue of the two years side by side; a year without rows is NULL."""
    year = F.year("order_date")
    return df.filter(in_years("order_date", base_year, target_year)).groupBy(*keys).agg(
        F.sum(F.when(year == base_year, F.col("net_revenue"))).alias("base"),
        F.sum(F.when(year == target_year, F.col("net_revenue"))).alias("target"))


def _growth_columns(base: str = "base", target: str = "target"):
    b = F.coalesce(F.col(base), F.lit(0)).cast(MONEY)
    t = F.coalesce(F.col(target), F.lit(0)).cast(MONEY)
    return [round_money(b).alias("revenue_base"), round_money(t).alias("revenue_target"),
            round_money(t - b).alias("change_abs"),
            pct(F.col(target) - F.col(base), F.col(base)).alias("growth_pct")]


def category_yoy_growth(revenue_lines: DataFrame, products: DataFrame, categories: DataFrame,
                        base_year: int = 2024, target_year: int = 2025) -> DataFrame:
    """Category revenue in two years with absolute and percentage change; namesake categories merge."""
    per_product = _year_pivot(revenue_lines, ["product_id"], base_year, target_year)
    joined = per_product.join(product_categories(products, categories).select("product_id", "category"),
                              "product_id", "inner")
    per_cat = joined.groupBy("category").agg(F.sum("base").alias("base"), F.sum("target").alias("target"))
    return (per_cat.select("category", *_growth_columns())
            .orderBy(F.desc_nulls_last("growth_pct"), F.asc("category")))


def store_yoy_growth(order_totals: DataFrame, stores: DataFrame, base_year: int = 2024,
                     target_year: int = 2025) -> DataFrame:
    """Each store's revenue in two years with the change; stores without sales show zeros."""
    per_store = _year_pivot(order_totals, ["store_id"], base_year, target_year)
    out = stores.select("store_id", F.col("name").alias("store")).join(per_store, "store_id", "left")
    b = F.coalesce(F.col("base"), F.lit(0)).cast(MONEY)
    t = F.coalesce(F.col("target"), F.lit(0)).cast(MONEY)
    return out.select("store_id", "store", round_money(b).alias("revenue_base"),
                      round_money(t).alias("revenue_target"), round_money(t - b).alias("change_abs"),
                      pct(t - b, b).alias("growth_pct"))


def basket_size_by_channel(order_totals: DataFrame) -> DataFrame:
    """Average lines, units and ticket per completed order, per channel."""
    per = order_totals.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), F.sum("units").alias("units"),
        money_sum("net_revenue").alias("net_revenue"), F.max("lines").alias("max_lines"))
    return per.select("channel", F.col("orders").cast("long"), mean("lines", "orders").alias("avg_lines"),
                      mean("units", "orders").alias("avg_units"), mean("net_revenue", "orders").alias("avg_ticket"),
                      F.col("max_lines").cast("long"))


def daily_revenue_running(order_totals: DataFrame) -> DataFrame:
    """Daily revenue with its year-to-date total (a window over days, bounded by the calendar)."""
    per_day = _totals_by(order_totals, F.col("order_date").alias("day"))
    ytd = F.sum("net_revenue").over(Window.partitionBy(F.year("day")).orderBy("day")
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.select("day", F.col("orders").cast("long"), round_money("net_revenue").alias("net_revenue"),
                          round_money(ytd).alias("ytd_revenue"))


def rolling_7day_store_revenue(order_totals: DataFrame) -> DataFrame:
    """Each store's daily revenue and its revenue over the trailing seven calendar days."""
    per_day = order_totals.groupBy("store_id", F.col("order_date").alias("day")).agg(
        money_sum("net_revenue").alias("net_revenue"))
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("store_id").orderBy(day_no).rangeBetween(-6, 0)
    return per_day.select("store_id", "day", round_money("net_revenue").alias("net_revenue"),
                          round_money(F.sum("net_revenue").over(w)).alias("revenue_7d"))


def weekday_sales(order_totals: DataFrame) -> DataFrame:
    """Orders, revenue and average ticket per ISO weekday (1 = Monday) and channel."""
    weekday = ((F.dayofweek("order_date") + 5) % 7 + 1).cast("int")
    per = _totals_by(order_totals, weekday.alias("weekday"), "channel")
    return per.select("weekday", "channel", F.col("orders").cast("long"),
                      round_money("net_revenue").alias("net_revenue"),
                      mean("net_revenue", "orders").alias("avg_ticket"))


def discount_cost(revenue_lines: DataFrame) -> DataFrame:
    """Revenue given away through line discounts, per month and channel."""
    gross = (F.col("quantity") * F.col("unit_price")).cast(MONEY)
    per = revenue_lines.groupBy(month_start("order_date").alias("month"), "channel").agg(
        money_sum(gross).alias("gross"), money_sum("net_revenue").alias("net"),
        F.count_if(F.col("discount_pct") > 0).alias("discounted_lines"))
    return per.select("month", "channel", round_money("gross").alias("gross_revenue"),
                      round_money("net").alias("net_revenue"),
                      round_money(F.col("gross") - F.col("net")).alias("discount_amount"),
                      pct(F.col("gross") - F.col("net"), "gross").alias("discount_share_pct"),
                      F.col("discounted_lines").cast("long"))


def sales_cube(order_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue by region, channel and year with every subtotal, flagged by grouping()."""
    per = (order_totals.groupBy("store_id", "channel", F.year("order_date").alias("year"))
           .agg(F.count(F.lit(1)).alias("orders"), money_sum("net_revenue").alias("net_revenue"))
           .join(stores.select("store_id", "region"), "store_id", "inner"))
    cube = per.cube("region", "channel", "year").agg(
        F.grouping("region").alias("g_region"), F.grouping("channel").alias("g_channel"),
        F.grouping("year").alias("g_year"),
        F.sum("orders").alias("orders"), money_sum("net_revenue").alias("net_revenue"))
    return cube.select("region", "channel", F.col("year").cast("int"),
                       (F.col("g_region") == 1).alias("all_regions"), (F.col("g_channel") == 1).alias("all_channels"),
                       (F.col("g_year") == 1).alias("all_years"), F.col("orders").cast("long"),
                       round_money("net_revenue").alias("net_revenue"))


def employee_sales(order_totals: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders and revenue credited to each employee, with their share of the store's credited revenue.

    ``order_totals`` must carry the employee_id of each order's current version.
    """
    per_emp = _totals_by(order_totals.filter(F.col("employee_id").isNotNull()), "employee_id")
    out = (employees.select("employee_id", "store_id", "active")
           .join(per_emp, "employee_id", "left")
           .select("employee_id", "store_id", "active",
                   F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                   F.coalesce("net_revenue", F.lit(0)).cast(MONEY).alias("net_revenue")))
    store_total = F.sum("net_revenue").over(Window.partitionBy("store_id"))
    return out.select("employee_id", "store_id", "active", "orders", round_money("net_revenue").alias("net_revenue"),
                      mean("net_revenue", "orders").alias("avg_ticket"),
                      pct("net_revenue", store_total).alias("store_share_pct"))


def store_channel_share_trend(order_totals: DataFrame) -> DataFrame:
    """Each store's monthly online share of completed revenue, with the change from the previous month.

    A sale counts as online when its channel is stored as exactly ``online``.
    The change is the difference of the two published shares, in percentage
    points; it is NULL when the store had no completed revenue in the previous
    calendar month. The previous month comes from joining the (store, month)
    aggregate to itself shifted by one month, so no window spans a store's history.
    """
    online = F.when(F.col("channel") == "online", F.col("net_revenue"))
    per = order_totals.groupBy("store_id", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("net_revenue").alias("net_revenue"),
        money_sum(online).alias("online_revenue"))
    per = per.withColumn("online_share_pct", pct("online_revenue", "net_revenue"))
    prior = per.select("store_id", F.add_months("month", 1).alias("month"),
                       F.col("online_share_pct").alias("prior_online_share_pct"))
    out = per.join(prior, ["store_id", "month"], "left")
    return out.select("store_id", "month", F.col("orders").cast("long"), round_money("net_revenue").alias("net_revenue"),
                      round_money("online_revenue").alias("online_revenue"), "online_share_pct",
                      "prior_online_share_pct",
                      (F.col("online_share_pct") - F.col("prior_online_share_pct")).cast("decimal(38,2)")
                      .alias("share_change_pts"))


def category_penetration(order_lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Share of each month's completed orders that contain at least one product of a category.

    ``orders`` holds the completed current orders; those without a line don't count.
    Categories are grouped by name, so namesakes merge; lines of products
    without a known category count toward no category but their orders stay
    in the month's total. An order's lines meet in parts of bounded size, where its categories
    are made distinct, with one row more (a NULL category) for the order itself.
    """
    named = product_categories(products, categories).select("product_id", F.struct("category").alias("category"))
    found = (order_lines.select("order_id", "product_id").join(named, "product_id", "left")
             .repartition(parts_for(order_lines), "order_id")
             .select("order_id", F.explode(F.array("category", F.lit(None))).alias("category")).distinct())
    per = (found.join(orders.select("order_id", month_start("order_date").alias("month")).where("month is not null"), "order_id")
           .groupBy("month", "category").agg(F.count(F.lit(1)).alias("n")))
    month_orders = F.max(F.when(F.col("category").isNull(), F.col("n"))).over(Window.partitionBy("month"))
    return (per.withColumn("orders", month_orders).where("category is not null")
            .select("month", "category.category", F.col("n").alias("orders_with_category"), "orders",
                    pct("n", "orders").alias("penetration_pct")))


# --- reference SQL (DuckDB over the raw extracts) stating what each indicator returns ---------

MONTHLY_REVENUE_SQL = with_(ORDER_TOTALS) + f"""
SELECT date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS orders,
       {money_sql('sum(net_revenue)')} AS net_revenue
FROM order_totals GROUP BY 1 ORDER BY 1"""

TOP_STORES_SQL = with_(ORDER_TOTALS) + f"""
SELECT store_id, s.name AS store, count(*)::BIGINT AS orders, {money_sql('sum(net_revenue)')} AS net_revenue
FROM order_totals JOIN stores s USING (store_id)
GROUP BY store_id, s.name ORDER BY sum(net_revenue) DESC, store_id LIMIT 10"""

CHANNEL_MIX_SQL = with_(ORDER_TOTALS) + f"""
SELECT channel, count(*)::BIGINT AS orders, {money_sql('sum(net_revenue)')} AS net_revenue,
       {ratio_sql('sum(net_revenue)', '(SELECT sum(net_revenue) FROM order_totals)')} AS share_pct
FROM order_totals GROUP BY channel"""

CATEGORY_MARGIN_SQL = with_(REVENUE_LINES, PRODUCT_CATEGORIES) + f"""
SELECT category, {money_sql('sum(net_revenue)')} AS net_revenue,
       {money_sql('coalesce(sum(quantity * cost_price), 0)')} AS cost,
       {money_sql('sum(net_revenue) - coalesce(sum(quantity * cost_price), 0)')} AS gross_margin,
       {ratio_sql('sum(net_revenue) - coalesce(sum(quantity * cost_price), 0)', 'sum(net_revenue)')} AS margin_pct
FROM revenue_lines JOIN product_categories USING (product_id) GROUP BY category"""

ORDER_STATUS_MIX_SQL = with_(ORDER_TOTALS) + f"""
SELECT status, count(*)::BIGINT AS orders, {ratio_sql('count(*)', '(SELECT count(*) FROM current_orders)')} AS share_pct
FROM current_orders GROUP BY status"""

AVG_TICKET_BY_SEGMENT_SQL = with_(ORDER_TOTALS, CUSTOMERS) + f"""
SELECT segment, count(*)::BIGINT AS orders, {money_sql('sum(net_revenue)')} AS net_revenue,
       {ratio_sql('sum(net_revenue)', 'count(*)', factor=1)} AS avg_ticket
FROM order_totals JOIN customer_rows USING (customer_id) GROUP BY segment"""

REGIONAL_SALES_SQL = with_(ORDER_TOTALS) + f""",
per_region AS (
  SELECT s.region, count(DISTINCT o.customer_id) AS buyers, count(o.order_id) AS orders,
         coalesce(sum(o.net_revenue), 0) AS net_revenue
  FROM order_totals o JOIN stores s USING (store_id) GROUP BY s.region),
store_counts AS (SELECT region, count(*) AS stores FROM stores GROUP BY region)
SELECT region, stores::BIGINT AS stores, coalesce(buyers, 0)::BIGINT AS buyers, coalesce(orders, 0)::BIGINT AS orders,
       {money_sql('coalesce(net_revenue, 0)')} AS net_revenue,
       {ratio_sql('coalesce(net_revenue, 0)', 'stores', factor=1)} AS revenue_per_store,
       {ratio_sql('coalesce(net_revenue, 0)', '(SELECT sum(net_revenue) FROM per_region)')} AS share_pct
FROM store_counts LEFT JOIN per_region USING (region)"""

STORE_PERFORMANCE_SQL = with_(ORDER_TOTALS) + f""",
per_store AS (SELECT store_id, count(*) AS orders, sum(net_revenue) AS net_revenue FROM order_totals GROUP BY store_id),
joined AS (SELECT s.store_id, s.name AS store, s.region, coalesce(p.orders, 0) AS orders,
                  coalesce(p.net_revenue, 0) AS net_revenue FROM stores s LEFT JOIN per_store p USING (store_id))
SELECT store_id, store, region, orders::BIGINT AS orders, {money_sql('net_revenue')} AS net_revenue,
       {ratio_sql('net_revenue', 'orders', factor=1)} AS avg_ticket,
       (rank() OVER (PARTITION BY region ORDER BY net_revenue DESC))::INT AS region_rank
FROM joined"""

SALES_YOY_SQL = with_(ORDER_TOTALS) + f""",
months AS (SELECT date_trunc('month', order_date)::DATE AS month, sum(net_revenue) AS rev FROM order_totals GROUP BY 1)
SELECT m.month, {money_sql('m.rev')} AS net_revenue, {money_sql('p.rev')} AS prior_year_revenue,
       {ratio_sql('m.rev - p.rev', 'p.rev')} AS growth_pct
FROM months m LEFT JOIN months p ON p.month = (m.month - INTERVAL 12 MONTH)::DATE ORDER BY m.month"""

CATEGORY_YOY_GROWTH_SQL = with_(REVENUE_LINES, PRODUCT_CATEGORIES) + f""",
per_cat AS (
  SELECT category, sum(net_revenue) FILTER (WHERE year(order_date) = 2024) AS base,
         sum(net_revenue) FILTER (WHERE year(order_date) = 2025) AS target
  FROM revenue_lines JOIN product_categories USING (product_id)
  WHERE year(order_date) IN (2024, 2025) GROUP BY category)
SELECT category, {money_sql('coalesce(base, 0)')} AS revenue_base, {money_sql('coalesce(target, 0)')} AS revenue_target,
       {money_sql('coalesce(target, 0) - coalesce(base, 0)')} AS change_abs,
       {ratio_sql('target - base', 'base')} AS growth_pct
FROM per_cat ORDER BY growth_pct DESC NULLS LAST, category"""

STORE_YOY_GROWTH_SQL = with_(ORDER_TOTALS) + f""",
per_store AS (
  SELECT store_id, sum(net_revenue) FILTER (WHERE year(order_date) = 2024) AS base,
         sum(net_revenue) FILTER (WHERE year(order_date) = 2025) AS target
  FROM order_totals GROUP BY store_id)
SELECT s.store_id, s.name AS store, {money_sql('coalesce(base, 0)')} AS revenue_base,
       {money_sql('coalesce(target, 0)')} AS revenue_target,
       {money_sql('coalesce(target, 0) - coalesce(base, 0)')} AS change_abs,
       {ratio_sql('coalesce(target, 0) - coalesce(base, 0)', 'coalesce(base, 0)')} AS growth_pct
FROM stores s LEFT JOIN per_store USING (store_id)"""

BASKET_SIZE_BY_CHANNEL_SQL = with_(ORDER_TOTALS) + f"""
SELECT channel, count(*)::BIGINT AS orders, {ratio_sql('sum(lines)', 'count(*)', factor=1)} AS avg_lines,
       {ratio_sql('sum(units)', 'count(*)', factor=1)} AS avg_units,
       {ratio_sql('sum(net_revenue)', 'count(*)', factor=1)} AS avg_ticket, max(lines)::BIGINT AS max_lines
FROM order_totals GROUP BY channel"""

DAILY_REVENUE_RUNNING_SQL = with_(ORDER_TOTALS) + f""",
days AS (SELECT order_date AS day, count(*) AS orders, sum(net_revenue) AS rev FROM order_totals GROUP BY 1)
SELECT day, orders::BIGINT AS orders, {money_sql('rev')} AS net_revenue,
       {money_sql('sum(rev) OVER (PARTITION BY year(day) ORDER BY day)')} AS ytd_revenue
FROM days"""

ROLLING_7DAY_STORE_REVENUE_SQL = with_(ORDER_TOTALS) + f""",
days AS (SELECT store_id, order_date AS day, sum(net_revenue) AS rev FROM order_totals GROUP BY 1, 2)
SELECT a.store_id, a.day, {money_sql('any_value(a.rev)')} AS net_revenue, {money_sql('sum(b.rev)')} AS revenue_7d
FROM days a JOIN days b ON a.store_id = b.store_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.store_id, a.day"""

WEEKDAY_SALES_SQL = with_(ORDER_TOTALS) + f"""
SELECT isodow(order_date)::INT AS weekday, channel, count(*)::BIGINT AS orders,
       {money_sql('sum(net_revenue)')} AS net_revenue, {ratio_sql('sum(net_revenue)', 'count(*)', factor=1)} AS avg_ticket
FROM order_totals GROUP BY 1, 2"""

DISCOUNT_COST_SQL = with_(REVENUE_LINES) + f"""
SELECT date_trunc('month', order_date)::DATE AS month, channel,
       {money_sql('coalesce(sum(quantity * unit_price), 0)')} AS gross_revenue,
       {money_sql('coalesce(sum(net_revenue), 0)')} AS net_revenue,
       {money_sql('coalesce(sum(quantity * unit_price), 0) - coalesce(sum(net_revenue), 0)')} AS discount_amount,
       {ratio_sql('coalesce(sum(quantity * unit_price), 0) - coalesce(sum(net_revenue), 0)',
                  'coalesce(sum(quantity * unit_price), 0)')} AS discount_share_pct,
       (count(*) FILTER (WHERE discount_pct > 0))::BIGINT AS discounted_lines
FROM revenue_lines GROUP BY 1, 2"""

SALES_CUBE_SQL = with_(ORDER_TOTALS) + f"""
SELECT s.region, o.channel, year(o.order_date)::INT AS year,
       grouping(s.region) = 1 AS all_regions, grouping(o.channel) = 1 AS all_channels,
       grouping(year(o.order_date)) = 1 AS all_years,
       count(*)::BIGINT AS orders, {money_sql('sum(o.net_revenue)')} AS net_revenue
FROM order_totals o JOIN stores s USING (store_id)
GROUP BY CUBE (s.region, o.channel, year(o.order_date))"""

EMPLOYEE_SALES_SQL = with_(ORDER_TOTALS) + f""",
per_emp AS (SELECT employee_id, count(*) AS orders, sum(net_revenue) AS rev FROM order_totals
            WHERE employee_id IS NOT NULL GROUP BY employee_id),
joined AS (SELECT e.employee_id, e.store_id, e.active, coalesce(p.orders, 0) AS orders, coalesce(p.rev, 0) AS rev
           FROM employees e LEFT JOIN per_emp p USING (employee_id))
SELECT employee_id, store_id, active, orders::BIGINT AS orders, {money_sql('rev')} AS net_revenue,
       {ratio_sql('rev', 'orders', factor=1)} AS avg_ticket,
       {ratio_sql('rev', 'sum(rev) OVER (PARTITION BY store_id)')} AS store_share_pct
FROM joined"""

STORE_CHANNEL_SHARE_TREND_SQL = with_(ORDER_TOTALS) + f""",
per AS (SELECT store_id, date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
               sum(net_revenue) AS rev, coalesce(sum(net_revenue) FILTER (WHERE channel = 'online'), 0) AS online
        FROM order_totals GROUP BY 1, 2),
shares AS (SELECT *, {ratio_sql('online', 'rev')} AS online_share_pct FROM per)
SELECT s.store_id, s.month, s.orders::BIGINT AS orders, {money_sql('s.rev')} AS net_revenue,
       {money_sql('s.online')} AS online_revenue, s.online_share_pct,
       p.online_share_pct AS prior_online_share_pct,
       CAST(s.online_share_pct - p.online_share_pct AS DECIMAL(38,2)) AS share_change_pts
FROM shares s LEFT JOIN shares p ON p.store_id = s.store_id AND p.month = s.month - INTERVAL 1 MONTH"""

CATEGORY_PENETRATION_SQL = with_(REVENUE_LINES, ORDER_TOTALS, PRODUCT_CATEGORIES) + f""",
per AS (SELECT date_trunc('month', l.order_date)::DATE AS month, p.category, count(DISTINCT l.order_id) AS n
        FROM revenue_lines l JOIN product_categories p USING (product_id) GROUP BY 1, 2),
months AS (SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders FROM order_totals GROUP BY 1)
SELECT month, category, n::BIGINT AS orders_with_category, orders::BIGINT AS orders,
       {ratio_sql('n', 'orders')} AS penetration_pct
FROM per JOIN months USING (month)"""
