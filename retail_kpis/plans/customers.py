"""Customer indicators: growth, repurchase behaviour, value, cohorts and channels.

Per-customer sequences never run a window over a customer's raw orders: the
walk-in account alone can hold a large share of all orders. Sequences are
first reduced to distinct (customer, day) or (customer, month) rows, which
bounds every window group by the calendar, or use ``row_number() <= n`` which
Spark limits per map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_kpis.functions.dates import month_start
from retail_kpis.functions.money import MONEY, mean, money_sum, pct, round_money
from retail_kpis.functions.sqltext import COMPLETED, CUSTOMERS, ORDER_TOTALS, money_sql, ratio_sql, with_
from retail_kpis.functions.text import normalised_text
from retail_kpis.plans.sales import distinct_customers

AS_OF = dt.date(2026, 5, 14)


def _buyer_orders(completed_orders: DataFrame) -> DataFrame:
    return completed_orders.filter(F.col("customer_id").isNotNull())


def customer_growth(customers: DataFrame) -> DataFrame:
    """New registrations per month with the running total of customers."""
    per_month = (distinct_customers(customers)
                 .groupBy(month_start("registered_on").alias("month"))
                 .agg(F.count(F.lit(1)).alias("new_customers")))
    running = F.sum("new_customers").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_month.select("month", F.col("new_customers").cast("long"),
                            running.cast("long").alias("cumulative_customers"))


def _order_days(completed_orders: DataFrame) -> DataFrame:
    """Per buying customer and day with completed orders: how many, and the next such day."""
    days = _buyer_orders(completed_orders).groupBy("customer_id", "order_date").agg(F.count("*").alias("orders"))
    return days.withColumn("next_day", F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))


def repurchase_gap_by_segment(completed_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Days between first and second completed orders of repeat customers, per segment.

    The gap is zero for customers who ordered twice on their first day.
    """
    gap = F.when(F.col("orders") > 1, 0).otherwise(F.datediff("next_day", "order_date"))
    pairs = (_order_days(completed_orders).groupBy("customer_id").agg(F.min_by(gap, "order_date").alias("gap"))
             .where("gap is not null"))
    joined = pairs.join(distinct_customers(customers).select("customer_id", "segment"), "customer_id")
    per = joined.groupBy("segment").agg(F.count(F.lit(1)).alias("repeat_customers"),
                                        F.sum("gap").alias("total"), F.min("gap").alias("min_days"),
                                        F.max("gap").alias("max_days"))
    return (per.select("segment", F.col("repeat_customers").cast("long"),
                       mean("total", "repeat_customers", scale=1).alias("avg_days"),
                       F.col("min_days").cast("int"), F.col("max_days").cast("int"))
            .orderBy(F.asc_nulls_last("avg_days"), F.asc_nulls_last("segment")))


def repurchase_survival(completed_orders: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of each segment's customers that has not bought again after so many days, by the Kaplan–Meier estimate.

    Customers who have not come back count as waiting until ``as_of``.
    """
    gap = F.when(F.col("orders") > 1, 0).otherwise(F.datediff("next_day", "order_date"))
    waits = (_order_days(completed_orders.filter(F.col("order_date") <= F.lit(as_of))).groupBy("customer_id")
             .agg(F.min_by(gap, "order_date").alias("gap"), F.min("order_date").alias("first_day"))
             .select("customer_id", F.coalesce("gap", F.datediff(F.lit(as_of), "first_day")).alias("days"),
                     F.col("gap").isNotNull().cast("long").alias("returned")))
    per_day = (waits.join(distinct_customers(customers).select("customer_id", "segment"), "customer_id")
               .groupBy("segment", "days").agg(F.count("*").alias("customers"), F.sum("returned").alias("returned")))
    longer = Window.partitionBy("segment").orderBy(F.desc("days"))
    so_far = Window.partitionBy("segment").orderBy("days")
    return (per_day.withColumn("at_risk", F.sum("customers").over(longer))
            .withColumn("not_returned_share", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
            .where("returned > 0").select("segment", "days", "at_risk", "returned", "not_returned_share"))


def _per_customer_orders(completed_orders: DataFrame) -> DataFrame:
    return _buyer_orders(completed_orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def customer_rfm(completed_orders: DataFrame, order_totals: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary value of every customer with a completed order."""
    revenue = (order_totals.filter(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(money_sum("net_revenue").alias("monetary")))
    out = _per_customer_orders(completed_orders).join(revenue, "customer_id", "left")
    monetary = F.coalesce("monetary", F.lit(0)).cast(MONEY)
    return out.select("customer_id", "last_order_date",
                      F.datediff(F.lit(as_of), "last_order_date").cast("int").alias("recency_days"),
                      F.col("orders").cast("long").alias("frequency"), round_money(monetary).alias("monetary"),
                      mean(monetary, "orders").alias("avg_order_value"))


def customer_value(order_totals: DataFrame, current: DataFrame, product_returns: DataFrame,
                   customers: DataFrame) -> DataFrame:
    """Lifetime revenue, refunds and net value of every customer on file."""
    revenue = (order_totals.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.min("order_date").alias("first_order_date"), F.count(F.lit(1)).alias("orders"),
                    money_sum("net_revenue").alias("net_revenue")))
    refunds = (product_returns.dropDuplicates(["return_id"]).groupBy("order_id")
               .agg(money_sum("refund_amount").alias("refunds"))
               .join(current.select("order_id", "customer_id"), "order_id", "inner")
               .filter(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(money_sum("refunds").alias("refunds")))
    out = (distinct_customers(customers).select("customer_id", "segment")
           .join(revenue, "customer_id", "left").join(refunds, "customer_id", "left"))
    rev = F.coalesce("net_revenue", F.lit(0)).cast(MONEY)
    ref = F.coalesce("refunds", F.lit(0)).cast(MONEY)
    return out.select("customer_id", "segment", "first_order_date",
                      F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                      round_money(rev).alias("net_revenue"), round_money(ref).alias("refunds"),
                      round_money(rev - ref).alias("net_value"))


def cohort_retention(completed_orders: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort with a completed order in each later month."""
    active = (_buyer_orders(completed_orders)
              .select("customer_id", month_start("order_date").alias("month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(cohorts, "customer_id")
               .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
               .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers")))
    return (offsets.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", F.col("cohort_size").cast("long"),
                    F.col("active_customers").cast("long"),
                    pct("active_customers", "cohort_size").alias("retention_pct")))


def lapsed_customers(completed_orders: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF,
                     days: int = 180) -> DataFrame:
    """Known repeat customers whose latest completed order is more than ``days`` before ``as_of``."""
    per = _per_customer_orders(completed_orders).filter(
        (F.col("orders") >= 2) & (F.datediff(F.lit(as_of), "last_order_date") > days))
    return (per.join(distinct_customers(customers).select("customer_id", "segment"), "customer_id")
            .select("customer_id", "segment", F.col("orders").cast("long"), "last_order_date",
                    F.datediff(F.lit(as_of), "last_order_date").cast("int").alias("days_since")))


def days_to_first_order(completed_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Days from registration to first completed order, summarised per segment."""
    per = _per_customer_orders(completed_orders).join(
        distinct_customers(customers).select("customer_id", "segment", "registered_on"), "customer_id")
    per = per.select("segment", F.datediff("first_order_date", "registered_on").alias("days"))
    agg = per.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), F.sum("days").alias("total"),
                                     F.min("days").alias("min_days"), F.max("days").alias("max_days"),
                                     F.count_if(F.col("days") < 0).alias("negative_customers"))
    return agg.select("segment", F.col("customers").cast("long"), mean("total", "customers", scale=1).alias("avg_days"),
                      F.col("min_days").cast("int"), F.col("max_days").cast("int"),
                      F.col("negative_customers").cast("long"))


def purchase_gaps(completed_orders: DataFrame) -> DataFrame:
    """Average, longest and shortest gap between consecutive completed orders of repeat customers.

    Orders are reduced to distinct (customer, day) rows with a count: two
    orders on one day make a gap of 0, and the remaining gaps are between
    consecutive distinct days, so the window never sees more rows per customer
    than there are days in the calendar.
    """
    days = (_buyer_orders(completed_orders).groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("n")))
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.withColumn("gap", F.datediff("order_date", prev))
    per = gaps.groupBy("customer_id").agg(
        F.sum("n").alias("orders"), F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.max("gap").alias("max_gap"), F.min("gap").alias("min_gap"), F.max("n").alias("max_same_day"))
    per = per.filter(F.col("orders") >= 2)
    return per.select(
        "customer_id", F.col("orders").cast("long"),
        mean(F.datediff("last", "first"), F.col("orders") - 1).alias("avg_gap_days"),
        F.coalesce("max_gap", F.lit(0)).cast("int").alias("max_gap_days"),
        F.when(F.col("max_same_day") >= 2, F.lit(0)).otherwise(F.col("min_gap")).cast("int").alias("min_gap_days"))


def cross_channel_customers(completed_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers per segment who use the store, online, or both channels."""
    per = _buyer_orders(completed_orders).groupBy("customer_id").agg(
        F.max((F.col("channel") == "store").cast("int")).alias("s"),
        F.max((F.col("channel") == "online").cast("int")).alias("o"))
    per = per.select("customer_id", F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("o", F.lit(0)).alias("o"))
    joined = per.join(distinct_customers(customers).select("customer_id", "segment"), "customer_id")
    agg = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if((F.col("s") == 1) & (F.col("o") == 0)).alias("store_only"),
        F.count_if((F.col("s") == 0) & (F.col("o") == 1)).alias("online_only"),
        F.count_if((F.col("s") == 1) & (F.col("o") == 1)).alias("both_channels"))
    return agg.select("segment", F.col("buyers").cast("long"), F.col("store_only").cast("long"),
                      F.col("online_only").cast("long"), F.col("both_channels").cast("long"),
                      pct("both_channels", "buyers").alias("both_pct"))


def new_vs_returning_revenue(order_totals: DataFrame) -> DataFrame:
    """Monthly revenue split between customers in their first buying month and returning ones."""
    per = (order_totals.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id", month_start("order_date").alias("month"))
           .agg(money_sum("net_revenue").alias("net_revenue")))
    first = per.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    tagged = per.join(first, "customer_id").withColumn("is_new", F.col("month") == F.col("first_month"))
    agg = tagged.groupBy("month").agg(
        F.count_if("is_new").alias("new_customers"), F.count_if(~F.col("is_new")).alias("returning_customers"),
        money_sum(F.when(F.col("is_new"), F.col("net_revenue"))).alias("new_revenue"),
        money_sum(F.when(~F.col("is_new"), F.col("net_revenue"))).alias("returning_revenue"))
    return agg.select("month", F.col("new_customers").cast("long"), F.col("returning_customers").cast("long"),
                      round_money("new_revenue").alias("new_revenue"),
                      round_money("returning_revenue").alias("returning_revenue"))


def duplicate_customer_candidates(customers: DataFrame) -> DataFrame:
    """Pairs of distinct customer ids with the same normalised name and city.

    Customers are keyed by (name_key, city_key); the self-join on that key
    emits each matching pair once (customer_id_a < customer_id_b).
    """
    keyed = (distinct_customers(customers)
             .select("customer_id", normalised_text("name").alias("name_key"),
                     normalised_text("city").alias("city_key"))
             .filter(F.col("name_key").isNotNull() & F.col("city_key").isNotNull()))
    a = keyed.select(F.col("customer_id").alias("customer_id_a"), "name_key", "city_key")
    b = keyed.select(F.col("customer_id").alias("customer_id_b"), "name_key", "city_key")
    return (a.join(b, ["name_key", "city_key"])
            .filter(F.col("customer_id_a") < F.col("customer_id_b"))
            .select("customer_id_a", "customer_id_b", "name_key", "city_key"))


def customer_lifetime_cohort_value(order_totals: DataFrame) -> DataFrame:
    """Cumulative net revenue of each first-purchase cohort by months since the first purchase.

    A customer's cohort is the month of their first completed order. Revenue is
    first summed per (customer, month), so the walk-in account or any heavy buyer
    is reduced by partial aggregation before the cohort join; the running sum
    then runs over one row per (cohort, month offset), a table bounded by the
    calendar. Offsets in which no customer of the cohort bought are absent.
    """
    per = (order_totals.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id", month_start("order_date").alias("month"))
           .agg(money_sum("net_revenue").alias("net_revenue")))
    cohorts = per.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (per.join(cohorts, "customer_id")
               .groupBy("cohort_month",
                        F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
               .agg(F.count(F.lit(1)).alias("active_customers"), money_sum("net_revenue").alias("revenue")))
    running = F.sum("revenue").over(Window.partitionBy("cohort_month").orderBy("month_offset")
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY)
    out = offsets.join(sizes, "cohort_month").withColumn("cumulative", running)
    return out.select("cohort_month", "month_offset", F.col("cohort_size").cast("long"),
                      F.col("active_customers").cast("long"), round_money("revenue").alias("revenue"),
                      round_money("cumulative").alias("cumulative_revenue"),
                      mean("cumulative", "cohort_size").alias("cumulative_revenue_per_customer"))


# --- reference SQL (DuckDB over the raw extracts) stating what each indicator returns ---------

_BUYERS = "buyers AS (SELECT * FROM completed_orders WHERE customer_id IS NOT NULL)"

CUSTOMER_GROWTH_SQL = with_(CUSTOMERS) + """
SELECT month, new_customers::BIGINT AS new_customers,
       (sum(new_customers) OVER (ORDER BY month))::BIGINT AS cumulative_customers
FROM (SELECT date_trunc('month', registered_on)::DATE AS month, count(*) AS new_customers
      FROM customer_rows GROUP BY 1) ORDER BY month"""

CUSTOMER_RFM_SQL = with_(ORDER_TOTALS, _BUYERS) + f""",
per AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS frequency FROM buyers GROUP BY 1),
rev AS (SELECT customer_id, sum(net_revenue) AS monetary FROM order_totals GROUP BY 1)
SELECT customer_id, last_order_date, datediff('day', last_order_date, DATE '2026-05-14')::INT AS recency_days,
       frequency::BIGINT AS frequency, {money_sql('coalesce(monetary, 0)')} AS monetary,
       {ratio_sql('coalesce(monetary, 0)', 'frequency', factor=1)} AS avg_order_value
FROM per LEFT JOIN rev USING (customer_id)"""

CUSTOMER_VALUE_SQL = with_(ORDER_TOTALS, CUSTOMERS) + f""",
rev AS (SELECT customer_id, min(order_date) AS first_order_date, count(*) AS orders, sum(net_revenue) AS net_revenue
        FROM order_totals WHERE customer_id IS NOT NULL GROUP BY 1),
refunds AS (SELECT o.customer_id, sum(r.refund_amount) AS refunds
            FROM (SELECT DISTINCT * FROM product_returns) r JOIN current_orders o USING (order_id)
            WHERE o.customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, segment, first_order_date, coalesce(orders, 0)::BIGINT AS orders,
       {money_sql('coalesce(net_revenue, 0)')} AS net_revenue, {money_sql('coalesce(refunds, 0)')} AS refunds,
       {money_sql('coalesce(net_revenue, 0) - coalesce(refunds, 0)')} AS net_value
FROM customer_rows LEFT JOIN rev USING (customer_id) LEFT JOIN refunds USING (customer_id)"""

COHORT_RETENTION_SQL = with_(COMPLETED, _BUYERS) + f""",
active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM buyers),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
offsets AS (SELECT cohort_month, datediff('month', cohort_month, month)::INT AS month_offset,
                   count(*) AS active_customers FROM active JOIN cohorts USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, month_offset, cohort_size::BIGINT AS cohort_size, active_customers::BIGINT AS active_customers,
       {ratio_sql('active_customers', 'cohort_size')} AS retention_pct
FROM offsets JOIN sizes USING (cohort_month)"""

LAPSED_CUSTOMERS_SQL = with_(COMPLETED, CUSTOMERS, _BUYERS) + """,
per AS (SELECT customer_id, count(*) AS orders, max(order_date) AS last_order_date FROM buyers GROUP BY 1)
SELECT customer_id, segment, orders::BIGINT AS orders, last_order_date,
       datediff('day', last_order_date, DATE '2026-05-14')::INT AS days_since
FROM per JOIN customer_rows USING (customer_id)
WHERE orders >= 2 AND datediff('day', last_order_date, DATE '2026-05-14') > 180"""

DAYS_TO_FIRST_ORDER_SQL = with_(COMPLETED, CUSTOMERS, _BUYERS) + f""",
per AS (SELECT c.segment, datediff('day', c.registered_on, min(b.order_date)) AS days
        FROM buyers b JOIN customer_rows c USING (customer_id) GROUP BY c.customer_id, c.segment, c.registered_on)
SELECT segment, count(*)::BIGINT AS customers, {ratio_sql('sum(days)', 'count(*)', factor=1, scale=1)} AS avg_days,
       min(days)::INT AS min_days, max(days)::INT AS max_days,
       (count(*) FILTER (WHERE days < 0))::BIGINT AS negative_customers
FROM per GROUP BY segment"""

PURCHASE_GAPS_SQL = with_(COMPLETED, _BUYERS) + f""",
seq AS (SELECT customer_id, order_date,
               datediff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id),
                        order_date) AS gap FROM buyers)
SELECT customer_id, count(*)::BIGINT AS orders,
       {ratio_sql("datediff('day', min(order_date), max(order_date))", 'count(*) - 1', factor=1)} AS avg_gap_days,
       max(gap)::INT AS max_gap_days, min(gap)::INT AS min_gap_days
FROM seq GROUP BY customer_id HAVING count(*) >= 2"""

CROSS_CHANNEL_CUSTOMERS_SQL = with_(COMPLETED, CUSTOMERS, _BUYERS) + f""",
per AS (SELECT customer_id, bool_or(channel = 'store') AS s, bool_or(channel = 'online') AS o
        FROM buyers GROUP BY 1),
joined AS (SELECT segment, coalesce(s, false) AS s, coalesce(o, false) AS o FROM per JOIN customer_rows USING (customer_id))
SELECT segment, count(*)::BIGINT AS buyers, (count(*) FILTER (WHERE s AND NOT o))::BIGINT AS store_only,
       (count(*) FILTER (WHERE o AND NOT s))::BIGINT AS online_only,
       (count(*) FILTER (WHERE s AND o))::BIGINT AS both_channels,
       {ratio_sql('count(*) FILTER (WHERE s AND o)', 'count(*)')} AS both_pct
FROM joined GROUP BY segment"""

NEW_VS_RETURNING_REVENUE_SQL = with_(ORDER_TOTALS) + f""",
t AS (SELECT *, date_trunc('month', order_date)::DATE AS month,
             min(date_trunc('month', order_date)::DATE) OVER (PARTITION BY customer_id) AS first_month
      FROM order_totals WHERE customer_id IS NOT NULL)
SELECT month, count(DISTINCT customer_id) FILTER (WHERE month = first_month)::BIGINT AS new_customers,
       count(DISTINCT customer_id) FILTER (WHERE month <> first_month)::BIGINT AS returning_customers,
       {money_sql('coalesce(sum(net_revenue) FILTER (WHERE month = first_month), 0)')} AS new_revenue,
       {money_sql('coalesce(sum(net_revenue) FILTER (WHERE month <> first_month), 0)')} AS returning_revenue
FROM t GROUP BY month ORDER BY month"""

CUSTOMER_LIFETIME_COHORT_VALUE_SQL = with_(ORDER_TOTALS) + f""",
per AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(net_revenue) AS revenue
        FROM order_totals WHERE customer_id IS NOT NULL GROUP BY 1, 2),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM per GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
offsets AS (SELECT cohort_month, datediff('month', cohort_month, month)::INT AS month_offset,
                   count(*) AS active_customers, sum(revenue) AS revenue
            FROM per JOIN cohorts USING (customer_id) GROUP BY 1, 2),
cum AS (SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS cumulative
        FROM offsets JOIN sizes USING (cohort_month))
SELECT cohort_month, month_offset, cohort_size::BIGINT AS cohort_size, active_customers::BIGINT AS active_customers,
       {money_sql('revenue')} AS revenue, {money_sql('cumulative')} AS cumulative_revenue,
       {ratio_sql('cumulative', 'cohort_size', factor=1)} AS cumulative_revenue_per_customer
FROM cum"""

REPURCHASE_SURVIVAL_SQL = with_(COMPLETED, CUSTOMERS, """numbered AS (
    SELECT customer_id, order_date, lead(order_date) OVER w AS next_date, row_number() OVER w AS n FROM completed_orders
    WHERE customer_id IS NOT NULL AND order_date <= DATE '2026-05-14' WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id))""",
    """waits AS (SELECT segment, datediff('day', order_date, coalesce(next_date, DATE '2026-05-14')) AS days, next_date IS NOT NULL AS back
               FROM numbered JOIN customer_rows USING (customer_id) WHERE n = 1)""",
    """steps AS (SELECT a.segment, a.days, (SELECT count(*) FROM waits b WHERE b.segment IS NOT DISTINCT FROM a.segment AND b.days >= a.days) AS at_risk,
                      a.returned FROM (SELECT segment, days, count(*) AS returned FROM waits WHERE back GROUP BY ALL) a)""") + """
SELECT segment, days::INT AS days, at_risk, returned, product(1 - returned / at_risk) OVER (PARTITION BY segment ORDER BY days) AS not_returned_share
FROM steps"""
