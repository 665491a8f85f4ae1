"""Indicators of the order change feed: status mix and transitions, cycle times, lateness and restatement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_kpis.functions.dates import utc_day
from retail_kpis.functions.money import money_sum, net_amount, ratio, round_money
from retail_kpis.functions.sqltext import LINES, NET_AMOUNT, ORDER_TOTALS, REVENUE_LINES, money_sql, ratio_sql, with_
from retail_kpis.operators.measures import distinct_lines
from retail_kpis.operators.versions import ORDER_COLUMNS

CUTOFF = dt.datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def distinct_versions(sales_orders: DataFrame) -> DataFrame:
    """One row per (order_id, updated_at): stored repeats of a version are identical."""
    return sales_orders.select(*ORDER_COLUMNS).dropDuplicates(["order_id", "updated_at"])


def order_status_transitions(sales_orders: DataFrame) -> DataFrame:
    """Counts of consecutive version pairs (from_status → to_status) in the feed.

    The window runs per order over its versions; an order's history is short
    and bounded by how often its status can change.
    """
    v = distinct_versions(sales_orders).select("order_id", "updated_at", "status")
    prev = F.lag("status").over(Window.partitionBy("order_id").orderBy("updated_at"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("updated_at"))
    pairs = v.select("order_id", prev.alias("from_status"), F.col("status").alias("to_status"),
                     first.alias("rn")).filter(F.col("rn") > 1)
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("long").alias("transitions"), F.count_distinct("order_id").cast("long").alias("orders"))


def order_cycle_hours(sales_orders: DataFrame, late_hours: int = 720) -> DataFrame:
    """Hours from an order's first pending version to its first later completed version, per channel."""
    v = distinct_versions(sales_orders)
    first_pending = (v.filter(F.col("status") == "pending").groupBy("order_id")
                     .agg(F.min("updated_at").alias("pending_at")))
    completed_after = (v.filter(F.col("status") == "completed").join(first_pending, "order_id")
                       .filter(F.col("updated_at") > F.col("pending_at"))
                       .groupBy("order_id").agg(F.min("updated_at").alias("completed_at"),
                                                F.first("pending_at").alias("pending_at")))
    current_channel = v.groupBy("order_id").agg(F.max_by("channel", "updated_at").alias("channel"))
    micros = (F.unix_micros("completed_at") - F.unix_micros("pending_at"))
    cycles = completed_after.join(current_channel, "order_id").select("channel", micros.alias("us"))
    per = cycles.groupBy("channel").agg(F.count(F.lit(1)).alias("orders"), F.sum("us").alias("total_us"),
                                        F.max("us").alias("max_us"),
                                        F.count_if(F.col("us") > late_hours * 3_600_000_000).alias("late_orders"))
    hour_us = 3_600_000_000
    return per.select("channel", F.col("orders").cast("long"),
                      ratio("total_us", F.col("orders") * hour_us, factor=1).alias("avg_hours"),
                      ratio("max_us", F.lit(hour_us), factor=1).alias("max_hours"),
                      F.col("late_orders").cast("long"))


def late_order_updates(sales_orders: DataFrame, late_days: int = 30) -> DataFrame:
    """How late order versions are written relative to the order date, per order month."""
    v = distinct_versions(sales_orders)
    # UTC calendar day of the instant, independent of the session time zone.
    lag = F.datediff(utc_day("updated_at"), F.col("order_date"))
    per = v.select(F.trunc("order_date", "month").alias("order_month"), lag.alias("lag")).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(F.col("lag") > late_days).alias("late_versions"),
        F.max("lag").alias("max_lag_days"))
    return per.select("order_month", F.col("versions").cast("long"), F.col("late_versions").cast("long"),
                      F.col("max_lag_days").cast("int"),
                      ratio("late_versions", "versions").alias("late_pct"))


def revenue_restatement(monthly_then: DataFrame, monthly_now: DataFrame, last_month: dt.date) -> DataFrame:
    """Monthly revenue as of an earlier cutoff against now, for months up to ``last_month``.

    Both inputs hold unrounded monthly sums (month, orders, net_revenue). Each
    side is cut to the months up to ``last_month`` before the full join, which
    keeps the same months as filtering the joined result.
    """
    upto = F.col("month") <= F.lit(last_month)
    then = (monthly_then.filter(upto)
            .select("month", F.col("orders").alias("orders_then"), F.col("net_revenue").alias("then")))
    now = monthly_now.filter(upto).select("month", F.col("orders").alias("orders_now"), F.col("net_revenue").alias("now"))
    out = then.join(now, "month", "full")
    t = F.coalesce("then", F.lit(0))
    n = F.coalesce("now", F.lit(0))
    return out.select("month", round_money(t).alias("revenue_then"), round_money(n).alias("revenue_now"),
                      round_money(n - t).alias("restated"),
                      F.coalesce("orders_then", F.lit(0)).cast("long").alias("orders_then"),
                      F.coalesce("orders_now", F.lit(0)).cast("long").alias("orders_now"))


def order_backlog_by_day(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders still pending at the end of each UTC day with versions, those that opened and closed, and their value.

    Each order only adds its changes between open and not open; the running
    totals then read one row per day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("updated_at") / 86400).cast("int"))
    last = (sales_orders.groupBy("order_id", day.alias("day"))
            .agg(F.max_by(F.coalesce("status", F.lit("")), "updated_at").alias("status")))
    is_open = (F.col("status") == "pending").cast("int")
    before = F.lag(is_open, 1, 0).over(Window.partitionBy("order_id").orderBy("day"))
    changes = last.select("order_id", "day", (is_open - before).alias("change"))
    values = distinct_lines(order_lines).groupBy("order_id").agg(money_sum(net_amount()).alias("value"))
    days = (changes.where("change <> 0").join(values, "order_id", "left").groupBy("day")
            .agg(F.count_if(F.col("change") > 0).alias("opened_orders"), F.count_if(F.col("change") < 0).alias("closed_orders"),
                 money_sum(F.col("change") * F.col("value")).alias("value")))
    every = last.select("day").distinct().join(days, "day", "left").fillna(0)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return every.select("day", F.sum(F.col("opened_orders") - F.col("closed_orders")).over(so_far).alias("open_orders"),
                        "opened_orders", "closed_orders", round_money(F.sum("value").over(so_far)).alias("open_value"))


# --- reference SQL (DuckDB over the raw extracts) stating what each query returns --------------

_VERSIONS = ("versions AS (SELECT DISTINCT order_id, customer_id, employee_id, store_id, order_date, status, channel, "
             "updated_at FROM sales_orders)")

NET_REVENUE_LINES_SQL = with_(REVENUE_LINES) + """
SELECT line_id, order_id, product_id, customer_id, store_id, order_date, channel, quantity, net_revenue
FROM revenue_lines"""

ORDER_TOTALS_SQL = with_(ORDER_TOTALS) + """
SELECT order_id, customer_id, store_id, order_date, channel, lines, units, net_revenue FROM order_totals"""

ORDERS_AS_OF_SQL = """
SELECT order_id, customer_id, employee_id, store_id, order_date, status, channel, updated_at
FROM sales_orders WHERE updated_at <= TIMESTAMPTZ '2025-12-31 23:59:59.999999+00'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1"""

CURRENT_ORDERS_WITH_VERSIONS_SQL = with_(_VERSIONS) + """
SELECT order_id, customer_id, employee_id, store_id, order_date, status, channel, updated_at,
       (count(*) OVER (PARTITION BY order_id))::BIGINT AS versions
FROM versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1"""

ORDER_STATUS_TRANSITIONS_SQL = with_(_VERSIONS) + """,
pairs AS (SELECT order_id, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS n
          FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY updated_at))
SELECT from_status, to_status, count(*)::BIGINT AS transitions, count(DISTINCT order_id)::BIGINT AS orders
FROM pairs WHERE n > 1 GROUP BY 1, 2"""

ORDER_CYCLE_HOURS_SQL = with_(_VERSIONS) + f""",
pending AS (SELECT order_id, min(updated_at) AS p FROM versions WHERE status = 'pending' GROUP BY 1),
done AS (SELECT v.order_id, min(v.updated_at) AS c, any_value(pending.p) AS p
         FROM versions v JOIN pending USING (order_id) WHERE v.status = 'completed' AND v.updated_at > pending.p
         GROUP BY 1),
chan AS (SELECT order_id, channel FROM versions
         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
cyc AS (SELECT channel, epoch_us(c) - epoch_us(p) AS us FROM done JOIN chan USING (order_id))
SELECT channel, count(*)::BIGINT AS orders, {ratio_sql('sum(us)', 'count(*) * 3600000000', factor=1)} AS avg_hours,
       {ratio_sql('max(us)', '3600000000', factor=1)} AS max_hours,
       (count(*) FILTER (WHERE us > 720 * 3600000000))::BIGINT AS late_orders
FROM cyc GROUP BY channel"""

LATE_ORDER_UPDATES_SQL = with_(_VERSIONS) + f""",
lags AS (SELECT date_trunc('month', order_date)::DATE AS order_month,
                datediff('day', order_date, CAST(timezone('UTC', updated_at) AS DATE)) AS lag FROM versions)
SELECT order_month, count(*)::BIGINT AS versions, (count(*) FILTER (WHERE lag > 30))::BIGINT AS late_versions,
       max(lag)::INT AS max_lag_days, {ratio_sql('count(*) FILTER (WHERE lag > 30)', 'count(*)')} AS late_pct
FROM lags GROUP BY 1"""

REVENUE_RESTATEMENT_SQL = with_(LINES) + f""",
as_of AS (SELECT * FROM sales_orders WHERE updated_at <= TIMESTAMPTZ '2025-12-31 23:59:59.999999+00'
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
now AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
then_m AS (SELECT date_trunc('month', o.order_date)::DATE AS month, count(DISTINCT o.order_id) AS orders,
                  coalesce(sum({NET_AMOUNT}), 0) AS rev
           FROM lines l JOIN as_of o USING (order_id) WHERE o.status = 'completed' GROUP BY 1),
now_m AS (SELECT date_trunc('month', o.order_date)::DATE AS month, count(DISTINCT o.order_id) AS orders,
                 coalesce(sum({NET_AMOUNT}), 0) AS rev
          FROM lines l JOIN now o USING (order_id) WHERE o.status = 'completed' GROUP BY 1)
SELECT month, {money_sql('coalesce(t.rev, 0)')} AS revenue_then, {money_sql('coalesce(n.rev, 0)')} AS revenue_now,
       {money_sql('coalesce(n.rev, 0) - coalesce(t.rev, 0)')} AS restated,
       coalesce(t.orders, 0)::BIGINT AS orders_then, coalesce(n.orders, 0)::BIGINT AS orders_now
FROM then_m t FULL JOIN now_m n USING (month) WHERE month <= DATE '2025-12-01' ORDER BY month"""

ORDER_BACKLOG_BY_DAY_SQL = with_(LINES) + f""",
days AS (SELECT DISTINCT updated_at::DATE AS day FROM sales_orders),
versions AS (SELECT DISTINCT order_id, status, updated_at FROM sales_orders),
spans AS (SELECT order_id, status, updated_at::DATE AS since,
                 lead(updated_at::DATE, 1, DATE '9999-12-31') OVER (PARTITION BY order_id ORDER BY updated_at) AS until FROM versions),
worth AS (SELECT order_id, sum({NET_AMOUNT}) AS value FROM lines GROUP BY 1),
open_now AS (SELECT day, order_id, value FROM days JOIN spans ON since <= day AND day < until AND status = 'pending'
             LEFT JOIN worth USING (order_id)),
open_before AS (SELECT day, order_id FROM days JOIN spans ON since <= day - 1 AND day - 1 < until AND status = 'pending')
SELECT day, count(n.order_id)::BIGINT AS open_orders,
       (count(n.order_id) FILTER (WHERE b.order_id IS NULL))::BIGINT AS opened_orders,
       (count(b.order_id) FILTER (WHERE n.order_id IS NULL))::BIGINT AS closed_orders, {money_sql('coalesce(sum(value), 0)')} AS open_value
FROM days LEFT JOIN (open_now n FULL JOIN open_before b USING (day, order_id)) USING (day) GROUP BY day"""
