"""Payment indicators: reconciliation of amounts due and paid, and the payment method mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_kpis.functions.money import money_sum, net_amount, pct, round_money
from retail_kpis.functions.sqltext import CURRENT_ORDERS, LINES, NET_AMOUNT, money_sql, ratio_sql, with_
from retail_kpis.operators.measures import distinct_lines


def payment_reconciliation(current: DataFrame, order_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """What each completed or returned order should have been paid against what was paid.

    Rows: those orders, plus every order id that received a payment (known or not).
    """
    due = (distinct_lines(order_lines).groupBy("order_id")
           .agg(round_money(money_sum(net_amount())).alias("due")))
    paid = (payments.dropDuplicates(["payment_id"]).groupBy("order_id")
            .agg(money_sum("amount").alias("paid")))
    billed = current.filter(F.col("status").isin("completed", "returned")).select("order_id")
    keys = billed.join(paid.select("order_id"), "order_id", "full")
    out = (keys.join(current.select("order_id", "status"), "order_id", "left")
           .join(due, "order_id", "left").join(paid, "order_id", "left"))
    due_c = F.coalesce("due", F.lit(0)).cast("decimal(38,2)")
    paid_c = round_money(F.coalesce("paid", F.lit(0)))
    diff = (paid_c - due_c).cast("decimal(38,2)")
    state = (F.when(F.col("paid").isNull(), "unpaid").when(diff == 0, "matched")
             .when(diff > 0, "overpaid").otherwise("underpaid"))
    return out.select("order_id", "status", due_c.alias("due"), paid_c.alias("paid"), diff.alias("difference"),
                      state.alias("state"))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments and amounts per month and method as stored, with the method's share of the month."""
    per = (payments.dropDuplicates(["payment_id"])
           .groupBy(F.trunc("paid_on", "month").alias("month"), "method")
           .agg(F.count(F.lit(1)).alias("payments"), money_sum("amount").alias("amount")))
    month_total = F.sum("amount").over(Window.partitionBy("month"))
    return per.select("month", "method", F.col("payments").cast("long"), round_money("amount").alias("amount"),
                      pct("amount", month_total).alias("share_pct"))


# --- reference SQL (DuckDB over the raw extracts) stating what each indicator returns ---------

PAYMENT_RECONCILIATION_SQL = with_(CURRENT_ORDERS, LINES) + f""",
due AS (SELECT order_id, {money_sql(f'coalesce(sum({NET_AMOUNT}), 0)')} AS due FROM lines GROUP BY 1),
paid AS (SELECT order_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
keys AS (SELECT order_id FROM current_orders WHERE status IN ('completed', 'returned')
         UNION SELECT order_id FROM paid)
SELECT k.order_id, o.status, coalesce(d.due, 0)::DECIMAL(38,2) AS due,
       {money_sql('coalesce(p.paid, 0)')} AS paid,
       CAST({money_sql('coalesce(p.paid, 0)')} - coalesce(d.due, 0) AS DECIMAL(38,2)) AS difference,
       CASE WHEN p.paid IS NULL THEN 'unpaid'
            WHEN coalesce(p.paid, 0) = coalesce(d.due, 0) THEN 'matched'
            WHEN coalesce(p.paid, 0) > coalesce(d.due, 0) THEN 'overpaid' ELSE 'underpaid' END AS state
FROM keys k LEFT JOIN current_orders o USING (order_id) LEFT JOIN due d USING (order_id)
LEFT JOIN paid p USING (order_id)"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH per AS (SELECT date_trunc('month', paid_on)::DATE AS month, method, count(*) AS payments, sum(amount) AS amount
             FROM (SELECT DISTINCT * FROM payments) GROUP BY 1, 2)
SELECT month, method, payments::BIGINT AS payments, {money_sql('amount')} AS amount,
       {ratio_sql('amount', 'sum(amount) OVER (PARTITION BY month)')} AS share_pct
FROM per"""
