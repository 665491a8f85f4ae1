"""Alerts for completed orders that stay unpaid, kept current from the order feed and the payment feed.

Every version of an order and every payment is stored, and the alerts of the orders that a
micro-batch names are decided again from there. Late rows can therefore withdraw or change an
alert, and repeats and replays change nothing. An alert is stored as soon as nothing known
speaks against it, and becomes visible once the feed has reached its deadline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpis.functions.dates import utc_day
from retail_kpis.session import shared_dir
from retail_kpis.sources.partitions import read_partitions, replace_partitions
from retail_kpis.sources.versions import read_version, write_version
from retail_kpis.sources.writers import read_back, table_exists
from retail_kpis.streaming import state
from retail_kpis.streaming.jobs import read_feed, run_stream

HOURS_TO_PAY = 168
ALERTS = "order_id long, customer_id long, store_id long, completed_at timestamp, alert_at timestamp"
PARTITION = "alert_month"


def unpaid_orders(history: DataFrame, payments: DataFrame | None, hours: int = HOURS_TO_PAY) -> DataFrame:
    """Orders that stand completed and unpaid ``hours`` after they were first completed.

    ``history`` has the validity of every version. A payment counts if it is above 0 and dated no later than the
    deadline's UTC day; one without a date counts as in time.
    """
    first = history.where("status = 'completed'").groupBy("order_id").agg(F.min("valid_from").alias("completed_at"))
    due = first.withColumn("alert_at", F.col("completed_at") + F.make_dt_interval(hours=F.lit(hours)))
    then = (history.join(due, "order_id").where("valid_from <= alert_at and (valid_to is null or valid_to > alert_at) and status = 'completed'")
            .select("order_id", "customer_id", "store_id", "completed_at", "alert_at"))
    if payments is None:
        return then
    paid = (payments.where("amount > 0").groupBy("order_id")
            .agg(F.min("paid_on").alias("paid_on"), F.bool_or(F.col("paid_on").isNull()).alias("undated")))
    in_time = F.coalesce(F.col("undated") | (F.col("paid_on") <= utc_day("alert_at")), F.lit(False))
    return then.join(paid, "order_id", "left").where(~in_time).select(*then.columns)


def refresh_alerts(spark: SparkSession, folder: str, orders: DataFrame) -> None:
    """Decide the alerts of these orders (column ``order_id``) again from all that is stored; only months with changes are written."""
    shared_dir(spark)
    ids = orders.select("order_id").distinct().checkpoint()
    history = state.read_order_history(spark, os.path.join(folder, "history")).join(ids, "order_id", "left_semi")
    paid_path, path = os.path.join(folder, "payments"), os.path.join(folder, "alerts")
    payments = read_back(spark, paid_path).join(ids, "order_id", "left_semi") if table_exists(spark, paid_path) else None
    month = F.date_format(utc_day("alert_at"), "yyyyMM").cast("int")
    new = unpaid_orders(history, payments).withColumn(PARTITION, month).checkpoint()
    before = read_partitions(spark, path, PARTITION, ALERTS).join(ids, "order_id", "left_semi")
    months = state.touched_partitions(new.select(PARTITION).unionByName(before.select(PARTITION)), PARTITION)
    kept = read_partitions(spark, path, PARTITION, ALERTS, months).join(ids, "order_id", "left_anti")
    replace_partitions(kept.select(*new.columns).unionByName(new), path, PARTITION, months)


def unpaid_order_alerts_stream(spark: SparkSession, orders_source: str, payments_source: str, folder: str,
                               files_per_batch: int | None = None) -> None:
    """Keep the alerts under ``folder`` current from both feeds, which may run in any interleaving and be stopped at any point."""
    clock = os.path.join(folder, "clock")

    def on_orders(batch: DataFrame, _):
        s = batch.sparkSession
        state.merge_order_history(s, os.path.join(folder, "history"), batch)
        refresh_alerts(s, folder, batch)
        newest, known = batch.select(F.max("updated_at").alias("newest")), read_version(s, clock)
        write_version((newest if known is None else newest.unionByName(known)).agg(F.max("newest").alias("newest")), clock)

    def on_payments(batch: DataFrame, _):
        s = batch.sparkSession
        state.append_distinct(s, os.path.join(folder, "payments"), batch.select("payment_id", "order_id", "amount", "paid_on"), ["payment_id"])
        refresh_alerts(s, folder, batch)

    for table, source, on_batch in (("payments", payments_source, on_payments), ("sales_orders", orders_source, on_orders)):
        feed = read_feed(spark, table, source, files_per_batch)
        run_stream(feed.writeStream.foreachBatch(on_batch), os.path.join(folder, "_checkpoints", table))


def read_unpaid_order_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each alert whose deadline the order feed has reached."""
    alerts = read_partitions(spark, os.path.join(folder, "alerts"), PARTITION, ALERTS).drop(PARTITION)
    clock = read_version(spark, os.path.join(folder, "clock"))
    return alerts.limit(0) if clock is None else alerts.where(F.col("alert_at") <= clock.select("newest").scalar())


UNPAID_ORDER_ALERTS_SQL = """
WITH versions AS (SELECT DISTINCT * FROM sales_orders),
due AS (SELECT order_id, min(updated_at) AS completed_at, min(updated_at) + INTERVAL 168 HOUR AS alert_at
        FROM versions WHERE status = 'completed' GROUP BY order_id),
then_ AS (SELECT v.order_id, customer_id, store_id, completed_at, alert_at, status FROM versions v JOIN due USING (order_id)
          WHERE updated_at <= alert_at QUALIFY row_number() OVER (PARTITION BY v.order_id ORDER BY updated_at DESC) = 1)
SELECT order_id, customer_id, store_id, completed_at, alert_at FROM then_ t
WHERE status = 'completed' AND alert_at <= (SELECT max(updated_at) FROM sales_orders)
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = t.order_id AND amount > 0
                  AND coalesce(paid_on <= (alert_at AT TIME ZONE 'UTC')::DATE, true))"""
