"""Streaming jobs over the order feed and the line feed.

Each job reads a folder (or a glob of folders) of arriving Parquet files as a stream, keeps its
progress in a checkpoint folder, and can be stopped and restarted at any point:
sinks are idempotent and keyed by the data (a micro-batch replayed after a
restart changes nothing).
``availableNow`` processes what has arrived and stops; a continuously
running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpis.functions.dates import month_start
from retail_kpis.functions.money import MONEY, money_sum, round_money
from retail_kpis.model import RAW_SCHEMAS
from retail_kpis.operators.measures import LINE_COLUMNS, order_totals
from retail_kpis.operators.versions import ORDER_COLUMNS
from retail_kpis.sources.versions import read_version, write_version
from retail_kpis.sources.writers import read_back, table_exists
from retail_kpis.streaming import state


def read_feed(spark: SparkSession, table: str, folder: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_stream(writer, checkpoint: str, once: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def orders_stream_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None, once: bool = True):
    """Upsert the order feed, read as a stream, into the current-orders table at ``table``."""
    feed = read_feed(spark, "sales_orders", source, files_per_batch)
    writer = feed.writeStream.foreachBatch(lambda batch, _: state.merge_order_updates(batch.sparkSession, table, batch))
    return run_stream(writer, checkpoint, once)


def order_lines_stream_append(spark: SparkSession, source: str, table: str, checkpoint: str,
                              files_per_batch: int | None = None, once: bool = True):
    """Append each distinct line once to the lines table at ``table``.

    A repeat is dropped whichever micro-batch or restart it arrives in, as its line_id is looked up
    in the table itself. So no streaming state grows with the table, and a replayed micro-batch appends nothing.
    """
    lines = read_feed(spark, "order_lines", source, files_per_batch).select(*LINE_COLUMNS)
    writer = lines.writeStream.foreachBatch(lambda batch, _: state.append_distinct_lines(batch.sparkSession, table, batch))
    return run_stream(writer, checkpoint, once)


def feed_hourly_activity_stream(spark: SparkSession, source: str, folder: str, checkpoint: str,
                                files_per_batch: int | None = None, once: bool = True):
    """Versions and distinct orders written per UTC hour and status, from the feed read as a stream.

    Each version is stored once in ``folder/versions``, partitioned by UTC day, and
    the hours that a micro-batch touches are counted again from there into
    ``folder/hourly_activity``. Once the feed has moved past an hour, its count is closed: it costs
    no streaming state, and its day is only read again if a late version arrives.
    Late versions are counted like any others, and repeats and replays change nothing.
    """
    feed = read_feed(spark, "sales_orders", source, files_per_batch)
    versions = os.path.join(folder, "versions")
    hour = F.window("updated_at", "1 hour").getField("start").alias("hour")

    def count(batch: DataFrame, _):
        s = batch.sparkSession
        # Day number since 1970-01-01 UTC: the same partition whatever the session time zone.
        day = F.floor(F.unix_seconds("updated_at") / 86400).cast("int").alias("day")
        rows = batch.select("order_id", "updated_at", "status", day)
        state.append_distinct(s, versions, rows, ["order_id", "updated_at"], "day")
        stored = (read_back(s, versions).filter(F.col("day").isin(state.touched_partitions(rows, "day")))
                  .select(hour, "status", "order_id"))
        touched = rows.select(hour, "status").distinct()
        counts = (stored.join(touched, state.key_match(stored, touched, ["hour", "status"]), "left_semi")
                  .groupBy("hour", "status", "order_id").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("hour", "status").agg(F.sum("n").alias("versions"), F.count(F.lit(1)).alias("orders")))
        state.upsert_rows(s, os.path.join(folder, "hourly_activity"), counts, ["hour", "status"])

    return run_stream(feed.writeStream.foreachBatch(count), checkpoint, once)


def read_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return read_version(spark, os.path.join(folder, "hourly_activity")).select("hour", "status", "versions", "orders")


# --- store and month revenue kept from both feeds -------------------------------------------

def _store_months(orders: DataFrame) -> DataFrame:
    return orders.select("store_id", month_start("order_date").alias("month")).distinct()


def refresh_store_months(spark: SparkSession, current_path: str, lines_path: str, result_path: str,
                         touched: DataFrame) -> None:
    """Recompute revenue of the touched (store_id, month) pairs from the stored orders and lines.

    Pairs left without completed orders are removed from the result. Only
    the touched months of the current-orders table are read.
    """
    month = month_start("order_date")
    current = (state.orders_in_months(spark, current_path, touched).select(*ORDER_COLUMNS)
               .withColumn("month", month))
    affected = current.join(touched, state.key_match(current, touched, ["store_id", "month"]), "left_semi")
    # Lines are summed per order first, so only sums are shuffled, and never the stored lines themselves.
    totals = order_totals(None, read_back(spark, lines_path), orders=affected.drop("month"), stored_once=True)
    rows = (totals.groupBy("store_id", month.alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("orders"), money_sum("net_revenue").alias("net_revenue")))
    state.upsert_rows(spark, result_path, rows, ["store_id", "month"], replaced=touched)


def store_monthly_revenue_stream(spark: SparkSession, orders_source: str, lines_source: str, folder: str,
                                 files_per_batch: int | None = None) -> None:
    """Keep net revenue per store and month current from the order feed and the line feed.

    Orders update the current-orders table, lines the lines table; after each
    micro-batch the store-months it can have changed are recomputed: for
    orders, the store-months of their previous and new versions; for lines,
    those of their orders. A line that arrives before its order is counted
    when the order arrives. Streams may run in any interleaving.
    """
    current_path = os.path.join(folder, "current_orders")
    lines_path = os.path.join(folder, "lines")
    result_path = os.path.join(folder, "store_monthly_revenue")
    touched_path = os.path.join(folder, "touched_store_months")

    def on_orders(batch: DataFrame, _):
        s = batch.sparkSession
        touched = _store_months(batch)
        if state.has_orders(s, current_path):
            before = state.read_current_orders(s, current_path).join(batch.select("order_id").distinct(), "order_id",
                                                                     "left_semi")
            touched = touched.unionByName(_store_months(before)).distinct()
        touched = state.remember_touched(touched, touched_path)
        state.merge_order_updates(s, current_path, batch)
        if table_exists(s, lines_path):
            refresh_store_months(s, current_path, lines_path, result_path, touched)
        state.forget_touched(touched, touched_path)

    def on_lines(batch: DataFrame, _):
        s = batch.sparkSession
        state.append_distinct_lines(s, lines_path, batch.select(*LINE_COLUMNS))
        if state.has_orders(s, current_path):
            orders = state.read_current_orders(s, current_path).join(batch.select("order_id").distinct(), "order_id",
                                                                     "left_semi")
            refresh_store_months(s, current_path, lines_path, result_path, _store_months(orders).checkpoint())

    lines = read_feed(spark, "order_lines", lines_source, files_per_batch)
    run_stream(lines.writeStream.foreachBatch(on_lines), os.path.join(folder, "_checkpoints", "lines"))
    orders = read_feed(spark, "sales_orders", orders_source, files_per_batch)
    run_stream(orders.writeStream.foreachBatch(on_orders), os.path.join(folder, "_checkpoints", "orders"))


def read_store_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(folder, "store_monthly_revenue")
    return read_version(spark, path).select("store_id", "month", "orders",
                                         round_money(F.col("net_revenue").cast(MONEY)).alias("net_revenue"))


# --- batch refresh of monthly revenue ------------------------------------------------------

def incremental_monthly_revenue(spark: SparkSession, folder: str, new_orders: DataFrame,
                                new_lines: DataFrame) -> None:
    """Refresh ``folder/monthly_revenue`` from a batch of new feed and line rows.

    ``folder`` holds ``current_orders``, ``lines`` and ``monthly_revenue`` from
    earlier runs. Current orders are updated first; then only the months of
    orders in the batch (directly or through a new line, before or after the
    change) are recomputed. Repeating a batch changes nothing.
    """
    current_path = os.path.join(folder, "current_orders")
    lines_path = os.path.join(folder, "lines")
    result_path = os.path.join(folder, "monthly_revenue")
    touched_ids = new_orders.select("order_id").unionByName(new_lines.select("order_id")).distinct()
    before = state.read_current_orders(spark, current_path).join(touched_ids, "order_id", "left_semi")
    touched_path = os.path.join(folder, "touched_months")
    months_before = state.remember_touched(before.select(month_start("order_date").alias("month")), touched_path)
    state.merge_order_updates(spark, current_path, new_orders)
    state.append_distinct_lines(spark, lines_path, new_lines.select(*LINE_COLUMNS))
    current = state.read_current_orders(spark, current_path).select(*ORDER_COLUMNS)
    after = current.join(touched_ids, "order_id", "left_semi").select(month_start("order_date").alias("month"))
    touched = months_before.unionByName(after).distinct().checkpoint()
    affected = state.orders_in_months(spark, current_path, touched).select(*ORDER_COLUMNS)
    affected = affected.join(touched, month_start(affected["order_date"]).eqNullSafe(touched["month"]), "left_semi")
    rows = (order_totals(None, read_back(spark, lines_path), orders=affected, stored_once=True).groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("orders"), money_sum("net_revenue").alias("net_revenue")))
    state.upsert_rows(spark, result_path, rows, ["month"], replaced=touched)
    state.forget_touched(touched, touched_path)


def start_monthly_revenue(spark: SparkSession, folder: str, orders: DataFrame, lines: DataFrame) -> None:
    """First run: build current orders, lines and monthly revenue from scratch."""
    state.merge_order_updates(spark, os.path.join(folder, "current_orders"), orders, replace=True)
    state.append_distinct_lines(spark, os.path.join(folder, "lines"), lines.select(*LINE_COLUMNS))
    current = state.read_current_orders(spark, os.path.join(folder, "current_orders")).select(*ORDER_COLUMNS)
    stored_lines = read_back(spark, os.path.join(folder, "lines"))
    rows = (order_totals(None, stored_lines, orders=current, stored_once=True).groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("orders"), money_sum("net_revenue").alias("net_revenue")))
    write_version(rows, os.path.join(folder, "monthly_revenue"))


def read_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return read_version(spark, os.path.join(folder, "monthly_revenue")).select(
        "month", "orders", round_money(F.col("net_revenue").cast(MONEY)).alias("net_revenue"))

