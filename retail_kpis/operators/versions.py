"""Current state of orders from the order change feed.

The feed holds one row per version of an order; the current state is the row
with the latest ``updated_at``. Picking it is ``row_number() = 1`` per order:
Spark plans the filter as a window group limit that already keeps only each
order's latest row inside every map task, before the shuffle, so an order with
a long history costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_COLUMNS = ["order_id", "customer_id", "employee_id", "store_id", "order_date", "status", "channel",
                 "updated_at"]


def latest_version(feed: DataFrame, key: str = "order_id", version: str = "updated_at",
                   count_versions: bool = False) -> DataFrame:
    """One row per key: the row with the greatest version, optionally with the number of distinct versions.

    Rows sharing key and version are copies, so the pick is deterministic.
    """
    if count_versions:
        others = [c for c in feed.columns if c not in (key, version)]
        out = feed.groupBy(key).agg(F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_v"),
                                    F.count_distinct(F.col(version)).alias("versions"))
        return out.select(key, *[F.col(f"_v.{c}").alias(c) for c in feed.columns if c != key], "versions") \
            .select(*feed.columns, "versions")
    newest = F.row_number().over(Window.partitionBy(key).orderBy(F.col(version).desc()))
    return feed.withColumn("_rn", newest).filter(F.col("_rn") == 1).drop("_rn")


def current_orders(sales_orders: DataFrame) -> DataFrame:
    """Each order's latest version: the eight order columns, one row per order_id."""
    return latest_version(sales_orders.select(*ORDER_COLUMNS))


def orders_as_of(sales_orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each order as it stood at ``cutoff``: its latest version written at or before it.

    Orders first written after the cutoff are absent. The cutoff filter is
    applied before the aggregation and reaches the scan.
    """
    return current_orders(sales_orders.filter(F.col("updated_at") <= F.lit(cutoff)))


def completed(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'completed' (case and blanks matter)."""
    return orders.filter(F.col("status") == F.lit("completed"))
