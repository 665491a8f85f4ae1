"""Publishing indicators as tables for reporting tools, and refreshing them from fresh extracts."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpis.operators.versions import ORDER_COLUMNS
from retail_kpis.sources.tables import Tables
from retail_kpis.sources.versions import current_version, read_version, write_version
from retail_kpis.streaming.state import merge_order_updates, read_current_orders


def _row_count(spark, path: str):
    return read_version(spark, path).select(F.count(F.lit(1))).scalar()


def publish_indicators(tables: Tables, folder: str, registry: dict[str, Callable[[Tables], DataFrame]],
                       names: list[str] | None = None, refresh: bool = False) -> DataFrame:
    """Write each named indicator under ``folder/<name>``; existing complete tables are skipped unless ``refresh``.

    Each write has a numbered folder there, and the highest complete one is the table, so reports never find it gone.

    Unknown names fail the job before anything is written. A table counts as
    existing only when its write completed, so a stopped run resumes by
    writing just the missing ones. Returns indicator, action and the row
    count of the table now in the folder. Revenue lines and order totals are computed once for all indicators.
    """
    spark = tables.spark
    tables = Tables(spark, tables.tables_dir, overrides=tables.read_tables(), keeps_results=True)
    names = list(registry) if names is None else list(names)
    unknown = [n for n in names if n not in registry]
    if unknown:
        raise ValueError(f"unknown indicators: {unknown}")
    rows = []
    for name in names:
        path = os.path.join(folder, name)
        if current_version(spark, path) and not refresh:
            action = "skipped"
        else:
            write_version(registry[name](tables), path)
            action = "written"
        rows.append(spark.range(1).select(F.lit(name).alias("indicator"), F.lit(action).alias("action"),
                                          _row_count(spark, path).cast("long").alias("row_count")))
    tables.release()
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def refresh_dashboard(tables: Tables, folder: str,
                      registry: dict[str, Callable[[Tables], DataFrame]]) -> DataFrame:
    """Rebuild the current-orders table from the feed, then recompute and overwrite every indicator.

    The indicators read the rebuilt current-orders table in place of the
    feed, so all of them see the same order states. Returns indicator and
    row count per indicator.
    """
    spark = tables.spark
    current_path = os.path.join(folder, "current_orders")
    merge_order_updates(spark, current_path, tables.sales_orders, replace=True)
    current = read_current_orders(spark, current_path).select(*ORDER_COLUMNS)
    fresh = Tables(spark, tables.tables_dir, overrides={"sales_orders": current})
    published = publish_indicators(fresh, folder, registry, refresh=True)
    return published.select("indicator", "row_count")
