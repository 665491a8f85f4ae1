"""Global running totals and dense row numbers without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. Instead, rows
are range-partitioned on the sort key into a fixed number of partitions (a
fixed count keeps adaptive execution from merging them, so partition ids are
stable), each partition's total is computed, the totals of earlier partitions
become an offset (a table with one row per partition), and a window within
each partition adds its local running value to that offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_kpis.session import shared_dir

_PART = "_range_part"


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Rows with the number of their range, written once: range boundaries are sampled, so reading
    the frame twice could draw them differently for the totals and for the rows."""
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(max(1, n), *order).withColumn(_PART, F.spark_partition_id()).checkpoint()


def _with_offsets(ranged: DataFrame, value: Column, name: str) -> DataFrame:
    per_part = ranged.groupBy(_PART).agg(F.sum(value).alias("_part_total"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(_PART, F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias(name))
    return ranged.join(offsets, _PART, "inner")


def running_total(df: DataFrame, order: list[Column], value: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order (end it with a unique key) for the result to be deterministic.
    """
    ranged = _ranged(df, order, partitions)
    with_offset = _with_offsets(ranged, F.col(value), "_offset")
    local = F.sum(value).over(Window.partitionBy(_PART).orderBy(*order)
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return with_offset.withColumn(out, F.col("_offset") + local).drop(_PART, "_offset")


def dense_row_number(df: DataFrame, order: list[Column], out: str, start: int = 1,
                     partitions: int | None = None) -> DataFrame:
    """Adds ``out``: consecutive ids ``start, start+1, ...`` following ``order``, independent of input splits."""
    ranged = _ranged(df, order, partitions)
    with_offset = _with_offsets(ranged, F.lit(1).cast("long"), "_offset")
    local = F.row_number().over(Window.partitionBy(_PART).orderBy(*order))
    return with_offset.withColumn(out, (F.col("_offset") + local + F.lit(start - 1)).cast("long")).drop(
        _PART, "_offset")
