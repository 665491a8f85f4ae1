"""Tables kept current by merging batches: current orders, distinct lines and result tables.

Parquet has no row-level MERGE, so the current-orders table is partitioned by
order month, and a merge writes only the months a batch touches: feed batches
arrive in write order and mostly concern recent orders. The months go to new
folders, and a small versioned table says which folder holds each month. A merge
takes effect when that table has its next version, so one that stops changes nothing. Every merge
is a commutative, idempotent fold — the latest version wins and version sets
are unions — so batches may arrive in any split and order, and a batch
replayed after a restart changes nothing. The line table only ever grows:
lines not yet stored are appended, so a replay appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_kpis.model import RAW_SCHEMAS
from retail_kpis.operators.versions import ORDER_COLUMNS
from retail_kpis.session import shared_dir
from retail_kpis.sources.partitions import is_partitioned_table, read_partitions, replace_partitions
from retail_kpis.sources.versions import read_version, write_version
from retail_kpis.sources.writers import read_back, table_exists

CURRENT_COLUMNS = ORDER_COLUMNS + ["versions"]
ORDER_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS["sales_orders"] if f.name in ORDER_COLUMNS)
PARTITION = "order_month"


def remember_touched(touched: DataFrame, path: str) -> DataFrame:
    """Add what a batch touches to what earlier, stopped runs have left unfinished, and store both before the batch is merged.

    A rerun then knows what the merge has changed, though it finds the merged state.
    """
    spark = touched.sparkSession
    shared_dir(spark)
    left = read_version(spark, path)
    every = (touched if left is None else touched.unionByName(left)).distinct().checkpoint()
    write_version(every, path)
    return every


def forget_touched(touched: DataFrame, path: str) -> None:
    """All that was touched has been refreshed."""
    write_version(touched.limit(0), path)


def _order_month():
    """Partition value of an order row: yyyymm of its order date (0 when the date is missing)."""
    return F.coalesce(F.year("order_date") * 100 + F.month("order_date"), F.lit(0)).cast("int")


def touched_partitions(rows: DataFrame, partition: str) -> list:
    """Distinct values of ``partition`` in ``rows``: the partitions a merge reads and rewrites.

    Partition values are calendar months or days, so the list is bounded by
    the calendar. Filtering the stored table with it prunes the scan to those
    partitions when the files are listed, which a join would not.
    """
    return [r[0] for r in rows.select(partition).distinct().collect()]


def key_match(left: DataFrame, right: DataFrame, keys: list[str]):
    """Join condition on ``keys`` where NULL matches NULL (a NULL status is a key value like any other)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else (cond & c)
    return cond


def _fold_versions(rows: DataFrame) -> DataFrame:
    """Latest version per order plus the set of distinct version times seen."""
    agg = rows.groupBy("order_id").agg(
        F.max(F.struct("updated_at", *[c for c in ORDER_COLUMNS if c not in ("order_id", "updated_at")]))
        .alias("_v"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_versions")))).alias("seen_versions"))
    return agg.select("order_id", *[F.col(f"_v.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"],
                      F.size("seen_versions").cast("long").alias("versions"), "seen_versions")


def merge_order_updates(spark: SparkSession, path: str, batch: DataFrame, replace: bool = False) -> None:
    """Upsert a batch of order versions into the current-orders table at ``path``.

    Per order the table keeps the version with the greatest ``updated_at`` and
    the sorted set of distinct version times seen (``versions`` is its size);
    an order's history is a handful of status changes, so the set stays small.
    The months written are those of the batch rows and those where the
    batch's orders are stored now (a version may move an order to another
    month). Only those months' files are read, and rows are rebalanced on the
    month so each is written in few files. ``replace`` starts the table afresh from this batch.
    """
    incoming = (batch.select(*ORDER_COLUMNS)
                .withColumn("seen_versions", F.array(F.col("updated_at")))
                .withColumn(PARTITION, _order_month()))
    months = None
    if not replace:
        ids = incoming.select("order_id").distinct()
        months = touched_partitions(
            incoming.select(PARTITION)
            .unionByName(_stored_orders(spark, path).select("order_id", PARTITION).join(ids, "order_id", "left_semi").select(PARTITION)),
            PARTITION)
        incoming = _stored_orders(spark, path, months).select(*incoming.columns).unionByName(incoming)
    replace_partitions(_fold_versions(incoming).withColumn(PARTITION, _order_month()), path, PARTITION, months)


def has_orders(spark: SparkSession, path: str) -> bool:
    """Whether any batch was merged into the current-orders table at ``path``."""
    return is_partitioned_table(spark, path)


def _stored_orders(spark: SparkSession, path: str, months: list | None = None) -> DataFrame:
    """Stored rows of the current-orders table, of all months or of some."""
    return read_partitions(spark, path, PARTITION, f"{ORDER_SCHEMA}, versions long, seen_versions array<timestamp>", months)


def read_current_orders(spark: SparkSession, path: str) -> DataFrame:
    """The current-orders table: the eight order columns and ``versions``."""
    return _stored_orders(spark, path).select(*CURRENT_COLUMNS)


def orders_in_months(spark: SparkSession, path: str, months: DataFrame) -> DataFrame:
    """Stored current orders whose order month is one of ``months`` (column ``month``, first days).

    Only those months' partitions are listed and read; a NULL month stands
    for orders without a date.
    """
    keys = touched_partitions(
        months.select(F.coalesce(F.year("month") * 100 + F.month("month"), F.lit(0)).cast("int").alias(PARTITION)),
        PARTITION)
    return _stored_orders(spark, path, keys).select(*CURRENT_COLUMNS)


def upsert_rows(spark: SparkSession, path: str, rows: DataFrame, keys: list[str],
                replaced: DataFrame | None = None) -> None:
    """Replace the rows of the keys in ``replaced`` (default: ``rows``) with ``rows`` in a result table.

    Keys in ``replaced`` that are absent from ``rows`` are deleted. Result
    tables are aggregates bounded by the calendar and the store list, so the
    table is rewritten whole, as a new version beside the current one.
    """
    replaced = rows if replaced is None else replaced
    stored = read_version(spark, path)
    if stored is None:
        write_version(rows, path)
        return
    gone = replaced.select(*keys).distinct()
    kept = stored.join(gone, key_match(stored, gone, keys), "left_anti")
    write_version(kept.unionByName(rows.select(*stored.columns)), path)


def append_distinct(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], partition: str | None = None) -> None:
    """Append the batch's rows whose ``keys`` are not stored yet; the table holds one row for each.

    Only the stored keys are read, and with ``partition`` only those of the
    partitions that the batch touches. A batch applied twice appends nothing the
    second time, and Spark commits an append only when all of its tasks succeeded.
    """
    if not table_exists(spark, path):  # an empty table first, so that a first append that stops halfway is found by the next
        batch.limit(0).write.mode("append").parquet(path, partitionBy=partition)
    stored = spark.read.schema(batch.schema).parquet(path)
    if partition:
        stored = stored.filter(F.col(partition).isin(touched_partitions(batch, partition)))
    # Keys as one value: its NULLs are equal, and rows are shuffled once for both steps.
    key = F.struct(*keys).alias("_key")
    new = batch.select("*", key).dropDuplicates(["_key"]).join(stored.select(key), "_key", "left_anti").drop("_key")
    if partition:
        new = new.hint("rebalance", partition)
    new.write.mode("append").parquet(path, partitionBy=partition)


def append_distinct_lines(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Append the batch's lines whose line_id is not stored yet."""
    append_distinct(spark, path, batch, ["line_id"])


def merge_order_history(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Add a batch of order versions to the validity history at ``path``.

    Each version is valid from its ``updated_at`` to that of the order's next version. Only the
    order months where the batch's orders are stored or arrive are written again, and only those
    orders' intervals are drawn anew, so a late version divides the one it falls into. A repeated batch changes nothing.
    """
    incoming = batch.select(*ORDER_COLUMNS).withColumn(PARTITION, _order_month()).dropDuplicates(["order_id", "updated_at"])
    ids = incoming.select("order_id").distinct()
    months = touched_partitions(
        incoming.select(PARTITION)
        .unionByName(_stored_history(spark, path).select("order_id", PARTITION).join(ids, "order_id", "left_semi").select(PARTITION)),
        PARTITION)
    stored = _stored_history(spark, path, months)
    known = stored.join(ids, "order_id", "left_semi").select(*incoming.columns)
    until = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    changed = known.unionByName(incoming).dropDuplicates(["order_id", "updated_at"]).withColumn("valid_to", until)
    others = stored.join(ids, "order_id", "left_anti").select(*changed.columns)
    replace_partitions(others.unionByName(changed), path, PARTITION, months)


def _stored_history(spark: SparkSession, path: str, months: list | None = None) -> DataFrame:
    return read_partitions(spark, path, PARTITION, f"{ORDER_SCHEMA}, valid_to timestamp", months)


def read_order_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every order with the time from ``valid_from``, included, to ``valid_to``, excluded."""
    return _stored_history(spark, path).select(
        *[c for c in ORDER_COLUMNS if c != "updated_at"], F.col("updated_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


ORDER_VALIDITY_HISTORY_SQL = """
SELECT order_id, customer_id, employee_id, store_id, order_date, status, channel, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM sales_orders) WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)"""
