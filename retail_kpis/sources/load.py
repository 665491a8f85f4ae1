"""Load jobs: conform raw extracts to the model, quarantine bad rows and write model tables.

Parents are always written (and read back) before their children are
validated, so reference checks run against what was actually accepted, and
each step starts from a written table rather than a long lineage.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpis import model
from retail_kpis.operators.ordering import dense_row_number
from retail_kpis.operators.versions import current_orders
from retail_kpis.plans.quality import row_rules
from retail_kpis.session import shared_dir
from retail_kpis.sources.versions import read_version, write_version
from retail_kpis.sources.writers import read_back, replace_table


def load_typed_table(raw: DataFrame, table: str) -> DataFrame:
    """Conform raw rows to the model types of ``table``.

    Values that do not fit their declared type become NULL (``try_cast``);
    ``cast_failures`` counts, per row, the values that were nulled. A value
    that was NULL already does not count. No range rules are applied.
    """
    schema = model.model_schema(table)
    casts = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    failures = sum((F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).cast("int")
                   for f in schema.fields)
    return raw.select(*casts, failures.cast("int").alias("cast_failures"))


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Supply declared defaults for columns the extract omits; present columns are untouched.

    An explicit NULL in a present column stays NULL; it is a NULL violation, not a default.
    """
    schema = model.RAW_SCHEMAS[table]
    defaults = model.DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"{table}.{f.name} is missing and has no default")
    return df.select(*cols)


def assign_surrogate_keys(df: DataFrame, key: str, order_by: list[str], start: int = 1,
                          partitions: int | None = None) -> DataFrame:
    """Number rows ``start..start+N-1`` without gaps in the order of ``order_by``, as column ``key``.

    ``order_by`` must be a total order. Numbering is computed from range
    partitions and their sizes, never by moving every row into one task, and
    does not depend on how the input is split.
    """
    numbered = dense_row_number(df, [F.col(c).asc() for c in order_by], key, start, partitions)
    return numbered.select(key, *[c for c in df.columns if c != key])


def reload_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return what is stored there afterwards.

    The old table stays readable until the new one is complete; a stopped reload leaves it as it was.
    """
    write_version(df, path)
    return read_version(df.sparkSession, path)


def write_partitioned_facts(lines: DataFrame, orders: DataFrame, path: str) -> None:
    """Write lines with their order's date, store and status, partitioned by order year and month.

    Rows are range-partitioned on order_date so each task writes a contiguous
    span of days (one or two partition folders) in evenly sized files, and
    are sorted by date and store within each file for pruned reads.
    """
    facts = (lines.join(orders.select("order_id", "order_date", "store_id", "status"), "order_id", "inner")
             .withColumn("order_year", F.year("order_date"))
             .withColumn("order_month", F.month("order_date")))
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (facts.repartitionByRange(n, "order_date", "order_id")
     .sortWithinPartitions("order_date", "store_id")
     .write.mode("overwrite").partitionBy("order_year", "order_month").parquet(path))


def read_facts_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Facts of one order year; the filter on the partition column prunes all other folders."""
    return (spark.read.parquet(path).filter(F.col("order_year") == year)
            .select("line_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct", "order_date",
                    "store_id", "status"))


# --- quarantine -------------------------------------------------------------------------------

LINE_RULES = ["line_id_null", "order_id_null", "product_id_null", "quantity_null", "unit_price_null",
              "discount_pct_null", "quantity_positive", "unit_price_positive", "unit_price_digits",
              "discount_range", "order_exists", "product_exists"]


def classify_lines(lines: DataFrame, order_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Distinct order lines with ``broken_rules``: the names of the rules each breaks, sorted.

    ``order_ids`` and ``product_ids`` hold the parent keys (one column each).
    """
    distinct = lines.dropDuplicates()
    orders = order_ids.select(F.col(order_ids.columns[0]).alias("order_id")).distinct() \
        .withColumn("_order_ok", F.lit(True))
    products = product_ids.select(F.col(product_ids.columns[0]).alias("product_id")).distinct() \
        .withColumn("_product_ok", F.lit(True))
    joined = distinct.join(orders, "order_id", "left").join(products, "product_id", "left")
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount_pct")
    checks: list[tuple[str, Column]] = [
        ("line_id_null", F.col("line_id").isNull()),
        ("order_id_null", F.col("order_id").isNull()),
        ("product_id_null", F.col("product_id").isNull()),
        ("quantity_null", q.isNull()),
        ("unit_price_null", p.isNull()),
        ("discount_pct_null", d.isNull()),
        ("quantity_positive", q.isNotNull() & (q <= 0)),
        ("unit_price_positive", p.isNotNull() & (p <= 0)),
        ("unit_price_digits", p.isNotNull() & (F.abs(p) >= F.lit(100000000))),
        ("discount_range", d.isNotNull() & ~d.between(0, 100)),
        ("order_exists", F.col("order_id").isNotNull() & F.col("_order_ok").isNull()),
        ("product_exists", F.col("product_id").isNotNull() & F.col("_product_ok").isNull()),
    ]
    broken = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks])))
    return joined.withColumn("broken_rules", broken).drop("_order_ok", "_product_ok")


def quarantine_lines(lines: DataFrame, order_ids: DataFrame, product_ids: DataFrame, folder: str) -> DataFrame:
    """Write accepted lines (model types) and rejected lines (with their rules) under ``folder``.

    Returns line_id, accepted and broken_rules for every distinct line, read
    back from the two written tables.
    """
    spark = lines.sparkSession
    shared_dir(spark)  # checkpoints go to the shared folder
    classified = classify_lines(lines, order_ids, product_ids).checkpoint()
    accepted = classified.filter(F.size("broken_rules") == 0).drop("broken_rules")
    accepted = accepted.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                 for f in model.model_schema("order_lines").fields])
    replace_table(accepted, os.path.join(folder, "accepted"))
    replace_table(classified.filter(F.size("broken_rules") > 0), os.path.join(folder, "rejected"))
    ok = read_back(spark, os.path.join(folder, "accepted")).select(
        "line_id", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("broken_rules"))
    bad = read_back(spark, os.path.join(folder, "rejected")).select(
        "line_id", F.lit(False).alias("accepted"), "broken_rules")
    return ok.unionByName(bad)


# --- initial model load ---------------------------------------------------------------------

def _loaded_rows(raw: DataFrame, table: str) -> DataFrame:
    if table == "sales_orders":
        return current_orders(raw)
    return raw.dropDuplicates()


def _rule_flags(table: str) -> list[tuple[str, Column]]:
    return [(f"{r.check}:{r.label}", r.broken) for r in row_rules(table)]


def load_model(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Load the twelve extracts into typed model tables under ``folder``.

    Per table: repeated rows collapse (the order feed keeps each order's
    latest version); a row is rejected when it breaks a row rule, shares its
    key with another loaded row, or names a parent key missing from the
    parent's accepted rows. Accepted rows are written with model types to
    ``folder/accepted/<table>``, rejected rows with their broken rules to
    ``folder/rejected/<table>``. Parents are loaded before children. Returns
    one row per table with input, loaded, accepted and rejected counts,
    computed from the written tables; a rerun replaces every output. Loaded and judged rows are kept on
    disk while their table is written, so that each table is read and shuffled once.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for t in model.TABLES:
        raw = tables[t]
        loaded = _loaded_rows(raw, t).persist(StorageLevel.DISK_ONLY)
        keys = model.MODEL_KEYS[t]
        key_ok = F.lit(True)
        for k in keys:
            key_ok = key_ok & F.col(k).isNotNull()
        dup_keys = (loaded.filter(key_ok).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                    .filter(F.col("_n") > 1).select(*keys, F.lit(True).alias("_dup")))
        df = loaded.join(dup_keys, keys, "left")
        flags = _rule_flags(t) + [("check_primary_keys:" + ",".join(keys), F.coalesce(F.col("_dup"), F.lit(False)))]
        for child, column, parent, parent_column in model.FOREIGN_KEYS:
            if child != t:
                continue
            parent_keys = (read_back(spark, os.path.join(folder, "accepted", parent))
                           .select(F.col(parent_column).alias(column)).distinct()
                           .withColumn(f"_has_{column}", F.lit(True)))
            df = df.join(parent_keys, column, "left")
            flags.append((f"check_foreign_keys:{column} → {parent}",
                          F.col(column).isNotNull() & F.col(f"_has_{column}").isNull()))
        broken = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in flags])))
        classified = df.withColumn("broken_rules", broken).select(*raw.columns, "broken_rules").persist(StorageLevel.DISK_ONLY)
        loaded_rows = classified.count()
        loaded.unpersist()
        schema = model.model_schema(t)
        accepted = classified.filter(F.size("broken_rules") == 0).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        replace_table(accepted, os.path.join(folder, "accepted", t))
        replace_table(classified.filter(F.size("broken_rules") > 0), os.path.join(folder, "rejected", t))
        classified.unpersist()

        def n_rows(df: DataFrame) -> Column:
            return df.select(F.count(F.lit(1))).scalar()

        counts.append(spark.range(1).select(
            F.lit(t).alias("table_name"), n_rows(raw).alias("input_rows"), F.lit(loaded_rows).alias("loaded_rows"),
            n_rows(read_back(spark, os.path.join(folder, "accepted", t))).alias("accepted_rows"),
            n_rows(read_back(spark, os.path.join(folder, "rejected", t))).alias("rejected_rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", *[F.col(c).cast("long") for c in
                                      ["input_rows", "loaded_rows", "accepted_rows", "rejected_rows"]])


# --- reference SQL (DuckDB over the raw extracts) stating what each job returns ----------------

LOAD_TYPED_TABLE_SQL = """
SELECT line_id, order_id, product_id, quantity,
       CASE WHEN abs(unit_price) < 100000000 THEN CAST(unit_price AS DECIMAL(10,2)) END AS unit_price,
       CAST(discount_pct AS DECIMAL(5,2)) AS discount_pct,
       (CASE WHEN abs(unit_price) >= 100000000 THEN 1 ELSE 0 END)::INT AS cast_failures
FROM order_lines"""

RELOAD_TABLE_SQL = "SELECT DISTINCT line_id, order_id, product_id, quantity, unit_price, discount_pct FROM order_lines"

WRITE_PARTITIONED_FACTS_SQL = """
WITH current_orders AS (SELECT * FROM sales_orders
                        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT DISTINCT l.line_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.discount_pct, o.order_date,
       o.store_id, o.status
FROM order_lines l JOIN current_orders o USING (order_id) WHERE year(o.order_date) = 2025"""

QUARANTINE_INVALID_ROWS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
flags AS (
  SELECT line_id, list_sort(list_filter([
      CASE WHEN line_id IS NULL THEN 'line_id_null' END,
      CASE WHEN order_id IS NULL THEN 'order_id_null' END,
      CASE WHEN product_id IS NULL THEN 'product_id_null' END,
      CASE WHEN quantity IS NULL THEN 'quantity_null' END,
      CASE WHEN unit_price IS NULL THEN 'unit_price_null' END,
      CASE WHEN discount_pct IS NULL THEN 'discount_pct_null' END,
      CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
      CASE WHEN unit_price <= 0 THEN 'unit_price_positive' END,
      CASE WHEN abs(unit_price) >= 100000000 THEN 'unit_price_digits' END,
      CASE WHEN discount_pct < 0 OR discount_pct > 100 THEN 'discount_range' END,
      CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
           THEN 'order_exists' END,
      CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products
                                                               WHERE product_id IS NOT NULL)
           THEN 'product_exists' END], lambda x: x IS NOT NULL)) AS broken_rules
  FROM l)
SELECT line_id, len(broken_rules) = 0 AS accepted, broken_rules FROM flags"""
