"""Data-quality checks generated from the declared model.

Each row-level rule is one boolean expression that is true when a row breaks
it. The checks count those expressions in a single aggregate per table (one
scan per table, whatever the number of rules); the quarantine and the load
collect the names of the broken rules per row. Key and reference checks
aggregate before they join, so a hot key costs one row, not its whole group.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_kpis import model
from retail_kpis.operators.gathering import gather


@dataclass(frozen=True)
class Rule:
    check: str      # name of the check that reports it
    table: str
    label: str      # column name or rule text, as reported
    broken: Column  # true when a row breaks the rule; never NULL
    type_limit: str | None = None


def _not_null_rules(table: str) -> list[Rule]:
    return [Rule("check_not_null", table, c, F.col(c).isNull()) for c in model.required_columns(table)]


def _allowed_rules(table: str) -> list[Rule]:
    return [Rule("check_allowed_values", t, c, F.col(c).isNotNull() & ~F.col(c).isin(*values))
            for t, c, values in model.ALLOWED_VALUES if t == table]


def _range_rules(table: str) -> list[Rule]:
    out = []
    for t, c, op, bounds, text in model.NUMERIC_RULES:
        if t != table:
            continue
        x = F.col(c)
        ok = {">": lambda: x > bounds[0], ">=": lambda: x >= bounds[0],
              "between": lambda: x.between(bounds[0], bounds[1])}[op]()
        out.append(Rule("check_numeric_ranges", t, text, x.isNotNull() & ~ok))
    return out


def _date_rules(table: str) -> list[Rule]:
    return [Rule("check_date_order", t, text, F.coalesce(F.col(later) < F.col(earlier), F.lit(False)))
            for t, earlier, later, text in model.DATE_RULES if t == table]


def _type_rules(table: str) -> list[Rule]:
    out = [Rule("check_type_limits", t, c, F.coalesce(F.char_length(c) > n, F.lit(False)), f"varchar({n})")
           for t, c, n in model.TEXT_LIMITS if t == table]
    out += [Rule("check_type_limits", t, c,
                 F.coalesce(F.abs(F.col(c)) >= F.lit(Decimal(10) ** (p - s)), F.lit(False)), f"decimal({p},{s})")
            for t, c, p, s in model.DECIMAL_LIMITS if t == table]
    return out


def row_rules(table: str) -> list[Rule]:
    """Every row-level rule of a table: NULLs, allowed values, ranges, date order and type limits."""
    return (_not_null_rules(table) + _allowed_rules(table) + _range_rules(table) + _date_rules(table)
            + _type_rules(table))


def _count_rules(df: DataFrame, rules: list[Rule], columns: list[str], describe=None) -> DataFrame:
    """One aggregate over the table, then one output row per rule."""
    if not rules:
        return None
    describe = describe or _describe
    counts = df.agg(*[F.count_if(r.broken).alias(f"r{i}") for i, r in enumerate(rules)])
    rows = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(columns, describe(r))],
                              F.col(f"r{i}").cast("long").alias("violations"))
                     for i, r in enumerate(rules)])
    return counts.select(F.inline(rows))


def _describe(r: Rule) -> list[str]:
    if r.check == "check_type_limits":
        return [r.table, r.label, r.type_limit]
    return [r.table, r.label]


def _union(parts: list[DataFrame]) -> DataFrame:
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column, one row per column."""
    return _union([_count_rules(tables[t], _not_null_rules(t), ["table_name", "column_name"])
                   for t in model.TABLES])


def check_allowed_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside each enumerated column's list (exact text; NULLs not counted)."""
    return _union([_count_rules(tables[t], _allowed_rules(t), ["table_name", "column_name"])
                   for t in model.TABLES])


def check_numeric_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each numeric range rule; NULL passes."""
    return _union([_count_rules(tables[t], _range_rules(t), ["table_name", "rule"]) for t in model.TABLES])


def check_date_order(tables: dict[str, DataFrame]) -> DataFrame:
    """Campaigns that end before they start."""
    return _union([_count_rules(tables[t], _date_rules(t), ["table_name", "rule"]) for t in model.TABLES])


def check_type_limits(tables: dict[str, DataFrame]) -> DataFrame:
    """Texts over their declared length and decimals over their declared digits."""
    return _union([_count_rules(tables[t], _type_rules(t), ["table_name", "column_name", "type_limit"])
                   for t in model.TABLES])


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more stored rows, and the rows holding them, per table."""
    parts = []
    for t in model.TABLES:
        keys = model.PRIMARY_KEYS[t]
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        dup = (tables[t].filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") > 1))
        parts.append(dup.agg(F.count(F.lit(1)).alias("duplicate_keys"),
                             F.coalesce(F.sum("n"), F.lit(0)).alias("duplicate_rows"))
                     .select(F.lit(t).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                             F.col("duplicate_keys").cast("long"), F.col("duplicate_rows").cast("long")))
    return _union(parts)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows per non-NULL reference value that names no parent row, counted per value first."""
    per_value = (child.filter(F.col(column).isNotNull()).groupBy(column)
                 .agg(F.count(F.lit(1)).alias("n")))
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return per_value.join(keys, column, "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference names no existing parent row, per declared reference."""
    parts = []
    for child, column, parent, parent_column in model.FOREIGN_KEYS:
        missing = orphans(tables[child], column, tables[parent], parent_column)
        parts.append(missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"))
                     .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                             F.lit(parent).alias("parent_table"), "orphan_rows"))
    return _union(parts)


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared rule across the twelve tables in one report: check, table, rule and violations.

    All row-level rules of a table are counted in a single aggregate, so each
    table is scanned once for them; key and reference checks add their joins.
    """
    def tagged(df: DataFrame, check: str, rule: Column, violations: str) -> DataFrame:
        return df.select(F.lit(check).alias("check_name"), "table_name", rule.alias("rule"),
                         F.col(violations).cast("long").alias("violations"))

    order = ["check_not_null", "check_allowed_values", "check_numeric_ranges", "check_date_order",
             "check_type_limits"]
    row_level = _union([
        _count_rules(tables[t], sorted(row_rules(t), key=lambda r: order.index(r.check)),
                     ["check_name", "table_name", "rule"], lambda r: [r.check, r.table, r.label])
        for t in model.TABLES])
    fks = check_foreign_keys(tables).withColumnRenamed("child_table", "table_name")
    return _union([
        row_level,
        tagged(check_primary_keys(tables), "check_primary_keys", F.col("key_columns"), "duplicate_rows"),
        tagged(fks, "check_foreign_keys", F.concat_ws(" → ", "child_column", "parent_table"), "orphan_rows"),
    ])


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows, distinct rows and exact repeats per table (NULL equals NULL).

    Rows are grouped on all columns once; the group sizes give both counts. Equal
    rows are gathered first, as nearly all differ and a task would have to remember its whole share of a table.
    """
    parts = []
    for t in model.TABLES:
        df = tables[t]
        groups = gather(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("stored_rows"),
                                F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(t).alias("table_name"), F.col("stored_rows").cast("long"), F.col("distinct_rows").cast("long"),
            (F.col("stored_rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows")))
    return _union(parts)


# --- reference SQL (DuckDB over the raw extracts) stating what each check returns --------------
# Written out rule by rule, independently of the rule generation above.

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, (count(*) FILTER (WHERE {c} IS NULL))::BIGINT AS violations "
    f"FROM {t}"
    for t, cols in [
        ("stores", "store_id name city region opened_on"),
        ("categories", "category_id name department"),
        ("employees", "employee_id name role store_id salary hired_on active"),
        ("campaigns", "campaign_id name campaign_type starts_on ends_on budget channel"),
        ("customers", "customer_id name segment city registered_on"),
        ("products", "product_id name category_id supplier_id cost_price sale_price"),
        ("sales_orders", "order_id customer_id employee_id store_id order_date status channel updated_at"),
        ("order_lines", "line_id order_id product_id quantity unit_price discount_pct"),
        ("payments", "payment_id order_id method amount paid_on"),
        ("inventory", "product_id store_id stock_on_hand stock_minimum"),
        ("product_returns", "return_id order_id product_id returned_on reason refund_amount"),
        ("campaign_contacts", "campaign_id customer_id responded"),
    ] for c in cols.split())

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_columns, count(*)::BIGINT AS duplicate_keys, "
    f"coalesce(sum(n), 0)::BIGINT AS duplicate_rows FROM (SELECT count(*) AS n FROM {t} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in k.split(','))} GROUP BY {k} HAVING count(*) > 1)"
    for t, k in [("stores", "store_id"), ("categories", "category_id"), ("employees", "employee_id"),
                 ("campaigns", "campaign_id"), ("customers", "customer_id"), ("products", "product_id"),
                 ("sales_orders", "order_id,updated_at"), ("order_lines", "line_id"), ("payments", "payment_id"),
                 ("inventory", "product_id,store_id"), ("product_returns", "return_id"),
                 ("campaign_contacts", "campaign_id,customer_id")])

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, '{pt}' AS parent_table, "
    f"(count(*) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)))"
    f"::BIGINT AS orphan_rows FROM {ct}"
    for ct, cc, pt, pc in [
        ("employees", "store_id", "stores", "store_id"), ("sales_orders", "store_id", "stores", "store_id"),
        ("inventory", "store_id", "stores", "store_id"), ("sales_orders", "customer_id", "customers", "customer_id"),
        ("campaign_contacts", "customer_id", "customers", "customer_id"),
        ("sales_orders", "employee_id", "employees", "employee_id"),
        ("products", "category_id", "categories", "category_id"),
        ("order_lines", "product_id", "products", "product_id"), ("inventory", "product_id", "products", "product_id"),
        ("product_returns", "product_id", "products", "product_id"),
        ("order_lines", "order_id", "sales_orders", "order_id"), ("payments", "order_id", "sales_orders", "order_id"),
        ("product_returns", "order_id", "sales_orders", "order_id"),
        ("campaign_contacts", "campaign_id", "campaigns", "campaign_id")])

CHECK_ALLOWED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({values})))::BIGINT AS violations FROM {t}"
    for t, c, values in [
        ("customers", "segment", "'vip', 'regular', 'new'"),
        ("sales_orders", "status", "'pending', 'completed', 'cancelled', 'returned'"),
        ("sales_orders", "channel", "'store', 'online'"),
        ("payments", "method", "'cash', 'card', 'transfer'"),
        ("product_returns", "reason", "'defective', 'wrong_item', 'not_as_expected', 'damaged_in_transit', 'other'"),
        ("campaigns", "campaign_type", "'email', 'social', 'sms', 'direct_discount'"),
        ("campaigns", "channel", "'store', 'online', 'both'")])

CHECK_NUMERIC_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{rule}' AS rule, (count(*) FILTER (WHERE NOT ({rule})))::BIGINT AS violations "
    f"FROM {t}"
    for t, rule in [("employees", "salary > 0"), ("products", "cost_price > 0"), ("products", "sale_price > 0"),
                    ("order_lines", "quantity > 0"), ("order_lines", "unit_price > 0"),
                    ("order_lines", "discount_pct between 0 and 100"), ("payments", "amount > 0"),
                    ("inventory", "stock_on_hand >= 0"), ("inventory", "stock_minimum >= 0"),
                    ("product_returns", "refund_amount > 0"), ("campaigns", "budget > 0")])

CHECK_DATE_ORDER_SQL = """
SELECT 'campaigns' AS table_name, 'ends_on >= starts_on' AS rule,
       (count(*) FILTER (WHERE ends_on < starts_on))::BIGINT AS violations FROM campaigns"""

CHECK_TYPE_LIMITS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'varchar({n})' AS type_limit, "
     f"(count(*) FILTER (WHERE length({c}) > {n}))::BIGINT AS violations FROM {t}"
     for t, c, n in [("stores", "name", 100), ("stores", "city", 100), ("stores", "region", 50),
                     ("customers", "name", 150), ("customers", "segment", 20), ("customers", "city", 100),
                     ("employees", "name", 150), ("employees", "role", 100), ("categories", "name", 100),
                     ("categories", "department", 100), ("products", "name", 150), ("sales_orders", "status", 20),
                     ("sales_orders", "channel", 20), ("payments", "method", 20), ("product_returns", "reason", 50),
                     ("campaigns", "name", 150), ("campaigns", "campaign_type", 50), ("campaigns", "channel", 20)]]
    + [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'decimal({p},{s})' AS type_limit, "
       f"(count(*) FILTER (WHERE abs({c}) >= {10 ** (p - s)}))::BIGINT AS violations FROM {t}"
       for t, c, p, s in [("employees", "salary", 10, 2), ("products", "cost_price", 10, 2),
                          ("products", "sale_price", 10, 2), ("order_lines", "unit_price", 10, 2),
                          ("payments", "amount", 10, 2), ("product_returns", "refund_amount", 10, 2),
                          ("order_lines", "discount_pct", 5, 2), ("campaigns", "budget", 12, 2)]])

DATA_QUALITY_REPORT_SQL = f"""
SELECT 'check_not_null' AS check_name, table_name, column_name AS rule, violations FROM ({CHECK_NOT_NULL_SQL})
UNION ALL SELECT 'check_primary_keys', table_name, key_columns, duplicate_rows FROM ({CHECK_PRIMARY_KEYS_SQL})
UNION ALL SELECT 'check_foreign_keys', child_table, child_column || ' → ' || parent_table, orphan_rows
  FROM ({CHECK_FOREIGN_KEYS_SQL})
UNION ALL SELECT 'check_allowed_values', table_name, column_name, violations FROM ({CHECK_ALLOWED_VALUES_SQL})
UNION ALL SELECT 'check_numeric_ranges', table_name, rule, violations FROM ({CHECK_NUMERIC_RANGES_SQL})
UNION ALL SELECT 'check_date_order', table_name, rule, violations FROM ({CHECK_DATE_ORDER_SQL})
UNION ALL SELECT 'check_type_limits', table_name, column_name, violations FROM ({CHECK_TYPE_LIMITS_SQL})"""

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS stored_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS repeated_rows"
    for t in ["stores", "categories", "employees", "campaigns", "customers", "products", "sales_orders",
              "order_lines", "payments", "inventory", "product_returns", "campaign_contacts"])
