"""The retail data model: table schemas, keys, references and declared rules.

Everything the load and quality jobs check is declared here as data, so the
checks are generated from one place and stay in step with the model.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


# Schemas of the raw extracts as they arrive (money is wider than the model allows).
RAW_SCHEMAS: dict[str, T.StructType] = {
    "stores": T.StructType([
        T.StructField("store_id", _L), T.StructField("name", _S), T.StructField("city", _S),
        T.StructField("region", _S), T.StructField("opened_on", _D)]),
    "categories": T.StructType([
        T.StructField("category_id", _L), T.StructField("name", _S), T.StructField("department", _S)]),
    "employees": T.StructType([
        T.StructField("employee_id", _L), T.StructField("name", _S), T.StructField("role", _S),
        T.StructField("store_id", _L), T.StructField("salary", _dec(12, 2)), T.StructField("hired_on", _D),
        T.StructField("active", _B)]),
    "campaigns": T.StructType([
        T.StructField("campaign_id", _L), T.StructField("name", _S), T.StructField("campaign_type", _S),
        T.StructField("starts_on", _D), T.StructField("ends_on", _D), T.StructField("budget", _dec(14, 2)),
        T.StructField("channel", _S)]),
    "customers": T.StructType([
        T.StructField("customer_id", _L), T.StructField("name", _S), T.StructField("segment", _S),
        T.StructField("city", _S), T.StructField("registered_on", _D)]),
    "products": T.StructType([
        T.StructField("product_id", _L), T.StructField("name", _S), T.StructField("category_id", _L),
        T.StructField("supplier_id", _L), T.StructField("cost_price", _dec(12, 2)),
        T.StructField("sale_price", _dec(12, 2))]),
    "sales_orders": T.StructType([
        T.StructField("order_id", _L), T.StructField("customer_id", _L), T.StructField("employee_id", _L),
        T.StructField("store_id", _L), T.StructField("order_date", _D), T.StructField("status", _S),
        T.StructField("channel", _S), T.StructField("updated_at", _TS)]),
    "order_lines": T.StructType([
        T.StructField("line_id", _L), T.StructField("order_id", _L), T.StructField("product_id", _L),
        T.StructField("quantity", _I), T.StructField("unit_price", _dec(12, 2)),
        T.StructField("discount_pct", _dec(5, 2))]),
    "payments": T.StructType([
        T.StructField("payment_id", _L), T.StructField("order_id", _L), T.StructField("method", _S),
        T.StructField("amount", _dec(12, 2)), T.StructField("paid_on", _D)]),
    "inventory": T.StructType([
        T.StructField("product_id", _L), T.StructField("store_id", _L), T.StructField("stock_on_hand", _I),
        T.StructField("stock_minimum", _I), T.StructField("last_restocked_on", _D)]),
    "product_returns": T.StructType([
        T.StructField("return_id", _L), T.StructField("order_id", _L), T.StructField("product_id", _L),
        T.StructField("returned_on", _D), T.StructField("reason", _S),
        T.StructField("refund_amount", _dec(12, 2))]),
    "campaign_contacts": T.StructType([
        T.StructField("campaign_id", _L), T.StructField("customer_id", _L), T.StructField("responded", _B)]),
}

# Extracts that may be absent; they then count as empty.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "suppliers": T.StructType([
        T.StructField("supplier_id", _L), T.StructField("name", _S), T.StructField("country", _S),
        T.StructField("delivery_days", _I), T.StructField("rating", _dec(4, 1))]),
}

# The twelve tables in load order: every parent comes before its children.
TABLES: list[str] = [
    "stores", "categories", "employees", "campaigns", "customers", "products",
    "sales_orders", "order_lines", "payments", "inventory", "product_returns", "campaign_contacts",
]

# Primary keys. The order feed holds several versions of an order, so its stored
# rows are keyed by order and version time; the loaded model keeps one row per order.
PRIMARY_KEYS: dict[str, list[str]] = {
    "stores": ["store_id"],
    "categories": ["category_id"],
    "employees": ["employee_id"],
    "campaigns": ["campaign_id"],
    "customers": ["customer_id"],
    "products": ["product_id"],
    "sales_orders": ["order_id", "updated_at"],
    "order_lines": ["line_id"],
    "payments": ["payment_id"],
    "inventory": ["product_id", "store_id"],
    "product_returns": ["return_id"],
    "campaign_contacts": ["campaign_id", "customer_id"],
}

MODEL_KEYS: dict[str, list[str]] = {**PRIMARY_KEYS, "sales_orders": ["order_id"]}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("employees", "store_id", "stores", "store_id"),
    ("sales_orders", "store_id", "stores", "store_id"),
    ("inventory", "store_id", "stores", "store_id"),
    ("sales_orders", "customer_id", "customers", "customer_id"),
    ("campaign_contacts", "customer_id", "customers", "customer_id"),
    ("sales_orders", "employee_id", "employees", "employee_id"),
    ("products", "category_id", "categories", "category_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("product_returns", "product_id", "products", "product_id"),
    ("order_lines", "order_id", "sales_orders", "order_id"),
    ("payments", "order_id", "sales_orders", "order_id"),
    ("product_returns", "order_id", "sales_orders", "order_id"),
    ("campaign_contacts", "campaign_id", "campaigns", "campaign_id"),
]

# Columns that may hold NULL; every other column is required.
NULLABLE: dict[str, set[str]] = {"inventory": {"last_restocked_on"}}

# Columns filled with a default when an extract omits them.
DEFAULTS: dict[str, dict[str, object]] = {
    "employees": {"active": True},
    "order_lines": {"discount_pct": 0},
    "campaign_contacts": {"responded": False},
}

# Allowed values of the enumerated columns.
ALLOWED_VALUES: list[tuple[str, str, list[str]]] = [
    ("customers", "segment", ["vip", "regular", "new"]),
    ("sales_orders", "status", ["pending", "completed", "cancelled", "returned"]),
    ("sales_orders", "channel", ["store", "online"]),
    ("payments", "method", ["cash", "card", "transfer"]),
    ("product_returns", "reason", ["defective", "wrong_item", "not_as_expected", "damaged_in_transit", "other"]),
    ("campaigns", "campaign_type", ["email", "social", "sms", "direct_discount"]),
    ("campaigns", "channel", ["store", "online", "both"]),
]

# Numeric range rules: (table, column, operator, bound(s), rule text).
NUMERIC_RULES: list[tuple[str, str, str, tuple, str]] = [
    ("employees", "salary", ">", (0,), "salary > 0"),
    ("products", "cost_price", ">", (0,), "cost_price > 0"),
    ("products", "sale_price", ">", (0,), "sale_price > 0"),
    ("order_lines", "quantity", ">", (0,), "quantity > 0"),
    ("order_lines", "unit_price", ">", (0,), "unit_price > 0"),
    ("order_lines", "discount_pct", "between", (0, 100), "discount_pct between 0 and 100"),
    ("payments", "amount", ">", (0,), "amount > 0"),
    ("inventory", "stock_on_hand", ">=", (0,), "stock_on_hand >= 0"),
    ("inventory", "stock_minimum", ">=", (0,), "stock_minimum >= 0"),
    ("product_returns", "refund_amount", ">", (0,), "refund_amount > 0"),
    ("campaigns", "budget", ">", (0,), "budget > 0"),
]

# Date order rules: (table, earlier column, later column, rule text).
DATE_RULES: list[tuple[str, str, str, str]] = [
    ("campaigns", "starts_on", "ends_on", "ends_on >= starts_on"),
]

# Declared text lengths: (table, column, max characters).
TEXT_LIMITS: list[tuple[str, str, int]] = [
    ("stores", "name", 100), ("stores", "city", 100), ("stores", "region", 50),
    ("customers", "name", 150), ("customers", "segment", 20), ("customers", "city", 100),
    ("employees", "name", 150), ("employees", "role", 100),
    ("categories", "name", 100), ("categories", "department", 100),
    ("products", "name", 150),
    ("sales_orders", "status", 20), ("sales_orders", "channel", 20),
    ("payments", "method", 20),
    ("product_returns", "reason", 50),
    ("campaigns", "name", 150), ("campaigns", "campaign_type", 50), ("campaigns", "channel", 20),
]

# Declared decimal types of money columns: (table, column, precision, scale).
DECIMAL_LIMITS: list[tuple[str, str, int, int]] = [
    ("employees", "salary", 10, 2),
    ("products", "cost_price", 10, 2),
    ("products", "sale_price", 10, 2),
    ("order_lines", "unit_price", 10, 2),
    ("payments", "amount", 10, 2),
    ("product_returns", "refund_amount", 10, 2),
    ("order_lines", "discount_pct", 5, 2),
    ("campaigns", "budget", 12, 2),
]


def model_schema(table: str) -> T.StructType:
    """The typed model schema of a table: raw columns with the declared decimal types."""
    declared = {(t, c): _dec(p, s) for t, c, p, s in DECIMAL_LIMITS}
    return T.StructType([
        T.StructField(f.name, declared.get((table, f.name), f.dataType), f.nullable)
        for f in RAW_SCHEMAS[table].fields
    ])


def required_columns(table: str) -> list[str]:
    """Columns that must not be NULL, in schema order."""
    skip = NULLABLE.get(table, set())
    return [f.name for f in RAW_SCHEMAS[table].fields if f.name not in skip]
