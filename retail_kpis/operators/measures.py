"""The revenue convention: net amount of lines of completed orders.

Net amount of a line = quantity × unit_price × (100 − discount_pct) / 100,
exact, over distinct lines of orders whose current status is 'completed'.

Copies of a line are dropped map-side first (partial aggregation on all
columns), and the remaining lines are hashed on all their columns, so neither a
pile of copies nor an order with a huge share of all lines lands in one task.
Per-order sums then combine map-side as well, leaving one small row per order
and task to shuffle; the line-level join to current orders is a plain join
exchange, which adaptive execution can split when one order is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpis.functions.money import MONEY, money_sum, net_amount
from retail_kpis.operators.versions import completed, current_orders

LINE_COLUMNS = ["line_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct"]


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Distinct order lines (exact copies dropped, map-side first)."""
    return order_lines.select(*LINE_COLUMNS).dropDuplicates()


def net_revenue_lines(sales_orders: DataFrame, order_lines: DataFrame, orders: DataFrame | None = None,
                      stored_once: bool = False) -> DataFrame:
    """Every distinct line of a completed current order, with its unrounded net revenue.

    ``orders`` may pass precomputed current orders (for example as of a cutoff).
    Lines with a NULL quantity or price are kept with a NULL net revenue. ``stored_once`` says
    that ``order_lines`` holds no copies, which spares a shuffle of all lines.
    """
    current = completed(orders if orders is not None else current_orders(sales_orders))
    lines = order_lines.select(*LINE_COLUMNS) if stored_once else distinct_lines(order_lines)
    return (lines.join(current.select("order_id", "customer_id", "store_id", "order_date", "channel", "employee_id"),
                       "order_id", "inner")
            .select("line_id", "order_id", "product_id", "customer_id", "store_id", "order_date", "channel",
                    "quantity", net_amount().alias("net_revenue"),
                    "unit_price", "discount_pct", "employee_id"))


def basket_items(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of completed current orders: the baskets for co-purchase mining.

    The same pairs as the distinct revenue lines carry, but de-duplicated on
    the two columns straight from the raw lines (map-side first), so only
    the pairs are shuffled, never whole lines.
    """
    current = completed(current_orders(sales_orders)).select("order_id")
    return (order_lines.select("order_id", "product_id").dropDuplicates()
            .join(current, "order_id", "left_semi"))


def line_revenue(sales_orders: DataFrame, order_lines: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """net_revenue_lines with exactly its published columns."""
    return net_revenue_lines(sales_orders, order_lines, orders).select(
        "line_id", "order_id", "product_id", "customer_id", "store_id", "order_date", "channel", "quantity",
        "net_revenue")


def order_totals(sales_orders: DataFrame, order_lines: DataFrame, orders: DataFrame | None = None,
                 stored_once: bool = False) -> DataFrame:
    """One row per completed current order with at least one line: lines, units and net revenue.

    The order's employee_id rides along for crediting sales to staff.

    Lines are summed per order before the join, so the join carries one row
    per order instead of one per line. ``stored_once`` is as for ``net_revenue_lines``.
    """
    current = completed(orders if orders is not None else current_orders(sales_orders))
    per_order = ((order_lines if stored_once else distinct_lines(order_lines))
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).cast("long").alias("units"),
                      money_sum(net_amount()).alias("net_revenue")))
    return (per_order.join(current, "order_id", "inner")
            .select("order_id", "customer_id", "store_id", "order_date", "channel",
                    F.col("lines").cast("long").alias("lines"), "units",
                    F.col("net_revenue").cast(MONEY).alias("net_revenue"), "employee_id"))


def totals_of_lines(revenue_lines: DataFrame) -> DataFrame:
    """The same rows as ``order_totals``, from net_revenue_lines that are at hand."""
    order = ["order_id", "customer_id", "store_id", "order_date", "channel", "employee_id"]
    return (revenue_lines.groupBy(*order)
            .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).cast("long").alias("units"),
                 money_sum("net_revenue").alias("net_revenue"))
            .select(*order[:-1], "lines", "units", "net_revenue", "employee_id"))


ORDER_TOTALS_COLUMNS = ["order_id", "customer_id", "store_id", "order_date", "channel", "lines", "units",
                        "net_revenue"]
