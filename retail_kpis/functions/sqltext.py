"""SQL text for the reference queries that state, in plain SQL, what the indicators return.

These build DuckDB SQL over the raw extracts registered as views under their
table names. They spell out the revenue convention and exact rounding once,
so each reference query reads like the definition of its indicator.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str, factor: int = 100, scale: int = 2) -> str:
    """factor × num / den rounded half away from zero to ``scale`` decimals with integer arithmetic."""
    k = factor * 10**scale
    n = f"(CAST(({num}) AS DECIMAL(38,6)) * 1000000)::HUGEINT"
    d = f"(CAST(({den}) AS DECIMAL(38,6)) * 1000000)::HUGEINT"
    q = f"((2 * abs({n}) * {k} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return f"(CASE WHEN ({d}) <> 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) / {10**scale} AS DECIMAL(38,{scale})) END)"


def money_sql(expr: str, scale: int = 2) -> str:
    return f"CAST(round(CAST(({expr}) AS DECIMAL(38,6)), {scale}) AS DECIMAL(38,{scale}))"


NET_AMOUNT = ("CAST(quantity::DECIMAL(38,0) * unit_price * (100 - coalesce(discount_pct, 0)) * 0.01 "
              "AS DECIMAL(38,6))")

CURRENT_ORDERS = ("current_orders AS (SELECT order_id, customer_id, employee_id, store_id, order_date, status, "
                  "channel, updated_at FROM sales_orders QUALIFY row_number() OVER "
                  "(PARTITION BY order_id ORDER BY updated_at DESC) = 1)")
COMPLETED = "completed_orders AS (SELECT * FROM current_orders WHERE status = 'completed')"
LINES = "lines AS (SELECT DISTINCT line_id, order_id, product_id, quantity, unit_price, discount_pct FROM order_lines)"
REVENUE_LINES = (f"revenue_lines AS (SELECT l.line_id, l.order_id, l.product_id, o.customer_id, o.store_id, "
                 f"o.order_date, o.channel, l.quantity, l.unit_price, l.discount_pct, {NET_AMOUNT} AS net_revenue "
                 f"FROM lines l JOIN completed_orders o USING (order_id))")
ORDER_TOTALS = ("order_totals AS (SELECT order_id, any_value(customer_id) AS customer_id, "
                "any_value(employee_id) AS employee_id, any_value(store_id) AS store_id, "
                "any_value(order_date) AS order_date, any_value(channel) AS channel, count(*)::BIGINT AS lines, "
                "coalesce(sum(quantity), 0)::BIGINT AS units, "
                f"CAST(coalesce(sum({NET_AMOUNT}), 0) AS DECIMAL(38,6)) AS net_revenue "
                "FROM lines l JOIN completed_orders o USING (order_id) GROUP BY order_id)")
CUSTOMERS = "customer_rows AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1)"
PRODUCT_CATEGORIES = ("product_categories AS (SELECT p.product_id, p.name AS product, c.name AS category, "
                      "p.cost_price, p.sale_price FROM products p JOIN categories c USING (category_id))")

_ORDER = [CURRENT_ORDERS, COMPLETED, LINES, REVENUE_LINES, ORDER_TOTALS, CUSTOMERS, PRODUCT_CATEGORIES]


def with_(*ctes: str) -> str:
    """A WITH clause holding the given building blocks (and those they use) in dependency order."""
    wanted = set(ctes)
    if REVENUE_LINES in wanted or ORDER_TOTALS in wanted:
        wanted |= {CURRENT_ORDERS, COMPLETED, LINES}
    if COMPLETED in wanted:
        wanted.add(CURRENT_ORDERS)
    parts = [c for c in _ORDER if c in wanted] + [c for c in ctes if c not in _ORDER]
    return "WITH " + ",\n".join(parts) + "\n"
