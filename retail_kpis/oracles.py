"""Reference SQL per query, for checking the Spark plans against an independent engine (DuckDB).

Each statement reads the raw extracts registered as views under their table
names and returns exactly the query's columns. Queries whose result is not
fixed (estimates, models) have none.
"""

from __future__ import annotations

from retail_kpis.plans import (assortment, customers, inventory, orders, payments, products, quality, replenishment, sales,
                               suppliers)
from retail_kpis.sources import load, repair
from retail_kpis.streaming import state

ORACLES: dict[str, str] = {
    "monthly_revenue": sales.MONTHLY_REVENUE_SQL,
    "top_stores": sales.TOP_STORES_SQL,
    "channel_mix": sales.CHANNEL_MIX_SQL,
    "category_margin": sales.CATEGORY_MARGIN_SQL,
    "order_status_mix": sales.ORDER_STATUS_MIX_SQL,
    "avg_ticket_by_segment": sales.AVG_TICKET_BY_SEGMENT_SQL,
    "regional_sales": sales.REGIONAL_SALES_SQL,
    "store_performance": sales.STORE_PERFORMANCE_SQL,
    "sales_yoy": sales.SALES_YOY_SQL,
    "category_yoy_growth": sales.CATEGORY_YOY_GROWTH_SQL,
    "store_yoy_growth": sales.STORE_YOY_GROWTH_SQL,
    "basket_size_by_channel": sales.BASKET_SIZE_BY_CHANNEL_SQL,
    "daily_revenue_running": sales.DAILY_REVENUE_RUNNING_SQL,
    "rolling_7day_store_revenue": sales.ROLLING_7DAY_STORE_REVENUE_SQL,
    "weekday_sales": sales.WEEKDAY_SALES_SQL,
    "discount_cost": sales.DISCOUNT_COST_SQL,
    "sales_cube": sales.SALES_CUBE_SQL,
    "employee_sales": sales.EMPLOYEE_SALES_SQL,
    "store_channel_share_trend": sales.STORE_CHANNEL_SHARE_TREND_SQL,
    "category_penetration": sales.CATEGORY_PENETRATION_SQL,
    "customer_growth": customers.CUSTOMER_GROWTH_SQL,
    "customer_rfm": customers.CUSTOMER_RFM_SQL,
    "customer_value": customers.CUSTOMER_VALUE_SQL,
    "cohort_retention": customers.COHORT_RETENTION_SQL,
    "lapsed_customers": customers.LAPSED_CUSTOMERS_SQL,
    "days_to_first_order": customers.DAYS_TO_FIRST_ORDER_SQL,
    "purchase_gaps": customers.PURCHASE_GAPS_SQL,
    "cross_channel_customers": customers.CROSS_CHANNEL_CUSTOMERS_SQL,
    "new_vs_returning_revenue": customers.NEW_VS_RETURNING_REVENUE_SQL,
    "customer_lifetime_cohort_value": customers.CUSTOMER_LIFETIME_COHORT_VALUE_SQL,
    "high_margin_low_volume": products.HIGH_MARGIN_LOW_VOLUME_SQL,
    "high_margin_low_volume_completed": products.HIGH_MARGIN_LOW_VOLUME_COMPLETED_SQL,
    "top_products_per_category": products.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "product_pareto_abc": products.PRODUCT_PARETO_ABC_SQL,
    "below_cost_sales": products.BELOW_COST_SALES_SQL,
    "product_pairs": products.PRODUCT_PAIRS_SQL,
    "return_rate_by_category": products.RETURN_RATE_BY_CATEGORY_SQL,
    "return_reasons": products.RETURN_REASONS_SQL,
    "refund_exceeds_sale": products.REFUND_EXCEEDS_SALE_SQL,
    "refund_rate_by_reason_and_store": products.REFUND_RATE_BY_REASON_AND_STORE_SQL,
    "low_stock_alerts": inventory.LOW_STOCK_ALERTS_SQL,
    "dead_stock": inventory.DEAD_STOCK_SQL,
    "stock_cover_days": inventory.STOCK_COVER_DAYS_SQL,
    "inventory_value_by_store": inventory.INVENTORY_VALUE_BY_STORE_SQL,
    "payment_reconciliation": payments.PAYMENT_RECONCILIATION_SQL,
    "payment_method_mix": payments.PAYMENT_METHOD_MIX_SQL,
    "net_revenue_lines": orders.NET_REVENUE_LINES_SQL,
    "order_totals": orders.ORDER_TOTALS_SQL,
    "orders_as_of": orders.ORDERS_AS_OF_SQL,
    "order_status_transitions": orders.ORDER_STATUS_TRANSITIONS_SQL,
    "order_cycle_hours": orders.ORDER_CYCLE_HOURS_SQL,
    "late_order_updates": orders.LATE_ORDER_UPDATES_SQL,
    "revenue_restatement": orders.REVENUE_RESTATEMENT_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_primary_keys": quality.CHECK_PRIMARY_KEYS_SQL,
    "check_foreign_keys": quality.CHECK_FOREIGN_KEYS_SQL,
    "check_allowed_values": quality.CHECK_ALLOWED_VALUES_SQL,
    "check_numeric_ranges": quality.CHECK_NUMERIC_RANGES_SQL,
    "check_date_order": quality.CHECK_DATE_ORDER_SQL,
    "check_type_limits": quality.CHECK_TYPE_LIMITS_SQL,
    "data_quality_report": quality.DATA_QUALITY_REPORT_SQL,
    "duplicate_rows_report": quality.DUPLICATE_ROWS_REPORT_SQL,
    "repurchase_survival": customers.REPURCHASE_SURVIVAL_SQL,
    "order_validity_history": state.ORDER_VALIDITY_HISTORY_SQL,
    "order_backlog_by_day": orders.ORDER_BACKLOG_BY_DAY_SQL,
    "supplier_scorecard": suppliers.SUPPLIER_SCORECARD_SQL,
    "load_suppliers": suppliers.LOAD_SUPPLIERS_SQL,
    "plan_stock_transfers": replenishment.PLAN_STOCK_TRANSFERS_SQL,
    "plan_replenishment": replenishment.PLAN_REPLENISHMENT_SQL,
    "recompute_stock_minimums": replenishment.RECOMPUTE_STOCK_MINIMUMS_SQL,
    "assortment_gaps": assortment.ASSORTMENT_GAPS_SQL,
    "repair_coded_values": repair.REPAIR_CODED_VALUES_SQL,
    "load_typed_table": load.LOAD_TYPED_TABLE_SQL,
    "reload_table": load.RELOAD_TABLE_SQL,
    "write_partitioned_facts": load.WRITE_PARTITIONED_FACTS_SQL,
    "quarantine_invalid_rows": load.QUARANTINE_INVALID_ROWS_SQL,
}

# Queries whose row order is part of their result.
ORDERED = {"top_stores", "category_yoy_growth", "repurchase_gap_by_segment", "high_margin_low_volume",
           "high_margin_low_volume_completed", "campaign_effectiveness"}
