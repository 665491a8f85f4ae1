"""Runnable jobs: each takes a SparkSession and the folder holding the extracts.

Every job reads the extracts it needs with their declared schemas, builds its
plan lazily and returns the result DataFrame. Jobs that write tables take
their output folder from the session's ``spark.checkpoint.dir`` (see
``retail_kpis.session.work_dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from retail_kpis.operators import measures
from retail_kpis.operators.gathering import gather
from retail_kpis.operators.measures import ORDER_TOTALS_COLUMNS
from retail_kpis.operators.versions import completed, current_orders
from retail_kpis.operators.versions import orders_as_of as _as_of
from retail_kpis.plans import approx, assortment
from retail_kpis.plans import campaigns as camp
from retail_kpis.plans import customers as cust
from retail_kpis.plans import inventory as inv
from retail_kpis.plans import models
from retail_kpis.plans import orders as feed
from retail_kpis.plans import payments as pay
from retail_kpis.plans import products as prod
from retail_kpis.plans import sales
from retail_kpis.plans import paths, profile, quality, replenishment, stores, suppliers, timelines
from retail_kpis.session import shared_dir, work_dir
from retail_kpis.sources import load, partitions, publish, repair, writers
from retail_kpis.sources.tables import Tables
from retail_kpis.streaming import state


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _totals(t: Tables) -> DataFrame:
    if t.keeps_results:
        return t.result("order_totals", lambda: measures.totals_of_lines(_lines(t)))
    return measures.order_totals(t.sales_orders, t.order_lines)


def _lines(t: Tables) -> DataFrame:
    return t.result("net_revenue_lines", lambda: measures.net_revenue_lines(t.sales_orders, t.order_lines))


def _completed(t: Tables) -> DataFrame:
    return completed(current_orders(t.sales_orders))


# --- revenue measures -------------------------------------------------------

def net_revenue_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return measures.line_revenue(t.sales_orders, t.order_lines)


def on_order_totals(t: Tables) -> DataFrame:
    return _totals(t).select(*ORDER_TOTALS_COLUMNS)


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_order_totals(_t(spark, tables_dir))


# --- dashboard: overall performance ------------------------------------------

def on_monthly_revenue(t: Tables) -> DataFrame:
    return sales.monthly_revenue(_totals(t))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_monthly_revenue(_t(spark, tables_dir))


def on_top_stores(t: Tables, n: int = 10) -> DataFrame:
    return sales.top_stores(_totals(t), t.stores, n)


def top_stores(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return on_top_stores(_t(spark, tables_dir), n)


def on_channel_mix(t: Tables) -> DataFrame:
    return sales.channel_mix(_totals(t))


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_channel_mix(_t(spark, tables_dir))


def on_category_margin(t: Tables) -> DataFrame:
    return sales.category_margin(_lines(t), t.products, t.categories)


def category_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_category_margin(_t(spark, tables_dir))


def on_order_status_mix(t: Tables) -> DataFrame:
    return sales.order_status_mix(current_orders(t.sales_orders))


def order_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_order_status_mix(_t(spark, tables_dir))


def on_avg_ticket_by_segment(t: Tables) -> DataFrame:
    return sales.avg_ticket_by_segment(_totals(t), t.customers)


def avg_ticket_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_avg_ticket_by_segment(_t(spark, tables_dir))


# --- dashboard: growth and expansion -----------------------------------------

def on_regional_sales(t: Tables) -> DataFrame:
    return sales.regional_sales(_totals(t), t.stores)


def regional_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_regional_sales(_t(spark, tables_dir))


def on_customer_growth(t: Tables) -> DataFrame:
    return cust.customer_growth(t.customers)


def customer_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_customer_growth(_t(spark, tables_dir))


def on_store_performance(t: Tables) -> DataFrame:
    return sales.store_performance(_totals(t), t.stores)


def store_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_store_performance(_t(spark, tables_dir))


def on_sales_yoy(t: Tables) -> DataFrame:
    return sales.sales_yoy(_totals(t))


def sales_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_sales_yoy(_t(spark, tables_dir))


def on_category_yoy_growth(t: Tables, base_year: int = 2024,
                        target_year: int = 2025) -> DataFrame:
    return sales.category_yoy_growth(_lines(t), t.products, t.categories, base_year, target_year)


def category_yoy_growth(spark: SparkSession, tables_dir: str, base_year: int = 2024,
                        target_year: int = 2025) -> DataFrame:
    return on_category_yoy_growth(_t(spark, tables_dir), base_year, target_year)


def on_repurchase_gap_by_segment(t: Tables) -> DataFrame:
    return cust.repurchase_gap_by_segment(_completed(t), t.customers)


def repurchase_gap_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_repurchase_gap_by_segment(_t(spark, tables_dir))


def on_high_margin_low_volume(t: Tables) -> DataFrame:
    """Counts every distinct line of the product, whatever its order's status or existence."""
    sold = prod.product_sales(measures.distinct_lines(t.order_lines))
    return prod.high_margin_low_volume(t.products, t.categories, sold)


def high_margin_low_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts every distinct line of the product, whatever its order's status or existence."""
    return on_high_margin_low_volume(_t(spark, tables_dir))


def on_high_margin_low_volume_completed(t: Tables) -> DataFrame:
    """Counts only lines of completed current orders."""
    return prod.high_margin_low_volume(t.products, t.categories, prod.product_sales(_lines(t)))


def high_margin_low_volume_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts only lines of completed current orders."""
    return on_high_margin_low_volume_completed(_t(spark, tables_dir))


def on_campaign_effectiveness(t: Tables) -> DataFrame:
    return camp.campaign_effectiveness(t.campaigns, t.campaign_contacts)


def campaign_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_campaign_effectiveness(_t(spark, tables_dir))


# --- customers ----------------------------------------------------------------

def customer_rfm(spark: SparkSession, tables_dir: str, as_of: dt.date = cust.AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return cust.customer_rfm(_completed(t), _totals(t), as_of=as_of)


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cust.customer_value(_totals(t), current_orders(t.sales_orders), t.product_returns, t.customers)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.cohort_retention(_completed(_t(spark, tables_dir)))


def lapsed_customers(spark: SparkSession, tables_dir: str, as_of: dt.date = cust.AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return cust.lapsed_customers(_completed(t), t.customers, as_of=as_of)


def days_to_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cust.days_to_first_order(_completed(t), t.customers)


def purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.purchase_gaps(_completed(_t(spark, tables_dir)))


def cross_channel_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cust.cross_channel_customers(_completed(t), t.customers)


def new_vs_returning_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.new_vs_returning_revenue(_totals(_t(spark, tables_dir)))


def customer_lifetime_cohort_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.customer_lifetime_cohort_value(_totals(_t(spark, tables_dir)))


def duplicate_customer_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.duplicate_customer_candidates(_t(spark, tables_dir).customers)


# --- order feed -----------------------------------------------------------------

def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.order_status_transitions(_t(spark, tables_dir).sales_orders)


def order_cycle_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.order_cycle_hours(_t(spark, tables_dir).sales_orders)


def late_order_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.late_order_updates(_t(spark, tables_dir).sales_orders)


def orders_as_of(spark: SparkSession, tables_dir: str, cutoff=feed.CUTOFF) -> DataFrame:
    return _as_of(_t(spark, tables_dir).sales_orders, cutoff)


def revenue_restatement(spark: SparkSession, tables_dir: str, cutoff=feed.CUTOFF) -> DataFrame:
    t = _t(spark, tables_dir)
    then = sales.monthly_unrounded(measures.order_totals(t.sales_orders, t.order_lines,
                                                         orders=_as_of(t.sales_orders, cutoff)))
    now = sales.monthly_unrounded(_totals(t))
    last_month = cutoff.date().replace(day=1)
    return feed.revenue_restatement(then, now, last_month)


def order_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return feed.order_backlog_by_day(t.sales_orders, t.order_lines)


# --- campaigns ------------------------------------------------------------------

def campaign_attributed_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return camp.campaign_attributed_revenue(t.campaigns, t.campaign_contacts, _totals(t))


def campaign_response_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return camp.campaign_response_by_segment(t.campaigns, t.campaign_contacts, t.customers)


def campaign_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return camp.campaign_overlap(_t(spark, tables_dir).campaign_contacts)


def campaign_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return camp.campaign_uplift(t.campaigns, t.campaign_contacts, t.customers, _totals(t))


# --- products and returns --------------------------------------------------------

def _baskets(t: Tables) -> DataFrame:
    return measures.basket_items(t.sales_orders, t.order_lines)


def product_pairs(spark: SparkSession, tables_dir: str, min_orders: int = 10) -> DataFrame:
    return prod.product_pairs(_baskets(_t(spark, tables_dir)), min_orders)


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return prod.top_products_per_category(_lines(t), t.products, t.categories)


def product_pareto_abc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prod.product_pareto_abc(_lines(_t(spark, tables_dir)))


def below_cost_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return prod.below_cost_sales(_lines(t), t.products, t.categories)


def return_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return prod.return_rate_by_category(current_orders(t.sales_orders), t.order_lines, t.product_returns,
                                        t.products, t.categories)


def return_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prod.return_reasons(_t(spark, tables_dir).product_returns)


def refund_rate_by_reason_and_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return prod.refund_rate_by_reason_and_store(current_orders(t.sales_orders), _totals(t), t.product_returns)


def refund_exceeds_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return prod.refund_exceeds_sale(t.product_returns, t.order_lines)


# --- sales detail -------------------------------------------------------------------

def employee_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.employee_sales(_totals(t), t.employees)


def discount_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.discount_cost(_lines(_t(spark, tables_dir)))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.sales_cube(_totals(t), t.stores)


def store_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.store_yoy_growth(_totals(t), t.stores)


def basket_size_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.basket_size_by_channel(_totals(_t(spark, tables_dir)))


def daily_revenue_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_revenue_running(_totals(_t(spark, tables_dir)))


def rolling_7day_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.rolling_7day_store_revenue(_totals(_t(spark, tables_dir)))


def weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.weekday_sales(_totals(_t(spark, tables_dir)))


def category_penetration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return sales.category_penetration(t.order_lines, _completed(t), t.products, t.categories)


def store_channel_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.store_channel_share_trend(_totals(_t(spark, tables_dir)))


# --- payments and inventory -----------------------------------------------------------

def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return pay.payment_reconciliation(current_orders(t.sales_orders), t.order_lines, t.payments)


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.payment_method_mix(_t(spark, tables_dir).payments)


def low_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return inv.low_stock_alerts(t.inventory, t.products)


def dead_stock(spark: SparkSession, tables_dir: str, as_of: dt.date = cust.AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return inv.dead_stock(t.inventory, _lines(t), as_of=as_of)


def stock_cover_days(spark: SparkSession, tables_dir: str, as_of: dt.date = cust.AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return inv.stock_cover_days(t.inventory, _lines(t), as_of=as_of)


def inventory_value_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return inv.inventory_value_by_store(t.inventory, t.products, t.stores)


def plan_stock_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replenishment.plan_stock_transfers(_t(spark, tables_dir).inventory)


def plan_replenishment(spark: SparkSession, tables_dir: str, as_of: dt.date = cust.AS_OF) -> DataFrame:
    """Writes purchase orders and unplanned pairs under a fresh folder of the shared folder."""
    t = _t(spark, tables_dir)
    return replenishment.plan_replenishment(t.inventory, _lines(t), t.products, t.suppliers,
                                            work_dir(spark, "plan_replenishment"), as_of)


# --- stores and suppliers -------------------------------------------------------------

def order_value_bands_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stores.order_value_bands_by_store(_totals(t), t.stores)


def store_profit_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stores.store_profit_statement(_totals(t), _lines(t), t.products, t.product_returns, t.employees, t.stores)


def expansion_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stores.expansion_cities(t.customers, t.stores, _totals(t))


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return suppliers.supplier_scorecard(t.suppliers, t.products, current_orders(t.sales_orders), t.order_lines, t.product_returns)


def load_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes accepted and rejected suppliers under a fresh folder of the shared folder."""
    t = _t(spark, tables_dir)
    return suppliers.load_suppliers(t.suppliers, t.products, work_dir(spark, "load_suppliers"))


# The sixteen indicators of the sales dashboard, as functions of the extracts.
DASHBOARD = {
    "monthly_revenue": on_monthly_revenue,
    "top_stores": on_top_stores,
    "channel_mix": on_channel_mix,
    "category_margin": on_category_margin,
    "order_status_mix": on_order_status_mix,
    "avg_ticket_by_segment": on_avg_ticket_by_segment,
    "regional_sales": on_regional_sales,
    "customer_growth": on_customer_growth,
    "store_performance": on_store_performance,
    "sales_yoy": on_sales_yoy,
    "category_yoy_growth": on_category_yoy_growth,
    "repurchase_gap_by_segment": on_repurchase_gap_by_segment,
    "high_margin_low_volume": on_high_margin_low_volume,
    "high_margin_low_volume_completed": on_high_margin_low_volume_completed,
    "campaign_effectiveness": on_campaign_effectiveness,
    "order_totals": on_order_totals,
}


# --- data quality -----------------------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_t(spark, tables_dir).as_dict())


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_keys(_t(spark, tables_dir).as_dict())


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_t(spark, tables_dir).as_dict())


def check_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_allowed_values(_t(spark, tables_dir).as_dict())


def check_numeric_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_numeric_ranges(_t(spark, tables_dir).as_dict())


def check_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_date_order(_t(spark, tables_dir).as_dict())


def check_type_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_type_limits(_t(spark, tables_dir).as_dict())


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the report as a table in the shared folder and returns it read back."""
    report = quality.data_quality_report(_t(spark, tables_dir).as_dict())
    return writers.reload_table_at(report, work_dir(spark, "data_quality_report"))


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_rows_report(_t(spark, tables_dir).as_dict())


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes accepted and rejected lines under a fresh folder of the shared folder."""
    t = _t(spark, tables_dir)
    return load.quarantine_lines(t.order_lines, t.sales_orders.select("order_id"), t.products.select("product_id"),
                                 work_dir(spark, "quarantine_invalid_rows"))


def repair_coded_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the repaired tables under a fresh folder of the shared folder."""
    return repair.repair_coded_values(_t(spark, tables_dir).as_dict(), work_dir(spark, "repair_coded_values"))


def merge_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes merged customers, orders and contacts under a fresh folder of the shared folder."""
    t = _t(spark, tables_dir)
    return repair.merge_duplicate_customers(t.customers, t.sales_orders, t.campaign_contacts,
                                            work_dir(spark, "merge_duplicate_customers"))


# --- loading and writing ---------------------------------------------------------------------

def load_typed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.load_typed_table(_t(spark, tables_dir).order_lines, "order_lines")


def initial_model_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the model into ``<shared>/retail_kpis/model``; a rerun replaces it."""
    folder = os.path.join(shared_dir(spark), "retail_kpis", "model")
    return load.load_model(_t(spark, tables_dir).as_dict(), folder)


def reload_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces ``<shared>/retail_kpis/tables/order_lines`` with the distinct lines and reads it back."""
    t = _t(spark, tables_dir)
    path = os.path.join(shared_dir(spark), "retail_kpis", "tables", "order_lines")
    return load.reload_table(gather(t.order_lines).dropDuplicates(), path)


def write_partitioned_facts(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Writes the line facts partitioned by order year and month, then reads back ``year``."""
    t = _t(spark, tables_dir)
    path = os.path.join(shared_dir(spark), "retail_kpis", "tables", "line_facts")
    load.write_partitioned_facts(measures.distinct_lines(t.order_lines), current_orders(t.sales_orders), path)
    return load.read_facts_year(spark, path, year)


def _dashboard_folder(spark: SparkSession, tables_dir: str) -> str:
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "retail_kpis", "dashboard", name)


def publish_indicators(spark: SparkSession, tables_dir: str, names: list[str] | None = None,
                       refresh: bool = False, folder: str | None = None) -> DataFrame:
    """Publishes the dashboard indicators to ``folder``, by default one of its own for each set of extracts."""
    folder = folder or _dashboard_folder(spark, tables_dir)
    return publish.publish_indicators(_t(spark, tables_dir), folder, DASHBOARD, names, refresh)


def refresh_dashboard(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Rebuilds current orders and overwrites every dashboard table in ``folder``, by default as for publishing."""
    folder = folder or _dashboard_folder(spark, tables_dir)
    return publish.refresh_dashboard(_t(spark, tables_dir), folder, DASHBOARD)


# --- approximate indicators ---------------------------------------------------------------

def approx_monthly_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_buyers(_completed(_t(spark, tables_dir)))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_totals(_t(spark, tables_dir)))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_products(_lines(_t(spark, tables_dir)))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.frequent_itemsets(_baskets(_t(spark, tables_dir)))


# --- model-based indicators ------------------------------------------------------------------

def customer_kmeans_segments(spark: SparkSession, tables_dir: str, as_of: dt.date = cust.AS_OF) -> DataFrame:
    """Uses checkpoints in the shared folder."""
    t = _t(spark, tables_dir)
    shared_dir(spark)
    return models.customer_kmeans_segments(cust.customer_rfm(_completed(t), _totals(t), as_of=as_of))


def campaign_response_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses checkpoints in the shared folder."""
    t = _t(spark, tables_dir)
    shared_dir(spark)
    contacts = camp.distinct_contacts(t.campaign_contacts)
    features = models.campaign_features(contacts, t.campaigns, t.customers, _totals(t))
    return models.campaign_response_model(features)


def repeat_purchase_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses checkpoints in the shared folder."""
    shared_dir(spark)
    return models.repeat_purchase_model(_completed(_t(spark, tables_dir)))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = cust.AS_OF) -> DataFrame:
    t = _t(spark, tables_dir)
    return models.monthly_revenue_forecast(_totals(t), t.stores, as_of=as_of)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses checkpoints in the shared folder."""
    t = _t(spark, tables_dir)
    shared_dir(spark)
    return models.product_recommendations(_lines(t), t.products)


# --- timelines ----------------------------------------------------------------

def order_state_at_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timelines.order_state_at_return(t.product_returns, t.sales_orders)


def campaign_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timelines.campaign_pressure(t.campaigns, t.campaign_contacts)


def store_rush_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.store_rush_periods(_t(spark, tables_dir).sales_orders)


def repurchase_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cust.repurchase_survival(_completed(t), t.customers)


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each customer's days of purchase under a fresh folder of the shared folder."""
    t = _t(spark, tables_dir)
    return timelines.purchase_sequences(_lines(t), t.products, work_dir(spark, "purchase_sequences"))


def order_validity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state each order had and when it was valid, stored as a table that later batches can be added to."""
    path = work_dir(spark, "order_validity_history")
    state.merge_order_history(spark, path, _t(spark, tables_dir).sales_orders)
    return state.read_order_history(spark, path)


def buyers_in_any_period(spark: SparkSession, tables_dir: str, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Distinct buyers of any periods, from a stored summary of each store and day in which single days can be replaced."""
    last = dt.date(2026, 5, 14)
    periods = periods or [*((last - dt.timedelta(n - 1), last) for n in (7, 28, 90, 365)), (dt.date(2024, 1, 1), last)]
    path = work_dir(spark, "daily_buyers")
    partitions.replace_partitions(approx.daily_buyers(_completed(_t(spark, tables_dir))), path, "day")
    return approx.buyers_in_periods(partitions.read_partitions(spark, path, "day", "store_id long, buyers binary"), periods)


def campaign_path_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return paths.campaign_path_credit(t.campaigns, t.campaign_contacts, _totals(t))


def assortment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return assortment.assortment_gaps(t.stores, t.inventory, _lines(t))


def unusual_store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stores.unusual_store_days(t.stores, current_orders(t.sales_orders))


def recompute_stock_minimums(spark: SparkSession, tables_dir: str, as_of: dt.date = cust.AS_OF) -> DataFrame:
    """Writes the inventory with its new minimums under a fresh folder of the shared folder."""
    t = _t(spark, tables_dir)
    return replenishment.recompute_stock_minimums(t.inventory, _lines(t), t.products, t.suppliers,
                                                  work_dir(spark, "recompute_stock_minimums"), as_of)


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return profile.profile_tables(t.as_dict() | {"suppliers": t.suppliers})
