"""Planning, repair and supplier jobs on small extracts made up for the tests, and what they write."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from retail_kpis import jobs
from retail_kpis.model import RAW_SCHEMAS
from retail_kpis.plans import quality, replenishment, suppliers
from retail_kpis.sources import repair
from retail_kpis.sources.tables import Tables
from tests.golden import ROWS, ts, write_extract
from tests.test_models import auc

DAY = dt.date(2024, 1, 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def people(spark):
    return table(spark, "customers", [
        (1, "Guest", "new", "Port", DAY), (2, "Ana Ruiz", "vip", "Lyon", DAY), (5, " ANA  ruiz", "new", "lyon ", dt.date(2023, 5, 1)),
        (5, " ANA  ruiz", "new", "lyon ", dt.date(2023, 5, 1)), (6, "Ben", "new", None, DAY), (7, "Ben", "new", None, DAY),
        (8, "Cy", "new", "Capital", DAY), (9, "Di", "new", "Zell", DAY), (10, "Ed", "new", " ", DAY)])


def test_merged_customers_keep_orders_and_contacts(spark, people, tmp_path):
    orders = table(spark, "sales_orders", [
        (1, 5, 1, 1, DAY, "pending", "store", ts("2024-01-01")), (1, 5, 1, 1, DAY, "completed", "store", ts("2024-01-02")),
        (2, 2, 1, 1, DAY, "completed", "store", ts("2024-01-01")), (3, None, 1, 1, DAY, "completed", "store", ts("2024-01-01")),
        (4, 99, 1, 1, DAY, "completed", "store", ts("2024-01-01"))])
    contacts = table(spark, "campaign_contacts", [(1, 2, False), (1, 5, True), (2, 5, None), (2, 99, True)])
    merged = repair.merge_duplicate_customers(people, orders, contacts, str(tmp_path))
    by_id = {r[0]: r[1:] for r in rows(merged)}
    assert by_id[2] == (2, dt.date(2023, 5, 1), 2, 2, 1)
    assert by_id[6] == by_id[7] == (1, DAY, 0, 0, 0)
    assert sum(r[0] for r in by_id.values()) == 8 and 5 not in by_id
    assert {r.customer_id for r in spark.read.parquet(f"{tmp_path}/sales_orders").collect()} == {2, None, 99}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/campaign_contacts").select("campaign_id", "customer_id", "responded")
            .collect()} == {(1, 2, True), (2, 2, None), (2, 99, True)}


def test_transfers_serve_the_largest_gap_first(spark):
    stock = table(spark, "inventory", [(1, 1, 10, 2, None), (1, 2, 7, 2, None), (1, 3, 0, 9, None), (1, 4, -1, 2, None), (1, 5, 9, None, None),
                                       (2, 1, 0, 5, None)])
    # Store 1 can spare 8 and store 2 can spare 5; store 3 lacks 9 and store 4 lacks 3.
    assert rows(replenishment.plan_stock_transfers(stock)) == [(1, 1, 3, 8), (1, 2, 3, 1), (1, 2, 4, 3)]


def test_unplanned_pairs_are_set_aside_with_the_reason(spark, tmp_path):
    folder = write_extract(spark, str(tmp_path / "extract"))
    spark.createDataFrame([(1, "Acme", "Spain", None, D("4.0"))], "supplier_id long, name string, country string, delivery_days int, "
                          "rating decimal(4,1)").write.parquet(f"{folder}/suppliers.parquet")
    t = Tables(spark, folder)
    lines = jobs.net_revenue_lines(spark, folder)
    out = replenishment.plan_replenishment(t.inventory, lines, t.products, t.suppliers, str(tmp_path / "plan"))
    assert rows(out) == []
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "plan" / "unplanned")).collect()] == [(1, 1, 1, "no delivery time")]


def test_suppliers_without_an_extract_are_missing(spark, tmp_path):
    t = Tables(spark, write_extract(spark, str(tmp_path / "extract")))
    out = suppliers.load_suppliers(t.suppliers, t.products, str(tmp_path / "loaded"))
    assert rows(out) == [(1, "missing", [], len(ROWS["products"]))]


def test_repaired_tables_need_no_second_repair(spark, odd, tmp_path):
    t = Tables(spark, odd)
    found = repair.repair_coded_values(t.as_dict(), str(tmp_path / "once")).collect()
    written = {n: spark.read.parquet(os.path.join(tmp_path, "once", n)) for n in {r.table_name for r in found}}
    again = repair.repair_coded_values(t.as_dict() | written, str(tmp_path / "twice")).collect()
    assert found and all(r.repaired_value is None for r in again)
    left = {(r.table_name, r.column_name): r.violations for r in quality.check_allowed_values(t.as_dict() | written).collect()}
    for key, n in left.items():
        assert n == sum(r.stored_rows for r in found if (r.table_name, r.column_name) == key and r.repaired_value is None)


def test_repeat_purchases_are_ranked(spark, sf001):
    scored = jobs.repeat_purchase_model(spark, sf001).toPandas()
    assert scored["customer_id"].is_unique and scored["score"].between(0, 1).all()
    assert auc(scored["bought_again"], scored["score"]) > 0.68
