"""Quality checks report injected faults and pass their lookalikes (made-up rows based on the golden extract)."""

import copy
import datetime as dt
from decimal import Decimal as D

import pytest

from retail_kpis import jobs
from tests.golden import ROWS, write_extract


def with_faults(**changes):
    rows = copy.deepcopy(ROWS)
    for table, fn in changes.items():
        rows[table] = fn(rows[table])
    return rows


def violations(df, **match):
    out = [r for r in df.collect() if all(r[k] == v for k, v in match.items())]
    assert len(out) == 1, (match, out)
    return out[0][-1] if "type_limit" not in df.columns else out[0]["violations"]


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    rows = with_faults(
        customers=lambda r: r + [(6, "Zed", None, "West", dt.date(2024, 5, 1))],
        order_lines=lambda r: r + [(12, 1, 99, 0, D("100000000.00"), None), (13, 2, 1, 1, D("5.00"), D("100.01"))],
        sales_orders=lambda r: r + [r[0], (12, 1, 1, 1, dt.date(2024, 5, 1), "shipped", "both",
                                           dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc))],
        campaign_contacts=lambda r: r + [(1, 1, True)],
        campaigns=lambda r: r + [(5, "Oops", "email", dt.date(2024, 5, 2), dt.date(2024, 5, 1), D("10.00"), "both"),
                                 (6, "One day", "sms", dt.date(2024, 5, 2), dt.date(2024, 5, 2), D("10.00"), "store")],
        inventory=lambda r: r + [(2, 1, -1, 0, None), (3, 1, 0, 0, None)],
        stores=lambda r: r + [(4, "x" * 101, "City", "Metro", dt.date(2020, 1, 1)),
                              (5, "é" * 100, "City", "Metro", dt.date(2020, 1, 1))],
    )
    return write_extract(spark, str(tmp_path_factory.mktemp("faulty")), rows)


def test_not_null(spark, faulty):
    df = jobs.check_not_null(spark, faulty)
    assert df.count() == 65
    assert violations(df, table_name="customers", column_name="segment") == 1
    assert violations(df, table_name="order_lines", column_name="discount_pct") == 1
    assert violations(df, table_name="inventory", column_name="stock_minimum") == 0


def test_primary_keys(spark, faulty):
    df = jobs.check_primary_keys(spark, faulty)
    row = [r for r in df.collect() if r["table_name"] == "sales_orders"][0]
    assert (row["duplicate_keys"], row["duplicate_rows"]) == (1, 2)
    row = [r for r in df.collect() if r["table_name"] == "campaign_contacts"][0]
    assert (row["duplicate_keys"], row["duplicate_rows"]) == (1, 2)


def test_foreign_keys(spark, faulty):
    df = jobs.check_foreign_keys(spark, faulty)
    assert df.count() == 14
    got = {(r["child_table"], r["child_column"]): r["orphan_rows"] for r in df.collect()}
    assert got[("order_lines", "product_id")] == 1
    assert got[("order_lines", "order_id")] == 0


def test_allowed_values(spark, faulty):
    df = jobs.check_allowed_values(spark, faulty)
    assert violations(df, table_name="sales_orders", column_name="status") == 1
    assert violations(df, table_name="sales_orders", column_name="channel") == 1
    assert violations(df, table_name="campaigns", column_name="channel") == 0
    assert violations(df, table_name="customers", column_name="segment") == 0


def test_numeric_ranges(spark, faulty):
    df = jobs.check_numeric_ranges(spark, faulty)
    assert violations(df, table_name="order_lines", rule="quantity > 0") == 1
    assert violations(df, table_name="order_lines", rule="discount_pct between 0 and 100") == 1
    assert violations(df, table_name="inventory", rule="stock_on_hand >= 0") == 1


def test_date_order(spark, faulty):
    assert [tuple(r) for r in jobs.check_date_order(spark, faulty).collect()] == [
        ("campaigns", "ends_on >= starts_on", 1)]


def test_type_limits(spark, faulty):
    df = jobs.check_type_limits(spark, faulty)
    assert df.count() == 26
    assert violations(df, table_name="stores", column_name="name") == 1
    assert violations(df, table_name="order_lines", column_name="unit_price") == 1


def test_report_has_every_rule_once(spark, faulty):
    df = jobs.data_quality_report(spark, faulty)
    assert df.count() == 136
    assert df.select("check_name", "table_name", "rule").distinct().count() == 136


def test_quarantine_names_every_broken_rule(spark, faulty):
    got = {r["line_id"]: (r["accepted"], list(r["broken_rules"]))
           for r in jobs.quarantine_invalid_rows(spark, faulty).collect()}
    assert got[12] == (False, ["discount_pct_null", "product_exists", "quantity_positive", "unit_price_digits"])
    assert got[13] == (False, ["discount_range"])
    assert got[1] == (True, [])
    assert len(got) == 13


def test_model_load_counts_add_up(spark, faulty):
    out = {r["table_name"]: r for r in jobs.initial_model_load(spark, faulty).collect()}
    assert len(out) == 12
    for r in out.values():
        assert r["accepted_rows"] + r["rejected_rows"] == r["loaded_rows"] <= r["input_rows"]
    # Employee 2 has a NULL active flag and is rejected, so the five orders it took name a missing
    # parent; order 12 has an off-list status and channel.
    assert out["employees"]["rejected_rows"] == 1
    assert out["sales_orders"]["rejected_rows"] == 6
    assert out["campaign_contacts"]["loaded_rows"] == 5
    again = {r["table_name"]: tuple(r) for r in jobs.initial_model_load(spark, faulty).collect()}
    assert again == {k: tuple(v) for k, v in out.items()}
