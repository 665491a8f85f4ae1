"""Repairing extracts: coded values written in another way, and customers recorded more than once."""

from __future__ import annotations

import os
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_kpis import model
from retail_kpis.functions.text import normalised_text
from retail_kpis.operators.versions import current_orders
from retail_kpis.plans.sales import distinct_customers
from retail_kpis.session import shared_dir
from retail_kpis.sources.writers import reload_table_at, replace_table


def _repaired(column: str, allowed: list[str]) -> Column:
    """The declared value that is left without outer white space and capitals, else null."""
    bare = F.regexp_replace(column, r"(?U)^\s++|\s++$", "")
    small = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(small.isin(allowed), small)


def repair_coded_values(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the tables with coded columns to ``folder``, repaired, and list every value that was off its declared list."""
    coded: dict[str, dict[str, list[str]]] = {}
    for table, column, allowed in model.ALLOWED_VALUES:
        coded.setdefault(table, {})[column] = allowed
    found = []
    for table, columns in coded.items():
        rows = tables[table]
        replace_table(rows.withColumns({c: F.coalesce(_repaired(c, allowed), c) for c, allowed in columns.items()}),
                      os.path.join(folder, table))
        for column, allowed in columns.items():
            found.append(rows.where(~F.col(column).isin(allowed)).groupBy(F.col(column).alias("stored_value"))
                         .agg(F.count(F.lit(1)).alias("stored_rows"))
                         .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "stored_value",
                                 _repaired("stored_value", allowed).alias("repaired_value"), "stored_rows"))
    return reduce(DataFrame.unionByName, found)


def surviving_ids(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``survivor``: the smallest id with the same normalised name and city, else the id itself."""
    keyed = distinct_customers(customers).select(
        "customer_id", normalised_text("name").alias("name_key"), normalised_text("city").alias("city_key"))
    first = keyed.dropna().groupBy("name_key", "city_key").agg(F.min("customer_id").alias("first_id"))
    return keyed.join(first, ["name_key", "city_key"], "left").select(
        "customer_id", F.coalesce("first_id", "customer_id").alias("survivor"))


def merge_duplicate_customers(customers: DataFrame, sales_orders: DataFrame, campaign_contacts: DataFrame,
                              folder: str) -> DataFrame:
    """Merge customers of the same name and city, and count the orders and campaigns of each person.

    Writes to ``folder`` the surviving ``customers`` with their earliest
    registration, ``merged_ids``, and ``sales_orders`` and ``campaign_contacts``
    with surviving ids. Unknown customers keep their id there and count nowhere.
    """
    shared_dir(customers.sparkSession)
    ids = reload_table_at(surviving_ids(customers), os.path.join(folder, "merged_ids"))
    people = (distinct_customers(customers).select("customer_id", "registered_on").join(ids, "customer_id")
              .groupBy(F.col("survivor").alias("customer_id"))
              .agg(F.count(F.lit(1)).alias("records"), F.min("registered_on").alias("registered_on")))
    replace_table(distinct_customers(customers).drop("registered_on").join(people, "customer_id").select(*customers.columns),
                  os.path.join(folder, "customers"))

    # Most customers keep their id, so only changed ones need to be looked up.
    changed = ids.where("customer_id <> survivor")
    survivor = F.coalesce("survivor", "customer_id")

    def moved(rows: DataFrame) -> DataFrame:
        return rows.join(changed, "customer_id", "left").withColumn("customer_id", survivor).select(*rows.columns)

    orders = reload_table_at(moved(sales_orders), os.path.join(folder, "sales_orders"))
    contacts = reload_table_at(
        moved(campaign_contacts).groupBy("campaign_id", "customer_id").agg(F.max("responded").alias("responded")),
        os.path.join(folder, "campaign_contacts"))
    bought = current_orders(orders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    reached = contacts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("campaigns"), F.count_if("responded").alias("responses"))
    return (people.join(bought, "customer_id", "left").join(reached, "customer_id", "left")
            .fillna(0, ["orders", "campaigns", "responses"])
            .select("customer_id", "records", "registered_on", "orders", "campaigns", "responses"))


# --- reference SQL (DuckDB over the raw extracts) stating what the repair returns ---------

REPAIR_CODED_VALUES_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS stored_value,
       CASE WHEN lower(regexp_replace({column}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) IN {tuple(allowed)}
            THEN lower(regexp_replace({column}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) END AS repaired_value,
       count(*)::BIGINT AS stored_rows
FROM {table} WHERE {column} NOT IN {tuple(allowed)} GROUP BY {column}""" for table, column, allowed in model.ALLOWED_VALUES)
