"""Profiles of raw tables: what each column holds before it is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_text(name: str, kind: T.DataType) -> Column:
    """A value written so that equal values, and only those, have equal text. Instants are written in UTC."""
    if not isinstance(kind, T.TimestampType):
        return F.col(name).cast("string")
    micros = F.unix_micros(name)
    seconds = F.timestamp_seconds(F.floor(micros / F.lit(1_000_000)))
    wall = F.date_format(F.to_utc_timestamp(seconds, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    return F.concat(wall, F.lit("."), F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"))


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """One row for each column of a table, also of an empty one.

    Equal values are counted together before they are shuffled, each under its column's number, so neither
    a frequent value nor a column with one value fills a task. Smallest and largest are found by value, not by text.
    """
    fields = table.schema.fields
    bounds = table.agg(F.count(F.lit(1)).alias("rows"), *[f(c.name).alias(f"{f.__name__}{i}") for i, c in enumerate(fields) for f in (F.min, F.max)])
    per_column = bounds.select("rows", F.inline(F.array(*[
        F.struct(F.lit(i).alias("number"), F.lit(c.name).alias("column_name"), F.lit(isinstance(c.dataType, T.StringType)).alias("is_text"),
                 value_text(f"min{i}", c.dataType).alias("min_value"), value_text(f"max{i}", c.dataType).alias("max_value"))
        for i, c in enumerate(fields)])))
    values = table.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("number"), value_text(c.name, c.dataType).alias("value")) for i, c in enumerate(fields)])))
    counted = values.where("value is not null").groupBy("number", "value").agg(F.count("*").alias("n"))
    blank = F.when(F.col("value").rlike(r"^\p{IsWhite_Space}*$"), F.col("n"))
    counts = counted.groupBy("number").agg(F.sum("n").alias("filled"), F.count("*").alias("distinct_count"),
                                           F.sum(blank).alias("blanks"), F.max("n").alias("top_count"))

    def number(c: str) -> Column:
        return F.coalesce(c, F.lit(0)).cast("long")

    return per_column.join(counts, "number", "left").select(
        F.lit(name).alias("table_name"), "column_name", F.col("rows").alias("row_count"), (F.col("rows") - number("filled")).alias("null_count"),
        number("distinct_count").alias("distinct_count"), F.when(F.col("is_text"), number("blanks")).alias("blank_count"),
        number("top_count").alias("top_count"), "min_value", "max_value")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables under their names."""
    return reduce(DataFrame.unionByName, [profile_table(table, name) for name, table in tables.items()])
