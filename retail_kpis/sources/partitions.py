"""Partitioned tables whose partitions are replaced together or not at all.

New content goes to a folder of its own, and a small versioned table says which
folder holds each partition. A change takes effect when that table has its next
version, so one that stops changes nothing. Partition values are calendar days or months
written as numbers, which bounds the lists that pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_kpis.sources.versions import current_version, drop_replaced, read_version, write_version, written_here


def partition_folders(spark: SparkSession, path: str) -> dict[int, int]:
    """The batch that wrote each partition of the table at ``path``."""
    places = read_version(spark, f"{path}/places")
    return {} if places is None else dict(places.collect())


def is_partitioned_table(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to the table at ``path``, even no rows."""
    return current_version(spark, f"{path}/places") > 0


def read_partitions(spark: SparkSession, path: str, partition: str, schema: str, values: list | None = None) -> DataFrame:
    """The partitions with these values, or all; only their files are listed. ``schema`` has all columns but ``partition``."""
    folders = [f"{path}/rows/batch={n}/{partition}={v}" for v, n in partition_folders(spark, path).items() if values is None or v in values]
    if not folders:
        return spark.createDataFrame([], f"{schema}, {partition} int")
    return spark.read.option("basePath", f"{path}/rows").parquet(*folders).drop("batch")


def replace_partitions(rows: DataFrame, path: str, partition: str, replaced: list | None = None) -> None:
    """Store ``rows`` in place of the partitions in ``replaced`` and of those that they belong to; without ``replaced``, of all."""
    spark, places = rows.sparkSession, partition_folders(rows.sparkSession, path)
    number = current_version(spark, f"{path}/places") + 1
    folder = f"{path}/rows/batch={number}"
    rows.hint("rebalance", partition).write.mode("overwrite").partitionBy(partition).parquet(folder)
    written_here(folder)
    new = [r[0] for r in spark.read.schema(f"{partition} int").parquet(folder).distinct().collect()]
    kept = {} if replaced is None else {v: n for v, n in places.items() if v not in {*replaced, *new}}
    write_version(spark.createDataFrame([*kept.items(), *((v, number) for v in new)], "partition int, batch long"), f"{path}/places")
    drop_replaced(spark, f"{path}/rows", [f"{path}/rows/batch={n}/{partition}={v}" for v, n in places.items() if v not in kept])
