"""Scans of the raw extracts, always with the declared schema (no inference)."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from retail_kpis.model import OPTIONAL_SCHEMAS, RAW_SCHEMAS


def table_path(tables_dir: str, table: str) -> str:
    return os.path.join(tables_dir, f"{table}.parquet")


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Scan one extract with its declared schema.

    Filters and column selections applied later are pushed into the Parquet
    scan by the optimizer, so callers never need to pre-select columns.
    """
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(tables_dir, table))


def read_optional(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Scan an extract that may be absent; without it, the table is empty."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, table))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(OPTIONAL_SCHEMAS[table]).parquet(table_path(tables_dir, table))
    return spark.createDataFrame([], OPTIONAL_SCHEMAS[table])


class Tables:
    """Lazy access to the extracts of one folder: ``Tables(spark, d).order_lines``. ``as_dict`` has the twelve required ones.

    With ``keeps_results``, what several indicators derive from the extracts is computed once and kept on disk until ``release``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, overrides: dict[str, DataFrame] | None = None, keeps_results: bool = False):
        self.keeps_results = keeps_results
        self._results: dict[str, DataFrame] = {}
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in RAW_SCHEMAS | OPTIONAL_SCHEMAS:
            raise AttributeError(table)
        if table not in self._cache:
            read = read_table if table in RAW_SCHEMAS else read_optional
            self._cache[table] = read(self.spark, self.tables_dir, table)
        return self._cache[table]

    def __getitem__(self, table: str) -> DataFrame:
        return self.__getattr__(table)

    def read_tables(self) -> dict[str, DataFrame]:
        """The tables that were given or have been used so far."""
        return dict(self._cache)

    def result(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """What ``build`` returns, the same for every call with this name if results are kept."""
        if not self.keeps_results:
            return build()
        if name not in self._results:
            self._results[name] = build().persist(StorageLevel.DISK_ONLY)
        return self._results[name]

    def release(self) -> None:
        """Give up the kept results."""
        while self._results:
            self._results.popitem()[1].unpersist()

    def as_dict(self) -> dict[str, DataFrame]:
        return {t: self[t] for t in RAW_SCHEMAS}
