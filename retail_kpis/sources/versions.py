"""Tables that always have one complete version: each write goes to a numbered folder of its own.

The highest number with a ``_SUCCESS`` marker is the table. A write that stops
leaves the earlier version in place, and its folder is used again by the next
write. Numbers, not file times, tell versions apart, so clocks and stores that
keep whole seconds don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Folders that this process has written and since replaced, by table; they go one write later, so that what still reads them can finish.
_REPLACED: dict[str, list[str]] = {}
_WRITTEN: set[str] = set()


def _file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def current_version(spark: SparkSession, path: str) -> int:
    """Number of the newest complete version of the table at ``path``; 0 before its first write."""
    fs, root = _file_system(spark, path)
    if not fs.exists(root):
        return 0
    names = [f.getPath().getName() for f in fs.listStatus(root)]
    for number in sorted((int(n) for n in names if n.isdigit()), reverse=True):
        if fs.exists(_file_system(spark, f"{path}/{number}/_SUCCESS")[1]):
            return number
    return 0


def drop_replaced(spark: SparkSession, table: str, replaced: list[str]) -> None:
    """Remove what the last call named, as far as this process has written it, and keep ``replaced`` for the next call."""
    for folder in _REPLACED.pop(table, []):
        fs, place = _file_system(spark, folder)
        fs.delete(place, True)
    _REPLACED[table] = [f for f in replaced if any(f == w or f.startswith(f"{w}/") for w in _WRITTEN)]


def written_here(folder: str) -> None:
    """Note that this process has written a folder."""
    _WRITTEN.add(folder)


def write_version(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the table at ``path``. The version before it stays readable until after the next write."""
    number = current_version(rows.sparkSession, path) + 1
    rows.write.mode("overwrite").parquet(f"{path}/{number}")
    written_here(f"{path}/{number}")
    drop_replaced(rows.sparkSession, path, [f"{path}/{number - 1}"])


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``; None before its first write."""
    number = current_version(spark, path)
    return spark.read.parquet(f"{path}/{number}") if number else None
