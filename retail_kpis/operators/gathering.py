"""Bringing equal rows together in parts of bounded size.

Where nearly all rows differ, dropping copies before the shuffle saves nothing, yet each task
then remembers every row of its share of the input. Here rows are shuffled first, into more parts the
more rows there are, so what a task remembers doesn't grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def parts_for(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many parts keep each near ``rows_per_task`` rows. Counts them, which for stored tables only reads the files' footers."""
    return rows.count() // rows_per_task + 1


def gather(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The same rows, equal ones in one part, with about ``rows_per_task`` different rows in each."""
    return rows.repartition(parts_for(rows, rows_per_task), *rows.columns)
