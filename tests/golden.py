"""A small hand-built extract whose indicator values can be worked out by hand.

The rows are made up for the tests. Each order is there for a reason: two
lines in one order, a same-day repurchase, a third purchase, a repurchase gap
spanning a leap day, a cancelled order with many units, a category with no
sale in the base year, a full discount, a half-cent amount, a one-time buyer,
a returned order and a pending order without lines.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import SparkSession

from retail_kpis.model import RAW_SCHEMAS

d = dt.date.fromisoformat


def ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=dt.timezone.utc)


ROWS = {
    "stores": [(1, "Central", "Capital", "Metro", d("2020-01-01")),
               (2, "Lakeside", "Lake Town", "West", d("2020-01-01")),
               (3, "Harbour", "Port", "West", d("2020-01-01"))],
    "customers": [(1, "Ana", "vip", "Metro", d("2023-11-05")), (2, "Ben", "vip", "Metro", d("2023-11-20")),
                  (3, "Cy", "regular", "West", d("2024-01-10")), (4, "Dee", "new", "West", d("2024-01-25")),
                  (5, "Eve", "new", "West", d("2025-03-01"))],
    "categories": [(1, "Audio", "electronics"), (2, "Garden", "home"), (3, "Toys", "kids"), (4, "Books", "media")],
    "products": [(1, "Speaker", 1, 1, D("60.00"), D("100.00")), (2, "Earbuds", 1, 1, D("20.00"), D("50.00")),
                 (3, "Hose", 2, 1, D("15.00"), D("20.00")), (4, "Kite", 3, 1, D("10.00"), D("30.00")),
                 (5, "Atlas", 4, 1, D("18.00"), D("40.00")), (6, "Rake", 2, 1, D("9.00"), D("10.00"))],
    "sales_orders": [
        (1, 1, 1, 1, d("2024-01-10"), "completed", "store", ts("2024-01-10")),
        (2, 1, 1, 1, d("2024-01-10"), "completed", "online", ts("2024-01-10", 13)),
        (3, 1, 2, 2, d("2025-02-01"), "completed", "online", ts("2025-02-01")),
        (4, 2, 1, 1, d("2024-02-20"), "completed", "store", ts("2024-02-20")),
        (5, 2, 2, 2, d("2024-02-25"), "cancelled", "online", ts("2024-02-25")),
        (6, 2, 2, 2, d("2024-03-06"), "completed", "store", ts("2024-03-06")),
        (7, 3, 1, 1, d("2025-05-01"), "completed", "store", ts("2025-05-01")),
        (8, 3, 2, 2, d("2026-01-15"), "completed", "online", ts("2026-01-15")),
        (9, 4, 1, 1, d("2025-07-01"), "completed", "store", ts("2025-07-01")),
        (10, 4, 1, 1, d("2025-07-09"), "returned", "online", ts("2025-07-09")),
        (11, 3, 2, 2, d("2026-02-01"), "pending", "store", ts("2026-02-01")),
    ],
    "order_lines": [
        (1, 1, 1, 2, D("100.00"), D("0.00")), (2, 1, 3, 1, D("20.00"), D("0.00")),
        (3, 2, 2, 1, D("50.00"), D("10.00")), (4, 3, 1, 3, D("100.00"), D("5.00")),
        (5, 4, 3, 4, D("20.00"), D("12.50")), (6, 5, 2, 20, D("50.00"), D("0.00")),
        (7, 6, 6, 5, D("10.00"), D("0.00")), (8, 7, 4, 1, D("30.00"), D("0.00")),
        (9, 8, 1, 1, D("100.00"), D("100.00")), (10, 9, 4, 1, D("29.99"), D("50.00")),
        (11, 10, 6, 1, D("10.00"), D("0.00")),
    ],
    "campaigns": [(1, "Spring mail", "email", d("2024-01-01"), d("2024-01-31"), D("1000.00"), "online"),
                  (2, "Summer mail", "email", d("2024-06-01"), d("2024-06-30"), D("500.00"), "online"),
                  (3, "Text blast", "sms", d("2024-02-01"), d("2024-02-07"), D("300.00"), "store"),
                  (4, "Social push", "social", d("2024-03-01"), d("2024-03-31"), D("800.00"), "both")],
    "campaign_contacts": [(1, 1, True), (1, 2, False), (1, 3, True), (3, 1, False), (3, 4, False)],
    "employees": [(1, "Fay", "clerk", 1, D("3000.00"), d("2020-01-01"), True),
                  (2, "Gus", "clerk", 2, D("3100.00"), d("2020-01-01"), None)],
    "payments": [(1, 1, "card", D("220.00"), d("2024-01-10"))],
    "inventory": [(1, 1, 10, 5, None)],
    "product_returns": [(1, 10, 6, d("2025-07-15"), "defective", D("10.00"))],
}


def write_extract(spark: SparkSession, folder: str, rows: dict[str, list[tuple]] | None = None) -> str:
    """Write every table of ``rows`` (default: the fixture) as ``<folder>/<table>.parquet``."""
    for table, data in (rows or ROWS).items():
        spark.createDataFrame(data, RAW_SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{table}.parquet"))
    return folder
