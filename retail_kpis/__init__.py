"""Retail analytics on Spark.

Reads a retail chain's sales extracts (stores, customers, products, an order
change feed, order lines, payments, inventory, returns and campaigns), validates
them against the declared model, and computes the business indicators of the
sales dashboard as lazy Spark DataFrames.
"""

__all__ = ["model", "jobs"]
