"""tsumiki: per-customer data marts for an online cosmetics shop, built on Spark.

The library turns the shop's raw exports (order lines, customers, product
master, subscription history, coupons and the order-line change feed) into
customer marts and the analyses around them. Every job is a DataFrame plan:
operators take DataFrames and return DataFrames, and the jobs in
``tsumiki.plans.jobs`` read the exports from a folder and wire them together.
"""

__all__ = ["config"]
