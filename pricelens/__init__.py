"""Retail pricing analytics on Spark.

Cleans delivered sales lines, segments customers, estimates own- and cross-price
elasticities, searches for revenue-raising prices and produces report tables.
Every operator takes and returns Spark DataFrames; nothing is collected to the
driver except scalars and tiny control tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
