"""Customers by the month of their first purchase, followed month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Retention and revenue of each cohort in every month up to the latest in ``sales``.

    Sales are summed per customer and month before anything else, so that a
    customer with very many lines adds only one row per month to later steps.
    """
    month = F.trunc("txn_date", "month").alias("month")
    monthly = sales.groupBy("customer_id", month).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    bought = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("amount").alias("revenue"))
    )
    # From here on there is at most one row per pair of months.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).alias("cohort_size")
    latest = bought.agg(F.max("month").alias("latest"))
    months = (
        bought.groupBy("cohort_month")
        .agg(size)
        .crossJoin(latest)
        .select("cohort_month", "cohort_size", F.posexplode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("months_since", "month"))
    )
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)")
    active = F.coalesce(F.col("active_customers"), F.lit(0))
    return months.join(bought, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active.alias("active_customers"),
        (active / F.col("cohort_size")).alias("retention"),
        revenue.alias("revenue"),
        (F.sum(revenue).over(so_far).cast("double") / F.col("cohort_size")).alias("revenue_per_customer"),
    )
