"""Report tables over the cleaned sales and the line table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.ordering import exact_quantiles
from pricelens.functions.stats import equal_width_bin_left_closed

SUMMARY_METRICS = ["qty", "amount", "unit_price"]


def dataset_overview(sales: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Rows, columns, date range, distinct customers and products.

    With ``approximate`` the distinct counts come from HyperLogLog++ sketches
    (relative standard deviation ``rsd``), which merge map-side instead of
    shuffling every distinct key.
    """
    if approximate:
        customers = F.approx_count_distinct("customer_id", rsd)
        products = F.approx_count_distinct("sku", rsd)
    else:
        customers = F.count_distinct("customer_id")
        products = F.count_distinct("sku")
    return sales.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(sales.columns)).cast("int").alias("n_columns"),
        F.min("txn_date").alias("min_date"),
        F.max("txn_date").alias("max_date"),
        customers.cast("long").alias("n_customers"),
        products.cast("long").alias("n_products"),
    )


def summary_metrics(sales: DataFrame, metrics=SUMMARY_METRICS, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Min, max, mean and median of each metric column, as doubles.

    The exact median comes from a sketch-bracketed counting pass (see
    ``exact_quantiles``); the approximate one from a quantile sketch whose rank
    error is at most n / ``accuracy``.
    """
    aggs = []
    for name in metrics:
        x = F.col(name).cast("double")
        aggs += [F.min(x).alias(f"{name}__min"), F.max(x).alias(f"{name}__max"), F.avg(x).alias(f"{name}__mean")]
        if approximate:
            aggs.append(F.percentile_approx(x, 0.5, accuracy).alias(f"{name}__median"))
    wide = sales.agg(*aggs)
    if not approximate:
        med = exact_quantiles(sales, list(metrics), [0.5])
        wide = wide.select("*", *[F.lit(med[(name, 0.5)]).cast("double").alias(f"{name}__median") for name in metrics])
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("metric"),
                        F.col(f"{name}__min").alias("min_value"),
                        F.col(f"{name}__max").alias("max_value"),
                        F.col(f"{name}__mean").alias("mean_value"),
                        F.col(f"{name}__median").cast("double").alias("median_value"),
                    )
                    for name in metrics
                ]
            )
        ).alias("m")
    ).select("m.*")


def customer_categories(sales: DataFrame) -> DataFrame:
    return sales.select("customer_category").distinct()


def null_audit(raw_lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Nulls per column in the delivered lines and in the cleaned table."""
    raw_cols = ["customer_category", "inventory_code", "inventory_desc", "qty", "amount"]

    def is_missing(c: str):
        col = F.col(c)
        if c == "qty":
            return col.isNull() | F.isnan(col)
        return col.isNull()

    raw = raw_lines.agg(*[F.count_if(is_missing(c)).alias(c) for c in raw_cols])
    clean_cols = ["customer_category", "sku", "sku_desc"]
    clean = sales.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in clean_cols])

    def to_long(df: DataFrame, stage: str, cols) -> DataFrame:
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls")) for c in cols])).alias("x")
        ).select(F.lit(stage).alias("stage"), "x.column_name", "x.nulls")

    return to_long(raw, "raw", raw_cols).unionByName(to_long(clean, "clean", clean_cols))


def sku_description_conflicts(lines: DataFrame) -> DataFrame:
    """SKUs sold under two or more exact descriptions, with the most common one."""
    per_desc = (
        lines.where(F.col("sku").isNotNull() & F.col("sku_desc").isNotNull())
        .groupBy("sku", "sku_desc")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_sku = per_desc.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n_descriptions"),
        F.sum("n").alias("n_lines"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("sku_desc").alias("d"))).alias("_top"),
    )
    return per_sku.where(F.col("n_descriptions") >= 2).select(
        "sku", "n_descriptions", F.col("n_lines").cast("long").alias("n_lines"), F.col("_top.d").alias("most_common_desc")
    )


def histogram(values: DataFrame, value_col: str, measure: str, bins: int = 20) -> DataFrame:
    """Equal-width, left-closed histogram with every bin listed (empty bins count 0).

    Bin counts are a grouped count; the bin list is generated from the one-row
    min/max table, so nothing depends on the number of values.
    """
    x = F.col(value_col).cast("double")
    vals = values.select(x.alias("x")).where(F.col("x").isNotNull())
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    counts = (
        vals.crossJoin(F.broadcast(stats))
        .select(equal_width_bin_left_closed(F.col("x"), F.col("lo"), F.col("width"), bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = stats.select(
        "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.lit(measure).alias("measure"),
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_lo"),
            (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


# Least lines per product, months of history and customers per category, and the
# share of missing values to stay below, for elasticities to be worth estimating.
LEAST_LINES, LEAST_MONTHS, LEAST_CUSTOMERS, MISSING_BELOW = 1000.0, 12.0, 100.0, 0.05
AUDITED_COLUMNS = ["txn_date", "order_id", "customer_id", "customer_category", "sku", "sku_desc", "qty", "amount"]


def data_readiness(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Each requirement on the typed ``lines`` and the cleaned ``sales`` per subject, and whether it is met."""

    def checked(found: DataFrame, requirement: str, subject: Column, value: Column, threshold: float) -> DataFrame:
        met = value < threshold if requirement == "missing_share" else value >= threshold
        return found.select(
            F.lit(requirement).alias("requirement"),
            subject.cast("string").alias("subject"),
            value.cast("double").alias("value"),
            F.lit(threshold).alias("threshold"),
            met.alias("met"),
        )

    products = lines.where("sku is not null").groupBy("sku").agg(F.count("*").alias("n"))
    months = lines.agg(F.count_distinct(F.trunc("txn_date", "month")).alias("n"))
    share = {c: F.coalesce(F.try_divide(F.count_if(F.col(c).isNull()), F.count("*")), F.lit(0.0)) for c in AUDITED_COLUMNS}
    missing = lines.agg(*(value.alias(c) for c, value in share.items())).select(
        F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("share")) for c in AUDITED_COLUMNS))).alias("column")
    )
    customers = sales.groupBy("item_category").agg(F.count_distinct("customer_id").alias("n"))
    return (
        checked(products, "transactions_per_product", F.col("sku"), F.col("n"), LEAST_LINES)
        .unionAll(checked(months, "months_of_history", F.lit("all"), F.col("n"), LEAST_MONTHS))
        .unionAll(checked(missing, "missing_share", F.col("column.name"), F.col("column.share"), MISSING_BELOW))
        .unionAll(checked(customers, "customers_per_category", F.col("item_category"), F.col("n"), LEAST_CUSTOMERS))
    )
