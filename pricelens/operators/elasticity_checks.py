"""How far own-price elasticities can be trusted: residual tests and a rolling backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.stats import chi_square_upper_p, t_critical, t_two_sided_p
from pricelens.operators import regression

KEYS = ["customer_category", "sku"]
EXACT_FIT = 1e-12
EXPLAINED = 1e-9
NO_ERROR = 1e-9


def own_elasticity_diagnostics(logged: DataFrame, min_obs_exclusive: int = 10) -> DataFrame:
    """Standard error, p-value, 95 % limits and residual tests of every own-price elasticity.

    The fit is that of ``elasticity.own_price_elasticity``: log quantity on log
    price with an intercept per month of year. The tests tell whether residuals
    follow on each other in time (Durbin-Watson, near 2 if not), whether their
    size depends on price or month (Breusch-Pagan) and whether the fit misses a
    curve (RESET: do squared fitted values explain more?). A fit without
    residuals has no figures. Everything is a window or sum within (customer
    category, SKU), so the rows are shuffled once.
    """
    of_month, of_group = Window.partitionBy(*KEYS, "month"), Window.partitionBy(*KEYS)
    in_time = of_group.orderBy("txn_date", "unit_price", "sku_desc", "item_category")

    def centred(column: str):
        return F.col(column) - F.avg(column).over(of_month)

    def slope_on_price(column: str):
        return F.try_divide(F.sum(F.col("x") * F.col(column)).over(of_group), F.sum(F.col("x") * F.col("x")).over(of_group))

    rows = logged.repartition(*KEYS).withColumns({"x": centred("log_price"), "y": centred("log_qty")})
    rows = rows.withColumn("slope", slope_on_price("y")).withColumn("e", F.col("y") - F.col("slope") * F.col("x"))
    rows = rows.withColumns({"e2": F.col("e") * F.col("e"), "f2": F.pow(F.col("log_qty") - F.col("e"), F.lit(2.0)), "before": F.lag("e").over(in_time)})
    rows = rows.withColumns({"e2_c": centred("e2"), "f2_c": centred("f2")})
    # What months and price leave unexplained of the squared residuals and the squared fitted values.
    rows = rows.withColumns({f"{v}_rest": F.col(f"{v}_c") - slope_on_price(f"{v}_c") * F.col("x") for v in ("e2", "f2")})

    def squares(column: str):
        return F.sum(F.col(column) * F.col(column))

    sums = rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_distinct("month").alias("n_months"),
        F.first("slope").alias("own_elasticity"),
        squares("x").alias("sxx"),
        F.sum("e2").alias("sse"),
        F.sum(F.pow(F.col("e") - F.col("before"), F.lit(2.0))).alias("steps"),
        *((F.var_pop(v) * F.count(F.lit(1))).alias(f"{v}_total") for v in ("e2", "f2")),
        *(squares(f"{v}_rest").alias(f"{v}_left") for v in ("e2", "f2")),
        F.sum(F.col("f2_rest") * F.col("e")).alias("f2_e"),
    )
    sums = regression.identified(sums.withColumn("df", F.col("n_obs") - F.col("n_months") - 1), min_obs_exclusive)

    sse, slope, df = F.col("sse"), F.col("own_elasticity"), F.col("df")
    error = F.sqrt(sse / df / F.col("sxx"))
    half = t_critical(df) * error
    explained = F.greatest(F.lit(1.0) - F.coalesce(F.try_divide(F.col("e2_left"), F.col("e2_total")), F.lit(1.0)), F.lit(0.0))
    curved = (df > 1) & (F.col("f2_left") > EXPLAINED * F.col("f2_total"))
    with_curve = F.lit(1.0) - F.try_divide(F.col("f2_e") * F.col("f2_e"), F.col("f2_left") * sse)
    figures = {
        "std_error": error,
        "p_value": t_two_sided_p(sse / (sse + slope * slope * F.col("sxx")), df),
        "ci_low": slope - half,
        "ci_high": slope + half,
        "durbin_watson": F.coalesce("steps", F.lit(0.0)) / sse,
        "breusch_pagan_p": chi_square_upper_p(F.col("n_obs") * explained, F.col("n_months")),
        "reset_p": F.when(curved, t_two_sided_p(with_curve, df - 1)),
    }
    has_residuals = sse > EXACT_FIT * F.col("n_obs")
    return sums.select(*KEYS, "own_elasticity", *(F.when(has_residuals, value).alias(name) for name, value in figures.items()))


def backtest_own_elasticity(logged: DataFrame, months: int = 12, min_obs_exclusive: int = 10) -> DataFrame:
    """How well elasticities fitted on earlier sales predict the demand of each of the last ``months`` months.

    One row per test month and (customer category, SKU) whose earlier rows
    pass the guards of the fit and hold the same month of an earlier year.
    ``rmse`` is the error of predicted log quantity, ``naive_rmse`` that of the
    training mean of that month of year, which ignores price.

    Each calendar month is summed up once; a fit adds the sums of the months
    before its test month, so rows are not read again for each fit.
    """
    latest = logged.agg(F.max("txn_date")).first()[0]
    if latest is None:
        latest, logged = F.current_date(), logged.limit(0)
    first_of = F.trunc(F.lit(latest), "month")
    tests = F.array(*(F.add_months(first_of, -k) for k in range(months)))
    keys = [*KEYS, "test_month"]

    # Logs are taken relative to the group's mean, so that sums of squares lose little to rounding.
    of_group = Window.partitionBy(*KEYS)
    rows = logged.repartition(*KEYS).select(
        *KEYS,
        "month",
        F.trunc("txn_date", "month").alias("sold"),
        (F.col("log_price") - F.avg("log_price").over(of_group)).alias("x"),
        (F.col("log_qty") - F.avg("log_qty").over(of_group)).alias("y"),
    )
    products = {"sx": "x", "sy": "y", "sxx": "x * x", "sxy": "x * y", "syy": "y * y"}
    monthly = rows.groupBy(*KEYS, "month", "sold").agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.expr(p)).alias(name) for name, p in products.items()))
    later = monthly.withColumn("test_month", F.explode(F.filter(tests, lambda t: t > F.col("sold"))))
    training = later.groupBy(*keys, "month").agg(*(F.sum(c).alias(c) for c in ("n", *products)))
    fits = regression.identified(regression.fit(regression.month_moments_from_sums(training, keys), keys), min_obs_exclusive)
    means = training.select(*keys, "month", (F.col("sx") / F.col("n")).alias("mean_x"), (F.col("sy") / F.col("n")).alias("mean_y"))

    tested = rows.where(F.array_contains(tests, F.col("sold"))).withColumnRenamed("sold", "test_month")
    tested = tested.join(means, [*keys, "month"]).join(fits.select(*keys, "slope", "n_obs"), keys)
    naive = F.col("y") - F.col("mean_y")
    error = naive - F.col("slope") * (F.col("x") - F.col("mean_x"))

    def root_mean_square(value):
        root = F.sqrt(F.avg(value * value))
        return F.when(root < NO_ERROR, F.lit(0.0)).otherwise(root)

    return tested.groupBy("test_month", *KEYS).agg(
        F.first("slope").alias("own_elasticity"),
        F.first("n_obs").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        root_mean_square(error).alias("rmse"),
        root_mean_square(naive).alias("naive_rmse"),
    )
