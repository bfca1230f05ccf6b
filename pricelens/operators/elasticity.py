"""Own- and cross-price elasticity estimation over the cleaned sales table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import rules
from pricelens.functions.stats import t_two_sided_p
from pricelens.operators import regression

DEFAULT_CATEGORIES = ("SUPERMARKET", "RETAIL")
DEFAULT_TOP_N = 15
DAILY_KEYS = ["txn_date", "sku", "sku_desc", "customer_category", "item_category", "unit_price"]
PAIR_KEYS = ["customer_category", "item_category", "sku_a", "sku_b"]


def top_skus(sales: DataFrame, categories: Sequence[str] = DEFAULT_CATEGORIES, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top SKUs by revenue per (customer category, item category).

    A (SKU, description) pair is one candidate. The rank filter is planned as a
    per-partition group limit ahead of the final window, so each task keeps at
    most ``top_n`` candidates per group before the shuffle.
    """
    totals = (
        sales.where(F.col("customer_category").isin(list(categories)))
        .groupBy("customer_category", "item_category", "sku", "sku_desc")
        .agg(F.sum("amount").cast(T.DecimalType(28, 2)).alias("total_amount"))
    )
    w = Window.partitionBy("customer_category", "item_category").orderBy(
        F.col("total_amount").desc(), F.col("sku").asc(), F.col("sku_desc").asc()
    )
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)


def daily_demand(sales: DataFrame, selected: DataFrame | None = None) -> DataFrame:
    """Daily quantity and revenue per SKU, description, category and unit price.

    With ``selected`` only (sku, customer_category) pairs present there are
    kept, through a semi join.
    """
    rows = sales
    if selected is not None:
        rows = rows.join(selected.select("sku", "customer_category").distinct(), ["sku", "customer_category"], "left_semi")
    return rows.groupBy(*DAILY_KEYS).agg(
        F.sum("qty").alias("qty"),
        F.sum("amount").cast(T.DecimalType(38, 2)).alias("amount"),
    )


def log_demand(daily: DataFrame) -> DataFrame:
    """Rows with positive quantity and price, with natural logs and month of year."""
    return daily.where((F.col("qty") > 0) & (F.col("unit_price") > 0)).select(
        *DAILY_KEYS,
        "qty",
        "amount",
        F.ln("unit_price").alias("log_price"),
        F.ln("qty").alias("log_qty"),
        F.month("txn_date").cast("int").alias("month"),
    )


def first_row_key() -> Column:
    """Struct ordering rows by date, then price, then description (smallest first)."""
    return F.struct(
        F.col("txn_date").alias("d"),
        F.col("unit_price").alias("p"),
        F.col("sku_desc").alias("sku_desc"),
        F.col("item_category").alias("item_category"),
    )


def own_price_elasticity(logged: DataFrame, min_obs_exclusive: int = 10) -> DataFrame:
    """Log-log own-price fit with month intercepts per (customer category, SKU).

    Daily rows are hashed once on (customer category, SKU); a group holds at
    most days x prices rows. The month moments, the per-group fit, the label
    pick and their join all reuse that partitioning: one shuffle in all.
    """
    keys = ["customer_category", "sku"]
    logged = logged.repartition(*keys)
    moments = regression.month_moments(logged, keys, "log_price", "log_qty", extra_aggs=[F.min(first_row_key()).alias("_first")])
    fits = regression.identified(regression.fit(moments, keys, extra_aggs=[F.min("_first").alias("_first")]), min_obs_exclusive)
    return fits.select(
        "customer_category",
        "sku",
        F.col("_first.sku_desc").alias("sku_desc"),
        F.col("_first.item_category").alias("item_category"),
        F.col("slope").alias("own_elasticity"),
        "n_obs",
        "r_squared",
    )


DAY_KEYS = ["customer_category", "item_category", "txn_date"]


def _sku_days(logged: DataFrame) -> DataFrame:
    """Per (customer category, item category, date, SKU): row count, sums of logs, first row, prices.

    Logs are taken relative to the SKU's mean of the month of year. Month
    intercepts absorb that shift, and sums of squares of nearly constant prices
    then lose nothing to rounding.
    """
    days = logged.repartition(*DAY_KEYS).groupBy(*DAY_KEYS, "sku").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("log_qty").alias("sy"),
        F.sum("log_price").alias("sx"),
        F.min(F.struct(F.col("unit_price").alias("p"), F.col("sku_desc").alias("desc"))).alias("first"),
        (F.var_pop("log_qty") * F.count(F.lit(1))).alias("suu"),
        (F.var_pop("log_price") * F.count(F.lit(1))).alias("svv"),
        F.min("unit_price").alias("pmin"),
        F.max("unit_price").alias("pmax"),
        F.collect_set("unit_price").alias("prices"),
    )
    of_month = Window.partitionBy("customer_category", "item_category", "sku", F.month("txn_date"))
    means = {f"mean_{v}": F.sum(f"s{v}").over(of_month) / F.sum("c").over(of_month) for v in ("x", "y")}
    centred = days.withColumns(means).withColumns({f"s{v}": F.col(f"s{v}") - F.col("c") * F.col(f"mean_{v}") for v in ("x", "y")})
    return centred.withColumns({"sxx": F.col("svv") + F.col("sx") * F.col("sx") / F.col("c"), "syy": F.col("suu") + F.col("sy") * F.col("sy") / F.col("c")})


def pair_days(logged: DataFrame) -> DataFrame:
    """One row per directed SKU pair and shared day, carrying both sides' daily sums.

    Joining per-SKU-day summaries instead of raw rows keeps the join at one
    row per pair and day even when a day has several prices; the moments of
    the many-to-many row pairs follow exactly from the summaries.
    """
    days = _sku_days(logged)
    a = days.select(
        "customer_category", "item_category", "txn_date",
        F.col("sku").alias("sku_a"), F.col("c").alias("ca"), F.col("sy").alias("sya"), F.col("syy").alias("syya"),
        F.col("suu").alias("suu_a"), F.col("mean_y").alias("mean_ya"), F.col("first").alias("first_a"),
    )
    b = days.select(
        "customer_category", "item_category", "txn_date",
        F.col("sku").alias("sku_b"), F.col("c").alias("cb"), F.col("sx").alias("sxb"), F.col("sxx").alias("sxxb"),
        F.col("svv").alias("svv_b"),
        F.col("first").alias("first_b"), F.col("prices").alias("prices_b"),
        F.col("pmin").alias("pmin_b"), F.col("pmax").alias("pmax_b"),
    )
    return a.join(b, DAY_KEYS).where(F.col("sku_a") != F.col("sku_b"))


def _pair_observations(pd_: DataFrame) -> DataFrame:
    exploded = pd_.select(*PAIR_KEYS, "ca", "cb", F.posexplode("prices_b").alias("pos", "price_b"))
    return exploded.groupBy(*PAIR_KEYS).agg(
        F.sum(F.when(F.col("pos") == 0, F.col("ca") * F.col("cb")).otherwise(F.lit(0))).cast("long").alias("n_joined"),
        F.count_distinct("price_b").alias("n_b_prices"),
        F.count_if(F.col("pos") == 0).cast("long").alias("n_days"),
    )


def sku_pair_observations(logged: DataFrame) -> DataFrame:
    """Joined row pairs, distinct B prices and shared days per directed SKU pair."""
    return _pair_observations(pair_days(logged))


def cross_price_elasticity(logged: DataFrame, min_obs_exclusive: int = 10) -> DataFrame:
    """A's log quantity on B's log price with month intercepts, per directed pair.

    Pairs need more than ``min_obs_exclusive`` joined rows and at least two
    distinct B prices. All statistics come from one pass over the pair-day
    table: per (pair, month) sums, then per pair; no price lists are gathered.
    """
    # One shuffle on the pair key serves the month sums, the per-pair labels,
    # the fit and their join.
    pd_ = pair_days(logged).withColumn("month", F.month("txn_date").cast("int")).repartition(*PAIR_KEYS)
    ca, cb = F.col("ca").cast("double"), F.col("cb").cast("double")
    sums = pd_.groupBy(*PAIR_KEYS, "month").agg(
        F.sum(F.col("ca") * F.col("cb")).alias("n"),
        F.sum(ca * F.col("sxb")).alias("sx"),
        F.sum(cb * F.col("sya")).alias("sy"),
        F.sum(ca * F.col("sxxb")).alias("sxx"),
        F.sum(cb * F.col("syya")).alias("syy"),
        F.sum(F.col("sya") * F.col("sxb")).alias("sxy"),
        F.min(F.struct(F.col("txn_date").alias("d"), F.col("first_a.p").alias("p"), F.col("first_a.desc").alias("desc"))).alias("la"),
        F.min(F.struct(F.col("txn_date").alias("d"), F.col("first_b.p").alias("p"), F.col("first_b.desc").alias("desc"))).alias("lb"),
        F.min("pmin_b").alias("pmin_b"),
        F.max("pmax_b").alias("pmax_b"),
        F.first("mean_ya").alias("mean_ya"),
    )
    moments = regression.month_moments_from_sums(sums, PAIR_KEYS, keep=["la", "lb", "pmin_b", "pmax_b", "mean_ya"])
    # R-squared also looks at how the months' means differ, so these are needed as they were.
    moments = moments.withColumn("ybar_m", F.col("ybar_m") + F.col("mean_ya"))
    extra = [
        F.min("la").alias("la"),
        F.min("lb").alias("lb"),
        # Two distinct B prices exist exactly when the smallest and largest differ.
        (F.min("pmin_b") < F.max("pmax_b")).alias("b_price_varies"),
    ]
    fits = regression.identified(regression.fit(moments, PAIR_KEYS, extra_aggs=extra), min_obs_exclusive)
    fits = fits.where(F.col("b_price_varies"))
    # Second pass for the residual and within-month totals: per pair-day the
    # squared residuals split into A's within-day spread, B's within-day spread
    # and the day's mean residual, all non-negative, so a near-perfect fit keeps
    # its small residual instead of losing it to cancellation.
    means = sums.select(*PAIR_KEYS, "month", (F.col("sy") / F.col("n")).alias("ybar_m"), (F.col("sx") / F.col("n")).alias("xbar_m"))
    slope = F.col("slope")
    ca, cb = F.col("ca").cast("double"), F.col("cb").cast("double")
    dy = F.col("sya") / ca - F.col("ybar_m")
    dx = F.col("sxb") / cb - F.col("xbar_m")
    terms = pd_.join(means, [*PAIR_KEYS, "month"]).join(fits.select(*PAIR_KEYS, "slope"), PAIR_KEYS)
    stable = terms.groupBy(*PAIR_KEYS).agg(
        F.sum(cb * F.col("suu_a") + ca * slope * slope * F.col("svv_b") + ca * cb * F.pow(dy - slope * dx, 2)).alias("sse2"),
        F.sum(cb * F.col("suu_a") + ca * cb * dy * dy).alias("syy2"),
    )
    refined = fits.join(stable, PAIR_KEYS).select(
        "*",
        F.when(F.col("sst") - F.col("syy") + F.col("syy2") > 0, F.lit(1.0) - F.col("sse2") / (F.col("sst") - F.col("syy") + F.col("syy2"))).alias("r2_stable"),
        t_two_sided_p(F.when(F.col("syy2") > 0, F.col("sse2") / F.col("syy2")), F.col("df")).alias("p_stable"),
    )
    return (
        refined.select(
            *PAIR_KEYS,
            F.col("la.desc").alias("sku_a_desc"),
            F.col("lb.desc").alias("sku_b_desc"),
            "n_obs",
            F.col("slope").alias("cross_elasticity"),
            F.col("p_stable").alias("p_value"),
            F.col("r2_stable").alias("r_squared"),
        )
    )


def significant_cross_effects(cross: DataFrame, logged: DataFrame, alpha: float = 0.05, gate_reverse: bool = True) -> DataFrame:
    """Cross effects with p < alpha; a reverse direction needs its forward one to pass.

    The forward SKU of a pair is the one first seen earlier in the customer
    category (then the smaller code).
    """
    passed = cross.where(F.col("p_value") < F.lit(alpha))
    if not gate_reverse:
        return passed
    first = logged.groupBy("customer_category", "sku").agg(F.min("txn_date").alias("first_date"))
    fa = first.select("customer_category", F.col("sku").alias("sku_a"), F.col("first_date").alias("fa"))
    fb = first.select("customer_category", F.col("sku").alias("sku_b"), F.col("first_date").alias("fb"))
    tagged = passed.join(fa, ["customer_category", "sku_a"], "left").join(fb, ["customer_category", "sku_b"], "left")
    is_forward = (F.col("fa") < F.col("fb")) | ((F.col("fa") == F.col("fb")) & (F.col("sku_a") < F.col("sku_b")))
    tagged = tagged.withColumn("_forward", is_forward)
    forward = tagged.where(F.col("_forward"))
    reverse = tagged.where(~F.col("_forward"))
    forward_keys = forward.select(
        "customer_category", "item_category", F.col("sku_a").alias("sku_b"), F.col("sku_b").alias("sku_a")
    )
    reverse_kept = reverse.join(forward_keys, PAIR_KEYS, "left_semi")
    return forward.unionByName(reverse_kept).select(*cross.columns)


def latest_transactions(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """Latest grain row per (SKU, customer category) for the SKUs listed in ``skus``.

    On the latest date the first row by order, customer, description and price
    wins. One aggregation with a struct minimum, so a popular SKU never needs
    all its rows in one window partition.
    """
    rows = sales.join(skus.select("sku").distinct(), "sku", "left_semi")
    pick = F.struct(
        (-F.unix_date("txn_date")).alias("neg_day"),
        F.col("order_id").alias("o"),
        F.col("customer_id").alias("c"),
        F.col("sku_desc").alias("d"),
        F.col("unit_price").alias("p"),
        F.col("qty").alias("q"),
        F.col("txn_date").alias("txn_date"),
    )
    return rows.groupBy("sku", "customer_category").agg(F.min(pick).alias("_r")).select(
        "sku",
        "customer_category",
        F.col("_r.txn_date").alias("txn_date"),
        F.col("_r.p").alias("latest_price"),
        F.col("_r.q").alias("latest_qty"),
    )


def skus_of_interest(own: DataFrame, significant: DataFrame) -> DataFrame:
    return (
        own.select("sku")
        .unionByName(significant.select(F.col("sku_a").alias("sku")))
        .unionByName(significant.select(F.col("sku_b").alias("sku")))
        .distinct()
    )


ELASTICITY_TABLE_COLUMNS = [
    "sku_a",
    "customer_category",
    "item_category",
    "sku_a_desc",
    "own_elasticity_a",
    "sku_b",
    "sku_b_desc",
    "cross_elasticity",
    "p_value",
    "r_squared",
    "own_elasticity_b",
    "latest_price_a",
    "latest_qty_a",
    "latest_price_b",
    "latest_qty_b",
    "own_class",
    "cross_class",
]


def combine_elasticities(own: DataFrame, significant: DataFrame, latest: DataFrame, legacy_classes: bool = False) -> DataFrame:
    """Own rows and significant cross rows in one table, with latest prices and labels.

    B's own elasticity is looked up in the same customer category. The result
    is empty when there are no own rows.
    """
    own_rows = own.select(
        F.col("sku").alias("sku_a"),
        "customer_category",
        "item_category",
        F.col("sku_desc").alias("sku_a_desc"),
        F.col("own_elasticity").alias("own_elasticity_a"),
        F.lit(None).cast("long").alias("sku_b"),
        F.lit(None).cast("string").alias("sku_b_desc"),
        F.lit(None).cast("double").alias("cross_elasticity"),
        F.lit(None).cast("double").alias("p_value"),
        F.lit(None).cast("double").alias("r_squared"),
        F.lit(None).cast("double").alias("own_elasticity_b"),
    )
    own_b = own.select(F.col("sku").alias("sku_b"), "customer_category", F.col("own_elasticity").alias("own_elasticity_b"))
    cross_rows = significant.join(own_b, ["sku_b", "customer_category"], "left").select(
        "sku_a",
        "customer_category",
        "item_category",
        "sku_a_desc",
        F.lit(None).cast("double").alias("own_elasticity_a"),
        "sku_b",
        "sku_b_desc",
        "cross_elasticity",
        "p_value",
        "r_squared",
        "own_elasticity_b",
    )
    stacked = own_rows.unionByName(cross_rows)
    la = latest.select(
        F.col("sku").alias("sku_a"), "customer_category", F.col("latest_price").alias("latest_price_a"), F.col("latest_qty").alias("latest_qty_a")
    )
    lb = latest.select(
        F.col("sku").alias("sku_b"), "customer_category", F.col("latest_price").alias("latest_price_b"), F.col("latest_qty").alias("latest_qty_b")
    )
    out = stacked.join(la, ["sku_a", "customer_category"], "left").join(lb, ["sku_b", "customer_category"], "left")
    out = out.withColumn("own_class", rules.own_elasticity_class(F.col("own_elasticity_a"), legacy_classes)).withColumn(
        "cross_class", rules.cross_elasticity_class(F.col("cross_elasticity"))
    )
    has_own = own.limit(1).select(F.lit(1).alias("_has_own"))
    return out.crossJoin(F.broadcast(has_own)).select(*ELASTICITY_TABLE_COLUMNS)
