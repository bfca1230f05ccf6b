"""Operators over the elasticity file that the price optimiser reads.

The file holds own rows (``sku_b`` null) and directed cross rows. Later rows
(larger ``line_no``) are re-estimates. The planning baseline keeps, per SKU,
the earliest usable own row; edges keep, per directed pair, the latest row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import rules
from pricelens.operators.reports import histogram

UNKNOWN = rules.UNKNOWN_LABEL


def own_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("sku_b").isNull())


def cross_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("sku_b").isNotNull())


def split_elasticities(feed: DataFrame) -> DataFrame:
    """Tag every row of the file as an own or a cross row."""
    return feed.select(
        "line_no",
        "sku_a",
        "sku_b",
        "customer_category",
        F.when(F.col("sku_b").isNull(), F.lit("own")).otherwise(F.lit("cross")).alias("kind"),
    )


def own_elasticity_classes(feed: DataFrame, legacy: bool = False) -> DataFrame:
    return feed.select(
        "line_no", "own_elasticity_a", rules.own_elasticity_class(F.col("own_elasticity_a"), legacy).alias("own_class")
    )


def cross_elasticity_classes(feed: DataFrame) -> DataFrame:
    return feed.select(
        "line_no", "cross_elasticity", rules.cross_elasticity_class(F.col("cross_elasticity")).alias("cross_class")
    )


def elasticity_histogram(feed: DataFrame, bins: int = 20) -> DataFrame:
    own = histogram(own_rows(feed), "own_elasticity_a", "own", bins)
    cross = histogram(cross_rows(feed), "cross_elasticity", "cross", bins)
    return own.unionByName(cross)


def elasticity_density(feed: DataFrame, points: int = 200, all_label: str = "ALL") -> DataFrame:
    """Gaussian kernel density of own elasticities, overall and per item category.

    Bandwidth is Scott's rule, s * n^(-1/5). Each value meets only the fixed
    grid of its groups (``points`` rows per group), so the work is linear in
    the number of values.
    """
    vals = own_rows(feed).where(F.col("own_elasticity_a").isNotNull())
    tagged = vals.select(
        F.explode(
            F.array(
                F.lit(all_label),
                F.col("item_category"),
            )
        ).alias("grp"),
        F.col("own_elasticity_a").alias("v"),
    ).where(F.col("grp").isNotNull())
    stats = (
        tagged.groupBy("grp")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("v").alias("s"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
        )
        .where((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    )
    start = F.col("lo") - F.lit(3.0) * F.col("h")
    stop = F.col("hi") + F.lit(3.0) * F.col("h")
    grid = stats.select(
        "grp", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"), start.alias("a"), stop.alias("b")
    ).select(
        "grp",
        "n",
        "h",
        F.col("point_index").cast("int").alias("point_index"),
        (F.col("a") + (F.col("b") - F.col("a")) * F.col("point_index") / F.lit(float(points - 1))).alias("x"),
    )
    # The grid has ``points`` rows per group and a handful of groups.
    kernel = F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / F.lit(2.0))
    return (
        tagged.join(F.broadcast(grid), "grp")
        .groupBy("grp", "point_index", "x", "n", "h")
        .agg(F.sum(kernel).alias("ksum"))
        .select(
            "grp",
            "point_index",
            "x",
            (F.col("ksum") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
        )
    )


def cross_elasticity_matrix(feed: DataFrame, limit: int = 15) -> DataFrame:
    """Mean cross elasticity per (A description, B description) for a heatmap.

    When either axis has more than ``limit`` descriptions, both axes keep only
    the ``limit`` A descriptions with the largest mean absolute effect.
    """
    rows = cross_rows(feed).where(
        F.col("cross_elasticity").isNotNull() & F.col("sku_a_desc").isNotNull() & F.col("sku_b_desc").isNotNull()
    )
    cells = rows.groupBy(F.col("sku_a_desc").alias("a_desc"), F.col("sku_b_desc").alias("b_desc")).agg(
        F.avg("cross_elasticity").alias("mean_cross")
    )
    strength = rows.groupBy(F.col("sku_a_desc").alias("desc")).agg(F.avg(F.abs("cross_elasticity")).alias("strength"))
    top = strength.orderBy(F.col("strength").desc(), F.col("desc").asc()).limit(limit).select("desc")
    too_many = (
        (rows.agg(F.count_distinct("sku_a_desc")).scalar() > F.lit(limit))
        | (rows.agg(F.count_distinct("sku_b_desc")).scalar() > F.lit(limit))
    )
    ta = top.select(F.col("desc").alias("a_desc"), F.lit(True).alias("a_top"))
    tb = top.select(F.col("desc").alias("b_desc"), F.lit(True).alias("b_top"))
    # ``top`` holds at most ``limit`` rows.
    marked = cells.join(F.broadcast(ta), "a_desc", "left").join(F.broadcast(tb), "b_desc", "left")
    keep = (~too_many) | (F.coalesce(F.col("a_top"), F.lit(False)) & F.coalesce(F.col("b_top"), F.lit(False)))
    return marked.where(keep).select("a_desc", "b_desc", "mean_cross")


def _usable_own(feed: DataFrame) -> DataFrame:
    return own_rows(feed).where(
        F.col("sku_a").isNotNull()
        & F.col("own_elasticity_a").isNotNull()
        & F.col("latest_price_a").isNotNull()
        & F.col("latest_qty_a").isNotNull()
    )


AUDIT_PROBLEMS = [
    "own_missing_value",
    "zero_price",
    "missing_item_category",
    "repeated_own",
    "repeated_edge",
    "edge_without_own",
]


def elasticity_feed_audit(feed: DataFrame) -> DataFrame:
    """Rows per problem that makes a file row unusable or superseded for planning."""
    is_own = F.col("sku_b").isNull()
    own_missing = is_own & (
        F.col("own_elasticity_a").isNull() | F.col("latest_price_a").isNull() | F.col("latest_qty_a").isNull()
    )
    first_own = own_rows(feed).groupBy("sku_a", "customer_category").agg(F.min("line_no").alias("_first_own"))
    last_edge = cross_rows(feed).groupBy("sku_a", "sku_b", "customer_category").agg(F.max("line_no").alias("_last_edge"))
    usable = _usable_own(feed).select("sku_a").distinct()
    ua = usable.select(F.col("sku_a"), F.lit(True).alias("_a_ok"))
    ub = usable.select(F.col("sku_a").alias("sku_b"), F.lit(True).alias("_b_ok"))
    tagged = (
        feed.join(first_own, ["sku_a", "customer_category"], "left")
        .join(last_edge, ["sku_a", "sku_b", "customer_category"], "left")
        .join(ua, "sku_a", "left")
        .join(ub, "sku_b", "left")
    )
    flags = {
        "own_missing_value": own_missing,
        "zero_price": is_own & (F.col("latest_price_a") == 0),
        "missing_item_category": F.col("item_category").isNull(),
        "repeated_own": is_own & (F.col("line_no") != F.col("_first_own")),
        "repeated_edge": (~is_own) & (F.col("line_no") != F.col("_last_edge")),
        "edge_without_own": (~is_own) & (F.col("_a_ok").isNull() | F.col("_b_ok").isNull()),
    }
    counts = tagged.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in flags.items()])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("problem"), F.col(name).cast("long").alias("rows")) for name in AUDIT_PROBLEMS])
        ).alias("x")
    ).select("x.problem", "x.rows")


def sku_baseline(feed: DataFrame, by_customer_category: bool = False) -> DataFrame:
    """One planning baseline per SKU: the usable own row with the smallest line_no.

    Customer categories are pooled unless ``by_customer_category``.
    """
    keys = ["customer_category", "sku_a"] if by_customer_category else ["sku_a"]
    first = F.min(
        F.struct(
            F.col("line_no").alias("line_no"),
            F.col("inventory_desc").alias("sku_desc"),
            F.col("item_category").alias("item_category"),
            F.col("customer_category").alias("cc"),
            F.col("latest_price_a").alias("price"),
            F.col("latest_qty_a").alias("qty"),
            F.col("own_elasticity_a").alias("own_elasticity"),
        )
    ).alias("r")
    picked = _usable_own(feed).groupBy(*keys).agg(first)
    return picked.select(
        F.col("sku_a").alias("sku"),
        F.col("r.sku_desc").alias("sku_desc"),
        F.coalesce(F.col("r.item_category"), F.lit(UNKNOWN)).alias("item_category"),
        F.col("r.cc").alias("customer_category"),
        F.col("r.price").alias("price"),
        F.col("r.qty").alias("qty"),
        F.col("r.own_elasticity").alias("own_elasticity"),
        F.col("r.line_no").alias("line_no"),
    )


def cross_effect_edges(feed: DataFrame, baseline: DataFrame, by_customer_category: bool = False) -> DataFrame:
    """Directed edges between planned SKUs; the latest row per pair wins."""
    keys = ["customer_category"] if by_customer_category else []
    planned = baseline.select(*keys, "sku")
    rows = (
        cross_rows(feed)
        .where(F.col("cross_elasticity").isNotNull() & (F.col("sku_a") != F.col("sku_b")))
        .join(planned.withColumnRenamed("sku", "sku_a"), [*keys, "sku_a"], "left_semi")
        .join(planned.withColumnRenamed("sku", "sku_b"), [*keys, "sku_b"], "left_semi")
    )
    last = F.max(
        F.struct(
            F.col("line_no").alias("line_no"),
            F.col("cross_elasticity").alias("cross_elasticity"),
            F.col("customer_category").alias("cc"),
        )
    ).alias("r")
    group = [*keys, "sku_a", "sku_b"]
    out = rows.groupBy(*group).agg(last)
    cols = [
        "sku_a",
        "sku_b",
        F.col("r.cross_elasticity").alias("cross_elasticity"),
        F.col("r.cc").alias("customer_category"),
        F.col("r.line_no").alias("line_no"),
    ]
    return out.select(*cols)


def select_products(feed: DataFrame, item_categories: Sequence[str] = ("Raw", "RTC"), skus: Sequence[int] | None = None) -> DataFrame:
    """Distinct products with fallback labels, filtered by item category and SKU."""
    rows = feed.select(
        F.col("sku_a").alias("sku"),
        F.coalesce(F.col("sku_a_desc"), F.col("inventory_desc"), F.lit(UNKNOWN)).alias("description"),
        F.coalesce(F.col("item_category"), F.lit(UNKNOWN)).alias("item_category"),
    ).where(F.col("item_category").isin(list(item_categories)))
    if skus is not None:
        rows = rows.where(F.col("sku").isin(list(skus)))
    return rows.distinct().select(
        "sku", "description", "item_category", F.concat(F.col("sku").cast("string"), F.lit(" - "), F.col("description")).alias("label")
    )
