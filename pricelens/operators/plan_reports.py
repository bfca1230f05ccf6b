"""Report tables over price plans: totals, movers, rankings and scenario comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.ordering import with_global_index
from pricelens.operators.pricing import cross_sums
from pricelens.operators.reports import histogram

STRESS_FACTORS = (0.5, 0.75, 1.0, 1.25, 1.5)


def _pct(new: Column, old: Column) -> Column:
    return F.when(old <= 0, F.lit(0.0)).otherwise(F.lit(100.0) * (new - old) / old)


def revenue_impact(plan: DataFrame) -> DataFrame:
    totals = plan.agg(
        F.sum("original_revenue").alias("original_revenue"),
        F.sum("optimized_revenue").alias("optimized_revenue"),
        F.count(F.lit(1)).alias("n_skus"),
    )
    return totals.select(
        "original_revenue",
        "optimized_revenue",
        (F.col("optimized_revenue") - F.col("original_revenue")).alias("revenue_difference"),
        _pct(F.col("optimized_revenue"), F.col("original_revenue")).alias("revenue_change_pct"),
        F.col("n_skus").cast("long").alias("n_skus"),
    )


def revenue_by_category(plan: DataFrame) -> DataFrame:
    totals = plan.groupBy("customer_category").agg(
        F.sum("original_revenue").alias("original_revenue"), F.sum("optimized_revenue").alias("optimized_revenue")
    )
    return totals.select(
        "customer_category",
        "original_revenue",
        "optimized_revenue",
        _pct(F.col("optimized_revenue"), F.col("original_revenue")).alias("revenue_change_pct"),
    )


MOVER_COLUMNS = ["sku", "sku_desc", "price_change_pct", "revenue_change_pct", "original_revenue", "optimized_revenue"]


def top_bottom_movers(plan: DataFrame, k: int = 20) -> DataFrame:
    """The k SKUs with the largest and the k with the smallest revenue change.

    Each side is a distributed top-k (no full sort); with at most 2k plan rows
    every row is returned as 'all'.
    """
    n = plan.count()
    rows = plan.select(*MOVER_COLUMNS)
    if n <= 2 * k:
        return rows.select(F.lit("all").alias("grp"), *MOVER_COLUMNS)
    top = rows.orderBy(F.col("revenue_change_pct").desc_nulls_last(), F.col("sku").asc()).limit(k)
    bottom = rows.orderBy(F.col("revenue_change_pct").asc_nulls_first(), F.col("sku").desc()).limit(k)
    return top.select(F.lit("top").alias("grp"), *MOVER_COLUMNS).unionByName(
        bottom.select(F.lit("bottom").alias("grp"), *MOVER_COLUMNS)
    )


def revenue_ranking(plan: DataFrame, limit: int | None = None) -> DataFrame:
    """Plan rows ranked by signed revenue change (ties by SKU), optionally cut to ``limit``."""
    keyed = plan.select(
        (-F.coalesce(F.col("revenue_change_pct"), F.lit(float("-inf")))).alias("_k"),
        "sku",
        "sku_desc",
        "original_revenue",
        "optimized_revenue",
        "revenue_change_pct",
    )
    ranked = with_global_index(keyed, ["_k", "sku"], "_idx").select(
        (F.col("_idx") + 1).cast("int").alias("rank"),
        "sku",
        "sku_desc",
        "original_revenue",
        "optimized_revenue",
        "revenue_change_pct",
    )
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked


def price_change_impact(plan: DataFrame, label_chars: int = 10, max_point: float = 300.0) -> DataFrame:
    """Price change against revenue change per SKU, with point size and short label."""
    top = plan.agg(F.max("original_revenue")).scalar()
    desc = F.col("sku_desc")
    label = (
        F.when(desc.isNull(), F.lit(""))
        .when(F.char_length(desc) > label_chars, F.concat(F.substring(desc, 1, label_chars), F.lit("...")))
        .otherwise(desc)
    )
    return plan.select(
        "sku",
        "price_change_pct",
        "revenue_change_pct",
        (F.try_divide(F.col("original_revenue"), top) * F.lit(max_point)).alias("point_size"),
        label.alias("label"),
    )


def price_change_histogram(plan: DataFrame, bins: int = 20) -> DataFrame:
    return histogram(plan, "price_change_pct", "price_change_pct", bins)


def compare_scenarios(sweep: DataFrame, baseline_id: str = "baseline") -> DataFrame:
    """Each scenario's changes beside the baseline scenario's, SKU by SKU."""
    totals = sweep.groupBy("scenario_id").agg(F.sum("optimized_revenue").alias("total"))
    base_total = sweep.where(F.col("scenario_id") == baseline_id).agg(F.sum("optimized_revenue")).scalar()
    base = sweep.where(F.col("scenario_id") == baseline_id).select(
        "sku",
        F.col("price_change_pct").alias("base_price_change_pct"),
        F.col("revenue_change_pct").alias("base_revenue_change_pct"),
    )
    others = sweep.where(F.col("scenario_id") != baseline_id).select(
        "scenario_id",
        "sku",
        F.col("price_change_pct").alias("scen_price_change_pct"),
        F.col("revenue_change_pct").alias("scen_revenue_change_pct"),
    )
    return (
        others.join(base, "sku")
        .join(totals, "scenario_id")
        .select(
            "scenario_id",
            "sku",
            "base_price_change_pct",
            "scen_price_change_pct",
            "base_revenue_change_pct",
            "scen_revenue_change_pct",
            (F.col("total") - base_total).alias("revenue_difference"),
        )
    )


def scenario_revenue_summary(scenarios: DataFrame, sweep: DataFrame, baseline_id: str = "baseline") -> DataFrame:
    """One line per scenario: bounds, validity, SKUs planned, revenue totals and gain over baseline."""
    totals = sweep.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("n_skus"),
        F.sum("original_revenue").alias("original_revenue"),
        F.sum("optimized_revenue").alias("optimized_revenue"),
    )
    base_opt = sweep.where(F.col("scenario_id") == baseline_id).agg(F.sum("optimized_revenue")).scalar()
    valid = F.col("lower_change") <= F.col("upper_change")
    joined = scenarios.join(totals, "scenario_id", "left")
    return joined.select(
        "scenario_id",
        "lower_change",
        "upper_change",
        "band",
        valid.alias("valid"),
        F.when(valid, F.coalesce(F.col("n_skus"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_skus"),
        F.when(valid, F.col("original_revenue")).alias("original_revenue"),
        F.when(valid, F.col("optimized_revenue")).alias("optimized_revenue"),
        F.when(valid, _pct(F.col("optimized_revenue"), F.col("original_revenue"))).alias("revenue_change_pct"),
        F.when(valid, F.col("optimized_revenue") - base_opt).alias("vs_baseline"),
    )


def stress_test(baseline: DataFrame, edges: DataFrame, chosen: DataFrame, factors: Sequence[float] = STRESS_FACTORS) -> DataFrame:
    """Revenue of chosen prices under weaker and stronger reactions, a row for each pair of factors.

    ``own_factor`` scales every own elasticity and ``cross_factor`` every cross
    elasticity; prices stay as chosen, and no quantity falls below zero.
    ``n_unsold`` counts the SKUs that would. Quantities are linear in both
    factors, so the cross effects are summed once for all pairs.
    """
    multipliers = chosen.select("sku", "m")
    cross = cross_sums(edges, multipliers, []).withColumnRenamed("sku_a", "sku")
    skus = baseline.join(multipliers, "sku").join(cross, "sku", "left").fillna(0.0, ["cross_sum"])
    pairs = F.array(*(F.struct(F.lit(own).alias("own_factor"), F.lit(other).alias("cross_factor")) for own in factors for other in factors))
    cases = skus.select("price", "qty", "m", "own_elasticity", "cross_sum", F.explode(pairs).alias("case")).select("*", "case.*")
    reaction = F.col("own_factor") * F.col("own_elasticity") * (F.col("m") - 1) + F.col("cross_factor") * F.col("cross_sum")
    qty = F.col("qty") * (F.lit(1.0) + reaction)
    totals = cases.groupBy("own_factor", "cross_factor").agg(
        F.count(F.lit(1)).alias("n_skus"),
        F.sum(F.col("price") * F.col("qty")).alias("original_revenue"),
        F.sum(F.col("price") * F.col("m") * F.greatest(qty, F.lit(0.0))).alias("projected_revenue"),
        F.count_if(qty < 0).alias("n_unsold"),
    )
    change = _pct(F.col("projected_revenue"), F.col("original_revenue")).alias("revenue_change_pct")
    return totals.select("own_factor", "cross_factor", "n_skus", "original_revenue", "projected_revenue", change, "n_unsold")
