"""Price multiplier search, demand projection and price plans.

Demand of SKU a under multipliers m: q_a * (1 + e_a (m_a - 1) + sum_b c_ab (m_b - 1)),
revenue p_a m_a times that. Multipliers lie in [L, U] = [1 + lower, 1 + upper]
and, within an item category, spread by at most the band.

Two searches:

* ``optimize_own_only`` ignores cross effects. Each SKU's best revenue inside an
  anchor band [t, t + d] is a piecewise quadratic in t, so the best anchor of a
  category is found exactly by a sweep over sorted breakpoints: a windowed
  running sum per (scenario, category), O(n log n), with no pairwise work.
* ``optimize_prices`` maximises the full objective, from several starts at once.
  Given all other prices, a SKU's revenue is a quadratic in its own multiplier.
  So a round takes the cross effects as they are, finds the best plan for them
  by the same sweep, and moves towards it as far as the full objective rises.
  A round is one pass over the edges and sums; no task holds a whole category.
  The result is the best plan found; it is not proven globally optimal.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import price_search
from pricelens.session import reliable_checkpoint

log = logging.getLogger(__name__)

ALL_CATEGORIES = "All Categories"
SEARCH_METHOD = "exact sweeps for given cross effects + line search, multi-start"
ANCHOR_RANGES = 64

PLAN_COLUMNS = [
    "sku",
    "sku_desc",
    "item_category",
    "customer_category",
    "original_price",
    "optimized_price",
    "price_change_pct",
    "original_qty",
    "optimized_qty",
    "qty_change_pct",
    "original_revenue",
    "optimized_revenue",
    "revenue_change_pct",
]


# ------------------------------------------------------------------ scenarios


def scenario_bounds(scenarios: DataFrame) -> DataFrame:
    """Scenario table with L, U, d = min(band, U - L) and validity (L <= U)."""
    lo = F.lit(1.0) + F.col("lower_change")
    hi = F.lit(1.0) + F.col("upper_change")
    return scenarios.select(
        "scenario_id",
        "lower_change",
        "upper_change",
        "band",
        lo.alias("L"),
        hi.alias("U"),
        F.least(F.col("band"), hi - lo).alias("d"),
        (F.col("lower_change") <= F.col("upper_change")).alias("valid"),
    )


def with_scenarios(rows: DataFrame, scenarios: DataFrame, max_broadcast_rows: int = 100_000) -> DataFrame:
    """Every row once per scenario.

    Scenario tables are short parameter lists; the row count is checked before
    the table is broadcast, and a larger one falls back to a plain join.
    """
    n = scenarios.count()
    right = F.broadcast(scenarios) if n <= max_broadcast_rows else scenarios
    return rows.crossJoin(right)


# ------------------------------------------------------------------ projection


def _shared(keys: Sequence[str], df: DataFrame) -> list[str]:
    return [k for k in keys if k in df.columns]


def cross_sums(edges: DataFrame, multipliers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per (keys, sku_a): sum over edges of c_ab * (m_b - 1).

    Edges join the multipliers of their B side; when ``keys`` holds the
    scenario, the multiplier table carries one row per scenario and SKU, so
    every edge is expanded once per scenario by an equi-join.
    """
    mb = multipliers.select(*keys, F.col("sku").alias("sku_b"), F.col("m").alias("m_b"))
    joined = edges.select(*_shared(keys, edges), "sku_a", "sku_b", "cross_elasticity").join(mb, [*_shared(keys, edges), "sku_b"])
    return joined.groupBy(*keys, "sku_a").agg(
        F.sum(F.col("cross_elasticity") * (F.col("m_b") - F.lit(1.0))).alias("cross_sum")
    )


def project_demand(baseline: DataFrame, edges: DataFrame, multipliers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Projected quantity and revenue of every planned SKU under given multipliers.

    ``multipliers`` has (keys..., sku, m); ``keys`` may hold a scenario id and,
    for per-category plans, the customer category. Quantity may go negative
    in the projection; ``floored_qty`` and ``demand_clamped`` report the floor.
    """
    keys = list(keys)
    cs = cross_sums(edges, multipliers, keys).withColumnRenamed("sku_a", "sku")
    rows = baseline.drop(*[k for k in keys if k in baseline.columns and k != "customer_category"]).join(
        multipliers.select(*keys, "sku", "m"), [*_shared(keys, baseline), "sku"]
    )
    rows = rows.join(cs, [*keys, "sku"], "left")
    q = F.col("qty") * (
        F.lit(1.0) + F.col("own_elasticity") * (F.col("m") - F.lit(1.0)) + F.coalesce(F.col("cross_sum"), F.lit(0.0))
    )
    return rows.select(
        *keys,
        "sku",
        "item_category",
        "price",
        "qty",
        F.col("m").alias("multiplier"),
        q.alias("projected_qty"),
        F.greatest(q, F.lit(0.0)).alias("floored_qty"),
        (F.col("price") * F.col("m") * q).alias("projected_revenue"),
        (q < 0).alias("demand_clamped"),
    )


def uniform_multipliers(baseline: DataFrame, m: float) -> DataFrame:
    return baseline.select("sku", F.lit(float(m)).alias("m"))


# ------------------------------------------------------------------ rule audit


def check_price_rules(multipliers: DataFrame, scenarios: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Audit multipliers (scenario_id, sku, item_category, m) against bounds and band."""
    b = scenario_bounds(scenarios)
    per_cat = multipliers.join(b, "scenario_id").groupBy("scenario_id", "item_category").agg(
        F.count(F.lit(1)).alias("n_skus"),
        F.min("m").alias("min_m"),
        F.max("m").alias("max_m"),
        F.bool_and((F.col("m") >= F.col("L") - F.lit(tol)) & (F.col("m") <= F.col("U") + F.lit(tol))).alias("in_bounds"),
        F.first("band").alias("band"),
        F.first("valid").alias("valid"),
    )
    spread = F.col("max_m") - F.col("min_m")
    return per_cat.select(
        "scenario_id",
        "item_category",
        "n_skus",
        "min_m",
        "max_m",
        spread.alias("spread"),
        (F.col("in_bounds") & F.col("valid")).alias("within_bounds"),
        (spread <= F.col("band") + F.lit(tol)).alias("within_band"),
        F.col("valid").alias("scenario_valid"),
    )


def stand_in_multipliers(baseline: DataFrame, scenarios: DataFrame) -> DataFrame:
    """A deterministic spread of multipliers across each scenario's range, for audits."""
    frac = F.pmod(F.col("sku"), F.lit(101)).cast("double") / F.lit(100.0)
    m = F.lit(1.0) + F.col("lower_change") + (F.col("upper_change") - F.col("lower_change")) * frac
    return with_scenarios(baseline.select("sku", "item_category"), scenarios).select(
        "scenario_id", "sku", "item_category", m.alias("m")
    )


# ------------------------------------------------------------------ own-only exact search


def _quad(alpha: Column, beta: Column, shift: Column):
    """Coefficients (A, B, C) of g(t + shift) for g(m) = alpha m^2 + beta m."""
    return alpha, F.lit(2.0) * alpha * shift + beta, alpha * shift * shift + beta * shift


def best_in_band(alpha: Column, beta: Column, t: Column, d: Column) -> Column:
    """argmax of alpha m^2 + beta m over m in [t, t + d]."""
    v = F.try_divide(-beta, F.lit(2.0) * alpha)
    g_lo = alpha * t * t + beta * t
    hi = t + d
    g_hi = alpha * hi * hi + beta * hi
    return (
        F.when(alpha < 0, F.least(F.greatest(v, t), hi))
        .when(alpha > 0, F.when(g_lo >= g_hi, t).otherwise(hi))
        .otherwise(F.when(beta > 0, hi).otherwise(t))
    )


def _own_terms(rows: DataFrame) -> DataFrame:
    w = F.col("price") * F.col("qty")
    return rows.withColumn("alpha", w * F.col("own_elasticity")).withColumn(
        "beta", w * (F.lit(1.0) - F.col("own_elasticity"))
    )


def own_only_anchor(rows: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Best anchor t per block for the own-effects objective, exactly.

    ``rows`` carries block_keys, alpha, beta, L, U, d. Returns block_keys,
    t, objective.
    """
    a, b, d = F.col("alpha"), F.col("beta"), F.col("d")
    v = F.try_divide(-b, F.lit(2.0) * a)
    zero = F.lit(0.0)
    lo_A, lo_B, lo_C = _quad(a, b, d)  # g(t + d)
    mid_C = F.try_divide(-b * b, F.lit(4.0) * a)  # g(v)
    neg_inf = F.lit(float("-inf"))

    def ev(t, dA, dB, dC):
        return F.struct(t.alias("t"), dA.alias("dA"), dB.alias("dB"), dC.alias("dC"))

    # Events without effect make the ends of the range candidates too.
    ends = F.array(ev(F.col("L"), zero, zero, zero), ev(F.col("U") - d, zero, zero, zero))
    concave = F.array(
        ev(neg_inf, lo_A, lo_B, lo_C),
        ev(v - d, -lo_A, -lo_B, mid_C - lo_C),
        ev(v, a, b, -mid_C),
    )
    convex = F.array(
        ev(neg_inf, a, b, zero),
        ev(v - d / F.lit(2.0), lo_A - a, lo_B - b, lo_C),
    )
    linear = F.array(ev(neg_inf, zero, b, F.when(b > 0, b * d).otherwise(zero)))
    events = (
        rows.select(
            *block_keys,
            "L",
            "U",
            "d",
            F.explode(F.concat(F.when(a < 0, concave).when(a > 0, convex).otherwise(linear), ends)).alias("e"),
        )
        .select(*block_keys, "L", "U", "d", "e.*")
    )
    top = F.col("U") - F.col("d")
    events = events.where(F.col("t") <= top).withColumn("t", F.greatest(F.col("t"), F.col("L")))
    # Running sums within ranges of the anchor, on top of the sums of the ranges before.
    share = F.coalesce(F.try_divide(F.col("t") - F.col("L"), top - F.col("L")), zero)
    points = events.withColumn("part", F.floor(share * ANCHOR_RANGES).cast("int")).repartition(*block_keys, "part")
    parts = points.groupBy(*block_keys, "part").agg(F.min("t").alias("part_t"), *(F.sum(f"d{c}").alias(f"part_{c}") for c in "ABC"))
    in_order = Window.partitionBy(*block_keys).orderBy("part")
    before = {f"before_{c}": F.sum(f"part_{c}").over(in_order) - F.col(f"part_{c}") for c in "ABC"}
    parts = parts.withColumns({**before, "next_part_t": F.lead("part_t").over(in_order)}).drop("part_t", "part_A", "part_B", "part_C")
    within = Window.partitionBy(*block_keys, "part").orderBy("t")
    with_equals = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = points.withColumns({**{f"run_{c}": F.sum(f"d{c}").over(with_equals) for c in "ABC"}, "next_t": F.lead("t").over(within)})
    seg = sums.join(parts, [*block_keys, "part"]).select(
        *block_keys,
        "t",
        *((F.col(f"before_{c}") + F.col(f"run_{c}")).alias(c) for c in "ABC"),
        F.coalesce("next_t", "next_part_t").alias("t_next"),
    )
    vert = F.try_divide(-F.col("B"), F.lit(2.0) * F.col("A"))
    inside = (F.col("A") < 0) & F.col("t_next").isNotNull() & (vert > F.col("t")) & (vert < F.col("t_next"))
    cands = seg.select(
        *block_keys,
        "A",
        "B",
        "C",
        F.explode(F.when(inside, F.array(F.col("t"), vert)).otherwise(F.array(F.col("t")))).alias("tc"),
    )
    value = F.col("A") * F.col("tc") * F.col("tc") + F.col("B") * F.col("tc") + F.col("C")
    return cands.groupBy(*block_keys).agg(
        F.max_by(F.col("tc"), F.struct(value, -F.col("tc"))).alias("t"),
        F.max(value).alias("objective"),
    )


def optimize_own_only(baseline: DataFrame, scenarios: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact best multipliers per (scenario, keys, item category) without cross effects.

    Returns scenario_id, keys, sku, item_category, m, revenue (unfloored),
    category_revenue.
    """
    keys = list(keys)
    b = scenario_bounds(scenarios).where(F.col("valid"))
    rows = _own_terms(with_scenarios(baseline, b))
    block = ["scenario_id", *keys, "item_category"]
    anchors = own_only_anchor(rows, block)
    picked = rows.join(anchors.select(*block, "t"), block)
    m = best_in_band(F.col("alpha"), F.col("beta"), F.col("t"), F.col("d"))
    m = F.least(F.greatest(m, F.col("L")), F.col("U"))
    out = picked.select(
        "scenario_id", *keys, "sku", "item_category", m.alias("m"), "alpha", "beta"
    ).withColumn("revenue", F.col("alpha") * F.col("m") * F.col("m") + F.col("beta") * F.col("m"))
    totals = out.groupBy(*block).agg(F.sum("revenue").alias("category_revenue"))
    return out.join(totals, block).select("scenario_id", *keys, "sku", "item_category", "m", "revenue", "category_revenue")


# ------------------------------------------------------------------ full search


def category_blocks(baseline: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Block id per (keys, item_category): categories linked by a cross edge share a block.

    Connected components by repeated min-label propagation over the category
    link table, whose size is bounded by the square of the number of item
    categories, not by the data.
    """
    keys = list(keys)
    cats = baseline.select(*keys, "sku", "item_category")
    ca = cats.select(*keys, F.col("sku").alias("sku_a"), F.col("item_category").alias("cat_a"))
    cb = cats.select(*keys, F.col("sku").alias("sku_b"), F.col("item_category").alias("cat_b"))
    links = (
        edges.join(ca, [*keys, "sku_a"]).join(cb, [*keys, "sku_b"]).where(F.col("cat_a") != F.col("cat_b"))
        .select(*keys, "cat_a", "cat_b").distinct()
    )
    links = links.unionByName(links.select(*keys, F.col("cat_b").alias("cat_a"), F.col("cat_a").alias("cat_b")))
    labels = cats.select(*keys, F.col("item_category").alias("cat")).distinct().withColumn("block", F.col("cat"))
    changed = True
    while changed:
        nb = links.join(labels.select(*keys, F.col("cat").alias("cat_b"), F.col("block").alias("nb_block")), [*keys, "cat_b"])
        nb = nb.groupBy(*keys, F.col("cat_a").alias("cat")).agg(F.min("nb_block").alias("nb_block"))
        new = labels.join(nb, [*keys, "cat"], "left").select(*keys, "cat", F.least("block", "nb_block").alias("block"), (F.col("nb_block") < F.col("block")).alias("moved"))
        new = reliable_checkpoint(new)
        changed, labels = not new.where("moved").isEmpty(), new.drop("moved")
    return labels.select(*keys, F.col("cat").alias("item_category"), "block")


def start_multipliers(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where the search begins, by class of category, scenario and start.

    Today's prices, even levels, and every mix of lowest and highest prices over four classes of categories.
    """
    even = [np.clip(1.0, low, high), low, *(low + (high - low) * share for share in (0.25, 0.5, 0.75))]
    return np.array([np.transpose([*even, *(high if mix >> kind & 1 else low for mix in range(1, 16))]) for kind in range(4)])


def optimize_prices(baseline: DataFrame, edges: DataFrame, scenarios: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Multipliers maximising the full projected revenue per scenario (and keys).

    Returns scenario_id, keys, block_key, sku, m, objective (the unfloored
    revenue of the block of linked item categories) and n_starts.

    A SKU with own terms ``alpha`` and ``beta`` and ``pull``, the sum of all
    cross effects on it, adds alpha m^2 + beta m + pull m / 2 to the objective.
    Pulls are linear in the multipliers, so those of a step follow from its end.
    A start is done when a step gains less than a billionth. The scenarios and
    the item categories with their blocks, both short lists, are held by the caller.
    """
    keys, spark = list(keys), baseline.sparkSession
    valid = scenario_bounds(scenarios).where(F.col("valid")).orderBy("scenario_id").collect()
    blocks = sorted(category_blocks(baseline, edges, keys).dropna().collect())
    fields = [T.StructField("scenario_id", T.StringType()), *(baseline.schema[k] for k in keys), T.StructField("block_key", T.StringType()), baseline.schema["sku"]]
    schema = T.StructType([*fields, *(T.StructField(c, T.DoubleType()) for c in ("m", "objective")), T.StructField("n_starts", T.IntegerType())])
    if not valid or not blocks:
        return spark.createDataFrame([], schema)

    members: dict[tuple, list[tuple]] = {}
    for *category, block in blocks:
        members.setdefault((*category[:-1], block), []).append(tuple(category))
    block_keys = ["\u0001".join(block) for block in members]
    codes = {category: (block, place % 4) for block, within in enumerate(members.values()) for place, category in enumerate(within)}
    category_code = {category: code for code, category in enumerate(codes)}

    low, high, band = (np.array([row[c] for row in valid], float) for c in ("L", "U", "d"))
    starts = start_multipliers(low, high)
    n_starts = starts.shape[2]
    searches = price_search.Searches(*(np.repeat(x, n_starts) for x in (low, high, band)))
    starts = starts.reshape(len(starts), -1)

    skus = baseline.count()
    n = max(1, min(spark.sparkContext.defaultParallelism, skus // price_search.CHUNK_SKUS), skus * starts.shape[1] // price_search.CHUNK_CELLS)
    chunk = F.pmod(F.xxhash64(*keys, "sku"), F.lit(n)).cast("int")
    in_chunk = Window.partitionBy("chunk").orderBy(*keys, "sku")
    planned = _own_terms(baseline.dropna(subset=[*keys, "sku", "item_category"])).withColumn("chunk", chunk)
    planned = reliable_checkpoint(planned.select("chunk", (F.row_number().over(in_chunk) - 1).alias("row"), *keys, "item_category", "sku", "alpha", "beta", (F.col("price") * F.col("qty")).alias("worth")))
    sides = [planned.select(*keys, *(F.col(c).alias(f"{c}_{x}") for c in ("sku", "chunk", "row", "worth"))) for x in "ab"]
    linked = edges.select(*keys, "sku_a", "sku_b", "cross_elasticity").join(sides[0], [*keys, "sku_a"]).join(sides[1], [*keys, "sku_b"])
    linked = linked.withColumn("effect", F.col("worth_a") * F.col("cross_elasticity")).where(F.col("effect").isNotNull())
    links = linked.select("chunk_a", "row_a", "chunk_b", "row_b", "effect", F.col("effect").alias("today"))
    links = reliable_checkpoint(links.unionAll(linked.select("chunk_b", "row_b", "chunk_a", "row_a", "effect", F.lit(0.0))))

    def sku_entry(row: Row) -> tuple[int, tuple]:
        category = (*(row[k] for k in keys), row.item_category)
        block, kind = codes[category]
        return row.chunk, (row.row, (*category[:-1], block_keys[block], row.sku), category_code[category], block, kind, row.alpha, row.beta)

    together = planned.rdd.map(sku_entry).cogroup(links.rdd.map(lambda x: (x[0], tuple(x[1:]))), n)
    chunks = together.mapPartitions(lambda groups: [price_search.chunk_of(*(list(side) for side in next(groups, (0, ((), ())))[1]), starts)])
    found, objective = price_search.search_rounds(chunks, searches, len(codes), len(members))
    objective = objective.reshape(len(members), len(valid), n_starts)
    best, names = objective.argmax(axis=2), [row.scenario_id for row in valid]

    def chosen(chunk: price_search.Chunk) -> Iterator[tuple]:
        for label, block, m in zip(chunk.labels, chunk.block, chunk.m.reshape(len(chunk.m), len(names), n_starts)):
            for scenario, name in enumerate(names):
                start = best[block, scenario]
                yield name, *label, float(m[scenario, start]), float(objective[block, scenario, start]), n_starts

    return spark.createDataFrame(found.flatMap(chosen), schema, verifySchema=False)


# ------------------------------------------------------------------ plans


def price_plan(baseline: DataFrame, edges: DataFrame, chosen: DataFrame, by_customer_category: bool = False) -> DataFrame:
    """Report per SKU: old and new price, floored quantity and revenue, percent changes.

    ``chosen`` has (scenario_id?, customer_category if per category, sku, m).
    Pooled plans are labelled 'All Categories'.
    """
    keys = [k for k in ["scenario_id"] if k in chosen.columns]
    if by_customer_category:
        keys.append("customer_category")
    proj = project_demand(baseline, edges, chosen.select(*keys, "sku", "m"), keys)
    desc = baseline.select(*_shared(keys, baseline), "sku", "sku_desc")
    rows = proj.join(desc, [*_shared(keys, baseline), "sku"])
    new_price = F.col("price") * F.col("multiplier")
    old_rev = F.col("price") * F.col("qty")
    new_rev = new_price * F.col("floored_qty")

    def pct(new: Column, old: Column, zero_when_nonpositive: bool) -> Column:
        ratio = F.lit(100.0) * F.try_divide(new - old, old)
        if zero_when_nonpositive:
            return F.when(old <= 0, F.lit(0.0)).otherwise(ratio)
        return ratio

    category = F.col("customer_category") if by_customer_category else F.lit(ALL_CATEGORIES)
    return rows.select(
        *[k for k in keys if k != "customer_category"],
        "sku",
        "sku_desc",
        "item_category",
        category.alias("customer_category"),
        F.col("price").alias("original_price"),
        new_price.alias("optimized_price"),
        pct(new_price, F.col("price"), False).alias("price_change_pct"),
        F.col("qty").alias("original_qty"),
        F.col("floored_qty").alias("optimized_qty"),
        pct(F.col("floored_qty"), F.col("qty"), True).alias("qty_change_pct"),
        old_rev.alias("original_revenue"),
        new_rev.alias("optimized_revenue"),
        pct(new_rev, old_rev, True).alias("revenue_change_pct"),
    )


def log_search(chosen: DataFrame) -> None:
    """Log the search method and the objective reached per scenario."""
    per_block = chosen.groupBy("scenario_id", "block_key").agg(F.first("objective").alias("objective"))
    per_scenario = per_block.groupBy("scenario_id").agg(F.sum("objective").alias("objective"))
    for row in per_scenario.collect():
        log.info("price search %s: scenario %s reached objective %.6f", SEARCH_METHOD, row["scenario_id"], row["objective"])


def log_rejected_scenarios(scenarios: DataFrame) -> list[str]:
    """Log and return scenarios whose lower bound is above the upper bound."""
    bad = [r["scenario_id"] for r in scenarios.where(F.col("lower_change") > F.col("upper_change")).select("scenario_id").collect()]
    for sid in bad:
        log.warning("scenario %s rejected: lower_change is above upper_change", sid)
    return bad


def search_report(chosen: DataFrame) -> DataFrame:
    """One row per (scenario, block): SKUs, starts tried, method and the unfloored objective reached."""
    return chosen.groupBy("scenario_id", "block_key").agg(
        F.count(F.lit(1)).alias("n_skus"),
        F.first("n_starts").cast("int").alias("n_starts"),
        F.first("objective").alias("objective"),
    ).select(
        "scenario_id",
        F.regexp_replace(F.col("block_key"), "\u0001", " / ").alias("block"),
        "n_skus",
        "n_starts",
        F.lit(SEARCH_METHOD).alias("method"),
        "objective",
    )
