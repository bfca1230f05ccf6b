"""Price search, projection and plan rules.

Baselines and edges here are small made-up tables, except the golden plan,
which restates the documented input and result of one published run.
"""

import itertools

import numpy as np
import pytest

from pricelens.operators import pricing

BASE_SCHEMA = "sku long, sku_desc string, item_category string, customer_category string, price double, qty double, own_elasticity double, line_no long"
EDGE_SCHEMA = "sku_a long, sku_b long, cross_elasticity double, customer_category string, line_no long"
SCEN_SCHEMA = "scenario_id string, lower_change double, upper_change double, band double"


def baseline(spark, rows):
    return spark.createDataFrame(
        [(s, f"d{s}", cat, "SUPERMARKET", p, q, e, i) for i, (s, cat, p, q, e) in enumerate(rows)], BASE_SCHEMA
    )


def edges(spark, rows):
    return spark.createDataFrame([(a, b, c, "SUPERMARKET", i) for i, (a, b, c) in enumerate(rows)], EDGE_SCHEMA)


def scenarios(spark, rows):
    return spark.createDataFrame(rows, SCEN_SCHEMA)


def objective(w, e, m, edge_list, index):
    total = float((w * m * (1 + e * (m - 1))).sum())
    for a, b, c in edge_list:
        total += w[index[a]] * m[index[a]] * c * (m[index[b]] - 1)
    return total


@pytest.mark.parametrize("e, expected", [(-0.5, 1.5), (-2.0, 0.75), (1.0, 3.0)])
def test_single_sku_optimum(spark, e, expected):
    base = baseline(spark, [(1, "Raw", 10.0, 100.0, e)])
    scen = scenarios(spark, [("baseline", -0.5, 2.0, 0.05)])
    own = pricing.optimize_own_only(base, scen).first()
    assert own["m"] == pytest.approx(expected, abs=1e-12)
    full = pricing.optimize_prices(base, edges(spark, []), scen).first()
    assert full["m"] == pytest.approx(expected, abs=1e-9)


def brute_own_only(w, e, L, U, d, steps=20001):
    best = -np.inf
    for t in np.linspace(L, U - d, steps):
        m = np.linspace(t, t + d, 201)[None, :]
        vals = (w[:, None] * m * (1 + e[:, None] * (m - 1))).max(axis=1)
        best = max(best, float(vals.sum()))
    return best


def test_own_only_search_is_exact_against_a_fine_grid(spark):
    rng = np.random.default_rng(4)
    for trial in range(4):
        n = 5
        e = rng.uniform(-3, 2, size=n)
        p = rng.uniform(1, 20, size=n)
        q = rng.uniform(1, 500, size=n)
        rows = [(i + 1, "Raw", float(p[i]), float(q[i]), float(e[i])) for i in range(n)]
        base = baseline(spark, rows)
        scen = scenarios(spark, [("s", -0.5, 2.0, 0.05)])
        out = pricing.optimize_own_only(base, scen).collect()
        ms = np.array([r["m"] for r in sorted(out, key=lambda r: r["sku"])])
        assert ms.max() - ms.min() <= 0.05 + 1e-12 and ms.min() >= 0.5 - 1e-12 and ms.max() <= 3.0 + 1e-12
        got = out[0]["category_revenue"]
        w = p * q
        assert got == pytest.approx(objective(w, e, ms, [], {}), rel=1e-12)
        brute = brute_own_only(w, e, 0.5, 3.0, 0.05)
        assert got >= brute - 1e-9 * abs(brute)
        assert got <= brute + 1e-4 * abs(brute)


def brute_full(w, e, edge_list, L, U, d, t_steps=400, s_steps=11):
    n = len(w)
    index = {i + 1: i for i in range(n)}
    grid = np.array(list(itertools.product(np.linspace(0, 1, s_steps), repeat=n)))
    best = -np.inf
    for t in np.linspace(L, U - d, t_steps):
        m = t + d * grid
        own = (w * m * (1 + e * (m - 1))).sum(axis=1)
        cross = np.zeros(len(m))
        for a, b, c in edge_list:
            cross += w[index[a]] * m[:, index[a]] * c * (m[:, index[b]] - 1)
        best = max(best, float((own + cross).max()))
    return best


def test_full_search_beats_brute_force_on_small_blocks(spark):
    rng = np.random.default_rng(9)
    for trial in range(3):
        n = 4
        e = rng.uniform(-4, 3, size=n)
        p = rng.uniform(1, 20, size=n)
        q = rng.uniform(1, 500, size=n)
        edge_list = [(a, b, float(rng.uniform(-10, 10))) for a in range(1, n + 1) for b in range(1, n + 1) if a != b and rng.random() < 0.6]
        base = baseline(spark, [(i + 1, "Raw", float(p[i]), float(q[i]), float(e[i])) for i in range(n)])
        scen = scenarios(spark, [("s", -0.5, 2.0, 0.05)])
        out = sorted(pricing.optimize_prices(base, edges(spark, edge_list), scen).collect(), key=lambda r: r["sku"])
        ms = np.array([r["m"] for r in out])
        assert ms.max() - ms.min() <= 0.05 + 1e-9 and ms.min() >= 0.5 - 1e-9 and ms.max() <= 3.0 + 1e-9
        w = p * q
        got = objective(w, e, ms, edge_list, {i + 1: i for i in range(n)})
        assert out[0]["objective"] == pytest.approx(got, rel=1e-9)
        brute = brute_full(w, e, edge_list, 0.5, 3.0, 0.05)
        assert got >= brute - 1e-9 * abs(brute)


# The documented golden run: (sku, item category, price, qty, own elasticity,
# multiplier, new quantity) and the cross edges left after the later rows win.
GOLDEN = [
    (1030, "Raw", 7.65, 636, 34.816354, 1.74, 15502.82),
    (1032, "Raw", 7.65, 492, 5.497862, 1.74, 5195.59),
    (1033, "Raw", 6.60, 420, -0.278202, 1.69, 0.00),
    (1034, "Raw", 6.60, 180, 11.005861, 1.69, 1202.21),
    (1037, "Raw", 8.40, 336, 4.699043, 1.74, 1275.77),
    (1158, "Raw", 17.55, 10, 1.755137, 1.74, 249.91),
    (1162, "Raw", 8.28, 24, 7.597596, 1.74, 0.00),
    (1163, "Raw", 8.28, 12, -7.487466, 1.69, 46.37),
    (1166, "Raw", 8.28, 12, 3.962060, 1.69, 43.20),
    (1707, "Other", 2.55, 40, 7.239375, 1.74, 254.29),
]
GOLDEN_EDGES = [
    (1030, 1037, 3.347908),
    (1037, 1030, -0.919420),
    (1032, 1037, 2.938700),
    (1033, 1034, -6.989824),
    (1034, 1037, -2.587945),
    (1163, 1162, 5.329529),
    (1163, 1166, 5.922429),
    (1166, 1163, 9.293961),
    (1158, 1162, 30.665160),
    (1162, 1166, -21.966448),
    (1166, 1162, -8.846368),
    (1162, 1163, -14.933923),
    (1030, 1032, -6.575745),
    (1032, 1030, 4.482546),
]


def test_golden_plan_is_recovered(spark):
    base = baseline(spark, [(s, c, p, float(q), e) for s, c, p, q, e, _, _ in GOLDEN])
    edge_df = edges(spark, GOLDEN_EDGES)
    scen = scenarios(spark, [("golden", -0.5, 0.74, 0.05)])
    chosen = pricing.optimize_prices(base, edge_df, scen)
    plan = {r["sku"]: r for r in pricing.price_plan(base, edge_df, chosen).collect()}
    for s, _, p, _, _, m, new_q in GOLDEN:
        assert plan[s]["optimized_price"] == pytest.approx(p * m, abs=1e-6)
        assert plan[s]["optimized_qty"] == pytest.approx(new_q, abs=0.01)
    total = sum(r["optimized_revenue"] for r in plan.values())
    assert total == pytest.approx(317585.76, abs=0.5)
    assert sum(r["original_revenue"] for r in plan.values()) == pytest.approx(16086.54, abs=0.01)


def test_projection_and_rule_audit(spark):
    base = baseline(spark, [(1, "Raw", 10.0, 100.0, -1.0), (2, "Raw", 5.0, 10.0, 2.0), (3, "RTC", 1.0, 1.0, 0.0)])
    edge_df = edges(spark, [(1, 2, 0.5), (2, 1, -20.0)])
    proj = {r["sku"]: r for r in pricing.project_demand(base, edge_df, pricing.uniform_multipliers(base, 1.1)).collect()}
    assert proj[1]["projected_qty"] == pytest.approx(100 * (1 - 0.1 + 0.05))
    assert proj[2]["projected_qty"] == pytest.approx(10 * (1 + 0.2 - 2.0))
    assert proj[2]["floored_qty"] == 0.0 and proj[2]["demand_clamped"] is True
    assert proj[2]["projected_revenue"] == pytest.approx(5 * 1.1 * 10 * (1 + 0.2 - 2.0))
    scen = scenarios(spark, [("ok", -0.5, 2.0, 0.05), ("inverted", 0.2, -0.1, 0.05)])
    audit = {(r["scenario_id"], r["item_category"]): r for r in pricing.check_price_rules(pricing.stand_in_multipliers(base, scen), scen).collect()}
    ok = audit[("ok", "Raw")]
    assert ok["min_m"] == pytest.approx(1 - 0.5 + 2.5 * 0.01) and ok["max_m"] == pytest.approx(1 - 0.5 + 2.5 * 0.02)
    assert ok["within_bounds"] and ok["within_band"] and ok["scenario_valid"]
    bad = audit[("inverted", "RTC")]
    assert not bad["within_bounds"] and not bad["scenario_valid"]


def test_hold_scenario_keeps_prices(spark):
    base = baseline(spark, [(1, "Raw", 10.0, 100.0, -1.0), (2, "Raw", 5.0, 10.0, 2.0)])
    out = pricing.optimize_prices(base, edges(spark, [(1, 2, 0.5)]), scenarios(spark, [("hold", 0.0, 0.0, 0.05)]))
    assert {r["m"] for r in out.collect()} == {1.0}


def test_search_over_many_chunks_needs_few_jobs(spark):
    rng = np.random.default_rng(2)
    n = 150
    p, q, e = rng.uniform(1, 20, n), rng.uniform(1, 500, n), rng.uniform(-4, 1, n)
    category = rng.choice(["Raw", "RTC", "Other"], n)
    edge_list = [(int(a), int(b), float(rng.uniform(-0.5, 0.5))) for a, b in {tuple(x) for x in rng.integers(1, n + 1, (400, 2))} if a != b]
    base = baseline(spark, [(i + 1, str(category[i]), float(p[i]), float(q[i]), float(e[i])) for i in range(n)])
    context = spark.sparkContext
    context.setJobGroup("price-search", "price search of the test")
    rows = pricing.optimize_prices(base, edges(spark, edge_list), scenarios(spark, [("wide", -0.5, 2.0, 0.2), ("cuts", -0.5, 0.0, 0.05)])).collect()
    jobs = len(context.statusTracker().getJobIdsForGroup("price-search"))
    context.setLocalProperty("spark.jobGroup.id", None)
    for scenario, width in (("wide", 0.2), ("cuts", 0.05)):
        found = sorted((r for r in rows if r["scenario_id"] == scenario), key=lambda r: r["sku"])
        m = np.array([r["m"] for r in found])
        assert len(m) == n and all(np.ptp(m[category == c]) <= width + 1e-9 for c in set(category))
        reached = objective(p * q, e, m, edge_list, {i + 1: i for i in range(n)})
        assert found[0]["objective"] == pytest.approx(reached, rel=1e-9)
    assert jobs < 100
