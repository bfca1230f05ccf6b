"""Elasticity-file operators against pandas and NumPy on the stored file."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from pricelens.operators import feed
from pricelens.sources import tables


@pytest.fixture(scope="module")
def feed_pair(spark, sf001):
    df = tables.elasticity_feed(spark, sf001)
    return df, pd.read_parquet(os.path.join(sf001, "elasticity_feed.parquet"))


def usable_own(p):
    own = p[p.sku_b.isna()]
    return own.dropna(subset=["sku_a", "own_elasticity_a", "latest_price_a", "latest_qty_a"])


def test_baseline_and_edges_match_pandas(feed_pair):
    df, p = feed_pair
    want = usable_own(p).sort_values("line_no").groupby("sku_a").head(1).set_index("sku_a")
    got = {r["sku"]: r for r in feed.sku_baseline(df).collect()}
    assert set(got) == set(want.index)
    for sku, r in got.items():
        assert r["line_no"] == want.loc[sku, "line_no"]
        cat = want.loc[sku, "item_category"]
        assert r["item_category"] == (cat if isinstance(cat, str) else "Unknown")
    planned = set(want.index)
    cross = p[p.sku_b.notna() & p.cross_elasticity.notna()]
    cross = cross[cross.sku_a.isin(planned) & cross.sku_b.isin(planned) & (cross.sku_a != cross.sku_b)]
    last = cross.sort_values("line_no").groupby(["sku_a", "sku_b"]).tail(1)
    got_e = {(r["sku_a"], r["sku_b"]): r["line_no"] for r in feed.cross_effect_edges(df, feed.sku_baseline(df)).collect()}
    assert got_e == {(int(a), int(b)): int(n) for a, b, n in zip(last.sku_a, last.sku_b, last.line_no)}


def test_audit_counts_match_pandas(feed_pair):
    df, p = feed_pair
    own = p.sku_b.isna()
    missing = own & (p.own_elasticity_a.isna() | p.latest_price_a.isna() | p.latest_qty_a.isna())
    first_own = p[own].groupby(["sku_a", "customer_category"]).line_no.transform("min")
    last_edge = p[~own].groupby(["sku_a", "sku_b", "customer_category"]).line_no.transform("max")
    usable = set(usable_own(p).sku_a)
    want = {
        "own_missing_value": int(missing.sum()),
        "zero_price": int((own & (p.latest_price_a == 0)).sum()),
        "missing_item_category": int(p.item_category.isna().sum()),
        "repeated_own": int((p[own].line_no != first_own).sum()),
        "repeated_edge": int((p[~own].line_no != last_edge).sum()),
        "edge_without_own": int((~own & ~(p.sku_a.isin(usable) & p.sku_b.isin(usable))).sum()),
    }
    got = {r["problem"]: r["rows"] for r in feed.elasticity_feed_audit(df).collect()}
    assert got == want


def test_histogram_matches_numpy_binning(feed_pair):
    df, p = feed_pair
    got = {(r["measure"], r["bin"]): r for r in feed.elasticity_histogram(df).collect()}
    for measure, values in [("own", p[p.sku_b.isna()].own_elasticity_a.dropna()), ("cross", p[p.sku_b.notna()].cross_elasticity.dropna())]:
        v = values.to_numpy()
        lo, hi = v.min(), v.max()
        width = (hi - lo) / 20
        bins = np.minimum(np.floor((v - lo) / width) + 1, 20).astype(int)
        counts = np.bincount(bins, minlength=21)[1:]
        assert [got[(measure, b)]["count"] for b in range(1, 21)] == list(counts)
        assert got[(measure, 20)]["bin_hi"] == pytest.approx(hi, rel=1e-12)


def test_density_matches_numpy(feed_pair):
    df, p = feed_pair
    got = {}
    for r in feed.elasticity_density(df).collect():
        got.setdefault(r["grp"], {})[r["point_index"]] = (r["x"], r["density"])
    own = p[p.sku_b.isna() & p.own_elasticity_a.notna()]
    groups = {"ALL": own.own_elasticity_a.to_numpy()}
    for cat, g in own.dropna(subset=["item_category"]).groupby("item_category"):
        groups[cat] = g.own_elasticity_a.to_numpy()
    for name, v in groups.items():
        if len(v) < 2 or v.std(ddof=1) == 0:
            assert name not in got
            continue
        h = v.std(ddof=1) * len(v) ** -0.2
        xs = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
        dens = np.exp(-(((xs[:, None] - v[None, :]) / h) ** 2) / 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        assert len(got[name]) == 200
        for i in (0, 57, 199):
            assert got[name][i][0] == pytest.approx(xs[i], rel=1e-9, abs=1e-12)
            assert got[name][i][1] == pytest.approx(dens[i], rel=1e-9, abs=1e-300)


def test_cross_matrix_keeps_the_strongest_descriptions(feed_pair):
    df, p = feed_pair
    rows = p[p.sku_b.notna() & p.cross_elasticity.notna() & p.sku_a_desc.notna() & p.sku_b_desc.notna()]
    cells = rows.groupby(["sku_a_desc", "sku_b_desc"]).cross_elasticity.mean()
    if rows.sku_a_desc.nunique() > 15 or rows.sku_b_desc.nunique() > 15:
        strength = rows.assign(a=rows.cross_elasticity.abs()).groupby("sku_a_desc").a.mean()
        order = sorted(strength.items(), key=lambda kv: (-kv[1], kv[0]))
        keep = {d for d, _ in order[:15]}
        cells = cells[[a in keep and b in keep for a, b in cells.index]]
    got = {(r["a_desc"], r["b_desc"]): r["mean_cross"] for r in feed.cross_elasticity_matrix(df).collect()}
    assert set(got) == set(cells.index)
    for k, v in cells.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_select_products_and_split(feed_pair):
    df, p = feed_pair
    got = feed.select_products(df, ["Raw"], [int(p.sku_a.iloc[0]), int(p.sku_a.iloc[5])]).collect()
    assert all(r["item_category"] == "Raw" for r in got)
    assert all(r["label"] == f"{r['sku']} - {r['description']}" for r in got)
    kinds = {r["line_no"]: r["kind"] for r in feed.split_elasticities(df).collect()}
    assert sum(k == "own" for k in kinds.values()) == int(p.sku_b.isna().sum())
    assert len(kinds) == len(p)
