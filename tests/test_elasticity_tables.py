"""Cross fits, the significance gate and latest prices on the stored tables, against pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest

from pricelens.plans import jobs

from test_regression import t_p


def dense(x, y, months):
    levels = sorted(set(months))
    design = np.column_stack([x] + [(months == m).astype(float) for m in levels])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ coef
    sse = float(resid @ resid)
    sst = float(((y - y.mean()) ** 2).sum())
    df = len(y) - len(levels) - 1
    sxx = float(sum(((x[months == m] - x[months == m].mean()) ** 2).sum() for m in levels))
    return coef[0], sse, sst, df, sxx


@pytest.fixture(scope="module")
def logged(spark, sf001):
    return jobs.log_demand(spark, sf001).toPandas()


@pytest.fixture(scope="module")
def brute_cross(logged):
    out = {}
    for (cc, ic), g in logged.groupby(["customer_category", "item_category"]):
        skus = sorted(g.sku.unique())
        for a in skus:
            ra = g[g.sku == a][["txn_date", "log_qty"]]
            for b in skus:
                if a == b:
                    continue
                rb = g[g.sku == b][["txn_date", "log_price", "unit_price"]]
                j = ra.merge(rb, on="txn_date")
                if len(j) <= 10 or j.unit_price.nunique() < 2:
                    continue
                months = pd.to_datetime(j.txn_date).dt.month.to_numpy()
                slope, sse, sst, df, sxx = dense(j.log_price.to_numpy(), j.log_qty.to_numpy(), months)
                if df <= 0 or sxx <= 1e-12:
                    continue
                se = math.sqrt(sse / df / sxx)
                p = t_p(slope / se, df) if se > 0 else 0.0
                out[(cc, ic, a, b)] = (len(j), slope, p, 1 - sse / sst)
    return out


def test_cross_fits_match_dense_fits_on_every_pair(spark, sf001, brute_cross):
    got = {(r["customer_category"], r["item_category"], r["sku_a"], r["sku_b"]): r for r in jobs.cross_price_elasticity(spark, sf001).collect()}
    assert set(got) == set(brute_cross)
    for k, (n, slope, p, r2) in brute_cross.items():
        assert got[k]["n_obs"] == n
        assert got[k]["cross_elasticity"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert got[k]["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-12)
        assert got[k]["r_squared"] == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_gate_matches_a_direct_reading(spark, sf001, logged, brute_cross):
    first = logged.groupby(["customer_category", "sku"]).txn_date.min().to_dict()
    want = set()
    for (cc, ic, a, b), (_, _, p, _) in brute_cross.items():
        forward = (first[(cc, a)], a) < (first[(cc, b)], b)
        if forward:
            if p < 0.05:
                want.add((cc, ic, a, b))
        else:
            back = brute_cross.get((cc, ic, b, a))
            if p < 0.05 and back is not None and back[2] < 0.05:
                want.add((cc, ic, a, b))
    got = {(r["customer_category"], r["item_category"], r["sku_a"], r["sku_b"]) for r in jobs.significant_cross_effects(spark, sf001).collect()}
    assert got == want


def test_latest_transactions_match_a_sorted_reading(spark, sf001):
    sales = jobs.prepare_sales(spark, sf001).toPandas()
    own = {r["sku"] for r in jobs.own_price_elasticity(spark, sf001).collect()}
    sig = jobs.significant_cross_effects(spark, sf001).collect()
    skus = own | {r["sku_a"] for r in sig} | {r["sku_b"] for r in sig}
    rows = sales[sales.sku.isin(skus)].copy()
    rows["neg_day"] = -pd.to_datetime(rows.txn_date).map(lambda d: d.toordinal())
    rows = rows.sort_values(["sku", "customer_category", "neg_day", "order_id", "customer_id", "sku_desc", "unit_price"])
    want = rows.groupby(["sku", "customer_category"]).head(1).set_index(["sku", "customer_category"])
    got = {(r["sku"], r["customer_category"]): r for r in jobs.latest_transactions(spark, sf001).collect()}
    assert set(got) == set(want.index)
    for k, r in got.items():
        assert r["latest_price"] == want.loc[k, "unit_price"]
        assert r["latest_qty"] == pytest.approx(want.loc[k, "qty"], rel=1e-12)
