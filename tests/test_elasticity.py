"""Pair observations, cross fits, the significance gate, labels and latest prices."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.functions import rules
from pricelens.operators import elasticity

from test_regression import dense_fit

LOG_SCHEMA = (
    "txn_date date, sku long, sku_desc string, customer_category string, item_category string, "
    "unit_price double, qty double, amount decimal(38,2), log_price double, log_qty double, month int"
)


def log_rows(spark, rows):
    out = []
    for d, sku, price, qty, desc in rows:
        out.append((d, sku, desc, "RETAIL", "Raw", price, qty, Decimal("1.00"), math.log(price), math.log(qty), d.month))
    return spark.createDataFrame(out, LOG_SCHEMA)


def test_two_by_three_prices_give_six_joined_rows(spark):
    d = dt.date(2024, 3, 1)
    rows = [(d, 1, 2.0, 5.0, "a"), (d, 1, 2.5, 4.0, "a"), (d, 2, 3.0, 1.0, "b"), (d, 2, 3.5, 2.0, "b"), (d, 2, 4.0, 3.0, "b")]
    obs = {(r["sku_a"], r["sku_b"]): r for r in elasticity.sku_pair_observations(log_rows(spark, rows)).collect()}
    assert obs[(1, 2)]["n_joined"] == 6 and obs[(2, 1)]["n_joined"] == 6
    assert obs[(1, 2)]["n_b_prices"] == 3 and obs[(2, 1)]["n_b_prices"] == 2
    assert obs[(1, 2)]["n_days"] == 1


def test_cross_fit_matches_brute_force_row_pairs(spark):
    rng = np.random.default_rng(1)
    rows = []
    day = dt.date(2024, 1, 1)
    for i in range(120):
        d = day + dt.timedelta(days=int(i * 2.3))
        for sku in (1, 2):
            for _ in range(int(rng.integers(1, 3))):
                price = float(round(rng.uniform(2, 6), 2))
                qty = float(round(rng.uniform(1, 30), 2))
                rows.append((d, sku, price, qty, f"desc{sku}" + ("x" if rng.random() < 0.2 else "")))
    df = log_rows(spark, rows)
    got = {(r["sku_a"], r["sku_b"]): r for r in elasticity.cross_price_elasticity(df).collect()}
    for a, b in [(1, 2), (2, 1)]:
        xs, ys, ms, first_a, first_b = [], [], [], None, None
        for da, sa, pa, qa, desc_a in rows:
            if sa != a:
                continue
            for db, sb, pb, qb, desc_b in rows:
                if sb == b and db == da:
                    xs.append(math.log(pb))
                    ys.append(math.log(qa))
                    ms.append(da.month)
                    first_a = min(first_a or (da, pa, desc_a), (da, pa, desc_a))
                    first_b = min(first_b or (db, pb, desc_b), (db, pb, desc_b))
        slope, r2, p = dense_fit(np.array(xs), np.array(ys), ms)
        row = got[(a, b)]
        assert row["n_obs"] == len(xs)
        assert row["cross_elasticity"] == pytest.approx(slope, rel=1e-7)
        assert row["r_squared"] == pytest.approx(r2, rel=1e-7)
        assert row["p_value"] == pytest.approx(p, rel=1e-6)
        assert row["sku_a_desc"] == first_a[2] and row["sku_b_desc"] == first_b[2]


CROSS_SCHEMA = (
    "customer_category string, item_category string, sku_a long, sku_b long, sku_a_desc string, sku_b_desc string, "
    "n_obs long, cross_elasticity double, p_value double, r_squared double"
)


def test_cross_fit_with_hardly_varying_prices(spark):
    rng = np.random.default_rng(3)
    rows, xs, ys, months = [], [], [], []
    for i in range(200):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        price, qty = 7.0 + 1e-4 * float(rng.integers(0, 3)), float(round(rng.uniform(1, 30), 2))
        # SKU 3 keeps one price all month; SKU 2 changes its price by a hundredth of a percent at most.
        rows += [(d, 1, 3.3 + 0.1 * d.month, qty, "a"), (d, 2, price, 4.0 + i % 7, "b"), (d, 3, 1.7 + 0.3 * d.month, 2.0 + i % 5, "c")]
        xs.append(math.log(price))
        ys.append(math.log(qty))
        months.append(d.month)
    got = {(r["sku_a"], r["sku_b"]): r for r in elasticity.cross_price_elasticity(log_rows(spark, rows)).collect()}
    assert set(got) == {(1, 2), (3, 2)}
    x, y, m = map(np.array, (xs, ys, months))
    dx, dy = (v - np.array([v[m == k].mean() for k in m]) for v in (x, y))
    assert got[1, 2]["cross_elasticity"] == pytest.approx(dx @ dy / (dx @ dx), rel=1e-6)


def gate_inputs(spark, forward_p, reverse_p):
    cross = spark.createDataFrame(
        [("RETAIL", "Raw", 1, 2, "a", "b", 20, 0.3, forward_p, 0.1), ("RETAIL", "Raw", 2, 1, "b", "a", 20, 0.4, reverse_p, 0.1)],
        CROSS_SCHEMA,
    )
    logged = log_rows(spark, [(dt.date(2024, 1, 1), 1, 2.0, 3.0, "a"), (dt.date(2024, 1, 5), 2, 2.0, 3.0, "b")])
    return cross, logged


def test_reverse_direction_needs_forward_to_pass(spark):
    cross, logged = gate_inputs(spark, 0.2, 0.01)
    assert elasticity.significant_cross_effects(cross, logged).count() == 0
    assert elasticity.significant_cross_effects(cross, logged, gate_reverse=False).count() == 1
    cross, logged = gate_inputs(spark, 0.01, 0.02)
    assert elasticity.significant_cross_effects(cross, logged).count() == 2
    cross, logged = gate_inputs(spark, 0.01, 0.2)
    kept = elasticity.significant_cross_effects(cross, logged).collect()
    assert [(r["sku_a"], r["sku_b"]) for r in kept] == [(1, 2)]


def test_forward_sku_is_first_seen_then_smaller(spark):
    cross = spark.createDataFrame(
        [("RETAIL", "Raw", 1, 2, "a", "b", 20, 0.3, 0.01, 0.1), ("RETAIL", "Raw", 2, 1, "b", "a", 20, 0.4, 0.5, 0.1)],
        CROSS_SCHEMA,
    )
    logged = log_rows(spark, [(dt.date(2024, 1, 9), 1, 2.0, 3.0, "a"), (dt.date(2024, 1, 5), 2, 2.0, 3.0, "b")])
    # SKU 2 is seen first, so (2, 1) is forward and fails; (1, 2) is gated out.
    assert elasticity.significant_cross_effects(cross, logged).count() == 0


def test_class_labels(spark):
    own = spark.createDataFrame([(v,) for v in [-0.4, -0.5, -1.0, -1.1, None, 2.0]], "e double")
    labels = [r[0] for r in own.select(rules.own_elasticity_class(F.col("e"))).collect()]
    assert labels == [rules.OWN_INELASTIC, rules.OWN_UNIT_ELASTIC, rules.OWN_UNIT_ELASTIC, rules.OWN_ELASTIC, "Unknown", rules.OWN_INELASTIC]
    legacy = [r[0] for r in own.select(rules.own_elasticity_class(F.col("e"), legacy=True)).collect()]
    assert legacy[1] == rules.OWN_ELASTIC and legacy[2] == rules.OWN_ELASTIC
    cross = spark.createDataFrame([(v,) for v in [0.6, 0.5, 0.0, -0.5, -0.6, None]], "c double")
    labels = [r[0] for r in cross.select(rules.cross_elasticity_class(F.col("c"))).collect()]
    assert labels == [
        rules.CROSS_STRONG_SUBSTITUTES,
        rules.CROSS_WEAK_SUBSTITUTES,
        rules.CROSS_STRONG_COMPLEMENTS,
        rules.CROSS_WEAK_COMPLEMENTS,
        rules.CROSS_STRONG_COMPLEMENTS,
        "Unknown",
    ]


def test_latest_transaction_tie_break(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = [
        (d1, "O9", "C1", "RETAIL", 5, "x", 1.0, 99.0),
        (d2, "O2", "C1", "RETAIL", 5, "x", 3.0, 7.0),
        (d2, "O1", "C2", "RETAIL", 5, "y", 4.0, 8.0),
        (d2, "O1", "C2", "RETAIL", 5, "x", 5.0, 9.0),
        (d2, "O1", "C2", "RETAIL", 5, "x", 2.0, 6.0),
        (d1, "O1", "C1", "SCHOOL", 5, "x", 1.5, 1.0),
        (d2, "O1", "C1", "SCHOOL", 6, "x", 1.5, 1.0),
    ]
    sales = spark.createDataFrame(
        rows, "txn_date date, order_id string, customer_id string, customer_category string, sku long, sku_desc string, unit_price double, qty double"
    )
    latest = {(r["sku"], r["customer_category"]): r for r in elasticity.latest_transactions(sales, sales.select("sku").where("sku = 5")).collect()}
    assert set(latest) == {(5, "RETAIL"), (5, "SCHOOL")}
    assert (latest[(5, "RETAIL")]["latest_price"], latest[(5, "RETAIL")]["latest_qty"]) == (2.0, 6.0)
    assert latest[(5, "SCHOOL")]["txn_date"] == d1


def test_elasticity_table_is_empty_without_own_rows(spark):
    own = spark.createDataFrame([], "customer_category string, sku long, sku_desc string, item_category string, own_elasticity double, n_obs long, r_squared double")
    sig = spark.createDataFrame([("RETAIL", "Raw", 1, 2, "a", "b", 20, 0.3, 0.01, 0.1)], CROSS_SCHEMA)
    latest = spark.createDataFrame([], "sku long, customer_category string, txn_date date, latest_price double, latest_qty double")
    assert elasticity.combine_elasticities(own, sig, latest).count() == 0
