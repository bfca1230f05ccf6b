"""Diagnostics and backtest of own-price elasticities against dense fits, one group at a time."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.functions.stats import chi_square_upper_p, t_critical
from pricelens.operators import elasticity, elasticity_checks, plan_reports, pricing

from test_elasticity import log_rows
from test_regression import t_p


def design(rows, months):
    return np.column_stack([[math.log(r[2]) for r in rows], *([float(r[0].month == m) for r in rows] for m in months)])


def residuals(matrix, y):
    return y - matrix @ np.linalg.lstsq(matrix, y, rcond=None)[0]


def chi_square_tail(x, df):
    """The tail by integrating the density up to x."""
    grid = np.linspace(0, math.sqrt(x), 200_001)
    density = 2 * grid ** (df - 1) * np.exp(-(grid**2) / 2) / (2 ** (df / 2) * math.gamma(df / 2))
    return 1 - np.trapezoid(density, grid)


@pytest.fixture(scope="module")
def sales():
    """Made-up daily rows of four SKUs: noisy, curved, few months, and one that follows its price exactly."""
    rng = np.random.default_rng(3)
    rows = []
    for sku, days, spread in ((1, 400, 0.4), (2, 250, 0.2), (3, 16, 0.3), (4, 60, 0.0)):
        for i in range(days):
            day = dt.date(2023, 1, 10) + dt.timedelta(days=int(i * (730 / days if days > 20 else 3)))
            price = round(float(rng.uniform(2, 6)), 2)
            log_qty = 3 - 1.3 * math.log(price) + (0.6 * math.log(price) ** 2 if sku == 2 else 0) + 0.1 * day.month
            rows.append((day, sku, price, math.exp(log_qty + (rng.normal(0, spread * price / 3) if spread else 0)), "a" if i % 3 else "b"))
    return rows


def test_diagnostics_equal_a_dense_fit(spark, sales):
    logged = log_rows(spark, sales)
    found = {r.sku: r for r in elasticity_checks.own_elasticity_diagnostics(logged).collect()}
    slopes = {r.sku: r.own_elasticity for r in elasticity.own_price_elasticity(logged).collect()}
    assert {s: pytest.approx(r.own_elasticity, rel=1e-9) for s, r in found.items()} == slopes and len(found) == 4
    assert list(found[4])[3:] == [None] * 7
    for sku in (1, 2, 3):
        rows = sorted((r for r in sales if r[1] == sku), key=lambda r: (r[0], r[2], r[4]))
        months = sorted({r[0].month for r in rows})
        matrix, y = design(rows, months), np.array([math.log(r[3]) for r in rows])
        e, df = residuals(matrix, y), len(rows) - len(months) - 1
        sse = e @ e
        error = math.sqrt(sse / df * np.linalg.inv(matrix.T @ matrix)[0, 0])
        squares = residuals(matrix, e**2)
        explained = 1 - squares @ squares / ((e**2 - (e**2).mean()) ** 2).sum()
        curve = residuals(np.column_stack([matrix, (y - e) ** 2]), y)
        row = found[sku]
        assert row.std_error == pytest.approx(error, rel=1e-6)
        assert row.p_value == pytest.approx(t_p(row.own_elasticity / error, df), rel=1e-5, abs=1e-14)
        assert t_p((row.ci_high - row.own_elasticity) / error, df) == pytest.approx(0.05, rel=1e-7)
        assert row.ci_high - row.own_elasticity == pytest.approx(row.own_elasticity - row.ci_low)
        assert row.durbin_watson == pytest.approx((np.diff(e) ** 2).sum() / sse, rel=1e-6)
        assert row.breusch_pagan_p == pytest.approx(chi_square_tail(len(rows) * explained, len(months)), rel=1e-5, abs=1e-9)
        f = (sse - curve @ curve) / (curve @ curve / (df - 1))
        assert row.reset_p == pytest.approx(t_p(math.sqrt(f), df - 1), rel=1e-5, abs=1e-14)


def test_backtest_equals_a_fit_for_every_month(spark, sales):
    found = {(r.test_month, r.sku): r for r in elasticity_checks.backtest_own_elasticity(log_rows(spark, sales)).collect()}
    last = max(r[0] for r in sales)
    expected = 0
    for back in range(12):
        start = (last.replace(day=1) - dt.timedelta(days=back * 30.4)).replace(day=1) if back else last.replace(day=1)
        for sku in (1, 2, 3, 4):
            train = [r for r in sales if r[1] == sku and r[0] < start]
            months = sorted({r[0].month for r in train})
            test = [r for r in sales if r[1] == sku and r[0].replace(day=1) == start and start.month in months]
            if len(train) <= 10 or len(train) - len(months) < 2 or not test:
                assert (start, sku) not in found
                continue
            expected += 1
            y = np.array([math.log(r[3]) for r in train])
            coefficients = np.linalg.lstsq(design(train, months), y, rcond=None)[0]
            actual = np.array([math.log(r[3]) for r in test])
            naive = actual - np.mean([math.log(r[3]) for r in train if r[0].month == start.month])
            row = found[(start, sku)]
            assert (row.n_train, row.n_test) == (len(train), len(test))
            assert row.own_elasticity == pytest.approx(coefficients[0], rel=1e-8)
            error = math.sqrt(((actual - design(test, months) @ coefficients) ** 2).mean())
            assert row.rmse == (0 if error < 1e-9 else pytest.approx(error, rel=1e-7))
            assert row.naive_rmse == pytest.approx(math.sqrt((naive**2).mean()), rel=1e-8)
    assert len(found) == expected > 20
    assert elasticity_checks.backtest_own_elasticity(log_rows(spark, sales).limit(0)).count() == 0


def test_tail_functions_at_tabulated_values(spark):
    row = spark.range(1).select(
        *(t_critical(F.lit(n)).alias(f"t{n}") for n in (1, 2, 10, 1000)), chi_square_upper_p(F.lit(18.307038), F.lit(10)).alias("chi")
    ).first()
    assert list(row) == pytest.approx([12.7062047362, 4.3026527297, 2.2281388520, 1.9623390808, 0.05], rel=1e-7)


def test_stress_test_scales_both_reactions(spark):
    baseline = spark.createDataFrame([(1, 10.0, 100.0, -1.0), (2, 5.0, 40.0, -3.0), (3, 2.0, 0.0, -1.0)], "sku long, price double, qty double, own_elasticity double")
    edges = spark.createDataFrame([(1, 2, 0.5), (2, 1, -0.2)], "sku_a long, sku_b long, cross_elasticity double")
    chosen = spark.createDataFrame([(1, 1.2), (2, 1.4), (3, 0.9)], "sku long, m double")
    found = {(r.own_factor, r.cross_factor): r for r in plan_reports.stress_test(baseline, edges, chosen).collect()}
    assert len(found) == 25
    for (own, other), row in found.items():
        quantities = [100 * (1 - 0.2 * own + 0.5 * 0.4 * other), 40 * (1 - 1.2 * own - 0.2 * 0.2 * other)]
        revenue = 12 * quantities[0] + 7 * max(quantities[1], 0)
        assert (row.n_skus, row.original_revenue, row.n_unsold) == (3, 1200.0, int(quantities[1] < 0))
        assert (row.projected_revenue, row.revenue_change_pct) == pytest.approx((revenue, (revenue - 1200) / 12))
    projected = pricing.project_demand(baseline.withColumn("item_category", F.lit("Raw")), edges, chosen)
    total = projected.agg(F.sum(F.col("price") * F.col("multiplier") * F.col("floored_qty"))).first()[0]
    assert found[(1.0, 1.0)].projected_revenue == pytest.approx(total)
    assert plan_reports.stress_test(baseline, edges, chosen.limit(0)).count() == 0
