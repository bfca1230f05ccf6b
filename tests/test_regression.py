"""The month-intercept regression kernel against a dense least-squares fit."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.functions.stats import t_two_sided_p


def _betacf(a, b, x):
    # Continued fraction for the incomplete beta function (modified Lentz).
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def reg_inc_beta(x, a, b):
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1 - x) / b


def t_p(t, df):
    return reg_inc_beta(df / (df + t * t), df / 2.0, 0.5)


def test_p_value_at_tabulated_critical_value(spark):
    t, df = 2.228138851986, 10
    z = df / (df + t * t)
    row = spark.range(1).select(t_two_sided_p(F.lit(z), F.lit(df)).alias("p")).first()
    assert row["p"] == pytest.approx(0.05, abs=1e-9)


def dense_fit(x, y, months):
    levels = sorted(set(months))
    design = np.column_stack([x] + [(np.array(months) == m).astype(float) for m in levels])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ coef
    sse = float(resid @ resid)
    sst = float(((y - y.mean()) ** 2).sum())
    df = len(y) - len(levels) - 1
    sxx = float(sum(((x[np.array(months) == m] - x[np.array(months) == m].mean()) ** 2).sum() for m in levels))
    se = math.sqrt(sse / df / sxx)
    return coef[0], 1 - sse / sst, t_p(coef[0] / se, df)
