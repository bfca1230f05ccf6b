"""RFM scores, rule segments, robust scaling and the exact rank helpers."""

import random
from decimal import Decimal

import numpy as np
import pytest

from pricelens.functions.ordering import cent_codes, exact_quantiles, with_global_index


def metrics_df(spark, recency, frequency=None, monetary=None, total_qty=None):
    n = len(recency)
    frequency = frequency or [1] * n
    monetary = monetary or [1] * n
    total_qty = total_qty or [1.0] * n
    rows = [
        (f"c{i}", int(recency[i]), int(frequency[i]), Decimal(str(monetary[i])), float(total_qty[i]))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "customer_id string, recency int, frequency long, monetary decimal(28,2), total_qty double")


def scores_by_id(df):
    return {r["customer_id"]: r for r in df.collect()}


@pytest.mark.parametrize("accuracy", [50, 100_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(5)
    a = rng.normal(size=3000)
    b = rng.integers(0, 7, size=3000).astype(float)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs, accuracy=accuracy)
    for col, arr in [("a", a), ("b", b)]:
        for p in probs:
            assert got[(col, p)] == pytest.approx(float(np.quantile(arr, p)), rel=1e-12, abs=1e-12)


def test_exact_quantiles_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert exact_quantiles(df, ["a"], [0.5]) == {("a", 0.5): None}


def test_cent_codes_are_dense_and_ordered(spark):
    rng = random.Random(11)
    prices = sorted({round(rng.uniform(-5, 40), 2) for _ in range(800)})
    df = spark.createDataFrame([(p,) for p in prices + prices[:50]], "unit_price double")
    codes = {r["unit_price"]: r["code"] for r in cent_codes(df, "unit_price", 9000).collect()}
    assert [codes[p] for p in prices] == list(range(9000, 9000 + len(prices)))


def test_global_index_is_a_permutation_in_order(spark):
    rng = random.Random(2)
    vals = [rng.randint(0, 50) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    rows = with_global_index(df, ["v"], "i").collect()
    assert sorted(r["i"] for r in rows) == list(range(len(vals)))
    ordered = [r["v"] for r in sorted(rows, key=lambda r: r["i"])]
    assert ordered == sorted(vals)
