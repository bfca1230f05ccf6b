"""Jobs without a reference statement, checked on the stored tables by their defining properties."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricelens.plans import jobs


def test_sweep_plans_obey_their_scenarios(spark, sf001):
    sweep = jobs.scenario_sweep(spark, sf001).toPandas()
    scen = spark.read.parquet(f"{sf001}/price_scenarios.parquet").toPandas().set_index("scenario_id")
    assert "inverted_bounds" not in set(sweep.scenario_id)
    sweep["m"] = sweep.optimized_price / sweep.original_price
    for sid, g in sweep.groupby("scenario_id"):
        lo, hi, band = 1 + scen.loc[sid, "lower_change"], 1 + scen.loc[sid, "upper_change"], scen.loc[sid, "band"]
        assert g.m.min() >= lo - 1e-9 and g.m.max() <= hi + 1e-9
        for _, c in g.groupby("item_category"):
            assert c.m.max() - c.m.min() <= band + 1e-9
        if sid == "hold":
            assert np.allclose(g.m, 1.0)
    assert sweep.groupby("scenario_id").sku.nunique().nunique() == 1


def test_approximate_jobs_stay_within_their_bounds(spark, sf001):
    exact = jobs.dataset_overview(spark, sf001).first()
    approx = jobs.approx_dataset_overview(spark, sf001).first()
    for k in ["n_rows", "n_columns", "min_date", "max_date"]:
        assert approx[k] == exact[k]
    for k in ["n_customers", "n_products"]:
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k]
    sales = jobs.prepare_sales(spark, sf001)
    n = sales.count()
    for r in jobs.approx_summary_metrics(spark, sf001).collect():
        col = F.col(r["metric"]).cast("double")
        below = sales.where(col < r["median_value"]).count()
        at_or_below = sales.where(col <= r["median_value"]).count()
        middle = 0.5 * (n - 1)
        assert below - 0.01 * n <= middle <= at_or_below - 1 + 0.01 * n
    seg = jobs.rfm_segments(spark, sf001).toPandas()
    approx_scaled = jobs.approx_robust_scale(spark, sf001).toPandas().set_index("customer_id")
    assert len(approx_scaled) == len(seg)
