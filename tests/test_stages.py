"""Whole stages: the elasticity table, the segment table and the batch run."""

import os
import tempfile

from pyspark.sql import functions as F
from pricelens.plans import batch, jobs


def test_elasticity_table_stacks_own_and_significant_rows(spark, sf001):
    table = jobs.elasticity_table(spark, sf001)
    own = jobs.own_price_elasticity(spark, sf001)
    sig = jobs.significant_cross_effects(spark, sf001)
    own_rows = table.where(F.col("sku_b").isNull())
    cross_rows = table.where(F.col("sku_b").isNotNull())
    assert own_rows.count() == own.count()
    assert cross_rows.count() == sig.count()
    assert own_rows.where(F.col("latest_price_a").isNull()).count() == 0
    assert cross_rows.where(F.col("own_class") != "Unknown").count() == 0
    assert own_rows.where(F.col("cross_class") != "Unknown").count() == 0
    assert own_rows.where(F.col("p_value").isNotNull() | F.col("r_squared").isNotNull()).count() == 0
    keyed = table.select("customer_category", "sku_a", "sku_b")
    assert keyed.count() == keyed.distinct().count()


def test_batch_run_reports_each_stage_and_can_rerun(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        report = {r["stage"]: r for r in batch.run_batch(spark, sf0001, out).collect()}
        assert [report[s]["status"] for s in batch.STAGES] == ["ok"] * 4
        assert report["clean"]["rows_written"] == jobs.prepare_sales(spark, sf0001).count()
        assert report["segment"]["rows_written"] == jobs.rfm_segments(spark, sf0001).count()
        assert report["optimise"]["rows_written"] == spark.read.parquet(os.path.join(out, "price_plan")).count()


def test_batch_run_stops_after_a_failed_early_stage(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r["stage"]: r for r in batch.run_batch(spark, empty, out).collect()}
    assert report["clean"]["status"] == "failed"
    assert [report[s]["status"] for s in ["segment", "elasticity", "optimise"]] == ["skipped"] * 3
    assert all(report[s]["rows_written"] is None for s in batch.STAGES)
