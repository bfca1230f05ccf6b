"""Runnable jobs over a folder of the workload's tables.

Each function takes a Spark session and the folder holding ``txn_lines``,
``sku_overrides``, ``elasticity_feed`` and ``price_scenarios`` (Parquet), and
returns the job's result as a lazy DataFrame. Jobs that must store tables
(stage outputs, stream state, load ledgers) put them below the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import clustering, cleaning, cohorts, elasticity, elasticity_checks, feed, plan_reports, pricing, reports, segmentation
from pricelens.plans import batch, incremental
from pricelens.session import fresh_work_path, reliable_checkpoint
from pricelens.sources import csv_files, extracts, sinks, tables

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- ingest, clean


def ingest_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed line table: good delivered lines, each distinct line once.

    Writes the line table and the quarantine table to a new folder in the
    shared work folder, logs rows read, rejected and repeated, and returns the
    stored line table.
    """
    raw = tables.txn_lines(spark, data_dir)
    root = fresh_work_path(spark, "ingest")
    sinks.write_table(extracts.quarantine(raw), f"{root}/quarantine")
    stored = sinks.write_and_read(extracts.ingest_lines(raw), f"{root}/lines")
    read = raw.count()
    rejected = spark.read.parquet(f"{root}/quarantine").count()
    kept = stored.count()
    log.info("ingest: %d rows read, %d rejected, %d repeated, %d lines kept", read, rejected, read - rejected - kept, kept)
    return stored


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line that cannot be parsed, with the reason, written as the quarantine table."""
    return sinks.write_and_read(extracts.quarantine(tables.txn_lines(spark, data_dir)), fresh_work_path(spark, "quarantine"))


def load_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of the delivered CSV files, repeats kept.

    Files are parsed once, into a stored table of records. The line table, the
    quarantine table and the list of rejected files are written beside it.
    """
    root = fresh_work_path(spark, "csv-extracts")
    found = sinks.write_and_read(csv_files.read_records(tables.sales_extracts(spark, data_dir)), f"{root}/records")
    sinks.write_table(csv_files.rejected_records(found), f"{root}/quarantine")
    sinks.write_table(csv_files.rejected_files(found), f"{root}/rejected_files")
    for row in spark.read.parquet(f"{root}/rejected_files").groupBy("reason").count().collect():
        log.warning("CSV files rejected for %s: %d, listed in %s/rejected_files", row["reason"], row["count"], root)
    return sinks.write_and_read(csv_files.accepted_lines(found), f"{root}/lines")


def check_data_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether there is enough sales data, and complete enough, to estimate elasticities."""
    lines = ingest_sales_files(spark, data_dir)
    return reports.data_readiness(lines, cleaning.prepare_sales(lines, tables.sku_overrides(spark, data_dir)))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.ingest_lines(tables.txn_lines(spark, data_dir))


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales table at its grain, written to the shared work folder and read back.

    Logs how many lines had their missing customer category filled. The typed
    lines are stored first, as the cleaning reads them several times.
    """
    lines = sinks.write_and_read(_lines(spark, data_dir), fresh_work_path(spark, "lines"))
    cleaning.log_null_category_fill(lines)
    sales = cleaning.prepare_sales(lines, tables.sku_overrides(spark, data_dir))
    return sinks.write_and_read(sales, fresh_work_path(spark, "sales"))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table as stored by ``prepare_sales``; jobs that read it several times reuse the stored copy."""
    return prepare_sales(spark, data_dir)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in the delivered lines and in the cleaned table."""
    return reports.null_audit(tables.txn_lines(spark, data_dir), prepare_sales(spark, data_dir))


def sku_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs delivered under more than one description."""
    return reports.sku_description_conflicts(_lines(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_overview(prepare_sales(spark, data_dir))


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_overview(prepare_sales(spark, data_dir), approximate=True)


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_metrics(_sales(spark, data_dir))


def approx_summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_metrics(_sales(spark, data_dir), approximate=True)


def customer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_categories(prepare_sales(spark, data_dir))


# ---------------------------------------------------------------- segmentation


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, spend, scores and rule segment per customer."""
    return segmentation.rfm_segments(_sales(spark, data_dir))


def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table stored once, for jobs that read it more than once."""
    return reliable_checkpoint(rfm_segments(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.segment_sizes(rfm_segments(spark, data_dir))


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.rfm_score_distribution(rfm_segments(spark, data_dir))


def rfm_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.rfm_heatmap(rfm_segments(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.profiles(rfm_segments(spark, data_dir), "rfm_segment")


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.robust_scale(_rfm(spark, data_dir))


def approx_robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.approx_robust_scale(_rfm(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and revenue by month of first purchase."""
    return cohorts.customer_cohorts(_sales(spark, data_dir))


# ---------------------------------------------------------------- elasticity


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 SKUs by revenue per customer and item category (SUPERMARKET, RETAIL)."""
    return elasticity.top_skus(prepare_sales(spark, data_dir))


def _top_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = _sales(spark, data_dir)
    return elasticity.daily_demand(sales, elasticity.top_skus(sales))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per price of the top SKUs."""
    return _top_daily(spark, data_dir)


def log_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-SKU daily rows fit for log-log regression, stored in the shared folder."""
    return reliable_checkpoint(elasticity.log_demand(_top_daily(spark, data_dir)))


def own_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-price elasticity of each top SKU per customer category."""
    return elasticity.own_price_elasticity(log_demand(spark, data_dir))


def own_elasticity_all_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-price elasticity of every SKU in every customer category."""
    sales = _sales(spark, data_dir)
    return elasticity.own_price_elasticity(elasticity.log_demand(elasticity.daily_demand(sales)))


def own_elasticity_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence limits and residual tests of every own-price elasticity."""
    return elasticity_checks.own_elasticity_diagnostics(log_demand(spark, data_dir))


def backtest_own_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well elasticities fitted on earlier sales predict each of the last twelve months."""
    return elasticity_checks.backtest_own_elasticity(log_demand(spark, data_dir))


def sku_pair_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return elasticity.sku_pair_observations(log_demand(spark, data_dir))


def cross_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return elasticity.cross_price_elasticity(log_demand(spark, data_dir))


def significant_cross_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    logged = log_demand(spark, data_dir)
    return elasticity.significant_cross_effects(elasticity.cross_price_elasticity(logged), logged)


def _elasticity_parts(spark: SparkSession, data_dir: str):
    # Stored once in the shared folder: every later branch reads these tables
    # instead of re-planning the cleaning lineage.
    sales = _sales(spark, data_dir)
    logged = reliable_checkpoint(elasticity.log_demand(elasticity.daily_demand(sales, elasticity.top_skus(sales))))
    own = elasticity.own_price_elasticity(logged)
    significant = elasticity.significant_cross_effects(elasticity.cross_price_elasticity(logged), logged)
    latest = elasticity.latest_transactions(sales, elasticity.skus_of_interest(own, significant))
    return own, significant, latest


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price and quantity of every estimated SKU per customer category."""
    _, _, latest = _elasticity_parts(spark, data_dir)
    return latest


def elasticity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole elasticity stage, written to the shared folder and read back."""
    own, significant, latest = _elasticity_parts(spark, data_dir)
    table = elasticity.combine_elasticities(own, significant, latest)
    return sinks.write_and_read(table, fresh_work_path(spark, "elasticity_table"))


# ---------------------------------------------------------------- elasticity file


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.elasticity_feed(spark, data_dir)


def split_elasticities(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.split_elasticities(_feed(spark, data_dir))


def own_elasticity_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.own_elasticity_classes(_feed(spark, data_dir))


def cross_elasticity_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.cross_elasticity_classes(_feed(spark, data_dir))


def elasticity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.elasticity_histogram(_feed(spark, data_dir))


def elasticity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.elasticity_density(_feed(spark, data_dir))


def cross_elasticity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.cross_elasticity_matrix(_feed(spark, data_dir))


def elasticity_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.elasticity_feed_audit(_feed(spark, data_dir))


def sku_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.sku_baseline(_feed(spark, data_dir))


def cross_effect_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feed(spark, data_dir)
    return feed.cross_effect_edges(f, feed.sku_baseline(f))


def select_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.select_products(_feed(spark, data_dir))


# ---------------------------------------------------------------- pricing


def _planning_inputs(spark: SparkSession, data_dir: str, by_customer_category: bool = False):
    f = reliable_checkpoint(_feed(spark, data_dir))
    base = reliable_checkpoint(feed.sku_baseline(f, by_customer_category))
    edges = reliable_checkpoint(feed.cross_effect_edges(f, base, by_customer_category))
    return base, edges


def project_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected demand of every planned SKU when all prices rise by 10%."""
    base, edges = _planning_inputs(spark, data_dir)
    return pricing.project_demand(base, edges, pricing.uniform_multipliers(base, 1.1))


def check_price_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of a deterministic stand-in plan against every scenario's rules."""
    base, _ = _planning_inputs(spark, data_dir)
    scenarios = tables.price_scenarios(spark, data_dir)
    return pricing.check_price_rules(pricing.stand_in_multipliers(base, scenarios), scenarios)


def _baseline_scenario(spark: SparkSession, data_dir: str, scenario_id: str = "baseline") -> DataFrame:
    return tables.price_scenarios(spark, data_dir).where(F.col("scenario_id") == scenario_id)


def optimize_prices_own_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact best multipliers per item category with cross effects ignored."""
    base, _ = _planning_inputs(spark, data_dir)
    out = pricing.optimize_own_only(base, _baseline_scenario(spark, data_dir))
    return out.select("sku", "item_category", F.col("m").alias("multiplier"), "revenue", "category_revenue")


def _search(spark: SparkSession, data_dir: str, scenarios: DataFrame, by_customer_category: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The planning inputs, and the multipliers chosen for them."""
    base, edges = _planning_inputs(spark, data_dir, by_customer_category)
    keys = ["customer_category"] if by_customer_category else []
    chosen = reliable_checkpoint(pricing.optimize_prices(base, edges, scenarios, keys))
    pricing.log_search(chosen)
    return base, edges, chosen


def _sweep(spark: SparkSession, data_dir: str, scenarios: DataFrame, by_customer_category: bool = False) -> DataFrame:
    return pricing.price_plan(*_search(spark, data_dir, scenarios, by_customer_category), by_customer_category)


def stress_test_price_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the recommended plan if customers react more weakly or more strongly than estimated."""
    return plan_reports.stress_test(*_search(spark, data_dir, _baseline_scenario(spark, data_dir)))


def recommend_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price plan under the baseline scenario, written to the shared folder and read back."""
    plan = _sweep(spark, data_dir, _baseline_scenario(spark, data_dir)).drop("scenario_id")
    return sinks.write_and_read(plan, fresh_work_path(spark, "price_plan"))


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price plan per valid scenario, all searched in one job."""
    scenarios = tables.price_scenarios(spark, data_dir)
    pricing.log_rejected_scenarios(scenarios)
    return _sweep(spark, data_dir, scenarios)


def recommend_prices_by_customer_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price plans optimised separately for each customer category (band per customer and item category)."""
    plan = _sweep(spark, data_dir, _baseline_scenario(spark, data_dir), by_customer_category=True)
    others = [c for c in pricing.PLAN_COLUMNS if c != "customer_category"]
    return plan.select("customer_category", *others)


# ---------------------------------------------------------------- plan reports


def revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_reports.revenue_impact(recommend_prices(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = reliable_checkpoint(recommend_prices_by_customer_category(spark, data_dir))
    return plan_reports.revenue_by_category(plan)


def top_bottom_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_reports.top_bottom_movers(recommend_prices(spark, data_dir), k=20)


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_reports.revenue_ranking(recommend_prices(spark, data_dir))


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_reports.price_change_impact(recommend_prices(spark, data_dir))


def price_change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_reports.price_change_histogram(recommend_prices(spark, data_dir))


def _stored_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.write_and_read(scenario_sweep(spark, data_dir), fresh_work_path(spark, "scenario_sweep"))


def compare_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_reports.compare_scenarios(_stored_sweep(spark, data_dir))


def scenario_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_reports.scenario_revenue_summary(tables.price_scenarios(spark, data_dir), _stored_sweep(spark, data_dir))


# ---------------------------------------------------------------- clustering


def _segments_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm(spark, data_dir)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 3 k-means labels on the robust-scaled customer features."""
    scaled = reliable_checkpoint(segmentation.robust_scale(_segments_input(spark, data_dir)))
    return clustering.kmeans(scaled, segmentation.SCALED_FEATURES, 3)


def dominant_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.dominant_cluster(reliable_checkpoint(kmeans_clusters(spark, data_dir)))


def _segmentation(spark: SparkSession, data_dir: str):
    return segmentation.segment_customers(_segments_input(spark, data_dir))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole segmentation stage, written to the shared folder and read back.

    The silhouette of each clustering stage is logged (estimated from a
    bounded per-cluster sample, exact for small clusters).
    """
    table, scaled, first, second = _segmentation(spark, data_dir)
    for stage, labels, pts in _silhouette_inputs(scaled, first, second):
        row = clustering.approx_silhouette(pts, labels, segmentation.SCALED_FEATURES, stage).first()
        log.info("segmentation %s clustering: silhouette %.4f over %d customers", stage, row["silhouette"], row["n_points"])
    return sinks.write_and_read(table, fresh_work_path(spark, "segments"))


def _silhouette_inputs(scaled: DataFrame, first: DataFrame, second: DataFrame | None):
    yield "first", first, scaled
    if second is not None and second.select("cluster_id").distinct().count() > 1:
        yield "second", second, scaled.join(second.select("customer_id"), "customer_id")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    table = reliable_checkpoint(_segmentation(spark, data_dir)[0])
    return table.groupBy("cluster_id", "cluster_name").agg(F.count(F.lit(1)).alias("customers"))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    table = reliable_checkpoint(_segmentation(spark, data_dir)[0])
    return segmentation.profiles(table, "cluster_name")


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of each clustering stage of the segmentation."""
    _, scaled, first, second = _segmentation(spark, data_dir)
    parts = [clustering.silhouette(pts, labels, segmentation.SCALED_FEATURES, stage) for stage, labels, pts in _silhouette_inputs(scaled, first, second)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated mean silhouette of the first-stage clustering."""
    _, scaled, first, _ = _segmentation(spark, data_dir)
    return clustering.approx_silhouette(scaled, first, segmentation.SCALED_FEATURES, "first")


# ---------------------------------------------------------------- stored tables and runs


def write_table(spark: SparkSession, data_dir: str, target: str | None = None, fmt: str = "csv") -> DataFrame:
    """Write the cleaned sales table as headed CSV (or Parquet) and return it read back.

    The target folder is replaced. The written copy is compared with the
    source (both directions of a multiset difference) before it is returned.
    """
    target = target or fresh_work_path(spark, "sales_table")
    sales = _sales(spark, data_dir)
    sinks.write_table(sales, target, fmt)
    back = sinks.read_back(spark, target, cleaning.SALES_SCHEMA, fmt)
    sinks.check_round_trip(sales, back)
    return back


def incremental_sales_load(spark: SparkSession, data_dir: str, state_dir: str | None = None, loads: int = 4) -> DataFrame:
    """Load the delivered files in about ``loads`` runs, each file once, and return the line table.

    A further run after everything is loaded finds nothing to do.
    """
    state_dir = state_dir or fresh_work_path(spark, "line_loads")
    raw = tables.txn_lines(spark, data_dir)
    per_load = incremental.files_per_load_for(spark, raw, loads)
    incremental.load_all_files(spark, raw, state_dir, per_load)
    incremental.load_all_files(spark, raw, state_dir, per_load)
    return incremental.loaded_lines(spark, state_dir)


def upsert_sales_table(spark: SparkSession, data_dir: str, state_dir: str | None = None, loads: int = 4) -> DataFrame:
    """Build the sales table from the first load and merge each later load into it in place."""
    state_dir = state_dir or fresh_work_path(spark, "sales_upsert")
    raw = tables.txn_lines(spark, data_dir)
    overrides = tables.sku_overrides(spark, data_dir)
    incremental.upsert_all(spark, raw, overrides, state_dir, incremental.files_per_load_for(spark, raw, loads))
    return incremental.read_sales(spark, state_dir)


def full_batch_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cleaning, segmentation, elasticity and pricing in order; one status row per stage.

    Stage tables go below ``output_dir`` (replacing an earlier run's tables
    there) or, by default, below a new folder in the shared work folder.
    """
    return batch.run_batch(spark, data_dir, output_dir or fresh_work_path(spark, "batch_run"))


def price_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid scenario and block of linked item categories: SKUs searched, starts, method and objective reached."""
    base, edges = _planning_inputs(spark, data_dir)
    chosen = pricing.optimize_prices(base, edges, tables.price_scenarios(spark, data_dir))
    return pricing.search_report(chosen)
