"""The batch run: cleaning, segmentation, elasticity and pricing, in order.

Each stage writes its table below the output folder, replacing the previous
run's copy. A failure in one of the first three stages stops the run and the
later stages are reported as skipped; a failure in pricing is reported and the
run still ends normally.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.ordering import with_global_index
from pricelens.operators import cleaning, elasticity, feed, pricing, segmentation
from pricelens.session import reliable_checkpoint
from pricelens.sources import extracts, sinks, tables

log = logging.getLogger(__name__)

STAGES = ["clean", "segment", "elasticity", "optimise"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def elasticity_table_as_feed(table: DataFrame) -> DataFrame:
    """The elasticity table in the shape of the elasticity file the optimiser reads.

    Own rows carry their description as ``inventory_desc``. ``line_no`` numbers
    own rows first, then cross rows, each by customer category and SKUs.
    """
    keyed = table.select(
        "*",
        F.col("sku_b").isNotNull().cast("int").alias("_is_cross"),
    )
    numbered = with_global_index(keyed, ["_is_cross", "customer_category", "sku_a", "sku_b"], "_idx")
    return numbered.select(
        (F.col("_idx") + 1).cast("long").alias("line_no"),
        "sku_a",
        F.when(F.col("sku_b").isNull(), F.col("sku_a_desc")).alias("inventory_desc"),
        "customer_category",
        "item_category",
        "own_elasticity_a",
        "sku_b",
        F.when(F.col("sku_b").isNotNull(), F.col("sku_a_desc")).alias("sku_a_desc"),
        "sku_b_desc",
        "cross_elasticity",
        "p_value",
        "r_squared",
        "own_elasticity_b",
        "latest_price_a",
        "latest_qty_a",
        "latest_price_b",
        "latest_qty_b",
    )


def _write(df: DataFrame, path: str) -> int:
    sinks.write_table(df, path, "parquet")
    return df.sparkSession.read.parquet(path).count()


def run_batch(spark: SparkSession, data_dir: str, output_dir: str, scenario_id: str = "baseline") -> DataFrame:
    """Run the four stages and return one report row per stage."""
    report: dict[str, tuple[str, int | None]] = {}
    out = output_dir.rstrip("/")
    stopped = False

    def stage(name, fn):
        nonlocal stopped
        if stopped:
            report[name] = ("skipped", None)
            return None
        try:
            rows, value = fn()
            report[name] = ("ok", rows)
            log.info("stage %s: ok, %d rows written", name, rows)
            return value
        except Exception:
            log.exception("stage %s failed", name)
            report[name] = ("failed", None)
            if name != "optimise":
                stopped = True
            return None

    def clean():
        lines = extracts.ingest_lines(tables.txn_lines(spark, data_dir))
        cleaning.log_null_category_fill(lines)
        sales = cleaning.prepare_sales(lines, tables.sku_overrides(spark, data_dir))
        n = _write(sales, f"{out}/sales")
        return n, spark.read.schema(cleaning.SALES_SCHEMA).parquet(f"{out}/sales")

    sales = stage("clean", clean)

    def segment():
        table, *_ = segmentation.segment_customers(reliable_checkpoint(segmentation.rfm_segments(sales)))
        return _write(table, f"{out}/segments"), None

    stage("segment", segment)

    def estimate():
        logged = reliable_checkpoint(elasticity.log_demand(elasticity.daily_demand(sales, elasticity.top_skus(sales))))
        own = reliable_checkpoint(elasticity.own_price_elasticity(logged))
        significant = reliable_checkpoint(
            elasticity.significant_cross_effects(elasticity.cross_price_elasticity(logged), logged)
        )
        latest = elasticity.latest_transactions(sales, elasticity.skus_of_interest(own, significant))
        table = elasticity.combine_elasticities(own, significant, latest)
        n = _write(table, f"{out}/elasticities")
        return n, spark.read.parquet(f"{out}/elasticities")

    table = stage("elasticity", estimate)

    def optimise():
        f = reliable_checkpoint(elasticity_table_as_feed(table))
        base = reliable_checkpoint(feed.sku_baseline(f))
        edges = reliable_checkpoint(feed.cross_effect_edges(f, base))
        scenarios = tables.price_scenarios(spark, data_dir).where(F.col("scenario_id") == scenario_id)
        chosen = reliable_checkpoint(pricing.optimize_prices(base, edges, scenarios))
        pricing.log_search(chosen)
        plan = pricing.price_plan(base, edges, chosen).drop("scenario_id")
        return _write(plan, f"{out}/price_plan"), None

    stage("optimise", optimise)
    rows = [(name, *report[name]) for name in STAGES]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
