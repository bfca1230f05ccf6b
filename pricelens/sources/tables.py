"""Reading the workload's stored tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelens.sources.extracts import RAW_LINE_SCHEMA

ELASTICITY_FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("sku_a", T.LongType()),
        T.StructField("inventory_desc", T.StringType()),
        T.StructField("customer_category", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("own_elasticity_a", T.DoubleType()),
        T.StructField("sku_b", T.LongType()),
        T.StructField("sku_a_desc", T.StringType()),
        T.StructField("sku_b_desc", T.StringType()),
        T.StructField("cross_elasticity", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("r_squared", T.DoubleType()),
        T.StructField("own_elasticity_b", T.DoubleType()),
        T.StructField("latest_price_a", T.DoubleType()),
        T.StructField("latest_qty_a", T.DoubleType()),
        T.StructField("latest_price_b", T.DoubleType()),
        T.StructField("latest_qty_b", T.DoubleType()),
    ]
)

PRICE_SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.StringType()),
        T.StructField("lower_change", T.DoubleType()),
        T.StructField("upper_change", T.DoubleType()),
        T.StructField("band", T.DoubleType()),
    ]
)

SKU_OVERRIDE_SCHEMA = T.StructType(
    [
        T.StructField("inventory_code", T.LongType()),
        T.StructField("canonical_desc", T.StringType()),
    ]
)

SALES_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("file_no", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "txn_lines": RAW_LINE_SCHEMA,
    "elasticity_feed": ELASTICITY_FEED_SCHEMA,
    "price_scenarios": PRICE_SCENARIO_SCHEMA,
    "sku_overrides": SKU_OVERRIDE_SCHEMA,
    "sales_extracts": SALES_EXTRACT_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    The declared schema is checked against the stored one: a missing column
    fails here, before any stage runs on a file that cannot feed it.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns: {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def txn_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_lines")


def elasticity_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "elasticity_feed")


def price_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_scenarios")


def sku_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sku_overrides")


def sales_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_extracts")
