"""Cleaning stage: from typed delivered lines to the sales table at its grain.

The sales grain is (txn_date, order_id, customer_id, customer_category, sku,
sku_desc, unit_price); quantity and amount are summed over it. Lines without a
SKU get a surrogate code per distinct unit price.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import rules
from pricelens.functions.ordering import cent_codes

log = logging.getLogger(__name__)

SALES_GRAIN = ["txn_date", "order_id", "customer_id", "customer_category", "sku", "sku_desc", "unit_price"]

SALES_COLUMNS = [
    "txn_date",
    "order_id",
    "customer_id",
    "customer_category",
    "sku",
    "sku_desc",
    "unit_price",
    "qty",
    "amount",
    "year",
    "month",
    "day",
    "customer_category_broad",
    "item_category",
]

SALES_SCHEMA = T.StructType(
    [
        T.StructField("txn_date", T.DateType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_category", T.StringType()),
        T.StructField("sku", T.LongType()),
        T.StructField("sku_desc", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("amount", T.DecimalType(28, 2)),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("customer_category_broad", T.StringType()),
        T.StructField("item_category", T.StringType()),
    ]
)


def drop_customer_name(lines: DataFrame) -> DataFrame:
    return lines.drop("customer_name")


def canonical_descriptions(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace the description of overridden codes; fill a missing one.

    The override table is a short reference list; the planner broadcasts it
    when its measured size is under the broadcast threshold.
    """
    ov = overrides.select(F.col("inventory_code").alias("_ov_code"), F.col("canonical_desc").alias("_ov_desc"))
    joined = lines.join(ov, lines["sku"] == ov["_ov_code"], "left")
    return joined.withColumn(
        "sku_desc", F.coalesce(F.col("_ov_desc"), F.col("sku_desc"), F.lit(rules.MISSING_DESCRIPTION))
    ).drop("_ov_code", "_ov_desc")


def fill_customer_category(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "customer_category", F.coalesce(F.col("customer_category"), F.lit(rules.UNKNOWN_CUSTOMER_CATEGORY))
    )


def with_unit_price(lines: DataFrame) -> DataFrame:
    return lines.withColumn("unit_price", rules.unit_price(F.col("amount"), F.col("qty")))


def surrogate_base(codes: DataFrame) -> Column:
    """First surrogate code: 9000, or the next thousand above the largest code when that is 9000 or more."""
    top = codes.agg(F.max("sku").alias("m")).scalar()
    step = rules.SURROGATE_CODE_STEP
    return F.when(
        top.isNotNull() & (top >= rules.SURROGATE_CODE_START),
        (F.floor(top / F.lit(step)) + F.lit(1)) * F.lit(step),
    ).otherwise(F.lit(rules.SURROGATE_CODE_START)).cast("long")


def surrogate_code_map(lines: DataFrame) -> DataFrame:
    """(unit_price, code) for every distinct unit price of lines without a SKU."""
    prices = lines.where(F.col("sku").isNull()).select("unit_price")
    return cent_codes(prices, "unit_price", surrogate_base(lines), "_code")


def assign_surrogate_codes(rows: DataFrame, code_map: DataFrame) -> DataFrame:
    """Fill null SKUs from the price-to-code map (other rows pass through)."""
    missing = rows.where(F.col("sku").isNull()).drop("sku")
    present = rows.where(F.col("sku").isNotNull())
    coded = missing.join(code_map, "unit_price", "left").withColumnRenamed("_code", "sku")
    return present.unionByName(coded.select(*present.columns))


def roll_up_to_grain(lines: DataFrame) -> DataFrame:
    """Sum quantity and amount over the sales grain; nulls count as 0."""
    return lines.groupBy(*SALES_GRAIN).agg(
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty"),
        F.coalesce(F.sum("amount"), F.lit(0).cast(T.DecimalType(28, 2))).cast(T.DecimalType(28, 2)).alias("amount"),
    )


def with_features(sales: DataFrame, item_rules=None) -> DataFrame:
    """Date parts, broad customer category and item category."""
    return sales.select(
        *SALES_GRAIN,
        "qty",
        "amount",
        F.year("txn_date").alias("year"),
        F.month("txn_date").alias("month"),
        F.dayofmonth("txn_date").alias("day"),
        rules.broad_customer_category(F.col("customer_category")).alias("customer_category_broad"),
        rules.item_category(F.col("sku_desc"), item_rules).alias("item_category"),
    )


def prepare_sales(lines: DataFrame, overrides: DataFrame, item_rules=None) -> DataFrame:
    """Whole cleaning stage over de-duplicated typed lines.

    Lines are rolled up to the grain with null SKUs still null (a null SKU and
    its price identify one surrogate code), and only the rolled-up rows without
    a SKU are joined to the small price-to-code map.
    """
    prepared = with_unit_price(fill_customer_category(canonical_descriptions(drop_customer_name(lines), overrides)))
    rolled = roll_up_to_grain(prepared)
    coded = assign_surrogate_codes(rolled, surrogate_code_map(prepared))
    return with_features(coded, item_rules).select(*SALES_COLUMNS)


def null_category_count(lines: DataFrame) -> DataFrame:
    """Number of lines whose missing customer category the cleaning fills."""
    return lines.agg(F.count_if(F.col("customer_category").isNull()).alias("null_categories_filled"))


def log_null_category_fill(lines: DataFrame) -> int:
    filled = null_category_count(lines).first()[0]
    log.info("cleaning filled %d missing customer categories with %s", filled, rules.UNKNOWN_CUSTOMER_CATEGORY)
    return filled
