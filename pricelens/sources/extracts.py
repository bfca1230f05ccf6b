"""Delivered sales extracts: declared schemas, parsing, quarantine and de-duplication.

A delivered line is *bad* when its date is not a real calendar date written
exactly ``yyyy-MM-dd`` or when its inventory code is present but is not a
number with an integral value. Bad lines are set aside with a reason. Good
lines that repeat (a file appended twice, a resent file) are kept once: the
copy with the earliest ``loaded_at``, then the smallest ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of a delivered extract line, as text where the files are text.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("txn_date", T.StringType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_category", T.StringType()),
        T.StructField("inventory_code", T.StringType()),
        T.StructField("inventory_desc", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Schema of the typed line table.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("txn_date", T.DateType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_category", T.StringType()),
        T.StructField("sku", T.LongType()),
        T.StructField("sku_desc", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Columns that identify a line: everything except where and when it was delivered.
CONTENT_COLUMNS = [
    "txn_date",
    "order_id",
    "customer_id",
    "customer_name",
    "customer_category",
    "sku",
    "sku_desc",
    "qty",
    "amount",
]

REASON_BAD_DATE = "bad_date"
REASON_BAD_SKU = "bad_sku"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_extract_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", **options) -> DataFrame:
    """Read headed CSV extracts with the declared raw schema (no type inference).

    Columns are matched by position to ``RAW_LINE_SCHEMA``; quoted fields may
    span lines. pandas-style missing-value tokens are not special: only empty
    unquoted fields are null.
    """
    reader = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.schema(RAW_LINE_SCHEMA).csv(path)


def parsed_date(text: Column) -> Column:
    """The calendar date of text written exactly yyyy-MM-dd, else null.

    The strict cast rejects impossible days such as 2023-02-30.
    """
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parsed_sku(text: Column) -> Column:
    """An inventory code written as a number with an integral value, else null."""
    # Decimal, as a double has no exact value for most codes above 2**53.
    num = F.when(text.rlike(_NUMBER_TEXT), text.try_cast("decimal(38,18)"))
    return F.when(num == F.floor(num), num.try_cast("long"))


def _reason(date_value: Column, code_text: Column, code_value: Column) -> Column:
    return F.when(date_value.isNull(), F.lit(REASON_BAD_DATE)).when(
        code_text.isNotNull() & code_value.isNull(), F.lit(REASON_BAD_SKU)
    )


def reject_reason(raw: DataFrame) -> Column:
    """Why a raw line is rejected, or null for a good line. A bad date wins."""
    return _reason(parsed_date(F.col("txn_date")), F.col("inventory_code"), parsed_sku(F.col("inventory_code")))


def with_reject_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", reject_reason(raw))


def quarantine(raw: DataFrame) -> DataFrame:
    """Every rejected raw line, repeats included, with its reason."""
    return with_reject_reason(raw).where(F.col("reason").isNotNull())


def typed_lines(raw: DataFrame) -> DataFrame:
    """Good raw lines parsed to the typed line schema (repeats still present).

    Each field is parsed once in a projection; the good-line filter then reads
    the parsed columns.
    """
    qty = F.col("qty")
    parsed = raw.select(
        parsed_date(F.col("txn_date")).alias("txn_date"),
        F.col("order_no").alias("order_id"),
        F.col("customer_code").alias("customer_id"),
        F.col("customer_name"),
        F.col("customer_category"),
        parsed_sku(F.col("inventory_code")).alias("sku"),
        F.col("inventory_desc").alias("sku_desc"),
        F.when(F.isnan(qty), F.lit(None).cast("double")).otherwise(qty).alias("qty"),
        F.col("amount").cast(T.DecimalType(18, 2)).alias("amount"),
        F.col("source_file"),
        F.col("loaded_at"),
        F.col("inventory_code").isNotNull().alias("_has_code"),
    )
    good = parsed.where(F.col("txn_date").isNotNull() & (~F.col("_has_code") | F.col("sku").isNotNull()))
    return good.drop("_has_code")


def first_delivered_copy(lines: DataFrame) -> DataFrame:
    """Keep one copy of each distinct line: earliest loaded_at, then smallest file.

    One hash aggregation on the content columns with a map-side partial
    aggregate, so a hot customer or a file delivered many times does not end
    up in one task with all its copies.
    """
    first = F.min(F.struct(F.col("loaded_at"), F.col("source_file"))).alias("_first")
    return (
        lines.groupBy(*CONTENT_COLUMNS)
        .agg(first)
        .select(*CONTENT_COLUMNS, F.col("_first.source_file").alias("source_file"), F.col("_first.loaded_at").alias("loaded_at"))
    )


# Every later grouping of lines (repeats, the sales grain, orders) contains these
# columns, so hashing lines on them once serves all of those aggregations
# without another exchange; one order is small, so no key is hot.
LINE_PARTITION_KEYS = ["txn_date", "order_id", "customer_id"]


def ingest_lines(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated line table from raw delivered lines, hashed on (date, order, customer)."""
    return first_delivered_copy(typed_lines(raw).repartition(*LINE_PARTITION_KEYS))


def ingest_counts(raw: DataFrame) -> DataFrame:
    """One row with lines read, rejected and repeated, for the load report."""
    tagged = with_reject_reason(raw)
    read_rejected = tagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )
    kept = ingest_lines(raw).agg(F.count(F.lit(1)).alias("rows_kept"))
    return read_rejected.crossJoin(kept).select(
        "rows_read",
        "rows_rejected",
        (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_kept")).alias("rows_repeated"),
        "rows_kept",
    )
