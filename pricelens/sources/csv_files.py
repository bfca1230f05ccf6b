"""CSV sales files held as bytes, one row per file, read into typed lines.

Files differ in the order of their columns, may lack the customer's name and may
have columns of their own, so each file's header says where its fields are. Text
stays as delivered; only empty fields are null.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.sources import extracts

# Names in the files' headers, and the columns they fill.
REQUIRED = {
    "Transaction Date": "txn_date",
    "Sales Order No.": "order_no",
    "Customer Code": "customer_code",
    "Customer Category Desc": "customer_category",
    "Inventory Code": "inventory_code",
    "Inventory Desc": "inventory_desc",
    "Qty": "qty",
    "Total Base Amt": "amount",
}
OPTIONAL = {"Customer Name": "customer_name"}
FIELDS = [*REQUIRED.values(), *OPTIONAL.values()]

RECORD_SCHEMA = "file_no long, record_no long, problem string, " + ", ".join(f"{name} string" for name in FIELDS)

EMPTY_FILE = "empty_file"
MISSING_COLUMN = "missing_column"
EXTRA_FIELDS = "extra_fields"

# Stands in for a carriage return inside a field; ISO-8859-1 text cannot hold it.
_RETURN = "\ue000"


def records(content: bytes | None) -> Iterator[list[str]]:
    """The records of a file, its header first, without blank lines."""
    text = re.sub(r"\r(?!\n|\Z)", _RETURN, (content or b"").decode("iso-8859-1"))
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    for record in csv.reader(io.StringIO(text, newline="\n")):
        if record:
            yield [field.replace(_RETURN, "\r") for field in record]


def file_rows(file_no: int, content: bytes | None) -> Iterator[tuple]:
    """Rows of ``RECORD_SCHEMA``: one per record, or just record 0 with the problem of a file that is rejected whole."""
    lines = records(content)
    header = next(lines, None)
    nothing = (None,) * len(FIELDS)
    if header is None:
        yield (file_no, 0, EMPTY_FILE, *nothing)
        return
    if not set(REQUIRED) <= set(header):
        yield (file_no, 0, MISSING_COLUMN, *nothing)
        return
    at = [header.index(name) if name in header else len(header) for name in [*REQUIRED, *OPTIONAL]]
    for number, record in enumerate(lines, 1):
        problem = EXTRA_FIELDS if len(record) > len(header) else None
        padded = record[: len(header)] + [""] * (len(header) + 1 - min(len(record), len(header)))
        yield (file_no, number, problem, *(padded[i] or None for i in at))


def read_records(files: DataFrame) -> DataFrame:
    """All records of ``files`` (file_no, content) as text.

    Files are dealt over the cluster first: many of them share a row group, and
    parsing them takes far longer than moving them.
    """
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_no, content in zip(batch["file_no"], batch["content"]):
                yield pd.DataFrame(list(file_rows(file_no, content)), columns=names)

    return files.select("file_no", "content").repartition("file_no").mapInPandas(parse, RECORD_SCHEMA)


def rejected_files(found: DataFrame) -> DataFrame:
    """file_no and reason of each file that is empty or lacks a required column."""
    return found.where("record_no = 0").select("file_no", F.col("problem").alias("reason"))


def _with_reason(found: DataFrame) -> DataFrame:
    reason = F.coalesce(F.col("problem"), extracts.reject_reason(found))
    return found.where("record_no > 0").withColumn("reason", reason).drop("problem")


def rejected_records(found: DataFrame) -> DataFrame:
    """Records with too many fields, no valid date or an unreadable code, as text with the reason."""
    return _with_reason(found).where("reason is not null")


def plain_number(text: Column) -> Column:
    """Text that is a plain decimal number such as -12.50, else null."""
    return F.when(text.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), text)


def accepted_lines(found: DataFrame) -> DataFrame:
    """Typed lines of all good records, repeats kept."""
    return _with_reason(found).where("reason is null").select(
        "file_no",
        extracts.parsed_date(F.col("txn_date")).alias("txn_date"),
        F.col("order_no").alias("order_id"),
        F.col("customer_code").alias("customer_id"),
        "customer_name",
        "customer_category",
        extracts.parsed_sku(F.col("inventory_code")).alias("sku"),
        F.col("inventory_desc").alias("sku_desc"),
        plain_number(F.col("qty")).try_cast("double").alias("qty"),
        plain_number(F.col("amount")).try_cast("decimal(18,2)").alias("amount"),
    )
