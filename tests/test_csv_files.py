"""Delivered CSV files with differing headers, awkward quoting and faults."""

import datetime as dt
from decimal import Decimal

from pricelens.plans import jobs
from pricelens.sources import csv_files

HEADER = "Transaction Date,Sales Order No.,Customer Code,Customer Category Desc,Inventory Code,Inventory Desc,Qty,Total Base Amt"


def read(spark, *contents):
    files = spark.createDataFrame(list(enumerate(contents)), "file_no long, content binary")
    return csv_files.read_records(files)


def test_fields_follow_the_header_and_keep_their_text(spark):
    # Made-up deliveries: other column order, a remark column, CRLF, a blank line, quotes, accents and a line break.
    names = HEADER.split(",")[::-1] + ["Remark", "Customer Name"]
    text = ",".join(names) + '\r\n\r\n-12.50,2.5,"Wings, ""hot""\r\nlarge",1517.0,N/A,CU1,SO-1,2024-01-02,x,Caf\u00e9\r\n'
    short = HEADER + "\n2024-01-03,SO-2,CU2,,,\r spare,12 kg"
    rows = {r["order_id"]: r for r in csv_files.accepted_lines(read(spark, text.encode("latin-1"), short.encode("latin-1"))).collect()}
    assert tuple(rows["SO-1"]) == (
        0, dt.date(2024, 1, 2), "SO-1", "CU1", "Caf\u00e9", "N/A", 1517, 'Wings, "hot"\r\nlarge', 2.5, Decimal("-12.50")
    )
    assert tuple(rows["SO-2"]) == (1, dt.date(2024, 1, 3), "SO-2", "CU2", None, None, None, "\r spare", None, None)


def test_bad_files_and_records_are_set_aside_with_a_reason(spark):
    good = "2024-01-02,SO-1,CU1,RETAIL,1517.0,Wings,1,1.00"
    records = [good, good, good + ",extra", good.replace("2024-01-02", ""), good.replace("1517.0", "TBC")]
    found = read(spark, "\n".join([HEADER, *records]).encode(), b"", b"\n\r\n", HEADER.replace("Qty", "Quantity").encode(), HEADER.encode())
    assert csv_files.accepted_lines(found).count() == 2
    assert sorted(r["reason"] for r in csv_files.rejected_records(found).collect()) == ["bad_date", "bad_sku", "extra_fields"]
    assert {tuple(r) for r in csv_files.rejected_files(found).collect()} == {(1, "empty_file"), (2, "empty_file"), (3, "missing_column")}


def test_all_delivered_files_are_read(spark, sf0001):
    lines = jobs.load_csv_extracts(spark, sf0001)
    assert lines.columns == ["file_no", "txn_date", "order_id", "customer_id", "customer_name", "customer_category", "sku", "sku_desc", "qty", "amount"]
    assert lines.count() > 0 and lines.where("txn_date is null").isEmpty()
