"""Ingest and cleaning rules on small hand-built delivered lines.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pricelens.operators import cleaning
from pricelens.plans import jobs
from pricelens.sources import extracts

T0 = dt.datetime(2024, 1, 2, 3, 0)
T1 = dt.datetime(2024, 1, 9, 3, 0)


def raw_rows(spark, rows):
    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("txn_date", "2024-01-01")
        r.setdefault("customer_code", "CU0000000042")
        r.setdefault("customer_name", "Test Shop")
        r.setdefault("source_file", "br1/sales_2024-01-02.csv")
        r.setdefault("loaded_at", T0)
        full.append(
            (
                r["txn_date"],
                r["order_no"],
                r["customer_code"],
                r["customer_name"],
                r.get("customer_category"),
                r.get("inventory_code"),
                r.get("inventory_desc"),
                r.get("qty"),
                None if r.get("amount") is None else Decimal(r["amount"]),
                r["source_file"],
                r["loaded_at"],
            )
        )
    return spark.createDataFrame(full, extracts.RAW_LINE_SCHEMA)


DIRTY = [
    dict(order_no="A", customer_category="RETAIL", inventory_code="10.0", inventory_desc="Fried chicken", qty=2.0, amount="10.00"),
    dict(order_no="A", customer_category="RETAIL", inventory_code="10", inventory_desc="Fried chicken", qty=3.0, amount="15.00"),
    dict(order_no="A", customer_category="RETAIL", inventory_code="10.0", inventory_desc="Fried chicken", qty=1.0, amount="6.00"),
    dict(order_no="B", customer_category=None, inventory_code="11.0", inventory_desc="Grilled fish", qty=8.0, amount="1.00"),
    dict(order_no="B", customer_category="SCHOOL", inventory_code="12.0", inventory_desc="Prawn", qty=0.0, amount="4.00"),
    dict(order_no="C", customer_category="F&B", inventory_code=None, inventory_desc=None, qty=1.0, amount="7.00"),
    dict(order_no="C", customer_category="F&B", inventory_code=None, inventory_desc=None, qty=2.0, amount="6.00"),
    dict(order_no="D", customer_category="RETAIL", inventory_code="13.0", inventory_desc="Corn", qty=-1.0, amount="-2.50"),
]


def overrides(spark, rows=()):
    return spark.createDataFrame(list(rows), "inventory_code long, canonical_desc string")


def by_key(rows):
    return {(r["order_id"], r["sku"], r["unit_price"]): r for r in rows}


def test_grain_roll_up_prices_categories_and_codes(spark):
    sales = cleaning.prepare_sales(extracts.ingest_lines(raw_rows(spark, DIRTY)), overrides(spark)).collect()
    got = by_key(sales)
    merged = got[("A", 10, 5.0)]
    assert merged["qty"] == 5.0 and merged["amount"] == Decimal("25.00")
    assert merged["item_category"] == "Raw" and merged["customer_category_broad"] == "Retail"
    assert got[("A", 10, 6.0)]["qty"] == 1.0
    fish = got[("B", 11, 0.12)]
    assert fish["customer_category"] == "UNKNOWN" and fish["customer_category_broad"] == "Other"
    assert fish["item_category"] == "RTC"
    prawn = got[("B", 12, 0.0)]
    assert prawn["qty"] == 0.0 and prawn["item_category"] == "Raw" and prawn["customer_category_broad"] == "Institutional"
    assert got[("C", 9001, 7.0)]["sku_desc"] == "CONTAINER / STOCKS"
    assert got[("C", 9000, 3.0)]["customer_category_broad"] == "Food Service"
    assert got[("D", 13, 2.5)]["qty"] == -1.0
    assert len(sales) == 7


def test_surrogate_codes_start_after_large_codes(spark):
    rows = DIRTY + [dict(order_no="E", customer_category="RETAIL", inventory_code="9500.0", inventory_desc="Big", qty=1.0, amount="1.00")]
    sales = cleaning.prepare_sales(extracts.ingest_lines(raw_rows(spark, rows)), overrides(spark)).collect()
    codes = sorted(r["sku"] for r in sales if r["order_id"] == "C")
    assert codes == [10000, 10001]


def test_override_replaces_description(spark):
    sales = cleaning.prepare_sales(
        extracts.ingest_lines(raw_rows(spark, DIRTY)), overrides(spark, [(13, "SWEET CORN (STD)")])
    ).collect()
    assert {r["sku_desc"] for r in sales if r["sku"] == 13} == {"SWEET CORN (STD)"}


def test_bad_lines_are_quarantined_with_reason(spark):
    rows = [
        dict(order_no="1", txn_date="2023/04/07", inventory_code="N/A"),
        dict(order_no="2", txn_date="2023-02-30", inventory_code="1.0"),
        dict(order_no="3", txn_date="07-04-2023"),
        dict(order_no="4", txn_date=""),
        dict(order_no="5", txn_date=" 2023-01-05"),
        dict(order_no="6", inventory_code="#REF!"),
        dict(order_no="7", inventory_code="1O42.0"),
        dict(order_no="8", inventory_code="12.5"),
        dict(order_no="9", inventory_code="1517"),
        dict(order_no="10", inventory_code=None),
        dict(order_no="11", txn_date="2024-02-29", inventory_code="1517.0"),
    ]
    q = {r["order_no"]: r["reason"] for r in extracts.quarantine(raw_rows(spark, rows)).collect()}
    assert q == {
        "1": "bad_date",
        "2": "bad_date",
        "3": "bad_date",
        "4": "bad_date",
        "5": "bad_date",
        "6": "bad_sku",
        "7": "bad_sku",
        "8": "bad_sku",
    }
    good = {r["order_id"]: r["sku"] for r in extracts.typed_lines(raw_rows(spark, rows)).collect()}
    assert good == {"9": 1517, "10": None, "11": 1517}


def test_repeated_lines_keep_the_first_delivered_copy(spark):
    base = dict(order_no="R", customer_category="RETAIL", inventory_code="10.0", inventory_desc="X", qty=1.0, amount="2.00")
    rows = [
        dict(base, source_file="b/sales_2.csv", loaded_at=T1),
        dict(base, source_file="a/sales_1.csv", loaded_at=T0),
        dict(base, source_file="a/sales_1.csv", loaded_at=T0),
        dict(base, source_file="a/sales_0.csv", loaded_at=T1),
        dict(base, qty=float("nan")),
        dict(base, qty=None, source_file="z.csv"),
    ]
    out = extracts.ingest_lines(raw_rows(spark, rows)).collect()
    assert len(out) == 2
    kept = [r for r in out if r["qty"] == 1.0][0]
    assert (kept["source_file"], kept["loaded_at"]) == ("a/sales_1.csv", T0)
    nulls = [r for r in out if r["qty"] is None]
    assert len(nulls) == 1


def test_null_category_count(spark):
    lines = extracts.ingest_lines(raw_rows(spark, DIRTY))
    assert cleaning.null_category_count(lines).first()[0] == 1


def test_prepare_sales_has_no_null_keys_on_the_odd_tables(spark, data_root):
    from pricelens.plans import jobs

    audit = {(r["stage"], r["column_name"]): r["nulls"] for r in jobs.null_audit(spark, f"{data_root}/odd").collect()}
    assert audit[("clean", "customer_category")] == 0
    assert audit[("clean", "sku")] == 0
    assert audit[("clean", "sku_desc")] == 0
    lines = jobs.ingest_sales_files(spark, f"{data_root}/odd")
    assert lines.count() == lines.select(*extracts.CONTENT_COLUMNS).distinct().count()


def test_cleaning_reads_stored_lines_instead_of_parsing_deliveries_again(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    raw_rows(spark, DIRTY + DIRTY[:2]).write.parquet(f"{folder}/txn_lines.parquet")
    overrides(spark).write.parquet(f"{folder}/sku_overrides.parquet")
    read, prepare = [], cleaning.prepare_sales
    monkeypatch.setattr(cleaning, "prepare_sales", lambda lines, *more: read.append(lines) or prepare(lines, *more))
    sales = jobs.prepare_sales(spark, folder)
    assert read[0].count() == len(DIRTY)
    assert read[0].inputFiles() and not any("txn_lines" in path for path in read[0].inputFiles())
    assert sales.count() == 7
