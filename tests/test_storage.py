"""Written tables, incremental file loads and the sales-table upsert."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens.operators import cleaning
from pricelens.plans import incremental, jobs
from pricelens.sources import extracts, sinks, tables


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with text that breaks naive CSV handling.
    texts = ['a, "quoted" value', "two\nlines", "  spaced  ", "", None, "Crêperie 食堂 — ünïcode", 'trailing "', "retail "]
    rows = [
        (dt.date(2024, 1, i + 1), f"O{i}", "C", "RETAIL", i, t, 1.25 + i, float(i) / 3, Decimal("1.10"), 2024, 1, i + 1, "Retail", "Raw")
        for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, cleaning.SALES_SCHEMA)
    target = os.path.join(fresh_dir(), "nested", "sales")
    for _ in range(2):
        sinks.write_table(df, target, "csv")
    back = sinks.read_back(spark, target, cleaning.SALES_SCHEMA, "csv")
    sinks.check_round_trip(df, back)
    got = {r["order_id"]: r["sku_desc"] for r in back.collect()}
    assert got["O3"] == "" and got["O4"] is None and got["O1"] == "two\nlines" and got["O2"] == "  spaced  "
    with open([os.path.join(target, f) for f in os.listdir(target) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().startswith("txn_date,order_id")


def test_round_trip_check_finds_every_difference_in_one_reading(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(1, "a"), (1, "a"), (2, None), (None, "")]
    source = spark.createDataFrame(rows, "id long, text string")
    sinks.check_round_trip(source.mapInArrow(counted, source.schema), spark.createDataFrame(rows[::-1], source.schema))
    assert read.value == len(rows)
    for other in (rows[1:], [*rows, (2, None)], [rows[0], *rows[2:], (2, None)], [*rows[:3], (None, None)], []):
        with pytest.raises(ValueError):
            sinks.check_round_trip(source, spark.createDataFrame(other, source.schema))


def test_write_table_job_returns_the_cleaned_table(spark, sf0001):
    target = os.path.join(fresh_dir(), "sales")
    back = jobs.write_table(spark, sf0001, target=target)
    assert back.schema == cleaning.SALES_SCHEMA
    assert back.count() == jobs.prepare_sales(spark, sf0001).count()


def test_incremental_loads_equal_one_batch_ingest(spark, sf0001):
    raw = tables.txn_lines(spark, sf0001)
    state = fresh_dir()
    first = incremental.load_next_files(spark, raw, state, max_files=40)
    assert first is not None and first.load_id == 0
    # A load that stopped before its commit leaves partitions the readers ignore.
    stray = extracts.ingest_lines(raw.limit(50)).withColumn("txn_month", F.date_format("txn_date", "yyyy-MM"))
    stray.write.mode("overwrite").partitionBy("txn_month").parquet(f"{state}/lines/load_id=1")
    assert incremental.loaded_lines(spark, state).count() == first.rows_kept
    reports = incremental.load_all_files(spark, raw, state, files_per_load=60)
    assert reports and reports[0].load_id == 1
    assert incremental.load_all_files(spark, raw, state, files_per_load=60) == []
    loaded = incremental.loaded_lines(spark, state)
    batch = extracts.ingest_lines(raw)
    assert loaded.exceptAll(batch).count() == 0 and batch.exceptAll(loaded).count() == 0
    rejected = incremental.committed_quarantine(spark, state).drop("load_id")
    assert rejected.count() == extracts.quarantine(raw).count()


def test_a_load_picks_its_files_without_shuffling_all_lines(spark, sf0001, monkeypatch):
    picked, quarantine = [], extracts.quarantine
    monkeypatch.setattr(extracts, "quarantine", lambda raw: picked.append(raw) or quarantine(raw))
    incremental.load_next_files(spark, tables.txn_lines(spark, sf0001), fresh_dir(), max_files=5)
    assert "Exchange hashpartitioning" not in picked[0]._jdf.queryExecution().executedPlan().toString()


def test_upsert_equals_full_rebuild(spark, sf0001):
    raw = tables.txn_lines(spark, sf0001)
    overrides = tables.sku_overrides(spark, sf0001)
    state = fresh_dir()
    incremental.upsert_all(spark, raw, overrides, state, files_per_load=30)
    # Merging a load again is harmless.
    incremental.merge_into_sales(spark, state, overrides, 0)
    got = incremental.read_sales(spark, state)
    want = jobs.prepare_sales(spark, sf0001)
    keys = cleaning.SALES_GRAIN
    joined = got.alias("g").join(want.alias("w"), [F.col(f"g.{k}").eqNullSafe(F.col(f"w.{k}")) for k in keys], "full")
    stats = joined.agg(
        F.count_if(F.col("g.txn_date").isNull() | F.col("w.txn_date").isNull()).alias("unmatched"),
        F.max(F.abs(F.col("g.qty") - F.col("w.qty"))).alias("dq"),
        F.count_if(F.col("g.amount") != F.col("w.amount")).alias("damount"),
    ).first()
    assert stats["unmatched"] == 0 and stats["damount"] == 0 and stats["dq"] < 1e-9
    assert got.count() == want.count()


def test_extract_csv_reader_uses_the_declared_schema(spark):
    # A made-up extract in ISO-8859-1 with a quoted comma, an empty code and junk.
    path = os.path.join(fresh_dir(), "sales_2024-01-02.csv")
    text = (
        "Transaction Date,Sales Order No.,Customer Code,Customer Name,Customer Category Desc,Inventory Code,"
        "Inventory Desc,Qty,Total Base Amt,source_file,loaded_at\n"
        '2024-01-01,SO-1,CU1,"Café, Ltd",RETAIL,1517.0,FRESH WINGS,2,10.50,f.csv,2024-01-02 03:00:00\n'
        "2024-01-01,SO-2,CU2,NA,,,,1,3.00,f.csv,2024-01-02 03:00:00\n"
        "2024-02-30,SO-3,CU3,X,SCHOOL,TBC,Y,1,1.00,f.csv,2024-01-02 03:00:00\n"
    )
    with open(path, "w", encoding="iso-8859-1") as fh:
        fh.write(text)
    raw = extracts.read_extract_csv(spark, path)
    assert raw.schema == extracts.RAW_LINE_SCHEMA
    rows = {r["order_no"]: r for r in raw.collect()}
    assert rows["SO-1"]["customer_name"] == "Café, Ltd" and rows["SO-1"]["amount"] == Decimal("10.50")
    assert rows["SO-2"]["customer_name"] == "NA" and rows["SO-2"]["inventory_code"] is None
    assert {r["order_no"] for r in extracts.quarantine(raw).collect()} == {"SO-3"}


def test_upsert_merges_a_load_whose_run_stopped_before_the_merge(spark, sf0001):
    raw, overrides = tables.txn_lines(spark, sf0001), tables.sku_overrides(spark, sf0001)
    state = fresh_dir()
    incremental.load_next_files(spark, raw, state, max_files=10**6)  # committed to the ledger, never merged
    assert incremental.upsert_all(spark, raw, overrides, state) == []
    assert incremental.read_sales(spark, state).count() == jobs.prepare_sales(spark, sf0001).count()


def test_dates_and_codes_are_read_exactly(spark):
    rows = spark.createDataFrame([("2023-04-07", "9007199254740993"), ("2023-04-07\n", "1517.0"), ("2023-02-30", "1.5")], "d string, c string")
    found = rows.select(extracts.parsed_date(rows.d).cast("string"), extracts.parsed_sku(rows.c)).collect()
    assert [tuple(r) for r in found] == [("2023-04-07", 9007199254740993), (None, 1517), (None, None)]
