"""Incremental loading of delivered extract files and in-place upkeep of the sales table.

State lives in a folder on shared storage:

* ``ledger/``     one row per loaded file with its load id: the commit record.
* ``lines/load_id=N/txn_month=M/``  typed lines first accepted by load N.
* ``quarantine/load_id=N/``  rejected rows of load N, with the reason.
* ``sales/year=Y/month=M/``  the cleaned sales table (upsert only).

A load picks the files not yet in the ledger in order of (loaded_at,
source_file), writes its lines and rejects into its own partitions and
appends its ledger rows last. Readers only see loads present in the ledger,
so a load that stops half-way is invisible and is redone, overwriting the same
partitions, on the next run. Loading the same files again changes nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import cleaning
from pricelens.sources import extracts

log = logging.getLogger(__name__)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("load_id", T.LongType()),
    ]
)


@dataclass
class LoadReport:
    load_id: int
    files: int
    rows_read: int
    rows_rejected: int
    rows_kept: int


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/ledger"
    if not _exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def committed_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Typed lines of every committed load."""
    path = f"{state_dir}/lines"
    if not _exists(spark, path):
        schema = T.StructType(
            [*extracts.LINE_SCHEMA.fields, T.StructField("load_id", T.LongType()), T.StructField("txn_month", T.StringType())]
        )
        return spark.createDataFrame([], schema)
    lines = spark.read.parquet(path)
    loads = read_ledger(spark, state_dir).select("load_id").distinct()
    return lines.join(loads, "load_id", "left_semi")


def committed_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/quarantine"
    if not _exists(spark, path):
        return None
    loads = read_ledger(spark, state_dir).select("load_id").distinct()
    return spark.read.parquet(path).join(loads, "load_id", "left_semi")


def _null_safe_anti_join(new: DataFrame, old: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        term = new[c].eqNullSafe(old[c])
        cond = term if cond is None else cond & term
    return new.join(old, cond, "left_anti")


def load_next_files(spark: SparkSession, raw: DataFrame, state_dir: str, max_files: int | None = None) -> LoadReport | None:
    """Load the next files (at most ``max_files``) that the ledger does not list yet.

    Returns None when every file is loaded.
    """
    ledger = read_ledger(spark, state_dir)
    files = raw.select("source_file", "loaded_at").distinct().join(ledger.select("source_file"), "source_file", "left_anti")
    ordered = files.orderBy("loaded_at", "source_file")
    if max_files is not None:
        ordered = ordered.limit(max_files)
    # The file list is metadata: one row per delivered file of this load.
    batch_files = ordered.collect()
    if not batch_files:
        return None
    last = ledger.agg(F.max("load_id")).first()[0]
    load_id = 0 if last is None else int(last) + 1
    chosen = spark.createDataFrame([(r["source_file"], r["loaded_at"]) for r in batch_files], "source_file string, loaded_at timestamp")
    # Without the hint the planner does not know that the list is small, and shuffles every delivered line.
    batch_raw = raw.join(F.broadcast(chosen.select("source_file")), "source_file", "left_semi").select(*raw.columns)

    rejected = extracts.quarantine(batch_raw)
    rejected.write.mode("overwrite").parquet(f"{state_dir}/quarantine/load_id={load_id}")

    fresh = extracts.ingest_lines(batch_raw).withColumn("txn_month", F.date_format("txn_date", "yyyy-MM")).persist()
    # Only lines of the same month can repeat: stored lines are partitioned by
    # month, so the comparison reads just the months this load touches.
    months = [r[0] for r in fresh.select("txn_month").distinct().collect()]
    earlier = committed_lines(spark, state_dir)
    if "txn_month" in earlier.columns and months:
        earlier = earlier.where(F.col("txn_month").isin(months)).select(*extracts.CONTENT_COLUMNS)
        new_lines = _null_safe_anti_join(fresh, earlier, extracts.CONTENT_COLUMNS)
    else:
        new_lines = fresh
    new_lines.write.mode("overwrite").partitionBy("txn_month").parquet(f"{state_dir}/lines/load_id={load_id}")
    fresh.unpersist()

    stored = spark.read.parquet(f"{state_dir}/lines/load_id={load_id}")
    report = LoadReport(
        load_id=load_id,
        files=len(batch_files),
        rows_read=batch_raw.count(),
        rows_rejected=spark.read.parquet(f"{state_dir}/quarantine/load_id={load_id}").count(),
        rows_kept=stored.count(),
    )
    # Commit: the ledger rows make the load visible.
    chosen.withColumn("load_id", F.lit(load_id).cast("long")).write.mode("append").parquet(f"{state_dir}/ledger")
    log.info(
        "load %d: %d files, %d rows read, %d rejected, %d repeated, %d kept",
        load_id,
        report.files,
        report.rows_read,
        report.rows_rejected,
        report.rows_read - report.rows_rejected - report.rows_kept,
        report.rows_kept,
    )
    return report


def load_all_files(spark: SparkSession, raw: DataFrame, state_dir: str, files_per_load: int | None = None) -> list[LoadReport]:
    """Run loads until every delivered file is in the ledger; safe to call again."""
    reports = []
    while True:
        rep = load_next_files(spark, raw, state_dir, files_per_load)
        if rep is None:
            return reports
        reports.append(rep)


def loaded_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The typed line table as loaded so far (ingest columns only)."""
    return committed_lines(spark, state_dir).select(*[f.name for f in extracts.LINE_SCHEMA.fields])


def _lines_without_partitions(lines: DataFrame) -> DataFrame:
    return lines.drop("load_id", "txn_month")


# ------------------------------------------------------------------ sales table upkeep


def _uncoded_sales(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """Sales rows at the grain with null SKUs left null (codes are given on read)."""
    prepared = cleaning.with_unit_price(
        cleaning.fill_customer_category(cleaning.canonical_descriptions(cleaning.drop_customer_name(lines), overrides))
    )
    return cleaning.with_features(cleaning.roll_up_to_grain(prepared))


def merge_into_sales(spark: SparkSession, state_dir: str, overrides: DataFrame, load_id: int) -> None:
    """Rebuild the sales partitions (months) that load ``load_id`` touched.

    Each touched month is recomputed from all committed lines of that month and
    overwritten in place, so the table always equals a full rebuild and a
    repeated merge is harmless.
    """
    lines = committed_lines(spark, state_dir)
    # Lines are stored by month, so only the folders of these months are read.
    months = [r[0] for r in lines.where(F.col("load_id") == load_id).select("txn_month").distinct().collect()]
    rows = _uncoded_sales(_lines_without_partitions(lines.where(F.col("txn_month").isin(months))), overrides)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(f"{state_dir}/sales")
    )


def read_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored sales table with surrogate codes assigned over all rows."""
    stored = spark.read.parquet(f"{state_dir}/sales")
    rows = stored.select(*cleaning.SALES_COLUMNS)
    coded = cleaning.assign_surrogate_codes(rows, cleaning.surrogate_code_map(rows))
    return coded.select(*cleaning.SALES_COLUMNS)


def merge_pending(spark: SparkSession, state_dir: str, overrides: DataFrame) -> None:
    """Merge every committed load that is not yet recorded as merged.

    A load is recorded only after its merge, so one that was cut short is
    merged again by the next run; merging twice changes nothing.
    """
    path = f"{state_dir}/merged_loads"
    loads = read_ledger(spark, state_dir).select("load_id").distinct()
    if _exists(spark, path):
        loads = loads.join(spark.read.schema("load_id long").parquet(path), "load_id", "left_anti")
    for row in loads.orderBy("load_id").collect():
        merge_into_sales(spark, state_dir, overrides, row.load_id)
        spark.createDataFrame([(row.load_id,)], "load_id long").write.mode("append").parquet(path)


def upsert_all(spark: SparkSession, raw: DataFrame, overrides: DataFrame, state_dir: str, files_per_load: int | None = None) -> list[LoadReport]:
    """Load every pending file and merge each load into the sales table, first of all what an earlier run left unmerged."""
    merge_pending(spark, state_dir, overrides)
    reports = []
    while True:
        rep = load_next_files(spark, raw, state_dir, files_per_load)
        if rep is None:
            return reports
        merge_pending(spark, state_dir, overrides)
        reports.append(rep)


def files_per_load_for(spark: SparkSession, raw: DataFrame, loads: int) -> int:
    """Files per load that splits the delivered files into about ``loads`` loads."""
    n = raw.select("source_file").distinct().count()
    return max(1, -(-n // max(1, loads)))
