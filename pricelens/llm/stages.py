"""Storing what one step of a job hands to the next."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricelens.session import fresh_work_path

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within it, the shuffle files behind a table are removed once the table is written.

    Nothing that follows needs them, and a lost executor costs no more than a reread.
    """
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def stored(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """The table as written to a new folder of the shared work folder and read back; ``made`` gets the folder."""
    spark = df.sparkSession
    path = fresh_work_path(spark, name)
    with shuffles_dropped(spark):
        df.write.parquet(path)
    if made is not None:
        made.append(path)
    return spark.read.parquet(path)


def remove(spark: SparkSession, made: list[str]) -> None:
    """Delete folders that ``stored`` made for tables which are no longer read."""
    while made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(made.pop())
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
