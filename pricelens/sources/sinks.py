"""Writing stage outputs as headed CSV or Parquet folders, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that make text survive a round trip unchanged: quotes doubled,
# fields may span lines, surrounding spaces kept, null written as an empty
# unquoted field and the empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace whatever is at ``path`` with ``df``; missing parent folders are created."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


# Quoted empty fields are read as this marker and turned back into '' so that
# they stay distinct from nulls (unquoted empty fields).
_EMPTY_MARK = "\u0001"


def read_back(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a written table with its declared schema."""
    if fmt == "csv":
        read_opts = dict(CSV_OPTIONS)
        read_opts["emptyValue"] = _EMPTY_MARK
        df = spark.read.options(**read_opts).schema(schema).csv(path)
        cols = [
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
        return df.select(*cols)
    return spark.read.schema(schema).parquet(path)


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` and return the stored copy, read back with ``df``'s schema."""
    schema = df.schema
    write_table(df, path, fmt)
    return read_back(df.sparkSession, path, schema, fmt)


def check_round_trip(source: DataFrame, stored: DataFrame) -> None:
    """Raise unless the stored copy equals the source as a multiset of rows.

    Both are grouped together, so that each row is shuffled once.
    """
    names = [f"c{i}" for i in range(len(source.columns))]
    sides = source.toDF(*names).withColumn("copies", F.lit(1)).unionAll(stored.toDF(*names).withColumn("copies", F.lit(-1)))
    if not sides.groupBy(*names).agg(F.sum("copies").alias("copies")).where("copies != 0").isEmpty():
        raise ValueError("written table differs from its source")
