"""Exact ranks and quantiles without moving a whole table into one task.

Spark's un-partitioned ``row_number()`` and the exact ``percentile`` aggregate
both funnel every row through one task. ``with_global_index`` range-partitions
the data and adds per-partition offsets; ``cent_codes`` ranks cent-rounded
values inside bounded buckets; ``exact_quantiles`` brackets each target rank
with a sketch and finishes with a counting pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import reliable_checkpoint


def with_global_index(df: DataFrame, order_cols: Sequence[str], index_col: str = "idx") -> DataFrame:
    """Add a 0-based position of each row in the order of ``order_cols``.

    Rows with equal keys get distinct, consecutive positions in an unspecified
    order. The sorted table is checkpointed in the shared folder so the
    positions do not change if a partition is recomputed.
    """
    cols = list(order_cols)
    sorted_df = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    sorted_df = reliable_checkpoint(sorted_df)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    tagged = tagged.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # One row per partition: a size bound that does not grow with the data.
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, F.col("_off") + F.col("_local"))
        .drop("_pid", "_mono", "_local", "_off")
    )


def cent_codes(prices: DataFrame, key: str, start: Column | int, code_col: str = "code") -> DataFrame:
    """Number distinct cent-rounded values start, start+1, ... in ascending order.

    Values rounded to cents fall into unit-wide buckets of at most 100
    distinct values each, so the rank inside a bucket is a window over at most
    100 rows and the bucket offsets are a running sum over one row per bucket.
    The numbering is exact and deterministic and needs no global sort.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    distinct = prices.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("_bucket", F.floor(F.col(key)))
    inner = distinct.withColumn("_in", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1)
    counts = distinct.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return inner.join(offsets, "_bucket").select(key, (start_col + F.col("_off") + F.col("_in")).cast("long").alias(code_col))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 100_000
) -> dict[tuple[str, float], float | None]:
    """Exact, linearly interpolated quantiles of several columns, in two passes.

    Quantile p of n non-null values sits at 0-based position p * (n - 1)
    between the order statistics k = floor(p (n - 1)) and k + 1 (NumPy's
    default). A first aggregation computes n and a quantile sketch that
    brackets those ranks; a second counts the values below each bracket and
    gathers the distinct values inside it with their counts. Brackets hold
    about 6 n / ``accuracy`` values, a bound that is checked: a bracket that
    misses its ranks is widened and counted again.
    """
    cols = list(columns)
    probs = list(probs)
    x = {c: F.col(c).cast("double") for c in cols}
    delta = 3.0 / accuracy
    result: dict[tuple[str, float], float | None] = {}
    widen = 1.0
    pending = [(c, p) for c in cols for p in probs]
    counts = df.agg(*[F.count(x[c]).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    n_of = {c: int(counts[f"n{i}"]) for i, c in enumerate(cols)}
    for c, p in list(pending):
        if n_of[c] == 0:
            result[(c, p)] = None
            pending.remove((c, p))
    for _ in range(6):
        if not pending:
            break
        fr = {}
        for c, p in pending:
            d = delta * widen
            fr[(c, p)] = (max(0.0, p - d), min(1.0, p + d))
        sketch_aggs = []
        for j, (c, p) in enumerate(pending):
            lo_f, hi_f = fr[(c, p)]
            sketch_aggs.append(F.percentile_approx(x[c], [lo_f, hi_f], accuracy).alias(f"s{j}"))
            sketch_aggs.append(F.min(x[c]).alias(f"mn{j}"))
            sketch_aggs.append(F.max(x[c]).alias(f"mx{j}"))
        srow = df.agg(*sketch_aggs).first()
        brackets = {}
        for j, (c, p) in enumerate(pending):
            lo, hi = srow[f"s{j}"]
            if widen >= 3 ** 5:
                lo, hi = srow[f"mn{j}"], srow[f"mx{j}"]
            if (p - delta * widen) <= 0:
                lo = srow[f"mn{j}"]
            if (p + delta * widen) >= 1:
                hi = srow[f"mx{j}"]
            brackets[(c, p)] = (float(lo), float(hi))
        below = df.agg(
            *[F.count_if(x[c] < F.lit(brackets[(c, p)][0])).alias(f"b{j}") for j, (c, p) in enumerate(pending)]
        ).first()
        parts = None
        for j, (c, p) in enumerate(pending):
            lo, hi = brackets[(c, p)]
            part = (
                df.where(x[c].between(F.lit(lo), F.lit(hi)))
                .groupBy(x[c].alias("v"))
                .agg(F.count(F.lit(1)).alias("cnt"))
                .select(F.lit(j).alias("j"), "v", "cnt")
            )
            parts = part if parts is None else parts.unionByName(part)
        # Bounded: each bracket spans about 6 n / accuracy ranks.
        gathered: dict[int, list[tuple[float, int]]] = {}
        for r in parts.collect():
            gathered.setdefault(int(r["j"]), []).append((float(r["v"]), int(r["cnt"])))
        still = []
        for j, (c, p) in enumerate(pending):
            n = n_of[c]
            pos = p * (n - 1)
            k = int(math.floor(pos))
            k2 = min(k + 1, n - 1)
            start = int(below[f"b{j}"])
            vals = sorted(gathered.get(j, []))
            total = start + sum(cnt for _, cnt in vals)
            if start > k or total < k2 + 1:
                still.append((c, p))
                continue

            def at(rank: int) -> float:
                seen = start
                for v, cnt in vals:
                    seen += cnt
                    if rank < seen:
                        return v
                return vals[-1][0]

            v_lo, v_hi = at(k), at(k2)
            frac = pos - k
            result[(c, p)] = v_lo + frac * (v_hi - v_lo)
        pending = still
        widen *= 3
    return result
