"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each set of word shingles gets one signature in each of several trees: a
sequence of minima under different hash functions, so that two sets agree in a
value as often as they overlap. Put in order, sets with a long common prefix
are neighbours; a run of them that share a prefix is a region. Regions begin at
a prefix of ``DEPTHS[0]`` values, which sets that overlap by 85 % miss in all
trees once in ten million times. Where more than ``CROWDED`` sets share a
prefix, it is extended, up to the last depth (once in 2,000 there).

A region is compared with its hub, the set with most neighbours over all trees
and, among equals, fewest rare shingles: for edited copies, their original. Links between sets that are not
similar to the hub are found from their differences to it (see ``set_links``),
so no region is too large and none is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import component_roots
from pricelens.llm.set_links import fingerprint, links_in_crowds, similar_pairs
from pricelens.llm.similar_documents import FREQUENT_SHINGLES, frequent_shingles
from pricelens.llm.stages import remove, stored
from pricelens.llm.words import mix, shingle_sets, text_blocks

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85
TREES = 16
DEPTHS = (3, 4, 5)
CROWDED = 256


def tree_prefixes(sets: list[np.ndarray]) -> np.ndarray:
    """Names of the prefixes of each set's signatures: an array (set, depth, tree). No set may be empty."""
    shingles, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    factors = mix(np.arange(1, TREES * DEPTHS[-1] + 1, dtype=np.uint64)) | np.uint64(1)
    names = np.zeros((len(sets), len(DEPTHS), TREES), np.uint64)
    for tree in range(TREES):
        name = np.full(len(sets), tree + 1, np.uint64)
        for k in range(DEPTHS[-1]):
            least = np.minimum.reduceat(shingles * factors[tree * DEPTHS[-1] + k], starts)
            name = mix(name * np.uint64(0x9E3779B97F4A7C15) + least)
            if k + 1 in DEPTHS:
                names[:, DEPTHS.index(k + 1), tree] = name
    return names


def rare_shingles(shingles: np.ndarray, frequent: np.ndarray) -> int:
    """How many of the shingles are not among the sorted ``frequent`` ones."""
    at = np.searchsorted(frequent, shingles)
    return len(shingles) - int((frequent[np.minimum(at, len(frequent) - 1)] == shingles).sum()) if len(frequent) else len(shingles)


def signed_documents(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n (size of the set), rare (how many of it are not frequent), set_id and the prefixes of its signatures, a column for each depth.

    Of equal sets in one partition only the first has prefixes; an empty set has no set_id.
    """
    columns = [f"depth_{d}" for d in DEPTHS]
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, words, FREQUENT_SHINGLES)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch, texts in text_blocks(batches):
            sets = shingle_sets(texts, words)
            ids = list(map(fingerprint, sets))
            new = [i for i, name in enumerate(ids) if name is not None and name not in seen and not seen.add(name)]
            prefixes = np.zeros((0, len(DEPTHS), TREES), np.uint64) if not new else tree_prefixes([sets[i] for i in new])
            row_of = dict(zip(new, range(len(new))))
            rare = [rare_shingles(s, frequent.value) if i in row_of else 0 for i, s in enumerate(sets)]
            by_depth = [[prefixes[row_of[i], d].view(np.int64) if i in row_of else None for i in range(len(ids))] for d in range(len(DEPTHS))]
            arrays = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in ([len(s) for s in sets], rare, ids)), *(pa.array(p, pa.list_(pa.int64())) for p in by_depth)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "rare", "set_id", *columns])

    schema = "doc_id long, n long, rare long, set_id long, " + ", ".join(f"{c} array<long>" for c in columns)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def regions(signed: DataFrame, made: list[str]) -> DataFrame:
    """region, set_id, n, rare and neighbours for the sets that share a region with another one.

    ``neighbours`` counts, over all trees, the sets with which a set shares the deepest prefix.
    """
    columns = [f"depth_{d}" for d in DEPTHS]
    sets = signed.where(F.col(columns[0]).isNotNull()).dropDuplicates(["set_id"])
    rows = sets.select("set_id", "n", "rare", F.explode(F.arrays_zip(*columns)).alias("at")).select("set_id", "n", "rare", "at.*")

    def counted(rows: DataFrame, column: str) -> DataFrame:
        return rows.join(rows.groupBy(column).agg(F.count("*").alias("size")).where("size > 1"), column)

    rows = stored(rows, "tree-prefixes", made)
    shared = stored(counted(rows, columns[0]), "shared-prefixes", made)
    central = counted(shared.select("set_id", columns[-1]), columns[-1]).groupBy("set_id").agg(F.sum("size").alias("neighbours"))
    found = []
    for column, deeper in zip(columns, [*columns[1:], None]):
        found.append((shared.where(F.col("size") <= CROWDED) if deeper else shared).select(F.col(column).alias("region"), "set_id", "n", "rare"))
        if deeper:
            shared = counted(shared.where(F.col("size") > CROWDED).drop("size"), deeper)
    return reduce(DataFrame.unionAll, found).join(central, "set_id", "left").fillna(0, ["neighbours"])


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id of its group) and kept for every row.

    Two documents are linked when ``percent`` of all their distinct shingles of
    ``words`` words are shared, which is confirmed on the whole sets; groups
    follow links of links. ``kept`` marks the document that names its group. A
    text with fewer words has them all as its one shingle. A null or blank text
    has none and is kept. Repeated rows stay and are marked alike. A row without
    an id is kept only if no row of its group has one. Other columns are ignored.
    """
    made: list[str] = []
    signed = stored(signed_documents(docs, words), "signatures")
    members = signed.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    near = stored(regions(signed, made), "regions", made)
    hubs = near.groupBy("region").agg(F.max(F.struct("neighbours", -F.col("rare"), "set_id", "n")).alias("hub"))
    placed = stored(near.join(hubs, "region").where("set_id != hub.set_id").select("region", "set_id", "n", F.col("hub.set_id").alias("hub"), F.col("hub.n").alias("hub_n")), "hubs", made)

    sizes_fit = 100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")
    pairs = stored(placed.where(sizes_fit).select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct(), "pairs", made)
    links = similar_pairs(pairs, docs, members, words, percent)
    roots = component_roots(links)

    grouped = placed.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    apart = grouped.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("region")
    crowds = stored(grouped.join(apart, "region", "left_semi").select("hub", "set_id", "root").distinct(), "crowds", made)
    if not crowds.isEmpty():
        roots = component_roots(links.unionAll(links_in_crowds(crowds, docs, members, words, percent)))
    remove(docs.sparkSession, made)

    named = signed.select("doc_id", "n", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    group = F.coalesce("component_id", "doc_id")
    return named.join(smallest, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), group.alias("component_id"), F.col("doc_id").eqNullSafe(group).alias("kept"))
