"""Groups of documents whose word shingles overlap by a stated share.

A T-occurrence search over inverted lists. Shingles are put in one order for
all documents, frequent ones last. Two sets that are similar enough must share
some of the first of their shingles, so only these get inverted lists; the
long lists of frequent shingles are never merged. Merging a document's short
lists counts how often every other document occurs in them. Those that occur
often enough to reach the required overlap, were all later shingles shared, are
kept, and the rest of their shingles is looked up by binary search.

Equal sets count as one. Candidates are first sought between each list's
members and its first member only, which joins most near copies without
listing their pairs. Then those that are still in different groups are sought:
short lists are merged; members of a long list are told apart by what
distinguishes them from its first member (see ``set_links``), as merging it
would take time that grows with the square of its length. Pairs that meet in
any long list are found there, all others meet in short lists only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.components import component_roots
from pricelens.llm.set_links import fingerprint, links_in_crowds, similar_pairs
from pricelens.llm.stages import remove, shuffles_dropped, stored
from pricelens.llm.words import shingle_sets, text_blocks

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
FREQUENT_SHINGLES = 1 << 19
SHORT_LIST = 32


def frequent_shingles(docs: DataFrame, words: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted shingles, rank by frequency) of the ``most`` most frequent shingles.

    Each task counts all shingles of its documents and reports those that it
    met twice or more. The counts only set the order in which shingles are
    compared: any order gives the same groups.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for _, texts in text_blocks(batches):
            sets = shingle_sets(texts, words)
            waiting += sets
            size += sum(map(len, sets))
            if size > 1 << 22:
                yield repeated(waiting)
                waiting, size = [], 0
        if waiting:
            yield repeated(waiting)

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, times = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(shingles[times > 1].view(np.int64)), pa.array(times[times > 1])], ["shingle", "times"])

    counted = docs.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    with shuffles_dropped(docs.sparkSession):
        top = counted.orderBy(F.desc("times"), "shingle").limit(most).toArrow()
    shingles, times = (top.column(c).to_numpy() for c in ("shingle", "times"))
    by_times = np.lexsort((shingles, times))
    shingles = shingles[by_times].view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], order


def shingle_prefixes(docs: DataFrame, words: int, percent: int, most: int) -> DataFrame:
    """doc_id, n (size of the set), set_id (its fingerprint) and the first shingles in the common order.

    Of equal sets in one partition only the first has shingles; an empty set has no set_id.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, words, most))

    def first(grams: np.ndarray) -> np.ndarray:
        shingles, ranks = frequent.value
        count = len(grams) - -(-percent * len(grams) // 100) + 1
        if not len(shingles):
            return grams[:count]
        at = np.minimum(np.searchsorted(shingles, grams), len(shingles) - 1)
        known = shingles[at] == grams
        rare = grams[~known][:count]
        return np.concatenate([rare, grams[known][np.argsort(ranks[at[known]])][: count - len(rare)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch, texts in text_blocks(batches):
            sets = shingle_sets(texts, words)
            ids = list(map(fingerprint, sets))
            prefixes = []
            for name, grams in zip(ids, sets):
                prefixes.append(None if name is None or name in seen else first(grams).view(np.int64))
                seen.add(name)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n", "set_id", "prefix"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, set_id long, prefix array<long>")


def inverted_lists(prefixes: DataFrame, percent: int, kept: list[str]) -> DataFrame:
    """The lists of two sets or more: shingle, set_id, n, most, and the same of the list's first set.

    ``most`` bounds how much the set can overlap with another one in the list.
    Of its shingles that come earlier in the common order, those in no list are
    not in the other set either, which would have them among its first as well.
    Entries that cannot reach the overlap with a set of any size are left out.
    ``kept`` gets the folder of the lists.
    """
    made: list[str] = []
    postings = prefixes.select("set_id", "n", F.posexplode("prefix").alias("at", "shingle"))
    in_list = Window.partitionBy("shingle").orderBy("set_id")
    near = postings.withColumns({"next": F.lead("set_id").over(in_list), "first": F.first("set_id").over(in_list)})
    last_copy = ~F.col("next").eqNullSafe(F.col("set_id"))
    alone = (F.col("set_id") == F.col("first")) & F.col("next").isNull()
    shared = stored(near.where(last_copy & ~alone).drop("next", "first"), "shared-shingles", made)

    absent = F.col("at") - F.row_number().over(Window.partitionBy("set_id").orderBy("at")) + 1
    bounded = shared.withColumn("most", F.col("n") - absent).where(100 * F.col("most") >= percent * F.col("n"))
    # A list begins with the set that has most in common with others: the original of edited copies.
    by_bound = Window.partitionBy("shingle").orderBy(F.col("n") - F.col("most"), "set_id")
    lists = bounded.drop("at").withColumns({f"first_{c}": F.first(c).over(by_bound) for c in ("set_id", "n", "most")})
    lists = stored(lists, "inverted-lists", kept)
    remove(prefixes.sparkSession, made)
    return lists


def needed(percent: int) -> Column:
    """Least overlap of similar sets of the sizes n_a and n_b."""
    return F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100.0 + percent) - 1e-9)


def can_reach(percent: int) -> Column:
    """Whether two sets that meet in a list can overlap enough, by their sizes and bounds."""
    sizes_fit = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return sizes_fit & (F.least("most_a", "most_b") >= needed(percent))


def often_enough(meetings: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that meet in enough lists to be similar if all their later shingles are shared.

    One of the two has no listed shingle after the other's last one; of its own
    shingles, all but ``percent`` of the set less one have lists.
    """
    counted = meetings.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    unlisted = F.ceil(percent * F.greatest("n_a", "n_b") / 100.0 - 1e-9) - 1
    return counted.where(F.col("shared") + unlisted >= needed(percent)).select("a", "b")


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, frequent: int = FREQUENT_SHINGLES) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest document id of its group, for every row.

    Two documents are linked when ``percent`` of all their distinct shingles of
    ``words`` words are shared; groups follow links of links. A text with fewer
    words has them all as its one shingle. A null or blank text has none and is
    a group of its own, also if it repeats. Rows that repeat a document stay.
    """
    spark = docs.sparkSession
    wide: list[str] = []
    listed: list[str] = []
    compared: list[str] = []
    prefixes = stored(shingle_prefixes(docs, words, percent, frequent), "shingle-prefixes", wide)
    sets = stored(prefixes.select("doc_id", "n", "set_id"), "document-sets")
    members = sets.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    lists = inverted_lists(prefixes, percent, listed)
    remove(spark, wide)

    def side(name: str, first: str = "") -> list[Column]:
        return [F.col(f"{first}set_id").alias(name), *(F.col(f"{first}{c}").alias(f"{c}_{name}") for c in ("n", "most"))]

    with_first = lists.select(*side("a", "first_"), *side("b")).where((F.col("a") != F.col("b")) & can_reach(percent))
    links = similar_pairs(stored(with_first.select("a", "b").distinct(), "pairs", compared), docs, members, words, percent)
    roots = component_roots(links)

    of_list = Window.partitionBy("shingle")
    others = lists.where("set_id != first_set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    spread = {"low": F.min("root").over(of_list), "high": F.max("root").over(of_list), "length": F.count("*").over(of_list)}
    mixed = stored(others.withColumns(spread).where("low < high").drop("low", "high"), "mixed-lists", compared)
    remove(spark, listed)
    short = mixed.where(F.col("length") <= SHORT_LIST)
    one = short.select("shingle", F.col("root").alias("root_a"), *side("a"))
    other = short.select("shingle", F.col("root").alias("root_b"), *side("b"))
    meetings = one.join(other, "shingle").where((F.col("root_a") < F.col("root_b")) & can_reach(percent))
    apart = stored(often_enough(meetings, percent), "pairs", compared)
    crowds = stored(mixed.where(F.col("length") > SHORT_LIST).select(F.col("first_set_id").alias("hub"), "set_id", "root").distinct(), "crowds", compared)
    later = [] if apart.isEmpty() else [similar_pairs(apart, docs, members, words, percent)]
    if not crowds.isEmpty():
        later.append(links_in_crowds(crowds, docs, members, words, percent))
    remove(spark, compared)
    if later:
        roots = component_roots(reduce(DataFrame.unionAll, later, links))

    named = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
