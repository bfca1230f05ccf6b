"""Exact links between sets of word shingles.

Sets are named by a fingerprint. ``similar_pairs`` compares stated pairs in
full. ``links_in_crowds`` finds the links that are left in crowds of sets that
resemble one of them, their hub, without comparing each with each.

There, every set is described by its differences from the hub. Two sets can
only be similar if they share most of the differences of one of them. Edits
made independently differ, and the shingles that an edit adds hardly recur, so
looking up the rarer half of a set's differences leaves few pairs to compare,
however many sets the crowd has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.stages import remove, stored
from pricelens.llm.words import shingle_sets, text_blocks


def fingerprint(shingles: np.ndarray) -> int | None:
    """The name of a set of shingles; an empty set has none."""
    return int.from_bytes(hashlib.blake2b(shingles, digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def whole_sets(wanted: DataFrame, docs: DataFrame, members: DataFrame, words: int, made: list[str]) -> DataFrame:
    """set_id and shingles (sorted unsigned 64-bit integers) of the ``wanted`` set_ids, stored; ``made`` gets the folders.

    ``members`` names a document of each set; sets that only documents without
    an id have are sought among all of these.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            found = shingle_sets(texts, words)
            names = list(map(fingerprint, found))
            # Rows that repeat a document's id with another text have another set.
            right = pa.array([name is not None and asked in (None, name) for name, asked in zip(names, batch.column("set_id").to_pylist())], pa.bool_())
            packed = pa.array([s.tobytes() for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), packed], ["set_id", "shingles"]).filter(right)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    named = texts.join(wanted.join(members, "set_id"), "doc_id").select("set_id", "text").mapInArrow(sets, "set_id long, shingles binary")
    nameless = texts.where("doc_id is null").select(F.lit(None).cast("long").alias("set_id"), "text").mapInArrow(sets, "set_id long, shingles binary")
    nameless = nameless.join(wanted.join(members, "set_id", "left_anti"), "set_id", "left_semi")
    # Stored before repeats are sought, so that the shuffled texts are gone by then; only rows that repeat an id make any.
    found = stored(named.unionAll(nameless), "shingle-sets", made)
    repeats = found.groupBy("set_id").count().where("count > 1")
    return found if repeats.isEmpty() else stored(found.dropDuplicates(["set_id"]), "shingle-sets", made)


def similar_pairs(pairs: DataFrame, docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets share ``percent`` of all their shingles."""
    made: list[str] = []
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    whole = whole_sets(wanted, docs, members, words, made)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                short, long = sorted((np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)), key=len)
                at = np.minimum(np.searchsorted(long, short), len(long) - 1)
                both = int((long[at] == short).sum())
                keep.append(100 * both >= percent * (len(short) + len(long) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.join(whole.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
    sides = sides.join(whole.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
    similar = stored(sides.select("a", "b", "x", "y").mapInArrow(probe, "a long, b long"), "similar-pairs")
    remove(docs.sparkSession, made)
    return similar


def differences(crowds: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """hub, set_id, root, n, differs, near, and the differences to look up.

    ``differs`` has the shingles that only one of set and hub has, those of the
    set first; the hub's are missing from many. All sets order them alike.
    ``near`` tells whether the set is similar to its hub. To share enough with a
    set that is not near, a set must have one of its first ``front`` differences
    in common with it; a set that is not near must share one of its first
    ``reach`` with a near one.
    """
    rest = 100 - percent

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for own, hub in zip(batch.column("shingles").to_pylist(), batch.column("hub_shingles").to_pylist()):
                own, hub = np.frombuffer(own, np.uint64), np.frombuffer(hub, np.uint64)
                added = np.setdiff1d(own, hub, True)
                differs = np.concatenate([added, np.setdiff1d(hub, own, True)])
                n, x = len(own), len(differs)
                near = (100 + percent) * x <= rest * (n + len(hub))
                shared = ((100 + percent) * x + rest * (len(hub) - n)) // (2 * (100 + percent)) + 1
                shared_with_near = x - rest * n // percent
                # So much of a set is in any similar one that its first shingles, here all strange to the hub, meet it too.
                most = rest * n // 100 + 1 if len(added) > rest * n // 100 else x
                limits = (min(most, x - max(s, 1) + 1) for s in (shared, shared_with_near))
                for column, value in zip(columns, (n, differs.view(np.int64), near, *limits)):
                    column.append(value)
            types = (pa.int64(), pa.list_(pa.int64()), pa.bool_(), pa.int32(), pa.int32())
            made = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("hub", "set_id", "root")), *made], ["hub", "set_id", "root", "n", "differs", "near", "front", "reach"])

    sides = crowds.join(whole, "set_id").join(whole.select(F.col("set_id").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
    schema = "hub long, set_id long, root long, n long, differs array<long>, near boolean, front int, reach int"
    return sides.select("hub", "set_id", "root", "shingles", "hub_shingles").mapInArrow(compare, schema)


def links_in_crowds(crowds: DataFrame, docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """All links (a, b) between sets of one hub that have different roots.

    ``crowds`` has hub, set_id and root, one row for each set compared with a
    hub. Sets near their hub are taken to have its root.
    """
    made: list[str] = []
    wanted = crowds.select(F.explode(F.array("hub", "set_id")).alias("set_id")).distinct()
    whole = whole_sets(wanted, docs, members, words, made)
    described = stored(differences(crowds, whole, percent), "differences", made)

    size = F.size("differs")
    common = ["hub", "root", "set_id", "n", "near", size.alias("size")]
    one = described.where("front > 0").select(*common, F.posexplode(F.slice("differs", 1, F.col("front"))).alias("at", "shingle"))
    other = described.where("reach > 0 and not near").select(*common, "front", F.posexplode(F.slice("differs", 1, F.greatest("reach", "front"))).alias("at", "shingle"))
    # Of a set that is not near, near ones may meet its first ``reach`` differences and others its first ``front``.
    meets = F.when(F.col("at") < F.col("front"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    other = other.select("hub", "shingle", F.explode(meets).alias("near_a"), *(F.col(c).alias(f"{c}_b") for c in ("root", "set_id", "n", "size", "at")))
    one = one.select("hub", "shingle", F.col("near").alias("near_a"), *(F.col(c).alias(f"{c}_a") for c in ("root", "set_id", "n", "size", "at")))
    needed = F.ceil(((100 + percent) * (F.col("size_a") + F.col("size_b")) - (100 - percent) * (F.col("n_a") + F.col("n_b"))) / (2.0 * (100 + percent)) - 1e-9)
    left = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    apart = (F.col("root_a") != F.col("root_b")) & (F.col("near_a") | (F.col("set_id_a") < F.col("set_id_b")))
    met = one.join(other, ["hub", "shingle", "near_a"]).where(apart & (left >= needed))
    met = met.select("hub", "set_id_a", "set_id_b", needed.alias("needed")).distinct()

    def side(name: str) -> DataFrame:
        return described.select("hub", F.col("set_id").alias(f"set_id_{name}"), F.col("differs").alias(f"differs_{name}"))

    both = met.join(side("a"), ["hub", "set_id_a"]).join(side("b"), ["hub", "set_id_b"])
    linked = both.where(F.size(F.array_intersect("differs_a", "differs_b")) >= F.col("needed"))
    links = stored(linked.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct(), "similar-pairs")
    remove(docs.sparkSession, made)
    return links
