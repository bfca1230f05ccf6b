"""Both searches for near copies against a comparison of all pairs."""

import os
import random

import pytest

from pricelens.llm import lsh_forest, set_links, similar_documents, words
from pricelens.session import checkpoint_root


def edited(chance, original, edits):
    copy = list(original)
    for _ in range(edits):
        at = chance.randrange(len(copy))
        copy[at : at + chance.randint(0, 1)] = [f"e{chance.randrange(10**6)}"] * chance.randint(0, 1)
    return copy


def groups_by_all_pairs(texts, size, percent):
    sets = [set(s.tolist()) for s in words.shingle_sets([(t or "").encode() for t in texts], size)]
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            both = len(one & other)
            if both and 100 * both >= percent * (len(one) + len(other) - both):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.fixture(scope="module")
def crowded_texts():
    """Made-up texts: copies of one original with few to many edits, some sharing edits, and unrelated texts."""
    chance = random.Random(11)
    original = [f"w{chance.randrange(300)}" for _ in range(150)]
    texts = [None, "", " \n", "two words", "TWO words", "one", " ".join(original)]
    for _ in range(130):
        copy = edited(chance, original, chance.randint(0, 14))
        texts.append(" ".join(copy))
        if chance.random() < 0.3:
            texts.append(" ".join(edited(chance, copy, chance.randint(0, 8))))
    for _ in range(30):
        texts.append(" ".join(f"w{chance.randrange(300)}" for _ in range(chance.randint(1, 200))))
        texts.append(" ".join([*original[:60], *(f"u{chance.randrange(10**6)}" for _ in range(chance.randint(0, 90)))]))
    return texts


@pytest.mark.parametrize(("search", "size", "percent"), [(similar_documents.similar_groups, 5, 75), (lsh_forest.near_duplicates, 3, 85)])
def test_groups_in_a_crowd_equal_all_pairs(spark, crowded_texts, search, size, percent):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(crowded_texts)], "doc_id long, text string, n long, region string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in search(docs).collect()}
    assert found == groups_by_all_pairs(crowded_texts, size, percent)


def test_differences_find_every_link_between_groups(spark, crowded_texts):
    """Every set but the hub's neighbours is its own group, so all links between such sets must be found."""
    sets = {set_links.fingerprint(s): s for s in words.shingle_sets([(t or "").encode() for t in crowded_texts], 5) if len(s)}
    hub = set_links.fingerprint(words.shingle_sets([crowded_texts[6].encode()])[0])

    def similar(one, other):
        both = len(set(sets[one].tolist()) & set(sets[other].tolist()))
        return 100 * both >= 75 * (len(sets[one]) + len(sets[other]) - both)

    roots = {s: hub if similar(s, hub) else s for s in sets}
    crowds = spark.createDataFrame([(hub, s, roots[s]) for s in sets if s != hub], "hub long, set_id long, root long")
    docs = spark.createDataFrame(list(enumerate(crowded_texts)), "doc_id long, text string")
    names = [set_links.fingerprint(s) for s in words.shingle_sets([(t or "").encode() for t in crowded_texts])]
    members = spark.createDataFrame([(n, i) for i, n in enumerate(names) if n is not None], "set_id long, doc_id long").dropDuplicates(["set_id"])
    found = {frozenset((r.a, r.b)) for r in set_links.links_in_crowds(crowds, docs, members, 5, 75).collect()}
    assert found == {frozenset((a, b)) for a in sets for b in sets if a < b and hub not in (a, b) and roots[a] != roots[b] and similar(a, b)}
    assert found


def test_odd_rows_of_near_duplicates(spark):
    text = " ".join(f"a{i}" for i in range(60))
    rows = [(None, text), (7, text), (7, text), (9, text + " b"), (None, "no id here at all"), (3, None), (4, " ")]
    found = sorted(map(tuple, lsh_forest.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert found == sorted([(None, 58, 7, False), (7, 58, 7, True), (7, 58, 7, True), (9, 59, 7, False), (None, 3, None, True), (3, 0, 3, True), (4, 0, 4, True)], key=str)
    assert lsh_forest.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_inverted_lists_are_dropped_when_groups_are_known(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"{text} end{i}") for i in range(6)], "doc_id long, text string")
    assert {r.component_id for r in similar_documents.similar_groups(docs).collect()} == {0}
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before}
    assert not left & {"shingle-prefixes", "inverted-lists", "mixed-lists", "crowds", "pairs"}
