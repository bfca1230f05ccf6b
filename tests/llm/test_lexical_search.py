"""Ranked lexical search against scoring every document."""

import math
import random
import re
from collections import Counter

from pricelens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def ranked_by_scoring_all(docs, items, k=10):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    documents, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    often = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 100 - 90 + 90 * c.total() * documents // length
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * often[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms_of(text))
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


def test_ranking_equals_scoring_all(spark, monkeypatch):
    chance = random.Random(4)
    languages = [[f"{a}{i}" for i in range(300)] for a in ("x", "É", "z")]
    docs = [(0, None), (1, ""), (2, "..."), (3, "X1 x1-x1_x2 x 7"), (None, "x1 x2 x3")]
    for i in range(10, 700):
        words = chance.choices(languages[i % 3], range(300, 0, -1), k=chance.choice([3, 40, 90]))
        docs.append((i, " ".join(words)))
    docs += [(900 + i, docs[20][1]) for i in range(15)] + [docs[30]]
    items = [(i, " ".join(chance.choices(languages[i % 3], k=20))) for i in range(25)] + [(50, None), (51, "unheard"), (52, docs[20][1]), (3, "x5 x6"), (None, "z1")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    expected = ranked_by_scoring_all(docs, items)
    assert sorted(map(tuple, lexical_search.rank_documents(table, asked).collect()), key=str) == expected
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 12)
    assert sorted(map(tuple, lexical_search.rank_documents(table, asked).collect()), key=str) == expected
    assert lexical_search.rank_documents(table.limit(0), asked).count() == 0 == lexical_search.rank_documents(table, asked.limit(0)).count()


def test_pruning_skips_documents_that_cannot_rank():
    chance = random.Random(6)
    vectors = lexical_search.np.zeros((600, 60))
    for i, row in enumerate(vectors):
        row[chance.sample(range(20 * (i % 3), 20 * (i % 3) + 20), 6)] = chance.randint(1, 9) * 1000
    balls = lexical_search.grow_tree(vectors)
    query = lexical_search.np.append(lexical_search.np.full(20, 7.0), lexical_search.np.zeros(40))
    scores = vectors @ query
    bounds = lexical_search.bounds_of(balls, query[:, None])[:, 0]
    assert all(scores[b.at].max() <= bound for b, bound in zip(balls, bounds))
    best = lexical_search.Best(3)
    assert lexical_search.search_tree(balls, bounds.tolist(), query, lexical_search.np.arange(600, dtype=object), best) < 300
    assert best.top == sorted((-int(s), False, i) for i, s in enumerate(scores))[:3]
