"""The backoff model against a plain version that holds everything in memory."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from pricelens.llm import backoff_model as bm


def plain_tokens(text):
    return [*(text or "").lower().split(), "</end>"]


@pytest.fixture(scope="module")
def corpus():
    chance = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(chance.choices(words, [1 / (i + 1) for i in range(60)], k=chance.randint(0, 80))) for _ in range(200)]
    return [*texts, None, "", "Only Here only here only here", texts[0]]


def test_scores_equal_a_plain_model_that_sums_to_one(spark, corpus, monkeypatch):
    monkeypatch.setattr(bm, "FREQUENT_TERMS", 8)
    train = spark.createDataFrame([(i, t) for i, t in enumerate(corpus)], "doc_id long, text string")
    asked = [*corpus, "w0 unheard w1 w2 w0 w1", "w0 w1 " * 3000]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(asked)] + [(None, "w0 w1", 1.0)], "doc_id long, text string, score double")
    fitted = bm.fit(train)
    got = {r.doc_id: r for r in bm.score_documents(docs, fitted).collect()}
    assert len(got) == len(asked) + 1

    single = Counter(t for text in corpus for t in plain_tokens(text))
    pairs = Counter(p for text in corpus for p in zip(["<start>", *plain_tokens(text)], plain_tokens(text)))
    triples = Counter(p for text in corpus for p in zip(["<start>", *plain_tokens(text)], plain_tokens(text), plain_tokens(text)[1:]))
    total, different = sum(single.values()), len(single)
    assert (fitted.tokens, fitted.different) == (total, different)
    after = single | {"<start>": len(corpus)}
    shares, triple_shares = ([*bm.discounts([sum(c == r for c in runs.values()) for r in range(1, 7)]), 1.0] for runs in (pairs, triples))

    def alone(w):
        return (single[w] + 1) / (total + different + 1)

    def seen(h, w):
        r = pairs[h, w]
        return shares[min(r, 6) - 1] * r / (after[h] + 1)

    weight = {}
    for h in after:
        known = [w for g, w in pairs if g == h]
        weight[h] = (1 - sum(seen(h, w) for w in known)) / (1 - sum(map(alone, known)))

    def chance_of(h, w):
        return seen(h, w) if (h, w) in pairs else weight.get(h, 1) * alone(w)

    following = {}
    for g, h, w in triples:
        following.setdefault((g, h), {})[w] = triple_shares[min(triples[g, h, w], 6) - 1] * triples[g, h, w] / (pairs[g, h] + 1)
    pair_weight = {c: (1 - sum(known.values())) / (1 - sum(chance_of(c[1], w) for w in known)) for c, known in following.items()}

    def chance_after_two(g, h, w):
        return following.get((g, h), {}).get(w) or pair_weight.get((g, h), 1) * chance_of(h, w)

    for h in after:
        assert math.isclose(sum(chance_of(h, w) for w in [*single, "unheard"]), 1)
    for g, h in list(following)[:50]:
        assert math.isclose(sum(chance_after_two(g, h, w) for w in [*single, "unheard"]), 1)
    for i, text in enumerate(asked):
        tokens = plain_tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(t in single for t in tokens))
        assert math.isclose(got[i].base_score, sum(math.log10(alone(t)) for t in tokens), rel_tol=1e-9)
        score = math.log10(chance_of("<start>", tokens[0])) + sum(math.log10(chance_after_two(*run)) for run in zip(["<start>", *tokens], tokens, tokens[1:]))
        assert math.isclose(got[i].score, score, rel_tol=1e-9)


def test_empty_corpus(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = bm.score_documents(docs, bm.fit(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)
    assert np.isclose(row.base_score, 0)
