"""Ranked search against a plain version, on small rows that the tests build."""

import math
import random
import re
from collections import Counter

import pytest

from featurelake.llm import lexical_search
from featurelake.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(documents, queries, best):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = []
    for item, text in queries:
        weights = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in set(terms(text))}
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * total // length
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items())
            if score > 0:
                scores.append((-score, i is None, i))
        found += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:best])]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 4))) for _ in range(400)] + ["É", "É1", "x2"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=n))
    documents = [(i * 7 % 1000, text(rng.choice([1, 5, 40, 300]))) for i in range(1000)]
    documents += [(2000 + i, documents[4][1].upper()) for i in range(90)] + [(5, documents[5][1])] * 3
    documents += [(None, documents[4][1]), (3000, None), (3001, ""), (3002, "?! \x00"), (3003, text(30_000))]
    queries = [(f"q{i}", text(rng.choice([1, 3, 30]))) for i in range(40)]
    queries += [("copy", documents[4][1]), ("null", None), ("empty", ""), ("strange", "neverseen"), (None, "É1"), ("q1", "x2")]
    return documents, queries


@pytest.mark.parametrize("block_bytes, leaf", [(2 << 20, 32), (900, 2)])
def test_ranking(spark, rows, monkeypatch, block_bytes, leaf):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERY_BYTES", block_bytes)
    documents = spark.createDataFrame([(*d, 1) for d in rows[0]], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame([(*q, 1) for q in rows[1]], "item_id string, text string, rank int")
    found = [tuple(r) for r in rank_documents(documents, queries, best=20).collect()]
    assert sorted(found, key=str) == plain_ranking(*rows, 20)


def test_pruned_nodes_hold_nothing_better(rows):
    """Every node's bound is at least the score of each of its documents."""
    import numpy as np

    rng = np.random.default_rng(1)
    first = np.arange(0, 4001, 8)
    found = np.concatenate([np.sort(rng.choice(200, 8, replace=False)) for _ in range(500)]).astype(np.int32)
    queries = lexical_search.Queries(np.arange(60, dtype=np.int32), np.array([0, 5, 5, 60]), rng.integers(1, 9000, 200))
    tree = lexical_search.BallTree(found, rng.integers(1, 10**6, 4000), first, queries)
    assert sorted(tree.rows) == list(range(500)) and len(tree.spans) > 20
    for query in range(3):
        weights = np.zeros(200, np.int64)
        own = queries.terms[queries.first[query] : queries.first[query + 1]]
        weights[own] = queries.weights[own]
        for node, bounds in enumerate(tree.bounds):
            assert tree.scores(node, weights).max() <= bounds[query]


def test_empty_tables(spark, rows):
    documents = spark.createDataFrame(rows[0], "doc_id long, text string")
    queries = spark.createDataFrame(rows[1], "item_id string, text string")
    assert rank_documents(documents.limit(0), queries).count() == 0
    assert rank_documents(documents, queries.limit(0)).count() == 0
