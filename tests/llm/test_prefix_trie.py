"""The trie against a plain one, on small conversations that the tests build."""

import hashlib
import random
import re

from featurelake.llm.prefix_trie import build_trie, number_turns

COLUMNS = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"


def plain_trie(conversations):
    """Every node by brute force, from ``{id: [(role, text), ...]}``."""
    members = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)

    def saved(node):
        return (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), sum(map(saved, below)), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_of_long_and_short_conversations(spark):
    # Made-up turns: few different ones, so that beginnings are shared, and conversations of up to 40 turns.
    rng = random.Random(4)
    texts = ["yes", "no  no", "", " \t", "one two three"]
    conversations = {}
    for i in range(120):
        known = rng.choice(list(conversations.values())) if conversations else []
        turns = [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 3, 8, 20]))]
        conversations[i * 3] = (known[: rng.choice([0, 2, 7, 8, 9, 16, 17])] + turns)[:40]
    conversations[1000] = conversations[1001] = conversations[3]
    rows = [(i, n, *turn) for i, turns in conversations.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    ids = spark.createDataFrame([(i,) for i in conversations], "id long")
    found = build_trie(number_turns(table), ids).select(*COLUMNS).collect()
    expected = plain_trie(conversations)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_order_of_turns(spark):
    # Made-up turns: missing and repeated numbers, missing values, and numbers far apart.
    rows = [(1, 5000, "b", "x"), (1, None, None, "last"), (1, 3, "a", None), (1, 3, "a", None), (1, 3, "a", "B"), (1, -2000, "c", "é"), (None, 1, "a", "b")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, place int")
    found = [tuple(r) for r in number_turns(table).orderBy("place").collect()]
    assert found == [(1, 1, "", "last"), (1, 2, "c", "é"), (1, 3, "a", ""), (1, 4, "a", ""), (1, 5, "a", "B"), (1, 6, "b", "x")]


def test_without_turns_or_conversations(spark):
    none = number_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert build_trie(none).count() == 0
    root = build_trie(none, spark.createDataFrame([(10,), (9,), (None,)], "id long")).collect()
    assert [tuple(r) for r in root] == [(9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())]
