"""Conversations here are made up for the test."""

import hashlib
import random
from collections import defaultdict

from eddyline.llm.prefix_trie import prefix_trie

KINDS = "conv_id long, turn long, role string, text string, depth int"


def brute_force(rows, without_turns=()):
    turns = defaultdict(list)
    for c in without_turns:
        turns[c] = []
    for c, turn, role, text, _ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, t in turns.items():
        t = tuple((role, text) for *_, role, text in sorted(t))
        for d in range(len(t) + 1):
            members[t[:d]].append(c)
        ends[t].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] += sum(saved[c] for c in children[node])
    ids = lambda node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    parent = lambda node: min(members[node[:-1]]) if node else None
    return sorted(
        ((min(m), len(n), parent(n), len(m), len(children[n]), leaves[n], saved[n], ids(n)) for n, m in members.items()), key=repr
    )


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_equals_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for c in range(300):
        for turn in range(rng.choice([0, 1, 2, 3, 5, 9, 21])):
            rows.append((c, turn, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "ok é", "", None]), 0))
    rows += [(c, t, "user", "copied", 1) for c in range(400, 500) for t in range(4)]
    rows += [(7, None, "system", "first", 0), (7, 0, "user", "hi", 0), (7, 0, "user", "hi", 0), (None, 1, "user", "hi", 0)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, KINDS).repartition(5)
    all_ids = spark.range(-2, 500).withColumnRenamed("id", "conv_id")
    assert result(prefix_trie(df, all_ids)) == brute_force(rows, range(-2, 500))


def test_one_long_conversation_and_none(spark):
    rows = [(1, t, "user", str(t % 3), 0) for t in range(700)] + [(2, t, "user", str(t % 3), 0) for t in range(300)]
    df = spark.createDataFrame(rows, KINDS).repartition(3)
    assert result(prefix_trie(df)) == brute_force(rows)
    assert prefix_trie(df.filter("false")).collect() == []
    assert result(prefix_trie(df.filter("false"), df.select("conv_id"))) == brute_force([], [1, 2])
