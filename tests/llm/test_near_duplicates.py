import random
import re
import timeit
import tracemalloc

import numpy as np
import pytest

from eddyline.llm import near_duplicates
from eddyline.llm.components import connected_components
from eddyline.llm.near_duplicates import near_duplicate_groups
from eddyline.llm.words import distinct

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[s : s + n]) for s in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus(rng, size):
    """Made-up texts: groups of edited copies around shared passages, short texts and odd ones."""
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(300))
    passages = [[word() for _ in range(rng.randrange(5, 60))] for _ in range(6)]
    bases = [[w for _ in range(rng.randrange(1, 4)) for w in rng.choice(passages)] + [word() for _ in range(rng.randrange(40))] for _ in range(12)]
    texts = [None, "", "  ", "One", "one", "two words", "Two\tWORDS", "two words."]
    while len(texts) < size:
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(zip(rng.sample(range(10 * size), size), texts))


@pytest.mark.parametrize("n,percent,few,block", [(3, 90, 64, 1000), (5, 80, 2, 1000), (1, 70, 4, 20)])
def test_equals_brute_force(spark, monkeypatch, n, percent, few, block):
    monkeypatch.setattr(near_duplicates, "FEW_NODES", few)
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block)
    rows = corpus(random.Random(n), 400)
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int").repartition(3)
    want = brute_force(rows, n, percent)
    assert len({c for _, c in want.values()}) < 380
    assert {r[0]: (r[1], r[2]) for r in near_duplicate_groups(df, n, percent).collect()} == want


def test_frequent_shingles_are_found_by_pairs(spark, monkeypatch):
    """With every shingle counted as frequent, pairs within classes alone find all links."""
    ranks = near_duplicates.frequency_ranks
    monkeypatch.setattr(near_duplicates, "frequency_ranks", lambda docs, n: (ranks(docs, n)[0], 0))
    rows = corpus(random.Random(7), 300)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in near_duplicate_groups(df, 3, 80).collect()} == brute_force(rows, 3, 80)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "x"), (None, None)], "doc_id int, text string")
    got = sorted((tuple(r) for r in near_duplicate_groups(df, 3, 90).collect()), key=repr)
    assert got == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None), (None, 0, None)], key=repr)
    assert near_duplicate_groups(df.limit(0), 3, 90).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("n,percent", [(5, 80), (3, 90)])
def test_shared_rare_phrases_tie_no_unlike_texts_into_groups(spark, monkeypatch, n, percent):
    """Made-up texts that each hold a few of the phrases that some fifty others hold too."""
    rng = random.Random(8)
    phrases = [" ".join(f"p{i}x{j}" for j in range(5)) for i in range(60)]
    texts = [" ".join([*(f"w{i}x{j}" for j in range(40)), *rng.sample(phrases, 3)]) for i in range(1000)]
    texts[700] = texts[3] + " end"
    tied, blocks_of = [], near_duplicates.blocks_of
    monkeypatch.setattr(near_duplicates, "blocks_of", lambda index: tied.append(index.count()) or blocks_of(index))
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), n, percent)
    assert {r["doc_id"]: r["component_id"] for r in found.where("doc_id <> component_id").collect()} == {700: 3}
    assert tied == [0]


def test_distinct_values_cost_little_more_than_sorting():
    values = np.random.default_rng(3).integers(0, 1 << 62, 1_000_000).astype(np.uint64)
    values[::3] = values[0]
    for some in (values, values[:1], values[:0], values[:9:3]):
        assert distinct(some).tolist() == sorted(set(some.tolist()))
    least = lambda f: min(timeit.repeat(lambda: f(values), number=1, repeat=7))
    assert least(distinct) < 5 * least(np.sort)


def test_frequency_counters_take_little_memory_where_they_are_gathered(spark):
    docs = spark.createDataFrame([(f"common words {i % 50} stand here",) for i in range(4000)], "text string")
    tracemalloc.start()
    try:
        ranks, frequent = near_duplicates.frequency_ranks(docs, 2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * near_duplicates.CELLS
    # Two word pairs stand in all texts; each of a hundred others in eighty.
    values, counts = np.unique(ranks[ranks > 0], return_counts=True)
    assert dict(zip(values.tolist(), counts.tolist())) == {int(np.log2(80)): 100, int(np.log2(3999)): 2}
    assert frequent == 6
