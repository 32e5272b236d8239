import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddyline.llm import language_model
from eddyline.llm.language_model import PRIOR, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def tokens(text):
    return [*WORD.findall((text or "").translate(LOWER)), None]


class Model:
    """The model in one place, word by word. The end of a text is None, which also stands before its first word."""

    def __init__(self, texts):
        lines = [[None, *tokens(t)] for t in texts]
        self.grams = Counter(tuple(line[i : i + n]) for line in lines for n in (1, 2, 3) for i in range(n == 1, len(line) - n + 1))
        self.words = Counter(t for line in lines for t in line[1:])
        self.total = self.words.total()

    def alone(self, word):
        return (self.words[word] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))

    def likely(self, context, word):
        if not context:
            return self.alone(word)
        after = self.words[context[0]] if len(context) == 1 else self.grams[context]
        return (self.grams[(*context, word)] + PRIOR * self.likely(context[1:], word)) / (after + PRIOR)

    def scores(self, text):
        line = [None, *tokens(text)]
        base = sum(math.log10(self.alone(w)) for w in line[1:])
        return base, sum(math.log10(self.likely(tuple(line[max(i - 2, 0) : i]), line[i])) for i in range(1, len(line)))


def made_up_texts(rng, count):
    """Chains in which each word has a few likely followers, and some words that occur once."""
    follow = {i: [rng.randrange(60) for _ in range(3)] for i in range(60)}
    out = []
    for i in range(count):
        word, words = rng.randrange(60), []
        for _ in range(rng.randrange(40)):
            word = rng.choice(follow[word])
            words.append(f"W{word}" if rng.random() < 0.95 else f"once{i}")
        out.append(rng.choice([" ", "\n"]).join(words))
    return out


@pytest.mark.parametrize("shard", [100, 1 << 20])
def test_scores_equal_brute_force_and_context_helps(spark, monkeypatch, shard):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard)
    texts = [*made_up_texts(random.Random(2), 400), None, "", "", " \n", "é É e", "new york city", "in new york city", "new york"]
    rows = [(i, t, i % 4 == 1, 0, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, test boolean, part int, id string").repartition(5)
    got = {r["doc_id"]: r for r in score_texts(df, F.col("test")).collect()}
    model = Model([t for _, t, test, *_ in rows if not test])
    assert got.keys() == set(range(len(texts)))
    for i, text, test, *_ in rows:
        words, r = tokens(text), got[i]
        base, score = model.scores(text)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (test, len(words), model.total)
        assert r["n_known"] == sum(model.words[w] > 0 for w in words)
        assert math.isclose(r["base_score"], base, abs_tol=1e-9)
        assert math.isclose(r["score"], score, abs_tol=1e-9)
    held = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)


def test_probabilities_after_every_context_sum_to_one():
    texts = made_up_texts(random.Random(6), 50)
    model = Model(texts)
    unseen = 1 - sum(model.alone(w) for w in model.words)
    contexts = {g[:n] for g in model.grams for n in (1, 2) if len(g) > n}
    for context in list(contexts)[:200]:
        below = 1.0
        for n in range(len(context)):
            part = context[n:]
            after = model.words[part[0]] if len(part) == 1 else model.grams[part]
            below *= PRIOR / (after + PRIOR)
        assert math.isclose(sum(model.likely(context, w) for w in model.words) + below * unseen, 1)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, None)], "doc_id int, text string")
    got = score_texts(df, F.lit(None).cast("boolean")).orderBy("doc_id", "n_tokens").collect()
    assert [(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in got] == [
        (None, 1, 1, 9), (1, 2, 2, 9), (1, 3, 3, 9), (1, 3, 3, 9),
    ]
    assert score_texts(df.limit(0), F.lit(False)).collect() == []


def test_a_text_of_a_million_words(spark):
    df = spark.range(2).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") == 0, F.repeat(F.lit("again and "), 500_000)).otherwise("and").alias("text")
    )
    long, short = score_texts(df, F.lit(False)).orderBy("doc_id").collect()
    assert (long["n_tokens"], long["train_tokens"], short["n_known"]) == (1_000_001, 1_000_003, 2)
    assert long["score"] > -10 > long["base_score"]
