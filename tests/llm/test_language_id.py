"""Texts here are made up for the test: words of each language in random order."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StringType, StructField, StructType

from eddyline.llm.language_id import CELLS, SMOOTHING, identify_languages, text_evidence

WORDS = {
    "en": "the of and with there thing other weather house which their would should through".split(),
    "de": "der die und nicht schon ich werden zwischen haben auch sich wurde nach ueber".split(),
    "fr": "les des est dans pour avec cette nous vous etait quelque toujours jamais entre".split(),
}
LANGUAGES = sorted(WORDS)
KINDS = "doc_id long, text string, lang string, source string, language int"


def say(rng, language, n):
    return " ".join(rng.choice(WORDS[language]) for _ in range(n))


def trigrams(text):
    line = "".join(c.lower() if c.isascii() and c.isalpha() or ord(c) > 127 else " " for c in text).encode()
    return [line[i : i + 3] for i in range(len(line) - 2) if line[i + 1 : i + 2] != b" "]


def softmax(logs):
    top = max(logs)
    weights = [math.exp(x - top) for x in logs]
    return [w / sum(weights) for w in weights]


def plain_version(docs, pages, sure_after=40):
    """The formula in one place: text, declared language and priors by host, domain, suffix and corpus."""
    cells = {lang: Counter(t for _, text, label, *_ in docs if label == lang for t in trigrams(text or "")) for lang in LANGUAGES}
    size = 1 << 16
    total = {lang: sum(c.values()) + size / 2 for lang, c in cells.items()}
    fits, beliefs, hosts, declared = {}, {}, {}, {}
    for i, text, _, source, _ in docs:
        t = trigrams(text or "")
        fits[i] = [sum(math.log((cells[x][g] + 0.5) / total[x] * size) for g in t) / max(len(t), 1) for x in LANGUAGES]
        logs = [f * min(len(t), sure_after) for f in fits[i]]
        address, declared[i] = pages.get(i, (None, None))
        hosts[i] = address.split("/")[2] if address else (source or "").lower()
        beliefs[i] = logs, softmax(logs), bool(t)
    said = {d: [0.5 + sum(beliefs[i][1][k] for i in fits if declared[i] == d) for k in range(3)] for d in LANGUAGES}
    column = [sum(said[d][k] for d in LANGUAGES) for k in range(3)]
    level = lambda key: {h: [sum(beliefs[i][1][k] for i in fits if key(hosts[i]) == h) for k in range(3)] for h in {key(x) for x in hosts.values()}}
    smooth = lambda own, above: [(o + SMOOTHING * a) / (sum(own) + SMOOTHING) for o, a in zip(own, above)]
    domain, suffix = (lambda h: ".".join(h.split(".")[-2:])), (lambda h: h.rpartition(".")[2] if "." in h else "")
    everything = smooth(level(lambda h: "")[""], [1 / 3] * 3)
    suffixes = {h: smooth(own, everything) for h, own in level(suffix).items()}
    domains = {h: smooth(own, suffixes[suffix(h)]) for h, own in level(domain).items()}
    priors = {h: smooth(own, domains[domain(h)]) for h, own in level(lambda h: h).items()}
    out = {}
    for i, (logs, _, letters) in beliefs.items():
        markup = [math.log(x / c) for x, c in zip(said[declared[i]], column)] if declared[i] in LANGUAGES else [0] * 3
        posterior = softmax([a + b + math.log(c) for a, b, c in zip(logs, markup, priors[hosts[i]])])
        known = letters and max(fits[i]) >= 0.3
        out[i] = (LANGUAGES[posterior.index(max(posterior))] if known else "und", max(posterior), known)
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    docs = [(i, say(rng, LANGUAGES[i % 3], rng.randrange(1, 40)), LANGUAGES[i % 3], f"S{i % 4}", 0) for i in range(240)]
    docs += [(i, say(rng, LANGUAGES[i % 3], rng.randrange(3, 20)), None, None, 0) for i in range(240, 300)]  # not learned from
    docs += [(900, None, "en", "s1", 0), (901, "", "de", None, 0), (902, "123 ?! 5", "fr", "s1", 0)]
    hosts = ["a.example.com", "b.example.com", "site.de", "x.site.de"]
    pages = {i: (f"https://{hosts[i % 4]}/{i}", [LANGUAGES[i % 3], None, "xx"][i % 7 % 3]) for i in range(0, 300, 2)}
    return docs, pages


def test_equals_the_formula_and_names_texts_it_did_not_learn_from(spark, corpus):
    docs, pages = corpus
    df = spark.createDataFrame(docs, KINDS).repartition(4)
    evidence = spark.createDataFrame([(i, *p) for i, p in pages.items()], "doc_id long, address string, declared string")
    got = {r["doc_id"]: r for r in identify_languages(df, LANGUAGES, evidence).collect()}
    want = plain_version(docs, pages)
    assert got.keys() == want.keys()
    for i, (language, confidence, known) in want.items():
        assert (got[i]["language"], got[i]["keep"]) == (language, known), i
        assert got[i]["confidence"] == pytest.approx(confidence, abs=0.02), i  # trigrams share a few cells
    assert sum(got[i]["language"] == LANGUAGES[i % 3] for i in range(240, 300)) >= 57


def test_odd_rows(spark, corpus):
    rng = random.Random(1)
    docs = corpus[0][:120] + [(5, corpus[0][5][1], None, "s9", 0)] * 2 + [(None, say(rng, "de", 30), None, None, 0)]
    docs.append((7000, say(rng, "fr", 300_000), None, "s1", 0))
    rows = identify_languages(spark.createDataFrame(docs, KINDS), LANGUAGES).collect()
    assert len(rows) == len(docs)
    assert [r["language"] for r in rows if r["doc_id"] in (None, 7000)] == ["de", "fr"]
    empty = spark.createDataFrame([], KINDS)
    assert identify_languages(empty, LANGUAGES).collect() == []


def test_memory_is_bounded_by_a_slice_of_the_batch():
    rng = random.Random(2)
    texts = [say(rng, LANGUAGES[i % 3], 1000) for i in range(3000)]

    class Frame:
        schema = StructType([StructField("text", StringType())])
        mapInArrow = lambda self, score, kinds: score

    score = text_evidence(Frame(), np.zeros((3, CELLS), np.float32))
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in score(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts) and batch.nbytes > 16 << 20
    assert peak < 150 << 20
