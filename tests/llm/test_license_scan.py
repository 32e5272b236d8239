import random
import re

from eddyline.llm.license_scan import scan_licenses
from eddyline.llm.license_texts import NOTICES, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(text):
    words = WORD.findall((text or "").translate(LOWER))
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_brute_force(spark):
    rng = random.Random(8)
    pieces = ["MIT", "License", "license", "Apache", "CC-BY", "cc", "by", "GNU General", "Public", "gnu general public license", "É", "x"]
    texts = [rng.choice(["", ". "]).join(" " + rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(300)]
    texts += [None, "", "...", "mit license " * 5000, texts[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:6] for r in scan_licenses(docs).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_notices_are_found_inside_text_and_need_their_key_phrases(spark):
    filler = " ".join(f"word{i}" for i in range(50))
    texts = [f"{filler}\n// {text}\n{filler}" for _, text, _ in NOTICES]
    shuffled = " ".join(sorted(NOTICES[-1][1].split()))
    docs = spark.createDataFrame(list(enumerate([*texts, shuffled, filler])), "doc_id long, text string")
    got = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    for i, (label, *_) in enumerate(NOTICES):
        assert label in got[i]["labels"].split(",") and got[i]["score"] == 1.0
    assert [(got[i]["labels"], got[i]["score"]) for i in (len(texts), len(texts) + 1)] == [("", 0.0)] * 2


def test_short_notices_side_by_side_are_each_found(spark):
    texts = ["a all rights reserved"] * 5 + ["Released under the MIT License."] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    alone = {t: scan_licenses(docs.filter(docs.text == t).limit(1)).first() for t in set(texts)}
    got = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert all(got[i]["labels"] == alone[t]["labels"] != "" for i, t in enumerate(texts))
    assert all(got[i]["score"] == 1.0 for i in range(len(texts)))


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
