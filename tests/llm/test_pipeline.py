"""The stages on texts that are made up for the test."""

import random

import pytest

import corpus_pipeline

KINDS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def data_dir(spark, scratch_dir):
    rng = random.Random(1)
    english = ["the", "of", "and", "with", "there", "thing", "other", "weather", "house", "which", "their", "would"]
    german = ["der", "die", "und", "nicht", "schon", "ich", "werden", "zwischen", "haben", "auch", "sich", "wurde"]
    say = lambda words, n: " ".join(rng.choice(words) + rng.choice(["", "", "er", "en"]) for _ in range(n))
    rows = [[i, say(german if i % 3 else english, 60), "de" if i % 3 else "en", f"s{i % 4}", 0] for i in range(60)]
    passage, leak = say(english, 30), say(english, 15)
    rows[9][1] += " " + passage
    rows[12][1] = passage + "\n" + rows[12][1]
    rows[15][1] += " " + leak
    rows += [[100, rows[6][1], "en", None, None], [101, rows[6][1] + " more", None, "s1", 1], [102, None, "en", "s1", 1]]
    rows += [[103, "", "en", "s1", 0], [104, "!!! 123", "en", "s1", 0], [None, say(english, 50), "en", "s2", 3]]
    spark.createDataFrame(rows, KINDS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("a", leak), (None, None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    pages = [(1, "https://a.example.com/de/1", "<html lang='de'>"), (2, None, None), (3, "x", "y")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    return scratch_dir


def test_each_stage_takes_effect(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids, texts = [], []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{number}")
        docs = spark.read.parquet(f"{data_dir}/{number}")
        assert docs.dtypes == spark.createDataFrame([], KINDS).dtypes
        rows = docs.collect()
        ids.append({r["doc_id"] for r in rows})
        texts.append({r["doc_id"]: r["text"] for r in rows})
    clean = {None, *range(60)}
    assert ids == [clean | {100, 101}, clean, clean, clean - {15}]
    changed = [i for i in clean if texts[2][i] != texts[1][i]]
    assert changed == [12] and len(texts[2][12].split()) == 60


def test_result_and_empty_documents(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    assert {r["doc_id"] for r in packed.collect()} == {None, *range(60)} - {15}
    none = spark.createDataFrame([], KINDS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, data_dir).collect() == []
