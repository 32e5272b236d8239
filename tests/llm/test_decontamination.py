import random
import re

from eddyline.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(docs, items, size):
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            k = min(size, len(p))
            windows = {tuple(p[s : s + k]) for s in range(len(p) - k + 1)} if p else set()
            for s in range(len(w) - k + 1 if p else 0):
                if tuple(w[s : s + k]) in windows:
                    hit.update(range(s, s + k))
                    found.add(str(item))
        out.append((i, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


def result(df):
    return sorted(((r[0], r[1], r[2], list(r[3])) for r in df.collect()), key=repr)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "É", "é", "x1", "Be", *(f"w{i}" for i in range(40))]
    phrase = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(phrase(rng.randrange(1, 16)))) for i in range(25)]
    items += [(100, None), (101, " ?! "), (102, items[0][1]), (103, "the")]
    docs = [(None, items[3][1]), (500, None), (501, ""), (502, "...")]
    for i in range(80):
        parts = phrase(rng.randrange(8))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(items)[1] or ""
            parts += passage.split()[rng.randrange(3) :] + phrase(rng.randrange(4))
        docs.append((i, rng.choice([" ", ", ", "\n--"]).join(parts)))
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(docs, items, 6)
    assert sum(n for *_, n, _ in expected) > 100
    assert result(find_benchmark_passages(d, b, window=6)) == expected
    assert result(find_benchmark_passages(d, b, window=6, block_words=70)) == expected


def test_near_match_repeated_rows_and_extra_columns(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu nu xi omicron pi rho sigma tau"
    edited = item.replace("epsilon", "new").replace("lamda", "new new").replace("pi", "old")
    docs = [(1, edited, 0, 0), (1, edited, 0, 0), (2, item, 0, 0), (2, "other", 0, 0)]
    d = spark.createDataFrame(docs, "doc_id int, text string, item_id int, words int")
    b = spark.createDataFrame([("a", item), ("a", item), (None, "other")], "item_id string, text string")
    assert result(find_benchmark_passages(d, b, window=10)) == [(1, 20, 0, []), (2, 1, 1, []), (2, 19, 19, ["a"])]
    near = find_benchmark_passages(d.filter("doc_id = 1"), b, window=10).first()
    assert near["near_items"] == ["a"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_benchmark_passages(empty, empty).collect() == []
    assert result(find_benchmark_passages(docs, empty)) == [(1, 2, 0, [])]


def test_very_long_texts(spark):
    rng = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(10))
    million = [f"w{rng.randrange(5000)}" for _ in range(1_000_000)]
    million[700_000:700_010] = passage.split()
    docs = [(1, " ".join(million)), (2, "again " * 100_000), (3, passage)]
    items = [("a", passage), ("b", "again " * 12), ("c", "nothing like it")]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id string, text string")
    want = [(1, 1_000_000, 10, ["a"]), (2, 100_000, 100_000, ["b"]), (3, 10, 10, ["a"])]
    assert result(find_benchmark_passages(d, b)) == want


def test_windows_of_a_small_benchmark_are_not_broadcast(spark, scratch_dir, capsys):
    """They hold each word ten times over, so that they outgrow the benchmark file by far."""
    spark.createDataFrame([("a", "one two three")], "item_id string, text string").write.parquet(f"{scratch_dir}/items")
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat_ws(' ', id, 'one two three', uuid()) AS text")
    docs.write.parquet(f"{scratch_dir}/docs")
    found = find_benchmark_passages(spark.read.parquet(f"{scratch_dir}/docs"), spark.read.parquet(f"{scratch_dir}/items"))
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan
