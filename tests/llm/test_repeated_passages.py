import random
import re

import pytest

from eddyline.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, k):
    """Expected (id, words, removed, text) for rows with distinct ids."""
    words = {i: WORD.findall(t or "") for i, t in rows}
    seen, gone = set(), {i: set() for i in words}
    for i in sorted(words, key=lambda x: (x is None, x)):
        for s in range(len(words[i]) - k + 1):
            window = tuple(words[i][s : s + k])
            if window in seen:
                gone[i].update(range(s, s + k))
            seen.add(window)
    return sorted(
        (repr(i), len(w), len(gone[i]), " ".join(x for j, x in enumerate(w) if j not in gone[i])) for i, w in words.items()
    )


def result(df):
    return sorted((repr(r[0]), r[1], r[2], r[3]) for r in df.collect())


@pytest.mark.parametrize("k", [1, 3, 5, 20])
def test_equals_brute_force(spark, k):
    rng = random.Random(k)
    passages = [[rng.choice("abcdefgh") + str(rng.randrange(6)) for _ in range(rng.randrange(1, 60))] for _ in range(8)]
    rows = [(None, " ".join(passages[0]))]
    for i in rng.sample(range(1000), 120):
        text = [w for _ in range(rng.randrange(5)) for w in rng.choice([*passages, [f"x{i}"], ["é", " "]])]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    rows += [(2000, None), (2001, ""), (2002, " \n "), (2003, "same " * 3000), (2004, "same " * 50)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(remove_repeated_passages(df, k=k, buckets=7)) == brute_force(rows, k)


def test_repeated_rows_shared_ids_and_extra_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, 0, 0), (1, text, 0, 0), (2, text + " more", 0, 0), (3, "short", 0, 0), (3, "other", 0, 0)]
    df = spark.createDataFrame(rows, "doc_id int, text string, ranges int, bucket int")
    got = result(remove_repeated_passages(df, k=20))
    assert got == sorted(
        [("1", 30, 0, text), ("1", 30, 0, text), ("2", 31, 30, "more"), ("3", 1, 0, "short"), ("3", 1, 0, "other")]
    )


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).collect() == []
