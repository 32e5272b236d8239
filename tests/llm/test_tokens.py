"""Token counts and packed ids against the public tokenizer libraries. Texts are made up for the test."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

from eddyline.llm.packing import pack_documents
from eddyline.llm.token_counts import count_tokens

KINDS = "doc_id long, text string, n_tokens string, length int"


def vocabulary(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts():
    rng = random.Random(3)
    letters = "aaabcdeé ßnst  .,\n\tΩ漢字🙂​ ́<s></s>▁'0123"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += ["", None, " ", "   two  spaces ", "<s> </s> <unk>", "\n\n\n", "\x00\x01", "ＡＢＣ ﬁ ½", "a" * 3000]
    words = ["the", "of", "running", "Haus", "été", "x1", "don't", "(see", "end."]
    texts += [" ".join(rng.choice(words) for _ in range(n)) for n in (5, 50, 5000, 60_000)]
    return texts


def test_counts_equal_the_library(spark):
    path, texts = vocabulary("piece_bpe_32k.model"), odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(i, t, "", 0) for i, t in enumerate(texts)] + [(None, "no id", "", 0), (1, texts[1], "", 0)]
    df = spark.createDataFrame(rows, KINDS).repartition(3)
    got = sorted((tuple(r) for r in count_tokens(df, path, limit=4096).collect()), key=repr)
    want = []
    for i, text, *_ in rows:
        n = len(library.encode(text or ""))
        want.append((i, len((text or "").encode()), n, n > 4096))
    assert got == sorted(want, key=repr)
    assert count_tokens(df.filter("false"), path, limit=4096).collect() == []


def test_every_id_lies_in_one_piece_and_sequences_are_full(spark):
    path, texts = vocabulary("word_bpe_49k.json"), odd_texts()
    library = tokenizers.Tokenizer.from_file(path)
    rows = [(i, t, "", 0) for i, t in enumerate(texts)] + [(1, texts[2], "", 0), (1, texts[1], "", 0), (1, texts[1], "", 0)]
    df = spark.createDataFrame(rows, KINDS).repartition(3)
    pieces = pack_documents(df, path, end_id=2, window=512).collect()
    lines = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in rows[: len(texts)]}
    by_document, by_sequence = {}, {}
    for r in pieces:
        by_document.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_document.keys() == lines.keys()
    for i, held in by_document.items():
        if i == 1:
            continue  # repeated ids, counted below
        end = 0
        for r in sorted(held, key=lambda r: r["start"]):
            ids = np.array(lines[i][r["start"] : r["start"] + r["length"]], "<u4")
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (end, len(lines[i]), zlib.crc32(ids.tobytes()))
            end += r["length"]
        assert end == len(lines[i])
    again = [lines[1], lines[1], lines[1], lines[2]]
    assert sum(r["length"] for r in by_document[1]) == sum(map(len, again))
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 512
    total = sum(r["length"] for r in pieces)
    assert len(by_sequence) <= total / 512 * 1.05 + 2
    assert pack_documents(df.filter("false"), path, end_id=2, window=512).collect() == []
