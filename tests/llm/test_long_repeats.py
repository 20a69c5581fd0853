"""Removal of long repeated strings, compared with brute force over small made-up documents."""

import random
from collections import Counter

import pytest

from orderflow.llm.hot_keys import join_counted
from orderflow.llm.long_repeats import remove_long_repeats


def removed_by_force(texts, length):
    contents = [(text or "").encode() for text in texts]
    times = Counter(c[i:i + length] for c in contents for i in range(len(c) - length + 1))
    found = []
    for c in contents:
        gone = bytearray(len(c))
        for i in range(len(c) - length + 1):
            if times[c[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        found.append((len(c), sum(gone), spans, bytes(b for b, g in zip(c, gone) if not g)))
    return found


@pytest.mark.parametrize("length,gram", [(40, 4), (12, 3), (5, 5)])
def test_long_repeats_equal_brute_force(make_docs, length, gram):
    draw = random.Random(length)
    letters = "abcdefghijklmnopé日 "
    made = lambda n, of=letters: "".join(draw.choices(of, k=n))
    passages = [made(draw.randint(length - 3, 3 * length)) for _ in range(5)]
    texts = [None, "", "a", "ab" * 100, "a" * 150, "é" * 90, "x日" * 60]
    while len(texts) < 130:
        text = made(draw.randint(0, 150), draw.choice([letters, "ab"]))
        for _ in range(draw.randint(0, 3)):
            passage, at = draw.choice(passages), draw.randint(0, len(text))
            cut = draw.choice([0, 0, draw.randint(0, len(passage))])
            text = text[:at] + passage[cut:] + text[at:]
        texts.append(draw.choice([text, text, draw.choice(texts)]))
    docs = make_docs([(None if i % 9 == 0 else i // 2, text) for i, text in enumerate(texts)])
    found = remove_long_repeats(docs, "text", "doc_id", length, gram)
    assert found.columns == [*docs.columns, "n_bytes", "n_removed", "n_spans", "kept"]
    got = Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found.collect())
    assert got == Counter((None if i % 9 == 0 else i // 2, *row) for i, row in enumerate(removed_by_force(texts, length)))


def test_no_rows_and_hot_keys(make_docs, spark):
    assert remove_long_repeats(make_docs([]), "text", "doc_id").count() == 0
    rows = spark.createDataFrame([(0, i) for i in range(50)] + [(i, i) for i in range(1, 20)], "k long, v long")
    found = spark.createDataFrame([(0, 50)] + [(i, 1) for i in range(1, 15)], "k long, times long")
    expected = [(0, i) for i in range(50)] + [(i, i) for i in range(1, 15)]
    for share in (2, 1000):
        assert sorted(tuple(r) for r in join_counted(rows, found, "k", "times", share).collect()) == sorted(expected)
