"""Encoding, counting and packing tokens, compared with the tokenizer libraries."""

import random

import numpy as np
import pytest
import tiktoken

from orderflow.llm import byte_bpe, packing, token_counts


def test_encode_equals_tiktoken_and_decodes_back(make_docs, odd_texts, tokenizer_dir):
    ranks = byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("t", pat_str=byte_bpe.GPT2_PATTERN, mergeable_ranks=byte_bpe.Vocabulary(ranks).ranks, special_tokens={})
    docs = make_docs(enumerate(odd_texts))
    rows = byte_bpe.decode(byte_bpe.encode(docs, "text", ranks), "ids", ranks).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["content"]) == (row["text"] or "").encode()


def test_words_merged_together_equal_words_merged_alone(tokenizer_dir):
    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken"))
    draw = random.Random(5)
    pieces = [bytes(draw.choices(letters, k=draw.randint(1, 80))) for letters in (range(256), b"aab", b"etaoins ") for _ in range(500)]
    expected = [np.array(byte_bpe.merged(piece, vocabulary.ranks), "<u4").tobytes() for piece in pieces]
    assert vocabulary.ids_of(pieces, at_once=100) == expected


def test_encode_refuses_a_clashing_column_and_takes_an_empty_table(make_docs, tokenizer_dir):
    ranks = byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    with pytest.raises(ValueError):
        byte_bpe.encode(make_docs([]), "text", ranks, ids="slots")
    assert byte_bpe.encode(make_docs([]), "text", ranks).count() == 0


def test_counts_equal_the_library_also_in_small_chunks(make_docs, odd_texts, tokenizer_dir):
    content = token_counts.read_tokenizer(f"{tokenizer_dir}/byte_bpe_50k.json")
    library = token_counts.tokenizer(content)
    docs = make_docs(enumerate(odd_texts))
    for size, overlap in ((32_768, 256), (7, 2)):
        for row in token_counts.count_tokens(docs, "text", content, size, overlap).collect():
            assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids), row["text"]


def test_pieces_hold_each_id_once(make_docs, odd_texts, tokenizer_dir):
    content = token_counts.read_tokenizer(f"{tokenizer_dir}/word_bpe_49k.json")
    library = token_counts.tokenizer(content)
    pieces = packing.token_pieces(make_docs(enumerate(odd_texts)), "text", ["doc_id"], content, 2, capacity=8)
    found = {}
    for row in pieces.orderBy("doc_id", "start").collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert row["start"] == len(found.setdefault(row["doc_id"], [])) and row["length"] == len(ids) <= 8
        found[row["doc_id"]] += ids
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(odd_texts)}


def test_first_fit_equals_a_plain_search():
    draw = random.Random(1)
    for _ in range(50):
        lengths = np.array([draw.randint(1, 20) for _ in range(draw.randint(1, 40))])
        room, expected = [], {}
        for item in np.argsort(-lengths, kind="stable"):
            bin_ = next((b for b, left in enumerate(room) if left >= lengths[item]), len(room))
            if bin_ == len(room):
                room.append(20)
            expected[item] = (bin_, 20 - room[bin_])
            room[bin_] -= lengths[item]
        sequence, offset = packing.first_fit(lengths, 20)
        assert {i: (sequence[i], offset[i]) for i in range(len(lengths))} == expected


def test_pack_in_several_groups(spark):
    pieces = spark.range(500).selectExpr("id % 3 as doc_id", "id % 20 + 1 as length", "'x' as group")
    rows = packing.pack(pieces, capacity=20, group_size=100).collect()
    by = {}
    for row in rows:
        by.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in by.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0] + [n for _, n in sorted(places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 20
    assert len(rows) == 500 and len(by) < 1.15 * sum(r["length"] for r in rows) / 20
    assert packing.pack(pieces.limit(0)).count() == 0
