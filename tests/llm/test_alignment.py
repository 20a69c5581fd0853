"""Token alignment, compared with encoding whole texts and looking at every pair of tokens."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderflow.llm import alignment

MARKS = ["▁", "a ▁ b", "<s> <0x41> <|endoftext|> </s>", "  two  spaces ", "\n next", "a　 b", "日本語 テキスト", "\x85 \x0b x", "🦀 ﬁ ²"]


@pytest.fixture(scope="module")
def files(tokenizer_dir):
    return [alignment.read_file(os.path.join(tokenizer_dir, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def tokens_by_force(text, files):
    """Both tokenizers' (id, bytes) for the whole text."""
    one = Tokenizer.from_str(files[0].decode())
    one.encode_special_tokens = True
    letters = alignment._byte_letters()
    a = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
    two = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    b = [(i, bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode())
         for i in two.encode(text)]
    return a, b


def aligned_by_force(text, files):
    if not text:
        return "", []
    a, b = tokens_by_force(text, files)
    if any(b"".join(content for _, content in side) != (" " + text).encode() for side in (a, b)):
        return "", []
    spans = []
    for side in (a, b):
        ends, at = [], 0
        for i, content in side:
            ends.append((i, at, at := at + len(content)))
        spans.append(ends)
    both = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
    groups, start = [], 0
    for end in both:
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
        start = end
    return ";".join(groups), [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]


@pytest.mark.parametrize("common_pairs", [500_000, 40])
def test_alignment_equals_brute_force(make_docs, odd_texts, files, common_pairs):
    texts = [*(t[:300] if t else t for t in odd_texts[:150]), *MARKS, *MARKS[4:], "the rain falls on the roof " * 9, "x" * 90 + " y"]
    docs = make_docs(list(enumerate(texts)))
    aligned = alignment.align(docs, "text", *files)
    groups = {r["doc_id"]: r["groups"] for r in aligned.select("doc_id", "groups").collect()}
    expected = [aligned_by_force(text, files) for text in texts]
    assert groups == {i: text for i, (text, _) in enumerate(expected)}

    documents = Counter(pair for _, links in expected for pair in set(links))
    highest = {}
    for (a, _), n in documents.items():
        highest[a] = max(n, highest.get(a, 0))
    found = alignment.score_links(aligned, alignment.vocabulary_size(files[1]), common_pairs)
    assert found.columns == [*docs.columns, *alignment.COUNTS, "groups", *alignment.SCORES]
    for row in found.collect():
        text, links = expected[row["doc_id"]]
        assert row["n_links"] == len(links) and row["n_groups"] == (text.count(";") + 1 if text else 0)
        assert row["n_best"] == sum(documents[link] == highest[link[0]] for link in links)
        assert row["count_sum"] == sum(documents[link] for link in links)
    assert alignment.score_links(alignment.align(make_docs([]), "text", *files), 9).count() == 0
