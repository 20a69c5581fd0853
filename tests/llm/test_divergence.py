"""The divergence of sources, compared with exact arithmetic over small made-up documents."""

import random
import re
from collections import Counter

import pytest

from orderflow.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def audit_by_force(rows, min_docs, top_terms):
    groups, documents = {}, {}
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(words)
        documents.setdefault(lang, Counter()).update(set(words))
    found = []
    for lang, sources in groups.items():
        kept = [w for w, n in documents[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // (total + len(kept)) for w in kept}

        base = shares(sum(sources.values(), Counter()))
        price = lambda p, q: (p - q) * (p - q) // q
        for source, counts in sources.items():
            mine = shares(counts)
            pairs = [(-sum(price(mine[w], p) for w, p in shares(other).items()), name.encode(), name)
                     for name, other in sources.items() if name != source]
            terms = [(-price(mine[w], base[w]), w.encode(), w) for w in kept if counts[w] and mine[w] > base[w]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                found += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("columns", [2048, 5])
def test_audit_equals_exact_arithmetic(spark, monkeypatch, columns):
    monkeypatch.setattr(divergence, "_COLUMNS", columns)
    draw = random.Random(columns)
    words = ["Rain", "rain", "été", "ÉTÉ", "日本", "a1b", "x" * 50, "sun", "SEA", "no-one", " ", "ſ", "😀"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(draw.choices(words, k=draw.choice([0, 3, 40]))), draw.choice(["en", "fr", None]), draw.choice("abcde"))
            for _ in range(150)]
    rows += [(None, None, None), ("", "de", "a"), ("once", "de", None), ("12 34", "en", "only digits"), ("a rare one", "en", "A")] + rows[:3]
    docs = spark.createDataFrame([(i, *row, "t", 1) for i, row in enumerate(rows)], SCHEMA)
    found = sorted(tuple(r) for r in divergence.audit(docs, "text", "lang", "source", 3, 7).collect())
    assert found == audit_by_force(rows, 3, 7)


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA), "text", "lang", "source").count() == 0
