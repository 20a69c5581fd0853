"""Exact, near and partial duplicates, compared with brute force over small made-up documents."""

import random
import re

from pyspark.sql import functions as F

from orderflow.llm import exact_dedup, fingerprints, simhash, substring_dedup
from orderflow.llm.components import connected_components

from .conftest import WORDS


def texts(n, seed, longest=60):
    draw = random.Random(seed)
    passages = [" ".join(draw.choices(WORDS, k=draw.randint(20, 40))) for _ in range(4)]
    made = [None, "", " ", "\n a \t b", "a b", " a  b "]
    while len(made) < n:
        words = draw.choices(WORDS, k=draw.randint(0, longest))
        if draw.random() < 0.5:
            words.insert(draw.randint(0, len(words)), draw.choice(passages))
        made.append(draw.choice([" ", "\n", "  "]).join(words) if draw.random() < 0.8 else draw.choice(made))
    return made


def expected_copies(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    return sorted((k, min(g), len(g)) for g in groups.values() for k in g)


def test_exact_copies(make_docs):
    rows = list(enumerate(texts(200, 1))) + [(7, "twice"), (7, "twice")]
    for digest in (exact_dedup.sha256, lambda body: F.length(body).cast("string")):  # the second one clashes often
        found = exact_dedup.mark_copies(make_docs(rows), "text", "doc_id", digest).collect()
        assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected_copies(rows)
        groups = {re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows}
        assert sum(r["kept"] for r in found) == len(groups)
        kept = exact_dedup.drop_copies(make_docs(rows), "text", "doc_id", digest)
        assert kept.columns == make_docs(rows).columns and kept.count() == len(groups)
    assert exact_dedup.mark_copies(make_docs([]), "text", "doc_id").count() == 0


def test_null_keys_do_not_lose_texts(make_docs):
    kept = exact_dedup.drop_copies(make_docs([(None, "a"), (None, "a"), (None, "b"), (3, "b")]), "text", "doc_id")
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect() if r["doc_id"]) == [("b", 3)] and kept.count() == 2


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (41, 40)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 42)} | {i: 100 for i in range(101, 130)}


def near_groups_by_force(rows, radius):
    prints = {k: simhash.simhash(t or "", 3) for k, t in rows}
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_groups(make_docs):
    rows = list(enumerate(texts(120, 3, 12)))
    found = simhash.near_groups(make_docs(rows), "text", "doc_id").collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == near_groups_by_force(rows, 3)
    kept = simhash.drop_near_copies(make_docs(rows), "text", "doc_id")
    assert kept.columns == make_docs(rows).columns
    assert {r["doc_id"] for r in kept.collect()} == set(near_groups_by_force(rows, 3).values())


def test_near_copies_without_or_with_repeated_keys_do_not_lose_texts(make_docs):
    rain, sea = "rain falls on the roof all day long", "a ship sails over the calm sea at night"
    rows = [(None, rain), (None, rain), (None, sea), (4, sea), (9, sea), (7, "one text"), (7, "and quite another one"), (7, "one text")]
    kept = simhash.drop_near_copies(make_docs(rows), "text", "doc_id").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [
        (sea, 4), ("and quite another one", 7), ("one text", 7), (rain, None)]


def test_full_buckets_are_compared_in_blocks(spark):
    draw = random.Random(5)
    values = list({draw.getrandbits(4) | draw.getrandbits(4) << 40 for _ in range(150)})
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    group = {r["node"]: r["root"] for r in connected_components(simhash.near_links(fps, 1, block_rows=10)).collect()}
    whole = {r["node"]: r["root"] for r in connected_components(simhash.near_links(fps, 1)).collect()}
    assert group == whole and len(whole) > 100


def without_repeats_by_force(rows, length):
    seen, found = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            gone |= set(range(i, i + length)) if window in seen else set()
            seen.add(window)
        found[key] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    return found


def test_repeated_passages(make_docs):
    for seed, length, gram in ((1, 20, 5), (2, 4, 2), (3, 3, 3)):
        rows = list(enumerate(texts(150, seed)))
        found = substring_dedup.remove_repeats(make_docs(rows), "text", "doc_id", length, gram).collect()
        got = {r["doc_id"]: (r["n_words"], r["n_removed"], re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in found}
        assert got == without_repeats_by_force(rows, length)
    assert substring_dedup.remove_repeats(make_docs([]), "text", "doc_id").count() == 0


def test_repeats_among_documents_without_a_key_go(make_docs):
    passage = " ".join(f"word{i}" for i in range(30))
    found = substring_dedup.remove_repeats(make_docs([(None, passage), (None, passage), (8, passage), (None, "short")]), "text", "doc_id")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found.collect()) == [(0, 0), (0, 30), (0, 30), (8, 0)]


def test_winnowing_finds_shared_passages(make_docs):
    draw = random.Random(2)
    for _ in range(200):
        word = lambda n: bytes(draw.choices(b"abc", k=n))
        shared = word(14)  # a gram of 5 and a window of 10
        one, other = (set(fingerprints.winnow(word(draw.randint(0, 30)) + shared + word(9), 5, 10)[0].tolist()) for _ in "ab")
        assert one & other
    docs = make_docs([(1, None), (2, ""), (3, "short"), (4, "a" * 300), (5, "a" * 300)])
    rows = {r["doc_id"]: r["selected"] for r in fingerprints.with_fingerprints(docs, "text").collect()}
    assert rows[1] == rows[2] == [] and len(rows[3]) == 1 and rows[4] == rows[5]
    assert fingerprints.likeness(*(fingerprints.winnow(b"", 5, 5)[0] for _ in "ab")) == 1.0


def winnowed_by_force(content, gram, window):
    """The selected (hash, position) pairs, each window looked at on its own."""
    gram = min(gram, len(content))
    keys = []
    for i in range(len(content) - gram + 1 if content else 0):
        value = 0
        for byte in content[i:i + gram]:
            value = (value * 0x9E3779B97F4A7C15 + byte + 1) % 2**64
        value = (value ^ value >> 32) * 0xD6E8FEB86659FD93 % 2**64
        keys.append((value >> 32, -i))
    window = min(window, len(keys))
    chosen = {min(keys[i:i + window]) for i in range(len(keys) - window + 1)} if keys else set()
    return sorted((-place, value) for value, place in chosen)


def test_winnowing_and_likeness_equal_brute_force(make_docs):
    draw = random.Random(8)
    texts = [None, "", "a", "a" * 60, "ab" * 40, "rain"] + ["".join(draw.choices("abé ", k=draw.randint(0, 80))) for _ in range(60)]
    for text in texts:
        hashes, places = fingerprints.winnow((text or "").encode(), 8, 8)
        assert list(zip(places.tolist(), hashes.tolist())) == winnowed_by_force((text or "").encode(), 8, 8)
    docs = make_docs(list(enumerate(texts))).withColumn("other", F.reverse("text"))
    for row in fingerprints.compare_texts(docs, "text", ["other"], 8, 8).collect():
        text = texts[row["doc_id"]] or ""
        one, other = ({value for _, value in winnowed_by_force(t.encode(), 8, 8)} for t in (text, text[::-1]))
        assert row["other_likeness"] == (len(one & other) / len(one | other) if one | other else 1.0)
