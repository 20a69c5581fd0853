"""Sharding, chat formatting and the quality classifier."""

import glob
import json
import math
import os
import random
from itertools import count
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderflow.llm import chat, jobs, quality, sharding, storage


def test_shards_are_even_and_numbered_without_gaps(spark):
    records = spark.range(5000).selectExpr("id as doc_id", "id % 90 as size", "'x' as first")
    records = sharding.with_slot(records, ["doc_id"], 256)
    totals = sharding.slot_totals(records, "size")
    slot_map = sharding.assign_slots(totals, 7)
    assert slot_map.count() == totals.count()
    rows = sharding.number_in_shard(records, slot_map, ["doc_id"]).collect()
    shards = {s: [r for r in rows if r["shard"] == s] for s in range(7)}
    sums = [sum(r["size"] for r in rs) for rs in shards.values()]
    assert max(sums) - min(sums) < 0.02 * sum(sums) / 7 and len(rows) == 5000
    assert all(sorted(r["number"] for r in rs) == list(range(len(rs))) for rs in shards.values())


def test_a_new_shard_takes_only_its_share_of_bytes(spark, scratch):
    totals = spark.range(200).selectExpr("cast(id as int) as slot", "100 + id as bytes", "1L as records")
    first = sharding.write_slot_map(sharding.assign_slots(totals, 4), scratch, 1)
    second = sharding.write_slot_map(sharding.assign_slots(totals, 5, first), scratch, 2)
    before, after = ({r["slot"]: r["shard"] for r in sharding.read_slot_map(spark, scratch, v).collect()} for v in (1, 2))
    moved = sum(100 + s for s in after if before[s] != after[s]) / sum(100 + s for s in after)
    assert moved < 0.22 and set(after.values()) == set(range(5)) and second.count() == 200
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        sharding.write_slot_map(first, scratch, 2)
    gone = {r["shard"] for r in sharding.assign_slots(totals, 3, second).collect()}
    assert gone == {0, 1, 2} and sharding.assign_slots(totals.limit(0), 3).count() == 0


def test_chats_read_back(spark):
    draw = random.Random(3)
    bits = ["<|im_end|>", "<|im_start|>assistant", "<", "\\", "|", "\n", " ", "é", "a"]
    turns = []  # made-up turns full of control strings
    for conv in range(60):
        for turn in range(draw.randint(1, 6)):
            text = None if draw.random() < 0.1 else "".join(draw.choices(bits, k=draw.randint(0, 12)))
            turns.append((conv, turn, draw.choice(["user", "assistant", "system", None, "to\nol"]), text))
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat.format_conversations(table.repartition(5))
    rows = chats.select("conv_id", chat.read_turns(chat.formatted(F.col("segments"))).alias("turns"),
                        chat.learned_text(F.col("segments")).alias("learned")).collect()
    assert len(rows) == 60
    for row in rows:
        said = [(r or "", t or "") for c, _, r, t in turns if c == row["conv_id"]]
        assert [(t["role"], t["text"]) for t in row["turns"]] == said
        assert row["learned"] == "".join(t for r, t in said if r == "assistant")


@pytest.mark.parametrize("roles, valid", [
    (["user", "assistant"], True), (["system", "user", "assistant", "user", "assistant"], True), (["user"], False),
    (["assistant"], False), (["user", "user", "assistant"], False), (["user", "assistant", "system"], False), ([], False)])
def test_role_order(spark, roles, valid):
    row = spark.createDataFrame([(roles,)], "roles array<string>").select(chat.valid_order(F.col("roles"))).first()
    assert row[0] is valid


def test_quality_on_rows_kept_out_of_training(spark):
    draw = random.Random(1)
    rows = []  # made-up documents: bad ones shout
    for i in range(1200):
        words, bad = draw.choices(["rain", "falls", "on", "the", "sea", "été"], k=30), i % 4 == 0
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), "s%d" % (i % 3), None if i < 900 and i % 3 else int(not bad)))
    rows += [(5000, None, None, None), (5001, "", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, label int")
    docs, labels = table.select("doc_id", "text", "source"), table.where("doc_id < 900").select("doc_id", "label")
    terms = {"content": quality.content_terms("text"), "page": quality.page_terms(["source"], ["doc_id"])}
    model = quality.train(docs, labels, "doc_id", terms)
    scored = model.score(docs).collect()
    again = {r["doc_id"]: r["good"] for r in model.score_trained().collect()}
    assert again == {r["doc_id"]: r["good"] for r in scored}
    unseen = [r for r in scored if 900 <= r["doc_id"] < 1200]
    assert sum(r["good"] == (r["doc_id"] % 4 != 0) for r in unseen) > 0.98 * len(unseen) and len(scored) == len(rows)
    alone = quality.train(docs, labels.where("label = 1"), "doc_id", terms).score(docs)
    assert alone.where("good").count() == len(rows) and json.loads(alone.limit(1).toJSON().first())["quality_score"] == 1.0


def test_a_view_teaches_its_surest_rows_as_far_as_it_beats_guessing(spark):
    rows = [(float(i), None, False) for i in range(1, 101)]
    rows += [(95.0, 1.0, True)] * 3 + [(5.0, 0.0, True), (5.0, 1.0, True)] + [(50.0, 0.0, False)] * 3
    scores = spark.createDataFrame(rows, "odds double, label double, aside boolean")
    found = quality.lesson(scores, "odds", 0.25)
    assert (found.low, found.high, found.trust) == (13.0, 88.0, (0.0, 0.75))  # three of three rows right against one of two
    taught = scores.where("label is null").groupBy(found.label(F.col("odds")).alias("taught")).count()
    assert {r["taught"]: r["count"] for r in taught.collect()} == {1.0: 13, 0.0: 13, None: 74}
    assert quality.lesson(scores.where("label is not null"), "odds", 0.25) is None
    level = scores.withColumn("odds", F.lit(0.5))  # a view that knows nothing
    assert {r[0] for r in level.select(quality.lesson(level, "odds", 0.25).label(F.col("odds"))).collect()} == {None}


def test_a_few_abusive_words_in_a_good_text_are_enough(spark, scratch):
    draw = random.Random(6)
    words, abuse = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(4000)], ["zorg", "blarg", "frump", "snark", "gronk"]
    docs, labels = [], []  # made-up documents and labels: some shout, some hold two or more made-up words of abuse
    for i in range(2000):
        text, shouts, toxic = draw.choices(words, k=150), i % 7 == 0, i % 9 == 0
        text = [w.upper() + "!!" for w in text] if shouts else text
        for word in draw.sample(abuse, draw.randint(2, 4)) if toxic else []:
            text.insert(draw.randint(0, len(text)), word)
        docs.append((i, " ".join(text), "en", "s1", 900))
        labels.append((i, int(not shouts), int(toxic)))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels[:1400], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    good = {r["doc_id"]: r["good"] for r in jobs.document_quality(spark, scratch).collect()}
    toxic, clean = ([good[i] for i, q, t in labels[1400:] if q and t == bad] for bad in (1, 0))
    assert sum(toxic) < 0.05 * len(toxic) and sum(clean) > 0.95 * len(clean)


def test_every_document_takes_part_in_training(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'calm', 'loud') as text", "'s' as source")  # made-up texts
    labels = docs.where("doc_id < 16000").selectExpr("doc_id", "cast(text = 'calm' as int) as label")
    read = {"labelled": 0, "others": 0}
    fit = quality._fit_target

    def counted(sample, *rest):
        read.update(labelled=sample.where("label_0 is not null").count(), others=sample.where("label_0 is null").count())
        return fit(sample, *rest)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "_fit_target", counted)
        quality.train(docs, labels, "doc_id", {"content": quality.content_terms("text"), "page": quality.page_terms(["source"], [])}, rounds=1)
    assert read == {"labelled": 16_000, "others": 14_000}


def test_terms_take_less_room_than_texts(spark):
    words = "transform(sequence(1, 300), i -> substr(sha2(concat(id, ' ', i), 256), 1, 20))"
    docs = spark.range(2000).selectExpr("id as doc_id", f"translate(array_join({words}, ' '), '0123456789', 'ghijklmnop') as text", "'s' as source")  # made-up texts
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as label")
    sizes = []

    def measured(sample, *rest):
        sizes.append(sum(os.path.getsize(unquote(urlparse(file).path)) for file in sample.inputFiles()))
        return quality.Target({}, base=1.0)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "_fit_target", measured)
        quality.train(docs, labels, "doc_id", {"content": quality.content_terms("text"), "page": quality.page_terms(["source"], [])})
    assert 0 < sizes[0] < 5 * 2000 * 300


def test_threshold_equals_brute_force(spark):
    draw = random.Random(2)
    rows = [(round(draw.gauss(label, 1), 1), float(label)) for label in (draw.random() < 0.7 for _ in range(500))]
    scores = spark.createDataFrame(rows, "log_odds double, label double").withColumn("score", 1 / (1 + F.exp(-F.col("log_odds"))))
    parted = lambda cut: sum(o >= cut for o, good in rows if good) / sum(g for _, g in rows) + sum(o < cut for o, good in rows if not good) / sum(1 - g for _, g in rows)
    best = max(parted(o) for o, _ in rows)
    found = quality.best_threshold(scores)
    assert parted(math.log(found / (1 - found))) == pytest.approx(best)
    assert quality.best_threshold(scores.withColumn("score", F.lit(0.5))) == 0.0


def test_training_keeps_no_rows_of_its_regressions_on_disk(spark, scratch):
    docs = spark.range(400).selectExpr("id as doc_id", "if(id % 2 = 0, 'calm', 'loud') as text", "'s' as source")  # made-up texts
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "cast(text = 'calm' as int) as label")
    terms = {"content": quality.content_terms("text"), "page": quality.page_terms(["source"], [])}
    runs = count()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "new_run_dir", lambda spark, job: f"{scratch}/{next(runs)}")
        model = quality.train(docs, labels, "doc_id", terms, rounds=1)
    tables = [spark.read.parquet(table).columns for table in glob.glob(f"{scratch}/*/table")]
    assert tables and not [columns for columns in tables if "weighted" in columns]
    assert model.score_trained().where("good").count() == 200


def test_terms_are_looked_up_for_a_few_rows_at_a_time():
    sizes = []

    def counted(rows):
        sizes.append(len(rows))
        return rows

    rows = pa.array([[i] * (i % 3) for i in range(2 * quality.ROWS_AT_ONCE + 1)])
    assert quality._few_at_once(counted)(rows).equals(rows) and sizes == [quality.ROWS_AT_ONCE] * 2 + [1]
    assert quality._few_at_once(counted)(rows[:0]).equals(rows[:0])
