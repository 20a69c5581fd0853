"""How differently the sources of a language use its words.

Each (language, source) group gets a share for each term of its language, and a
pair of groups diverges by the chi-square distance of their shares, summed over
all terms. That sum only depends on how often each pair of counts occurs: the
terms that one group has 3 times and another 7 times all add the same amount.

Counting those pairs is a matrix product. A block of terms becomes a matrix of
zeros and ones with a column for each (group, count) that occurs in it; the
product of its transpose and itself holds, for every two columns, the number of
terms that have both. The products of all blocks add up to the joint table of
counts for every pair of groups, and each cell is then priced once. Entries are
whole numbers far below the limit of exact floats, and prices are integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.storage import stored

SCALE = 1_000_000_000
# ASCII letters in lower case and all bytes of other characters stay; the rest separates terms.
_TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_HELD_TERMS = 500_000
_COLUMNS = 2048


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` of ``docs(lang, source, text)``: a term's occurrences in a group, and documents with it.

    Counts are partial sums of one task. Each group also has a row with a null term, so none is lost.
    """

    def flushed(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in found.items():
            terms = [None, *(term.decode() for term in times)]
            yield pa.record_batch({
                "lang": pa.array([lang] * len(terms)), "source": pa.array([source] * len(terms)), "term": pa.array(terms, pa.string()),
                "n": pa.array([0, *times.values()], pa.int64()),
                "docs": pa.array([0, *map(documents.__getitem__, times)], pa.int64())})
        found.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                times, documents = found.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                before = len(times)
                words = text.as_py().encode().translate(_TERM_BYTES).split()
                times.update(words)
                documents.update(set(words))
                held += len(times) - before
                if held > _HELD_TERMS:
                    yield from flushed(found)
                    held = 0
        yield from flushed(found)

    return docs.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")


def _level_pairs(counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``a, level_a, b, level_b, terms`` for groups a < b of a matrix of counts (terms by groups)."""
    levels, columns, owners, width = [], np.empty(counts.shape, np.int64), [], 0
    for group in range(counts.shape[1]):
        found, place = np.unique(counts[:, group], return_inverse=True)
        columns[:, group] = place + width
        levels.append(found)
        owners.append(np.full(len(found), group))
        width += len(found)
    if width > _COLUMNS and len(counts) > 1:
        half = len(counts) // 2
        yield from _level_pairs(counts[:half])
        yield from _level_pairs(counts[half:])
        return
    levels, owners = np.concatenate(levels), np.concatenate(owners)

    def one_hot(start: int) -> np.ndarray:
        block = np.zeros((len(counts), min(_COLUMNS, width - start)), np.float32)
        rows, groups = np.nonzero((columns >= start) & (columns < start + _COLUMNS))
        block[rows, columns[rows, groups] - start] = 1
        return block

    for start in range(0, width, _COLUMNS):
        left = one_hot(start)
        for other in range(start, width, _COLUMNS):
            product = left.T @ (left if other == start else one_hot(other))
            a, b = np.nonzero(product)
            terms, a, b = product[a, b].astype(np.int64), a + start, b + other
            pair = owners[a] < owners[b]
            a, b = a[pair], b[pair]
            yield owners[a], levels[a], owners[b], levels[b], terms[pair]


def joint_counts(terms: DataFrame) -> DataFrame:
    """``lang, a, n_a, b, n_b, terms``: how many terms groups a < b of a language have n_a and n_b times.

    ``terms`` has a row per term: ``lang``, ``groups`` (the number of groups of the
    language) and ``counts``, an array of (group, n) for the groups that have it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, langs = batch.column("counts"), batch.column("lang").dictionary_encode()
            entries, edges = lists.flatten(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            rows = np.repeat(np.arange(batch.num_rows), np.diff(edges))
            group, n = (entries.field(i).to_numpy() for i in (0, 1))
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                mine = np.flatnonzero(langs.indices.to_numpy() == code)
                groups = batch.column("groups")[int(mine[0])].as_py()
                step = max(1, (1 << 24) // groups)
                for some in (mine[i:i + step] for i in range(0, len(mine), step)):
                    inside = (rows >= some[0]) & (rows <= some[-1]) & np.isin(rows, some)
                    counts = np.zeros((len(some), groups), np.int64)
                    counts[np.searchsorted(some, rows[inside]), group[inside]] = n[inside]
                    for a, n_a, b, n_b, terms in _level_pairs(counts):
                        yield pa.record_batch({"lang": pa.array([lang] * len(a), pa.string()), "a": a.astype(np.int32), "n_a": n_a,
                                               "b": b.astype(np.int32), "n_b": n_b, "terms": terms})

    found = terms.select("lang", "groups", "counts").mapInArrow(run, "lang string, a int, n_a bigint, b int, n_b bigint, terms bigint")
    return found.groupBy("lang", "a", "n_a", "b", "n_b").agg(F.sum("terms").alias("terms"))


def _share(n: str, total: str, terms: str = "n_terms") -> Column:
    """A term's share in billionths, with one added to each count so that no share is zero."""
    return F.expr(f"1 + cast({SCALE} as decimal(10,0)) * cast({n} + 1 as decimal(20,0)) div cast({total} + {terms} as decimal(20,0))")


def _distance(share: str, base: str) -> Column:
    return F.expr(f"({share} - {base}) * ({share} - {base}) div {base}")


def audit(docs: DataFrame, text: str, language: str, source: str, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart within its language.

    Part ``pair`` lists the other sources of the language by their distance from
    this one; part ``term`` the ``top_terms`` terms that this source uses more
    than its language does. Terms are runs of letters and non-ASCII characters,
    A-Z in lower case, in at least ``min_docs`` documents of the language. Null
    text, language and source count as empty; a group without terms still takes
    part, and a language without terms has distances of 0. Ties go by ``item``.
    """
    plain = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((language, "lang"), (source, "source"), (text, "text"))))
    counted = term_counts(plain).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counted = stored(counted, "divergence")
    in_language = Window.partitionBy("lang")
    groups = counted.where("term is null").select(
        "lang", "source", (F.row_number().over(in_language.orderBy("source")) - 1).alias("at"),
        F.count("*").over(in_language).cast("int").alias("groups"))
    groups = stored(groups, "divergence")

    terms = counted.where("term is not null").join(groups, ["lang", "source"]).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.first("groups").alias("groups"),
        F.collect_list(F.struct("at", "n")).alias("counts")).where(F.col("docs") >= min_docs)
    terms = stored(terms.sortWithinPartitions("lang", "n"), "divergence")  # terms of like counts share their columns

    uses = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    languages = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_total"))
    totals = uses.groupBy("lang", "at").agg(F.sum("n").alias("total"))
    sizes = groups.join(totals, ["lang", "at"], "left").join(languages, "lang", "left").na.fill(0, ["total", "n_terms", "lang_total"])
    sizes = stored(sizes.drop("groups"), "divergence")

    def side(name: str) -> DataFrame:
        return sizes.select("lang", F.col("at").alias(name), F.col("total").alias(f"total_{name}"), *(["n_terms"] if name == "a" else []))

    shares = joint_counts(terms).join(side("a"), ["lang", "a"]).join(side("b"), ["lang", "b"]).select(
        "lang", "a", "b", "terms", _share("n_a", "total_a").alias("p"), _share("n_b", "total_b").alias("q"))
    priced = shares.select("lang", F.inline(F.array(
        F.struct(F.col("a").alias("at"), F.col("b").alias("other"), (F.col("terms").cast("decimal(19,0)") * _distance("p", "q")).alias("value")),
        F.struct(F.col("b").alias("at"), F.col("a").alias("other"), (F.col("terms").cast("decimal(19,0)") * _distance("q", "p")).alias("value")))))
    distances = priced.groupBy("lang", "at", "other").agg(F.sum("value").cast("long").alias("value"))
    others = sizes.select("lang", F.col("at").alias("other"), F.col("source").alias("item"))
    pairs = sizes.select("lang", "source", "at").join(others, "lang").where("at != other").join(distances, ["lang", "at", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    used = uses.where("n > 0").join(sizes, ["lang", "at"]).select(
        "lang", "source", "term", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")).where("p > q")
    marks = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .union(marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))
