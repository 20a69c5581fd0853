"""Removing passages that an earlier document, or an earlier place of the same one, has already.

A passage repeats when ``length`` consecutive words also start earlier; order
is by key, then by place in the text. The search seeds on anchors and extends:

1. Of the ``gram``-word runs inside each window of ``length`` words one is
   selected by hash. Equal windows select the same run, their anchor, so
   documents need comparing only where they share an anchor.
2. Around an anchor, the windows that selected it form its span, the anchor
   extended both ways. Documents that agree on the whole span repeat all of it.
3. Where one anchor has different spans, as at the ends of a shared passage,
   the windows of each span's first document are compared one by one.

Overlapping repeated windows join into maximal repeats, which are cut out.
Anchors, spans and windows are grouped by minimum key only, and rows of a very
common one are joined where they are, so an anchor in a third of all documents
is no burden.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderflow.llm.fingerprints import rolled, window_minima
from orderflow.llm.hot_keys import join_counted
from orderflow.llm.storage import free_name, schema_with, stored

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_UNNUMBERED = 1 << 62  # beyond any key


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Windows:
    """The windows of one text's words: their hashes, anchors and spans, as signed 64-bit numbers."""

    def __init__(self, content: bytes, length: int, gram: int):
        words = content.split()
        self.n_words, self.length = len(words), length
        self.count = max(0, len(words) - length + 1)
        if not self.count:
            return
        hashes = np.array(list(map(xxhash.xxh64_intdigest, words)), np.uint64)
        windows = _mixed(rolled(hashes, length))
        grams = _mixed(rolled(hashes, gram) + np.uint64(1))
        places = np.arange(len(grams), dtype=np.uint64)
        low = np.uint64((1 << 28) - 1)
        chosen = low - (window_minima(grams & ~low | (low - places & low), length - gram + 1) & low)
        self.starts = np.flatnonzero(np.diff(chosen, prepend=~chosen[:1]))
        self.sizes = np.diff(self.starts, append=self.count)
        anchors = grams[chosen[self.starts].astype(np.int64)]
        inside = np.arange(self.count) - np.repeat(self.starts, self.sizes)
        self.windows = (windows ^ np.repeat(anchors, self.sizes)).view(np.int64)
        spans = np.add.reduceat(_mixed(windows + inside.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), self.starts)
        self.anchors, self.spans = anchors.view(np.int64), spans.view(np.int64)

    def repeated_words(self, spans: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Which words lie in a window that is listed, whose span is listed, or that has come before in this text."""
        covered = np.zeros(self.n_words, bool)
        if not self.count:
            return covered
        repeated = np.ones(self.count, bool)
        repeated[np.unique(self.windows, return_index=True)[1]] = False
        if len(spans):
            repeated |= np.repeat(np.isin(self.spans, spans), self.sizes)
        if len(windows):
            repeated |= np.isin(self.windows, windows)
        if repeated.any():
            edges = np.zeros(self.n_words + 1, np.int64)
            edges[:self.count] += repeated
            edges[self.length:] -= repeated
            covered = np.cumsum(edges)[:-1] > 0
        return covered


def without(content: bytes, covered: np.ndarray) -> bytes:
    """``content`` without the covered words and the white space after each."""
    starts = [0, *(m.start() for m in _WORD.finditer(content)), len(content)]
    keep = np.concatenate(([False], ~covered, [False]))
    turns = np.flatnonzero(np.diff(keep)).tolist()
    return b"".join(content[starts[a + 1]:starts[b + 1]] for a, b in zip(turns[::2], turns[1::2]))


def _rows(docs: DataFrame, names: list[str], find: Callable[[dict], tuple[np.ndarray, ...]]) -> DataFrame:
    """Bigint rows ``names`` and ``place``: what ``find`` gives for each document of ``docs(place, text, ...)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places = [], batch.column("place").to_numpy()
            for i in range(batch.num_rows):
                found.append(find({c: batch.column(c)[i] for c in batch.schema.names}))
            columns = [np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found)]) for k in range(len(names))]
            columns.append(np.repeat(places, [len(f[0]) for f in found]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*names, "place"])

    return docs.mapInArrow(run, ", ".join(f"{name} bigint" for name in [*names, "place"]))


def repeats(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """``place, spans, windows`` of ``docs(place, text)`` that have text of an earlier place: what is repeated in each."""

    def seeds(row: dict) -> tuple[np.ndarray, ...]:
        found = Windows((row["text"].as_py() or "").encode(), length, gram)
        if not found.count:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first = np.unique(found.spans, return_index=True)[1]
        return found.anchors[first], found.spans[first]

    def asked(row: dict) -> tuple[np.ndarray, ...]:
        found = Windows((row["text"].as_py() or "").encode(), length, gram)
        if not found.count:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        wanted = np.isin(found.anchors, row["asked"].values.to_numpy())
        windows, first = np.unique(found.windows[np.repeat(wanted, found.sizes)], return_index=True)
        return np.repeat(found.anchors[wanted], found.sizes[wanted])[first], windows

    def later(rows: DataFrame, keys: list[str]) -> DataFrame:
        first = stored(rows.groupBy(*keys).agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1"), "substring_dedup")
        return join_counted(rows, first, keys, "times").where("place > first")

    seeded = stored(_rows(docs, ["anchor", "span"], seeds), "substring_dedup")
    known = stored(seeded.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1"), "substring_dedup")
    shared = stored(join_counted(seeded, known, "anchor", "times"), "substring_dedup")
    spans = later(shared, ["anchor", "span"]).groupBy("place").agg(F.collect_set("span").alias("spans"))

    firsts = stored(shared.groupBy("anchor", "span").agg(F.min("place").alias("place")), "substring_dedup")
    varied = stored(firsts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "substring_dedup")
    asks = join_counted(firsts, varied, "anchor", "kinds").groupBy("place").agg(F.collect_set("anchor").alias("asked"))
    compared = stored(_rows(docs.join(asks, "place"), ["anchor", "window"], asked), "substring_dedup")
    windows = later(compared, ["anchor", "window"]).groupBy("place").agg(F.collect_set("window").alias("windows"))
    return stored(spans.join(windows, "place", "full"), "substring_dedup")


def remove_repeats(docs: DataFrame, text: str, key: str, length: int = 20, gram: int = 5,
                   n_words: str = "n_words", n_removed: str = "n_removed") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the counts ``n_words`` (before) and ``n_removed``.

    Words are separated by ASCII white space and compared as they are. The
    white space between kept words stays; a null text stays null and has no
    words. ``key`` is an integer; rows with null keys come last, in any order. Rows
    with the same key do not take words from each other.
    """
    if clash := {n_words.lower(), n_removed.lower()} & {c.lower() for c in docs.columns}:
        raise ValueError(f"columns {sorted(clash)} exist")
    names = docs.columns
    at, spans, windows = (free_name(docs, name) for name in ("place", "spans", "windows"))
    placed = docs.withColumn(at, F.col(key).cast("long"))
    if not placed.where(F.col(at).isNull()).isEmpty():  # such rows get numbers, which must not change once given
        placed = stored(placed.withColumn(at, F.coalesce(at, F.monotonically_increasing_id() + F.lit(_UNNUMBERED))), "substring_dedup")
    found = repeats(placed.select(F.col(at).alias("place"), F.col(text).alias("text")), length, gram)
    joined = placed.join(found.toDF(at, spans, windows), at, "left").select(*names, spans, windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        for batch in batches:
            texts, counts, removed = [], [], []
            for value, *lists in zip(*(batch.column(c) for c in (text, spans, windows))):
                value = value.as_py()
                content = (value or "").encode()
                here = Windows(content, length, gram)
                covered = here.repeated_words(*(x.values.to_numpy() if x.is_valid else none for x in lists))
                texts.append(without(content, covered).decode() if covered.any() else value)
                counts.append(here.n_words)
                removed.append(int(covered.sum()))
            kept = [pa.array(texts, pa.string()) if c == text else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                             names=[*names, n_words, n_removed])

    return joined.mapInArrow(run, schema_with(docs, **{n_words: LongType(), n_removed: LongType()}))
