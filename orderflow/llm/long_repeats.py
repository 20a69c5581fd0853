"""Removing every byte of long strings that occur more than once, wherever they start.

The suffixes of all texts are compared by their first ``length`` bytes. Sorting one
row for every byte would take many times the size of the corpus, so suffixes are
sampled, named, and the rest is compared only where names leave it open:

1. Sample: of the short runs of bytes inside a suffix's first ``length`` bytes, the
   one with the smallest hash is its anchor. Equal prefixes have equal anchors,
   and neighbouring suffixes mostly share theirs.
2. Names: a prefix is named by the names of its halves, those by the names of
   theirs, down to single bytes. The suffixes around one anchor get a common name,
   and a common name that repeats settles all of them at once.
3. Recursion: where an anchor has several common names, as at the ends of a
   repeated passage, its suffixes are named in blocks. The bytes that all suffixes
   of a block have in common take the part of the anchor.
4. The suffixes of blocks that are still open are merged and compared one by one.

In steps 3 and 4 one text speaks for all that share a name.
Texts are known by a hash of their id and content, so no row has to be numbered.
A task holds one text and about 40 bytes for each byte of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.fingerprints import rolled, window_minima
from orderflow.llm.hot_keys import join_counted
from orderflow.llm.storage import free_name, schema_with, stored

_NONE = np.zeros(0, np.int64)
ADDED = {"n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType(), "kept": T.BinaryType()}


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Suffixes:
    """The suffixes of one text that have ``length`` bytes, in runs that share an anchor and blocks of these."""

    def __init__(self, content: bytes, length: int, gram: int, block: int):
        self._length, self._block = length, block
        self._values = np.frombuffer(content, np.uint8).astype(np.uint64) + np.uint64(1)
        names, grams = _mixed(rolled(self._values, length)), _mixed(rolled(self._values, gram))
        low = np.uint64((1 << 31) - 1)
        grams &= ~low
        grams |= low - np.arange(len(grams), dtype=np.uint64)  # the rightmost of equal ones is the smallest
        chosen = window_minima(grams, length - gram + 1)
        before = (low - (chosen & low)).astype(np.int64) - np.arange(len(names))  # bytes before the anchor
        self._starts = np.flatnonzero(np.diff(chosen, prepend=~chosen[:1]))
        self._block_starts = np.union1d(self._starts, np.flatnonzero(np.diff(before // block, prepend=-1)))
        self._before = before
        self._placed = _mixed(names + before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.names, self.anchors = names.view(np.int64), (chosen[self._starts] & ~low).view(np.int64)
        self.runs = np.add.reduceat(self._placed, self._starts).view(np.int64)

    def _each(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """``values`` of runs or blocks, for each of their suffixes."""
        return np.repeat(values, np.diff(starts, append=len(self.names)))

    def blocks(self) -> np.ndarray:
        """The common name of each block; a block of one suffix is told from that suffix."""
        return _mixed(np.add.reduceat(self._placed, self._block_starts) + np.uint64(1)).view(np.int64)

    def by_anchor(self, _: np.ndarray) -> tuple[np.ndarray, ...]:
        """Anchor, common name and number of all runs."""
        runs, first, times = np.unique(self.runs, return_index=True, return_counts=True)
        return self.anchors[first], runs, times

    def by_core(self, asked: np.ndarray) -> tuple[np.ndarray, ...]:
        """The bytes common to a block, its name and number, for the blocks of the ``asked`` runs."""
        wanted = np.flatnonzero(self._each(_first_asked(self.runs, asked), self._starts)[self._block_starts])
        blocks, first, times = np.unique(self.blocks()[wanted], return_index=True, return_counts=True)
        at = self._block_starts[wanted[first]]
        cores = _mixed(rolled(self._values, self._length - self._block + 1))
        return cores[at + self._before[at] % self._block].view(np.int64), blocks, times

    def by_name(self, asked: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every suffix of the ``asked`` blocks, as its own class."""
        names, times = np.unique(self.names[self._each(_first_asked(self.blocks(), asked), self._block_starts)], return_counts=True)
        return names, names, times

    def removed(self, repeated: np.ndarray) -> np.ndarray:
        """Where removed spans start and end, in turn, if these names of runs, blocks and suffixes are repeated."""
        starts = np.flatnonzero(np.isin(self.names, repeated) | self._each(np.isin(self.runs, repeated), self._starts)
                                | self._each(np.isin(self.blocks(), repeated), self._block_starts))
        if not len(starts):
            return _NONE
        new = np.flatnonzero(np.diff(starts) > self._length)
        return np.stack((starts[np.append(0, new + 1)], starts[np.append(new, len(starts) - 1)] + self._length), 1).reshape(-1)


def _first_asked(names: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Which of ``names`` are asked for and have not come before."""
    first = np.zeros(len(names), bool)
    first[np.unique(names, return_index=True)[1]] = True
    return first & np.isin(names, asked)


def _named(texts: DataFrame, level: Callable[[Suffixes, np.ndarray], tuple[np.ndarray, ...]], sizes: tuple[int, ...]) -> DataFrame:
    """``class, name, times, place``: what ``level`` gives for each of ``texts(place, text, asked)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, text, asked in zip(*(batch.column(c) for c in ("place", "text", "asked"))):
                found = level(Suffixes(text.as_py().encode(), *sizes), asked.values.to_numpy() if asked.is_valid else _NONE)
                columns = [*found, np.full(len(found[0]), place.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["class", "name", "times", "place"])

    return stored(texts.mapInArrow(run, "class bigint, name bigint, times bigint, place bigint"), "long_repeats")


def repeats(texts: DataFrame, length: int, gram: int, block: int) -> DataFrame:
    """``place, repeated``: the repeated names in each of ``texts(place, text)`` that has any."""
    found, asks = [], texts.withColumn("asked", F.lit(None).cast("array<bigint>"))
    for level in (Suffixes.by_anchor, Suffixes.by_core, Suffixes.by_name):
        rows = _named(asks, level, (length, gram, block))
        names = rows.groupBy("class", "name").agg(F.sum("times").alias("times"), F.count("*").alias("texts"), F.min("place").alias("place"))
        names = stored(names, "long_repeats")
        repeated = names.where("times > 1").select("name", F.col("texts").alias("times"))
        found.append(join_counted(rows.select("name", "place"), repeated, "name", "times").select("place", "name"))
        if level is not Suffixes.by_name:
            varied = stored(names.groupBy("class").agg(F.count("*").alias("kinds")).where("kinds > 1"), "long_repeats")
            open_names = join_counted(names.select("class", "name", "place"), varied, "class", "kinds")
            asks = texts.join(open_names.groupBy("place").agg(F.collect_set("name").alias("asked")), "place")
    together = found[0].union(found[1]).union(found[2]).groupBy("place").agg(F.collect_set("name").alias("repeated"))
    return stored(together, "long_repeats")


def remove_long_repeats(docs: DataFrame, text: str, key: str, length: int = 400, gram: int = 16,
                        block: int = 24) -> DataFrame:
    """``docs`` with ``kept``, the bytes of ``text`` outside strings of ``length`` bytes that also start elsewhere.

    Elsewhere is any other place in any row, the same text included, so all
    copies go. Also adds ``n_bytes`` (of the whole text), ``n_removed`` and
    ``n_spans``, the number of gaps cut. Matches are judged on the input and may
    start inside a character, so ``kept`` is binary. Null text counts as empty.
    ``key`` only helps to tell rows apart; it may be null or repeat. An existing
    column called like a new one is an error.
    """
    if taken := [name for name in ADDED if free_name(docs, name) != name]:
        raise ValueError(f"columns {taken} exist")
    at, repeated = free_name(docs, "place"), free_name(docs, "repeated")
    sizes = (length, gram, min(block, length))
    content = F.coalesce(F.col(text), F.lit(""))
    place = F.xxhash64(F.col(key), content)
    found = repeats(docs.select(place.alias("place"), content.alias("text")).where(F.octet_length("text") >= length), *sizes)
    joined = docs.withColumn(at, place).join(found.toDF(at, repeated), at, "left").select(*docs.columns, repeated)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for value, names_found in zip(batch.column(text), batch.column(repeated)):
                value, cuts = (value.as_py() or "").encode(), _NONE
                if names_found.is_valid:
                    cuts = Suffixes(value, *sizes).removed(names_found.values.to_numpy())
                edges = [0, *cuts.tolist(), len(value)]
                kept = b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2]))
                made.append((len(value), len(value) - len(kept), len(cuts) // 2, kept))
            columns = [pa.array([row[i] for row in made], pa.binary() if name == "kept" else pa.int64()) for i, name in enumerate(ADDED)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *columns], names=[*names, *ADDED])

    return joined.mapInArrow(run, schema_with(docs, **ADDED))
