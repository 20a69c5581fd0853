"""Packing documents into training sequences of one length with little padding.

Each document's token ids, closed by an end id, are cut into pieces of at most
``capacity`` ids. The pieces are dealt at random into groups of bounded size,
and each group is packed on its own by first-fit decreasing: the longest piece
first, each into the first sequence that has room. A tournament tree over the
room left in the sequences finds that one in logarithmic time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.segments import Memory, Parts, slices, words
from orderflow.llm.storage import free_name, schema_with, stored
from orderflow.llm.token_counts import tokenizer

PIECE = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
])


_RUNS = re.compile("[a-zªµºß-öø-ÿ]+|[^a-zªµºß-öø-ÿ]+")  # letters of Latin-1 and other characters
_PLAIN = re.compile("[!-&(-;=-~¡-ÿ]+")  # Latin-1 without apostrophes and the start of control strings


@lru_cache(maxsize=2)
def _word_ids(content: str) -> Memory:
    """Ids by word. Latin-1 words without apostrophes are put together from their runs of letters and
    of other characters, which such tokenizers always cut apart, so that fewer strings are encoded."""
    whole = tokenizer(content)
    split, model = whole.pre_tokenizer, whole.model

    def of_run(run: str) -> bytes:
        return np.array([token.id for piece, _ in split.pre_tokenize_str(run) for token in model.tokenize(piece)], "<u4").tobytes()

    def of_word(word: str) -> bytes:
        if _PLAIN.fullmatch(word):
            return b"".join(map(runs.__getitem__, _RUNS.findall(word.lower())))
        return np.array(whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    runs = Memory(of_run)
    return Memory(of_word)


def token_pieces(docs: DataFrame, text: str, keep: list[str], tokenizer_json: str, end_id: int,
                 capacity: int = 4096) -> DataFrame:
    """One row per piece: the columns ``keep``, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens`` (all ids of the document, the end id included) and ``ids`` (little-endian, 4 bytes each).

    ``tokenizer_json`` is the content of the file of a tokenizer that lower-cases
    text and drops white space, so that words encode one by one. Null text counts as empty
    and gives the end id alone.
    """
    if clash := {c.lower() for c in keep} & set(PIECE.names):
        raise ValueError(f"columns {sorted(clash)} exist")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    source = free_name(docs.select(*keep), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(shared.value)
        for batch in batches:
            first = 0
            for texts in slices(batch.column(source)):
                parts = Parts(words(texts))
                flat, edges = parts.joined([ids_of[word] for word in parts.distinct])
                flat = np.insert(flat, edges[1:], end_id)
                edges = edges + np.arange(len(edges))
                totals = np.diff(edges)
                pieces = -(-totals // capacity)
                row = np.repeat(np.arange(len(texts)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(totals[row] - start, capacity)
                at = np.append(edges[row] + start, edges[-1]).astype(np.int32) * 4
                ids = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(at), pa.py_buffer(flat.astype("<u4"))])
                kept = [batch.column(name).take(pa.array(first + row)) for name in keep]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(start), pa.array(length), pa.array(totals[row]), ids], names=[*keep, *PIECE.names])
                first += len(texts)

    chosen = docs.select(*keep, F.col(text).alias(source))
    return chosen.mapInArrow(run, T.StructType(chosen.schema.fields[:-1] + PIECE.fields))


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each length and its offset there, packed longest first into the first that has room."""
    n = max(len(lengths), 1)
    width = 1 << (n - 1).bit_length()
    room = [capacity] * (2 * width)  # room[1] is the root; leaf width + i is sequence i
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < width:
            node *= 2
            if room[node] < length:
                node += 1
        sequence[item], offset[item] = node - width, capacity - room[node]
        room[node] -= length
        while node > 1:
            node >>= 1
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequence, offset


def pack(pieces: DataFrame, length: str = "length", capacity: int = 4096, group_size: int = 20_000,
         seed: int = 7) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    A group holds about ``group_size`` pieces at any input size, so one task
    never gets more, however many pieces one document or source has. Sequence
    ids are unique, not consecutive. The pieces are written once, which fixes
    the random groups for tasks that run again. Null or longer lengths raise.
    """
    if clash := {"sequence_id", "offset"} & {c.lower() for c in pieces.columns}:
        raise ValueError(f"columns {sorted(clash)} exist")
    pieces = stored(pieces, "packing")
    groups = max(1, -(-pieces.count() // group_size))
    group = free_name(pieces, "group")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows[length].to_numpy()
        if rows[length].isna().any() or lengths.max() > capacity:
            raise ValueError(f"piece without length or longer than {capacity}")
        sequence, offset = first_fit(lengths.astype(np.int64), capacity)
        number = int(rows[group].iloc[0])
        return rows.drop(columns=group).assign(sequence_id=(number << 32) + sequence, offset=offset)

    schema = schema_with(pieces, sequence_id=T.LongType(), offset=T.LongType())
    dealt = pieces.withColumn(group, F.floor(F.rand(seed) * groups).cast("long"))
    return dealt.groupBy(group).applyInPandas(run, schema)
