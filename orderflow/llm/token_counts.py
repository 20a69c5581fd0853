"""Counting tokens exactly, huge documents included.

A document longer than ``chunk_chars`` is encoded in overlapping chunks. Two
neighbouring chunks are spliced at a boundary that is proven stable: white
space after another character, where the tokenizer always cuts whatever stands
further left or right, and where both encodings have a token edge at that
offset. When the overlap holds no such place, it and the new chunk are doubled
until one appears or the chunk starts at the last seam. The count therefore always
equals that of encoding the text in one go, text without white space takes a
few times as long as that, and a task holds one chunk's encoding at a time. Shorter documents are one chunk; their parts between such boundaries are
encoded once and remembered.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderflow.llm.segments import STABLE, Memory, Parts, slices, spaced_parts
from orderflow.llm.storage import free_name, schema_with


def read_tokenizer(path: str) -> str:
    """The content of a ``tokenizers`` JSON file, to pass to tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer(content: str) -> Tokenizer:
    """The tokenizer of a JSON file's content, without truncation or padding."""
    made = Tokenizer.from_str(content)
    made.no_truncation()
    made.no_padding()
    return made


def chunked_count(text: str, starts: Callable[[str], list[int]], chunk_chars: int, overlap: int) -> int:
    """Tokens of ``text``; ``starts`` gives the offset at which each token of a chunk begins."""
    edges = starts(text[:chunk_chars])
    total, seam, end = 0, 0, chunk_chars
    while end < len(text):
        back, ahead = overlap, chunk_chars
        while True:
            at = max(seam, end - back)
            following = [at + edge for edge in starts(text[at:end + ahead])]
            found = seam if at == seam else _seam(text, edges, following, at, end)
            if found is not None:
                break
            back, ahead = 2 * back, 2 * ahead
        total += bisect_left(edges, found) - bisect_left(edges, seam)
        edges, seam, end = following, found, end + ahead
    return total + len(edges) - bisect_left(edges, seam)


def _seam(text: str, edges: list[int], following: list[int], at: int, end: int) -> int | None:
    """The first stable place between ``at`` and ``end`` where both encodings have a token edge."""
    both = set(edges[bisect_left(edges, at + 1):]).intersection(following)
    return next((m.start() for m in STABLE.finditer(text, at + 1, end) if m.start() in both), None)


@lru_cache(maxsize=2)
def _part_counts(content: str) -> Memory:
    encode = tokenizer(content).encode
    return Memory(lambda part: len(encode(part, add_special_tokens=False).ids))


def count_tokens(docs: DataFrame, text: str, tokenizer_json: str, chunk_chars: int = 32_768,
                 overlap: int = 256, counts: str = "n_tokens") -> DataFrame:
    """Adds ``counts``, the tokens of column ``text`` (null counts as empty: none).

    ``tokenizer_json`` is the content of a byte-level tokenizer's file (see
    ``read_tokenizer``). No begin or end tokens are added; a special token's
    string inside a text is that token. A column called like ``counts`` is an error.
    """
    if free_name(docs, counts) != counts:
        raise ValueError(f"column {counts} exists")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_part, encode = _part_counts(shared.value), tokenizer(shared.value).encode

        def starts(chunk: str) -> list[int]:
            return [start for start, _ in encode(chunk, add_special_tokens=False).offsets]

        def count(texts: pa.Array) -> np.ndarray:
            huge = pc.greater(pc.utf8_length(texts), chunk_chars)
            parts = Parts(spaced_parts(pc.if_else(huge, "", texts)))
            totals = parts.totals(np.array([of_part[part] for part in parts.distinct], np.int64))
            for row in np.flatnonzero(huge.to_numpy(zero_copy_only=False)).tolist():
                totals[row] = chunked_count(texts[row].as_py(), starts, chunk_chars, overlap)
            return totals

        for batch in batches:
            found = [count(texts) for texts in slices(batch.column(text))]
            yield batch.append_column(counts, pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    return docs.mapInArrow(run, schema_with(docs, **{counts: T.LongType()}))
