"""Document fingerprints by winnowing.

Every run of ``gram`` bytes is hashed with a rolling polynomial; of each
``window`` consecutive hashes the smallest is selected, the rightmost one where
several are smallest. Two texts that share a passage of ``gram + window - 1``
bytes therefore select the same hash inside it, and the kept positions say
where. Insertions elsewhere do not disturb the selection.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderflow.llm.storage import free_name, schema_with

_BASE = 0x9E3779B97F4A7C15
_AT_ONCE = 1 << 20


def rolled(values: np.ndarray, size: int) -> np.ndarray:
    """The polynomial hash of every run of ``size`` values, put together from runs of 1, 2, 4, ... values."""
    span, done, run = 1, 0, values.astype(np.uint64)
    found = np.zeros(0, np.uint64)
    while True:
        if size & span:
            length = len(values) - done - span + 1
            found = found[:length] * np.uint64(pow(_BASE, span, 1 << 64)) + run[done:] if done else run
            done += span
        if done == size:
            return found
        run = run[:-span] * np.uint64(pow(_BASE, span, 1 << 64)) + run[span:]
        span *= 2


def window_minima(keys: np.ndarray, window: int) -> np.ndarray:
    """The minimum of every ``window`` consecutive keys."""
    span = 1
    while span * 2 <= window:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:len(keys) - (window - span)], keys[window - span:])


def winnow(content: bytes, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The selected hashes (32 bits) of ``content`` and their byte positions.

    Content shorter than a gram is hashed whole; fewer grams than a window are
    one window; empty content selects nothing.
    """
    if not content:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram, kept = min(gram, len(content)), []
    window = min(window, len(content) - gram + 1)
    for start in range(0, len(content) - gram - window + 2, _AT_ONCE):
        values = np.frombuffer(content, np.uint8, min(_AT_ONCE + gram + window - 2, len(content) - start), start)
        hashes = rolled(values + np.uint64(1), gram)
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        places = np.arange(start, start + len(hashes), dtype=np.uint64)
        keys = hashes & np.uint64(0xFFFFFFFF00000000) | (np.uint64(0xFFFFFFFF) - places)
        minima = window_minima(keys, window)
        kept.append(minima[np.flatnonzero(np.diff(minima, prepend=~minima[:1]))])
    chosen = np.concatenate(kept)
    chosen = chosen[np.flatnonzero(np.diff(chosen, prepend=~chosen[:1]))]
    return (chosen >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (chosen & np.uint64(0xFFFFFFFF))).astype(np.int64)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Shared selected hashes over all selected hashes of two texts, 0 to 1; two empty texts are alike."""
    one, other = np.unique(one), np.unique(other)
    both = len(np.intersect1d(one, other, assume_unique=True))
    either = len(one) + len(other) - both
    return both / either if either else 1.0


def with_fingerprints(docs: DataFrame, text: str, gram: int = 20, window: int = 45, name: str = "selected") -> DataFrame:
    """Adds ``name``: the selected hashes of column ``text`` with their byte positions, as an array in text order."""
    if free_name(docs, name) != name:
        raise ValueError(f"column {name} exists")
    kind = T.StructType([T.StructField("hash", T.LongType()), T.StructField("position", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow((value or "").encode(), gram, window) for value in batch.column(text).to_pylist()]
            edges = np.cumsum([0, *(len(hashes) for hashes, _ in found)]).astype(np.int32)
            hashes, places = (np.concatenate([np.zeros(0, np.int64), *(pair[i] for pair in found)]) for i in (0, 1))
            rows = pa.StructArray.from_arrays([pa.array(hashes.astype(np.int64)), pa.array(places)], names=kind.names)
            yield batch.append_column(name, pa.ListArray.from_arrays(pa.array(edges), rows))

    return docs.mapInArrow(run, schema_with(docs, **{name: T.ArrayType(kind)}))


def compare_texts(docs: DataFrame, text: str, others: list[str], gram: int = 20, window: int = 45) -> DataFrame:
    """Replaces the text columns by ``<name>_fingerprint`` for each and ``<name>_likeness`` for each of ``others``.

    A fingerprint is the base64 form of the selected hashes in text order, 4
    bytes each, so equal texts have equal ones. The likeness is that of column
    ``text`` and the other one. Null text counts as empty.
    """
    columns = [text, *others]
    rest = docs.drop(*columns)
    kept_names = rest.columns
    added = [T.StructField(f"{c}_fingerprint", T.StringType()) for c in columns]
    added += [T.StructField(f"{c}_likeness", T.DoubleType()) for c in others]
    if clash := {f.name.lower() for f in added} & {c.lower() for c in rest.columns}:
        raise ValueError(f"columns {sorted(clash)} exist")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [[] for _ in added]
            for texts in zip(*(batch.column(c) for c in columns)):
                chosen = [winnow((value.as_py() or "").encode(), gram, window)[0] for value in texts]
                prints = [base64.b64encode(hashes.astype("<u4").tobytes()).decode() for hashes in chosen]
                for column, value in zip(made, prints + [likeness(chosen[0], other) for other in chosen[1:]]):
                    column.append(value)
            kept = [batch.column(c) for c in kept_names]
            new = [pa.array(values, pa.float64() if f.dataType == T.DoubleType() else pa.string()) for values, f in zip(made, added)]
            yield pa.RecordBatch.from_arrays(kept + new, names=[*kept_names, *(f.name for f in added)])

    return docs.select(*rest.columns, *columns).mapInArrow(run, T.StructType(rest.schema.fields + added))
