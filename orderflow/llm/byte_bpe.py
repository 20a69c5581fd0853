"""Byte-level BPE: text to token ids by a table of merge ranks, and back.

A tokenizer's split pattern cuts the text into pieces; in each piece the
adjacent pair with the lowest rank merges first, leftmost among equals, until
no pair has a rank. A segment tree over the piece's byte positions holds the
rank of the pair that starts at each position; its root is the next merge, and
a merge changes three leaves. A piece of n bytes therefore takes O(n log n)
steps, also when it is a run of a million letters.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderflow.llm.segments import Memory, Parts, slices, spaced_parts
from orderflow.llm.storage import free_name, schema_with

GPT2_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = 1 << 62


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    rank_of = ranks.get

    def key(start: int, end: int) -> int:
        rank = rank_of(piece[start:end])
        return _NONE if rank is None else rank * width + start

    tree = [_NONE] * width + [key(i, i + 2) for i in range(n - 1)] + [_NONE] * (width - n + 1)
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(position: int, value: int) -> None:
        node = position + width
        tree[node] = value
        while node > 1:
            beside = tree[node ^ 1]
            node >>= 1
            if beside < value:
                value = beside
            if tree[node] == value:
                return
            tree[node] = value

    after = list(range(1, n + 1))
    before = list(range(-1, n))
    while tree[1] != _NONE:
        at = tree[1] & (width - 1)
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        put(gone, _NONE)
        put(at, key(at, after[end]) if end < n else _NONE)
        if at:
            put(before[at], key(before[at], end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class Vocabulary:
    """A rank file's tokens, and the rank of each pair of tokens that merges."""

    def __init__(self, content: bytes):
        self.ranks = _tokens(content)
        self.none = max(self.ranks.values()) + 1
        of, pairs, ranks = self.ranks.get, array("q"), array("q")
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = of(token[:i]), of(token[i:])
                if left is not None and right is not None:
                    pairs.append(left * (self.none + 1) + right)
                    ranks.append(rank)
        order = np.argsort(pairs)
        self._keys, self._ranks = np.append(np.array(pairs)[order], _NONE), np.append(np.array(ranks)[order], 0)
        self._bytes = np.array([of(bytes([i]), self.none) for i in range(256)], np.int64)

    def _pairs(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
        """The tree's key for each pair of token ids: its rank, then where it starts."""
        wanted = left * (self.none + 1) + right
        at = np.searchsorted(self._keys, wanted)
        return np.where(self._keys[at] == wanted, self._ranks[at] * width + start, _NONE)

    def _merged_together(self, pieces: list[bytes], width: int) -> list[bytes]:
        """``merged`` for pieces of 2 to ``width`` bytes at once: row i of each array belongs to piece i."""
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)[:, None]
        places = np.arange(width + 1)
        ids = self._bytes[np.frombuffer(b"".join(piece.ljust(width + 1, b"\0") for piece in pieces), np.uint8)].reshape(n, -1)
        ids[places >= lengths] = self.none
        tree = np.full((n, 2 * width), _NONE)
        tree[:, width:] = self._pairs(ids[:, :-1], ids[:, 1:], places[:-1], width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        after, before = np.tile(places + 1, (n, 1)), np.tile(places - 1, (n, 1))
        flat_tree, rows = tree.reshape(-1), np.arange(n)
        while True:
            first = tree[rows, 1]
            rows, first = rows[first != _NONE], first[first != _NONE]
            if not len(rows):
                break
            at, rank = first % width, first // width
            gone = after[rows, at]
            end = after[rows, gone]
            after[rows, at], before[rows, end] = end, at
            ids[rows, at], ids[rows, gone] = rank, self.none
            left = before[rows, at]
            begins = left < 0
            behind = np.where(begins, self.none, ids[rows, left])
            left = np.where(begins, gone, left)  # at a piece's start there is no pair to the left
            nodes, base = np.stack([gone, at, left]) + width, rows * (2 * width)
            flat_tree[base + nodes[0]] = _NONE
            flat_tree[base + nodes[1]] = self._pairs(rank, ids[rows, end], at, width)
            flat_tree[base + nodes[2]] = self._pairs(behind, rank, left, width)
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                below = base + 2 * nodes
                flat_tree[base + nodes] = np.minimum(flat_tree[below], flat_tree[below + 1])
        kept = ids != self.none
        content, edges = ids[kept].astype("<u4").tobytes(), [0, *(4 * np.cumsum(kept.sum(1))).tolist()]
        return [content[a:b] for a, b in zip(edges, edges[1:])]

    def ids_of(self, pieces: list[bytes], at_once: int = 4096) -> list[bytes]:
        """The token ids of each piece, 4 bytes each; pieces of up to 64 bytes are merged many at a time."""
        found = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks or len(piece) > 64:
                found[i] = array("I", merged(piece, self.ranks)).tobytes()
            else:
                by_width.setdefault(max(8, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for width, chosen in by_width.items():
            for start in range(0, len(chosen), at_once):
                some = chosen[start:start + at_once]
                for i, ids in zip(some, self._merged_together([pieces[i] for i in some], width)):
                    found[i] = ids
        return found


def read_ranks(path: str) -> bytes:
    """The content of a rank file (a base64 token and its rank on each line), to pass to tasks."""
    with open(path, "rb") as file:
        return file.read()


def _tokens(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


@lru_cache(maxsize=2)
def _part_ids(content: bytes, pattern: str) -> Memory:
    vocabulary, split = _vocabulary(content), regex.compile(pattern)

    def of_parts(parts: list[str]) -> list[bytes]:
        cut = [split.findall(part) for part in parts]
        distinct = list({piece: None for pieces in cut for piece in pieces})
        ids_of = dict(zip(distinct, vocabulary.ids_of([piece.encode() for piece in distinct])))
        return [b"".join(map(ids_of.__getitem__, pieces)) for pieces in cut]

    return Memory(compute_all=of_parts, size=150_000)


def encode(docs: DataFrame, text: str, ranks: bytes, pattern: str = GPT2_PATTERN, ids: str = "ids") -> DataFrame:
    """Adds ``ids``, the token ids of column ``text`` as an array; null text counts as empty.

    The whole text is encoded, without special tokens. ``pattern`` must not
    match across the start of white space (see ``segments``). An existing
    column called like ``ids`` is an error.
    """
    if free_name(docs, ids) != ids:
        raise ValueError(f"column {ids} exists")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _part_ids(shared.value, pattern)
        for batch in batches:
            found = []
            for texts in slices(batch.column(text), 2 << 20):
                parts = Parts(spaced_parts(texts))
                flat, edges = parts.joined(ids_of.all(parts.distinct))
                found.append(pa.ListArray.from_arrays(edges.astype(np.int32), flat.astype(np.int32)))
            column = pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))
            yield batch.append_column(ids, column)

    return docs.mapInArrow(run, schema_with(docs, **{ids: T.ArrayType(T.IntegerType())}))


def decode(docs: DataFrame, ids: str, ranks: bytes, content: str = "content") -> DataFrame:
    """Adds ``content``, the bytes that the token ids in column ``ids`` stand for; null ids give none."""
    if free_name(docs, content) != content:
        raise ValueError(f"column {content} exists")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = {rank: token for token, rank in _tokens(shared.value).items()}
        tokens = pa.array(map(token_of.get, range(max(token_of) + 1)), pa.binary())
        for batch in batches:
            lists = batch.column(ids)
            found = tokens.take(lists.flatten())
            if found.null_count:
                raise ValueError("token id without a token")
            ends = np.concatenate(([0], np.cumsum(pc.binary_length(found).to_numpy())))
            last = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())))
            edges = pa.py_buffer(ends[last.astype(np.int64)].astype(np.int32))
            joined = found.buffers()[2] or pa.py_buffer(b"")  # Arrow lays the tokens end to end
            yield batch.append_column(content, pa.Array.from_buffers(pa.binary(), len(lists), [None, edges, joined]))

    return docs.mapInArrow(run, schema_with(docs, **{content: T.BinaryType()}))
