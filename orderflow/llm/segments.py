"""Cutting text where tokenizers always cut it, and encoding each distinct part once.

The split pattern of byte-level tokenizers never joins a character that is
not white space to white space after it, so tokens never cross that place and
the parts between can be encoded one by one. Most parts are words that come
again and again. Arrow finds the distinct ones of a batch, a bounded memory
keeps what the common ones gave, and NumPy puts the documents together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = r"[^\S\x1c-\x1f]"  # Python counts these four control characters as space, tokenizers do not
_OTHER = r"[\S\x1c-\x1f]"
_PART = re.compile(f"{_SPACE}*{_OTHER}+|{_SPACE}+")
STABLE = re.compile(f"(?<={_OTHER})(?={_SPACE})")
SLICE_BYTES = 8 << 20


class Memory(dict):
    """``compute(key)`` for each key asked, remembered for the keys used lately.

    Holds at most twice ``size`` entries: when ``size`` new ones have come, the
    entries not asked for since the last such moment are forgotten. With
    ``compute_all``, which takes and gives a list, ask for many keys by ``all``.
    """

    def __init__(self, compute: Callable[[Hashable], object] | None = None, size: int = 300_000,
                 compute_all: Callable[[list], list] | None = None):
        super().__init__()
        self._compute, self._compute_all, self._size, self._older = compute, compute_all, size, {}

    def __missing__(self, key):
        value = self._older.pop(key, None)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value

    def all(self, keys: list) -> list:
        """The values of distinct ``keys``; those not remembered are computed in one go."""
        known = [self.get(key) or self._older.get(key) for key in keys]
        made = iter(self._compute_all([key for key, value in zip(keys, known) if value is None]))
        values = [next(made) if value is None else value for value in known]
        if len(self) + len(keys) > self._size:
            self._older = dict(self)
            self.clear()
        self.update(zip(keys, values))
        return values


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in consecutive runs of about ``size`` bytes, nulls as empty texts."""
    texts = pc.fill_null(texts, "")
    at = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    edges = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), len(texts)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield texts.slice(start, end - start)


def spaced_parts(texts: pa.Array) -> pa.ListArray:
    """Each text cut before white space that follows another character; the parts joined give the text."""
    if pc.any(pc.match_substring(texts, "\0")).as_py():
        return pa.array([_PART.findall(text) for text in texts.to_pylist()], pa.list_(pa.string()))
    marked = pc.replace_substring_regex(texts, r"([^\s\x0b\x{85}\pZ])([ \n])", "\\1\0\\2")
    return pc.split_pattern(marked, "\0")


def words(texts: pa.Array) -> pa.ListArray:
    """Each text cut at ASCII white space, which is dropped."""
    return pc.ascii_split_whitespace(texts)


class Parts:
    """The distinct parts of some texts, and which of them each text is made of."""

    def __init__(self, cut: pa.ListArray):
        coded = cut.flatten().dictionary_encode()
        self.distinct: list[str] = coded.dictionary.to_pylist()
        self._index = coded.indices.to_numpy()
        self._edges = cut.offsets.to_numpy() - cut.offsets[0].as_py()

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of its parts' ``values``."""
        return np.diff(np.concatenate(([0], np.cumsum(values[self._index])))[self._edges])

    def strung(self, values: list[str], separator: str) -> pa.Array:
        """Per text, its parts' ``values`` with a separator between."""
        taken = pa.array(values, pa.string()).take(pa.array(self._index))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(self._edges.astype(np.int32)), taken), separator)

    def joined(self, ids: list[bytes], kind: str = "<u4") -> tuple[np.ndarray, np.ndarray]:
        """The parts' numbers, such as token ids (by default 4 bytes each), strung together, and the edge of each text in them."""
        table = np.frombuffer(b"".join(ids), kind)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // table.itemsize
        starts = np.cumsum(lengths) - lengths
        each = lengths[self._index]
        ends = np.cumsum(each)
        place = np.repeat(starts[self._index] - ends + each, each)
        place += np.arange(len(place))
        return table[place], np.concatenate(([0], ends))[self._edges]
