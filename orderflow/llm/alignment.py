"""Aligning the tokens that two tokenizers make of the same text.

Tokens are laid over the text's bytes. Where both tokenizers end a token at the
same byte, the text splits into groups; inside a group every pair of tokens that
share a byte is a link. How many documents of the corpus link two token ids tells
which token of one vocabulary stands for which of the other.

The work is done on Arrow columns: token lists are flattened, running sums of the
token lengths give each token's end, and a hash join of both sides on those ends
lines the tokens up. Every end belongs to one link, that of the tokens around it.
Neither tokenizer joins a space to a character before it, so texts are cut there
and each distinct part is aligned once; parts add up to documents. Documents with
a link are counted by Arrow within a task and summed by Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderflow.llm.segments import Memory, Parts, slices
from orderflow.llm.storage import free_name, schema_with, stored

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
SCORES = ("n_best", "count_sum")
_SLICE_BYTES = 2 << 20
_REMEMBERED_CHARS = 48
_HELD_PAIRS = 2_000_000
_BEFORE_SPACE = re.compile(r"(?<=[\S\x1c-\x1f])(?= )")


def vocabulary_size(piece_model: bytes) -> int:
    return sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()


def read_file(path: str) -> bytes:
    """The content of a tokenizer's file, to pass to tasks."""
    with open(path, "rb") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Aligner:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_json: bytes, piece_model: bytes):
        self._a = Tokenizer.from_str(byte_json.decode())
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True  # their strings inside a text are plain text
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        letters = _byte_letters()
        names = self._a.get_vocab(with_added_tokens=True)
        size = max(names.values()) + 1
        a_bytes = [b""] * size
        for name, i in names.items():
            a_bytes[i] = bytes(letters[c] for c in name)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        b_bytes = [bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        self._a_bytes, self._b_bytes = pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())
        self.b_size, self._space = len(pieces), self._b.piece_to_id("\u2581")
        self.kind = np.dtype(np.int32 if size * self.b_size < 1 << 31 else np.int64)
        self._remembered = Memory(compute_all=self.parts, size=150_000)

    def parts(self, parts: list[str]) -> list[tuple]:
        """For each part, which starts with a space: tokens of both, groups, links, 1 if it has no alignment, pairs, groups as text."""
        if not parts:
            return []
        a = pa.array([e.ids for e in self._a.encode_batch_fast(parts, add_special_tokens=False)], pa.list_(pa.int32()))
        # The piece tokenizer puts a space before what it gets.
        b = pa.array([ids or [self._space] for ids in self._b.encode([p[1:] for p in parts], num_threads=1)], pa.list_(pa.int32()))
        content = pa.array([part.encode() for part in parts], pa.binary())
        whole = pa.array([True] * len(parts))
        for ids, of in ((a, self._a_bytes), (b, self._b_bytes)):
            joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, of.take(ids.flatten())), b"")
            whole = pc.and_(whole, pc.equal(joined, content))
        found: list[tuple] = [(0, 0, 0, 0, 1, b"", "")] * len(parts)
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(rows):
            for row, value in zip(rows.tolist(), self._aligned(a.filter(whole), b.filter(whole))):
                found[row] = value
        return found

    def _aligned(self, a: pa.ListArray, b: pa.ListArray) -> Iterator[tuple]:
        """The same for parts whose tokens on both sides spell the part."""
        def side(name: str, ids: pa.ListArray, of: pa.Array) -> pa.Table:
            flat = ids.flatten()
            ends = pc.cumulative_sum(pc.binary_length(of.take(flat)).cast(pa.int64()))  # of all parts end to end
            return pa.table({"end": ends, name: flat, f"{name}_part": pc.list_parent_indices(ids)})

        ends = side("a", a, self._a_bytes).join(side("b", b, self._b_bytes), "end", join_type="full outer", use_threads=False)
        ends = ends.sort_by("end").combine_chunks()
        column = lambda name: ends[name].combine_chunks()
        ends_a, ends_b = (column(name).is_valid().to_numpy(zero_copy_only=False) for name in "ab")
        around = [pc.fill_null_backward(column(name)).to_numpy().astype(self.kind) for name in "ab"]
        pairs = around[0] * self.kind.type(self.b_size) + around[1]
        part = pc.fill_null_backward(column("a_part")).to_numpy()
        last = np.append(np.flatnonzero(np.diff(part)), len(part) - 1)  # each part's last end, where both sides end

        cut = ends_a & ends_b
        def texts(ids: pa.ListArray, ending: np.ndarray) -> pa.Array:
            edges = np.concatenate(([0], np.cumsum(ending)[cut])).astype(np.int32)
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges), ids.flatten().cast(pa.string())), ",")
        groups = pc.binary_join_element_wise(texts(a, ends_a), texts(b, ends_b), "|")
        edges = np.concatenate(([0], np.cumsum(cut)[last])).astype(np.int32)
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges), groups), ";").to_pylist()

        content, stops = pairs.tobytes(), [0, *((last + 1) * self.kind.itemsize).tolist()]
        numbers = (pc.list_value_length(a).to_pylist(), pc.list_value_length(b).to_pylist(), np.diff(edges).tolist(),
                   np.diff(last, prepend=-1).tolist())
        for i, sizes in enumerate(zip(*numbers)):
            yield (*sizes, 0, content[stops[i]:stops[i + 1]], text[i])

    def of_parts(self, parts: list[str]) -> list[tuple]:
        """``parts`` for distinct parts, short ones remembered."""
        found: list[tuple] = [()] * len(parts)
        short = [len(part) <= _REMEMBERED_CHARS for part in parts]
        for wanted, find in ((True, self._remembered.all), (False, self.parts)):
            chosen = [i for i, s in enumerate(short) if s == wanted]
            for i, value in zip(chosen, find([parts[i] for i in chosen])):
                found[i] = value
        return found


@lru_cache(maxsize=1)
def _aligner(byte_json: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_json, piece_model)


def _cut(texts: pa.Array) -> pa.ListArray:
    """Each text with a space before it, cut before every space that follows another character."""
    texts = pc.binary_join_element_wise("", texts, " ")
    if pc.any(pc.match_substring(texts, "\0")).as_py():
        return pa.array([_BEFORE_SPACE.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))
    return pc.split_pattern(pc.replace_substring_regex(texts, r"([^\s\x0b\x{85}\pZ]) ", "\\1\0 "), "\0")


def align(docs: DataFrame, text: str, byte_json: bytes, piece_model: bytes) -> DataFrame:
    """Adds the alignment of column ``text`` under a byte-level (A) and a piece tokenizer (B).

    New columns: ``n_a, n_b, n_groups, n_links``; ``groups``, the token ids of each
    group as ``a1,a2|b1;a3|b2``; ``pairs``, the distinct linked id pairs, each as A's
    id times the size of B's vocabulary plus B's id, and ``times``, how often each is
    linked. A space is put before the text on both sides. Null and empty texts, and
    texts that a tokenizer does not spell byte for byte, have no tokens: counts of 0
    and nothing else. An existing column of one of these names is an error.
    """
    added = [*COUNTS, "groups", "pairs", "times"]
    if taken := [name for name in (*added, *SCORES) if free_name(docs, name) != name]:
        raise ValueError(f"columns {taken} exist")
    context = docs.sparkSession.sparkContext
    files = context.broadcast((byte_json, piece_model))
    number = T.IntegerType() if Aligner(byte_json, piece_model).kind == np.int32 else T.LongType()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(text), _SLICE_BYTES):
                parts = Parts(_cut(texts))
                *numbers, failed, pairs, groups = zip(*aligner.of_parts(parts.distinct))
                none = (parts.totals(np.array(failed, np.int64)) > 0) | (pc.binary_length(texts).to_numpy() == 0)
                flat, edges = parts.joined(pairs, aligner.kind)
                linked = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(flat))
                table = pa.table({"doc": pc.list_parent_indices(linked), "pair": linked.flatten()})
                table = table.filter(pa.array(~none).take(table["doc"]))
                table = table.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc").combine_chunks()
                each = np.bincount(table["doc"].to_numpy(), minlength=len(texts))
                offsets = pa.array(np.concatenate(([0], np.cumsum(each))).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, table[name].combine_chunks().cast(kind)) for name, kind in (
                    ("pair", pa.from_numpy_dtype(aligner.kind)), ("count_all", pa.int32()))]
                columns = [pa.array(np.where(none, 0, parts.totals(np.array(n, np.int64)))) for n in numbers]
                columns += [pc.if_else(pa.array(none), "", parts.strung(groups, ";")), *lists]
                here = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*here.columns, *columns], names=[*here.schema.names, *added])
                at += len(texts)

    kinds = {name: T.LongType() for name in COUNTS} | {"groups": T.StringType(), "pairs": T.ArrayType(number), "times": T.ArrayType(T.IntegerType())}
    return docs.mapInArrow(run, schema_with(docs, **kinds))


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair, docs, best``: how many rows of ``aligned`` link the pair, and whether no other pair of its A id has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        def merged() -> pa.Table:
            return pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("docs", "sum")]).rename_columns(["pair", "docs"])
        for batch in batches:
            pairs = batch.column("pairs").flatten().cast(pa.int64())
            held.append(pa.table({"pair": pairs, "docs": pa.array(np.ones(len(pairs), np.int64))}))
            if sum(map(len, held)) > 2 * _HELD_PAIRS:
                held = [merged()]
                if len(held[0]) > _HELD_PAIRS:
                    yield from held.pop().combine_chunks().to_batches()
        if held:
            yield from merged().combine_chunks().to_batches()

    counted = aligned.select("pairs").mapInArrow(run, "pair bigint, docs bigint").groupBy("pair").agg(F.sum("docs").alias("docs"))
    counted = stored(counted.withColumn("a", F.expr(f"pair div {b_size}")), "alignment")
    most = counted.groupBy("a").agg(F.max("docs").alias("most"))
    return stored(counted.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "alignment")


def score_links(aligned: DataFrame, b_size: int, common_pairs: int = 500_000) -> DataFrame:
    """``aligned``, a result of ``align`` over the corpus, with ``n_best``, links that are the best of their A id, and ``count_sum``, the documents of each link added up.

    ``pairs`` and ``times`` go. Pairs follow a steep curve, so tasks look up the
    commonest ones, at most ``common_pairs``, in a table they all get; only links
    of the others are shuffled to their counts. ``b_size`` is the size of B's vocabulary.
    """
    spark = aligned.sparkSession
    row, others_name = free_name(aligned, "row"), free_name(aligned, "others")
    aligned = stored(aligned.withColumn(row, F.monotonically_increasing_id()), "alignment")
    counts = pair_counts(aligned, b_size)
    magnitude = F.floor(F.log2("docs")).cast("int")
    least, total = 0, 0
    for level, pairs in sorted(counts.groupBy(magnitude.alias("level")).count().collect(), reverse=True):
        total += pairs
        if total > common_pairs:
            least = 1 << (level + 1)
            break
    common = counts.where(F.col("docs") >= least).toArrow().combine_chunks().sort_by("pair")
    table = spark.sparkContext.broadcast(tuple(common[c].combine_chunks().to_numpy(zero_copy_only=False) for c in ("pair", "docs", "best")))
    names = [c for c in aligned.columns if c not in ("pairs", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, best = table.value
        for batch in batches:
            pairs = batch.column("pairs").flatten().to_numpy()
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            edges = np.concatenate(([0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())))
            at = np.minimum(np.searchsorted(keys, pairs), max(0, len(keys) - 1))
            known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            per_row = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[edges])
            sums = [per_row(np.where(known, value[at] * times, 0) if len(keys) else np.zeros(len(pairs), np.int64)) for value in (best, docs)]
            rest = pa.StructArray.from_arrays([pa.array(pairs[~known].astype(np.int64)), pa.array(times[~known])], names=["pair", "times"])
            others = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(per_row(~known)))).astype(np.int32)), rest)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *map(pa.array, sums), others],
                                             names=[*names, *SCORES, others_name])

    others = T.ArrayType(T.StructType([T.StructField("pair", T.LongType()), T.StructField("times", T.LongType())]))
    kinds = {name: T.LongType() for name in SCORES} | {others_name: others}
    scored = aligned.mapInArrow(run, schema_with(aligned.select(*names), **kinds))
    if not least:
        return scored.drop(row, others_name)
    scored = stored(scored, "alignment")
    more = F.struct(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    rare = scored.select(row, F.inline(others_name)).join(counts.where(F.col("docs") < least), "pair").groupBy(row).agg(more.alias(others_name))
    total = [(F.col(name) + F.coalesce(F.col(f"{others_name}.{name}"), F.lit(0))).alias(name) for name in SCORES]
    return scored.drop(others_name).join(rare, row, "left").select(*[c for c in names if c != row], *total)
