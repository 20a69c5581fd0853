"""Near duplicates by SimHash fingerprints of 64 bits.

Documents whose fingerprints differ in few bits are linked, and linked
documents form groups. Two fingerprints within the radius agree on at least
three of ``radius + 3`` blocks of bits, so only those that share three blocks
are compared. Inside such a bucket the fingerprints are stored bit-sliced: bit
p of all of them is one long integer. The distances from one fingerprint to all
others are then counted together, by carry-save addition over the planes, and
the count stops once every distance exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.components import connected_components
from orderflow.llm.hot_keys import join_counted
from orderflow.llm.storage import free_name, schema_with, stored

BITS = 64
_AT_ONCE = 1 << 16


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint of ``text``: a bit is 1 if it is set in over half the shingles' hashes, repeats included.

    Words are separated by ASCII white space and A-Z lower-cased; a text with
    fewer words than a shingle is one shingle, one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends + 1 - lengths)[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    counts, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _AT_ONCE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + _AT_ONCE], ends[at:at + _AT_ONCE])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts), bitorder="little").tobytes(), "little")


def with_simhash(docs: DataFrame, text: str, shingle_words: int = 3, fingerprint: str = "fingerprint") -> DataFrame:
    """Adds ``fingerprint`` of column ``text`` as a bigint; null text counts as empty."""
    if free_name(docs, fingerprint) != fingerprint:
        raise ValueError(f"column {fingerprint} exists")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(value or "", shingle_words) for value in batch.column(text).to_pylist()], np.uint64)
            yield batch.append_column(fingerprint, pa.array(found.view(np.int64)))

    return docs.mapInArrow(run, schema_with(docs, **{fingerprint: T.LongType()}))


class BitPlanes:
    """Fingerprints stored by bit: plane p holds bit p of all of them."""

    def __init__(self, fingerprints: np.ndarray):
        bits = np.unpackbits(fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        self.all = (1 << len(fingerprints)) - 1
        self.planes = [int.from_bytes(np.packbits(bits[:, p], bitorder="little").tobytes(), "little") for p in range(BITS)]

    def near(self, fingerprint: int, radius: int, among: int) -> int:
        """Of the rows in the bit set ``among``, those within ``radius`` bits of ``fingerprint``."""
        counters, far = [0] * (radius + 1).bit_length(), self.all ^ among
        limit = radius + 1
        for p, plane in enumerate(self.planes):
            carry = plane ^ self.all if fingerprint >> p & 1 else plane
            carry &= ~far
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
                if not carry:
                    break
            reached = self.all
            for i, counter in enumerate(counters):
                reached &= counter if limit >> i & 1 else ~counter
            far |= reached
            if far == self.all:
                return 0
        return self.all ^ far


def spanning_links(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Row pairs that connect all rows reachable in steps of at most ``radius`` bits; fewer pairs than rows."""
    planes, values, links = BitPlanes(fingerprints), fingerprints.tolist(), []
    unseen = planes.all
    while unseen:
        root = (unseen & -unseen).bit_length() - 1
        unseen &= unseen - 1
        reached = [root]
        while reached and unseen:
            found = planes.near(values[reached.pop()], radius, unseen)
            unseen ^= found
            while found:
                row = (found & -found).bit_length() - 1
                found &= found - 1
                reached.append(row)
                links.append((root, row))
    return links


def bucket_masks(radius: int) -> list[int]:
    """Masks of three of ``radius + 3`` blocks of bits, as signed 64-bit integers."""
    edges = [round(i * BITS / (radius + 3)) for i in range(radius + 4)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(sum(three)).astype(np.int64)) for three in combinations(blocks, 3)]


def near_links(fingerprints: DataFrame, radius: int, block_rows: int = 4096) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fingerprints`` (one bigint column) within ``radius`` bits.

    A bucket of more than ``block_rows`` is dealt into blocks and each pair of
    blocks is compared on its own, so a task's work stays bounded and none is
    left out.
    """
    value = F.col(fingerprints.columns[0])
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), value.bitwiseAND(F.lit(mask)).alias("part"))
                      for i, mask in enumerate(bucket_masks(radius))])
    keyed = fingerprints.select(value.alias("fp"), F.explode(masks).alias("key")).select("fp", "key.*")
    shared = keyed.groupBy("mask", "part").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = keyed.join(shared, ["mask", "part"]).withColumn("blocks", blocks).select("*", own.alias("own"), other.alias("other"))
    dealt = dealt.where("blocks = 1 or own != other").groupBy(
        "mask", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    sets = dealt.agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select("fps")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for fps in batch.column("fps"):
                rows = fps.values.to_numpy()
                for one, two in spanning_links(rows.view(np.uint64), radius):
                    a.append(rows[one])
                    b.append(rows[two])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return sets.mapInArrow(run, "a bigint, b bigint")


def _rooted(docs: DataFrame, text: str, key: str, shingle_words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """``(id, fingerprint)`` of each document, and for each fingerprint its ``copies``, their smallest ``first_id`` and the group's ``root``."""
    prints = stored(with_simhash(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "text", shingle_words,
                                 "fingerprint").drop("text"), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "simhash")
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    return prints, distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", "copies", F.coalesce("root", "fingerprint").alias("root"))


def near_groups(docs: DataFrame, text: str, key: str, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (bigint) and ``component_id`` for each document.

    ``component_id`` is the smallest key in the document's group, which holds
    all documents reachable by steps of at most ``radius`` differing bits.
    Texts without words have fingerprint 0 and link like any other. Null keys
    count last; a group of null keys only has a null ``component_id``.
    """
    prints, rooted = _rooted(docs, text, key, shingle_words, radius)
    rooted = stored(rooted, "simhash")
    lowest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members")), "simhash")
    groups = stored(join_counted(rooted, lowest, "root", "members").select("fingerprint", "component_id", "copies"), "simhash")
    return join_counted(prints, groups, "fingerprint", "copies").select(F.col("id").alias(key), "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def drop_near_copies(docs: DataFrame, text: str, key: str, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest key, whole and unchanged.

    Null keys come last, so a group of null keys only keeps one of its rows.
    Where rows of a group repeat the smallest key, one of them stays; other
    groups with that key keep their own.
    """
    _, rooted = _rooted(docs, text, key, shingle_words, radius)
    first = F.min(F.struct(F.col("first_id").isNull().alias("last"), "first_id", "fingerprint")).alias("first")
    winners = rooted.groupBy("root").agg(first).select("first.*")
    mark, own = free_name(docs, "fingerprint"), free_name(docs, "winner")
    chosen = lambda id_, fp: F.concat_ws(" ", F.coalesce(F.col(id_).cast("string"), F.lit("-")), F.col(fp)).alias(own)
    rows = with_simhash(docs, text, shingle_words, mark).select(*docs.columns, chosen(key, mark))
    return rows.join(winners.select(chosen("first_id", "fingerprint")), own, "left_semi").dropDuplicates([own]).select(*docs.columns)
