"""Merges: pick one source row per key, insert unseen keys, upsert.

Choosing one row per key uses ``min_by``/``max_by`` over a grouping, not a
window: the aggregation is partial, so a key that holds a third of all rows
is folded inside each task before the shuffle instead of being sorted in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_key(order: Sequence[str | Column]) -> Column:
    """Struct ordering with NULLs after values in every position."""
    parts = []
    for i, c in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        parts += [col.isNull().alias(f"_n{i}"), col.alias(f"_v{i}")]
    return F.struct(*parts)


def one_per_key(df: DataFrame, key: str, order: Sequence[str | Column], latest: bool) -> DataFrame:
    """One row per non-null ``key``: the first (or, with ``latest``, the last)
    under ``order`` ascending with NULLs last. Rows with a NULL key are dropped,
    and so are the ordering columns, which only decide the pick.

    With fixed-width ordering and value columns the pick is a hash
    aggregation; a text column in the ordering makes it a sort-based one.
    """
    order_names = {c for c in order if isinstance(c, str)}
    cols = [c for c in df.columns if c != key and c not in order_names]
    pick = F.max_by if latest else F.min_by
    chosen = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(pick(F.struct(*cols), order_key(order)).alias("_row"))
    )
    return chosen.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def earliest_per_key(df: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    return one_per_key(df, key, order, latest=False)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    return one_per_key(df, key, order, latest=True)


def new_keys_only(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source rows whose ``key`` does not occur in ``target``.

    The target is first cut to the keys that the source has. A small source is
    broadcast for that, so the target, however large, is read but not shuffled;
    for a large one Spark may add a Bloom filter to the target's scan.
    """
    held = target.select(key).filter(F.col(key).isNotNull()).join(source.select(key), key, "left_semi")
    return source.join(held, key, "left_anti")


def upsert(target: DataFrame, source: DataFrame, key: str,
           on_update: dict[str, Column] | None = None,
           on_insert: dict[str, Column] | None = None) -> DataFrame:
    """Target rows with matched keys replaced by the source row; unseen keys appended.

    ``source`` must hold one row per key. Every target row with a matched
    key takes all of the source's non-key columns that the target has, NULLs
    included, and ``on_update`` overrides columns of updated rows (for
    example a load time). Unmatched target rows, NULL keys included, stay
    as they are and nothing is deleted. Source rows for keys absent from
    the target are appended; target columns the source lacks come from
    ``on_insert`` or are NULL.
    """
    on_update, on_insert = on_update or {}, on_insert or {}
    src_cols = [c for c in source.columns if c != key and c in target.columns]
    renamed = source.select(key, *[F.col(c).alias(f"_src_{c}") for c in src_cols],
                            F.lit(True).alias("_matched"))
    joined = target.join(renamed, key, "left")
    matched = F.col("_matched").isNotNull()
    updated = []
    for c in target.columns:
        if c == key:
            updated.append(F.col(key))
        elif c in on_update:
            updated.append(F.when(matched, on_update[c]).otherwise(F.col(c)).alias(c))
        elif c in src_cols:
            updated.append(F.when(matched, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        else:
            updated.append(F.col(c))
    kept = joined.select(*updated)
    fresh = new_keys_only(source, target, key)
    dtypes = dict(target.dtypes)
    inserted = fresh.select(*[
        (F.col(c) if c in fresh.columns else on_insert.get(c, F.lit(None))).cast(dtypes[c]).alias(c)
        for c in target.columns])
    return kept.unionByName(inserted)
