"""Exact duplicates: documents whose text is the same up to white space.

Groups are found by combining three times, comparing whole texts each time:
inside each task, then across tasks within a salt, then across the salts. A
text with millions of copies thus reaches the last step as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.storage import free_name, stored


def one_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _groups(texts: DataFrame, salts: int) -> DataFrame:
    """Per distinct text of ``texts(id, digest, body)``: the smallest id and the number of rows."""
    salted = texts.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
    per_salt = salted.groupBy("salt", "digest", "body").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return per_salt.groupBy("digest", "body").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def copy_groups(docs: DataFrame, text: str, key: str, digest=sha256, salts: int = 16) -> tuple[DataFrame, DataFrame, str]:
    """``(rows, groups, group)``: ``docs`` with a column that tells equal texts, and one row per distinct text.

    ``groups`` has that column, called ``group``, and ``digest``, ``keep_id``
    (the smallest non-null ``key``) and ``group_size``. The column holds the
    digest, joined by the text itself where different texts share a digest.
    """
    group, body = free_name(docs, "text_group"), one_spaced(F.col(text))
    texts = docs.select(F.col(key).alias("id"), digest(body).alias("digest"), body.alias("body"))
    found = stored(_groups(texts, salts).select("digest", "keep_id", "group_size"), "exact_dedup")
    shared = found.groupBy("digest").count().where("count > 1").select(F.col("digest").alias(group))
    if shared.isEmpty():
        return docs.withColumn(group, digest(body)), found.withColumn(group, F.col("digest")), group
    with_text = F.concat(F.col(group), F.lit(" "), body)
    rows = docs.withColumn(group, digest(body))
    rows = rows.join(shared, group, "left_anti").unionByName(
        rows.join(shared, group, "left_semi").withColumn(group, with_text))
    clashing = _groups(texts.join(shared, texts.digest == shared[group], "left_semi"), salts)
    apart = clashing.withColumn(group, F.concat("digest", F.lit(" "), "body")).drop("body")
    alone = found.withColumn(group, F.col("digest")).join(shared, group, "left_anti")
    return rows, alone.unionByName(apart), group


def mark_copies(docs: DataFrame, text: str, key: str, digest=sha256) -> DataFrame:
    """One row per document: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Of equal texts the row with the smallest key is kept. Rows that repeat both
    key and text are alike, so one of them is kept; null keys come last.
    """
    rows, groups, group = copy_groups(docs.select(key, text), text, key, digest)
    times = rows.groupBy(F.col(key).alias("id"), group).agg(F.count("*").cast("int").alias("times"))
    each = times.join(groups, group).select("*", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return each.select(F.col("id").alias(key), "keep_id", "group_size", kept.alias("kept"), "digest")


def drop_copies(docs: DataFrame, text: str, key: str, digest=sha256) -> DataFrame:
    """``docs`` with one row, whole and unchanged, for each distinct text (the one that ``mark_copies`` keeps)."""
    rows, groups, group = copy_groups(docs, text, key, digest)
    first = lambda id_: F.concat_ws(" ", F.coalesce(F.col(id_).cast("string"), F.lit("-")), F.col(group)).alias(group)
    winners = groups.select(first("keep_id"))
    return rows.select(*docs.columns, first(key)).join(winners, group).dropDuplicates([group]).select(*docs.columns)
