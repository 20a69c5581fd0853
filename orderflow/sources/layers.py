"""Layers and tables written by the order flow.

Tables are Parquet folders. Merge targets (typed orders, the sales ledger)
are laid out in hash buckets of their key, ``_bucket=<n>`` folders, so an
upsert rewrites only the buckets its source touches: the new contents of
those buckets are written to a staging folder first (which cuts the
lineage to the target) and then swapped in with dynamic partition
overwrite. The staged copy goes only after the swap; a merge first finishes
a swap that an earlier one left behind. A table keeps the number of its
buckets beside its data, so every merge finds rows where they were written.
This assumes one writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
# Buckets of a merge target; size them so one bucket holds about a file's worth
# (hundreds of MB) of rows: 16 suits the bundled tables, thousands suit 100 TB.
DEFAULT_BUCKETS = 16


def bucket_of(key: str | Column, buckets: int) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file that tells that something is done."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath).close()


def newest_mark(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """What follows ``prefix`` in the name of the last such mark in ``folder``."""
    fs, marks = _fs(spark, f"{folder.rstrip('/')}/{prefix}*")
    return max((status.getPath().getName()[len(prefix):] for status in fs.globStatus(marks) or []), default=None)


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def mark_buckets(spark: SparkSession, path: str, buckets: int) -> None:
    mark(spark, f"{path.rstrip('/')}/_buckets_{buckets}")


def bucket_count(spark: SparkSession, path: str) -> int:
    """The number of buckets that the table at ``path`` was created with."""
    fs, marks = _fs(spark, f"{path.rstrip('/')}/_buckets_*")
    found = [int(status.getPath().getName().rpartition("_")[2]) for status in fs.globStatus(marks) or []]
    if len(found) != 1:
        raise ValueError(f"{path} does not say how many buckets it has")
    return found[0]


def create_table(spark: SparkSession, path: str, schema: T.StructType,
                 bucket_key: str | None = None, buckets: int = DEFAULT_BUCKETS) -> None:
    """Create an empty table at ``path`` when absent; a rerun changes nothing."""
    if table_exists(spark, path):
        return
    empty = spark.createDataFrame([], schema)
    write_table(empty, path, "overwrite", bucket_key, buckets)


def write_table(df: DataFrame, path: str, mode: str = "append",
                bucket_key: str | None = None, buckets: int = DEFAULT_BUCKETS,
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` to the table at ``path``, bucketed by ``bucket_key`` if given.

    ``buckets`` counts for a new table; an append uses the table's own number.
    """
    parts = list(partition_by or [])
    if bucket_key is not None:
        if mode == "append":
            buckets = bucket_count(df.sparkSession, path)
        # Rebalance on the bucket: adaptive execution packs small buckets
        # into one task and splits a large one over several, so each bucket
        # gets a few well-sized files instead of one small file per input
        # task; sorting on the key lets row-group statistics prune lookups.
        df = (df.withColumn(BUCKET, bucket_of(bucket_key, buckets))
              .hint("rebalance", BUCKET)
              .sortWithinPartitions(BUCKET, bucket_key))
        parts = [BUCKET] + parts
    writer = df.write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    if bucket_key is not None and mode != "append":
        mark_buckets(df.sparkSession, path, buckets)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``write_table``; bucket folders are dropped from the rows."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def touched_buckets(keys: DataFrame, key: str, buckets: int) -> list[int]:
    """Buckets holding ``keys``: at most ``buckets`` small integers reach the driver."""
    rows = keys.select(bucket_of(key, buckets).alias(BUCKET)).distinct().collect()
    return sorted(r[BUCKET] for r in rows)


def key_ranges(keys: DataFrame, key: str, buckets: int) -> dict[int, tuple]:
    """The smallest and largest of ``keys`` in each bucket that holds any."""
    rows = keys.groupBy(bucket_of(key, buckets).alias(BUCKET)).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
    return {r[BUCKET]: (r["low"], r["high"]) for r in rows}


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, only: list[int]) -> DataFrame:
    """Rows of the listed buckets; the bucket list becomes a partition filter,
    so the other buckets' files are not even listed for reading."""
    full = T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType())])
    return spark.read.schema(full).parquet(path).filter(F.col(BUCKET).isin(only)).select(*schema.fieldNames())


def rewrite_buckets(spark: SparkSession, path: str, schema: T.StructType, key: str,
                    touched_keys: DataFrame, rebuild: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the buckets holding ``touched_keys`` with ``rebuild(rows of those buckets)``.

    Untouched buckets are neither read nor rewritten.
    """
    finish_swaps(spark, path)
    replace_buckets(spark, path, schema, key, touched_buckets(touched_keys, key, bucket_count(spark, path)), rebuild)


def replace_buckets(spark: SparkSession, path: str, schema: T.StructType, key: str, only: list[int],
                    rebuild: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                    swapped: Callable[[], None] = lambda: None) -> None:
    """Replace the buckets ``only`` with ``rebuild`` of their rows; by default the same rows in fresh files.

    ``swapped`` is called once the new files are in place, before the staged ones go.
    """
    if not only:
        return
    buckets = bucket_count(spark, path)
    rebuilt = rebuild(read_buckets(spark, path, schema, only))
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}"
    write_table(rebuilt, staging, "errorifexists", key, buckets)
    swap_in(spark, staging, path)
    swapped()
    remove_own_folder(spark, staging)


def swap_in(spark: SparkSession, staging: str, path: str) -> None:
    """Replace the buckets of ``path`` that ``staging`` holds; repeating it changes nothing."""
    staged = spark.read.parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def finish_swaps(spark: SparkSession, path: str) -> bool:
    """Swap in the buckets that an interrupted merge had staged completely, and mark them as done; tells if there were any.

    Staged folders of earlier runs are left in place for their owner to remove.
    """
    fs, pattern = _fs(spark, f"{path.rstrip('/')}_staging_*")
    any_left = False
    for status in fs.globStatus(pattern) or []:
        staging = status.getPath().toString()
        if path_exists(spark, f"{staging}/_SUCCESS") and not path_exists(spark, f"{staging}/_swapped"):
            swap_in(spark, staging, path)
            mark(spark, f"{staging}/_swapped")
            any_left = True
    return any_left


def small_file_buckets(spark: SparkSession, path: str, spare: int, file_bytes: int) -> list[int]:
    """Buckets with more than ``spare`` files beyond those that their bytes fill at ``file_bytes`` each."""
    fs, files = _fs(spark, f"{path.rstrip('/')}/{BUCKET}=*/part-*")
    sizes: dict[int, list[int]] = {}
    for status in fs.globStatus(files) or []:
        bucket = int(status.getPath().getParent().getName().partition("=")[2])
        sizes.setdefault(bucket, []).append(status.getLen())
    return sorted(b for b, found in sizes.items() if len(found) > -(-sum(found) // file_bytes) + spare)


def raw_append(raw_rows: DataFrame, path: str) -> None:
    """Append raw events to the raw table, partitioned by landing date.

    For batch landings only: a folder owned by a streaming file sink must be
    written by that sink alone, because its readers see only the files in
    the sink's log.
    """
    (raw_rows.withColumn("landing_date", F.to_date("created_at"))
     .write.mode("append").partitionBy("landing_date").parquet(path))


def staging_overwrite(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Replace the staging table at ``path`` with ``df`` cast to ``schema``; returns it read back."""
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)
