"""Conform rows to a table's column rules before loading.

Rules come from the table definitions: required (NOT NULL) columns,
maximum text lengths (``VARCHAR(n)``, counted in Unicode characters) and
defaults for missing values. Values are cast with ``try_cast``, so an
unconvertible value fails its column instead of failing the job. Every row
ends up either loaded or rejected with the list of rules it broke.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableRules:
    schema: T.StructType
    required: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    load_time_columns: Sequence[str] = ()


# Customer dimension: name and email required; text limits of its columns.
CUSTOMER_RULES_LIMITS = {"name": 255, "email": 255, "city": 255, "channel": 50}
# Product dimension: name and price required; text limits; stock defaults to 0.
INVENTORY_RULES_LIMITS = {"product_name": 255, "category": 100}


def conform(df: DataFrame, rules: TableRules, load_time: Column | None = None) -> DataFrame:
    """Cast to the table schema, fill defaults and load times, and add
    ``failed_rules``: a sorted array of ``<column>:not_null``,
    ``<column>:max_length_<n>`` and ``<column>:invalid`` (a value that does
    not convert). The array is empty for a row that may be loaded."""
    load_time = load_time if load_time is not None else F.localtimestamp()
    cols, checks = [], []
    for f in rules.schema.fields:
        name = f.name
        if name in rules.load_time_columns:
            cols.append(load_time.cast(f.dataType).alias(name))
            continue
        if name not in df.columns:
            value = F.lit(rules.defaults.get(name)).cast(f.dataType)
            cols.append(value.alias(name))
            continue
        raw = F.col(name)
        value = raw.try_cast(f.dataType)
        if name in rules.defaults:
            value = F.coalesce(value, F.lit(rules.defaults[name]).cast(f.dataType))
        cols.append(value.alias(name))
        checks.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"{name}:invalid")))
        if name in rules.required:
            checks.append(F.when(value.isNull(), F.lit(f"{name}:not_null")))
        if name in rules.max_length:
            limit = rules.max_length[name]
            checks.append(F.when(F.length(value) > limit, F.lit(f"{name}:max_length_{limit}")))
    failed = F.array_sort(F.array_compact(F.array(*checks))) if checks else F.array().cast("array<string>")
    return df.select(*cols, failed.alias("failed_rules"))


def loadable(conformed: DataFrame) -> DataFrame:
    return conformed.filter(F.size("failed_rules") == 0).drop("failed_rules")


def rejected(conformed: DataFrame) -> DataFrame:
    return conformed.filter(F.size("failed_rules") > 0)
