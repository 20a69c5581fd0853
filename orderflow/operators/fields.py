"""Which fields event payloads hold, to notice events of a new shape."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = "path array<string>, json_type string, event_count bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
_KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
_HELD_FIELDS = 100_000


def _refuse(name: str) -> None:
    raise ValueError(name)  # NaN and infinities are no JSON


def found_fields(payload: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The path and kind of the payload and of every member inside its objects; arrays are not entered."""
    try:
        left = [((), json.loads(payload, parse_constant=_refuse))]
    except (ValueError, RecursionError):
        yield (), "invalid"
        return
    while left:
        path, value = left.pop()
        yield path, _KINDS[type(value)]
        if isinstance(value, dict):
            left += [((*path, name), inner) for name, inner in value.items()]


def payload_fields(raw: DataFrame) -> DataFrame:
    """Each field and kind of value in the payloads, how many events have it, and when it was first and last seen.

    Members can be nested to any depth, so payloads are walked in Python; tasks
    send counts, not fields. Null payloads are left out.
    """
    stored = isinstance(raw.schema["payload"].dataType, T.VariantType)
    text = F.to_json("payload") if stored else F.col("payload")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, list] = {}

        def flushed() -> pd.DataFrame:
            rows = [(list(path), kind, *numbers) for (path, kind), numbers in found.items()]
            found.clear()
            return pd.DataFrame(rows, columns=["path", "json_type", "event_count", "first_seen", "last_seen"])

        for frame in frames:
            for payload, seen in zip(frame["payload"], frame["created_at"]):
                for field in found_fields(payload):
                    entry = found.setdefault(field, [0, pd.NaT, pd.NaT])
                    entry[0] += 1
                    if seen is not pd.NaT:
                        entry[1] = seen if entry[1] is pd.NaT or seen < entry[1] else entry[1]
                        entry[2] = seen if entry[2] is pd.NaT or seen > entry[2] else entry[2]
            if len(found) > _HELD_FIELDS:
                yield flushed()
        if found:
            yield flushed()

    counted = raw.select(text.alias("payload"), "created_at").where("payload is not null").mapInPandas(count, FIELDS)
    return counted.groupBy("path", "json_type").agg(
        F.sum("event_count").alias("event_count"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
