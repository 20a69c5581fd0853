"""Stable identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dashed_hex_id(*parts: Column | str) -> Column:
    """36-character id (8-4-4-4-12 hex) from the MD5 of the joined parts.

    The same parts give the same id in every run, so a message that is read
    again after a restart keeps its event id and can be recognised.
    """
    h = F.md5(F.concat_ws("\u001f", *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string")
                                     for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def message_event_id(topic: str = "topic", partition: str = "partition",
                     offset: str = "offset") -> Column:
    """Event id of a topic message: a function of its topic, partition and offset."""
    return dashed_hex_id(topic, partition, offset)
