"""Joins that a very common key doesn't slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, found: DataFrame, keys: str | list[str], times: str, share: int = 1000) -> DataFrame:
    """The inner join of ``rows`` and ``found``, which has the ``keys`` once each and in ``times`` the number of rows with them.

    Keys with more than a ``share``-th of all those rows are joined where the rows
    are. There are fewer than ``share`` of them whatever the size of the tables,
    so they are sent to every task. The others are shuffled. Give stored tables;
    both are read twice. ``times`` is dropped.
    """
    least = (found.agg(F.sum(times)).first()[0] or 0) / share
    hot = F.broadcast(found.where(F.col(times) > least))
    keys = [keys] if isinstance(keys, str) else keys
    others = rows.join(hot.select(*keys), keys, "left_anti").join(found.where(F.col(times) <= least), keys)
    return rows.join(hot, keys).unionByName(others).drop(times)
