"""Each row with a value of the next row, for tables of any size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.storage import free_name

_ROWS_PER_RANGE = 2_000
_MOST_RANGES = 5_000


def with_next(docs: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Adds ``name``: column ``value`` of the next row by the integer ``key``, for the last row that of the first.

    Keys are cut into ranges of about as many rows, each starting at a key of the
    table, so a range can be worked on alone once it also has the first row of the
    next. At most ``_MOST_RANGES`` keys go through the driver and rows are shuffled
    once. Null keys come first; rows with equal keys follow each other in any order.
    """
    number, part, guest = (free_name(docs, n) for n in ("number", "part", "guest"))
    docs = docs.withColumn(number, F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))))
    ranges = min(_MOST_RANGES, docs.count() // _ROWS_PER_RANGE + 1)
    found = docs.agg(F.percentile_approx(number, F.array(*(F.lit(i / ranges) for i in range(ranges))), 10 * _MOST_RANGES)).first()[0]
    smallest = docs.agg(F.min(number)).first()[0]
    starts = np.unique(np.array([smallest, *found] if found else [0], np.int64))

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        at = np.searchsorted(starts, keys.to_numpy(), side="right") - 1
        first = starts[at] == keys.to_numpy()
        return pd.Series([[a, (a - 1) % len(starts)] if f else [a] for a, f in zip(at.tolist(), first.tolist())])

    sent = docs.select("*", F.posexplode(places(number)).alias(guest, part))
    order = Window.partitionBy(part).orderBy(guest, number)
    return sent.withColumn(name, F.lead(value).over(order)).where(F.col(guest) == 0).drop(number, part, guest)
