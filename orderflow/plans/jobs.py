"""All named jobs, for the command line and for tests that run every job.

A job is a public function of ``orderflow.plans`` that needs only a session
and a data folder and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderflow.plans import checks, dashboard, loading, marts, promotion, streams, upkeep

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return needed == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"


JOBS: dict[str, Job] = {
    name: function for module in (dashboard, checks, loading, marts, promotion, streams, upkeep)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_") and _is_job(function)
}
