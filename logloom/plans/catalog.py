"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logloom.plans import (
    audits,
    consuming,
    indexing,
    mirroring,
    offsets,
    publishing,
    quality,
    source_tables,
    timing,
    traffic,
    upkeep,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    source_tables,
    publishing,
    consuming,
    indexing,
    words,
    quality,
    offsets,
    upkeep,
    audits,
    timing,
    traffic,
    mirroring,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
