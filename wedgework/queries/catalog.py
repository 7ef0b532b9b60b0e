"""Registry of queries by name, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wedgework.queries import (
    attributes,
    changes,
    clustering,
    communities,
    estimates,
    exchange,
    neighborhoods,
    patterns,
    streams,
    text,
    triangles,
)

_MODULES = (
    text,
    exchange,
    triangles,
    changes,
    streams,
    clustering,
    neighborhoods,
    attributes,
    patterns,
    communities,
    estimates,
)


class Query(NamedTuple):
    """A query function, the first line of its docstring and its optional SQL equivalent."""

    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


QUERIES = {
    name: Query(
        func,
        inspect.getdoc(func).splitlines()[0],
        vars(module).get(f"{name.upper()}_SQL"),
    )
    for module in _MODULES
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
}
