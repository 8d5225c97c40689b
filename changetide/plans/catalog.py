"""Registry of this package's queries by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from changetide.plans import (
    activity,
    archive,
    capacity,
    content,
    editors,
    history,
    live,
    monitors,
    networks,
    predictions,
    quality,
    recorded,
    stages,
)

MODULES = (
    live,
    recorded,
    history,
    quality,
    capacity,
    archive,
    activity,
    content,
    editors,
    monitors,
    networks,
    predictions,
    stages,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def build_catalog() -> dict[str, Query]:
    """Return a ``Query`` for each public function in the query modules, keyed by name in definition order."""
    return {
        name: Query(
            function,
            inspect.getdoc(function).splitlines()[0],
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
