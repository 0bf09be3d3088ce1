"""Discover the built-in queries and index them by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wakeline.queries import (
    audits,
    dark,
    fleet,
    identity,
    ingest,
    lake,
    learned,
    live,
    movement,
    silver,
    tankers,
)

_TOPIC_MODULES = (
    ingest,
    silver,
    lake,
    live,
    audits,
    dark,
    tankers,
    fleet,
    identity,
    movement,
    learned,
)


class Query(NamedTuple):
    """A query function, its description and the equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a ``Query`` for every public function defined in the topic modules, keyed by name."""
    return {
        name: Query(
            member,
            inspect.getdoc(member).splitlines()[0],
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
