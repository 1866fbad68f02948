"""Predefined reports over a directory of input tables.

Every public function of the modules in ``TOPICS`` is a report: it takes ``(spark, data_dir)`` and
returns a DataFrame. Reports that exercise a publishing job run it in a scratch lake and return its
persisted output. A ``*_SQL`` constant after a report defines the equivalent DuckDB query, and the
tests check that both produce the same result.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "landing",
    "cleaning",
    "layouts",
    "redelivery",
    "profiling",
    "analysis",
    "dashboard",
    "trends",
    "economics",
    "zones",
    "streams",
    "estimates",
    "network",
    "models",
)


def reports() -> dict[str, Report]:
    """Return all reports keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_equivalent_sql(report: Report) -> str | None:
    """Return the DuckDB query equivalent to ``report``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(report), f"{report.__name__.upper()}_SQL", None)
