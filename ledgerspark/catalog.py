"""Registry of named queries."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    "postings.queries",
    "settlements.queries",
    "ledger.queries",
    "bank.queries",
    "documents.queries",
    "closing.queries",
    "learning.queries",
    "postings.steps",
    "settlements.steps",
    "documents.steps",
    "ledger.steps",
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"ledgerspark.plans.{name}") for name in MODULES]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
