"""Registry of built-in queries for the CLI. Each query takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "cardsieve.plans.queries",
    "cardsieve.loading.queries",
    "cardsieve.loading.steps",
    "cardsieve.rules.queries",
    "cardsieve.rules.steps",
    "cardsieve.profiles.queries",
    "cardsieve.review.queries",
    "cardsieve.networks.queries",
    "cardsieve.streaming.queries",
    "cardsieve.sketches.queries",
    "cardsieve.models.queries",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in `QUERY_MODULES`, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
