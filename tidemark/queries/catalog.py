"""Registry of predefined queries, for lookup by name at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.models.learners import Budget
from tidemark.queries import (
    deliveries,
    diagnostics,
    evaluation,
    features,
    indicators,
    models,
    profiles,
    streams,
)
from tidemark.session import temporary_tables
from tidemark.sources.store import Store

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        indicators,
        features,
        profiles,
        diagnostics,
        evaluation,
        models,
        deliveries,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@temporary_tables()
def query(
    spark: SparkSession,
    name: str,
    input_folder: str,
    output_folder: str,
    budget: Budget | None = None,
) -> DataFrame:
    """Run a query and write its result to a table of the same name. ``budget`` applies to queries that fit tree models."""
    kwargs = (
        {"budget": budget}
        if budget and "budget" in inspect.signature(QUERIES[name]).parameters
        else {}
    )
    return Store(spark, output_folder).write(
        name, QUERIES[name](spark, input_folder, **kwargs)
    )
