"""Registry of queries by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelgauge.sources.tables import write_table

_PACKAGES = (
    "plans.movies",
    "plans.corpus",
    "plans.publishing",
    "plans.timings",
    "plans.monitoring",
    "plans.traffic",
    "plans.training",
    "plans.digits",
    "streaming",
)


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a `queries` module's public functions. Each takes a session and a data directory."""
    return {
        name: query
        for name, query in vars(module).items()
        if inspect.getmodule(query) is module and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all registered packages, keyed by name."""
    modules = [import_module(f"reelgauge.{package}.queries") for package in _PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def run_query(
    spark: SparkSession,
    query: Callable[..., DataFrame],
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    """Run a query. If `output_dir` is set, write the result and any other outputs there."""
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, data_dir, output_dir=output_dir)
        if accepts_output_dir
        else query(spark, data_dir)
    )
    return (
        write_table(result, f"{output_dir}/results/{query.__name__}")
        if output_dir
        else result
    )
