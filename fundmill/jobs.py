"""Discovery of runnable jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fundmill.plans import (
    fact_sheets,
    files,
    loading,
    models,
    names,
    peers,
    portfolios,
    quality,
    reports,
    stages,
    streams,
)

_MODULES = (
    loading,
    files,
    reports,
    names,
    quality,
    fact_sheets,
    peers,
    portfolios,
    models,
    streams,
    stages,
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``(spark, data_dir) -> DataFrame`` functions in `fundmill.plans`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def writes_tables(job: Callable[..., DataFrame]) -> bool:
    """Check whether a job accepts an ``output_dir`` to write its own tables to."""
    return "output_dir" in inspect.signature(job).parameters
