"""Query registry: the public functions of the plan modules, keyed by function name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendmill.plans import (
    application_steps,
    applications,
    calls,
    campaigns,
    customers,
    dashboard,
    estimates,
    event_steps,
    events,
    lifecycle,
    models,
    portfolio,
    quality,
    rules,
    streams,
    transfers,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    applications,
    calls,
    events,
    streams,
    dashboard,
    rules,
    quality,
    portfolio,
    customers,
    campaigns,
    lifecycle,
    estimates,
    models,
    application_steps,
    event_steps,
    transfers,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB SQL that reproduces a query's full result, or None if it has no SQL equivalent."""
    return getattr(
        sys.modules[QUERIES[query_name].__module__], f"{query_name.upper()}_SQL", None
    )
