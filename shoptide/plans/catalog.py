"""Registry of all named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans import (
    ads,
    ingest,
    items,
    logins,
    marketing,
    operations,
    orders,
    pages,
    payments,
    shoppers,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        items,
        pages,
        traffic,
        shoppers,
        ads,
        marketing,
        logins,
        orders,
        payments,
        operations,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def get_reference_sql(query_name: str) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
