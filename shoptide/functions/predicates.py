"""Predicates for filtering events. String comparisons are always exact."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# URL suffixes that identify static assets rather than pages.
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")


def has_behavior(behavior: str) -> Column:
    return col("behavior") == behavior


def is_view() -> Column:
    return has_behavior("pv")


def has_method(method: str = "GET") -> Column:
    return col("http_method") == method


def is_static_asset(suffixes: Sequence[str] = STATIC_SUFFIXES) -> Column:
    """Match static assets by URL suffix. Query strings are not stripped, so ``/a.css?v=1`` does not match."""
    return reduce(or_, (col("url").endswith(suffix) for suffix in suffixes))


def is_page_request() -> Column:
    return has_method() & ~is_static_asset()


def is_promotion() -> Column:
    """Match all app marketing events except uninstalls. A null ``behavior`` also matches."""
    return ~col("behavior").eqNullSafe("UNINSTALL")


def is_failure() -> Column:
    """Match failed logins. Null-safe, so a null state breaks a run of consecutive failures just as a success does."""
    return col("login_state").eqNullSafe("fail")


def is_create() -> Column:
    return col("event_type") == "create"


def is_pay() -> Column:
    return col("event_type") == "pay"


def has_transaction() -> Column:
    return col("tx_id") != ""


def all_not_null(*columns: str) -> Column:
    """Match rows where all ``columns`` are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build a join condition that treats null join keys as equal."""
    return [left[key].eqNullSafe(right[key]) for key in keys]
