"""Compare each named query with its reference SQL."""

from functools import partial
from unittest.mock import patch

import pytest

from shoptide.operators import timeline
from shoptide.plans.catalog import QUERIES, get_reference_sql
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    run_checks_concurrently,
    write_tables,
)

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def check_query(spark, data_dir, name):
    expected = query_duckdb(data_dir, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_rows_equal(QUERIES[name](spark, data_dir), expected)


@pytest.fixture(scope="module")
def on_shop_tables(request, spark, shop_dir):
    return run_checks_concurrently(request, partial(check_query, spark, shop_dir))


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    with patch.object(timeline, "_SAMPLE_RATE", 1.0):
        return run_checks_concurrently(
            request, partial(check_query, spark, awkward_dir)
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_shop_tables(on_shop_tables, name):
    on_shop_tables[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_with_hot_key_splitting(
    on_awkward_tables, name
):
    on_awkward_tables[name].result()


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"), {})

    def check(name):
        result = QUERIES[name](spark, data_dir)
        assert_rows_equal(
            result,
            (
                query_duckdb(data_dir, get_reference_sql(name))
                if name in QUERIES_WITH_SQL
                else result.limit(0)
            ),
        )

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
