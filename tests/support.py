"""Helpers for building small test tables and comparing results."""

import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shoptide.sources.tables import SCHEMAS, table_path, filter_valid_events

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def make_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def with_seq(rows: Iterable[tuple], start: int = 1) -> list[tuple]:
    """Prepend a ``seq`` number to each row, treating input order as arrival order."""
    return [(seq, *row) for seq, row in enumerate(rows, start)]


def make_events(
    spark: SparkSession, table: str, rows: Iterable[tuple], start: int = 1
) -> DataFrame:
    """Build a DataFrame of valid events for ``table`` from rows that omit the leading ``seq`` column."""
    return filter_valid_events(make_df(spark, with_seq(rows, start), SCHEMAS[table]))


def add_file(data_dir: Path | str, table: str, rows: Sequence[tuple]) -> str:
    """Append a Parquet file to a table under ``data_dir`` and return the table path."""
    path = Path(table_path(str(data_dir), table))
    path.mkdir(parents=True, exist_ok=True)
    staging_file = path / ".writing"
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), staging_file)
    part_number = len(list(path.iterdir()))
    # The streaming file source orders files by mtime, which must differ even for writes in the same millisecond.
    os.utime(staging_file, (part_number, part_number))
    staging_file.rename(path / f"part-{part_number:03}.parquet")
    return str(path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for table in SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    with duckdb.connect() as conn:
        for table in tables:
            path = Path(table_path(data_dir, table))
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to epoch seconds."""

    def normalize_value(value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=value.tzinfo or UTC).timestamp()
        return round(value, 9) if isinstance(value, float) else value

    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(map(normalize_value, column.to_pylist()) for column in table.columns),
        strict=True,
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    assert actual.columns == expected.schema.names
    actual_counts = Counter(collect_sorted_rows(actual))
    expected_counts = Counter(collect_sorted_rows(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra like {extra[:3]}, {len(missing)} missing like {missing[:3]}"


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check(name)`` for each selected test using the calling fixture, and return futures for the tests to read.

    On small tables, Spark planning and scheduling dominate query time, so one machine can run several at once.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}
