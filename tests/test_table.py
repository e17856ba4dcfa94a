from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from shoptide.sinks.table import Table
from shoptide.storage import (
    Location,
    Scratch,
    materialize,
    materialize_with_cleanup,
    get_checkpoint_root,
    temporary_tables,
)
from tests.support import make_df, collect_sorted_rows

SCHEMA = "key string, value bigint, part int"


def list_partition_files(table, partition):
    return set(Path(table.path, partition).glob("*.parquet"))


def test_append_batch_is_idempotent_and_empty_table_is_readable(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert (
        collect_sorted_rows(table.append_batch(make_df(spark, [], SCHEMA), 0))
        == collect_sorted_rows(table.read())
        == []
    )
    for _ in range(2):
        assert collect_sorted_rows(
            table.append_batch(make_df(spark, [("a", 1, 1)], SCHEMA), 1)
        ) == [("a", 1, 1)]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(table.path))
        == [("a", 1, 1, 1)]
    )


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.upsert(
        make_df(spark, [("a", 1, 1), (None, 1, 1), ("b", 1, 2)], SCHEMA),
        ["key"],
        "part",
    )
    unaffected_files = list_partition_files(table, "part=2")
    for _ in range(2):
        table.upsert(
            make_df(spark, [(None, 5, 1), ("", 6, 1)], SCHEMA), ["key"], "part"
        )
    assert collect_sorted_rows(spark.read.parquet(table.path)) == [
        (None, 5, 1),
        ("", 6, 1),
        ("a", 1, 1),
        ("b", 1, 2),
    ]
    assert list_partition_files(table, "part=2") == unaffected_files


def test_upsert_recovers_from_crash_during_partition_overwrite(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.upsert(
        make_df(spark, [("kept", 1, 1), ("changed", 1, 1)], SCHEMA), ["key"], "part"
    )
    updates = make_df(spark, [("changed", 2, 1)], SCHEMA)

    def delete_partition_and_fail(*_):
        for file in list_partition_files(table, "part=1"):
            file.unlink()
        raise OSError("staged crash")

    with patch.object(Table, "replace", delete_partition_and_fail), pytest.raises(
        OSError
    ):
        table.upsert(updates, ["key"], "part")
    table.upsert(updates, ["key"], "part")
    table.upsert(make_df(spark, [("changed", 3, 1)], SCHEMA), ["key"], "part")
    table.upsert(make_df(spark, [("other", 1, 2)], SCHEMA), ["key"], "part")
    assert collect_sorted_rows(table.read()) == [
        ("changed", 3, 1),
        ("kept", 1, 1),
        ("other", 1, 2),
    ]


def test_insert_missing_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, tmp_path)
    schema = f"{SCHEMA}, time int"
    table.insert_missing(
        make_df(spark, [(None, 1, 1, 5), ("a", 1, 1, 7)], schema),
        ["key"],
        "part",
        "time",
    )
    existing_files = list_partition_files(table, "part=1")
    for rows in ([(None, 2, 1, 5), ("", 2, 1, 6), ("a", 2, 1, 7)], []):
        table.insert_missing(make_df(spark, rows, schema), ["key"], "part", "time")
    assert collect_sorted_rows(table.read()) == [
        (None, 1, 1, 5),
        ("", 2, 1, 6),
        ("a", 1, 1, 7),
    ]
    assert existing_files < list_partition_files(table, "part=1")


def test_replace_rejects_directory_with_unmanaged_files(spark, tmp_path):
    make_df(spark, [("foreign", 1, 1)], SCHEMA).write.parquet(
        f"{tmp_path}/other", partitionBy="part"
    )
    with pytest.raises(FileExistsError):
        Table(spark, tmp_path / "other").replace(
            make_df(spark, [("mine", 2, 1)], SCHEMA), "part"
        )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/other")) == [
        ("foreign", 1, 1)
    ]


def test_temporary_tables_are_written_under_checkpoint_root(spark):
    checkpoint_root = get_checkpoint_root(spark).path.removeprefix("file:")
    assert all(
        f"{checkpoint_root}/numbers-" in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_temporary_tables_are_cleaned_up(spark):
    def count_tables():
        return len(get_checkpoint_root(spark).children())

    initial_count = count_tables()
    with temporary_tables():
        result = materialize_with_cleanup(
            lambda: materialize(spark.range(3), "on-the-way"), "result"
        )
        assert result.count() == 3 and count_tables() == initial_count + 1
    assert count_tables() == initial_count


def test_discard_deletes_only_paths_created_by_current_run(spark, tmp_path):
    (tmp_path / "precious").write_text("x")
    scratch_dir = Scratch(Location(spark, tmp_path), "work")
    scratch_dir.store(spark.range(1))
    scratch_dir.discard()
    existing_file = Location(spark, tmp_path / "precious")
    existing_file.write_once("y")
    with pytest.raises(PermissionError):
        existing_file.discard()
    assert [entry.name for entry in tmp_path.iterdir()] == ["precious"]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
