"""Readers for plain text logs, where line position is the only record of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from shoptide.storage import Scratch, create_scratch_dir

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID in the upper bits.
ROW_INDEX_BITS = 33


def read_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``<root>/feed=<name>`` directories as ``feed``, ``line_no`` and ``line``."""
    lines = spark.read.schema("line string").text(root)
    feed = col("feed") if "feed" in lines.columns else lit(None)
    return _with_line_numbers(lines.withColumn("feed", feed.cast("string")), ["feed"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of text files in name order, as ``line_no`` and ``line``."""
    return _with_line_numbers(spark.read.schema("line string").text(path), [])


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of text files, as ``file``, per-file ``line_no`` and ``line``."""
    lines = spark.read.schema("line string").text(path)
    return _with_line_numbers(
        lines.withColumn("file", col("_metadata.file_path")), ["file"]
    )


def with_file_split(lines: DataFrame) -> DataFrame:
    """Add a ``split`` column with the file path and start offset of each line's input split."""
    return lines.withColumn(
        "split", struct("_metadata.file_path", "_metadata.file_block_start")
    )


def number_lines(
    lines: DataFrame, keys: Sequence[str], scratch_dir: Scratch
) -> DataFrame:
    """Assign 1-based line numbers per key, ordered by ``split`` and position within the split.

    ``lines`` must still be in read order. Only one summary row per split is sorted, never the lines themselves.
    The lines are materialized in ``scratch_dir`` first, because two scans may partition the files differently.
    """
    indexed_df = scratch_dir.store(
        lines.withColumn("_id", monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_task", shiftright("_id", ROW_INDEX_BITS))
    split_keys = ["split", "_task"]
    cumulative_window = Window.partitionBy(*keys).orderBy("split", "_task")
    offsets_df = (
        indexed_df.groupBy(*keys, *split_keys)
        .agg(count("*").alias("_lines"), F.max("_id").alias("_last_id"))
        .select(
            *split_keys,
            (F.sum("_lines").over(cumulative_window) - col("_last_id")).alias("_shift")
        )
    )
    offsets_df = Scratch(scratch_dir / "_splits", "shifts").store(offsets_df)
    return indexed_df.join(offsets_df, split_keys).select(
        *keys, (col("_id") + col("_shift")).alias("line_no"), "line"
    )


def _with_line_numbers(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return number_lines(
        with_file_split(lines),
        keys,
        create_scratch_dir(lines.sparkSession, "text-lines"),
    )
