"""Stable ``seq`` numbers for the lines of incrementally loaded text files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    greatest,
    lag,
    lit,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shoptide.sinks.table import BATCH_ID_COLUMN, Table
from shoptide.sources.text import read_files
from shoptide.storage import materialize

# Each row is a snapshot of a file at one load. Lines first seen in that load have ``line_no + shift`` as their ``seq``.
_LOADED_FILES_SCHEMA = f"file string, n_lines bigint, checksum bigint, shift bigint, {BATCH_ID_COLUMN} bigint"


def read_numbered_lines(
    spark: SparkSession, path: str, manifest_path: str, first_seq: int = 1
) -> DataFrame:
    """Read a text file or directory as ``seq`` and ``line``, tracking the numbering in the table at ``manifest_path``.

    A line keeps its number when reread, even after whole lines are appended to its file. All other lines, such as
    those of a file that replaced another of the same name, are numbered in file name order, continuing from the
    highest number so far and starting no lower than ``first_seq``.
    """
    manifest = Table(spark, manifest_path)
    manifest.create(StructType.fromDDL(_LOADED_FILES_SCHEMA))
    loaded_files = manifest.read()
    lines = read_files(spark, path)
    last_seq, last_batch_id = loaded_files.agg(
        F.max(col("n_lines") + col("shift")), F.max(BATCH_ID_COLUMN)
    ).first()

    checksum = bit_xor(xxhash64("line_no", "line"))
    prefix_lines = lines.join(loaded_files, "file").where(
        col("line_no") <= col("n_lines")
    )
    unchanged = prefix_lines.groupBy("file", "n_lines", "checksum", "shift").agg(
        checksum.alias("now")
    )
    unchanged = materialize(
        unchanged.where(col("now") == col("checksum")).drop("now"), "known-files"
    )

    new_line_count = col("n_lines") - zeroifnull("n_known")
    last_new_seq = F.sum(new_line_count).over(Window.orderBy("file")) + greatest(
        lit(last_seq), lit(first_seq - 1)
    )
    new_snapshots = (
        lines.groupBy("file")
        .agg(count("*").alias("n_lines"), checksum.alias("checksum"))
        .join(
            unchanged.groupBy("file").agg(F.max("n_lines").alias("n_known")),
            "file",
            "left",
        )
        .where(new_line_count > 0)
        .select(
            "file",
            "n_lines",
            "checksum",
            (last_new_seq - col("n_lines")).alias("shift"),
        )
    )
    snapshots = unchanged.unionByName(
        manifest.append_batch(
            new_snapshots, 0 if last_batch_id is None else last_batch_id + 1
        )
    )
    first_line = (
        lag("n_lines", default=0).over(Window.partitionBy("file").orderBy("n_lines"))
        + 1
    )
    numbered = lines.join(snapshots.withColumn("first_line", first_line), "file")
    numbered = numbered.where(col("line_no").between(col("first_line"), col("n_lines")))
    return numbered.select((col("line_no") + col("shift")).alias("seq"), "line")
