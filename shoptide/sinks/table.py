"""Parquet tables with idempotent writes that are safe to retry after a failure.

A table supports one writer at a time. It is a standard partitioned Parquet directory, which any Spark
session can read without this class.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructField, StructType

from shoptide.functions.predicates import null_safe_join_condition
from shoptide.sinks.layout import rebalance_for_write
from shoptide.storage import Location, Scratch, cached

BATCH_ID_COLUMN = "batch_id"


def build_partition_filter(rows: DataFrame, partition_col: str) -> Column:
    """Build a predicate that prunes a scan to the partitions present in ``rows``."""
    return col(partition_col).isin(
        [row[0] for row in rows.select(partition_col).distinct().collect()]
    )


class Table:
    """A Parquet directory with its schema stored alongside the data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)
        self.path = self.folder.path
        self._schema_file = self.folder / "_schema.json"

    def exists(self) -> bool:
        return self._schema_file.exists()

    def create(self, schema: StructType) -> None:
        """Write the schema file so that the table can be read while it is still empty.

        Raises ``FileExistsError`` if the directory contains other data, so unrelated files are never overwritten.
        """
        if not self.exists() and any(
            not child.name.startswith("_") for child in self.folder.children()
        ):
            raise FileExistsError(f"{self.path} is not empty and not a table")
        normalized_schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        )
        self._schema_file.write_once(normalized_schema.json())

    def read(self) -> DataFrame:
        schema = StructType.fromJson(json.loads(self._schema_file.read_text()))
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def append_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch exactly once and return its stored rows.

        The batch's partition is committed by a single rename, so it is complete if it exists. A replayed
        batch is still computed, because upstream stateful operators commit their state as they run.
        """
        partition_dir = self.folder / f"{BATCH_ID_COLUMN}={batch_id}"
        if partition_dir.exists():
            rows.write.format("noop").mode("append").save()
        else:
            self.replace(
                rows.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint")),
                BATCH_ID_COLUMN,
            )
        if not partition_dir.exists():
            return rows.limit(0)
        return self.spark.read.schema(rows.schema).parquet(partition_dir.path)

    def replace(self, rows: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self.create(rows.schema)
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=partition_col)

    def insert_missing(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partition_col: str,
        rising: str,
        scattered: bool = False,
    ) -> None:
        """Append the rows whose keys are not already in the table.

        Rows with equal keys must have equal values for ``partition_col`` and ``rising``, a non-null column
        that increases across loads. The scan of existing rows is pruned to the new rows' range of both.
        Set ``scattered`` if the rows are not in arrival order, to rebalance them by partition before writing.
        """
        if self.exists():
            partition_values, lower_bound, upper_bound = rows.agg(
                collect_set(partition_col), F.min(rising), F.max(rising)
            ).first()
            existing_keys_df = (
                self.read()
                .where(
                    col(partition_col).isin(partition_values)
                    & col(rising).between(lower_bound, upper_bound)
                )
                .select(*keys)
            )
            rows = rows.join(
                existing_keys_df,
                null_safe_join_condition(rows, existing_keys_df, keys),
                "left_anti",
            )
        self.create(rows.schema)
        (rebalance_for_write(rows, partition_col) if scattered else rows).write.parquet(
            self.path, "append", partitionBy=partition_col
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str], partition_col: str) -> None:
        """Insert or replace rows by key. Rows with equal keys must belong to the same partition."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df,
                null_safe_join_condition(existing_df, updates_df, keys),
                "left_anti",
            ).unionByName(updates_df)

        self.merge(rows, apply_updates, partition_col)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_col: str,
    ) -> None:
        """Overwrite the partitions present in ``rows`` with ``merge_fn(existing_df, rows)``.

        ``merge_fn`` must be idempotent. New partitions are staged before any existing ones are removed,
        so a merge that fails during the overwrite is completed by the next merge.
        """
        if not self.exists():
            self.replace(rows, partition_col)
            return
        self.recover(partition_col)
        with cached(rows):
            if rows.count():
                staging_dir = Scratch(self.folder / "_merges", "merge")
                existing_df = self.read().where(
                    build_partition_filter(rows, partition_col)
                )
                self.replace(
                    staging_dir.store(
                        rebalance_for_write(merge_fn(existing_df, rows), partition_col)
                    ),
                    partition_col,
                )
                (staging_dir / "_APPLIED").write_once("")
                staging_dir.discard()

    def recover(self, partition_col: str) -> None:
        """Complete any interrupted merge that was fully staged but not marked as applied."""
        for staging_dir in (self.folder / "_merges").children():
            if (staging_dir / "_SUCCESS").exists() and not (
                staging_dir / "_APPLIED"
            ).exists():
                self.replace(self.spark.read.parquet(staging_dir.path), partition_col)
                (staging_dir / "_APPLIED").write_once("")
