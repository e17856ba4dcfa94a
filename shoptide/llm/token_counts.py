"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch of changes is converted to signed entries: positive for additions, negative for retractions. These
deltas are added to the previous totals, so texts are never recounted and totals are never fully recomputed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    format_string,
    grouping,
    lit,
    map_from_arrays,
    raise_error,
    when,
)

from shoptide.storage import Location, Scratch, materialize, temporary_tables

INSERT = "insert"
RETRACT = "retract"
REVISE = "revise"
DELETE = "delete"

_GROUP_KEYS = ["source", "lang", "tokenizer_version"]
_MEASURES = ["n_docs", "n_tokens"]
_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_docs bigint, n_tokens bigint"
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


def build_token_count_changes(
    documents: DataFrame, counts: Mapping[str, Column], change_type: str = INSERT
) -> DataFrame:
    """Build one ledger change record per document row and tokenizer version in ``counts``."""
    names = [f"count_{i}" for i in range(len(counts))]
    with_counts = documents.select("doc_id", "source", "lang", *counts.values()).toDF(
        "doc_id", "source", "lang", *names
    )
    counts_by_version = map_from_arrays(lit(list(counts)), array(*names))
    exploded_counts = explode(counts_by_version).alias("tokenizer_version", "n_tokens")
    return with_counts.select(
        lit(change_type).alias("change"), "doc_id", "source", "lang", exploded_counts
    )


def build_delete_changes(documents: DataFrame) -> DataFrame:
    """Build change records that delete the documents from a ledger. Only ``doc_id`` is required."""
    null_keys = [lit(None).cast("string").alias(name) for name in _GROUP_KEYS]
    return documents.select(
        lit(DELETE).alias("change"), "doc_id", *null_keys, lit(0).alias("n_tokens")
    )


class TokenLedger:
    """A single-writer directory of committed batches, each storing its signed entries and the resulting totals.

    A batch is written under a unique name and becomes visible once its marker exists in ``commits``. Files left
    by an attempt that fails before then are never read, so ``apply`` is safe to use with ``foreachBatch``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._batches = Location(spark, path) / "batches"
        self._commits = Location(spark, path) / "commits"

    def apply(self, changes: DataFrame, batch_id: int) -> bool:
        """Commit a batch, or skip it and return False if ``batch_id`` is already committed. IDs must increase.

        ``changes`` has ``change``, ``doc_id``, ``source``, ``lang``, ``tokenizer_version`` and ``n_tokens``:

        - ``insert`` adds the row. Rows are not deduplicated, and a null count is treated as zero.
        - ``retract`` subtracts the row as given, without checking that it was added. A change feed that includes
          before-images needs only these two change types, and neither reads stored entries.
        - ``revise`` upserts the row, retracting earlier batches' entries for its document and tokenizer version.
        - ``delete`` retracts all of the document's entries from earlier batches, if there are any.

        Null is a valid ID, source, language or version. An unknown change type fails the batch.
        """
        committed = self._committed()
        if batch_id in committed:
            return False
        if batch_id < max(committed, default=0):
            raise ValueError(
                f"batch {batch_id} comes after batch {max(committed, default=0)}"
            )

        batch_dir = Scratch(self._batches, str(batch_id))
        with temporary_tables():
            entries = self._entries_for(
                materialize(_validate_changes(changes), "token-changes"), committed
            )
            entries.sortWithinPartitions("doc_id").write.parquet(
                f"{batch_dir.path}/entries"
            )
        deltas = self._read([batch_dir.name], "entries", _ENTRIES_SCHEMA).drop("doc_id")
        _aggregate_entries(
            self.totals().unionByName(deltas), _GROUP_KEYS
        ).write.parquet(f"{batch_dir.path}/totals")
        (self._commits / batch_dir.name).write_once("")
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty (source, language, version) group as of the given batch."""
        names = [
            name
            for batch_id, name in sorted(self._committed().items())
            if as_of is None or batch_id <= as_of
        ]
        return self._read(names[-1:], "totals", _TOTALS_SCHEMA)

    def rollup(self, as_of: int | None = None) -> DataFrame:
        """Return the totals plus per-version subtotals over ``all_sources``, ``all_langs`` and both."""
        grouping_sets = [
            ["tokenizer_version", *dims]
            for dims in (["source", "lang"], ["source"], ["lang"], [])
        ]
        subtotal_flags = [
            (grouping(name) == 1).alias(f"all_{name}s") for name in ("source", "lang")
        ]
        return (
            self.totals(as_of)
            .groupingSets(grouping_sets, *_GROUP_KEYS)
            .agg(*subtotal_flags, *_sum_measures())
        )

    def _entries_for(
        self, changes: DataFrame, committed: Mapping[int, str]
    ) -> DataFrame:
        """Build the signed entries. Only revisions and deletes read stored entries, filtered to their ID range."""
        sign = when(col("change") == RETRACT, -1).otherwise(1).cast("bigint")
        signed = changes.withColumns(
            {"n_docs": sign, "n_tokens": sign * col("n_tokens")}
        )
        deltas = signed.where(col("change") != DELETE).drop("change")
        targets = changes.where(col("change").isin(REVISE, DELETE)).select(
            "change", "doc_id", "tokenizer_version"
        )
        n_rows, n_ids, min_id, max_id = targets.agg(
            count("*"), count("doc_id"), F.min("doc_id"), F.max("doc_id")
        ).first()
        if not n_rows:
            return deltas
        in_range = col("doc_id").between(min_id, max_id) | (
            col("doc_id").isNull() & lit(n_ids < n_rows)
        )
        stored = self._read(list(committed.values()), "entries", _ENTRIES_SCHEMA).where(
            in_range
        )
        targets = targets.distinct()
        same_version = stored["tokenizer_version"].eqNullSafe(
            targets["tokenizer_version"]
        )
        join_condition = stored["doc_id"].eqNullSafe(targets["doc_id"]) & (
            (targets["change"] == DELETE) | same_version
        )
        to_retract = _aggregate_entries(
            stored.join(targets, join_condition, "left_semi"), ["doc_id", *_GROUP_KEYS]
        )
        return deltas.unionByName(
            to_retract.withColumns({name: -col(name) for name in _MEASURES})
        )

    def _committed(self) -> dict[int, str]:
        """Map each committed batch ID to its directory name."""
        return {
            int(marker.name.partition("-")[0]): marker.name
            for marker in self._commits.children()
        }

    def _read(self, batch_names: list[str], table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self._batches.path}/{name}/{table}" for name in batch_names)
        )


def _validate_changes(changes: DataFrame) -> DataFrame:
    change_type = col("change")
    error = raise_error(format_string("unknown kind of change: %s", change_type))
    return changes.select(
        when(change_type.isin(INSERT, RETRACT, REVISE, DELETE), change_type)
        .otherwise(error)
        .alias("change"),
        col("doc_id").cast("bigint"),
        *(col(name).cast("string") for name in _GROUP_KEYS),
        coalesce("n_tokens", lit(0)).cast("bigint").alias("n_tokens"),
    )


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]


def _aggregate_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    return entries.groupBy(*keys).agg(*_sum_measures()).where(col("n_docs") != 0)
