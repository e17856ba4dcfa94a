"""Joins and aggregations that share out the rows of a hot key among many tasks.

Adaptive execution splits a skewed join only in some plans: not if one side is an aggregate on the key, not if the
next step needs the join's partitioning, and not if the other side turns out empty. Here the hot keys are found
beforehand and salted. That decides only how work is spread: any choice of keys gives the same result.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, when, xxhash64

from shoptide.session import get_shuffle_partitions

_MAX_HOT_KEYS = 1024
_SHARDS_PER_TASK = 2
_SAMPLE_RATE = 1 / 16
_MIN_SAMPLES_PER_SHARD = 8


@dataclass(frozen=True)
class HotKeys:
    """Into how many ``shards`` the rows of each hot value of the ``keys`` are cut, by the value's hash."""

    keys: tuple[str, ...]
    shards: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> "HotKeys":
        """Find the most frequent keys with a sketch of fixed size, which runs a job. Null is a key like any other."""
        frequent = expr(f"approx_top_k(key_hash, {_MAX_HOT_KEYS}, {4 * _MAX_HOT_KEYS})")
        sample = rows.sample(_SAMPLE_RATE, seed=1).select(
            xxhash64(*keys).alias("key_hash")
        )
        size, counts = sample.agg(F.count("*"), frequent).first()
        per_shard = max(
            _MIN_SAMPLES_PER_SHARD,
            size / (_SHARDS_PER_TASK * get_shuffle_partitions(rows.sparkSession)),
        )
        return cls(
            keys,
            {
                key: math.ceil(count / per_shard)
                for key, count in counts
                if count >= 2 * per_shard
            },
        )

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """An inner or left join on the keys. Each shard of a hot key gets its own copy of the table's rows.

        A row's shard follows from its values, so a task that is run again sends it to the same place.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would return the copies of the table's rows"
            )
        if rows.select(*self.keys).dtypes != table.select(*self.keys).dtypes:
            raise TypeError(
                f"{self.keys} must have the same types on both sides, or their hashes differ"
            )
        if not self.shards:
            return rows.join(table, list(self.keys), how)

        salted = rows.withColumn("_shard", self._shard_by("*"))
        copied = table.withColumn(
            "_shard", explode(sequence(lit(0), self._n_shards() - 1))
        )
        return salted.join(copied, [*self.keys, "_shard"], how).drop("_shard")

    def aggregate(self, rows: DataFrame, within: str, *aggregates: Column) -> DataFrame:
        """Aggregate per key and value of ``within``, leaving all groups of a key in one task unless the key is hot.

        Nothing is combined before the shuffle, so this suits groups of few rows.
        """
        lane = list(self.keys)
        if self.shards:
            rows = rows.withColumn("_shard", self._shard_by(within))
            lane = [*lane, "_shard"]
        gathered = rows.repartition(get_shuffle_partitions(rows.sparkSession), *lane)
        return gathered.groupBy(*lane, within).agg(*aggregates).drop("_shard")

    def _is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(list(self.shards))

    def _n_shards(self) -> Column:
        entries = ", ".join(f"{key}L, {count}L" for key, count in self.shards.items())
        return when(
            self._is_hot(), expr(f"map({entries})")[xxhash64(*self.keys)]
        ).otherwise(1)

    def _shard_by(self, column: str) -> Column:
        return when(self._is_hot(), pmod(xxhash64(column), self._n_shards())).otherwise(
            0
        )


def skew_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join with the hot keys of ``rows`` split. The rows are read twice, so they should be stored."""
    return HotKeys.of(rows, key).join(rows, table, how)
