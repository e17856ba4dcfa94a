"""Ordered calculations per key that never leave a hot key to one task.

``Window.partitionBy(key).orderBy(...)`` sorts all rows of a key in a single task. A ``Timeline``
samples its input, cuts the rows of every hot key into consecutive slices, and runs the window per
slice. What a slice needs to know about the others is one summary row, and there is a fixed limit
on the number of slices, so the summaries are fetched and broadcast. The rows are shuffled once, however
many calculations are chained. The cuts decide only how work is spread: any cuts give the same result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    from_json,
    get,
    greatest,
    lag,
    lit,
    reverse,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoptide.session import get_shuffle_partitions
from shoptide.storage import cached

EVENT_ORDER = ("epoch_s", "seq")
ARRIVAL_ORDER = ("seq",)

MAX_SLICES = 16_384
_SLICES_PER_TASK = 4
_SAMPLE_RATE = 1 / 256
_FEWEST_SAMPLES_PER_SLICE = 8
_MOST_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Aggregate:
    """An aggregate of ``value`` whose results over two sets of rows can be combined."""

    value: Column
    reduce: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def max_of(value: Column) -> Aggregate:
    return Aggregate(value, F.max, greatest)


def least(value: Column) -> Aggregate:
    return Aggregate(value, F.min, F.least)


def total(value: Column) -> Aggregate:
    return Aggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def count_if(condition: Column | bool = True) -> Aggregate:
    return total(when(lit(condition), 1).otherwise(0))


@dataclass(frozen=True)
class Timeline:
    """Rows in order within each key. Every method adds columns and returns a new timeline."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_hot: Column | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER
    ) -> "Timeline":
        """Sample the rows, which runs a job. With no keys, all rows form one timeline.

        The ``order`` columns must be integers without nulls. Null is a key like any other.
        """
        key_hash = xxhash64(*keys) if keys else lit(0).cast("bigint")
        placed = rows.withColumn("_position", array(key_hash, *order))
        cuts = find_slice_boundaries(placed.select("_position"))
        if not cuts:
            return cls(rows, tuple(keys), tuple(order))
        is_hot = key_hash.isin({cut[0] for cut in cuts})
        return cls(_with_slice(placed, cuts, is_hot), tuple(keys), tuple(order), is_hot)

    @property
    def is_cut(self) -> bool:
        return self.is_hot is not None

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def adding(self, **columns: Column) -> "Timeline":
        """Add or replace columns that need no other rows."""
        return self._with(self.sliced, columns)

    def before(self, **aggregates: Aggregate) -> "Timeline":
        """Aggregate the earlier rows of each row's key."""
        return self._running(aggregates, asc)

    def after(self, **aggregates: Aggregate) -> "Timeline":
        """Aggregate the later rows of each row's key."""
        return self._running(aggregates, desc)

    def overall(self, **aggregates: Aggregate) -> "Timeline":
        """Aggregate all rows of each row's key."""
        results = {
            name: each.reduce(each.value).over(self._lane())
            for name, each in aggregates.items()
        }
        if not self.is_cut:
            return self._with(self.sliced, results)
        rows = self._carry(self._summaries(aggregates, Window.partitionBy(*self.keys)))
        return self._with(
            rows,
            {
                name: coalesce(col("_carried")[name], own)
                for name, own in results.items()
            },
        )

    def previous(self, name: str, value: Column, depth: int = 1) -> "Timeline":
        """Add an array of ``value`` in up to ``depth`` directly preceding rows, the nearest first."""
        along = self._lane().orderBy(*self.order)
        lags = array(*(lag(value, back).over(along) for back in range(1, depth + 1)))
        own = F.slice(lags, 1, row_number().over(along) - 1)
        if not self.is_cut:
            return self._with(self.sliced, {name: own})

        backwards = self._lane().orderBy(*map(desc, self.order))
        earlier_slices = (
            Window.partitionBy(*self.keys).orderBy("_slice").rowsBetween(-depth, -1)
        )
        tails = (
            self._hot_rows()
            .select(
                *self.keys,
                "_slice",
                row_number().over(backwards).alias("_back"),
                value.alias("_value"),
            )
            .where(col("_back") <= depth)
            .groupBy(*self.keys, "_slice")
            .agg(
                sort_array(collect_list(struct("_back", "_value")))["_value"].alias(
                    "_tail"
                )
            )
            .withColumn(
                "_carried", flatten(reverse(collect_list("_tail").over(earlier_slices)))
            )
        )
        both = F.slice(concat(own, "_carried"), 1, depth)
        return self._with(self._carry(tails), {name: coalesce(both, own)})

    def _running(
        self, aggregates: dict[str, Aggregate], direction: Callable[[str], Column]
    ) -> "Timeline":
        passed = (Window.unboundedPreceding, -1)
        along = self._lane().orderBy(*map(direction, self.order)).rowsBetween(*passed)
        own = {
            name: each.reduce(each.value).over(along)
            for name, each in aggregates.items()
        }
        if self.is_cut:
            across = (
                Window.partitionBy(*self.keys)
                .orderBy(direction("_slice"))
                .rowsBetween(*passed)
            )
            rows = self._carry(self._summaries(aggregates, across))
            carried = {name: col("_carried")[name] for name in aggregates}
        else:
            rows, carried = self.sliced, dict.fromkeys(aggregates, lit(None))
        return self._with(
            rows,
            {
                name: each.combine(own[name], carried[name])
                for name, each in aggregates.items()
            },
        )

    def _lane(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, *(["_slice"] if self.is_cut else []))

    def _hot_rows(self) -> DataFrame:
        return self.sliced.where(self.is_hot)

    def _summaries(
        self, aggregates: dict[str, Aggregate], across: WindowSpec
    ) -> DataFrame:
        """Per slice, the aggregates of the slices in the frame ``across``."""
        own = [each.reduce(each.value).alias(name) for name, each in aggregates.items()]
        carried = [
            each.reduce(col(name)).over(across).alias(name)
            for name, each in aggregates.items()
        ]
        return (
            self._hot_rows()
            .groupBy(*self.keys, "_slice")
            .agg(*own)
            .withColumn("_carried", struct(*carried))
        )

    def _carry(self, summaries: DataFrame) -> DataFrame:
        """Hand each slice its ``_carried`` value. There are at most ``MAX_SLICES`` of them.

        They are computed now. Left in the plan, each further calculation would compute all earlier ones twice.
        """
        lane = struct(*self.keys, "_slice")
        carried = summaries.select(lane.alias("_lane"), "_carried")
        carried = carried.sparkSession.createDataFrame(
            carried.toArrow(), carried.schema
        )
        return self.sliced.join(broadcast(carried), lane == col("_lane"), "left").drop(
            "_lane"
        )

    def _with(self, rows: DataFrame, columns: dict[str, Column]) -> "Timeline":
        return replace(self, sliced=rows.withColumns(columns).drop("_carried"))


def find_slice_boundaries(positions: DataFrame) -> list[list[int]]:
    """Sorted positions that divide each hot key into slices of about equal size.

    A position is an array that starts with the hash of the key. The size of the sample that is
    fetched depends on the cluster, never on the data.
    """
    slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(positions.sparkSession), MAX_SLICES
    )
    with cached(positions.sample(_SAMPLE_RATE, seed=1)) as sample:
        size = sample.count()
        if size < 2 * _FEWEST_SAMPLES_PER_SLICE:
            return []
        thinned = sample.sample(
            min(1.0, slices * _MOST_SAMPLES_PER_SLICE / size), seed=2
        )
        picked = sorted(row[0] for row in thinned.collect())

    stride = max(_FEWEST_SAMPLES_PER_SLICE, -(-len(picked) // slices))
    cuts = []
    for _, group in groupby(picked, key=lambda position: position[0]):
        cuts += list(group)[stride - 1 : -stride : stride]
    return cuts


def _with_slice(placed: DataFrame, cuts: list[list[int]], is_hot: Column) -> DataFrame:
    """Replace ``_position`` with ``_slice``: how many cuts lie before it, or null if the key has none.

    This is a binary search with one projection per halving, which keeps it inside generated code.
    """
    bounds = from_json(lit(json.dumps(cuts)), "array<array<bigint>>")
    found = col("_slice")
    rows = placed.withColumn("_slice", when(is_hot, 0))
    for power in reversed(range(len(cuts).bit_length())):
        further = found + (1 << power)
        is_past = get(bounds, further - 1) < col("_position")
        rows = rows.withColumn("_slice", when(is_past, further).otherwise(found))
    return rows.drop("_position")
