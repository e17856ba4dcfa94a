"""Count aggregations over tumbling and sliding windows.

Spark's ``window`` duplicates each row into every window that contains it: 720 times for a one-hour window
with a five-second slide. Here each row is instead a single *span*, the inclusive range of window indices
``first`` to ``last``. A sweep over the span boundaries sums them into *runs* of consecutive windows with
equal totals. Only the final runs are exploded, so shuffle size does not grow with window overlap.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from shoptide.functions.clock import Windows, period_end

# Spans are summed in blocks of this many window lengths to bound the size of each per-key sort.
_BLOCK_LENGTHS = 8


def tumbling_counts(events: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Count events per key and tumbling window. Returns the keys, ``window_end`` and ``cnt``."""
    return events.groupBy(*keys, period_end(size)).agg(count("*").alias("cnt"))


def sliding_counts(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count events per key and sliding window. Returns the keys, ``window_end`` and ``cnt``.

    Spark sizes partitions by the runs, not the exploded output. Set ``num_partitions`` if the output will be sorted.
    """
    return explode_runs(
        count_runs(events, keys, windows, num_partitions), windows
    ).select(*keys, "window_end", "cnt")


def count_runs(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the same counts as ``sliding_counts``, encoded as runs."""
    return _sum_merged_spans(
        count_spans(events, keys, windows, num_partitions),
        keys,
        windows,
        ["cnt"],
        num_partitions,
    )


def count_distinct_runs(
    events: DataFrame, keys: Sequence[str], distinct_col: str, windows: Windows
) -> DataFrame:
    """Return runs with the exact distinct count of ``distinct_col`` (``members``) and the event count (``cnt``).

    Each value is counted only in the part of a span that its previous span does not cover. Its events are
    pre-aggregated to one span per slide, so even the most frequent value's row count is bounded by the time range.
    """
    spans = count_spans(events, [*keys, distinct_col], windows)
    previous_last = lag("last").over(
        Window.partitionBy(*keys, distinct_col).orderBy("last", "first")
    )
    parts = split_spans(
        spans.withColumn("_new_from", previous_last + 1), col("_new_from"), "_is_new"
    )
    return sum_spans(
        parts.withColumn("members", col("_is_new").cast("bigint")),
        keys,
        windows,
        ["members", "cnt"],
    )


def count_spans(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count events per key and span. Returns the keys, ``first``, ``last`` and ``cnt``."""
    spans = events.select(
        *keys, windows.first().alias("first"), windows.last().alias("last")
    )
    return (
        _repartition_by_keys(spans, spans.columns, num_partitions)
        .groupBy(*spans.columns)
        .agg(count("*").alias("cnt"))
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("cnt",)
) -> DataFrame:
    """Sum the measures of spans with the same keys and window range."""
    return spans.groupBy(*keys, "first", "last").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def split_spans(spans: DataFrame, split_at: Column, flag_col: str) -> DataFrame:
    """Split spans just before window ``split_at``. ``flag_col`` is true for the part from that window onwards."""
    tail_start = greatest("first", split_at)
    head = struct(
        col("first").alias("_first"),
        least("last", tail_start - 1).alias("_last"),
        lit(False).alias(flag_col),
    )
    tail = struct(
        tail_start.alias("_first"),
        col("last").alias("_last"),
        lit(True).alias(flag_col),
    )
    parts = spans.select("*", inline(array(head, tail)))
    return clip(parts, col("_first"), col("_last")).drop("_first", "_last")


def clip(spans: DataFrame, first: Column, last: Column) -> DataFrame:
    """Clip spans or runs to windows ``first`` through ``last``, dropping empty ones. A null bound means unbounded."""
    clipped = spans.withColumns(
        {"first": greatest("first", first), "last": least("last", last)}
    )
    return clipped.where(col("first") <= col("last"))


def sum_spans(
    spans: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    measures: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum overlapping spans into non-overlapping runs, dropping runs whose measures are all zero."""
    return _sum_merged_spans(
        merge_spans(spans, keys, measures), keys, windows, measures
    )


def _sum_merged_spans(
    spans: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    measures: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    block_size = _BLOCK_LENGTHS * windows.overlap
    block_ids = sequence(
        floor(col("first") / block_size), floor(col("last") / block_size)
    )
    start_delta = struct(
        greatest("first", col("_block") * block_size).alias("first"), *measures
    )
    end_delta = struct(
        least(col("last") + 1, (col("_block") + 1) * block_size).alias("first"),
        *((-col(name)).alias(name) for name in measures),
    )
    deltas = spans.withColumn("_block", explode(block_ids)).select(
        *keys, "_block", inline(array(start_delta, end_delta))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("first")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = _repartition_by_keys(deltas, [*keys, "_block"], num_partitions).select(
        *keys,
        "first",
        (lead("first").over(block_window) - 1).alias("last"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
    )
    return runs.where(
        (col("first") <= col("last"))
        & reduce(or_, (col(name) != 0 for name in measures))
    )


def explode_runs(runs: DataFrame, windows: Windows) -> DataFrame:
    """Explode each run into one row per window, replacing ``first`` and ``last`` with ``window_end``."""
    exploded = runs.withColumn("_window", explode(sequence("first", "last")))
    return exploded.withColumn("window_end", windows.end(col("_window"))).drop(
        "first", "last", "_window"
    )


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``keys`` if ``num_partitions`` is set. This replaces the next shuffle on the same keys."""
    return df.repartition(num_partitions, *keys) if num_partitions else df
