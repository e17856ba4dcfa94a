"""Match events from two inputs by key and time without a per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from shoptide.operators.timeline import EVENT_ORDER, Timeline, max_of, least

# Time buckets of an interval join are this many intervals wide, so few rows need a second bucket.
_BUCKET_INTERVALS = 4


def first_n_per_key(
    events: DataFrame,
    keys: Sequence[str | Column],
    n: int = 1,
    number: str | None = None,
) -> DataFrame:
    """Return the first ``n`` events per key, with a 1-based row number in the column ``number`` if given.

    Spark applies the limit before the shuffle, so each task shuffles at most ``n`` rows for a hot key.
    """
    rank_col = number or "_place"
    ranked = events.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*EVENT_ORDER))
    )
    return ranked.where(col(rank_col) <= n).drop("_place")


def last_arrivals(events: DataFrame, keys: Sequence[str], n: int = 1) -> DataFrame:
    """Return the last ``n`` events per key by ``seq``. As in ``first_n_per_key``, the limit precedes the shuffle."""
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("seq")))
    return events.withColumn("_age", recency_rank).where(col("_age") <= n).drop("_age")


def with_first_seq_at_or_after(
    df: DataFrame, ticks: DataFrame, lookup_time: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum ``seq`` of the ``ticks`` with ``clock_s >= lookup_time``, or null if none."""
    # Break ties by row hash so that rows with the same lookup time can be split across tasks.
    probes = df.withColumns({"_at": lookup_time * 2, "_tie": xxhash64(*df.columns)})
    candidates = ticks.selectExpr(
        "clock_s * 2 + 1 AS _at", "seq AS _tie", "seq AS _tick"
    )
    timeline = Timeline.of(
        probes.unionByName(candidates, allowMissingColumns=True), [], ["_at", "_tie"]
    )
    return (
        timeline.after(**{output_col: least(col("_tick"))})
        .rows.where("_tick IS NULL")
        .select(*df.columns, output_col)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    lookup_time: Column,
    look_back: bool = True,
) -> DataFrame:
    """Join each left row to the right rows with the same key that are nearest to ``lookup_time``.

    Adds the struct ``later``, the first match at or after that time, and with ``look_back`` also ``earlier``,
    the last match before it. Each is null if there is no match. Null keys never match.
    """
    payload = struct(
        *EVENT_ORDER,
        *(name for name in right.columns if name not in (key, *EVENT_ORDER))
    )
    candidates = right.where(col(key).isNotNull()).select(
        key,
        "seq",
        col("epoch_s").alias("_at"),
        lit(1).alias("_side"),
        payload.alias("_other"),
    )
    combined = left.withColumns({"_at": lookup_time, "_side": lit(0)}).unionByName(
        candidates, allowMissingColumns=True
    )
    timeline = Timeline.of(combined, [key], ["_at", "_side", "seq"]).after(
        later=least(col("_other"))
    )
    if look_back:
        timeline = timeline.before(earlier=max_of(col("_other")))
    return timeline.rows.where(col("_side") == 0).drop("_at", "_side", "_other")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    before: int,
    after: int,
) -> DataFrame:
    """Join on ``key`` where ``right_time`` is within ``[left_time - before, left_time + after]``.

    Times are in seconds. Each left row is first matched by key and time bucket to the distinct right timestamps
    in range, then equi-joined on those timestamps. This spreads hot keys across time buckets and avoids
    pairwise comparisons between bursts of duplicates that fall just outside the interval.
    """
    bucket_width = _BUCKET_INTERVALS * (before + after + 1)
    earliest_s = col(left_time) - before
    latest_s = col(left_time) + after
    right_timestamps = (
        right.select(key, right_time)
        .distinct()
        .withColumn("_bucket", floor(col(right_time) / bucket_width))
    )
    bucketed_left = left.withColumn(
        "_bucket",
        explode(
            sequence(floor(earliest_s / bucket_width), floor(latest_s / bucket_width))
        ),
    )
    in_range = bucketed_left.join(right_timestamps, [key, "_bucket"]).where(
        col(right_time).between(earliest_s, latest_s)
    )
    return in_range.drop("_bucket").join(right, [key, right_time])
