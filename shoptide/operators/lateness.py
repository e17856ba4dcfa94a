"""Late event handling based on arrival order.

Each row is compared with the maximum event time of the rows that arrived before it. This depends only
on ``seq``, so batch and streaming runs agree on which events are late, regardless of micro-batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shoptide.functions.clock import Windows
from shoptide.operators.timeline import ARRIVAL_ORDER, Timeline, max_of
from shoptide.operators.windows import clip, split_spans


def with_max_seen_time(
    events: DataFrame, time_col: str = "epoch_s", keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``seen``: the maximum ``time_col`` among the key's earlier arrivals, or null for its first event."""
    return (
        Timeline.of(events, keys, ARRIVAL_ORDER).before(seen=max_of(col(time_col))).rows
    )


def build_accepted_spans(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    disorder: int,
    allowed_lateness: int | None = None,
) -> DataFrame:
    """Build the spans of windows that accept each event. The ``seen`` column must be in seconds.

    A window fires when the watermark (``seen`` minus ``disorder``) reaches its end, and stops accepting events
    ``allowed_lateness`` seconds later, or never if that is None. ``revised_at`` is null for windows that had
    not fired when the event arrived, and is the event's ``seen`` value otherwise.
    """
    spans = events.withColumns({"first": windows.first(), "last": windows.last()})
    if allowed_lateness is not None:
        spans = clip(
            spans, windows.first(col("seen") - disorder - allowed_lateness), col("last")
        )
    flagged_spans = split_spans(
        spans, windows.first(col("seen") - disorder), "_on_time"
    )
    revised_at = when(~col("_on_time"), col("seen")).alias("revised_at")
    return flagged_spans.select(
        *keys, revised_at, "first", "last", lit(1).cast("bigint").alias("cnt")
    )


def with_on_time_count(spans: DataFrame) -> DataFrame:
    """Add ``first_cnt`` to accepted spans: the part of ``cnt`` that arrived before the windows fired."""
    return spans.withColumn(
        "first_cnt", when(col("revised_at").isNull(), col("cnt")).otherwise(0)
    )


def get_dropped_late_events(
    events: DataFrame, windows: Windows, disorder: int, allowed_lateness: int
) -> DataFrame:
    """Return the events that arrived too late even for their last window. ``seen`` must be in seconds."""
    return events.where(
        col("seen") >= windows.last_end_s() + disorder + allowed_lateness
    )
