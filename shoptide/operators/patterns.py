"""Per-key event pattern matching: consecutive and followed-by patterns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from shoptide.operators.timeline import EVENT_ORDER, Timeline, least


def match_consecutive(
    events: DataFrame,
    keys: Sequence[str],
    condition: Column,
    run_length: int,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return each event that ends a run of ``run_length`` consecutive events satisfying ``condition``.

    Matches may overlap. ``first_s`` is the time of the first event in the match.
    """
    if run_length < 2:
        raise ValueError(f"a run needs at least two events, got {run_length}")
    lagged = (
        Timeline.of(events, keys, order)
        .previous("_earlier", when(condition, col("epoch_s")), run_length - 1)
        .rows
    )
    for i in range(run_length - 1):
        condition &= get("_earlier", i).isNotNull()
    return (
        lagged.where(condition)
        .withColumn("first_s", get("_earlier", run_length - 2))
        .drop("_earlier")
    )


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    is_start: Column,
    is_follow_up: Column,
    timeout_s: int,
) -> DataFrame:
    """Return each start event and whether a follow-up event occurred less than ``timeout_s`` seconds after it.

    Adds ``followed`` and ``settled_s``, the last second whose events could affect the outcome. Other events
    may occur in between, and one follow-up matches all pending start events.
    """
    timeline = Timeline.of(events.where(is_start | is_follow_up), keys)
    start_events = timeline.after(
        _next_s=least(when(is_follow_up, col("epoch_s")))
    ).rows.where(is_start)
    deadline_s = col("epoch_s") + (timeout_s - 1)
    is_followed = coalesce(col("_next_s") <= deadline_s, lit(False))
    return start_events.withColumns(
        {"followed": is_followed, "settled_s": F.least("_next_s", deadline_s)}
    ).drop("_next_s")
