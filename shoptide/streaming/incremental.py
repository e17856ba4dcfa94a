"""Incremental versions of batch operators that keep aggregated state between steps instead of raw events."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from shoptide.functions.clock import Windows
from shoptide.operators import offsets
from shoptide.operators.lateness import with_max_seen_time
from shoptide.operators.periods import build_anchored_periods
from shoptide.operators.windows import (
    sum_spans,
    clip,
    count_spans,
    explode_runs,
    merge_spans,
)
from shoptide.streaming.steps import Step

OPEN_WINDOWS_STATE = "open-windows"


def emit_closed_window_counts(
    step: Step, events: DataFrame, keys: Sequence[str], windows: Windows
) -> DataFrame:
    """Count each event in its still-open windows and return the counts for windows that close in this step."""
    runs = emit_closed_window_runs(
        step, count_spans(events, keys, windows), keys, windows
    )
    return explode_runs(runs, windows).select(*keys, "window_end", "cnt")


def emit_closed_window_runs(
    step: Step, spans: DataFrame, keys: Sequence[str], windows: Windows
) -> DataFrame:
    """Like ``emit_closed_window_counts``, but takes spans and returns runs.

    State for open windows is one count per key and slide, regardless of how many windows overlap.
    """
    spans = step.with_held(OPEN_WINDOWS_STATE, spans)
    first_open_window = windows.first(step.until)
    step.hold(
        OPEN_WINDOWS_STATE,
        merge_spans(spans.where(col("last") >= first_open_window), keys),
    )
    return sum_spans(
        clip(spans, windows.first(step.since), first_open_window - 1), keys, windows
    )


def emit_closed_periods(step: Step, events: DataFrame, key: str) -> DataFrame:
    """Update the anchored periods with the step's finalized events and return the periods that have closed.

    Each open period is stored in state as a single event, regardless of how many events it contains.
    """
    periods = step.cache(
        build_anchored_periods(step.with_held("open-periods", events), key)
    )
    step.hold(
        "open-periods",
        periods.where(col("settled_s") >= step.until).select(*events.columns),
    )
    return periods.where(col("settled_s") < step.until)


def get_arrivals_with_max_seen_time(step: Step) -> DataFrame:
    """Return the step's events with ``seen``, the maximum event time of earlier arrivals in this or previous steps."""
    return with_max_seen_time(step.arrived).withColumn(
        "seen", greatest("seen", lit(step.seen_before))
    )


def deduplicate_messages(
    step: Step, messages: DataFrame, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate messages within and across steps. Return the new messages and all offset ranges seen so far.

    Only the ranges are stored, so state grows with the number of offset gaps rather than the number of messages.
    """
    seen_ranges = step.held(
        "offsets", like=offsets.to_offset_ranges(messages, *extra_cols)
    )
    new_messages = step.cache(
        offsets.exclude_offset_ranges(messages.distinct(), seen_ranges)
    )
    merged_ranges = offsets.merge_ranges(
        seen_ranges.unionByName(offsets.to_offset_ranges(new_messages, *extra_cols))
    )
    step.hold("offsets", merged_ranges)
    return new_messages, merged_ranges


def get_state_for_keys(
    step: Step, state_name: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the state rows whose keys appear in ``df``. The state has the same columns as ``df``."""
    if state_name not in step.before.held:
        return df.limit(0)
    # Materialize the keys so Spark knows their size and can broadcast a small set instead of shuffling the state.
    keys_df = step.cache(df.select(*keys).distinct())
    keys_df.count()
    return step.held(state_name, df).join(keys_df, list(keys), "left_semi")


def upsert_state(
    step: Step,
    state_name: str,
    updates_df: DataFrame,
    get_latest: Callable[[DataFrame], DataFrame],
    is_void: Column | bool = False,
) -> None:
    """Upsert state rows for changed keys without rewriting the rows of other keys.

    Every 8th step compacts the last eight deltas to one row per key using ``get_latest``, every 64th step compacts
    the last eight of those, and so on. Tombstones (rows matching ``is_void``) are retained only while there is
    older state to override.
    """
    num_retained_deltas = sum(map(int, f"{step.number + 1:o}")) - 1
    if len(step.before.held.get(state_name, [])) > num_retained_deltas:
        updates_df = get_latest(
            updates_df.unionByName(
                step.held(state_name, updates_df, skip=num_retained_deltas)
            )
        )
    step.hold_more(
        state_name,
        updates_df if num_retained_deltas else updates_df.where(~lit(is_void)),
        num_retained_deltas,
    )
