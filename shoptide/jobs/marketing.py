"""Streaming counts of app promotion events. An event counts in all its open windows and is late only if all are closed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from shoptide.analytics.marketing import CHANNEL_KEYS, PROMOTION_WINDOWS, as_totals
from shoptide.functions.clock import Windows
from shoptide.functions.predicates import is_promotion
from shoptide.sources.streams import Source
from shoptide.sources.tables import has_valid_time, filter_valid_events
from shoptide.streaming.incremental import emit_closed_window_counts
from shoptide.streaming.run import Run
from shoptide.streaming.steps import Step, run_in_steps


def counts_by_channel(
    source: Source, run: Run, *, windows: Windows = PROMOTION_WINDOWS, disorder: int = 0
) -> None:
    """Emit promotion event counts per channel and behaviour when each window closes.

    Outputs ``counts``, ``late`` and ``rejected`` (events without a valid timestamp).
    """
    _count_promotions(
        source, run, CHANNEL_KEYS, lambda counts: counts, windows, disorder
    )


def total_counts(
    source: Source, run: Run, *, windows: Windows = PROMOTION_WINDOWS, disorder: int = 0
) -> None:
    """Emit the total promotion event count when each window closes.

    Outputs ``counts``, ``late`` and ``rejected`` (events without a valid timestamp).
    """
    _count_promotions(source, run, [], as_totals, windows, disorder)


def _count_promotions(
    source: Source,
    run: Run,
    keys: Sequence[str],
    format_counts: Callable[[DataFrame], DataFrame],
    windows: Windows,
    disorder: int,
) -> None:
    def process_step(step: Step) -> None:
        step.emit(
            "counts",
            format_counts(emit_closed_window_counts(step, step.arrived, keys, windows)),
        )

    events = run.read(source)
    run.append(events.where(~has_valid_time(events)), "rejected")
    run_in_steps(
        run,
        [filter_valid_events(events)],
        process_step,
        disorder,
        when(is_promotion(), windows.last_end_s() - 1),
    )
