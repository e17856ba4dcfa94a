"""Streaming item view counts with an audit trail: each view is either counted or dropped by a closed window.

A window is closed by the first log line of any type whose event time is ``disorder`` past the window end. This
depends only on ``seq`` order, not on micro-batch boundaries. Streaming input must arrive in ``seq`` order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_seconds, zeroifnull

from shoptide.functions.clock import MAX_EPOCH_S, SLIDING_HOUR, Windows
from shoptide.functions.predicates import is_view, all_not_null
from shoptide.operators.lateness import build_accepted_spans, get_dropped_late_events
from shoptide.operators.matching import with_first_seq_at_or_after
from shoptide.operators.windows import sum_spans, clip, explode_runs, merge_spans
from shoptide.sinks.table import BATCH_ID_COLUMN
from shoptide.sources.logs import BEHAVIOR
from shoptide.sources.streams import Source
from shoptide.streaming.incremental import (
    OPEN_WINDOWS_STATE,
    get_arrivals_with_max_seen_time,
)
from shoptide.streaming.run import UNBOUNDED_WATERMARK_DELAY, Run
from shoptide.streaming.steps import Step, read_state, run_in_steps


def account_views(
    source: Source, run: Run, *, windows: Windows = SLIDING_HOUR, disorder: int = 0
) -> None:
    """Emit each window's view count and top item when a behaviour log line closes it, and track dropped views.

    Outputs ``counts``, ``refusals`` (dropped views per window and micro-batch), ``closings`` (lines that closed
    windows), ``late`` (views dropped by all their windows) and ``rejected``. End of input does not close windows.
    """

    def process_step(step: Step) -> None:
        lines = step.cache(get_arrivals_with_max_seen_time(step))
        views = lines.where(is_view())
        watermark = col("epoch_s") - disorder
        closes_window = (col("seen") < 0) | (
            windows.first(watermark) > windows.first(col("seen") - disorder)
        )
        step.emit(
            "closings",
            lines.where(closes_window).select("seq", watermark.alias("clock_s")),
        )
        step.emit(
            "late", get_dropped_late_events(views, windows, disorder, 0).drop("seen")
        )

        spans = build_accepted_spans(views, ["item_id"], windows, disorder)
        dropped_counts = explode_runs(
            sum_spans(spans.where(all_not_null("revised_at")), [], windows), windows
        )
        step.emit(
            "refusals", dropped_counts.select("window_end", col("cnt").alias("refused"))
        )

        on_time_spans = step.with_held(
            OPEN_WINDOWS_STATE,
            spans.where(~all_not_null("revised_at")).drop("revised_at"),
        )
        first_open = windows.first(step.seen - disorder)
        step.hold(
            OPEN_WINDOWS_STATE,
            merge_spans(clip(on_time_spans, first_open, col("last")), ["item_id"]),
        )
        step.emit(
            "counts",
            _compute_window_totals(
                clip(on_time_spans, col("first"), first_open - 1), windows
            ),
        )

    run.keep_arrival_order()
    run_in_steps(
        run,
        [run.read_log(source, BEHAVIOR)],
        process_step,
        UNBOUNDED_WATERMARK_DELAY,
        lit(MAX_EPOCH_S),
        ends=False,
    )


def view_ledger(run: Run, windows: Windows = SLIDING_HOUR) -> DataFrame:
    """Return the ``account_views`` totals for every window with a view. ``closed_seq`` is null for open windows."""
    entries = (
        run.table("counts")
        .read()
        .drop(BATCH_ID_COLUMN)
        .unionByName(
            _compute_window_totals(read_state(run)[OPEN_WINDOWS_STATE], windows)
        )
        .unionByName(
            run.table("refusals").read().drop(BATCH_ID_COLUMN), allowMissingColumns=True
        )
    )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in ("counted", "refused")]
    ledger = entries.groupBy("window_end").agg(
        *sum_exprs, *(F.max(name).alias(name) for name in ("top_item_id", "top_cnt"))
    )
    with_closed_seq = with_first_seq_at_or_after(
        ledger, run.table("closings").read(), unix_seconds("window_end"), "closed_seq"
    )
    return with_closed_seq.select("window_end", "closed_seq", *ledger.columns[1:])


def _compute_window_totals(spans: DataFrame, windows: Windows) -> DataFrame:
    """Compute each window's view count and most viewed item, aggregating across items before exploding the runs."""
    rank_key = struct((-col("cnt")).alias("minus_cnt"), "item_id")
    runs = sum_spans(spans, ["item_id"], windows).groupBy("first", "last")
    runs = runs.agg(F.sum("cnt").alias("counted"), F.min(rank_key).alias("best"))
    per_window = explode_runs(runs, windows).groupBy("window_end")
    totals = per_window.agg(
        F.sum("counted").alias("counted"), F.min("best").alias("best")
    )
    return totals.selectExpr(
        "window_end",
        "counted",
        "best.item_id AS top_item_id",
        "-best.minus_cnt AS top_cnt",
    )
