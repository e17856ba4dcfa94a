"""Streaming page counts and rankings that are updated when late requests arrive.

A window fires once the stream's max event time is ``disorder`` past the window end, and accepts late requests
for another ``lateness`` seconds. Requests dropped by all their windows go to the ``late`` output. Streaming
input must arrive in ``seq`` order; results do not depend on micro-batch boundaries.

Tables that are updated in place are partitioned. Only the latest partition has windows that can still change, and
only it is ever overwritten: it keeps the windows that have become final, while the rest move to a new partition.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, when, zeroifnull

from shoptide.analytics import pages
from shoptide.analytics.pages import DISORDER, ALLOWED_LATENESS, PAGE_WINDOWS, TOP_PAGES
from shoptide.functions.clock import Windows
from shoptide.functions.predicates import is_page_request
from shoptide.operators.lateness import (
    build_accepted_spans,
    get_dropped_late_events,
    with_on_time_count,
)
from shoptide.operators.ranking import top_n_of_runs
from shoptide.operators.windows import sum_spans, clip, explode_runs, merge_spans
from shoptide.session import get_shuffle_partitions
from shoptide.sources.logs import access_format
from shoptide.sources.streams import Source
from shoptide.sources.tables import filter_valid_events
from shoptide.streaming.incremental import (
    OPEN_WINDOWS_STATE,
    get_arrivals_with_max_seen_time,
)
from shoptide.streaming.run import UNBOUNDED_WATERMARK_DELAY, Run
from shoptide.streaming.steps import Step, run_in_steps

_PARTITION_COLUMN = "part"


def hot_pages(
    source: Source,
    run: Run,
    *,
    top: int = TOP_PAGES,
    windows: Windows = PAGE_WINDOWS,
    disorder: int = DISORDER,
    lateness: int = ALLOWED_LATENESS,
    time_zone: str = "UTC",
) -> None:
    """Rank the most requested pages per window from the access log, updating the ranking for late requests.

    Outputs ``counts``, ``ranking`` and ``reports`` (the ranking as text), all updated in place, plus ``late`` and ``rejected``.
    """

    def publish(step: Step, fired_spans: DataFrame, partition_id: Column) -> None:
        runs = step.cache(sum_spans(fired_spans, ["url"], windows))
        _update_counts(run, runs, windows, partition_id)
        ranking = step.cache(
            top_n_of_runs(runs, windows, "url", top).select(*pages.RANKING_COLUMNS)
        )
        run.table("ranking").replace(
            ranking.withColumn(_PARTITION_COLUMN, partition_id), _PARTITION_COLUMN
        )
        run.table("reports").replace(
            pages.ranking_reports(ranking).withColumn(_PARTITION_COLUMN, partition_id),
            _PARTITION_COLUMN,
        )

    run.keep_arrival_order()
    _process_fired_windows(
        run,
        run.read_log(source, access_format(time_zone)),
        publish,
        windows,
        disorder,
        lateness,
    )


def page_counts(
    source: Source,
    run: Run,
    *,
    windows: Windows = PAGE_WINDOWS,
    disorder: int = DISORDER,
    lateness: int = ALLOWED_LATENESS,
) -> None:
    """Count access events per page and window, keeping both the initial count and the count after late updates.

    Outputs ``counts`` (with ``first_cnt`` and ``cnt``) and ``late``.
    """

    def publish(step: Step, fired_spans: DataFrame, partition_id: Column) -> None:
        runs = sum_spans(
            with_on_time_count(fired_spans), ["url"], windows, ["first_cnt", "cnt"]
        )
        _update_counts(run, step.cache(runs), windows, partition_id)

    run.keep_arrival_order()
    _process_fired_windows(
        run, filter_valid_events(run.read(source)), publish, windows, disorder, lateness
    )


def ranking_feed(
    source: Source,
    run: Run,
    *,
    top: int = TOP_PAGES,
    windows: Windows = PAGE_WINDOWS,
    disorder: int = DISORDER,
    lateness: int = ALLOWED_LATENESS,
) -> None:
    """Read access events and append every version of each window's page ranking to a dashboard feed.

    Outputs ``versions`` and ``late``. A dashboard shows the highest ``version`` of a window.
    """

    def publish(step: Step, fired_spans: DataFrame, _: Column) -> None:
        runs = step.cache(
            sum_spans(
                with_on_time_count(fired_spans), ["url"], windows, ["first_cnt", "cnt"]
            )
        )
        versions = pages.build_ranking_versions(
            fired_spans, runs, top, windows, disorder
        )
        step.emit(
            "versions",
            versions.where(
                unix_seconds("published_at").between(step.seen_before + 1, step.seen)
            ),
        )

    run.keep_arrival_order()
    _process_fired_windows(
        run, filter_valid_events(run.read(source)), publish, windows, disorder, lateness
    )


def _process_fired_windows(
    run: Run,
    requests: DataFrame,
    publish: Callable[[Step, DataFrame, Column], None],
    windows: Windows,
    disorder: int,
    lateness: int,
) -> None:
    """Call ``publish`` in each step with all arrival spans of the fired windows that may have changed.

    The callback's last argument is an expression that derives a row's output partition from its ``window_end``.
    """

    def process_step(step: Step) -> None:
        page_requests = step.cache(
            get_arrivals_with_max_seen_time(step).where(is_page_request())
        )
        step.emit(
            "late",
            get_dropped_late_events(page_requests, windows, disorder, lateness).drop(
                "seen"
            ),
        )

        new_spans = build_accepted_spans(
            page_requests, ["url"], windows, disorder, lateness
        )
        spans = step.with_held(
            OPEN_WINDOWS_STATE,
            new_spans.withColumn(_PARTITION_COLUMN, lit(step.number).cast("bigint")),
        )
        first_open = windows.first(step.seen - disorder - lateness)
        latest_partition, has_final_windows = spans.agg(
            zeroifnull(F.min(_PARTITION_COLUMN)), F.min("first") < first_open
        ).first()
        open_partition = lit(
            step.number + 1 if has_final_windows else latest_partition
        ).cast("bigint")
        open_spans = merge_spans(
            clip(spans, first_open, col("last")), ["url", "revised_at"]
        )
        step.hold(
            OPEN_WINDOWS_STATE, open_spans.withColumn(_PARTITION_COLUMN, open_partition)
        )

        fired_spans = clip(
            spans.drop(_PARTITION_COLUMN),
            col("first"),
            windows.first(step.seen - disorder) - 1,
        )
        publish(
            step,
            fired_spans,
            when(
                col("window_end") < windows.end(first_open), latest_partition
            ).otherwise(open_partition),
        )

    run_in_steps(run, [requests], process_step, UNBOUNDED_WATERMARK_DELAY)


def _update_counts(
    run: Run, runs: DataFrame, windows: Windows, partition_id: Column
) -> None:
    # Range-partitioning the runs by time balances the explode across tasks and lets readers skip files by ``window_end``.
    repartitioned = runs.repartitionByRange(
        get_shuffle_partitions(run.spark), "first", "url"
    )
    run.table("counts").replace(
        explode_runs(repartitioned, windows).withColumn(
            _PARTITION_COLUMN, partition_id
        ),
        _PARTITION_COLUMN,
    )
