"""Streaming page view and visitor counts. Events whose window has already closed go to the ``late`` output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, hll_sketch_estimate, lit

from shoptide.analytics import traffic
from shoptide.functions.clock import HOUR, Windows, period_end_s
from shoptide.functions.predicates import is_view
from shoptide.functions.slots import Bitmap
from shoptide.operators.bitmaps import union_bitmaps
from shoptide.session import get_shuffle_partitions
from shoptide.sinks.layout import (
    DAY_PARTITION,
    HOUR_PARTITION,
    with_day_partition,
    with_hour_partition,
    repartition_by_hour,
)
from shoptide.sinks.table import build_partition_filter
from shoptide.sources.logs import BEHAVIOR
from shoptide.sources.streams import Source
from shoptide.sources.tables import filter_valid_events
from shoptide.storage import cached
from shoptide.streaming.run import UNBOUNDED_WATERMARK_DELAY, Run
from shoptide.streaming.watermarks import Watermarked


def page_views(
    source: Source, run: Run, *, size: int = HOUR, disorder: int = 0
) -> None:
    """Count page views per window from the behaviour log, emitting each count once when its window closes.

    Outputs ``counts`` and ``rejected``.
    """
    views = Watermarked(
        run, run.read_log(source, BEHAVIOR), is_view(), period_end_s(size), disorder
    )
    counts = views.rows.groupBy(_tumbling_window(size)).agg(count("*").alias("cnt"))
    views.append(traffic.label_counts(_with_window_end(counts), "pv"), "counts")


def unique_visitors(
    source: Source, run: Run, *, size: int = HOUR, disorder: int = 0
) -> None:
    """Count unique visitors per window from the behaviour log, emitting each exact count once when its window closes.

    Outputs ``counts`` and ``rejected``.
    """
    views = Watermarked(
        run,
        run.read_log(source, BEHAVIOR),
        traffic.is_visit(),
        period_end_s(size),
        disorder,
    )
    # Unlike dropDuplicates, groupBy pre-aggregates a crawler's views before the shuffle.
    visitors = views.rows.groupBy(_tumbling_window(size), "user_id").count()
    counts = visitors.groupBy("window").agg(count("*").alias("cnt"))
    views.append(traffic.label_counts(_with_window_end(counts), "uv"), "counts")


def bitmap_visitors(
    source: Source,
    run: Run,
    *,
    size: int = HOUR,
    bits: int = Bitmap.bits,
    multiplier: int = Bitmap.multiplier
) -> None:
    """Incrementally count visitors per window from the behaviour log, as the number of set bits in a bitmap.

    Outputs ``counts``, ``bitmaps`` and ``rejected``. The bitmaps are persisted, so late views are never dropped
    and reprocessing a view is idempotent.
    """
    bitmaps = run.table("bitmaps")
    counts = run.table("counts")

    def merge_bitmaps(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return union_bitmaps(
            existing.unionByName(updates), ["window_end", HOUR_PARTITION]
        )

    def process_batch(events: DataFrame, _: int) -> None:
        words = with_hour_partition(
            traffic.build_visitor_bitmaps(events, size, Bitmap(bits, multiplier))
        )
        with cached(
            words.repartitionByRange(
                get_shuffle_partitions(run.spark), "window_end", "word_no"
            )
        ) as words:
            hour_filter = build_partition_filter(words, HOUR_PARTITION)
            bitmaps.merge(words, merge_bitmaps, HOUR_PARTITION)
        counts.upsert(
            with_day_partition(
                traffic.count_bitmap_visitors(bitmaps.read().where(hour_filter))
            ),
            ["window_end"],
            DAY_PARTITION,
        )

    run.for_each_batch(
        traffic.filter_visits(run.read_log(source, BEHAVIOR)).select(
            "user_id", "behavior", "epoch_s"
        ),
        process_batch,
    )
    run.execute()


def estimated_visitors(
    source: Source,
    run: Run,
    *,
    size: int = HOUR,
    disorder: int = UNBOUNDED_WATERMARK_DELAY
) -> None:
    """Upsert exact page view counts and estimated unique visitors per window from behaviour events.

    Outputs ``estimates``. Each window uses at most 16 KiB of state, regardless of the number of users.
    """
    views = Watermarked(
        run,
        filter_valid_events(run.read(source)),
        traffic.is_visit(),
        period_end_s(size),
        disorder,
        flush=False,
    )
    estimates = views.rows.groupBy(_tumbling_window(size)).agg(
        count("*").alias("pv"),
        hll_sketch_estimate(traffic.visitor_sketch()).alias("uv_estimate"),
    )
    table = run.table("estimates")
    views.publish(
        with_day_partition(_with_window_end(estimates)),
        lambda updates, _: table.upsert(updates, ["window_end"], DAY_PARTITION),
        "update",
    )


def category_counts(
    source: Source,
    run: Run,
    *,
    size: int = HOUR,
    disorder: int = UNBOUNDED_WATERMARK_DELAY
) -> None:
    """Upsert event counts per window, category and behaviour from behaviour events.

    Outputs ``counts``. Only the hourly partitions that changed are rewritten.
    """
    keys = ["category_id", "behavior"]
    events = Watermarked(
        run,
        filter_valid_events(run.read(source)),
        lit(True),
        period_end_s(size),
        disorder,
        flush=False,
    )
    counts = _with_window_end(
        events.rows.groupBy(_tumbling_window(size), *keys).agg(count("*").alias("cnt"))
    )

    def upsert_counts(updates: DataFrame, _: int) -> None:
        run.table("counts").upsert(
            repartition_by_hour(updates), ["window_end", *keys], HOUR_PARTITION
        )

    events.publish(counts, upsert_counts, "update")


def _tumbling_window(size: int) -> Column:
    return Windows(size, size).of("ts")


def _with_window_end(counts: DataFrame) -> DataFrame:
    return counts.select(col("window.end").alias("window_end"), "*").drop("window")
