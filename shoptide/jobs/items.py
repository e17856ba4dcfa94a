"""Streaming jobs that rank the most viewed items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, when

from shoptide.analytics.items import (
    RANKING_COLUMNS,
    TOP_ITEMS,
    format_ranking_reports,
    build_view_counts_sql,
)
from shoptide.functions.clock import MAX_EPOCH_S, SLIDING_HOUR, Windows, shop_day
from shoptide.functions.predicates import is_view, all_not_null
from shoptide.jobs.ingest import append_deduplicated_messages
from shoptide.operators.ranking import diff_rankings, top_n, top_n_of_runs
from shoptide.operators.windows import count_spans
from shoptide.sinks.layout import DAY_PARTITION, with_day_partition
from shoptide.sources import topics
from shoptide.sources.logs import BEHAVIOR
from shoptide.sources.streams import Source
from shoptide.storage import cached
from shoptide.streaming.incremental import emit_closed_window_runs, deduplicate_messages
from shoptide.streaming.run import Run
from shoptide.streaming.steps import Step, run_in_steps
from shoptide.streaming.watermarks import Watermarked


def hot_items(
    source: Source,
    run: Run,
    *,
    top: int = TOP_ITEMS,
    windows: Windows = SLIDING_HOUR,
    disorder: int = 0,
) -> None:
    """Consume a topic of behaviour lines and publish each window's most viewed items when it closes.

    Writes ``ranking``, ``reports`` (the ranking as text), ``late`` (views that arrived after all their windows closed)
    and ``rejected`` (the partition and offset of each invalid message). Redelivered messages are counted only once.
    """
    validated = BEHAVIOR.check(topics.decode(run.read(source)))
    reason = (
        when(col("status") == "ok", col("reason"))
        .otherwise(col("status"))
        .alias("reason")
    )
    rejected = validated.where(col("reason").isNotNull()).select(
        *topics.POSITION_COLUMNS, "appended_at", "line", reason
    )
    append_deduplicated_messages(run, rejected, "rejected")

    def process_step(step: Step) -> None:
        views = deduplicate_messages(step, step.arrived)[0].where(
            all_not_null("item_id")
        )
        if step.since:
            step.emit("late", views.where(windows.last_end_s() <= step.since))
        runs = emit_closed_window_runs(
            step, count_spans(views, ["item_id"], windows), ["item_id"], windows
        )
        ranking = step.emit(
            "ranking",
            top_n_of_runs(runs, windows, "item_id", top).select(*RANKING_COLUMNS),
        )
        step.emit("reports", format_ranking_reports(ranking))

    # Include every message to avoid gaps in the offset ranges. Late events are detected after deduplication.
    is_valid = ~all_not_null("reason")
    item_id = when(is_valid & is_view(), col("item_id"))
    event_time = when(is_valid, col("epoch_s"))
    messages = validated.select(
        *topics.POSITION_COLUMNS, item_id.alias("item_id"), event_time.alias("epoch_s")
    )
    run_in_steps(run, [messages], process_step, disorder, due=lit(MAX_EPOCH_S))


def hot_items_changelog(
    source: Source,
    run: Run,
    *,
    top: int = TOP_ITEMS,
    windows: Windows = SLIDING_HOUR,
    disorder: int = 0,
    view: str = "behavior_stream",
) -> None:
    """Incrementally rank the most viewed items per window, including open windows, using SQL over the behaviour log.

    The stream is registered as the temporary view named by ``view``. Writes add and retract rows to ``changelog``,
    to be applied in order of ``batch_id`` and then ``is_add``, and the resulting snapshot to ``ranking``.
    Lines that arrive after all their windows have closed go to ``late``, and malformed lines go to ``rejected``.
    """
    events = Watermarked(
        run,
        run.read_log(source, BEHAVIOR),
        lit(True),
        windows.last_end_s(),
        disorder,
        flush=False,
    )
    events.rows.select("item_id", "behavior", "ts").createOrReplaceTempView(view)
    changelog = run.table("changelog")
    ranking = run.table("ranking")

    def write_batch(updated_counts: DataFrame, batch_id: int) -> None:
        with cached(
            top_n(updated_counts, ["window_end"], "item_id", top).select(
                *RANKING_COLUMNS
            )
        ) as candidates:
            min_end_s = lit(
                candidates.agg(F.min(unix_seconds("window_end"))).first()[0]
            ).cast("bigint")
            is_recent = (col(DAY_PARTITION) >= shop_day(min_end_s - 1)) & (
                unix_seconds("window_end") >= min_end_s
            )
            published = (
                ranking.read().where(is_recent)
                if ranking.exists()
                else candidates.limit(0)
            )
            recent_ranking = published.select(*RANKING_COLUMNS)
            # Write the changelog first and derive the ranking from it, so both stay consistent if the batch is replayed.
            changes = changelog.append_batch(
                _compute_ranking_changes(recent_ranking, candidates, top), batch_id
            )
        ranking.upsert(
            with_day_partition(changes.where("is_add").drop("is_add")),
            ["window_end", "rn"],
            DAY_PARTITION,
        )

    events.publish(
        run.spark.sql(build_view_counts_sql(view, windows)), write_batch, "update"
    )


def _compute_ranking_changes(
    published: DataFrame, candidates: DataFrame, top: int
) -> DataFrame:
    """Return the add and retract rows that bring the published ranking up to date.

    Counts never decrease, so every item in the new top N is in either the previous top N or the top N updated items.
    """
    counts = (
        published.unionByName(candidates)
        .groupBy("window_end", "item_id")
        .agg(F.max("cnt").alias("cnt"))
    )
    current = top_n(counts, ["window_end"], "item_id", top)
    return diff_rankings(
        published.withColumn("is_add", lit(False)).unionByName(
            current.withColumn("is_add", lit(True))
        )
    )
