"""Input monitoring jobs: topic consumer progress and event timestamp validation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    shiftright,
    size,
    sort_array,
    unix_seconds,
    when,
    zeroifnull,
)

from shoptide.functions.clock import DAY, HOUR, period_end
from shoptide.functions.predicates import all_not_null
from shoptide.operators.matching import last_arrivals
from shoptide.operators.timeline import ARRIVAL_ORDER, Timeline, max_of
from shoptide.sources import topics
from shoptide.sources.logs import validate_mixed_feeds
from shoptide.sources.streams import Source
from shoptide.streaming.incremental import deduplicate_messages
from shoptide.streaming.run import UNBOUNDED_WATERMARK_DELAY, Run
from shoptide.streaming.steps import Step, run_in_steps

# A record's event time is compared with the median of this many preceding records.
_REFERENCE_RECORDS_PER_FEED = 9


def consumer_progress(
    source: Source, run: Run, *, group_id: str = topics.CONSUMER_GROUP
) -> None:
    """Consume a topic and track the consumer group's progress per partition and hour of append time.

    Outputs ``progress``, partitioned by group, with ``messages``, ``redeliveries``, ``reached_offset`` and
    ``gaps`` (messages whose preceding offset has not arrived). Each group has its own checkpoint.
    """
    keys = ["partition_no", "window_end"]
    count_columns = ["messages", "deliveries"]

    def to_count_rows(messages: DataFrame, count_column: str) -> DataFrame:
        indicators = [
            lit(name == count_column).cast("bigint").alias(name)
            for name in count_columns
        ]
        return messages.select(*keys, "msg_offset", *indicators)

    def process_step(step: Step) -> None:
        new_messages, ranges = deduplicate_messages(step, step.arrived, "window_end")
        hourly_counts = step.with_held(
            "hours",
            to_count_rows(new_messages, "messages").union(
                to_count_rows(step.arrived, "deliveries")
            ),
        )
        agg_exprs = F.max("msg_offset").alias("msg_offset"), *(
            F.sum(name).alias(name) for name in count_columns
        )
        hourly_counts = step.cache(hourly_counts.groupBy(*keys).agg(*agg_exprs))
        step.hold("hours", hourly_counts)

        # Every contiguous offset range follows a gap, except the lowest range in its partition.
        partition_window = Window.partitionBy("partition_no")
        range_starts = ranges.join(
            ranges.selectExpr("partition_no", "try_add(high, 1) AS low"),
            ranges.columns[:2],
            "anti",
        )
        range_starts = range_starts.groupBy(*keys).agg(
            count("*").alias("starts"), F.min("low").alias("low")
        )
        is_lowest = col("low") == F.min("low").over(partition_window)
        progress = hourly_counts.join(range_starts, keys, "left").select(
            lit(group_id).alias("group_id"),
            *keys,
            "messages",
            (col("deliveries") - col("messages")).alias("redeliveries"),
            F.max("msg_offset")
            .over(partition_window.orderBy("window_end"))
            .alias("reached_offset"),
            zeroifnull(col("starts") - is_lowest.cast("int")).alias("gaps"),
        )
        run.table("progress").replace(progress, "group_id")

    group_run = run.of_group(group_id)
    messages = group_run.read(source).select(
        *topics.POSITION_COLUMNS, period_end(HOUR, unix_seconds("appended_at"))
    )
    _run_without_event_time(group_run, messages, process_step)


def guard_clocks(source: Source, run: Run, *, lead: int = DAY) -> None:
    """Quarantine raw lines from any feed with far-future timestamps before they can advance its event time.

    A record is ``ahead`` if it is more than ``lead`` seconds past the median of the previous nine in its feed.
    Outputs ``quarantine`` (those records), ``accepted`` (the rest), ``rejected`` and ``lags`` (totals per feed).
    ``lag_s`` is a record's lag behind previously accepted records, and ``unguarded_lag_s`` its lag behind all
    previous records. Streaming input must arrive in ``seq`` order.
    """
    validate_record_timestamps(parse_timestamped_records(source, run), run, lead)


def parse_timestamped_records(source: Source, run: Run) -> DataFrame:
    """Return the valid lines of all feeds with their event time as ``event_s``. Malformed lines go to ``rejected``."""
    run.keep_arrival_order()
    validated = validate_mixed_feeds(run.read(source))
    run.append(validated.where(all_not_null("reason")).drop("epoch_s"), "rejected")
    return validated.where(~all_not_null("reason")).select(
        "seq", "feed", "line", col("epoch_s").alias("event_s")
    )


def validate_record_timestamps(records: DataFrame, run: Run, lead: int = DAY) -> None:
    """Apply the ``guard_clocks`` check to a stream of ``seq``, ``feed`` and ``event_s``, keeping nine records per feed in state."""
    event_time = col("event_s")
    is_new = ~all_not_null("latest_s")
    median = get(sort_array("_earlier"), shiftright(size("_earlier") - 1, 1))
    # A record in state summarizes all earlier records by carrying their max event time and max accepted event time.
    latest_time = coalesce("latest_s", event_time)
    accepted_time = coalesce("accepted_s", when(~col("ahead"), event_time))

    def process_step(step: Step) -> None:
        new_records = step.arrived.withColumns(
            dict.fromkeys(["latest_s", "accepted_s"], lit(None).cast("bigint"))
        )
        validated = step.cache(
            Timeline.of(step.with_held("recent", new_records), ["feed"], ARRIVAL_ORDER)
            .previous("_earlier", event_time, _REFERENCE_RECORDS_PER_FEED)
            .adding(ahead=coalesce(event_time > median + lead, lit(False)))
            .before(_latest=max_of(latest_time), _accepted=max_of(accepted_time))
            .adding(
                is_new=is_new,
                latest_s=greatest("_latest", latest_time),
                accepted_s=greatest("_accepted", accepted_time),
            )
            .adding(
                lag_s=greatest("_accepted", event_time) - event_time,
                unguarded_lag_s=greatest("_latest", event_time) - event_time,
            )
            .rows.drop("_earlier")
        )
        step.hold(
            "recent",
            last_arrivals(validated, ["feed"], _REFERENCE_RECORDS_PER_FEED).select(
                *new_records.columns
            ),
        )
        results = validated.where("is_new").select(
            *records.columns, "ahead", "lag_s", "unguarded_lag_s"
        )
        step.emit("quarantine", results.where("ahead"))
        step.emit("accepted", results.where("NOT ahead"))
        _update_lag_totals(step, results)

    _run_without_event_time(run, records, process_step)


def _update_lag_totals(step: Step, results: DataFrame) -> None:
    conditions = {
        "records": "true",
        "ahead": "ahead",
        "lagging": "lag_s > 0",
        "lagging_unguarded": "unguarded_lag_s > 0",
    }
    indicators = results.select(
        "feed",
        *(
            expr(condition).cast("bigint").alias(name)
            for name, condition in conditions.items()
        ),
    )
    totals = step.cache(
        step.with_held("lags", indicators)
        .groupBy("feed")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )
    step.hold("lags", totals)
    step.run.table("lags").replace(totals, "feed")


def _run_without_event_time(
    run: Run, df: DataFrame, process_step: Callable[[Step], None]
) -> None:
    """Process the stream with a constant event time so that no row is ever late."""
    run_in_steps(
        run,
        [df.withColumn("epoch_s", lit(0))],
        process_step,
        UNBOUNDED_WATERMARK_DELAY,
        ends=False,
    )
