"""Jobs that ingest raw logs and messages into tables, and publish them downstream.

Lines are deduplicated on both ``seq`` and content, so a reused sequence number causes no data loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    struct,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from shoptide.functions.clock import shop_day
from shoptide.sinks.layout import DAY_PARTITION
from shoptide.sinks.table import BATCH_ID_COLUMN, Table
from shoptide.sources import topics
from shoptide.sources.logs import BEHAVIOR, FORMATS, access_format, validate_mixed_feeds
from shoptide.sources.streams import Source, feed_stream
from shoptide.sources.tables import SCHEMAS
from shoptide.sources.text import number_lines
from shoptide.storage import Scratch, materialize
from shoptide.streaming.run import Run

# Number of low bits of ``seq`` that hold the line number within a micro-batch. The high bits hold the batch ID.
_LINE_BITS = 40

_EVENT_DEDUP_KEYS = ("user_id", "item_id", "category_id", "behavior", "epoch_s")


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a line that does not match the log format."""


def land_lines(source: Source, run: Run, *, feed: str) -> None:
    """Ingest lines from a socket or text files, numbered in arrival order, for downstream jobs to stream.

    Writes ``<feed>-lines``. Files within a micro-batch are processed in file name order.
    """
    land_as_source(source, run, feed)
    run.execute()


def land_as_source(raw_source: Source, run: Run, feed: str) -> Source:
    """Write raw text to a landing table within a job's run, and return the numbered lines as the job's source."""
    table = run.table(f"{feed}-lines")
    table.create(
        StructType.fromDDL(f"{SCHEMAS['log_lines']}, {BATCH_ID_COLUMN} bigint")
    )

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        scratch = Scratch(run.checkpoint, "numbering")
        seq = (col("line_no") + (batch_id << _LINE_BITS)).alias("seq")
        table.append_batch(
            number_lines(lines, [], scratch).select(
                seq, lit(feed).alias("feed"), "line"
            ),
            batch_id,
        )
        scratch.discard()

    run.upstream(run.read(raw_source), write_batch, f"{feed}-lines")
    # Only the landing query is rate-limited. Files within a landed batch are unordered, so they are read together.
    return lambda _: feed_stream(table.path, feed)(run.spark.readStream)


def load_log(
    lines: DataFrame,
    output: str,
    *,
    feed: str,
    strict: bool = False,
    time_zone: str = "UTC",
) -> DataFrame:
    """Load a raw log into a typed table partitioned by day, and return that table.

    Writes ``records`` and ``rejected``. Previously loaded lines are skipped, so overlapping loads are safe.
    In strict mode, nothing is written if any line is malformed.
    ``time_zone`` is the time zone of the access log's timestamps.
    """
    log_format = access_format(time_zone) if feed == "access" else FORMATS[feed]
    rejected = log_format.rejected(lines)
    if strict and (malformed_row := rejected.first()):
        raise MalformedLineError(
            f"line {malformed_row.seq} of the {feed} log: {malformed_row.reason}"
        )
    quarantine = Table(lines.sparkSession, f"{output}/rejected")
    quarantine.insert_missing(
        rejected.withColumn("feed", lit(feed)), ["seq", "line"], "feed", rising="seq"
    )

    records = log_format.accepted(lines).select(
        "*", timestamp_seconds("epoch_s").alias("ts"), shop_day()
    )
    if feed == "access":
        records = records.withColumn("epoch_s", unix_millis("ts")).withColumnRenamed(
            "epoch_s", "epoch_ms"
        )
    table = Table(lines.sparkSession, f"{output}/records")
    table.insert_missing(records, records.columns, DAY_PARTITION, rising="seq")
    return table.read().drop(DAY_PARTITION)


def audit_logs(log_lines: DataFrame, output: str) -> DataFrame:
    """Validate the lines of all feeds, and return the malformed lines with their rejection reasons.

    Writes ``rejected``, partitioned by feed, and ``totals`` with accepted and rejected line counts per feed.
    """
    # Accepted lines aggregate to one row per feed, so a single scan produces both outputs.
    malformed_line = when(
        col("reason").isNotNull(), struct("seq", "line", "reason")
    ).alias("bad")
    line_counts = materialize(
        validate_mixed_feeds(log_lines).groupBy("feed", malformed_line).count(),
        "log-audit",
    )
    totals = line_counts.groupBy("feed").agg(
        F.sum(when(col("bad").isNull(), col("count")).otherwise(0)).alias("accepted"),
        count("bad").alias("rejected"),
    )
    rejected = line_counts.where(col("bad").isNotNull()).select(
        "bad.seq", "feed", "bad.line", "bad.reason"
    )

    # Unknown feed names are arbitrary strings, which are unsafe as partition directory names.
    partition_value = when(col("feed").isin(*FORMATS), col("feed")).otherwise("unknown")
    Table(log_lines.sparkSession, f"{output}/totals").replace(
        totals.withColumn("log", partition_value), "log"
    )
    quarantine = Table(log_lines.sparkSession, f"{output}/rejected")
    quarantine.insert_missing(
        rejected.withColumn("log", partition_value),
        ["seq", "line"],
        "log",
        rising="seq",
    )
    return quarantine.read().drop("log")


def store_history(events: DataFrame, output: str) -> None:
    """Backfill the ``events`` table, partitioned by day, with deduplicated historical behaviour events."""
    _append_events(events, output, "history")


def merge_behavior(lines: DataFrame, output: str) -> DataFrame:
    """Insert events from newly landed behaviour lines, skipping duplicates, and return the table.

    Writes ``events`` and ``rejected``. Only the affected day partitions are read, and nothing is rewritten.
    """
    quarantine = Table(lines.sparkSession, f"{output}/rejected")
    quarantine.insert_missing(
        BEHAVIOR.rejected(lines), ["seq", "line"], "reason", rising="seq"
    )
    return (
        _append_events(BEHAVIOR.accepted(lines), output, "new")
        .read()
        .drop(DAY_PARTITION)
    )


def _append_events(events: DataFrame, output: str, origin: str) -> Table:
    deduplicated = events.groupBy(*_EVENT_DEDUP_KEYS).agg(F.min("seq").alias("seq"))
    records = deduplicated.select(
        lit(origin).alias("origin"), "seq", *_EVENT_DEDUP_KEYS, shop_day()
    )
    table = Table(events.sparkSession, f"{output}/events")
    table.insert_missing(
        records, _EVENT_DEDUP_KEYS, DAY_PARTITION, rising="epoch_s", scattered=True
    )
    return table


def publish_lines(
    lines: DataFrame, output: str, *, topic: str = topics.BEHAVIOR_TOPIC
) -> None:
    """Publish each line as a message without a key.

    ``output`` is either ``kafka://host:port,...``, with at-least-once delivery, or an outbox directory,
    where writes are idempotent.
    """
    messages = topics.encode(lines, topic)
    if output.startswith("kafka://"):
        messages.write.format("kafka").option(
            "kafka.bootstrap.servers", output.removeprefix("kafka://")
        ).save()
    else:
        Table(lines.sparkSession, output).insert_missing(
            messages, ["seq", "value"], "topic", rising="seq"
        )


def archive_topic(source: Source, run: Run) -> None:
    """Archive a topic's messages as text lines, deduplicated by partition and offset.

    Writes ``archive``, partitioned by the date of the broker's append timestamp.
    """
    append_deduplicated_messages(run, topics.decode(run.read(source)), "archive")
    run.execute()


def append_deduplicated_messages(
    run: Run, messages: DataFrame, table_name: str
) -> None:
    """Append a stream of messages to a table, dropping redelivered duplicates.

    Offsets are checked against the target table, so there is no streaming state to grow or expire.
    """
    table = run.table(table_name)

    def write_batch(batch: DataFrame, _: int) -> None:
        deduplicated = batch.distinct().withColumn(
            "appended_s", unix_seconds("appended_at")
        )
        records = deduplicated.select("*", shop_day("appended_s"))
        table.insert_missing(
            records,
            topics.POSITION_COLUMNS,
            DAY_PARTITION,
            rising="appended_s",
            scattered=True,
        )

    run.for_each_batch(messages, write_batch, name=table_name)
