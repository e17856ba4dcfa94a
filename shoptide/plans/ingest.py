"""Queries that load, validate and forward raw logs and messages."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs import ingest, monitoring
from shoptide.plans.common import (
    BEHAVIOR_EVENTS,
    WINDOW_END,
    create_backlog_run,
    timestamp_sql,
    new_output_path,
)
from shoptide.sinks.layout import DAY_PARTITION
from shoptide.sinks.table import Table
from shoptide.sources.streams import topic_stream
from shoptide.sources.tables import read_events, read_feed, read_table, table_path
from shoptide.sources.topics import CONSUMER_GROUP


def parse_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw behaviour log into a typed table."""
    return _load_feed(spark, data_dir, "behavior")


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw web server log into a typed table."""
    return _load_feed(spark, data_dir, "access")


def parse_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw ad click log into a typed table."""
    return _load_feed(spark, data_dir, "ad_click")


def parse_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw login log into a typed table."""
    return _load_feed(spark, data_dir, "login")


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw order log into a typed table."""
    return _load_feed(spark, data_dir, "order")


def parse_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw receipt log into a typed table."""
    return _load_feed(spark, data_dir, "receipt")


def _load_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return ingest.load_log(
        read_feed(spark, data_dir, feed),
        new_output_path(spark, f"{feed}-log"),
        feed=feed,
    )


def _number(index: int, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match(f[{index}], '[+-]?[0-9]+') THEN try_cast(f[{index}] AS {data_type}) END"


def _validated_lines_sql(
    lines: str, n_fields: int, fields: str, extra_checks: str, separator: str = ","
) -> str:
    return f"""(
        SELECT * EXCLUDE (f), CASE WHEN len(f) < {n_fields} THEN 'too_few_fields'
                                   WHEN (epoch_s BETWEEN 0 AND 4000000000) IS NOT TRUE THEN 'bad_time'
                                   {extra_checks} END AS reason
        FROM (SELECT *, {fields} FROM (SELECT *, string_split(line, '{separator}') AS f FROM {lines})))"""


def _validated_behavior_sql(lines: str) -> str:
    fields = f"""{_number(1)} AS user_id, {_number(2)} AS item_id, {_number(3, "INT")} AS category_id,
                 f[4] AS behavior, {_number(5)} AS epoch_s"""
    return _validated_lines_sql(
        lines,
        5,
        fields,
        "WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL THEN 'bad_id'",
    )


def _feed_lines_sql(name: str) -> str:
    return f"(SELECT * FROM log_lines WHERE feed = '{name}')"


_CHECKED = {
    "behavior": _validated_behavior_sql(_feed_lines_sql("behavior")),
    "access": _validated_lines_sql(
        _feed_lines_sql("access"),
        7,
        """f[1] AS ip, f[2] AS user_id,
           CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}(:[0-9]{2}){3}')
                THEN epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT END AS epoch_s,
           f[6] AS http_method, f[7] AS url""",
        "WHEN url = '' THEN 'empty_url'",
        separator=" ",
    ),
    "ad_click": _validated_lines_sql(
        _feed_lines_sql("ad_click"),
        5,
        f"{_number(1)} AS user_id, {_number(2)} AS ad_id, f[3] AS province, f[4] AS city, {_number(5)} AS epoch_s",
        "WHEN user_id IS NULL OR ad_id IS NULL THEN 'bad_id'",
    ),
    "login": _validated_lines_sql(
        _feed_lines_sql("login"),
        4,
        f"{_number(1)} AS user_id, f[2] AS ip, f[3] AS login_state, {_number(4)} AS epoch_s",
        "WHEN user_id IS NULL THEN 'bad_id'",
    ),
    "order": _validated_lines_sql(
        _feed_lines_sql("order"),
        4,
        f"{_number(1)} AS order_id, f[2] AS event_type, f[3] AS tx_id, {_number(4)} AS epoch_s",
        "WHEN order_id IS NULL THEN 'bad_id'",
    ),
    "receipt": _validated_lines_sql(
        _feed_lines_sql("receipt"),
        3,
        f"f[1] AS tx_id, f[2] AS pay_channel, {_number(3)} AS epoch_s",
        "",
    ),
}


def log_records_sql(feed: str) -> str:
    """Return SQL that selects the parsed records from a feed's valid lines."""
    return f"(SELECT * EXCLUDE (feed, line, reason) FROM {_CHECKED[feed]} WHERE reason IS NULL)"


PARSE_BEHAVIOR_SQL = (
    f"SELECT *, {timestamp_sql('epoch_s')} AS ts FROM {log_records_sql('behavior')}"
)
PARSE_AD_CLICKS_SQL = (
    f"SELECT *, {timestamp_sql('epoch_s')} AS ts FROM {log_records_sql('ad_click')}"
)
PARSE_LOGINS_SQL = (
    f"SELECT *, {timestamp_sql('epoch_s')} AS ts FROM {log_records_sql('login')}"
)
PARSE_ORDERS_SQL = (
    f"SELECT *, {timestamp_sql('epoch_s')} AS ts FROM {log_records_sql('order')}"
)
PARSE_RECEIPTS_SQL = (
    f"SELECT *, {timestamp_sql('epoch_s')} AS ts FROM {log_records_sql('receipt')}"
)
PARSE_ACCESS_LOG_SQL = f"""
    SELECT seq, ip, user_id, epoch_s * 1000 AS epoch_ms, http_method, url, {timestamp_sql("epoch_s")} AS ts
    FROM {log_records_sql("access")}
"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed raw log line with its rejection reason."""
    return ingest.audit_logs(
        read_table(spark, data_dir, "log_lines"), new_output_path(spark, "log-audit")
    )


REJECTED_LINES_SQL = " UNION ALL ".join(
    [
        f"SELECT seq, feed, line, 'unknown_feed' AS reason FROM log_lines WHERE feed NOT IN {tuple(_CHECKED)}",
        *(
            f"SELECT seq, feed, line, reason FROM {lines} WHERE reason NOTNULL"
            for lines in _CHECKED.values()
        ),
    ]
)


def behavior_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly landed behaviour lines into the stored history, deduplicating events."""
    output_path = new_output_path(spark, "behavior-history")
    ingest.store_history(read_events(spark, data_dir, "behavior_events"), output_path)
    return ingest.merge_behavior(read_feed(spark, data_dir, "behavior"), output_path)


BEHAVIOR_MERGE_SQL = f"""
    SELECT * FROM (SELECT 'history' AS origin, * FROM {BEHAVIOR_EVENTS}
                   UNION ALL SELECT 'new', * FROM {log_records_sql("behavior")})
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id, category_id, behavior, epoch_s ORDER BY origin, seq) = 1
"""


def behavior_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the behaviour log to an outbox as messages with null keys, and read them back."""
    outbox_path = new_output_path(spark, "outbox")
    ingest.publish_lines(read_feed(spark, data_dir, "behavior"), outbox_path)
    messages = Table(spark, outbox_path).read()
    return messages.selectExpr(
        "seq",
        "topic",
        "string(key) AS msg_key",
        "string(value) AS payload",
        "length(value) AS payload_bytes",
    )


BEHAVIOR_PUBLISH_JOB_SQL = """
    SELECT seq, 'hotitems' AS topic, NULL::VARCHAR AS msg_key, line AS payload, strlen(line)::INT AS payload_bytes
    FROM log_lines WHERE feed = 'behavior'
"""


def topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the behaviour topic as text lines, deduplicated by partition and offset."""
    run = create_backlog_run(spark, "topic-archive")
    ingest.archive_topic(topic_stream(table_path(data_dir, "behavior_messages")), run)
    return run.table("archive").read().drop(DAY_PARTITION, "appended_s")


TOPIC_LINES_SQL = """
    SELECT partition_no, msg_offset, make_timestamp(epoch_us(appended_at)) AS appended_at,
           CASE WHEN payload IS NULL THEN 'missing' WHEN line IS NULL THEN 'undecodable' ELSE 'ok' END AS status, line
    FROM (SELECT DISTINCT *, try(decode(payload)) AS line FROM behavior_messages)
"""

MESSAGE_RECORDS = f"(SELECT * FROM {_validated_behavior_sql(f'({TOPIC_LINES_SQL})')} WHERE reason IS NULL)"


def consumer_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the behaviour topic and report group progress, redeliveries and offset gaps per partition and hour."""
    run = create_backlog_run(spark, "consumer-progress")
    source = topic_stream(
        table_path(data_dir, "behavior_messages"),
        properties={"group.id": CONSUMER_GROUP},
    )
    monitoring.consumer_progress(source, run)
    return run.table("progress").read()


CONSUMER_PROGRESS_JOB_SQL = f"""
    WITH messages AS (
        SELECT partition_no, msg_offset, (floor(epoch_us(appended_at) / 3600e6) + 1) * 3600 AS end_s,
               count(*) - 1 AS repeats, msg_offset - 1 > lag(msg_offset) OVER rising AS is_gap
        FROM behavior_messages GROUP BY partition_no, msg_offset, appended_at
        WINDOW rising AS (PARTITION BY partition_no ORDER BY msg_offset)
    )
    SELECT '{CONSUMER_GROUP}' AS group_id, partition_no, {WINDOW_END}, count(*) AS messages,
           sum(repeats)::BIGINT AS redeliveries,
           max(max(msg_offset)) OVER (PARTITION BY partition_no ORDER BY end_s) AS reached_offset,
           count(*) FILTER (is_gap) AS gaps
    FROM messages GROUP BY partition_no, end_s
"""
