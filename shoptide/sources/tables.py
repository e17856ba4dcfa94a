"""Schemas and readers for the shop's tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from shoptide.functions.clock import MAX_EPOCH_S

# ``seq`` is the arrival order within a table. It is unique and may have gaps.
SCHEMAS = {
    "behavior_events": "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint",
    "access_events": "seq bigint, ip string, user_id string, epoch_ms bigint, http_method string, url string",
    "ad_click_events": "seq bigint, user_id bigint, ad_id bigint, province string, city string, epoch_s bigint",
    "marketing_events": "user_id bigint, behavior string, channel string, epoch_ms bigint",
    "login_events": "seq bigint, user_id bigint, ip string, login_state string, epoch_s bigint",
    "order_events": "seq bigint, order_id bigint, event_type string, tx_id string, epoch_s bigint",
    "receipt_events": "seq bigint, tx_id string, pay_channel string, epoch_s bigint",
    "log_lines": "seq bigint, feed string, line string",
    "behavior_messages": "msg_offset bigint, partition_no int, payload binary, appended_at timestamp",
    "fraud_reviews": "user_id bigint, is_fraud boolean",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an event table, keeping only rows with a valid event time."""
    return filter_valid_events(read_table(spark, data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read one feed's ``seq`` and ``line`` from the ``log_lines`` table."""
    return filter_feed_lines(read_table(spark, data_dir, "log_lines"), feed)


def filter_feed_lines(log_lines: DataFrame, feed: str) -> DataFrame:
    return log_lines.where(col("feed") == feed).select("seq", "line")


def has_valid_time(events: DataFrame) -> Column:
    """Return a predicate that checks the event time is present and in range. It never evaluates to null."""
    time_col, max_time = (
        ("epoch_ms", MAX_EPOCH_S * 1000)
        if "epoch_ms" in events.columns
        else ("epoch_s", MAX_EPOCH_S)
    )
    return col(time_col).isNotNull() & col(time_col).between(0, max_time)


def epoch_ms(events: DataFrame) -> Column:
    """Return a valid event's time in epoch milliseconds, converting from seconds if needed."""
    return col("epoch_ms") if "epoch_ms" in events.columns else col("epoch_s") * 1000


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a valid event time, deriving ``epoch_s`` from ``epoch_ms`` if the column is missing."""
    valid_df = events.where(has_valid_time(events))
    return (
        valid_df
        if "epoch_s" in events.columns
        else valid_df.withColumn("epoch_s", floor(col("epoch_ms") / 1000))
    )
