"""Shared helpers for named queries: scratch output paths, table-backed streaming sources and SQL fragments."""

from pyspark.sql import SparkSession

from shoptide.sources.streams import Source, feed_stream, table_stream
from shoptide.sources.tables import table_path
from shoptide.storage import create_scratch_dir
from shoptide.streaming.run import Mode, Run


def new_output_path(spark: SparkSession, label: str) -> str:
    return create_scratch_dir(spark, label).path


def create_backlog_run(spark: SparkSession, label: str) -> Run:
    return Run(spark, new_output_path(spark, label), Mode.BACKLOG)


def table_source(data_dir: str, table_name: str) -> Source:
    return table_stream(table_path(data_dir, table_name), table_name)


def feed_source(data_dir: str, feed: str) -> Source:
    return feed_stream(table_path(data_dir, "log_lines"), feed)


def timestamp_sql(epoch_s: str) -> str:
    return f"make_timestamp(({epoch_s})::BIGINT * 1000000)"


def shop_day_sql(epoch_s: str = "epoch_s") -> str:
    return f"(DATE '1970-01-01' + (({epoch_s} + 28800) // 86400)::INT)"


def explode_windows_sql(relation: str, size: int = 3600, slide: int = 300) -> str:
    """Return SQL that emits each row once per sliding window containing it, with the window end as ``end_s``."""
    return f"(SELECT *, (epoch_s // {slide} + unnest(range(1, {size // slide + 1}))) * {slide} AS end_s FROM {relation})"


def _valid_epoch_s_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE epoch_s BETWEEN 0 AND 4000000000)"


def _valid_epoch_ms_sql(table: str) -> str:
    return f"(SELECT *, epoch_ms // 1000 AS epoch_s FROM {table} WHERE epoch_ms BETWEEN 0 AND 4000000000000)"


WINDOW_END = f"{timestamp_sql('end_s')} AS window_end"
HOUR_END = f"{timestamp_sql('(epoch_s // 3600 + 1) * 3600')} AS window_end"

BEHAVIOR_EVENTS = _valid_epoch_s_sql("behavior_events")
AD_CLICK_EVENTS = _valid_epoch_s_sql("ad_click_events")
LOGIN_EVENTS = _valid_epoch_s_sql("login_events")
ORDER_EVENTS = _valid_epoch_s_sql("order_events")
RECEIPT_EVENTS = _valid_epoch_s_sql("receipt_events")
ACCESS_EVENTS = _valid_epoch_ms_sql("access_events")
MARKETING_EVENTS = _valid_epoch_ms_sql("marketing_events")

VIEWS = f"(SELECT * FROM {BEHAVIOR_EVENTS} WHERE behavior = 'pv')"
