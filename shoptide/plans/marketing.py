"""Queries for app marketing metrics."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import marketing
from shoptide.jobs import marketing as live
from shoptide.plans.common import (
    MARKETING_EVENTS,
    WINDOW_END,
    create_backlog_run,
    explode_windows_sql,
    table_source,
)
from shoptide.sinks.table import BATCH_ID_COLUMN
from shoptide.sources.tables import read_events

PROMOTIONS = (
    f"(SELECT * FROM {MARKETING_EVENTS} WHERE behavior IS DISTINCT FROM 'UNINSTALL')"
)


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promotion events per channel and behaviour over one-hour windows sliding every five seconds."""
    return marketing.count_promotions_by_channel(
        read_events(spark, data_dir, "marketing_events")
    )


def marketing_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream promotion events and publish each closed window's counts per channel and behaviour."""
    run = create_backlog_run(spark, "marketing-by-channel")
    live.counts_by_channel(table_source(data_dir, "marketing_events"), run)
    return run.table("counts").read().drop(BATCH_ID_COLUMN)


MARKETING_BY_CHANNEL_SQL = MARKETING_BY_CHANNEL_JOB_SQL = f"""
    SELECT channel, behavior, {WINDOW_END}, count(*) AS cnt FROM {explode_windows_sql(PROMOTIONS, 3600, 5)} GROUP BY ALL
"""


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all promotion events over one-hour windows sliding every five seconds."""
    return marketing.count_total_promotions(
        read_events(spark, data_dir, "marketing_events")
    )


def marketing_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream promotion events and publish each closed window's total."""
    run = create_backlog_run(spark, "marketing-total")
    live.total_counts(table_source(data_dir, "marketing_events"), run)
    return run.table("counts").read().drop(BATCH_ID_COLUMN)


MARKETING_TOTAL_SQL = MARKETING_TOTAL_JOB_SQL = f"""
    SELECT 'total' AS channel, 'total' AS behavior, {WINDOW_END}, count(*) AS cnt
    FROM {explode_windows_sql(PROMOTIONS, 3600, 5)} GROUP BY end_s
"""


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per channel at each funnel stage: click, download, install and uninstall."""
    return marketing.build_channel_funnel(
        read_events(spark, data_dir, "marketing_events")
    )


CHANNEL_FUNNEL_SQL = f"""
    WITH stages AS (SELECT *, list_position(['CLICK', 'DOWNLOAD', 'INSTALL', 'UNINSTALL'], behavior) AS stage
                    FROM {MARKETING_EVENTS} WHERE user_id NOTNULL),
         paths AS (SELECT channel, string_agg(stage::VARCHAR, '' ORDER BY epoch_ms, stage) AS path
                   FROM stages GROUP BY channel, user_id)
    SELECT channel, count(*) AS clicked, count(*) FILTER (path LIKE '%1%2%') AS downloaded,
           count(*) FILTER (path LIKE '%1%2%3%') AS installed, count(*) FILTER (path LIKE '%1%2%3%4%') AS uninstalled,
           installed / clicked AS install_rate
    FROM paths WHERE path LIKE '%1%' GROUP BY channel
"""
