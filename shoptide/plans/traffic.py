"""Page view and unique visitor queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import traffic
from shoptide.jobs import traffic as live
from shoptide.jobs.reports import publish_reach
from shoptide.plans.common import (
    BEHAVIOR_EVENTS,
    HOUR_END,
    VIEWS,
    WINDOW_END,
    create_backlog_run,
    explode_windows_sql,
    timestamp_sql,
    new_output_path,
    feed_source,
    table_source,
)
from shoptide.plans.ingest import log_records_sql
from shoptide.sinks.layout import DAY_PARTITION, HOUR_PARTITION
from shoptide.sinks.table import BATCH_ID_COLUMN
from shoptide.sources.tables import read_events


def _read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, "behavior_events")


def _bitmap_slot_sql(bits: str = "29") -> str:
    char_codes = "[ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')]"
    return (
        f"list_reduce({char_codes}, lambda h, c: (h * 23 + c) % (1::BIGINT << {bits}))"
    )


def _hourly_counts_sql(label: str, count_expr: str, events: str) -> str:
    return f"""
        SELECT '{label}' AS label, {HOUR_END}, count({count_expr}) AS cnt
        FROM {events} WHERE behavior = 'pv' GROUP BY ALL HAVING cnt > 0"""


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour."""
    return traffic.page_views(_read_behavior(spark, data_dir))


def page_views_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour using a two-stage salted aggregation."""
    return traffic.count_page_views_salted(_read_behavior(spark, data_dir))


PAGE_VIEWS_SQL = PAGE_VIEWS_SALTED_SQL = _hourly_counts_sql("pv", "*", BEHAVIOR_EVENTS)


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior log and publish each hour's page view count once."""
    run = create_backlog_run(spark, "page-views")
    live.page_views(feed_source(data_dir, "behavior"), run)
    return run.table("counts").read().drop(BATCH_ID_COLUMN)


PAGE_VIEWS_JOB_SQL = _hourly_counts_sql("pv", "*", log_records_sql("behavior"))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact unique visitor count per hour."""
    return traffic.count_unique_visitors(_read_behavior(spark, data_dir))


UNIQUE_VISITORS_SQL = _hourly_counts_sql("uv", "DISTINCT user_id", BEHAVIOR_EVENTS)


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior log and publish each hour's exact unique visitor count once."""
    run = create_backlog_run(spark, "unique-visitors")
    live.unique_visitors(feed_source(data_dir, "behavior"), run)
    return run.table("counts").read().drop(BATCH_ID_COLUMN)


UNIQUE_VISITORS_JOB_SQL = _hourly_counts_sql(
    "uv", "DISTINCT user_id", log_records_sql("behavior")
)


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per hour by counting the set bits in a bitmap."""
    return traffic.count_bitmap_visitors(
        traffic.build_visitor_bitmaps(_read_behavior(spark, data_dir))
    )


UNIQUE_VISITORS_BITMAP_SQL = _hourly_counts_sql(
    "uv", f"DISTINCT {_bitmap_slot_sql()}", BEHAVIOR_EVENTS
)


def unique_visitors_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior log and maintain a table of hourly bitmap visitor counts."""
    run = create_backlog_run(spark, "bitmap-visitors")
    live.bitmap_visitors(feed_source(data_dir, "behavior"), run)
    return run.table("counts").read().drop(DAY_PARTITION)


UNIQUE_VISITORS_BITMAP_JOB_SQL = _hourly_counts_sql(
    "uv", f"DISTINCT {_bitmap_slot_sql()}", log_records_sql("behavior")
)


def unique_visitors_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page view that incremented its hour's bitmap visitor count."""
    return traffic.compute_running_bitmap_counts(_read_behavior(spark, data_dir))


UNIQUE_VISITORS_RUNNING_SQL = f"""
    SELECT seq, window_end, user_id, row_number() OVER (PARTITION BY window_end ORDER BY seq) AS cnt
    FROM (SELECT * FROM (SELECT seq, {HOUR_END}, user_id, {_bitmap_slot_sql()} AS slot FROM {VIEWS} WHERE user_id NOTNULL)
          QUALIFY seq = min(seq) OVER (PARTITION BY window_end, slot))
"""


def bitmap_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly visitor undercount caused by hash collisions at three bitmap sizes."""
    return traffic.measure_bitmap_undercount(_read_behavior(spark, data_dir))


BITMAP_UNDERCOUNT_SQL = f"""
    SELECT *, exact_uv - bitmap_uv AS lost
    FROM (SELECT {HOUR_END}, bits, count(DISTINCT user_id) AS exact_uv, count(DISTINCT {_bitmap_slot_sql("bits")}) AS bitmap_uv
          FROM (SELECT *, unnest([12, 20, 29]) AS bits FROM {VIEWS} WHERE user_id NOTNULL) GROUP BY ALL)
"""


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unique visitor counts over a one-hour window that slides every five minutes."""
    return traffic.count_sliding_unique_visitors(_read_behavior(spark, data_dir))


SLIDING_UNIQUE_VISITORS_SQL = f"""
    SELECT {WINDOW_END}, count(DISTINCT user_id) AS uv FROM {explode_windows_sql(VIEWS)} WHERE user_id NOTNULL GROUP BY ALL
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact page view and unique visitor counts per hour, per shop day and overall."""
    return traffic.rollup(_read_behavior(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""
    SELECT grain, window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM (SELECT 'hour' AS grain, {HOUR_END}, user_id FROM {VIEWS}
          UNION ALL SELECT 'day', {timestamp_sql("((epoch_s + 28800) // 86400 + 1) * 86400 - 28800")}, user_id FROM {VIEWS}
          UNION ALL SELECT 'all', NULL, user_id FROM {VIEWS})
    GROUP BY ALL
"""


def window_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behavior events and upsert hourly counts per category and behavior."""
    run = create_backlog_run(spark, "category-counts")
    live.category_counts(table_source(data_dir, "behavior_events"), run)
    return run.table("counts").read().drop(HOUR_PARTITION)


WINDOW_COUNT_UPSERT_SQL = f"""
    SELECT {HOUR_END}, category_id, behavior, count(*) AS cnt FROM {BEHAVIOR_EVENTS} GROUP BY ALL
"""


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behavior events and estimate each hour's unique visitors in constant memory."""
    run = create_backlog_run(spark, "estimated-visitors")
    live.estimated_visitors(table_source(data_dir, "behavior_events"), run)
    return run.table("estimates").read().drop(DAY_PARTITION)


def visitor_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily visitor sketches per category and estimate daily and seven-day reach from them."""
    return publish_reach(
        _read_behavior(spark, data_dir), new_output_path(spark, "visitor-reach")
    )
