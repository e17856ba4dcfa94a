"""Queries for item view counts and top-N rankings."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import items
from shoptide.jobs import items as live
from shoptide.jobs import ledger
from shoptide.operators.ranking import apply_changelog
from shoptide.plans.common import (
    BEHAVIOR_EVENTS,
    VIEWS,
    WINDOW_END,
    create_backlog_run,
    explode_windows_sql,
    feed_source,
)
from shoptide.plans.ingest import MESSAGE_RECORDS, log_records_sql
from shoptide.sinks.table import BATCH_ID_COLUMN
from shoptide.sources.streams import topic_stream
from shoptide.sources.tables import read_events, table_path


def _read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, "behavior_events")


def _view_counts_sql(events: str, condition: str = "true") -> str:
    return f"""
        SELECT item_id, {WINDOW_END}, count(*) AS cnt FROM {explode_windows_sql(events)}
        WHERE behavior = 'pv' AND item_id IS NOT NULL AND {condition} GROUP BY ALL"""


def _top_five_sql(counts: str) -> str:
    return f"""
        SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id))::INT AS rn,
               item_id, cnt
        FROM ({counts}) QUALIFY rn <= 5"""


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item over one-hour sliding windows."""
    return items.count_item_views(_read_behavior(spark, data_dir))


ITEM_VIEW_COUNTS_SQL = _view_counts_sql(BEHAVIOR_EVENTS)


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items by views over one-hour windows sliding every five minutes."""
    return items.hot_items(_read_behavior(spark, data_dir))


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top items with a single SQL statement over the ``behavior_history`` view."""
    return items.rank_top_items_sql(_read_behavior(spark, data_dir))


def hot_items_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top items in SQL from windowed counts, which stay registered as the ``item_view_counts`` view."""
    return items.rank_top_items_from_counts_view(_read_behavior(spark, data_dir))


HOT_ITEMS_SQL = HOT_ITEMS_SQL_SQL = HOT_ITEMS_MIXED_SQL = _top_five_sql(
    ITEM_VIEW_COUNTS_SQL
)


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour topic and publish the top five items for each closed window."""
    run = create_backlog_run(spark, "hot-items")
    live.hot_items(topic_stream(table_path(data_dir, "behavior_messages")), run)
    return run.table("ranking").read().drop(BATCH_ID_COLUMN)


HOT_ITEMS_JOB_SQL = _top_five_sql(_view_counts_sql(MESSAGE_RECORDS))


def hot_items_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items from the behaviour log with streaming SQL and apply the resulting add/retract changelog."""
    run = create_backlog_run(spark, "hot-items-changelog")
    live.hot_items_changelog(feed_source(data_dir, "behavior"), run)
    return apply_changelog(run.table("changelog").read().drop(BATCH_ID_COLUMN))


HOT_ITEMS_SQL_JOB_SQL = _top_five_sql(_view_counts_sql(log_records_sql("behavior")))


def top_n_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a changelog that corrects published item rankings for views arriving after their windows ended."""
    return items.compute_ranking_corrections(_read_behavior(spark, data_dir))


TOP_N_CHANGELOG_SQL = f"""
    WITH arrivals AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seen
                      FROM {BEHAVIOR_EVENTS}),
         published AS ({_top_five_sql(_view_counts_sql("arrivals", "seen < end_s"))}),
         corrected AS ({HOT_ITEMS_SQL})
    SELECT false AS is_add, * FROM (FROM published EXCEPT FROM corrected)
    UNION ALL SELECT true, * FROM (FROM corrected EXCEPT FROM published)
"""


def top_n_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's top items as a text report."""
    return items.format_ranking_reports(hot_items(spark, data_dir))


TOP_N_REPORT_SQL = f"""
    SELECT window_end,
           '统计时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
           || '=============== Top' || count(*) || ' ===============' || chr(10)
           || string_agg('NO' || rn || ': 商品ID = ' || item_id || ' 热门度 = ' || cnt || chr(10), '' ORDER BY rn)
           || chr(10) || chr(10) AS report
    FROM ({HOT_ITEMS_SQL}) GROUP BY window_end
"""


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by distinct viewers per category and one-hour sliding window."""
    return items.rank_top_items_by_category(_read_behavior(spark, data_dir))


HOT_ITEMS_BY_CATEGORY_SQL = f"""
    SELECT window_end, category_id,
           (row_number() OVER (PARTITION BY window_end, category_id ORDER BY viewers DESC, item_id))::INT AS rn,
           item_id, viewers, cnt
    FROM (SELECT {WINDOW_END}, category_id, item_id, count(DISTINCT user_id) AS viewers, count(*) AS cnt
          FROM {explode_windows_sql(VIEWS)} WHERE user_id NOTNULL AND item_id NOTNULL AND category_id NOTNULL GROUP BY ALL)
    QUALIFY rn <= 5
"""


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's streaks of consecutive windows in the top five."""
    return items.find_ranking_streaks(hot_items(spark, data_dir))


HOT_ITEM_STREAKS_SQL = f"""
    WITH marked AS (SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
                              IS DISTINCT FROM window_end - INTERVAL 5 MINUTE AS starts FROM ({HOT_ITEMS_SQL})),
         numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY item_id ORDER BY window_end) AS streak FROM marked)
    SELECT item_id, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS n_windows,
           min(rn) AS best_rn, max(cnt) AS peak_cnt
    FROM numbered GROUP BY item_id, streak
"""


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trending items by their hour-over-hour increase in views."""
    return items.rank_trending_items(_read_behavior(spark, data_dir))


RISING_ITEMS_SQL = f"""
    WITH counts AS ({ITEM_VIEW_COUNTS_SQL}),
         gains AS (SELECT c.*, coalesce(p.cnt, 0) AS prev_cnt, c.cnt - coalesce(p.cnt, 0) AS gain
                   FROM counts c
                   LEFT JOIN counts p ON p.item_id = c.item_id AND p.window_end = c.window_end - INTERVAL 1 HOUR)
    SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id))::INT AS rn,
           item_id, cnt, prev_cnt, gain
    FROM gains WHERE gain > 0 QUALIFY rn <= 5
"""


def heavy_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with at least 1% of daily views using a fixed-size sketch."""
    return items.find_frequent_items(_read_behavior(spark, data_dir))


def live_view_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour log and report each window's closing record, counted views and dropped late views."""
    run = create_backlog_run(spark, "view-ledger")
    ledger.account_views(feed_source(data_dir, "behavior"), run)
    return ledger.view_ledger(run)


LIVE_VIEW_LEDGER_JOB_SQL = f"""
    WITH lines AS MATERIALIZED {log_records_sql("behavior")},
         views AS (FROM {explode_windows_sql("lines")} WHERE behavior = 'pv'),
         closings AS (SELECT end_s, (SELECT min(seq) FROM lines WHERE epoch_s >= end_s) AS closed_seq
                      FROM (SELECT DISTINCT end_s FROM views)),
         items AS (SELECT end_s, closed_seq, item_id, count(*) FILTER (seq > closed_seq) AS late, count(*) - late AS cnt
                   FROM views JOIN closings USING (end_s) GROUP BY end_s, closed_seq, item_id)
    SELECT {WINDOW_END}, closed_seq, sum(cnt)::BIGINT AS counted, sum(late)::BIGINT AS refused,
           first(item_id ORDER BY cnt DESC, item_id) FILTER (cnt > 0) AS top_item_id, nullif(max(cnt), 0) AS top_cnt
    FROM items GROUP BY end_s, closed_seq
"""
