"""Queries for page request counts, rankings and late-arriving requests."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import pages
from shoptide.jobs import pages as live
from shoptide.plans.common import (
    ACCESS_EVENTS,
    WINDOW_END,
    create_backlog_run,
    explode_windows_sql,
    feed_source,
    table_source,
)
from shoptide.plans.ingest import log_records_sql
from shoptide.sinks.table import BATCH_ID_COLUMN
from shoptide.sources.tables import read_events

_IS_PAGE = r"http_method = 'GET' AND NOT regexp_matches(url, '\.(css|js|png|ico)\z')"


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, "access_events")


def _accepted_counts_sql(requests: str) -> str:
    page_requests_sql = f"""(
        SELECT url, epoch_s, max(epoch_s) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seen
        FROM {requests} QUALIFY {_IS_PAGE})"""
    return f"""
        SELECT url, {WINDOW_END}, count(*) FILTER (seen < end_s + 1) AS first_cnt, count(*) AS cnt
        FROM {explode_windows_sql(page_requests_sql, 600, 5)} WHERE seen < end_s + 61 GROUP BY ALL"""


def _top_three_sql(counts: str) -> str:
    return f"""
        SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url))::INT AS rn, url, cnt
        FROM ({counts}) QUALIFY rn <= 3"""


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page requests per URL over ten-minute windows sliding every five seconds, including late requests."""
    return pages.count_page_requests(_read_requests(spark, data_dir))


URL_VIEW_COUNTS_SQL = f"""
    SELECT url, {WINDOW_END}, count(*) AS cnt FROM {explode_windows_sql(ACCESS_EVENTS, 600, 5)} WHERE {_IS_PAGE} GROUP BY ALL
"""


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three pages per window by request count, including late requests."""
    return pages.rank_top_pages(_read_requests(spark, data_dir))


HOT_PAGES_SQL = _top_three_sql(URL_VIEW_COUNTS_SQL)


def hot_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log and update each window's top three pages as late records arrive."""
    run = create_backlog_run(spark, "hot-pages")
    live.hot_pages(feed_source(data_dir, "access"), run)
    return run.table("ranking").read().select(*pages.RANKING_COLUMNS)


HOT_PAGES_JOB_SQL = _top_three_sql(_accepted_counts_sql(log_records_sql("access")))


def counts_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream access events and return each page's initial count and final count after late updates."""
    run = create_backlog_run(spark, "page-counts")
    live.page_counts(table_source(data_dir, "access_events"), run)
    return run.table("counts").read().select("url", "window_end", "first_cnt", "cnt")


COUNTS_WITH_LATENESS_SQL = _accepted_counts_sql(ACCESS_EVENTS)


def hot_pages_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream access events and return every revision of each window's top three pages."""
    run = create_backlog_run(spark, "page-ranking-feed")
    live.ranking_feed(table_source(data_dir, "access_events"), run)
    return run.table("versions").read().drop(BATCH_ID_COLUMN)


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page requests that exceeded the allowed lateness for all of their windows."""
    return pages.find_late_requests(_read_requests(spark, data_dir))


LATE_EVENTS_SQL = f"""
    SELECT seq, ip, user_id, epoch_ms, http_method, url, seen - epoch_ms AS behind_ms
    FROM (SELECT *, max(epoch_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seen FROM {ACCESS_EVENTS})
    WHERE {_IS_PAGE} AND seen >= epoch_ms // 5000 * 5000 + 600000 + 61000
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank scores over the visitor navigation graph."""
    return pages.compute_page_rank(_read_requests(spark, data_dir))
