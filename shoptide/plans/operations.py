"""Cross-feed queries for data quality, abuse detection and the hourly dashboard."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import logins, operations, pages, risk
from shoptide.jobs.reports import publish_dashboard
from shoptide.plans.ads import NUMBERED_CLICKS
from shoptide.plans.common import (
    BEHAVIOR_EVENTS,
    HOUR_END,
    LOGIN_EVENTS,
    VIEWS,
    shop_day_sql,
    new_output_path,
)
from shoptide.plans.logins import LOGIN_FAIL_RUNS_SQL
from shoptide.plans.marketing import PROMOTIONS
from shoptide.plans.orders import ORDER_STATUS_SQL
from shoptide.sources.tables import SCHEMAS, read_events, read_table

_EVENT_TABLES = [name for name in SCHEMAS if name.endswith("_events")]
_ORDERED_TABLES = [name for name in _EVENT_TABLES if SCHEMAS[name].startswith("seq ")]
_TOLERATED_DISORDER = {
    "access_events": pages.DISORDER,
    "login_events": logins.MAX_OUT_OF_ORDERNESS,
}


def _events(spark: SparkSession, data_dir: str, *feeds: str) -> list[DataFrame]:
    return [read_events(spark, data_dir, f"{feed}_events") for feed in feeds]


def _valid_time_ms_sql(table: str) -> str:
    if "epoch_ms" in SCHEMAS[table]:
        return "CASE WHEN epoch_ms BETWEEN 0 AND 4000000000000 THEN epoch_ms END"
    return "CASE WHEN epoch_s BETWEEN 0 AND 4000000000 THEN epoch_s * 1000 END"


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, invalid timestamps and duplicate events for each event table."""
    return operations.feed_quality(
        {name: read_table(spark, data_dir, name) for name in _EVENT_TABLES}
    )


def _data_quality_sql(table: str) -> str:
    data_columns = [
        column.split()[0]
        for column in SCHEMAS[table].split(", ")
        if column != "seq bigint"
    ]
    return f"""
        SELECT '{table}' AS table_name, count(*) AS total_rows,
               count(*) FILTER ({" OR ".join(f"{column} IS NULL" for column in data_columns)}) AS null_rows,
               count(*) - count(ms) AS bad_time_rows,
               count(*) - count(DISTINCT ({", ".join(data_columns)})) AS repeated_rows,
               epoch_ms(min(ms)) AS first_ts, epoch_ms(max(ms)) AS last_ts
        FROM (SELECT *, {_valid_time_ms_sql(table)} AS ms FROM {table})"""


FEED_QUALITY_SQL = " UNION ALL ".join(map(_data_quality_sql, _EVENT_TABLES))


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lag of each feed's out-of-order events with its streaming job's watermark delay."""
    tables = {name: read_table(spark, data_dir, name) for name in _ORDERED_TABLES}
    return operations.audit_out_of_order_events(tables, _TOLERATED_DISORDER)


def _out_of_order_stats_sql(table: str) -> str:
    watermark_delay_ms = {"access_events": 1000, "login_events": 3000}.get(table, 0)
    return f"""
        SELECT '{table}' AS table_name, {watermark_delay_ms}::BIGINT AS tolerated_ms, count(*) AS used_rows,
               count(*) FILTER (lag_ms > 0) AS disordered_rows,
               count(*) FILTER (lag_ms > {watermark_delay_ms}) AS beyond_rows,
               coalesce(max(lag_ms), 0) AS max_lag_ms
        FROM (SELECT max(ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - ms AS lag_ms
              FROM (SELECT seq, {_valid_time_ms_sql(table)} AS ms FROM {table}) WHERE ms NOTNULL)"""


WATERMARK_AUDIT_SQL = " UNION ALL ".join(map(_out_of_order_stats_sql, _ORDERED_TABLES))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate click fraud warnings, login alerts and shopping activity for each flagged user."""
    return risk.build_user_risk_profiles(
        *_events(spark, data_dir, "ad_click", "login", "behavior")
    )


USER_RISK_PROFILE_SQL = f"""
    SELECT user_id, count(*) FILTER (click_no = 101) AS ad_warnings, count(*) FILTER (click_no > 100) AS dropped_clicks,
           count(warning_msg) AS login_alerts, count(*) FILTER (behavior = 'pv') AS n_views,
           count(*) FILTER (behavior = 'buy') AS n_buys
    FROM (FROM {NUMBERED_CLICKS} UNION ALL BY NAME ({LOGIN_FAIL_RUNS_SQL}) UNION ALL BY NAME FROM {BEHAVIOR_EVENTS})
    GROUP BY user_id HAVING ad_warnings + login_alerts > 0
"""


def traffic_without_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly views and unique visitors, excluding users blacklisted for click fraud as of each view."""
    return risk.count_traffic_excluding_blacklisted(
        *_events(spark, data_dir, "behavior", "ad_click")
    )


TRAFFIC_WITHOUT_OFFENDERS_SQL = f"""
    SELECT {HOUR_END}, count(*) FILTER (blocked) AS blocked_pv, count(*) FILTER (NOT blocked) AS clean_pv,
           count(DISTINCT user_id) FILTER (NOT blocked) AS clean_uv
    FROM (SELECT *, EXISTS (FROM {NUMBERED_CLICKS} c
                            WHERE c.click_no = 101 AND c.user_id = v.user_id AND c.epoch_s <= v.epoch_s
                              AND {shop_day_sql("c.epoch_s")} = {shop_day_sql("v.epoch_s")}) AS blocked
          FROM {VIEWS} v)
    GROUP BY ALL
"""


def hourly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of hourly traffic, marketing, advertising, login and order metrics."""
    event_dfs = _events(
        spark, data_dir, "behavior", "marketing", "ad_click", "login", "order"
    )
    return publish_dashboard(*event_dfs, new_output_path(spark, "dashboard"))


HOURLY_DASHBOARD_SQL = f"""
    SELECT {HOUR_END}, count(*) FILTER (kind = 'view') AS pv, count(DISTINCT user_id) AS uv,
           count(*) FILTER (kind = 'promotion') AS promotions, count(*) FILTER (kind = 'click') AS passed_clicks,
           count(*) FILTER (kind = 'failure') AS failed_logins,
           count(*) FILTER (kind IN ('paid', 'unpaid')) AS orders_created,
           count(*) FILTER (kind = 'unpaid') AS orders_timed_out
    FROM (SELECT 'view' AS kind, epoch_s, user_id FROM {VIEWS}
          UNION ALL SELECT 'promotion', epoch_s, NULL FROM {PROMOTIONS}
          UNION ALL SELECT 'click', epoch_s, NULL FROM {NUMBERED_CLICKS} WHERE click_no <= 100
          UNION ALL SELECT 'failure', epoch_s, NULL FROM {LOGIN_EVENTS} WHERE login_state = 'fail'
          UNION ALL SELECT if(pay_s < create_s + 900, 'paid', 'unpaid'), create_s, NULL
                    FROM ({ORDER_STATUS_SQL}) WHERE create_s NOTNULL)
    GROUP BY ALL
"""
