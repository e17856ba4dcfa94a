"""Queries for login failure detection."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import logins
from shoptide.jobs import logins as live
from shoptide.plans.common import (
    LOGIN_EVENTS,
    WINDOW_END,
    create_backlog_run,
    explode_windows_sql,
    feed_source,
    table_source,
)
from shoptide.plans.ingest import log_records_sql
from shoptide.sinks.table import BATCH_ID_COLUMN
from shoptide.sources.tables import read_events


def _read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, "login_events")


def _alerts_sql(
    events: str,
    times: int,
    duration_predicate: str,
    message: str,
    order: str = "epoch_s, seq",
) -> str:
    return f"""
        SELECT seq, user_id, first_value(epoch_s) OVER run AS first_fail_s, epoch_s AS last_fail_s,
               '{message}' AS warning_msg
        FROM {events} WHERE user_id NOTNULL
        WINDOW run AS (PARTITION BY user_id ORDER BY {order} ROWS {times - 1} PRECEDING)
        QUALIFY count(*) FILTER (login_state = 'fail') OVER run = {times} AND last_fail_s - first_fail_s {duration_predicate}"""


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two consecutive failed logins at most two seconds apart, in event-time order."""
    return logins.detect_failure_pairs(_read_logins(spark, data_dir))


LOGIN_FAIL_PAIRS_SQL = _alerts_sql(LOGIN_EVENTS, 2, "<= 2", "login fail 2 times in 2s")


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login log and alert immediately on two consecutive failures in arrival order."""
    run = create_backlog_run(spark, "login-pairs")
    live.failure_pairs(feed_source(data_dir, "login"), run)
    return run.table("alerts").read().drop(BATCH_ID_COLUMN)


LOGIN_FAIL_PAIRS_JOB_SQL = _alerts_sql(
    log_records_sql("login"), 2, "<= 2", "login fail 2 times in 2s", order="seq"
)


def login_fail_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two consecutive failed logins less than two seconds apart."""
    return logins.detect_consecutive_failures(
        _read_logins(spark, data_dir), times=2, within=2
    )


LOGIN_FAIL_SEQUENCE_SQL = _alerts_sql(LOGIN_EVENTS, 2, "< 2", "fail 2 time in 2s!")


def login_fail_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive failed logins within five seconds."""
    return logins.detect_consecutive_failures(_read_logins(spark, data_dir))


LOGIN_FAIL_RUNS_SQL = _alerts_sql(LOGIN_EVENTS, 3, "< 5", "fail 3 time in 5s!")


def login_fail_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login log and alert on three consecutive failures within five seconds of event time."""
    run = create_backlog_run(spark, "login-runs")
    live.failure_runs(feed_source(data_dir, "login"), run)
    return run.table("alerts").read().drop(BATCH_ID_COLUMN)


LOGIN_FAIL_RUNS_JOB_SQL = _alerts_sql(
    log_records_sql("login"), 3, "< 5", "fail 3 time in 5s!"
)


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream login events and alert once per two-second burst of failures."""
    run = create_backlog_run(spark, "login-bursts")
    live.failure_bursts(table_source(data_dir, "login_events"), run)
    return run.table("alerts").read().drop(BATCH_ID_COLUMN)


LOGIN_FAIL_BURSTS_SQL = f"""
    WITH RECURSIVE
    logins AS (SELECT seq, user_id, epoch_s, login_state IS NOT DISTINCT FROM 'fail' AS failed,
                      row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS n
               FROM {LOGIN_EVENTS} WHERE user_id NOTNULL),
    walk AS (SELECT *, CASE WHEN failed THEN seq END AS opener, CASE WHEN failed THEN epoch_s + 2 END AS open_until
             FROM logins WHERE n = 1
             UNION ALL
             SELECT e.*, CASE WHEN e.epoch_s <= w.open_until THEN w.opener WHEN e.failed THEN e.seq END,
                    CASE WHEN NOT e.failed THEN NULL WHEN e.epoch_s <= w.open_until THEN w.open_until
                         ELSE e.epoch_s + 2 END
             FROM walk w JOIN logins e ON e.user_id = w.user_id AND e.n = w.n + 1)
    SELECT opener AS seq, user_id, min(epoch_s) AS first_fail_s, max(epoch_s) AS last_fail_s,
           'login fail in 2s for ' || count(*) || ' times!' AS warning_msg
    FROM walk GROUP BY opener, user_id HAVING bool_and(failed) AND count(*) >= 2
"""


def login_ip_spray_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream login events and alert on IP addresses with failed logins for five or more accounts within an hour."""
    run = create_backlog_run(spark, "login-sprays")
    live.address_sprays(table_source(data_dir, "login_events"), run)
    return run.table("alerts").read().drop(BATCH_ID_COLUMN)


LOGIN_IP_SPRAY_STREAM_SQL = f"""
    SELECT ip, {WINDOW_END}, count(DISTINCT user_id) AS accounts, count(*) AS failures FROM {explode_windows_sql(LOGIN_EVENTS)}
    WHERE user_id NOTNULL AND login_state = 'fail' AND ip <> '' GROUP BY ALL HAVING accounts >= 5
"""


def late_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins that arrived at least three seconds behind the maximum event time seen so far."""
    return logins.find_late_logins(_read_logins(spark, data_dir))


LATE_LOGINS_SQL = f"""
    SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - epoch_s AS behind_s
    FROM {LOGIN_EVENTS} QUALIFY behind_s >= 3
"""


def login_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect successful logins that directly follow a consecutive-failure alert, and flag new IP addresses."""
    return logins.detect_account_takeovers(_read_logins(spark, data_dir))


LOGIN_TAKEOVER_ALERTS_SQL = f"""
    WITH logins AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS n
                    FROM {LOGIN_EVENTS} WHERE user_id NOTNULL)
    SELECT seq, user_id, ip, epoch_s AS success_s,
           n - 1 - coalesce(max(n) FILTER (login_state IS DISTINCT FROM 'fail') OVER earlier, 0) AS run_length,
           CASE WHEN ip <> '' THEN n = min(n) FILTER (login_state = 'success') OVER (PARTITION BY user_id, ip) END
               AS new_ip
    FROM logins
    WINDOW along AS (PARTITION BY user_id ORDER BY n),
           earlier AS (PARTITION BY user_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY login_state = 'success' AND run_length >= 3 AND lag(epoch_s) OVER along - lag(epoch_s, 3) OVER along < 5
"""


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into attack campaigns, linked by failed logins from shared IP addresses."""
    return logins.detect_attack_campaigns(_read_logins(spark, data_dir))
