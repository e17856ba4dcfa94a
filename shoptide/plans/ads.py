"""Ad click and click fraud queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import ads
from shoptide.jobs import ads as live
from shoptide.jobs.reports import attribute_purchases
from shoptide.models import click_fraud
from shoptide.plans.common import (
    AD_CLICK_EVENTS,
    BEHAVIOR_EVENTS,
    WINDOW_END,
    create_backlog_run,
    shop_day_sql,
    explode_windows_sql,
    new_output_path,
    feed_source,
    table_source,
)
from shoptide.plans.ingest import log_records_sql
from shoptide.sinks.table import BATCH_ID_COLUMN
from shoptide.sources.tables import read_events, read_table


def _read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, "ad_click_events")


def _numbered_clicks_sql(clicks: str) -> str:
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY user_id, ad_id, {shop_day_sql()} ORDER BY epoch_s, seq))::INT AS click_no
        FROM {clicks} WHERE user_id NOTNULL AND ad_id NOTNULL)"""


def _province_counts_sql(numbered_clicks: str) -> str:
    return f"""
        SELECT province, {WINDOW_END}, count(*) AS cnt FROM {explode_windows_sql(numbered_clicks)} WHERE click_no <= 100 GROUP BY ALL"""


NUMBERED_CLICKS = _numbered_clicks_sql(AD_CLICK_EVENTS)


def ad_click_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable clicks: the first 100 per user, ad and day."""
    return ads.get_billable_clicks(_read_clicks(spark, data_dir))


AD_CLICK_CAP_SQL = f"SELECT * FROM {NUMBERED_CLICKS} WHERE click_no <= 100"


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ad clicks and emit a warning for the first click over the daily cap."""
    run = create_backlog_run(spark, "ad-blacklist")
    live.blacklist(table_source(data_dir, "ad_click_events"), run)
    return run.table("blacklist").read().drop(BATCH_ID_COLUMN)


AD_BLACKLIST_SQL = f"""
    SELECT user_id, ad_id, {shop_day_sql()} AS shop_day, seq, epoch_s, 'click over 100 times!' AS warning_msg
    FROM {NUMBERED_CLICKS} WHERE click_no = 101
"""


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable clicks per province and one-hour sliding window."""
    return ads.count_clicks_by_province(_read_clicks(spark, data_dir))


AD_CLICKS_BY_PROVINCE_SQL = _province_counts_sql(NUMBERED_CLICKS)


def ad_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ad log, filter out click fraud and count clicks per province and one-hour sliding window."""
    run = create_backlog_run(spark, "ad-provinces")
    live.clicks_by_province(feed_source(data_dir, "ad_click"), run)
    return run.table("counts").read().drop(BATCH_ID_COLUMN)


AD_PROVINCE_JOB_SQL = _province_counts_sql(
    _numbered_clicks_sql(log_records_sql("ad_click"))
)


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most clicked ads per province and one-hour sliding window, excluding click fraud."""
    return ads.rank_ads_by_province(_read_clicks(spark, data_dir))


TOP_ADS_BY_PROVINCE_SQL = f"""
    SELECT window_end, province,
           (row_number() OVER (PARTITION BY window_end, province ORDER BY cnt DESC, ad_id))::INT AS rn, ad_id, cnt
    FROM (SELECT {WINDOW_END}, province, ad_id, count(*) AS cnt
          FROM {explode_windows_sql(NUMBERED_CLICKS)} WHERE click_no <= 100 GROUP BY ALL)
    QUALIFY rn <= 5
"""


def ad_fraud_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks dropped by the cap and the users who exceeded it, per ad and day."""
    return ads.compute_fraud_impact(_read_clicks(spark, data_dir))


AD_FRAUD_IMPACT_SQL = f"""
    SELECT ad_id, {shop_day_sql()} AS shop_day, count(*) AS total_clicks, count(*) FILTER (click_no <= 100) AS passed_clicks,
           count(*) FILTER (click_no > 100) AS dropped_clicks, count(DISTINCT user_id) AS clickers,
           count(*) FILTER (click_no = 101) AS blacklisted, dropped_clicks / total_clicks AS dropped_share
    FROM {NUMBERED_CLICKS} GROUP BY ad_id, shop_day
"""


def click_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a click fraud model on manual review labels and score every user with a click."""
    labels = read_table(spark, data_dir, "fraud_reviews")
    return click_fraud.train(
        _read_clicks(spark, data_dir), labels, new_output_path(spark, "click-fraud")
    )


def ad_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last billable ad click in the preceding 24 hours."""
    behavior = read_events(spark, data_dir, "behavior_events")
    return attribute_purchases(
        behavior,
        _read_clicks(spark, data_dir),
        new_output_path(spark, "ad-attribution"),
    )


AD_ATTRIBUTION_JOB_SQL = f"""
    WITH touched AS (
        SELECT b.seq, b.user_id, b.item_id, b.epoch_s AS buy_s, count(c.seq) AS touches,
               max([c.epoch_s, c.seq, c.ad_id]) AS click
        FROM {BEHAVIOR_EVENTS} b LEFT JOIN ({AD_CLICK_CAP_SQL}) c
             ON c.user_id = b.user_id AND c.epoch_s BETWEEN b.epoch_s - 86400 AND b.epoch_s
        WHERE behavior = 'buy' AND b.user_id NOTNULL GROUP BY ALL
    )
    SELECT * EXCLUDE (click), click[2] AS click_seq, click[3] AS ad_id, buy_s - click[1] AS lag_s FROM touched
"""
