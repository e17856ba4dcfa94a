"""Queries for user-level shopping behaviour and the models trained on it."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import shoppers
from shoptide.jobs import shoppers as live
from shoptide.models import forecast, propensity, recommendations, segments
from shoptide.plans.common import (
    BEHAVIOR_EVENTS,
    VIEWS,
    create_backlog_run,
    shop_day_sql,
    new_output_path,
    table_source,
)
from shoptide.sinks.table import BATCH_ID_COLUMN
from shoptide.sources.tables import read_events


def _read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, "behavior_events")


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per item at each successive funnel stage: view, add to cart and purchase."""
    return shoppers.purchase_funnel(_read_behavior(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
    WITH paths AS (SELECT item_id, string_agg(behavior, ' ' ORDER BY epoch_s, seq) AS path FROM {BEHAVIOR_EVENTS}
                   WHERE user_id NOTNULL AND item_id NOTNULL AND behavior IN ('pv', 'cart', 'buy')
                   GROUP BY item_id, user_id)
    SELECT item_id, count(*) AS viewers, count(*) FILTER (path LIKE '%pv%cart%') AS carters,
           count(*) FILTER (path LIKE '%pv%cart%buy%') AS buyers, buyers / viewers AS conversion
    FROM paths WHERE path LIKE '%pv%' GROUP BY item_id
"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for visitor cohorts defined by first visit date."""
    return shoppers.compute_cohort_retention(_read_behavior(spark, data_dir))


VISITOR_RETENTION_SQL = f"""
    WITH days AS (SELECT user_id, {shop_day_sql()} AS shop_day FROM {VIEWS} WHERE user_id NOTNULL),
         members AS (SELECT user_id, min(shop_day) AS cohort_day FROM days GROUP BY ALL),
         cohorts AS (SELECT cohort_day, count(*) AS cohort_size FROM members GROUP BY ALL)
    SELECT cohort_day, (shop_day - cohort_day)::INT AS day_offset, count(DISTINCT user_id) AS visitors, cohort_size,
           visitors / cohort_size AS retention
    FROM days JOIN members USING (user_id) JOIN cohorts USING (cohort_day) GROUP BY cohort_day, shop_day, cohort_size
"""


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behaviour events and sessionize them with a thirty-minute inactivity gap."""
    run = create_backlog_run(spark, "sessions")
    live.sessions(table_source(data_dir, "behavior_events"), run)
    return run.table("sessions").read().drop(BATCH_ID_COLUMN)


VISITOR_SESSIONS_STREAM_SQL = f"""
    WITH pauses AS (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS pause
                    FROM {BEHAVIOR_EVENTS} WHERE user_id NOTNULL),
         visits AS (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS visit
                    FROM pauses)
    SELECT user_id, min(epoch_s) AS first_s, max(epoch_s) AS last_s, count(*) AS n_events,
           count(*) FILTER (behavior = 'pv') AS n_views, count(*) FILTER (behavior = 'buy') AS n_buys
    FROM visits GROUP BY user_id, visit
"""


def cart_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behaviour events and report add-to-cart events not followed by a purchase within fifteen minutes."""
    run = create_backlog_run(spark, "abandoned-carts")
    live.abandoned_carts(table_source(data_dir, "behavior_events"), run)
    return run.table("abandoned").read().drop(BATCH_ID_COLUMN)


CART_TIMEOUT_STREAM_SQL = f"""
    SELECT seq, user_id, item_id, epoch_s AS cart_s, epoch_s + 900 AS deadline_s
    FROM {BEHAVIOR_EVENTS} c
    WHERE behavior = 'cart' AND user_id NOTNULL AND item_id NOTNULL AND NOT EXISTS (
        FROM {BEHAVIOR_EVENTS} b
        WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
          AND (b.epoch_s, b.seq) > (c.epoch_s, c.seq) AND b.epoch_s < c.epoch_s + 900)
"""


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict which users will make a purchase within the next day."""
    return propensity.train(
        _read_behavior(spark, data_dir), new_output_path(spark, "propensity")
    )


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items to every user."""
    return recommendations.recommend(
        _read_behavior(spark, data_dir), new_output_path(spark, "recommendations")
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of hourly views per category, holding out the last day."""
    return forecast.backtest(
        _read_behavior(spark, data_dir), new_output_path(spark, "forecast")
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by view, favourite, add-to-cart and purchase activity."""
    return segments.segment_visitors(
        _read_behavior(spark, data_dir), new_output_path(spark, "segments")
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased items for each item, with confidence and lift."""
    return shoppers.find_co_purchased_items(_read_behavior(spark, data_dir))


ITEMS_BOUGHT_TOGETHER_SQL = f"""
    WITH bought AS (SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS buyers FROM {BEHAVIOR_EVENTS}
                    WHERE behavior = 'buy' AND user_id NOTNULL AND item_id NOTNULL GROUP BY user_id, item_id)
    SELECT a.item_id, (row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id))::INT AS rn,
           b.item_id AS other_item_id, count(*) AS shared_buyers, count(*) / a.buyers AS confidence,
           count(*) / a.buyers * (SELECT count(DISTINCT user_id) FROM bought) / b.buyers AS lift
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.buyers, b.buyers QUALIFY rn <= 5
"""
