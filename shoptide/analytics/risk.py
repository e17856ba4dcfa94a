"""Cross-feed risk analytics: user risk profiles and traffic excluding blacklisted users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from shoptide.analytics import ads
from shoptide.analytics.logins import detect_consecutive_failures
from shoptide.analytics.shoppers import count_user_activity
from shoptide.functions.clock import HOUR, period_end, shop_day
from shoptide.functions.predicates import is_view
from shoptide.storage import materialize


def build_user_risk_profiles(
    clicks: DataFrame,
    logins: DataFrame,
    events: DataFrame,
    cap: int = ads.DAILY_CLICK_CAP,
) -> DataFrame:
    """Summarize click fraud warnings, login alerts and shopping activity for each user with a warning or alert."""
    fraud = (
        ads.count_daily_clicks(clicks, cap).where(col("dropped") > 0).groupBy("user_id")
    )
    fraud = fraud.agg(
        count("*").alias("ad_warnings"), F.sum("dropped").alias("dropped_clicks")
    )
    alerts = (
        detect_consecutive_failures(logins)
        .groupBy("user_id")
        .agg(count("*").alias("login_alerts"))
    )
    activity = count_user_activity(events).select("user_id", "n_views", "n_buys")
    return (
        fraud.join(alerts, "user_id", "full")
        .join(activity, "user_id", "left")
        .fillna(0)
    )


def count_traffic_excluding_blacklisted(
    events: DataFrame, clicks: DataFrame, cap: int = ads.DAILY_CLICK_CAP
) -> DataFrame:
    """Count hourly views and visitors, excluding users from the time they are blacklisted until the end of that day."""
    blacklist = (
        ads.build_blacklist(clicks, cap)
        .groupBy("user_id", "shop_day")
        .agg(F.min("epoch_s").alias("blocked_s"))
    )
    views = events.where(is_view()).select("user_id", "epoch_s", shop_day())
    views = views.join(
        materialize(blacklist, "blocks"), ["user_id", "shop_day"], "left"
    )
    is_blocked = coalesce(col("epoch_s") >= col("blocked_s"), lit(False))
    return views.groupBy(period_end(HOUR)).agg(
        count_if(is_blocked).alias("blocked_pv"),
        count_if(~is_blocked).alias("clean_pv"),
        count_distinct(when(~is_blocked, col("user_id"))).alias("clean_uv"),
    )
