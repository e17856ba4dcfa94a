"""Ad clicks and click fraud.

A user's clicks on one ad are billed up to a cap per shop day. The first click over the cap puts the
user on the blacklist for that day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, when

from shoptide.functions.clock import (
    DAY,
    SHOP_UTC_OFFSET,
    SLIDING_HOUR,
    Windows,
    shop_day,
)
from shoptide.functions.predicates import has_behavior, all_not_null
from shoptide.operators.matching import first_n_per_key
from shoptide.operators.ranking import top_n_of_runs
from shoptide.operators.timeline import EVENT_ORDER, Timeline, max_of, total
from shoptide.operators.windows import count_runs, sliding_counts
from shoptide.storage import materialize

DAILY_CLICK_CAP = 100
CAP_KEYS = ("user_id", "ad_id", "shop_day")

# Blacklist warning message, formatted with the cap.
_WARNING_TEMPLATE = "click over %d times!"


def filter_attributable_clicks(clicks: DataFrame) -> DataFrame:
    """Return clicks with a non-null user id and ad id."""
    return clicks.where(all_not_null("user_id", "ad_id"))


def get_first_n_clicks(
    clicks: DataFrame, n: int, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Return the first ``n`` clicks per user, ad and ``shop_day``, numbered by ``click_no``."""
    clicks_with_day = filter_attributable_clicks(clicks).withColumn(
        "shop_day", shop_day(utc_offset=utc_offset)
    )
    return first_n_per_key(clicks_with_day, CAP_KEYS, n, number="click_no")


def get_billable_clicks(
    clicks: DataFrame, cap: int = DAILY_CLICK_CAP, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Return the clicks within the daily cap, with their ``click_no``."""
    return get_first_n_clicks(clicks, cap, utc_offset).drop("shop_day")


def build_blacklist_warnings(
    numbered_clicks: DataFrame, cap: int = DAILY_CLICK_CAP
) -> DataFrame:
    """Build a blacklist warning for each numbered click that is the first to exceed the cap."""
    message = lit(_WARNING_TEMPLATE % cap).alias("warning_msg")
    return numbered_clicks.where(col("click_no") == cap + 1).select(
        *CAP_KEYS, "seq", "epoch_s", message
    )


def build_blacklist(
    clicks: DataFrame, cap: int = DAILY_CLICK_CAP, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Return one warning per user, ad and day whose click count exceeds the cap."""
    return build_blacklist_warnings(
        get_first_n_clicks(clicks, cap + 1, utc_offset), cap
    )


def count_daily_clicks(clicks: DataFrame, cap: int = DAILY_CLICK_CAP) -> DataFrame:
    """Count total ``clicks`` and those ``dropped`` by the cap, per user, ad and day."""
    totals = (
        filter_attributable_clicks(clicks)
        .groupBy("user_id", "ad_id", shop_day())
        .agg(count("*").alias("clicks"))
    )
    return totals.withColumn("dropped", greatest(col("clicks") - cap, lit(0)))


def count_clicks_by_province(
    clicks: DataFrame, cap: int = DAILY_CLICK_CAP, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Count billable clicks per province and window."""
    return sliding_counts(get_billable_clicks(clicks, cap), ["province"], windows)


def rank_ads_by_province(
    clicks: DataFrame,
    top: int = 5,
    cap: int = DAILY_CLICK_CAP,
    windows: Windows = SLIDING_HOUR,
) -> DataFrame:
    """Return the top ads by billable clicks per province and window."""
    runs = count_runs(get_billable_clicks(clicks, cap), ["ad_id", "province"], windows)
    ranked = top_n_of_runs(runs, windows, "ad_id", top, groups=["province"])
    return ranked.select("window_end", "province", "rn", "ad_id", "cnt")


def credited_purchases(
    behavior: DataFrame,
    clicks: DataFrame,
    cap: int = DAILY_CLICK_CAP,
    lookback_s: int = DAY,
) -> DataFrame:
    """Attribute each purchase to the buyer's last billable click in the preceding ``lookback_s`` seconds, if any.

    ``touches`` counts the billable clicks in that window, bounds included. A running total is incremented at each
    click and decremented when it expires, which avoids a range join between purchases and clicks.
    """
    click = struct(*EVENT_ORDER, "ad_id").alias("click")
    billable = materialize(
        get_billable_clicks(clicks, cap).select("user_id", "seq", click),
        "billable-clicks",
    )
    deltas_expr = f"stack(2, click.epoch_s, 1, click.epoch_s + {lookback_s + 1}, -1) AS (at_s, change)"
    buy_events = behavior.where(has_behavior("buy") & all_not_null("user_id"))
    combined_events = billable.selectExpr("*", deltas_expr, "0 AS is_buy").unionByName(
        buy_events.selectExpr(
            "user_id", "seq", "item_id", "epoch_s AS at_s", "1 AS is_buy"
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline.of(combined_events, ["user_id"], ["at_s", "is_buy", "seq"])
    purchases = timeline.before(
        touches=total(col("change")), last=max_of(col("click"))
    ).rows.where("is_buy = 1")
    attributed_click = when(col("touches") > 0, col("last"))
    return purchases.select(
        "seq",
        "user_id",
        "item_id",
        col("at_s").alias("buy_s"),
        "touches",
        attributed_click["seq"].alias("click_seq"),
        attributed_click["ad_id"].alias("ad_id"),
        (col("at_s") - attributed_click["epoch_s"]).alias("lag_s"),
    )


def compute_fraud_impact(clicks: DataFrame, cap: int = DAILY_CLICK_CAP) -> DataFrame:
    """Count the clicks dropped by the cap and the users who exceeded it, per ad and day."""
    by_ad_and_day = count_daily_clicks(clicks, cap).groupBy("ad_id", "shop_day")
    return by_ad_and_day.agg(
        F.sum("clicks").alias("total_clicks"),
        F.sum(col("clicks") - col("dropped")).alias("passed_clicks"),
        F.sum("dropped").alias("dropped_clicks"),
        count("*").alias("clickers"),
        count_if(col("dropped") > 0).alias("blacklisted"),
        (F.sum("dropped") / F.sum("clicks")).alias("dropped_share"),
    )
