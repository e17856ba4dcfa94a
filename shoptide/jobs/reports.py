"""Batch jobs that write tables partitioned by day. A rerun overwrites the partitions it covers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from shoptide.analytics import ads, operations, traffic
from shoptide.functions.clock import DAY, shop_day
from shoptide.sinks.layout import DAY_PARTITION, with_day_partition, rebalance_for_write
from shoptide.sinks.table import Table
from shoptide.storage import cached, temporary_tables


def publish_dashboard(
    behavior: DataFrame,
    marketing: DataFrame,
    clicks: DataFrame,
    logins: DataFrame,
    orders: DataFrame,
    output: str,
) -> DataFrame:
    """Write hourly operations metrics from five feeds to the ``dashboard`` output and return that table."""
    table = Table(behavior.sparkSession, f"{output}/dashboard")
    table.replace(
        with_day_partition(
            operations.build_hourly_dashboard(
                behavior, marketing, clicks, logins, orders
            )
        ),
        DAY_PARTITION,
    )
    return table.read().drop(DAY_PARTITION)


def attribute_purchases(
    behavior: DataFrame,
    clicks: DataFrame,
    output: str,
    *,
    cap: int = ads.DAILY_CLICK_CAP,
    look_back: int = DAY,
) -> DataFrame:
    """Attribute each purchase to the buyer's last billable ad click before it, and return the purchases.

    Outputs ``purchases`` and ``credits`` (purchase counts per ad and purchase date). Unattributed purchases are
    counted under a null ``ad_id``. The clicks must cover whole days, starting ``look_back`` before the purchases.
    """
    purchases_table, credits_table = (
        Table(behavior.sparkSession, f"{output}/{name}")
        for name in ("purchases", "credits")
    )
    with temporary_tables():
        attributed = ads.credited_purchases(behavior, clicks, cap, look_back).select(
            "*", shop_day("buy_s")
        )
        with cached(attributed):
            purchases_table.replace(
                rebalance_for_write(attributed, DAY_PARTITION), DAY_PARTITION
            )
            totals = attributed.groupBy("ad_id", DAY_PARTITION).agg(
                count("*").alias("purchases")
            )
            credits_table.replace(
                rebalance_for_write(totals, DAY_PARTITION), DAY_PARTITION
            )
    return purchases_table.read().drop(DAY_PARTITION)


def publish_reach(behavior: DataFrame, output: str) -> DataFrame:
    """Write daily visitor sketches per category to the ``sketches`` output and return the estimated rolling reach.

    The events only need to cover the days being added. Each day's preceding week is read from the stored sketches.
    """
    table = Table(behavior.sparkSession, f"{output}/sketches")
    table.replace(traffic.build_daily_visitor_sketches(behavior), DAY_PARTITION)
    return traffic.estimate_rolling_reach(table.read())
