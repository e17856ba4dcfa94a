"""Shopper analytics: conversion funnels, cart abandonment, co-purchases and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from shoptide.analytics.traffic import filter_visits
from shoptide.functions.clock import MINUTE, shop_day
from shoptide.functions.predicates import has_behavior, is_view, all_not_null
from shoptide.operators.cooccurrence import find_top_cooccurrences
from shoptide.operators.funnels import compute_funnel
from shoptide.operators.patterns import match_followed_by
from shoptide.storage import materialize

CART_TIMEOUT = 15 * MINUTE


def count_user_activity(events: DataFrame) -> DataFrame:
    """Count views, favourites, cart additions and purchases for each non-null user ID."""
    behaviors = {"n_views": "pv", "n_favs": "fav", "n_carts": "cart", "n_buys": "buy"}
    user_events = events.where(
        all_not_null("user_id") & col("behavior").isin(*behaviors.values())
    )
    return user_events.groupBy("user_id").agg(
        *(
            count_if(has_behavior(behavior)).alias(name)
            for name, behavior in behaviors.items()
        )
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the users at each stage of the ordered view, cart and purchase funnel for each item."""
    funnel_events = events.where(
        all_not_null("user_id", "item_id") & col("behavior").isin("pv", "cart", "buy")
    )
    stages = {
        "viewers": is_view(),
        "carters": has_behavior("cart"),
        "buyers": has_behavior("buy"),
    }
    return compute_funnel(funnel_events, "item_id", "user_id", stages).withColumn(
        "conversion", col("buyers") / col("viewers")
    )


def is_cart_or_purchase() -> Column:
    """Match cart additions and purchases with non-null user and item IDs."""
    return all_not_null("user_id", "item_id") & col("behavior").isin("cart", "buy")


def find_abandoned_carts(events: DataFrame, timeout: int = CART_TIMEOUT) -> DataFrame:
    """Return cart additions where the same user did not go on to buy the item before ``deadline_s``."""
    filtered_events = events.where(is_cart_or_purchase())
    carts = match_followed_by(
        filtered_events,
        ["user_id", "item_id"],
        has_behavior("cart"),
        has_behavior("buy"),
        timeout,
    )
    return carts.where(~col("followed")).select(
        "seq",
        "user_id",
        "item_id",
        col("epoch_s").alias("cart_s"),
        (col("epoch_s") + timeout).alias("deadline_s"),
    )


def find_co_purchased_items(events: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` items that share the most buyers with each item, regardless of purchase time.

    ``confidence`` is the fraction of the item's buyers who also bought the other item. ``lift`` is
    ``confidence`` divided by the fraction of all buyers who bought the other item.
    """
    purchases = events.where(has_behavior("buy") & all_not_null("user_id", "item_id"))
    basket_items = materialize(
        purchases.selectExpr("user_id AS basket", "item_id AS thing").distinct(),
        "bought",
    )
    n_buyers = basket_items.select("basket").distinct().count()
    confidence = col("n_shared") / col("n_own")
    return find_top_cooccurrences(basket_items, top).select(
        col("thing").alias("item_id"),
        "rn",
        col("other").alias("other_item_id"),
        col("n_shared").alias("shared_buyers"),
        confidence.alias("confidence"),
        (confidence * n_buyers / col("n_other")).alias("lift"),
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute retention by ``day_offset``, grouping users into cohorts by the shop day of their first visit."""
    active_days = filter_visits(events).select("user_id", shop_day()).distinct()
    cohort_activity = active_days.withColumn(
        "cohort_day", F.min("shop_day").over(Window.partitionBy("user_id"))
    )
    return (
        cohort_activity.groupBy(
            "cohort_day", datediff("shop_day", "cohort_day").alias("day_offset")
        )
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )
