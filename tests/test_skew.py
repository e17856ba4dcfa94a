"""Test joins on skewed data, where one join key accounts for most rows."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import spark_partition_id

from shoptide.analytics import payments, risk
from shoptide.models import recommendations
from shoptide.operators import cooccurrence
from shoptide.operators.graphs import join_node_values
from shoptide.operators.hot_keys import skew_join
from shoptide.session import settings
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

# These settings make Spark plan tables of a few thousand rows as if they were large.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def has_skew_join(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def numbers(spark):
    with settings(spark, SKEW_JOIN_SETTINGS):
        yield spark.range(30_000, numPartitions=6).withColumnRenamed("id", "seq")


def test_payment_matching_uses_skew_join_for_hot_transaction_at_one_timestamp(numbers):
    payment_events = numbers.selectExpr(
        "seq",
        "string(seq div 29000) AS tx_id",
        "seq AS order_id",
        "seq div 29000 AS epoch_s",
    )
    receipts = payment_events.where("seq % 10000 = 0").selectExpr(
        "*", "'card' AS pay_channel"
    )
    assert has_skew_join(payments.match_payments_to_receipts(payment_events, receipts))


def test_blacklist_filter_uses_skew_join_for_crawler_views(numbers):
    views = numbers.selectExpr(
        "seq", "seq div 29000 AS user_id", "'pv' AS behavior", "seq AS epoch_s"
    )
    assert has_skew_join(
        risk.count_traffic_excluding_blacklisted(
            views, views.selectExpr("*", "1L AS ad_id")
        )
    )


def test_candidate_generation_uses_skew_join_for_top_category_items(numbers):
    columns = (
        "seq AS user_id",
        "seq % 5 AS item_id",
        "0L AS seen_s",
        "1 AS category_id",
        "false AS viewed_later",
    )
    assert has_skew_join(
        recommendations._generate_unseen_candidates(
            numbers.selectExpr(*columns), cutoff=0, top=1
        )
    )


def test_candidates_are_colocated_by_user_except_for_crawlers(numbers):
    user_expr = "if(seq < 15000, -1, seq div 10) AS user_id"
    pairs = numbers.selectExpr(
        user_expr,
        "seq AS item_id",
        "0L AS seen_s",
        "1 AS category_id",
        "false AS viewed_later",
    )
    candidates = recommendations._generate_unseen_candidates(
        pairs, cutoff=0, top=10
    ).withColumn("task", spark_partition_id())
    partitions_per_user = candidates.toPandas().groupby("user_id").task.nunique()
    assert partitions_per_user.pop(-1) > 3
    assert list(partitions_per_user) == [1] * 1500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_and_null_keys_without_aqe(spark, numbers, how):
    skewed_df = numbers.selectExpr(
        "seq", "CASE seq % 3 WHEN 0 THEN 7 WHEN 1 THEN seq END AS key"
    )
    lookup_df = numbers.where("seq < 9000").selectExpr(
        "seq div 2 AS key", "seq AS value"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = skew_join(skewed_df, lookup_df, "key", how)
        unsalted_df = skewed_df.join(lookup_df, "key", how)
        assert_rows_equal(salted_df, unsalted_df)
        assert (
            max_partition_fraction(salted_df)
            < 0.15
            < 0.25
            < max_partition_fraction(unsalted_df)
        )


def test_skew_join_rejects_full_join_and_mismatched_key_types(numbers):
    with pytest.raises(ValueError, match="copies"):
        skew_join(numbers, numbers, "seq", "full")
    with pytest.raises(TypeError, match="same types"):
        skew_join(numbers, numbers.selectExpr("int(seq) AS seq"), "seq")


def test_join_node_values_spreads_hub_edges_across_partitions(spark, numbers):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        edges = numbers.selectExpr("seq AS a", "5L AS b")
        node_values = numbers.selectExpr("seq AS node", "-seq AS minus")
        joined_df = join_node_values(edges, node_values)
        assert joined_df.where("minus_a = -a AND minus_b = -5").count() == 30_000
        assert max_partition_fraction(joined_df) < 0.15


@pytest.mark.parametrize("large_from", [1, 12])
def test_top_cooccurrences_are_exact_regardless_of_large_basket_threshold(
    spark, monkeypatch, large_from
):
    monkeypatch.setattr(cooccurrence, "_LARGE_FROM", large_from)
    rng = random.Random(1)
    baskets = [rng.sample(range(300), size) for size in [250, 100, 40, 12, *[3] * 90]]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranks, expected = Counter(), []
    for (item, other_item), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranks[item] += 1
        expected += [(item, ranks[item], other_item, count)] * (ranks[item] <= 3)
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items = make_df(spark, rows, "basket int, thing int")
    assert collect_sorted_rows(
        cooccurrence.find_top_cooccurrences(basket_items, 3).drop("n_own", "n_other")
    ) == sorted(expected)


def test_top_cooccurrences_avoid_self_join_for_very_large_basket(spark):
    top_pairs = cooccurrence.find_top_cooccurrences(
        spark.range(200_000).selectExpr("1L AS basket", "id AS thing"), 2
    )
    assert collect_sorted_rows(top_pairs.groupBy("other").count()) == [
        (0, 199_999),
        (1, 199_999),
        (2, 2),
    ]
