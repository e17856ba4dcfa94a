"""Test model quality on held-out data and check for data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, unix_seconds, when

from shoptide.functions.clock import DAY
from shoptide.models import click_fraud, forecast, propensity, recommendations, segments
from shoptide.models.history import get_max_event_time
from shoptide.sources.tables import read_events, read_table
from tests.support import assert_rows_equal, make_events, collect_sorted_rows


@pytest.fixture(scope="module")
def behavior(spark, shop_dir):
    return read_events(spark, shop_dir, "behavior_events")


@pytest.fixture(scope="module")
def awkward_behavior(spark, awkward_dir):
    return read_events(spark, awkward_dir, "behavior_events")


def roc_area(predictions):
    positives, negatives = (
        np.array([score for score, label in predictions if label == target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_click_fraud_detects_held_out_users_without_label_leakage(
    spark, shop_dir, tmp_path
):
    clicks = read_events(spark, shop_dir, "ad_click_events")
    labels = read_table(spark, shop_dir, "fraud_reviews")
    scores = click_fraud.train(clicks, labels, f"{tmp_path}/a")
    auc = roc_area(
        scores.where("held_out")
        .join(labels, "user_id")
        .select("score", "is_fraud")
        .collect()
    )
    assert auc >= 0.8
    assert spark.read.parquet(
        f"{tmp_path}/a/v1/quality"
    ).first().roc_area == pytest.approx(auc)
    assert_rows_equal(
        click_fraud.score(clicks, f"{tmp_path}/a"), scores.drop("held_out")
    )

    flipped_labels = labels.withColumn(
        "is_fraud", col("is_fraud") != (col("user_id") % 5 == 0)
    )
    assert_rows_equal(
        click_fraud.train(clicks, flipped_labels, f"{tmp_path}/b"), scores
    )

    # An incomplete model version from a failed run is ignored and does not block the next run.
    (tmp_path / "a/v2/quality").mkdir(parents=True)
    assert_rows_equal(
        click_fraud.score(clicks, f"{tmp_path}/a"), scores.drop("held_out")
    )
    click_fraud.train(clicks, labels.limit(0), f"{tmp_path}/a")
    assert collect_sorted_rows(
        click_fraud.score(clicks, f"{tmp_path}/a").select("score").distinct()
    ) == [(0.5,)]
    assert (tmp_path / "a/v1/model.json").exists()


def test_single_class_labels_produce_constant_score(spark, awkward_dir, tmp_path):
    labels = read_table(spark, awkward_dir, "fraud_reviews").where("is_fraud")
    scores = click_fraud.train(
        read_events(spark, awkward_dir, "ad_click_events"), labels, str(tmp_path)
    ).collect()
    assert len({row.score for row in scores}) == 1 and 0 <= scores[0].score <= 1
    assert {row.user_id for row in scores if row.held_out} == {0, -5}


def test_propensity_predicts_purchases_without_future_leakage(
    spark, behavior, tmp_path
):
    scores = propensity.train(behavior, f"{tmp_path}/a")
    assert roc_area(scores.select("score", "bought").collect()) >= 0.62

    is_future = col("epoch_s") > get_max_event_time(behavior) - DAY
    past_events = (
        behavior.where(~is_future & col("user_id").isNotNull())
        .groupBy("user_id")
        .count()
    )
    assert_rows_equal(
        scores.select("user_id", col("past_events").alias("count")), past_events
    )
    modified_behavior = behavior.withColumn(
        "behavior", when(is_future, "buy").otherwise(col("behavior"))
    )
    assert_rows_equal(
        propensity.train(modified_behavior, f"{tmp_path}/b").drop("bought"),
        scores.drop("bought"),
    )
    assert (
        propensity.score(behavior, f"{tmp_path}/a")
        .where("score BETWEEN 0 AND 1")
        .count()
        >= scores.count()
    )


def check_recommendations(behavior, output):
    """Validate the recommendations and return hit counts for the model and the popularity baseline."""
    cutoff = get_max_event_time(behavior) - DAY
    seen, held_out_views = defaultdict(set), set()
    for row in (
        behavior.where("behavior = 'pv'")
        .dropna(subset=["user_id", "item_id"])
        .collect()
    ):
        if row.epoch_s <= cutoff:
            seen[row.user_id].add(row.item_id)
        else:
            held_out_views.add((row.user_id, row.item_id))
    viewer_counts = Counter(item for items in seen.values() for item in items)
    items_by_popularity = sorted(
        viewer_counts, key=lambda item: (-viewer_counts[item], item)
    )

    recommended = defaultdict(list)
    for row in (
        recommendations.recommend(behavior, output)
        .orderBy(desc("score"), "item_id")
        .collect()
    ):
        recommended[row.user_id].append(row.item_id)
        assert row.rn == len(recommended[row.user_id]) and np.isfinite(row.score)
    assert set(recommended) <= set(seen)
    hits = popularity_hits = 0
    for user, items in seen.items():
        unseen = [item for item in items_by_popularity if item not in items]
        assert (
            len(set(recommended[user]) & set(unseen))
            == len(recommended[user])
            == min(10, len(unseen))
        )
        hits += sum((user, item) in held_out_views for item in recommended[user])
        popularity_hits += sum((user, item) in held_out_views for item in unseen[:10])
    assert tuple(
        behavior.sparkSession.read.parquet(f"{output}/v1/quality").first()
    ) == (hits, popularity_hits)
    return hits, popularity_hits


def test_recommendations_beat_popularity_baseline(behavior, tmp_path):
    hits, popularity_hits = check_recommendations(behavior, str(tmp_path))
    assert hits >= 1.2 * popularity_hits


def test_recommendations_with_too_few_unseen_items(
    awkward_behavior, fine_slices, monkeypatch, tmp_path
):
    monkeypatch.setattr(recommendations, "_PLACES_PER_TASK", 3)
    check_recommendations(awkward_behavior, str(tmp_path))


def test_forecast_beats_flat_baseline(spark, behavior, tmp_path):
    result = forecast.backtest(behavior, str(tmp_path)).toPandas()
    assert set(result.groupby("category_id").window_end.nunique()) == {24}
    metrics = spark.read.parquet(f"{tmp_path}/v1/quality").first()
    assert metrics.squared_error == pytest.approx(
        ((result.actual_pv - result.predicted_pv) ** 2).sum()
    )
    assert metrics.squared_error <= 0.9 * metrics.flat_squared_error


def test_forecast_covers_known_categories_and_excludes_test_day_from_training(
    spark, tmp_path
):
    midnight = 16 * 3600
    views = [
        (1, midnight),
        (1, midnight + 1),
        (1, midnight + 2 * DAY),
        (1, midnight + 5 * DAY + 3600),
    ]
    views += [(2, midnight + 5 * DAY), (None, midnight + 9 * DAY)]
    history = make_events(
        spark,
        "behavior_events",
        [(1, 1, category, "pv", time) for category, time in views],
    )
    result = forecast.backtest(history, str(tmp_path)).withColumn(
        "window_end", unix_seconds("window_end")
    )
    assert sorted(map(tuple, result.collect())) == [
        (1, midnight + 5 * DAY + 3600 * (hour + 1), int(hour == 1), 1.5 * (hour == 0))
        for hour in range(24)
    ]


def test_segments_have_low_within_cluster_variance(spark, behavior, tmp_path):
    users = segments.segment_visitors(behavior, str(tmp_path)).toPandas()
    features = np.log1p(users[["n_views", "n_favs", "n_carts", "n_buys"]])
    within_cluster_sse = (
        ((features - features.groupby(users.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    sizes = dict(
        spark.read.parquet(f"{tmp_path}/v1/segments")
        .select("segment", "users")
        .collect()
    )
    assert sizes == Counter(users.segment) and set(sizes) == set(range(5))


def test_fewer_distinct_feature_vectors_than_segments(spark, tmp_path):
    history = make_events(
        spark,
        "behavior_events",
        [(1, 1, 1, "pv", 0), (2, 1, 1, "pv", 0), (3, 1, 1, None, 0)],
    )
    users = segments.segment_visitors(history, str(tmp_path))
    assert sorted(users.select("user_id", "segment").collect()) == [(1, 0), (2, 0)]
