"""Click fraud scoring trained on manual review labels. Also detects users who stay below the click limit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, log, log1p

from shoptide.analytics.ads import filter_attributable_clicks
from shoptide.functions.clock import DAY, HOUR, MINUTE, SHOP_UTC_OFFSET, period_end_s
from shoptide.functions.predicates import all_not_null
from shoptide.models.logistic import LogisticModel, evaluate_auc
from shoptide.models.versions import find_latest_version, new_version
from shoptide.storage import materialize

FEATURES = (
    "log_clicks",
    "ads_per_click",
    "minutes_per_click",
    "hours_per_click",
    "log_provinces",
    "night_share",
)

_HOLDOUT_MODULUS = 5
_NIGHT_END_S = 6 * HOUR


def build_click_features(clicks: DataFrame) -> DataFrame:
    """Build per-user features: click volume, concentration by ad and time, province count and night-time share."""
    n_clicks = count("*")
    is_night = (col("epoch_s") + SHOP_UTC_OFFSET) % DAY < _NIGHT_END_S
    return (
        filter_attributable_clicks(clicks)
        .groupBy("user_id")
        .agg(
            n_clicks.alias("n_clicks"),
            log(n_clicks).alias("log_clicks"),
            (count_distinct("ad_id") / n_clicks).alias("ads_per_click"),
            (count_distinct(period_end_s(MINUTE)) / n_clicks).alias(
                "minutes_per_click"
            ),
            (count_distinct(period_end_s(HOUR)) / n_clicks).alias("hours_per_click"),
            log1p(count_distinct("province")).alias("log_provinces"),
            (count_if(is_night) / n_clicks).alias("night_share"),
        )
    )


def train(clicks: DataFrame, verdicts: DataFrame, output: str) -> DataFrame:
    """Train a click fraud model on the labels in ``verdicts`` and score every user with a click.

    Writes a new version of ``model.json`` and its ``quality`` metrics on the ``held_out`` set (every fifth user ID).
    """
    is_holdout = col("user_id") % _HOLDOUT_MODULUS == 0
    features = materialize(build_click_features(clicks), "click-features")
    labels = verdicts.where(all_not_null("is_fraud"))

    model = LogisticModel.fit(
        features.join(labels.where(~is_holdout), "user_id"), FEATURES, "is_fraud"
    )
    scores = features.select(
        "user_id", "n_clicks", is_holdout.alias("held_out"), model.score()
    )
    metrics = evaluate_auc(scores.join(labels.where(is_holdout), "user_id"), "is_fraud")
    with new_version(clicks.sparkSession, output) as version:
        model.save(version / "model.json")
        metrics.write.parquet(f"{version.path}/quality")
    return scores


def score(clicks: DataFrame, output: str) -> DataFrame:
    """Score users with the latest model that ``train`` saved in ``output``."""
    model = LogisticModel.load(
        find_latest_version(clicks.sparkSession, output) / "model.json"
    )
    return build_click_features(clicks).select("user_id", "n_clicks", model.score())
