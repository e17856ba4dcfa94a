"""Next-day purchase propensity model, trained on the user behavior that preceded past purchases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, log1p, when

from shoptide.functions.clock import DAY, HOUR
from shoptide.functions.predicates import has_behavior, all_not_null
from shoptide.models.history import get_max_event_time
from shoptide.models.logistic import LogisticModel, evaluate_auc
from shoptide.models.versions import find_latest_version, new_version
from shoptide.storage import materialize

_BEHAVIORS = ("pv", "fav", "cart", "buy")
FEATURES = (
    *(
        f"{period}_{behavior}"
        for period in ("all", "last_day")
        for behavior in _BEHAVIORS
    ),
    "hours_idle",
)


def build_feature_snapshots(
    events: DataFrame, snapshot_times: Sequence[int]
) -> DataFrame:
    """Build point-in-time features and the next-day ``bought`` label per user and snapshot time ``at_s``.

    Snapshots before a user's first event are excluded.
    """
    age = col("at_s") - col("epoch_s")
    periods = {"all": age >= 0, "last_day": age.between(0, DAY - 1)}
    count_features = [
        log1p(count_if(in_period & has_behavior(behavior))).alias(
            f"{period}_{behavior}"
        )
        for period, in_period in periods.items()
        for behavior in _BEHAVIORS
    ]
    return (
        events.where(all_not_null("user_id"))
        .withColumn("at_s", explode(lit(list(snapshot_times)).cast("array<bigint>")))
        .where(age >= -DAY)
        .groupBy("user_id", "at_s")
        .agg(
            count_if(age >= 0).alias("past_events"),
            (count_if((age < 0) & has_behavior("buy")) > 0).alias("bought"),
            log1p(F.min(when(age >= 0, age)) / HOUR).alias("hours_idle"),
            *count_features,
        )
        .where(col("past_events") > 0)
    )


def train(behavior: DataFrame, output: str, *, training_days: int = 3) -> DataFrame:
    """Train the model and return each user's score and label as of one day before the last event.

    Training uses the ``training_days`` before that cutoff and no data after it.
    Writes a new version containing ``model.json`` and ``quality`` metrics for the held-out last day.
    """
    cutoff = get_max_event_time(behavior) - DAY
    snapshots = materialize(
        build_feature_snapshots(
            behavior, [cutoff - days_ago * DAY for days_ago in range(training_days + 1)]
        ),
        "snapshots",
    )

    model = LogisticModel.fit(snapshots.where(col("at_s") < cutoff), FEATURES, "bought")
    scores = snapshots.where(col("at_s") == cutoff).select(
        "user_id", "past_events", "bought", model.score()
    )
    with new_version(behavior.sparkSession, output) as version:
        model.save(version / "model.json")
        evaluate_auc(scores, "bought").write.parquet(f"{version.path}/quality")
    return scores


def score(behavior: DataFrame, output: str) -> DataFrame:
    """Score users for the day after the last event, using the latest model saved by ``train`` in ``output``."""
    model = LogisticModel.load(
        find_latest_version(behavior.sparkSession, output) / "model.json"
    )
    return build_feature_snapshots(behavior, [get_max_event_time(behavior)]).select(
        "user_id", "past_events", model.score()
    )
