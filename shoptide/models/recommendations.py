"""Personalized recommendations of items that a user has not viewed yet.

The model assumes that a user picks a category based on their history, then an item based on recent popularity.
Smoothing with pseudo-counts that follow global popularity gives every item a non-zero score.
Item ranking within a category is the same for all users, so a user's best unseen items are near the top of a few
ranked candidate pools (the ``shelf`` column). This gives the exact top N without scoring every user-item pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bool_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoptide.analytics.items import filter_item_views
from shoptide.functions.clock import DAY
from shoptide.functions.predicates import all_not_null
from shoptide.models.history import get_max_event_time
from shoptide.models.versions import new_version
from shoptide.operators.hot_keys import HotKeys
from shoptide.operators.ranking import top_n
from shoptide.operators.timeline import Timeline, count_if
from shoptide.session import small_tasks, get_shuffle_partitions
from shoptide.storage import materialize

_IMAGINED_VIEWS = 10.0
_HALF_LIFE = 2 * DAY

# Popularity is stored as a fixed-point integer with this scale, so that sums are exact.
_UNITS_PER_VIEWER = 1000

# IDs of the global candidate pools, ranked by recent popularity and by total viewers. Both exceed any category ID.
_TRENDING, _MOST_VIEWED = 1 << 40, 1 << 41

_PLACES_PER_TASK = 10_000


def recommend(behavior: DataFrame, output: str, *, top: int = 10) -> DataFrame:
    """Recommend ``top`` unseen items per user, holding out the last day of events for evaluation.

    Writes a new version of ``recommendations`` and ``quality``. The latter counts the recommendations viewed
    on the last day, for both the model and a most-viewed popularity baseline.
    """
    spark = behavior.sparkSession
    cutoff = get_max_event_time(behavior) - DAY
    is_training = col("epoch_s") <= cutoff
    interactions = (
        filter_item_views(behavior)
        .where(all_not_null("user_id"))
        .groupBy("user_id", "item_id")
    )
    interactions = interactions.agg(
        F.max(when(is_training, col("epoch_s"))).alias("seen_s"),
        F.min(when(is_training, col("category_id"))).alias("category_id"),
        bool_or(~is_training).alias("viewed_later"),
    )
    with small_tasks(spark, behavior.count()):
        interactions = materialize(interactions, "viewed-pairs")
    with small_tasks(spark, _estimate_comparison_rows(interactions, top)):
        top_items = top_n(
            _generate_unseen_candidates(interactions, cutoff, top),
            ["user_id", "personal"],
            "item_id",
            top,
            by="score",
        )
        top_items = materialize(
            top_items.select(
                "user_id", "rn", "item_id", "score", "personal", "viewed_later"
            ),
            "best-items",
        )

    is_hit = col("viewed_later")
    is_personalized = col("personal")
    metrics = top_items.agg(
        F.count_if(is_hit & is_personalized).alias("hits"),
        F.count_if(is_hit & ~is_personalized).alias("popularity_hits"),
    )
    with new_version(spark, output) as version:
        metrics.write.parquet(f"{version.path}/quality")
        top_items.where(is_personalized).drop("personal", "viewed_later").write.parquet(
            f"{version.path}/recommendations"
        )
    return spark.read.parquet(f"{version.path}/recommendations")


def _estimate_comparison_rows(interactions: DataFrame, top: int) -> int:
    """Estimate the total number of candidate and interaction rows.

    Each user gets ``top`` candidates per pool, and each interaction adds one more to three pools.
    """
    n_user_pools = approx_count_distinct(
        xxhash64("user_id", "category_id")
    ) + 2 * approx_count_distinct("user_id")
    return interactions.agg(top * n_user_pools + 4 * count("*")).first()[0]


def _generate_unseen_candidates(
    interactions: DataFrame, cutoff: int, top: int
) -> DataFrame:
    """Generate each user's unseen candidate items, scored by the model (``personal``) or by viewer count.

    Candidates are partitioned by user so that the top-N limit can be applied locally. Only hot users,
    such as crawlers, are split across tasks.
    """
    seen = interactions.where(all_not_null("seen_s"))
    candidates = _get_candidate_ranks(seen, top).join(
        materialize(_rank_items_by_pool(seen, cutoff), "shelves"), ["shelf", "place"]
    )
    score = col("interest") * col("category_share") + col("base_score")
    scored = candidates.select(
        "user_id",
        "item_id",
        when(col("shelf") != _MOST_VIEWED, score).alias("model"),
        when(col("shelf") == _MOST_VIEWED, score).alias("viewers"),
    )
    aggregates = [
        F.max(name).alias(name)
        for name in ("model", "viewers", "seen_s", "viewed_later")
    ]
    return (
        HotKeys.of(interactions, "user_id")
        .aggregate(
            scored.unionByName(
                interactions.drop("category_id"), allowMissingColumns=True
            ),
            "item_id",
            *aggregates,
        )
        .where(~all_not_null("seen_s"))
        .selectExpr(
            "user_id",
            "item_id",
            "viewed_later",
            "stack(2, true, model, false, viewers) AS (personal, score)",
        )
        .where(all_not_null("score"))
    )


def _rank_items_by_pool(seen: DataFrame, cutoff: int) -> DataFrame:
    """Compute each item's rank (``place``) in the pool of its most frequent category and in both global pools."""
    decay_weight = ceil(
        F.pow(0.5, (cutoff - col("seen_s")) / _HALF_LIFE) * _UNITS_PER_VIEWER
    )
    items = (
        seen.groupBy("item_id", "category_id")
        .agg(
            count("*").alias("viewers"),
            F.sum(greatest(decay_weight, lit(1))).alias("popularity"),
        )
        .groupBy("item_id")
        .agg(
            F.max(struct("viewers", "category_id"))["category_id"].alias("category_id"),
            F.sum("viewers").alias("viewers"),
            F.sum("popularity").alias("popularity"),
        )
    )
    items = materialize(items, "items")
    categories = materialize(
        items.groupBy("category_id").agg(F.sum("popularity").alias("in_category")),
        "categories",
    )
    total_popularity = categories.agg(F.sum("in_category")).first()[0] or 1

    is_baseline = col("shelf") == _MOST_VIEWED
    prior_score = col("popularity") * (_IMAGINED_VIEWS / total_popularity)
    pool_items = _explode_candidate_pools(
        items.join(categories, "category_id", "left")
    ).select(
        "shelf",
        "item_id",
        (-when(is_baseline, col("viewers")).otherwise(col("popularity"))).alias(
            "order"
        ),
        zeroifnull(col("popularity") / col("in_category")).alias("category_share"),
        when(is_baseline, col("viewers")).otherwise(prior_score).alias("base_score"),
    )
    return (
        Timeline.of(pool_items, ["shelf"], ["order", "item_id"])
        .before(place=count_if())
        .rows.drop("order")
    )


def _get_candidate_ranks(seen: DataFrame, top: int) -> DataFrame:
    """Return the ranks in each pool that may hold a user's top unseen items, with their ``interest`` in the pool."""
    user_pools = (
        _explode_candidate_pools(seen)
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("n_seen"))
    )
    max_rank = col("n_seen") + (top - 1)
    # Crawlers have seen much of the catalogue, so split their rank ranges across tasks to avoid skew.
    rank_ranges = user_pools.withColumn(
        "start", explode(sequence(lit(0), max_rank, lit(_PLACES_PER_TASK)))
    )
    return rank_ranges.repartition(
        get_shuffle_partitions(seen.sparkSession), "user_id", "start"
    ).select(
        "user_id",
        "shelf",
        explode(
            sequence("start", least(max_rank, col("start") + (_PLACES_PER_TASK - 1)))
        ).alias("place"),
        when(col("shelf") < _TRENDING, col("n_seen")).otherwise(0).alias("interest"),
    )


def _explode_candidate_pools(rows: DataFrame) -> DataFrame:
    pool_ids = array("category_id", lit(_TRENDING), lit(_MOST_VIEWED))
    return rows.withColumn("shelf", explode(pool_ids)).where(all_not_null("shelf"))
