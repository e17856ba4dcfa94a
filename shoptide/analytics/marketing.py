"""Performance metrics for the app's marketing channels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shoptide.functions.clock import HOUR, Windows
from shoptide.functions.predicates import has_behavior, is_promotion, all_not_null
from shoptide.operators.funnels import compute_funnel
from shoptide.operators.windows import sliding_counts

PROMOTION_WINDOWS = Windows(HOUR, 5)
CHANNEL_KEYS = ("channel", "behavior")

_FUNNEL_STAGES = {
    "clicked": "CLICK",
    "downloaded": "DOWNLOAD",
    "installed": "INSTALL",
    "uninstalled": "UNINSTALL",
}


def count_promotions_by_channel(
    events: DataFrame, windows: Windows = PROMOTION_WINDOWS
) -> DataFrame:
    """Count promotion events per channel, behaviour and window."""
    return sliding_counts(events.where(is_promotion()), CHANNEL_KEYS, windows)


def count_total_promotions(
    events: DataFrame, windows: Windows = PROMOTION_WINDOWS
) -> DataFrame:
    """Count promotion events per window."""
    return as_totals(sliding_counts(events.where(is_promotion()), [], windows))


def as_totals(counts: DataFrame) -> DataFrame:
    """Align overall counts with the per-channel schema so that both can be stored in one table."""
    return counts.select(
        *(lit("total").alias(key) for key in CHANNEL_KEYS), "window_end", "cnt"
    )


def build_channel_funnel(events: DataFrame) -> DataFrame:
    """Count the devices per channel that reach each funnel stage: click, download, install and uninstall."""
    funnel_events = events.where(
        all_not_null("user_id") & col("behavior").isin(*_FUNNEL_STAGES.values())
    )
    # Deduplicate first: identical rows have no tiebreaker here, so they could not be split across partitions.
    funnel_events = funnel_events.select(
        "channel", "user_id", "behavior", "epoch_ms"
    ).distinct()
    stages = {name: has_behavior(behavior) for name, behavior in _FUNNEL_STAGES.items()}
    counts = compute_funnel(
        funnel_events, "channel", "user_id", stages, order=["epoch_ms"]
    )
    return counts.withColumn("install_rate", col("installed") / col("clicked"))
