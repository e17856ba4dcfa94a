"""Site traffic metrics: page views and unique visitors from behaviour events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    pmod,
    sequence,
    unix_seconds,
    when,
    xxhash64,
)

from shoptide.functions.clock import (
    DAY,
    HOUR,
    SHOP_UTC_OFFSET,
    SLIDING_HOUR,
    Windows,
    period_end,
    shop_day,
)
from shoptide.functions.predicates import is_view, all_not_null
from shoptide.functions.slots import Bitmap
from shoptide.operators.bitmaps import count_set_bits, build_bitmaps
from shoptide.operators.timeline import ARRIVAL_ORDER, Timeline, count_if
from shoptide.operators.windows import (
    count_distinct_runs,
    explode_runs,
    tumbling_counts,
)
from shoptide.storage import materialize

VISITOR_BITMAP = Bitmap()

# 2 ** 14 HyperLogLog registers: at most 16 KiB, with a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14


def is_visit() -> Column:
    """Match page views with a non-null user ID."""
    return is_view() & all_not_null("user_id")


def filter_visits(events: DataFrame) -> DataFrame:
    return events.where(is_visit())


def visitor_sketch() -> Column:
    """Aggregate user IDs into a fixed-size HyperLogLog sketch for approximate distinct counts."""
    return hll_sketch_agg("user_id", _SKETCH_LG_CONFIG_K)


def label_counts(counts: DataFrame, label: str) -> DataFrame:
    """Project site totals to the output schema: ``label``, ``window_end`` and ``cnt``."""
    return counts.select(lit(label).alias("label"), "window_end", "cnt")


def page_views(events: DataFrame, window_size: int = HOUR) -> DataFrame:
    """Count views per tumbling window. Map-side partial aggregation keeps a busy window from becoming a hot key."""
    return label_counts(tumbling_counts(events.where(is_view()), [], window_size), "pv")


def count_page_views_salted(
    events: DataFrame, window_size: int = HOUR, n_salts: int = 10
) -> DataFrame:
    """Compute ``page_views`` with a salted two-stage aggregation.

    Intended for scans with so many tasks that even their partial counts should be spread across reducers.
    The salt is a deterministic hash of ``seq``, so a retried task sends its rows to the same partitions.
    """
    salted = events.where(is_view()).withColumn(
        "salt", pmod(xxhash64("seq"), lit(n_salts))
    )
    totals = (
        tumbling_counts(salted, ["salt"], window_size)
        .groupBy("window_end")
        .agg(F.sum("cnt").alias("cnt"))
    )
    return label_counts(totals, "pv")


def count_unique_visitors(events: DataFrame, window_size: int = HOUR) -> DataFrame:
    """Return the exact number of distinct visitors per tumbling window."""
    return label_counts(
        filter_visits(events)
        .groupBy(period_end(window_size))
        .agg(count_distinct("user_id").alias("cnt")),
        "uv",
    )


def build_visitor_bitmaps(
    events: DataFrame, window_size: int = HOUR, bitmap: Bitmap = VISITOR_BITMAP
) -> DataFrame:
    """Build a visitor bitmap for each tumbling window, represented as bitmap words."""
    return build_bitmaps(
        _get_distinct_visitors(events, window_size), ["window_end"], bitmap.slot()
    )


def count_bitmap_visitors(bitmaps: DataFrame) -> DataFrame:
    """Count visitors per window as the set bits from ``build_visitor_bitmaps``. Users whose hashes collide count once."""
    return label_counts(count_set_bits(bitmaps, ["window_end"]), "uv")


def compute_running_bitmap_counts(
    events: DataFrame, window_size: int = HOUR, bitmap: Bitmap = VISITOR_BITMAP
) -> DataFrame:
    """Return each view that sets a new bit in its window's bitmap, with the running visitor count."""
    first_views = (
        filter_visits(events)
        .groupBy(period_end(window_size), "user_id")
        .agg(F.min("seq").alias("seq"))
        .groupBy("window_end", bitmap.slot())
        .agg(F.min("seq").alias("seq"), min_by("user_id", "seq").alias("user_id"))
    )
    timeline = Timeline.of(
        materialize(first_views.drop("slot"), "first-views"),
        ["window_end"],
        ARRIVAL_ORDER,
    )
    running_counts = timeline.before(_occupied=count_if()).rows
    return running_counts.select(
        "seq", "window_end", "user_id", (col("_occupied") + 1).alias("cnt")
    )


def measure_bitmap_undercount(
    events: DataFrame,
    hash_widths: Sequence[int] = (12, 20, 29),
    window_size: int = HOUR,
) -> DataFrame:
    """Measure the visitor undercount caused by hash collisions, per window and hash width in bits."""
    # A slot index in a smaller bitmap equals the low bits of the index in a larger one.
    hashed = _get_distinct_visitors(events, window_size).select(
        "window_end", Bitmap(max(hash_widths)).slot()
    )
    hashed = hashed.withColumn("bits", explode(lit(list(hash_widths))))
    slot_counts = hashed.groupBy(
        "window_end", "bits", expr("slot % shiftleft(1L, bits)")
    ).agg(count("*").alias("users"))
    totals = slot_counts.groupBy("window_end", "bits").agg(
        F.sum("users").alias("exact_uv"), count("*").alias("bitmap_uv")
    )
    return totals.withColumn("lost", col("exact_uv") - col("bitmap_uv"))


def count_sliding_unique_visitors(
    events: DataFrame, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Return the exact number of distinct visitors per sliding window."""
    runs = count_distinct_runs(filter_visits(events), [], "user_id", windows)
    return explode_runs(runs, windows).select("window_end", col("members").alias("uv"))


def rollup(events: DataFrame) -> DataFrame:
    """Compute exact view and visitor counts per UTC hour, per shop day and overall in a single scan."""
    hourly = tumbling_counts(events.where(is_view()), ["user_id"], HOUR)
    day_end = period_end(DAY, unix_seconds("window_end") - 1, SHOP_UTC_OFFSET)
    periods = hourly.withColumn("_day_end", day_end).selectExpr(
        "user_id",
        "cnt",
        "stack(3, 'hour', window_end, 'day', _day_end, 'all', NULL) AS (grain, window_end)",
    )
    return periods.groupBy("grain", "window_end").agg(
        F.sum("cnt").alias("pv"), count_distinct("user_id").alias("uv")
    )


def build_daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Build a ``visitor_sketch`` per category and shop day in the ``visitors`` column."""
    views = filter_visits(events).where(all_not_null("category_id"))
    return views.groupBy("category_id", shop_day()).agg(
        visitor_sketch().alias("visitors")
    )


def estimate_rolling_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each category's unique visitors per day and over the trailing ``days`` days from daily sketches."""
    exploded = sketches.withColumn("_age", explode(sequence(lit(0), lit(days - 1))))
    reach = exploded.groupBy(
        "category_id", date_add("shop_day", "_age").alias("shop_day")
    ).agg(
        F.max(when(col("_age") == 0, hll_sketch_estimate("visitors"))).alias("day_uv"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("week_uv"),
    )
    return reach.where(all_not_null("day_uv"))


def _get_distinct_visitors(events: DataFrame, window_size: int) -> DataFrame:
    """Return the distinct visitors per window. Deduplicating first is cheaper than hashing every ID."""
    return filter_visits(events).select(period_end(window_size), "user_id").distinct()
