"""Item popularity: view counts and rankings over sliding windows of behaviour events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    row_number,
    timestamp_seconds,
    unix_seconds,
)

from shoptide.functions.clock import SLIDING_HOUR, Windows, shop_day
from shoptide.functions.predicates import is_view, all_not_null
from shoptide.operators.lateness import (
    build_accepted_spans,
    with_on_time_count,
    with_max_seen_time,
)
from shoptide.operators.ranking import diff_rankings, format_reports, top_n_of_runs
from shoptide.operators.windows import (
    sum_spans,
    count_runs,
    count_spans,
    count_distinct_runs,
    sliding_counts,
)
from shoptide.session import small_tasks, estimate_shuffle_partitions
from shoptide.storage import materialize

TOP_ITEMS = 5
RANKING_COLUMNS = ("window_end", "rn", "item_id", "cnt")

# One line of the top items report: rank, item id and view count.
_REPORT_LINE_TEMPLATE = "NO%d: 商品ID = %d 热门度 = %d"

_COUNT_VIEWS_SQL = """
    SELECT item_id, window.end AS window_end, count(*) AS cnt
    FROM {view}
    WHERE behavior = 'pv' AND item_id IS NOT NULL
    GROUP BY item_id, window(ts, '{size:d} seconds', '{slide:d} seconds')
"""

_RANK_COUNTS_SQL = """
    SELECT window_end, rn, item_id, cnt
    FROM (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rn FROM {counts})
    WHERE rn <= {top:d}
"""


def filter_item_views(events: DataFrame) -> DataFrame:
    return events.where(is_view() & all_not_null("item_id"))


def count_item_views(
    events: DataFrame,
    windows: Windows = SLIDING_HOUR,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count views per item and window, returning ``item_id``, ``window_end`` and ``cnt``."""
    return sliding_counts(
        filter_item_views(events), ["item_id"], windows, num_partitions
    )


def hot_items(
    events: DataFrame, top: int = TOP_ITEMS, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Return the most viewed items per window, breaking ties by lowest item id."""
    runs = count_runs(filter_item_views(events), ["item_id"], windows)
    return top_n_of_runs(runs, windows, "item_id", top).select(*RANKING_COLUMNS)


def build_view_counts_sql(view: str, windows: Windows = SLIDING_HOUR) -> str:
    """Build ``count_item_views`` as Spark SQL over a table or stream with ``item_id``, ``behavior`` and ``ts``."""
    return _COUNT_VIEWS_SQL.format(view=view, size=windows.size, slide=windows.slide)


def rank_top_items_sql(
    events: DataFrame,
    top: int = TOP_ITEMS,
    windows: Windows = SLIDING_HOUR,
    view: str = "behavior_history",
) -> DataFrame:
    """Eagerly run ``hot_items`` as one SQL statement. The events stay registered as the temp view ``view``."""
    events.select(
        "item_id", "behavior", timestamp_seconds("epoch_s").alias("ts")
    ).createOrReplaceTempView(view)
    statement = _RANK_COUNTS_SQL.format(
        counts=f"({build_view_counts_sql(view, windows)})", top=top
    )
    with small_tasks(events.sparkSession, _estimate_max_count_rows(events, windows)):
        return materialize(events.sparkSession.sql(statement), "hot-items")


def rank_top_items_from_counts_view(
    events: DataFrame,
    top: int = TOP_ITEMS,
    windows: Windows = SLIDING_HOUR,
    view: str = "item_view_counts",
) -> DataFrame:
    """Compute ``hot_items`` in SQL from the window counts, which stay registered as the temp view ``view``.

    Ranking sorts all counts in a partition, so item views are counted first to give ``view`` enough partitions.
    """
    num_partitions = estimate_shuffle_partitions(
        events.sparkSession, _estimate_max_count_rows(events, windows)
    )
    count_item_views(events, windows, num_partitions).createOrReplaceTempView(view)
    return events.sparkSession.sql(_RANK_COUNTS_SQL.format(counts=view, top=top))


def _estimate_max_count_rows(events: DataFrame, windows: Windows) -> int:
    """Return an upper bound on the row count of ``count_item_views``. Triggers a Spark job."""
    return filter_item_views(events).count() * windows.overlap


def format_ranking_reports(ranking: DataFrame) -> DataFrame:
    """Format each window's item ranking as a text report for operators."""
    return format_reports(ranking, "item_id", _REPORT_LINE_TEMPLATE)


def compute_ranking_corrections(
    events: DataFrame, top: int = TOP_ITEMS, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Compute the retractions and additions that apply late views to the rankings published at each window end."""
    spans = with_on_time_count(
        build_accepted_spans(
            filter_item_views(with_max_seen_time(events)),
            ["item_id"],
            windows,
            disorder=0,
        )
    )
    runs = sum_spans(spans, ["item_id"], windows, ["first_cnt", "cnt"])
    count_versions = runs.selectExpr(
        "item_id",
        "first",
        "last",
        "stack(2, false, first_cnt, true, cnt) AS (is_add, cnt)",
    )
    ranked = top_n_of_runs(
        count_versions.where(col("cnt") > 0), windows, "item_id", top, groups=["is_add"]
    )
    return diff_rankings(ranked.select("is_add", *RANKING_COLUMNS))


def rank_top_items_by_category(
    events: DataFrame, top: int = TOP_ITEMS, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Return each category's top items by distinct viewers, a metric that reloads and crawlers can't inflate."""
    views = filter_item_views(events).where(all_not_null("user_id", "category_id"))
    runs = count_distinct_runs(
        views, ["item_id", "category_id"], "user_id", windows
    ).withColumnRenamed("members", "viewers")
    ranked = top_n_of_runs(
        runs, windows, "item_id", top, by="viewers", groups=["category_id"]
    )
    return ranked.select("window_end", "category_id", "rn", "item_id", "viewers", "cnt")


def find_ranking_streaks(
    ranking: DataFrame, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Find each item's streaks of consecutive ranked windows. The per-item sort has at most one row per window."""
    row_num = (
        row_number()
        .over(Window.partitionBy("item_id").orderBy("window_end"))
        .cast("bigint")
    )
    return (
        ranking.withColumn(
            "_streak", unix_seconds("window_end") - row_num * windows.slide
        )
        .groupBy("item_id", "_streak")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            count("*").alias("n_windows"),
            F.min("rn").alias("best_rn"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("_streak")
    )


def rank_trending_items(
    events: DataFrame, top: int = TOP_ITEMS, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Return the items with the largest increase in views over the previous non-overlapping window."""
    shift = windows.overlap
    spans = count_spans(filter_item_views(events), ["item_id"], windows).selectExpr(
        "item_id",
        f"stack(2, first, last, cnt, 0L, first + {shift}, last + {shift}, 0L, cnt) AS (first, last, cnt, prev_cnt)",
    )
    runs = sum_spans(spans, ["item_id"], windows, ["cnt", "prev_cnt"])
    gains = runs.withColumn("gain", col("cnt") - col("prev_cnt")).where(col("gain") > 0)
    return top_n_of_runs(gains, windows, "item_id", top, by="gain").select(
        *RANKING_COLUMNS, "prev_cnt", "gain"
    )


def find_frequent_items(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the items with at least ``min_share`` of each day's views, using a fixed-size frequent-items sketch.

    The count error is less than ``min_share / 4`` of the day's views, so there are no false negatives
    and no item below ``min_share / 2`` is returned.
    """
    sketch = call_function(
        "approx_top_k",
        col("item_id"),
        lit(round(2 / min_share)),
        lit(round(20 / min_share)),
    )
    daily_top_k = (
        filter_item_views(events)
        .groupBy(shop_day())
        .agg(count("*").alias("day_views"), sketch.alias("_items"))
    )
    candidates = daily_top_k.select(
        "shop_day", inline("_items").alias("item_id", "cnt_estimate"), "day_views"
    )
    return candidates.where(col("cnt_estimate") >= 0.75 * min_share * col("day_views"))
