"""Page request counts and rankings from web server access logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    lag,
    posexplode,
    row_number,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from shoptide.functions.clock import MINUTE, Windows
from shoptide.functions.predicates import is_page_request, all_not_null
from shoptide.operators.graphs import compute_pagerank
from shoptide.operators.lateness import get_dropped_late_events, with_max_seen_time
from shoptide.operators.ranking import format_reports, top_n, top_n_of_runs
from shoptide.operators.timeline import Timeline
from shoptide.operators.windows import count_runs, explode_runs, sliding_counts
from shoptide.storage import materialize

TOP_PAGES = 3
PAGE_WINDOWS = Windows(10 * MINUTE, 5)
RANKING_COLUMNS = ("window_end", "rn", "url", "cnt")

# A window first fires DISORDER seconds after its end, then accepts late updates for ALLOWED_LATENESS seconds.
DISORDER = 1
ALLOWED_LATENESS = MINUTE

# One line of the top pages report: rank, URL and request count.
_REPORT_LINE_TEMPLATE = "NO %d: 页面URL = %s 浏览量 = %d"


def count_page_requests(
    requests: DataFrame, windows: Windows = PAGE_WINDOWS
) -> DataFrame:
    """Count page requests per URL and window, including all late arrivals."""
    return sliding_counts(requests.where(is_page_request()), ["url"], windows)


def rank_top_pages(
    requests: DataFrame, top: int = TOP_PAGES, windows: Windows = PAGE_WINDOWS
) -> DataFrame:
    """Return the most requested pages per window, including all late arrivals."""
    runs = count_runs(requests.where(is_page_request()), ["url"], windows)
    return top_n_of_runs(runs, windows, "url", top).select(*RANKING_COLUMNS)


def ranking_reports(ranking: DataFrame) -> DataFrame:
    """Format each window's page ranking as a text report for operators."""
    return format_reports(ranking, "url", _REPORT_LINE_TEMPLATE)


def find_late_requests(
    requests: DataFrame,
    windows: Windows = PAGE_WINDOWS,
    watermark_delay: int = DISORDER,
    allowed_lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the page requests that a streaming job drops as too late for every window, with their lag."""
    page_requests = with_max_seen_time(requests, "epoch_ms").where(is_page_request())
    page_requests = page_requests.withColumns(
        {"behind_ms": col("seen") - col("epoch_ms"), "seen": floor(col("seen") / 1000)}
    )
    return get_dropped_late_events(
        page_requests, windows, watermark_delay, allowed_lateness
    ).drop("seen", "epoch_s")


def build_ranking_versions(
    spans: DataFrame, runs: DataFrame, top: int, windows: Windows, watermark_delay: int
) -> DataFrame:
    """Build every version of each window's page ranking from arrival spans and their runs with ``first_cnt``.

    The first version is published when the window fires. A new one follows each second of stream
    time in which late requests changed the ranking, so busy windows don't flood a dashboard.
    """
    fired_s = (unix_seconds("window_end") + watermark_delay).alias("published_s")
    initial_cols = ["window_end", "url", fired_s, col("first_cnt").alias("cnt")]
    initial_ranking = top_n_of_runs(
        runs.where(col("first_cnt") > 0), windows, "url", top, by="first_cnt"
    )

    late_counts = (
        explode_runs(spans.where(all_not_null("revised_at")), windows)
        .groupBy("window_end", "url", (col("revised_at") + 1).alias("published_s"))
        .agg(F.sum("cnt").alias("cnt"))
    )
    cumulative_window = Window.partitionBy("window_end", "url").orderBy("published_s")
    revised_totals = (
        explode_runs(runs.where(col("cnt") > col("first_cnt")), windows)
        .select(*initial_cols)
        .unionByName(late_counts)
        .withColumn("cnt", F.sum("cnt").over(cumulative_window))
        .where(col("published_s") > fired_s)
    )

    # Counts only increase, so an update can enter the ranking only if it is among the top N updates of its second.
    candidates = top_n(revised_totals, ["window_end", "published_s"], "url", top).drop(
        "rn"
    )
    return _replay_ranking_updates(
        candidates.unionByName(initial_ranking.select(*initial_cols)), top
    )


def _replay_ranking_updates(candidates: DataFrame, top: int) -> DataFrame:
    """Replay each window's candidates (at most ``top`` per second of lateness) and keep the rankings that changed."""
    entry = struct((-col("cnt")).alias("minus_cnt"), "url")
    version_window = Window.partitionBy("window_end").orderBy("published_s")
    best_per_page = F.filter(
        "_known", lambda x, i: array_position("_known.url", x["url"]) == i + 1
    )
    versions = (
        candidates.groupBy("window_end", "published_s")
        .agg(collect_list(entry).alias("_new"))
        .withColumn(
            "_known", sort_array(flatten(collect_list("_new").over(version_window)))
        )
        .withColumn("_ranking", F.slice(best_per_page, 1, top))
        .withColumn(
            "_unchanged",
            col("_ranking").eqNullSafe(lag("_ranking").over(version_window)),
        )
        .where(~col("_unchanged"))
        .withColumn("version", row_number().over(version_window))
    )
    return versions.select("*", posexplode("_ranking")).select(
        "window_end",
        "version",
        timestamp_seconds("published_s").alias("published_at"),
        (col("pos") + 1).alias("rn"),
        "col.url",
        (-col("col.minus_cnt")).alias("cnt"),
    )


def compute_page_rank(
    requests: DataFrame, max_gap_s: int = 30 * MINUTE, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the page navigation graph.

    A transition links two different pages requested consecutively from one IP address, at most
    ``max_gap_s`` seconds apart. ``score`` is the page's PageRank over these transitions.
    """
    page_requests = requests.where(is_page_request() & all_not_null("ip"))
    requests_with_prev = (
        Timeline.of(page_requests, ["ip"], ["epoch_ms", "seq"])
        .previous("_from", struct("url", "epoch_ms"))
        .rows
    )
    prev_request = get("_from", 0)
    is_transition = (prev_request["url"] != col("url")) & (
        col("epoch_ms") - prev_request["epoch_ms"] <= max_gap_s * 1000
    )
    edges = requests_with_prev.groupBy(
        when(is_transition, prev_request["url"]).alias("source"),
        col("url").alias("target"),
    )
    edges = materialize(edges.agg(count("*").alias("weight")), "page-arrivals")

    weighted_in_degree = F.sum(
        when(all_not_null("source"), col("weight")).otherwise(0)
    ).alias("moves_in")
    nodes = edges.groupBy(col("target").alias("node")).agg(weighted_in_degree)
    return compute_pagerank(
        nodes, edges.where(all_not_null("source")), damping
    ).withColumnRenamed("node", "url")
