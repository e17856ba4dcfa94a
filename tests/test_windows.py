import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, timestamp_seconds

from shoptide.analytics import items, pages
from shoptide.functions.clock import SLIDING_HOUR, Windows
from shoptide.operators.lateness import build_accepted_spans, with_max_seen_time
from shoptide.operators.ranking import top_n, top_n_of_runs
from shoptide.operators.windows import (
    count_runs,
    count_distinct_runs,
    explode_runs,
    sliding_counts,
)
from tests.support import assert_rows_equal, make_events, make_df, collect_sorted_rows

WINDOW_SPECS = [Windows(10, 10), Windows(12, 3), Windows(10, 4), Windows(7, 1)]


@pytest.fixture(scope="module")
def ticks(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, *"abcdef"]), rng.randrange(4), rng.randrange(300))
        for _ in range(500)
    ]
    return make_df(spark, rows, "key string, member int, epoch_s bigint")


def group_by_native_window(df, windows):
    return df.groupBy(
        "key", windows.of(timestamp_seconds("epoch_s"))["end"].alias("window_end")
    )


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_span_counts_match_native_windows(ticks, windows):
    native_groups = group_by_native_window(ticks, windows)
    assert_rows_equal(
        sliding_counts(ticks, ["key"], windows),
        native_groups.agg(count("*").alias("cnt")),
    )
    distinct_counts = explode_runs(
        count_distinct_runs(ticks, ["key"], "member", windows), windows
    )
    expected = native_groups.agg(
        count_distinct("member").alias("members"), count("*").alias("cnt")
    )
    assert_rows_equal(distinct_counts.select(*expected.columns), expected)


@pytest.mark.parametrize("windows", WINDOW_SPECS[1:3], ids=str)
def test_run_pruning_preserves_top_n(ticks, windows):
    expected = top_n(
        group_by_native_window(ticks, windows).agg(count("*").alias("cnt")),
        ["window_end"],
        "key",
        2,
    )
    ranked = top_n_of_runs(count_runs(ticks, ["key"], windows), windows, "key", 2)
    assert_rows_equal(ranked.select(*expected.columns), expected)


@pytest.mark.parametrize("size, slide", [(10, 0), (10, 11), (-5, -5)])
def test_rejects_invalid_window_size_or_slide(size, slide):
    with pytest.raises(ValueError):
        Windows(size, slide)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    counts = sliding_counts(
        make_df(spark, [(300,)], "epoch_s bigint"), [], SLIDING_HOUR
    )
    assert collect_sorted_rows(counts) == [(end, 1) for end in range(600, 3901, 300)]


def test_ranking_breaks_ties_by_lower_item_id_and_formats_report(spark):
    views = make_events(
        spark, "behavior_events", [(1, item, 1, "pv", 10) for item in (10, 9, 30, 30)]
    )
    ranking = items.hot_items(views, top=2, windows=Windows(60, 60))
    assert collect_sorted_rows(items.format_ranking_reports(ranking)) == [
        (
            60,
            "统计时间：1970-01-01 00:01:00.0\n=============== Top2 ===============\n"
            "NO1: 商品ID = 30 热门度 = 2\nNO2: 商品ID = 9 热门度 = 1\n\n\n",
        )
    ]


def test_static_asset_filter_matches_only_exact_url_suffix(spark):
    urls = [
        "/a.css",
        "/a.js",
        "/a.png",
        "/a.ico",
        "/a.css?v=1",
        "/a.CSS",
        "/a.json",
        "/100%s",
        None,
    ]
    requests = make_events(
        spark, "access_events", [("192.0.2.1", "-", 0, "GET", url) for url in urls]
    )
    [(_, report)] = collect_sorted_rows(
        pages.ranking_reports(
            pages.rank_top_pages(requests, top=9, windows=Windows(5, 5))
        )
    )
    assert report.splitlines()[1:-2] == [
        "=============== Top4 ===============",
        "NO 1: 页面URL = /100%s 浏览量 = 1",
        "NO 2: 页面URL = /a.CSS 浏览量 = 1",
        "NO 3: 页面URL = /a.css?v=1 浏览量 = 1",
        "NO 4: 页面URL = /a.json 浏览量 = 1",
    ]


def test_lateness_is_evaluated_per_window(spark):
    times = [1000, 990, 700, 340, 339]
    requests = make_events(
        spark,
        "access_events",
        [(None, None, time * 1000, "GET", str(time)) for time in times],
    )
    spans = build_accepted_spans(
        with_max_seen_time(requests),
        ["url"],
        pages.PAGE_WINDOWS,
        pages.DISORDER,
        pages.ALLOWED_LATENESS,
    )
    accepted_window_counts = spans.groupBy("url").agg(
        F.sum(col("last") - col("first") + 1)
    )
    assert dict(accepted_window_counts.collect()) == {
        "1000": 120,
        "990": 120,
        "700": 73,
        "340": 1,
    }
    assert collect_sorted_rows(
        pages.find_late_requests(requests).select("url", "behind_ms")
    ) == [("339", 661_000)]
