"""Tests for streaming output timing, late and rejected records, and state eviction. All log lines are synthetic."""

import threading
import time
from collections import Counter

import pytest

from shoptide.functions.clock import Windows
from shoptide.jobs import (
    ads,
    items,
    logins,
    marketing,
    orders,
    pages,
    payments,
    traffic,
)
from shoptide.plans.common import ACCESS_EVENTS, table_source
from shoptide.plans.pages import hot_pages_revision_feed
from shoptide.streaming.run import UNBOUNDED_WATERMARK_DELAY, Mode, Run
from tests.awkward import SHOP_MIDNIGHT
from tests.live import LiveLog
from tests.support import add_file, query_duckdb, collect_sorted_rows


def test_closing_hourly_window_emits_count_and_evicts_visitor_state(spark, tmp_path):
    log = LiveLog(spark, tmp_path, traffic.unique_visitors, "behavior", disorder=5)
    log.add(["1,1,1,pv,0", "+01,1,1,pv,3599", "broken", "3,1,1,pv,3604"])
    assert log.output("counts", "window_end", "cnt") == []
    log.add(["2,1,1,pv,3599", "3,1,1,pv,3605"])
    assert log.output("counts", "window_end", "cnt") == [(3600, 2)]
    assert log.output("rejected", "seq", "line", "reason") == [
        (3, "broken", "too_few_fields")
    ]
    state = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(f"{log.run.checkpoint.path}/queries/counts")
    )
    assert collect_sorted_rows(state.select("key.user_id")) == [(3,)]


def test_changelog_retraction_matches_existing_row(spark, tmp_path):
    log = LiveLog(
        spark,
        tmp_path,
        items.hot_items_changelog,
        "behavior",
        top=2,
        windows=Windows(60, 60),
    )
    log.add(["1,7,1,pv,10", "1,7,1,pv,10", "1,8,1,pv,10", "1,9,1,pv,10"])
    log.add(["1,9,1,pv,11"])
    assert log.output("changelog", "batch_id", "is_add", "rn", "item_id", "cnt") == [
        (0, True, 1, 7, 2),
        (0, True, 2, 8, 1),
        (2, False, 2, 8, 1),
        (2, True, 2, 9, 2),
    ]
    assert spark.table("behavior_stream").columns == ["item_id", "behavior", "ts"]


def test_hot_items_reports_each_window_and_rejects_each_invalid_message_once(
    spark, awkward_dir, tmp_path
):
    run = Run(spark, tmp_path)
    items.hot_items(table_source(awkward_dir, "behavior_messages"), run)
    ranked_windows = run.table("ranking").read().select("window_end").distinct()
    assert collect_sorted_rows(
        run.table("reports").read().select("window_end")
    ) == collect_sorted_rows(ranked_windows)
    rejected = collect_sorted_rows(
        run.table("rejected").read().select("msg_offset", "partition_no", "reason")
    )
    assert rejected[:4] == [
        (0, 0, "missing"),
        (0, 1, "undecodable"),
        (1, 0, "undecodable"),
        (1, 1, "too_few_fields"),
    ]
    assert len(set(rejected)) == len(rejected)


def test_emitted_page_window_is_updated_then_evicted(spark, tmp_path):
    def make_request(epoch_s, url):
        return f"192.0.2.1 - - 01/01/1970:00:{epoch_s // 60:02}:{epoch_s % 60:02} +0000 GET {url}"

    log = LiveLog(
        spark, tmp_path, pages.hot_pages, "access", top=1, windows=Windows(10, 10)
    )
    log.add([make_request(5, "/a"), make_request(11, "/x.css")])
    assert log.output("ranking", "window_end", "url", "cnt") == [(10, "/a", 1)]
    log.add(
        [
            make_request(70, "/x.css"),
            make_request(6, "/b"),
            make_request(7, "/b"),
            make_request(71, "/c"),
            make_request(8, "/a"),
        ]
    )
    assert log.output("ranking", "window_end", "url", "cnt") == [(10, "/b", 2)]
    assert log.output("counts", "url", "cnt") == [("/a", 1), ("/b", 2)]
    assert ["/b" in report for (report,) in log.output("reports", "report")] == [True]
    assert log.output("late", "seq", "url") == [(7, "/a")]
    assert log.held("open-windows", "url") == [("/c",)]


def test_ranking_feed_matches_per_second_replay(spark, awkward_dir):
    requests = collect_sorted_rows(
        query_duckdb(
            awkward_dir, f"SELECT seq, epoch_s, http_method, url FROM {ACCESS_EVENTS}"
        )
    )
    max_epoch_s, arrivals_by_window = -1, {}
    for _, epoch_s, method, url in requests:
        if (
            method == "GET"
            and url is not None
            and not url.endswith((".css", ".js", ".png", ".ico"))
        ):
            for window_end in range(epoch_s // 5 * 5 + 5, epoch_s + 601, 5):
                if max_epoch_s < window_end + 61:
                    arrivals_by_window.setdefault(window_end, []).append(
                        (max(window_end, max_epoch_s) + 1, url)
                    )
        max_epoch_s = max(max_epoch_s, epoch_s)

    expected = []
    for window_end, arrivals in arrivals_by_window.items():
        versions = []
        for now in sorted({published_s for published_s, _ in arrivals}):
            counts = Counter(url for published_s, url in arrivals if published_s <= now)
            ranking = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[
                :3
            ]
            if ranking not in versions:
                versions.append(ranking)
                expected += [
                    (window_end, len(versions), now, rank, *entry)
                    for rank, entry in enumerate(ranking, 1)
                ]
    assert max(row[1] for row in expected) > 2
    assert collect_sorted_rows(hot_pages_revision_feed(spark, awkward_dir)) == sorted(
        expected
    )


def test_click_counters_persist_across_runs_and_expire_at_end_of_day(spark, tmp_path):
    log = LiveLog(
        spark,
        tmp_path,
        ads.clicks_by_province,
        "ad_click",
        cap=2,
        windows=Windows(60, 60),
    )
    log.add([f"1,1,north,port,{SHOP_MIDNIGHT - offset_s}" for offset_s in (9, 8, 7)])
    assert log.held("counters", "user_id", "clicks") == [(1, 2)]
    log.add([f"1,1,north,port,{SHOP_MIDNIGHT - 6}", f"2,1,south,port,{SHOP_MIDNIGHT}"])
    assert log.output("blacklist", "seq", "warning_msg") == [(3, "click over 2 times!")]
    assert log.output("counts", "province", "window_end", "cnt") == [
        ("north", SHOP_MIDNIGHT, 2)
    ]
    assert log.held("counters", "user_id") == []


def test_promotions_with_invalid_timestamps_are_rejected(spark, tmp_path):
    add_file(
        tmp_path,
        "marketing_events",
        [
            (1, "CLICK", "chat", epoch_ms)
            for epoch_ms in (None, -1, 4_000_000_000_001, 999)
        ],
    )
    run = Run(spark, tmp_path / "output")
    marketing.total_counts(
        table_source(tmp_path, "marketing_events"), run, windows=Windows(2, 1)
    )
    assert collect_sorted_rows(
        run.table("counts").read().select("window_end", "cnt")
    ) == [(1, 1), (2, 1)]
    assert run.table("rejected").read().count() == 3


def test_logins_are_reordered_within_watermark_delay_and_idle_users_evicted(
    spark, tmp_path
):
    log = LiveLog(spark, tmp_path, logins.failure_runs, "login")
    log.add(["1,a,fail,100", "1,a,fail,104"])
    log.add(["1,a,fail,101", "1,a,success,100", "2,a,success,200"])
    assert log.output("alerts", "seq", "first_fail_s", "last_fail_s") == [(2, 100, 104)]
    assert log.output("late", "seq") == [(4,)]
    assert log.held("events", "user_id") == [(2,)]


@pytest.mark.parametrize(
    "job, last_second", [(orders.payment_timeouts, 909), (orders.order_status, 910)]
)
def test_idle_order_times_out_when_watermark_passes_deadline(
    spark, tmp_path, job, last_second
):
    log = LiveLog(spark, tmp_path, job, "order")
    log.add(["1,create,,10", f"2,modify,,{last_second}"])
    assert log.output("timeout", "order_id") == []
    log.add([f"2,modify,,{last_second + 1}"])
    assert log.output("timeout", "order_id") == [(1,)]


def test_run_deletes_only_its_own_superseded_state(spark, tmp_path):
    log = LiveLog(spark, tmp_path, logins.failure_runs, "login")
    log.add(["1,a,fail,100"])
    for epoch_s in (200, 300):
        log.write([f"1,a,fail,{epoch_s}"])
    log.execute(Mode.CATCH_UP, batch_limit=1)
    assert sorted(
        folder.name.split("-")[1] for folder in (log.run.checkpoint / "held").children()
    ) == ["0", "2"]
    assert sorted(file.name for file in (log.run.checkpoint / "steps").children()) == [
        "0",
        "2",
    ]


def test_backlog_is_buffered_without_copying_state(spark, tmp_path):
    log = LiveLog(
        spark,
        tmp_path,
        logins.failure_runs,
        "login",
        disorder=UNBOUNDED_WATERMARK_DELAY,
    )
    for epoch_s in (102, 101):
        log.add([f"1,a,fail,{epoch_s}"])
    assert spark.read.parquet(f"{log.run.checkpoint.path}/held/*").count() == 2
    log.add(["1,a,fail,100"], mode=Mode.FINISH)
    assert log.output("alerts", "seq") == [(1,)]


@pytest.mark.parametrize("first, then", [(0, 500), (500, 0)])
def test_watermark_delay_can_change_between_runs(spark, tmp_path, first, then):
    log = LiveLog(spark, tmp_path, orders.payment_timeouts, "order", disorder=first)
    log.add(["1,create,,1000", "1,pay,a,1010", "2,create,,1100"])
    log.settings["disorder"] = then
    log.add(["2,pay,b,1110"], mode=Mode.FINISH)
    assert log.output("payed normally", "order_id") == [(1,), (2,)]


def test_events_arriving_after_finish_are_late(spark, tmp_path):
    log = LiveLog(spark, tmp_path, orders.payment_timeouts, "order")
    log.add(["1,create,,10"], mode=Mode.FINISH)
    log.add(["1,pay,t1,11"])
    assert log.output("timeout", "order_id") == [(1,)]
    assert log.output("late", "seq") == [(2,)]


def test_payment_is_unmatched_only_after_both_streams_pass_its_deadline(
    spark, tmp_path
):
    log = LiveLog(spark, tmp_path, payments.reconcile, "order", "receipt")
    log.add(["1,pay,a,100", "2,pay,b,500"], ["c,card,105"])
    assert log.output("unmatched-pays", "tx_id") == []
    log.add(["3,pay,a,501"], ["b,card,502"])
    assert log.output("unmatched-pays", "tx_id", "pay_s") == [("a", 100)]
    assert log.held("waiting", "tx_id", "epoch_s") == [("b", 500), ("b", 502)]
    log.add(["4,pay,a,600"], ["a,card,600"], mode=Mode.FINISH)
    assert log.output("matched-pays", "tx_id") == [("b",)]
    assert log.output("unmatched-receipts", "tx_id") == [("a",), ("c",)]


def test_follow_mode_alerts_on_new_lines_and_exits_when_stopped(spark, tmp_path):
    log = LiveLog(spark, tmp_path, logins.failure_pairs, "login")
    log.write(["1,a,fail,100"])
    job_thread = threading.Thread(target=log.execute, args=[Mode.FOLLOW])
    job_thread.start()

    def wait_for_step(step_id):
        deadline = time.monotonic() + 120
        while not (log.run.checkpoint / f"steps/{step_id}").exists():
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)

    try:
        wait_for_step(0)
        log.write(["1,a,fail,102"])
        wait_for_step(1)
    finally:
        spark.streams.active[0].stop()
        job_thread.join()
    assert not spark.streams.active
    assert log.output("alerts", "seq") == [(2,)]
