"""Check that every row contributes to the watermark and is counted, marked late or rejected by the streaming jobs.

Scenarios use synthetic rows and default watermark delays. They run concurrently because they mostly wait for Spark
to start and stop queries.
"""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from shoptide.functions.clock import Windows
from shoptide.jobs import (
    ads,
    items,
    logins,
    marketing,
    monitoring,
    pages,
    payments,
    shoppers,
    traffic,
)
from shoptide.streaming.run import Mode
from tests.live import LiveLog, LiveTable
from tests.support import with_seq, run_checks_concurrently

SCENARIOS = {}


def scenario(check):
    SCENARIOS[check.__name__] = check
    return check


def make_message(offset, line):
    return offset, 0, line.encode(), datetime.fromtimestamp(offset, UTC)


@scenario
def a_view_counts_in_its_open_windows_and_only_offset_ranges_are_held(spark, folder):
    topic = LiveTable(spark, folder, items.hot_items, "behavior_messages")
    topic.add(
        [
            make_message(0, "1,7,1,pv,36100"),
            make_message(1, "broken"),
            make_message(3, "1,7,1,cart,36100"),
        ]
    )
    out_of_order = [make_message(offset, "1,8,1,pv,36099") for offset in (2, 4, 4)]
    topic.add(
        [
            *out_of_order,
            make_message(0, "1,7,1,pv,36100"),
            make_message(5, "1,9,1,pv,10"),
            make_message(9, "1,7,1,buy,50000"),
        ]
    )
    assert topic.output("ranking", "item_id", "cnt") == [(7, 1)] * 12 + [(8, 2)] * 12
    assert topic.output("late", "msg_offset") == [(5,)]
    assert topic.held("offsets", "low", "high") == [(0, 5), (9, 9)]


@scenario
def a_promotion_counts_in_its_open_windows(spark, folder):
    table = LiveTable(spark, folder, marketing.total_counts, "marketing_events")
    table.add([(1, "CLICK", "chat", 36_102_000)])
    table.add(
        [
            (2, "CLICK", "chat", 36_101_000),
            (3, "CLICK", "chat", 0),
            (4, "UNINSTALL", "chat", 50_000_000),
        ]
    )
    assert table.output("counts", "cnt") == [(2,)] * 720
    assert table.output("late", "user_id") == [(3,)]


def any_line_closes_an_hour_and_later_views_are_late(spark, folder, job):
    log = LiveLog(spark, folder, job, "behavior")
    log.add(["1,1,1,pv,10", "1,1,1,cart,3600"])
    assert log.output("counts", "window_end", "cnt") == [(3600, 1)]
    log.add(["2,1,1,pv,3599", "3,1,1,pv,3600", "4,1,1,cart,0"], mode=Mode.FINISH)
    log.add(["5,1,1,pv,90000"], mode=Mode.BACKLOG)
    assert log.output("counts", "window_end", "cnt") == [(3600, 1), (7200, 1)]
    assert log.output("late", "user_id") == [(2,), (5,)]


@scenario
def page_views_are_counted_or_late(spark, folder):
    any_line_closes_an_hour_and_later_views_are_late(spark, folder, traffic.page_views)


@scenario
def visitors_are_counted_or_late(spark, folder):
    any_line_closes_an_hour_and_later_views_are_late(
        spark, folder, traffic.unique_visitors
    )


@scenario
def the_changelog_records_views_that_no_window_takes(spark, folder):
    log = LiveLog(
        spark, folder, items.hot_items_changelog, "behavior", windows=Windows(120, 60)
    )
    log.add(["1,7,1,pv,180"])
    log.add(["1,8,1,pv,120", "1,9,1,pv,119"])
    assert log.output("ranking", "window_end", "item_id") == [
        (240, 7),
        (240, 8),
        (300, 7),
    ]
    assert log.output("late", "item_id") == [(9,)]


@scenario
def an_event_is_in_a_session_or_late(spark, folder):
    table = LiveTable(spark, folder, shoppers.sessions, "behavior_events")
    table.add([(1, 1, 1, 1, "pv", 100), (2, None, 1, 1, "pv", 5000)])
    assert table.output("sessions", "user_id") == [(1,)]
    table.add([(3, 2, 1, 1, "pv", 3199), (4, 3, 1, 1, "pv", 3200)], mode=Mode.FINISH)
    assert table.output("sessions", "user_id") == [(1,), (3,)]
    assert table.output("late", "user_id") == [(2,)]


@scenario
def a_success_closes_the_windows_of_a_spray(spark, folder):
    table = LiveTable(spark, folder, logins.address_sprays, "login_events")
    failures = [(user_id, "192.0.2.1", "fail", 4000) for user_id in range(6)]
    table.add(with_seq([*failures, (9, "192.0.2.9", "success", 50_000)]))
    assert table.output("alerts", "accounts") == [(6,)] * 12
    table.add([(8, 1, "192.0.2.1", "fail", 4001)])
    assert table.output("late", "seq") == [(8,)]


@scenario
def a_view_passes_the_deadline_of_a_cart(spark, folder):
    table = LiveTable(spark, folder, shoppers.abandoned_carts, "behavior_events")
    table.add([(1, 1, 1, 1, "cart", 100), (2, 2, 2, 1, "pv", 50_000)])
    assert table.output("abandoned", "seq") == [(1,)]


@scenario
def a_creation_passes_the_wait_of_a_payment(spark, folder):
    log = LiveLog(spark, folder, payments.reconcile, "order", "receipt")
    log.add(["1,pay,a,100", "2,create,,5000"], ["b,card,5000"])
    assert log.output("unmatched-pays", "tx_id") == [("a",)]
    assert log.held("waiting", "tx_id") == [("b",)]


@scenario
def a_pair_appears_with_its_second_half_and_is_then_released(spark, folder):
    log = LiveLog(spark, folder, payments.close_pairs, "order", "receipt")
    log.add(["1,pay,a,100"], [])
    log.add([], ["a,card,101"])
    assert log.output("pairs", "tx_id") == [("a",)]
    log.add(["2,create,,5000"], ["b,card,5000"])
    assert log.output("pairs", "tx_id") == [("a",)]
    assert log.held("waiting", "tx_id") == [("b",)]


@scenario
def final_page_windows_are_never_written_again(spark, folder):
    def make_request(epoch_s, url="/a"):
        return f"192.0.2.1 - - 01/01/1970:00:{epoch_s // 60:02}:{epoch_s % 60:02} +0000 GET {url}"

    log = LiveLog(
        spark, folder, pages.hot_pages, "access", top=1, windows=Windows(10, 10)
    )
    log.add([make_request(5), make_request(95), make_request(110, "/x.css")])
    final_files = set(folder.glob("output/*/part=0/*.parquet"))
    log.add([make_request(96, "/b"), make_request(97, "/b"), make_request(85)])
    log.add([make_request(900, "/x.css")])
    assert log.output("ranking", "window_end", "url") == [
        (10, "/a"),
        (90, "/a"),
        (100, "/b"),
    ]
    assert len(final_files) >= 3 and final_files == set(
        folder.glob("output/*/part=0/*.parquet")
    )


def count_state_rows_written(folder, state_prefix):
    return sum(
        pq.read_metadata(file).num_rows
        for file in folder.glob(f"output/checkpoint/held/{state_prefix}-*/*.parquet")
    )


@scenario
def a_step_writes_only_the_click_counters_that_change(spark, folder):
    log = LiveLog(spark, folder, ads.clicks_by_province, "ad_click", cap=1)
    log.add([f"{user_id},1,north,port,{user_id}" for user_id in range(1000)])
    log.add(["5,1,north,port,1000", "6,1,north,port,1001"])
    assert log.output("blacklist", "user_id") == [(5,)]
    assert count_state_rows_written(folder, "counters-1") == 2


@scenario
def a_step_writes_only_the_last_logins_that_change(spark, folder):
    log = LiveLog(spark, folder, logins.failure_pairs, "login")
    log.add([f"{user_id},a,fail,0" for user_id in range(1000)])
    log.add(["1,a,success,1", "2,a,fail,1", "5000,a,success,1"])
    assert count_state_rows_written(folder, "last-failures-1") == 2
    for line in [
        "3,a,success,1",
        "1,a,fail,1",
        *["4,a,success,1"] * 4,
        "3,a,fail,2",
        "1,a,fail,2",
    ]:
        log.write([line])
    log.execute(Mode.CATCH_UP, batch_limit=1)
    assert log.output("alerts", "user_id", "first_fail_s") == [(1, 1), (2, 0)]
    assert count_state_rows_written(folder, "last-failures-7") == 998


@scenario
def consumer_groups_progress_apart_and_a_late_message_fills_its_gap(spark, folder):
    topic = LiveTable(
        spark, folder, monitoring.consumer_progress, "behavior_messages", group_id="a/b"
    )
    boundary_offset = 1 << 22
    topic.add(
        [
            make_message(offset, "")
            for offset in (3598, 3600, 3600, boundary_offset - 1, boundary_offset)
        ]
    )
    topic.settings["group_id"] = "other"
    topic.execute(Mode.CATCH_UP)
    topic.add([make_message(3599, "")])
    assert topic.output(
        "progress", "group_id", "reached_offset", "messages", "redeliveries", "gaps"
    ) == [
        *[
            ("a/b", 3598, 1, 0, 0),
            ("a/b", 3600, 1, 1, 1),
            ("a/b", boundary_offset, 2, 0, 1),
        ],
        *[
            ("other", 3599, 2, 0, 0),
            ("other", 3600, 1, 1, 0),
            ("other", boundary_offset, 2, 0, 1),
        ],
    ]


@scenario
def a_wrong_clock_is_quarantined_and_remembered_across_runs(spark, folder):
    table = LiveTable(spark, folder, monitoring.guard_clocks, "log_lines", lead=100)
    lines = with_seq(
        ("login", f"1,a,fail,{timestamp}")
        for timestamp in [50, 10, 111, 10, *range(10, 20), "never", 40, 115]
    )
    table.add(lines[:3])
    table.add(lines[3:-2], mode=Mode.BACKLOG)
    table.add(lines[-2:])
    assert table.output("quarantine", "event_s") == [(111,)]
    assert table.output("accepted", "seq", "lag_s", "unguarded_lag_s")[-2:] == [
        (16, 10, 71),
        (17, 0, 0),
    ]
    assert table.output("lags", "records", "ahead", "lagging", "lagging_unguarded") == [
        (16, 1, 13, 13)
    ]
    assert table.output("rejected", "seq") == [(15,)]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("accounting")
    return run_checks_concurrently(
        request, lambda name: SCENARIOS[name](spark, root / name)
    )


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario(outcomes, name):
    outcomes[name].result()
