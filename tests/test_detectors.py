"""Boundary tests for the login, order, click and payment rules, using hand-computed cases."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from shoptide.analytics import ads, logins, orders, payments
from shoptide.operators import periods
from shoptide.operators.periods import build_anchored_periods, prepare_period_events
from shoptide.operators.timeline import ARRIVAL_ORDER
from tests.awkward import SHOP_MIDNIGHT
from tests.support import make_events, make_df, with_seq, collect_sorted_rows


def make_login_events(spark, *histories):
    """Build login events from one attempt list per user. Attempts are failure timestamps or (state, timestamp) pairs."""
    rows = [
        (
            user_id,
            "192.0.2.1",
            *(attempt if isinstance(attempt, tuple) else ("fail", attempt)),
        )
        for user_id, history in enumerate(histories)
        for attempt in history
    ]
    return make_events(spark, "login_events", rows)


def collect_alert_spans(alerts):
    return collect_sorted_rows(alerts.select("user_id", "first_fail_s", "last_fail_s"))


def test_time_limit_is_inclusive_for_pairs_and_exclusive_for_consecutive_failures(
    spark,
):
    events = make_login_events(spark, [0, 2], [0, 1, 5], [0, (None, 0), 1])
    assert collect_alert_spans(logins.detect_failure_pairs(events)) == [
        (0, 0, 2),
        (1, 0, 1),
    ]
    assert collect_alert_spans(
        logins.detect_consecutive_failures(events, times=2, within=2)
    ) == [(1, 0, 1)]
    assert collect_alert_spans(logins.detect_consecutive_failures(events)) == []


def test_pairs_and_consecutive_failures_overlap_but_bursts_do_not(spark):
    events = make_login_events(spark, [0, 1, 2, 3])
    assert collect_alert_spans(logins.detect_failure_pairs(events)) == [
        (0, 0, 1),
        (0, 1, 2),
        (0, 2, 3),
    ]
    assert collect_alert_spans(logins.detect_consecutive_failures(events)) == [
        (0, 0, 2),
        (0, 1, 3),
    ]
    assert collect_sorted_rows(logins.detect_failure_bursts(events)) == [
        (1, 0, 0, 2, "login fail in 2s for 3 times!")
    ]


def test_out_of_order_failure_alerts_only_in_arrival_order(spark):
    events = make_login_events(spark, [100, 0])
    assert collect_alert_spans(logins.detect_failure_pairs(events)) == []
    assert collect_alert_spans(
        logins.detect_failure_pairs(events, order=ARRIVAL_ORDER)
    ) == [(0, 100, 0)]


def test_successful_login_cancels_burst_only_within_its_period(spark):
    events = make_login_events(
        spark, [0, 1, ("success", 2)], [0, 1, ("success", 3)], [0, ("success", 1), 1, 3]
    )
    assert collect_alert_spans(logins.detect_failure_bursts(events)) == [
        (1, 0, 1),
        (2, 1, 3),
    ]


def test_continuous_failures_are_split_into_complete_bursts(spark):
    failures_per_second, duration_s = 5, 30_000
    failures = spark.range(failures_per_second * duration_s).selectExpr(
        "id AS seq",
        "1L AS user_id",
        "'fail' AS login_state",
        f"id div {failures_per_second} AS epoch_s",
    )
    assert collect_sorted_rows(logins.detect_failure_bursts(failures)) == [
        (
            start * failures_per_second,
            1,
            start,
            start + 2,
            "login fail in 2s for 15 times!",
        )
        for start in range(0, duration_s, 3)
    ]


@pytest.mark.parametrize("page_size", [5, 256, 1000])
def test_periods_match_sequential_scan_per_key(
    spark, fine_slices, monkeypatch, page_size
):
    monkeypatch.setattr(periods, "_PAGE_SIZE", page_size)
    rng = random.Random(6)
    durations = {"long": 3, "instant": 0, "never": -1}
    rows = with_seq(
        (key, rng.choices(list(durations), weights)[0], rng.randrange(span_s))
        for key, (weights, span_s) in enumerate(
            [([5, 5, 1], 2), ([5, 5, 1], 60), ([30, 1, 1], 150), ([1, 1, 1], 500)]
        )
        for _ in range(400)
    )
    expected = []
    pending = sorted(rows, key=lambda row: (row[1], row[3], row[0]))
    while pending:
        seq, key, kind, start = pending.pop(0)
        if durations[kind] >= 0:
            n_events, ended = 1, False
            while (
                pending
                and not ended
                and pending[0][1] == key
                and pending[0][3] <= start + durations[kind]
            ):
                ended = pending.pop(0)[2] != kind
                n_events += not ended
            expected.append((seq, n_events, ended))

    duration_col = when(col("name") == "long", 3).when(col("name") == "instant", 0)
    events = make_df(spark, rows, "seq bigint, key int, name string, epoch_s bigint")
    actual = build_anchored_periods(
        prepare_period_events(events, "key", col("name"), duration_col), "key"
    )
    assert collect_sorted_rows(actual.select("seq", "n_events", "ended")) == sorted(
        expected
    )


def test_skewed_order_with_alternating_events_is_folded_across_jvm_tasks(
    spark, monkeypatch
):
    pages_per_task = []
    original_fold = periods._folded

    def fold_spy(pages, key, entering):
        pages_per_task.extend(
            row["count"]
            for row in pages.groupBy(spark_partition_id()).count().collect()
        )
        return original_fold(pages, key, entering)

    monkeypatch.setattr(periods, "_folded", fold_spy)
    event_type_sql = "if(id % 2 = 1 OR id = 0, 'create', 'pay') AS event_type"
    events = spark.range(100_001).selectExpr(
        "id AS seq", "1L AS order_id", event_type_sql, "id div 10 AS epoch_s"
    )
    waits = build_anchored_periods(orders.to_payment_wait_events(events), "order_id")
    assert "Pandas" not in waits._jdf.queryExecution().toString()
    assert collect_sorted_rows(waits.select("seq", "ended")) == [
        (seq, True) for seq in (0, *range(3, 100_000, 2))
    ]
    assert max(pages_per_task) < sum(pages_per_task) / 4


def make_order_events(spark, *histories):
    rows = [
        (order_id, kind, "", epoch_s)
        for order_id, history in enumerate(histories)
        for kind, epoch_s in history
    ]
    return make_events(spark, "order_events", rows)


def test_payment_timeout_boundary_for_each_order_rule(spark):
    events = make_order_events(
        spark, *([("create", 10), ("pay", 10 + delay)] for delay in (899, 900, 901, -1))
    )

    def collect_states(result):
        return collect_sorted_rows(result.select("order_id", "result_state"))

    assert collect_states(orders.get_creation_outcomes(events)) == [
        (0, "payed"),
        *((order_id, "timeout!!!") for order_id in (1, 2, 3)),
    ]
    assert collect_states(orders.order_status(events)) == [
        (0, "payed successfully"),
        (1, "payed but already timeout"),
        (2, "payed but already timeout"),
        (3, "payed successfully"),
    ]
    assert collect_states(
        orders.classify_payment_waits(
            build_anchored_periods(orders.to_payment_wait_events(events), "order_id")
        )
    ) == [
        (0, "payed successfully"),
        (1, "payed but already timeout"),
        (2, "payed but not found created log"),
        (2, "timeout"),
        (3, "payed but not found created log"),
        (3, "timeout"),
    ]


def test_click_cap_warns_once_and_resets_at_shop_midnight(spark):
    rows = [
        (user_id, 1, None, None, SHOP_MIDNIGHT - 1)
        for user_id in (100, 101, 102)
        for _ in range(user_id)
    ]
    clicks = make_events(
        spark, "ad_click_events", [*rows, (102, 1, None, None, SHOP_MIDNIGHT)]
    )
    billable = ads.get_billable_clicks(clicks)
    assert collect_sorted_rows(billable.groupBy("user_id").count()) == [
        (100, 100),
        (101, 100),
        (102, 101),
    ]
    assert collect_sorted_rows(
        ads.get_billable_clicks(billable)
    ) == collect_sorted_rows(billable)
    assert collect_sorted_rows(
        ads.build_blacklist(clicks).select("user_id", "seq")
    ) == [(101, 201), (102, 302)]
    assert ads.get_billable_clicks(clicks, utc_offset=0).count() == 300


@pytest.mark.parametrize("paid_at", [36, 69])
def test_receipts_match_from_three_seconds_before_to_five_after_payment(spark, paid_at):
    lags = [
        ("a", -4),
        ("b", -3),
        ("c", 5),
        ("d", 6),
        ("e", 0),
        ("e", 1),
        ("f", -7),
        ("f", 7),
    ]
    pay_events = make_events(
        spark, "order_events", [(1, "pay", tx_id, paid_at) for tx_id in "abcdefg"]
    )
    receipts = make_events(
        spark, "receipt_events", [(tx_id, "card", paid_at + lag) for tx_id, lag in lags]
    )
    assert sorted(
        row.tx_id
        for row in payments.match_payments_to_receipts(pay_events, receipts).collect()
    ) == list("bcee")
    matched = payments.reconcile(pay_events, receipts).where("status = 'matched-pays'")
    assert sorted(row.tx_id for row in matched.collect()) == list("bce")
    unmatched = payments.find_unmatched_payments(pay_events, receipts).select(
        "tx_id", "nearest_lag_s"
    )
    assert collect_sorted_rows(unmatched) == [
        ("a", -4),
        ("d", 6),
        ("f", -7),
        ("g", None),
    ]


def test_interval_join_avoids_pairwise_comparison_of_near_misses_on_hot_key(spark):
    base = spark.range(200_000).selectExpr(
        "id AS seq", "'hot' AS tx_id", "1L AS order_id", "'card' AS pay_channel"
    )
    pay_events = base.selectExpr("*", "100L AS epoch_s")
    receipts = base.selectExpr("*", "if(seq = 7, 105L, 106L) AS epoch_s")
    assert collect_sorted_rows(
        payments.match_payments_to_receipts(pay_events, receipts)
        .groupBy("receipt_seq")
        .count()
    ) == [(7, 200_000)]
