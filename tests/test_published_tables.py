"""Test batch jobs that update tables incrementally across runs."""

from pyspark.sql.functions import lit, pmod, xxhash64

from shoptide.functions.clock import DAY
from shoptide.jobs.reports import publish_dashboard, publish_reach
from shoptide.jobs.settlement import settle
from shoptide.plans.payments import ORDER_SETTLEMENT_SQL
from shoptide.sources.tables import SCHEMAS, read_events, filter_valid_events
from tests.awkward import SHOP_MIDNIGHT
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    make_events,
    make_df,
    collect_sorted_rows,
)


def test_settlement_handles_out_of_order_and_replayed_batches(
    spark, shop_dir, tmp_path
):
    orders, receipts = (
        read_events(spark, shop_dir, name)
        for name in ("order_events", "receipt_events")
    )
    for bucket in (0, 1, 0):
        in_bucket = pmod(xxhash64("seq"), lit(2)) == bucket
        table = settle(
            orders.where(in_bucket), receipts.where(in_bucket), str(tmp_path)
        )
    assert_rows_equal(table, query_duckdb(shop_dir, ORDER_SETTLEMENT_SQL))


def test_late_receipt_across_midnight_reads_and_updates_only_affected_partition(
    spark, tmp_path
):
    payments = make_events(
        spark,
        "order_events",
        [(1, "pay", "a", SHOP_MIDNIGHT - 1), (2, "pay", "b", SHOP_MIDNIGHT + DAY)],
    )
    receipts = make_events(spark, "receipt_events", [("a", "card", SHOP_MIDNIGHT + 4)])
    assert collect_sorted_rows(
        settle(payments, receipts.limit(0), str(tmp_path)).select("confirmed")
    ) == [(False,), (False,)]
    unaffected_files = set(tmp_path.glob("settlement/booked_day=2025-03-11/*.parquet"))
    # Temporarily corrupt the other day's partition so the job fails if it reads those files.
    contents = {file: file.read_bytes() for file in unaffected_files}
    for file in unaffected_files:
        file.write_bytes(b"made up for the test")
    settle(payments.limit(0), receipts, str(tmp_path))
    for file, content in contents.items():
        file.write_bytes(content)
    table = spark.read.parquet(f"{tmp_path}/settlement")
    assert collect_sorted_rows(
        table.select("order_id", "confirmed", "pay_channel")
    ) == [(1, True, "card"), (2, False, None)]
    assert unaffected_files and unaffected_files <= set(
        tmp_path.glob("settlement/*/*.parquet")
    )


def test_dashboard_rerun_overwrites_only_affected_days(spark, tmp_path):
    feeds = ("marketing", "ad_click", "login", "order")
    empty_dfs = [
        filter_valid_events(make_df(spark, [], SCHEMAS[f"{feed}_events"]))
        for feed in feeds
    ]
    for offsets in ([-1, 0, 7200], [1, 2]):
        views = make_events(
            spark,
            "behavior_events",
            [(1, 1, 1, "pv", SHOP_MIDNIGHT + offset) for offset in offsets],
        )
        table = publish_dashboard(views, *empty_dfs, str(tmp_path))
    assert collect_sorted_rows(table.select("window_end", "pv")) == [
        (SHOP_MIDNIGHT, 1),
        (SHOP_MIDNIGHT + 3600, 2),
    ]


def test_reach_merges_sketches_from_previous_runs(spark, tmp_path):
    for visits in ([(1, 0), (2, 0), (2, 1)], [(3, 6), (3, 7)]):
        views = make_events(
            spark,
            "behavior_events",
            [(user, 1, 1, "pv", day * DAY) for user, day in visits],
        )
        reach = publish_reach(views, str(tmp_path))
    assert [row[2:] for row in collect_sorted_rows(reach)] == [
        (2, 2),
        (1, 2),
        (1, 3),
        (1, 2),
    ]
