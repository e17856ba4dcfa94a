"""Compare bitmap and sketch results with exact values."""

import random

import pytest

from shoptide.functions.slots import Bitmap
from shoptide.plans import items, orders, traffic
from shoptide.plans.common import HOUR_END, VIEWS, shop_day_sql
from tests.awkward import GREATEST, SMALLEST
from tests.support import query_duckdb, make_df, collect_sorted_rows, write_tables


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_bitmap_slots_match_known_values(spark):
    users = make_df(spark, [(0,), (543462,), (SMALLEST + 1,)], "user_id bigint")
    assert collect_sorted_rows(users.select(Bitmap().slot())) == [
        (48,),
        (202692965,),
        (356327228,),
    ]


@pytest.mark.parametrize(
    "bitmap", [Bitmap(), Bitmap(4), Bitmap(48, 1_000_003)], ids=str
)
def test_bitmap_slots_match_polynomial_hash_of_decimal_string(spark, bitmap):
    rng = random.Random(4)
    ids = {
        SMALLEST,
        GREATEST,
        *(
            sign * (10**power - offset)
            for power in range(19)
            for offset in (0, 1)
            for sign in (1, -1)
        ),
    }
    ids |= {rng.randrange(SMALLEST, GREATEST) >> rng.randrange(64) for _ in range(200)}
    expected = {}
    for user_id in ids:
        expected[user_id] = 0
        for char in str(user_id):
            expected[user_id] = (
                expected[user_id] * bitmap.multiplier + ord(char)
            ) % 2**bitmap.bits
    slots = make_df(spark, [(user_id,) for user_id in ids], "user_id bigint").select(
        "user_id", bitmap.slot()
    )
    assert dict(slots.collect()) == expected


def test_hourly_visitor_estimates(spark, data_dir):
    sql = f"SELECT {HOUR_END}, count(*), count(DISTINCT user_id) FROM {VIEWS} WHERE user_id NOTNULL GROUP BY ALL"
    estimates = collect_sorted_rows(traffic.unique_visitors_approx(spark, data_dir))
    for (*hour, estimate), (*exact_hour, exact) in zip(
        estimates, collect_sorted_rows(query_duckdb(data_dir, sql)), strict=True
    ):
        assert hour == exact_hour
        assert estimate >= 1 and estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_daily_and_weekly_reach(spark, data_dir):
    sql = f"""
        WITH visits AS (SELECT DISTINCT category_id, {shop_day_sql()} AS day, user_id FROM {VIEWS} WHERE user_id NOTNULL)
        SELECT d.category_id, d.day, count(*) FILTER (v.day = d.day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT category_id, day FROM visits) d
        JOIN visits v ON v.category_id = d.category_id AND d.day - v.day BETWEEN 0 AND 6 GROUP BY 1, 2"""
    estimates = collect_sorted_rows(traffic.visitor_reach_approx(spark, data_dir))
    for estimate, exact in zip(
        estimates, collect_sorted_rows(query_duckdb(data_dir, sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert min(estimate[2:]) >= 1 and estimate[2:] == pytest.approx(
            exact[2:], rel=0.05, abs=3
        )


def assert_heavy_items(spark, data_dir):
    sql = f"""
        SELECT *, (sum(views) OVER (PARTITION BY day))::BIGINT
        FROM (SELECT {shop_day_sql()} AS day, item_id, count(*) AS views FROM {VIEWS} WHERE item_id NOTNULL GROUP BY ALL)"""
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(items.heavy_items_approx(spark, data_dir))
    }
    for day, item_id, views, day_views in collect_sorted_rows(
        query_duckdb(data_dir, sql)
    ):
        if (day, item_id) in reported:
            assert views >= 0.005 * day_views
            assert reported.pop((day, item_id)) == (
                pytest.approx(views, abs=0.005 * day_views),
                day_views,
            )
        else:
            assert views < 0.01 * day_views
    assert not reported


def test_heavy_hitters(spark, data_dir):
    assert_heavy_items(spark, data_dir)


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark, tmp_path):
    item_id_sql = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 WHEN id % 7 = 2 THEN -3 ELSE id END"
    views = spark.range(200_000).selectExpr(
        "id AS seq",
        "id AS user_id",
        f"{item_id_sql} AS item_id",
        "1 AS category_id",
        "'pv' AS behavior",
        "5L AS epoch_s",
    )
    views.write.parquet(
        f"{write_tables(tmp_path, {})}/behavior_events.parquet", mode="append"
    )
    assert_heavy_items(spark, str(tmp_path))


def test_payment_latency_quantiles(spark, data_dir):
    sql = f"""
        SELECT {shop_day_sql("create_s")}, list(pay_s - create_s) FROM ({orders.ORDER_STATUS_SQL})
        WHERE pay_s >= create_s GROUP BY ALL"""
    latencies_by_day = dict(collect_sorted_rows(query_duckdb(data_dir, sql)))
    for day, count, *quantiles in collect_sorted_rows(
        orders.payment_latency_quantiles(spark, data_dir)
    ):
        latencies = latencies_by_day.pop(day)
        assert count == len(latencies)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in latencies
            assert (
                sum(latency <= quantile for latency in latencies)
                >= (probability - 0.005) * count
            )
            assert (
                sum(latency < quantile for latency in latencies)
                <= (probability + 0.005) * count
            )
    assert not latencies_by_day
