"""Check Spark physical plans for the optimizations that keep batch queries fast on large inputs."""

import re

import pytest

from shoptide.plans.catalog import QUERIES
from shoptide.session import SHUFFLE_PARTITIONS, settings
from shoptide.sources.logs import BEHAVIOR
from shoptide.sources.tables import read_feed


@pytest.fixture
def plan_of(spark, shop_dir, capsys):
    def explain(query) -> str:
        (QUERIES[query](spark, shop_dir) if isinstance(query, str) else query).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("page_views", 1),
        ("order_status", 1),
        ("ad_click_cap", 1),
        ("login_fail_runs", 1),
        ("orders_paid", 1),
        ("tx_unmatched_pays", 1),
        ("tx_reconcile", 2),
        ("item_view_counts", 2),
        ("marketing_by_channel", 2),
        ("purchase_funnel", 2),
        ("hot_items", 4),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, name, shuffles
):
    operators = parse_operators(plan_of(name))
    assert operators.count("Exchange") == shuffles
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Cartesian|NestedLoop", operator)
    ]


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("login_takeover_alerts", 2, 2),
        ("login_fail_runs", 1, 1),
        ("tx_unmatched_pays", 2, 1),
        ("purchase_funnel", 1, 3),
    ],
)
def test_hot_key_splitting_keeps_scan_and_shuffle_counts_bounded(
    spark, awkward_dir, fine_slices, plan_of, name, scans, shuffles
):
    with settings(spark, {SHUFFLE_PARTITIONS: "64"}):
        operators = parse_operators(plan_of(QUERIES[name](spark, awkward_dir)))
    assert "LocalTableScan" in operators
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("hot_items")
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan
    assert (
        "EqualTo(behavior,pv)" in plan and "LessThanOrEqual(epoch_s,4000000000)" in plan
    )


@pytest.mark.parametrize(
    "name", ["ad_click_cap", "hot_items", "hot_items_mixed", "tx_reconcile_by_key"]
)
def test_window_group_limit_applies_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_arrival_order_computation_is_partitioned(plan_of):
    assert "hashpartitioning(_slice" in plan_of("top_n_changelog")


def test_log_line_is_split_only_once(spark, shop_dir, plan_of):
    views = BEHAVIOR.accepted(read_feed(spark, shop_dir, "behavior")).where(
        "behavior = 'pv' AND item_id > 0"
    )
    assert plan_of(views).count("split(") == 1
