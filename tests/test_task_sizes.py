"""Test that task count scales with input size to keep per-task memory bounded."""

import uuid
from contextlib import ExitStack

from pyspark.sql.functions import spark_partition_id

from shoptide import session
from shoptide.analytics import items
from shoptide.jobs import shoppers
from shoptide.models import recommendations
from shoptide.plans.common import table_source
from shoptide.session import SHUFFLE_PARTITIONS, settings
from shoptide.streaming.run import Run
from tests.support import add_file, assert_rows_equal

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def make_views(spark, num_rows: int, user_expr: str, item_expr: str, time_expr: str):
    """Generate page views whose user, item and time are SQL expressions over the row ``id``."""
    columns = (
        f"{user_expr} AS user_id",
        f"{item_expr} AS item_id",
        "1 AS category_id",
        "'pv' AS behavior",
        f"{time_expr} AS epoch_s",
    )
    return spark.range(num_rows, numPartitions=2).selectExpr("id AS seq", *columns)


def measure_max_stage_tasks(spark, action):
    """Run ``action`` and return its result and the maximum task count across its stages."""
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return result, max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def test_small_tasks_keeps_stricter_settings_and_restores_conf(spark):
    with settings(spark, {ADVISORY_PARTITION_SIZE_KEY: "1k"}):
        original_conf = spark.conf.getAll
        with session.small_tasks(spark, rows=10**9):
            applied_values = [
                spark.conf.get(key)
                for key in (
                    SHUFFLE_PARTITIONS,
                    MAX_PARTITION_BYTES_KEY,
                    ADVISORY_PARTITION_SIZE_KEY,
                )
            ]
        assert applied_values == ["1000", str(8 << 20), "1k"]
        assert spark.conf.getAll == original_conf


def test_small_tasks_restores_conf_only_after_last_context_exits(spark):
    original_conf = spark.conf.getAll
    first = ExitStack()
    second = ExitStack()
    with first, second:
        first.enter_context(session.small_tasks(spark))
        second.enter_context(session.small_tasks(spark))
        first.close()
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(8 << 20)
    assert spark.conf.getAll == original_conf


def test_recommendation_task_count_scales_with_candidates(spark, monkeypatch, tmp_path):
    behavior = make_views(spark, 2000, "id % 100", "id % 331", "id * 500")
    expected = recommendations.recommend(behavior, f"{tmp_path}/few")
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 250)
    result, num_tasks = measure_max_stage_tasks(
        spark, lambda: recommendations.recommend(behavior, f"{tmp_path}/many")
    )
    assert num_tasks >= 40
    assert_rows_equal(result, expected)


def test_window_count_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 1000)
    for num_rows in (1000, 4000):
        behavior = make_views(spark, num_rows, "1L", "id", "id * 7")
        ranking = items.rank_top_items_from_counts_view(behavior, view="sized_counts")
        partition_sizes = [
            row["count"]
            for row in spark.table("sized_counts")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == 12 * num_rows and max(partition_sizes) < 1500
        assert_rows_equal(ranking, items.hot_items(behavior))


def test_sql_ranking_task_count_scales_with_window_counts(spark, monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 1000)
    behavior = make_views(spark, 2000, "1L", "id", "id * 7")
    with settings(
        spark,
        {
            ADVISORY_PARTITION_SIZE_KEY: "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    ):
        ranking, num_tasks = measure_max_stage_tasks(
            spark, lambda: items.rank_top_items_sql(behavior, view="sized").toArrow()
        )
    assert num_tasks == 24
    assert_rows_equal(items.hot_items(behavior), ranking)


def test_sessionization_splits_multi_file_backlog_across_tasks(spark, tmp_path):
    for seq in range(12):
        add_file(tmp_path, "behavior_events", [(seq, 1, 1, 1, "pv", 100)])

    def read_with_partition_id_as_user(reader):
        return table_source(tmp_path, "behavior_events")(reader).withColumn(
            "user_id", spark_partition_id()
        )

    run = Run(spark, tmp_path / "output")
    # Count each file as 4 MB, and prevent Spark from adding partitions just to use idle cores.
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "4m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
        shoppers.sessions(read_with_partition_id_as_user, run)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_max_bytes
    assert [row.n_events for row in run.table("sessions").read().collect()] == [2] * 6
