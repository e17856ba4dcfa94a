import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shoptide.operators.timeline import Timeline, count_if, max_of, least
from tests.awkward import GREATEST, SMALLEST
from tests.support import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    keys = (
        [("hot", 1)] * 6
        + [("hot", None)] * 3
        + [(None, None)] * 3
        + [("", 2), ("cold", 3)]
    )
    seqs = [SMALLEST, GREATEST, *range(-200, 200)]
    records = [
        (*rng.choice(keys), rng.randrange(6), seq, rng.choice([None, *range(50)]))
        for seq in seqs
    ]
    return make_df(
        spark,
        [*records, ("single", 9, 0, 999, 1)],
        "a string, b int, epoch_s bigint, seq bigint, value bigint",
    )


@pytest.mark.parametrize("keys", [[], ["a"], ["a", "b"]])
def test_sliced_timeline_matches_native_window_functions(rows, fine_slices, keys):
    value = col("value")
    timeline = Timeline.of(rows, keys)
    assert timeline.is_cut
    result = (
        timeline.before(highest=max_of(value), odd=count_if(value % 2 == 1))
        .after(lowest=least(value))
        .overall(size=count_if(), least=least(value))
    )

    partition_window = Window.partitionBy(*keys)
    preceding_window = partition_window.orderBy("epoch_s", "seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = partition_window.orderBy("epoch_s", "seq").rowsBetween(
        1, Window.unboundedFollowing
    )
    expected = {
        "highest": F.max(value).over(preceding_window),
        "odd": F.count_if(value % 2 == 1).over(preceding_window),
        "lowest": F.min(value).over(following_window),
        "size": count("*").over(partition_window),
        "least": F.min(value).over(partition_window),
    }
    assert_rows_equal(result.rows, rows.withColumns(expected))


@pytest.mark.parametrize("depth", [1, 3, 30])
def test_previous_values_span_multiple_slices(rows, fine_slices, depth):
    result = (
        Timeline.of(rows, ["a"]).previous("earlier", col("value"), depth).rows.collect()
    )
    histories = {}
    for row in sorted(result, key=lambda row: (row.epoch_s, row.seq)):
        history = histories.setdefault(row.a, [])
        assert row.earlier == history[:depth]
        history.insert(0, row.value)
    assert len(result) == rows.count()


def test_hot_key_with_single_timestamp_is_split_into_slices(spark):
    num_rows = 300_000
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    skewed_df = spark.range(num_rows).select(
        key.alias("key"), lit(7).alias("epoch_s"), col("id").alias("seq")
    )
    slice_counts = (
        Timeline.of(skewed_df, ["key"]).sliced.groupBy("key", "_slice").count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < num_rows / 12
    assert [
        row.key
        for row in slice_counts.where("_slice IS NOT NULL")
        .select("key")
        .distinct()
        .collect()
    ] == [-1]


def test_uniformly_distributed_keys_are_not_split(spark):
    uniform_df = spark.range(300_000).selectExpr(
        "id % 5000 AS key", "id AS epoch_s", "id AS seq"
    )
    assert not Timeline.of(uniform_df, ["key"]).is_cut
