"""Spark session configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Hashing or sorting this many narrow rows takes a few hundred MB.
_ROWS_PER_TASK = 1_000_000

# Spark sizes tasks by compressed bytes, and a row of IDs and counts compresses to about 10 bytes.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20,
}
_SKEW_FACTOR = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_SMALL_TASK_SKEW = 2

# Per session: a reference count of active contexts, and an ExitStack that restores the config when the last exits.
_active_size_limits: dict[SparkSession, tuple[int, ExitStack]] = {}
_LIMITING = threading.Lock()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use.

    Uses the session's setting. If it is unset in local mode, falls back to the default parallelism,
    because Spark's default of 200 only adds overhead on a single machine.
    """
    sc = spark.sparkContext
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and sc.master.startswith(
        "local"
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Return ``get_shuffle_partitions``, increased if needed to bound per-task memory for ``rows`` narrow rows."""
    return max(get_shuffle_partitions(spark), -(-rows // _ROWS_PER_TASK))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``settings``, but only for keys that are not already set on the session."""
    return settings(
        spark,
        {
            key: value
            for key, value in values.items()
            if spark.conf.get(key, None) is None
        },
    )


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily limit task size for narrow rows, so that more data produces more tasks rather than larger ones.

    Applies to actions run inside the context. ``rows`` is the approximate row count of the largest shuffle.
    Existing stricter settings are preserved.
    """
    num_partitions = estimate_shuffle_partitions(spark, rows)
    with _apply_size_limits(spark), settings(
        spark,
        (
            {SHUFFLE_PARTITIONS: str(num_partitions)}
            if num_partitions > get_shuffle_partitions(spark)
            else {}
        ),
    ):
        yield


@contextmanager
def _apply_size_limits(spark: SparkSession) -> Iterator[None]:
    """Limit task input size. Reference counting lets jobs that share a session enter and exit in any order."""
    with _LIMITING:
        ref_count, exit_stack = _active_size_limits.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(settings(spark, _get_missing_limits(spark)))
        _active_size_limits[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _LIMITING:
            ref_count, exit_stack = _active_size_limits.pop(spark)
            if ref_count > 1:
                _active_size_limits[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def _get_missing_limits(spark: SparkSession) -> dict[str, str]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        key: str(max_bytes)
        for key, max_bytes in _SMALL_TASK_BYTES.items()
        if parse_bytes(spark.conf.get(key)) > max_bytes
    }
    if float(spark.conf.get(_SKEW_FACTOR)) > _SMALL_TASK_SKEW:
        limits[_SKEW_FACTOR] = str(_SMALL_TASK_SKEW)
    return limits
