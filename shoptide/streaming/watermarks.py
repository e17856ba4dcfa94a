"""Run jobs on Spark's built-in stateful operators and capture every event they drop as late."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, timestamp_millis, when

from shoptide.functions.clock import MAX_EPOCH_S
from shoptide.functions.predicates import all_not_null
from shoptide.session import small_tasks
from shoptide.storage import cached
from shoptide.streaming.run import Run


class Watermarked:
    """Exposes the events matching ``predicate`` as ``rows``, with the event time ``ts`` for stateful operators.

    The watermark trails all events, matching or not, by ``disorder`` seconds. An event is dropped as late once the
    watermark reaches ``end_s``, the end of its last window. With ``flush``, the end of the input closes all windows;
    queries that emit results immediately do not need it.
    """

    def __init__(
        self,
        run: Run,
        events: DataFrame,
        predicate: Column,
        end_s: Column,
        disorder: int,
        flush: bool = True,
    ):
        self._run = run
        self._offered = events.where(predicate).select(
            struct("*").alias("event"), (end_s * 1000).alias("closes_ms")
        )
        # Spark drops rows that equal the watermark. Adding 1 ms to both the event time and the delay keeps an
        # event that is exactly ``disorder`` behind, while a window still closes exactly at its end.
        delay = f"{run.allowed(disorder) * 1000 + 1} milliseconds"
        timestamped_df = (run.with_end_mark(events) if flush else events).withColumn(
            "ts", _just_after(col("epoch_s"))
        )
        # Use a single condition involving ``ts`` so Spark cannot push the filter down below the watermark.
        row_filter = when(predicate, col("ts")) <= _just_after(lit(MAX_EPOCH_S))
        self.rows = timestamped_df.withWatermark("ts", delay).where(row_filter)

    def append(self, results: DataFrame, name: str) -> None:
        """Execute the job, appending the finalized ``results`` to the table ``name`` with exactly-once semantics."""
        self.publish(results, self._run.table(name).append_batch, "append", name)

    def publish(
        self,
        results: DataFrame,
        write_fn: Callable[[DataFrame, int], object],
        output_mode: str,
        name: str = "main",
    ) -> None:
        """Execute the job, passing each micro-batch of ``results`` to ``write_fn``.

        Late events go to the table ``late``, which is created on first write. They are unioned with the
        results in the same query, so they are identified by the same watermark that dropped them.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_result = all_not_null("result")
            watermark_ms = self._refusing_watermark_ms(name, batch_id)
            if not watermark_ms:
                write_fn(batch_df.where(is_result).select("result.*"), batch_id)
                return
            with cached(
                batch_df.where(is_result | (col("closes_ms") <= watermark_ms))
            ) as df:
                write_fn(df.where(is_result).select("result.*"), batch_id)
                if not (late_df := df.where(~is_result).select("event.*")).isEmpty():
                    self._run.table("late").append_batch(late_df, batch_id)

        union_df = results.select(struct("*").alias("result")).unionByName(
            self._offered, allowMissingColumns=True
        )
        self._run.for_each_batch(union_df, write_batch, output_mode, name)
        # Each task aggregates its whole input split, and the session config sets the split size at each micro-batch.
        with small_tasks(self._run.spark):
            self._run.execute()

    def _refusing_watermark_ms(self, name: str, batch_id: int) -> int:
        """Read the previous micro-batch's watermark from the offset log. Spark uses it to drop late events."""
        if not batch_id:
            return 0
        _, metadata, *_ = (
            (self._run.query_checkpoint(name) / f"offsets/{batch_id - 1}")
            .read_text()
            .splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"]


def _just_after(epoch_s: Column) -> Column:
    return timestamp_millis(epoch_s * 1000 + 1)
