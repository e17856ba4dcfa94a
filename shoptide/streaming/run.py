"""Streaming job execution: output tables, run modes and end-of-input handling."""

import threading
import uuid
from collections.abc import Callable
from enum import Enum
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptide.functions.clock import MAX_EPOCH_S
from shoptide.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    get_shuffle_partitions,
)
from shoptide.sinks.table import Table
from shoptide.sources.logs import LogFormat
from shoptide.sources.streams import Source
from shoptide.storage import Location

# With this delay, no valid event is ever late and no window closes before the input ends.
UNBOUNDED_WATERMARK_DELAY = MAX_EPOCH_S

# Event time of the end-of-input marker, large enough to close every window under any watermark delay.
END_OF_INPUT_S = 4 * MAX_EPOCH_S

# Keep state on executor disks (RocksDB) rather than on the heap, and upload only the changelog on commit.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Queries copy the session config on startup, so jobs that share a session must start them one at a time.
_START_LOCK = threading.Lock()


class Mode(Enum):
    """Controls when a run stops and whether it flushes pending state."""

    FOLLOW = "follow"
    """Keep running as input arrives."""

    CATCH_UP = "catch-up"
    """Process the available input and stop. Open windows and pending timeouts carry over to the next run."""

    FINISH = "finish"
    """Process the available input, then finalize all open windows and pending timeouts."""

    BACKLOG = "backlog"
    """Like ``FINISH``, but never treat a row as late, however out of order the input is."""


class Run:
    """Collects the streaming queries of a job and executes them.

    Output tables are directories under ``output``. Rerunning a job with the same checkpoint resumes it.
    ``batch_limit`` is the maximum number of files or broker messages per micro-batch, and
    ``interval`` is the trigger interval in seconds in ``FOLLOW`` mode.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        mode: Mode = Mode.BACKLOG,
        checkpoint: str | None = None,
        batch_limit: int | None = None,
        interval: int = 0,
    ):
        self.spark = spark
        self.output = str(output)
        self.mode = mode
        self.checkpoint = Location(spark, checkpoint or f"{output}/checkpoint")
        self._end_marks = self.checkpoint / "end-of-input"
        # Once an end-of-input marker exists, a rate-limited micro-batch would reach it with input still unread.
        self._batch_limit = None if self._end_marks.children() else batch_limit
        self.files_per_range: int | None = None
        self._interval = interval
        self._marks_end = False
        self._upstream: dict[str, DataStreamWriter] = {}
        self._writers: dict[str, DataStreamWriter] = {}

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.output}/{name}")

    def of_group(self, group_id: str) -> "Run":
        """Return a run for one consumer group. Groups share the output but have separate checkpoints."""
        checkpoint = (
            self.checkpoint / f"groups/{uuid.uuid5(uuid.NAMESPACE_OID, group_id)}"
        )
        return Run(
            self.spark,
            self.output,
            self.mode,
            checkpoint.path,
            self._batch_limit,
            self._interval,
        )

    def query_checkpoint(self, name: str) -> Location:
        return self.checkpoint / f"queries/{name}"

    def read_all(self, *names: str) -> DataFrame:
        """Return the union of several output tables with the same columns."""
        return reduce(
            lambda a, b: a.unionByName(b), (self.table(name).read() for name in names)
        )

    def keep_arrival_order(self) -> None:
        """Require micro-batches to be processed in ``seq`` order. Call this before reading.

        Live input already arrives in order. Backlog files may be in any order, so they are read together and
        processed in separately committed ``seq`` ranges, each about the size of ``batch_limit`` files.
        """
        if self.mode is Mode.BACKLOG and self._batch_limit:
            self.files_per_range, self._batch_limit = self._batch_limit, None

    def read(self, source: Source) -> DataFrame:
        reader = self.spark.readStream
        if self._batch_limit:
            reader = reader.options(
                maxFilesPerTrigger=self._batch_limit,
                maxOffsetsPerTrigger=self._batch_limit,
            )
        return source(reader)

    def read_log(
        self, source: Source, log_format: LogFormat, rejected_table: str = "rejected"
    ) -> DataFrame:
        """Parse a stream of ``seq`` and ``line`` into records. Malformed lines go to ``rejected_table``."""
        lines = self.read(source)
        self.append(log_format.rejected(lines), rejected_table)
        return log_format.accepted(lines)

    def allowed(self, watermark_delay: int) -> int:
        """Return the effective watermark delay: unbounded for a backlog, otherwise ``watermark_delay``."""
        return (
            UNBOUNDED_WATERMARK_DELAY if self.mode is Mode.BACKLOG else watermark_delay
        )

    def with_end_mark(self, events: DataFrame) -> DataFrame:
        """Add a marker row at ``END_OF_INPUT_S`` when the input ends, since Spark does not flush state itself."""
        self._marks_end = True
        self._end_marks.make_folder()
        return self._with_marks(events, self._end_marks, END_OF_INPUT_S)

    def with_start_mark(self, events: DataFrame) -> DataFrame:
        """Add a marker row with a null event time, so the first micro-batch runs even without input."""
        (self.checkpoint / "start/mark").write_once("start\n")
        return self._with_marks(events, self.checkpoint / "start", None)

    def _with_marks(
        self, events: DataFrame, marker_dir: Location, epoch_s: int | None
    ) -> DataFrame:
        markers = self.spark.readStream.text(marker_dir.path).select(
            lit(epoch_s).cast("bigint").alias("epoch_s")
        )
        return events.unionByName(markers, allowMissingColumns=True)

    def append(self, df: DataFrame, name: str) -> None:
        """Append a stream's finalized rows to the table ``name`` with exactly-once semantics."""
        table = self.table(name)
        table.create(df.schema)
        self._writers[name] = df.writeStream.format("parquet").option(
            "path", table.path
        )

    def for_each_batch(
        self,
        df: DataFrame,
        write_fn: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        name: str = "main",
    ) -> None:
        """Register ``write_fn`` as a ``foreachBatch`` sink. The last micro-batch may be replayed after a failure."""
        self._writers[name] = df.writeStream.outputMode(output_mode).foreachBatch(
            write_fn
        )

    def upstream(
        self, df: DataFrame, write_fn: Callable[[DataFrame, int], None], name: str
    ) -> None:
        """Like ``for_each_batch``, but for a query whose output the job's other queries read."""
        self._upstream[name] = df.writeStream.foreachBatch(write_fn)

    def execute(self) -> None:
        """Run the job's queries concurrently according to the run mode. If one fails, stop them all."""
        if self.mode is Mode.FOLLOW:
            self._run_queries(self._upstream | self._writers)
            return
        self._run_queries(self._upstream)
        if self._marks_end and self.mode is not Mode.CATCH_UP:
            if self._batch_limit:
                self._run_queries(self._writers)
            # Always write a new marker: a run that failed before flushing all state needs another micro-batch.
            (self._end_marks / uuid.uuid4().hex).write_once("end\n")
        self._run_queries(self._writers)

    def _run_queries(self, writers: dict[str, DataStreamWriter]) -> None:
        is_follow_mode = self.mode is Mode.FOLLOW
        trigger = (
            {"processingTime": f"{self._interval} seconds"}
            if is_follow_mode
            else {"availableNow": True}
        )
        shuffle_conf = {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark))}
        queries: list[StreamingQuery] = []
        try:
            with _START_LOCK, default_settings(
                self.spark, _STATE_SETTINGS | shuffle_conf
            ):
                for name, writer in writers.items():
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=self.query_checkpoint(name).path
                        )
                    )
            should_stop = any if is_follow_mode else all
            while not should_stop([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()
