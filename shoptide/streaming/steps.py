"""Run order-sensitive streaming jobs as one batch computation per micro-batch.

Spark's custom stateful operators pass all rows of a key to one Python task, unsorted. Jobs that
depend on order use ``foreachBatch`` instead: each step unions its buffered rows with the new ones,
runs the same operators as the batch analyses, emits the results finalized by the watermark and
buffers the rest as Parquet state in the checkpoint. Hot keys are then split just as in batch.

A step commits its progress last. If it fails before that, it is replayed from the same state, and
any writes it had already completed are detected.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    input_file_name,
    least,
    lit,
    when,
    xxhash64,
)

from shoptide.storage import Location, Scratch, cached, materialize, temporary_tables
from shoptide.streaming.run import END_OF_INPUT_S, Run

_NO_EVENT_TIME = -1
_INTERNAL_COLUMNS = ("_input", "_file", "_due")


@dataclass
class Progress:
    """The checkpoint of step ``number``, from which the next step starts.

    ``seen`` is each input's maximum event time, ``until`` the first unfinalized second, ``held`` the state directories.
    """

    number: int
    seen: list[int]
    until: int = 0
    held: dict[str, list[str]] = field(default_factory=dict)


class Step:
    """One micro-batch of a job, or one range of an ordered backlog.

    ``arrived`` holds the new events. Earlier steps finalized every second before ``since``, and this one
    finalizes those before ``until``: no further events are accepted for them. ``seen_before`` and
    ``seen`` are the maximum event time of the slowest input, before and after the new events.
    """

    def __init__(
        self,
        run: Run,
        batch_df: DataFrame,
        previous: Progress,
        seen: list[int],
        disorder: int,
    ):
        self.run = run
        self.before = previous
        self.number = previous.number + 1
        self.seen_before = min(previous.seen)
        self.seen = min(seen)
        self.since, self.until = previous.until, max(
            previous.until, self.seen - disorder
        )
        self.arrived = batch_df.where(col("_due") >= self.since).drop(
            *_INTERNAL_COLUMNS
        )
        self.progress = Progress(self.number, seen, self.until)
        self.written: list[Location] = []
        self.cached: list[DataFrame] = []

    @property
    def is_last(self) -> bool:
        return self.seen == END_OF_INPUT_S

    @property
    def stands_still(self) -> bool:
        """Whether the watermark is unchanged, as in every backlog step except the last."""
        return self.until == self.since

    def settles(self, epoch_s: Column) -> Column:
        """Return whether this step finalizes ``epoch_s``. Each second is finalized by exactly one step."""
        return epoch_s.between(self.since, self.until - 1)

    def settled_events(self, history: int = 0) -> DataFrame:
        """Return the events in the time range this step finalizes, plus a lookback of ``history`` seconds.

        Later events are buffered for a future step, so event time advances in order regardless of arrival order.
        """
        if self.stands_still:
            self.hold_more("events", self.arrived)
            return self.arrived.limit(0)
        events = self.with_held("events", self.arrived)
        self.hold("events", events.where(col("epoch_s") >= self.until - history))
        return events.where(col("epoch_s") < self.until)

    def held(self, name: str, like: DataFrame, skip: int = 0) -> DataFrame:
        """Read the previous step's state with the schema of ``like``, omitting the ``skip`` oldest appends."""
        state_dirs = self.before.held.get(name, [])[skip:]
        if not state_dirs:
            return like.limit(0)
        return like.sparkSession.read.schema(like.schema).parquet(
            *_state_paths(self.run, state_dirs)
        )

    def with_held(self, name: str, df: DataFrame) -> DataFrame:
        return df.unionByName(self.held(name, df)) if name in self.before.held else df

    def hold(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as state for the next step. Any state that is not saved again is evicted."""
        self.hold_more(name, df, keep=0)

    def hold_more(self, name: str, df: DataFrame, keep: int | None = None) -> None:
        """Append ``df`` to the existing state, or to only its ``keep`` oldest appends, without rewriting them."""
        if not self.is_last:
            state_dir = Scratch(self.run.checkpoint / "held", f"{name}-{self.number}")
            df.write.parquet(state_dir.path)
            self.written.append(state_dir)
            self.progress.held[name] = [
                *self.before.held.get(name, [])[:keep],
                state_dir.name,
            ]

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` for the rest of this step."""
        self.cached.append(df.persist())
        return df

    def emit(self, name: str, df: DataFrame) -> DataFrame:
        """Append to the output table ``name``, at most once per step, and return the rows as stored."""
        return self.run.table(name).append_batch(df, self.number)

    def route(self, df: DataFrame, outputs: Mapping[str, Column]) -> None:
        """Cache ``df`` and write to each output table the rows that match its condition."""
        self.cache(df)
        for name, condition in outputs.items():
            self.emit(name, df.where(condition))


def run_in_steps(
    run: Run,
    inputs: Sequence[DataFrame],
    step_fn: Callable[[Step], None],
    disorder: int,
    due: Column | None = None,
    ends: bool = True,
) -> None:
    """Execute a job that unions the inputs by column name and calls ``step_fn`` for each micro-batch.

    The watermark is the maximum ``epoch_s`` over all rows of the slowest input, minus ``disorder``. ``due`` is the
    last second in which the job can still use a row, by default its event time. Rows due before the watermark go
    to the table ``late``, which is created on first write. A row whose ``due`` is null only advances the watermark.
    If ``ends`` is false, the end of the input finalizes nothing in any mode.
    """
    file_hash = xxhash64(input_file_name()) if run.files_per_range else lit(0)
    tagged_inputs = [
        events.withColumns({"_input": lit(i), "_file": file_hash})
        for i, events in enumerate(inputs)
    ]
    stream = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_inputs
    )
    stream = stream.withColumn("_due", col("epoch_s") if due is None else due)
    initial_progress = Progress(-1, [_NO_EVENT_TIME] * len(inputs))
    tracked_files: list[Location] = []

    def process_step(
        batch_df: DataFrame, previous: Progress, commit_file: Location
    ) -> Progress:
        min_due, seen = _get_time_range(batch_df, previous.seen)
        step = Step(run, batch_df, previous, seen, run.allowed(disorder))
        if min_due < step.since:
            step.emit(
                "late",
                batch_df.where(col("_due") < step.since).drop(*_INTERNAL_COLUMNS),
            )
        try:
            if step.seen_before != END_OF_INPUT_S:
                step_fn(step)
        finally:
            for df in reversed(step.cached):
                df.unpersist()
        tracked_files[:] = _commit_step(step, commit_file, tracked_files)
        return step.progress

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _progress_file(run, batch_id).exists():
            # A replayed batch must still be evaluated so that upstream stateful operators commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables():
            splits = _split_batch(run, batch_df, batch_id)
            commit_files = [
                _progress_file(run, batch_id - 1),
                *(commit_file for _, commit_file in splits),
            ]
            n_committed = max(
                (
                    i
                    for i, commit_file in enumerate(commit_files)
                    if commit_file.exists()
                ),
                default=0,
            )
            progress = (
                _read_progress(commit_files[n_committed])
                if batch_id or n_committed
                else initial_progress
            )
            for split_df, commit_file in splits[n_committed:]:
                with temporary_tables(), cached(split_df):
                    progress = process_step(split_df, progress, commit_file)

    run.for_each_batch(
        run.with_end_mark(stream) if ends else run.with_start_mark(stream),
        process_batch,
        "update",
    )
    run.execute()


def read_state(run: Run) -> dict[str, DataFrame]:
    """Return a stopped job's state tables, by name, as of its last fully committed micro-batch."""
    batch_ids = [int(file.name) for file in (run.checkpoint / "steps").children()]
    state_dirs = (
        _read_progress(_progress_file(run, max(batch_ids))).held if batch_ids else {}
    )
    return {
        name: run.spark.read.parquet(*_state_paths(run, dirs))
        for name, dirs in state_dirs.items()
    }


def _split_batch(
    run: Run, batch_df: DataFrame, batch_id: int
) -> list[tuple[DataFrame, Location]]:
    """Split a micro-batch into steps and return the rows and commit file of each.

    An ordered backlog is split into ``seq`` ranges. The boundaries are saved so that a restart uses the same ranges.
    """
    bounds_file = run.checkpoint / f"ranges/{batch_id}-cuts"
    if not (run.files_per_range or bounds_file.exists()):
        return [(batch_df, _progress_file(run, batch_id))]
    backlog_df = materialize(batch_df.sortWithinPartitions("seq"), "backlog")
    if not bounds_file.exists():
        n_ranges = math.ceil(
            backlog_df.agg(count_distinct("_file")).first()[0] / run.files_per_range
        )
        bounds = backlog_df.approxQuantile(
            "seq", [i / n_ranges for i in range(1, n_ranges)], 0.1 / (n_ranges + 1)
        )
        bounds_file.write_once(json.dumps(sorted(set(bounds))))

    # The end-of-input marker has a null ``seq`` and belongs to the last range.
    seq, bounds = col("seq"), [
        int(b) for b in json.loads(bounds_file.read_text()) if b < 2**63
    ]
    lows = [lit(True), *((seq > b) | seq.isNull() for b in bounds)]
    highs = [*(seq <= b for b in bounds), True]
    commit_files = [
        *(run.checkpoint / f"ranges/{batch_id}-to-{b}" for b in bounds),
        _progress_file(run, batch_id),
    ]
    return [
        (backlog_df.where(low & high), file)
        for low, high, file in zip(lows, highs, commit_files, strict=True)
    ]


def _get_time_range(batch_df: DataFrame, seen: list[int]) -> tuple[int, list[int]]:
    """Return the minimum due time and each input's running maximum event time. The end marker counts for all inputs."""
    max_time_exprs = [
        greatest(
            F.max(when(coalesce("_input", lit(i)) == i, col("epoch_s"))),
            lit(previous_max),
        )
        for i, previous_max in enumerate(seen)
    ]
    min_due, *seen = batch_df.agg(
        least(F.min("_due"), lit(END_OF_INPUT_S)), *max_time_exprs
    ).first()
    return min_due, seen


def _commit_step(
    step: Step, commit_file: Location, tracked_files: list[Location]
) -> list[Location]:
    """Commit the step, delete obsolete files written by this run, and return the remaining ones."""
    commit_file.write_once(json.dumps(asdict(step.progress)))
    referenced = {name for dirs in step.progress.held.values() for name in dirs}
    for file in tracked_files:
        if file.name not in referenced:
            file.discard()
    return [
        *(file for file in tracked_files if file.name in referenced),
        *step.written,
        commit_file,
    ]


def _state_paths(run: Run, dir_names: list[str]) -> list[str]:
    return [f"{run.checkpoint.path}/held/{dir_name}" for dir_name in dir_names]


def _progress_file(run: Run, batch_id: int) -> Location:
    return run.checkpoint / f"steps/{batch_id}"


def _read_progress(commit_file: Location) -> Progress:
    return Progress(**json.loads(commit_file.read_text()))
