"""Test that streaming jobs match their reference results regardless of batching, restarts and replays."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from shoptide.cli import COMMANDS, main
from shoptide.jobs.ledger import view_ledger
from shoptide.jobs.payments import confirmations
from shoptide.plans.catalog import QUERIES, get_reference_sql
from shoptide.storage import Location
from shoptide.streaming.run import Run
from tests.awkward import MAX_DELAY_S
from tests.support import (
    add_file,
    query_duckdb,
    assert_rows_equal,
    run_checks_concurrently,
)


@dataclass(frozen=True)
class Job:
    command: str
    query: str
    table: str
    outputs: tuple[str, ...]
    takes_disorder: bool = True
    read: Callable[[Run], DataFrame] | None = None


_JOBS = [
    Job(
        "archive-topic",
        "topic_lines",
        "behavior_messages",
        ("archive",),
        takes_disorder=False,
    ),
    Job("hot-items", "hot_items_job", "behavior_messages", ("ranking",)),
    Job("hot-items-changelog", "hot_items_sql_job", "log_lines", ("ranking",)),
    Job("hot-pages", "hot_pages_job", "log_lines", ("ranking",), takes_disorder=False),
    Job(
        "page-counts",
        "counts_with_lateness",
        "access_events",
        ("counts",),
        takes_disorder=False,
    ),
    Job(
        "page-ranking-feed",
        "hot_pages_revision_feed",
        "access_events",
        ("versions",),
        takes_disorder=False,
    ),
    Job("page-views", "page_views_job", "log_lines", ("counts",)),
    Job("unique-visitors", "unique_visitors_job", "log_lines", ("counts",)),
    Job(
        "bitmap-visitors",
        "unique_visitors_bitmap_job",
        "log_lines",
        ("counts",),
        takes_disorder=False,
    ),
    Job(
        "estimated-visitors",
        "unique_visitors_approx",
        "behavior_events",
        ("estimates",),
    ),
    Job("category-counts", "window_count_upsert", "behavior_events", ("counts",)),
    Job("sessions", "visitor_sessions_stream", "behavior_events", ("sessions",)),
    Job("abandoned-carts", "cart_timeout_stream", "behavior_events", ("abandoned",)),
    Job("ad-provinces", "ad_province_job", "log_lines", ("counts",)),
    Job("ad-blacklist", "ad_blacklist", "ad_click_events", ("blacklist",)),
    Job(
        "marketing-by-channel",
        "marketing_by_channel_job",
        "marketing_events",
        ("counts",),
    ),
    Job("marketing-total", "marketing_total_job", "marketing_events", ("counts",)),
    Job(
        "login-pairs",
        "login_fail_pairs_job",
        "log_lines",
        ("alerts",),
        takes_disorder=False,
    ),
    Job("login-runs", "login_fail_runs_job", "log_lines", ("alerts",)),
    Job("login-bursts", "login_fail_bursts", "login_events", ("alerts",)),
    Job("login-sprays", "login_ip_spray_stream", "login_events", ("alerts",)),
    Job(
        "payment-timeouts",
        "order_timeout_job",
        "log_lines",
        ("payed normally", "timeout"),
    ),
    Job("order-status", "order_status_job", "log_lines", ("payed normally", "timeout")),
    Job("payment-pairs", "tx_interval_join_job", "log_lines", ("pairs",)),
    Job(
        "reconcile",
        "tx_reconcile_job",
        "log_lines",
        ("matched-pays", "unmatched-pays", "unmatched-receipts"),
    ),
    Job(
        "confirm-payments",
        "payment_confirmation_job",
        "log_lines",
        (),
        takes_disorder=False,
        read=confirmations,
    ),
    Job(
        "view-ledger",
        "live_view_ledger_job",
        "log_lines",
        (),
        takes_disorder=False,
        read=view_ledger,
    ),
    Job(
        "consumer-progress",
        "consumer_progress_job",
        "behavior_messages",
        ("progress",),
        takes_disorder=False,
    ),
]
JOBS = {job.command: job for job in _JOBS}


def start(job: Job, source: str, output: Path, *options: str) -> None:
    input_args = [f"--{name}={source}" for name in COMMANDS[job.command][1]]
    disorder_args = [f"--disorder={MAX_DELAY_S}"] if job.takes_disorder else []
    main([job.command, *input_args, f"--output={output}", *disorder_args, *options])


class CrashBeforeCommitRun:
    """Simulate a crash after the second micro-batch writes its outputs but before it is committed."""

    def __init__(self):
        self.doomed_files = set()
        self.write_once = Location.write_once

    def write_or_die(self, file: Location, text: str) -> None:
        if file.path in self.doomed_files:
            raise OSError("staged crash")
        self.write_once(file, text)

    def __call__(self, job: Job, source: str, output: Path) -> None:
        commit_marker = f"{output}/checkpoint/steps/1"
        self.doomed_files.add(commit_marker)
        try:
            start(job, source, output, "--mode=catch-up", "--batch-limit=1")
        except StreamingQueryException as error:
            assert "staged crash" in str(error)
        self.doomed_files.remove(commit_marker)
        for commits_dir in output.glob("checkpoint/**/queries/*/commits"):
            batch_ids = [
                int(entry.name)
                for entry in commits_dir.with_name("offsets").glob("[0-9]*")
            ]
            for name in (f"{max(batch_ids)}", f".{max(batch_ids)}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


def assert_matches_reference_sql(spark, job: Job, data_dir: str, output: Path) -> None:
    sql = get_reference_sql(job.query)
    expected = (
        query_duckdb(data_dir, sql)
        if sql
        else QUERIES[job.query](spark, data_dir).toArrow()
    )
    run = Run(spark, str(output))
    result = job.read(run) if job.read else run.read_all(*job.outputs)
    assert_rows_equal(result.select(*expected.schema.names), expected)


def split_into_chunks(rows: list[tuple], num_chunks: int) -> list[list[tuple]]:
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("interrupted")
    crash_runner = CrashBeforeCommitRun()

    def check(command: str) -> None:
        job, job_dir = JOBS[command], root / command
        first, second, third = split_into_chunks(awkward[job.table], 3)
        add_file(job_dir, job.table, first)
        crash_runner(job, add_file(job_dir, job.table, second), job_dir / "output")
        start(
            job,
            add_file(job_dir, job.table, third),
            job_dir / "output",
            "--mode=finish",
        )
        assert_matches_reference_sql(spark, job, awkward_dir, job_dir / "output")

    with patch.object(
        Location, "write_once", lambda file, text: crash_runner.write_or_die(file, text)
    ):
        return run_checks_concurrently(request, check)


@pytest.mark.parametrize("name", JOBS)
def test_incremental_run_recovers_from_crash(interrupted_runs, name):
    interrupted_runs[name].result()


@pytest.fixture(scope="module")
def ordered_backlogs(request, spark, awkward, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("ordered")
    crash_runner = CrashBeforeCommitRun()

    def check(command: str) -> None:
        job = JOBS[command]
        output = root / command / "output"
        for remainder in range(3):
            source = add_file(
                root / command, job.table, awkward[job.table][remainder::3][::-1]
            )
        final_commit_marker = f"{output}/checkpoint/steps/0"
        crash_runner.doomed_files.add(final_commit_marker)
        with pytest.raises(StreamingQueryException, match="staged crash"):
            start(job, source, output, "--mode=backlog", "--batch-limit=1")
        (committed_range,) = output.glob("checkpoint/ranges/0-to-*")
        assert json.loads(committed_range.read_text())["number"] == 1
        crash_runner.doomed_files.remove(final_commit_marker)
        start(job, source, output, "--mode=backlog")
        assert_matches_reference_sql(spark, job, awkward_dir, output)

    with patch.object(
        Location, "write_once", lambda file, text: crash_runner.write_or_die(file, text)
    ):
        return run_checks_concurrently(request, check)


@pytest.mark.parametrize(
    "name",
    [
        "hot-pages",
        "page-counts",
        "page-ranking-feed",
        "login-pairs",
        "confirm-payments",
    ],
)
def test_out_of_order_backlog_resumes_from_committed_range(ordered_backlogs, name):
    ordered_backlogs[name].result()


@pytest.mark.parametrize(
    "command", ["hot-items", "sessions", "order-status", "reconcile", "login-pairs"]
)
def test_reversed_backlog_is_processed_without_data_loss(
    spark, awkward, awkward_dir, tmp_path, command
):
    job = JOBS[command]
    for chunk in reversed(split_into_chunks(awkward[job.table], 2)):
        source = add_file(tmp_path, job.table, chunk)
    for _ in range(2):
        start(job, source, tmp_path / "output", "--mode=backlog", "--batch-limit=1")
        assert_matches_reference_sql(spark, job, awkward_dir, tmp_path / "output")
