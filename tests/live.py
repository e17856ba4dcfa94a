"""Test harnesses that feed a streaming job incrementally."""

from itertools import count

from shoptide.plans.common import table_source
from shoptide.sources.streams import feed_stream
from shoptide.sources.tables import table_path
from shoptide.streaming.run import Mode, Run
from shoptide.streaming.steps import read_state
from tests.support import add_file, collect_sorted_rows


class LiveLog:
    """Appends lines to a log and runs a streaming job on the new input after each append."""

    def __init__(self, spark, base_dir, job, *feeds, **job_kwargs):
        self.folder = base_dir
        self.job = job
        self.feeds = feeds
        self.settings = job_kwargs
        self.run = Run(spark, base_dir / "output", Mode.CATCH_UP)
        self.seq = count(1)

    def write(self, *lines_by_feed):
        pairs = zip(self.feeds, lines_by_feed, strict=True)
        add_file(
            self.folder,
            "log_lines",
            [(next(self.seq), feed, line) for feed, lines in pairs for line in lines],
        )

    def sources(self):
        return [
            feed_stream(table_path(self.folder, "log_lines"), feed)
            for feed in self.feeds
        ]

    def execute(self, mode, **run_kwargs):
        self.job(
            *self.sources(),
            Run(self.run.spark, self.run.output, mode, **run_kwargs),
            **self.settings
        )

    def add(self, *lines_by_feed, mode=Mode.CATCH_UP):
        self.write(*lines_by_feed)
        self.execute(mode)

    def output(self, name, *columns):
        return collect_sorted_rows(self.run.table(name).read().select(*columns))

    def held(self, name, *columns):
        return collect_sorted_rows(read_state(self.run)[name].select(*columns))


class LiveTable(LiveLog):
    """A ``LiveLog`` variant for jobs that stream the rows of a single stored table."""

    def write(self, rows):
        add_file(self.folder, *self.feeds, rows)

    def sources(self):
        return [table_source(self.folder, *self.feeds)]
