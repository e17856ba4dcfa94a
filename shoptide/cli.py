"""Command-line interface: one subcommand per job, plus ``query``, ``show``, ``held`` and ``compact`` for results.

Options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.clock import Windows
from shoptide.jobs import (
    ads,
    ingest,
    items,
    ledger,
    logins,
    marketing,
    monitoring,
    orders,
    pages,
    payments,
    reports,
    settlement,
    shoppers,
    traffic,
)
from shoptide.jobs.numbering import read_numbered_lines
from shoptide.models import click_fraud, forecast, propensity, recommendations, segments
from shoptide.plans.catalog import QUERIES
from shoptide.sinks.console import print_rows
from shoptide.sinks.table import Table
from shoptide.sinks.text import write_feeds
from shoptide.sources import streams
from shoptide.sources.logs import FORMATS
from shoptide.sources.tables import SCHEMAS, filter_feed_lines, filter_valid_events
from shoptide.sources.text import read_lines
from shoptide.sources.topics import BEHAVIOR_TOPIC
from shoptide.storage import temporary_tables
from shoptide.streaming.run import Mode, Run
from shoptide.streaming.steps import read_state


@dataclass(frozen=True)
class TableInput:
    """Parquet input with the schema of a stored table."""

    table: str

    @property
    def help(self) -> str:
        return f"Parquet files with the columns of {self.table}"

    def stream(self, uri: str, run: Run, args: argparse.Namespace) -> streams.Source:
        return streams.table_stream(uri, self.table)

    def read(
        self, uri: str, spark: SparkSession, args: argparse.Namespace
    ) -> DataFrame:
        df = spark.read.schema(SCHEMAS[self.table]).parquet(uri)
        return filter_valid_events(df) if self.table.endswith("_events") else df


@dataclass(frozen=True)
class LogInput:
    """Log line input for a single feed, given by ``feed`` or the ``--feed`` option."""

    feed: str | None = None
    help = "Parquet files of landed lines, text://PATH or, for a stream, socket://HOST:PORT"

    def stream(self, uri: str, run: Run, args: argparse.Namespace) -> streams.Source:
        if uri.startswith(("text://", "socket://")):
            return ingest.land_as_source(streams.raw_text_stream(uri), run, self.feed)
        return streams.feed_stream(uri, self.feed)

    def read(
        self, uri: str, spark: SparkSession, args: argparse.Namespace
    ) -> DataFrame:
        if not uri.startswith("text://"):
            return filter_feed_lines(
                TableInput("log_lines").read(uri, spark, args), self.feed or args.feed
            )
        path = uri.removeprefix("text://")
        if args.output.startswith("kafka://"):
            return read_lines(spark, path).withColumnRenamed("line_no", "seq")
        return read_numbered_lines(
            spark, path, f"{args.output}/_numbering/files", args.first_seq
        )


class RawTextInput:
    """Raw text input without sequence numbers."""

    help = "text://PATH or socket://HOST:PORT"

    def stream(self, uri: str, run: Run, args: argparse.Namespace) -> streams.Source:
        return streams.raw_text_stream(uri)


class TopicInput:
    """Kafka topic input, read from a broker or from Parquet files of messages."""

    help = "kafka://HOST:PORT or Parquet files of messages"

    def stream(self, uri: str, run: Run, args: argparse.Namespace) -> streams.Source:
        group_config = {"group.id": args.group_id} if "group_id" in args else {}
        return streams.topic_stream(
            uri, args.topic, args.start, dict(args.property) | group_config
        )


Input = TableInput | LogInput | RawTextInput | TopicInput

_BEHAVIOR = TableInput("behavior_events")
_ACCESS = TableInput("access_events")
_CLICKS = TableInput("ad_click_events")
_MARKETING = TableInput("marketing_events")
_LOGINS = TableInput("login_events")
_ORDERS = TableInput("order_events")

# Maps each command to its job function and the job's inputs, keyed by parameter name.
COMMANDS: dict[str, tuple[Callable, Mapping[str, Input]]] = {
    "land-lines": (ingest.land_lines, {"source": RawTextInput()}),
    "archive-topic": (ingest.archive_topic, {"source": TopicInput()}),
    "consumer-progress": (monitoring.consumer_progress, {"source": TopicInput()}),
    "guard-clocks": (monitoring.guard_clocks, {"source": TableInput("log_lines")}),
    "view-ledger": (ledger.account_views, {"source": LogInput("behavior")}),
    "hot-items": (items.hot_items, {"source": TopicInput()}),
    "hot-items-changelog": (
        items.hot_items_changelog,
        {"source": LogInput("behavior")},
    ),
    "hot-pages": (pages.hot_pages, {"source": LogInput("access")}),
    "page-counts": (pages.page_counts, {"source": _ACCESS}),
    "page-ranking-feed": (pages.ranking_feed, {"source": _ACCESS}),
    "page-views": (traffic.page_views, {"source": LogInput("behavior")}),
    "unique-visitors": (traffic.unique_visitors, {"source": LogInput("behavior")}),
    "bitmap-visitors": (traffic.bitmap_visitors, {"source": LogInput("behavior")}),
    "estimated-visitors": (traffic.estimated_visitors, {"source": _BEHAVIOR}),
    "category-counts": (traffic.category_counts, {"source": _BEHAVIOR}),
    "sessions": (shoppers.sessions, {"source": _BEHAVIOR}),
    "abandoned-carts": (shoppers.abandoned_carts, {"source": _BEHAVIOR}),
    "ad-provinces": (ads.clicks_by_province, {"source": LogInput("ad_click")}),
    "ad-blacklist": (ads.blacklist, {"source": _CLICKS}),
    "marketing-by-channel": (marketing.counts_by_channel, {"source": _MARKETING}),
    "marketing-total": (marketing.total_counts, {"source": _MARKETING}),
    "login-pairs": (logins.failure_pairs, {"source": LogInput("login")}),
    "login-runs": (logins.failure_runs, {"source": LogInput("login")}),
    "login-bursts": (logins.failure_bursts, {"source": _LOGINS}),
    "login-sprays": (logins.address_sprays, {"source": _LOGINS}),
    "payment-timeouts": (orders.payment_timeouts, {"source": LogInput("order")}),
    "order-status": (orders.order_status, {"source": LogInput("order")}),
    "payment-pairs": (
        payments.close_pairs,
        {"orders": LogInput("order"), "receipts": LogInput("receipt")},
    ),
    "reconcile": (
        payments.reconcile,
        {"orders": LogInput("order"), "receipts": LogInput("receipt")},
    ),
    "confirm-payments": (payments.confirm, {"source": TableInput("log_lines")}),
    "load-log": (ingest.load_log, {"lines": LogInput()}),
    "audit-logs": (ingest.audit_logs, {"log_lines": TableInput("log_lines")}),
    "export-logs": (write_feeds, {"log_lines": TableInput("log_lines")}),
    "store-history": (ingest.store_history, {"events": _BEHAVIOR}),
    "merge-behavior": (ingest.merge_behavior, {"lines": LogInput("behavior")}),
    "publish-lines": (ingest.publish_lines, {"lines": LogInput("behavior")}),
    "settle-orders": (
        settlement.settle,
        {"orders": _ORDERS, "receipts": TableInput("receipt_events")},
    ),
    "attribute-purchases": (
        reports.attribute_purchases,
        {"behavior": _BEHAVIOR, "clicks": _CLICKS},
    ),
    "publish-reach": (reports.publish_reach, {"behavior": _BEHAVIOR}),
    "publish-dashboard": (
        reports.publish_dashboard,
        {
            "behavior": _BEHAVIOR,
            "marketing": _MARKETING,
            "clicks": _CLICKS,
            "logins": _LOGINS,
            "orders": _ORDERS,
        },
    ),
    "train-click-fraud": (
        click_fraud.train,
        {"clicks": _CLICKS, "verdicts": TableInput("fraud_reviews")},
    ),
    "score-click-fraud": (click_fraud.score, {"clicks": _CLICKS}),
    "train-propensity": (propensity.train, {"behavior": _BEHAVIOR}),
    "score-propensity": (propensity.score, {"behavior": _BEHAVIOR}),
    "recommend-items": (recommendations.recommend, {"behavior": _BEHAVIOR}),
    "forecast-traffic": (forecast.backtest, {"behavior": _BEHAVIOR}),
    "segment-visitors": (segments.segment_visitors, {"behavior": _BEHAVIOR}),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"shoptide {args.command}").getOrCreate()
    with temporary_tables():
        result = args.execute(spark, args)
        if result is not None and args.save:
            result.write.parquet(args.save)
        elif result is not None:
            print_rows(result, limit=args.limit)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptide", epilog="Durations are in seconds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, inputs) in COMMANDS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_options(job_parser, job, inputs)

    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a folder of tables."
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help=", ".join(sorted(QUERIES))
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    _add_save_option(query_parser)
    query_parser.set_defaults(
        execute=lambda spark, args: QUERIES[args.name](spark, args.data)
    )

    show_parser = subparsers.add_parser(
        "show", help="Print a job's output tables, each labelled with its name."
    )
    show_parser.add_argument("tables", nargs="+", metavar="TABLE")
    show_parser.add_argument(
        "--follow", action="store_true", help="keep printing the rows that are appended"
    )
    _add_limit_option(show_parser)
    show_parser.set_defaults(execute=_show)

    held_parser = subparsers.add_parser(
        "held",
        help="Print the rows that a stopped order-sensitive job is holding back.",
    )
    held_parser.add_argument("output")
    held_parser.add_argument("--checkpoint", help="default: <output>/checkpoint")
    _add_limit_option(held_parser)
    held_parser.set_defaults(execute=_show_buffered_rows)

    compact_parser = subparsers.add_parser(
        "compact",
        help="Copy an output table of many micro-batches into few large files.",
    )
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--save", required=True, help="a new folder for the copy"
    )
    compact_parser.set_defaults(
        execute=lambda spark, args: Table(spark, args.table).read().hint("rebalance")
    )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable, inputs: Mapping[str, Input]
) -> None:
    for name, input_spec in inputs.items():
        parser.add_argument(_to_cli_flag(name), required=True, help=input_spec.help)
        if isinstance(input_spec, TopicInput):
            parser.add_argument(
                "--topic", default=BEHAVIOR_TOPIC, help="default: %(default)s"
            )
            parser.add_argument(
                "--start",
                type=_parse_starting_offsets,
                default="earliest",
                help='earliest, latest or {"0": 42, ...}',
            )
            help_text = "a property of the brokers' consumer, such as group.id=shop; may be repeated"
            parser.add_argument(
                "--property",
                type=_parse_property,
                action="append",
                default=[],
                help=help_text,
            )
    parser.add_argument(
        "--output", required=True, help="the folder of the job's output tables"
    )

    for param in _get_job_parameters(job):
        if param.annotation is bool:
            parser.add_argument(_to_cli_flag(param.name), action="store_true")
        elif param.name == "feed":
            parser.add_argument("--feed", choices=FORMATS, required=True)
        else:
            arg_type, metavar = (
                (_parse_windows, "SIZE/SLIDE")
                if param.annotation is Windows
                else (param.annotation, None)
            )
            options = {
                "type": arg_type,
                "metavar": metavar,
                "default": param.default,
                "help": "default: %(default)s",
            }
            parser.add_argument(_to_cli_flag(param.name), **options)

    if "run" in inspect.signature(job).parameters:
        parser.add_argument(
            "--mode", choices=[mode.value for mode in Mode], default=Mode.FOLLOW.value
        )
        parser.add_argument("--checkpoint", help="default: <output>/checkpoint")
        parser.add_argument(
            "--batch-limit", type=int, help="the most files or messages per micro-batch"
        )
        parser.add_argument(
            "--interval",
            type=int,
            default=0,
            help="seconds between micro-batches while following",
        )
        parser.set_defaults(execute=_run_stream)
    else:
        if any(isinstance(input_spec, LogInput) for input_spec in inputs.values()):
            parser.add_argument(
                "--first-seq",
                type=int,
                default=1,
                help="the least number for new lines of text",
            )
        _add_save_option(parser)
        parser.set_defaults(execute=_run_batch)


def _add_save_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", help="a new folder to write the result to, instead of printing it"
    )
    _add_limit_option(parser)


def _add_limit_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--limit", type=int, help="the most rows to print; default: all"
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job, inputs = COMMANDS[args.command]
    run = Run(
        spark,
        args.output,
        Mode(args.mode),
        args.checkpoint,
        args.batch_limit,
        args.interval,
    )
    sources = {
        name: input_spec.stream(getattr(args, name), run, args)
        for name, input_spec in inputs.items()
    }
    job(**sources, run=run, **_get_job_kwargs(job, args))


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    job, inputs = COMMANDS[args.command]
    tables = {
        name: input_spec.read(getattr(args, name), spark, args)
        for name, input_spec in inputs.items()
    }
    return job(**tables, output=args.output, **_get_job_kwargs(job, args))


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    for table in (Table(spark, path) for path in args.tables):
        df = table.read()
        if args.follow:
            df = spark.readStream.schema(df.schema).parquet(table.path)
        print_rows(df, table.folder.name, args.limit)
    if args.follow:
        spark.streams.awaitAnyTermination()


def _show_buffered_rows(spark: SparkSession, args: argparse.Namespace) -> None:
    for name, df in read_state(
        Run(spark, args.output, checkpoint=args.checkpoint)
    ).items():
        print_rows(df, name, args.limit)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _get_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {param.name: getattr(args, param.name) for param in _get_job_parameters(job)}


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _parse_windows(text: str) -> Windows:
    size, _, slide = text.partition("/")
    return Windows(int(size), int(slide or size))


def _parse_property(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_starting_offsets(text: str) -> streams.StartingOffsets:
    if text in ("earliest", "latest"):
        return text
    return {int(partition): offset for partition, offset in json.loads(text).items()}
