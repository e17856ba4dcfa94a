"""CLI for the corpus operators: run one on a directory of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptide.llm import queries
from shoptide.storage import temporary_tables

COMMANDS = {
    "quality": queries.quality_scores,
    "languages": queries.document_languages,
    "toxicity": queries.toxicity_scores,
    "licenses": queries.license_mentions,
    "boilerplate": queries.boilerplate_lines,
    "duplicates": queries.document_duplicates,
    "embedding-duplicates": queries.embedding_duplicates,
    "contamination": queries.benchmark_contamination,
    "token-round-trip": queries.token_round_trip,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoptide.llm")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--save", required=True, help="a new folder to write the result to"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shoptide.llm {args.command}").getOrCreate()
    with temporary_tables():
        COMMANDS[args.command](spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
