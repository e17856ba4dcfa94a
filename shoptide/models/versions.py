"""Versioned model outputs. Retraining never overwrites a version, and a failed run does not block later runs."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shoptide.storage import Location

_COMPLETE_MARKER = "_COMPLETE"


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[Location]:
    """Yield the next version directory (``v1``, ``v2``, ...) in ``output`` and mark it complete on success."""
    version_dir = (
        Location(spark, output)
        / f"v{max(_list_versions(spark, output), default=0) + 1}"
    )
    yield version_dir
    (version_dir / _COMPLETE_MARKER).write_once("")


def find_latest_version(spark: SparkSession, output: str) -> Location:
    for _, version_dir in sorted(_list_versions(spark, output).items(), reverse=True):
        if (version_dir / _COMPLETE_MARKER).exists():
            return version_dir
    raise FileNotFoundError(f"{output} holds no complete version of a model")


def _list_versions(spark: SparkSession, output: str) -> dict[int, Location]:
    entries = Location(spark, output).children()
    return {
        int(entry.name[1:]): entry
        for entry in entries
        if re.fullmatch("v[0-9]+", entry.name)
    }
