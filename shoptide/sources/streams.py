"""Input sources for streaming jobs.

A source is a function that opens a stream from a ``DataStreamReader``. The job run supplies the
reader and therefore controls the micro-batch size.
"""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from shoptide.sources import topics
from shoptide.sources.tables import SCHEMAS, filter_feed_lines
from shoptide.sources.text import with_file_split

Source = Callable[[DataStreamReader], DataFrame]

# "earliest", "latest", or the first offset to read in each partition.
StartingOffsets = str | Mapping[int, int]


def table_stream(path: str, name: str) -> Source:
    """Create a source that reads Parquet files with the schema of table ``name``."""
    return lambda reader: reader.schema(SCHEMAS[name]).parquet(_to_literal_glob(path))


def feed_stream(path: str, feed: str) -> Source:
    """Create a source that reads one feed's ``seq`` and ``line`` from Parquet files of ingested log lines."""
    # Ingest jobs partition lines by ``batch_id``. Declare the column, as no partition may exist yet.
    schema = f"{SCHEMAS['log_lines']}, batch_id bigint"
    return lambda reader: filter_feed_lines(
        reader.schema(schema).parquet(_to_literal_glob(path)), feed
    )


def topic_stream(
    source: str,
    topic: str = topics.BEHAVIOR_TOPIC,
    start: StartingOffsets = "earliest",
    properties: Mapping[str, str] | None = None,
) -> Source:
    """Create a source that reads messages from ``kafka://host:port,...`` or from Parquet files of one topic.

    ``properties``, such as ``group.id``, are passed to the Kafka consumer.
    """
    if source.startswith("kafka://"):
        options = kafka_options(
            source.removeprefix("kafka://"), topic, start, properties
        )
        return lambda reader: topics.from_kafka_source(
            reader.format("kafka").options(**options).load()
        )
    parquet_source = table_stream(source, "behavior_messages")
    if start == "earliest":
        return parquet_source
    if isinstance(start, str):
        raise ValueError(
            f"stored messages start at 'earliest' or at given offsets, not at {start!r}"
        )

    def read_from_offsets(reader: DataStreamReader) -> DataFrame:
        messages = parquet_source(reader)
        for partition, offset in start.items():
            messages = messages.where(
                (col("partition_no") != partition) | (col("msg_offset") >= offset)
            )
        return messages

    return read_from_offsets


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    start: StartingOffsets,
    properties: Mapping[str, str] | None = None,
) -> dict[str, str]:
    offsets = start if isinstance(start, str) else json.dumps({topic: dict(start)})
    consumer_options = {
        f"kafka.{name}": value for name, value in (properties or {}).items()
    }
    return consumer_options | {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": offsets,
    }


def raw_text_stream(source: str) -> Source:
    """Create a source that reads unnumbered lines from ``socket://host:port`` or ``text://path``.

    Pass the result to ``jobs.ingest.land_as_source``.
    """
    if source.startswith("socket://"):
        options = socket_options(source.removeprefix("socket://"))
        return lambda reader: from_socket_source(
            reader.format("socket").options(**options).load()
        )
    path = _to_literal_glob(source.removeprefix("text://"))
    return lambda reader: with_file_split(reader.schema("line string").text(path))


def socket_options(address: str) -> dict[str, str]:
    """Build socket source options for ``host:port``.

    Uses one partition to preserve line order, because Spark distributes socket lines round-robin.
    """
    host, _, port = address.rpartition(":")
    return {"host": host, "port": port, "numPartitions": "1"}


def from_socket_source(records: DataFrame) -> DataFrame:
    return records.select(col("value").alias("line"), lit("socket").alias("split"))


def _to_literal_glob(path: str) -> str:
    """Return a glob that matches only ``path``. File stream sources accept globs but not plain file paths."""
    parent_dir, _, name = str(path).rstrip("/").rpartition("/")
    return f"{parent_dir or '.'}/{{{name}}}" if "." in name else str(path)
