"""Export ingested log lines as plain text files, for replay and for tools that cannot read Parquet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, monotonically_increasing_id, when

from shoptide.session import get_shuffle_partitions
from shoptide.sources.logs import FORMATS
from shoptide.sources.text import ROW_INDEX_BITS

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Spark zero-pads part file numbers to five digits, so names only sort correctly up to this many files.
_MAX_FILES = 100_000


def write_feeds(log_lines: DataFrame, output: str) -> None:
    """Write each feed to ``<output>/feed=<name>`` so that reading its files in name order yields ``seq`` order.

    ``output`` must not exist yet. Raises ``ValueError`` before writing if any line has an unknown feed or
    contains a line break.
    """
    exportable_feed = when(
        col("feed").isin(*FORMATS) & ~col("line").rlike(r"[\r\n]"), col("feed")
    )
    min_seq_by_feed = dict(
        log_lines.groupBy(exportable_feed).agg(F.min("seq")).collect()
    )
    if None in min_seq_by_feed:
        raise ValueError(
            f"line {min_seq_by_feed[None]} is of an unknown feed or holds a line break"
        )
    num_partitions = min(get_shuffle_partitions(log_lines.sparkSession), _MAX_FILES)
    sorted_df = log_lines.repartitionByRange(
        num_partitions, "feed", "seq"
    ).sortWithinPartitions("feed", "seq")
    indexed_df = sorted_df.withColumn(
        "_place", monotonically_increasing_id() % (1 << ROW_INDEX_BITS)
    )

    # Readers strip one leading byte order mark (BOM), so add another if a file's first line starts with one.
    is_first_line = (col("_place") == 0) | col("seq").isin(*min_seq_by_feed.values())
    bom_prefix = when(
        is_first_line & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    indexed_df.select(
        "feed", concat(bom_prefix, "line").alias("line")
    ).write.partitionBy("feed").text(output)
