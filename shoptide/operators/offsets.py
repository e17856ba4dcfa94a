"""Sets of topic offsets, stored as inclusive ranges from ``low`` to ``high`` per ``partition_no``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    min_by,
    sequence,
    shiftright,
    try_subtract,
    when,
)

# Ranges never cross a segment boundary, which bounds the sort size per task. Lookups join on smaller blocks.
_SEGMENT_BITS = 22
_BLOCK_BITS = 10


def to_offset_ranges(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each message to a single-offset range, keeping ``extra_cols``. Offsets must be unique per partition."""
    offset = col("msg_offset")
    return messages.select(
        "partition_no", offset.alias("low"), offset.alias("high"), *extra_cols
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent ranges, which must not overlap. Extra columns take their values from the lowest merged range."""
    extra_aggregates = [min_by(name, "low").alias(name) for name in ranges.columns[3:]]
    offset_window = Window.partitionBy("partition_no", "_segment").orderBy("low")
    is_adjacent = try_subtract("low", lag("high").over(offset_window)).eqNullSafe(1)
    return (
        ranges.select("*", _segment("low"))
        .withColumn("_start", when(~is_adjacent, col("low")))
        .withColumn("_start", F.max("_start").over(offset_window))
        .groupBy("partition_no", "_segment", "_start")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), *extra_aggregates)
        .select(*ranges.columns)
    )


def exclude_offset_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the messages whose offsets are not covered by any range for their partition."""
    message_segments = messages.select(
        "partition_no", _segment("msg_offset")
    ).distinct()
    block_ids = sequence(
        shiftright("low", _BLOCK_BITS), shiftright("high", _BLOCK_BITS)
    )
    blocks = (
        ranges.select("*", _segment("low"))
        .join(message_segments, ["partition_no", "_segment"], "left_semi")
        .select(
            col("partition_no").alias("_partition"),
            explode(block_ids).alias("_block"),
            "low",
            "high",
        )
    )
    offset = col("msg_offset")
    same_block = (col("partition_no") == col("_partition")) & (
        shiftright(offset, _BLOCK_BITS) == col("_block")
    )
    return messages.join(
        blocks, same_block & offset.between(col("low"), col("high")), "left_anti"
    )


def _segment(offset_col: str) -> Column:
    return shiftright(offset_col, _SEGMENT_BITS).alias("_segment")
