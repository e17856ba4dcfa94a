"""Pairwise comparison within hash buckets, split into bounded-size tiles to handle skewed buckets."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoptide.operators.hot_keys import skew_join
from shoptide.storage import materialize

TILE_KEYS = ["bucket", "low_block", "high_block"]

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Tile:
    """The rows of one block, or of two blocks from the same bucket with the lower block's rows first."""

    rows: pa.RecordBatch
    n_low: int
    is_diagonal: bool

    @property
    def left(self) -> slice:
        return slice(0, self.n_low)

    @property
    def right(self) -> slice:
        return slice(0 if self.is_diagonal else self.n_low, len(self.rows))


def assign_to_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate each member (``bucket``, ``node``, ``settled``) to every tile in which it must be compared.

    Buckets are split into blocks of about ``block_size`` members. A tile is a pair of blocks, so each pair in a
    bucket is compared in exactly one tile. Pairs of ``settled`` members need no comparison, so in large buckets
    they get separate blocks that are paired only with unsettled blocks. Adds ``TILE_KEYS`` and ``block`` columns.
    """
    settled = col("settled")
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    large_buckets = (
        members.groupBy("bucket")
        .agg(count_if(~settled).alias("n_open"), count_if(settled).alias("n_settled"))
        .where(col("n_open") + col("n_settled") > block_size)
        .select(
            "bucket",
            ceil(col("n_open") / block_size),
            ceil(col("n_settled") / block_size),
        )
        .toDF("bucket", "open_blocks", "settled_blocks")
    )
    node_hash = xxhash64("node")
    is_small = open_blocks.isNull()
    block = when(is_small, 0).when(
        settled, open_blocks + pmod(node_hash, settled_blocks)
    )
    n_partner_blocks = (
        when(is_small, 1)
        .when(settled, open_blocks)
        .otherwise(open_blocks + settled_blocks)
    )
    return (
        skew_join(
            members, materialize(large_buckets, "large-buckets"), "bucket", "left"
        )
        .where(n_partner_blocks > 0)
        .withColumn("block", block.otherwise(pmod(node_hash, open_blocks)))
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select(*members.columns, "block", "low_block", "high_block")
    )


def map_tiles(
    tiled: DataFrame, func: Callable[[Tile], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile that has at least one pair to compare and return the combined rows.

    Tiles are streamed in sorted batches because most are too small to justify the overhead of a grouped map call.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for tile in _iter_tiles(batches):
            if (rows := func(tile)) is not None:
                buffer.append(rows)
                n_rows += len(rows)
            if n_rows >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return (
        tiled.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "block", "node")
        .mapInArrow(process_partition, schema)
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    for batch in _rebatch_on_tile_boundaries(batches):
        block, low, high = (
            batch[name].to_numpy() for name in ("block", "low_block", "high_block")
        )
        n_low_before = np.concatenate([[0], np.cumsum(block == low)]).tolist()
        for start, end in pairwise([*_find_tile_starts(batch), len(batch)]):
            n_low = n_low_before[end] - n_low_before[start]
            is_diagonal = low[start] == high[start]
            if n_low > 1 if is_diagonal else 0 < n_low < end - start:
                yield Tile(batch.slice(start, end - start), n_low, is_diagonal)


def _rebatch_on_tile_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile spans multiple batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_start = _find_tile_starts(rows)[-1]
        carryover = [rows.slice(last_start)]
        if last_start:
            yield rows.slice(0, last_start)
    yield from carryover


def _find_tile_starts(batch: pa.RecordBatch) -> list[int]:
    keys = np.stack([batch[name].to_numpy() for name in TILE_KEYS])
    return [
        0,
        *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
    ]
