"""Fixed-size bitmaps, stored as their non-zero 64-bit words.

Each word is one row, so sparse bitmaps are compact and dense ones are distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or


def build_bitmaps(df: DataFrame, keys: Sequence[str], bit_index: Column) -> DataFrame:
    """Build one bitmap per key with each row's ``bit_index`` set. Returns the keys, ``word_no`` and ``word``."""
    words = df.select(*keys, bit_index.alias("slot")).selectExpr(
        *keys, "slot div 64 AS word_no", "shiftleft(1L, int(slot % 64)) AS word"
    )
    return union_bitmaps(words, keys)


def union_bitmaps(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge bitmaps with the same key using bitwise OR. The operation is idempotent."""
    return words.groupBy(*keys, "word_no").agg(bit_or("word").alias("word"))


def count_set_bits(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the number of set bits in each bitmap as ``cnt``."""
    return words.groupBy(*keys).agg(F.sum(bit_count("word")).alias("cnt"))
