"""Content-based row keys, used because ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, struct, xxhash64

from shoptide.storage import materialize


def content_key(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough that accidental collisions within a corpus are negligible."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def with_node_ids(df: DataFrame, label: str) -> DataFrame:
    """Add a unique ``node`` id to each row. The result is materialized so ids stay stable if an executor is lost."""
    return materialize(df.withColumn("node", monotonically_increasing_id()), label)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side, which grows with the corpus, to avoid sorting the wide side."""
    return df.hint("shuffle_hash")


def document_join_condition(documents_df: DataFrame, keyed_df: DataFrame) -> Column:
    """Build the condition for joining documents on ``doc_id`` (null-safe) and the content ``key`` of their text.

    The id prevents skew by distributing duplicate texts across tasks, and the key distinguishes texts that share an id.
    """
    return documents_df["doc_id"].eqNullSafe(keyed_df["doc_id"]) & (
        content_key(documents_df["text"]) == keyed_df["key"]
    )
