"""Size-limited sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from shoptide.llm.texts import to_utf8
from shoptide.operators.hot_keys import HotKeys


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of documents and total text bytes to collect to the driver for training."""

    rows: int = 4000
    text_bytes: int = 16 << 20


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit, balanced: bool = False
) -> tuple[pa.Array, list]:
    """Sample ``labels`` (``doc_id``, ``label``) by a hash of ``doc_id`` and return the full texts and their labels.

    The sample is independent of partitioning. If ``balanced``, each label gets about the same number of documents,
    subject to availability. Null IDs and labels, IDs with conflicting labels and texts larger than 1/16 of
    ``limit.text_bytes`` are dropped. Documents are deduplicated by ID.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where(col("label") == col("other"))
    )
    sort_key = shiftrightunsigned(xxhash64("doc_id"), 1).cast("double")
    if balanced:
        valid_labels = HotKeys.of(labels, "label").join(
            valid_labels, labels.groupBy("label").count()
        )
        sort_key = sort_key * col("count")
    sampled_labels = (
        valid_labels.select("doc_id", "label", sort_key.alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(limit.rows)
    )

    n_bytes = octet_length("text")
    sample = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "doc_id", "label")
        .agg(F.max(to_utf8("text")).alias("text"))
        .where(n_bytes <= limit.text_bytes // 16)
        .withColumn("spent", F.sum(n_bytes).over(Window.orderBy("draw", "doc_id")))
        .where(col("spent") <= limit.text_bytes)
        .toArrow()
        .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    )
    return sample["text"].combine_chunks(), sample["label"].to_pylist()
