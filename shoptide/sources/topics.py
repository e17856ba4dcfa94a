"""Topic message schema, and conversion between payloads and text lines.

Incoming messages have the columns ``partition_no``, ``msg_offset``, ``appended_at`` and ``payload``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_validate_utf8, when

POSITION_COLUMNS = ("partition_no", "msg_offset")

# Topic of behavior log lines consumed by the hot item ranking.
BEHAVIOR_TOPIC = "hotitems"

# Consumer group for the behavior topic.
CONSUMER_GROUP = "consumer-group"


def from_kafka_source(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the stored message schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("partition_no"),
        col("value").alias("payload"),
        col("timestamp").alias("appended_at"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Decode each UTF-8 payload into a ``line`` and a ``status``: ``ok``, ``missing`` or ``undecodable``."""
    line = try_validate_utf8(col("payload").cast("string"))
    status = (
        when(col("payload").isNull(), "missing")
        .when(line.isNull(), "undecodable")
        .otherwise("ok")
    )
    return messages.select(
        *POSITION_COLUMNS, "appended_at", status.alias("status"), line.alias("line")
    )


def encode(lines: DataFrame, topic: str) -> DataFrame:
    """Encode each line as a UTF-8 message with a null key in Spark's Kafka sink schema, keeping ``seq``."""
    return lines.select(
        "seq",
        lit(topic).alias("topic"),
        lit(None).cast("binary").alias("key"),
        col("line").cast("binary").alias("value"),
    )
