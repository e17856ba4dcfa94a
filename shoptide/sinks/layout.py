"""Output table partitioning that limits the data rewritten per update and avoids small files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_seconds

from shoptide.functions.clock import HOUR, period_end_s, shop_day
from shoptide.session import get_shuffle_partitions

DAY_PARTITION = "shop_day"
HOUR_PARTITION = "hour_end_s"


def with_day_partition(df: DataFrame) -> DataFrame:
    """Add a partition column for the shop day containing the last second of each row's window."""
    return df.withColumn(DAY_PARTITION, shop_day(unix_seconds("window_end") - 1))


def with_hour_partition(df: DataFrame) -> DataFrame:
    """Add a partition column for the end of the hour containing the last second of each row's window."""
    return df.withColumn(
        HOUR_PARTITION, period_end_s(HOUR, unix_seconds("window_end") - 1)
    )


def repartition_by_hour(df: DataFrame) -> DataFrame:
    """Add the hour partition column and repartition by it.

    Intended for results with a bounded row count per hour, such as rankings and totals.
    """
    return with_hour_partition(df).repartition(
        get_shuffle_partitions(df.sparkSession), HOUR_PARTITION
    )


def rebalance_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance shuffled rows by ``partition_col`` to avoid every task writing a file to every partition.

    Large partitions are still split across tasks.
    """
    return df.hint("rebalance", partition_col)
