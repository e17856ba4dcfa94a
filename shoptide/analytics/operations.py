"""Operational monitoring: feed data quality and shop KPIs."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    timestamp_millis,
    when,
    zeroifnull,
)

from shoptide.analytics import ads, orders
from shoptide.functions.clock import HOUR, period_end
from shoptide.functions.predicates import (
    is_failure,
    is_promotion,
    is_view,
    all_not_null,
)
from shoptide.operators.lateness import with_max_seen_time
from shoptide.sources.tables import epoch_ms, has_valid_time, filter_valid_events


def feed_quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with nulls, rows with invalid timestamps and duplicate rows for each raw event table."""
    return _union_by_name(
        _profile_table_quality(name, table) for name, table in tables.items()
    )


def _profile_table_quality(name: str, table: DataFrame) -> DataFrame:
    data_cols = [column for column in table.columns if column != "seq"]
    events = table.groupBy(*data_cols).agg(count("*").alias("_copies"))
    event_ts = when(has_valid_time(events), timestamp_millis(epoch_ms(events)))
    conditions = {
        "total_rows": lit(True),
        "null_rows": ~all_not_null(*data_cols),
        "bad_time_rows": ~has_valid_time(events),
    }
    return events.agg(
        lit(name).alias("table_name"),
        *(
            zeroifnull(F.sum(when(condition, col("_copies")))).alias(metric)
            for metric, condition in conditions.items()
        ),
        zeroifnull(F.sum(col("_copies") - 1)).alias("repeated_rows"),
        F.min(event_ts).alias("first_ts"),
        F.max(event_ts).alias("last_ts"),
    )


def audit_out_of_order_events(
    tables: Mapping[str, DataFrame], tolerances_s: Mapping[str, int]
) -> DataFrame:
    """Summarize out-of-order arrivals for each raw event table against its tolerance in seconds."""
    arrivals = _union_by_name(
        filter_valid_events(table).select(
            lit(name).alias("table_name"), "seq", epoch_ms(table).alias("epoch_ms")
        )
        for name, table in tables.items()
    )
    lags = with_max_seen_time(arrivals, "epoch_ms", ["table_name"]).select(
        "table_name", greatest(col("seen") - col("epoch_ms"), lit(0)).alias("lag_ms")
    )
    # Add a placeholder row with a null lag per table so that empty tables are also reported.
    placeholders = lags.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    tolerances_ms = map_from_arrays(
        lit(list(tables)), lit([tolerances_s.get(name, 0) * 1000 for name in tables])
    )
    lags_with_tolerance = _union_by_name([lags, placeholders]).withColumn(
        "tolerated_ms", tolerances_ms[col("table_name")].cast("bigint")
    )
    return lags_with_tolerance.groupBy("table_name", "tolerated_ms").agg(
        count("lag_ms").alias("used_rows"),
        count_if(col("lag_ms") > 0).alias("disordered_rows"),
        count_if(col("lag_ms") > col("tolerated_ms")).alias("beyond_rows"),
        zeroifnull(F.max("lag_ms")).alias("max_lag_ms"),
    )


def build_hourly_dashboard(
    behavior: DataFrame,
    marketing: DataFrame,
    clicks: DataFrame,
    logins: DataFrame,
    order_events: DataFrame,
) -> DataFrame:
    """Combine the KPIs of the five feeds into one row per UTC hour."""
    hour, row_count = period_end(HOUR), count("*")
    orders_by_hour = (
        orders.order_status(order_events)
        .where(all_not_null("create_s"))
        .groupBy(period_end(HOUR, "create_s"))
    )
    timeout_count = count_if(col("result_state") != orders.PAID)
    metrics = _union_by_name(
        [
            behavior.where(is_view())
            .groupBy(hour)
            .agg(row_count.alias("pv"), count_distinct("user_id").alias("uv")),
            marketing.where(is_promotion())
            .groupBy(hour)
            .agg(row_count.alias("promotions")),
            ads.get_billable_clicks(clicks)
            .groupBy(hour)
            .agg(row_count.alias("passed_clicks")),
            logins.where(is_failure())
            .groupBy(hour)
            .agg(row_count.alias("failed_logins")),
            orders_by_hour.agg(
                row_count.alias("orders_created"),
                timeout_count.alias("orders_timed_out"),
            ),
        ]
    )
    return metrics.groupBy("window_end").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:])
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
