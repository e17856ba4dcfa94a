"""A day-ahead forecast of each category's hourly views.

Hourly counts per category are too sparse to model directly, so each category's daily average is distributed
over the day using the shop-wide hourly seasonality profile.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    posexplode,
    zeroifnull,
)

from shoptide.functions.clock import DAY, HOUR, SHOP_UTC_OFFSET, period_end
from shoptide.functions.predicates import is_view, all_not_null
from shoptide.models.versions import new_version
from shoptide.storage import materialize

_HOURS_PER_DAY = DAY // HOUR


def backtest(behavior: DataFrame, output: str) -> DataFrame:
    """Forecast the last shop-local day with views from the preceding days and return actual and predicted views.

    Writes a new version of ``quality`` with the squared errors of the forecast and of a flat hourly baseline.
    """
    local_s = col("epoch_s") + SHOP_UTC_OFFSET
    time_cols = floor(local_s / DAY).alias("day"), floor(local_s % DAY / HOUR).alias(
        "hour"
    )
    grouped_views = behavior.where(is_view() & all_not_null("category_id")).groupBy(
        "category_id", *time_cols
    )
    counts = materialize(grouped_views.agg(count("*").alias("views")), "hourly-views")
    test_day, n_days = counts.agg(
        zeroifnull(F.max("day")), count_distinct("day")
    ).first()

    train_counts = counts.where(col("day") < test_day)
    by_hour = dict(train_counts.groupBy("hour").agg(F.sum("views")).collect())
    hourly_profile = [
        by_hour.get(hour, 0) / max(sum(by_hour.values()), 1)
        for hour in range(_HOURS_PER_DAY)
    ]
    daily_averages = train_counts.groupBy("category_id").agg(
        (F.sum("views") / max(n_days - 1, 1)).alias("daily")
    )

    grid = daily_averages.select(
        "*", posexplode(lit(hourly_profile)).alias("hour", "share")
    )
    predictions = grid.join(
        counts.where(col("day") == test_day), ["category_id", "hour"], "left"
    ).select(
        "category_id",
        period_end(
            HOUR, col("hour").cast("bigint") * HOUR + (test_day * DAY - SHOP_UTC_OFFSET)
        ),
        zeroifnull("views").alias("actual_pv"),
        (col("daily") * col("share")).alias("predicted_pv"),
        (col("daily") / _HOURS_PER_DAY).alias("flat_pv"),
    )
    metrics = predictions.agg(
        F.sum((col("actual_pv") - col("predicted_pv")) ** 2).alias("squared_error"),
        F.sum((col("actual_pv") - col("flat_pv")) ** 2).alias("flat_squared_error"),
    )
    with new_version(behavior.sparkSession, output) as version:
        metrics.write.parquet(f"{version.path}/quality")
    return predictions.drop("flat_pv")
