"""Streaming jobs that detect click fraud and count valid ad clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from shoptide.analytics import ads
from shoptide.analytics.ads import CAP_KEYS, DAILY_CLICK_CAP
from shoptide.functions.clock import (
    DAY,
    SHOP_UTC_OFFSET,
    SLIDING_HOUR,
    Windows,
    shop_day,
)
from shoptide.sources.logs import AD_CLICK
from shoptide.sources.streams import Source
from shoptide.sources.tables import filter_valid_events
from shoptide.streaming.incremental import (
    emit_closed_window_counts,
    get_state_for_keys,
    upsert_state,
)
from shoptide.streaming.run import Run
from shoptide.streaming.steps import Step, run_in_steps


def clicks_by_province(
    source: Source,
    run: Run,
    *,
    cap: int = DAILY_CLICK_CAP,
    windows: Windows = SLIDING_HOUR,
    disorder: int = 0
) -> None:
    """Filter click fraud from the ad log, emit warnings, and count valid clicks per province and window.

    Writes ``counts``, ``blacklist``, ``late`` and ``rejected``.
    """

    def process_step(step: Step) -> None:
        clicks = _number_clicks(step, cap)
        step.emit("blacklist", ads.build_blacklist_warnings(clicks, cap))
        step.emit(
            "counts",
            emit_closed_window_counts(
                step, clicks.where(col("click_no") <= cap), ["province"], windows
            ),
        )

    run_in_steps(
        run, [run.read_log(source, AD_CLICK).drop("city")], process_step, disorder
    )


def blacklist(
    source: Source, run: Run, *, cap: int = DAILY_CLICK_CAP, disorder: int = 0
) -> None:
    """Emit one warning per user, ad and day, on the first ad click event that exceeds the cap.

    Writes ``blacklist`` and ``late``.
    """

    def process_step(step: Step) -> None:
        step.emit(
            "blacklist", ads.build_blacklist_warnings(_number_clicks(step, cap), cap)
        )

    run_in_steps(
        run,
        [filter_valid_events(run.read(source)).drop("province", "city")],
        process_step,
        disorder,
    )


def _number_clicks(step: Step, cap: int) -> DataFrame:
    """Number the step's finalized clicks up to ``cap + 1``, continuing from the daily counters in state.

    Only updated counters are written, and all counters are evicted from state when their day ends.
    """

    def to_counters(numbered_clicks: DataFrame) -> DataFrame:
        return numbered_clicks.select(*CAP_KEYS, col("click_no").alias("clicks"))

    def get_max_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*CAP_KEYS).agg(F.max("clicks").alias("clicks"))

    clicks = ads.get_first_n_clicks(step.settled_events(), cap + 1)
    clicks_with_state = clicks.join(
        get_max_counts(
            get_state_for_keys(step, "counters", to_counters(clicks), CAP_KEYS)
        ),
        list(CAP_KEYS),
        "left",
    )
    numbered_clicks = clicks_with_state.withColumn(
        "click_no", col("click_no") + zeroifnull("clicks")
    ).drop("clicks")
    numbered_clicks = step.cache(numbered_clicks.where(col("click_no") <= cap + 1))

    updated_counters = get_max_counts(
        to_counters(numbered_clicks).where(col("shop_day") >= shop_day(step.until))
    )
    if (step.since + SHOP_UTC_OFFSET) // DAY == (step.until + SHOP_UTC_OFFSET) // DAY:
        upsert_state(step, "counters", updated_counters, get_max_counts)
    else:
        step.hold("counters", updated_counters)
    return numbered_clicks
