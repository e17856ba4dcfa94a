"""Streaming alerts on failed logins. Every job writes alerts to ``alerts`` and dropped late logins to ``late``."""

from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shoptide.analytics import logins
from shoptide.analytics.logins import MAX_OUT_OF_ORDERNESS
from shoptide.functions.clock import SLIDING_HOUR, Windows
from shoptide.functions.predicates import is_failure
from shoptide.operators.matching import last_arrivals
from shoptide.operators.timeline import ARRIVAL_ORDER
from shoptide.sources.logs import LOGIN
from shoptide.sources.streams import Source
from shoptide.sources.tables import filter_valid_events
from shoptide.streaming.incremental import (
    emit_closed_periods,
    get_state_for_keys,
    upsert_state,
)
from shoptide.streaming.run import UNBOUNDED_WATERMARK_DELAY, Run
from shoptide.streaming.steps import Step, run_in_steps
from shoptide.streaming.watermarks import Watermarked


def failure_pairs(source: Source, run: Run, *, within: int = 2) -> None:
    """Read the login log and alert as soon as a user has two consecutive failures in arrival order.

    Streaming input must arrive in ``seq`` order. A step upserts state only for users whose latest login is or was a failure.
    """
    get_latest_logins = partial(last_arrivals, keys=["user_id"])

    def process_step(step: Step) -> None:
        prior_failures = step.cache(
            get_latest_logins(
                get_state_for_keys(step, "last-failures", step.arrived, ["user_id"])
            ).where(is_failure())
        )
        step.emit(
            "alerts",
            logins.detect_failure_pairs(
                step.arrived.unionByName(prior_failures), within, ARRIVAL_ORDER
            ),
        )
        latest = get_latest_logins(step.arrived).join(
            prior_failures.select("user_id", lit(True).alias("had")), "user_id", "left"
        )
        state_updates = latest.where(is_failure() | col("had")).drop("had")
        upsert_state(
            step,
            "last-failures",
            state_updates,
            get_latest_logins,
            is_void=~is_failure(),
        )

    run.keep_arrival_order()
    run_in_steps(
        run,
        [run.read_log(source, LOGIN).drop("ip")],
        process_step,
        UNBOUNDED_WATERMARK_DELAY,
    )


def failure_runs(
    source: Source,
    run: Run,
    *,
    times: int = 3,
    within: int = 5,
    disorder: int = MAX_OUT_OF_ORDERNESS
) -> None:
    """Order the login log by event time and alert on consecutive failures in quick succession."""

    def process_step(step: Step) -> None:
        alerts = logins.detect_consecutive_failures(
            step.settled_events(history=within), times, within
        )
        step.emit("alerts", alerts.where(step.settles(col("last_fail_s"))))

    run_in_steps(run, [run.read_log(source, LOGIN).drop("ip")], process_step, disorder)


def failure_bursts(
    source: Source,
    run: Run,
    *,
    min_fails: int = 2,
    within: int = 2,
    disorder: int = MAX_OUT_OF_ORDERNESS
) -> None:
    """Read login events and emit one alert per burst of failures when its period closes."""

    def process_step(step: Step) -> None:
        closed_periods = emit_closed_periods(
            step, logins.to_burst_events(step.settled_events(), within), "user_id"
        )
        step.emit("alerts", logins.build_burst_alerts(closed_periods, min_fails))

    run_in_steps(
        run, [filter_valid_events(run.read(source)).drop("ip")], process_step, disorder
    )


def address_sprays(
    source: Source,
    run: Run,
    *,
    min_accounts: int = 5,
    windows: Windows = SLIDING_HOUR,
    disorder: int = MAX_OUT_OF_ORDERNESS
) -> None:
    """Read login events and alert on password spraying: IP addresses with failures on many accounts in one window."""
    failures = Watermarked(
        run,
        filter_valid_events(run.read(source)),
        logins.is_traceable_failure(),
        windows.last_end_s(),
        disorder,
    )
    suspicious_ips = (
        failures.rows.groupBy(windows.of("ts"), "ip", "user_id")
        .count()
        .groupBy("window", "ip")
        .agg(count("*").alias("accounts"), F.sum("count").alias("failures"))
        .where(col("accounts") >= min_accounts)
    )
    failures.append(
        suspicious_ips.select(
            "ip", col("window.end").alias("window_end"), "accounts", "failures"
        ),
        "alerts",
    )
