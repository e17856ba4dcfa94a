"""Brute-force attack detection on login events.

Alerts share the columns ``seq``, ``user_id``, ``first_fail_s``, ``last_fail_s`` and ``warning_msg``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    get,
    lit,
    when,
    zeroifnull,
)

from shoptide.functions.predicates import is_failure, all_not_null
from shoptide.operators.graphs import connected_components
from shoptide.operators.lateness import with_max_seen_time
from shoptide.operators.matching import first_n_per_key
from shoptide.operators.patterns import match_consecutive
from shoptide.operators.periods import build_anchored_periods, prepare_period_events
from shoptide.operators.timeline import EVENT_ORDER, Timeline, count_if, max_of
from shoptide.storage import materialize

# Out-of-order tolerance of the streaming login detectors, in seconds.
MAX_OUT_OF_ORDERNESS = 3

# Alert message templates. Downstream consumers depend on the exact wording.
_PAIR_WARNING = "login fail 2 times in %ds"
_RUN_WARNING = "fail %d time in %ds!"
_BURST_WARNING = "login fail in %ds for %d times!"


def filter_known_users(logins: DataFrame) -> DataFrame:
    return logins.where(all_not_null("user_id"))


def is_traceable_failure() -> Column:
    """Match failed logins with a non-null user id and a non-empty IP address."""
    return all_not_null("user_id") & is_failure() & (col("ip") != "")


def detect_failure_pairs(
    logins: DataFrame, within: int = 2, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return an alert for each pair of consecutive failures at most ``within`` seconds apart.

    In ``ARRIVAL_ORDER`` the gap can be negative, so an older failure that arrives next always alerts.
    """
    pairs = match_consecutive(
        filter_known_users(logins), ["user_id"], is_failure(), 2, order
    )
    matches = pairs.where(col("epoch_s") - col("first_s") <= within)
    return _build_alerts(matches, "first_s", "epoch_s", lit(_PAIR_WARNING % within))


def detect_consecutive_failures(
    logins: DataFrame, times: int = 3, within: int = 5
) -> DataFrame:
    """Return an alert whenever ``times`` consecutive failures span less than ``within`` seconds."""
    runs = match_consecutive(
        filter_known_users(logins), ["user_id"], is_failure(), times
    )
    matches = runs.where(col("epoch_s") - col("first_s") < within)
    return _build_alerts(
        matches, "first_s", "epoch_s", lit(_RUN_WARNING % (times, within))
    )


def detect_failure_bursts(
    logins: DataFrame, min_failures: int = 2, within: int = 2
) -> DataFrame:
    """Return one alert per burst: a period opened by a failure, with at least ``min_failures`` logins, all failed."""
    return build_burst_alerts(
        build_anchored_periods(to_burst_events(logins, within), "user_id"), min_failures
    )


def to_burst_events(logins: DataFrame, within: int) -> DataFrame:
    """Convert logins to period events with ``prepare_period_events``. Only a failure opens a period."""
    return prepare_period_events(
        filter_known_users(logins), "user_id", is_failure(), when(is_failure(), within)
    )


def build_burst_alerts(periods: DataFrame, min_failures: int) -> DataFrame:
    bursts = periods.where(~col("ended") & (col("n_events") >= min_failures))
    return _build_alerts(
        bursts, "epoch_s", "last_s", format_string(_BURST_WARNING, "lasts", "n_events")
    )


def _build_alerts(
    matches: DataFrame, first_fail_col: str, last_fail_col: str, message: Column
) -> DataFrame:
    alerts = matches.select("seq", "user_id", first_fail_col, last_fail_col, message)
    return alerts.toDF("seq", "user_id", "first_fail_s", "last_fail_s", "warning_msg")


def find_late_logins(
    logins: DataFrame, watermark_delay: int = MAX_OUT_OF_ORDERNESS
) -> DataFrame:
    """Return logins that arrived at least ``watermark_delay`` seconds behind the maximum event time seen."""
    logins_with_lag = with_max_seen_time(logins).withColumn(
        "behind_s", col("seen") - col("epoch_s")
    )
    return logins_with_lag.where(col("behind_s") >= watermark_delay).drop("seen")


def detect_account_takeovers(
    logins: DataFrame, times: int = 3, within: int = 5
) -> DataFrame:
    """Find possible takeovers: successful logins that directly follow an alert-triggering run of failures.

    ``run_length`` counts all consecutive failures before the success. ``new_ip`` indicates whether this is the
    user's first successful login from that IP address, and is null if the address is missing.
    """
    logins = filter_known_users(logins)
    is_success = col("login_state") == "success"
    timeline = (
        Timeline.of(logins, ["user_id"])
        .previous("_times", col("epoch_s"), times)
        .before(_failures=count_if(is_failure()))
        .before(_before_run=max_of(when(~is_failure(), col("_failures"))))
    )
    suspicious_logins = timeline.rows.withColumn(
        "run_length", col("_failures") - zeroifnull("_before_run")
    ).where(
        is_success
        & (col("run_length") >= times)
        & (get("_times", 0) - get("_times", times - 1) < within)
    )
    first_successes = first_n_per_key(
        logins.where(is_success), ["user_id", "ip"]
    ).select("seq", lit(True).alias("_first"))
    new_ip = when(col("ip") != "", col("_first").isNotNull()).alias("new_ip")
    return suspicious_logins.join(first_successes, "seq", "left").select(
        "seq", "user_id", "ip", col("epoch_s").alias("success_s"), "run_length", new_ip
    )


def detect_attack_campaigns(logins: DataFrame) -> DataFrame:
    """Group users into campaigns: connected components of users with failed logins from a shared IP address."""
    failures = materialize(
        logins.where(is_traceable_failure()).select("user_id", "ip").distinct(),
        "failures",
    )
    # Linking each user to one representative per IP address yields the same components as linking all pairs.
    representatives = materialize(
        failures.groupBy("ip").agg(F.min("user_id").alias("delegate")), "delegates"
    )
    edges = failures.join(representatives, "ip")
    components = connected_components(
        edges.select("user_id", "delegate").toDF("a", "b")
    )

    users = edges.groupBy("user_id").agg(
        F.count_if(col("user_id") == col("delegate")).alias("_ips")
    )
    members = users.join(
        components.withColumnRenamed("node", "user_id"), "user_id", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "user_id")), "members"
    )
    campaigns = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        count("*").alias("ring_users"),
        F.sum("_ips").alias("ring_ips"),
    )
    return members.join(materialize(campaigns, "rings"), "component").select(
        "user_id", "ring_id", "ring_users", "ring_ips"
    )
