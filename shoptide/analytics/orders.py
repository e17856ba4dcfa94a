"""Order payment status and timeout detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    percentile_approx,
    sequence,
    timestamp_seconds,
    when,
)

from shoptide.functions.clock import MINUTE, shop_day
from shoptide.functions.predicates import is_create, is_pay, all_not_null
from shoptide.operators.patterns import match_followed_by
from shoptide.operators.periods import prepare_period_events

PAYMENT_TIMEOUT = 15 * MINUTE

# Result states. Downstream consumers depend on the exact spelling. The first two apply to a single create event.
CREATION_PAID = "payed"
CREATION_UNPAID = "timeout!!!"
PAID = "payed successfully"
PAID_LATE = "payed but already timeout"
PAID_UNKNOWN = "payed but not found created log"
UNPAID = "timeout"


def filter_create_and_pay_events(events: DataFrame) -> DataFrame:
    """Return create and pay events with a non-null order id."""
    return events.where(all_not_null("order_id") & (is_create() | is_pay()))


def get_creation_outcomes(
    events: DataFrame, timeout_s: int = PAYMENT_TIMEOUT
) -> DataFrame:
    """Label each create event as paid or timed out, with the time the outcome was determined in ``settled_s``."""
    creations = match_followed_by(
        filter_create_and_pay_events(events),
        ["order_id"],
        is_create(),
        is_pay(),
        timeout_s,
    )
    state = when(col("followed"), CREATION_PAID).otherwise(CREATION_UNPAID)
    return creations.select("seq", "order_id", state.alias("result_state"), "settled_s")


def get_paid_creations(
    events: DataFrame, timeout_s: int = PAYMENT_TIMEOUT
) -> DataFrame:
    return (
        get_creation_outcomes(events, timeout_s)
        .where(col("result_state") == CREATION_PAID)
        .drop("settled_s")
    )


def get_unpaid_creations(
    events: DataFrame, timeout_s: int = PAYMENT_TIMEOUT
) -> DataFrame:
    return (
        get_creation_outcomes(events, timeout_s)
        .where(col("result_state") == CREATION_UNPAID)
        .drop("settled_s")
    )


def to_payment_wait_events(
    events: DataFrame, timeout_s: int = PAYMENT_TIMEOUT
) -> DataFrame:
    """Convert order events to period events: a create waits up to ``timeout_s``, a payment only within its second."""
    return prepare_period_events(
        filter_create_and_pay_events(events),
        "order_id",
        is_create(),
        when(is_create(), timeout_s).otherwise(0),
    )


def classify_payment_waits(periods: DataFrame) -> DataFrame:
    """Assign a result state to each anchored period built from ``to_payment_wait_events``."""
    opened_by_create = col("kind")
    is_matched = col("ended")
    state = (
        when(~is_matched, when(opened_by_create, UNPAID).otherwise(PAID_UNKNOWN))
        .when(
            opened_by_create & (col("settled_s") == col("epoch_s") + col("lasts")),
            PAID_LATE,
        )
        .otherwise(PAID)
    )
    return periods.select("seq", "order_id", state.alias("result_state"))


def get_order_times(events: DataFrame) -> DataFrame:
    """Return each order's earliest creation and payment times as ``create_s`` and ``pay_s``."""
    return (
        filter_create_and_pay_events(events)
        .groupBy("order_id")
        .agg(
            F.min(when(is_create(), col("epoch_s"))).alias("create_s"),
            F.min(when(is_pay(), col("epoch_s"))).alias("pay_s"),
        )
    )


def final_order_state(timeout_s: int = PAYMENT_TIMEOUT) -> Column:
    """Derive an order's ``result_state`` from its ``create_s`` and ``pay_s``."""
    state = (
        when(col("create_s").isNull(), PAID_UNKNOWN)
        .when(col("pay_s").isNull(), UNPAID)
        .when(col("pay_s") - col("create_s") < timeout_s, PAID)
        .otherwise(PAID_LATE)
    )
    return state.alias("result_state")


def order_status(events: DataFrame, timeout_s: int = PAYMENT_TIMEOUT) -> DataFrame:
    """Return the final payment state of each order."""
    return get_order_times(events).select("*", final_order_state(timeout_s))


def compute_open_order_backlog(
    events: DataFrame, timeout_s: int = PAYMENT_TIMEOUT, interval_s: int = 5 * MINUTE
) -> DataFrame:
    """Count the orders awaiting payment every ``interval_s`` seconds, and how many of them will time out."""
    orders = order_status(events, timeout_s).where(all_not_null("create_s"))
    first_tick = ceil(col("create_s") / interval_s)
    last_tick = ceil(least("pay_s", col("create_s") + timeout_s) / interval_s) - 1
    ticks = orders.where(first_tick <= last_tick).withColumn(
        "_tick", explode(sequence(first_tick, last_tick))
    )
    return ticks.groupBy(
        timestamp_seconds(col("_tick") * interval_s).alias("tick")
    ).agg(
        count("*").alias("open_orders"),
        count_if(col("result_state") != PAID).alias("will_time_out"),
    )


def compute_payment_latency_quantiles(
    events: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate payment latency quantiles per creation day. The relative rank error is at most ``1 / accuracy``."""
    latency = col("pay_s") - col("create_s")
    orders_by_day = (
        get_order_times(events).where(latency >= 0).groupBy(shop_day("create_s"))
    )
    quantiles = percentile_approx(latency, [0.5, 0.9, 0.99], accuracy)
    quantile_cols = [
        quantiles[i].alias(name) for i, name in enumerate(["p50_s", "p90_s", "p99_s"])
    ]
    return orders_by_day.agg(count("*").alias("n_orders"), *quantile_cols)
