"""Streaming jobs that read the order log and track whether orders are paid on time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptide.analytics import orders
from shoptide.analytics.orders import PAYMENT_TIMEOUT
from shoptide.sources.logs import ORDER
from shoptide.sources.streams import Source
from shoptide.streaming.incremental import emit_closed_periods
from shoptide.streaming.run import Run
from shoptide.streaming.steps import Step, run_in_steps

# Both jobs write these outputs in addition to ``late`` and ``rejected``.
PAID_OUTPUT = "payed normally"
TIMEOUT_OUTPUT = "timeout"


def payment_timeouts(
    source: Source, run: Run, *, within: int = PAYMENT_TIMEOUT, disorder: int = 0
) -> None:
    """Report whether each order creation was followed by a payment before the timeout."""

    def process_step(step: Step) -> None:
        outcomes = orders.get_creation_outcomes(
            step.settled_events(history=within), within
        )
        _publish_outcomes(
            step,
            outcomes.where(step.settles(col("settled_s"))).drop("settled_s"),
            orders.CREATION_PAID,
        )

    run_in_steps(
        run, [run.read_log(source, ORDER).drop("tx_id")], process_step, disorder
    )


def order_status(
    source: Source, run: Run, *, within: int = PAYMENT_TIMEOUT, disorder: int = 0
) -> None:
    """Report on-time payments, late payments, timeouts and payments with no create event.

    An order's state is evicted once it is reported, so a payment after its timeout is treated as having no create event.
    """

    def process_step(step: Step) -> None:
        payment_waits = emit_closed_periods(
            step,
            orders.to_payment_wait_events(step.settled_events(), within),
            "order_id",
        )
        _publish_outcomes(
            step, orders.classify_payment_waits(payment_waits), orders.PAID
        )

    run_in_steps(
        run, [run.read_log(source, ORDER).drop("tx_id")], process_step, disorder
    )


def _publish_outcomes(step: Step, outcomes: DataFrame, paid_state: str) -> None:
    is_paid = col("result_state") == paid_state
    step.route(outcomes, {PAID_OUTPUT: is_paid, TIMEOUT_OUTPUT: ~is_paid})
