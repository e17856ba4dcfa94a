"""Streaming per-user jobs: sessionization and abandoned cart detection."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window, when

from shoptide.analytics import shoppers
from shoptide.functions.clock import MINUTE
from shoptide.functions.predicates import has_behavior, is_view, all_not_null
from shoptide.sources.streams import Source
from shoptide.sources.tables import filter_valid_events
from shoptide.streaming.run import Run
from shoptide.streaming.steps import Step, run_in_steps
from shoptide.streaming.watermarks import Watermarked


def sessions(
    source: Source, run: Run, *, idle: int = 30 * MINUTE, disorder: int = 0
) -> None:
    """Group behaviour events into sessions that end after more than ``idle`` seconds of inactivity.

    Outputs ``sessions`` and ``late``. Each task merges its own events into sessions before the shuffle.
    """
    events = Watermarked(
        run,
        filter_valid_events(run.read(source)),
        all_not_null("user_id"),
        col("epoch_s") + idle + 1,
        disorder,
    )
    # Timestamps are whole seconds, so an extra 500 ms keeps a gap of exactly ``idle`` within the session.
    user_sessions = events.rows.groupBy(
        "user_id", session_window("ts", f"{idle * 1000 + 500} milliseconds")
    ).agg(
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
        count("*").alias("n_events"),
        count_if(is_view()).alias("n_views"),
        count_if(has_behavior("buy")).alias("n_buys"),
    )
    events.append(user_sessions.drop("session_window"), "sessions")


def abandoned_carts(
    source: Source, run: Run, *, within: int = shoppers.CART_TIMEOUT, disorder: int = 0
) -> None:
    """Report each add-to-cart event with no purchase within the timeout, once its deadline has passed.

    Reads behaviour events. Outputs ``abandoned`` and ``late``.
    """

    def process_step(step: Step) -> None:
        carts = shoppers.find_abandoned_carts(
            step.settled_events(history=within), within
        )
        step.emit("abandoned", carts.where(step.settles(col("deadline_s") - 1)))

    events = filter_valid_events(run.read(source)).drop("category_id")
    run_in_steps(
        run,
        [events],
        process_step,
        disorder,
        when(shoppers.is_cart_or_purchase(), col("epoch_s")),
    )
