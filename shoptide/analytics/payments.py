"""Reconciliation of shop payments against payment provider receipts.

A payment is any order event with a transaction id. A receipt confirms a payment if it has the same id and
its time is between ``before_s`` seconds before and ``after_s`` seconds after the payment, inclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from shoptide.functions.predicates import has_transaction, is_pay, all_not_null
from shoptide.operators.matching import first_n_per_key, interval_join, asof_join
from shoptide.storage import materialize

RECEIPT_TOLERANCE_BEFORE = 3
RECEIPT_TOLERANCE_AFTER = 5

# Reconciliation statuses, also used as the streaming job's output names.
MATCHED = "matched-pays"
UNMATCHED_PAY = "unmatched-pays"
UNMATCHED_RECEIPT = "unmatched-receipts"


def filter_payments(orders: DataFrame) -> DataFrame:
    return orders.where(has_transaction())


def match_payments_to_receipts(
    orders: DataFrame,
    receipts: DataFrame,
    before_s: int = RECEIPT_TOLERANCE_BEFORE,
    after_s: int = RECEIPT_TOLERANCE_AFTER,
) -> DataFrame:
    """Join each payment to every receipt that confirms it."""
    payments = filter_payments(orders).selectExpr(
        "seq AS pay_seq", "tx_id", "order_id", "epoch_s AS pay_s"
    )
    receipts = receipts.selectExpr(
        "seq AS receipt_seq", "tx_id", "pay_channel", "epoch_s AS receipt_s"
    )
    pairs = interval_join(
        payments, receipts, "tx_id", "pay_s", "receipt_s", before_s, after_s
    )
    return pairs.select(
        "pay_seq",
        "receipt_seq",
        "tx_id",
        "order_id",
        "pay_s",
        "pay_channel",
        "receipt_s",
    )


def reconcile_by_key(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return one row per transaction with its earliest payment and earliest receipt, regardless of the time gap."""
    first_payments = first_n_per_key(filter_payments(orders), ["tx_id"]).select(
        "tx_id", "order_id", col("epoch_s").alias("pay_s")
    )
    first_receipts = first_n_per_key(receipts.where(all_not_null("tx_id")), ["tx_id"])
    first_receipts = first_receipts.select(
        "tx_id", "pay_channel", col("epoch_s").alias("receipt_s")
    )
    status = (
        when(~all_not_null("pay_s"), UNMATCHED_RECEIPT)
        .when(~all_not_null("receipt_s"), UNMATCHED_PAY)
        .otherwise(MATCHED)
    )
    lag = col("receipt_s") - col("pay_s")
    return first_payments.join(first_receipts, "tx_id", "full").select(
        "tx_id",
        status.alias("status"),
        "order_id",
        "pay_s",
        "pay_channel",
        "receipt_s",
        lag.alias("lag_s"),
    )


def reconcile(
    orders: DataFrame,
    receipts: DataFrame,
    before_s: int = RECEIPT_TOLERANCE_BEFORE,
    after_s: int = RECEIPT_TOLERANCE_AFTER,
) -> DataFrame:
    """Reconcile like ``reconcile_by_key``, but split each pair outside the time tolerance into two unmatched rows."""
    exceeds_tolerance = ~col("lag_s").between(-before_s, after_s)
    statuses = when(
        exceeds_tolerance, lit([UNMATCHED_PAY, UNMATCHED_RECEIPT])
    ).otherwise(array("status"))

    def nullify_for_status(status: str, *columns: str) -> list[Column]:
        return [
            when(col("status") != status, col(name)).alias(name) for name in columns
        ]

    reconciled = reconcile_by_key(orders, receipts).withColumn(
        "status", explode(statuses)
    )
    return reconciled.select(
        "tx_id",
        "status",
        *nullify_for_status(UNMATCHED_RECEIPT, "order_id", "pay_s"),
        *nullify_for_status(UNMATCHED_PAY, "pay_channel", "receipt_s"),
    )


def find_unmatched_payments(
    orders: DataFrame,
    receipts: DataFrame,
    before_s: int = RECEIPT_TOLERANCE_BEFORE,
    after_s: int = RECEIPT_TOLERANCE_AFTER,
) -> DataFrame:
    """Return payments with no confirming receipt, with the lag to the nearest receipt for troubleshooting."""
    unmatched = _find_unmatched_events(
        filter_payments(orders), receipts, before_s, after_s
    )
    prev_gap = col("_behind")
    next_gap = col("_ahead")
    nearest_lag = when(next_gap < prev_gap, next_gap).otherwise(
        coalesce(-prev_gap, next_gap)
    )
    return unmatched.select(*orders.columns, nearest_lag.alias("nearest_lag_s"))


def find_unmatched_receipts(
    orders: DataFrame,
    receipts: DataFrame,
    before_s: int = RECEIPT_TOLERANCE_BEFORE,
    after_s: int = RECEIPT_TOLERANCE_AFTER,
) -> DataFrame:
    """Return receipts that confirm no payment. ``tx_known`` flags transactions paid outside the time tolerance."""
    unmatched = _find_unmatched_events(
        receipts, filter_payments(orders), after_s, before_s
    )
    return unmatched.select(
        *receipts.columns, coalesce("_behind", "_ahead").isNotNull().alias("tx_known")
    )


def _find_unmatched_events(
    events: DataFrame, candidates: DataFrame, lookback_s: int, lookahead_s: int
) -> DataFrame:
    """Return events with no ``tx_id`` match within the tolerance, with the gap to the nearest match on each side."""
    event_time = col("epoch_s")
    joined = asof_join(
        events, candidates.select("tx_id", "seq", "epoch_s"), "tx_id", event_time
    )
    joined = joined.withColumns(
        {
            "_behind": event_time - col("earlier.epoch_s"),
            "_ahead": col("later.epoch_s") - event_time,
        }
    )
    return joined.where(
        ~coalesce(
            (col("_behind") <= lookback_s) | (col("_ahead") <= lookahead_s), lit(False)
        )
    )


def with_confirmation(
    payments: DataFrame,
    receipts: DataFrame,
    before_s: int = RECEIPT_TOLERANCE_BEFORE,
    after_s: int = RECEIPT_TOLERANCE_AFTER,
) -> DataFrame:
    """Add ``confirmed`` and the first confirming receipt's ``pay_channel``. Requires ``seq``, ``tx_id``, ``pay_s``."""
    candidates = receipts.where(has_transaction()).select(
        "tx_id", "seq", "epoch_s", "pay_channel"
    )
    joined = asof_join(
        payments, candidates, "tx_id", zeroifnull("pay_s") - before_s, look_back=False
    )
    is_confirmed = coalesce(col("later.epoch_s") <= col("pay_s") + after_s, lit(False))
    return joined.select(
        *payments.columns,
        is_confirmed.alias("confirmed"),
        when(is_confirmed, col("later.pay_channel")).alias("pay_channel"),
    )


def profile_receipt_lag(
    orders: DataFrame,
    receipts: DataFrame,
    before_s: int = RECEIPT_TOLERANCE_BEFORE,
    after_s: int = RECEIPT_TOLERANCE_AFTER,
) -> DataFrame:
    """Compute lag statistics and counts of early, in-range and late receipts per provider."""
    lag = col("lag_s")
    pairs = reconcile_by_key(orders, receipts).where(all_not_null("pay_s", "receipt_s"))
    return pairs.groupBy("pay_channel").agg(
        count("*").alias("n_pairs"),
        count_if(lag < -before_s).alias("too_early"),
        count_if(lag.between(-before_s, after_s)).alias("in_range"),
        count_if(lag > after_s).alias("too_late"),
        F.min(lag).alias("min_lag_s"),
        F.max(lag).alias("max_lag_s"),
        avg(lag).alias("mean_lag_s"),
    )


def find_duplicate_payments(orders: DataFrame) -> DataFrame:
    """Find orders paid by multiple transactions, and transactions linked to multiple orders."""
    payments = filter_payments(orders).where(is_pay() & all_not_null("order_id"))
    pairs = materialize(
        payments.groupBy("order_id", "tx_id").agg(
            F.min("epoch_s").alias("first_pay_s")
        ),
        "paid-pairs",
    )
    result = pairs
    for key, count_col in (("order_id", "order_txs"), ("tx_id", "tx_orders")):
        duplicate_keys = (
            pairs.groupBy(key)
            .agg(count("*").alias(count_col))
            .where(col(count_col) > 1)
        )
        result = result.join(materialize(duplicate_keys, count_col), key, "left")
    duplicates = result.where(
        all_not_null("order_txs") | all_not_null("tx_orders")
    ).fillna(1, ["order_txs", "tx_orders"])
    return duplicates.select(
        "order_id", "tx_id", "first_pay_s", "order_txs", "tx_orders"
    )
