"""Streaming reconciliation of payments in the order log against the receipt log.

Every valid line advances its log's event time, including order lines that are not payments. Malformed lines go to
the ``rejected-orders`` and ``rejected-receipts`` outputs, and late records go to ``late``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from shoptide.analytics import payments
from shoptide.analytics.payments import (
    MATCHED,
    RECEIPT_TOLERANCE_AFTER,
    RECEIPT_TOLERANCE_BEFORE,
    UNMATCHED_PAY,
    UNMATCHED_RECEIPT,
)
from shoptide.functions.predicates import has_transaction, all_not_null
from shoptide.operators.matching import (
    first_n_per_key,
    with_first_seq_at_or_after,
    interval_join,
)
from shoptide.operators.timeline import ARRIVAL_ORDER, EVENT_ORDER, Timeline, max_of
from shoptide.sinks.console import print_rows
from shoptide.sinks.table import BATCH_ID_COLUMN
from shoptide.sources.logs import ORDER, RECEIPT
from shoptide.sources.streams import Source
from shoptide.sources.tables import filter_feed_lines
from shoptide.streaming.run import UNBOUNDED_WATERMARK_DELAY, END_OF_INPUT_S, Run
from shoptide.streaming.steps import Step, read_state, run_in_steps

STATUSES = (MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT)
WAITING = "waiting"

_RECORD_KEYS = ["tx_id", "is_payment"]


def close_pairs(
    orders: Source,
    receipts: Source,
    run: Run,
    *,
    before: int = RECEIPT_TOLERANCE_BEFORE,
    after: int = RECEIPT_TOLERANCE_AFTER,
    disorder: int = 0,
) -> None:
    """Interval-join payments with receipts and append every match to the ``pairs`` output.

    A pair is emitted once both sides have arrived. A record is evicted from state when it can no longer match.
    """

    def process_step(step: Step) -> None:
        buffered = step.held(WAITING, step.arrived)
        step.emit(
            "pairs",
            _find_new_pairs(
                buffered,
                step.arrived,
                lambda *sides: payments.match_payments_to_receipts(
                    *sides, before, after
                ),
            ),
        )
        if step.stands_still:
            step.hold_more(WAITING, step.arrived)
        else:
            step.hold(
                WAITING,
                buffered.union(step.arrived).where(
                    _match_deadline(before, after) >= step.until
                ),
            )

    run_in_steps(
        run,
        _read(orders, receipts, run),
        process_step,
        disorder,
        when(_is_payment_or_receipt(), col("epoch_s")),
    )


def reconcile(
    orders: Source,
    receipts: Source,
    run: Run,
    *,
    before: int = RECEIPT_TOLERANCE_BEFORE,
    after: int = RECEIPT_TOLERANCE_AFTER,
    disorder: int = 0,
) -> None:
    """Match each transaction's first payment with its first receipt, and report unmatched records.

    Each status has an output of the same name. A record is buffered only until both logs pass its match deadline.
    Spark's keyed state retains each transaction's first records indefinitely, so a duplicate costs one lookup.
    """
    finalized_s = (
        when(col("status") == UNMATCHED_PAY, col("pay_s") + after)
        .when(col("status") == UNMATCHED_RECEIPT, col("receipt_s") + before)
        .otherwise(greatest("pay_s", "receipt_s"))
    )

    def process_step(step: Step) -> None:
        # A first record behind the previous watermark was already processed and only reappears because of a duplicate.
        first_records = step.arrived.select("first.*").where(
            col("epoch_s") >= step.since
        )
        pending = (
            first_records.limit(0)
            if step.stands_still
            else first_n_per_key(step.with_held(WAITING, first_records), _RECORD_KEYS)
        )
        results = payments.reconcile(
            *_split_payments_and_receipts(pending.where(col("epoch_s") < step.until)),
            before,
            after,
        )
        finalized = results.where(finalized_s < step.until)
        step.route(finalized, {status: col("status") == status for status in STATUSES})
        if step.stands_still:
            step.hold_more(WAITING, first_records)
        else:
            step.hold(
                WAITING,
                pending.join(
                    _get_reconciled_records(finalized), _RECORD_KEYS, "left_anti"
                ),
            )

    order_lines, receipt_lines = _read(orders, receipts, run)
    records = order_lines.unionByName(receipt_lines, allowMissingColumns=True).where(
        _is_payment_or_receipt()
    )
    first_record = F.min(
        struct(*EVENT_ORDER, *_RECORD_KEYS, "order_id", "pay_channel")
    ).alias("first")
    with_first_records = order_lines.unionByName(
        records.groupBy(*_RECORD_KEYS).agg(first_record), allowMissingColumns=True
    )
    deadline_s = when(all_not_null("first"), END_OF_INPUT_S).when(
        _is_payment_or_receipt(), col("epoch_s")
    )
    run_in_steps(
        run, [with_first_records, receipt_lines], process_step, disorder, deadline_s
    )


def confirm(
    source: Source,
    run: Run,
    *,
    before: int = RECEIPT_TOLERANCE_BEFORE,
    after: int = RECEIPT_TOLERANCE_AFTER,
    console: bool = False,
) -> None:
    """Assign a match status to every payment and receipt as the raw lines of both logs arrive in ``seq`` order.

    A record is matched as soon as a counterpart is available, and unmatched once both logs pass its match deadline.
    ``decided_seq`` is the line that determined the status. Each status has an output of the same name, which is also
    printed if ``console`` is set. Matches go to ``pairs``. End of input does not finalize pending records.
    """
    deadline_s = _match_deadline(before, after)

    def process_step(step: Step) -> None:
        lines = step.cache(_with_event_clock(step))
        new_records = lines.where(_is_payment_or_receipt()).select(
            "seq", *_RECORD_KEYS, "epoch_s", "clock_before"
        )
        new_records = new_records.withColumn("is_matched", lit(False))
        buffered = step.held(WAITING, new_records)
        pairs = step.emit(
            "pairs",
            _find_new_pairs(
                buffered,
                new_records,
                lambda *sides: _match_before_expiry(*sides, before, after),
            ),
        )

        matched_records = pairs.select(
            explode(array("pay_seq", "receipt_seq")).alias("seq"), "matched_seq"
        )
        first_matches = matched_records.groupBy("seq").agg(
            F.min("matched_seq").alias("match")
        )
        records = buffered.union(new_records).join(first_matches, "seq", "left")
        watermark_updates = lines.where(col("clock_s") > col("clock_before"))
        records = step.cache(
            with_first_seq_at_or_after(
                records, watermark_updates, deadline_s + 1, "tick"
            )
        )
        expiry_seq = when(col("clock_before") > deadline_s, col("seq")).otherwise(
            col("tick")
        )
        unexpired = records.where(expiry_seq.isNull()).withColumn(
            "is_matched", col("is_matched") | all_not_null("match")
        )
        step.hold(WAITING, unexpired.select(*new_records.columns))

        status = (
            when(all_not_null("match"), MATCHED)
            .when(col("is_payment"), UNMATCHED_PAY)
            .otherwise(UNMATCHED_RECEIPT)
        )
        finalized = _build_unmatched_results(
            records, status, coalesce("match", expiry_seq)
        ).where(all_not_null("decided_seq"))
        for name in STATUSES:
            emitted = step.emit(name, finalized.where(col("status") == name))
            if console:
                print_rows(emitted, name)

    # Read both logs from one stream so that a micro-batch never has later lines of one without earlier lines of the other.
    run.keep_arrival_order()
    raw_lines = run.read(source)
    logs = _read(
        lambda _: filter_feed_lines(raw_lines, ORDER.feed),
        lambda _: filter_feed_lines(raw_lines, RECEIPT.feed),
        run,
    )
    run_in_steps(run, logs, process_step, UNBOUNDED_WATERMARK_DELAY, ends=False)


def confirmations(run: Run) -> DataFrame:
    """Return every record read by ``confirm`` with its final status, or ``waiting`` if it is still pending."""
    pending = _build_unmatched_results(
        read_state(run)[WAITING], lit(WAITING), lit(None)
    )
    return run.read_all(*STATUSES).drop(BATCH_ID_COLUMN).unionByName(pending)


def _read(orders: Source, receipts: Source, run: Run) -> list[DataFrame]:
    order_lines = run.read_log(orders, ORDER, "rejected-orders").drop("event_type")
    receipt_lines = run.read_log(receipts, RECEIPT, "rejected-receipts")
    return [
        order_lines.withColumn("is_payment", lit(True)),
        receipt_lines.withColumn("is_payment", lit(False)),
    ]


def _is_payment_or_receipt() -> Column:
    """Return a predicate matching receipts and order lines that have a transaction."""
    return ~col("is_payment") | has_transaction()


def _match_deadline(before: int, after: int) -> Column:
    """Return the latest event time, in epoch seconds, that a matching record can have."""
    return col("epoch_s") + when(col("is_payment"), after).otherwise(before)


def _split_payments_and_receipts(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    return records.where(col("is_payment")), records.where(~col("is_payment"))


def _find_new_pairs(
    buffered: DataFrame,
    new_records: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return the payment-receipt pairs in which at least one side is a new record."""
    (old_payments, old_receipts), (new_payments, new_receipts) = (
        _split_payments_and_receipts(buffered),
        _split_payments_and_receipts(new_records),
    )
    return join_fn(old_payments.union(new_payments), new_receipts).union(
        join_fn(new_payments, old_receipts)
    )


def _get_reconciled_records(results: DataFrame) -> DataFrame:
    """Return the keys of the payments and receipts covered by the reconciliation results."""
    status = col("status")
    sides = when(status == MATCHED, lit([True, False])).otherwise(
        array(status == UNMATCHED_PAY)
    )
    return results.select("tx_id", explode(sides).alias("is_payment"))


def _with_event_clock(step: Step) -> DataFrame:
    """Add the event time reached by both logs before (``clock_before``) and after (``clock_s``) each line in the step."""
    event_time = col("epoch_s")
    is_order = col("is_payment")
    time_by_log = {
        "_orders": when(is_order, event_time),
        "_receipts": when(~is_order, event_time),
    }
    timeline = Timeline.of(step.arrived, [], ARRIVAL_ORDER).before(
        **{log: max_of(log_time) for log, log_time in time_by_log.items()}
    )
    max_before = {
        log: greatest(log, lit(max_seen))
        for log, max_seen in zip(time_by_log, step.before.seen, strict=True)
    }
    max_after = [
        greatest(max_before[log], log_time) for log, log_time in time_by_log.items()
    ]
    return timeline.adding(
        clock_before=least(*max_before.values()), clock_s=least(*max_after)
    ).rows.drop(*time_by_log)


def _match_before_expiry(
    payment_records: DataFrame, receipts: DataFrame, before: int, after: int
) -> DataFrame:
    """Return the payment-receipt pairs whose first record had not expired when the second (``matched_seq``) arrived."""
    payment_records = payment_records.selectExpr(
        "tx_id", "seq AS pay_seq", "epoch_s AS pay_s", "clock_before AS pay_clock"
    )
    receipts = receipts.selectExpr(
        "tx_id", "seq AS receipt_seq", "epoch_s AS receipt_s", "clock_before"
    )
    is_payment_unexpired = col("clock_before") <= col("pay_s") + after
    is_receipt_unexpired = col("pay_clock") <= col("receipt_s") + before
    return (
        interval_join(
            payment_records, receipts, "tx_id", "pay_s", "receipt_s", before, after
        )
        .where(
            when(col("pay_seq") < col("receipt_seq"), is_payment_unexpired).otherwise(
                is_receipt_unexpired
            )
        )
        .select("pay_seq", "receipt_seq", "tx_id", "pay_s", "receipt_s")
        .withColumn("matched_seq", greatest("pay_seq", "receipt_seq"))
    )


def _build_unmatched_results(
    records: DataFrame, status: Column, decided_seq: Column
) -> DataFrame:
    """Return the records not matched in an earlier step, projected to the output schema."""
    feed = when(col("is_payment"), ORDER.feed).otherwise(RECEIPT.feed).alias("feed")
    pending = records.where(~col("is_matched"))
    return pending.select(
        "seq", feed, "tx_id", status.alias("status"), decided_seq.alias("decided_seq")
    )
