"""An incrementally loaded settlement table with one row per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shoptide.analytics.orders import final_order_state, filter_create_and_pay_events
from shoptide.analytics.payments import (
    RECEIPT_TOLERANCE_AFTER,
    RECEIPT_TOLERANCE_BEFORE,
    with_confirmation,
)
from shoptide.functions.clock import DAY, shop_day
from shoptide.functions.predicates import (
    has_transaction,
    is_create,
    is_pay,
    all_not_null,
)
from shoptide.sinks.layout import DAY_PARTITION, rebalance_for_write
from shoptide.sinks.table import Table, build_partition_filter
from shoptide.storage import create_scratch_dir

SETTLEMENT_COLUMNS = ("order_id", "result_state", "tx_id", "confirmed", "pay_channel")

# An order stays in the day partition it was first written to, even if earlier events arrive later.
_BOOKED_DAY_COLUMN = "booked_day"

# The index has an entry per order ID block (the ID shifted right by this many bits) and per payment day.
_ORDER_BLOCK_BITS = 12
_INDEX_KEYS = ["kind", "block"]


def settle(orders: DataFrame, receipts: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of order events and receipts into the settlement table and return the table.

    Outputs ``settlement``, ``receipts`` (kept for payments that arrive later) and a small ``index`` mapping orders
    and payments to partitions. The index is used for partition pruning, and only the orders affected by the batch
    are recomputed. Batches may overlap and arrive in any order.
    """
    spark = orders.sparkSession
    settlement, receipts_table, index = (
        Table(spark, f"{output}/{name}") for name in ("settlement", "receipts", "index")
    )
    receipts = receipts.where(has_transaction())
    receipts_table.insert_missing(
        receipts.withColumn(DAY_PARTITION, shop_day()),
        ["seq"],
        DAY_PARTITION,
        rising="seq",
    )

    facts = _extract_order_facts(orders)
    if settlement.exists():
        settlement.recover(_BOOKED_DAY_COLUMN)
        pay_bounds = explode(
            array(
                col("epoch_s") - RECEIPT_TOLERANCE_AFTER,
                col("epoch_s") + RECEIPT_TOLERANCE_BEFORE,
            )
        ).alias("pay_s")
        lookup_keys = _build_index_entries(
            facts.select("order_id").unionByName(
                receipts.select(pay_bounds), allowMissingColumns=True
            )
        )
        partition_filter = build_partition_filter(
            index.read().join(lookup_keys, _INDEX_KEYS, "left_semi"), _BOOKED_DAY_COLUMN
        )
        facts = facts.unionByName(
            _get_affected_order_facts(
                settlement.read().where(partition_filter), facts, receipts
            )
        )
    scratch_dir = create_scratch_dir(spark, "touched-orders")
    affected_orders = scratch_dir.store(_merge_order_facts(facts))
    index.insert_missing(
        _build_index_entries(affected_orders, _BOOKED_DAY_COLUMN),
        [*_INDEX_KEYS, _BOOKED_DAY_COLUMN],
        "kind",
        rising="block",
    )

    days = sequence(
        shop_day(col("pay_s") - RECEIPT_TOLERANCE_BEFORE),
        shop_day(col("pay_s") + RECEIPT_TOLERANCE_AFTER),
    )
    candidate_receipts = receipts_table.read().where(
        build_partition_filter(
            affected_orders.select(explode(days).alias(DAY_PARTITION)), DAY_PARTITION
        )
    )
    updates = with_confirmation(affected_orders, candidate_receipts).select(
        "*", final_order_state()
    )
    settlement.upsert(
        rebalance_for_write(updates, _BOOKED_DAY_COLUMN),
        ["order_id"],
        _BOOKED_DAY_COLUMN,
    )
    scratch_dir.discard()
    return settlement.read().select(*SETTLEMENT_COLUMNS)


def _build_index_entries(df: DataFrame, *extra_columns: str) -> DataFrame:
    blocks_expr = f"stack(2, 'order', order_id >> {_ORDER_BLOCK_BITS}, 'payment', pay_s div {DAY}) AS (kind, block)"
    return (
        df.selectExpr(blocks_expr, *extra_columns)
        .where(all_not_null("block"))
        .distinct()
    )


def _extract_order_facts(orders: DataFrame) -> DataFrame:
    return filter_create_and_pay_events(orders).select(
        "order_id",
        "seq",
        when(is_create(), col("epoch_s")).alias("create_s"),
        when(is_pay(), col("epoch_s")).alias("pay_s"),
        "tx_id",
        lit(None).cast("date").alias(_BOOKED_DAY_COLUMN),
    )


def _get_affected_order_facts(
    existing: DataFrame, new_facts: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return the stored facts for orders that have a new event or whose transaction has a new receipt."""
    existing = existing.select(*new_facts.columns)
    with_new_events = existing.join(
        new_facts.select("order_id").distinct(), "order_id", "left_semi"
    )
    return with_new_events.unionByName(
        existing.join(receipts.select("tx_id").distinct(), "tx_id", "left_semi")
    )


def _merge_order_facts(facts: DataFrame) -> DataFrame:
    """Return each order's earliest creation and earliest payment. ``seq`` comes from that payment, if there is one."""
    first_payment = F.min(when(all_not_null("pay_s"), struct("pay_s", "seq", "tx_id")))
    return facts.groupBy("order_id").agg(
        coalesce(first_payment["seq"], F.min("seq")).alias("seq"),
        F.min("create_s").alias("create_s"),
        first_payment["pay_s"].alias("pay_s"),
        first_payment["tx_id"].alias("tx_id"),
        coalesce(
            F.min(_BOOKED_DAY_COLUMN), shop_day(F.min(least("create_s", "pay_s")))
        ).alias(_BOOKED_DAY_COLUMN),
    )
