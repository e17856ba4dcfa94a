"""Queries that reconcile payments with receipts."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import payments
from shoptide.jobs import payments as live
from shoptide.jobs.settlement import settle
from shoptide.plans.common import (
    ORDER_EVENTS,
    RECEIPT_EVENTS,
    create_backlog_run,
    new_output_path,
    feed_source,
    table_source,
)
from shoptide.plans.ingest import log_records_sql
from shoptide.plans.orders import ORDER_STATUS_SQL
from shoptide.sinks.table import BATCH_ID_COLUMN
from shoptide.sources.tables import read_events

_CONFIRMS = (
    "r.tx_id = p.tx_id AND p.tx_id <> '' AND r.epoch_s - p.epoch_s BETWEEN -3 AND 5"
)


def _read_orders_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_events(spark, data_dir, "order_events"), read_events(
        spark, data_dir, "receipt_events"
    )


def _matched_pairs_sql(orders: str, receipts: str) -> str:
    return f"""
        SELECT p.seq AS pay_seq, r.seq AS receipt_seq, p.tx_id, order_id, p.epoch_s AS pay_s, pay_channel,
               r.epoch_s AS receipt_s
        FROM {orders} p JOIN {receipts} r ON {_CONFIRMS}"""


def _reconciliation_sql(orders: str, receipts: str, join_condition: str) -> str:
    dedup_clause = (
        "QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1"
    )
    return f"""
        SELECT coalesce(p.tx_id, r.tx_id) AS tx_id,
               CASE WHEN r.seq IS NULL THEN 'unmatched-pays' WHEN p.seq IS NULL THEN 'unmatched-receipts'
                    ELSE 'matched-pays' END AS status,
               order_id, p.epoch_s AS pay_s, pay_channel, r.epoch_s AS receipt_s
        FROM (FROM {orders} WHERE tx_id <> '' {dedup_clause}) p
        FULL JOIN (FROM {receipts} WHERE tx_id NOTNULL {dedup_clause}) r ON {join_condition}"""


def tx_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-join stored payments and receipts, returning every matching pair."""
    return payments.match_payments_to_receipts(
        *_read_orders_and_receipts(spark, data_dir)
    )


TX_INTERVAL_JOIN_SQL = _matched_pairs_sql(ORDER_EVENTS, RECEIPT_EVENTS)


def tx_interval_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order and receipt logs and interval-join them, returning every matching payment-receipt pair."""
    run = create_backlog_run(spark, "payment-pairs")
    live.close_pairs(
        feed_source(data_dir, "order"), feed_source(data_dir, "receipt"), run
    )
    return run.table("pairs").read().drop(BATCH_ID_COLUMN)


TX_INTERVAL_JOIN_JOB_SQL = _matched_pairs_sql(
    log_records_sql("order"), log_records_sql("receipt")
)


def tx_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored payments and receipts one-to-one within the join interval, keeping unmatched records."""
    return payments.reconcile(*_read_orders_and_receipts(spark, data_dir))


TX_RECONCILE_SQL = _reconciliation_sql(ORDER_EVENTS, RECEIPT_EVENTS, _CONFIRMS)


def tx_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order and receipt logs and reconcile them one-to-one, keeping unmatched records."""
    run = create_backlog_run(spark, "reconciliation")
    live.reconcile(
        feed_source(data_dir, "order"), feed_source(data_dir, "receipt"), run
    )
    return run.read_all(*live.STATUSES).drop(BATCH_ID_COLUMN)


TX_RECONCILE_JOB_SQL = _reconciliation_sql(
    log_records_sql("order"), log_records_sql("receipt"), _CONFIRMS
)


def tx_reconcile_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored payments and receipts by transaction ID, with no time constraint."""
    return payments.reconcile_by_key(*_read_orders_and_receipts(spark, data_dir))


TX_RECONCILE_BY_KEY_SQL = f"""
    SELECT *, receipt_s - pay_s AS lag_s FROM ({_reconciliation_sql(ORDER_EVENTS, RECEIPT_EVENTS, "r.tx_id = p.tx_id")})
"""


def tx_unmatched_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored payments with no matching receipt in the join interval, and the lag to the nearest receipt."""
    return payments.find_unmatched_payments(*_read_orders_and_receipts(spark, data_dir))


TX_UNMATCHED_PAYS_SQL = f"""
    SELECT *, (SELECT min((abs(r.epoch_s - p.epoch_s), r.epoch_s - p.epoch_s))[2]
               FROM {RECEIPT_EVENTS} r WHERE r.tx_id = p.tx_id) AS nearest_lag_s
    FROM {ORDER_EVENTS} p WHERE tx_id <> '' AND NOT EXISTS (FROM {RECEIPT_EVENTS} r WHERE {_CONFIRMS})
"""


def tx_unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored receipts with no matching payment in the join interval."""
    return payments.find_unmatched_receipts(*_read_orders_and_receipts(spark, data_dir))


TX_UNMATCHED_RECEIPTS_SQL = f"""
    SELECT *, EXISTS (FROM {ORDER_EVENTS} p WHERE p.tx_id = r.tx_id AND p.tx_id <> '') AS tx_known
    FROM {RECEIPT_EVENTS} r WHERE NOT EXISTS (FROM {ORDER_EVENTS} p WHERE {_CONFIRMS})
"""


def receipt_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute receipt lag statistics per payment provider, including counts outside the join interval."""
    return payments.profile_receipt_lag(*_read_orders_and_receipts(spark, data_dir))


RECEIPT_LAG_PROFILE_SQL = f"""
    SELECT pay_channel, count(*) AS n_pairs, count(*) FILTER (lag_s < -3) AS too_early,
           count(*) FILTER (lag_s BETWEEN -3 AND 5) AS in_range, count(*) FILTER (lag_s > 5) AS too_late,
           min(lag_s) AS min_lag_s, max(lag_s) AS max_lag_s, avg(lag_s) AS mean_lag_s
    FROM ({TX_RECONCILE_BY_KEY_SQL}) WHERE status = 'matched-pays' GROUP BY ALL
"""


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with multiple payment transactions and transactions linked to multiple orders."""
    return payments.find_duplicate_payments(
        read_events(spark, data_dir, "order_events")
    )


DUPLICATE_PAYMENTS_SQL = f"""
    SELECT order_id, tx_id, min(epoch_s) AS first_pay_s, count(*) OVER (PARTITION BY order_id) AS order_txs,
           count(*) OVER (PARTITION BY tx_id) AS tx_orders
    FROM {ORDER_EVENTS} WHERE order_id NOTNULL AND event_type = 'pay' AND tx_id <> ''
    GROUP BY order_id, tx_id QUALIFY order_txs > 1 OR tx_orders > 1
"""


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a settlement table by joining each order's payment status with its provider's receipt."""
    return settle(
        *_read_orders_and_receipts(spark, data_dir),
        new_output_path(spark, "settlement"),
    )


ORDER_SETTLEMENT_SQL = f"""
    WITH p AS (FROM {ORDER_EVENTS} WHERE event_type = 'pay'
               QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, seq) = 1)
    SELECT order_id, result_state, p.tx_id, r.seq NOTNULL AS confirmed, pay_channel
    FROM ({ORDER_STATUS_SQL}) LEFT JOIN p USING (order_id) LEFT JOIN {RECEIPT_EVENTS} r ON {_CONFIRMS}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY r.epoch_s, r.seq) = 1
"""


def payment_confirmation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments and receipts in arrival order and report each one's match status and the log line that set it."""
    run = create_backlog_run(spark, "payment-confirmation")
    live.confirm(table_source(data_dir, "log_lines"), run)
    return live.confirmations(run)


PAYMENT_CONFIRMATION_JOB_SQL = f"""
    WITH lines AS (SELECT seq, 'order' AS feed, tx_id, epoch_s FROM {log_records_sql("order")}
                   UNION ALL SELECT seq, 'receipt', tx_id, epoch_s FROM {log_records_sql("receipt")}),
         clocks AS (SELECT seq AS line, least(max(if(feed = 'order', epoch_s, -1)) OVER (ORDER BY seq),
                                              max(if(feed = 'receipt', epoch_s, -1)) OVER (ORDER BY seq)) AS clock
                    FROM lines),
         records AS (SELECT *, (SELECT min(line) FROM clocks
                                WHERE line >= seq AND clock > epoch_s + if(feed = 'order', 5, 3)) AS expiry
                     FROM lines WHERE feed = 'receipt' OR tx_id <> ''),
         matches AS (SELECT unnest([p.seq, r.seq]) AS seq, greatest(p.seq, r.seq) AS line
                     FROM records p JOIN records r ON p.feed = 'order' AND r.feed = 'receipt' AND {_CONFIRMS}
                     WHERE coalesce(least(p.expiry, r.expiry) >= greatest(p.seq, r.seq), true))
    SELECT seq, feed, tx_id,
           CASE WHEN count(line) > 0 THEN 'matched-pays' WHEN expiry IS NULL THEN 'waiting'
                WHEN feed = 'order' THEN 'unmatched-pays' ELSE 'unmatched-receipts' END AS status,
           coalesce(min(line), expiry) AS decided_seq
    FROM records LEFT JOIN matches USING (seq) GROUP BY seq, feed, tx_id, expiry
"""
