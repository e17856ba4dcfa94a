"""Queries for order payment status and timeouts."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.analytics import orders
from shoptide.jobs import orders as live
from shoptide.plans.common import (
    ORDER_EVENTS,
    create_backlog_run,
    timestamp_sql,
    feed_source,
)
from shoptide.plans.ingest import log_records_sql
from shoptide.sinks.table import BATCH_ID_COLUMN
from shoptide.sources.tables import read_events


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, "order_events")


def _creation_outcomes_sql(events: str) -> str:
    return f"""
        SELECT seq, order_id, CASE WHEN EXISTS (
                   FROM {events} p WHERE p.event_type = 'pay' AND p.order_id = c.order_id
                   AND (p.epoch_s, p.seq) > (c.epoch_s, c.seq) AND p.epoch_s < c.epoch_s + 900
               ) THEN 'payed' ELSE 'timeout!!!' END AS result_state
        FROM {events} c WHERE event_type = 'create' AND order_id NOTNULL"""


def orders_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order creation events followed by a payment within fifteen minutes."""
    return orders.get_paid_creations(_orders(spark, data_dir))


ORDERS_PAID_SQL = f"SELECT * FROM ({_creation_outcomes_sql(ORDER_EVENTS)}) WHERE result_state = 'payed'"


def orders_timed_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order creation events not followed by a payment within fifteen minutes."""
    return orders.get_unpaid_creations(_orders(spark, data_dir))


ORDERS_TIMED_OUT_SQL = f"SELECT * FROM ({_creation_outcomes_sql(ORDER_EVENTS)}) WHERE result_state <> 'payed'"


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log and classify each creation event as paid or timed out."""
    run = create_backlog_run(spark, "payment-timeouts")
    live.payment_timeouts(feed_source(data_dir, "order"), run)
    return run.read_all(live.PAID_OUTPUT, live.TIMEOUT_OUTPUT).drop(BATCH_ID_COLUMN)


ORDER_TIMEOUT_JOB_SQL = _creation_outcomes_sql(log_records_sql("order"))


def order_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log and report on-time and late payments, timeouts and payments with no creation event."""
    run = create_backlog_run(spark, "order-status")
    live.order_status(feed_source(data_dir, "order"), run)
    return run.read_all(live.PAID_OUTPUT, live.TIMEOUT_OUTPUT).drop(BATCH_ID_COLUMN)


ORDER_STATUS_JOB_SQL = f"""
    WITH RECURSIVE
    steps AS (SELECT seq, order_id, event_type, epoch_s, epoch_s + if(event_type = 'create', 900, 0) AS deadline,
                     row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, seq) AS n
              FROM {log_records_sql("order")} WHERE event_type IN ('create', 'pay')),
    walk AS (SELECT *, seq AS opener, deadline AS open_until FROM steps WHERE n = 1
             UNION ALL
             SELECT e.*, if(e.epoch_s <= w.open_until, w.opener, e.seq),
                    if(e.epoch_s <= w.open_until, if(e.event_type = w.event_type, w.open_until, NULL), e.deadline)
             FROM walk w JOIN steps e ON e.order_id = w.order_id AND e.n = w.n + 1)
    SELECT opener AS seq, order_id,
           CASE WHEN bool_and(event_type = 'create') THEN 'timeout'
                WHEN bool_and(event_type = 'pay') THEN 'payed but not found created log'
                WHEN max(epoch_s) - min(epoch_s) = 900 THEN 'payed but already timeout'
                ELSE 'payed successfully' END AS result_state
    FROM walk GROUP BY opener, order_id
"""


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final payment status of each stored order."""
    return orders.order_status(_orders(spark, data_dir))


ORDER_STATUS_SQL = f"""
    SELECT order_id, min(epoch_s) FILTER (event_type = 'create') AS create_s,
           min(epoch_s) FILTER (event_type = 'pay') AS pay_s,
           CASE WHEN pay_s - create_s < 900 THEN 'payed successfully'
                WHEN pay_s - create_s >= 900 THEN 'payed but already timeout'
                WHEN pay_s IS NULL THEN 'timeout' ELSE 'payed but not found created log' END AS result_state
    FROM {ORDER_EVENTS} WHERE order_id NOTNULL AND event_type IN ('create', 'pay') GROUP BY order_id
"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders awaiting payment, and how many of them will time out, at five-minute intervals."""
    return orders.compute_open_order_backlog(_orders(spark, data_dir))


OPEN_ORDER_BACKLOG_SQL = f"""
    SELECT {timestamp_sql("tick_s")} AS tick, count(*) AS open_orders,
           count(*) FILTER (pay_s IS NULL OR pay_s >= create_s + 900) AS will_time_out
    FROM (SELECT *, (create_s // 300 + unnest(range(4))) * 300 AS tick_s FROM ({ORDER_STATUS_SQL}))
    WHERE create_s <= tick_s AND tick_s < create_s + 900 AND (pay_s IS NULL OR pay_s > tick_s) GROUP BY ALL
"""


def payment_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 payment latency per day."""
    return orders.compute_payment_latency_quantiles(_orders(spark, data_dir))
