"""Payments that gave back more than was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger import schemas
from payledger.functions.columns import FLAG_TRUE
from payledger.operators.common import join_key
from payledger.operators.ledger import PAYMENT_KEY

# Events that give money back; a cancellation gives back all of it.
RETURNS = ("REFUND", "CANCELLATION", "CHARGEBACK")


def return_events(notifications: DataFrame) -> DataFrame:
    """Successful returns of known payments, each delivery once at its first row."""
    rows = notifications.where(F.col("success").isin(*FLAG_TRUE) & F.col("event_code").isin(*RETURNS))
    rows = rows.where(F.col("tenant_id").isNotNull() & F.col("payment_id").isNotNull())
    delivery = join_key("psp_reference", F.lit(True), "record_id").alias("_delivery")
    first = F.min(F.struct("created_date", "record_id", "amount")).alias("first")
    return rows.groupBy(*PAYMENT_KEY, "event_code", delivery).agg(first).select(*PAYMENT_KEY, "event_code", "first.*")


def overreturned_payments(responses: DataFrame, notifications: DataFrame) -> DataFrame:
    """Payments whose returns, added up in the order they came, ever exceed what was paid.

    ``path`` is that order of events and ``exceeded_at`` the time of the first
    that went beyond the purchase.  A return without an amount gives back the
    whole purchase.  Only payments with returns read their purchases.
    """
    events = return_events(notifications)
    paid = responses.where((F.col("transaction_type") == "PURCHASE") & F.col("amount").isNotNull())
    paid = paid.groupBy(*PAYMENT_KEY).agg(F.sum("amount").cast(schemas.TOTAL_AMOUNT).alias("purchase_amount"))
    returned = F.when(F.col("event_code") == "CANCELLATION", F.col("purchase_amount")).otherwise(F.coalesce("amount", "purchase_amount"))
    so_far = Window.partitionBy(*PAYMENT_KEY).orderBy("created_date", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    steps = events.join(paid, PAYMENT_KEY).withColumn("returned", returned).withColumn("total", F.sum("returned").over(so_far))
    path = F.transform(F.array_sort(F.collect_list(F.struct("created_date", "record_id", "event_code"))), lambda e: e["event_code"])
    return steps.groupBy(*PAYMENT_KEY, "purchase_amount").agg(
        F.sum("returned").cast(schemas.TOTAL_AMOUNT).alias("returned_amount"), path.alias("path"),
        F.min(F.when(F.col("total") > F.col("purchase_amount"), F.col("created_date"))).alias("exceeded_at"),
    ).where(F.col("exceeded_at").isNotNull()).select(*PAYMENT_KEY, "purchase_amount", "returned_amount", "path", "exceeded_at")


# DuckDB statement over the stored tables.
OVERRETURNED_PAYMENTS_SQL = """
WITH paid AS (
  SELECT tenant_id, payment_id, sum(amount) AS purchase_amount FROM responses
  WHERE transaction_type = 'PURCHASE' AND amount IS NOT NULL GROUP BY ALL
), events AS (
  SELECT n.*, p.purchase_amount,
         CASE WHEN event_code = 'CANCELLATION' OR amount IS NULL THEN purchase_amount ELSE amount END AS returned
  FROM notifications n JOIN paid p USING (tenant_id, payment_id)
  WHERE success IN (1, 49) AND event_code IN ('REFUND', 'CANCELLATION', 'CHARGEBACK')
    AND NOT EXISTS (SELECT 1 FROM notifications e
                    WHERE e.tenant_id = n.tenant_id AND e.payment_id = n.payment_id AND e.psp_reference = n.psp_reference
                      AND e.event_code = n.event_code AND e.success IN (1, 49)
                      AND (e.created_date, e.record_id) < (n.created_date, n.record_id))
), steps AS (
  SELECT *, sum(returned) OVER (PARTITION BY tenant_id, payment_id ORDER BY created_date, record_id) AS total FROM events
)
SELECT tenant_id, payment_id, CAST(any_value(purchase_amount) AS DECIMAL(25, 9)) AS purchase_amount,
       CAST(sum(returned) AS DECIMAL(25, 9)) AS returned_amount,
       list(event_code ORDER BY created_date, record_id) AS path,
       min(created_date) FILTER (total > purchase_amount) AS exceeded_at
FROM steps GROUP BY tenant_id, payment_id HAVING exceeded_at IS NOT NULL
"""
