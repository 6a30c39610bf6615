"""Monthly merchant statements: what settled purchases earned and what was taken back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger import schemas
from payledger.functions.columns import decode_flag, is_settling
from payledger.operators.ledger import PAYMENT_KEY, SETTLED_BY_TRANSACTION_SQL, TRANSACTION_KEY

PROCESSED, CHARGEBACK = "PROCESSED", "CHARGEBACK"
PARTS = ["purchases", "refunds", "voids", "chargebacks"]


def settled_times(responses: DataFrame, notifications: DataFrame) -> DataFrame:
    """The settled ledger rows with ``settled_at`` and ``charged_back_at``.

    Ledger rows and notifications of a transaction are sorted together, newest
    first, so that a running window over what arrived since a row was created
    answers all questions about it without pairing rows.  ``settled_at`` is the
    first successful notification, else the row's own time.
    """
    rows = responses.select(*TRANSACTION_KEY, "created_date", F.lit(True).alias("stored"), "transaction_type", "transaction_status", "amount", "currency")
    log = notifications.where(is_settling("success"))
    for key in TRANSACTION_KEY:
        log = log.where(F.col(key).isNotNull())
    events = rows.unionByName(log.select(*TRANSACTION_KEY, "created_date", "record_id", "event_code", decode_flag("success").alias("success")), allowMissingColumns=True)
    since = Window.partitionBy(*TRANSACTION_KEY).orderBy(F.col("created_date").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max(F.when(F.col("success").isNotNull(), F.struct("created_date", "record_id", "success"))).over(since)
    # Dealt by payment, which serves this window and that over the voids of a payment.
    timed = (
        events.repartition(*PAYMENT_KEY)
        .withColumn("last", last)
        .withColumn("first_success", F.min(F.when(F.col("success"), F.col("created_date"))).over(since))
        .withColumn("charged_back_at", F.min(F.when(F.col("success") & (F.col("event_code") == CHARGEBACK), F.col("created_date"))).over(since))
    )
    settled = F.when(F.col("last").isNotNull(), F.col("last.success")).otherwise(F.col("transaction_status") == PROCESSED)
    return timed.where(F.col("stored") & settled).select(
        *TRANSACTION_KEY, "transaction_type", "amount", "currency", F.coalesce("first_success", "created_date").alias("settled_at"), "charged_back_at")


def merchant_statement(responses: DataFrame, notifications: DataFrame) -> DataFrame:
    """Amounts per tenant, month and currency, and what is left of them.

    A void takes back all settled purchases of its payment, once, in the month
    of the first void; a chargeback takes back its own purchase.  Amounts that
    are null count nowhere.
    """
    voided = F.min(F.when(F.col("transaction_type") == "VOID", F.col("settled_at"))).over(Window.partitionBy(*PAYMENT_KEY))
    rows = settled_times(responses, notifications).withColumn("voided_at", voided).where(F.col("amount").isNotNull())
    purchase = F.col("transaction_type") == "PURCHASE"
    times = [F.when(purchase, F.col("settled_at")), F.when(F.col("transaction_type") == "REFUND", F.col("settled_at")),
             F.when(purchase, F.col("voided_at")), F.when(purchase, F.col("charged_back_at"))]
    entries = F.array(*[F.struct(F.lit(part).alias("part"), at.alias("at")) for part, at in zip(PARTS, times)])
    entry = rows.select("tenant_id", "currency", "amount", F.explode(entries).alias("e")).where(F.col("e.at").isNotNull())
    sums = entry.groupBy("tenant_id", F.trunc(F.col("e.at").cast("date"), "month").alias("month"), "currency").agg(
        *[F.coalesce(F.sum(F.when(F.col("e.part") == part, F.col("amount"))), F.lit(0)).cast(schemas.TOTAL_AMOUNT).alias(part) for part in PARTS])
    net = F.col("purchases") - F.col("refunds") - F.col("voids") - F.col("chargebacks")
    return sums.withColumn("net", net.cast(schemas.TOTAL_AMOUNT))


MERCHANT_STATEMENT_SQL = f"""
WITH settled AS (SELECT * FROM ({SETTLED_BY_TRANSACTION_SQL}) WHERE transaction_status = 'PROCESSED'),
hits AS (
  SELECT s.record_id, min(n.created_date) AS success_at, min(n.created_date) FILTER (WHERE n.event_code = 'CHARGEBACK') AS back_at
  FROM settled s JOIN notifications n
    ON n.tenant_id = s.tenant_id AND n.payment_id = s.payment_id AND n.payment_transaction_id = s.payment_transaction_id
   AND n.created_date >= s.created_date AND n.success IN (1, 49)
  GROUP BY s.record_id
),
timed AS (
  SELECT s.*, coalesce(h.success_at, s.created_date) AS settled_at, h.back_at FROM settled s LEFT JOIN hits h USING (record_id)
),
voids AS (SELECT tenant_id, payment_id, min(settled_at) AS void_at FROM timed WHERE transaction_type = 'VOID' GROUP BY ALL),
entries AS (
  SELECT tenant_id, currency, settled_at AS moment, amount AS p, 0 AS r, 0 AS v, 0 AS c FROM timed WHERE transaction_type = 'PURCHASE'
  UNION ALL SELECT tenant_id, currency, settled_at, 0, amount, 0, 0 FROM timed WHERE transaction_type = 'REFUND'
  UNION ALL SELECT t.tenant_id, currency, void_at, 0, 0, amount, 0 FROM timed t JOIN voids USING (tenant_id, payment_id) WHERE transaction_type = 'PURCHASE'
  UNION ALL SELECT tenant_id, currency, back_at, 0, 0, 0, amount FROM timed WHERE transaction_type = 'PURCHASE' AND back_at IS NOT NULL
)
SELECT tenant_id, CAST(date_trunc('month', moment) AS DATE) AS month, currency, sum(p) AS purchases, sum(r) AS refunds, sum(v) AS voids,
       sum(c) AS chargebacks, sum(p - r - v - c) AS net
FROM entries WHERE p + r + v + c IS NOT NULL GROUP BY ALL
"""
