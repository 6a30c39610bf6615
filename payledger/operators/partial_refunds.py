"""Screening refunds against the purchase alone, so that one can be refunded in parts."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger import schemas
from payledger.operators.amounts import MISSING_AMOUNT
from payledger.operators.commands import AMBIGUOUS_PAYMENT, EXCEEDS_PURCHASE, NO_PURCHASE, PURCHASE, REFUND, SCREENING_CTE, VOID, ZERO_AMOUNT
from payledger.operators.common import null_of, restrict_to
from payledger.operators.ledger import PAYMENT_KEY, SETTLED_BY_TRANSACTION_SQL

VOIDED = "VOIDED"


def existing_purchases(refunds: DataFrame, ledger: DataFrame) -> DataFrame:
    """``refunds`` with what the ledger held of their payment when they were requested.

    Ledger rows and refund commands of a payment are sorted together by time, and
    each command sees the rows up to its own moment: no pairs are formed.
    """
    counted = F.col("transaction_type").isin(REFUND, VOID) & (F.col("transaction_status") == "ERROR")
    rows = ledger.where(~F.coalesce(counted, F.lit(False))).select(
        *PAYMENT_KEY, F.col("created_date").alias("at"), F.col("transaction_type").alias("kind"), "record_id", F.col("amount").alias("row_amount"), "psp_reference")
    events = rows.unionByName(refunds.select(*PAYMENT_KEY, F.col("requested_at").alias("at"), "seq", "amount"), allowMissingColumns=True)
    so_far = Window.partitionBy(*PAYMENT_KEY).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    purchase = F.col("kind") == PURCHASE
    refunded = F.when((F.col("kind") == REFUND) & (F.col("row_amount") > 0), F.col("row_amount"))
    return (
        events.withColumn("purchases", F.count(F.when(purchase, 1)).over(so_far))
        .withColumn("original", F.max(F.when(purchase, F.struct("record_id", "row_amount", "psp_reference"))).over(so_far))
        .withColumn("voids", F.count(F.when(F.col("kind") == VOID, 1)).over(so_far))
        .withColumn("stored_refunds", F.coalesce(F.sum(refunded).over(so_far), F.lit(0)).cast(schemas.TOTAL_AMOUNT))
        .where(F.col("seq").isNotNull())
    )


def _counted_in_order(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds earlier accepted refunds of the same payment to what was refunded.

    Rows come sorted by payment and ``seq``; only the running sum of one payment
    is held, however many refunds it has.
    """
    payment, accepted = None, Decimal(0)
    for frame in frames:
        before, exceeds = [], []
        for key, amount, limit, stored, reason in zip(zip(frame["tenant_id"], frame["payment_id"]), frame["amount"], frame["original_amount"], frame["stored_refunds"], frame["reason"]):
            if key != payment:
                payment, accepted = key, Decimal(0)
            before.append(stored + accepted)
            exceeds.append(reason is None and amount + before[-1] > limit)
            if reason is None and not exceeds[-1] and amount > 0:
                accepted += amount
        yield frame.assign(refunded_before=before, exceeds=exceeds)


def screen_partial_refunds(refunds: DataFrame, ledger: DataFrame) -> DataFrame:
    """A verdict per refund command, taken in ``seq`` order within its payment.

    ``ledger`` holds the settled rows and the batch's accepted purchases and
    voids.  A refund passes while all positive refunds together stay within the
    purchase; sign and currency aren't checked.  Whether one passes depends on
    which earlier ones did, which no window expresses, so sorted rows are
    walked through once.
    """
    seen = existing_purchases(refunds, restrict_to(ledger, refunds, [(k, k) for k in PAYMENT_KEY]))
    single = F.col("purchases") == 1
    reason = (
        F.when(F.col("purchases") > 1, F.lit(AMBIGUOUS_PAYMENT)).when(F.col("purchases") == 0, F.lit(NO_PURCHASE))
        .when(F.col("voids") > 0, F.lit(VOIDED)).when(F.col("amount").isNull() | F.col("original.row_amount").isNull(), F.lit(MISSING_AMOUNT))
    )
    rows = seen.select(
        "seq", *PAYMENT_KEY, "amount", F.when(single, F.col("original.record_id")).alias("original_record_id"),
        F.when(single, F.col("original.row_amount")).alias("original_amount"), F.when(single, F.col("original.psp_reference")).alias("original_psp_reference"),
        "stored_refunds", reason.alias("reason"),
    )
    # A column that may be null would reach pandas as a float, which ids don't fit.
    walked = rows.withColumn("original_record_id", F.col("original_record_id").cast("string"))
    schema = ", ".join(f"{name} {kind}" for name, kind in walked.dtypes) + ", refunded_before decimal(25,9), exceeds boolean"
    judged = walked.repartition(*PAYMENT_KEY).sortWithinPartitions(*PAYMENT_KEY, "seq").mapInPandas(_counted_in_order, schema)
    final = F.coalesce("reason", F.when(F.col("exceeds"), F.lit(EXCEEDS_PURCHASE)).when(F.col("amount") == 0, F.lit(ZERO_AMOUNT)))
    return judged.select("seq", *PAYMENT_KEY, F.col("original_record_id").cast("long").alias("original_record_id"), "original_amount", "original_psp_reference", "refunded_before", final.alias("reason"))


def ledger_with_batch(settled: DataFrame, screened: DataFrame) -> DataFrame:
    """The settled ledger and the batch's accepted purchases and voids.

    A void has no amount in the ledger.  What its command names was never
    checked and may be more than the ledger can hold.
    """
    amount = F.when(F.col("transaction_type") == PURCHASE, F.col("amount"))
    new = screened.where(F.col("transaction_type").isin(PURCHASE, VOID) & F.col("reason").isNull()).select(
        *PAYMENT_KEY, F.col("requested_at").alias("created_date"), F.col("seq").alias("record_id"), "transaction_type",
        F.lit("PENDING").alias("transaction_status"), amount.cast(schemas.LEDGER_AMOUNT).alias("amount"), null_of("string").alias("psp_reference"))
    return settled.select(new.columns).unionByName(new)


# The recursive part takes a payment's refunds one by one.
PARTIAL_REFUNDS_SQL = SCREENING_CTE.replace("WITH s AS", "WITH RECURSIVE s AS", 1) + f""",
rows AS (
  SELECT tenant_id, payment_id, created_date, record_id, transaction_type, amount, psp_reference FROM ({SETTLED_BY_TRANSACTION_SQL})
  WHERE NOT (transaction_type IN ('REFUND', 'VOID') AND transaction_status = 'ERROR')
  UNION ALL
  SELECT tenant_id, payment_id, requested_at, seq, transaction_type, amount, NULL FROM verdicts WHERE transaction_type IN ('PURCHASE', 'VOID') AND reason IS NULL
),
facts AS (
  SELECT c.seq, c.tenant_id, c.payment_id, c.amount, count(*) FILTER (WHERE r.transaction_type = 'PURCHASE') AS n,
         count(*) FILTER (WHERE r.transaction_type = 'VOID') AS voids,
         any_value(r.record_id) FILTER (WHERE r.transaction_type = 'PURCHASE') AS o_id,
         max(r.amount) FILTER (WHERE r.transaction_type = 'PURCHASE') AS o_amount,
         max(r.psp_reference) FILTER (WHERE r.transaction_type = 'PURCHASE') AS o_psp,
         coalesce(sum(r.amount) FILTER (WHERE r.transaction_type = 'REFUND' AND r.amount > 0), 0) AS stored,
         row_number() OVER (PARTITION BY c.tenant_id, c.payment_id ORDER BY c.seq) AS turn
  FROM commands c LEFT JOIN rows r ON r.tenant_id = c.tenant_id AND r.payment_id = c.payment_id AND r.created_date <= c.requested_at
  WHERE c.transaction_type = 'REFUND' GROUP BY c.seq, c.tenant_id, c.payment_id, c.amount
),
walk AS (
  SELECT f.*, CAST(0 AS DECIMAL(25, 9)) AS accepted FROM facts f WHERE turn = 1
  UNION ALL
  SELECT f.*, CAST(w.accepted + CASE WHEN w.n = 1 AND w.voids = 0 AND w.amount > 0 AND w.amount + w.stored + w.accepted <= w.o_amount
                                     THEN w.amount ELSE 0 END AS DECIMAL(25, 9))
  FROM walk w JOIN facts f ON f.tenant_id = w.tenant_id AND f.payment_id = w.payment_id AND f.turn = w.turn + 1
)
SELECT seq, tenant_id, payment_id, CASE WHEN n = 1 THEN o_id END AS original_record_id, CASE WHEN n = 1 THEN o_amount END AS original_amount,
       CASE WHEN n = 1 THEN o_psp END AS original_psp_reference, stored + accepted AS refunded_before,
       CASE WHEN n > 1 THEN 'AMBIGUOUS_PAYMENT' WHEN n = 0 THEN 'NO_PURCHASE' WHEN voids > 0 THEN 'VOIDED'
            WHEN amount IS NULL OR o_amount IS NULL THEN 'MISSING_AMOUNT' WHEN amount + stored + accepted > o_amount THEN 'EXCEEDS_PURCHASE'
            WHEN amount = 0 THEN 'ZERO_AMOUNT' END AS reason
FROM walk
"""
