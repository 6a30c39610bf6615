"""Operational reports over the ledger and the notification log.

All of them are grouped aggregations (partial aggregation before the
shuffle) or equi-joins on the payment key; none collects rows to the driver.
Sums of amounts are exact decimals; approximate reports use Spark's
HyperLogLog++ and Greenwald-Khanna sketches with an error budget tighter
than the report promises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger import schemas
from payledger.functions.columns import decode_flag, is_settling, settled_status
from payledger.operators import ledger as L

PURCHASE, REFUND, VOID = "PURCHASE", "REFUND", "VOID"
CHARGEBACK = "CHARGEBACK"


def exact_sum(c: str):
    return F.sum(c).cast(schemas.TOTAL_AMOUNT)


def settlement_daily_summary(notifications: DataFrame) -> DataFrame:
    """Notifications, distinct PSP references and amounts per tenant, day,
    event code, decoded outcome and currency."""
    return notifications.groupBy(
        "tenant_id", F.to_date("created_date").alias("activity_date"), "event_code",
        decode_flag("success").alias("success"), "currency",
    ).agg(
        F.count(F.lit(1)).alias("notifications"),
        F.count_distinct("psp_reference").alias("psp_references"),
        exact_sum("amount").alias("amount_total"),
    )


def notification_retry_report(notifications: DataFrame) -> DataFrame:
    """(psp_reference, event_code) groups logged more than once."""
    flag = decode_flag("success")
    return (
        notifications.where(F.col("psp_reference").isNotNull())
        .groupBy("psp_reference", "event_code")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
            (F.coalesce(F.max(flag == F.lit(True)), F.lit(False))
             & F.coalesce(F.max(flag == F.lit(False)), F.lit(False))).alias("conflicting"),
            F.count_distinct("tenant_id").alias("tenants"),
        )
        .where(F.col("copies") > 1)
    )


def orphan_ledger_payments(responses: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments known to only one side: the ledger or the host."""
    ledger = responses.groupBy(*L.PAYMENT_KEY).agg(F.count(F.lit(1)).alias("ledger_rows"))
    host = payments.select(*L.PAYMENT_KEY).distinct().withColumn("_host", F.lit(True))
    ledger_only = ledger.join(host, L.PAYMENT_KEY, "left_anti").select(
        *L.PAYMENT_KEY, F.lit("LEDGER_ONLY").alias("side"), "ledger_rows"
    )
    host_only = host.join(ledger, L.PAYMENT_KEY, "left_anti").select(
        *L.PAYMENT_KEY, F.lit("HOST_ONLY").alias("side"), F.lit(0).cast("long").alias("ledger_rows")
    )
    return ledger_only.unionByName(host_only)


def refund_exposure(responses: DataFrame) -> DataFrame:
    """Purchased versus refunded amounts per payment that has a purchase."""
    t = F.col("transaction_type")
    agg = responses.groupBy(*L.PAYMENT_KEY).agg(
        F.count(F.when(t == PURCHASE, F.lit(1))).alias("_purchases"),
        exact_sum(F.when(t == PURCHASE, F.col("amount"))).alias("purchase_amount"),
        F.coalesce(exact_sum(F.when(t == REFUND, F.col("amount"))), F.lit(0).cast(schemas.TOTAL_AMOUNT)).alias("refund_amount"),
        F.count(F.when(t == REFUND, F.lit(1))).alias("refunds"),
        F.count(F.when(t == VOID, F.lit(1))).alias("voids"),
    )
    return agg.where(F.col("_purchases") > 0).select(
        *L.PAYMENT_KEY, "purchase_amount", "refund_amount", "refunds", "voids",
        (F.col("refund_amount") > F.col("purchase_amount")).alias("over_refunded"),
    )


def payment_status_timeline(responses: DataFrame, notifications: DataFrame) -> DataFrame:
    """Every (ledger row, applicable notification) pair as a numbered step.

    The pairs are the report itself; they are formed by an equi-join on the
    payment key with the arrival condition as a residual filter, so only the
    notifications of one payment meet its rows.
    """
    n = notifications.where(is_settling("success")).select(
        F.col("tenant_id").alias("_n_tenant"), F.col("payment_id").alias("_n_payment"),
        F.col("record_id").alias("notification_record_id"), F.col("created_date").alias("applied_at"),
        settled_status("success").alias("status"), F.col("psp_reference").alias("_n_psp"), "event_code",
    )
    r = responses.select("record_id", "tenant_id", "payment_id", "created_date")
    pairs = r.join(
        n,
        (F.col("tenant_id") == F.col("_n_tenant")) & (F.col("payment_id") == F.col("_n_payment"))
        & (F.col("applied_at") >= F.col("created_date")),
        "inner",
    )
    step = F.row_number().over(Window.partitionBy("record_id").orderBy("applied_at", "notification_record_id"))
    return pairs.select(
        "record_id", "notification_record_id", step.alias("step_no"), "status",
        F.col("_n_psp").alias("psp_reference"), "event_code", "applied_at",
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds between two times without zone, whatever the session's zone."""
    gap = end - start
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum((F.extract(F.lit(unit), gap) * n for unit, n in parts.items()), F.lit(0))


def pending_transactions_as_of(responses: DataFrame, notifications: DataFrame, as_of) -> DataFrame:
    """Ledger rows still PENDING at ``as_of`` with their age in whole hours."""
    cut = F.lit(str(as_of)).cast("timestamp_ntz")
    ledger = responses.where(F.col("created_date") <= cut)
    log = notifications.where(F.col("created_date") <= cut)
    settled = L.status_apply(ledger, log)
    age = F.floor(elapsed_seconds(F.col("created_date"), cut) / 3600)
    return settled.where(F.col("transaction_status") == "PENDING").select(
        "record_id", "tenant_id", "payment_id", "payment_transaction_id", "transaction_type", "created_date",
        age.cast("long").alias("age_hours"),
    )


def settlement_latency_quantiles(responses: DataFrame, notifications: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per tenant: p50, p90 and p99 seconds from a purchase entering the
    ledger to its first notification at or after it (same transaction)."""
    p = responses.where(F.col("transaction_type") == PURCHASE).select(
        "record_id", "tenant_id", "payment_transaction_id", "created_date"
    )
    n = notifications.select(
        F.col("tenant_id").alias("_n_tenant"), F.col("payment_transaction_id").alias("_n_txn"),
        F.col("created_date").alias("_n_created"),
    )
    first = (
        p.join(n, (F.col("tenant_id") == F.col("_n_tenant")) & (F.col("payment_transaction_id") == F.col("_n_txn"))
               & (F.col("_n_created") >= F.col("created_date")), "inner")
        .groupBy("record_id", "tenant_id", "created_date").agg(F.min("_n_created").alias("_first"))
    )
    delay = elapsed_seconds(F.col("created_date"), F.col("_first")).cast("double")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return first.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q")).select(
        "tenant_id", "purchases",
        F.col("_q")[0].cast("double").alias("p50_seconds"),
        F.col("_q")[1].cast("double").alias("p90_seconds"),
        F.col("_q")[2].cast("double").alias("p99_seconds"),
    )


def distinct_paying_accounts(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts with a purchase per tenant and month."""
    return (
        responses.where(F.col("transaction_type") == PURCHASE)
        .groupBy("tenant_id", F.trunc(F.to_date("created_date"), "month").alias("month_start"))
        .agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts"),
             F.count(F.lit(1)).alias("purchases"))
    )


def tenant_volume_daily(responses: DataFrame) -> DataFrame:
    """Rows, distinct accounts and amounts per tenant, day, type and currency."""
    return responses.groupBy(
        "tenant_id", F.to_date("created_date").alias("activity_date"), "transaction_type", "currency"
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("account_id").alias("accounts"),
        exact_sum("amount").alias("amount_total"),
    )


def chargeback_exposure(responses: DataFrame, notifications: DataFrame) -> DataFrame:
    """Ledger payments whose last notification is a chargeback."""
    last = L.last_notifications(notifications).where(F.col("last.event_code") == CHARGEBACK)
    t = F.col("transaction_type")
    purchases = responses.groupBy(*L.PAYMENT_KEY).agg(
        exact_sum(F.when(t == PURCHASE, F.col("amount"))).alias("purchase_amount"),
        F.min_by(F.col("currency"), F.when(t == PURCHASE, F.col("record_id"))).alias("currency"),
    )
    return last.join(purchases, L.PAYMENT_KEY, "inner").select(
        *L.PAYMENT_KEY,
        F.col("last.psp_reference").alias("chargeback_psp_reference"),
        F.col("last.created_date").alias("chargeback_at"),
        "purchase_amount", "currency",
    )


def _duck_flag(c: str) -> str:
    return f"CASE WHEN {c} IN (1, 49) THEN TRUE WHEN {c} IN (0, 48) THEN FALSE END"


# DuckDB statements over the stored tables that state the expected results.
SETTLEMENT_DAILY_SUMMARY_SQL = f"""
SELECT tenant_id, CAST(created_date AS DATE) AS activity_date, event_code, {_duck_flag('success')} AS success, currency,
       count(*) AS notifications, count(DISTINCT psp_reference) AS psp_references,
       CAST(sum(amount) AS DECIMAL(25, 9)) AS amount_total
FROM notifications GROUP BY ALL
"""

NOTIFICATION_RETRY_REPORT_SQL = """
SELECT psp_reference, event_code, count(*) AS copies, min(created_date) AS first_created,
       max(created_date) AS last_created,
       coalesce(bool_or(success IN (1, 49)), false) AND coalesce(bool_or(success IN (0, 48)), false) AS conflicting,
       count(DISTINCT tenant_id) AS tenants
FROM notifications WHERE psp_reference IS NOT NULL
GROUP BY psp_reference, event_code HAVING count(*) > 1
"""

ORPHAN_LEDGER_PAYMENTS_SQL = """
SELECT r.tenant_id, r.payment_id, 'LEDGER_ONLY' AS side, count(*) AS ledger_rows
FROM responses r
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.tenant_id = r.tenant_id AND p.payment_id = r.payment_id)
GROUP BY r.tenant_id, r.payment_id
UNION ALL
SELECT DISTINCT p.tenant_id, p.payment_id, 'HOST_ONLY', 0
FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM responses r WHERE r.tenant_id = p.tenant_id AND r.payment_id = p.payment_id)
"""

REFUND_EXPOSURE_SQL = """
SELECT tenant_id, payment_id,
       CAST(sum(amount) FILTER (WHERE transaction_type = 'PURCHASE') AS DECIMAL(25, 9)) AS purchase_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'REFUND'), 0) AS DECIMAL(25, 9)) AS refund_amount,
       count(*) FILTER (WHERE transaction_type = 'REFUND') AS refunds,
       count(*) FILTER (WHERE transaction_type = 'VOID') AS voids,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'REFUND'), 0)
         > sum(amount) FILTER (WHERE transaction_type = 'PURCHASE') AS over_refunded
FROM responses GROUP BY tenant_id, payment_id
HAVING count(*) FILTER (WHERE transaction_type = 'PURCHASE') > 0
"""

PAYMENT_STATUS_TIMELINE_SQL = """
SELECT r.record_id, n.record_id AS notification_record_id,
       CAST(row_number() OVER (PARTITION BY r.record_id ORDER BY n.created_date, n.record_id) AS INTEGER) AS step_no,
       CASE WHEN n.success IN (1, 49) THEN 'PROCESSED' ELSE 'ERROR' END AS status,
       n.psp_reference, n.event_code, n.created_date AS applied_at
FROM responses r
JOIN notifications n ON n.tenant_id = r.tenant_id AND n.payment_id = r.payment_id
 AND n.created_date >= r.created_date AND n.success IN (0, 1, 48, 49)
"""

PENDING_TRANSACTIONS_AS_OF_SQL = """
WITH r AS (SELECT * FROM responses WHERE created_date <= TIMESTAMP '2026-07-01 00:00:00'),
n AS (SELECT * FROM notifications WHERE created_date <= TIMESTAMP '2026-07-01 00:00:00' AND success IN (0, 1, 48, 49)),
last AS (
  SELECT r.record_id, CASE WHEN n.success IN (1, 49) THEN 'PROCESSED' ELSE 'ERROR' END AS status,
         row_number() OVER (PARTITION BY r.record_id ORDER BY n.created_date DESC, n.record_id DESC) AS rn
  FROM r JOIN n ON n.tenant_id = r.tenant_id AND n.payment_id = r.payment_id AND n.created_date >= r.created_date
)
SELECT r.record_id, r.tenant_id, r.payment_id, r.payment_transaction_id, r.transaction_type, r.created_date,
       CAST(floor(epoch_us(TIMESTAMP '2026-07-01 00:00:00' - r.created_date) / 3600000000) AS BIGINT) AS age_hours
FROM r LEFT JOIN last l ON l.record_id = r.record_id AND l.rn = 1
WHERE coalesce(l.status, r.transaction_status) = 'PENDING'
"""

TENANT_VOLUME_DAILY_SQL = """
SELECT tenant_id, CAST(created_date AS DATE) AS activity_date, transaction_type, currency,
       count(*) AS transactions, count(DISTINCT account_id) AS accounts,
       CAST(sum(amount) AS DECIMAL(25, 9)) AS amount_total
FROM responses GROUP BY ALL
"""

CHARGEBACK_EXPOSURE_SQL = """
WITH last AS (
  SELECT * FROM (
    SELECT n.*, row_number() OVER (PARTITION BY tenant_id, payment_id ORDER BY created_date DESC, record_id DESC) AS rn
    FROM notifications n WHERE success IN (0, 1, 48, 49) AND tenant_id IS NOT NULL AND payment_id IS NOT NULL)
  WHERE rn = 1 AND event_code = 'CHARGEBACK'
), p AS (
  SELECT tenant_id, payment_id,
         CAST(sum(amount) FILTER (WHERE transaction_type = 'PURCHASE') AS DECIMAL(25, 9)) AS purchase_amount,
         arg_min(currency, record_id) FILTER (WHERE transaction_type = 'PURCHASE') AS currency
  FROM responses GROUP BY tenant_id, payment_id
)
SELECT p.tenant_id, p.payment_id, l.psp_reference AS chargeback_psp_reference, l.created_date AS chargeback_at,
       p.purchase_amount, p.currency
FROM p JOIN last l ON l.tenant_id = p.tenant_id AND l.payment_id = p.payment_id
"""


def ledger_status_drift(responses: DataFrame, notifications: DataFrame) -> DataFrame:
    """Ledger rows whose stored status or gateway reference differs from what
    the notification log implies (the settled values).

    Rows with no applicable notification keep their stored values and never
    drift.  Comparison is exact and null-safe.
    """
    joined = L.with_settled(responses, notifications).select(
        "record_id", "tenant_id", "payment_id", "payment_transaction_id", "transaction_type",
        F.col("transaction_status").alias("stored_status"), F.col("psp_reference").alias("stored_psp_reference"),
        "settled_status", "settled_psp_reference",
    )
    differs = ~F.col("stored_status").eqNullSafe(F.col("settled_status")) | ~F.col("stored_psp_reference").eqNullSafe(
        F.col("settled_psp_reference"))
    return joined.where(differs)


def token_drift(methods: DataFrame, notifications: DataFrame, payments: DataFrame) -> DataFrame:
    """Stored methods whose token differs from the token the log reports.

    The reported token is the winning one of token capture: the last carrying
    notification of the method's payments by (created_date, record_id).
    """
    from payledger.operators.methods import winning_tokens

    won = winning_tokens(notifications, payments)
    joined = methods.select(
        "record_id", "tenant_id", "payment_method_id", "is_deleted",
        F.col("recurring_detail_reference").alias("stored_token"),
    ).join(won, ["tenant_id", "payment_method_id"], "inner")
    return joined.where(~F.col("stored_token").eqNullSafe(F.col("recurring_detail_reference"))).select(
        "record_id", "tenant_id", "payment_method_id", "is_deleted", "stored_token",
        F.col("recurring_detail_reference").alias("reported_token"),
        F.col("last_created_date").alias("reported_at"),
    )


LEDGER_STATUS_DRIFT_SQL = "WITH " + L.APPLICABLE_CTE + """,
settled AS (
  SELECT r.*, CASE WHEN a.ledger_record_id IS NULL THEN r.transaction_status ELSE a.n_status END AS settled_status,
         CASE WHEN a.ledger_record_id IS NULL THEN r.psp_reference ELSE a.n_psp END AS settled_psp_reference
  FROM responses r LEFT JOIN applicable a ON a.ledger_record_id = r.record_id AND a.rn = 1
)
SELECT record_id, tenant_id, payment_id, payment_transaction_id, transaction_type,
       transaction_status AS stored_status, psp_reference AS stored_psp_reference, settled_status,
       settled_psp_reference
FROM settled
WHERE transaction_status IS DISTINCT FROM settled_status OR psp_reference IS DISTINCT FROM settled_psp_reference
"""

TOKEN_DRIFT_SQL = """
WITH carried AS (
  SELECT n.tenant_id, p.payment_method_id, n.created_date, n.record_id,
         CASE WHEN CASE WHEN json_valid(n.additional_data) THEN json_type(n.additional_data) = 'OBJECT' ELSE false END
              THEN json_extract_string(n.additional_data, '$."recurring.recurringDetailReference"') END AS token
  FROM notifications n JOIN payments p ON p.tenant_id = n.tenant_id AND p.payment_id = n.payment_id
), won AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, payment_method_id
                                              ORDER BY created_date DESC, record_id DESC) AS rn
                 FROM carried WHERE token IS NOT NULL AND token <> '') WHERE rn = 1
)
SELECT m.record_id, m.tenant_id, m.payment_method_id,
       CASE WHEN m.is_deleted IN (1, 49) THEN TRUE WHEN m.is_deleted IN (0, 48) THEN FALSE END AS is_deleted,
       m.recurring_detail_reference AS stored_token, w.token AS reported_token, w.created_date AS reported_at
FROM payment_methods m JOIN won w ON w.tenant_id = m.tenant_id AND w.payment_method_id = m.payment_method_id
WHERE m.recurring_detail_reference IS DISTINCT FROM w.token
"""


NULL_KEY, NO_LEDGER_PAYMENT, BEFORE_LEDGER_ROWS = "NULL_KEY", "NO_LEDGER_PAYMENT", "BEFORE_LEDGER_ROWS"


def unapplied_notifications(responses: DataFrame, notifications: DataFrame) -> DataFrame:
    """Settling log rows (success 0, 1, 48 or 49) that apply to no ledger row.

    ``cause`` is NULL_KEY (tenant or payment missing), NO_LEDGER_PAYMENT (the
    payment has no ledger row) or BEFORE_LEDGER_ROWS (it arrived before every
    ledger row of its payment).  The ledger is reduced to each payment's
    earliest row time before the join.
    """
    first_row = responses.groupBy(*L.PAYMENT_KEY).agg(F.min("created_date").alias("_first_row"))
    settling = notifications.where(is_settling("success"))
    joined = settling.join(first_row, L.PAYMENT_KEY, "left")
    cause = (
        F.when(F.col("tenant_id").isNull() | F.col("payment_id").isNull(), F.lit(NULL_KEY))
        .when(F.col("_first_row").isNull(), F.lit(NO_LEDGER_PAYMENT))
        .when(F.col("created_date") < F.col("_first_row"), F.lit(BEFORE_LEDGER_ROWS))
    )
    return joined.select(
        "record_id", "tenant_id", "payment_id", "psp_reference", "event_code", "created_date", cause.alias("cause"),
    ).where(F.col("cause").isNotNull())


UNAPPLIED_NOTIFICATIONS_SQL = """
WITH first_row AS (SELECT tenant_id, payment_id, min(created_date) AS first_row FROM responses GROUP BY ALL),
classified AS (
  SELECT n.record_id, n.tenant_id, n.payment_id, n.psp_reference, n.event_code, n.created_date,
         CASE WHEN n.tenant_id IS NULL OR n.payment_id IS NULL THEN 'NULL_KEY'
              WHEN f.first_row IS NULL THEN 'NO_LEDGER_PAYMENT'
              WHEN n.created_date < f.first_row THEN 'BEFORE_LEDGER_ROWS' END AS cause
  FROM notifications n
  LEFT JOIN first_row f ON f.tenant_id = n.tenant_id AND f.payment_id = n.payment_id
  WHERE n.success IN (0, 1, 48, 49)
)
SELECT * FROM classified WHERE cause IS NOT NULL
"""
