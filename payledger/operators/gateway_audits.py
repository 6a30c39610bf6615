"""Audits of the ledger against what the gateway sent: keys, pending rows, missing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.operators.commands import CHECKOUT_PROCESSING_SQL, SCREENING_CTE
from payledger.operators.ledger import SETTLED_LEDGER_SQL
from payledger.operators.requests import CHARGE, REFUND_REPLY, REVERSAL, distinct_replies
from payledger.operators.tenants import signing_pads
from payledger.operators.webhooks import NOTIFICATION_MATCH_SQL, NOTIFICATION_VERIFY_SQL, WEBHOOK_ITEMS_SQL, WEBHOOK_SETTLEMENT_SQL, signature_passes

NOT_APPLIED, NO_REPLY, NO_WEBHOOK = "NOT_APPLIED", "NO_REPLY", "NO_WEBHOOK"


def signature_audit(matched: DataFrame, settings: DataFrame) -> DataFrame:
    """Tenants and days with items that only the default key explains.

    ``matched`` are webhook items with their ledger row; items with a reason
    don't count.  Such days point to a tenant whose key changed at the gateway
    but not in the settings.  Neither keys nor signatures are returned.
    """
    own, default = signing_pads(settings)
    keyed = matched.where(F.col("reason").isNull()).join(own, "tenant_id")
    own_key = signature_passes("inner", "outer")
    default_key = signature_passes(default["inner"], default["outer"])
    return keyed.groupBy("tenant_id", F.col("received_at").cast("date").alias("activity_date")).agg(
        F.count("*").alias("items"), F.count_if(own_key).alias("own_key_items"), F.count_if(~own_key & default_key).alias("default_key_items"),
    ).where("default_key_items > 0")


def pending_causes(settled: DataFrame, items: DataFrame, notifications: DataFrame) -> DataFrame:
    """Why each pending row of the ``settled`` ledger is still pending.

    ``items`` are all verified webhook items.  They and the log are reduced to
    one row per transaction that they name before they meet the ledger.
    """
    refused = F.col("reason").isNotNull()
    named = items.where(F.col("merchant_reference").isNotNull()).groupBy(F.col("merchant_reference").alias("payment_transaction_id")).agg(
        F.bool_or(~refused).alias("accepted"), F.count("reason").alias("refused_items"), F.max(F.when(refused, F.col("received_at"))).alias("last_refused_at"),
        F.max(F.struct("received_at", "seq", "item_index", "reason")).alias("last"))
    logged = notifications.where(F.col("payment_transaction_id").isNotNull()).select("payment_transaction_id", F.lit(True).alias("logged")).distinct()
    pending = settled.where(F.col("transaction_status") == "PENDING")
    cause = (
        F.when(F.col("accepted") | F.col("logged"), F.lit(NOT_APPLIED)).when(F.col("last").isNotNull(), F.col("last.reason"))
        .when(F.col("session_id").isNull(), F.lit(NO_REPLY)).otherwise(F.lit(NO_WEBHOOK))
    )
    return pending.join(named, "payment_transaction_id", "left").join(logged, "payment_transaction_id", "left").select(
        "record_id", "tenant_id", "payment_id", "payment_transaction_id", "transaction_type", "created_date",
        cause.alias("cause"), F.coalesce("refused_items", F.lit(0)).alias("refused_items"), "last_refused_at")


def unrecorded_transactions(ledger_ids: DataFrame, replies: DataFrame, items: DataFrame) -> DataFrame:
    """Transactions that the gateway confirms but no ledger row names.

    ``ledger_ids`` has the ``payment_transaction_id`` of every ledger row.  A
    reply confirms a charge, refund or reversal by its gateway reference, a
    webhook item by its success; a checkout session moves no money.
    """
    moved = distinct_replies(replies).where(F.col("kind").isin(CHARGE, REFUND_REPLY, REVERSAL) & F.col("psp_reference").isNotNull())
    told = items.where(F.col("success") & F.col("merchant_reference").isNotNull())
    evidence = moved.select("payment_transaction_id", "tenant_id", "psp_reference", F.lit(True).alias("reply")).unionByName(
        told.select(F.col("merchant_reference").alias("payment_transaction_id"), F.lit(None).cast("string").alias("tenant_id"), "psp_reference", F.lit(False).alias("reply")))
    return evidence.where(F.col("payment_transaction_id").isNotNull()).join(ledger_ids, "payment_transaction_id", "left_anti").groupBy("payment_transaction_id").agg(
        F.sort_array(F.collect_set("tenant_id")).alias("tenant_ids"), F.sort_array(F.collect_set("psp_reference")).alias("psp_references"),
        F.count_if("reply").alias("replies"), F.count_if(~F.col("reply")).alias("items"))


_FEED = "feed AS (SELECT seq, received_at, body FROM webhooks UNION ALL SELECT seq, received_at, body FROM webhook_archive)"


def _key_sql(key: str, passes: str) -> str:
    """Items of the feed that pass ``key``, found by making it every tenant's key."""
    settings = f"SELECT t.tenant_id, t.has_api_key, {key} AS hmac_key, t.merchant_account, t.return_url, t.capture_delay_hours, t.environment, t.region FROM keys t"
    verify = NOTIFICATION_VERIFY_SQL.replace("FROM webhooks", "FROM feed").replace("FROM tenant_settings", f"FROM ({settings})")
    return f"{passes} AS (SELECT seq, item_index FROM ({verify}) WHERE coalesce(reason, '') IN ('', 'UNKNOWN_PAYMENT'))"


SIGNATURE_AUDIT_SQL = f"""
WITH {_FEED}, keys AS (SELECT DISTINCT * FROM tenant_settings),
{_key_sql("t.hmac_key", "own")}, {_key_sql("(SELECT hmac_key FROM keys WHERE tenant_id IS NULL)", "fallback")},
matched AS ({NOTIFICATION_MATCH_SQL.replace("FROM webhooks", "FROM feed")})
SELECT m.tenant_id, CAST(f.received_at AS DATE) AS activity_date, count(*) AS items, count(o.seq) AS own_key_items,
       count(*) FILTER (WHERE o.seq IS NULL AND d.seq IS NOT NULL) AS default_key_items
FROM matched m JOIN feed f USING (seq) LEFT JOIN own o USING (seq, item_index) LEFT JOIN fallback d USING (seq, item_index)
WHERE m.reason IS NULL AND m.tenant_id IN (SELECT tenant_id FROM keys WHERE tenant_id IS NOT NULL)
GROUP BY ALL HAVING default_key_items > 0
"""

# The log that the webhook settlement leaves, in the stored layout.
ALL_LOG_SQL = f"SELECT * FROM notifications UNION ALL BY NAME SELECT * REPLACE (CAST(success AS SMALLINT) AS success) FROM ({WEBHOOK_SETTLEMENT_SQL})"

PENDING_CAUSES_SQL = f"""
WITH {_FEED}, all_log AS ({ALL_LOG_SQL}),
items AS (
  SELECT i.seq, i.item_index, i.received_at, i.merchant_reference, v.reason
  FROM ({WEBHOOK_ITEMS_SQL.replace("FROM webhooks", "FROM feed")}) i
  JOIN ({NOTIFICATION_VERIFY_SQL.replace("FROM webhooks", "FROM feed")}) v ON v.seq = i.seq AND v.item_index = i.item_index
),
named AS (
  SELECT merchant_reference, bool_or(reason IS NULL) AS accepted, count(reason) AS refused_items, max(received_at) FILTER (WHERE reason IS NOT NULL) AS last_refused_at,
         last(reason ORDER BY received_at, seq, item_index) AS last_reason
  FROM items GROUP BY merchant_reference
)
SELECT r.record_id, r.tenant_id, r.payment_id, r.payment_transaction_id, r.transaction_type, r.created_date,
       CASE WHEN n.accepted OR r.payment_transaction_id IN (SELECT payment_transaction_id FROM notifications WHERE payment_transaction_id IS NOT NULL) THEN 'NOT_APPLIED'
            WHEN n.merchant_reference IS NOT NULL THEN n.last_reason WHEN r.session_id IS NULL THEN 'NO_REPLY' ELSE 'NO_WEBHOOK' END AS cause,
       coalesce(n.refused_items, 0) AS refused_items, n.last_refused_at
FROM ({SETTLED_LEDGER_SQL.replace("JOIN notifications n", "JOIN all_log n")}) r LEFT JOIN named n ON n.merchant_reference = r.payment_transaction_id
WHERE r.transaction_status = 'PENDING'
"""

UNRECORDED_TRANSACTIONS_SQL = SCREENING_CTE + f""",
ledger AS (
  SELECT payment_transaction_id FROM responses UNION ALL SELECT payment_transaction_id FROM verdicts WHERE reason IS NULL
  UNION ALL SELECT payment_transaction_id FROM ({CHECKOUT_PROCESSING_SQL})
),
evidence AS (
  SELECT payment_transaction_id AS id, tenant_id, psp_reference, 1 AS reply FROM (SELECT DISTINCT * FROM gateway_replies)
  WHERE kind IN ('CHARGE', 'REFUND', 'REVERSAL') AND psp_reference IS NOT NULL
  UNION ALL SELECT merchant_reference, NULL, psp_reference, 0 FROM ({WEBHOOK_ITEMS_SQL}) WHERE success AND merchant_reference IS NOT NULL
)
SELECT id AS payment_transaction_id, coalesce(list_sort(list(DISTINCT tenant_id) FILTER (WHERE tenant_id IS NOT NULL)), []) AS tenant_ids,
       coalesce(list_sort(list(DISTINCT psp_reference) FILTER (WHERE psp_reference IS NOT NULL)), []) AS psp_references,
       sum(reply) AS replies, count(*) - sum(reply) AS items
FROM evidence WHERE id NOT IN (SELECT payment_transaction_id FROM ledger) GROUP BY id
"""
