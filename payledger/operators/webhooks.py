"""Signed gateway webhooks: parse, match, verify, and build log rows.

The webhook feed is settled in four steps, each a DataFrame operator:

1. :func:`parse_items` turns raw bodies into one row per notification item
   with a fixed schema (``from_json``; no schema inference).  Bad bodies
   become ``MALFORMED`` rows instead of failing the job.
2. :func:`notification_match` finds the ledger transaction an item names,
   among ledger rows that existed when it arrived.  The ledger is first
   reduced to its two earliest rows per transaction id, so the join has one
   row per key on the ledger side and never forms row pairs.
3. :func:`notification_verify` checks the HMAC-SHA256 signature with the
   matched tenant's key (pads are computed once per tenant on the broadcast
   settings side) and looks the payment up in the host's payments.
4. :func:`log_rows` restates the accepted items as notification-log rows.

Every item keeps exactly one row through all steps; a row that got a
``reason`` keeps it.  Rows that must not match (a reason already set, or a
null key) go through the same joins under distinct stand-in keys, so they
neither pile onto one null-key partition nor force a second pass.  The ledger
and the payments are first cut down to the keys the batch names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger import schemas
from payledger.functions.columns import hmac_sha256_base64, is_json_object, lookup, signed_text
from payledger.operators.amounts import ledger_amount_from_minor, with_factor
from payledger.operators.common import join_key, null_of, restrict_to
from payledger.operators.ledger import rows_existing_at, two_earliest
from payledger.operators.tenants import resolve_settings

MALFORMED = "MALFORMED"
NOT_FIRST_ITEM = "NOT_FIRST_ITEM"
UNKNOWN_REFERENCE = "UNKNOWN_REFERENCE"
AMBIGUOUS_REFERENCE = "AMBIGUOUS_REFERENCE"
BAD_SIGNATURE = "BAD_SIGNATURE"
UNKNOWN_PAYMENT = "UNKNOWN_PAYMENT"
ACCEPTED = "ACCEPTED"

# A body with more items than this is refused whole when every item is
# processed, so that ``seq * ITEMS_PER_BODY + item_index`` stays unique.
ITEMS_PER_BODY = 1000

# Additional-data key that carries the recurring token of a payment method.
TOKEN_KEY = "recurring.recurringDetailReference"
SIGNATURE_KEY = "hmacSignature"

_S = T.StringType()
# Every scalar is read as text: numbers come back as their JSON text and
# objects declared as text come back as compact JSON, so one odd value never
# invalidates the whole body.
ITEM_SCHEMA = T.StructType([
    T.StructField("pspReference", _S),
    T.StructField("originalReference", _S),
    T.StructField("merchantAccountCode", _S),
    T.StructField("merchantReference", _S),
    T.StructField("amount", T.StructType([T.StructField("value", _S), T.StructField("currency", _S)])),
    T.StructField("eventCode", _S),
    T.StructField("success", _S),
    T.StructField("reason", _S),
    T.StructField("additionalData", _S),
])
ELEMENT_SCHEMA = T.StructType([T.StructField("NotificationRequestItem", ITEM_SCHEMA)])
BODY_SCHEMA = T.StructType([T.StructField("notificationItems", T.ArrayType(ELEMENT_SCHEMA))])
# Fallback shape: elements kept as raw JSON text and parsed one by one.
RAW_BODY_SCHEMA = T.StructType([T.StructField("notificationItems", T.ArrayType(_S))])

ITEM_COLUMNS = [
    "seq", "item_index", "received_at", "psp_reference", "original_reference", "merchant_account_code",
    "merchant_reference", "amount_value", "amount_currency", "event_code", "success", "gateway_reason",
    "hmac_signature", "recurring_detail_reference", "reason",
]
# Columns that the signature covers, in signing order.
SIGNED_FIELDS = [
    "psp_reference", "original_reference", "merchant_account_code", "merchant_reference",
    "amount_value", "amount_currency", "event_code", "success_text",
]
MATCH_COLUMNS = ["tenant_id", "account_id", "payment_id", "payment_transaction_id", "ledger_record_id"]


def success_flag(text: Column) -> Column:
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def parse_items(webhooks: DataFrame, items: str = "first") -> DataFrame:
    """One row per notification item of each body (``ITEM_COLUMNS`` plus
    ``additional_data``, the item's additional data as JSON text).

    A body that is not a JSON object with a non-empty ``notificationItems``
    array gives one ``MALFORMED`` row with a null ``item_index``.  With
    ``items="first"`` items after the first are ``NOT_FIRST_ITEM``; with
    ``items="all"`` every item is processed and a body of more than
    ``ITEMS_PER_BODY`` items is ``MALFORMED`` whole.  An element without a
    ``NotificationRequestItem`` object is ``MALFORMED``.
    """
    # One parse of the whole body serves well-formed traffic.  A body that is a
    # JSON object but fails that parse (an element that is not an object) is
    # parsed again element by element, so only the bad element is MALFORMED;
    # ``coalesce`` evaluates the second parse only for those bodies.
    fast = F.from_json("body", BODY_SCHEMA)["notificationItems"]
    slow = F.transform(F.from_json("body", RAW_BODY_SCHEMA)["notificationItems"],
                       lambda e: F.from_json(e, ELEMENT_SCHEMA))
    arr = F.when(is_json_object("body"), F.coalesce(fast, slow))
    n = F.coalesce(F.size(arr), F.lit(0))
    ok = n > 0
    if items == "all":
        ok = ok & (n <= ITEMS_PER_BODY)
    bodies = webhooks.select("seq", "received_at", F.when(ok, arr).alias("_items"))
    exploded = bodies.select("seq", "received_at", F.posexplode_outer("_items").alias("_pos", "_el"))
    it = F.col("_el.NotificationRequestItem")
    bag = F.from_json(it["additionalData"], schemas.PROPS)
    reason = (
        F.when(F.col("_pos").isNull() | it.isNull(), F.lit(MALFORMED))
        .when(F.col("_pos") > 0, F.lit(NOT_FIRST_ITEM) if items == "first" else F.lit(None).cast("string"))
    )
    return exploded.select(
        "seq",
        F.col("_pos").cast("int").alias("item_index"),
        "received_at",
        it["pspReference"].alias("psp_reference"),
        it["originalReference"].alias("original_reference"),
        it["merchantAccountCode"].alias("merchant_account_code"),
        it["merchantReference"].alias("merchant_reference"),
        it["amount"]["value"].try_cast("long").alias("amount_value"),
        it["amount"]["currency"].alias("amount_currency"),
        it["eventCode"].alias("event_code"),
        success_flag(it["success"]).alias("success"),
        it["reason"].alias("gateway_reason"),
        lookup(bag, SIGNATURE_KEY).alias("hmac_signature"),
        lookup(bag, TOKEN_KEY).alias("recurring_detail_reference"),
        reason.alias("reason"),
        it["additionalData"].alias("additional_data"),
    )


def webhook_items(webhooks: DataFrame, items: str = "first") -> DataFrame:
    """The public item table: ``ITEM_COLUMNS``."""
    return parse_items(webhooks, items).select(*ITEM_COLUMNS)


def ledger_transactions(responses: DataFrame) -> DataFrame:
    """Per ledger transaction id: its earliest row and second-earliest time."""
    return two_earliest(
        responses.select("payment_transaction_id", "created_date", "record_id", "tenant_id", "account_id", "payment_id"),
        ["payment_transaction_id"],
        ["tenant_id", "account_id", "payment_id"],
    )


def notification_match(items: DataFrame, responses: DataFrame, at_arrival: bool = True) -> DataFrame:
    """Attach the single ledger row each item names (``MATCH_COLUMNS``).

    Candidates are ledger rows whose ``payment_transaction_id`` equals the
    item's ``merchant_reference`` and, with ``at_arrival``, were created at or
    before ``received_at``.  None (or a null reference) is
    ``UNKNOWN_REFERENCE``; several are ``AMBIGUOUS_REFERENCE``.  Rows that
    already carry a reason keep it and get null match columns.  All input
    columns are kept.
    """
    open_ = F.col("reason").isNull()
    keyed = items.withColumn("_key", join_key("merchant_reference", open_, "seq", "item_index"))
    # Only the ledger rows of transactions this batch names are summarised.
    named = restrict_to(responses, items.where(open_), [("payment_transaction_id", "merchant_reference")])
    summary = ledger_transactions(named).withColumnRenamed("payment_transaction_id", "_txn")
    joined = keyed.join(summary, F.col("_key") == F.col("_txn"), "left")
    if at_arrival:
        none, one = rows_existing_at("first", "second_created", F.col("received_at"))
    else:
        none = F.col("first").isNull()
        one = ~none & F.col("second_created").isNull()
    one = open_ & one
    return joined.select(
        *[c for c in items.columns if c != "reason"],
        F.when(one, F.col("first.tenant_id")).alias("tenant_id"),
        F.when(one, F.col("first.account_id")).alias("account_id"),
        F.when(one, F.col("first.payment_id")).alias("payment_id"),
        F.when(one, F.col("_txn")).alias("payment_transaction_id"),
        F.when(one, F.col("first.record_id")).alias("ledger_record_id"),
        F.when(~open_, F.col("reason")).when(none, F.lit(UNKNOWN_REFERENCE)).when(~one, F.lit(AMBIGUOUS_REFERENCE))
        .alias("reason"),
    )


def signature_passes(inner_pad, outer_pad) -> Column:
    """Whether an item carries the signature that a key, given by its pads, makes."""
    text = signed_text(*[
        F.when(F.col("success"), F.lit("true")).when(~F.col("success"), F.lit("false")) if f == "success_text" else f
        for f in SIGNED_FIELDS
    ])
    return F.coalesce(F.col("hmac_signature") == hmac_sha256_base64(inner_pad, outer_pad, text), F.lit(False))


def notification_verify(matched: DataFrame, settings: DataFrame, payments: DataFrame) -> DataFrame:
    """Check signatures and payments of matched items; adds ``payment_method_id``.

    The key is the matched tenant's (or the default row's) hex key; the item
    passes when its ``hmac_signature`` equals Base64 HMAC-SHA256 over the
    signed fields joined by ':'.  Then (tenant, payment) must be a known
    payment.  Key material is dropped before returning.
    """
    keyed = resolve_settings(matched, settings, prefix="_k_", with_pads=True)
    good = signature_passes("_k_hmac_inner", "_k_hmac_outer")
    signed = keyed.withColumn("reason", F.coalesce(F.col("reason"), F.when(~good, F.lit(BAD_SIGNATURE)))).drop(
        *[c for c in keyed.columns if c.startswith("_k_")]
    )
    open_ = F.col("reason").isNull()
    # Payments are cut down to the matched items, so that signatures are computed once.
    wanted = restrict_to(payments, matched.where(F.col("reason").isNull()), [("tenant_id", "tenant_id"), ("payment_id", "payment_id")])
    pay = wanted.select(F.col("tenant_id").alias("_p_tenant"), F.col("payment_id").alias("_p_payment"),
                          F.col("payment_method_id").alias("_p_method"), F.lit(True).alias("_p_found"))
    probe = signed.withColumn("_key", join_key("payment_id", open_, "seq", "item_index"))
    looked = probe.join(pay, (F.col("tenant_id") == F.col("_p_tenant")) & (F.col("_key") == F.col("_p_payment")), "left")
    return looked.withColumn(
        "reason", F.when(open_ & F.col("_p_found").isNull(), F.lit(UNKNOWN_PAYMENT)).otherwise(F.col("reason"))
    ).withColumn("payment_method_id", F.col("_p_method")).drop("_key", "_p_tenant", "_p_payment", "_p_method", "_p_found")


def verified_items(webhooks: DataFrame, responses: DataFrame, settings: DataFrame, payments: DataFrame,
                   items: str = "first", write=None) -> DataFrame:
    """Parse, match and verify: every item with its final reason.

    Each step reads the one before twice, for its keys and for its rows.  With
    ``write(rows, name)``, which stores rows and reads them back, every body is
    parsed once and the ledger is read once.
    """
    write = write or (lambda rows, name: rows)
    matched = notification_match(write(parse_items(webhooks, items), "parsed"), responses)
    return notification_verify(write(matched, "matched"), settings, payments)


def outcome(reason: Column) -> Column:
    return F.coalesce(reason, F.lit(ACCEPTED))


def log_rows(accepted: DataFrame, currencies: DataFrame, record_id: Column | None = None) -> DataFrame:
    """Notification-log rows of accepted items, in the log's column layout.

    ``record_id`` defaults to ``seq``; ``created_date`` is the arrival time;
    the amount is restated from minor units by currency.
    """
    df = with_factor(accepted, currencies, currency_col="amount_currency", name="_factor")
    rid = F.col("seq") if record_id is None else record_id
    cols = {
        "record_id": rid.cast("long"),
        "account_id": F.col("account_id"),
        "payment_id": F.col("payment_id"),
        "payment_transaction_id": F.col("payment_transaction_id"),
        "transaction_type": null_of("string"),
        "amount": ledger_amount_from_minor("amount_value", "_factor"),
        "currency": F.col("amount_currency"),
        "event_code": F.col("event_code"),
        "event_date": null_of("timestamp_ntz"),
        "merchant_account_code": F.col("merchant_account_code"),
        "merchant_reference": F.col("merchant_reference"),
        "operations": null_of("string"),
        "original_reference": F.col("original_reference"),
        "payment_method": null_of("string"),
        "psp_reference": F.col("psp_reference"),
        "reason": F.col("gateway_reason"),
        "success": F.col("success"),
        "additional_data": F.col("additional_data"),
        "created_date": F.col("received_at"),
        "tenant_id": F.col("tenant_id"),
    }
    return df.select([cols[c].alias(c) for c in schemas.NOTIFICATION_COLUMNS])


def all_items_record_id() -> Column:
    return F.col("seq") * F.lit(ITEMS_PER_BODY) + F.col("item_index")


def reject_rows(verified: DataFrame) -> DataFrame:
    """Rejected items: seq, item_index, reason."""
    return verified.where(F.col("reason").isNotNull()).select("seq", "item_index", "reason")


def reject_summary(verified: DataFrame) -> DataFrame:
    """Items and distinct webhooks per matched tenant, arrival day and outcome."""
    return verified.groupBy(
        "tenant_id", F.to_date("received_at").alias("activity_date"), outcome(F.col("reason")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("items"), F.count_distinct("seq").alias("webhooks"))


def replay_unmatched(items: DataFrame, responses: DataFrame, settings: DataFrame, payments: DataFrame) -> DataFrame:
    """Items rejected as ``UNKNOWN_REFERENCE`` on arrival, matched again
    against the whole ledger (no arrival-time condition) and verified."""
    first = notification_match(items, responses)
    candidates = first.where(F.col("reason") == UNKNOWN_REFERENCE).drop(*MATCH_COLUMNS).withColumn(
        "reason", null_of("string")
    )
    return notification_verify(notification_match(candidates, responses, at_arrival=False), settings, payments)


def redelivered(items: DataFrame, notifications: DataFrame) -> DataFrame:
    """Items that repeat a logged notification or an earlier item.

    The repeat key is (psp_reference, event_code, success), compared null-safe
    except that a null psp_reference never repeats.  ``first_seen`` is the
    smallest matching log record_id, else the smallest earlier matching seq.
    """
    key = ["psp_reference", "event_code", "success"]
    fresh = items.where(F.col("reason").isNull() & F.col("psp_reference").isNotNull()).select("seq", *key)
    feed_first = fresh.groupBy(*key).agg(F.min("seq").alias("_first_seq"))
    logged = (
        notifications.where(F.col("psp_reference").isNotNull())
        .select("psp_reference", "event_code", "success", "record_id")
        .groupBy(*key).agg(F.min("record_id").alias("_first_log"))
    )

    def on(a, b):
        return (
            (a["psp_reference"] == b["psp_reference"])
            & a["event_code"].eqNullSafe(b["event_code"])
            & a["success"].eqNullSafe(b["success"])
        )
    f, ff, lg = fresh.alias("f"), feed_first.alias("ff"), logged.alias("lg")
    joined = f.join(ff, on(f, ff), "left")
    joined = joined.join(lg, on(f, lg), "left")
    in_log = F.col("lg._first_log").isNotNull()
    earlier = F.col("ff._first_seq") < F.col("f.seq")
    return joined.where(in_log | earlier).select(
        F.col("f.seq").alias("seq"),
        F.col("f.psp_reference").alias("psp_reference"),
        F.col("f.event_code").alias("event_code"),
        F.when(in_log, F.col("lg._first_log")).otherwise(F.col("ff._first_seq")).alias("first_seen"),
        in_log.alias("in_log"),
    )


# DuckDB statements over the stored tables (registered as views under their
# table names) that state the expected item, match and amount results.
def _item_rows_sql(items: str = "first") -> str:
    """Items with ``additional_data`` (the additionalData object as JSON text)."""
    size_ok = "" if items == "first" else f" AND json_array_length(json_extract(body, '$.notificationItems')) <= {ITEMS_PER_BODY}"
    later = "'NOT_FIRST_ITEM'" if items == "first" else "NULL"
    return f"""
WITH bodies AS (
  SELECT seq, received_at,
         CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
              THEN CASE WHEN json_type(json_extract(body, '$.notificationItems')) = 'ARRAY'
                             AND json_array_length(json_extract(body, '$.notificationItems')) > 0{size_ok}
                        THEN json_extract(body, '$.notificationItems[*]') END END AS items
  FROM webhooks
), elements AS (
  SELECT seq, received_at, NULL::INTEGER AS item_index, NULL::JSON AS nri FROM bodies WHERE items IS NULL
  UNION ALL
  SELECT seq, received_at, item_index, json_extract(el, '$.NotificationRequestItem') AS nri
  FROM (SELECT seq, received_at, unnest(items) AS el, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_index
        FROM bodies WHERE items IS NOT NULL)
), fields AS (
  SELECT seq, item_index, received_at,
         CASE WHEN json_type(nri) = 'OBJECT' THEN nri END AS nri
  FROM elements
)
SELECT seq, item_index, received_at,
       json_extract_string(nri, '$.pspReference') AS psp_reference,
       json_extract_string(nri, '$.originalReference') AS original_reference,
       json_extract_string(nri, '$.merchantAccountCode') AS merchant_account_code,
       json_extract_string(nri, '$.merchantReference') AS merchant_reference,
       TRY_CAST(json_extract_string(nri, '$.amount.value') AS BIGINT) AS amount_value,
       json_extract_string(nri, '$.amount.currency') AS amount_currency,
       json_extract_string(nri, '$.eventCode') AS event_code,
       CASE json_extract_string(nri, '$.success') WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS success,
       json_extract_string(nri, '$.reason') AS gateway_reason,
       json_extract_string(nri, '$.additionalData.hmacSignature') AS hmac_signature,
       json_extract_string(nri, '$.additionalData."recurring.recurringDetailReference"') AS recurring_detail_reference,
       CASE WHEN item_index IS NULL OR nri IS NULL THEN 'MALFORMED' WHEN item_index > 0 THEN {later} END AS reason,
       json_extract(nri, '$.additionalData')::VARCHAR AS additional_data
FROM fields
"""


def _matched_sql(items_sql: str, at_arrival: bool = True) -> str:
    """Items with the single ledger row they name (or a reason)."""
    time_cond = " AND r.created_date <= i.received_at" if at_arrival else ""
    return f"""
WITH items AS ({items_sql}),
cand AS (
  SELECT i.seq, i.item_index, count(r.record_id) AS n, any_value(r.tenant_id) AS m_tenant,
         any_value(r.account_id) AS m_account, any_value(r.payment_id) AS m_payment,
         any_value(r.payment_transaction_id) AS m_txn, any_value(r.record_id) AS m_record
  FROM items i
  LEFT JOIN responses r ON i.reason IS NULL AND r.payment_transaction_id = i.merchant_reference{time_cond}
  GROUP BY i.seq, i.item_index
)
SELECT i.* EXCLUDE (reason),
       CASE WHEN i.reason IS NULL AND c.n = 1 THEN c.m_tenant END AS tenant_id,
       CASE WHEN i.reason IS NULL AND c.n = 1 THEN c.m_account END AS account_id,
       CASE WHEN i.reason IS NULL AND c.n = 1 THEN c.m_payment END AS payment_id,
       CASE WHEN i.reason IS NULL AND c.n = 1 THEN c.m_txn END AS payment_transaction_id,
       CASE WHEN i.reason IS NULL AND c.n = 1 THEN c.m_record END AS ledger_record_id,
       CASE WHEN i.reason IS NOT NULL THEN i.reason WHEN c.n = 0 THEN 'UNKNOWN_REFERENCE'
            WHEN c.n > 1 THEN 'AMBIGUOUS_REFERENCE' END AS reason
FROM items i JOIN cand c ON c.seq = i.seq AND c.item_index IS NOT DISTINCT FROM i.item_index
"""


def verified_sql(matched_sql: str) -> str:
    """Matched items with the signature and payment checks applied."""
    return f"""
WITH matched AS ({matched_sql}),
s AS (SELECT DISTINCT * FROM tenant_settings),
own AS (SELECT * FROM s WHERE tenant_id IS NOT NULL),
def AS (SELECT * FROM s WHERE tenant_id IS NULL),
keyed AS (
  SELECT m.*,
         nullif(CASE WHEN o.tenant_id IS NOT NULL THEN o.hmac_key ELSE d.hmac_key END, '') AS hk,
         concat_ws(':', coalesce(m.psp_reference, ''), coalesce(m.original_reference, ''),
                   coalesce(m.merchant_account_code, ''), coalesce(m.merchant_reference, ''),
                   coalesce(CAST(m.amount_value AS VARCHAR), ''), coalesce(m.amount_currency, ''),
                   coalesce(m.event_code, ''),
                   CASE WHEN m.success THEN 'true' WHEN NOT m.success THEN 'false' ELSE '' END) AS signed_text
  FROM matched m LEFT JOIN own o ON o.tenant_id = m.tenant_id LEFT JOIN def d ON TRUE
),
raw AS (
  SELECT *, CASE WHEN regexp_full_match(hk, '([0-9a-fA-F][0-9a-fA-F])+') THEN from_hex(hk) END AS k_raw FROM keyed
),
padded AS (
  SELECT *, CASE WHEN octet_length(k_raw) > 64 THEN from_hex(sha256(k_raw)) ELSE k_raw END AS k0 FROM raw
),
signed AS (
  SELECT *,
         CASE WHEN k0 IS NOT NULL THEN to_base64(from_hex(sha256(
           xor((k0 || from_hex(repeat('00', 64 - octet_length(k0))))::BIT, from_hex(repeat('5c', 64))::BIT)::BLOB
           || from_hex(sha256(
             xor((k0 || from_hex(repeat('00', 64 - octet_length(k0))))::BIT, from_hex(repeat('36', 64))::BIT)::BLOB
             || encode(signed_text)))))) END AS expected
  FROM padded
)
SELECT x.* EXCLUDE (hk, signed_text, k_raw, k0, expected, reason),
       p.payment_method_id,
       CASE WHEN x.reason IS NOT NULL THEN x.reason
            WHEN x.hmac_signature IS NULL OR x.expected IS NULL OR x.hmac_signature <> x.expected THEN 'BAD_SIGNATURE'
            WHEN p.payment_id IS NULL THEN 'UNKNOWN_PAYMENT' END AS reason
FROM signed x
LEFT JOIN payments p ON x.reason IS NULL AND x.hmac_signature = x.expected
                    AND p.tenant_id = x.tenant_id AND p.payment_id = x.payment_id
"""


def _log_rows_sql(verified_sql: str, record_id: str = "seq") -> str:
    return f"""
WITH v AS ({verified_sql})
SELECT CAST({record_id} AS BIGINT) AS record_id, v.account_id, v.payment_id, v.payment_transaction_id,
       NULL::VARCHAR AS transaction_type,
       CASE WHEN abs(CAST(v.amount_value AS DECIMAL(38, 9)) / x.minor_factor) < 1000000
            THEN CAST(CAST(v.amount_value AS DECIMAL(38, 9)) / x.minor_factor AS DECIMAL(15, 9)) END AS amount,
       v.amount_currency AS currency, v.event_code, NULL::TIMESTAMP AS event_date, v.merchant_account_code,
       v.merchant_reference, NULL::VARCHAR AS operations, v.original_reference, NULL::VARCHAR AS payment_method,
       v.psp_reference, v.gateway_reason AS reason, v.success, v.additional_data, v.received_at AS created_date,
       v.tenant_id
FROM v LEFT JOIN currencies x ON x.currency = v.amount_currency
WHERE v.reason IS NULL
"""


_FIRST_ITEMS = _item_rows_sql("first")
MATCHED_FIRST_SQL = _matched_sql(_FIRST_ITEMS)
_VERIFIED_FIRST = verified_sql(MATCHED_FIRST_SQL)

WEBHOOK_ITEMS_SQL = f"""
SELECT seq, item_index, received_at, psp_reference, original_reference, merchant_account_code, merchant_reference,
       amount_value, amount_currency, event_code, success, gateway_reason, hmac_signature, recurring_detail_reference,
       reason
FROM ({_FIRST_ITEMS})
"""

NOTIFICATION_VERIFY_SQL = f"""
SELECT seq, item_index, tenant_id, payment_id, payment_method_id, reason FROM ({_VERIFIED_FIRST})
"""

WEBHOOK_SETTLEMENT_SQL = _log_rows_sql(_VERIFIED_FIRST)

WEBHOOK_SETTLEMENT_ALL_ITEMS_SQL = _log_rows_sql(
    verified_sql(_matched_sql(_item_rows_sql("all"))), f"seq * {ITEMS_PER_BODY} + item_index"
)

WEBHOOK_REJECT_SUMMARY_SQL = f"""
SELECT tenant_id, CAST(received_at AS DATE) AS activity_date, coalesce(reason, 'ACCEPTED') AS outcome,
       count(*) AS items, count(DISTINCT seq) AS webhooks
FROM ({_VERIFIED_FIRST}) GROUP BY ALL
"""

STREAM_REJECT_COUNTS_SQL = f"""
SELECT tenant_id, coalesce(reason, 'ACCEPTED') AS outcome, count(*) AS items
FROM ({_VERIFIED_FIRST}) GROUP BY ALL
"""

WEBHOOK_REJECT_REPLAY_SQL = _log_rows_sql(verified_sql(_matched_sql(f"""
SELECT * EXCLUDE (tenant_id, account_id, payment_id, payment_transaction_id, ledger_record_id, reason),
       NULL::VARCHAR AS reason
FROM ({_matched_sql(_FIRST_ITEMS)}) WHERE reason = 'UNKNOWN_REFERENCE'
""", at_arrival=False)))

REDELIVERED_WEBHOOKS_SQL = f"""
WITH items AS (SELECT * FROM ({_FIRST_ITEMS}) WHERE reason IS NULL AND psp_reference IS NOT NULL),
logged AS (
  SELECT psp_reference, event_code, CASE WHEN success IN (1, 49) THEN TRUE WHEN success IN (0, 48) THEN FALSE END
         AS success, min(record_id) AS first_log
  FROM notifications WHERE psp_reference IS NOT NULL GROUP BY ALL
),
feed AS (
  SELECT i.seq, min(e.seq) AS first_seq
  FROM items i JOIN items e ON e.psp_reference = i.psp_reference AND e.event_code IS NOT DISTINCT FROM i.event_code
   AND e.success IS NOT DISTINCT FROM i.success AND e.seq < i.seq
  GROUP BY i.seq
)
SELECT i.seq, i.psp_reference, i.event_code, coalesce(l.first_log, f.first_seq) AS first_seen,
       l.first_log IS NOT NULL AS in_log
FROM items i
LEFT JOIN logged l ON l.psp_reference = i.psp_reference AND l.event_code IS NOT DISTINCT FROM i.event_code
 AND l.success IS NOT DISTINCT FROM i.success
LEFT JOIN feed f ON f.seq = i.seq
WHERE l.first_log IS NOT NULL OR f.first_seq IS NOT NULL
"""

NOTIFICATION_MATCH_SQL = f"""
WITH items AS ({WEBHOOK_ITEMS_SQL}),
cand AS (
  SELECT i.seq, i.item_index, count(r.record_id) AS n, any_value(r.tenant_id) AS tenant_id,
         any_value(r.account_id) AS account_id, any_value(r.payment_id) AS payment_id,
         any_value(r.payment_transaction_id) AS payment_transaction_id, any_value(r.record_id) AS ledger_record_id
  FROM items i
  LEFT JOIN responses r ON i.reason IS NULL AND r.payment_transaction_id = i.merchant_reference
                       AND r.created_date <= i.received_at
  GROUP BY i.seq, i.item_index
)
SELECT i.seq, i.item_index, i.merchant_reference,
       CASE WHEN i.reason IS NULL AND c.n = 1 THEN c.tenant_id END AS tenant_id,
       CASE WHEN i.reason IS NULL AND c.n = 1 THEN c.account_id END AS account_id,
       CASE WHEN i.reason IS NULL AND c.n = 1 THEN c.payment_id END AS payment_id,
       CASE WHEN i.reason IS NULL AND c.n = 1 THEN c.payment_transaction_id END AS payment_transaction_id,
       CASE WHEN i.reason IS NULL AND c.n = 1 THEN c.ledger_record_id END AS ledger_record_id,
       CASE WHEN i.reason IS NOT NULL THEN i.reason WHEN c.n = 0 THEN 'UNKNOWN_REFERENCE'
            WHEN c.n > 1 THEN 'AMBIGUOUS_REFERENCE' END AS reason
FROM items i JOIN cand c ON c.seq = i.seq AND c.item_index IS NOT DISTINCT FROM i.item_index
"""

AMOUNTS_FROM_MINOR_SQL = f"""
WITH items AS ({WEBHOOK_ITEMS_SQL}),
q AS (
  SELECT i.seq, i.item_index, i.amount_value, i.amount_currency, x.minor_factor,
         CAST(i.amount_value AS DECIMAL(38, 9)) / x.minor_factor AS quotient
  FROM items i LEFT JOIN currencies x ON x.currency = i.amount_currency
)
SELECT seq, item_index, amount_value, amount_currency,
       CASE WHEN amount_value IS NULL OR amount_currency IS NULL OR minor_factor IS NULL OR abs(quotient) >= 1000000
            THEN NULL ELSE CAST(quotient AS DECIMAL(15, 9)) END AS amount,
       CASE WHEN amount_value IS NULL OR amount_currency IS NULL THEN NULL
            WHEN minor_factor IS NULL THEN 'UNKNOWN_CURRENCY'
            WHEN abs(quotient) >= 1000000 THEN 'AMOUNT_OUT_OF_RANGE' END AS reason
FROM q
"""
