"""Gateway request tables, recorded replies, per-command results and the
new ledger rows that accepted commands produce.

Nothing here calls a gateway: request rows are tables for a delivery system,
and replies are recorded rows joined back by (tenant_id,
payment_transaction_id).  Replies are reduced to one row per key before the
join (exact repeats collapse; several different replies leave the reply
columns open), so a command never multiplies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger import schemas
from payledger.functions.columns import json_bag, lookup, minor_units
from payledger.operators.commands import PURCHASE, RECURRING, REFUND, SCREENING_CTE, VOID
from payledger.operators.common import null_of
from payledger.operators.tenants import effective

SESSION, CHARGE, REFUND_REPLY, REVERSAL = "SESSION", "CHARGE", "REFUND", "REVERSAL"
SESSION_DATA_KEY = "sessionData"
REPLY_FIELDS = ["session_id", "merchant_order_reference", "session_data", "psp_reference"]
REPLY_KEY = ["tenant_id", "payment_transaction_id"]


def distinct_replies(replies: DataFrame) -> DataFrame:
    """Recorded replies with exact repeats removed.

    A map column cannot be compared, so repeats are found on the bag's sorted
    entries; the kept row's bag keeps its stored key order.
    """
    cols = [c for c in replies.columns if c != "additional_data"]
    keyed = replies.select(
        *cols,
        F.array_sort(F.map_entries("additional_data")).alias("_bag_key"),
        F.map_entries("additional_data").alias("_bag"),
    )
    return keyed.dropDuplicates(cols + ["_bag_key"]).select(
        *cols, F.map_from_entries("_bag").alias("additional_data")
    )


def call_failed() -> Column:
    """A failed call left every reply field null."""
    present = F.col(REPLY_FIELDS[0]).isNotNull()
    for c in REPLY_FIELDS[1:]:
        present = present | F.col(c).isNotNull()
    return ~present


def gateway_reply_normalize(replies: DataFrame) -> DataFrame:
    """One form for the four reply shapes: first and second reference, a bag
    and a failed-call flag."""
    df = distinct_replies(replies)
    failed = call_failed()
    kind = F.col("kind")
    first = (
        F.when(kind == SESSION, F.col("session_id"))
        .when(kind.isin(CHARGE, REFUND_REPLY, REVERSAL), F.col("psp_reference"))
    )
    second = F.when(kind == SESSION, F.col("merchant_order_reference"))
    bag = (
        F.when((kind == SESSION) & F.col("session_data").isNotNull(),
               F.create_map(F.lit(SESSION_DATA_KEY), F.col("session_data")))
        .when(kind == CHARGE, F.col("additional_data"))
    )
    return df.select(
        "tenant_id", "payment_transaction_id", "kind",
        F.when(~failed, first).alias("first_reference"),
        F.when(~failed, second).alias("second_reference"),
        F.when(~failed, bag).alias("bag"),
        failed.alias("call_failed"),
    )


def reply_per_key(replies: DataFrame) -> DataFrame:
    """One row per (tenant, transaction) with its normalized reply.

    ``reply_count`` is the number of distinct replies; with more than one the
    reply columns are null (left open).
    """
    norm = gateway_reply_normalize(replies)
    agg = norm.groupBy(*REPLY_KEY).agg(
        F.count(F.lit(1)).alias("reply_count"),
        F.first(F.struct("kind", "first_reference", "second_reference",
                         F.map_entries("bag").alias("bag"), "call_failed")).alias("_r"),
    )
    single = F.col("reply_count") == 1
    return agg.select(
        F.col("tenant_id").alias("_r_tenant"), F.col("payment_transaction_id").alias("_r_txn"),
        "reply_count",
        F.when(single, F.col("_r.kind")).alias("reply_kind"),
        F.when(single, F.col("_r.first_reference")).alias("reply_first"),
        F.when(single, F.col("_r.second_reference")).alias("reply_second"),
        F.when(single, F.map_from_entries(F.col("_r.bag"))).alias("reply_bag"),
        F.when(single, F.col("_r.call_failed")).alias("reply_failed"),
    )


def with_reply(df: DataFrame, replies: DataFrame) -> DataFrame:
    r = reply_per_key(replies)
    return df.join(
        r, (F.col("tenant_id") == F.col("_r_tenant")) & (F.col("payment_transaction_id") == F.col("_r_txn")), "left"
    ).drop("_r_tenant", "_r_txn")


def command_results(frame: DataFrame, replies: DataFrame) -> DataFrame:
    """One outcome per command: PENDING with references, or CANCELED."""
    df = with_reply(frame, replies)
    refused = F.col("reason").isNotNull()
    is_void = F.col("transaction_type") == VOID
    several = F.coalesce(F.col("reply_count") > 1, F.lit(False))
    missing = F.col("reply_count").isNull() | F.coalesce(F.col("reply_failed"), F.lit(False))
    return df.select(
        "seq", "tenant_id", "payment_id", "payment_transaction_id", "transaction_type",
        F.when(refused, F.lit("CANCELED")).otherwise(F.lit("PENDING")).alias("status"),
        F.when(refused, F.lit("INTERNAL")).alias("error_code"),
        "reason",
        F.when(~refused & ~is_void, F.col("amount").cast(schemas.LEDGER_AMOUNT)).alias("amount"),
        F.when(~refused & ~is_void, F.col("currency")).alias("currency"),
        F.when(~refused, F.col("reply_first")).alias("first_reference"),
        F.when(~refused, F.col("reply_second")).alias("second_reference"),
        F.when(~refused & ~several, missing).alias("reply_missing"),
    )


def _settings(name: str) -> Column:
    return effective()[name]


def checkout_session_requests(frame: DataFrame) -> DataFrame:
    """Session requests for accepted checkout purchases."""
    acc = frame.where((F.col("transaction_type") == PURCHASE) & F.col("is_checkout") & F.col("reason").isNull())
    recurring = F.col("method_kind") == RECURRING
    return acc.select(
        "seq",
        _settings("merchant_account").alias("merchant_account"),
        F.lit("Web").alias("channel"),
        F.col("payment_transaction_id").alias("reference"),
        _settings("return_url").alias("return_url"),
        minor_units("amount", "minor_factor").alias("amount_minor"),
        "currency",
        _settings("region").alias("country_code"),
        _settings("capture_delay_hours").alias("capture_delay_hours"),
        F.col("account_id").alias("shopper_reference"),
        F.when(recurring, F.lit("CardOnFile")).alias("recurring_processing_model"),
        F.when(recurring, F.lit("Ecommerce")).alias("shopper_interaction"),
        F.when(recurring, F.lit(True)).alias("store_payment_method"),
    )


def token_charge_requests(frame: DataFrame) -> DataFrame:
    """Charges on a stored token for accepted non-checkout purchases."""
    acc = frame.where((F.col("transaction_type") == PURCHASE) & ~F.col("is_checkout") & F.col("reason").isNull())
    return acc.select(
        "seq",
        minor_units("amount", "minor_factor").alias("amount_minor"),
        "currency",
        F.col("payment_transaction_id").alias("reference"),
        F.col("account_id").alias("shopper_reference"),
        _settings("return_url").alias("return_url"),
        _settings("merchant_account").alias("merchant_account"),
        F.lit("ContAuth").alias("shopper_interaction"),
        F.lit("CardOnFile").alias("recurring_processing_model"),
        "recurring_detail_reference",
        _settings("capture_delay_hours").alias("capture_delay_hours"),
    )


def refund_requests(frame: DataFrame) -> DataFrame:
    acc = frame.where((F.col("transaction_type") == REFUND) & F.col("reason").isNull())
    return acc.select(
        "seq", "original_psp_reference",
        minor_units("amount", "minor_factor").alias("amount_minor"),
        "currency",
        _settings("merchant_account").alias("merchant_account"),
        F.col("payment_transaction_id").alias("reference"),
    )


def reversal_requests(frame: DataFrame) -> DataFrame:
    acc = frame.where((F.col("transaction_type") == VOID) & F.col("reason").isNull())
    return acc.select(
        "seq", "original_psp_reference",
        _settings("merchant_account").alias("merchant_account"),
        F.col("payment_transaction_id").alias("reference"),
    )


def new_ledger_rows(frame: DataFrame, replies: DataFrame, transaction_type: str) -> DataFrame:
    """PENDING ledger rows for the accepted commands of one type.

    Purchases take the session or charge reply's references and bag; refunds
    and voids take their reply's PSP reference as the first reference.  A
    missing or failed reply leaves them null.  Voids carry no amount.
    """
    acc = frame.where((F.col("transaction_type") == transaction_type) & F.col("reason").isNull())
    df = with_reply(acc, replies)
    kind = F.col("reply_kind")
    usable = ~F.coalesce(F.col("reply_failed"), F.lit(True))
    if transaction_type == PURCHASE:
        session_id = F.when(usable & kind.isin(SESSION, CHARGE), F.col("reply_first"))
        reference = F.when(usable & (kind == SESSION), F.col("reply_second"))
        bag = F.when(usable & kind.isin(SESSION, CHARGE), F.to_json("reply_bag"))
    else:
        expected = REFUND_REPLY if transaction_type == REFUND else REVERSAL
        session_id = F.when(usable & (kind == expected), F.col("reply_first"))
        reference = null_of("string")
        bag = null_of("string")
    is_void = transaction_type == VOID
    cols = {
        "record_id": F.col("seq"),
        "account_id": F.col("account_id"),
        "payment_id": F.col("payment_id"),
        "payment_transaction_id": F.col("payment_transaction_id"),
        "transaction_type": F.col("transaction_type"),
        "transaction_status": F.lit("PENDING"),
        "amount": null_of("decimal(15,9)") if is_void else F.col("amount").cast(schemas.LEDGER_AMOUNT),
        "currency": null_of("string") if is_void else F.col("currency"),
        "session_id": session_id,
        "reference": reference,
        "additional_data": bag,
        "created_date": F.col("requested_at"),
        "tenant_id": F.col("tenant_id"),
    }
    types = {f.name: f.dataType for f in schemas.RESPONSES.fields}
    return df.select([
        (cols[c] if c in cols else F.lit(None)).cast(types[c]).alias(c) for c in schemas.LEDGER_COLUMNS
    ])


def checkout_results(frame: DataFrame, replies: DataFrame) -> DataFrame:
    """Per checkout: session id and data of an accepted one, or its reason."""
    df = with_reply(frame, replies)
    ok = F.col("reason").isNull() & ~F.coalesce(F.col("reply_failed"), F.lit(True)) & (F.col("reply_kind") == SESSION)
    return df.select(
        "seq", "tenant_id", "payment_id", "payment_transaction_id",
        F.when(F.col("reason").isNull(), F.lit("PENDING")).otherwise(F.lit("CANCELED")).alias("status"),
        "reason",
        F.when(ok, F.col("reply_first")).alias("session_id"),
        F.when(ok, lookup("reply_bag", SESSION_DATA_KEY)).alias("session_data"),
    )


def checkout_session_result(ledger: DataFrame) -> DataFrame:
    """Session id and data of each checkout payment's last transaction.

    Checkout payments have a PURCHASE row with a non-null reference; the last
    transaction is the payment's highest record_id, whatever its type.
    """
    per_payment = ledger.groupBy("tenant_id", "payment_id").agg(
        F.max(F.when((F.col("transaction_type") == PURCHASE) & F.col("reference").isNotNull(), F.lit(True)))
        .alias("_checkout"),
        F.max_by(F.struct("record_id", "session_id", "additional_data"), F.col("record_id")).alias("_last"),
    )
    return per_payment.where(F.col("_checkout")).select(
        "tenant_id", "payment_id",
        F.col("_last.record_id").alias("last_record_id"),
        F.col("_last.session_id").alias("session_id"),
        lookup(json_bag("_last.additional_data"), SESSION_DATA_KEY).alias("session_data"),
    )


# DuckDB statements over the stored tables that state the expected results.
_REPLIES = """
replies AS (SELECT DISTINCT * FROM gateway_replies),
normalized AS (
  SELECT tenant_id, payment_transaction_id, kind,
         session_id IS NULL AND merchant_order_reference IS NULL AND session_data IS NULL AND psp_reference IS NULL
           AS call_failed,
         CASE WHEN kind = 'SESSION' THEN session_id WHEN kind IN ('CHARGE', 'REFUND', 'REVERSAL') THEN psp_reference END
           AS r_first,
         CASE WHEN kind = 'SESSION' THEN merchant_order_reference END AS r_second,
         CASE WHEN kind = 'SESSION' AND session_data IS NOT NULL THEN MAP {'sessionData': session_data}
              WHEN kind = 'CHARGE' THEN additional_data END AS r_bag
  FROM replies
),
per_key AS (
  SELECT tenant_id, payment_transaction_id, count(*) AS reply_count, any_value(kind) AS kind,
         any_value(call_failed) AS call_failed, any_value(r_first) AS r_first, any_value(r_second) AS r_second,
         any_value(r_bag) AS r_bag
  FROM normalized GROUP BY tenant_id, payment_transaction_id
)"""

GATEWAY_REPLY_NORMALIZE_SQL = "WITH" + _REPLIES + """
SELECT tenant_id, payment_transaction_id, kind,
       CASE WHEN NOT call_failed THEN r_first END AS first_reference,
       CASE WHEN NOT call_failed THEN r_second END AS second_reference,
       CASE WHEN NOT call_failed THEN r_bag END AS bag,
       call_failed
FROM normalized
"""


def _with_replies(screening_sql: str) -> str:
    return screening_sql + "," + _REPLIES


def command_results_sql(screening_sql: str) -> str:
    return _with_replies(screening_sql) + """
SELECT v.seq, v.tenant_id, v.payment_id, v.payment_transaction_id, v.transaction_type,
       CASE WHEN v.reason IS NULL THEN 'PENDING' ELSE 'CANCELED' END AS status,
       CASE WHEN v.reason IS NOT NULL THEN 'INTERNAL' END AS error_code,
       v.reason,
       CASE WHEN v.reason IS NULL AND v.transaction_type <> 'VOID' THEN CAST(v.amount AS DECIMAL(15, 9)) END AS amount,
       CASE WHEN v.reason IS NULL AND v.transaction_type <> 'VOID' THEN v.currency END AS currency,
       CASE WHEN v.reason IS NULL AND k.reply_count = 1 AND NOT k.call_failed THEN k.r_first END AS first_reference,
       CASE WHEN v.reason IS NULL AND k.reply_count = 1 AND NOT k.call_failed THEN k.r_second END AS second_reference,
       CASE WHEN v.reason IS NULL AND coalesce(k.reply_count, 0) <= 1
            THEN k.reply_count IS NULL OR k.call_failed END AS reply_missing
FROM verdicts v
LEFT JOIN per_key k ON k.tenant_id = v.tenant_id AND k.payment_transaction_id = v.payment_transaction_id
"""


def new_ledger_rows_sql(screening_sql: str, transaction_type: str) -> str:
    """Expected PENDING ledger rows of the accepted commands of one type."""
    if transaction_type == "PURCHASE":
        session = "CASE WHEN NOT k.call_failed AND k.kind IN ('SESSION', 'CHARGE') THEN k.r_first END"
        reference = "CASE WHEN NOT k.call_failed AND k.kind = 'SESSION' THEN k.r_second END"
        bag = "CASE WHEN NOT k.call_failed AND k.kind IN ('SESSION', 'CHARGE') THEN to_json(k.r_bag)::VARCHAR END"
        amount, currency = "CAST(v.amount AS DECIMAL(15, 9))", "v.currency"
    else:
        expected = "REFUND" if transaction_type == "REFUND" else "REVERSAL"
        session = f"CASE WHEN NOT k.call_failed AND k.kind = '{expected}' THEN k.r_first END"
        reference, bag = "NULL", "NULL"
        amount, currency = ("NULL", "NULL") if transaction_type == "VOID" else ("CAST(v.amount AS DECIMAL(15, 9))", "v.currency")
    return _with_replies(screening_sql) + f"""
SELECT v.seq AS record_id, v.account_id, v.payment_id, v.payment_transaction_id, v.transaction_type,
       'PENDING' AS transaction_status, {amount}::DECIMAL(15, 9) AS amount, {currency}::VARCHAR AS currency,
       CASE WHEN k.reply_count = 1 THEN {session} END AS session_id,
       NULL::VARCHAR AS psp_result, NULL::VARCHAR AS psp_reference, NULL::VARCHAR AS auth_code,
       NULL::VARCHAR AS result_code, NULL::VARCHAR AS refusal_reason,
       CASE WHEN k.reply_count = 1 THEN {reference} END::VARCHAR AS reference,
       NULL::VARCHAR AS psp_error_codes, NULL::VARCHAR AS payment_internal_ref, NULL::VARCHAR AS form_url,
       NULL::DECIMAL(15, 9) AS dcc_amount, NULL::VARCHAR AS dcc_currency, NULL::VARCHAR AS dcc_signature,
       NULL::VARCHAR AS issuer_url, NULL::VARCHAR AS md, NULL::VARCHAR AS pa_request,
       CASE WHEN k.reply_count = 1 THEN {bag} END::VARCHAR AS additional_data,
       v.requested_at AS created_date, v.tenant_id
FROM verdicts v
LEFT JOIN per_key k ON k.tenant_id = v.tenant_id AND k.payment_transaction_id = v.payment_transaction_id
WHERE v.transaction_type = '{transaction_type}' AND v.reason IS NULL
"""


CHECKOUT_SESSION_RESULT_SQL = """
WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, payment_id ORDER BY record_id DESC) AS rn FROM responses
), checkout AS (
  SELECT DISTINCT tenant_id, payment_id FROM responses WHERE transaction_type = 'PURCHASE' AND reference IS NOT NULL
)
SELECT l.tenant_id, l.payment_id, l.record_id AS last_record_id, l.session_id,
       CASE WHEN CASE WHEN json_valid(l.additional_data) THEN json_type(l.additional_data) = 'OBJECT' ELSE false END
            THEN json_extract_string(l.additional_data, '$.sessionData') END AS session_data
FROM last l JOIN checkout c ON c.tenant_id = l.tenant_id AND c.payment_id = l.payment_id
WHERE l.rn = 1
"""


COMMAND_RESULTS_SQL = command_results_sql(SCREENING_CTE)
PURCHASE_LEDGER_ROWS_SQL = new_ledger_rows_sql(SCREENING_CTE, "PURCHASE")
REFUND_LEDGER_ROWS_SQL = new_ledger_rows_sql(SCREENING_CTE, "REFUND")
VOID_LEDGER_ROWS_SQL = new_ledger_rows_sql(SCREENING_CTE, "VOID")
