"""Settling the ledger from the notification log, and ledger read views.

The ledger (``responses``) is append-only here: the status and gateway
reference of a row are derived from the notification log instead of being
updated in place.

Settlement rule: a notification applies to a ledger row of the same tenant
and payment (optionally the same transaction) when it arrived at or after the
row was created; the last applicable one by (created_date, record_id) sets
the status and the gateway reference, even a null one.  Since applicability
only bounds the notification's time from below, the last applicable
notification of a row is the payment's overall last notification whenever
that one arrived at or after the row; otherwise none applies.  So the log is
first reduced to one row per payment (a partial aggregation that also
collapses hot payments before the shuffle) and then joined to the ledger on
equal keys: no row pairs are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger import schemas
from payledger.functions.columns import blank_to_null, drop_null_values, is_settling, json_bag, settled_status

PAYMENT_KEY = ["tenant_id", "payment_id"]
TRANSACTION_KEY = ["tenant_id", "payment_id", "payment_transaction_id"]


def last_notifications(notifications: DataFrame, key: list[str] = PAYMENT_KEY) -> DataFrame:
    """The last settling notification per key: one row per key.

    Only notifications with a decodable success flag and non-null keys settle
    anything.  Columns: key, ``last`` struct(created_date, record_id,
    psp_reference, status, event_code).
    """
    settling = notifications.where(is_settling("success"))
    for k in key:
        settling = settling.where(F.col(k).isNotNull())
    return settling.groupBy(*key).agg(
        F.max(
            F.struct(
                F.col("created_date"),
                F.col("record_id"),
                F.col("psp_reference"),
                settled_status("success").alias("status"),
                F.col("event_code"),
            )
        ).alias("last")
    )


def with_settled(responses: DataFrame, notifications: DataFrame, scope: str = "payment") -> DataFrame:
    """The ledger rows with ``settled_status`` and ``settled_psp_reference``
    beside the stored values (equal to them when no notification applies)."""
    key = PAYMENT_KEY if scope == "payment" else TRANSACTION_KEY
    last = last_notifications(notifications, key)
    joined = responses.join(last, key, "left")
    applies = F.col("last").isNotNull() & (F.col("last.created_date") >= F.col("created_date"))
    return joined.select(
        *responses.columns,
        F.when(applies, F.col("last.status")).otherwise(F.col("transaction_status")).alias("settled_status"),
        F.when(applies, F.col("last.psp_reference")).otherwise(F.col("psp_reference")).alias("settled_psp_reference"),
    )


def status_apply(responses: DataFrame, notifications: DataFrame, scope: str = "payment") -> DataFrame:
    """The settled ledger: every ledger row with its current status.

    ``scope="payment"`` lets a notification settle every row of its payment
    (a failed refund also marks its purchase ERROR); ``scope="transaction"``
    restricts it to the row of its own transaction.  All other columns are
    copied; no row is lost or added.
    """
    settled = with_settled(responses, notifications, scope)
    renamed = {"transaction_status": "settled_status", "psp_reference": "settled_psp_reference"}
    return settled.select([F.col(renamed.get(c, c)).alias(c) for c in schemas.LEDGER_COLUMNS])


def overlay(base: DataFrame, updates: DataFrame, key: str = "record_id") -> DataFrame:
    """The current table: ``base`` with every row whose ``key`` appears in
    ``updates`` replaced by the updated rows.

    Batch jobs write only the rows they change (re-settled ledger rows, methods
    with a new token); this reads the current table from the stored one and
    those updates.  The update side is the small one: Spark broadcasts its keys
    when their size is known to be small.
    """
    keys = updates.select(F.col(key).alias("_upd_key")).distinct()
    kept = base.join(keys, F.col(key) == F.col("_upd_key"), "left_anti")
    return kept.unionByName(updates.select(*base.columns))


def status_report(ledger: DataFrame) -> DataFrame:
    """Transactions and amounts per tenant, currency, type and status."""
    return ledger.groupBy("tenant_id", "currency", "transaction_type", "transaction_status").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(schemas.TOTAL_AMOUNT).alias("amount_total"),
    )


def payment_history(ledger: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Every payment's transactions, newest record first (``history_rank`` 1).

    The first reference is the session id, the second the order reference;
    the property bag drops JSON nulls, and bad or missing JSON gives an empty
    map.  With ``keys`` (tenant_id, payment_id) only those payments are
    returned; an unknown payment gives no rows.
    """
    if keys is not None:
        ledger = ledger.join(keys.select(*PAYMENT_KEY).distinct(), PAYMENT_KEY, "left_semi")
    newest_first = Window.partitionBy(*PAYMENT_KEY).orderBy(F.col("record_id").desc())
    props = F.coalesce(drop_null_values(json_bag("additional_data")), F.create_map().cast(schemas.PROPS))
    return ledger.select(
        "tenant_id",
        "payment_id",
        F.row_number().over(newest_first).alias("history_rank"),
        "record_id",
        "payment_transaction_id",
        "transaction_type",
        "transaction_status",
        "amount",
        "currency",
        F.col("session_id").alias("first_reference"),
        F.col("reference").alias("second_reference"),
        "created_date",
        F.col("created_date").alias("effective_date"),
        props.alias("properties"),
    )


def transaction_gateway_view(ledger: DataFrame) -> DataFrame:
    """The gateway-side view of each ledger row.

    The gateway reference comes first, no status is reported, the error text
    and code both carry ``psp_error_codes`` and the bag is parsed strictly:
    text that is not a JSON object is flagged instead of emptied.
    """
    bag = drop_null_values(json_bag("additional_data"))
    malformed = F.col("additional_data").isNotNull() & bag.isNull()
    return ledger.select(
        "record_id",
        "payment_transaction_id",
        "transaction_type",
        F.col("psp_reference").alias("first_reference"),
        F.col("session_id").alias("second_reference"),
        F.lit(None).cast("string").alias("status"),
        F.col("psp_error_codes").alias("gateway_error"),
        F.col("psp_error_codes").alias("gateway_error_code"),
        "amount",
        blank_to_null("currency").alias("currency"),
        "created_date",
        F.col("created_date").alias("effective_date"),
        bag.alias("properties"),
        malformed.alias("properties_malformed"),
    )


def sole_transaction(ledger: DataFrame) -> DataFrame:
    """Per payment: its number of ledger rows, and the row if it is the only one."""
    fields = ["record_id", "payment_transaction_id", "transaction_type", "transaction_status", "amount", "currency", "psp_reference"]
    agg = ledger.groupBy(*PAYMENT_KEY).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min(F.struct(*fields)).alias("row"),
    )
    sole = F.col("transactions") == 1
    return agg.select(
        *PAYMENT_KEY,
        "transactions",
        *[F.when(sole, F.col(f"row.{f}")).alias(f) for f in fields],
    )


def two_earliest(rows: DataFrame, key: list[str], payload: list[str]) -> DataFrame:
    """Per key, the earliest row by (created_date, record_id) and the second
    earliest ``created_date``.

    With these two values the number of rows created at or before any instant
    t is known to be 0 (t before the first), exactly 1 (t before the second)
    or more, which is all that an "exactly one existing row" lookup needs.
    The top-2 per key is a ``row_number <= 2`` filter, which Spark plans as a
    partial limit before the shuffle, so a hot key is cut to two rows per
    input partition before it moves.
    """
    order = Window.partitionBy(*key).orderBy("created_date", "record_id")
    top = rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= 2)
    return top.groupBy(*key).agg(
        F.max(F.when(F.col("_rank") == 1, F.struct("created_date", "record_id", *payload))).alias("first"),
        F.max(F.when(F.col("_rank") == 2, F.col("created_date"))).alias("second_created"),
    )


def rows_existing_at(summary_first: str, summary_second: str, at) -> tuple:
    """(none, exactly_one) conditions for rows existing at instant ``at``."""
    first_created = F.col(f"{summary_first}.created_date")
    none = F.col(summary_first).isNull() | (first_created > at)
    one = (~none) & (F.col(summary_second).isNull() | (F.col(summary_second) > at))
    return none, one


# DuckDB statements over the stored tables (registered as views under their
# table names) that state the expected results row by row: every ledger row is
# paired with each notification that applies to it and the last one is kept.
APPLICABLE_CTE = """
applicable AS (
  SELECT r.record_id AS ledger_record_id, n.psp_reference AS n_psp,
         CASE WHEN n.success IN (1, 49) THEN 'PROCESSED' ELSE 'ERROR' END AS n_status,
         row_number() OVER (PARTITION BY r.record_id ORDER BY n.created_date DESC, n.record_id DESC) AS rn
  FROM responses r
  JOIN notifications n
    ON n.tenant_id = r.tenant_id AND n.payment_id = r.payment_id
   AND n.created_date >= r.created_date AND n.success IN (0, 1, 48, 49)
)"""

SETTLED_LEDGER_SQL = "WITH " + APPLICABLE_CTE + """
SELECT r.record_id, r.account_id, r.payment_id, r.payment_transaction_id, r.transaction_type,
       CASE WHEN a.ledger_record_id IS NULL THEN r.transaction_status ELSE a.n_status END AS transaction_status,
       r.amount, r.currency, r.session_id, r.psp_result,
       CASE WHEN a.ledger_record_id IS NULL THEN r.psp_reference ELSE a.n_psp END AS psp_reference,
       r.auth_code, r.result_code, r.refusal_reason, r.reference, r.psp_error_codes, r.payment_internal_ref,
       r.form_url, r.dcc_amount, r.dcc_currency, r.dcc_signature, r.issuer_url, r.md, r.pa_request,
       r.additional_data, r.created_date, r.tenant_id
FROM responses r LEFT JOIN applicable a ON a.ledger_record_id = r.record_id AND a.rn = 1
"""

SETTLED_BY_TRANSACTION_SQL = SETTLED_LEDGER_SQL.replace(
    "AND n.created_date >= r.created_date",
    "AND n.payment_transaction_id = r.payment_transaction_id AND n.created_date >= r.created_date",
)

PAYMENT_STATUS_REPORT_SQL = f"""
WITH settled AS ({SETTLED_LEDGER_SQL})
SELECT tenant_id, currency, transaction_type, transaction_status,
       count(*) AS transactions, CAST(sum(amount) AS DECIMAL(25, 9)) AS amount_total
FROM settled GROUP BY ALL
"""

PAYMENT_HISTORY_SQL = """
SELECT tenant_id, payment_id,
       CAST(row_number() OVER (PARTITION BY tenant_id, payment_id ORDER BY record_id DESC) AS INTEGER) AS history_rank,
       record_id, payment_transaction_id, transaction_type, transaction_status, amount, currency,
       session_id AS first_reference, reference AS second_reference, created_date, created_date AS effective_date
FROM responses
"""

SOLE_TRANSACTION_SQL = """
SELECT tenant_id, payment_id, count(*) AS transactions,
       CASE WHEN count(*) = 1 THEN min(record_id) END AS record_id,
       CASE WHEN count(*) = 1 THEN min(payment_transaction_id) END AS payment_transaction_id,
       CASE WHEN count(*) = 1 THEN min(transaction_type) END AS transaction_type,
       CASE WHEN count(*) = 1 THEN min(transaction_status) END AS transaction_status,
       CASE WHEN count(*) = 1 THEN min(amount) END AS amount,
       CASE WHEN count(*) = 1 THEN min(currency) END AS currency,
       CASE WHEN count(*) = 1 THEN min(psp_reference) END AS psp_reference
FROM responses GROUP BY tenant_id, payment_id
"""


def duck_is_object(x: str) -> str:
    """DuckDB text: ``x`` is a JSON object (invalid text is never parsed further)."""
    return f"CASE WHEN json_valid({x}) THEN json_type({x}) = 'OBJECT' ELSE false END"


def duck_json_map(x: str, keep_nulls: bool = True) -> str:
    """DuckDB text that parses the JSON object text ``x`` into a
    ``MAP(VARCHAR, VARCHAR)`` the way :func:`json_bag` does; null when ``x`` is
    not a JSON object."""
    value = "CASE WHEN json_type(e.value) = 'VARCHAR' THEN json_extract_string(e.value, '$') ELSE e.value::VARCHAR END"
    guarded = f"CASE WHEN {duck_is_object(x)} THEN {x} END"
    entries = f"map_entries(json_transform({guarded}, '\"MAP(VARCHAR, JSON)\"'))"
    if not keep_nulls:
        entries = f"list_filter({entries}, lambda e: e.value IS NOT NULL)"
    return (
        f"CASE WHEN {duck_is_object(x)} THEN "
        f"map_from_entries(list_transform({entries}, lambda e: {{'key': e.key, 'value': {value}}})) END"
    )


PAYMENT_HISTORY_SQL = f"""
SELECT tenant_id, payment_id,
       CAST(row_number() OVER (PARTITION BY tenant_id, payment_id ORDER BY record_id DESC) AS INTEGER) AS history_rank,
       record_id, payment_transaction_id, transaction_type, transaction_status, amount, currency,
       session_id AS first_reference, reference AS second_reference, created_date, created_date AS effective_date,
       coalesce({duck_json_map('additional_data', keep_nulls=False)}, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS properties
FROM responses
"""

TRANSACTION_GATEWAY_VIEW_SQL = f"""
SELECT record_id, payment_transaction_id, transaction_type, psp_reference AS first_reference,
       session_id AS second_reference, NULL::VARCHAR AS status, psp_error_codes AS gateway_error,
       psp_error_codes AS gateway_error_code, amount, nullif(currency, '') AS currency, created_date,
       created_date AS effective_date,
       {duck_json_map('additional_data', keep_nulls=False)} AS properties,
       additional_data IS NOT NULL AND NOT {duck_is_object('additional_data')} AS properties_malformed
FROM responses
"""
