"""Screening payment commands: routing, refund and void checks, verdicts.

One frame carries every command through all checks
(:func:`screen_commands`); the per-type views (routing, refund and void
screening, verdicts) are projections of it.  The first failing check is a
command's ``reason``; a command with a null reason is accepted.

Scale notes:

* The ledger snapshot a refund or void is screened against is reduced to the
  payments the batch touches with a semi join before it is settled and
  summarised, so a batch never re-reads more of the ledger than it needs.
* Per payment the snapshot is summarised to its earliest row and the time of
  its second row (a top-2 per key that Spark limits before the shuffle), which
  answers "exactly one row existed at time t" without forming row pairs.
* The rule "a payment gets at most one refund or void" is a window ``min``
  over the commands of one payment, co-partitioned with the snapshot join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger import schemas
from payledger.functions.columns import decode_flag
from payledger.operators import amounts as A
from payledger.operators import ledger as L
from payledger.operators.common import first_reason, join_key, null_of, restrict_to
from payledger.operators.methods import newest_per
from payledger.operators.tenants import PAYMENT, gate_reason, resolve_settings

PURCHASE, REFUND, VOID = "PURCHASE", "REFUND", "VOID"
UNSUPPORTED_TYPES = ("AUTHORIZE", "CAPTURE", "CREDIT")
SUPPORTED_TYPES = (PURCHASE, REFUND, VOID)

UNSUPPORTED = "UNSUPPORTED"
UNKNOWN_TYPE = "UNKNOWN_TYPE"
UNKNOWN_METHOD = "UNKNOWN_METHOD"
UNKNOWN_ACCOUNT = "UNKNOWN_ACCOUNT"
AMBIGUOUS_PAYMENT = "AMBIGUOUS_PAYMENT"
NO_PURCHASE = "NO_PURCHASE"
EXCEEDS_PURCHASE = "EXCEEDS_PURCHASE"
ZERO_AMOUNT = "ZERO_AMOUNT"

RECURRING, ONE_TIME = "RECURRING", "ONE_TIME"
SESSION, TOKEN = "SESSION", "TOKEN"

# Warnings never change a verdict.
DELETED_METHOD = "DELETED_METHOD"
OTHER_TENANT_METHOD = "OTHER_TENANT_METHOD"
NEGATIVE_AMOUNT = "NEGATIVE_AMOUNT"
OTHER_CURRENCY = "OTHER_CURRENCY"

COMMAND_COLUMNS = [
    "seq", "requested_at", "tenant_id", "account_id", "payment_id", "payment_transaction_id",
    "payment_method_id", "transaction_type", "amount", "currency", "is_checkout",
]


def warnings(*checks: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(w)) for c, w in checks]))


# ---------------------------------------------------------------- routing

def route_purchases(cmds: DataFrame, methods: DataFrame) -> DataFrame:
    """Attach the stored method of each PURCHASE command.

    The method is found by id alone (newest row per id); ``route_reason`` is
    ``UNKNOWN_METHOD`` when there is none.  Other commands get null routing
    columns; they pass through the same join under keys that match nothing.
    """
    # Only the methods the batch's purchases name are reduced and joined.
    named = restrict_to(methods, cmds.where(F.col("transaction_type") == PURCHASE),
                        [("payment_method_id", "payment_method_id")])
    newest = newest_per(
        named.select("payment_method_id", "record_id", "tenant_id", "is_recurring", "is_deleted",
                     "recurring_detail_reference"),
        ["payment_method_id"],
    ).select(
        F.col("payment_method_id").alias("_m_id"), F.col("tenant_id").alias("_m_tenant"),
        F.col("is_recurring").alias("_m_recurring"), F.col("is_deleted").alias("_m_deleted"),
        F.col("recurring_detail_reference").alias("_m_token"),
    )
    purchase = F.col("transaction_type") == PURCHASE
    probe = cmds.withColumn("_key", join_key("payment_method_id", purchase, "seq"))
    both = probe.join(newest, F.col("_key") == F.col("_m_id"), "left")
    found = F.col("_m_id").isNotNull()
    return both.select(
        *cmds.columns,
        F.when(purchase & ~found, F.lit(UNKNOWN_METHOD)).alias("route_reason"),
        F.when(purchase & found, F.when(F.col("_m_recurring"), F.lit(RECURRING))
               .when(~F.col("_m_recurring"), F.lit(ONE_TIME))).alias("method_kind"),
        F.when(purchase & found, F.when(F.col("is_checkout"), F.lit(SESSION)).otherwise(F.lit(TOKEN))).alias("route"),
        F.when(purchase & found, F.col("_m_token")).alias("recurring_detail_reference"),
        F.when(purchase, warnings(
            (found & F.col("_m_deleted"), DELETED_METHOD),
            (found & (F.col("_m_tenant") != F.col("tenant_id")), OTHER_TENANT_METHOD),
        )).alias("route_warnings"),
    )


def decoded_methods(methods: DataFrame) -> DataFrame:
    """Stored methods with their smallint flags decoded (no-op when already boolean)."""
    out = methods
    for c in ("is_recurring", "is_default", "is_deleted"):
        if dict(methods.dtypes)[c] != "boolean":
            out = out.withColumn(c, decode_flag(c))
    return out


# ---------------------------------------------------------------- screening

def ledger_snapshot(settled: DataFrame, accepted_purchases: DataFrame) -> DataFrame:
    """Settled ledger rows plus the batch's accepted purchases, as
    (tenant_id, payment_id, created_date, record_id, amount, currency, psp_reference)."""
    cols = ["tenant_id", "payment_id", "created_date", "record_id", "amount", "currency", "psp_reference"]
    new = accepted_purchases.select(
        "tenant_id", "payment_id", F.col("requested_at").alias("created_date"), F.col("seq").alias("record_id"),
        F.col("amount").cast(schemas.LEDGER_AMOUNT).alias("amount"), "currency",
        null_of("string").alias("psp_reference"),
    )
    return settled.select(*cols).unionByName(new)


def screen_refunds_and_voids(cmds: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Screen REFUND and VOID commands together per payment in seq order.

    Adds ``screen_reason``, ``screen_warnings`` and the single counting
    row's ``original_record_id``, ``original_amount`` and
    ``original_psp_reference``.  Other commands pass through with nulls.
    """
    rv = F.coalesce(F.col("transaction_type").isin(REFUND, VOID), F.lit(False))
    summary = L.two_earliest(snapshot, L.PAYMENT_KEY, ["amount", "currency", "psp_reference"]).select(
        F.col("tenant_id").alias("_s_tenant"), F.col("payment_id").alias("_s_payment"), "first", "second_created"
    )
    probe = cmds.withColumn("_key", join_key("payment_id", rv, "seq"))
    joined = probe.join(
        summary, (F.col("tenant_id") == F.col("_s_tenant")) & (F.col("_key") == F.col("_s_payment")), "left"
    )
    none, one = L.rows_existing_at("first", "second_created", F.col("requested_at"))
    orig_amount = F.col("first.amount")
    amt = F.col("amount")
    is_refund = F.col("transaction_type") == REFUND
    own = (
        F.when(~none & ~one, F.lit(AMBIGUOUS_PAYMENT))
        .when(none, F.lit(NO_PURCHASE))
        .when(is_refund & (amt.isNull() | orig_amount.isNull()), F.lit(A.MISSING_AMOUNT))
        .when(is_refund & (amt > orig_amount), F.lit(EXCEEDS_PURCHASE))
        .when(is_refund & (amt == 0), F.lit(ZERO_AMOUNT))
    )
    with_own = joined.withColumn("_own", F.when(rv, own))
    # Same partitioning as the join above, so the window needs no new shuffle.
    per_payment = Window.partitionBy("tenant_id", "_key")
    first_pass = F.min(F.when(rv & F.col("_own").isNull(), F.col("seq"))).over(per_payment)
    reason = F.when(first_pass.isNotNull() & (F.col("seq") > first_pass), F.lit(AMBIGUOUS_PAYMENT)).otherwise(F.col("_own"))
    return with_own.select(
        *cmds.columns,
        F.when(rv, reason).alias("screen_reason"),
        F.when(is_refund, warnings(
            (amt < 0, NEGATIVE_AMOUNT),
            (one & (F.col("first.currency") != F.col("currency")), OTHER_CURRENCY),
        )).alias("screen_warnings"),
        F.when(rv & one, F.col("first.record_id")).alias("original_record_id"),
        F.when(rv & one, orig_amount).alias("original_amount"),
        F.when(rv & one, F.col("first.psp_reference")).alias("original_psp_reference"),
    )


# ---------------------------------------------------------------- the frame

def screen_commands(commands: DataFrame, responses: DataFrame, notifications: DataFrame,
                    methods: DataFrame, settings: DataFrame, currencies: DataFrame) -> DataFrame:
    """Every command with all checks applied.

    Columns: the command's own, settings (``s_*``), ``minor_factor``, routing
    (``route_reason``, ``method_kind``, ``route``, ``recurring_detail_reference``,
    ``route_warnings``), gate and amount reasons, screening columns and the
    final ``reason``.
    """
    cmds = commands.select(*COMMAND_COLUMNS)
    cmds = A.with_factor(cmds, currencies)
    cmds = resolve_settings(cmds, settings)
    # The signing key is not needed for payments and never travels further.
    cmds = cmds.withColumn("gate_reason", gate_reason(PAYMENT)).withColumn(
        "amount_reason", first_reason(*A.amount_checks())
    ).drop("s_hmac_key")
    cmds = route_purchases(cmds, decoded_methods(methods))

    typ = F.col("transaction_type")
    purchase_reason = F.coalesce(F.col("route_reason"), F.col("gate_reason"), F.col("amount_reason"))
    cmds = cmds.withColumn("purchase_reason", F.when(typ == PURCHASE, purchase_reason))

    # Only the payments this batch refunds or voids need the ledger.
    touched = commands.where(typ.isin(REFUND, VOID)).select("tenant_id", "payment_id").distinct()
    ledger = responses.join(touched, L.PAYMENT_KEY, "left_semi")
    log = notifications.join(touched, L.PAYMENT_KEY, "left_semi")
    settled = L.status_apply(ledger, log)
    accepted = cmds.where((typ == PURCHASE) & F.col("purchase_reason").isNull()).join(
        touched, L.PAYMENT_KEY, "left_semi"
    )
    snapshot = ledger_snapshot(settled, accepted)
    cmds = screen_refunds_and_voids(cmds, snapshot)

    reason = (
        F.when(typ.isin(*UNSUPPORTED_TYPES), F.lit(UNSUPPORTED))
        .when(~typ.isin(*SUPPORTED_TYPES) | typ.isNull(), F.lit(UNKNOWN_TYPE))
        .when(typ == PURCHASE, F.col("purchase_reason"))
        .when(typ == REFUND, F.coalesce(F.col("screen_reason"), F.col("gate_reason"), F.col("amount_reason")))
        .when(typ == VOID, F.coalesce(F.col("screen_reason"), F.col("gate_reason")))
    )
    return cmds.withColumn("reason", reason)


# ---------------------------------------------------------------- views

def refund_screening(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("transaction_type") == REFUND).select(
        "seq", "tenant_id", "payment_id", "original_record_id", "original_amount", "original_psp_reference",
        F.col("screen_reason").alias("reason"), F.col("screen_warnings").alias("warnings"),
    )


def void_screening(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("transaction_type") == VOID).select(
        "seq", "tenant_id", "payment_id", "original_record_id", "original_psp_reference",
        F.col("screen_reason").alias("reason"),
    )


def command_verdicts(frame: DataFrame) -> DataFrame:
    return frame.select("seq", "tenant_id", "payment_id", "payment_transaction_id", "transaction_type", "reason")


def unsupported_commands(commands: DataFrame) -> DataFrame:
    """AUTHORIZE, CAPTURE and CREDIT commands: CANCELED, INTERNAL, UNSUPPORTED."""
    return commands.where(F.col("transaction_type").isin(*UNSUPPORTED_TYPES)).select(
        "seq", "tenant_id", "account_id", "payment_id", "payment_transaction_id", "transaction_type",
        F.lit("CANCELED").alias("status"), F.lit("INTERNAL").alias("error_code"), F.lit(UNSUPPORTED).alias("reason"),
        null_of("decimal(15,9)").alias("amount"),
    )


def checkout_enrich(checkouts: DataFrame, accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Checkouts as PURCHASE commands in the account's currency.

    The account must exist under the checkout's tenant (``UNKNOWN_ACCOUNT``
    otherwise); the amount is restated from minor units of that currency.
    """
    named = restrict_to(accounts, checkouts, [("tenant_id", "tenant_id"), ("account_id", "account_id")])
    acc = named.select(F.col("tenant_id").alias("_a_tenant"), F.col("account_id").alias("_a_account"),
                          F.col("currency").alias("_a_currency"), F.lit(True).alias("_a_found"))
    joined = checkouts.join(
        acc, (F.col("tenant_id") == F.col("_a_tenant")) & (F.col("account_id") == F.col("_a_account")), "left"
    )
    found = F.col("_a_found").isNotNull()
    joined = joined.withColumn("currency", F.when(found, F.col("_a_currency")))
    joined = A.with_factor(joined, currencies, name="_factor")
    # decimal(27,9) / decimal(5,0) is exact (scale 15), so fractional minor
    # units survive and are refused later as FRACTIONAL_MINOR_UNIT.
    amount = (F.col("amount").cast("decimal(27,9)") / F.col("_factor")).try_cast(schemas.COMMAND_AMOUNT)
    return joined.select(
        "seq", "requested_at", "tenant_id", "account_id", "payment_id", "payment_transaction_id", "payment_method_id",
        F.lit(PURCHASE).alias("transaction_type"),
        F.when(found, amount).alias("amount"),
        "currency",
        F.lit(True).alias("is_checkout"),
        F.when(~found, F.lit(UNKNOWN_ACCOUNT)).alias("reason"),
    )


def screen_checkouts(enriched: DataFrame, methods: DataFrame, settings: DataFrame, currencies: DataFrame) -> DataFrame:
    """Checkout commands with the purchase checks applied after the account
    check: UNKNOWN_ACCOUNT, UNKNOWN_METHOD, MISSING_SETTINGS, amount checks."""
    cmds = enriched.withColumnRenamed("reason", "account_reason")
    cmds = A.with_factor(cmds, currencies)
    cmds = resolve_settings(cmds, settings)
    cmds = cmds.withColumn("gate_reason", gate_reason(PAYMENT)).withColumn(
        "amount_reason", first_reason(*A.amount_checks())
    ).drop("s_hmac_key")
    cmds = route_purchases(cmds, decoded_methods(methods))
    return cmds.withColumn(
        "reason", F.coalesce(F.col("account_reason"), F.col("route_reason"), F.col("gate_reason"), F.col("amount_reason"))
    )


def screen_purchases(commands: DataFrame, methods: DataFrame, settings: DataFrame, currencies: DataFrame) -> DataFrame:
    """The purchase commands with all their checks, none of which needs the ledger."""
    purchases = commands.where(F.col("transaction_type") == PURCHASE).select(*COMMAND_COLUMNS)
    return screen_checkouts(purchases.withColumn("reason", F.lit(None).cast("string")), methods, settings, currencies)


# DuckDB statements over the stored tables that state the expected results,
# written the direct way: each refund or void counts its snapshot rows with a
# join on the payment and the time condition.
def _screening_sql(settled_ledger_sql: str) -> str:
    return f"""
WITH s AS (SELECT DISTINCT * FROM tenant_settings),
own AS (SELECT * FROM s WHERE tenant_id IS NOT NULL),
def AS (SELECT * FROM s WHERE tenant_id IS NULL),
m AS (SELECT payment_method_id, tenant_id, is_recurring, is_deleted, recurring_detail_reference,
             row_number() OVER (PARTITION BY payment_method_id ORDER BY record_id DESC) AS rn
      FROM payment_methods),
c AS (
  SELECT c.*, x.minor_factor,
         CASE WHEN o.tenant_id IS NOT NULL THEN o.has_api_key ELSE d.has_api_key END AS e_has_api_key,
         CASE WHEN o.tenant_id IS NOT NULL THEN o.merchant_account ELSE d.merchant_account END AS e_merchant_account,
         CASE WHEN o.tenant_id IS NOT NULL THEN o.return_url ELSE d.return_url END AS e_return_url,
         CASE WHEN o.tenant_id IS NOT NULL THEN o.capture_delay_hours ELSE d.capture_delay_hours END AS e_capture_delay,
         CASE WHEN o.tenant_id IS NOT NULL THEN o.region ELSE d.region END AS e_region,
         mm.payment_method_id AS m_id, mm.tenant_id AS m_tenant, mm.is_recurring AS m_rec, mm.is_deleted AS m_del,
         mm.recurring_detail_reference AS m_token
  FROM commands c
  LEFT JOIN currencies x ON x.currency = c.currency
  LEFT JOIN own o ON o.tenant_id = c.tenant_id
  LEFT JOIN def d ON TRUE
  LEFT JOIN m mm ON mm.rn = 1 AND c.transaction_type = 'PURCHASE' AND mm.payment_method_id = c.payment_method_id
),
checks AS (
  SELECT *,
         CASE WHEN transaction_type = 'PURCHASE' AND m_id IS NULL THEN 'UNKNOWN_METHOD' END AS route_reason,
         CASE WHEN NOT (coalesce(e_has_api_key, false) AND nullif(e_merchant_account, '') IS NOT NULL)
              THEN 'MISSING_SETTINGS' END AS gate_reason,
         CASE WHEN amount IS NULL THEN 'MISSING_AMOUNT' WHEN minor_factor IS NULL THEN 'UNKNOWN_CURRENCY'
              WHEN amount * minor_factor <> floor(amount * minor_factor) THEN 'FRACTIONAL_MINOR_UNIT'
              WHEN abs(amount) >= 1000000 THEN 'AMOUNT_OUT_OF_RANGE' END AS amount_reason
  FROM c
),
snapshot AS (
  SELECT tenant_id, payment_id, created_date, record_id, amount, currency, psp_reference
  FROM ({settled_ledger_sql})
  UNION ALL
  SELECT tenant_id, payment_id, requested_at, seq, CAST(amount AS DECIMAL(15, 9)), currency, NULL
  FROM checks WHERE transaction_type = 'PURCHASE' AND coalesce(route_reason, gate_reason, amount_reason) IS NULL
),
counted AS (
  SELECT k.seq, count(sn.record_id) AS n, any_value(sn.record_id) AS o_id, any_value(sn.amount) AS o_amount,
         any_value(sn.currency) AS o_currency, any_value(sn.psp_reference) AS o_psp
  FROM checks k
  LEFT JOIN snapshot sn ON sn.tenant_id = k.tenant_id AND sn.payment_id = k.payment_id
                       AND sn.created_date <= k.requested_at
  WHERE k.transaction_type IN ('REFUND', 'VOID')
  GROUP BY k.seq
),
own_checks AS (
  SELECT k.seq, k.tenant_id, k.payment_id, k.transaction_type, k.amount, k.currency, q.n,
         CASE WHEN q.n = 1 THEN q.o_id END AS original_record_id,
         CASE WHEN q.n = 1 THEN q.o_amount END AS original_amount,
         CASE WHEN q.n = 1 THEN q.o_currency END AS original_currency,
         CASE WHEN q.n = 1 THEN q.o_psp END AS original_psp_reference,
         CASE WHEN q.n > 1 THEN 'AMBIGUOUS_PAYMENT' WHEN q.n = 0 THEN 'NO_PURCHASE'
              WHEN k.transaction_type = 'REFUND' AND (k.amount IS NULL OR q.o_amount IS NULL) THEN 'MISSING_AMOUNT'
              WHEN k.transaction_type = 'REFUND' AND k.amount > q.o_amount THEN 'EXCEEDS_PURCHASE'
              WHEN k.transaction_type = 'REFUND' AND k.amount = 0 THEN 'ZERO_AMOUNT' END AS own_reason
  FROM checks k JOIN counted q ON q.seq = k.seq
),
screened AS (
  SELECT *,
         CASE WHEN seq > min(CASE WHEN own_reason IS NULL THEN seq END) OVER (PARTITION BY tenant_id, payment_id)
              THEN 'AMBIGUOUS_PAYMENT' ELSE own_reason END AS screen_reason
  FROM own_checks
),
verdicts AS (
  SELECT k.*, sc.screen_reason, sc.original_record_id, sc.original_amount, sc.original_currency,
         sc.original_psp_reference,
         CASE WHEN k.transaction_type IN ('AUTHORIZE', 'CAPTURE', 'CREDIT') THEN 'UNSUPPORTED'
              WHEN k.transaction_type NOT IN ('PURCHASE', 'REFUND', 'VOID') THEN 'UNKNOWN_TYPE'
              WHEN k.transaction_type = 'PURCHASE' THEN coalesce(k.route_reason, k.gate_reason, k.amount_reason)
              WHEN k.transaction_type = 'REFUND' THEN coalesce(sc.screen_reason, k.gate_reason, k.amount_reason)
              ELSE coalesce(sc.screen_reason, k.gate_reason) END AS reason
  FROM checks k LEFT JOIN screened sc ON sc.seq = k.seq
)"""


SCREENING_CTE = _screening_sql(L.SETTLED_LEDGER_SQL)

COMMAND_VERDICTS_SQL = SCREENING_CTE + """
SELECT seq, tenant_id, payment_id, payment_transaction_id, transaction_type, reason FROM verdicts
"""

REFUND_SCREENING_SQL = SCREENING_CTE + """
SELECT seq, tenant_id, payment_id, original_record_id, original_amount, original_psp_reference,
       screen_reason AS reason,
       list_filter([CASE WHEN amount < 0 THEN 'NEGATIVE_AMOUNT' END,
                    CASE WHEN original_currency <> currency THEN 'OTHER_CURRENCY' END], lambda x: x IS NOT NULL)
         AS warnings
FROM verdicts WHERE transaction_type = 'REFUND'
"""

VOID_SCREENING_SQL = SCREENING_CTE + """
SELECT seq, tenant_id, payment_id, original_record_id, original_psp_reference, screen_reason AS reason
FROM verdicts WHERE transaction_type = 'VOID'
"""

PURCHASE_ROUTING_SQL = SCREENING_CTE + """
SELECT seq, payment_method_id,
       CASE WHEN m_id IS NOT NULL THEN CASE WHEN m_rec IN (1, 49) THEN 'RECURRING' WHEN m_rec IN (0, 48) THEN 'ONE_TIME' END END
         AS method_kind,
       CASE WHEN m_id IS NOT NULL THEN CASE WHEN is_checkout THEN 'SESSION' ELSE 'TOKEN' END END AS route,
       m_token AS recurring_detail_reference,
       route_reason AS reason,
       list_filter([CASE WHEN m_id IS NOT NULL AND m_del IN (1, 49) THEN 'DELETED_METHOD' END,
                    CASE WHEN m_id IS NOT NULL AND m_tenant <> tenant_id THEN 'OTHER_TENANT_METHOD' END],
                   lambda x: x IS NOT NULL) AS warnings
FROM verdicts WHERE transaction_type = 'PURCHASE'
"""

UNSUPPORTED_COMMANDS_SQL = """
SELECT seq, tenant_id, account_id, payment_id, payment_transaction_id, transaction_type,
       'CANCELED' AS status, 'INTERNAL' AS error_code, 'UNSUPPORTED' AS reason, NULL::DECIMAL(15, 9) AS amount
FROM commands WHERE transaction_type IN ('AUTHORIZE', 'CAPTURE', 'CREDIT')
"""

CHECKOUT_ENRICH_SQL = """
SELECT k.seq, k.requested_at, k.tenant_id, k.account_id, k.payment_id, k.payment_transaction_id, k.payment_method_id,
       'PURCHASE' AS transaction_type,
       CASE WHEN a.account_id IS NOT NULL THEN TRY_CAST(CAST(k.amount AS DECIMAL(38, 9)) / x.minor_factor AS DECIMAL(18, 9)) END
         AS amount,
       a.currency, TRUE AS is_checkout,
       CASE WHEN a.account_id IS NULL THEN 'UNKNOWN_ACCOUNT' END AS reason
FROM checkouts k
LEFT JOIN accounts a ON a.account_id = k.account_id AND a.tenant_id = k.tenant_id
LEFT JOIN currencies x ON x.currency = a.currency
"""


_DELAY = ("CASE WHEN regexp_full_match(nullif(e_capture_delay, ''), '[+-]?[0-9]+') "
          "THEN TRY_CAST(e_capture_delay AS INTEGER) END")

CHECKOUT_SESSION_REQUESTS_SQL = SCREENING_CTE + f"""
SELECT seq, nullif(e_merchant_account, '') AS merchant_account, 'Web' AS channel, payment_transaction_id AS reference,
       nullif(e_return_url, '') AS return_url, CAST(amount * minor_factor AS BIGINT) AS amount_minor, currency,
       nullif(e_region, '') AS country_code, {_DELAY} AS capture_delay_hours, account_id AS shopper_reference,
       CASE WHEN m_rec IN (1, 49) THEN 'CardOnFile' END AS recurring_processing_model,
       CASE WHEN m_rec IN (1, 49) THEN 'Ecommerce' END AS shopper_interaction,
       CASE WHEN m_rec IN (1, 49) THEN TRUE END AS store_payment_method
FROM verdicts WHERE transaction_type = 'PURCHASE' AND is_checkout AND reason IS NULL
"""

TOKEN_CHARGE_REQUESTS_SQL = SCREENING_CTE + f"""
SELECT seq, CAST(amount * minor_factor AS BIGINT) AS amount_minor, currency, payment_transaction_id AS reference,
       account_id AS shopper_reference, nullif(e_return_url, '') AS return_url,
       nullif(e_merchant_account, '') AS merchant_account, 'ContAuth' AS shopper_interaction,
       'CardOnFile' AS recurring_processing_model, m_token AS recurring_detail_reference,
       {_DELAY} AS capture_delay_hours
FROM verdicts WHERE transaction_type = 'PURCHASE' AND NOT is_checkout AND reason IS NULL
"""

REFUND_REQUESTS_SQL = SCREENING_CTE + """
SELECT seq, original_psp_reference, CAST(amount * minor_factor AS BIGINT) AS amount_minor, currency,
       nullif(e_merchant_account, '') AS merchant_account, payment_transaction_id AS reference
FROM verdicts WHERE transaction_type = 'REFUND' AND reason IS NULL
"""

REVERSAL_REQUESTS_SQL = SCREENING_CTE + """
SELECT seq, original_psp_reference, nullif(e_merchant_account, '') AS merchant_account,
       payment_transaction_id AS reference
FROM verdicts WHERE transaction_type = 'VOID' AND reason IS NULL
"""

CHECKOUT_PROCESSING_SQL = """
WITH s AS (SELECT DISTINCT * FROM tenant_settings),
own AS (SELECT * FROM s WHERE tenant_id IS NOT NULL),
def AS (SELECT * FROM s WHERE tenant_id IS NULL),
m AS (SELECT payment_method_id, row_number() OVER (PARTITION BY payment_method_id ORDER BY record_id DESC) AS rn
      FROM payment_methods),
enriched AS (""" + CHECKOUT_ENRICH_SQL + """),
c AS (
  SELECT e.*, x.minor_factor, mm.payment_method_id AS m_id,
         coalesce(CASE WHEN o.tenant_id IS NOT NULL THEN o.has_api_key ELSE d.has_api_key END, false)
         AND nullif(CASE WHEN o.tenant_id IS NOT NULL THEN o.merchant_account ELSE d.merchant_account END, '')
             IS NOT NULL AS ready
  FROM enriched e
  LEFT JOIN currencies x ON x.currency = e.currency
  LEFT JOIN own o ON o.tenant_id = e.tenant_id
  LEFT JOIN def d ON TRUE
  LEFT JOIN m mm ON mm.rn = 1 AND mm.payment_method_id = e.payment_method_id
),
v AS (
  SELECT *, coalesce(reason,
           CASE WHEN m_id IS NULL THEN 'UNKNOWN_METHOD' END,
           CASE WHEN NOT ready THEN 'MISSING_SETTINGS' END,
           CASE WHEN amount IS NULL THEN 'MISSING_AMOUNT' WHEN minor_factor IS NULL THEN 'UNKNOWN_CURRENCY'
                WHEN amount * minor_factor <> floor(amount * minor_factor) THEN 'FRACTIONAL_MINOR_UNIT'
                WHEN abs(amount) >= 1000000 THEN 'AMOUNT_OUT_OF_RANGE' END) AS verdict
  FROM c
),
replies AS (SELECT DISTINCT * FROM gateway_replies),
per_key AS (
  SELECT tenant_id, payment_transaction_id, count(*) AS n, any_value(kind) AS kind,
         any_value(session_id) AS session_id, any_value(merchant_order_reference) AS mor,
         any_value(session_data) AS session_data,
         any_value(session_id IS NULL AND merchant_order_reference IS NULL AND session_data IS NULL
                   AND psp_reference IS NULL) AS failed
  FROM replies GROUP BY ALL
)
SELECT v.seq AS record_id, v.account_id, v.payment_id, v.payment_transaction_id, 'PURCHASE' AS transaction_type,
       'PENDING' AS transaction_status, CAST(v.amount AS DECIMAL(15, 9)) AS amount, v.currency,
       CASE WHEN k.n = 1 AND NOT k.failed AND k.kind = 'SESSION' THEN k.session_id END AS session_id,
       NULL::VARCHAR AS psp_result, NULL::VARCHAR AS psp_reference, NULL::VARCHAR AS auth_code,
       NULL::VARCHAR AS result_code, NULL::VARCHAR AS refusal_reason,
       CASE WHEN k.n = 1 AND NOT k.failed AND k.kind = 'SESSION' THEN k.mor END AS reference,
       NULL::VARCHAR AS psp_error_codes, NULL::VARCHAR AS payment_internal_ref, NULL::VARCHAR AS form_url,
       NULL::DECIMAL(15, 9) AS dcc_amount, NULL::VARCHAR AS dcc_currency, NULL::VARCHAR AS dcc_signature,
       NULL::VARCHAR AS issuer_url, NULL::VARCHAR AS md, NULL::VARCHAR AS pa_request,
       CASE WHEN k.n = 1 AND NOT k.failed AND k.kind = 'SESSION'
            THEN CASE WHEN k.session_data IS NULL THEN NULL ELSE to_json(MAP {'sessionData': k.session_data})::VARCHAR END
       END AS additional_data,
       v.requested_at AS created_date, v.tenant_id
FROM v LEFT JOIN per_key k ON k.tenant_id = v.tenant_id AND k.payment_transaction_id = v.payment_transaction_id
WHERE v.verdict IS NULL
"""
