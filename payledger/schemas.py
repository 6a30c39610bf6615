"""Declared schemas of the stored ledger tables and the batch input tables.

Stored flags are ``smallint`` (two encodings are in use: 1/0 and the ASCII
codes 49/48); readers decode them to booleans.  Timestamps are wall-clock UTC
without zone.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
NTZ = T.TimestampNTZType()
FLAG = T.ShortType()
BOOL = T.BooleanType()
LEDGER_AMOUNT = T.DecimalType(15, 9)
COMMAND_AMOUNT = T.DecimalType(18, 9)
TOTAL_AMOUNT = T.DecimalType(25, 9)
MINOR_FACTOR = T.DecimalType(5, 0)
PROPS = T.MapType(S, S)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RESPONSES = _struct(
    ("record_id", L), ("account_id", S), ("payment_id", S), ("payment_transaction_id", S),
    ("transaction_type", S), ("transaction_status", S), ("amount", LEDGER_AMOUNT), ("currency", S),
    ("session_id", S), ("psp_result", S), ("psp_reference", S), ("auth_code", S), ("result_code", S),
    ("refusal_reason", S), ("reference", S), ("psp_error_codes", S), ("payment_internal_ref", S),
    ("form_url", S), ("dcc_amount", LEDGER_AMOUNT), ("dcc_currency", S), ("dcc_signature", S),
    ("issuer_url", S), ("md", S), ("pa_request", S), ("additional_data", S), ("created_date", NTZ),
    ("tenant_id", S),
)

NOTIFICATIONS = _struct(
    ("record_id", L), ("account_id", S), ("payment_id", S), ("payment_transaction_id", S),
    ("transaction_type", S), ("amount", LEDGER_AMOUNT), ("currency", S), ("event_code", S),
    ("event_date", NTZ), ("merchant_account_code", S), ("merchant_reference", S), ("operations", S),
    ("original_reference", S), ("payment_method", S), ("psp_reference", S), ("reason", S),
    ("success", FLAG), ("additional_data", S), ("created_date", NTZ), ("tenant_id", S),
)

PAYMENT_METHODS = _struct(
    ("record_id", L), ("account_id", S), ("payment_method_id", S), ("is_recurring", FLAG),
    ("is_default", FLAG), ("is_deleted", FLAG), ("recurring_detail_reference", S),
    ("additional_data", S), ("created_date", NTZ), ("updated_date", NTZ), ("tenant_id", S),
)

HPP_REQUESTS = _struct(
    ("record_id", L), ("account_id", S), ("payment_id", S), ("payment_transaction_id", S),
    ("transaction_external_key", S), ("additional_data", S), ("created_date", NTZ), ("tenant_id", S),
)

WEBHOOKS = _struct(("seq", L), ("received_at", NTZ), ("body", S))

COMMANDS = _struct(
    ("seq", L), ("requested_at", NTZ), ("tenant_id", S), ("account_id", S), ("payment_id", S),
    ("payment_transaction_id", S), ("payment_method_id", S), ("transaction_type", S),
    ("amount", COMMAND_AMOUNT), ("currency", S), ("is_checkout", BOOL),
)

CHECKOUTS = _struct(
    ("seq", L), ("requested_at", NTZ), ("tenant_id", S), ("account_id", S), ("payment_id", S),
    ("payment_transaction_id", S), ("payment_method_id", S), ("amount", COMMAND_AMOUNT),
)

METHOD_CHANGES = _struct(
    ("seq", L), ("requested_at", NTZ), ("action", S), ("tenant_id", S), ("account_id", S),
    ("payment_method_id", S), ("set_default", BOOL), ("method_properties", PROPS),
    ("call_properties", PROPS),
)

GATEWAY_REPLIES = _struct(
    ("tenant_id", S), ("payment_transaction_id", S), ("kind", S), ("session_id", S),
    ("merchant_order_reference", S), ("session_data", S), ("psp_reference", S),
    ("additional_data", PROPS),
)

TENANT_SETTINGS = _struct(
    ("tenant_id", S), ("has_api_key", BOOL), ("hmac_key", S), ("merchant_account", S),
    ("return_url", S), ("capture_delay_hours", S), ("environment", S), ("region", S),
)

ACCOUNTS = _struct(("account_id", S), ("tenant_id", S), ("currency", S))

PAYMENTS = _struct(("payment_id", S), ("tenant_id", S), ("account_id", S), ("payment_method_id", S))

CURRENCIES = _struct(("currency", S), ("minor_factor", MINOR_FACTOR))

TABLES = {
    "responses": RESPONSES,
    "notifications": NOTIFICATIONS,
    "payment_methods": PAYMENT_METHODS,
    "hpp_requests": HPP_REQUESTS,
    "webhooks": WEBHOOKS,
    "webhook_archive": WEBHOOKS,
    "commands": COMMANDS,
    "checkouts": CHECKOUTS,
    "method_changes": METHOD_CHANGES,
    "gateway_replies": GATEWAY_REPLIES,
    "tenant_settings": TENANT_SETTINGS,
    "accounts": ACCOUNTS,
    "payments": PAYMENTS,
    "currencies": CURRENCIES,
}

# Stored ledger columns in table order; the settled ledger and new ledger rows
# keep exactly this layout.
LEDGER_COLUMNS = [f.name for f in RESPONSES.fields]
NOTIFICATION_COLUMNS = [f.name for f in NOTIFICATIONS.fields]
METHOD_COLUMNS = [f.name for f in PAYMENT_METHODS.fields]
