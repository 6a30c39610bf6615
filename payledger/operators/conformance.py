"""Load conformance: what the database and enum parsing would refuse.

Each check is a column expression, so one pass over a table builds an array
of the row's violations (``array_compact`` of ``when`` expressions) and
``inline`` turns it into violation rows.  Repeated keys are found with a
grouped count joined back on the key -- a partial aggregation, so a hot key
never travels as more than one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions.columns import out_of_ledger_range

NULL_REQUIRED = "NULL_REQUIRED"
TOO_LONG = "TOO_LONG"
UNKNOWN_TYPE = "UNKNOWN_TYPE"
UNKNOWN_STATUS = "UNKNOWN_STATUS"
UNKNOWN_CURRENCY = "UNKNOWN_CURRENCY"
BAD_FLAG = "BAD_FLAG"
AMOUNT_OUT_OF_RANGE = "AMOUNT_OUT_OF_RANGE"
DUPLICATE_KEY = "DUPLICATE_KEY"
DUPLICATE_METHOD_ID = "DUPLICATE_METHOD_ID"
DUPLICATE_TRANSACTION = "DUPLICATE_TRANSACTION"

FLAG_VALUES = (0, 1, 48, 49)

# Declared column lengths of the stored tables (characters).
RESPONSES_LENGTHS = {
    "account_id": 36, "payment_id": 36, "payment_transaction_id": 36, "tenant_id": 36, "session_id": 36,
    "transaction_type": 32, "transaction_status": 32,
    "currency": 3, "dcc_currency": 3,
    "form_url": 1024, "issuer_url": 1024,
    "psp_result": 64, "psp_reference": 64, "auth_code": 64, "result_code": 64, "refusal_reason": 64,
    "reference": 64, "psp_error_codes": 64, "payment_internal_ref": 64, "dcc_signature": 64,
}
NOTIFICATIONS_LENGTHS = {
    "account_id": 36, "payment_id": 36, "payment_transaction_id": 36, "tenant_id": 36,
    "transaction_type": 32, "currency": 3,
    "event_code": 64, "merchant_account_code": 64, "merchant_reference": 64, "original_reference": 64,
    "payment_method": 64, "psp_reference": 255, "operations": 1024,
}
METHODS_LENGTHS = {"account_id": 36, "payment_method_id": 36, "recurring_detail_reference": 36, "tenant_id": 36}
COMMAND_ID_COLUMNS = ["tenant_id", "account_id", "payment_id", "payment_transaction_id", "payment_method_id"]

RESPONSES_REQUIRED = ["record_id", "account_id", "payment_id", "payment_transaction_id", "transaction_type",
                      "transaction_status", "created_date", "tenant_id"]
NOTIFICATIONS_REQUIRED = ["record_id", "success", "created_date"]
METHODS_REQUIRED = ["record_id", "account_id", "payment_method_id", "is_recurring", "is_default", "is_deleted",
                    "created_date", "updated_date", "tenant_id"]
COMMANDS_REQUIRED = ["seq", "requested_at", "tenant_id", "account_id", "payment_id", "payment_transaction_id",
                     "transaction_type"]

LEDGER_TYPES = ("PURCHASE", "REFUND", "VOID")
LEDGER_STATUSES = ("PENDING", "PROCESSED", "ERROR")
COMMAND_TYPES = ("PURCHASE", "REFUND", "VOID", "AUTHORIZE", "CAPTURE", "CREDIT")


def _v(cond: Column, column: str, violation: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(column).alias("column_name"), F.lit(violation).alias("violation")))


def nulls(required: list[str]) -> list[Column]:
    return [_v(F.col(c).isNull(), c, NULL_REQUIRED) for c in required]


def lengths(limits: dict[str, int]) -> list[Column]:
    return [_v(F.length(c) > n, c, TOO_LONG) for c, n in limits.items()]


def flags(columns: list[str]) -> list[Column]:
    return [_v(F.col(c).isNotNull() & ~F.col(c).isin(*FLAG_VALUES), c, BAD_FLAG) for c in columns]


def enum(column: str, allowed: tuple, violation: str) -> Column:
    return _v(F.col(column).isNotNull() & ~F.col(column).isin(*allowed), column, violation)


def known_currency(df: DataFrame, currencies: DataFrame, columns: list[str]) -> tuple[DataFrame, list[Column]]:
    """Attach a known-currency flag per column; returns the frame and checks."""
    checks = []
    for c in columns:
        flag = f"_known_{c}"
        dim = currencies.select(F.col("currency").alias(f"_cur_{c}"), F.lit(True).alias(flag))
        df = df.join(dim, F.col(c) == F.col(f"_cur_{c}"), "left").drop(f"_cur_{c}")
        checks.append(_v(F.col(c).isNotNull() & F.col(flag).isNull(), c, UNKNOWN_CURRENCY))
    return df, checks


def repeated(df: DataFrame, key: str, violation: str, flag: str) -> tuple[DataFrame, Column]:
    """Flag rows whose non-null ``key`` appears more than once."""
    counts = (
        df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"_rk_{flag}")).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select(f"_rk_{flag}", F.lit(True).alias(flag))
    )
    out = df.join(counts, F.col(key) == F.col(f"_rk_{flag}"), "left").drop(f"_rk_{flag}")
    return out, _v(F.col(flag).isNotNull(), key, violation)


def checked(df: DataFrame, id_col: str, checks: list[Column]) -> DataFrame:
    """The input columns plus ``_violations``, an array of (column, violation)."""
    return df.withColumn("_violations", F.array_compact(F.array(*checks)))


def violations(checked_df: DataFrame, id_col: str) -> DataFrame:
    return checked_df.select(F.col(id_col).alias("record_id"), F.inline("_violations")).distinct()


def quarantine(checked_df: DataFrame, columns: list[str]) -> DataFrame:
    return checked_df.where(F.size("_violations") > 0).select(*columns)


def clean(checked_df: DataFrame, columns: list[str]) -> DataFrame:
    return checked_df.where(F.size("_violations") == 0).select(*columns)


def check_responses(responses: DataFrame, currencies: DataFrame) -> DataFrame:
    cols = responses.columns
    df, cur = known_currency(responses, currencies, ["currency", "dcc_currency"])
    df, dup = repeated(df, "record_id", DUPLICATE_KEY, "_dup_key")
    checks = (
        nulls(RESPONSES_REQUIRED) + lengths(RESPONSES_LENGTHS)
        + [enum("transaction_type", LEDGER_TYPES, UNKNOWN_TYPE), enum("transaction_status", LEDGER_STATUSES, UNKNOWN_STATUS)]
        + cur + [dup]
    )
    return checked(df, "record_id", checks).select(*cols, "_violations")


def check_notifications(notifications: DataFrame, currencies: DataFrame) -> DataFrame:
    cols = notifications.columns
    df, cur = known_currency(notifications, currencies, ["currency"])
    df, dup = repeated(df, "record_id", DUPLICATE_KEY, "_dup_key")
    checks = nulls(NOTIFICATIONS_REQUIRED) + lengths(NOTIFICATIONS_LENGTHS) + flags(["success"]) + cur + [dup]
    return checked(df, "record_id", checks).select(*cols, "_violations")


def check_payment_methods(methods: DataFrame) -> DataFrame:
    cols = methods.columns
    df, dup = repeated(methods, "record_id", DUPLICATE_KEY, "_dup_key")
    df, dup_id = repeated(df, "payment_method_id", DUPLICATE_METHOD_ID, "_dup_method")
    checks = (
        nulls(METHODS_REQUIRED) + lengths(METHODS_LENGTHS)
        + flags(["is_recurring", "is_default", "is_deleted"]) + [dup, dup_id]
    )
    return checked(df, "record_id", checks).select(*cols, "_violations")


def check_commands(commands: DataFrame, currencies: DataFrame) -> DataFrame:
    cols = commands.columns
    df, cur = known_currency(commands, currencies, ["currency"])
    df, dup = repeated(df, "seq", DUPLICATE_KEY, "_dup_key")
    df, dup_txn = repeated(df, "payment_transaction_id", DUPLICATE_TRANSACTION, "_dup_txn")
    checks = (
        nulls(COMMANDS_REQUIRED) + lengths({c: 36 for c in COMMAND_ID_COLUMNS})
        + [enum("transaction_type", COMMAND_TYPES, UNKNOWN_TYPE)] + cur
        + [_v(out_of_ledger_range("amount"), "amount", AMOUNT_OUT_OF_RANGE), dup, dup_txn]
    )
    return checked(df, "seq", checks).select(*cols, "_violations")


def _duck_checks(table: str, id_col: str, required: list[str], limits: dict[str, int], extra: list[str]) -> str:
    parts = [f"SELECT {id_col} AS record_id, '{c}' AS column_name, 'NULL_REQUIRED' AS violation FROM {table} "
             f"WHERE {c} IS NULL" for c in required]
    parts += [f"SELECT {id_col}, '{c}', 'TOO_LONG' FROM {table} WHERE length({c}) > {n}" for c, n in limits.items()]
    parts += extra
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _duck_repeated(table: str, id_col: str, key: str, violation: str) -> str:
    return (f"SELECT {id_col}, '{key}', '{violation}' FROM {table} WHERE {key} IN "
            f"(SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")


def _duck_currency(table: str, id_col: str, c: str) -> str:
    return (f"SELECT {id_col}, '{c}', 'UNKNOWN_CURRENCY' FROM {table} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT currency FROM currencies)")


# DuckDB statements over the stored tables that state the expected violations.
CONFORMANCE_RESPONSES_SQL = _duck_checks("responses", "record_id", RESPONSES_REQUIRED, RESPONSES_LENGTHS, [
    "SELECT record_id, 'transaction_type', 'UNKNOWN_TYPE' FROM responses "
    "WHERE transaction_type NOT IN ('PURCHASE', 'REFUND', 'VOID')",
    "SELECT record_id, 'transaction_status', 'UNKNOWN_STATUS' FROM responses "
    "WHERE transaction_status NOT IN ('PENDING', 'PROCESSED', 'ERROR')",
    _duck_currency("responses", "record_id", "currency"),
    _duck_currency("responses", "record_id", "dcc_currency"),
    _duck_repeated("responses", "record_id", "record_id", "DUPLICATE_KEY"),
])

CONFORMANCE_NOTIFICATIONS_SQL = _duck_checks("notifications", "record_id", NOTIFICATIONS_REQUIRED, NOTIFICATIONS_LENGTHS, [
    "SELECT record_id, 'success', 'BAD_FLAG' FROM notifications WHERE success NOT IN (0, 1, 48, 49)",
    _duck_currency("notifications", "record_id", "currency"),
    _duck_repeated("notifications", "record_id", "record_id", "DUPLICATE_KEY"),
])

CONFORMANCE_PAYMENT_METHODS_SQL = _duck_checks("payment_methods", "record_id", METHODS_REQUIRED, METHODS_LENGTHS, [
    *[f"SELECT record_id, '{c}', 'BAD_FLAG' FROM payment_methods WHERE {c} NOT IN (0, 1, 48, 49)"
      for c in ("is_recurring", "is_default", "is_deleted")],
    _duck_repeated("payment_methods", "record_id", "record_id", "DUPLICATE_KEY"),
    _duck_repeated("payment_methods", "record_id", "payment_method_id", "DUPLICATE_METHOD_ID"),
])

CONFORMANCE_COMMANDS_SQL = _duck_checks("commands", "seq", COMMANDS_REQUIRED, {c: 36 for c in COMMAND_ID_COLUMNS}, [
    "SELECT seq, 'transaction_type', 'UNKNOWN_TYPE' FROM commands "
    "WHERE transaction_type NOT IN ('PURCHASE', 'REFUND', 'VOID', 'AUTHORIZE', 'CAPTURE', 'CREDIT')",
    _duck_currency("commands", "seq", "currency"),
    "SELECT seq, 'amount', 'AMOUNT_OUT_OF_RANGE' FROM commands WHERE abs(amount) >= 1000000",
    _duck_repeated("commands", "seq", "seq", "DUPLICATE_KEY"),
    _duck_repeated("commands", "seq", "payment_transaction_id", "DUPLICATE_TRANSACTION"),
])
