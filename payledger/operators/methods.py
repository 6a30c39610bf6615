"""Stored payment methods: listings, lookups, registration, deletion, tokens.

The method table is append-only here as well: deletion flags and recurring
tokens are derived from the stored rows plus the batch of calls and the
notification log, and each job returns the whole updated table.  Lookups by
method id reduce the table to one row per id with a partial aggregation
(``max_by`` on ``record_id``) before any join, so exports that repeat an id
never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger import schemas
from payledger.functions.columns import drop_missing_values, json_bag, lookup, sorted_json
from payledger.operators.common import null_of, restrict_to
from payledger.operators.ledger import duck_json_map
from payledger.operators.tenants import REGISTRATION, gate_reason, resolve_settings

DUPLICATE_METHOD = "DUPLICATE_METHOD"
RECURRING_SWITCH = "enableRecurring"
TOKEN_KEY = "recurring.recurringDetailReference"
TOKEN_TEXT = r'"recurring\.recurringDetailReference"\s*:\s*"'


def newest_per(df: DataFrame, key: list[str], order: str = "record_id") -> DataFrame:
    """The row with the highest ``order`` per ``key`` (a partial aggregation)."""
    payload = [c for c in df.columns if c not in key]
    agg = df.groupBy(*key).agg(F.max_by(F.struct(*payload), F.col(order)).alias("_row"))
    return agg.select(*key, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*df.columns)


def active_methods(methods: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Undeleted methods as the host lists them: the newest row per method id
    represents it, and only a row whose deleted flag is false is listed.

    With ``keys`` (tenant_id, account_id) only those accounts' methods are
    listed.
    """
    newest = newest_per(methods.select("payment_method_id", "record_id", "tenant_id", "account_id",
                                       "is_default", "is_deleted"), ["payment_method_id"])
    if keys is not None:
        # Only now: the newest row of a method may belong to another account.
        newest = newest.join(keys.select("tenant_id", "account_id").distinct(), ["tenant_id", "account_id"], "left_semi")
    return newest.where(F.col("is_deleted") == F.lit(False)).select(
        "tenant_id", "account_id", "payment_method_id", "is_default",
        null_of("string").alias("external_payment_method_id"),
    )


def latest_active_method(methods: DataFrame) -> DataFrame:
    """Newest undeleted row per method id (deleted rows are dropped first)."""
    kept = methods.where(F.col("is_deleted") == F.lit(False))
    return newest_per(kept, ["payment_method_id"])


def method_detail(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """Default flag and properties of every (tenant, method) the payments name.

    A key whose newest row is missing or deleted is a miss: found false, not
    default, no properties.
    """
    keys = payments.select("tenant_id", "payment_method_id").distinct()
    newest = newest_per(methods.select("tenant_id", "payment_method_id", "record_id", "is_default", "is_deleted",
                                       "additional_data"), ["tenant_id", "payment_method_id"])
    joined = keys.join(newest, ["tenant_id", "payment_method_id"], "left")
    found = F.col("record_id").isNotNull() & ~F.coalesce(F.col("is_deleted"), F.lit(False))
    return joined.select(
        "tenant_id", "payment_method_id",
        found.alias("found"),
        F.when(found, F.col("is_default")).otherwise(F.lit(False)).alias("is_default"),
        F.when(found, json_bag("additional_data")).alias("properties"),
    )


def soft_delete(methods: DataFrame, changes: DataFrame, respect_time: bool = False) -> DataFrame:
    """Mark methods deleted by DELETE calls of the same tenant and method id.

    With ``respect_time`` a call only deletes rows created at or before it.
    Repeated calls collapse to one key (the latest call time), so the join has
    one row per key on the call side.
    """
    calls = (
        changes.where(F.col("action") == "DELETE")
        .groupBy(F.col("tenant_id").alias("_d_tenant"), F.col("payment_method_id").alias("_d_method"))
        .agg(F.max("requested_at").alias("_d_at"))
    )
    joined = methods.join(
        calls, (F.col("tenant_id") == F.col("_d_tenant")) & (F.col("payment_method_id") == F.col("_d_method")), "left"
    )
    hit = F.col("_d_tenant").isNotNull()
    if respect_time:
        hit = hit & (F.col("created_date") <= F.col("_d_at"))
    return joined.withColumn("is_deleted", F.when(hit, F.lit(True)).otherwise(F.col("is_deleted"))).select(*methods.columns)


def carried_tokens(notifications: DataFrame) -> DataFrame:
    """Notifications whose additional data carries a token: a non-empty JSON
    string, not a number."""
    token = lookup(json_bag("additional_data"), TOKEN_KEY)
    return notifications.select("tenant_id", "payment_id", "created_date", "record_id", token.alias("token")).where(
        F.col("token").isNotNull() & (F.col("token") != "") & F.col("additional_data").rlike(TOKEN_TEXT)
    )


def winning_tokens(notifications: DataFrame, payments: DataFrame) -> DataFrame:
    """Per (tenant, method): the token of the last carrying notification by
    (created_date, record_id), whatever its success."""
    carried = carried_tokens(notifications)
    pay = payments.select("tenant_id", "payment_id", "payment_method_id")
    with_method = carried.join(pay, ["tenant_id", "payment_id"], "inner")
    return with_method.groupBy("tenant_id", "payment_method_id").agg(
        F.max_by(F.struct("token", "created_date", "record_id"), F.struct("created_date", "record_id")).alias("_w")
    ).select(
        "tenant_id", "payment_method_id",
        F.col("_w.token").alias("recurring_detail_reference"),
        F.col("_w.created_date").alias("last_created_date"),
        F.col("_w.record_id").alias("last_record_id"),
    )


def token_capture(methods: DataFrame, notifications: DataFrame, payments: DataFrame) -> DataFrame:
    """Set each method's token from the winning notification, deleted or not."""
    won = winning_tokens(notifications, payments).select(
        F.col("tenant_id").alias("_t_tenant"), F.col("payment_method_id").alias("_t_method"),
        F.col("recurring_detail_reference").alias("_t_token"),
    )
    joined = methods.join(
        won, (F.col("tenant_id") == F.col("_t_tenant")) & (F.col("payment_method_id") == F.col("_t_method")), "left"
    )
    return joined.withColumn(
        "recurring_detail_reference",
        F.when(F.col("_t_tenant").isNotNull(), F.col("_t_token")).otherwise(F.col("recurring_detail_reference")),
    ).select(*methods.columns)


def merged_properties(method_props: str = "method_properties", call_props: str = "call_properties") -> Column:
    """Call properties over method properties, null and empty values dropped;
    null when nothing is left."""
    empty = F.create_map().cast(schemas.PROPS)
    m = drop_missing_values(F.coalesce(F.col(method_props), empty))
    c = drop_missing_values(F.coalesce(F.col(call_props), empty))
    only_method = F.map_filter(m, lambda k, v: ~F.array_contains(F.map_keys(c), k))
    merged = F.map_concat(only_method, c)
    return F.when(F.size(merged) > 0, merged)


def properties_pack(changes: DataFrame) -> DataFrame:
    """One merged property bag per ADD call, as a map and as sorted JSON."""
    adds = changes.where(F.col("action") == "ADD").select("seq", merged_properties().alias("properties"))
    return adds.select("seq", "properties", sorted_json("properties").alias("properties_json"))


def method_registrations(changes: DataFrame, methods: DataFrame, settings: DataFrame) -> DataFrame:
    """Every ADD call with its verdict and the method row it would add.

    Refusals: ``MISSING_SETTINGS`` (registration needs), then
    ``DUPLICATE_METHOD`` when the id is stored (any tenant, deleted or not)
    or an earlier accepted ADD of the batch has it.
    """
    adds = changes.where(F.col("action") == "ADD")
    gated = resolve_settings(adds, settings).withColumn("_gate", gate_reason(REGISTRATION))
    gated = gated.drop(*[c for c in gated.columns if c.startswith("s_")])
    # Only stored ids the batch adds again matter.
    named = restrict_to(methods, adds, [("payment_method_id", "payment_method_id")])
    stored_ids = named.select(F.col("payment_method_id").alias("_stored_id")).distinct()
    flagged = gated.join(stored_ids, F.col("payment_method_id") == F.col("_stored_id"), "left")
    candidate = F.col("_gate").isNull() & F.col("_stored_id").isNull()
    first_in_batch = F.row_number().over(
        Window.partitionBy("payment_method_id", candidate).orderBy("seq")
    ) == 1
    reason = (
        F.when(F.col("_gate").isNotNull(), F.col("_gate"))
        .when(~candidate | ~first_in_batch, F.lit(DUPLICATE_METHOD))
    )
    props = merged_properties()
    return flagged.select(
        "seq", "requested_at", "tenant_id", "account_id", "payment_method_id", "set_default",
        reason.alias("reason"), props.alias("_props"),
    ).select(
        "seq", "reason",
        F.col("seq").alias("record_id"),
        "account_id", "payment_method_id",
        F.coalesce(lookup("_props", RECURRING_SWITCH) == F.lit("true"), F.lit(False)).alias("is_recurring"),
        F.col("set_default").alias("is_default"),
        F.lit(False).alias("is_deleted"),
        null_of("string").alias("recurring_detail_reference"),
        sorted_json("_props").alias("additional_data"),
        F.col("requested_at").alias("created_date"),
        F.col("requested_at").alias("updated_date"),
        "tenant_id",
    )


def accepted_method_rows(registrations: DataFrame) -> DataFrame:
    return registrations.where(F.col("reason").isNull()).select(*schemas.METHOD_COLUMNS)


def refused_registrations(registrations: DataFrame) -> DataFrame:
    return registrations.where(F.col("reason").isNotNull()).select("seq", "reason")


def methods_refresh(methods: DataFrame, changes: DataFrame, settings: DataFrame,
                    notifications: DataFrame, payments: DataFrame, registrations: DataFrame | None = None) -> DataFrame:
    """The current method table: stored rows plus accepted adds, then timed
    deletes, then tokens from notifications."""
    regs = registrations if registrations is not None else method_registrations(changes, methods, settings)
    combined = methods.select(*schemas.METHOD_COLUMNS).unionByName(accepted_method_rows(regs))
    deleted = soft_delete(combined, changes, respect_time=True)
    return token_capture(deleted, notifications, payments)


def _duck_flag(c: str) -> str:
    return f"CASE WHEN {c} IN (1, 49) THEN TRUE WHEN {c} IN (0, 48) THEN FALSE END"


_DECODED_METHODS = f"""
SELECT record_id, account_id, payment_method_id, {_duck_flag('is_recurring')} AS is_recurring,
       {_duck_flag('is_default')} AS is_default, {_duck_flag('is_deleted')} AS is_deleted,
       recurring_detail_reference, additional_data, created_date, updated_date, tenant_id
FROM payment_methods"""

# DuckDB statements over the stored tables that state the expected results.
ACTIVE_METHODS_SQL = f"""
SELECT tenant_id, account_id, payment_method_id, is_default, NULL::VARCHAR AS external_payment_method_id
FROM (SELECT *, row_number() OVER (PARTITION BY payment_method_id ORDER BY record_id DESC) AS rn
      FROM ({_DECODED_METHODS}))
WHERE rn = 1 AND is_deleted = FALSE
"""

LATEST_ACTIVE_METHOD_SQL = f"""
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY payment_method_id ORDER BY record_id DESC) AS rn
      FROM ({_DECODED_METHODS}) WHERE is_deleted = FALSE)
WHERE rn = 1
"""

METHOD_DELETE_SQL = f"""
SELECT m.* REPLACE (CASE WHEN EXISTS (SELECT 1 FROM method_changes c WHERE c.action = 'DELETE'
                                       AND c.tenant_id = m.tenant_id AND c.payment_method_id = m.payment_method_id)
                         THEN TRUE ELSE m.is_deleted END AS is_deleted)
FROM ({_DECODED_METHODS}) m
"""

TOKEN_CAPTURE_SQL = f"""
WITH carried AS (
  SELECT n.tenant_id, p.payment_method_id, n.created_date, n.record_id,
         CASE WHEN CASE WHEN json_valid(n.additional_data) THEN json_type(n.additional_data) = 'OBJECT' ELSE false END
              THEN json_extract_string(n.additional_data, '$."recurring.recurringDetailReference"') END AS token
  FROM notifications n JOIN payments p ON p.tenant_id = n.tenant_id AND p.payment_id = n.payment_id
), won AS (
  SELECT tenant_id, payment_method_id, token
  FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, payment_method_id
                                     ORDER BY created_date DESC, record_id DESC) AS rn
        FROM carried WHERE token IS NOT NULL AND token <> '')
  WHERE rn = 1
)
SELECT m.* REPLACE (CASE WHEN w.tenant_id IS NOT NULL THEN w.token ELSE m.recurring_detail_reference END
                    AS recurring_detail_reference)
FROM ({_DECODED_METHODS}) m
LEFT JOIN won w ON w.tenant_id = m.tenant_id AND w.payment_method_id = m.payment_method_id
"""

METHOD_DETAIL_SQL = """
WITH keys AS (SELECT DISTINCT tenant_id, payment_method_id FROM payments),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, payment_method_id ORDER BY record_id DESC) AS rn
                 FROM payment_methods) WHERE rn = 1
)
SELECT k.tenant_id, k.payment_method_id,
       n.record_id IS NOT NULL AND NOT coalesce(n.is_deleted IN (1, 49), false) AS found,
       CASE WHEN n.record_id IS NOT NULL AND NOT coalesce(n.is_deleted IN (1, 49), false)
            THEN CASE WHEN n.is_default IN (1, 49) THEN TRUE WHEN n.is_default IN (0, 48) THEN FALSE END
            ELSE FALSE END AS is_default,
       CASE WHEN n.record_id IS NOT NULL AND NOT coalesce(n.is_deleted IN (1, 49), false)
            THEN __JSON_MAP__ END AS properties
FROM keys k LEFT JOIN newest n ON n.tenant_id = k.tenant_id AND n.payment_method_id = k.payment_method_id
""".replace("__JSON_MAP__", duck_json_map("n.additional_data"))


def _duck_merged(method_props: str, call_props: str) -> str:
    """DuckDB text: call properties over method properties, null and empty
    values dropped."""
    def clean(m: str) -> str:
        return (f"map_from_entries(list_filter(map_entries(coalesce({m}, MAP {{}}::MAP(VARCHAR, VARCHAR))), "
                f"lambda e: e.value IS NOT NULL AND e.value <> ''))")
    return f"map_concat({clean(method_props)}, {clean(call_props)})"


def _duck_sorted_json(m: str) -> str:
    return f"CASE WHEN cardinality({m}) > 0 THEN to_json(map_from_entries(list_sort(map_entries({m}))))::VARCHAR END"


PROPERTIES_PACK_SQL = f"""
SELECT seq, CASE WHEN cardinality(m) > 0 THEN m END AS properties, {_duck_sorted_json('m')} AS properties_json
FROM (SELECT seq, {_duck_merged('method_properties', 'call_properties')} AS m FROM method_changes WHERE action = 'ADD')
"""

_REGISTRATIONS = f"""
WITH s AS (SELECT DISTINCT * FROM tenant_settings),
own AS (SELECT * FROM s WHERE tenant_id IS NOT NULL),
def AS (SELECT * FROM s WHERE tenant_id IS NULL),
adds AS (
  SELECT a.*, {_duck_merged('a.method_properties', 'a.call_properties')} AS m,
         coalesce(CASE WHEN o.tenant_id IS NOT NULL THEN o.has_api_key ELSE d.has_api_key END, false)
         AND nullif(CASE WHEN o.tenant_id IS NOT NULL THEN o.merchant_account ELSE d.merchant_account END, '') IS NOT NULL
         AND nullif(CASE WHEN o.tenant_id IS NOT NULL THEN o.hmac_key ELSE d.hmac_key END, '') IS NOT NULL
         AND nullif(CASE WHEN o.tenant_id IS NOT NULL THEN o.return_url ELSE d.return_url END, '') IS NOT NULL AS ready,
         a.payment_method_id IN (SELECT payment_method_id FROM payment_methods) AS stored
  FROM method_changes a LEFT JOIN own o ON o.tenant_id = a.tenant_id LEFT JOIN def d ON TRUE
  WHERE a.action = 'ADD'
),
verdicts AS (
  SELECT *, CASE WHEN NOT ready THEN 'MISSING_SETTINGS'
                 WHEN stored OR seq > min(CASE WHEN ready AND NOT stored THEN seq END)
                                     OVER (PARTITION BY payment_method_id) THEN 'DUPLICATE_METHOD' END AS reason
  FROM adds
),
added AS (
  SELECT seq AS record_id, account_id, payment_method_id,
         coalesce(m['enableRecurring'] = 'true', false) AS is_recurring, set_default AS is_default,
         FALSE AS is_deleted, NULL::VARCHAR AS recurring_detail_reference,
         {_duck_sorted_json('m')} AS additional_data, requested_at AS created_date, requested_at AS updated_date,
         tenant_id
  FROM verdicts WHERE reason IS NULL
)"""

METHOD_ADD_PROCESSING_SQL = _REGISTRATIONS + "\nSELECT * FROM added\n"

PAYMENT_METHODS_REFRESH_SQL = _REGISTRATIONS + f""",
combined AS (SELECT * FROM ({_DECODED_METHODS}) UNION ALL SELECT * FROM added),
deleted AS (
  SELECT c.* REPLACE (CASE WHEN EXISTS (
           SELECT 1 FROM method_changes x WHERE x.action = 'DELETE' AND x.tenant_id = c.tenant_id
             AND x.payment_method_id = c.payment_method_id AND c.created_date <= x.requested_at)
         THEN TRUE ELSE c.is_deleted END AS is_deleted)
  FROM combined c
),
carried AS (
  SELECT n.tenant_id, p.payment_method_id, n.created_date, n.record_id,
         CASE WHEN CASE WHEN json_valid(n.additional_data) THEN json_type(n.additional_data) = 'OBJECT' ELSE false END
              THEN json_extract_string(n.additional_data, '$."recurring.recurringDetailReference"') END AS token
  FROM notifications n JOIN payments p ON p.tenant_id = n.tenant_id AND p.payment_id = n.payment_id
),
won AS (
  SELECT tenant_id, payment_method_id, token
  FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, payment_method_id
                                     ORDER BY created_date DESC, record_id DESC) AS rn
        FROM carried WHERE token IS NOT NULL AND token <> '')
  WHERE rn = 1
)
SELECT d.* REPLACE (CASE WHEN w.tenant_id IS NOT NULL THEN w.token ELSE d.recurring_detail_reference END
                    AS recurring_detail_reference)
FROM deleted d LEFT JOIN won w ON w.tenant_id = d.tenant_id AND w.payment_method_id = d.payment_method_id
"""
