"""Per-tenant gateway settings: resolution, enrichment, gating and audit.

Settings are a small dimension: one row per configured tenant plus one
default row with a null ``tenant_id``.  A tenant without its own row takes
the default row whole -- fields are never mixed between the two rows.  Both
lookups are broadcast hash joins against the size-checked settings table, so
the fact table is never shuffled for them.  The signing key never leaves this
module except as HMAC pads used inside the webhook check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions.columns import blank_to_null, hmac_pads, whole_number

SETTING_FIELDS = [
    "has_api_key", "hmac_key", "merchant_account", "return_url",
    "capture_delay_hours", "environment", "region",
]
DEFAULT_ENVIRONMENT = "TEST"

PAYMENT = "PAYMENT"
REGISTRATION = "REGISTRATION"
MISSING_SETTINGS = "MISSING_SETTINGS"


def _prepared(settings: DataFrame, with_pads: bool) -> DataFrame:
    # Copies of a tenant's row are equal, so a distinct leaves one per tenant.
    s = settings.select("tenant_id", *SETTING_FIELDS).distinct()
    if with_pads:
        inner, outer = hmac_pads(blank_to_null("hmac_key"))
        s = s.withColumn("hmac_inner", inner).withColumn("hmac_outer", outer)
    return s


def signing_pads(settings: DataFrame) -> tuple[DataFrame, Column]:
    """HMAC pads of each tenant's own key (``tenant_id, inner, outer``), and those
    of the default key as one value for the whole job."""
    pads = _prepared(settings, True).select("tenant_id", F.col("hmac_inner").alias("inner"), F.col("hmac_outer").alias("outer"))
    default = pads.where(F.col("tenant_id").isNull()).agg(F.first(F.struct("inner", "outer"), ignorenulls=True)).scalar()
    return pads.where(F.col("tenant_id").isNotNull()), default


def resolve_settings(df: DataFrame, settings: DataFrame, tenant_col: str = "tenant_id",
                     prefix: str = "s_", with_pads: bool = False) -> DataFrame:
    """Attach the effective settings of each row's tenant as ``{prefix}<field>``.

    Adds ``{prefix}uses_default`` (no own row).  Text fields come back raw;
    use :func:`effective` for the cleaned values.  With ``with_pads`` the
    HMAC pads of the key are attached as ``{prefix}hmac_inner`` and
    ``{prefix}hmac_outer`` and the key itself is dropped.
    """
    s = _prepared(settings, with_pads)
    fields = SETTING_FIELDS + (["hmac_inner", "hmac_outer"] if with_pads else [])
    own = s.where(F.col("tenant_id").isNotNull()).select(
        F.col("tenant_id").alias("_own_tenant"), F.lit(True).alias("_own_found"),
        *[F.col(f).alias(f"_own_{f}") for f in fields],
    )
    # The default row is one value for the whole job: a scalar subquery that
    # Spark evaluates once, instead of a join that would pair it with every
    # fact row.  The aggregate always yields exactly one row (null when the
    # table has no default row).
    default = (
        s.where(F.col("tenant_id").isNull())
        .agg(F.first(F.struct(*fields), ignorenulls=True).alias("_def"))
        .scalar()
    )
    joined = df.join(own, F.col(tenant_col) == F.col("_own_tenant"), "left")
    found = F.coalesce(F.col("_own_found"), F.lit(False))
    out = joined.withColumn(f"{prefix}uses_default", ~found)
    for f in fields:
        out = out.withColumn(f"{prefix}{f}", F.when(found, F.col(f"_own_{f}")).otherwise(default[f]))
    drop = ["_own_tenant", "_own_found"] + [f"_own_{f}" for f in fields]
    if with_pads:
        drop.append(f"{prefix}hmac_key")
    return out.drop(*drop)


def effective(prefix: str = "s_") -> dict[str, Column]:
    """Cleaned setting columns: empty text is null, environment defaults to TEST."""
    p = prefix
    return {
        "uses_default": F.col(f"{p}uses_default"),
        "has_api_key": F.col(f"{p}has_api_key"),
        "merchant_account": blank_to_null(f"{p}merchant_account"),
        "return_url": blank_to_null(f"{p}return_url"),
        "capture_delay_hours": whole_number(blank_to_null(f"{p}capture_delay_hours")),
        "environment": F.coalesce(blank_to_null(f"{p}environment"), F.lit(DEFAULT_ENVIRONMENT)),
        "region": blank_to_null(f"{p}region"),
    }


def missing_settings(prefix: str = "s_") -> Column:
    """Sorted names of the absent settings among api_key, hmac_key,
    merchant_account and return_url."""
    p = prefix
    checks = [
        ("api_key", ~F.coalesce(F.col(f"{p}has_api_key"), F.lit(False))),
        ("hmac_key", blank_to_null(f"{p}hmac_key").isNull()),
        ("merchant_account", blank_to_null(f"{p}merchant_account").isNull()),
        ("return_url", blank_to_null(f"{p}return_url").isNull()),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))


def payment_ready(prefix: str = "s_") -> Column:
    p = prefix
    return F.coalesce(F.col(f"{p}has_api_key"), F.lit(False)) & blank_to_null(f"{p}merchant_account").isNotNull()


def registration_ready(prefix: str = "s_") -> Column:
    p = prefix
    return (
        payment_ready(prefix)
        & blank_to_null(f"{p}hmac_key").isNotNull()
        & blank_to_null(f"{p}return_url").isNotNull()
    )


def gate_reason(purpose: str, prefix: str = "s_") -> Column:
    ready = payment_ready(prefix) if purpose == PAYMENT else registration_ready(prefix)
    return F.when(~ready, F.lit(MISSING_SETTINGS))


def tenant_enrich(commands: DataFrame, settings: DataFrame, fallback: dict | None = None) -> DataFrame:
    """Each command with its tenant's effective settings (key excluded).

    ``fallback`` optionally maps a setting name (merchant_account, return_url,
    capture_delay_hours, environment, region) to a value that fills it where
    the effective settings leave it null or empty -- the deployment-wide
    defaults of an installation.  The environment finally defaults to TEST.
    """
    fallback = fallback or {}
    prefix = "s_"
    rows = resolve_settings(commands.select("seq", "tenant_id"), settings, prefix=prefix)
    for name, value in fallback.items():
        c = f"{prefix}{name}"
        rows = rows.withColumn(c, F.coalesce(blank_to_null(c), F.lit(value).cast("string")))
    eff = effective(prefix)
    return rows.select(
        "seq", "tenant_id",
        eff["uses_default"].alias("uses_default"),
        eff["has_api_key"].alias("has_api_key"),
        eff["merchant_account"].alias("merchant_account"),
        eff["return_url"].alias("return_url"),
        eff["capture_delay_hours"].alias("capture_delay_hours"),
        eff["environment"].alias("environment"),
        eff["region"].alias("region"),
    )


def tenant_gate(commands: DataFrame, method_changes: DataFrame, settings: DataFrame) -> DataFrame:
    """MISSING_SETTINGS per payment command and per ADD registration call.

    The tenant of the row itself is checked (never the method id).
    """
    pay = commands.select(F.lit("commands").alias("input_table"), "seq", "tenant_id", F.lit(PAYMENT).alias("purpose"))
    reg = method_changes.where(F.col("action") == "ADD").select(
        F.lit("method_changes").alias("input_table"), "seq", "tenant_id", F.lit(REGISTRATION).alias("purpose")
    )
    rows = resolve_settings(pay.unionByName(reg), settings)
    reason = F.when(F.col("purpose") == PAYMENT, gate_reason(PAYMENT)).otherwise(gate_reason(REGISTRATION))
    return rows.select("input_table", "seq", "tenant_id", "purpose", reason.alias("reason"))


def tenant_settings_audit(settings: DataFrame, *tenant_sources: DataFrame) -> DataFrame:
    """Per tenant seen in any source: effective readiness and missing settings.

    Each source contributes its distinct non-null ``tenant_id`` values (a
    partial aggregation per source, so only a handful of rows are shuffled).
    """
    seen = None
    for src in list(tenant_sources) + [settings]:
        ids = src.select("tenant_id").where(F.col("tenant_id").isNotNull()).distinct()
        seen = ids if seen is None else seen.unionByName(ids)
    tenants = seen.distinct()
    rows = resolve_settings(tenants, settings)
    return rows.select(
        "tenant_id",
        F.col("s_uses_default").alias("uses_default"),
        missing_settings().alias("missing"),
        payment_ready().alias("payment_ready"),
        registration_ready().alias("registration_ready"),
        effective()["environment"].alias("environment"),
    )


# DuckDB statements over the stored tables that state the expected results.
# ``_SETTINGS_CTE`` resolves every tenant of ``{facts}`` to its own settings
# row, else the default row taken whole.
_SETTINGS_CTE = """
s AS (SELECT DISTINCT * FROM tenant_settings),
own AS (SELECT * FROM s WHERE tenant_id IS NOT NULL),
def AS (SELECT * FROM s WHERE tenant_id IS NULL),
eff AS (
  SELECT f.*, o.tenant_id IS NULL AS uses_default,
         CASE WHEN o.tenant_id IS NOT NULL THEN o.has_api_key ELSE d.has_api_key END AS e_has_api_key,
         CASE WHEN o.tenant_id IS NOT NULL THEN o.hmac_key ELSE d.hmac_key END AS e_hmac_key,
         CASE WHEN o.tenant_id IS NOT NULL THEN o.merchant_account ELSE d.merchant_account END AS e_merchant_account,
         CASE WHEN o.tenant_id IS NOT NULL THEN o.return_url ELSE d.return_url END AS e_return_url,
         CASE WHEN o.tenant_id IS NOT NULL THEN o.capture_delay_hours ELSE d.capture_delay_hours END AS e_capture_delay_hours,
         CASE WHEN o.tenant_id IS NOT NULL THEN o.environment ELSE d.environment END AS e_environment,
         CASE WHEN o.tenant_id IS NOT NULL THEN o.region ELSE d.region END AS e_region
  FROM ({facts}) f LEFT JOIN own o ON o.tenant_id = f.tenant_id LEFT JOIN def d ON TRUE
)"""

TENANT_ENRICH_SQL = "WITH " + _SETTINGS_CTE.format(facts="SELECT seq, tenant_id FROM commands") + """
SELECT seq, tenant_id, uses_default, e_has_api_key AS has_api_key,
       nullif(e_merchant_account, '') AS merchant_account, nullif(e_return_url, '') AS return_url,
       CASE WHEN regexp_full_match(e_capture_delay_hours, '[+-]?[0-9]+') THEN TRY_CAST(e_capture_delay_hours AS INTEGER) END
         AS capture_delay_hours,
       coalesce(nullif(e_environment, ''), 'TEST') AS environment, nullif(e_region, '') AS region
FROM eff
"""

TENANT_GATE_SQL = "WITH " + _SETTINGS_CTE.format(facts="""
  SELECT 'commands' AS input_table, seq, tenant_id, 'PAYMENT' AS purpose FROM commands
  UNION ALL
  SELECT 'method_changes', seq, tenant_id, 'REGISTRATION' FROM method_changes WHERE action = 'ADD'""") + """
SELECT input_table, seq, tenant_id, purpose,
       CASE WHEN NOT (coalesce(e_has_api_key, false) AND nullif(e_merchant_account, '') IS NOT NULL
                      AND (purpose = 'PAYMENT'
                           OR (nullif(e_hmac_key, '') IS NOT NULL AND nullif(e_return_url, '') IS NOT NULL)))
            THEN 'MISSING_SETTINGS' END AS reason
FROM eff
"""

TENANT_SETTINGS_AUDIT_SQL = "WITH " + _SETTINGS_CTE.format(facts="""
  SELECT DISTINCT tenant_id FROM (
    SELECT tenant_id FROM tenant_settings UNION ALL SELECT tenant_id FROM accounts
    UNION ALL SELECT tenant_id FROM responses UNION ALL SELECT tenant_id FROM commands
    UNION ALL SELECT tenant_id FROM method_changes) WHERE tenant_id IS NOT NULL""") + """
SELECT tenant_id, uses_default,
       list_filter([CASE WHEN NOT coalesce(e_has_api_key, false) THEN 'api_key' END,
                    CASE WHEN nullif(e_hmac_key, '') IS NULL THEN 'hmac_key' END,
                    CASE WHEN nullif(e_merchant_account, '') IS NULL THEN 'merchant_account' END,
                    CASE WHEN nullif(e_return_url, '') IS NULL THEN 'return_url' END], lambda x: x IS NOT NULL) AS missing,
       coalesce(e_has_api_key, false) AND nullif(e_merchant_account, '') IS NOT NULL AS payment_ready,
       coalesce(e_has_api_key, false) AND nullif(e_merchant_account, '') IS NOT NULL
         AND nullif(e_hmac_key, '') IS NOT NULL AND nullif(e_return_url, '') IS NOT NULL AS registration_ready,
       coalesce(nullif(e_environment, ''), 'TEST') AS environment
FROM eff
"""
