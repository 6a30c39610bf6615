"""Amounts in ledger decimals and in integer minor units.

A currency's minor factor (1, 100 or 1000) comes from the ``currencies``
dimension, joined by exact code through a size-checked broadcast.  Decimal
arithmetic stays exact: the factor is a decimal, never a ``pow`` double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger import schemas
from payledger.functions.columns import from_minor_units, is_fractional_minor, minor_units, out_of_ledger_range

UNKNOWN_CURRENCY = "UNKNOWN_CURRENCY"
FRACTIONAL_MINOR_UNIT = "FRACTIONAL_MINOR_UNIT"
AMOUNT_OUT_OF_RANGE = "AMOUNT_OUT_OF_RANGE"
MISSING_AMOUNT = "MISSING_AMOUNT"


def with_factor(df: DataFrame, currencies: DataFrame, currency_col: str = "currency", name: str = "minor_factor") -> DataFrame:
    """Attach the minor factor of ``currency_col`` (null when unlisted or null)."""
    dim = currencies.select(F.col("currency").alias("_fx_currency"), F.col("minor_factor").alias(name))
    return df.join(dim, F.col(currency_col) == F.col("_fx_currency"), "left").drop("_fx_currency")


def amount_checks(amount: str = "amount", factor: str = "minor_factor") -> list[tuple[Column, str]]:
    """The ordered amount checks of a payment command."""
    a, f = F.col(amount), F.col(factor)
    return [
        (a.isNull(), MISSING_AMOUNT),
        (f.isNull(), UNKNOWN_CURRENCY),
        (is_fractional_minor(a, f), FRACTIONAL_MINOR_UNIT),
        (out_of_ledger_range(a), AMOUNT_OUT_OF_RANGE),
    ]


def amounts_to_minor(commands: DataFrame, currencies: DataFrame) -> DataFrame:
    """Command amounts in integer minor units, or the reason they have none."""
    df = with_factor(commands.select("seq", "amount", "currency"), currencies)
    a, f = F.col("amount"), F.col("minor_factor")
    reason = (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(f.isNull(), F.lit(UNKNOWN_CURRENCY))
        .when(is_fractional_minor(a, f), F.lit(FRACTIONAL_MINOR_UNIT))
    )
    return df.select(
        "seq", "amount", "currency",
        F.when(reason.isNull(), minor_units(a, f)).alias("amount_minor"),
        reason.alias("reason"),
    )


def ledger_amount_from_minor(value: str, factor: str) -> Column:
    """Minor units to a ledger decimal; null when missing or out of range."""
    return from_minor_units(value, factor)


def amounts_from_minor(items: DataFrame, currencies: DataFrame) -> DataFrame:
    """Webhook item amounts (minor units) restated as ledger decimals."""
    df = with_factor(items.select("seq", "item_index", "amount_value", "amount_currency"), currencies,
                     currency_col="amount_currency")
    v, f = F.col("amount_value"), F.col("minor_factor")
    quotient = v.cast("decimal(20,0)") / f
    in_range = F.abs(quotient) < F.lit(1000000)
    missing = v.isNull() | F.col("amount_currency").isNull()
    reason = (
        F.when(missing, F.lit(None).cast("string"))
        .when(f.isNull(), F.lit(UNKNOWN_CURRENCY))
        .when(~in_range, F.lit(AMOUNT_OUT_OF_RANGE))
    )
    amount = F.when(~missing & f.isNotNull() & in_range, quotient.cast(schemas.LEDGER_AMOUNT))
    return df.select("seq", "item_index", "amount_value", "amount_currency", amount.alias("amount"), reason.alias("reason"))


# DuckDB statement over the stored tables that states the expected result.
AMOUNTS_TO_MINOR_SQL = """
SELECT c.seq, c.amount, c.currency,
       CASE WHEN c.amount IS NULL OR x.minor_factor IS NULL
                 OR c.amount * x.minor_factor <> floor(c.amount * x.minor_factor) THEN NULL
            ELSE CAST(c.amount * x.minor_factor AS BIGINT) END AS amount_minor,
       CASE WHEN c.amount IS NULL THEN NULL
            WHEN x.minor_factor IS NULL THEN 'UNKNOWN_CURRENCY'
            WHEN c.amount * x.minor_factor <> floor(c.amount * x.minor_factor) THEN 'FRACTIONAL_MINOR_UNIT' END AS reason
FROM commands c LEFT JOIN currencies x ON x.currency = c.currency
"""
