"""Helpers shared by the operators: reason columns, join keys and key cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check whose condition holds, else null.

    Each check is ``(condition, reason)``; a null condition counts as false.
    """
    expr = None
    for cond, reason in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def null_of(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def join_key(key, active: Column, *row_id) -> Column:
    """``key`` where ``active`` holds; elsewhere a per-row value that matches
    nothing.

    Rows that must not match (already refused, or with a null key) still go
    through the same join, so the input is read once; their stand-in keys are
    distinct, so they spread evenly over the shuffle instead of piling onto the
    one partition that null keys would hash to.
    """
    stand_in = F.concat(F.lit("\u0000"), F.concat_ws(":", *[F.col(c).cast("string") for c in row_id]))
    k = F.col(key) if isinstance(key, str) else key
    return F.when(F.coalesce(active, F.lit(False)) & k.isNotNull(), k).otherwise(stand_in)


def restrict_to(big: DataFrame, keys: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``big`` whose key appears in ``keys`` (a semi join).

    Used to cut a large table (the ledger, payments, methods) down to the keys
    a batch touches before it is aggregated or shuffled.  ``on`` pairs a
    column of ``big`` with a column of ``keys``.  Spark broadcasts the key set
    when its size is known to be small and shuffles it otherwise.
    """
    k = keys.select(*[F.col(kc).alias(f"_rk{i}") for i, (_, kc) in enumerate(on)])
    for i in range(len(on)):
        k = k.where(F.col(f"_rk{i}").isNotNull())
    k = k.distinct()
    cond = None
    for i, (bc, _) in enumerate(on):
        c = F.col(bc) == F.col(f"_rk{i}")
        cond = c if cond is None else cond & c
    return big.join(k, cond, "left_semi")
