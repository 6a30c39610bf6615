"""Purchases, paying accounts and typical amounts of any period, from daily summaries.

A day's summary holds sketches, which can be merged: one of the accounts seen
and one of the amounts.  Whatever period is asked for, its answer comes from the
summaries of its days, with the same error however many they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["tenant_id", "currency"]
# Standard error of distinct accounts: 0.8 %.
ACCOUNT_BITS = 14
# Ranks of amounts are off by less than 1 % of their number.
AMOUNT_K = 1000


def daily_activity(responses: DataFrame) -> DataFrame:
    """One summary per tenant, currency and day with a purchase."""
    bought = responses.where(F.col("transaction_type") == "PURCHASE")
    return bought.groupBy(*GROUP, F.to_date("created_date").alias("day")).agg(
        F.count("*").alias("purchases"), F.count("amount").alias("amounts"),
        F.hll_sketch_agg("account_id", ACCOUNT_BITS).alias("accounts"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), AMOUNT_K).alias("amount_sketch"),
    )


def merged(over=None) -> list:
    """Measures of several summaries together, as aggregates or over a window."""
    def each(column):
        return column.over(over) if over is not None else column

    amounts = each(F.kll_merge_agg_double(F.when(F.col("amounts") > 0, F.col("amount_sketch")), AMOUNT_K))
    return [
        each(F.sum("purchases")).alias("purchases"),
        F.hll_sketch_estimate(each(F.hll_union_agg("accounts"))).cast("double").alias("accounts"),
        F.when(each(F.sum("amounts")) > 0, F.kll_sketch_get_quantile_double(amounts, F.lit(0.5))).alias("median_amount"),
    ]


def activity_between(summaries: DataFrame, first, last) -> DataFrame:
    """Activity per tenant and currency from the day ``first`` to ``last``."""
    return summaries.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy(*GROUP).agg(*merged())


def rolling_activity(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Activity of the last ``days`` days, for every day up to the latest purchase.

    Days without purchases get rows while an earlier one still counts.  The
    summaries themselves are neither repeated nor collected: each day merges
    those of its window.
    """
    last = summaries.agg(F.max("day"))
    reached = F.sequence("day", F.least(F.date_add("day", days - 1), last.scalar()), F.expr("INTERVAL 1 DAY"))
    grid = summaries.select(*GROUP, F.explode(reached).alias("day")).distinct()
    own = summaries.select(*[F.col(c).alias(f"_{c}") for c in (*GROUP, "day")], "purchases", "amounts", "accounts", "amount_sketch")
    same_day = (F.col("tenant_id") == F.col("_tenant_id")) & F.col("currency").eqNullSafe(F.col("_currency")) & (F.col("day") == F.col("_day"))
    window = Window.partitionBy(*GROUP).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return grid.join(own, same_day, "left").select(*GROUP, "day", *merged(window))
