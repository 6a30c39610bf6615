"""Bursts of failed payments on one account, as in card testing or an outage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions.columns import FLAG_FALSE
from payledger.operators.common import join_key

ACCOUNT = ["tenant_id", "account_id"]
MAX_GAP = dt.timedelta(hours=1)
MIN_FAILURES = 3


def failures(notifications: DataFrame) -> DataFrame:
    """Failed notifications of known accounts, as far as bursts need them."""
    rows = notifications.where(F.col("success").isin(*FLAG_FALSE) & F.col("tenant_id").isNotNull() & F.col("account_id").isNotNull())
    return rows.select(*ACCOUNT, join_key("psp_reference", F.lit(True), "record_id").alias("delivery"), "event_code", "created_date")


def failure_bursts(failed: DataFrame, max_gap: dt.timedelta = MAX_GAP, min_failures: int = MIN_FAILURES) -> DataFrame:
    """Longest runs of ``failures`` that follow each other within less than ``max_gap``.

    Redeliveries count once, at their earliest time.  Sessions are built within
    each day of an account and then joined across days, so an account that
    fails all year is spread over as many tasks as it has days.
    """
    once = failed.groupBy(*ACCOUNT, "delivery", "event_code").agg(F.min("created_date").alias("at"))
    gap = int(max_gap.total_seconds() * 1_000_000)
    session = F.session_window("at", f"{gap - 1} microseconds")
    days = once.groupBy(*ACCOUNT, F.to_date("at").alias("day"), session).agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("n"))
    order = Window.partitionBy(*ACCOUNT).orderBy("start")
    pause = F.expr("timestampdiff(MICROSECOND, _before, start)")
    parts = days.select(*ACCOUNT, "start", "end", "n", F.lag("end").over(order).alias("_before")).withColumn(
        "burst", F.sum(F.when(pause < gap, 0).otherwise(1)).over(order))
    return parts.groupBy(*ACCOUNT, "burst").agg(
        F.min("start").alias("started_at"), F.max("end").alias("ended_at"), F.sum("n").alias("failures")
    ).where(F.col("failures") >= min_failures).drop("burst")


# DuckDB statement over the stored tables.
FAILURE_BURSTS_SQL = """
WITH once AS (
  SELECT tenant_id, account_id, event_code, min(created_date) AS seen FROM notifications
  WHERE success IN (0, 48) AND tenant_id IS NOT NULL AND account_id IS NOT NULL
  GROUP BY tenant_id, account_id, event_code, coalesce(psp_reference, 'row ' || record_id)
), marked AS (
  SELECT *, CASE WHEN seen - lag(seen) OVER w < INTERVAL 1 HOUR THEN 0 ELSE 1 END AS new FROM once
  WINDOW w AS (PARTITION BY tenant_id, account_id ORDER BY seen)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY tenant_id, account_id ORDER BY seen ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT tenant_id, account_id, min(seen) AS started_at, max(seen) AS ended_at, count(*) AS failures
FROM numbered GROUP BY tenant_id, account_id, burst HAVING count(*) >= 3
"""
