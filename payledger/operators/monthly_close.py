"""Month-end close: how the ledger's transactions moved between statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger import schemas
from payledger.functions.columns import is_settling, settled_status
from payledger.operators.ledger import TRANSACTION_KEY

GROUP = ["tenant_id", "currency", "transaction_type"]


def month_of(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def status_changes(responses: DataFrame, notifications: DataFrame) -> DataFrame:
    """One row per ledger row and month in which it was created or changed status.

    Of a transaction's notifications only the last of each month can matter at
    its end, and it applies if it came after the ledger row.  So the log is cut
    to one row per transaction and month before it meets the ledger.
    """
    log = notifications.where(is_settling("success"))
    for c in TRANSACTION_KEY:
        log = log.where(F.col(c).isNotNull())
    last = F.max(F.struct("created_date", "record_id", settled_status("success").alias("status")))
    ends = log.groupBy(*TRANSACTION_KEY, month_of("created_date").alias("month")).agg(last.alias("last"))
    by_transaction = ends.groupBy(*TRANSACTION_KEY).agg(F.array_sort(F.collect_list(F.struct("month", "last"))).alias("ends"))
    rows = responses.join(by_transaction, TRANSACTION_KEY, "left").select(
        *GROUP, "amount", "transaction_status", month_of("created_date").alias("created"),
        F.filter(F.coalesce("ends", F.array()), lambda e: e["last"]["created_date"] >= F.col("created_date")).alias("ends"))
    later = F.transform(F.filter("ends", lambda e: e["month"] > F.col("created")), lambda e: F.struct(e["month"].alias("month"), e["last"]["status"].alias("status")))
    own = F.get(F.filter("ends", lambda e: e["month"] == F.col("created")), F.lit(0))["last"]["status"]
    steps = F.concat(F.array(F.struct(F.col("created").alias("month"), F.coalesce(own, "transaction_status").alias("status"))), later)
    rows = rows.select(*GROUP, "amount", "created", steps.alias("steps"))
    moves = rows.select(*GROUP, "amount", "created", F.posexplode("steps").alias("n", "step"), F.col("steps"))
    moves = moves.withColumn("from_status", F.get("steps", F.col("n") - 1)["status"])
    return moves.where((F.col("n") == 0) | (F.col("from_status") != F.col("step.status"))).select(
        *GROUP, "amount", F.col("step.month").alias("month"), "from_status", F.col("step.status").alias("to_status"))


def monthly_close(responses: DataFrame, notifications: DataFrame) -> DataFrame:
    """Transactions and amounts by the status they opened and closed a month with.

    Ledger rows aren't repeated for each month they lie in: only changes are
    counted, and what stayed in a status is what had come into it less what left.
    """
    measures = ["transactions", "amount_total"]
    counted = [F.count("*").alias("transactions"), F.coalesce(F.sum("amount"), F.lit(0)).cast(schemas.TOTAL_AMOUNT).alias("amount_total")]
    moves = status_changes(responses, notifications).groupBy(*GROUP, "month", "from_status", "to_status").agg(*counted)
    arrived = moves.select(*GROUP, "month", F.col("to_status").alias("status"), *measures)
    left = moves.where(F.col("from_status").isNotNull()).select(*GROUP, "month", F.col("from_status").alias("status"), *[(-F.col(m)).alias(m) for m in measures])
    gone = [F.sum(F.when(F.col("transactions") < 0, F.col(m)).otherwise(0)).alias(f"{m}_gone") for m in measures]
    net = arrived.unionByName(left).groupBy(*GROUP, "status", "month").agg(*[F.sum(m).alias(f"{m}_net") for m in measures], *gone)
    last = responses.select("created_date").unionByName(notifications.select("created_date")).agg(F.max(month_of("created_date")).alias("last"))
    # From each month with a change on, the status keeps what it holds until the next.
    status = Window.partitionBy(*GROUP, "status").orderBy("month")
    held = net.withColumns({f"{m}_held": F.sum(f"{m}_net").over(status) for m in measures}).withColumn("next", F.lead("month").over(status))
    until = F.coalesce(F.add_months("next", -1), last.scalar())
    in_month = [(F.col(f"{m}_held") - F.col(f"{m}_net") + F.col(f"{m}_gone")).alias(m) for m in measures]
    following = F.when(until > F.col("month"), F.sequence(F.add_months("month", 1), until, F.expr("INTERVAL 1 MONTH")))
    stayed = held.select(*GROUP, "month", "status", *in_month).unionByName(
        held.select(*GROUP, F.explode(following).alias("month"), "status", *[F.col(f"{m}_held").alias(m) for m in measures]))
    stayed = stayed.where("transactions > 0").withColumnsRenamed({"status": "from_status"}).withColumn("to_status", F.col("from_status"))
    return moves.unionByName(stayed).select(
        "tenant_id", "month", "currency", "transaction_type", "from_status", "to_status", "transactions",
        F.col("amount_total").cast(schemas.TOTAL_AMOUNT).alias("amount_total"))


# DuckDB statement over the stored tables: each ledger row in each month it lies in,
# with the last notification before the month's end and before the one before it.
MONTHLY_CLOSE_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT date_trunc('month', created_date) AS m FROM responses UNION ALL SELECT date_trunc('month', created_date) FROM notifications)
), rows AS (
  SELECT r.*, m.month, date_trunc('month', r.created_date) = m.month AS is_new,
         (SELECT arg_max(CASE WHEN success IN (1, 49) THEN 'PROCESSED' ELSE 'ERROR' END, (n.created_date, n.record_id)) FROM notifications n
          WHERE n.tenant_id = r.tenant_id AND n.payment_id = r.payment_id AND n.payment_transaction_id = r.payment_transaction_id
            AND n.success IN (0, 1, 48, 49) AND n.created_date >= r.created_date AND n.created_date < m.month + INTERVAL 1 MONTH) AS at_end,
         (SELECT arg_max(CASE WHEN success IN (1, 49) THEN 'PROCESSED' ELSE 'ERROR' END, (n.created_date, n.record_id)) FROM notifications n
          WHERE n.tenant_id = r.tenant_id AND n.payment_id = r.payment_id AND n.payment_transaction_id = r.payment_transaction_id
            AND n.success IN (0, 1, 48, 49) AND n.created_date >= r.created_date AND n.created_date < m.month) AS at_start
  FROM responses r JOIN months m ON m.month >= date_trunc('month', r.created_date)
)
SELECT tenant_id, month, currency, transaction_type,
       CASE WHEN NOT is_new THEN coalesce(at_start, transaction_status) END AS from_status,
       coalesce(at_end, transaction_status) AS to_status, count(*) AS transactions,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(25, 9)) AS amount_total
FROM rows GROUP BY ALL
"""
