"""Streams that wait: early webhooks, and transactions that no webhook answers.

Both join two streams within a range of time and act on what found no partner
once the watermark shows that none can come any more.  Spark keeps only rows
that can still find one.  Time is that of the rows, so a feed that falls quiet
would hold its last rows back: :func:`tick` tells the streams how late it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger import schemas
from payledger.operators import ledger as L
from payledger.operators import webhooks as W
from payledger.operators.common import null_of, restrict_to
from payledger.sources import TableSource
from payledger.streaming.jobs import StreamRun, _run, _start, use_rocksdb

# How far behind newer rows of its stream a row may come and still be seen.
LATENESS = "6 hours"
MAX_WAIT = dt.timedelta(hours=1)
MAX_AGE = dt.timedelta(hours=24)


def tick(spark: SparkSession, run: StreamRun, at: dt.datetime, mode: str = "append") -> None:
    """Tell the waiting streams of ``run`` that it is ``at`` (UTC wall clock).

    They read one file at a time.  The first of two moves the watermark, and the
    batch of the second lets go of what has waited long enough.
    """
    spark.range(0, 2, 1, 2).select(F.lit(at).cast("timestamp_ntz").alias("at")).write.mode(mode).parquet(run.output("clock"))


def instant(time: str) -> Column:
    """A wall-clock column as a UTC instant, which watermarks need; the
    session's time zone plays no part."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {time})"))


def with_clock(spark: SparkSession, run: StreamRun, rows: DataFrame, time: str, event: str, lateness: str,
               keys: list[str]) -> DataFrame:
    """The stream ``rows`` with its ``time`` as the watermarked column ``event``.

    Ticks come along as rows that are null elsewhere.  In the join's ``keys`` they
    hold a text that no id equals and that differs from tick to tick: of a side
    whose keys are all null, or all one value, Spark concludes what the other
    side's rows must hold, and drops them before it looks at their time.
    """
    clock = spark.readStream.schema("at timestamp_ntz").option("maxFilesPerTrigger", 1).parquet(run.output("clock")).select(F.col("at").alias(time), *[F.concat(F.lit("\u0000"), F.col("at").cast("string")).alias(k) for k in keys])
    return rows.unionByName(clock, allowMissingColumns=True).withColumn(event, instant(time)).withWatermark(event, lateness)


def fed(spark: SparkSession, run: StreamRun, name: str, schema) -> DataFrame:
    """An output of the webhook feed of ``run`` as a stream, also before its first batch."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run.output(name))
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.readStream.schema(schema).parquet(run.output(name)).drop("batch_id")


# ---------------------------------------------------------- early webhooks

def early_items(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Items that the webhook feed of ``run`` held back, as a stream."""
    parsed = W.parse_items(spark.createDataFrame([], schemas.WEBHOOKS)).schema
    items = fed(spark, run, "items", parsed.add("batch_id", "string"))
    return items.where(F.col("reason") == W.UNKNOWN_REFERENCE).withColumn("reason", null_of("string"))


def settle_waited_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables_root: str, run: StreamRun) -> None:
    """Log the items whose ledger row appeared; reject those that waited in vain.

    An item has met each ledger row of its transaction that lies within its
    waiting time; the earliest counts.  The ledger is read for the transactions
    of the batch and the time they span only.
    """
    pairs = run.write(batch.where(F.col("seq").isNotNull()).drop("_received", "_created"), "waited_pairs", batch_id)
    start, end = pairs.agg(F.min("received_at"), F.max("ledger_created")).first()
    src = TableSource(spark, tables_root)
    near = src.responses.where(F.col("created_date").between(start, end)) if end else src.responses.limit(0)
    named = restrict_to(near, pairs, [("payment_transaction_id", "merchant_reference")])
    first = W.ledger_transactions(named).withColumnRenamed("payment_transaction_id", "_txn")
    joined = pairs.join(first, F.col("merchant_reference") == F.col("_txn"), "left").where(
        F.col("ledger_record").isNull() | (F.col("ledger_record") == F.col("first.record_id")))
    expired = F.col("ledger_record").isNull()
    one = ~expired & (F.col("second_created").isNull() | (F.col("second_created") > F.col("first.created_date")))
    items = joined.select(
        *[c for c in pairs.columns if c not in ("reason", "ledger_record", "ledger_created")],
        *[F.when(one, F.col(f"first.{c}")).alias(c) for c in ("tenant_id", "account_id", "payment_id")],
        F.when(one, F.col("_txn")).alias("payment_transaction_id"), F.when(one, F.col("ledger_record")).alias("ledger_record_id"),
        F.when(one, F.expr("timestampdiff(SECOND, received_at, ledger_created)")).alias("waited_seconds"),
        F.when(expired, F.lit(W.UNKNOWN_REFERENCE)).when(~one, F.lit(W.AMBIGUOUS_REFERENCE)).alias("reason"),
    )
    waited = run.write(W.notification_verify(items, src.tenant_settings, src.payments), "waited", batch_id)
    run.write(W.log_rows(waited.where(F.col("reason").isNull()), src.currencies), "log", f"waited-{batch_id}")
    run.write(W.reject_rows(waited), "rejects", f"waited-{batch_id}")


def stream_waiting_webhooks(spark: SparkSession, tables_root: str, run: StreamRun, max_wait: dt.timedelta = MAX_WAIT,
                            lateness: str = LATENESS, max_files_per_trigger: int | None = None, available_now: bool = True,
                            wait: bool = True):
    """Settle the items that the feed of ``run`` held back as ``hold_early``.

    An item waits for the ledger row that its ``merchant_reference`` names.  It is
    logged with the micro-batch that brings the row, and rejected when the
    watermark has passed ``max_wait`` after its arrival.  An item that a
    replayed batch of the feed wrote again is dropped.
    """
    use_rocksdb(spark)
    tick(spark, run, dt.datetime(1970, 1, 1), "ignore")
    items = with_clock(spark, run, early_items(spark, run), "received_at", "_received", lateness, ["merchant_reference"])
    items = items.dropDuplicatesWithinWatermark(["seq", "item_index"])
    responses = TableSource(spark, tables_root).stream("responses", max_files_per_trigger)
    ledger = responses.select("payment_transaction_id", F.col("created_date").alias("ledger_created"), F.col("record_id").alias("ledger_record"))
    ledger = with_clock(spark, run, ledger, "ledger_created", "_created", lateness, ["payment_transaction_id"])
    met = (
        (F.col("merchant_reference") == F.col("payment_transaction_id")) & (F.col("_created") > F.col("_received"))
        & (F.col("_created") <= F.col("_received") + F.lit(max_wait))
    )
    pairs = items.join(ledger, met, "leftOuter").drop("payment_transaction_id")
    writer = pairs.writeStream.foreachBatch(lambda df, bid: settle_waited_batch(spark, df, bid, tables_root, run))
    return _run(_start(writer, run, "waiting", available_now), wait)


def read_waited(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Every item that waited, with what became of it."""
    return spark.read.parquet(run.output("waited")).select(
        "seq", "merchant_reference", "tenant_id", "payment_id", "ledger_record_id", "waited_seconds", "reason")


# ------------------------------------------------- unanswered transactions

def stream_pending_alerts(spark: SparkSession, tables_root: str, run: StreamRun, max_age: dt.timedelta = MAX_AGE,
                          lateness: str = LATENESS, max_files_per_trigger: int | None = None, available_now: bool = True,
                          wait: bool = True):
    """One alert per PENDING ledger row that no webhook answers within ``max_age``.

    The log is the stored one and what the webhook feed of ``run`` adds to it.
    A ledger row leaves the state with its first answer's partner or with its
    alert, so an alert comes once.
    """
    use_rocksdb(spark)
    tick(spark, run, dt.datetime(1970, 1, 1), "ignore")
    src = TableSource(spark, tables_root)
    alerted = ["record_id", "tenant_id", "payment_id", "payment_transaction_id", "transaction_type", "amount", "currency", "created_date"]
    pending = src.stream("responses", max_files_per_trigger).where(F.col("transaction_status") == "PENDING").select(*alerted)
    pending = with_clock(spark, run, pending, "created_date", "_created", lateness, L.TRANSACTION_KEY)
    key = [F.col(c).alias(f"_{c}") for c in L.TRANSACTION_KEY]
    new = fed(spark, run, "log", "tenant_id string, payment_id string, payment_transaction_id string, created_date timestamp_ntz, batch_id string")
    log = src.stream("notifications", max_files_per_trigger).select(*key, F.col("created_date").alias("answered_at")).unionByName(
        new.select(*key, F.col("created_date").alias("answered_at")))
    log = with_clock(spark, run, log, "answered_at", "_answered", lateness, [f"_{c}" for c in L.TRANSACTION_KEY])
    answers = (F.col("_answered") >= F.col("_created")) & (F.col("_answered") <= F.col("_created") + F.lit(max_age))
    for c in L.TRANSACTION_KEY:
        answers = answers & (F.col(c) == F.col(f"_{c}"))

    def alert(batch: DataFrame, batch_id: int) -> None:
        unanswered = batch.where(F.col("_answered").isNull() & F.col("record_id").isNotNull())
        alerts = unanswered.select(*alerted[:-1], (F.col("created_date") + F.lit(max_age)).alias("alert_at"))
        run.write(alerts, "alerts", batch_id)

    writer = pending.join(log, answers, "leftOuter").writeStream.foreachBatch(alert)
    return _run(_start(writer, run, "pending_alerts", available_now), wait)


def read_alerts(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.parquet(run.output("alerts")).drop("batch_id")


# DuckDB statements over the stored tables that state what each stream has
# written once all input is read and all waiting is over.
STREAM_WAITING_WEBHOOKS_SQL = W.verified_sql(f"""
WITH early AS (
  SELECT * EXCLUDE (tenant_id, account_id, payment_id, payment_transaction_id, ledger_record_id, reason)
  FROM ({W.MATCHED_FIRST_SQL}) WHERE reason = 'UNKNOWN_REFERENCE'
), met AS (
  SELECT i.seq, r.*, rank() OVER (PARTITION BY i.seq ORDER BY r.created_date) AS place
  FROM early i JOIN responses r ON r.payment_transaction_id = i.merchant_reference
   AND r.created_date > i.received_at AND r.created_date <= i.received_at + INTERVAL 1 HOUR
), first AS (
  SELECT seq, count(*) AS n, any_value(tenant_id) AS tenant_id, any_value(payment_id) AS payment_id,
         any_value(record_id) AS record_id, any_value(created_date) AS created_date
  FROM met WHERE place = 1 GROUP BY seq
)
SELECT i.*, CASE WHEN n = 1 THEN tenant_id END AS tenant_id, CASE WHEN n = 1 THEN payment_id END AS payment_id,
       CASE WHEN n = 1 THEN record_id END AS ledger_record_id,
       CASE WHEN n = 1 THEN CAST(floor(epoch(created_date - received_at)) AS BIGINT) END AS waited_seconds,
       CASE WHEN n IS NULL THEN 'UNKNOWN_REFERENCE' WHEN n > 1 THEN 'AMBIGUOUS_REFERENCE' END AS reason
FROM early i LEFT JOIN first USING (seq)
""")

STREAM_PENDING_ALERTS_SQL = f"""
WITH answers AS (
  SELECT tenant_id, payment_id, payment_transaction_id, created_date FROM notifications
  UNION ALL SELECT tenant_id, payment_id, payment_transaction_id, created_date FROM ({W.WEBHOOK_SETTLEMENT_SQL})
)
SELECT record_id, tenant_id, payment_id, payment_transaction_id, transaction_type, amount, currency,
       created_date + INTERVAL 1 DAY AS alert_at
FROM responses r WHERE transaction_status = 'PENDING' AND NOT EXISTS (
  SELECT 1 FROM answers a WHERE a.tenant_id = r.tenant_id AND a.payment_id = r.payment_id
    AND a.payment_transaction_id = r.payment_transaction_id
    AND a.created_date BETWEEN r.created_date AND r.created_date + INTERVAL 1 DAY)
"""
