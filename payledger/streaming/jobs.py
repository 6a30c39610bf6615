"""Streaming jobs over the webhook feed and the notification log.

Exactly-once output comes from two Spark mechanisms together:

* the query's checkpoint records which input files each micro-batch read,
  so a restart resumes where the last committed batch ended, and
* every micro-batch writes its outputs to folders named by its batch id in
  overwrite mode, so a batch replayed after a failure replaces its own
  earlier, partial output instead of adding to it.

Static tables (ledger, settings, payments) are re-read inside each
micro-batch, so every batch sees them as they stand when it runs.  Stateful
jobs keep one small row per key in the RocksDB state store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.columns import is_settling, settled_status
from payledger.operators import bursts as B
from payledger.operators import methods as M
from payledger.operators import webhooks as W
from payledger.operators.common import restrict_to
from payledger.sources import LedgerByTransaction, TableSource

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class StreamRun:
    """Where one streaming job keeps its outputs and its checkpoint.

    Webhooks are matched with ``ledger``, if given, instead of the whole table.
    """

    out: str
    checkpoint: str
    ledger: LedgerByTransaction | None = None

    def batch_path(self, name: str, batch_id: int | str) -> str:
        return f"{self.out}/{name}/batch_id={batch_id}"

    def output(self, name: str) -> str:
        return f"{self.out}/{name}"

    def write(self, rows: DataFrame, name: str, batch_id: int | str) -> DataFrame:
        """Store a micro-batch's rows in place of an earlier attempt's, and read them back."""
        rows.write.mode("overwrite").parquet(self.batch_path(name, batch_id))
        return rows.sparkSession.read.schema(rows.schema).parquet(self.batch_path(name, batch_id))


def use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or \
            "HDFSBackedStateStoreProvider" in spark.conf.get("spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _start(writer, run: StreamRun, name: str, available_now: bool):
    writer = writer.option("checkpointLocation", f"{run.checkpoint}/{name}")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(query, wait: bool):
    if wait:
        query.awaitTermination()
    return query


# ------------------------------------------------------------ webhook feed

def batch_items(spark: SparkSession, batch: DataFrame, batch_id: int, src: TableSource, run: StreamRun, items: str = "first") -> DataFrame:
    """The items of a micro-batch with their final reasons.

    With a ledger stored by transaction only the parts that the items name are
    read, so a micro-batch costs what it holds, not what the ledger does.
    """
    parsed = run.write(W.parse_items(batch, items), "parsed", batch_id)
    ledger = run.ledger.rows_named(spark, parsed, "merchant_reference") if run.ledger else src.responses
    matched = run.write(W.notification_match(parsed, ledger), "matched", batch_id)
    return W.notification_verify(matched, src.tenant_settings, src.payments)


def settle_webhook_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables_root: str,
                         run: StreamRun, items: str = "first", hold_early: bool = False) -> None:
    """One micro-batch of the webhook feed: items with final reasons, then
    log rows and rejects, each written to this batch's folders.

    With ``hold_early`` items that no ledger row answers yet aren't rejected;
    :func:`payledger.streaming.stream_waiting_webhooks` settles them.
    """
    src = TableSource(spark, tables_root)
    verified = run.write(batch_items(spark, batch, batch_id, src, run, items), "items", batch_id)
    record_id = W.all_items_record_id() if items == "all" else None
    log = W.log_rows(verified.where(F.col("reason").isNull()), src.currencies, record_id)
    log.write.mode("overwrite").parquet(run.batch_path("log", batch_id))
    refused = verified.where(F.col("reason") != W.UNKNOWN_REFERENCE) if hold_early else verified
    W.reject_rows(refused).write.mode("overwrite").parquet(run.batch_path("rejects", batch_id))


def stream_notifications(spark: SparkSession, tables_root: str, run: StreamRun, items: str = "first",
                         max_files_per_trigger: int | None = None, available_now: bool = True, wait: bool = True,
                         hold_early: bool = False):
    """Run the webhook feed into notification-log rows and rejects."""
    feed = TableSource(spark, tables_root).stream("webhooks", max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(
        lambda df, bid: settle_webhook_batch(spark, df, bid, tables_root, run, items, hold_early)
    )
    return _run(_start(writer, run, "webhooks", available_now), wait)


def read_log(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.parquet(run.output("log")).drop("batch_id")


def count_rejects_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables_root: str,
                        run: StreamRun) -> None:
    """One micro-batch of the reject monitor.

    The running totals per (tenant, outcome) are those of the batch before plus
    this batch's counts, so a batch costs the same however old the feed is.
    """
    verified = batch_items(spark, batch, batch_id, TableSource(spark, tables_root), run)
    totals = verified.select("tenant_id", W.outcome(F.col("reason")).alias("outcome"), F.lit(1).cast("long").alias("items"))
    if batch_id > 0:
        totals = totals.unionByName(spark.read.schema(totals.schema).parquet(run.batch_path("totals", batch_id - 1)))
    run.write(totals.groupBy("tenant_id", "outcome").agg(F.sum("items").alias("items")), "totals", batch_id)


def stream_reject_counts(spark: SparkSession, tables_root: str, run: StreamRun,
                         max_files_per_trigger: int | None = None, available_now: bool = True, wait: bool = True):
    feed = TableSource(spark, tables_root).stream("webhooks", max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(lambda df, bid: count_rejects_batch(spark, df, bid, tables_root, run))
    return _run(_start(writer, run, "reject_counts", available_now), wait)


def read_reject_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Counts after the latest batch."""
    totals = spark.read.parquet(run.output("totals"))
    return totals.where(F.col("batch_id") == totals.agg(F.max("batch_id")).scalar()).drop("batch_id")


# ------------------------------------------------------- notification log

def _write_updates(name: str, run: StreamRun):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(run.batch_path(name, batch_id))
    return write


def payment_status_state(log: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest settling notification per payment."""
    settling = log.where(
        F.col("tenant_id").isNotNull() & F.col("payment_id").isNotNull() & is_settling("success")
    )
    return settling.groupBy("tenant_id", "payment_id").agg(
        F.max_by(
            F.struct(settled_status("success").alias("transaction_status"), "psp_reference", "created_date", "record_id"),
            F.struct("created_date", "record_id"),
        ).alias("_w")
    ).select(
        "tenant_id", "payment_id",
        F.col("_w.transaction_status").alias("transaction_status"),
        F.col("_w.psp_reference").alias("psp_reference"),
        F.col("_w.created_date").alias("last_created_date"),
        F.col("_w.record_id").alias("last_record_id"),
    )


def stream_payment_status(spark: SparkSession, tables_root: str, run: StreamRun,
                          max_files_per_trigger: int | None = None, available_now: bool = True, wait: bool = True):
    """Latest status and PSP reference per payment; changed rows are emitted
    per micro-batch (update mode)."""
    use_rocksdb(spark)
    log = TableSource(spark, tables_root).stream("notifications", max_files_per_trigger)
    writer = payment_status_state(log).writeStream.outputMode("update").foreachBatch(_write_updates("updates", run))
    return _run(_start(writer, run, "payment_status", available_now), wait)


def token_state(log: DataFrame, payments: DataFrame) -> DataFrame:
    """Streaming aggregate: the winning token per (tenant, payment method)."""
    return M.winning_tokens(log, payments)


def stream_token_capture(spark: SparkSession, tables_root: str, run: StreamRun,
                         max_files_per_trigger: int | None = None, available_now: bool = True, wait: bool = True):
    use_rocksdb(spark)
    src = TableSource(spark, tables_root)
    log = src.stream("notifications", max_files_per_trigger)
    writer = token_state(log, src.payments).writeStream.outputMode("update").foreachBatch(_write_updates("updates", run))
    return _run(_start(writer, run, "token_capture", available_now), wait)


def read_latest(spark: SparkSession, run: StreamRun, key: list[str]) -> DataFrame:
    """Final state from the emitted updates: per key, the row of the last
    notification by (last_created_date, last_record_id)."""
    updates = spark.read.parquet(run.output("updates")).drop("batch_id")
    payload = [c for c in updates.columns if c not in key]
    return updates.groupBy(*key).agg(
        F.max_by(F.struct(*payload), F.struct("last_created_date", "last_record_id")).alias("_w")
    ).select(*key, *[F.col(f"_w.{c}").alias(c) for c in payload])


def burst_batch(spark: SparkSession, batch: DataFrame, batch_id: int, run: StreamRun) -> None:
    """One micro-batch of the burst monitor: the bursts of every account it touches.

    A failure may come late, fall between two bursts and join them, so an
    account's bursts are found again from all its failures.
    """
    new = run.write(B.failures(batch), "failures", batch_id)
    stored = spark.read.parquet(run.output("failures")).where(F.col("batch_id") <= batch_id)
    run.write(B.failure_bursts(restrict_to(stored, new, [(c, c) for c in B.ACCOUNT])), "bursts", batch_id)


def stream_failure_bursts(spark: SparkSession, tables_root: str, run: StreamRun,
                          max_files_per_trigger: int | None = None, available_now: bool = True, wait: bool = True):
    """Bursts of failed payments while the notification log grows."""
    log = TableSource(spark, tables_root).stream("notifications", max_files_per_trigger)
    writer = log.writeStream.foreachBatch(lambda df, bid: burst_batch(spark, df, bid, run))
    return _run(_start(writer, run, "failure_bursts", available_now), wait)


def read_bursts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Each account's bursts as the last batch that touched it left them."""
    last = spark.read.parquet(run.output("failures")).groupBy(*B.ACCOUNT).agg(F.max("batch_id").alias("batch_id"))
    return spark.read.parquet(run.output("bursts")).join(last, [*B.ACCOUNT, "batch_id"], "left_semi").drop("batch_id")


# DuckDB statements over the stored tables that state the final state each
# stateful stream reaches once all input is consumed.
STREAM_PAYMENT_STATUS_SQL = """
SELECT tenant_id, payment_id, CASE WHEN success IN (1, 49) THEN 'PROCESSED' ELSE 'ERROR' END AS transaction_status,
       psp_reference, created_date AS last_created_date, record_id AS last_record_id
FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, payment_id ORDER BY created_date DESC, record_id DESC) AS rn
      FROM notifications
      WHERE tenant_id IS NOT NULL AND payment_id IS NOT NULL AND success IN (0, 1, 48, 49))
WHERE rn = 1
"""

STREAM_TOKEN_CAPTURE_SQL = """
WITH carried AS (
  SELECT n.tenant_id, p.payment_method_id, n.created_date, n.record_id,
         CASE WHEN CASE WHEN json_valid(n.additional_data) THEN json_type(n.additional_data) = 'OBJECT' ELSE false END
              THEN json_extract_string(n.additional_data, '$."recurring.recurringDetailReference"') END AS token
  FROM notifications n JOIN payments p ON p.tenant_id = n.tenant_id AND p.payment_id = n.payment_id
)
SELECT tenant_id, payment_method_id, token AS recurring_detail_reference, created_date AS last_created_date,
       record_id AS last_record_id
FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, payment_method_id
                                   ORDER BY created_date DESC, record_id DESC) AS rn
      FROM carried WHERE token IS NOT NULL AND token <> '')
WHERE rn = 1
"""
