"""Streams equal their batch forms however the input is split, and across a
stop and restart from the checkpoint."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from payledger import streaming as S
from payledger.plans import queries as Q
from payledger.streaming import jobs
from tests.compare import spark_rows

STATIC = ["responses", "tenant_settings", "payments", "currencies", "payment_methods"]


def _split_folder(spark, src_root: str, table: str, order_col: str, parts: int) -> tuple[str, list]:
    """A table folder whose ``table`` is split into ``parts`` files by
    ``order_col``; the other tables are copied whole.  Returns the folder and
    the prepared parts (written later to simulate arrival)."""
    root = tempfile.mkdtemp(prefix="payledger-stream-")
    for t in STATIC + ["webhooks", "notifications"]:
        if t != table:
            shutil.copy(os.path.join(src_root, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    df = spark.read.parquet(os.path.join(src_root, f"{table}.parquet"))
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    pieces, lo = [], None
    for hi in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        pieces.append(df.where(cond))
        lo = hi
    os.makedirs(os.path.join(root, f"{table}.parquet"))
    return root, pieces


def _land(piece, root: str, table: str, i: int) -> None:
    tmp = tempfile.mkdtemp(prefix="payledger-piece-")
    piece.coalesce(1).write.mode("overwrite").parquet(tmp)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(tmp, f), os.path.join(root, f"{table}.parquet", f"part-{i:03d}.parquet"))


def _run(spark, name):
    base = tempfile.mkdtemp(prefix="payledger-run-")
    return jobs.StreamRun(out=f"{base}/out", checkpoint=f"{base}/checkpoint")


def test_webhook_stream_equals_batch_across_restart(spark, sf01):
    root, pieces = _split_folder(spark, sf01, "webhooks", "seq", 4)
    run = _run(spark, "webhooks")
    _land(pieces[0], root, "webhooks", 0)
    _land(pieces[1], root, "webhooks", 1)
    S.stream_notifications(spark, root, run, max_files_per_trigger=1)
    # Stop, more files arrive, restart from the same checkpoint.
    _land(pieces[2], root, "webhooks", 2)
    _land(pieces[3], root, "webhooks", 3)
    S.stream_notifications(spark, root, run, max_files_per_trigger=1)
    batches = {r.batch_id for r in spark.read.parquet(run.output("log")).select("batch_id").distinct().collect()}
    assert len(batches) == 4
    assert spark_rows(jobs.read_log(spark, run)) == spark_rows(Q.webhook_settlement(spark, sf01))


def test_replayed_batch_writes_nothing_twice(spark, sf01):
    root, pieces = _split_folder(spark, sf01, "webhooks", "seq", 2)
    for i, p in enumerate(pieces):
        _land(p, root, "webhooks", i)
    run = _run(spark, "replay")
    S.stream_notifications(spark, root, run, max_files_per_trigger=1)
    # Replaying a micro-batch rewrites its own folder only.
    batch = spark.read.parquet(os.path.join(root, "webhooks.parquet", "part-001.parquet"))
    jobs.settle_webhook_batch(spark, batch, 1, root, run)
    assert spark_rows(jobs.read_log(spark, run)) == spark_rows(Q.webhook_settlement(spark, sf01))


def test_reject_counts_stream(spark, sf01):
    root, pieces = _split_folder(spark, sf01, "webhooks", "seq", 3)
    run = _run(spark, "counts")
    _land(pieces[0], root, "webhooks", 0)
    S.stream_reject_counts(spark, root, run, max_files_per_trigger=1)
    _land(pieces[1], root, "webhooks", 1)
    _land(pieces[2], root, "webhooks", 2)
    S.stream_reject_counts(spark, root, run, max_files_per_trigger=1)
    want = Q.webhook_reject_summary(spark, sf01).groupBy("tenant_id", "outcome").agg(
        F.sum("items").cast("long").alias("items"))
    assert spark_rows(jobs.read_reject_counts(spark, run)) == spark_rows(want, ["tenant_id", "outcome", "items"])
    last = spark.read.parquet(run.output("totals")).where(F.col("batch_id") == 2).drop("batch_id")
    assert spark_rows(last, ["tenant_id", "outcome", "items"]) == spark_rows(want, ["tenant_id", "outcome", "items"])


def test_payment_status_and_token_streams(spark, sf01):
    # Split by arrival stamp in reverse, so late records with older stamps
    # arrive in later micro-batches.
    root, pieces = _split_folder(spark, sf01, "notifications", "record_id", 3)
    run_status, run_tokens = _run(spark, "status"), _run(spark, "tokens")
    for i, p in enumerate(reversed(pieces)):
        _land(p, root, "notifications", i)
        S.stream_payment_status(spark, root, run_status, max_files_per_trigger=1)
        S.stream_token_capture(spark, root, run_tokens, max_files_per_trigger=1)
    status = jobs.read_latest(spark, run_status, ["tenant_id", "payment_id"])
    batch_status = jobs.payment_status_state(spark.read.parquet(os.path.join(sf01, "notifications.parquet")))
    assert spark_rows(status) == spark_rows(batch_status, status.columns)
    tokens = jobs.read_latest(spark, run_tokens, ["tenant_id", "payment_method_id"])
    src = Q._src(spark, sf01)
    batch_tokens = jobs.token_state(src.notifications, src.payments)
    assert spark_rows(tokens) == spark_rows(batch_tokens, tokens.columns)


def test_all_items_stream_equals_batch(spark, sf01):
    root, pieces = _split_folder(spark, sf01, "webhooks", "seq", 2)
    for i, p in enumerate(pieces):
        _land(p, root, "webhooks", i)
    run = _run(spark, "all-items")
    S.stream_notifications(spark, root, run, items="all", max_files_per_trigger=1)
    assert spark_rows(jobs.read_log(spark, run)) == spark_rows(Q.webhook_settlement_all_items(spark, sf01))
