"""Waiting streams over input that comes in pieces, across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payledger import streaming
from payledger.operators import bursts
from payledger.sources import TableSource
from payledger.streaming import waiting
from tests.compare import assert_same, duck_for, spark_rows


@pytest.fixture(scope="module")
def pieces(spark, sf01, tmp_path_factory):
    """The tables of ``sf01``; feeds are cut by time into files that land in order."""
    root = tmp_path_factory.mktemp("pieces")
    times = {"responses": "created_date", "notifications": "created_date", "webhooks": "received_at"}
    for table in ("payments", "tenant_settings", "currencies"):
        getattr(TableSource(spark, sf01), table).write.parquet(f"{root}/{table}.parquet")
    cuts = [dt.datetime(2026, 1, 1), dt.datetime(2026, 5, 25), dt.datetime(2026, 6, 9, 13), dt.datetime(2026, 8, 1)]
    for table, time in times.items():
        rows = getattr(TableSource(spark, sf01), table)
        for start, end in zip(cuts, cuts[1:]):
            rows.where((F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end))).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
    return str(root)


LATER = dt.datetime(2026, 9, 1)


def test_early_webhooks_in_pieces(spark, sf01, pieces, tmp_path):
    run = streaming.StreamRun(f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    streaming.stream_notifications(spark, pieces, run, max_files_per_trigger=1, hold_early=True)
    streaming.stream_waiting_webhooks(spark, pieces, run, max_files_per_trigger=1)
    at_once = waiting.read_waited(spark, run).where("ledger_record_id IS NOT NULL").count()
    streaming.tick(spark, run, LATER)
    streaming.stream_waiting_webhooks(spark, pieces, run, max_files_per_trigger=1)
    found = waiting.read_waited(spark, run)
    assert_same(found, duck_for(sf01), waiting.STREAM_WAITING_WEBHOOKS_SQL)
    assert found.where("ledger_record_id IS NOT NULL").count() == at_once > 0
    # The log has what came in time and what waited; every other item is refused once.
    log, rejects = streaming.jobs.read_log(spark, run), spark.read.parquet(run.output("rejects"))
    logged = found.where("reason IS NULL")
    assert log.join(logged, log["record_id"] == logged["seq"]).count() == logged.count()
    assert rejects.where("item_index = 0").join(found.where("reason IS NOT NULL").select("seq"), "seq").count() == found.where("reason IS NOT NULL").count()
    assert rejects.groupBy("seq", "item_index").count().where("count > 1").isEmpty()
    before = spark_rows(found)
    streaming.stream_waiting_webhooks(spark, pieces, run)
    assert spark_rows(waiting.read_waited(spark, run)) == before


def test_pending_alerts_in_pieces(spark, sf01, pieces, tmp_path):
    run = streaming.StreamRun(f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    streaming.stream_notifications(spark, pieces, run, max_files_per_trigger=1)
    streaming.stream_pending_alerts(spark, pieces, run, max_files_per_trigger=1)
    early = spark_rows(waiting.read_alerts(spark, run))
    assert early  # deadlines that have passed are told while the feed runs
    streaming.tick(spark, run, LATER)
    streaming.stream_pending_alerts(spark, pieces, run)
    found = waiting.read_alerts(spark, run)
    assert_same(found, duck_for(sf01), waiting.STREAM_PENDING_ALERTS_SQL)
    assert not early - spark_rows(found)


def test_bursts_while_the_log_grows(spark, sf01, tmp_path):
    """Rows come in the order of their ids, so some hours after their time."""
    log = TableSource(spark, sf01).notifications
    cuts = log.approxQuantile("record_id", [0.0, 0.4, 0.7], 0.0)
    run = streaming.StreamRun(f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    for start, end in zip(cuts, [*cuts[1:], 2.0**62]):
        log.where((F.col("record_id") >= start) & (F.col("record_id") < end)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/notifications.parquet")
        streaming.stream_failure_bursts(spark, str(tmp_path), run)
    assert_same(streaming.jobs.read_bursts(spark, run), duck_for(sf01), bursts.FAILURE_BURSTS_SQL)
