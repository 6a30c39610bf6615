"""Readers keep the declared schema and refuse loads that do not match it."""

from __future__ import annotations

import tempfile

import pytest

from payledger.plans import queries as Q
from payledger.sources import SchemaMismatch, TableSource
from tests.builders import table_folder, ts


def test_hpp_requests_round_trip(spark):
    rows = [
        {"record_id": 1, "account_id": "a1", "payment_id": "p1", "payment_transaction_id": "x1",
         "transaction_external_key": "k1", "additional_data": '{"a":1}', "created_date": ts("2026-05-01 00:00:00"),
         "tenant_id": "t1"},
        {"record_id": 1, "account_id": "a1", "payment_id": None, "payment_transaction_id": None,
         "transaction_external_key": " K1 ", "additional_data": None, "created_date": ts("2026-05-01 00:00:00"),
         "tenant_id": "t1"},
    ]
    root = table_folder(spark, {"hpp_requests": rows})
    from collections import Counter

    got = Counter(tuple(r) for r in Q.scan_hpp_requests(spark, root).collect())
    assert got == Counter(tuple(r.values()) for r in rows)


def test_missing_table_gives_empty_hpp_requests(spark):
    empty = tempfile.mkdtemp(prefix="payledger-empty-")
    df = Q.scan_hpp_requests(spark, empty)
    assert df.count() == 0 and "transaction_external_key" in df.columns


def test_load_fails_on_missing_or_retyped_column(spark):
    root = tempfile.mkdtemp(prefix="payledger-bad-")
    spark.createDataFrame([(1, "a")], "record_id long, account_id string").write.parquet(f"{root}/responses.parquet")
    with pytest.raises(SchemaMismatch, match="missing column"):
        TableSource(spark, root).responses
    spark.createDataFrame([("1",)], "seq string").write.parquet(f"{root}/webhooks.parquet")
    with pytest.raises(SchemaMismatch):
        TableSource(spark, root).webhooks


def test_command_line_lists_every_job():
    from payledger.__main__ import jobs

    names = set(jobs())
    assert {"payment_status_report", "webhook_settlement", "stream_notifications", "token_drift"} <= names
    assert "settled_ledger" in names and "screened_commands" in names
