"""Ledgers laid out by transaction and by payment."""

from __future__ import annotations

import re
import uuid

from payledger.operators import ledger
from payledger.plans import queries as Q
from payledger.sources import LedgerByTransaction, TableSource, store_by_payment
from tests.compare import spark_rows


def test_lookups_read_only_the_parts_they_name(spark, sf01, tmp_path):
    responses = TableSource(spark, sf01).responses
    stored = LedgerByTransaction(f"{tmp_path}/ledger", parts=16)
    stored.store(responses.where("record_id % 2 = 0"))
    stored.store(responses.where("record_id % 2 = 1"))
    keys = responses.select("payment_transaction_id").limit(3).unionByName(spark.sql("SELECT CAST(NULL AS STRING) AS payment_transaction_id"))
    found = stored.rows_named(spark, keys, "payment_transaction_id")
    wanted = responses.join(keys, "payment_transaction_id", "left_semi").select(found.columns)
    assert not spark_rows(wanted) - spark_rows(found)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert found.count() < responses.count() / 2 and re.search(r"PartitionFilters: \[[^\]]*part#\d+ (IN|INSET)", plan)


def test_settling_bucketed_tables_moves_no_row(spark, sf01, tmp_path):
    src, name = TableSource(spark, sf01), uuid.uuid4().hex
    tables = [store_by_payment(rows, f"{kind}_{name}", f"{tmp_path}/{kind}", buckets=4)
              for kind, rows in (("ledger", src.responses), ("log", src.notifications))]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        settled = ledger.status_apply(*tables)
        rows = spark_rows(settled)
        assert "Exchange" not in settled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        for kind in ("ledger", "log"):
            spark.sql(f"DROP TABLE {kind}_{name}")
    assert rows == spark_rows(Q.settled_ledger(spark, sf01))
