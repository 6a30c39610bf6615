"""Cases with results written by hand: JSON bags, tokens, zones and loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payledger.functions.columns import is_json_object, json_bag
from payledger.operators import methods, reports
from payledger.plans import queries as Q
from payledger.sources import AppendTarget, TableSource, tables


@pytest.mark.parametrize("text, bag", [
    ('{"a":1,"a":2}', {"a": "2"}),
    ('{"a":"x","b":null} ', {"a": "x", "b": None}),
    ('{"a":1} junk', None),
    ('{"a":1},{"b":2}', None),
    ('[1]', None),
    ('{"a":', None),
    ("{}", {}),
    (None, None),
])
def test_json_bag(spark, text, bag):
    row = spark.createDataFrame([(text,)], "c string").select(json_bag("c").alias("bag"), is_json_object("c").alias("ok")).first()
    assert (row.bag, row.ok) == (bag, bag is not None)


def test_only_text_is_a_token(spark):
    day = dt.datetime(2026, 5, 1)
    # Made-up tokens.
    rows = [("t", "p1", day, 1, '{"recurring.recurringDetailReference":"A"}'), ("t", "p1", day, 2, '{"recurring.recurringDetailReference":123}'),
            ("t", "p1", day, 3, '{"recurring.recurringDetailReference":""}')]
    log = spark.createDataFrame(rows, "tenant_id string, payment_id string, created_date timestamp_ntz, record_id long, additional_data string")
    assert [r.token for r in methods.carried_tokens(log).collect()] == ["A"]


def test_method_deleted_under_another_account_vanishes(spark):
    rows = [(1, "t", "a1", "m", True, False), (2, "t", "a2", "m", True, True), (3, "t", "a1", "n", False, False)]
    stored = spark.createDataFrame(rows, "record_id long, tenant_id string, account_id string, payment_method_id string, is_default boolean, is_deleted boolean")
    keys = spark.createDataFrame([("t", "a1")], "tenant_id string, account_id string")
    assert [r.payment_method_id for r in methods.active_methods(stored, keys).collect()] == ["n"]
    assert [r.payment_method_id for r in methods.active_methods(stored).collect()] == ["n"]


def test_elapsed_time_ignores_the_session_zone(spark):
    # The clocks change in New York between these two times.
    times = spark.createDataFrame([(dt.datetime(2026, 3, 8, 1), dt.datetime(2026, 3, 9, 2, 30))], "a timestamp_ntz, b timestamp_ntz")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert times.select(reports.elapsed_seconds(F.col("a"), F.col("b"))).first()[0] == 25.5 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_files_of_different_types_fail_the_load(spark, tmp_path):
    schema = spark.createDataFrame([], "currency string, minor_factor decimal(5,0)").schema
    spark.sql("SELECT 'EUR' AS currency, CAST(100 AS decimal(5,0)) AS minor_factor").write.parquet(f"{tmp_path}/currencies.parquet")
    assert tables.read_table(spark, f"{tmp_path}/currencies.parquet", "currencies", schema).count() == 1
    spark.sql("SELECT 'USD' AS currency, 'x' AS minor_factor").write.mode("append").parquet(f"{tmp_path}/currencies.parquet")
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, f"{tmp_path}/currencies.parquet", "currencies", schema)


def test_times_with_a_zone_fail_the_load(spark, tmp_path):
    spark.sql("SELECT timestamp '2026-01-01 00:00:00' AS created_date").write.parquet(f"{tmp_path}/x.parquet")
    declared = spark.createDataFrame([], "created_date timestamp_ntz").schema
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, f"{tmp_path}/x.parquet", "x", declared)


def test_refunds_see_appended_purchases(spark, sf01, tmp_path):
    first, second = (AppendTarget(f"{tmp_path}/ledger", run) for run in ("purchases", "refunds"))
    bought = Q.purchase_processing(spark, sf01, first).count()
    stored = TableSource(spark, sf01).responses.count()
    assert TableSource(spark, sf01, second).responses.count() == stored + bought > stored
    Q.purchase_processing(spark, sf01, first)  # a repeated run replaces its rows
    assert TableSource(spark, sf01, second).responses.count() == stored + bought
    assert TableSource(spark, sf01, first).responses.count() == stored
    refunded = Q.refund_processing(spark, sf01, second).count()
    assert TableSource(spark, sf01, AppendTarget(first.folder, "next")).responses.count() == stored + bought + refunded


def test_a_feed_may_start_empty(spark, tmp_path):
    (tmp_path / "webhooks.parquet").mkdir()
    assert TableSource(spark, str(tmp_path)).stream("webhooks").isStreaming
