"""Statements, partial refunds and unrecorded transactions with results written by hand."""

import datetime as dt
from decimal import Decimal as D

from payledger.operators import gateway_audits, partial_refunds, statements

LEDGER = ("tenant_id string, payment_id string, payment_transaction_id string, created_date timestamp_ntz, record_id long, "
          "transaction_type string, transaction_status string, amount decimal(15,9), currency string, psp_reference string")


def day(month: int, date: int) -> dt.datetime:
    return dt.datetime(2026, month, date)


def test_statement_counts_each_amount_once(spark):
    ledger = spark.createDataFrame([
        ("t", "p1", "x1", day(1, 31), 1, "PURCHASE", "PENDING", D(10), "EUR", None),  # settled in February, charged back in March
        ("t", "p1", "x2", day(2, 3), 2, "REFUND", "PROCESSED", D(4), "EUR", None),
        ("t", "p2", "x3", day(2, 1), 3, "PURCHASE", "PROCESSED", D(7), "EUR", None),  # voided in March
        ("t", "p2", "x4", day(3, 1), 4, "VOID", "PROCESSED", None, None, None),
        ("t", "p3", "x5", day(2, 1), 5, "PURCHASE", "PROCESSED", D(99), "EUR", None),  # failed in the end
    ], LEDGER)
    log = spark.createDataFrame([
        ("t", "p1", "x1", day(1, 1), 1, "AUTHORISATION", 1),  # before the row: doesn't apply
        ("t", "p1", "x1", day(2, 1), 2, "AUTHORISATION", 49),
        ("t", "p1", "x1", day(3, 2), 3, "CHARGEBACK", 1),
        ("t", "p1", "x1", day(4, 2), 4, "CHARGEBACK", 1),
        ("t", "p3", "x5", day(2, 2), 5, "AUTHORISATION", 1),
        ("t", "p3", "x5", day(2, 3), 6, "AUTHORISATION", 0),
    ], "tenant_id string, payment_id string, payment_transaction_id string, created_date timestamp_ntz, record_id long, event_code string, success int")
    got = {(r.month.month, r.currency): tuple(map(int, r[3:])) for r in statements.merchant_statement(ledger, log).collect()}
    assert got == {(2, "EUR"): (17, 4, 0, 0, 13), (3, "EUR"): (0, 0, 7, 10, -17)}


def test_refunds_stop_at_the_purchase(spark):
    ledger = spark.createDataFrame([
        ("t", "p", "x1", day(1, 1), 1, "PURCHASE", "PROCESSED", D(10), "EUR", "ref"),
        ("t", "p", "x2", day(1, 2), 2, "REFUND", "PROCESSED", D(2), "EUR", None),
        ("t", "p", "x3", day(1, 2), 3, "REFUND", "ERROR", D(9), "EUR", None),
        ("t", "v", "x4", day(1, 1), 4, "PURCHASE", "PROCESSED", D(10), "EUR", None),
        ("t", "v", "x5", day(1, 4), 5, "VOID", "PENDING", None, None, None),
    ], LEDGER)
    refunds = spark.createDataFrame([
        (10, "t", "p", day(1, 3), D(5)), (11, "t", "p", day(1, 3), D(4)), (12, "t", "p", day(1, 3), D(3)), (13, "t", "p", day(1, 3), D(0)),
        (14, "t", "p", day(1, 3), None), (15, "t", "v", day(1, 3), D(10)), (16, "t", "v", day(1, 5), D(1)), (17, "t", "none", day(1, 5), D(1)),
    ], "seq long, tenant_id string, payment_id string, requested_at timestamp_ntz, amount decimal(18,9)")
    got = {r.seq: (r.original_record_id, int(r.refunded_before), r.reason) for r in partial_refunds.screen_partial_refunds(refunds, ledger).collect()}
    assert got == {
        10: (1, 2, None), 11: (1, 7, "EXCEEDS_PURCHASE"), 12: (1, 7, None), 13: (1, 10, "ZERO_AMOUNT"), 14: (1, 10, "MISSING_AMOUNT"),
        15: (4, 0, None), 16: (4, 10, "VOIDED"), 17: (None, 0, "NO_PURCHASE"),
    }


def test_a_void_may_name_more_than_the_ledger_holds(spark):
    settled = spark.createDataFrame([("t", "p", "x1", day(1, 1), 1, "PURCHASE", "PROCESSED", D(10), "EUR", "ref")], LEDGER)
    screened = spark.createDataFrame([
        (20, "t", "p", day(1, 2), "VOID", D(1000000), None), (21, "t", "q", day(1, 2), "PURCHASE", D(7), None), (22, "t", "r", day(1, 2), "PURCHASE", D(1000000), "AMOUNT_OUT_OF_RANGE"),
    ], "seq long, tenant_id string, payment_id string, requested_at timestamp_ntz, transaction_type string, amount decimal(18,9), reason string")
    ledger = partial_refunds.ledger_with_batch(settled, screened)
    assert {(r.record_id, r.transaction_type, r.amount) for r in ledger.collect()} == {(1, "PURCHASE", D(10)), (20, "VOID", None), (21, "PURCHASE", D(7))}
    refunds = spark.createDataFrame([(30, "t", "p", day(1, 3), D(5))], "seq long, tenant_id string, payment_id string, requested_at timestamp_ntz, amount decimal(18,9)")
    assert [r.reason for r in partial_refunds.screen_partial_refunds(refunds, ledger).collect()] == ["VOIDED"]


def test_confirmed_transactions_without_a_ledger_row(spark):
    replies = spark.createDataFrame([
        ("t", "lost", "CHARGE", "r1", None), ("t", "lost", "CHARGE", "r1", None), ("u", "lost", "REFUND", "r0", None),
        ("t", "kept", "CHARGE", "r2", None), ("t", "page", "SESSION", "r3", None), ("t", "failed", "CHARGE", None, None),
    ], "tenant_id string, payment_transaction_id string, kind string, psp_reference string, additional_data map<string,string>")
    items = spark.createDataFrame([("lost", "r1", True), ("lost", "r1", True), ("told", None, True), ("refused", "r4", False), (None, "r5", True)],
                                  "merchant_reference string, psp_reference string, success boolean")
    ledger = spark.createDataFrame([("kept",)], "payment_transaction_id string")
    rows = gateway_audits.unrecorded_transactions(ledger, replies, items).collect()
    assert {tuple(map(lambda v: tuple(v) if isinstance(v, list) else v, r)) for r in rows} == {("lost", ("t", "u"), ("r0", "r1"), 2, 2), ("told", (), (), 0, 1)}
