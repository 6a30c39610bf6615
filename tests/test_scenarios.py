"""Hand-written scenarios: settlement order, refund and void screening,
method registration, deletion and tokens, amounts and flags."""

from __future__ import annotations

from payledger import schemas
from payledger.plans import queries as Q
from tests.builders import TEST_KEY_HEX, dec, table_folder, ts

T1, T2 = "t1", "t2"
# Made-up tenant settings (signing key included) for tests only.
SETTINGS = [
    {"tenant_id": T1, "has_api_key": True, "hmac_key": TEST_KEY_HEX, "merchant_account": "shop-a",
     "return_url": "https://shop.example/return", "capture_delay_hours": "0", "environment": "", "region": "US"},
    # Default row without usable settings: a tenant with its own row must not need it.
    {"tenant_id": None, "has_api_key": False, "hmac_key": "", "merchant_account": "", "return_url": None,
     "capture_delay_hours": "two days", "environment": None, "region": None},
]
CURRENCIES = [{"currency": c, "minor_factor": dec(f)} for c, f in [("USD", 100), ("JPY", 1), ("KWD", 1000)]]


def ledger(record_id, payment, txn, typ="PURCHASE", amount=10, created="2026-05-01 10:00:00", status="PENDING",
           tenant=T1, currency="USD", psp=None):
    return {"record_id": record_id, "account_id": "a1", "payment_id": payment, "payment_transaction_id": txn,
            "transaction_type": typ, "transaction_status": status, "amount": dec(amount),
            "currency": None if amount is None else currency, "created_date": ts(created), "tenant_id": tenant,
            "psp_reference": psp}


def note(record_id, payment, success, created, psp="PSP", txn=None, tenant=T1, event="AUTHORISATION", data=None):
    return {"record_id": record_id, "payment_id": payment, "payment_transaction_id": txn, "tenant_id": tenant,
            "success": success, "created_date": ts(created), "psp_reference": psp, "event_code": event,
            "additional_data": data}


def command(seq, typ, payment, amount, txn=None, requested="2026-05-21 10:00:00", method="m1", checkout=False,
            currency="USD", tenant=T1):
    return {"seq": seq, "requested_at": ts(requested), "tenant_id": tenant, "account_id": "a1",
            "payment_id": payment, "payment_transaction_id": txn or f"c{seq}", "payment_method_id": method,
            "transaction_type": typ, "amount": dec(amount), "currency": currency, "is_checkout": checkout}


def method(record_id, mid, tenant=T1, recurring=48, default=49, deleted=48, token=None, data=None,
           created="2026-04-01 00:00:00"):
    return {"record_id": record_id, "account_id": "a1", "payment_method_id": mid, "is_recurring": recurring,
            "is_default": default, "is_deleted": deleted, "recurring_detail_reference": token,
            "additional_data": data, "created_date": ts(created), "updated_date": ts(created), "tenant_id": tenant}


def change(seq, action, mid, tenant=T1, default=True, props=None, call=None, requested="2026-05-21 00:00:00"):
    return {"seq": seq, "requested_at": ts(requested), "action": action, "tenant_id": tenant, "account_id": "a1",
            "payment_method_id": mid, "set_default": default, "method_properties": props, "call_properties": call}


# ------------------------------------------------------------------ ledger

def test_payment_scope_and_transaction_scope(spark):
    # A purchase succeeds, then its refund fails.
    root = table_folder(spark, {
        "responses": [ledger(1, "p1", "x1"), ledger(2, "p1", "y1", typ="REFUND", amount=5,
                                                   created="2026-05-03 10:00:00")],
        "notifications": [note(10, "p1", 1, "2026-05-02 10:00:00", psp="PX", txn="x1"),
                          note(11, "p1", 0, "2026-05-04 10:00:00", psp="PY", txn="y1")],
    })
    by_payment = {r.record_id: (r.transaction_status, r.psp_reference) for r in Q.ledger_status_refresh(spark, root).collect()}
    assert by_payment == {1: ("ERROR", "PY"), 2: ("ERROR", "PY")}
    by_txn = {r.record_id: r.transaction_status for r in Q.ledger_status_by_transaction(spark, root).collect()}
    assert by_txn == {1: "PROCESSED", 2: "ERROR"}


def test_last_arrival_wins_and_later_rows_stay_pending(spark):
    root = table_folder(spark, {
        "responses": [ledger(1, "p1", "x1"), ledger(2, "p1", "y1", typ="REFUND", amount=5,
                                                   created="2026-05-05 00:00:00")],
        # Success, then failure; a logged-late record with an older stamp does not win.
        "notifications": [note(20, "p1", 49, "2026-05-02 00:00:00"), note(21, "p1", 48, "2026-05-03 00:00:00"),
                          note(19, "p1", 1, "2026-05-01 12:00:00"), note(22, "p1", 7, "2026-05-04 00:00:00")],
    })
    rows = {r.record_id: r.transaction_status for r in Q.ledger_status_refresh(spark, root).collect()}
    assert rows == {1: "ERROR", 2: "PENDING"}
    timeline = Q.payment_status_timeline(spark, root).orderBy("step_no").collect()
    assert [(r.notification_record_id, r.step_no, r.status) for r in timeline] == [
        (19, 1, "PROCESSED"), (20, 2, "PROCESSED"), (21, 3, "ERROR")]


def test_repeated_notification_changes_nothing(spark):
    base = {"responses": [ledger(1, "p1", "x1")],
            "notifications": [note(10, "p1", 1, "2026-05-02 00:00:00")]}
    once = table_folder(spark, base)
    twice = table_folder(spark, {**base, "notifications": base["notifications"] + [note(11, "p1", 1, "2026-05-02 00:00:00")]})
    a = Q.payment_status_report(spark, once).collect()
    b = Q.payment_status_report(spark, twice).collect()
    assert a == b and a[0].transaction_status == "PROCESSED"


# ------------------------------------------------------------------ commands

def _verdicts(spark, root):
    return {r.seq: r.reason for r in Q.command_verdicts(spark, root).collect()}


def test_refunds_one_at_a_time(spark):
    root = table_folder(spark, {
        "responses": [ledger(1, "p1", "x1", amount=10), ledger(2, "p2", "x2", amount=10),
                      ledger(3, "p3", "x3", amount=10), ledger(4, "p4", "x4", amount=10)],
        "tenant_settings": SETTINGS, "currencies": CURRENCIES,
        "commands": [command(100, "REFUND", "p1", 11), command(101, "REFUND", "p1", 4),
                     command(102, "REFUND", "p1", 4), command(103, "REFUND", "p2", 10),
                     command(104, "REFUND", "p3", 0), command(105, "REFUND", "p4", -1),
                     command(106, "REFUND", "nope", 1), command(107, "REFUND", "p2", None)],
    })
    assert _verdicts(spark, root) == {100: "EXCEEDS_PURCHASE", 101: None, 102: "AMBIGUOUS_PAYMENT", 103: None,
                                      104: "ZERO_AMOUNT", 105: None, 106: "NO_PURCHASE", 107: "AMBIGUOUS_PAYMENT"}
    warn = {r.seq: r.warnings for r in Q.refund_screening(spark, root).collect()}
    assert warn[105] == ["NEGATIVE_AMOUNT"]


def test_voids_and_batch_purchases(spark):
    root = table_folder(spark, {
        "responses": [ledger(1, "p1", "x1", status="ERROR", psp="PSP-1"),
                      ledger(2, "p2", "x2"), ledger(3, "p2", "y2", typ="REFUND", amount=1)],
        "payment_methods": [method(1, "m1")],
        "tenant_settings": SETTINGS, "currencies": CURRENCIES,
        "commands": [command(100, "VOID", "p1", None), command(101, "VOID", "p2", None),
                     command(102, "PURCHASE", "p9", 5, requested="2026-05-21 09:00:00"),
                     command(103, "VOID", "p9", None, requested="2026-05-21 10:00:00"),
                     command(104, "PURCHASE", "p8", 5, requested="2026-05-21 11:00:00"),
                     command(105, "VOID", "p8", None, requested="2026-05-21 10:00:00")],
    })
    assert _verdicts(spark, root) == {100: None, 101: "AMBIGUOUS_PAYMENT", 102: None, 103: None, 104: None,
                                      105: "NO_PURCHASE"}
    voids = {r.seq: (r.original_record_id, r.original_psp_reference) for r in Q.void_screening(spark, root).collect()}
    assert voids[100] == (1, "PSP-1") and voids[103] == (102, None)
    reversals = {r.seq: r.original_psp_reference for r in Q.reversal_requests(spark, root).collect()}
    assert reversals == {100: "PSP-1", 103: None}


def test_unsupported_and_unknown_types(spark):
    root = table_folder(spark, {
        "tenant_settings": SETTINGS, "currencies": CURRENCIES,
        "commands": [command(1, "AUTHORIZE", "p1", 10), command(2, "CAPTURE", "p1", 10),
                     command(3, "CREDIT", "p1", 10), command(4, "purchase", "p1", 10)],
    })
    assert _verdicts(spark, root) == {1: "UNSUPPORTED", 2: "UNSUPPORTED", 3: "UNSUPPORTED", 4: "UNKNOWN_TYPE"}
    rows = Q.unsupported_commands(spark, root).collect()
    assert {(r.seq, r.status, r.error_code, r.amount) for r in rows} == {
        (1, "CANCELED", "INTERNAL", None), (2, "CANCELED", "INTERNAL", None), (3, "CANCELED", "INTERNAL", None)}
    results = {r.seq: (r.status, r.reason) for r in Q.command_results(spark, root).collect()}
    assert results[4] == ("CANCELED", "UNKNOWN_TYPE")


def test_purchase_checks_and_routing(spark):
    root = table_folder(spark, {
        "payment_methods": [method(1, "m1", recurring=49, token="tok"), method(2, "m2", deleted=49),
                            method(3, "m3", tenant=T2)],
        "tenant_settings": SETTINGS, "currencies": CURRENCIES,
        "commands": [command(1, "PURCHASE", "p1", 10.5), command(2, "PURCHASE", "p2", 10, currency="JPY"),
                     command(3, "PURCHASE", "p3", 1.234, currency="KWD"), command(4, "PURCHASE", "p4", 10.005),
                     command(5, "PURCHASE", "p5", 10, method="missing"), command(6, "PURCHASE", "p6", 10, method=None),
                     command(7, "PURCHASE", "p7", 10, method="m2"), command(8, "PURCHASE", "p8", 10, method="m3"),
                     command(9, "PURCHASE", "p9", 1000000), command(10, "PURCHASE", "p10", 10, currency="usd"),
                     command(11, "PURCHASE", "p11", None), command(12, "PURCHASE", "p12", 10, tenant=T2),
                     command(13, "PURCHASE", "p13", 5, checkout=True)],
        "gateway_replies": [{"tenant_id": T1, "payment_transaction_id": "c13", "kind": "SESSION", "session_id": "S13",
                             "merchant_order_reference": "MO13", "session_data": "blob"}],
    })
    assert _verdicts(spark, root) == {
        1: None, 2: None, 3: None, 4: "FRACTIONAL_MINOR_UNIT", 5: "UNKNOWN_METHOD", 6: "UNKNOWN_METHOD", 7: None,
        8: None, 9: "AMOUNT_OUT_OF_RANGE", 10: "UNKNOWN_CURRENCY", 11: "MISSING_AMOUNT", 12: "MISSING_SETTINGS",
        13: None}
    routing = {r.seq: (r.method_kind, r.route, r.warnings) for r in Q.purchase_routing(spark, root).collect()}
    assert routing[1] == ("RECURRING", "TOKEN", [])
    assert routing[7] == ("ONE_TIME", "TOKEN", ["DELETED_METHOD"])
    assert routing[8][2] == ["OTHER_TENANT_METHOD"]
    charges = {r.seq: r.amount_minor for r in Q.token_charge_requests(spark, root).collect()}
    assert charges[1] == 1050 and charges[2] == 10 and charges[3] == 1234
    sessions = Q.checkout_session_requests(spark, root).collect()
    assert [(r.seq, r.amount_minor, r.channel, r.capture_delay_hours) for r in sessions] == [(13, 500, "Web", 0)]
    new_rows = {r.record_id: r for r in Q.purchase_processing(spark, root).collect()}
    assert new_rows[13].session_id == "S13" and new_rows[13].reference == "MO13"
    assert new_rows[13].additional_data == '{"sessionData":"blob"}'
    assert new_rows[1].session_id is None and new_rows[1].transaction_status == "PENDING"
    results = {r.seq: r.reply_missing for r in Q.command_results(spark, root).collect()}
    assert results[13] is False and results[1] is True


# ------------------------------------------------------------------ methods

def test_add_delete_and_list(spark):
    root = table_folder(spark, {
        "tenant_settings": SETTINGS,
        "payment_methods": [method(1, "old")],
        "method_changes": [
            change(10, "ADD", "new", props={"enableRecurring": "true", "brand": "visa", "channel": ""}),
            change(11, "ADD", "new"), change(12, "ADD", "old"),
            change(13, "ADD", "upper", props={"enableRecurring": "TRUE"}),
            change(14, "ADD", "call", props={"enableRecurring": "true"}, call={"enableRecurring": " true"}),
            change(15, "ADD", "elsewhere", tenant=T2),
            change(20, "DELETE", "old", tenant=T2), change(21, "DELETE", "new", requested="2026-05-22 00:00:00"),
        ],
    })
    added = {r.record_id: r for r in Q.method_add_processing(spark, root).collect()}
    assert set(added) == {10, 13, 14}
    assert added[10].is_recurring is True and added[10].additional_data == '{"brand":"visa","enableRecurring":"true"}'
    assert added[13].is_recurring is False and added[14].is_recurring is False
    current = {r.record_id: r.is_deleted for r in Q.payment_methods_refresh(spark, root).collect()}
    assert current == {1: False, 10: True, 13: False, 14: False}
    deleted = {r.record_id: r.is_deleted for r in Q.method_delete_processing(spark, root).collect()}
    assert deleted == {1: False}


def test_tokens_follow_the_last_notification(spark):
    data = '{"recurring.recurringDetailReference":"%s"}'
    root = table_folder(spark, {
        "payment_methods": [method(1, "m1", deleted=49, token="old")],
        "payments": [{"payment_id": "p1", "tenant_id": T1, "account_id": "a1", "payment_method_id": "m1"}],
        "notifications": [note(1, "p1", 1, "2026-05-01 00:00:00", data=data % "A"),
                          note(2, "p1", 0, "2026-05-02 00:00:00", data=data % "B"),
                          note(3, "p1", 1, "2026-05-03 00:00:00", data='{"other":"x"}')],
    })
    rows = Q.token_capture(spark, root).collect()
    assert [(r.recurring_detail_reference, r.is_deleted) for r in rows] == [("B", True)]


def test_reference_method_scenarios(spark):
    one = table_folder(spark, {"payment_methods": [method(1, "m1")],
                               "payments": [{"payment_id": "p1", "tenant_id": T1, "account_id": "a1",
                                             "payment_method_id": "m1"}]})
    listed = Q.active_methods(spark, one).collect()
    assert [(r.account_id, r.payment_method_id, r.is_default) for r in listed] == [("a1", "m1", True)]
    detail = Q.method_detail(spark, one).collect()
    assert [(r.payment_method_id, r.found) for r in detail] == [("m1", True)]
    gone = table_folder(spark, {"payment_methods": [method(1, "m1"), method(2, "m1", deleted=49)]})
    assert Q.active_methods(spark, gone).count() == 0
    assert Q.latest_active_method(spark, gone).collect()[0].record_id == 1


def test_flags_decode_two_encodings(spark):
    root = table_folder(spark, {"payment_methods": [method(i, f"m{i}", recurring=v) for i, v in
                                                    enumerate([0, 1, 48, 49, 7])]})
    flags = {r.record_id: r.is_recurring for r in Q.scan_payment_methods(spark, root).collect()}
    assert flags == {0: False, 1: True, 2: False, 3: True, 4: None}
    bad = {(r.record_id, r.violation) for r in Q.conformance_payment_methods(spark, root).collect()}
    assert bad == {(4, "BAD_FLAG")}


def test_conformance_limits(spark):
    root = table_folder(spark, {
        "currencies": CURRENCIES,
        "commands": [command(1, "PURCHASE", "p1", 1000000), command(2, "REFUND", "p1", 1, txn="x" * 37),
                     command(3, "PURCHASE", "p1", 1, txn="same"), command(4, "PURCHASE", "p1", 1, txn="same")],
    })
    found = {(r.record_id, r.column_name, r.violation) for r in Q.conformance_commands(spark, root).collect()}
    assert found == {(1, "amount", "AMOUNT_OUT_OF_RANGE"), (2, "payment_transaction_id", "TOO_LONG"),
                     (3, "payment_transaction_id", "DUPLICATE_TRANSACTION"),
                     (4, "payment_transaction_id", "DUPLICATE_TRANSACTION")}


def test_tenant_settings_fallback(spark):
    root = table_folder(spark, {
        "tenant_settings": SETTINGS,
        "commands": [command(1, "PURCHASE", "p1", 1), command(2, "PURCHASE", "p2", 1, tenant=T2)],
    })
    rows = {r.seq: r for r in Q.tenant_enrich(spark, root).collect()}
    assert rows[1].uses_default is False and rows[1].environment == "TEST" and rows[1].capture_delay_hours == 0
    assert rows[2].uses_default is True and rows[2].merchant_account is None and rows[2].capture_delay_hours is None
    gate = {r.seq: r.reason for r in Q.tenant_gate(spark, root).collect()}
    assert gate == {1: None, 2: "MISSING_SETTINGS"}


def test_conformance_splits_rows_by_verdict(spark):
    import glob
    import os

    from payledger.session import shared_dir

    rows = [ledger(1, "p1", "x1"), ledger(2, "p2", "x2", typ="CREDIT"), ledger(3, "p3", "x3", currency="XXX")]
    root = table_folder(spark, {"responses": rows, "currencies": CURRENCIES})
    found = {(r.record_id, r.violation) for r in Q.conformance_responses(spark, root).collect()}
    assert found == {(2, "UNKNOWN_TYPE"), (3, "UNKNOWN_CURRENCY")}
    run = max(glob.glob(f"{shared_dir(spark)}/payledger/conformance_responses/*"), key=os.path.getmtime)
    clean = spark.read.parquet(f"{run}/rows").where("verdict = 'clean'").select(*schemas.LEDGER_COLUMNS)
    quarantined = spark.read.parquet(f"{run}/rows").where("verdict = 'quarantine'")
    assert [r.record_id for r in clean.collect()] == [1]
    assert sorted(r.record_id for r in quarantined.collect()) == [2, 3]
    # The same split without writing anything.
    from payledger.operators import conformance as K
    from payledger.sources import TableSource

    src = TableSource(spark, root)
    checked = K.check_responses(src.responses, src.currencies)
    assert [r.record_id for r in K.clean(checked, schemas.LEDGER_COLUMNS).collect()] == [1]
    assert sorted(r.record_id for r in K.quarantine(checked, schemas.LEDGER_COLUMNS).collect()) == [2, 3]


def test_checkout_amounts_from_minor_units(spark):
    def checkout(seq, account, amount, tenant=T1):
        return {"seq": seq, "requested_at": ts("2026-05-21 10:00:00"), "tenant_id": tenant, "account_id": account,
                "payment_id": f"p{seq}", "payment_transaction_id": f"k{seq}", "payment_method_id": "m1",
                "amount": dec(amount)}
    root = table_folder(spark, {
        "accounts": [{"account_id": "a1", "tenant_id": T1, "currency": "USD"},
                     {"account_id": "a2", "tenant_id": T1, "currency": "KWD"}],
        "payment_methods": [method(1, "m1")], "tenant_settings": SETTINGS, "currencies": CURRENCIES,
        "checkouts": [checkout(1, "a1", 1050), checkout(2, "a1", 1050.5), checkout(3, "a2", 1234),
                      checkout(4, "a1", 500, tenant=T2), checkout(5, "a1", None)],
    })
    enriched = {r.seq: (r.amount, r.currency, r.reason) for r in Q.checkout_enrich(spark, root).collect()}
    assert enriched == {1: (dec("10.5"), "USD", None), 2: (dec("10.505"), "USD", None), 3: (dec("1.234"), "KWD", None),
                        4: (None, None, "UNKNOWN_ACCOUNT"), 5: (None, "USD", None)}
    accepted = {r.record_id: r.amount for r in Q.checkout_processing(spark, root).collect()}
    assert accepted == {1: dec("10.5"), 3: dec("1.234")}
