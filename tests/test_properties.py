"""Property tests: settlement equals replaying notifications one at a time,
and no result depends on how the input is partitioned."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from payledger import schemas
from payledger.operators import ledger as L

BASE = dt.datetime(2026, 5, 1)
FLAGS = [0, 1, 48, 49, 7]


def _replay(ledger_rows, notes, scope):
    """Apply notifications one by one in arrival order (brute force)."""
    state = {r["record_id"]: (r["transaction_status"], r["psp_reference"]) for r in ledger_rows}
    for n in sorted(notes, key=lambda n: (n["created_date"], n["record_id"])):
        if n["success"] not in (0, 1, 48, 49) or n["tenant_id"] is None or n["payment_id"] is None:
            continue
        status = "PROCESSED" if n["success"] in (1, 49) else "ERROR"
        for r in ledger_rows:
            same = r["tenant_id"] == n["tenant_id"] and r["payment_id"] == n["payment_id"]
            if scope == "transaction":
                same = same and r["payment_transaction_id"] == n["payment_transaction_id"]
            if same and n["created_date"] >= r["created_date"]:
                state[r["record_id"]] = (status, n["psp_reference"])
    return state


ledger_row = st.fixed_dictionaries({
    "tenant_id": st.sampled_from(["t1", "t2"]),
    "payment_id": st.sampled_from(["p1", "p2", "p3"]),
    "payment_transaction_id": st.sampled_from(["x1", "x2", "x3"]),
    "minutes": st.integers(0, 50),
    "transaction_status": st.sampled_from(["PENDING", "PROCESSED", "Pending"]),
    "psp_reference": st.sampled_from([None, "old"]),
})
note_row = st.fixed_dictionaries({
    "tenant_id": st.sampled_from(["t1", "t2", None]),
    "payment_id": st.sampled_from(["p1", "p2", "p3", None]),
    "payment_transaction_id": st.sampled_from(["x1", "x2", "x3"]),
    "minutes": st.integers(0, 60),
    "success": st.sampled_from(FLAGS),
    "psp_reference": st.sampled_from([None, "A", "B", "C"]),
})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ledger_row, min_size=1, max_size=8), st.lists(note_row, max_size=10),
       st.sampled_from(["payment", "transaction"]), st.integers(1, 5))
def test_settlement_equals_sequential_replay(spark, rows, notes, scope, parts):
    ledger_rows = [
        {"record_id": i, "account_id": "a", "transaction_type": "PURCHASE",
         "created_date": BASE + dt.timedelta(minutes=r["minutes"]),
         **{k: v for k, v in r.items() if k != "minutes"}}
        for i, r in enumerate(rows)
    ]
    # Record ids are unique but not in arrival order: late logging happens.
    note_rows = [
        {"record_id": 1000 - i, "created_date": BASE + dt.timedelta(minutes=n["minutes"]),
         **{k: v for k, v in n.items() if k != "minutes"}}
        for i, n in enumerate(notes)
    ]
    lf = spark.createDataFrame(
        [tuple(r.get(f.name) for f in schemas.RESPONSES.fields) for r in ledger_rows], schemas.RESPONSES
    ).repartition(parts)
    nf = spark.createDataFrame(
        [tuple(n.get(f.name) for f in schemas.NOTIFICATIONS.fields) for n in note_rows], schemas.NOTIFICATIONS
    ).repartition(parts)
    got = {r.record_id: (r.transaction_status, r.psp_reference)
           for r in L.status_apply(lf, nf, scope=scope).collect()}
    assert got == _replay(ledger_rows, note_rows, scope)


def _screen_brute_force(ledger_rows, cmds):
    """Refund and void screening applied command by command, in seq order."""
    passed_payment = set()
    out = {}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        if c["transaction_type"] not in ("REFUND", "VOID"):
            continue
        key = (c["tenant_id"], c["payment_id"])
        counting = [r for r in ledger_rows if (r["tenant_id"], r["payment_id"]) == key
                    and r["created_date"] <= c["requested_at"]]
        if len(counting) > 1:
            reason = "AMBIGUOUS_PAYMENT"
        elif not counting:
            reason = "NO_PURCHASE"
        elif c["transaction_type"] == "REFUND" and (c["amount"] is None or counting[0]["amount"] is None):
            reason = "MISSING_AMOUNT"
        elif c["transaction_type"] == "REFUND" and c["amount"] > counting[0]["amount"]:
            reason = "EXCEEDS_PURCHASE"
        elif c["transaction_type"] == "REFUND" and c["amount"] == 0:
            reason = "ZERO_AMOUNT"
        else:
            reason = None
        if key in passed_payment:
            reason = "AMBIGUOUS_PAYMENT"
        elif reason is None:
            passed_payment.add(key)
        out[c["seq"]] = reason
    return out


screen_ledger = st.fixed_dictionaries({
    "payment_id": st.sampled_from(["p1", "p2", "p3"]),
    "minutes": st.integers(0, 30),
    "amount": st.sampled_from([None, 0, 5, 10]),
})
screen_command = st.fixed_dictionaries({
    "payment_id": st.sampled_from(["p1", "p2", "p3"]),
    "minutes": st.integers(0, 40),
    "transaction_type": st.sampled_from(["REFUND", "REFUND", "VOID"]),
    "amount": st.sampled_from([None, 0, 4, 10, 11, -1]),
})


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(screen_ledger, max_size=6), st.lists(screen_command, min_size=1, max_size=8))
def test_screening_equals_sequential_rules(spark, rows, cmds):
    from decimal import Decimal

    from payledger.operators import commands as C

    ledger_rows = [{"tenant_id": "t1", "payment_id": r["payment_id"], "record_id": i,
                    "created_date": BASE + dt.timedelta(minutes=r["minutes"]),
                    "amount": None if r["amount"] is None else Decimal(r["amount"]),
                    "currency": "USD", "psp_reference": f"P{i}"} for i, r in enumerate(rows)]
    # Seq order and request times disagree on purpose (requests logged late).
    command_rows = [{"seq": 100 + i, "tenant_id": "t1", "payment_id": c["payment_id"],
                     "requested_at": BASE + dt.timedelta(minutes=c["minutes"]),
                     "transaction_type": c["transaction_type"], "currency": "USD",
                     "amount": None if c["amount"] is None else Decimal(c["amount"])} for i, c in enumerate(cmds)]
    snap = spark.createDataFrame(
        [(r["tenant_id"], r["payment_id"], r["created_date"], r["record_id"], r["amount"], r["currency"],
          r["psp_reference"]) for r in ledger_rows],
        "tenant_id string, payment_id string, created_date timestamp_ntz, record_id long, amount decimal(15,9), "
        "currency string, psp_reference string",
    )
    frame = spark.createDataFrame(
        [(c["seq"], c["tenant_id"], c["payment_id"], c["requested_at"], c["transaction_type"], c["amount"],
          c["currency"]) for c in command_rows],
        "seq long, tenant_id string, payment_id string, requested_at timestamp_ntz, transaction_type string, "
        "amount decimal(18,9), currency string",
    )
    got = {r.seq: r.screen_reason for r in C.screen_refunds_and_voids(frame, snap).collect()}
    assert got == _screen_brute_force(ledger_rows, command_rows)


match_ledger = st.fixed_dictionaries({
    "txn": st.sampled_from(["x1", "x2", "x3", None]),
    "minutes": st.integers(0, 10),
})
match_item = st.fixed_dictionaries({
    "ref": st.sampled_from(["x1", "x2", "x3", "x4", None]),
    "minutes": st.integers(0, 12),
    "reason": st.sampled_from([None, None, None, "MALFORMED"]),
})


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(match_ledger, max_size=8), st.lists(match_item, min_size=1, max_size=8), st.integers(1, 4))
def test_matching_equals_brute_force(spark, rows, items, parts):
    from payledger.operators import webhooks as W

    ledger_rows = [{"record_id": i, "account_id": "a", "payment_id": f"p{i}", "payment_transaction_id": r["txn"],
                    "transaction_type": "PURCHASE", "transaction_status": "PENDING", "tenant_id": "t",
                    "created_date": BASE + dt.timedelta(minutes=r["minutes"])} for i, r in enumerate(rows)]
    lf = spark.createDataFrame(
        [tuple(r.get(f.name) for f in schemas.RESPONSES.fields) for r in ledger_rows], schemas.RESPONSES
    ).repartition(parts)
    item_rows = [(i, 0, BASE + dt.timedelta(minutes=it["minutes"]), it["ref"], it["reason"])
                 for i, it in enumerate(items)]
    df = spark.createDataFrame(item_rows, "seq long, item_index int, received_at timestamp_ntz, "
                                          "merchant_reference string, reason string")
    got = {r.seq: (r.reason, r.ledger_record_id) for r in W.notification_match(df, lf).collect()}
    want = {}
    for seq, _, received, ref, reason in item_rows:
        if reason is not None:
            want[seq] = (reason, None)
            continue
        cands = [r for r in ledger_rows if ref is not None and r["payment_transaction_id"] == ref
                 and r["created_date"] <= received]
        if len(cands) == 1:
            want[seq] = (None, cands[0]["record_id"])
        else:
            want[seq] = ("UNKNOWN_REFERENCE" if not cands else "AMBIGUOUS_REFERENCE", None)
    assert got == want


reg_call = st.fixed_dictionaries({
    "mid": st.sampled_from(["m1", "m2", "m3", "old"]),
    "tenant": st.sampled_from(["t1", "t2"]),
})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reg_call, min_size=1, max_size=8))
def test_registration_equals_sequential_rules(spark, calls):
    from payledger.operators import methods as M

    # Made-up settings: t1 can register, t2 lacks a return URL.
    settings_df = spark.createDataFrame(
        [("t1", True, "00" * 32, "shop", "https://r.example", "0", "TEST", "US"),
         ("t2", True, "00" * 32, "shop", "", "0", "TEST", "US")], schemas.TENANT_SETTINGS)
    stored = spark.createDataFrame(
        [(1, "a", "old", 48, 48, 48, None, None, BASE, BASE, "t2")], schemas.PAYMENT_METHODS)
    rows = [(100 + i, BASE, "ADD", c["tenant"], "a", c["mid"], False, None, None) for i, c in enumerate(calls)]
    changes = spark.createDataFrame(rows, schemas.METHOD_CHANGES)
    got = {r.seq: r.reason for r in M.method_registrations(changes, stored, settings_df).collect()}
    want, accepted = {}, {"old"}
    for seq, _, _, tenant, _, mid, *_ in rows:
        if tenant == "t2":
            want[seq] = "MISSING_SETTINGS"
        elif mid in accepted:
            want[seq] = "DUPLICATE_METHOD"
        else:
            want[seq] = None
            accepted.add(mid)
    assert got == want


token_note = st.fixed_dictionaries({
    "payment": st.sampled_from(["p1", "p2", "p3", "p9"]),
    "minutes": st.integers(0, 5),
    "token": st.sampled_from([None, "", "A", "B"]),
    "success": st.sampled_from([0, 1]),
    "malformed": st.booleans(),
})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(token_note, max_size=8))
def test_token_capture_equals_brute_force(spark, notes):
    import json

    from payledger.operators import methods as M

    pay_rows = [("p1", "t", "a", "m1"), ("p2", "t", "a", "m1"), ("p3", "t", "a", "m2")]
    payments = spark.createDataFrame(pay_rows, schemas.PAYMENTS)
    methods = spark.createDataFrame(
        [(1, "a", "m1", True, True, False, "old", None, BASE, BASE, "t"),
         (2, "a", "m2", True, True, True, None, None, BASE, BASE, "t"),
         (3, "a", "m3", True, True, False, "keep", None, BASE, BASE, "t")],
        "record_id long, account_id string, payment_method_id string, is_recurring boolean, is_default boolean, "
        "is_deleted boolean, recurring_detail_reference string, additional_data string, created_date timestamp_ntz, "
        "updated_date timestamp_ntz, tenant_id string")
    note_rows = []
    for i, n in enumerate(notes):
        data = None if n["token"] is None else json.dumps({"recurring.recurringDetailReference": n["token"]})
        if data is not None and n["malformed"]:
            data = data[:-2]  # made-up truncated bag
        note_rows.append({"record_id": 500 - i, "tenant_id": "t", "payment_id": n["payment"], "success": n["success"],
                          "created_date": BASE + dt.timedelta(minutes=n["minutes"]), "additional_data": data})
    nf = spark.createDataFrame(
        [tuple(r.get(f.name) for f in schemas.NOTIFICATIONS.fields) for r in note_rows], schemas.NOTIFICATIONS)
    got = {r.payment_method_id: r.recurring_detail_reference for r in M.token_capture(methods, nf, payments).collect()}
    method_of = {p: m for p, _, _, m in pay_rows}
    want = {"m1": "old", "m2": None, "m3": "keep"}
    best = {}
    for r in note_rows:
        try:
            bag = json.loads(r["additional_data"]) if r["additional_data"] else None
        except ValueError:
            bag = None
        token = bag.get("recurring.recurringDetailReference") if isinstance(bag, dict) else None
        m = method_of.get(r["payment_id"])
        if not token or m is None:
            continue
        order = (r["created_date"], r["record_id"])
        if m not in best or order > best[m][0]:
            best[m] = (order, token)
    for m, (_, token) in best.items():
        want[m] = token
    assert got == want
