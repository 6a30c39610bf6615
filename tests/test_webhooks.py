"""Webhook parsing, matching and signature checks."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
from collections import Counter

from pyspark.sql import functions as F

from payledger.functions.columns import hmac_pads, hmac_sha256_base64
from payledger.plans import queries as Q
from tests.builders import TEST_KEY_HEX, body, dec, item, table_folder, ts

TENANT = "t1"
# Made-up tenant settings and signing key for tests only.
SETTINGS = [{"tenant_id": TENANT, "has_api_key": True, "hmac_key": TEST_KEY_HEX, "merchant_account": "shop-a",
             "return_url": "https://shop.example/return", "capture_delay_hours": "0", "environment": "TEST",
             "region": "US"}]


def test_signature_vector(spark):
    # The 32 bytes 0x00..0x1f as key; a made-up signed text.
    df = spark.createDataFrame([(TEST_KEY_HEX, "PSP1::shop-a:t1:1000:USD:AUTHORISATION:true")], "k string, m string")
    inner, outer = hmac_pads(F.col("k"))
    got = df.select(hmac_sha256_base64(inner, outer, F.col("m")).alias("s")).first().s
    assert got == "Af4AXRNzMERxMqPbsvtbzT63mjlB9pKYgexYMnvvxcA="


def _ledger_row(record_id, txn, payment="p1", created="2026-05-01 10:00:00", tenant=TENANT):
    return {"record_id": record_id, "account_id": "a1", "payment_id": payment, "payment_transaction_id": txn,
            "transaction_type": "PURCHASE", "transaction_status": "PENDING", "created_date": ts(created),
            "tenant_id": tenant}


def test_items_first_only_and_malformed(spark):
    # Made-up bodies: seq 4 is deliberately truncated, seq 5 has an element
    # without a notification item, seq 6 an element that is not an object.
    root = table_folder(spark, {"webhooks": [
        {"seq": 1, "received_at": ts("2026-05-21 00:00:00"), "body": body(item("A", "x1"), item("B", "x2"))},
        {"seq": 2, "received_at": ts("2026-05-21 00:00:00"), "body": body()},
        {"seq": 3, "received_at": ts("2026-05-21 00:00:00"), "body": "ping"},
        {"seq": 4, "received_at": ts("2026-05-21 00:00:00"), "body": body(item("C", "x3"))[:-5]},
        {"seq": 5, "received_at": ts("2026-05-21 00:00:00"), "body": body({"other": 1}, item("D", "x4"))},
        {"seq": 6, "received_at": ts("2026-05-21 00:00:00"), "body": body(1, item("E", "x5"))},
    ]})
    rows = {(r.seq, r.item_index): r.reason for r in Q.webhook_items(spark, root).collect()}
    assert rows == {(1, 0): None, (1, 1): "NOT_FIRST_ITEM", (2, None): "MALFORMED", (3, None): "MALFORMED",
                    (4, None): "MALFORMED", (5, 0): "MALFORMED", (5, 1): "NOT_FIRST_ITEM",
                    (6, 0): "MALFORMED", (6, 1): "NOT_FIRST_ITEM"}


def test_match_verify_and_settle(spark):
    received = ts("2026-05-21 12:00:00")
    other_key = "ab" * 32  # made-up key of another tenant
    root = table_folder(spark, {
        "responses": [_ledger_row(1, "x1"), _ledger_row(2, "x2", payment="p2"),
                      _ledger_row(3, "late", payment="p3", created="2026-05-22 00:00:00"),
                      _ledger_row(4, "dup", payment="p4"), _ledger_row(5, "dup", payment="p5"),
                      _ledger_row(6, "x6", payment="p6")],
        "payments": [{"payment_id": p, "tenant_id": TENANT, "account_id": "a1", "payment_method_id": "m1"}
                     for p in ("p1", "p2", "p3", "p4", "p5")],
        "tenant_settings": SETTINGS,
        "currencies": [{"currency": "USD", "minor_factor": dec(100)}],
        "webhooks": [
            {"seq": 10, "received_at": received, "body": body(item("P1", "x1", token="tok-1"))},
            {"seq": 11, "received_at": received, "body": body(item("P1", "x1", token="tok-1"))},  # redelivery
            {"seq": 12, "received_at": received, "body": body(item("P2", "x2", key_hex=other_key))},
            {"seq": 13, "received_at": received, "body": body(item("P3", "late"))},
            {"seq": 14, "received_at": received, "body": body(item("P4", "dup"))},
            {"seq": 15, "received_at": received, "body": body(item("P6", "x6"))},
            {"seq": 16, "received_at": received, "body": body(item("P7", "nobody"))},
            {"seq": 17, "received_at": received, "body": body(item("P1", "x1", value=None, currency=None,
                                                                    success="false"))},
        ],
    })
    verdicts = {r.seq: r.reason for r in Q.notification_verify(spark, root).collect()}
    assert verdicts == {10: None, 11: None, 12: "BAD_SIGNATURE", 13: "UNKNOWN_REFERENCE",
                        14: "AMBIGUOUS_REFERENCE", 15: "UNKNOWN_PAYMENT", 16: "UNKNOWN_REFERENCE", 17: None}
    log = Q.webhook_settlement(spark, root).orderBy("record_id").collect()
    assert [r.record_id for r in log] == [10, 11, 17]
    assert log[0].amount == 10 and log[0].currency == "USD" and log[0].tenant_id == TENANT
    assert log[2].amount is None and log[2].success is False
    assert json.loads(log[0].additional_data)["recurring.recurringDetailReference"] == "tok-1"


def _expected_verdicts(webhooks, responses, settings, payments):
    """Brute force over collected rows: parse, match, verify item by item."""
    ledger = {}
    for r in responses:
        ledger.setdefault(r.payment_transaction_id, []).append(r)
    own = {s.tenant_id: s for s in settings if s.tenant_id is not None}
    default = [s for s in settings if s.tenant_id is None]
    pays = {(p.tenant_id, p.payment_id) for p in payments}
    out = Counter()
    for w in webhooks:
        try:
            doc = json.loads(w.body)
            items = doc.get("notificationItems") if isinstance(doc, dict) else None
        except ValueError:
            items = None
        if not isinstance(items, list) or not items:
            out[(w.seq, None, None, "MALFORMED")] += 1
            continue
        for i, el in enumerate(items):
            nri = el.get("NotificationRequestItem") if isinstance(el, dict) else None
            if not isinstance(nri, dict):
                out[(w.seq, i, None, "MALFORMED")] += 1
                continue
            if i > 0:
                out[(w.seq, i, None, "NOT_FIRST_ITEM")] += 1
                continue
            ref = nri.get("merchantReference")
            cands = [r for r in ledger.get(ref, []) if r.created_date <= w.received_at] if ref is not None else []
            if len(cands) != 1:
                out[(w.seq, i, None, "UNKNOWN_REFERENCE" if not cands else "AMBIGUOUS_REFERENCE")] += 1
                continue
            row = cands[0]
            s = own.get(row.tenant_id) or (default[0] if default else None)
            key = s.hmac_key if s is not None else None
            amount = nri.get("amount") or {}
            succ = nri.get("success")
            fields = [nri.get("pspReference"), nri.get("originalReference"), nri.get("merchantAccountCode"), ref,
                      amount.get("value"), amount.get("currency"), nri.get("eventCode"),
                      succ if succ in ("true", "false") else None]
            text = ":".join("" if f is None else str(f) for f in fields)
            sig = (nri.get("additionalData") or {}).get("hmacSignature")
            try:
                want = base64.b64encode(hmac.new(bytes.fromhex(key), text.encode(), hashlib.sha256).digest()).decode()
            except (TypeError, ValueError):
                want = None
            if sig is None or want is None or sig != want:
                out[(w.seq, i, row.tenant_id, "BAD_SIGNATURE")] += 1
            elif (row.tenant_id, row.payment_id) not in pays:
                out[(w.seq, i, row.tenant_id, "UNKNOWN_PAYMENT")] += 1
            else:
                out[(w.seq, i, row.tenant_id, None)] += 1
    return out


def test_verify_equals_brute_force(spark, sf01):
    src = {t: spark.read.parquet(f"{sf01}/{t}.parquet").collect()
           for t in ("webhooks", "responses", "tenant_settings", "payments")}
    want = _expected_verdicts(src["webhooks"], src["responses"], src["tenant_settings"], src["payments"])
    got = Counter((r.seq, r.item_index, r.tenant_id, r.reason) for r in Q.notification_verify(spark, sf01).collect())
    assert got == want
    assert sum(1 for k in got if k[3] is None) > 0 and sum(1 for k in got if k[3] == "BAD_SIGNATURE") > 0


def test_settlement_keeps_keys_out(spark, sf01):
    df = Q.webhook_settlement(spark, sf01)
    assert not any("hmac" in c or "key" in c for c in df.columns)
    verify = Q.notification_verify(spark, sf01)
    assert not any("hmac" in c or "inner" in c or "outer" in c for c in verify.columns)


def test_all_items_variant(spark):
    received = ts("2026-05-21 12:00:00")
    many = body(*[item(f"P{i}", "x1") for i in range(1001)])
    root = table_folder(spark, {
        "responses": [_ledger_row(1, "x1"), _ledger_row(2, "x2", payment="p2")],
        "payments": [{"payment_id": p, "tenant_id": TENANT, "account_id": "a1", "payment_method_id": "m1"}
                     for p in ("p1", "p2")],
        "tenant_settings": SETTINGS,
        "currencies": [{"currency": "USD", "minor_factor": dec(100)}],
        "webhooks": [
            {"seq": 7, "received_at": received, "body": body(item("A", "x1"), item("B", "x2"), item("C", "x1"))},
            {"seq": 8, "received_at": received, "body": many},
        ],
    })
    rows = Q.webhook_settlement_all_items(spark, root).orderBy("record_id").collect()
    assert [(r.record_id, r.psp_reference) for r in rows] == [(7000, "A"), (7001, "B"), (7002, "C")]
    first_only = Q.webhook_settlement(spark, root).collect()
    assert sorted(r.record_id for r in first_only) == [7, 8]


def test_settlement_updates_touched_rows(spark, sf01):
    """The re-settled rows equal the full refresh over the combined log."""
    import glob
    import os

    from payledger.operators import ledger as L
    from payledger.operators import methods as M
    from payledger.session import shared_dir
    from payledger.sources import TableSource, scan_with_flags
    from tests.compare import spark_rows

    rows = Q.webhook_settlement(spark, sf01)
    run = max(glob.glob(f"{shared_dir(spark)}/payledger/webhook_settlement/*"), key=os.path.getmtime)
    updated = spark.read.parquet(f"{run}/responses_updated")
    src = TableSource(spark, sf01)
    stored = rows.withColumn("success", F.when(F.col("success"), 1).when(~F.col("success"), 0).cast("smallint"))
    full = L.status_apply(src.responses, src.notifications.unionByName(stored))
    touched = full.join(rows.select("tenant_id", "payment_id").distinct(), ["tenant_id", "payment_id"], "left_semi")
    assert updated.count() > 0
    assert spark_rows(updated) == spark_rows(touched, updated.columns)
    # The ledger settled by the old log, overlaid with the re-settled rows,
    # equals the ledger settled by the old and new log rows together.
    before = L.status_apply(src.responses, src.notifications)
    assert spark_rows(L.overlay(before, updated)) == spark_rows(full, updated.columns)
    # Methods that serve several payments keep the last token of any of them.
    tokens = spark.read.parquet(f"{run}/payment_methods_updated")
    methods = scan_with_flags(src.payment_methods, "payment_methods")
    everything = M.token_capture(methods, src.notifications.unionByName(stored), src.payments)
    assert tokens.count() > 0
    assert spark_rows(tokens) == spark_rows(everything.join(tokens.select("record_id"), "record_id", "left_semi"), tokens.columns)
