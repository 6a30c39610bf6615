"""Jobs that look into accounts, payments and lost webhooks, against direct rules."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import hmac
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from payledger.functions.columns import json_bag
from payledger.operators import activity, column_rules, field_history, monthly_close, probable_matches
from payledger.operators import webhooks as W
from payledger.plans import queries as Q
from payledger.plans.sinks import RunOutputs
from payledger.sources import AppendTarget, TableSource
from tests.compare import  spark_rows


def test_months_tie_out(spark, sf01):
    """What a month closes with is what the next one opens with."""
    rows = Q.ledger_monthly_close(spark, sf01).collect()
    closing, opening = Counter(), Counter()
    for r in rows:
        group = (r.tenant_id, r.currency, r.transaction_type)
        closing[(*group, r.to_status, r.month)] += r.transactions
        if r.from_status is not None:
            opening[(*group, r.from_status, r.month)] += r.transactions
    last = max(r.month for r in rows)
    carried = {(*k[:4], (k[4] + dt.timedelta(days=32)).replace(day=1)): n for k, n in closing.items() if k[4] != last}
    assert carried == dict(opening)


@pytest.mark.parametrize("pilot", [1, 8])
def test_column_rules_equal_counting_every_pair(spark, monkeypatch, pilot):
    """A made-up table with rules that hold, that nearly hold, and that only hold for two columns."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        a, b = rng.randrange(6), rng.choice([None, "x", "y"])
        rows.append((i, a, b, a % 3 if rng.random() > 0.01 else 9, f"{a}{b}" if i % 80 else "odd", "same" if i % 100 else "rare", rng.random(), a * 2))
    columns = ["id", "a", "b", "third", "both", "fixed", "noise", "double"]
    table = spark.createDataFrame(rows, "id long, a int, b string, third int, both string, fixed string, noise double, double int").repartition(3)
    monkeypatch.setattr(column_rules, "PILOT", pilot)

    def groups(left):
        found = defaultdict(list)
        for r in rows:
            found[tuple(r[c] for c in left)].append(r)
        return found.values()

    def breaking(left, right):
        return sum(len(g) - max(Counter(r[right] for r in g).values()) for g in groups(left))

    expected, n = {}, len(rows)
    for left in [*((c,) for c in range(8)), *combinations(range(8), 2)]:
        if sum(len(g) for g in groups(left) if len(g) > 1) < n / 10:
            continue
        for right in set(range(8)) - set(left):
            if max(Counter(r[right] for r in rows).values()) < 0.98 * n and breaking(left, right) <= 0.02 * n and not any(((c,), right) in expected for c in left):
                expected[left, right] = breaking(left, right)
    codes = column_rules.coded(table, "id")
    found = column_rules.column_rules(codes)
    assert found == expected and ((1, 2), 4) in found and ((1,), 3) in found, (columns, found)
    broken = Counter(r["rule"] for r in column_rules.rows_that_break(codes, list(found)).collect())
    assert {rule: broken[i] for i, rule in enumerate(found)} == expected


@pytest.mark.parametrize("part_rows", [40, 1000])
def test_parts_bound_what_breaks_a_rule(spark, monkeypatch, part_rows):
    """Made-up rows whose groups lie across parts; one value is in half of them."""
    monkeypatch.setattr(column_rules, "PART_ROWS", part_rows)
    rng = random.Random(4)
    rows = [(i, rng.choice([0, rng.randrange(60)]), rng.randrange(4), rng.randrange(3)) for i in range(600)]
    codes = column_rules.coded(spark.createDataFrame(rows, "id long, a int, b int, c int"), "id").repartition(4).persist()
    candidates = [((1,), 3), ((1, 2), 3), ((1, 2), 0), ((1, 3), 2)]
    exact, sets = column_rules.breaking_rows(codes, candidates), [(1,), (1, 2), (1, 3)]
    agreeing = dict(zip(sets, column_rules.agreeing_rows(codes, sets)))
    for near in (None, 1):
        breaking, found = column_rules.counted_in_parts(codes, candidates, near)
        assert all(0 < breaking[c] <= exact[c] for c in candidates) and set(breaking) == set(candidates)
        assert all(found[s][0] <= agreeing[s][0] <= found[s][1] for s in sets)
    assert column_rules.counted_in_parts(codes.coalesce(1), candidates, None)[0] == exact or part_rows == 40


def signature(key: str, *fields) -> str:
    text = ":".join("" if f is None else str(f) for f in fields)
    return base64.b64encode(hmac.new(bytes.fromhex(key), text.encode(), hashlib.sha256).digest()).decode()


def test_probable_matches_are_taken_closest_first(spark):
    """Made-up items whose reference was lost; many fit several ledger rows."""
    rng, start = random.Random(8), dt.datetime(2026, 6, 1)
    keys = {"t1": "aa" * 32, "t2": "bb" * 32}

    def moment():
        return start + dt.timedelta(seconds=rng.randrange(0, 400_000))

    ledger = [(i, rng.choice(["t1", "t2"]), f"p{i}", f"x{i}", rng.choice(["PURCHASE", "REFUND", "VOID"]), rng.choice([5, 7]), moment()) for i in range(120)]
    items = []
    for seq in range(500, 560):
        event, value, tenant = rng.choice(["AUTHORISATION", "REFUND"]), rng.choice([500, 700]), rng.choice(["t1", "t2"])
        psp = rng.choice([None, f"psp{seq % 40}"])
        signed = (psp, None, "shop", "lost", value, "EUR", event, "true")
        items.append((seq, 0, moment(), psp, None, "shop", "lost", value, "EUR", event, True, signature(keys[tenant], *signed), None, tenant))
    rows = spark.createDataFrame(
        [(i, t, p, x, kind, Decimal(a), "EUR", at) for i, t, p, x, kind, a, at in ledger],
        "record_id long, tenant_id string, payment_id string, payment_transaction_id string, transaction_type string, amount decimal(15,9), currency string, created_date timestamp_ntz")
    matched = spark.createDataFrame(
        [(*r[:12], W.UNKNOWN_REFERENCE, None, None, None, None) for r in items] + [(600, 0, start, None, None, None, "x3", 1, "EUR", "REFUND", True, "-", None, "t", "p", "x3", 3)],
        "seq long, item_index int, received_at timestamp_ntz, psp_reference string, original_reference string, merchant_account_code string, merchant_reference string, amount_value long,"
        "amount_currency string, event_code string, success boolean, hmac_signature string, reason string, tenant_id string, payment_id string, payment_transaction_id string, ledger_record_id long")
    log = spark.createDataFrame([("x5",), ("x6",), (None,)], "payment_transaction_id string")
    settings = spark.createDataFrame([(t, True, k, "m", "u", "0", "TEST", "r") for t, k in keys.items()],
                                     "tenant_id string, has_api_key boolean, hmac_key string, merchant_account string, return_url string, capture_delay_hours string, environment string, region string")
    currencies = spark.sql("SELECT 'EUR' AS currency, CAST(100 AS DECIMAL(5,0)) AS minor_factor")

    first, pairs = {}, []
    for item in sorted(items, key=lambda r: (r[2], r[0])):
        first.setdefault((item[3], item[9]) if item[3] else item[0], item[0])
    for item in (r for r in items if r[0] in first.values()):
        for i, tenant, _, x, kind, amount, at in ledger:
            gap = abs((item[2] - at).total_seconds())
            if i not in (3, 5, 6) and tenant == item[13] and amount * 100 == item[7] and gap <= 86400 and kind == {"AUTHORISATION": "PURCHASE"}.get(item[9], item[9]):
                pairs.append((gap, item[0], i))
    taken, used, fits = {}, set(), Counter(seq for _, seq, _ in pairs)
    for gap, seq, i in sorted(pairs):
        if seq not in taken and i not in used:
            taken[seq] = (i, int(gap), fits[seq])
            used.add(i)
    found = probable_matches.probable_matches(matched, rows, log, settings, currencies, RunOutputs(spark, "probable").write).collect()
    assert {r.seq: (r.ledger_record_id, r.gap_seconds, r.candidates) for r in found} == taken and len(taken) > 20


def test_numbers_in_bags_stay_as_written(spark):
    long = 'x\\"1.50\\\\' * 3000
    bag = ('{"a": 1.10, "b":1e3, "c":-0, "d":12345678901234567890.123456789012, "e":"1.10", "f":{"x":[1.0,"2.0"]}, "g":true,'
           f' "3.0":null, "long":"{long}", "a":2.50}}')
    found = spark.createDataFrame([(bag,), ('{"n":1.0',), ('{"n":7}',)], "c string").select(json_bag("c").alias("m")).collect()
    assert found[0].m == {"a": "2.50", "b": "1e3", "c": "-0", "d": "12345678901234567890.123456789012", "e": "1.10", "f": '{"x":[1.0,"2.0"]}',
                          "g": "true", "3.0": None, "long": 'x"1.50\\' * 3000}
    assert found[1].m is None and found[2].m == {"n": "7"}


def test_a_batch_run_twice_refuses_the_same(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    shared = f"{spark.conf.get('spark.checkpoint.dir')}/payledger/ledger_rollforward"
    outputs = []
    for name in ("monday", "again"):
        before = set(os.listdir(shared)) if os.path.exists(shared) else set()
        Q.ledger_rollforward(spark, root, AppendTarget(f"{tmp_path}/ledger", name))
        (run,) = set(os.listdir(shared)) - before
        outputs.append({t: spark_rows(spark.read.parquet(f"{shared}/{run}/{t}")) for t in (
            "refused_commands", "refused_checkouts", "refused_registrations", "rejects", "responses")})
    assert outputs[0] == outputs[1] and outputs[0]["refused_commands"]
    tables = TableSource(spark, root, AppendTarget(f"{tmp_path}/ledger", "next"))
    assert tables.responses.count() == len(outputs[0]["responses"])


def test_activity_stays_within_its_error(spark, sf01):
    summaries = RunOutputs(spark, "activity").write(activity.daily_activity(TableSource(spark, sf01).responses), "daily").persist()
    bought = defaultdict(list)
    for r in TableSource(spark, sf01).responses.where("transaction_type = 'PURCHASE'").select("tenant_id", "currency", "created_date", "account_id", "amount").collect():
        bought[r.tenant_id, r.currency].append((r.created_date.date(), r.account_id, r.amount))
    last = max(day for rows in bought.values() for day, *_ in rows)

    def check(r, rows):
        amounts = sorted(a for _, _, a in rows if a is not None)
        assert r.purchases == len(rows) and abs(r.accounts - len({a for _, a, _ in rows})) <= 0.05 * r.accounts
        if amounts:
            n = len(amounts)
            assert float(amounts[max(48 * n // 100, 1) - 1]) <= r.median_amount <= float(amounts[-(-52 * n // 100) - 1])
        else:
            assert r.median_amount is None

    found = {(r.tenant_id, r.currency, r.day): r for r in activity.rolling_activity(summaries).collect()}
    expected = {(*group, day + dt.timedelta(days=k)) for group, rows in bought.items() for day, *_ in rows for k in range(30) if day + dt.timedelta(days=k) <= last}
    assert set(found) == expected
    for (tenant, currency, day), r in found.items():
        check(r, [x for x in bought[tenant, currency] if dt.timedelta(0) <= day - x[0] < dt.timedelta(days=30)])
    spring = {(r.tenant_id, r.currency): r for r in activity.activity_between(summaries, dt.date(2026, 3, 1), dt.date(2026, 5, 31)).collect()}
    for group, r in spring.items():
        check(r, [x for x in bought[group] if dt.date(2026, 3, 1) <= x[0] <= dt.date(2026, 5, 31)])
