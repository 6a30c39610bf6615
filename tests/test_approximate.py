"""Approximate reports stay inside their error bounds against exact values."""

from __future__ import annotations

import math

import pytest

from payledger.plans import queries as Q
from tests.compare import duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_paying_accounts_within_five_percent(spark, folder):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = dict(
        ((t, m), (a, p)) for t, m, a, p in duck_for(root).execute(
            "SELECT tenant_id, date_trunc('month', created_date)::DATE, count(DISTINCT account_id), count(*) "
            "FROM responses WHERE transaction_type = 'PURCHASE' GROUP BY ALL").fetchall()
    )
    got = {(r.tenant_id, r.month_start): (r.accounts, r.purchases) for r in Q.distinct_paying_accounts(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (est, purchases) in got.items():
        want, want_purchases = exact[k]
        assert purchases == want_purchases
        assert abs(est - want) <= 0.05 * want, (k, est, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_error(spark, folder):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = duck_for(root).execute("""
        SELECT r.tenant_id, epoch_us(min(n.created_date) - r.created_date) / 1e6 AS delay
        FROM responses r JOIN notifications n
          ON n.tenant_id = r.tenant_id AND n.payment_transaction_id = r.payment_transaction_id
         AND n.created_date >= r.created_date
        WHERE r.transaction_type = 'PURCHASE'
        GROUP BY r.record_id, r.tenant_id, r.created_date""").fetchall()
    delays: dict[str, list[float]] = {}
    for t, d in rows:
        delays.setdefault(t, []).append(d)
    got = {r.tenant_id: r for r in Q.settlement_latency_quantiles(spark, root).collect()}
    assert set(got) == set(delays)
    for t, values in delays.items():
        values.sort()
        n = len(values)
        assert got[t].purchases == n
        for q, est in ((0.5, got[t].p50_seconds), (0.9, got[t].p90_seconds), (0.99, got[t].p99_seconds)):
            lo = values[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= est <= hi, (t, q, est, lo, hi)
