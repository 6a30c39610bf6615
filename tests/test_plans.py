"""Plan shape: no Python evaluation, no cartesian or nested-loop joins, and
scans read only the columns a job needs."""

from __future__ import annotations

import pytest

from payledger.plans import queries as Q

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]
JOBS = ["payment_status_report", "ledger_status_by_transaction", "notification_verify", "command_verdicts",
        "command_results", "refund_screening", "checkout_session_requests", "payment_methods_refresh",
        "tenant_settings_audit", "method_detail", "redelivered_webhooks", "webhook_reject_summary",
        "payment_status_timeline", "chargeback_exposure", "conformance_payment_methods", "token_capture"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian(spark, sf01, name):
    text = plan_text(getattr(Q, name)(spark, sf01))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_flagship_prunes_columns(spark, sf01):
    text = plan_text(Q.payment_status_report(spark, sf01))
    ledger_scan = [line for line in text.splitlines() if "responses.parquet" in line][0]
    for unused in ("form_url", "md", "pa_request", "additional_data", "session_id"):
        assert unused not in ledger_scan


def test_key_filters(spark, sf01):
    from payledger.operators import ledger, methods
    from payledger.sources import TableSource, scan_with_flags

    src = TableSource(spark, sf01)
    one = src.responses.select("tenant_id", "payment_id").limit(1)
    hist = ledger.payment_history(src.responses, keys=one)
    assert hist.select("tenant_id", "payment_id").distinct().count() == 1
    accounts = scan_with_flags(src.payment_methods, "payment_methods").select("tenant_id", "account_id").limit(1)
    listed = methods.active_methods(scan_with_flags(src.payment_methods, "payment_methods"), keys=accounts)
    assert listed.select("account_id").distinct().count() <= 1


def test_settings_fallback(spark, sf01):
    from pyspark.sql import functions as F

    from payledger.operators import tenants
    from payledger.sources import TableSource

    src = TableSource(spark, sf01)
    plain = tenants.tenant_enrich(src.commands, src.tenant_settings)
    filled = tenants.tenant_enrich(src.commands, src.tenant_settings, fallback={"return_url": "https://fallback.example"})
    assert plain.where(F.col("return_url").isNull()).count() > 0
    assert filled.where(F.col("return_url").isNull()).count() == 0


@pytest.mark.parametrize("name", ["purchase_processing", "checkout_processing", "webhook_settlement",
                                  "method_add_processing", "payment_methods_refresh"])
def test_written_outputs_hold_no_signing_key(spark, sf01, name):
    import glob
    import os

    from payledger.session import shared_dir

    getattr(Q, name)(spark, sf01)
    run = max(glob.glob(f"{shared_dir(spark)}/payledger/{name}/*"), key=os.path.getmtime)
    for output in os.listdir(run):
        columns = spark.read.parquet(os.path.join(run, output)).columns
        assert not any("hmac_key" in c or "hmac_inner" in c or "hmac_outer" in c for c in columns), (output, columns)


def _unpartitioned_windows(text: str) -> list[str]:
    bad = []
    for line in text.splitlines():
        if "Window [" not in line or "windowspecdefinition(" not in line:
            continue
        for spec in line.split("windowspecdefinition(")[1:]:
            first = spec.split(",")[0]
            if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"):
                bad.append(line.strip()[:120])
    return bad


@pytest.mark.parametrize("name", ["payment_history", "command_verdicts", "notification_verify", "method_add_processing",
                                  "payment_status_timeline", "void_screening", "checkout_session_result"])
def test_windows_are_partitioned(spark, sf01, name):
    assert _unpartitioned_windows(plan_text(getattr(Q, name)(spark, sf01))) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_row_per_input_row(spark, folder):
    """Screening, matching and settlement neither lose nor multiply rows."""
    import os

    from pyspark.sql import functions as F

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    src = Q._src(spark, root)
    commands = src.commands.count()
    verdicts = Q.command_verdicts(spark, root)
    assert verdicts.count() == commands == verdicts.select("seq").distinct().count()
    assert Q.command_results(spark, root).count() == commands
    assert Q.purchase_routing(spark, root).count() == src.commands.where(F.col("transaction_type") == "PURCHASE").count()
    items = Q.webhook_items(spark, root).count()
    assert Q.notification_match(spark, root).count() == items == Q.notification_verify(spark, root).count()
    assert Q.ledger_status_refresh(spark, root).count() == src.responses.count()
    assert Q.token_capture(spark, root).count() == src.payment_methods.count()
    assert Q.tenant_enrich(spark, root).count() == commands


def _scan_lines(text: str, table: str) -> list[str]:
    return [line for line in text.splitlines() if f"{table}.parquet" in line and "FileScan" in line]


def test_filters_reach_the_scan(spark, sf01):
    pending = plan_text(Q.pending_transactions_as_of(spark, sf01))
    for table in ("responses", "notifications"):
        scans = _scan_lines(pending, table)
        assert scans and all("LessThanOrEqual(created_date" in line for line in scans)
    scans = _scan_lines(plan_text(Q.unsupported_commands(spark, sf01)), "commands")
    assert scans and all("In(transaction_type" in line for line in scans)
