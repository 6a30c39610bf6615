"""Named jobs: one function per query, each taking ``(spark, tables_root)``.

``tables_root`` is a folder with one ``<table>.parquet`` per table (a file or
a folder of files).  Every function reads whole tables with their declared
schemas and returns its main result as a lazy DataFrame.  Jobs that also
produce side outputs (reject tables, request tables, the settled ledger,
appended log rows) write them under a fresh run folder in the cluster's
shared folder (``spark.checkpoint.dir``) and return their main output read
back from storage, which also cuts the lineage of anything built on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger import schemas
from payledger import streaming as S
from payledger.operators import activity, bursts, column_rules, field_history, monthly_close, overreturns, probable_matches
from payledger.operators import amounts as A
from payledger.operators import commands as C
from payledger.operators import conformance as K
from payledger.operators import gateway_audits as G
from payledger.operators import ledger as L
from payledger.operators import methods as M
from payledger.operators import partial_refunds as PR
from payledger.operators import reports as R
from payledger.operators import requests as Q
from payledger.operators import statements
from payledger.operators import tenants as T
from payledger.operators import webhooks as W
from payledger.operators.common import restrict_to
from payledger.plans.sinks import RunOutputs
from payledger.session import run_dir
from payledger.sources import AppendTarget, LedgerByTransaction, TableSource, scan_with_flags
from payledger.streaming import waiting

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def _src(spark: SparkSession, root: str, appended: AppendTarget | None = None) -> TableSource:
    return TableSource(spark, root, appended)


def _append(out: RunOutputs, rows: DataFrame, table: str, appended: AppendTarget | None) -> DataFrame:
    """The run's new rows of ``table``, written and, given a target, appended."""
    rows = out.write(rows, f"{table}_appended")
    if appended:
        appended.write(rows, table)
    return rows


def _methods(src: TableSource) -> DataFrame:
    return scan_with_flags(src.payment_methods, "payment_methods")


def _notifications_decoded(src: TableSource) -> DataFrame:
    return scan_with_flags(src.notifications, "notifications")


# ------------------------------------------------------------------ scans

def scan_responses(spark: SparkSession, root: str) -> DataFrame:
    """The transaction ledger with its declared schema."""
    return _src(spark, root).responses


def scan_notifications(spark: SparkSession, root: str) -> DataFrame:
    """The notification log with its success flag decoded to a boolean."""
    return _notifications_decoded(_src(spark, root))


def scan_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    """Stored payment methods with their three flags decoded to booleans."""
    return _methods(_src(spark, root))


def scan_hpp_requests(spark: SparkSession, root: str) -> DataFrame:
    """The hosted-payment-page request table with its declared schema.

    The table is declared but written by no job; a folder without it gives an
    empty table of the declared schema.
    """
    src = _src(spark, root)
    try:
        return src.hpp_requests
    except Exception as exc:  # the path does not exist
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schemas.HPP_REQUESTS)


# ------------------------------------------------------------ conformance

def _conformance(spark: SparkSession, job: str, checked: DataFrame, id_col: str, split_rows: bool = True) -> DataFrame:
    """Write the violations of a checked load and, with ``split_rows``, the
    load itself once, split by verdict.

    ``rows/verdict=quarantine`` holds the rows with any violation (with their
    ``_violations``) and ``rows/verdict=clean`` the rows passed on unchanged
    (read them with the table's columns); the violations table is then derived
    from the quarantined part alone.
    """
    out = RunOutputs(spark, job)
    if not split_rows:
        return out.write(K.violations(checked, id_col), "violations")
    verdict = F.when(F.size("_violations") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    rows = out.write(checked.withColumn("verdict", verdict), "rows", partition_by=["verdict"])
    return out.write(K.violations(rows.where(F.col("verdict") == "quarantine"), id_col), "violations")


def conformance_responses(spark: SparkSession, root: str) -> DataFrame:
    """Ledger load check: violations, quarantined rows and clean rows."""
    src = _src(spark, root)
    r = src.responses
    return _conformance(spark, "conformance_responses", K.check_responses(r, src.currencies), "record_id")


def conformance_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Notification-log load check: violations and the load split into clean and quarantined rows."""
    src = _src(spark, root)
    n = src.notifications
    return _conformance(spark, "conformance_notifications", K.check_notifications(n, src.currencies), "record_id")


def conformance_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    """Payment-method load check, including repeats of the unique method id."""
    src = _src(spark, root)
    m = src.payment_methods
    return _conformance(spark, "conformance_payment_methods", K.check_payment_methods(m), "record_id")


def conformance_commands(spark: SparkSession, root: str) -> DataFrame:
    """Command batch check before screening; writes the violations only."""
    src = _src(spark, root)
    c = src.commands
    return _conformance(spark, "conformance_commands", K.check_commands(c, src.currencies), "seq", split_rows=False)


# --------------------------------------------------------------- settlement

def payment_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: transactions and amounts per tenant, currency, type and
    current status, after the notification log is applied to the ledger."""
    src = _src(spark, root)
    return L.status_report(L.status_apply(src.responses, src.notifications))


def settled_ledger(spark: SparkSession, root: str, scope: str = "payment") -> DataFrame:
    """The ledger settled by the notification log, in payment or transaction scope."""
    src = _src(spark, root)
    return L.status_apply(src.responses, src.notifications, scope=scope)


def ledger_status_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the current ledger and write it as the new ledger table.

    The stored ledger is left unchanged; the settled table is written under
    the run folder and returned from there.
    """
    out = RunOutputs(spark, "ledger_status_refresh")
    return out.write(settled_ledger(spark, root), "responses")


def ledger_status_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Transaction-scoped settlement: a notification settles only its own row."""
    return settled_ledger(spark, root, scope="transaction")


def payment_history(spark: SparkSession, root: str) -> DataFrame:
    """Transaction history of every payment, newest first."""
    return L.payment_history(_src(spark, root).responses)


def transaction_gateway_view(spark: SparkSession, root: str) -> DataFrame:
    """Gateway-side view of each ledger row."""
    return L.transaction_gateway_view(_src(spark, root).responses)


def sole_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Per payment, its transaction count and the transaction if it is alone."""
    return L.sole_transaction(_src(spark, root).responses)


def checkout_session_result(spark: SparkSession, root: str) -> DataFrame:
    """Session id and data of each checkout payment's last transaction."""
    return Q.checkout_session_result(_src(spark, root).responses)


# ------------------------------------------------------------- properties


def properties_pack(spark: SparkSession, root: str) -> DataFrame:
    """Merged method and call properties of each add call, as a map and sorted JSON."""
    return M.properties_pack(_src(spark, root).method_changes)


# ---------------------------------------------------------------- amounts

def amounts_to_minor(spark: SparkSession, root: str) -> DataFrame:
    """Command amounts in integer minor units, or why they have none."""
    src = _src(spark, root)
    return A.amounts_to_minor(src.commands, src.currencies)


def amounts_from_minor(spark: SparkSession, root: str) -> DataFrame:
    """Webhook item amounts (minor units) as ledger decimals."""
    src = _src(spark, root)
    return A.amounts_from_minor(W.webhook_items(src.webhooks), src.currencies)


# ---------------------------------------------------------------- tenants

def tenant_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each command with its tenant's effective settings (default row taken whole)."""
    src = _src(spark, root)
    return T.tenant_enrich(src.commands, src.tenant_settings)


def tenant_gate(spark: SparkSession, root: str) -> DataFrame:
    """MISSING_SETTINGS for payment commands and registrations whose tenant lacks a needed setting."""
    src = _src(spark, root)
    return T.tenant_gate(src.commands, src.method_changes, src.tenant_settings)


def tenant_settings_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant seen anywhere: readiness for payments and registration, missing settings."""
    src = _src(spark, root)
    return T.tenant_settings_audit(src.tenant_settings, src.accounts, src.responses, src.commands, src.method_changes)


# ---------------------------------------------------------------- methods

def active_methods(spark: SparkSession, root: str) -> DataFrame:
    """Undeleted methods per account as the host lists them."""
    return M.active_methods(_methods(_src(spark, root)))


def latest_active_method(spark: SparkSession, root: str) -> DataFrame:
    """Newest undeleted stored row per method id."""
    return M.latest_active_method(_methods(_src(spark, root)))


def method_detail(spark: SparkSession, root: str) -> DataFrame:
    """Default flag and properties of every (tenant, method) the payments name."""
    src = _src(spark, root)
    return M.method_detail(src.payments, _methods(src))


def token_capture(spark: SparkSession, root: str) -> DataFrame:
    """Set recurring tokens from the notification log; writes the table."""
    src = _src(spark, root)
    out = RunOutputs(spark, "token_capture")
    return out.write(M.token_capture(_methods(src), src.notifications, src.payments), "payment_methods")


def method_delete_processing(spark: SparkSession, root: str) -> DataFrame:
    """Soft-delete methods named by DELETE calls; writes the table."""
    src = _src(spark, root)
    out = RunOutputs(spark, "method_delete_processing")
    return out.write(M.soft_delete(_methods(src), src.method_changes), "payment_methods")


def method_add_processing(spark: SparkSession, root: str, appended: AppendTarget | None = None) -> DataFrame:
    """Register ADD calls: refused calls and the appended method rows."""
    src = _src(spark, root, appended)
    out = RunOutputs(spark, "method_add_processing")
    regs = out.write(M.method_registrations(src.method_changes, src.payment_methods, src.tenant_settings), "registrations")
    out.write(M.refused_registrations(regs), "refused")
    added = _append(out, M.accepted_method_rows(regs), "payment_methods", appended)
    return added


def payment_methods_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The current method table after the batch's adds, deletes and tokens."""
    src = _src(spark, root)
    out = RunOutputs(spark, "payment_methods_refresh")
    regs = out.write(M.method_registrations(src.method_changes, src.payment_methods, src.tenant_settings), "registrations")
    out.write(M.refused_registrations(regs), "refused")
    current = M.methods_refresh(_methods(src), src.method_changes, src.tenant_settings, src.notifications,
                                src.payments, registrations=regs)
    return out.write(current, "payment_methods")


# ---------------------------------------------------------------- commands

def screened_commands(spark: SparkSession, root: str, appended: AppendTarget | None = None) -> DataFrame:
    """Every command with routing, settings, amount and ledger checks applied."""
    src = _src(spark, root, appended)
    return C.screen_commands(src.commands, src.responses, src.notifications, src.payment_methods,
                             src.tenant_settings, src.currencies)


def _screened_written(spark: SparkSession, root: str, out: RunOutputs, appended: AppendTarget | None) -> DataFrame:
    """The screened command frame, written once per job and read back."""
    return out.write(screened_commands(spark, root, appended), "screened")


def purchase_routing(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase's stored method, its kind, and its route (session or token)."""
    src = _src(spark, root)
    cmds = src.commands.where(F.col("transaction_type") == C.PURCHASE)
    routed = C.route_purchases(cmds.select(*C.COMMAND_COLUMNS), _methods(src))
    return routed.select(
        "seq", "payment_method_id", "method_kind", "route", "recurring_detail_reference",
        F.col("route_reason").alias("reason"), F.col("route_warnings").alias("warnings"),
    )


def refund_screening(spark: SparkSession, root: str) -> DataFrame:
    """Refund verdicts against the ledger snapshot, with the original's references."""
    return C.refund_screening(screened_commands(spark, root))


def refund_screening_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Refund verdicts that allow several refunds of a payment, up to its purchase."""
    src = _src(spark, root)
    out = RunOutputs(spark, "refund_screening_by_transaction")
    screened = _screened_written(spark, root, out, None)
    refunds = src.commands.where(F.col("transaction_type") == C.REFUND)
    settled = L.status_apply(src.responses, src.notifications, scope="transaction")
    return PR.screen_partial_refunds(refunds, PR.ledger_with_batch(settled, screened))


def void_screening(spark: SparkSession, root: str) -> DataFrame:
    """Void verdicts against the ledger snapshot, with the original's references."""
    return C.void_screening(screened_commands(spark, root))


def command_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per command: accepted, or the first failing reason."""
    return C.command_verdicts(screened_commands(spark, root))


def unsupported_commands(spark: SparkSession, root: str) -> DataFrame:
    """Authorize, capture and credit commands, each CANCELED with INTERNAL."""
    return C.unsupported_commands(_src(spark, root).commands)


def checkout_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Hosted checkouts as purchase commands in the account's currency."""
    src = _src(spark, root)
    return C.checkout_enrich(src.checkouts, src.accounts, src.currencies)


def command_results(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per command: PENDING with gateway references, or CANCELED."""
    return Q.command_results(screened_commands(spark, root), _src(spark, root).gateway_replies)


def gateway_reply_normalize(spark: SparkSession, root: str) -> DataFrame:
    """The recorded reply shapes in one form: references, bag, failed-call flag."""
    return Q.gateway_reply_normalize(_src(spark, root).gateway_replies)


def checkout_session_requests(spark: SparkSession, root: str) -> DataFrame:
    """Checkout-session request rows for accepted checkout purchases."""
    return Q.checkout_session_requests(screened_commands(spark, root))


def token_charge_requests(spark: SparkSession, root: str) -> DataFrame:
    """Charge requests on stored tokens for accepted non-checkout purchases."""
    return Q.token_charge_requests(screened_commands(spark, root))


def refund_requests(spark: SparkSession, root: str) -> DataFrame:
    """Refund request rows addressed by the original's gateway reference."""
    return Q.refund_requests(screened_commands(spark, root))


def reversal_requests(spark: SparkSession, root: str) -> DataFrame:
    """Reversal request rows for accepted voids (no amount or currency)."""
    return Q.reversal_requests(screened_commands(spark, root))


def _processing(spark: SparkSession, root: str, transaction_type: str, job: str, appended: AppendTarget | None) -> DataFrame:
    src = _src(spark, root, appended)
    out = RunOutputs(spark, job)
    if transaction_type == C.PURCHASE:
        frame = out.write(C.screen_purchases(src.commands, src.payment_methods, src.tenant_settings, src.currencies), "screened")
    else:
        frame = _screened_written(spark, root, out, appended)
    replies = src.gateway_replies
    if transaction_type == C.PURCHASE:
        out.write(Q.checkout_session_requests(frame), "checkout_session_requests")
        out.write(Q.token_charge_requests(frame), "token_charge_requests")
    elif transaction_type == C.REFUND:
        out.write(Q.refund_requests(frame), "refund_requests")
    else:
        out.write(Q.reversal_requests(frame), "reversal_requests")
    results = Q.command_results(frame.where(F.col("transaction_type") == transaction_type), replies)
    out.write(results, "results")
    return _append(out, Q.new_ledger_rows(frame, replies, transaction_type), "responses", appended)


def purchase_processing(spark: SparkSession, root: str, appended: AppendTarget | None = None) -> DataFrame:
    """Accepted purchases become PENDING ledger rows; requests and results are written."""
    return _processing(spark, root, C.PURCHASE, "purchase_processing", appended)


def refund_processing(spark: SparkSession, root: str, appended: AppendTarget | None = None) -> DataFrame:
    """Accepted refunds become PENDING ledger rows; requests and results are written."""
    return _processing(spark, root, C.REFUND, "refund_processing", appended)


def void_processing(spark: SparkSession, root: str, appended: AppendTarget | None = None) -> DataFrame:
    """Accepted voids become PENDING ledger rows; reversal requests and results are written."""
    return _processing(spark, root, C.VOID, "void_processing", appended)


def checkout_processing(spark: SparkSession, root: str, appended: AppendTarget | None = None) -> DataFrame:
    """Checkouts become screened purchase commands routed to sessions."""
    src = _src(spark, root, appended)
    out = RunOutputs(spark, "checkout_processing")
    enriched = C.checkout_enrich(src.checkouts, src.accounts, src.currencies)
    frame = out.write(C.screen_checkouts(enriched, src.payment_methods, src.tenant_settings, src.currencies), "screened")
    out.write(Q.checkout_session_requests(frame), "checkout_session_requests")
    out.write(Q.checkout_results(frame, src.gateway_replies), "results")
    return _append(out, Q.new_ledger_rows(frame, src.gateway_replies, C.PURCHASE), "responses", appended)


# ---------------------------------------------------------------- webhooks

def webhook_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw webhook bodies parsed into typed items, with MALFORMED and NOT_FIRST_ITEM marks."""
    return W.webhook_items(_src(spark, root).webhooks)


def notification_match(spark: SparkSession, root: str) -> DataFrame:
    """Each item's ledger transaction among rows that existed on arrival."""
    src = _src(spark, root)
    matched = W.notification_match(W.webhook_items(src.webhooks), src.responses)
    return matched.select("seq", "item_index", "merchant_reference", *W.MATCH_COLUMNS, "reason")


def notification_verify(spark: SparkSession, root: str) -> DataFrame:
    """Signature and payment checks of matched items."""
    src = _src(spark, root)
    out = RunOutputs(spark, "notification_verify")
    verified = W.verified_items(src.webhooks, src.responses, src.tenant_settings, src.payments, write=out.write)
    return verified.select("seq", "item_index", "tenant_id", "payment_id", "payment_method_id", "reason")


def _stored_log(rows: DataFrame) -> DataFrame:
    """Log rows in the stored layout (success as a smallint flag)."""
    return rows.withColumn("success", F.when(F.col("success"), F.lit(1)).when(~F.col("success"), F.lit(0))
                           .cast("smallint"))


def _settle(spark: SparkSession, root: str, job: str, items: str, appended: AppendTarget | None) -> DataFrame:
    src = _src(spark, root, appended)
    out = RunOutputs(spark, job)
    verified = out.write(W.verified_items(src.webhooks, src.responses, src.tenant_settings, src.payments, items, out.write), "items")
    out.write(W.reject_rows(verified), "rejects")
    record_id = W.all_items_record_id() if items == "all" else None
    rows = _append(out, W.log_rows(verified.where(F.col("reason").isNull()), src.currencies, record_id),
                   "notifications", appended)
    if items == "first":
        _apply_new_log_rows(src, out, rows)
    return rows


def _apply_new_log_rows(src: TableSource, out: RunOutputs, rows: DataFrame) -> None:
    """Re-settle only what the new log rows touch.

    Only payments named by the new rows can change status, and only their
    methods can change token, so the ledger, the log, the payments and the
    methods are cut to those keys first.  The outputs hold the updated rows
    (``responses_updated``, ``payment_methods_updated``); the current tables
    are the stored ones with these rows replacing the rows of equal
    ``record_id``.
    """
    log = src.notifications.unionByName(_stored_log(rows))
    pairs = [("tenant_id", "tenant_id"), ("payment_id", "payment_id")]
    touched = rows.select("tenant_id", "payment_id")
    ledger = restrict_to(src.responses, touched, pairs)
    out.write(L.status_apply(ledger, restrict_to(log, touched, pairs)), "responses_updated")
    # A method may serve several payments, and any of them may hold its last token.
    method = [("tenant_id", "tenant_id"), ("payment_method_id", "payment_method_id")]
    named = restrict_to(src.payments, touched, pairs)
    payments = restrict_to(src.payments, named, method)
    methods = restrict_to(_methods(src), named, method)
    out.write(M.token_capture(methods, restrict_to(log, payments, pairs), payments), "payment_methods_updated")


def webhook_settlement(spark: SparkSession, root: str, appended: AppendTarget | None = None) -> DataFrame:
    """Raw signed bodies become log rows; rejects, settled ledger and tokens are written."""
    return _settle(spark, root, "webhook_settlement", "first", appended)


def webhook_settlement_all_items(spark: SparkSession, root: str, appended: AppendTarget | None = None) -> DataFrame:
    """As the webhook settlement, logging every item of a batched body."""
    return _settle(spark, root, "webhook_settlement_all_items", "all", appended)


def webhook_reject_replay(spark: SparkSession, root: str, appended: AppendTarget | None = None) -> DataFrame:
    """Replay items that arrived before their ledger row."""
    src = _src(spark, root, appended)
    out = RunOutputs(spark, "webhook_reject_replay")
    items = W.parse_items(src.webhooks)
    replayed = out.write(W.replay_unmatched(items, src.responses, src.tenant_settings, src.payments), "replayed")
    out.write(W.reject_rows(replayed), "rejects")
    return _append(out, W.log_rows(replayed.where(F.col("reason").isNull()), src.currencies), "notifications", appended)


def webhook_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Items and webhooks per matched tenant, arrival day and outcome."""
    src = _src(spark, root)
    write = RunOutputs(spark, "webhook_reject_summary").write
    return W.reject_summary(W.verified_items(src.webhooks, src.responses, src.tenant_settings, src.payments, write=write))


def redelivered_webhooks(spark: SparkSession, root: str) -> DataFrame:
    """Items repeating a logged notification or an earlier item of the feed."""
    src = _src(spark, root)
    return W.redelivered(W.webhook_items(src.webhooks), _notifications_decoded(src))


def probable_webhook_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ledger row that an item with an unknown reference most likely belongs to."""
    src = _src(spark, root)
    out = RunOutputs(spark, "probable_webhook_matches")
    parsed = out.write(W.parse_items(src.webhooks), "parsed")
    matched = out.write(W.notification_match(parsed, src.responses), "matched")
    return probable_matches.probable_matches(matched, src.responses, src.notifications, src.tenant_settings, src.currencies, out.write)


def webhook_field_history(spark: SparkSession, root: str) -> DataFrame:
    """Fields of archived and new bodies, with the days on which they were seen."""
    src = _src(spark, root)
    return field_history.field_history(src.webhooks.unionByName(src.webhook_archive))


def _feed_items(src: TableSource) -> DataFrame:
    """Items of new and archived bodies; ``archived`` tells them apart."""
    new, old = (W.parse_items(bodies).withColumn("archived", F.lit(archived))
                for bodies, archived in ((src.webhooks, False), (src.webhook_archive, True)))
    return new.unionByName(old)


def webhook_signature_audit(spark: SparkSession, root: str) -> DataFrame:
    """Tenants whose items fail their own signing key and pass the default key."""
    src = _src(spark, root)
    items = RunOutputs(spark, "webhook_signature_audit").write(_feed_items(src), "parsed")
    return G.signature_audit(W.notification_match(items, src.responses), src.tenant_settings)


def pending_transaction_causes(spark: SparkSession, root: str) -> DataFrame:
    """Why each transaction is still pending after the log and the new webhooks."""
    src = _src(spark, root)
    out = RunOutputs(spark, "pending_transaction_causes")
    matched = out.write(W.notification_match(out.write(_feed_items(src), "parsed"), src.responses), "matched")
    items = out.write(W.notification_verify(matched, src.tenant_settings, src.payments), "items")
    new = W.log_rows(items.where(F.col("reason").isNull() & ~F.col("archived")), src.currencies)
    settled = L.status_apply(src.responses, src.notifications.unionByName(_stored_log(new)))
    return G.pending_causes(settled, items, src.notifications)


def unrecorded_gateway_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Charges, refunds and reversals that the gateway confirms but the ledger lacks."""
    src = _src(spark, root)
    checkouts = C.screen_checkouts(C.checkout_enrich(src.checkouts, src.accounts, src.currencies), src.payment_methods,
                                   src.tenant_settings, src.currencies)
    ids = src.responses.select("payment_transaction_id")
    for frame in (screened_commands(spark, root), checkouts):
        ids = ids.unionByName(frame.where(F.col("reason").isNull()).select("payment_transaction_id"))
    return G.unrecorded_transactions(ids, src.gateway_replies, W.webhook_items(src.webhooks))


# ---------------------------------------------------------------- payment run

def _before(stored: DataFrame, batch: DataFrame, **same: str) -> DataFrame:
    """``stored`` without the rows that an earlier run of ``batch`` appended.

    Such a row has the batch row's ``seq`` as its ``record_id`` and equals it in
    the columns of ``same`` (stored name = batch name).
    """
    own = batch.select(F.col("seq").alias("_seq"), *[F.col(c).alias(f"_{c}") for c in same.values()])
    match = F.col("record_id") == F.col("_seq")
    for stored_name, name in same.items():
        match = match & (F.col(stored_name) == F.col(f"_{name}"))
    return stored.join(own, match, "left_anti")


def _unstored(rows: DataFrame, stored: DataFrame, identity: str) -> DataFrame:
    """``rows`` that an earlier run of the batch hasn't stored yet.

    A ``record_id`` that is stored for another ``identity`` ends the job: its new
    row could be neither added nor left out.
    """
    known = restrict_to(stored.select("record_id", F.col(identity).alias("_stored")), rows, [("record_id", "record_id")])
    clash = F.raise_error(F.concat(F.lit("record_id "), F.col("record_id"), F.lit(f" is already stored with another {identity}")))
    new = F.when(F.col("_stored").isNull(), True).when(F.col("_stored") == F.col(identity), False).otherwise(clash.cast("boolean"))
    return rows.join(known, "record_id", "left").where(new).select(rows.columns)


def ledger_rollforward(spark: SparkSession, root: str, appended: AppendTarget | None = None) -> DataFrame:
    """One whole payment run, and the ledger that the next run starts from.

    Accepted commands and checkouts become ledger rows, the webhooks are matched
    against old and new rows together, and all rows are settled by the old and
    the new log.  New ledger, log and method rows go to the ``appended`` tables,
    by default to some of the run's own; what was refused is written with its
    reason.  Rows that an earlier run of the batch appended aren't added again,
    whatever that run was called, and the batch is screened as if they weren't
    there, so every run refuses the same.
    """
    src = _src(spark, root, appended)
    out = RunOutputs(spark, "ledger_rollforward")
    target = appended or AppendTarget(out.path("tables"), "batch")
    stored, replies = src.responses, src.gateway_replies

    transaction = {"payment_transaction_id": "payment_transaction_id"}
    ledger = _before(_before(stored, src.commands, **transaction), src.checkouts, **transaction)
    log = _before(src.notifications, src.webhooks, created_date="received_at")
    methods = _before(src.payment_methods, src.method_changes, payment_method_id="payment_method_id")
    commands = out.write(C.screen_commands(src.commands, ledger, log, methods, src.tenant_settings, src.currencies), "screened")
    enriched = C.checkout_enrich(src.checkouts, src.accounts, src.currencies)
    checkouts = out.write(C.screen_checkouts(enriched, methods, src.tenant_settings, src.currencies), "screened_checkouts")
    new = Q.new_ledger_rows(checkouts, replies, C.PURCHASE)
    for transaction_type in C.SUPPORTED_TYPES:
        new = new.unionByName(Q.new_ledger_rows(commands, replies, transaction_type))
    new = _append(out, _unstored(new, stored, "payment_transaction_id"), "responses", target)
    for frame, name in ((commands, "refused_commands"), (checkouts, "refused_checkouts")):
        out.write(frame.where(F.col("reason").isNotNull()).select("seq", "tenant_id", "payment_transaction_id", "reason"), name)

    calls = out.write(M.method_registrations(src.method_changes, methods, src.tenant_settings), "registrations")
    out.write(M.refused_registrations(calls), "refused_registrations")
    _append(out, _unstored(M.accepted_method_rows(calls), src.payment_methods, "payment_method_id"), "payment_methods", target)

    ledger = stored.unionByName(new)
    items = out.write(W.verified_items(src.webhooks, ledger, src.tenant_settings, src.payments, write=out.write), "items")
    out.write(W.reject_rows(items), "rejects")
    accepted = W.log_rows(items.where(F.col("reason").isNull()), src.currencies)
    log = _append(out, _unstored(accepted, src.notifications, "payment_transaction_id"), "notifications", target)
    return out.write(L.status_apply(ledger, src.notifications.unionByName(_stored_log(log))), "responses")


_NEW_ROWS_SQL = " UNION ALL BY NAME ".join(f"SELECT * FROM ({sql})" for sql in (
    Q.PURCHASE_LEDGER_ROWS_SQL, Q.REFUND_LEDGER_ROWS_SQL, Q.VOID_LEDGER_ROWS_SQL, C.CHECKOUT_PROCESSING_SQL))
LEDGER_ROLLFORWARD_SQL = f"""
WITH all_rows AS (SELECT * FROM responses UNION ALL BY NAME {_NEW_ROWS_SQL}),
all_log AS ({G.ALL_LOG_SQL.replace("JOIN responses r", "JOIN all_rows r")})
{L.SETTLED_LEDGER_SQL.replace("WITH ", ",", 1).replace("JOIN notifications n", "JOIN all_log n").replace("FROM responses r", "FROM all_rows r")}
"""


# ---------------------------------------------------------------- streams

def _stream_run(spark: SparkSession, job: str, ledger: DataFrame | None = None) -> S.StreamRun:
    """A fresh run; ``ledger`` is stored by transaction for its webhooks."""
    base = run_dir(spark, job)
    if ledger is None:
        return S.StreamRun(f"{base}/out", f"{base}/checkpoint")
    stored = LedgerByTransaction(f"{base}/ledger")
    stored.store(ledger)
    return S.StreamRun(f"{base}/out", f"{base}/checkpoint", stored)


def stream_notifications(spark: SparkSession, root: str) -> DataFrame:
    """The webhook feed as a stream, run until all input is consumed."""
    run = _stream_run(spark, "stream_notifications", _src(spark, root).responses)
    S.stream_notifications(spark, root, run)
    return S.jobs.read_log(spark, run)


def stream_payment_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest status per payment from the log as a stateful stream."""
    run = _stream_run(spark, "stream_payment_status")
    S.stream_payment_status(spark, root, run)
    return S.jobs.read_latest(spark, run, ["tenant_id", "payment_id"])


def stream_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running item counts per tenant and outcome while the feed runs."""
    run = _stream_run(spark, "stream_reject_counts")
    S.stream_reject_counts(spark, root, run)
    return S.jobs.read_reject_counts(spark, run)


def stream_token_capture(spark: SparkSession, root: str) -> DataFrame:
    """Winning recurring token per method from the log as a stateful stream."""
    run = _stream_run(spark, "stream_token_capture")
    S.stream_token_capture(spark, root, run)
    return S.jobs.read_latest(spark, run, ["tenant_id", "payment_method_id"])


def _after_all_waiting(src: TableSource) -> dt.datetime:
    """A time by which nothing waits any more for rows of the given tables."""
    times = src.responses.select("created_date").unionByName(src.notifications.select("created_date")).unionByName(
        src.webhooks.select(F.col("received_at").alias("created_date")))
    return (times.agg(F.max("created_date")).first()[0] or dt.datetime(1970, 1, 1)) + dt.timedelta(days=7)


def stream_waiting_webhooks(spark: SparkSession, root: str) -> DataFrame:
    """Items that came before their ledger row, and what became of them."""
    run = _stream_run(spark, "stream_waiting_webhooks")
    S.stream_notifications(spark, root, run, hold_early=True)
    S.stream_waiting_webhooks(spark, root, run)
    S.tick(spark, run, _after_all_waiting(_src(spark, root)))
    S.stream_waiting_webhooks(spark, root, run)
    return waiting.read_waited(spark, run)


def stream_pending_alerts(spark: SparkSession, root: str) -> DataFrame:
    """PENDING transactions that no webhook answered within a day."""
    run = _stream_run(spark, "stream_pending_alerts")
    S.stream_notifications(spark, root, run)
    S.stream_pending_alerts(spark, root, run)
    S.tick(spark, run, _after_all_waiting(_src(spark, root)))
    S.stream_pending_alerts(spark, root, run)
    return waiting.read_alerts(spark, run)


# ---------------------------------------------------------------- reports

def ledger_rule_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the ledger that determine another in nearly all rows.

    The rows that break a rule are written with it, as ``breaking``.
    """
    ledger = _src(spark, root).responses
    out = RunOutputs(spark, "ledger_rule_discovery")
    codes = out.write(column_rules.coded(ledger, "record_id"), "codes")
    rules = column_rules.column_rules(codes)
    named = [(i, ",".join(sorted(ledger.columns[c] for c in left)), ledger.columns[right], n) for i, ((left, right), n) in enumerate(rules.items())]
    found = spark.createDataFrame(named, "rule int, determinant string, dependent string, breaking_rows long")
    if rules:
        breaking = column_rules.rows_that_break(codes, list(rules)).withColumnRenamed("key", "record_id")
        out.write(breaking.join(found, "rule").select("record_id", "determinant", "dependent"), "breaking")
    return found.drop("rule")


def active_accounts_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, paying accounts and median amount of the last 30 days, for every day."""
    summaries = RunOutputs(spark, "active_accounts_rolling").write(activity.daily_activity(_src(spark, root).responses), "daily")
    return activity.rolling_activity(summaries)


def failure_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of failed payments per account, found in the stored log."""
    return bursts.failure_bursts(bursts.failures(_src(spark, root).notifications))


def overreturned_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments that gave back more than was paid, and how it came to that."""
    src = _src(spark, root)
    return overreturns.overreturned_payments(src.responses, src.notifications)


def ledger_monthly_close(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and amounts by their status before and after each month."""
    src = _src(spark, root)
    return monthly_close.monthly_close(src.responses, src.notifications)


def settlement_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily notification activity per tenant, event, outcome and currency."""
    return R.settlement_daily_summary(_src(spark, root).notifications)


def notification_retry_report(spark: SparkSession, root: str) -> DataFrame:
    """Gateway references and events logged more than once."""
    return R.notification_retry_report(_src(spark, root).notifications)


def orphan_ledger_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments known only to the ledger or only to the host."""
    src = _src(spark, root)
    return R.orphan_ledger_payments(src.responses, src.payments)


def refund_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Purchased versus refunded amounts per payment, flagging over-refunds."""
    return R.refund_exposure(_src(spark, root).responses)


def payment_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every status each ledger row took, one step per applicable notification."""
    src = _src(spark, root)
    return R.payment_status_timeline(src.responses, src.notifications)


def pending_transactions_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Ledger rows still pending at ``as_of``, with their age in hours."""
    src = _src(spark, root)
    return R.pending_transactions_as_of(src.responses, src.notifications, as_of)


def settlement_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-tenant percentiles of purchase-to-first-notification delay."""
    src = _src(spark, root)
    return R.settlement_latency_quantiles(src.responses, src.notifications)


def distinct_paying_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct paying accounts per tenant and month."""
    return R.distinct_paying_accounts(_src(spark, root).responses)


def tenant_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily ledger volume per tenant, type and currency."""
    return R.tenant_volume_daily(_src(spark, root).responses)


def chargeback_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose last applied notification is a chargeback."""
    src = _src(spark, root)
    return R.chargeback_exposure(src.responses, src.notifications)


def merchant_statement_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Settled purchases, and what refunds, voids and chargebacks took back, per month."""
    src = _src(spark, root)
    return statements.merchant_statement(src.responses, src.notifications)


def ledger_status_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored ledger rows whose status or gateway reference the log contradicts."""
    src = _src(spark, root)
    return R.ledger_status_drift(src.responses, src.notifications)


def token_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored methods whose token differs from the token the log reports."""
    src = _src(spark, root)
    return R.token_drift(_methods(src), src.notifications, src.payments)


def unapplied_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Settling log rows that apply to no ledger row, with the cause."""
    src = _src(spark, root)
    return R.unapplied_notifications(src.responses, src.notifications)
