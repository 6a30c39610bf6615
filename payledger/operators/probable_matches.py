"""Which ledger transaction a webhook with an unknown reference may belong to.

An item and a transaction fit if they agree in everything the webhook still
tells: kind, amount, currency, time and signing key.  Of all fitting pairs the
closest in time is taken, then the closest of those that are left, and so on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.operators.amounts import ledger_amount_from_minor, with_factor
from payledger.operators.common import join_key, restrict_to
from payledger.operators.tenants import resolve_settings
from payledger.operators.webhooks import SIGNED_FIELDS, UNKNOWN_REFERENCE, signature_passes

MAX_GAP = dt.timedelta(days=1)
# Ledger transaction types by the event that settles them.
SETTLED_BY = {"AUTHORISATION": "PURCHASE", "REFUND": "REFUND"}


def unknown_items(matched: DataFrame, currencies: DataFrame) -> DataFrame:
    """Items without a ledger row, redeliveries left out, with amount and type."""
    unknown = matched.where(F.col("reason") == UNKNOWN_REFERENCE).drop("tenant_id", "payment_id", "payment_transaction_id")
    delivery = Window.partitionBy(join_key("psp_reference", F.lit(True), "seq", "item_index"), "event_code").orderBy("received_at", "seq")
    first = unknown.withColumn("_n", F.row_number().over(delivery)).where("_n = 1")
    kind = F.coalesce(*[F.when(F.col("event_code") == event, F.lit(kind)) for event, kind in SETTLED_BY.items()])
    priced = with_factor(first, currencies, currency_col="amount_currency", name="_factor")
    return priced.select(
        *[c for c in SIGNED_FIELDS if c != "success_text"], "success", "hmac_signature", "seq", "received_at",
        ledger_amount_from_minor("amount_value", "_factor").alias("_amount"), kind.alias("_type"),
    )


def fitting_pairs(items: DataFrame, responses: DataFrame, matched: DataFrame, notifications: DataFrame, settings: DataFrame,
                  max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """Pairs of an item with a free ledger row that it fits.

    Time is cut into slots of ``max_gap``, so an item only meets rows of its own
    amount in three slots.  Whether a row is free is asked for those rows alone.
    """
    slot = int(max_gap.total_seconds())
    near = F.floor(F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)") / slot)
    asked = items.withColumn("_slot", F.explode(F.array(near - 1, near, near + 1)))
    rows = responses.select(
        "tenant_id", "payment_id", "payment_transaction_id", F.col("record_id").alias("ledger_record_id"), "created_date",
        F.col("amount").alias("_l_amount"), F.col("currency").alias("_l_currency"), F.col("transaction_type").alias("_l_type"),
        F.floor(F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', created_date)") / slot).alias("_l_slot"),
    )
    gap = F.abs(F.expr("timestampdiff(MICROSECOND, created_date, received_at)"))
    pairs = asked.join(rows, (F.col("_amount") == F.col("_l_amount")) & (F.col("amount_currency") == F.col("_l_currency"))
                       & (F.col("_type") == F.col("_l_type")) & (F.col("_slot") == F.col("_l_slot"))).withColumn("gap", gap)
    pairs = resolve_settings(pairs.where(F.col("gap") <= slot * 1_000_000), settings, prefix="_k_", with_pads=True)
    pairs = pairs.where(signature_passes("_k_hmac_inner", "_k_hmac_outer")).select(
        "seq", "ledger_record_id", "tenant_id", "payment_id", "payment_transaction_id", "gap")
    taken = restrict_to(matched.select("ledger_record_id"), pairs, [("ledger_record_id", "ledger_record_id")])
    logged = restrict_to(notifications.select("payment_transaction_id"), pairs, [("payment_transaction_id", "payment_transaction_id")])
    return pairs.join(taken, "ledger_record_id", "left_anti").join(logged, "payment_transaction_id", "left_anti")


def assigned(pairs: DataFrame, write) -> DataFrame:
    """Pairs taken by smallest gap, then ``seq``, then ``ledger_record_id``, each
    item and each row at most once.

    A pair is due when neither its item nor its row is in a better one.  Every
    round takes all such pairs at once, which gives what taking them one by one
    gives.  ``write(rows, name)`` stores a round's rows and reads them back.
    """
    order = ["gap", "seq", "ledger_record_id"]
    by_item, by_row = (Window.partitionBy(c).orderBy(*order) for c in ("seq", "ledger_record_id"))
    left, found, n = pairs, None, 0
    while True:
        ranked = left.withColumn("_i", F.row_number().over(by_item)).withColumn("_r", F.row_number().over(by_row))
        ranked = write(ranked.withColumn("due", (F.col("_i") == 1) & (F.col("_r") == 1)).drop("_i", "_r"), f"round_{n}")
        due = ranked.where("due").drop("due")
        found = due if found is None else found.unionByName(due)
        left = ranked.where("not due").drop("due").join(due.select("seq"), "seq", "left_anti").join(
            due.select("ledger_record_id"), "ledger_record_id", "left_anti")
        if left.isEmpty():
            return found
        n += 1


def probable_matches(matched: DataFrame, responses: DataFrame, notifications: DataFrame, settings: DataFrame, currencies: DataFrame,
                     write, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """At most one ledger row for each item whose reference is unknown.

    ``matched`` holds the items after matching by reference.  ``candidates`` is
    the number of free rows that the item fits.
    """
    pairs = write(fitting_pairs(unknown_items(matched, currencies), responses, matched, notifications, settings, max_gap), "pairs")
    counts = pairs.groupBy("seq").agg(F.count("*").alias("candidates"))
    return assigned(pairs, write).join(counts, "seq").select(
        "seq", "ledger_record_id", "tenant_id", "payment_id", "payment_transaction_id",
        F.floor(F.col("gap") / 1_000_000).alias("gap_seconds"), "candidates")


# A DuckDB statement of the fitting pairs over the stored tables; ``{matched}``
# stands for the items after matching by reference, ``{verified}`` for a statement
# that checks a signature against the key of the row's tenant.
