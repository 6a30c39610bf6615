"""Stored copies of the ledger that are laid out for one kind of access."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LedgerByTransaction:
    """What webhooks are matched with, in ``parts`` by a hash of the transaction id.

    Whoever looks up some transactions reads the parts they fall into only.
    ``parts`` can't change once rows are stored; choose it so that a part of the
    full ledger is a few hundred megabytes.
    """

    folder: str
    parts: int = 64

    def part(self, transaction: str) -> Column:
        return F.pmod(F.xxhash64(transaction), F.lit(self.parts)).cast("int")

    def store(self, responses: DataFrame, mode: str = "append") -> None:
        """Add ledger rows; call it with every load."""
        rows = responses.select("payment_transaction_id", "created_date", "record_id", "tenant_id", "account_id", "payment_id")
        dealt = rows.withColumn("part", self.part("payment_transaction_id")).repartition("part")
        dealt.sortWithinPartitions("part", "payment_transaction_id").write.mode(mode).partitionBy("part").parquet(self.folder)

    def rows_named(self, spark: SparkSession, keys: DataFrame, transaction: str) -> DataFrame:
        """Rows of the parts that the ids in column ``transaction`` of ``keys`` fall into.

        At most ``parts`` numbers come to the driver, however many keys there are.
        """
        named = keys.where(F.col(transaction).isNotNull()).select(self.part(transaction).alias("part")).distinct()
        schema = "payment_transaction_id string, created_date timestamp_ntz, record_id long, tenant_id string, account_id string, payment_id string, part int"
        return spark.read.schema(schema).parquet(self.folder).where(F.col("part").isin([r.part for r in named.collect()])).drop("part")


def store_by_payment(rows: DataFrame, table: str, path: str, buckets: int = 64) -> DataFrame:
    """Store ledger or log rows as the catalogue table ``table``, in buckets by payment.

    Two tables with the same number of buckets meet payment by payment without
    moving a row, so settling a ledger stored so shuffles nothing.  Choose
    ``buckets`` so that one of the larger table is a few hundred megabytes.
    """
    key = ("tenant_id", "payment_id")
    writer = rows.repartition(buckets, *key).write.mode("overwrite").option("path", path)
    writer.bucketBy(buckets, *key).sortBy(*key).saveAsTable(table)
    return rows.sparkSession.table(table)
