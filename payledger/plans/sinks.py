"""Writing job outputs to the shared folder.

Outputs are Parquet folders.  A job writes each output once, under a fresh run
folder, so a retried task or a rerun never mixes with an earlier attempt, and
reading an output back cuts the lineage of later steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payledger.session import run_dir


class RunOutputs:
    """The outputs of one job run, each a Parquet folder under one run folder."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = root or run_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as output ``name`` and return it read back from storage.

        With ``partition_by`` one pass writes one sub-folder per value of those
        columns, so several outputs that split one input cost a single write.
        """
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))
