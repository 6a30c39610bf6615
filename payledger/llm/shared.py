"""Helpers of the training-data jobs: written tables, held-out rows, classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    A lost executor costs only its running tasks: what stands before the table
    is never computed again.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(0))


def hash_buckets(df: DataFrame) -> int:
    """Partitions for work that is dealt by a hash: as many as shuffles use, and
    no fewer than the input has, so that one bucket stays about an input split."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())


def connected_classes(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (columns ``a``, ``b``: long ids).

    Returns ``(id, class_id)`` for every id that a link to another id names;
    ``class_id`` is the smallest id of the component.  Each pass ties the
    larger neighbours of an id to its smallest neighbour and then the smaller
    ones, which leaves stars after a number of passes that grows with the
    logarithm of the longest chain.  Every pass is a written table, and no id
    collects its neighbours: only their minimum.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "class-links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        # Here every row leads from an id to a smaller one.
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(low, "u")
            .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u <> v").distinct()
        )
        edges = written(small, "class-links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("class_id")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("class_id")).distinct())
        before = after


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of a partition sorted by ``key``, cut so that none splits a
    group, each with the rows at which its groups start and end."""
    held: list[pa.RecordBatch] = []

    def ready(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        keys = rows.column(key).to_numpy(zero_copy_only=False)
        return rows, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.argmax(keys == keys[-1]))
        if last or held and held[-1].column(key)[-1].as_py() != keys[-1]:
            yield ready(pa.concat_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield ready(pa.concat_batches(held))


def lowest_labels(linked: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The smallest label of each row's connected component in a symmetric matrix."""
    while True:
        low = np.minimum(labels, np.where(linked, labels, labels.max()).min(1))
        if (low == labels).all():
            return labels
        labels = low
