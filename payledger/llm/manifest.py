"""A manifest of the dataset: one hash tree that proves every document.

The documents of a source, in the order of their ids, are the leaves of a tree
in which up to three neighbours share a parent; the sources' roots, in the order
of their names, are joined in the same way.  Trees are built in aligned blocks
of 2187 neighbours, which span seven levels, and blocks of their tops follow
until one node is left.

A tree is never changed.  A document that differs from its leaf gives a new
version of the tree, which copies the nodes above that leaf and shares all
others.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.llm.shared import hash_buckets, written

FAN, LEVELS = 3, 7


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each as ``<bytes>:<value>`` and null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class HashTree:
    """The nodes of one block, level by level from its leaves to its top."""

    def __init__(self, leaves: list[str], tree_size: int, levels: int):
        """The block goes up ``levels``, or to the root of a tree of ``tree_size`` leaves."""
        self.levels = [leaves]
        while len(self.levels) <= levels and FAN ** (len(self.levels) - 1) < tree_size:
            below = self.levels[-1]
            self.levels.append([joined_digest(below[i : i + FAN]) for i in range(0, len(below), FAN)])
        self.top = self.levels[-1][0]

    def siblings(self, place: int) -> list[str]:
        """For each level from the leaf up, the siblings before it and those after it."""
        found = []
        for nodes in self.levels[:-1]:
            first = place - place % FAN
            found += ["".join(nodes[first:place]), "".join(nodes[place + 1 : first + FAN])]
            place //= FAN
        return found


def copied_path(leaf: str, siblings: list[str]) -> list[str]:
    """The nodes that a version with another ``leaf`` does not share, up to its root."""
    path = [leaf]
    for before, after in zip(siblings[::2], siblings[1::2]):
        path.append(joined_digest([before, path[-1], after]))
    return path


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` and the tree's ``size``.

    Rows are sorted over all partitions and counted by partition, so a tree of
    any size is numbered without passing through one task.
    """
    dealt = rows.repartitionByRange(hash_buckets(rows), "tree", *order).sortWithinPartitions("tree", *order)
    dealt = written(dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "manifest-order")
    counts = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "part", (before - F.col("first")).alias("start"), F.sum("n").over(tree).alias("size"))
    return dealt.join(starts, ["tree", "part"]).select(*rows.columns, (F.col("row") + F.col("start")).alias("place"), "size")


def block(levels: int) -> Column:
    return F.floor(F.col("place") / FAN**levels)


def block_tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes one block level up: ``tree, place, size, digest``."""

    def top(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows, size = rows.sort_by("place"), rows.column("size")[0].as_py()
        tree = HashTree(rows.column("digest").to_pylist(), size, levels)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // FAN**levels)], "digest": [tree.top]})

    return nodes.select("tree", "place", "size", "digest").groupBy("tree", block(levels)).applyInArrow(top, "tree string, place long, size long, digest string")


def grown(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """``leaves`` and the block tops above them, up to one node per tree."""
    rounds = [leaves]
    while (rounds[-1].agg(F.max("size")).first()[0] or 1) > 1:
        rounds.append(written(block_tops(rounds[-1], levels), "manifest-tops"))
    return rounds


def proved(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with what leads from each to the root.

    ``above`` holds ``tree, place, subroot, root, proof`` of the blocks' tops.
    ``proof`` gets the siblings within the block and then those above it, and
    ``folded_root`` is the root of the version whose node is ``found``.  All
    versions of a block share the nodes above it, so those come once per block.
    """
    schema = T.StructType([*nodes.schema.fields, *above.drop("tree", "place").schema.fields, T.StructField("folded_root", T.StringType())])

    def versions(rows: pa.Table, tops: pa.Table) -> pa.Table:
        rows, top = rows.sort_by("place"), tops.to_pylist()[0]
        tree = HashTree(rows.column("digest").to_pylist(), rows.column("size")[0].as_py(), levels)
        proofs = [tree.siblings(i) + top["proof"] for i in range(rows.num_rows)]
        roots = [copied_path(leaf, proof)[-1] for leaf, proof in zip(rows.column("found").to_pylist(), proofs)]
        added = {"subroot": [top["subroot"]] * len(roots), "root": [top["root"]] * len(roots), "proof": proofs, "folded_root": roots}
        for name, values in added.items():
            rows = rows.append_column(name, pa.array(values, pa.list_(pa.string()) if name == "proof" else pa.string()))
        return rows

    return nodes.groupBy("tree", block(levels)).cogroup(above.groupBy("tree", "place")).applyInArrow(versions, schema)


def descended(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The leaves of ``rounds`` with their proofs; ``above`` holds those of the roots."""
    for nodes in reversed(rounds[1:-1]):
        above = written(proved(nodes.withColumn("found", F.col("digest")), above, levels).select(*above.columns), "manifest-paths")
    return proved(rounds[0], above, levels)


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Where each document stands in the manifest, and whether it still fits.

    ``leaves`` has ``doc_id, source, leaf, found``: the digest under which the
    document was entered and that of the document as it is now.  Every row gets
    ``subroot`` and ``root`` of the entered documents; ``proof``, the siblings on
    its way to the root (for each level those before and those after it); and
    ``folded_root``, the root of the version that holds ``found`` in its place,
    which equals ``root`` only if the document is unchanged.

    A null source is a source of its own and comes first, as do null ids in a
    source.  Rows with equal ids are leaves of their own, in the order of their
    digests.  A null ``found`` is an unchanged document.  An empty table has no
    root and gives no rows.
    """
    key = F.when(F.col("source").isNotNull(), F.concat(F.lit("="), F.col("source"))).otherwise(F.lit(""))
    rows = written(leaves.select(key.alias("tree"), "doc_id", "source", F.col("leaf").alias("digest"), F.coalesce("found", "leaf").alias("found")), "manifest-leaves")
    sources = grown(written(placed(rows, "doc_id", "digest", "found"), "manifest-places"), levels)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest", F.col("digest").alias("found"))
    forest = grown(written(placed(subroots, "of"), "manifest-places"), levels)
    root = forest[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<string>").alias("proof"))
    above = descended(forest, root, levels).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "proof")
    found = descended(sources, written(above, "manifest-paths"), levels)
    return found.select("doc_id", "source", F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root")


def audit(leaves: DataFrame) -> DataFrame:
    """:func:`manifest` with each proof as one digest, ``proof_sha256``, and
    whether the document is still the one that was entered, ``verified``."""
    return manifest(leaves).select(
        "doc_id", "source", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
