"""Near-duplicate vectors by a pivot-permutation index.

Each vector is described by its nearest reference points, in order of
nearness.  Similar vectors share most of them, so an inverted list for every
two reference points brings together the vectors that have both among their
nearest; cosines are computed only there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.shared import connected_classes, hash_buckets, lowest_labels, table, whole_groups, written
from payledger.llm.words import batch_rows

COSINE = 0.95
PIVOTS = 1024  # reference points, at most: a sample of the vectors
NEAREST = 7
BLOCK = 1024  # vectors of a list that one comparison takes from each side


def unit(values: list | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it has no direction."""
    if not values or None in values:
        return None
    x = np.array(values, np.float64)
    if not np.isfinite(x).all() or not x.any():
        return None
    x = x / np.abs(x).max()
    return x / np.sqrt(x @ x)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(i, u.tobytes() if (u := unit(v)) is not None else None) for i, v in batch_rows(batch, "vec_id", "embedding")]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary())], names=["vec_id", "unit"])


def spread_pivots(vectors: list[np.ndarray], apart: float = 0.8) -> np.ndarray:
    """The sampled vectors of the most common length, without those near an
    earlier one: a group of near copies would otherwise fill its own lists."""
    sizes = [len(v) for v in vectors]
    rows = np.array([v for v in vectors if len(v) == max(set(sizes), key=sizes.count)])
    near, kept = np.abs(rows @ rows.T) > apart, []
    for i in range(len(rows)):
        if not near[i, kept].any():
            kept.append(i)
    return rows[kept]


def nearest_pivots(x: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of the nearest pivots, nearest first, for each row."""
    width = min(x.shape[1], pivots.shape[1])
    near = -(x[:, :width] @ pivots[:, :width].T)
    k = min(nearest, near.shape[1])
    part = np.argpartition(near, k - 1, 1)[:, :k]
    return np.take_along_axis(part, np.take_along_axis(near, part, 1).argsort(1, kind="stable"), 1)


def _compare(cosine: float, pivots: int):
    """Links within one cell: vectors of a block of a list, or of two blocks,
    which ``side`` then tells apart.

    Two vectors that share more than two pivots meet in several lists; the
    list of the two smallest shared ones counts their link.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches, "cell"):
            ids, copies, side, lists = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "copies", "side", "list"))
            near = np.array(batch.column("near").to_pylist())
            units, out = batch.column("unit"), []
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a < 2:
                    continue
                x = [np.frombuffer(units[i].as_buffer(), np.float64) for i in range(a, b)]
                width = max(map(len, x))
                same = np.equal.outer(*[np.array(list(map(len, x)))] * 2) if min(map(len, x)) < width else True
                x = np.array([np.pad(v, (0, width - len(v))) for v in x]) if same is not True else np.array(x)
                linked = (x @ x.T >= cosine) & same
                np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                if side[a] >= 0:
                    linked &= side[a:b, None] != side[a:b]
                one, two = divmod(int(lists[a]) % pivots**2, pivots)
                own = near[a:b]
                earlier = np.where((own < two) & (own != one), own, -1)
                u = np.unique(earlier[earlier >= 0])
                if len(u):
                    holds = np.zeros((b - a, len(u)), np.float32)
                    r, c = np.nonzero(earlier >= 0)
                    holds[r, np.searchsorted(u, earlier[r, c])] = 1
                    linked &= holds @ holds.T == 0
                if linked.any():
                    roots = lowest_labels(linked, ids[a:b])
                    counts = linked @ copies[a:b]
                    out += [(i, n, root) for i, n, root in zip(ids[a:b].tolist(), counts.tolist(), roots.tolist()) if n]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], names=["id", "links", "root"])

    return rows


def vector_classes(vectors: DataFrame, cosine: float = COSINE, pivots: int = PIVOTS, nearest: int = NEAREST, block_rows: int = BLOCK) -> DataFrame:
    """For every row of ``vectors`` its links and its component.

    Returns ``vec_id, n_links, component_id, kept``: how many other rows have a
    cosine of ``cosine`` or more to it, the smallest id reachable over such
    links, and whether that is its own.  Every distance is measured in double
    precision.  Equal vectors are compared as one and counted as many.  Lists
    of any length are compared in blocks, so each task holds two blocks.

    The index is fitted on ``pivots`` vectors at most, drawn by a hash, and
    takes in all.  A null vector, one without any number but zero, and one with
    null, infinite or undefined numbers link with nothing, as do vectors of
    different lengths.  Rows that repeat an id count as rows of their own.
    """
    spark = vectors.sparkSession
    rows = written(vectors.select("vec_id", "embedding").mapInArrow(_units, "vec_id long, unit binary"), "unit-vectors")
    digest = F.sha2("unit", 256).alias("digest")
    distinct = written(rows.where("unit IS NOT NULL").groupBy(digest, "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    sample = distinct.orderBy("digest", "id").limit(pivots).select("unit").toArrow()["unit"].to_pylist()
    fitted = spark.sparkContext.broadcast(spread_pivots([np.frombuffer(x, np.float64) for x in sample]) if sample else np.zeros((1, 1)))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = fitted.value
        for batch in batches:
            units = [np.frombuffer(x.as_buffer(), np.float64) for x in batch.column("unit")]
            near, lists = [], []
            for x in units if len(set(map(len, units))) > 1 else [np.array(units)] if units else []:
                for order in nearest_pivots(np.atleast_2d(x), points, nearest).tolist():
                    near.append(order + [-1] * (nearest - len(order)))
                    pairs = combinations(sorted(order), 2) if len(order) > 1 else [(order[0], order[0])]
                    lists.append([(x.shape[-1] % 4096 * pivots + p) * pivots + q for p, q in pairs])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("copies"), batch.column("unit"), pa.array(near, pa.list_(pa.int32())), pa.array(lists, pa.list_(pa.int64())),
            ], names=["id", "copies", "unit", "near", "lists"])

    index = written(distinct.select("id", "copies", "unit").mapInArrow(described, "id long, copies long, unit binary, near array<int>, lists array<long>"), "pivot-index")
    entries = index.select("id", F.explode("lists").alias("list"))
    blocks = entries.groupBy("list").agg(F.ceil(F.count("*") / block_rows).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cells = (
        index.select("id", "copies", "unit", "near", F.explode("lists").alias("list")).join(blocks, "list")
        .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "copies", "unit", "near", "list",
                F.when(F.col("block") == F.col("other"), -1).otherwise((F.col("block") > F.col("other")).cast("int")).alias("side"),
                F.struct("list", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).alias("at"))
        .withColumn("cell", F.xxhash64("at"))
    )
    dealt = cells.repartition(hash_buckets(index), "cell").sortWithinPartitions("cell", "at", "id")
    found = written(dealt.select("id", "copies", "unit", "near", "list", "side", "cell").mapInArrow(_compare(cosine, pivots), "id long, links long, root long"), "vector-links")
    classes = connected_classes(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (
        distinct.select("digest", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(classes, "id", "left")
    )
    component = F.coalesce("class_id", "id", "vec_id")
    return rows.select("vec_id", digest).join(known, "digest", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return vector_classes(table(spark, folder, "embeddings"))
