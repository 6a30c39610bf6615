"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its distinct shingles of five words.  Trees branch
the documents by minwise shingles: two documents take the same branch as often
as their sets overlap.  A node with few documents is compared exhaustively by
sketches, a larger one branches on, and independent trees make it unlikely that
a pair is parted in all of them.  What the trees tie together is then linked on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.llm.shared import connected_classes, free_name, hash_buckets, lowest_labels, table, whole_groups, written
from payledger.llm.words import batch_rows, hash_words, split_words, window_hashes

SHINGLE = 5
TREES, DEPTH = 14, 4
NODE = 100  # documents of a node that are compared exhaustively
SLACK = 20  # per cent below the threshold at which sketches still tie a pair
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 1 << 20  # of a class that one task compares on full sets
HUBS = 4
NO_ID = -(2**63)  # stands for a null id

_SEEDS = np.random.default_rng(11).integers(0, 2**32, (2, TREES * DEPTH), np.uint32)
_SEEDS[1] |= 1


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of the lower-cased words (A-Z
    only).  A shorter text is one shingle; one without words has none."""
    words = hash_words(split_words(text, lower=True))
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle under each of the trees' hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [((short[i : i + 4096, None] ^ _SEEDS[0]) * _SEEDS[1]).min(0) for i in range(0, len(short), 4096)]
    return np.min(parts, 0)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text in batch_rows(batch, "doc_id", "text"):
            s = shingle_set(text)
            out.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None, minwise(s).view(np.int32) if len(s) else None))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32())))],
                                         names=["doc_id", "n_shingles", "digest", "sketch"])


def tree_links(sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that tie together documents of likely similarity.

    ``sketches`` has ``id, sketch``.  Nodes still crowded at the last level
    hold documents that agree on all tokens of the path; those are tied to the
    first of them without a comparison, as full sets decide later.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    growing = sketches.select("id", "sketch", tree).select("id", "tree", F.slice("sketch", F.col("tree") * DEPTH + 1, F.lit(DEPTH)).alias("path"))
    links = []
    for level in range(1, DEPTH + 1):
        nodes = growing.withColumn("node", F.xxhash64("tree", F.slice("path", 1, level)))
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
        joined = written(nodes.join(sizes, "node"), "tree-level")
        small = joined.where(F.col("n") <= NODE).select("node", "id").join(sketches, "id")
        links.append(small.repartition(hash_buckets(sketches), "node").sortWithinPartitions("node", "id").mapInArrow(_compared(percent), "a long, b long"))
        growing = joined.where(F.col("n") > NODE)
        if level == DEPTH:
            links.append(growing.select(F.col("id").alias("a"), F.col("first").alias("b")))
        growing = growing.select("id", "tree", "path")
    first, *rest = links
    for more in rest:
        first = first.unionByName(more)
    return first


def _compared(percent: int):
    least = (percent - SLACK) / 100 * TREES * DEPTH

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches, "node"):
            ids = batch.column("id").to_numpy()
            sketches = batch.column("sketch").flatten().to_numpy().reshape(len(ids), -1)
            a, b = [], []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                own = sketches[start:stop]
                roots = lowest_labels((own[:, None] == own).sum(2) >= least, ids[start:stop])
                apart = roots != ids[start:stop]
                a.append(ids[start:stop][apart])
                b.append(roots[apart])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], names=["a", "b"])

    return rows


class SetIndex:
    """Which of several sets share shingles with a given one, and how many."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.sizes = sets, np.array(list(map(len, sets)))
        keys, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], owner[order]

    def keep(self, wanted: np.ndarray) -> None:
        held = wanted[self.owner]
        self.keys, self.owner = self.keys[held], self.owner[held]

    def linked(self, k: int, percent: int) -> np.ndarray:
        own = self.sets[k]
        low, high = np.searchsorted(self.keys, own), np.searchsorted(self.keys, own, "right")
        n = high - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(self.owner[at], minlength=len(self.sets))
        return (both > 0) & (100 * both >= percent * (self.sizes + len(own) - both))


def components(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest id of its component, from the sets alone.

    Each set is compared with those not reached yet, so a group of near copies
    is done after its first few members.
    """
    index, roots, open_ = SetIndex(sets), ids.copy(), np.ones(len(ids), bool)
    for k in np.argsort(ids, kind="stable"):
        if not open_[k]:
            continue
        open_[k], front = False, [k]
        while front:
            new = index.linked(front.pop(), percent) & open_
            if new.any():
                open_ &= ~new
                roots[new] = ids[k]
                front += np.flatnonzero(new).tolist()
                index.keep(open_)
    return roots


def _full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            sets = [shingle_set(text) for (text,) in batch_rows(part, "text")]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("class_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["id", "class_id", "n", "shingles"])


def _cells(percent: int, late: bool):
    """Links of each cell on full sets.  In a ``late`` cell only the rows
    marked ``apart`` look for links, to rows with another label."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches, "cell"):
            ids, shingles, a, b = batch.column("id").to_numpy(), batch.column("shingles"), [], []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                own = ids[start:stop]
                sets = [np.frombuffer(shingles[i].as_buffer(), np.uint64) for i in range(start, stop)]
                if not late:
                    roots = components(own, sets, percent)
                    a.append(own[roots != own])
                    b.append(roots[roots != own])
                    continue
                index, labels = SetIndex(sets), batch.column("label").to_numpy()[start:stop]
                for k in np.flatnonzero(batch.column("apart").to_numpy(zero_copy_only=False)[start:stop]):
                    found = np.flatnonzero(index.linked(k, percent) & (labels != labels[k]))
                    found = found[np.unique(labels[found], return_index=True)[1]]
                    a.append(np.full(len(found), own[k]))
                    b.append(own[found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *x])) for x in (a, b)], names=["a", "b"])

    return rows


def _hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, cuts in whole_groups(batches, "class_id"):
        ids = batch.column("id").to_numpy()
        sketches = batch.column("sketch").flatten().to_numpy().reshape(len(ids), -1)
        rows = [i for a, b in zip(cuts[:-1], cuts[1:]) for i in a + np.argsort(-(sketches[a:b, None] == sketches[a:b]).sum((1, 2)), kind="stable")[:HUBS]]
        yield pa.RecordBatch.from_arrays([pa.array(ids[rows])], names=["id"])


def exact_classes(members: DataFrame, sketches: DataFrame, percent: int, block_docs: int = BLOCK_DOCS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Components of ``members`` (``id, class_id, n, shingles``) on full sets.

    Links are only looked for within a class.  A class too large for one task
    is dealt into blocks.  Every block also gets the class's most central
    documents, so most of it joins up at once; whatever stays outside its
    largest component is then compared with all blocks.  Two documents in
    different components are so always compared: one of them is outside.
    """
    size = F.greatest(F.ceil(F.count("*") / block_docs), F.ceil(F.sum("n") / block_shingles)).alias("blocks")
    placed = written(members.join(members.groupBy("class_id").agg(size), "class_id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))), "class-members")
    wide = placed.where("blocks > 1")
    drawn = F.row_number().over(Window.partitionBy("class_id").orderBy(F.xxhash64("id", F.lit(5)), "id"))
    sample = wide.select("class_id", "id").withColumn("drawn", drawn).where("drawn <= 64").join(sketches, "id")
    parts = hash_buckets(members)
    hubs = sample.repartition(parts, "class_id").sortWithinPartitions("class_id", "id").mapInArrow(_hubs, "id long")
    everywhere = wide.join(hubs, "id", "left_semi").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("other <> block").withColumn("block", F.col("other"))
    cells = placed.unionByName(everywhere.drop("other")).withColumn("cell", F.xxhash64("class_id", "block")).select("cell", "id", "shingles")
    links = written(cells.repartition(parts, "cell").sortWithinPartitions("cell", "id").mapInArrow(_cells(percent, False), "a long, b long"), "set-links")
    classes = connected_classes(links)

    labelled = written(wide.join(classes.withColumnRenamed("class_id", "label"), "id", "left").withColumn("label", F.coalesce("label", "id")), "class-labels")
    largest = labelled.groupBy("class_id", "label").agg(F.count("*").alias("n")).groupBy("class_id").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    rest = labelled.join(largest, "class_id").where("label <> main").drop("main")
    chunks = rest.groupBy("class_id").agg(F.greatest(F.ceil(F.count("*") / block_docs), F.ceil(F.sum("n") / block_shingles)).alias("chunks"))
    chunk = F.pmod(F.xxhash64("id", F.lit(9)), F.col("chunks"))
    columns = ["class_id", "block", "chunk", "id", "label", "apart", "shingles"]
    seekers = rest.join(chunks, "class_id").withColumn("chunk", chunk).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("apart", F.lit(True))
    sought = labelled.join(chunks, "class_id").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumn("apart", F.lit(False))
    late = seekers.select(columns).unionByName(sought.select(columns)).withColumn("cell", F.xxhash64("class_id", "block", "chunk"))
    more = late.repartition(parts, "cell").sortWithinPartitions("cell", "id").select("cell", "id", "label", "apart", "shingles").mapInArrow(_cells(percent, True), "a long, b long")
    more = written(more, "set-links")
    if more.isEmpty():
        return classes
    return connected_classes(classes.select(F.col("id").alias("a"), F.col("class_id").alias("b")).unionByName(more))


def near_classes(docs: DataFrame, percent: int = 85, **blocks: int) -> DataFrame:
    """Classes of documents whose shingle sets overlap by ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept`` per document:
    ``component_id`` is the smallest document reachable over such pairs, itself
    included.  Equal sets are compared as one.  Links are confirmed on full
    sets; the trees find a pair at the threshold with a probability above 0.999.

    Documents without words link with nothing.  Rows that repeat an id are one
    document, with the largest of their sets.  A null id comes before all
    others.
    """
    numbered = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    sets = numbered.mapInArrow(_sets, "doc_id long, n_shingles long, digest binary, sketch array<int>")
    sets = written(sets.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "digest", "sketch")).alias("s")).select("doc_id", "s.*"), "shingle-sketches")
    firsts = written(sets.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id"), F.min_by("sketch", "doc_id").alias("sketch")), "distinct-sets")
    sketches = firsts.select("id", "sketch")
    tied = connected_classes(tree_links(sketches, percent))
    # A merge join moves the texts in the same way however few ids are tied.
    members = numbered.join(tied.hint("merge"), F.col("doc_id") == F.col("id")).select("id", "class_id", "text").mapInArrow(_full, "id long, class_id long, n long, shingles binary")
    classes = exact_classes(written(members, "full-sets"), sketches, percent, **blocks)
    component = F.coalesce("class_id", "id", "doc_id")
    return sets.select("doc_id", "n_shingles", "digest").join(firsts.select("digest", "id"), "digest", "left").join(classes, "id", "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles", F.nullif(component, F.lit(NO_ID)).alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def without_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each class; all columns stay.

    The row with the smallest ``doc_id`` stays, one without an id only if all
    lack it.  Rows are told apart by a key of their own, as ids may repeat.
    """
    row = free_name(docs, "row_id")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "near-rows")
    classes = near_classes(rows.select(F.col(row).alias("doc_id"), "text"), percent).select(F.col("doc_id").alias("id"), "component_id")
    turn = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col(row).alias("row"))
    kept = rows.select(row, "doc_id").join(classes, F.col(row) == F.col("id")).groupBy("component_id").agg(F.min(turn)["row"].alias("kept_row"))
    return rows.join(kept, F.col(row) == F.col("kept_row"), "left_semi").drop(row)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_classes(table(spark, folder, "documents"))
