"""Bigram scores of documents from a log-frequency Bloom filter."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.shared import hash_buckets, id_remainder, table, written
from payledger.llm.words import batch_rows, hash_words, joined, mixed, split_words

HELD_OUT = 2
END = np.uint64(0x5BD1E9955BD1E995)
COMMON_WORDS = 1 << 20  # words whose exact counts every worker holds, at most
SEGMENTS = 256  # independent parts of the filter, at least
PROBES = 4
BITS_PER_ENTRY = 8
MOST_FILTER_BYTES = 1 << 28  # of the filter that a worker holds at once
CHUNK_WORDS = 1 << 20
PRIOR = 300.0  # words' worth of trust in single-word probabilities


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words (A-Z only) and one end."""
    return np.append(hash_words(split_words(text, lower=True)), END)


def bigrams(words: np.ndarray) -> np.ndarray:
    """Each token joined to the one before it; the first follows an end."""
    return joined(np.concatenate([[END], words[:-1]]).astype(np.uint64), words)


def word_grams(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each token of texts that begin at ``starts``, followed by its bigram."""
    before = np.concatenate([[END], words[:-1]]).astype(np.uint64)
    before[starts] = END
    return np.stack([words, joined(before, words)], 1).ravel()


def _levels(counts: np.ndarray) -> np.ndarray:
    """Counts in powers of two, rounded down: 1 is level 0."""
    return np.log2(counts).astype(np.int64)


@dataclass
class CountFilter:
    """Counts of n-grams, rounded down to powers of two, in a Bloom filter.

    An n-gram seen ``2**k`` times or more is entered once for every level from
    0 to ``k``, so one that isn't found was never seen.  A query climbs the
    levels while they are found, so a false find can only raise a count, and
    rarely by more than one level.  Every
    n-gram has all its bits in one segment, so segments are built apart and may
    differ in size.  An empty segment finds nothing.
    No count is above ``2**highest``, where the climb ends even if all bits are set.
    """

    bits: list[np.ndarray]
    highest: int = 62

    @staticmethod
    def places(grams: np.ndarray, level: int, size: int) -> np.ndarray:
        base = mixed(grams ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        step = mixed(base) | np.uint64(1)
        return (base[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % np.uint64(size)

    @classmethod
    def segment(cls, grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
        bits, levels = np.zeros(size, bool), _levels(counts)
        for level in range(int(levels.max(initial=-1)) + 1):
            bits[cls.places(grams[levels >= level], level, size).ravel().astype(np.int64)] = True
        return np.packbits(bits, bitorder="little")

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Rounded counts; 0 stands for n-grams never seen."""
        found, segment = np.full(len(grams), -1), (grams % np.uint64(len(self.bits))).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        for s, rows in zip(*_runs(segment[order], order)):
            bits, level = self.bits[s], 0
            while len(rows) and len(bits) and level <= self.highest:
                at = self.places(grams[rows], level, 8 * len(bits)).astype(np.int64)
                rows = rows[((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(1)]
                found[rows] = level
                level += 1
        return np.where(found >= 0, 2.0**found, 0.0)

    def distinct_counts(self, grams: np.ndarray) -> np.ndarray:
        """As ``counts``, but equal n-grams are looked up once."""
        keys, at = np.unique(grams, return_inverse=True)
        return self.counts(keys)[at]


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Equal neighbouring ``keys`` once, and the ``values`` of each."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return keys[np.concatenate([[0], cuts]).astype(np.int64)] if len(keys) else keys, np.split(values, cuts) if len(keys) else []


def _entries(counts: np.ndarray) -> int:
    return int((_levels(counts) + 1).sum())


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, row = np.unique(keys, return_inverse=True)
    return keys, np.bincount(row, counts, len(keys)).astype(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def out() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])

    for batch in batches:
        for (text,) in batch_rows(batch, "text"):
            held.append(tokens(text))
            size += len(held[-1])
            if size >= 4 * CHUNK_WORDS:
                yield out()
                held, size = [], 0
    if held:
        yield out()


def log_probabilities(counts: np.ndarray, starts: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """log10 of each token's probability after the one before it: its share
    among that word's followers, drawn towards its share of all tokens.

    ``counts`` are those of ``word_grams``; every text ends with an end.
    """
    singles, together = counts[::2], counts[1::2]
    before = np.concatenate([singles[-1:], singles[:-1]])
    before[starts] = singles[-1]
    alone = (singles + 1) / (total + distinct + 1)
    return np.log10((together + PRIOR * alone) / (np.maximum(before, together) + PRIOR))


def count_filter(train: DataFrame, words: DataFrame) -> tuple[DataFrame, int]:
    """The counts of all words and word pairs of ``train`` as segments of a filter.

    Returns a table ``segment, size, bits`` and the number of segments, which
    follows the input's splits.  N-grams travel as packed arrays, dealt by
    segment.  Every segment takes ``BITS_PER_ENTRY`` bits for each of its
    entries, so the filter errs as rarely on a large corpus as on a small one.
    """
    segments = SEGMENTS * max(1, -(-hash_buckets(train) // SEGMENTS))

    def packed(grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        segment = (grams % np.uint64(segments)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        keys, rows = _runs(segment[order], order)
        return pa.RecordBatch.from_arrays([
            pa.array(keys, pa.int64()), pa.array([grams[r].tobytes() for r in rows], pa.binary()), pa.array([counts[r].tobytes() for r in rows], pa.binary()),
        ], names=["segment", "grams", "counts"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            return packed(grams, counts.astype(np.uint32))

        for batch in batches:
            for (text,) in batch_rows(batch, "text"):
                held.append(bigrams(tokens(text)))
                size += len(held[-1])
                if size >= 4 * CHUNK_WORDS:
                    yield out()
                    held, size = [], 0
        if held:
            yield out()

    def singles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, counts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("word", "n"))
            yield packed(grams.view(np.uint64), counts.astype(np.uint64))

    def filtered(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = [], []
        for batch in batches:
            for g, c in batch_rows(batch, "grams", "counts"):
                grams.append(np.frombuffer(g, np.uint64))
                counts.append(np.frombuffer(c, f"u{8 * len(c) // len(g)}"))  # 4 bytes for a pair, 8 for a word
        keys, n = _merged(np.concatenate(grams), np.concatenate(counts))
        size = max(64, _entries(n) * BITS_PER_ENTRY)
        yield pa.RecordBatch.from_arrays([
            pa.array([key[0].as_py()], pa.int64()), pa.array([size // 8], pa.int64()), pa.array([CountFilter.segment(keys, n, size).tobytes()], pa.binary()),
        ], names=["segment", "size", "bits"])

    dealt = "segment long, grams binary, counts binary"
    grams = train.select("text").mapInArrow(pairs, dealt).unionByName(words.select("word", "n").mapInArrow(singles, dealt))
    return written(grams.groupBy("segment").applyInArrow(filtered, "segment long, size long, bits binary"), "count-filter"), segments


def filter_groups(table: DataFrame, segments: int) -> np.ndarray:
    """For each segment the group it is broadcast with: neighbours that take
    ``MOST_FILTER_BYTES`` together at most."""
    groups, group, held = np.zeros(segments, np.int64), 0, 0
    sizes = dict(map(tuple, table.select("segment", "size").collect()))
    for segment in range(segments):
        size = sizes.get(segment, 0)
        if held and held + size > MOST_FILTER_BYTES:
            group, held = group + 1, 0
        groups[segment], held = group, held + size
    return groups


def load_filter(table: DataFrame, groups: np.ndarray, group: int, highest: int) -> CountFilter:
    """The filter with the segments of one group; all others are empty."""
    first, last = (int(x) for x in np.flatnonzero(groups == group)[[0, -1]])
    bits = [np.empty(0, np.uint8)] * len(groups)
    for row in table.where(F.col("segment").between(first, last)).select("segment", "bits").toLocalIterator():
        bits[row["segment"]] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return CountFilter(bits, highest)


def _word_chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with about ``CHUNK_WORDS / 4`` tokens, the tokens' ``word_grams``, and where each row's tokens end."""
    upto = np.cumsum(batch.column("n_tokens").to_numpy())
    for _, rows in zip(*_runs(upto // (CHUNK_WORDS // 4), np.arange(len(upto)))):
        part = batch.slice(rows[0], len(rows))
        ends = np.cumsum(part.column("n_tokens").to_numpy())
        words = np.frombuffer(b"".join(w for (w,) in batch_rows(part, "words")), np.uint64)
        yield part, word_grams(words, np.concatenate([[0], ends[:-1]])), ends


def grouped_scores(texts: DataFrame, table: DataFrame, groups: np.ndarray, total: int, distinct: int) -> DataFrame:
    """``row_id, score`` of ``texts`` (``row_id, n_tokens, words``) by a filter too large for one broadcast.

    Each group of segments is looked up in a pass of its own.  The counts it
    finds are written in the order of the text and meet again before scoring.
    """
    spark, found = texts.sparkSession, None
    for group in range(int(groups[-1]) + 1):
        shared = spark.sparkContext.broadcast(load_filter(table, groups, group, int(total).bit_length() - 1))

        def looked_up(batches: Iterator[pa.RecordBatch], group=group, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, grams, ends in _word_chunks(batch):
                    own = groups[(grams % np.uint64(len(groups))).astype(np.int64)] == group
                    counts = shared.value.distinct_counts(grams[own]).astype(np.float32)
                    cuts = np.cumsum(own)[2 * ends - 1]
                    yield pa.RecordBatch.from_arrays([
                        part.column("row_id"), pa.array(np.full(len(ends), group)), pa.array([c.tobytes() for c in np.split(counts, cuts[:-1])], pa.binary()),
                    ], names=["row_id", "group", "counts"])

        counts = written(texts.mapInArrow(looked_up, "row_id long, group long, counts binary"), "found-counts")
        shared.destroy()
        found = counts if found is None else found.unionByName(counts)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, grams, ends in _word_chunks(batch):
                at, counts = groups[(grams % np.uint64(len(groups))).astype(np.int64)], np.zeros(len(grams))
                rows = [c for (c,) in batch_rows(part, "counts")]
                for group in range(int(groups[-1]) + 1):
                    counts[at == group] = np.frombuffer(b"".join(r[group] for r in rows), np.float32)
                starts = np.concatenate([[0], ends[:-1]])
                score = np.add.reduceat(log_probabilities(counts, starts, total, distinct), starts)
                yield pa.RecordBatch.from_arrays([part.column("row_id"), pa.array(score)], names=["row_id", "score"])

    together = found.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("group", "counts")))["counts"].alias("counts"))
    return texts.join(together, "row_id").mapInArrow(scored, "row_id long, score double")


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probabilities of every whole text under two models.

    ``train``, a condition on ``doc_id``, admits the documents that both learn
    from.  ``base_score`` comes from exact counts of single words with one
    added to each; ``score`` is the bigram model's.  The most frequent words,
    ``COMMON_WORDS`` at most, are counted in every task from a broadcast table;
    the others of each document meet their counts in a join.

    A null or empty text is one end.  Without training documents every token
    is unknown.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    learnt = texts.where(train)
    words = written(learnt.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    sizes = words.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    total, distinct = sizes["n"], sizes["v"]
    # The lowest count at which the words with it or more still fit the broadcast.
    least, held = 1, distinct
    if held > COMMON_WORDS:
        steps = words.groupBy(F.least("n", F.lit(total // COMMON_WORDS + 1)).alias("n")).agg(F.count("*").alias("v")).orderBy("n").toLocalIterator()
        for row in steps:
            if held <= COMMON_WORDS:
                break
            held, least = held - row["v"], row["n"] + 1
    common = words.where(F.col("n") >= least).toArrow().sort_by("word")
    segments, number = count_filter(learnt, words)
    groups = filter_groups(segments, number)
    whole = groups[-1] == 0
    grams = load_filter(segments, groups, 0, int(total).bit_length() - 1) if whole else None
    shared = spark.sparkContext.broadcast((common["word"].to_numpy(), common["n"].to_numpy().astype(np.int64), grams))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, grams = shared.value
        row_id = TaskContext.get().partitionId() << 40  # rows may share a doc_id
        for batch in batches:
            ids, held = [], []

            def out() -> pa.RecordBatch:
                lengths = np.array(list(map(len, held)))
                starts = np.cumsum(lengths) - lengths
                row, flat = np.repeat(np.arange(len(held)), lengths), np.concatenate(held)
                score = np.add.reduceat(log_probabilities(grams.distinct_counts(word_grams(flat, starts)), starts, total, distinct), starts) if whole else None
                signed = flat.view(np.int64)
                at = np.minimum(np.searchsorted(keys, signed), max(0, len(keys) - 1))
                known = keys[at] == signed if len(keys) else np.zeros(len(flat), bool)
                logs = np.where(known, np.log10(np.where(known, counts[at] if len(keys) else 0, 0) + 1.0), 0.0)
                cuts = np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=len(held)))])
                return pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row_id - len(ids), row_id)), pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                    pa.array(np.add.reduceat(logs, starts)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(signed[~known])),
                    pa.array(score) if whole else pa.array([w.tobytes() for w in held], pa.binary()),
                ], names=["row_id", "doc_id", "n_tokens", "common", "logs", "rare", "score" if whole else "words"])

            size = 0
            for doc_id, text in batch_rows(batch, "doc_id", "text"):
                row_id += 1
                ids.append(doc_id)
                held.append(tokens(text))
                size += len(held[-1])
                if size >= CHUNK_WORDS // 4:
                    yield out()
                    ids, held, size = [], [], 0
            if ids:
                yield out()

    scores = written(texts.mapInArrow(scored, "row_id long, doc_id long, n_tokens long, common long, logs double, rare array<long>, " + ("score double" if whole else "words binary")), "text-scores")
    others = (
        scores.select("row_id", F.explode("rare").alias("word")).join(words.where(F.col("n") < least), "word")
        .groupBy("row_id").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"))
    )
    if not whole:
        scores = scores.drop("words").join(grouped_scores(scores.select("row_id", "n_tokens", "words"), segments, groups, total, distinct), "row_id")
    return scores.join(others, "row_id", "left").select(
        "doc_id", "n_tokens", (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(math.log10(total + distinct + 1))).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents; a seventh of them isn't learnt from."""
    held_out = id_remainder(F.col("doc_id"), 7) == HELD_OUT
    scores = score_texts(table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
