"""Periodic runs: stretches in which a text repeats the same words over and over.

Every word sequence whose length is a power of two gets a name (a dictionary of
basic factors).  Where three occurrences of a name follow each other at one
distance of at most twice its length, that distance is a possible period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.words import batch_rows, split_words

LEAST_WORDS, LEAST_REPEATS = 6, 4
BATCH_WORDS = 300_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def proposed_periods(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` from which some period may hold, and the periods.

    ``words`` are word numbers of several texts one after another, ``texts``
    the number of each word's text.  A factor that occurs once in its text is
    not made longer, so plain prose is settled at the first few lengths.
    Every run of at least four periods is proposed at the first length that
    reaches its period.
    """
    places, length = np.arange(len(words)), 1
    names = texts * (words.max(initial=0) + 1) + words
    found = [(places[:0], places[:0])]
    while len(places):
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        gap = np.zeros(len(words) + 1, np.int64)  # to the next occurrence, by place
        step = places[order[1:]] - places[order[:-1]]
        gap[places[order[:-1]]] = np.where(same & (step <= 2 * length), step, 0)
        chained = np.where(gap[np.arange(len(gap)) + gap] == gap, gap, 0)
        heads = np.flatnonzero((chained > 0) & (chained != np.concatenate([[0], chained[:-1]])))
        found.append((heads, chained[heads]))

        number = np.full(len(words) + length, -1)
        repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        number[places[order]] = np.where(repeated, np.concatenate([[0], np.cumsum(~same)]), -1)
        places = np.flatnonzero((number[: len(words)] >= 0) & (number[length:] >= 0))
        names = number[places] * len(words) + number[places + length]
        length *= 2
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def text_runs(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Runs of each text as sorted rows ``start, period, length``.

    ``ends`` are the places where the texts end.  Each proposed period is
    extended to both sides as far as words that many places apart agree; what
    several lengths propose is one run.
    """
    starts = np.concatenate([[0], ends[:-1]])
    places, periods = proposed_periods(words, np.repeat(np.arange(len(ends)), ends - starts))
    texts = np.searchsorted(ends, places, "right")
    runs: list[list[np.ndarray]] = [[] for _ in ends]
    order = np.lexsort((periods, texts))
    cuts = np.flatnonzero((np.diff(texts[order]) != 0) | (np.diff(periods[order]) != 0)) + 1
    for group in np.split(order, cuts) if len(order) else []:
        text, period = texts[group[0]], periods[group[0]]
        own = words[starts[text] : ends[text]]
        breaks = np.concatenate([[-1], np.flatnonzero(own[period:] != own[:-period]), [len(own) - period]])
        right = np.unique(np.searchsorted(breaks, places[group] - starts[text]))
        start = breaks[right - 1] + 1
        length = breaks[right] + period - start
        long = length >= max(LEAST_WORDS, LEAST_REPEATS * period)
        runs[text].append(np.stack([start, np.full(len(start), period), length], 1)[long])
    none = np.empty((0, 3), np.int64)
    return [np.unique(np.concatenate(x), axis=0) if x else none for x in runs]


def collapsed_words(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that stand in a run after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 1], 1)
    np.add.at(change, runs[:, 0] + runs[:, 2], -1)
    return [w for w, inside in zip(words, change.cumsum().tolist()) if not inside]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    A run is a longest stretch of words that repeats its first ``period`` words,
    at least four times over and at least six words long; ``period`` is the
    smallest possible.  ``runs`` holds ``start, length, period``, sorted by start,
    then period; runs may overlap.  ``collapsed`` is the text with each run
    cut to its first period, its words joined by one space.

    A null text has no words, no runs and an empty ``collapsed``, as an empty
    one.  Rows are treated one by one: repeated rows and null ids give a row
    each.  Other columns of ``docs`` are left out.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, total = [], [], 0
            for k, (doc_id, text) in enumerate(batch_rows(batch, "doc_id", "text")):
                ids.append(doc_id)
                texts.append(split_words(text))
                total += len(texts[-1])
                if total >= BATCH_WORDS or k + 1 == batch.num_rows:
                    yield _rows(ids, texts, batch.schema.field("doc_id").type)
                    ids, texts, total = [], [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _rows(ids: list, texts: list[list[bytes]], id_type: pa.DataType) -> pa.RecordBatch:
    counts = np.array([len(x) for x in texts], np.int64)
    numbers = pa.array([w for x in texts for w in x], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = text_runs(numbers, counts.cumsum())
    every = np.concatenate(runs)
    fields = pa.StructArray.from_arrays([pa.array(every[:, i]) for i in (0, 2, 1)], fields=list(RUN))
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in runs])]).astype(np.int32)
    collapsed = [b" ".join(collapsed_words(x, r)).decode("utf-8", "surrogatepass") for x, r in zip(texts, runs)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, id_type), pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), fields), pa.array(collapsed, pa.string())],
        names=["doc_id", "n_words", "runs", "collapsed"])


def run_summary(docs: DataFrame) -> DataFrame:
    """One line per row of ``docs`` to compare repetition by.

    ``n_runs``; ``start, length, period`` and ``exponent_milli`` of the longest run
    (of equally long ones the first, then the one with the smallest period; null
    without runs); the SHA-256 ``runs_sha256`` of all runs, written as one line
    ``start,length,period`` each; and ``collapsed_sha256`` of the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(F.lit(-1000) * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
