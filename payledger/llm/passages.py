"""Removal of passages that earlier documents already hold.

A passage counts as repeated from ``length`` words on.  Long windows are only
looked at where short ones repeat: a window can't repeat unless the windows of
half its length inside it do, so each level doubles the length and keeps the
places that are still alive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.shared import table, written
from payledger.llm.words import batch_rows, hash_words, split_words, window_hashes

LENGTH = 50
SHORTEST = 13
NO_ID = -(2**63)  # stands for a null id


def level_lengths(length: int, shortest: int = SHORTEST) -> list[int]:
    """``length`` and its halves, rounded up, down to ``shortest``; ascending."""
    levels = [length]
    while (half := (levels[0] + 1) // 2) >= shortest:
        levels.insert(0, half)
    return levels


def witnesses(words: np.ndarray, length: int, level: int) -> np.ndarray:
    """For every window of ``length`` words, where its witness starts: the
    window of ``level`` words inside it with the smallest hash.

    Equal windows have equal witnesses, so a window whose witness occurs
    nowhere else doesn't repeat.
    """
    inner = window_hashes(words, level)
    if len(words) < length:
        return np.empty(0, np.int64)
    return sliding_window_view(inner, length - level + 1).argmin(1) + np.arange(len(words) - length + 1)


def _summary(words: list[bytes], removed: np.ndarray | None = None) -> tuple[int, int, str]:
    kept = words if removed is None else [w for w, gone in zip(words, removed.tolist()) if not gone]
    return len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def _first_level(length: int, level: int):
    """Per row: the digest of its words and its witnesses at the first level."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, body, text in batch_rows(batch, "doc_id", "body", "text"):
                words = split_words(text)
                hashes = hash_words(words)
                places = np.unique(witnesses(hashes, length, level))
                marks = np.unique(window_hashes(hashes, level)[places]) if len(places) else np.empty(0, np.uint64)
                n, _, digest = _summary(words)
                out.append((doc_id, body, n, digest, marks.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())))],
                                             names=["doc_id", "body", "n_words", "digest", "marks"])

    return rows, "doc_id long, body long, n_words long, digest string, marks array<long>"


def _next_level(length: int, level: int, then: int):
    """Windows whose witness at ``level`` repeats give their witnesses at ``then``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, body, text, alive in batch_rows(batch, "doc_id", "body", "text", "alive"):
                words = hash_words(split_words(text))
                places = _alive(words, length, level, alive)
                marks = np.unique(window_hashes(words, then)[witnesses(words, length, then)[places]])
                out.append((doc_id, body, text, marks.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())))],
                                             names=["doc_id", "body", "text", "marks"])

    return rows, "doc_id long, body long, text string, marks array<long>"


def _alive(words: np.ndarray, length: int, level: int, alive: list[int]) -> np.ndarray:
    """Starts of the windows whose witness at ``level`` is among ``alive``."""
    marks = window_hashes(words, level)[witnesses(words, length, level)]
    return np.flatnonzero(np.isin(marks, np.array(alive, np.int64).view(np.uint64)))


def _removed(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, body, text, alive in batch_rows(batch, "doc_id", "body", "text", "alive"):
                words = split_words(text)
                starts = _alive(hash_words(words), length, length, alive)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + length, -1)
                gone = change.cumsum()[:-1] > 0
                out.append((doc_id, body, *_summary(words, gone)[1:], b" ".join(w for w, x in zip(words, gone.tolist()) if not x).decode("utf-8", "surrogatepass")))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                             names=["doc_id", "body", "n_removed", "kept_sha256", "kept_text"])

    return rows, "doc_id long, body long, n_removed long, kept_sha256 string, kept_text string"


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """What each document loses when later copies of passages go.

    A word goes if a window of ``length`` words covers it whose words also
    start somewhere in a document with a smaller ``doc_id``.  Returns two
    tables: ``doc_id, body, n_words, digest, first_id`` for every row of ``docs``,
    where ``digest`` is the SHA-256 of all words joined by one space and
    ``first_id`` the smallest document with exactly these words; and
    ``doc_id, body, n_removed, kept_sha256, kept_text`` for documents that lose
    some words but aren't copies as a whole.  ``body``, a hash of the text, tells
    texts under one id apart.

    Null and empty texts have no words.  Rows that repeat an id are one
    document, so they take nothing from each other, but each is cut by itself.  A null id comes before all
    others, as ``NO_ID``.  Copies of a whole document are settled by their digest, however
    many there are, and the levels only see the first of them.
    """
    levels = level_lengths(length)
    numbered = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("body"), "text")
    texts = written(numbered.mapInArrow(*_first_level(length, levels[0])), "passage-words")
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    rows = texts.select("doc_id", "body", "n_words", "digest").join(firsts, "digest")
    first = firsts.select("digest", F.col("first_id").alias("doc_id"))
    originals = texts.select("doc_id", "body", "digest", "marks").join(first, ["digest", "doc_id"], "left_semi")
    bodies, level = numbered, levels[0]
    for then in [*levels[1:], None]:
        marks = originals.select("doc_id", "body", F.explode("marks").alias("mark"))
        ends = marks.groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
        alive = marks.join(ends, "mark").where("doc_id > low" if then is None else "true")
        places = alive.groupBy(F.col("doc_id").alias("alive_id"), F.col("body").alias("alive_body")).agg(F.collect_set("mark").alias("alive"))
        found = bodies.join(places, (F.col("doc_id") == F.col("alive_id")) & (F.col("body") == F.col("alive_body"))).select("doc_id", "body", "text", "alive")
        if then is None:
            return rows, found.mapInArrow(*_removed(length))
        originals = bodies = written(found.mapInArrow(*_next_level(length, level, then)), "passage-places")
        level = then


def cut_documents(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every row of ``docs``."""
    rows, cut = repeated_passages(docs, length)
    cut = cut.select(F.col("doc_id").alias("cut_id"), F.col("body").alias("cut_body"), "n_removed", "kept_sha256").distinct()
    whole = (F.col("first_id") < F.col("doc_id")) & (F.col("n_words") >= length)
    return rows.join(cut, (F.col("doc_id") == F.col("cut_id")) & (F.col("body") == F.col("cut_body")), "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document left after passages of earlier ones are removed."""
    return cut_documents(table(spark, folder, "documents"))
