"""Quality scores of documents from histogram gradient-boosted trees."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.shared import id_remainder, table
from payledger.llm.words import batch_rows

# Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000
HELD_OUT = 2
GOOD = 0.7

_UPPER, _LOWER, _DIGIT, _SPACE, _SYMBOL = 0, 1, 2, 3, 4
_KIND = np.full(256, 5)
for _chars, _kind in ((range(65, 91), _UPPER), (range(97, 123), _LOWER), (range(48, 58), _DIGIT), ((9, 10, 11, 12, 13, 32), _SPACE)):
    _KIND[list(_chars)] = _kind
_KIND[[x for x in range(33, 127) if not chr(x).isalnum()]] = _SYMBOL


def statistics(text: str | None) -> list[float]:
    """Statistics of one whole text; an empty or null text has zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * STATISTICS
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = np.bincount(_KIND, weights=bytes_seen, minlength=6)
    share = bytes_seen[bytes_seen > 0] / len(data)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    seen = Counter(words)
    n = len(words)
    lines = [x for x in data.split(b"\n") if x]
    sentences = data.split(b". ")
    ends = Counter(x[-1] for x in words)
    closing = sum(ends[x] for x in b".!?")
    return [
        np.log1p(n), np.log1p(len(data)), lengths.mean(), lengths.std(), float(lengths.max()),
        *(kinds / len(data)), float(-(share * np.log2(share)).sum()), float(share.max()),
        len(seen) / n, len(seen) / n**0.75, max(seen.values()) / n, sum(1 for x in seen.values() if x == 1) / n,
        closing / n, ends[44] / n, sum(v for k, v in ends.items() if _KIND[k] == _SYMBOL) / n - (closing + ends[44]) / n,
        float((lengths <= 3).mean()), float((lengths == 1).mean()), float((lengths > 20).mean()),
        len(set(lines)) / len(lines), n / len(lines), len(set(sentences)) / len(sentences),
        sum(map(bytes.isupper, words)) / n, sum(map(bytes.istitle, words)) / n, sum(map(bytes.isdigit, words)) / n,
        bytes_seen[123] / n + bytes_seen[60] / n, bytes_seen[58] / n, bytes_seen[47] / n,
    ]


STATISTICS = 32


@dataclass
class BoostedTrees:
    """Trees of equal depth as arrays: node ``i`` leads to ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row: all trees and rows descend together."""
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        node = np.zeros((len(x), len(trees)), np.int64)
        while inner and node.size and node[0, 0] < inner:
            right = np.take_along_axis(x, self.feature[trees, node], 1) > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.leaf[trees, node - inner].sum(1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, least: float = 3.0) -> BoostedTrees:
    """Boost trees on the log loss; each split is the best over histograms.

    Without both labels every score is the share of label 1, or one half.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(set(y.tolist())) < 2:
        return BoostedTrees(np.zeros((1, inner), int), np.zeros((1, inner)), np.zeros((1, inner + 1)), base)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1)
    features, thresholds, leaves, raw = [], [], [], np.full(len(y), base)
    columns = np.arange(x.shape[1])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, curve, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * len(columns) + columns) * bins + binned
            shape = (width, len(columns), bins)
            g, h = (np.bincount(cell.ravel(), np.repeat(v, len(columns)), width * len(columns) * bins).reshape(shape).cumsum(2) for v in (slope, curve))
            gl, hl, gr, hr = g[..., :-1], h[..., :-1], g[..., -1:] - g[..., :-1], h[..., -1:] - h[..., :-1]
            gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - g[..., -1:] ** 2 / (h[..., -1:] + 1)
            gain = np.where((hl >= least / 4) & (hr >= least / 4), gain, 0).reshape(width, -1)
            best = gain.argmax(1)
            for k in np.flatnonzero(gain[np.arange(width), best] > 1e-6):
                f, b = divmod(best[k], bins - 1)
                if b < len(cuts[f]):
                    feature[first + k], threshold[first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        at = node - inner
        leaf = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + 1)
        raw += leaf[at]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return BoostedTrees(np.stack(features), np.stack(thresholds), np.stack(leaves), base)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS, train: Column | None = None) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents, drawn by a hash
    of their ids.  Only this bounded set of ids is broadcast."""
    chosen = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = chosen.where(train) if train is not None else chosen
    chosen = chosen.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")


def fit_quality(docs: DataFrame, labels: DataFrame, train: Column | None = None, rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Learn ``labels.quality`` from at most ``rows`` labelled documents that
    ``train``, a condition on ``doc_id``, admits."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, statistics(text), y) for i, text, y in batch_rows(batch, "doc_id", "text", "label")]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.list_(pa.float64()), pa.float64()))] if found else
                                             [pa.array([], pa.int64()), pa.array([], pa.list_(pa.float64())), pa.array([], pa.float64())], names=["doc_id", "x", "y"])

    sample = labelled_sample(docs, labels, "quality", rows, train).mapInArrow(measured, "doc_id long, x array<double>, y double").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("y", "ascending")])
    x = sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, STATISTICS)
    return fit_trees(x, sample["y"].to_numpy())


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id, score`` of every document: how likely its quality label is 1."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(text) for (text,) in batch_rows(batch, "text")]).reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learnt from three quarters of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == HELD_OUT
    scores = score_quality(docs, fit_quality(docs, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
