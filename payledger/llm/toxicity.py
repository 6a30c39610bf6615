"""Toxicity of documents whose insults may be disguised.

A disguised word is read as the output of a noisy channel: someone wrote a
plain word, then swapped letters for digits and signs, repeated letters or put
separators between them.  The plain word comes back as the best path through
the lattice of what each character may have been, under a character language
model.  Word parts that toxic documents use then give the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.llm.shared import free_name, id_remainder, table, written
from payledger.llm.words import batch_rows

HELD_OUT, TOXIC = 2, 0.3
PARTS_HELD = 500_000  # word parts that a task counts before it hands them on

# Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou", "#": "aeiou",
}
SEPARATORS = ".-_*~·'"
EVIDENCE = 5  # numbers that speak for or against a text
SWAP, DROP, REPEAT = -0.7, -0.7, -0.4  # log cost of a swap, a separator, a repeated letter

_EDGE = ".,;:?\"'()[]{}<>«»“”„…-_~·"
_PLAIN = re.compile(r"[^\W\d_]+")
_REPEATED = re.compile(r"(.)\1\1|^(.)\2")
_LONG_RUN = re.compile(r"(.)\1{2,}", re.DOTALL)


@dataclass
class CharacterModel:
    """Letter trigrams with word ends, smoothed by shorter contexts."""

    counts: dict[str, int]
    known: dict[str, float] = field(default_factory=dict)

    def cost(self, before: str, letter: str) -> float:
        key = before + letter
        if (found := self.known.get(key)) is None:
            p = 1 / 200
            for k in range(min(2, len(before)), -1, -1)[::-1]:
                context = before[len(before) - k :]
                total = self.counts.get(context, 0) if k else self.counts.get("", 0)
                p = (self.counts.get(context + letter, 0) + 5 * p) / (total + 5)
            found = self.known[key] = math.log(p)
        return found

    def restore(self, word: str, letters_kept: int = 40) -> str:
        """The likeliest plain spelling of ``word``, by Viterbi search.

        A state is the last two letters written; a step writes a letter, or
        takes the character for a separator or a repetition.  The whole word
        decides, but only the first ``letters_kept`` letters are returned.
        """
        word = _LONG_RUN.sub(r"\1\1", word)
        states: dict[str, tuple[float, str]] = {"^": (0.0, "")}
        for char in word:
            steps: dict[str, tuple[float, str]] = {}

            def reach(state: str, score: float, text: str) -> None:
                if state not in steps or steps[state][0] < score:
                    steps[state] = (score, text[:letters_kept])

            letters = [(char, 0.0)] if char.isalpha() else [(x, SWAP) for x in LOOKALIKES.get(char, "")]
            for state, (score, text) in states.items():
                for letter, price in letters:
                    reach((state + letter)[-2:], score + price + self.cost(state, letter), text + letter)
                    if state[-1] == letter:
                        reach(state, score + price + REPEAT, text)
                if char in SEPARATORS or not letters:
                    reach(state, score + DROP, text)
            states = steps
        return max((score + self.cost(state, "$"), text) for state, (score, text) in states.items())[1]


def disguised(word: str) -> bool:
    """Letters mixed with other characters, or repeated as no language does."""
    if _PLAIN.fullmatch(word):
        return bool(_REPEATED.search(word))
    return any(map(str.isalpha, word)) or len(word) >= 3 and all(x in LOOKALIKES for x in word) and not word.isdigit()


def word_parts(word: str) -> list[str]:
    """The word and its beginnings, which inflected forms share."""
    return [f"{word}$", *(word[:k] for k in (4, 5, 6) if len(word) >= k)]


def bare(word: str) -> str:
    return word.lower().strip(_EDGE)


def spelled_out(words: list[str], letters: int) -> list[str]:
    """What words written as single characters may begin with: a run of four
    or more such characters, read from each of them for up to ``letters``.
    Single separators may stand between them."""
    found, run = [], []
    for word in [*words, ""]:
        if len(word) == 1 and (word.isalpha() or word in LOOKALIKES):
            run.append(word)
            continue
        if len(word) == 1 and word in SEPARATORS:
            continue
        if len(run) >= 4:
            found += ["".join(run[i : i + letters]).lower() for i in range(len(run) - 3)]
        run = []
    return found


@dataclass
class ToxicityModel:
    letters: CharacterModel
    markers: dict[str, float]  # word part -> log odds of toxic documents
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, 0.0, 0.0, 0.0, 0.0]))
    known: dict[str, float] = field(default_factory=dict)

    @cached_property
    def letters_read(self) -> int:
        """Letters after which a word can no longer equal a marker."""
        return max(map(len, self.markers), default=0) + 6

    def word_evidence(self, word: str) -> float:
        """Largest log odds among the parts of a word as read and as restored; 0 without any."""
        plain = bare(word)
        forms = {plain} | ({bare(self.letters.restore(x, self.letters_read)) for x in {plain, word.lower()}} if disguised(word.lower().strip(".,;:?\"")) else set())
        return max((self.markers.get(part, 0.0) for form in forms for part in word_parts(form)), default=0.0)

    def evidence(self, text: str | None) -> list[float]:
        """A constant, the strongest word, how many words speak for toxicity, all
        their log odds, and their share of the words."""
        words = (text or "").split()
        if len(self.known) > 300_000:
            self.known.clear()
        known, found = self.known, []
        for word in set(words):
            if (value := known.get(word)) is None:
                value = known[word] = self.word_evidence(word)
            if value > 0:
                found.append(value)
        singles = sum(map((1).__eq__, map(len, words)))
        if singles >= 4:
            found += [x for x in map(self.word_evidence, spelled_out(words, self.letters_read)) if x > 0]
        return [1.0, max(found, default=0.0), math.log1p(len(found)), math.log1p(sum(found)), len(found) / (len(words) + 20)]

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.weights, -30, 30)))


def labelled(rows: DataFrame, labels: DataFrame, train: Column | None = None) -> DataFrame:
    """``rows`` with their toxic ``label``, 0 or 1, for all documents that have
    one and that ``train``, a condition on ``doc_id``, admits.

    Labels grow with the documents, so they aren't broadcast.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = chosen.where(train) if train is not None else chosen
    return rows.join(chosen.select("doc_id", F.col("toxic").cast("int").alias("label")).hint("merge"), "doc_id")


def fit_weights(rows: DataFrame, passes: int = 30) -> np.ndarray:
    """Logistic regression of ``label`` on ``evidence`` by Newton steps with a small penalty.

    Rows are summed up where they lie: a step sends a small matrix per partition.
    """
    w = np.zeros(EVIDENCE)
    for _ in range(passes):

        def slopes(batches: Iterator[pa.RecordBatch], w: np.ndarray = w) -> Iterator[pa.RecordBatch]:
            total = np.zeros((EVIDENCE, EVIDENCE + 1))
            for batch in batches:
                x, y = batch.column("evidence").flatten().to_numpy().reshape(-1, EVIDENCE), batch.column("label").to_numpy()
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                total += np.column_stack([(x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p)])
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], names=["sums"])

        total = sum(np.array(r["sums"]) for r in rows.select("evidence", "label").mapInArrow(slopes, "sums array<double>").collect()) + np.zeros(EVIDENCE * (EVIDENCE + 1))
        total = total.reshape(EVIDENCE, -1)
        step = np.linalg.solve(total[:, :-1] + 0.1 * np.eye(EVIDENCE), total[:, -1] - 0.1 * w)
        w = w + step
        if abs(step).max() < 1e-9:
            break
    # The order of the sums shows in the last digits only.
    return w.round(8)


def _part_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label with each word part; the part "" is in all of them."""
    known: dict[str, list[str]] = {}
    counts = Counter(), Counter()

    def counted() -> pa.RecordBatch:
        parts = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(parts, pa.string()), *(pa.array([c[x] for x in parts], pa.int64()) for c in counts)]
        return pa.RecordBatch.from_arrays(columns, names=["part", "clean", "toxic"])

    for batch in batches:
        for text, label in batch_rows(batch, "text", "label"):
            found = {""}
            for word in set((text or "").split()):
                if (parts := known.get(word)) is None:
                    plain = bare(word)
                    parts = known[word] = word_parts(plain) if _PLAIN.fullmatch(plain) else []
                found.update(parts)
            counts[label].update(found)
            if len(counts[0]) + len(counts[1]) > PARTS_HELD:
                yield counted()
                counts = Counter(), Counter()
                known.clear()
    yield counted()


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter sequences of whole words, each as often as documents have the word."""
    letters: Counter[str] = Counter()
    for batch in batches:
        for part, n in batch_rows(batch, "part", "n"):
            word = f"^{part}"
            for k in (1, 2, 3):
                for i in range(len(word) + 1 - k):
                    letters[word[i : i + k]] += n
    yield pa.RecordBatch.from_arrays([pa.array(list(letters), pa.string()), pa.array(list(letters.values()), pa.int64())], names=["letters", "n"])


def find_markers(docs: DataFrame, labels: DataFrame, train: Column | None = None) -> ToxicityModel:
    """A model that can't weigh its markers yet, from all labelled documents that ``train`` admits.

    A word part becomes a marker if documents with it are toxic so often that
    chance won't explain it.  Without labels of both kinds there are none.
    """
    texts = labelled(docs.select("doc_id", "text"), labels, train).select("text", "label")
    counts = written(texts.mapInArrow(_part_counts, "part string, clean long, toxic long").groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "word-parts")
    total = counts.where("part = ''").first()
    clean, toxic = (total["clean"], total["toxic"]) if total else (0, 0)
    n, a = F.col("clean") + F.col("toxic"), F.col("toxic")
    spelled = counts.where(F.col("part").endswith("$")).select("part", n.alias("n")).mapInArrow(_letter_counts, "letters string, n long")
    letters = {r["letters"]: r["n"] for r in spelled.groupBy("letters").agg(F.sum("n").alias("n")).collect()}
    letters[""] = sum(n for k, n in letters.items() if len(k) == 1)
    model = ToxicityModel(CharacterModel(letters), {})
    if clean and toxic:
        share = toxic / (clean + toxic)
        rate = a / n
        # Twice the log likelihood ratio of the part's own share of toxic documents against the common one.
        ratio = 2 * (a * F.log(rate / share) + F.when(a < n, (n - a) * F.log((1 - rate) / (1 - share))).otherwise(0.0))
        odds = F.log((a + share) / (F.col("clean") + (1 - share))) - math.log(share / (1 - share))
        chosen = counts.where((F.col("part") != "") & (a > 0)).select("part", ratio.alias("ratio"), odds.alias("odds"), rate.alias("rate"))
        chosen = chosen.where((F.col("ratio") > 15) & (F.col("rate") > 3 * share))
        model.markers = {r["part"]: r["odds"] for r in chosen.collect()}
        model.weights[0] = math.log(share / (1 - share))
    return model


def document_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, evidence`` of every document, written once."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(text) for (text,) in batch_rows(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))], names=["doc_id", "evidence"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("evidence", T.ArrayType(T.DoubleType()))])
    return written(docs.select("doc_id", "text").mapInArrow(measured, schema), "toxicity-evidence")


def fit_toxicity(docs: DataFrame, labels: DataFrame, train: Column | None = None) -> ToxicityModel:
    """Learn ``labels.toxic`` from all labelled documents that ``train``, a
    condition on ``doc_id``, admits.  Without labels of both kinds nothing is toxic."""
    model = find_markers(docs, labels, train)
    if model.markers:
        known = labels.select("doc_id").where(train) if train is not None else labels.select("doc_id")
        model.weights = fit_weights(labelled(document_evidence(docs.join(known, "doc_id", "left_semi"), model), labels, train))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``: how likely each whole text is toxic.  Null
    and empty texts score as texts without any toxic word."""
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([model.evidence(text) for (text,) in batch_rows(batch, "text")]).reshape(-1, EVIDENCE)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(x))], names=[*batch.schema.names, column])

    return docs.mapInArrow(scored, schema)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC) -> DataFrame:
    """The documents that score below ``threshold``, with their columns."""
    column = free_name(docs, "toxicity")
    return score_toxicity(docs, fit_toxicity(docs, labels), column).where(F.col(column) < threshold).drop(column)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from three quarters of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == HELD_OUT
    model = find_markers(docs, labels, ~held_out)
    # Texts are searched once, for learning and for scoring.
    evidence = document_evidence(docs, model)
    if model.markers:
        model.weights = fit_weights(labelled(evidence, labels, ~held_out))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("evidence").flatten().to_numpy().reshape(-1, EVIDENCE)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])

    scores = evidence.mapInArrow(scored, "doc_id long, score double")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
