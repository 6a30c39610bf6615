"""Quality rules, periodic runs and the manifest against brute force.

The documents are made up; they hold nulls, an empty text, repeated rows and a
column whose name an operator uses itself.
"""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from payledger.llm import manifest, periodic_runs, quality_rules

DOCS = "doc_id long, text string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    lines = [" ".join(rng.choice(["Zeit", "été", "&", "of", "the", "a#1", "b"]) for _ in range(rng.randrange(12))) for _ in range(40)]
    texts = [rng.choice(["\n", " \r\n"]).join(rng.choices(lines, k=rng.randrange(1, 7))) for _ in range(80)]
    texts += ["x " * 40, " ".join("abc" * 9) + " d e", "\t", "", None, "one word", "a b " * 3 + "a"]
    found = [(i, t, rng.choice(["s", "t", "", None]), "own") for i, t in enumerate(texts)]
    return [*found, found[3], found[3], (None, "no id of its own", "s", "own"), (500, texts[2], "t", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def runs_of(words):
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smallest = all(any(words[k] != words[k + q] for k in range(start, start + length - q)) for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and smallest:
                found.append((start, period, length))
            start = end + 1
    return sorted(found)


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    for _ in range(300):
        texts = []
        for _ in range(rng.randrange(1, 5)):
            words = [rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randrange(60))]
            if words and rng.random() < 0.6:
                start, period = rng.randrange(len(words)), rng.randrange(1, 12)
                words[start:] = [words[start + k % period] for k in range(len(words) - start) if start + k % period < len(words)]
            texts.append(words)
        flat = np.array([w for words in texts for w in words], np.int64)
        found = periodic_runs.text_runs(flat, np.cumsum([len(words) for words in texts]))
        assert [list(map(tuple, x.tolist())) for x in found] == list(map(runs_of, texts))


def test_one_long_text_of_one_word():
    assert periodic_runs.text_runs(np.zeros(2_000_000, np.int64), np.array([2_000_000]))[0].tolist() == [[0, 1, 2_000_000]]


def test_collapsed_documents(docs, rows):
    found = defaultdict(list)
    for r in periodic_runs.periodic_runs(docs).collect():
        found[r.doc_id].append(r)
    assert sum(map(len, found.values())) == len(rows)
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = {k for start, period, length in runs_of(words) for k in range(start + period, start + length)}
        for r in found[doc_id]:
            assert [(x.start, x.period, x.length) for x in r.runs] == runs_of(words)
            assert (r.n_words, r.collapsed) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))
    longest = {r.doc_id: r for r in periodic_runs.run_summary(docs).collect()}
    assert (longest[80].start, longest[80].length, longest[80].period, longest[80].exponent_milli) == (0, 40, 1, 40000)
    assert longest[82].n_runs == 0 and longest[82].start is None
    assert longest[81].runs_sha256 == hashlib.sha256(b"0,27,3\n").hexdigest()
    assert periodic_runs.run_summary(docs.limit(0)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 7])  # blocks of 3 leaves give several rounds
def test_manifest(docs, rows, levels):
    text = F.when(F.col("doc_id") % 4 == 0, F.upper("text")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.record_digest(F.col("doc_id"), F.col("text")).alias("leaf"),
                         manifest.record_digest(F.col("doc_id"), text).alias("found"))

    def leaf(doc_id, body):
        return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, body)))

    sources = defaultdict(list)
    for doc_id, body, source, _ in rows:
        sources[source].append((doc_id is not None, doc_id, leaf(doc_id, body)))
    subroots = {s: top_of([x[2] for x in sorted(own)]) for s, own in sources.items()}
    root = top_of([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, s))])
    found = manifest.manifest(leaves, levels).collect()
    assert len(found) == len(rows)
    bodies = {r[0]: r[1] for r in rows}
    for r in found:
        body = bodies[r.doc_id]
        changed = body.upper() if body is not None and r.doc_id is not None and r.doc_id % 4 == 0 else body
        folded = leaf(r.doc_id, changed)
        for before, after in zip(r.proof[::2], r.proof[1::2]):
            folded = digest(before, folded, after)
        assert (r.leaf, r.subroot, r.root, r.folded_root) == (leaf(r.doc_id, body), subroots[r.source], root, folded)
        assert (r.folded_root == root) == (changed == body)
    assert manifest.audit(leaves.limit(0)).count() == 0
    assert manifest.audit(leaves.where("doc_id = 7")).first().verified


def test_measures(docs, rows):
    found = defaultdict(list)
    for r in quality_rules.judged(docs, "doc_id").collect():
        found[r.doc_id].append(r)
    assert sum(map(len, found.values())) == len(rows)
    for doc_id, text, *_ in rows:
        words, places = WORD.findall(text or ""), defaultdict(list)
        for k in range(len(words) - 4):
            places[tuple(words[k : k + 5])].append(k)
        repeated = {k + j for own in places.values() if len(own) > 1 for k in own for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        for r in found[doc_id]:
            assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
            assert (r.n_dup_lines, r.n_repeat_words, r.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
            assert not (failed and r.passes)
    assert quality_rules.judged(docs.limit(0), "doc_id").count() == 0


def test_common_lines_go_and_depleted_documents_with_them(spark):
    # Made-up pages: one menu line on every page of a host, elsewhere only now and then.
    menu = "Home | News {} | Contact and imprint of this site"
    own = [" ".join(f"{chr(97 + i % 26)}{i}x{k}" for k in range(30)) for i in range(40)]
    rows = [(i, f"{menu.format(i)}\n{own[i]}", "menu") for i in range(20)] + [(100 + i, f"{own[i]}\n{menu.format(i)}" if i < 5 else own[i], "other") for i in range(40)]
    rows += [(200, menu.format(7) + " \n short text of this page here", "menu"), (201, None, "menu")]
    rows += [(300 + i, f"{own[0]}\n{own[1]}", "copied") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality_rules.without_common_lines(docs).collect()}
    assert kept == {i: own[i] if i < 20 else text for i, text, _ in rows if i < 200 or i >= 300}
