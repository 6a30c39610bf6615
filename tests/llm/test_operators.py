"""Training-data operators against brute force on small made-up documents.

Every table holds nulls, an empty text, repeated rows and a column whose name
an operator uses itself.
"""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payledger.llm import (
    exact_dedup, language_model, lexicon, mixing, near_dedup, passages, quality, sentence_pieces, shared, token_files, toxicity, vector_links,
)
from tests.compare import assert_same

DOCS = "doc_id long, text string, lang string, source string, keep_id string"
WORDS = ["Time", "flies", "like", "an", "arrow;", "Früchte", "mögen", "Bananen", "1999", "été", "and", "the", "a", "of", "▁x"]


def text(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) * rng.randrange(2) for _ in range(n))


def documents(seed=1, n=60):
    rng = random.Random(seed)
    rows = [(i, text(rng, rng.choice([1, 3, 8, 60, 150])), "en", rng.choice(["a", "b", "ä", None]), "x") for i in range(n)]
    words = [r[1].split(" ") for r in rows]
    for i in range(0, n, 7):  # near copies, shared passages and copies with other white space
        long = max(words[i : i + 7], key=len)
        rows.append((n + 3 * i, " ".join([*long[:-1], "end"]), "en", "b", "x"))
        rows.append((n + 3 * i + 1, " ".join(["New", "start", *long[5:], *words[i][:4]]), "en", "b", "x"))
        rows.append((n + 3 * i + 2, "\n ".join(long), "en", None, "x"))
    return [*rows, (900, None, None, None, None), (901, "", None, None, None), (902, "  \t", "en", "a", "x")]


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, key="doc_id"):
    found = {r[key]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def classes(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_exact_copies(docs, rows, empty):
    squeeze = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    for i, r in by_id(exact_dedup.exact_copies(docs)).items():
        same = [j for j, t in squeeze.items() if t == squeeze[i]]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(same), len(same), i == min(same), hashlib.sha256(squeeze[i].encode()).hexdigest())
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(squeeze.values()))
    assert exact_dedup.exact_copies(empty).count() == 0
    repeated = exact_dedup.exact_copies(docs.unionByName(docs.where("doc_id = 5")))
    assert repeated.where("doc_id = 5").distinct().count() == 1


def test_exact_copies_equal_their_statement(docs, rows):
    con = duckdb.connect()
    con.register("documents", pa.table({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]}))
    assert_same(exact_dedup.exact_copies(docs), con, exact_dedup.EXACT_COPIES_SQL)


@pytest.mark.parametrize("without", [exact_dedup.without_exact_copies, near_dedup.without_near_copies])
def test_copies_are_dropped_by_row(spark, without):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, d), (4, d)]
    kept = without(spark.createDataFrame([(*r, "en", "s", "x") for r in rows], DOCS).repartition(3))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(a, 1), (b, 2), (c, None), (d, 4)]


def test_source_targets_share_what_full_sources_leave(spark):
    sources = spark.createDataFrame([("a", 100, 3.0), ("b", 1000, 1.0), ("c", 0, 2.0), (None, 900, 1.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert targets == {"a": 200.0, "b": 1400.0, "c": 0.0, None: 1400.0}


def test_mix_is_a_fair_queue(docs, empty):
    """Each source's queue is served from its start until its target is reached, then again."""
    sizes = mixing.sized(docs)
    mix = [r.asDict() for r in mixing.mix_sources(sizes, slots=4).collect()]
    assert {r["doc_id"]: len(r["finish_times"]) for r in mix} == {r.doc_id: len(r.finish_times) for r in mixing.mix_sources(sizes, slots=9).collect()}
    queues = {}
    for r in sorted((r for r in mix if r["finish_times"] and r["size"]), key=lambda r: r["finish_times"][0]):
        queues.setdefault(r["source"], []).append(r)
    for source in {r["source"] for r in mix}:
        own, queue = [r for r in mix if r["source"] == source], queues[source]
        target, taken, turns = own[0]["target"], 0, Counter()
        again = queue if len(queue) == sum(r["size"] > 0 for r in own) else []
        for r in [*queue, *again]:
            if taken + r["size"] / 2 > target:
                break
            taken += r["size"]
            turns[r["doc_id"]] += 1
        assert turns == {r["doc_id"]: len(r["finish_times"]) for r in queue}
        assert abs(taken - target) <= max(r["size"] for r in own)
    assert max(len(r["finish_times"]) for r in mix) <= 2
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    due = sorted((time, r["doc_id"]) for r in mix for time in r["finish_times"] if r["size"])
    assert [r.doc_id for r in mixed.collect() if (r.text or "").split()] == [doc_id for _, doc_id in due]
    assert mixing.mixed_documents(empty).count() == 0


def test_mix_tells_rows_apart_whatever_their_ids(spark):
    def words(mark, n):
        return " ".join(f"{mark}{k}" for k in range(n))

    rows = [(i, words(f"{s}{i}-", 10), None, s, "x") for s in "ab" for i in range(30)]  # the same ids in two sources
    rows += [(None, words(f"n{i}-", 10), None, "c", "x") for i in range(30)] + [(7, "equal rows " * 5, None, "c", "x")] * 5
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    targets = {r.source: r.target for r in mixing.mix_sources(mixing.sized(docs)).collect()}
    taken = Counter()
    for r in mixing.mixed_documents(docs).collect():
        taken[r.source] += len(r.text.split())
    assert set(taken) == set("abc") and all(abs(taken[s] - targets[s]) <= 10 for s in "abc")


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_are_read_from_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, np.uint32)
    data = token_files.pack(ids, bits)
    assert len(data) == math.ceil(1001 * bits / 8)
    for start, stop in ((0, 1001), (3, 4), (500, 777), (1001, 1001)):
        assert (token_files.unpack(data, bits, start, stop) == ids[start:stop]).all()


def test_token_files(spark, docs, rows, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    blocks = token_files.write_token_files(docs, f"{tmp_path}/files", path)
    found, sums = by_id(token_files.document_ids(blocks)), by_id(token_files.document_checksums(blocks))
    for doc_id, body, *_ in sorted(rows):
        ids = [*tokenizer.encode(body or "", add_special_tokens=False).ids, 2]
        assert (found[doc_id].start, found[doc_id].ids) == (start, ids)
        assert (sums[doc_id].start, sums[doc_id].n_tokens, sums[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.document_ids(token_files.write_token_files(empty, f"{tmp_path}/none", path)).count() == 0


def test_tokenizer_sees_each_chunk_once(monkeypatch):
    from tokenizers import Tokenizer

    class Watched:
        def __init__(self, inner):
            self.inner, self.seen = inner, []

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def encode_batch_fast(self, texts, **options):
            self.seen += texts
            return self.inner.encode_batch_fast(texts, **options)

    tokenizer = Watched(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    rng = random.Random(4)
    # Made-up texts in which white space of every kind meets.
    parts = [" ", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\0", "\u00a0", "\u3000", "a", "Bc", "é", "'s", "12", ",", "😀", "Ġ", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(3000)]
    texts += [" ".join(f"word{i}" for i in range(k, k + 900)) for k in range(0, 3000, 300)] * 2
    encoder = token_files.TextEncoder(tokenizer)
    ids, ends = encoder.ids(pa.array(texts))
    for body, start, end in zip(texts, [0, *ends], ends):
        assert ids[start:end].tolist() == tokenizer.encode(body, add_special_tokens=False).ids
    words = re.findall(r" word\d+", "\n".join(tokenizer.seen))
    assert len(words) == len(set(words)) == 3599
    tokenizer.seen.clear()
    again, _ = encoder.ids(pa.array(texts[::-1]))
    assert not tokenizer.seen and len(again) == len(ids)
    monkeypatch.setattr(token_files, "KNOWN_CHUNKS", 50)
    for some in (texts[:100], texts[50:150], texts[-3:], texts[:100]):
        ids, ends = encoder.ids(pa.array(some))
        assert np.split(ids, ends[:-1])[7 % len(some)].tolist() == tokenizer.encode(some[7 % len(some)], add_special_tokens=False).ids
        assert len(encoder.known) == len(encoder.known_ids) <= 50


def test_lexicon_forgets_rare_chunks_only():
    asked = []

    def encode(chunks):
        asked.extend(chunks)
        return lexicon.flattened([[ord(c) for c in x] for x in chunks])

    words = lexicon.Lexicon(encode, limit=20)
    for i in range(200):
        chunks = ["often", f"once{i}", "", "often"]
        ids, lengths = words.ids(chunks)
        assert "".join(map(chr, ids)) == "".join(chunks) and lengths.tolist() == list(map(len, chunks))
    assert asked.count("often") == 1 and len(words) <= 30


def test_pieces_equal_the_library(docs, rows, empty):
    from sentencepiece import SentencePieceProcessor

    path = sentence_pieces.piece_file()
    library = SentencePieceProcessor(model_file=path)
    found = by_id(sentence_pieces.encode_pieces(docs, path))
    for doc_id, body, *_ in rows:
        assert found[doc_id].piece_ids == library.encode(body or "")
        assert found[doc_id].restored == ("▁" not in (body or ""))
    assert sentence_pieces.encode_pieces(empty, path).count() == 0


def test_vector_classes(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    near = base[:20].repeat(6, 0) + rng.normal(size=(120, 16)) * 0.12
    rows = [(i, list(map(float, v))) for i, v in enumerate([*base, *near, *near[:9]])]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0, 2.0])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = [(a, b) for a, b in itertools.combinations(range(len(x)), 2) if x[a] @ x[b] >= 0.95]
    degree, root = Counter(i for link in links for i in link), classes([r[0] for r in [*rows, *odd]], links)
    for block in (1024, 4):  # the second deals the lists into many blocks
        found = by_id(vector_links.vector_classes(vectors, block_rows=block), "vec_id")
        total = sum(r.n_links for r in found.values())
        assert 0.97 * sum(degree.values()) <= total <= sum(degree.values())
        assert all(r.n_links <= degree[i] for i, r in found.items())
        assert sum(r.component_id != root[i] for i, r in found.items()) <= 3
        assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert vector_links.vector_classes(vectors.limit(0)).count() == 0


def test_passages(docs, rows, empty):
    length, first = 12, {}
    gone = {}
    for doc_id, body, *_ in sorted(rows):
        words = (body or "").encode().split()
        gone[doc_id] = [False] * len(words)
        for k in range(len(words) - length + 1):
            if first.setdefault(tuple(words[k : k + length]), doc_id) < doc_id:
                gone[doc_id][k : k + length] = [True] * length
    all_words, cut = passages.repeated_passages(docs, length)
    cut, all_words = by_id(cut), by_id(all_words)
    for doc_id, body, *_ in rows:
        words = (body or "").encode().split()
        kept = b" ".join(w for w, x in zip(words, gone[doc_id]) if not x)
        r = all_words[doc_id]
        if r.first_id < doc_id:
            assert all(gone[doc_id]) or len(words) < length
        elif doc_id in cut:
            assert (cut[doc_id].n_removed, cut[doc_id].kept_text) == (sum(gone[doc_id]), kept.decode())
        else:
            assert not any(gone[doc_id]) and r.digest == hashlib.sha256(kept).hexdigest()
    assert passages.level_lengths(50) == [13, 25, 50]
    assert passages.repeated_passages(empty)[0].count() == 0


def test_passages_of_rows_that_share_an_id(spark):
    shared, own = " ".join(f"s{k}" for k in range(15)), [" ".join(f"{x}{k}" for k in range(8)) for x in "abcd"]
    rows = [(1, f"{shared} {own[0]}"), (2, f"{shared} {own[1]}"), (2, own[2]), (2, f"{shared} {own[1]}"), (None, own[3]), (3, own[3]), (3, f"{own[0]} {shared}")]
    cut = passages.cut_documents(spark.createDataFrame([(*r, "s", "x") for r in rows], "doc_id long, text string, source string, keep_id string").repartition(3), 12)

    def kept(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert sorted(map(tuple, cut.fillna(0, "doc_id").collect())) == sorted([
        (0, 8, 0, kept(own[3])), (1, 23, 0, kept(rows[0][1])), (2, 23, 15, kept(own[1])), (2, 23, 15, kept(own[1])), (2, 8, 0, kept(own[2])),
        (3, 8, 0, kept(own[3])), (3, 23, 15, kept(own[0]))])


def test_near_classes(docs, rows, empty):
    sets = {r[0]: set(near_dedup.shingle_set(r[1]).tolist()) for r in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = classes(sets, links)
    assert any(sets[a] != sets[b] for a, b in links)
    for blocks in ({}, {"block_docs": 1}):  # the second compares every class over several tasks
        found = by_id(near_dedup.near_classes(docs, **blocks))
        assert {i: (r.component_id, r.n_shingles, r.kept) for i, r in found.items()} == {i: (root[i], len(sets[i]), root[i] == i) for i in sets}
    assert near_dedup.near_classes(docs.unionByName(docs)).count() == len(sets)
    assert near_dedup.without_near_copies(empty).count() == 0


def test_language_model(docs, rows, empty, monkeypatch):
    def words(body):
        return [*(body or "").encode().lower().split(), None]

    counts = Counter(w for r in rows if r[0] % 3 for w in words(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    for common in (1 << 20, 10):  # the second leaves most words to the join
        monkeypatch.setattr(language_model, "COMMON_WORDS", common)
        found = by_id(language_model.score_texts(docs, F.col("doc_id") % 3 != 0))
        for doc_id, body, *_ in rows:
            r, own = found[doc_id], words(body)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
            assert -10 * len(own) < r.score <= 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert language_model.score_texts(docs, F.lit(False)).where("n_known > 0").count() == 0


def test_pair_scores_equal_counted_pairs(docs, rows):
    """The filter gives counts rounded down to powers of two, save for rare false finds."""
    def words(body):
        return [*(body or "").encode().lower().split(), None]

    def rounded(n):
        return 2 ** int(math.log2(n)) if n else 0

    learnt = [words(r[1]) for r in rows if r[0] % 3]
    single = Counter(w for own in learnt for w in own)
    pair = Counter(p for own in learnt for p in zip([None, *own], own))
    total, distinct, equal = sum(single.values()), len(single), []
    found = by_id(language_model.score_texts(docs, F.col("doc_id") % 3 != 0))
    for doc_id, body, *_ in rows:
        own, score = words(body), 0.0
        for before, word in zip([None, *own], own):
            together = rounded(pair[before, word])
            alone = (rounded(single[word]) + 1) / (total + distinct + 1)
            score += math.log10((together + language_model.PRIOR * alone) / (max(rounded(single[before]), together) + language_model.PRIOR))
        if len(own) < 5:  # longer texts have a false find more often
            equal.append(abs(found[doc_id].score - score) < 1e-6)
        assert found[doc_id].score == pytest.approx(score, abs=0.05 * len(own) + 0.2)
    assert sum(equal) > 0.75 * len(equal) > 5


def test_scores_do_not_depend_on_how_much_of_the_filter_fits_a_worker(docs, monkeypatch):
    whole = by_id(language_model.score_texts(docs, F.col("doc_id") % 3 != 0))
    monkeypatch.setattr(language_model, "MOST_FILTER_BYTES", 1500)
    parts = by_id(language_model.score_texts(docs, F.col("doc_id") % 3 != 0))
    assert {i: r.score for i, r in parts.items()} == pytest.approx({i: r.score for i, r in whole.items()})


def test_filtered_counts_are_rounded_down_to_powers_of_two():
    rng = np.random.default_rng(5)
    grams, counts = rng.integers(0, 2**63, 20_000).astype(np.uint64), rng.integers(1, 300, 20_000)
    parts = [grams % np.uint64(language_model.SEGMENTS) == s for s in range(language_model.SEGMENTS)]
    grown = language_model.CountFilter([language_model.CountFilter.segment(grams[p], counts[p], 4096) for p in parts])
    want = 2.0 ** np.floor(np.log2(counts))
    found = grown.counts(grams)
    assert (found >= want).all() and (found == want).mean() > 0.95


def test_word_pairs_seen_once_are_known():
    grams = np.arange(1, 20_001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    once, never = grams[:10_000], grams[10_000:]
    parts = [once[once % np.uint64(language_model.SEGMENTS) == s] for s in range(language_model.SEGMENTS)]
    known = language_model.CountFilter([language_model.CountFilter.segment(p, np.ones(len(p), np.int64), 1024) for p in parts])
    assert (known.counts(once) >= 1).all() and (known.counts(never) == 0).mean() > 0.95


def test_a_full_filter_ends_at_the_highest_count():
    full = language_model.CountFilter([np.full(8, 255, np.uint8)] * language_model.SEGMENTS, 5)
    assert full.counts(np.arange(9, dtype=np.uint64)).tolist() == [32.0] * 9


def labelled(spark, bad):
    rng = random.Random(9)
    plain = [(i, text(rng, rng.randrange(5, 80)), None, None, "x") for i in range(400)]
    rows = [(i, bad(t, rng) if i % 4 == 0 else t, *rest) for i, t, *rest in plain]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(0, 400)], "doc_id long, quality int, toxic int")
    return spark.createDataFrame([*rows, (900, None, None, None, None), (901, "", None, None, None)], DOCS), labels


def test_flat_trees_score_as_trees_walked_one_by_one():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 6))
    y = ((x[:, 0] > 0.2) ^ (x[:, 3] > 0) | (x[:, 5] > 1.5)).astype(float)
    model = quality.fit_trees(x[:400], y[:400])

    def walked(row):
        raw = model.base
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            raw += leaf[node - len(feature)]
        return 1 / (1 + math.exp(-raw))

    scores = model.score(x)
    assert scores == pytest.approx([walked(row) for row in x])
    assert ((scores[400:] > 0.5) == (y[400:] > 0.5)).mean() > 0.9


def test_quality_of_held_out_documents(spark, empty):
    docs, labels = labelled(spark, lambda t, rng: "!! ".join(t.upper().split()))
    model = quality.fit_quality(docs, labels, F.col("doc_id") < 300)
    scores = by_id(quality.score_quality(docs, model))
    assert len(scores) == 402 and all(0 <= r.score <= 1 for r in scores.values())
    assert sum((scores[i].score >= 0.7) == (i % 4 > 0) for i in range(300, 400)) >= 97
    assert quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).where("score <> 0.5").count() == 0
    assert quality.score_quality(empty, model).count() == 0


def test_disguised_insults_of_held_out_documents(spark, empty):
    # Made-up insults; some of the held-out ones are disguised.
    plain, hidden = ["blorgface", "snarkwit", "grubbling"], ["bl0rgf4ce", "s.n.a.r.k.w.i.t", "grrruuubbbling", "b l o r g f a c e"]
    docs, labels = labelled(spark, lambda t, rng: f"{t} {rng.choice(plain)} you {rng.choice(plain)}")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 300)
    scores = by_id(toxicity.score_toxicity(docs, model))
    assert sum((scores[i].toxicity >= 0.3) == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert scores[900].toxicity == scores[901].toxicity < 0.3
    assert [model.score(np.array([model.evidence(f"the arrow of a {x} and")]))[0] >= 0.3 for x in hidden] == [True] * 4
    long = ["b" + "l" * 900 + "0rgf4ce", "s - n - a - r - k - w - i - t", "snark" + ".-_" * 50 + "w1t", "the b l 0 r g f a c e of a"]
    assert [model.score(np.array([model.evidence(f"the arrow of a {x} and")]))[0] >= 0.3 for x in long] == [True] * 4
    assert model.score(np.array([model.evidence("a - b - c and 1 + 1 | x = 3 ----- " + "x9" * 20_000)]))[0] < 0.3
    kept = toxicity.without_toxic(docs.withColumn("toxicity", F.lit("own")), labels)
    assert kept.columns == [*docs.columns, "toxicity"] and kept.where("toxicity = 'own'").count() >= 300
    assert toxicity.without_toxic(empty, labels.limit(0)).count() == 0


def test_every_labelled_document_teaches_toxicity(spark, monkeypatch):
    """Made-up texts, more than a small sample holds; one insult is in a few of them only."""
    monkeypatch.setattr(toxicity, "PARTS_HELD", 50)
    texts = spark.range(20_000).selectExpr("id AS doc_id", "CASE WHEN id % 2000 = 7 THEN 'you blorgface' WHEN id % 20 = 1 THEN 'you snarkwit' ELSE 'a fine day' END AS text")
    labels = texts.selectExpr("doc_id", "CAST(text LIKE 'you%' AS INT) AS toxic")
    model = toxicity.find_markers(texts, labels)
    share = 1010 / 20_000
    assert model.letters.counts["^b"] == 10 and model.letters.counts["^f"] == 18_990
    assert abs(model.markers["blorgface$"] - math.log((10 + share) / (1 - share) / (share / (1 - share)))) < 1e-9


def test_restored_words_are_the_best_of_all_readings():
    letters = Counter(f"^{w}$"[i : i + k] for w in ["idiot", "idea", "toast", "test", "tilt"] for k in (1, 2, 3) for i in range(len(w) + 3 - k))
    letters[""] = sum(n for key, n in letters.items() if len(key) == 1)
    model = toxicity.CharacterModel(dict(letters))

    def readings(word, state="^", text="", score=0.0):
        """Every plain spelling that the word may stand for, with its score."""
        if not word:
            yield score + model.cost(state, "$"), text
            return
        char, rest = word[0], word[1:]
        options = [(char, 0.0)] if char.isalpha() else [(x, toxicity.SWAP) for x in toxicity.LOOKALIKES.get(char, "")]
        for letter, price in options:
            yield from readings(rest, (state + letter)[-2:], text + letter, score + price + model.cost(state, letter))
            if state[-1] == letter:
                yield from readings(rest, state, text, score + price + toxicity.REPEAT)
        if char in toxicity.SEPARATORS or not options:
            yield from readings(rest, state, text, score + toxicity.DROP)

    for word in ["1d1ot", "i.d.i0t", "t0a5t", "tt!!lt", "7e$7", "1|1|1", "*d*ot", "i-d-e-a", "??x"]:
        assert model.restore(word) == max(readings(word))[1]


def test_connected_classes(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 200 + i) for i in range(50)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    ids = {i for link in links if link[0] != link[1] for i in link}
    found = shared.connected_classes(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.class_id for r in found} == {i: c for i, c in classes({i for link in links for i in link}, links).items() if i in ids}
    assert len(found) == len(ids)
