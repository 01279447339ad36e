"""Trained operators on held-out rows, and searches and sketches against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from billwright.llm import lm_scoring, main_text, quality, text_sketch, vector_search
from billwright.llm.labelled_pages import labelled_pages


def test_main_text_of_unseen_layouts_and_odd_pages(spark):
    chain = main_text.train(labelled_pages())
    right = total = 0
    for html, labels in labelled_pages(100, seed=9):
        found = chain.best_labels(main_text.leaf_blocks(html)[1])
        right, total = right + sum(a == b for a, b in zip(found, labels)), total + len(labels)
    assert right / total > 0.98
    # Made-up pages: unclosed tags, character references, comments below the article.
    pages = {
        "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p><b>One<br>two&nbsp;three.<p>Next  line.</article><footer>&copy; us":
            "A & B\nOne two three.\nNext line.",
        "<article><p>Good words to read here.</p><div class='comments'><p>First! Nice post.</p></div></article>": "Good words to read here.",
        "<article><svg class='icon'/><p>Words after a <svg><title/><path d='M0'/></svg>drawing are read.</p></article>":
            "Words after a drawing are read.",
        "": "", "<script>var a='<p>x</p>'</script>": "",
    }
    frame = spark.createDataFrame([*((h, "old") for h in pages), (None, "old")], "html string, text string")
    assert [r.text for r in main_text.extract(frame.coalesce(1), chain).collect()] == [*pages.values(), ""]


@pytest.mark.parametrize("opening, closing", [
    ('<body class="has-sidebar">', ""), ('<body class="header-fixed">', ""), ('<body class="home ads">', ""),
    ('<body class="single-post no-comments">', ""), ('<body><form id="page">', "</form>")])
def test_articles_stay_on_pages_with_wrappers(opening, closing):
    chain = main_text.train(labelled_pages())
    article = ["A plain headline", "The first paragraph has a few sentences. They say something, and they end here.",
               "The second paragraph goes on for a while, with commas, and ends as well. It is not short either."]
    page = (f"<html>{opening}<header><ul><li><a href='/'>Home</a></li><li><a href='/x'>News</a></li></ul></header><article><h1>{article[0]}</h1>"
            f"<p>{article[1]}</p><p>{article[2]}</p></article><aside class='sidebar'><p><a href='/y'>Read this next</a></p></aside>{closing}</body></html>")
    assert main_text.main_text(page, chain) == "\n".join(article)


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(4)
    chain = main_text.Chain(rng.normal(size=(5, 2)), rng.normal(size=(2, 2)), rng.normal(size=2))
    x = rng.normal(size=(7, 5))
    score = (lambda y: chain.start[y[0]] + sum(x[i] @ chain.emit[:, y[i]] for i in range(7)) + sum(chain.move[a, b] for a, b in zip(y, y[1:])))
    best = max(([n >> i & 1 for i in range(7)] for n in range(128)), key=score)
    assert chain.best_labels(x) == best


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(500)]
    good = (lambda: " ".join(rng.choices(words, k=rng.randint(5, 200))).capitalize() + ".")
    bad = (lambda: " ".join([rng.choice(words)] * rng.randint(20, 200)))
    rows = [(i, bad() if i % 5 == 0 else good(), None) for i in range(600)] + [(900, None, None), (901, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(400)] + [(None, 1), (7, None)], "doc_id long, label int")
    scored = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert len(scored) == 602 and all(0 <= s <= 1 for s in scored.values())
    assert sum((scored[i] > 0.5) == (i % 5 != 0) for i in range(400, 600)) > 190
    untaught = quality.score(docs, quality.train(docs, labels.limit(0))).select("score").distinct().collect()
    assert [r.score for r in untaught] == [0.5]


def test_interactions_equal_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.3, rng.normal(size=(quality.WORDS + quality.STRUCTURE, 4)).astype(np.float32))
    words, values = np.array([3, 8, 20], np.int32), rng.random((1, quality.STRUCTURE)).astype(np.float32)
    rows = np.concatenate((words, quality.WORDS + np.arange(quality.STRUCTURE)))
    x = np.concatenate((np.full(3, 1 / math.sqrt(3)), values[0]))
    w = model.weights[rows].astype(float)
    expected = 0.3 + w[:, 0] @ x + sum(w[i, 1:] @ w[j, 1:] * x[i] * x[j] for i in range(len(x)) for j in range(i))
    assert abs(model.sums([words], values)[0][0] - expected) < 1e-3


def test_language_model_counts_and_beats_them_on_held_out_texts(spark):
    rng = random.Random(8)
    cycle = "red green blue white black".split()
    texts = [" ".join(cycle[(i + j) % 5] for j in range(rng.randint(1, 60))) + f" rare{i}" for i in range(300)] + [None, "", "Red  RED\tred"]
    docs = spark.createDataFrame([(i, t, i % 7 == 2) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    rows = {r.doc_id: r for r in lm_scoring.score(docs).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in [*(t or "").lower().split(), None])
    floor = math.log10(sum(counts.values()) + len(counts) + 1)
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), None]
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert abs(rows[i].base_score - sum(math.log10(counts[t] + 1) - floor for t in tokens)) < 1e-6
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


@pytest.mark.parametrize("seen", [0, 1, 60])
def test_model_probabilities_sum_to_one(seen):
    rng = np.random.default_rng(2)
    cells = np.sort(rng.choice(6 * 3 * 6, seen, replace=False))
    model = lm_scoring.train(cells, rng.integers(1, 9, seen), outcomes=6, groups=3, steps=50)
    for before in range(6):
        for group in range(3):
            chances = [10 ** model.logs(*(np.array([i]) for i in (before, group, own))) for own in range(6)]
            assert abs(sum(chances) - 1) < 1e-4


def test_successors_are_counted_in_full_and_scaled_without_favour(spark):
    rng = np.random.default_rng(3)
    texts = [rng.zipf(1.5, n).clip(0, 5000).astype("<u2") for n in rng.integers(0, 400, 200)]
    encoded = spark.createDataFrame([(i % 5 == 0, t.tobytes()) for i, t in enumerate(texts)], "held_out boolean, codes binary")
    expected = Counter(int(c) for i, t in enumerate(texts) if i % 5 for c in t)
    found = lm_scoring.count_successors(encoded, lambda codes: codes.astype(np.int64)).collect()
    assert len(found) == len(expected) and {r.cell: r.n for r in found} == expected


def test_training_on_a_stored_table_takes_in_every_successor(spark):
    rng = np.random.default_rng(5)
    cells, counts = np.sort(rng.choice(9 * 3 * 9, 150, replace=False)), rng.integers(1, 99, 150)
    table = spark.createDataFrame(list(zip(cells.tolist(), counts.tolist())), "cell long, n long")
    here, stored = lm_scoring.train(cells, counts, 9, 3, steps=5), lm_scoring.train_stored(table, 9, 3, steps=5)
    assert np.allclose(here.total, stored.total, atol=1e-3) and np.allclose(here.target, stored.target, atol=1e-3)


def test_more_text_gives_the_model_more_outcomes(spark):
    assert lm_scoring.own_outcomes(30_000, 16 * 10**6) > 1.9 * lm_scoring.own_outcomes(30_000, 10**6)
    docs = spark.createDataFrame([("b a b", False), ("b c " + "x" * 200, False), ("d d d d", True), (None, False)],
                                 "text string, held_out boolean")
    assert lm_scoring.dictionary(docs) == ([b"b", b"a", b"c"], 6)


def test_sketch_differences_equal_set_differences():
    rng = random.Random(7)
    pairs = []
    for size in (0, 1, 3, 40, 3000):
        a = {rng.getrandbits(64) for _ in range(size)}
        b = {x for x in a if rng.random() < 0.6} | {rng.getrandbits(64) for _ in range(size // 3)}
        pairs += [(a, b), (a, a), (a, set())]
    left, right = ([np.array(sorted(p[i]), np.uint64) for p in pairs] for i in (0, 1))
    assert text_sketch.differences(left, right).tolist() == [len(a ^ b) for a, b in pairs]


def test_edits_change_only_pieces_near_them():
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(200)),  # made-up words on one line
             "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(400)), "word " * 300]
    for text in texts:
        assert b"".join(text_sketch.pieces(text)) == text.encode()
        third = len(text) // 3
        versions = [text[:-third] + "Z9" * (third // 2), "New start, " + text, text[:third] + "!" + text[third:]]
        near = text_sketch.likeness([text_sketch.digests(text)] * 3, [text_sketch.digests(v) for v in versions])
        assert near[0] > 0.4 and (near[1:] > 0.7).all()


def test_edits_follow_the_next_document(spark):
    texts = {i: f"Line {i} is here. " * (i % 40) + "é" * (i % 3) for i in range(300)} | {7: None, 9: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ranges = text_sketch.with_next(docs, bucket_bytes=20_000)
    assert ranges.select("bucket").distinct().count() > 3
    rows = {r.doc_id: r for r in text_sketch.compare_edits(docs).collect()}
    assert len(rows) == 300
    for i in texts:
        own, after = texts[i] or "", texts[(i - 1) % 300] or ""
        third = len(own) // 3
        assert rows[i].edited_sha256 == hashlib.sha256((own[:len(own) - third] + after[:third]).encode()).hexdigest()
    assert text_sketch.compare_edits(docs.limit(0)).collect() == []


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-40, 40, 6).tolist() for i in range(900)}
    vectors |= {i: vectors[1] for i in range(900, 920)}
    odd = [(None, [1.0] * 6), (950, None), (951, [1.0, None]), (952, [float("nan")] * 6)]
    rows = [*((i, [x / 1024 for x in v]) for i, v in vectors.items()), *((i, v) for i, v in odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    found = vector_search.search(table, table.where("vec_id % 90 = 0"), k=5, part=200, group=4).collect()
    for q in range(0, 920, 90):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q) == [
            (n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_vectors_that_share_an_id_are_all_candidates(spark):
    table = spark.createDataFrame([(1, [3, 0]), (1, [5, 0]), (1, [5, 0]), (2, [1, 1])], "vec_id long, vector array<long>")
    found = vector_search.search(table, table, k=3, part=2, group=2).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == sorted(
        [(1, 1, 1, 15), (1, 2, 1, 15), (1, 3, 2, 3)] + [(1, 1, 1, 25), (1, 2, 1, 15), (1, 3, 2, 5)] * 2
        + [(2, 1, 1, 5), (2, 2, 1, 5), (2, 3, 1, 3)])
