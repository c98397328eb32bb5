"""Language identification, collocations and whitening on small tables built here."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.llm import collocations, language, whitening

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éèàçmnop"}


def _text(lang: str, seed: int, n: int = 30) -> str:
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list(ALPHABETS[lang]), rng.integers(1, 4))) for _ in range(n)]
    return "".join(w + rng.choice([" ", "  ", "\t", ". ", ", ", "\n"], p=[.7, .05, .05, .1, .05, .05]) for w in words)


# ---------------------------------------------------------------------------- languages

@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, _text(lang, i), lang, "x") for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(500, _text("aa", 500), None, "x"), (501, None, "aa", "x"), (502, "", "bb", "x"), (503, " 12 ½ ²!\n", "aa", "x"),
             (None, _text("bb", 504), "bb", None), (505, _text("cc", 505).upper(), None, "x")] + [(7, "b", "aa", "x")] * 3
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")


def test_languages_are_learnt_and_texts_without_letters_are_undetermined(spark, labelled):
    model = language.train_languages(labelled.where("doc_id is null or doc_id < 90 or doc_id > 500"))
    assert model.languages == ["aa", "bb", "cc"]
    got = language.identify_languages(labelled, model)
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score"] and got.count() == labelled.count()
    rows = {r.doc_id: r for r in got.collect()}
    right = [rows[i].lang_pred == lang for i, lang in enumerate(["aa", "bb", "cc"] * 60) if i >= 90]
    assert np.mean(right) > 0.95
    assert rows[500].lang_pred == "aa" and rows[None].lang_pred == "bb" and rows[505].lang_pred == "cc"
    assert {(rows[i].lang_pred, rows[i].score) for i in (501, 502, 503)} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_most_weights_are_zero_and_probabilities_are_calibrated(spark):
    # A third of the labels is wrong on purpose, so no score can be sure.
    rows = [(i, _text("aa" if i % 2 else "bb", i), ("aa", "bb")[(i % 2 + (i % 3 == 0)) % 2]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(docs.where("doc_id < 600"))
    assert (model.weights != 0).mean() < 0.2
    got = language.identify_languages(docs.where("doc_id >= 600"), model)
    share, score = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")).first()
    assert abs(share - score) < 0.12


def test_long_texts_are_read_to_their_end_and_no_labels_mean_no_language(spark, labelled, monkeypatch):
    whole = language.ngram_counts("ab cd " * 3000)
    monkeypatch.setattr(language, "SLICE", 6 * 500)
    pieces = language.ngram_counts("ab cd " * 3000)
    assert whole[0].tolist() == pieces[0].tolist()
    assert np.abs(whole[1] - pieces[1]).max() <= 6  # each cut counts as a space
    empty = labelled.limit(0)
    assert language.identify_languages(empty, language.train_languages(empty)).count() == 0
    nothing = language.identify_languages(labelled, language.train_languages(labelled.where("lang is null")))
    assert {(r.lang_pred, r.score) for r in nothing.collect()} == {("und", 0.0)}


# ---------------------------------------------------------------------------- collocations

def _expected(rows, longest, least, covered, best):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, f in counts.items():
        phrases = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        inside = Counter()
        for g, a in phrases.items():
            for k in range(2, len(g)):
                for i in range(len(g) - k + 1):
                    inside[g[i:i + k]] = max(inside[g[i:i + k]], a)
        scored = []
        for g, a in phrases.items():
            if not inside[g] or 100 * inside[g] < covered * a:
                score, k = min((10**6 * a * a // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
                scored.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        n = sum(a for g, a in f.items() if len(g) == 1)
        out += [(lang, i + 1, p.decode(), -a, le, r, n, -s) for i, (s, a, p, le, r) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.fixture(scope="module")
def prose():
    rows = [(lang, _text(lang, i, 200)) for i, lang in enumerate(["aa", "bb", "cc"] * 8)]
    rows += [(None, "New York City. new york city, NEW YORK\tnew  york"), ("und", "new york; a a a a a"), ("aa", None),
             ("bb", ""), ("cc", " \t\n.,!"), ("aa", "É é\x0bÉ é \x01 \x01")] + [("bb", "same words again and again")] * 30
    return rows


@pytest.mark.parametrize("longest,least,covered,best", [(3, 10, 50, 2000), (3, 3, 50, 20), (4, 2, 80, 2000), (2, 2, 50, 5)])
def test_collocations_equal_brute_force(spark, prose, monkeypatch, longest, least, covered, best):
    docs = spark.createDataFrame([(*r, 1, "x") for r in prose], "lang string, text string, n int, phrase string")
    got = collocations.mine_collocations(docs, longest, least, covered, best)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == _expected(prose, longest, least, covered, best)


def test_blocks_hold_each_run_of_words_once(monkeypatch):
    texts = [_text("aa", i, 300) for i in range(5)] + ["ab" * 500]
    whole = collocations._count(next(collocations._blocks(texts, 3)), 3)
    monkeypatch.setattr(collocations, "BLOCK", 50)
    monkeypatch.setattr(collocations, "SLICE", 40)
    parts = Counter()
    for words in collocations._blocks(texts, 3):
        parts.update(dict(zip(*collocations._count(words, 3))))
    assert parts == Counter(dict(zip(*whole)))


def test_scores_of_large_counts_are_exact(spark, monkeypatch):
    # Counts as a corpus of a hundred terabytes would give them.
    counts = {"a": 3 * 10**12 + 1, "b": 2 * 10**12 + 7, "a b": 10**12 + 3}
    monkeypatch.setattr(collocations, "_phrases", lambda texts, width, frequent=None: texts.sparkSession.createDataFrame(
        [("x", p, n) for p, n in counts.items() if len(p.split()) == width], "lang string, phrase string, n long"))
    row = collocations.mine_collocations(spark.createDataFrame([("x", "a b")], "lang string, text string")).first()
    assert row.score == 10**6 * counts["a b"]**2 // (counts["a"] * counts["b"]) and (row.l, row.r) == (counts["a"], counts["b"])


def test_an_empty_table_has_no_collocations(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


# ---------------------------------------------------------------------------- whitening

def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(400, 9)) @ rng.normal(size=(9, 9)) + 3
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(0, data[0].tolist(), "y")] * 5
    odd = [(900, None, "x"), (901, [1.0] * 8 + [None], "x"), (902, [float("nan")] + [1.0] * 8, "x"),
           (903, [float("-inf")] + [1.0] * 8, "x"), (904, [], "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x string")
    x = np.floor(256 * data).astype(np.int64)
    covariance = np.cov(np.unique(x, axis=0).T, bias=True)
    values, axes = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    model = whitening.fit_whitening(vectors, 4)
    assert model.n == 400 and model.sums == x.sum(axis=0).tolist() and model.identity_error < 1e-9
    assert model.explained == pytest.approx((values / values.sum())[:4])
    got = whitening.apply_whitening(vectors, model).collect()
    assert len(got) == 405 and {r.vec_id for r in got} == set(range(400)) and got[0].asDict().keys() == {
        "vec_id", "embedding", "x", "deviation", "whitened"}
    white = np.array([r.whitened for r in got])
    want = (x - x.mean(axis=0)) @ (axes[:, :4] / np.sqrt(values[:4]))
    want = want[[r.vec_id for r in got]]
    assert np.abs(white * np.sign((white * want).sum(axis=0)) - want).max() < 1e-9
    sums = x.sum(axis=0)
    assert all(int(r.deviation) == sum((400 * int(a) - int(s))**2 for a, s in zip(x[r.vec_id], sums)) for r in got)


def test_vectors_in_a_plane_have_two_components(spark):
    rng = np.random.default_rng(6)
    flat = rng.integers(-50, 50, (60, 2)) @ np.array([[1, 0, 2, 1, 0], [0, 3, 1, 1, 0]])
    vectors = spark.createDataFrame([(i, (v / 256).tolist()) for i, v in enumerate(flat)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(vectors, 4)
    assert len(model.explained) == 2 and sum(model.explained) == pytest.approx(1) and model.identity_error < 1e-9


def test_equal_or_missing_vectors_have_no_components(spark):
    same = spark.createDataFrame([(1, [0.5, -0.0]), (2, [0.5, 0.0]), (3, None)], "vec_id long, embedding array<double>")
    for vectors, n, rows in ((same, 1, 2), (same.where("vec_id = 3"), 0, 0), (same.limit(0), 0, 0)):
        model = whitening.fit_whitening(vectors)
        assert (model.n, model.explained) == (n, [])
        assert [(r.deviation, r.whitened) for r in whitening.apply_whitening(vectors, model).collect()] == [(0, [])] * rows


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_rotations_give_eigenvalues_of_any_size(size):
    half = np.random.default_rng(size).normal(size=(size, size))
    values, axes = whitening.rotated_columns(whitening.pivoted_cholesky(half @ half.T))
    assert np.allclose(values, np.linalg.eigvalsh(half @ half.T)[::-1], rtol=1e-8)
    assert np.allclose(axes.T @ axes, np.eye(size), atol=1e-10)
