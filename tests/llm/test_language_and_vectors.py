"""Language model, whitening and spelling variants against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from polestat.llm import language_model, spelling
from polestat.llm.whitening import whiten


def base_score(text, counts):
    total, types = sum(counts.values()), len(counts)
    words = [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]
    return len(words), sum(counts[w] > 0 for w in words), sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words)


@pytest.mark.parametrize("frequent", [3, 65_535])
def test_base_scores_equal_counting(spark, odd_docs, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    learned = odd_docs.where("doc_id % 3 <> 1")
    counts = Counter(w for r in learned.collect() for w in [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")), ""])
    model = language_model.fit_language_model(learned)
    assert (model.tokens, model.types) == (sum(counts.values()), len(counts))
    found = sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in language_model.score_texts(odd_docs, model).collect())
    wanted = []
    for row in odd_docs.collect():
        n, known, score = base_score(row["text"], counts)
        wanted.append((row["doc_id"] or -1, n, known, round(score, 6)))
    assert found == sorted(wanted)


def test_probabilities_of_all_next_words_add_up_to_one():
    counts = np.array([5, 1000, 400, 90, 90, *range(1, 60)])
    weights = language_model.Weights.zero(language_model.Classes.of(counts))
    sequence = np.array([65, 65, *np.random.default_rng(1).integers(0, 64, 500)])
    for _ in range(3):
        weights.learn(weights.choices(sequence, np.arange(2, 502)))
    total = 0.0
    for word in range(len(counts)):
        choices = weights.choices(np.array([3, 1, word]), np.array([2]))
        total += weights.chances(choices)[np.arange(len(choices.nodes)), choices.members].prod()
    assert total == pytest.approx(1, abs=1e-4)


def test_logarithms_of_chosen_members():
    weights = language_model.Weights.zero(language_model.Classes.of(np.arange(1, 200)))
    sequence = np.random.default_rng(2).integers(0, 199, 500)
    choices = weights.choices(sequence, np.arange(2, 500))
    weights.learn(choices)
    chosen = weights.chances(choices)[np.arange(len(choices.nodes)), choices.members]
    assert weights.log_chances(choices) == pytest.approx(np.log(chosen), abs=1e-5)


def test_word_order_is_learned(spark):
    # Made-up sentences: every word decides the next one.
    rng = np.random.default_rng(3)
    follow = {i: (7 * i + 3) % 40 for i in range(40)}

    def sentence():
        words = [int(rng.integers(40))]
        while len(words) < 30:
            words.append(follow[words[-1]] if rng.random() < 0.9 else int(rng.integers(40)))
        return " ".join(f"w{w}" for w in words)

    docs = spark.createDataFrame([(i, sentence()) for i in range(600)], "doc_id long, text string")
    model = language_model.fit_language_model(docs.where("doc_id >= 100"))
    found = language_model.score_texts(docs.where("doc_id < 100"), model).collect()
    assert sum(r["score"] for r in found) > 0.6 * sum(r["base_score"] for r in found)


def test_nothing_learned_and_nothing_scored(spark, odd_docs):
    nothing = language_model.fit_language_model(odd_docs.limit(0))
    assert {(r["n_known"], r["base_score"], r["score"]) for r in language_model.score_texts(odd_docs, nothing).collect()} == {(0, 0.0, 0.0)}
    assert language_model.score_texts(odd_docs.limit(0), nothing).count() == 0


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(2)
    whole = np.floor(1000 * rng.normal(size=(300, 5)) @ np.diag([5, 1, 0.1, 2, 0])).astype(int) + 100_000
    odd = [(1000, None), (1001, [1, None, 1, 1, 1]), (1002, []), (1003, [1, 2])]
    vectors = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(whole)), *odd], "n long, vector array<long>").withColumnRenamed("n", "id")
    rows = whiten(vectors, components=8).collect()
    centred = whole - whole.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    wanted = (centred @ axes / np.sqrt(np.maximum(variances, 1e-9)))[:, ::-1][:, :4]  # the last column never differs
    found = np.zeros((300, 4))
    for r in rows:
        found[r["id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 300 and r["deviation"] == int(((300 * whole[r["id"]] - whole.sum(axis=0)) ** 2).sum()) and r["identity_error"] < 1e-9
    assert len(rows) == 1200 and np.allclose(np.abs(found), np.abs(wanted), atol=1e-8)
    assert {r["component"]: round(r["explained"], 9) for r in rows} == {i + 1: round(v, 9) for i, v in enumerate(variances[::-1][:4] / variances.sum())}


def test_whitening_of_equal_and_of_no_vectors(spark):
    vectors = spark.createDataFrame([(i, [1, 2]) for i in range(3)], "id long, vector array<long>")
    assert whiten(vectors).count() == whiten(vectors.limit(1)).count() == whiten(vectors.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("list_words", [2, 100_000])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, list_words):
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)
    rng = np.random.default_rng(7)
    words = {"".join(rng.choice(list("abß"), rng.integers(5, 9))) for _ in range(250)}
    counts = {w: int(5 ** rng.uniform(0, 4.5)) for w in sorted(words)}
    rows = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)], "word string")
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_variants(rows).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if one_edit(v, w)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 5 * kept[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert found == {w: (n, len(near[w]), form[w], kept.get(form[w]), root(w)) for w, n in kept.items()}
    assert spelling.spelling_variants(rows.limit(0)).count() == 0
