import math
from collections import Counter

import numpy as np
import pytest

from salesops.llm import language_model as lm
from tests.llm.conftest import documents


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_counts_and_base_scores(spark, odd_rows, odd_documents, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 20)
    lessons = [documents(spark, odd_rows[:6]), documents(spark, odd_rows[6:10])]
    counts = Counter(t for _, text, _ in odd_rows[:10] for t in tokens(text))
    total = sum(counts.values())
    got = lm.score(odd_documents, lessons).collect()
    want = sorted((len(w), sum(counts[t] > 0 for t in w), sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in w))
                  for w in (tokens(text) for _, text, _ in odd_rows))
    assert len(got) == len(odd_rows) and all(r.train_tokens == total and r.score <= 0 for r in got)
    for r, (n, known, base) in zip(sorted(got, key=lambda r: (r.n_tokens, r.n_known, r.base_score)), want, strict=True):
        assert (r.n_tokens, r.n_known) == (n, known) and r.base_score == pytest.approx(base)


def test_context_helps_on_held_out_texts(spark):
    """Two made-up languages that never mix: a word's neighbours tell which one follows."""
    rng = np.random.default_rng(5)
    words = [[f"{a}{b}{end}" for a in "bdfgklm" for b in "aeiou"] for end in ("sch", "ing")]
    rows = [(k, " ".join(rng.choice(words[k % 2], 80)), "s") for k in range(600)]
    got = lm.score(documents(spark, rows[500:]), [documents(spark, rows[:250]), documents(spark, rows[250:500])]).collect()
    gain = np.mean([(r.score - r.base_score) / r.n_tokens for r in got]) / math.log10(2)
    assert gain > 0.7


def test_features_grow_with_the_training_text():
    sizes = [lm.feature_buckets(10 ** k) for k in range(13)]
    assert sizes == sorted(sizes) and sizes[0] == lm.SLICE and all(n % lm.SLICE == 0 for n in sizes)
    assert lm.feature_buckets(4 << 30) == 2 * lm.feature_buckets(1 << 30)


def test_weights_are_averaged_by_how_often_a_task_met_each_feature():
    rng = np.random.default_rng(3)
    seen = rng.integers(0, 4, (5, lm.SLICE))
    weights = rng.normal(size=(5, lm.SLICE, lm.CLASSES + 1)).astype(np.float16)
    (got,) = lm._averaged(iter([lm._slice(2, s, w) for s, w in zip(seen, weights, strict=True)]))
    total, mean = lm._unpacked(got["seen"][0].as_py(), got["weights"][0].as_py())
    met = seen.sum(axis=0) > 0
    assert got["slice"].to_pylist() == [2] and (total == seen.sum(axis=0)).all()
    want = np.stack([np.average(weights[:, k].astype(float), axis=0, weights=seen[:, k]) for k in np.flatnonzero(met)])
    assert np.allclose(mean[met], want, atol=2e-3)


def test_nothing_to_learn_or_score(spark, no_documents):
    assert lm.score(no_documents, [no_documents]).count() == 0
    row = lm.score(documents(spark, [(1, "never seen", "s")]), [no_documents]).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.base_score == 0
