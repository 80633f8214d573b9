"""Gradient-boosted trees: split search against brute force, and no leak of a
row's own label into its out-of-fold scores."""

from __future__ import annotations

import numpy as np

from sensorspark.models import gradient as G
from sensorspark.models.common import TEST_FOLD


def test_best_split_equals_trying_every_cut():
    rng = np.random.default_rng(3)
    sums = rng.normal(size=(2, 5, 8))
    sums[1] = np.abs(sums[1])
    # Every feature sees the same rows.
    sums[:, :, -1] += sums.sum(axis=2)[:, :1] - sums.sum(axis=2)
    sums[1] += 5 - sums[1].min()
    sums[1, :, -1] += sums[1].sum(axis=1).max() - sums[1].sum(axis=1)

    def gain(f, b):
        parts = sums[:, f, :b + 1].sum(axis=1), sums[:, f, b + 1:].sum(axis=1)
        return sum(g * g / (h + G.SHRINKAGE) for g, h in parts)

    want = max(((f, b) for f in range(5) for b in range(8)), key=lambda at: gain(*at))
    feature, cut, (left, right) = G.best_splits(sums)
    assert (int(feature), int(cut)) == want
    assert np.allclose(left, sums[:, want[0], :want[1] + 1].sum(axis=1))
    assert np.allclose(left + right, sums[:, 0].sum(axis=1))


def test_learns_classes_and_keeps_held_out_labels_apart(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-1, 1, (120, 4))
    y = (x[:, 1] > 0).astype(int) + (x[:, 2] > 0.3)

    def fit(labels):
        frame = spark.createDataFrame([(row.tolist(), int(c), i % 3) for i, (row, c) in enumerate(zip(x, labels))],
                                      "features array<double>, label int, fold int")
        models, cuts = G.train_folds(frame, [0, 1, 2], 3, stages=6, depth=3, rate=0.3)
        return {fold: G.scorer(m, cuts)(x) for fold, m in models.items()}

    scores = fit(y)
    assert np.allclose(scores[TEST_FOLD].sum(axis=1), 1)
    assert (scores[TEST_FOLD].argmax(axis=1) == y).mean() > 0.9
    changed = y.copy()
    changed[0] = (y[0] + 1) % 3
    again = fit(changed)
    assert np.allclose(scores[0], again[0])
    assert not np.allclose(scores[1], again[1])


def test_a_pass_descends_only_the_trees_since_margins_were_stored(spark, monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.uniform(-1, 1, (90, 3))
    frame = spark.createDataFrame([(row.tolist(), int(row[0] > 0), i % 3) for i, row in enumerate(x)],
                                  "features array<double>, label int, fold int")
    found = {}
    for kept in (2, 100):
        monkeypatch.setattr(G, "KEPT_STAGES", kept)
        begins, stored = [], G._with_margins
        monkeypatch.setattr(G, "_with_margins", lambda b, m, begin: begins.append(begin) or stored(b, m, begin))
        models, cuts = G.train_folds(frame, [0, 1, 2], 2, stages=5, depth=2, rate=0.3)
        monkeypatch.setattr(G, "_with_margins", stored)
        assert begins == ([0, 4] if kept == 2 else [])
        found[kept] = G.scorer(models[TEST_FOLD], cuts)(x)
    assert np.allclose(found[2], found[100])
