"""Linear models of all folds: their optimum, and the work per row."""

from __future__ import annotations

import numpy as np

from sensorspark.models import linear


def _frame(spark, n=300, d=4):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, d))
    label = 1 + (x @ rng.normal(size=(d, 3)) + rng.normal(size=(n, 3))).argmax(1)
    fold = np.arange(n) % 3
    rows = [(r.tolist(), int(c), int(f)) for r, c, f in zip(x, label, fold)]
    return spark.createDataFrame(rows, "features array<double>, label int, fold int").repartition(3), x, label, fold


def test_logistic_models_reach_the_optimum_of_their_rows(spark):
    frame, x, label, fold = _frame(spark)
    models = linear.train_logistic(frame, [0, 1, 2], [1, 2, 3])
    assert set(models) == {0, 1, 2, -1}
    for held, (w, b) in models.items():
        seen = fold != held
        p = linear.probabilities({held: (w, b)})[held](x[seen])
        error = p - (label[seen][:, None] == [1, 2, 3])
        assert np.abs(x[seen].T @ error + w).max() < 0.05 and np.abs(error.sum(0)).max() < 0.05


def test_rows_are_mapped_to_inputs_once(spark):
    frame, x, label, fold = _frame(spark)
    mapped = spark.sparkContext.accumulator(0)

    def squares(rows):
        mapped.add(len(rows) if len(rows) > 1 else 0)
        return np.hstack([rows, rows ** 2])

    models = linear.train_folds(frame, [0, 1, 2], [1, 2, 3], squares, steps=60, lr=0.1)
    assert mapped.value <= len(x)
    inputs = np.hstack([x, x ** 2])
    right = {f: ((inputs @ w + b).argmax(1) + 1 == label)[fold == f if f >= 0 else fold >= 0].mean()
             for f, (w, b) in models.items()}
    assert min(right.values()) > 0.6
