"""The nested stack on invented classes."""

from __future__ import annotations

import numpy as np

from sensorspark.models.common import TEST_FOLD
from sensorspark.models.stacking import Member, fit_stack

MEMBERS = [Member("first", "linear_discriminant", 0, 3), Member("second", "gaussian_nb", 3, 6)]


def frame(spark, x, y, folds):
    return spark.createDataFrame([(int(f), int(c), row.tolist()) for f, c, row in zip(folds, y, x)],
                                 "fold int, label int, features array<double>")


def test_a_label_never_reaches_its_own_prediction(spark):
    rng = np.random.default_rng(8)
    y = rng.integers(1, 4, 240)
    x = rng.normal(size=(240, 6)) + np.eye(4)[y][:, 1:].repeat(2, 1) * 2
    folds = np.arange(240) % 4
    stack = fit_stack(frame(spark, x, y, folds), MEMBERS, [1, 2, 3])
    assert set(stack.meta) == {TEST_FOLD, 0, 1, 2, 3} and set(stack.weights()) == {"first", "second", "stack"}
    shares = np.concatenate([stack.model(f)(x[folds == f]) for f in range(4)])
    truth = np.concatenate([y[folds == f] for f in range(4)])
    right = [(shares[:, i:i + 3].argmax(1) + 1 == truth).mean() for i in (0, 3, 6)]
    assert right[0] > 0.85 and right[0] >= max(right[1:]) - 0.01
    np.testing.assert_allclose(shares[:, :3].sum(1), 1)

    changed = y.copy()
    changed[folds == 2] = changed[folds == 2] % 3 + 1
    other = fit_stack(frame(spark, x, changed, folds), MEMBERS, [1, 2, 3])
    np.testing.assert_allclose(other.model(2)(x[folds == 2]), stack.model(2)(x[folds == 2]), atol=1e-9)
    assert not np.allclose(other.model(1)(x[folds == 1]), stack.model(1)(x[folds == 1]))


def test_two_folds_cannot_be_nested(spark):
    assert fit_stack(frame(spark, np.zeros((4, 6)), [1, 2, 1, 2], [0, 0, 1, 1]), MEMBERS, [1, 2]) is None
