"""The perceptron's gradient against finite differences, and a fit that learns."""

import numpy as np

from sensorspark.models import perceptron as P


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    sizes = [4, 6, 5, 3]
    flat = P.initial_weights(sizes, 1).astype(float)
    x, y = rng.normal(size=(7, 4)), rng.integers(0, 3, 7)
    found, unused = np.zeros_like(flat), np.zeros_like(flat)
    P.gradient(x, y, P.layers(flat, sizes), P.layers(found, sizes))

    def loss(weights):
        return P.gradient(x, y, P.layers(weights, sizes), P.layers(unused, sizes)) / len(y)

    steps = np.eye(len(flat)) * 1e-6
    expected = [(loss(flat + step) - loss(flat - step)) / 2e-6 for step in steps]
    np.testing.assert_allclose(found, expected, atol=1e-5)


def test_training_separates_a_ring_from_its_centre():
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, (400, 2)).astype(np.float32)
    y = ((x ** 2).sum(1) > 0.5).astype(int)
    sizes = [2, 32, 2]
    weights, _ = P.train_shard(x, y, P.initial_weights(sizes, 0), sizes, epochs=100, seed=0, rate=0.01)
    scores = P.scorer(weights, sizes)(x)
    np.testing.assert_allclose(scores.sum(1), 1)
    assert (scores.argmax(1) == y).mean() > 0.95
