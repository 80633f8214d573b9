"""Activities as a hidden sequence: how each looks, and which follow one another."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

#: Share of the pooled covariance that is replaced by a sphere of the same size.
SHRINK = 0.6
#: Neighbouring windows overlap and resemble each other, so each counts as a tenth of independent evidence.
EVIDENCE = 0.1
#: Added to every count of moves, so that no move is impossible.
UNSEEN = 0.1
#: Stands for a class that was never seen.
NEVER = -1e6


@dataclass(frozen=True)
class SequenceModel:
    """Linear evidence for each class, and log shares of first classes and of moves."""

    weights: np.ndarray
    offset: np.ndarray
    first: np.ndarray
    moves: np.ndarray

    def evidence(self, x: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Log evidence per row and class; ``known`` is the share of features a row really has."""
        return EVIDENCE * known[:, None] * (x @ self.weights.T) + EVIDENCE * known[:, None] * self.offset \
            + np.where(np.isinf(self.first), NEVER, 0.0)


def fit(stats: dict[int, tuple], moves: np.ndarray, classes: Sequence[int]) -> SequenceModel:
    """Model from class moments ``{class: (n, sum, Gram matrix)}`` and counts of moves."""
    size = len(classes)
    chances = np.log((moves + UNSEEN) / (moves + UNSEEN).sum(1, keepdims=True))
    if not stats:
        return SequenceModel(np.zeros((size, 1)), np.zeros(size), np.zeros(size), chances)
    n = np.array([stats[c][0] if c in stats else 0 for c in classes])
    d = len(next(iter(stats.values()))[1])
    means = np.stack([stats[c][1] / stats[c][0] if c in stats else np.zeros(d) for c in classes])
    scatter = sum(stats[c][2] for c in stats) - (means.T * n) @ means
    spread = scatter / n.sum()
    sphere = max(np.trace(spread) / d, 1e-6)
    weights = np.linalg.solve((1 - SHRINK) * spread + SHRINK * sphere * np.eye(d), means.T).T
    with np.errstate(divide="ignore"):
        first = np.log(n / n.sum())
    return SequenceModel(weights, -0.5 * (weights * means).sum(1), first, chances)


def links(rows: pd.DataFrame, models: dict[int, SequenceModel]) -> np.ndarray:
    """Value of each move into each row: ``fold``, ``starts`` (first of its sequence) and ``evidence``."""
    seen = np.stack(rows["evidence"].to_numpy())[:, None, :]
    moves = np.stack([models[f].moves for f in rows["fold"]])
    first = np.stack([np.maximum(models[f].first, NEVER) for f in rows["fold"]])[:, None, :]
    return seen + np.where(rows["starts"].to_numpy()[:, None, None], first, moves)
