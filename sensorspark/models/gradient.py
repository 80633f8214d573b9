"""Gradient-boosted trees for every fold at once, from shared histogram passes.

Rows are binned once and stored in blocks.  Each level of each boosting stage
is one pass over the blocks: a task works out its rows' gradients from their
stored margins and the few trees that came since, and sums them per (fold, class, node, feature, bin) with one matrix
product.  Every few stages the blocks are written anew with the margins so far,
so a pass takes no longer at the last stage than at the first.  The sums have a fixed size, whatever the number of rows.  Only left
children are summed; a right child is its parent less its sibling.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorspark.models.boosting import bin_matrix, binned_blocks, thresholds
from sensorspark.models.common import TEST_FOLD, softmax_rows
from sensorspark.session import staged

BINS = 16
#: Added to every leaf's curvature, which keeps leaves with few rows small.
SHRINKAGE = 1.0
#: A cut that no bin exceeds: all rows of the node go left.
NO_SPLIT = 255
#: Stages after which the rows' margins are stored.
KEPT_STAGES = 5


def descend(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Node that each row reaches in each tree, counted within its level.

    Trees are complete and stored by level: the children of node ``i`` are
    ``2 i + 1`` and ``2 i + 2``.
    """
    rows, trees = np.arange(len(bins))[:, None], np.arange(len(feature))[None, :]
    node = np.zeros((len(bins), len(feature)), np.int64)
    for _ in range(levels):
        node = 2 * node + 1 + (bins[rows, feature[trees, node]] > cut[trees, node])
    return node - (2 ** levels - 1)


class Ensemble:
    """The trees of one fold: one complete tree per stage and class."""

    def __init__(self, n_classes: int, depth: int):
        self.depth, self.n_classes = depth, n_classes
        self.feature = np.zeros((0, 2 ** depth - 1), np.int64)
        self.cut = np.zeros((0, 2 ** depth - 1), np.int64)
        self.leaf = np.zeros((0, 2 ** depth))

    def add(self, feature: np.ndarray, cut: np.ndarray, leaf: np.ndarray) -> None:
        self.feature = np.concatenate([self.feature, feature])
        self.cut = np.concatenate([self.cut, cut])
        self.leaf = np.concatenate([self.leaf, leaf])

    def margins(self, bins: np.ndarray, begin: int = 0) -> np.ndarray:
        """Summed leaves of the trees from the ``begin``-th on, by row and class."""
        leaf = self.leaf[begin:]
        node = descend(bins, self.feature[begin:], self.cut[begin:], self.depth)
        return leaf[np.arange(len(leaf))[None, :], node].reshape(len(bins), -1, self.n_classes).sum(axis=1)

    def proba(self, bins: np.ndarray) -> np.ndarray:
        return softmax_rows(self.margins(bins))


def best_splits(sums: np.ndarray):
    """Best split of each node from its gradient and curvature sums.

    ``sums`` has the axes (..., [gradient, curvature], feature, bin).  Returns
    the feature, the last bin of the left side, and both children's sums.
    """
    left = np.cumsum(sums, axis=-1)
    right = left[..., -1:] - left

    def strength(side):
        return side[..., 0, :, :] ** 2 / (np.maximum(side[..., 1, :, :], 0) + SHRINKAGE)

    gain = strength(left) + strength(right) - strength(left[..., -1:])
    flat = gain.reshape(*gain.shape[:-2], -1)
    best = flat.argmax(axis=-1)
    feature, cut = np.divmod(best, sums.shape[-1])
    none = np.take_along_axis(flat, best[..., None], -1)[..., 0] <= 1e-9
    feature, cut = np.where(none, 0, feature), np.where(none, sums.shape[-1] - 1, cut)
    at = (feature * sums.shape[-1] + cut)[..., None, None]
    children = [np.take_along_axis(side.reshape(*side.shape[:-2], -1), at, -1)[..., 0] for side in (left, right)]
    return feature, np.where(none, NO_SPLIT, cut), children


def _margins(row, models: dict[int, Ensemble], bins: np.ndarray, begin: int) -> np.ndarray:
    """Margins of a block's rows under each model: those stored plus those of the trees from ``begin`` on."""
    since = np.stack([model.margins(bins, begin) for model in models.values()])
    return since if row["margins"] is None else since + np.frombuffer(row["margins"]).reshape(since.shape)


def _with_margins(blocks: DataFrame, models: dict[int, Ensemble], begin: int) -> DataFrame:
    """The blocks, written with their rows' margins under the trees so far."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bins = np.frombuffer(row["bins"], np.uint8).reshape(len(row["label"]) // 4, -1)
                row["margins"] = _margins(row, models, bins, begin).tobytes()
                yield pa.RecordBatch.from_pydict({c: [v] for c, v in row.items()})

    return staged(blocks.mapInArrow(run, blocks.schema), "margins")


def train_folds(frame: DataFrame, folds: list[int], n_classes: int, stages: int, depth: int, rate: float):
    """One ensemble per held-out fold and one for all rows (``TEST_FOLD``).

    ``frame`` has ``features``, ``label`` (0-based class) and ``fold``, and at
    least one row.  Returns ``({fold: Ensemble}, cuts)``.
    """
    d = len(frame.select("features").first()["features"])
    cuts = thresholds(frame, d, BINS)
    blocks = binned_blocks(frame, cuts).withColumn("margins", F.lit(None).cast("binary"))
    models = {f: Ensemble(n_classes, depth) for f in [*folds, TEST_FOLD]}
    shape = (len(models), n_classes)

    begin = 0
    for stage in range(stages):
        if stage and stage % KEPT_STAGES == 0:
            blocks, begin = _with_margins(blocks, models, begin), stage * n_classes
        feature = np.zeros((*shape, 2 ** depth - 1), np.int64)
        cut = np.full_like(feature, NO_SPLIT)
        parents = None
        for level in range(depth):
            lefts = range(0, 2 ** level, 2)

            def gradient_sums(rows, level=level, lefts=lefts, feature=feature, cut=cut, begin=begin):
                total = 0.0
                for row in rows:
                    label, fold = np.frombuffer(row["label"], np.int32), np.frombuffer(row["fold"], np.int32)
                    bins = np.frombuffer(row["bins"], np.uint8).reshape(len(label), d)
                    columns = []
                    for i, (held, margins) in enumerate(zip(models, _margins(row, models, bins, begin))):
                        p = softmax_rows(margins)
                        used = (fold != held)[:, None]
                        gradient = (np.eye(n_classes)[label] - p) * used
                        curvature = p * (1 - p) * used
                        node = descend(bins, feature[i], cut[i], level)
                        # Axes: class, node, [gradient, curvature], row.
                        columns.append(np.stack([[gradient * (node == n), curvature * (node == n)]
                                                 for n in lefts]).transpose(3, 0, 1, 2))
                    weights = np.stack(columns).reshape(-1, len(label)).astype(np.float32)
                    in_bin = (bins[:, :, None] == np.arange(BINS, dtype=np.uint8)).reshape(len(label), -1)
                    total = total + (weights @ in_bin.astype(np.float32)).astype(float)
                if isinstance(total, np.ndarray):
                    yield total

            sums = (blocks.rdd.mapPartitions(gradient_sums).treeReduce(np.add)
                    .reshape(*shape, len(lefts), 2, d, BINS))
            if parents is not None:
                sums = np.stack([sums, parents - sums], axis=3).reshape(*shape, 2 ** level, 2, d, BINS)
            parents = sums
            here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
            feature[..., here], cut[..., here], children = best_splits(sums)
        ends = np.stack(children, axis=3).reshape(*shape, 2 ** depth, 2)
        leaf = rate * ends[..., 0] / (np.maximum(ends[..., 1], 0) + SHRINKAGE)
        for i, model in enumerate(models.values()):
            model.add(feature[i], cut[i], leaf[i])
    return models, cuts


def scorer(model: Ensemble, cuts):
    """Class probabilities of a block of rows."""
    return lambda x: model.proba(bin_matrix(x, cuts))
