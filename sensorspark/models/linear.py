"""Linear models trained for every fold at once by distributed gradients.

Out-of-fold scoring needs one model per held-out fold plus a model on all
rows.  Here all of them are trained together: every pass over the data
computes, in each task, the gradient of each model from the rows it may
see (rows of other folds; all rows for the full model), and a keyed
reduction sums them per model.  One pass per step serves ``k + 1`` models.
Rows are mapped to the models' inputs once and kept in blocks, so a pass is
two matrix products for each block.

The support vector machine is one-against-rest with hinge loss and
penalty ``0.5 ||W||^2 + C sum hinge``; the kernel variants map rows to
Nystroem features from a bounded, seeded set of landmark rows first.
Logistic regression has the same penalty and is fitted by L-BFGS.
"""

from __future__ import annotations

from collections.abc import Callable, Generator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from sensorspark.functions.keys import hash32
from sensorspark.models.common import TEST_FOLD, softmax_rows
from sensorspark.models.specialist import Adam
from sensorspark.session import staged

BLOCK_ROWS = 1024
#: Steps whose change of slope L-BFGS remembers.
MEMORY = 10


def hinge(z: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-against-rest hinge loss of each row and its subgradient; ``own`` marks the row's class."""
    side = 2.0 * own - 1.0
    short = 1.0 - side * z
    return np.maximum(0.0, short).sum(-1), np.where(short > 0.0, -side, 0.0)


def log_loss(z: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Negative log-likelihood of each row's class and its gradient."""
    top = z.max(-1, keepdims=True)
    total = np.exp(z - top).sum(-1, keepdims=True)
    return (top + np.log(total))[..., 0] - (z * own).sum(-1), np.exp(z - top) / total - own


@contextmanager
def fold_losses(frame: DataFrame, keys: list[int], classes: list[int], loss: Callable, featurize=None):
    """A function that sums ``loss`` for every model in one pass, and the number of inputs.

    ``frame`` has ``features, label, fold``.  The function takes the weights of
    each fold's model, the intercepts in the last row, and returns ``{fold:
    (rows, loss, gradient)}``; a fold that sees no row is left out.
    """
    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = part.column("features").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                x = np.column_stack([featurize(x) if featurize else x, np.ones(len(x))])
                label, fold = (part.column(c).to_numpy(zero_copy_only=False).astype(np.int32)
                               for c in ("label", "fold"))
                yield pa.RecordBatch.from_pydict({"x": [x.tobytes()], "label": [label.tobytes()],
                                                  "fold": [fold.tobytes()]})

    parts = 2 * frame.sparkSession.sparkContext.defaultParallelism
    blocks = staged(frame.select("features", "label", "fold").repartition(parts)
                    .mapInArrow(pack, "x binary, label binary, fold binary"), "model-inputs")
    rows = blocks.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)

    def sums(weights: dict[int, np.ndarray]) -> dict[int, tuple[int, float, np.ndarray]]:
        joined = np.concatenate([weights[f] for f in keys], axis=1)

        def part(blocks):
            n, value, slope = np.zeros(len(keys), int), np.zeros(len(keys)), np.zeros(joined.shape)
            for x, label, fold in blocks:
                label, fold = np.frombuffer(label, np.int32), np.frombuffer(fold, np.int32)
                x = np.frombuffer(x).reshape(len(label), -1)
                own = (label[:, None] == np.asarray(classes)).astype(float)[:, None, :]
                seen = fold[:, None] != np.asarray(keys)
                losses, change = loss((x @ joined).reshape(len(x), len(keys), -1), own)
                n += seen.sum(0)
                value += (losses * seen).sum(0)
                slope += x.T @ (change * seen[:, :, None]).reshape(len(x), -1)
            for i, g in enumerate(np.split(slope, len(keys), axis=1)):
                if n[i]:
                    yield keys[i], (int(n[i]), float(value[i]), g)

        return dict(rows.mapPartitions(part).reduceByKey(
            lambda a, b: (a[0] + b[0], a[1] + b[1], a[2] + b[2]), len(keys)).collect())

    try:
        yield sums, len(blocks.first()["x"]) // 8 // (len(blocks.first()["label"]) // 4)
    finally:
        rows.unpersist()


def train_folds(frame: DataFrame, folds: list[int], classes: list[int], featurize=None,
                c: float = 1.0, steps: int = 300, lr: float = 0.02, seed: int = 42):
    """Train one-against-rest hinge models for each held-out fold and for
    all rows.  ``frame`` has ``features, label, fold``; ``featurize`` maps a
    feature block to the model inputs (identity when None).  Returns
    ``{fold: (w, b)}`` with the full model under key -1."""
    keys = [*folds, TEST_FOLD]
    rng = np.random.default_rng(seed)
    with fold_losses(frame, keys, classes, hinge, featurize) as (sums, d):
        models = {f: np.vstack([rng.normal(0, 1e-3, size=(d - 1, len(classes))), np.zeros(len(classes))])
                  for f in keys}
        optimisers = {f: Adam(lr=lr) for f in keys}
        for _ in range(steps):
            for f, (n, _, slope) in sums(models).items():
                models[f], = optimisers[f].step([models[f]], [(_penalised(models[f]) + c * slope) / n])
    return {f: (w[:-1], w[-1]) for f, w in models.items()}


def _penalised(w: np.ndarray) -> np.ndarray:
    """The weights without their intercepts."""
    return np.vstack([w[:-1], np.zeros_like(w[-1:])])


def minimiser(x: np.ndarray, steps: int, tolerance: float) -> Generator:
    """L-BFGS as a generator: yields points, is sent ``(value, gradient)``, returns the lowest point."""
    value, slope = yield x
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, shares = -slope, []
        for moved, turned in reversed(past):
            shares.append((moved @ way) / (moved @ turned))
            way = way - shares[-1] * turned
        if past:
            moved, turned = past[-1]
            way = way * (moved @ turned) / (turned @ turned)
        for (moved, turned), share in zip(past, reversed(shares)):
            way = way + (share - (turned @ way) / (moved @ turned)) * moved
        size = 1.0 if past else 1.0 / max(1.0, float(np.linalg.norm(slope)))
        new, new_slope = yield x + size * way
        while not new <= value + 1e-4 * size * (slope @ way):
            size /= 2
            if size < 1e-12:
                return x
            new, new_slope = yield x + size * way
        if size * way @ (new_slope - slope) > 0:
            past = [*past, (size * way, new_slope - slope)][-MEMORY:]
        x, gain, value, slope = x + size * way, value - new, new, new_slope
        if gain <= tolerance * max(1.0, abs(value)):
            break
    return x


def train_logistic(frame: DataFrame, folds: list[int], classes: list[int], steps: int = 200,
                   tolerance: float = 1e-7):
    """Multinomial logistic regression for each held-out fold and for all rows.

    Minimises the summed log-loss plus ``||W||^2 / 2``; intercepts are not
    penalised.  Takes and returns what :func:`train_folds` does.
    """
    keys = [*folds, TEST_FOLD]
    with fold_losses(frame, keys, classes, log_loss) as (sums, d):
        shape = (d, len(classes))
        searches = {f: minimiser(np.zeros(d * len(classes)), steps, tolerance) for f in keys}
        points = {f: next(search) for f, search in searches.items()}
        while searches:
            found = sums({f: p.reshape(shape) for f, p in points.items()})
            for f in list(searches):
                _, value, slope = found.get(f, (0, 0.0, np.zeros(shape)))
                held = _penalised(points[f].reshape(shape))
                try:
                    points[f] = searches[f].send((value + (held ** 2).sum() / 2, (slope + held).ravel()))
                except StopIteration as end:
                    points[f] = end.value
                    del searches[f]
    return {f: (p.reshape(shape)[:-1], p.reshape(shape)[-1]) for f, p in points.items()}


def probabilities(models: dict):
    """Scoring functions returning class probabilities."""
    return {f: lambda x, w=w, b=b: softmax_rows(x @ w + b) for f, (w, b) in models.items()}


def margins(models: dict, featurize=None):
    """Scoring functions returning one-against-rest decision values."""
    def make(w, b):
        def score(x: np.ndarray) -> np.ndarray:
            z = featurize(x) if featurize else x
            return z @ w + b
        return score
    return {f: make(w, b) for f, (w, b) in models.items()}


# Kernels of the kernel machine, with gamma = 1 / n_features and coef0 = 0.
def rbf_kernel(gamma: float):
    def k(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        d2 = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2.0 * x @ y.T
        return np.exp(-gamma * np.maximum(d2, 0.0))
    return k


def poly_kernel(gamma: float, degree: int = 3):
    def k(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (gamma * (x @ y.T)) ** degree
    return k


def landmarks(df: DataFrame, n: int, seed: int = 42) -> np.ndarray:
    """A seeded sample of at most ``n`` rows' features (a bounded set,
    taken by the smallest hashes)."""
    rows = (df.select("window_id", "features").withColumn("_h", hash32(seed, "window_id"))
            .orderBy("_h", "window_id").limit(n).collect())
    return np.stack([np.asarray(r["features"], dtype=float) for r in rows])


def nystroem(kernel, marks: np.ndarray):
    """Feature map ``K(x, L) K(L, L)^(-1/2)`` (Williams and Seeger, 2001)."""
    kll = kernel(marks, marks)
    vals, vecs = np.linalg.eigh(kll)
    keep = vals > 1e-10 * max(vals.max(), 1e-300)
    inv_sqrt = vecs[:, keep] / np.sqrt(vals[keep])

    def featurize(x: np.ndarray) -> np.ndarray:
        return kernel(x, marks) @ inv_sqrt
    return featurize
