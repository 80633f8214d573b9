"""The sitting/standing specialist: a softmax head trained by gradients summed
over the cluster.

Each epoch is one distributed pass: every task computes the loss gradient
of its rows with numpy and the partial gradients are combined by a tree
reduction, so only the weights (features x classes) and their gradient
ever reach the driver.  The driver applies Adam steps.  Training rows are
checkpointed once so every epoch reads a short lineage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from sensorspark.models.common import softmax_rows
from sensorspark.session import checkpoint_root

# Focal-loss class weights (other, sitting, standing) and exponent.
FOCAL_ALPHA = np.array([0.2, 1.0, 1.2])
FOCAL_GAMMA = 2.0
N_CLASSES = 3


def loss_and_grad(x: np.ndarray, y: np.ndarray, w: np.ndarray, b: np.ndarray, loss: str):
    """Summed loss, gradients and correct count of a block of rows."""
    p = softmax_rows(x @ w + b)
    py = np.clip(p[np.arange(len(y)), y], 1e-300, 1.0)
    onehot = np.eye(N_CLASSES)[y]
    if loss == "focal":
        a = FOCAL_ALPHA[y]
        q = 1.0 - py
        values = -a * q ** FOCAL_GAMMA * np.log(py)
        coef = a * (FOCAL_GAMMA * q ** (FOCAL_GAMMA - 1) * py * np.log(py) - q ** FOCAL_GAMMA)
        dz = coef[:, None] * (onehot - p)
    else:
        values = -np.log(py)
        dz = p - onehot
    correct = int((np.argmax(p, axis=1) == y).sum())
    return float(values.sum()), x.T @ dz, dz.sum(axis=0), correct


@dataclass
class Adam:
    lr: float = 0.01
    b1: float = 0.9
    b2: float = 0.999
    eps: float = 1e-8
    t: int = 0
    m: list = field(default_factory=list)
    v: list = field(default_factory=list)

    def step(self, params: list[np.ndarray], grads: list[np.ndarray]) -> list[np.ndarray]:
        if not self.m:
            self.m = [np.zeros_like(p) for p in params]
            self.v = [np.zeros_like(p) for p in params]
        self.t += 1
        out = []
        for i, (p, g) in enumerate(zip(params, grads)):
            self.m[i] = self.b1 * self.m[i] + (1 - self.b1) * g
            self.v[i] = self.b2 * self.v[i] + (1 - self.b2) * g * g
            mh = self.m[i] / (1 - self.b1 ** self.t)
            vh = self.v[i] / (1 - self.b2 ** self.t)
            out.append(p - self.lr * mh / (np.sqrt(vh) + self.eps))
        return out


def _pass_batched(rows: DataFrame, w: np.ndarray, b: np.ndarray, loss: str):
    """One distributed pass over Arrow batches: summed loss, gradients,
    correct predictions and row count."""
    d = w.shape[0]

    def part(batches):
        tot_l, gw, gb, corr, n = 0.0, np.zeros((d, N_CLASSES)), np.zeros(N_CLASSES), 0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)
            y = pdf["label"].to_numpy().astype(int)
            lv, g1, g2, c = loss_and_grad(x, y, w, b, loss)
            tot_l, gw, gb, corr, n = tot_l + lv, gw + g1, gb + g2, corr + c, n + len(y)
        yield pd.DataFrame({"loss": [tot_l], "gw": [gw.ravel().tolist()], "gb": [gb.tolist()],
                            "correct": [corr], "n": [n]})

    partials = rows.select("features", "label").mapInPandas(
        part, "loss double, gw array<double>, gb array<double>, correct long, n long")
    total = partials.rdd.map(lambda r: [r["loss"], np.asarray(r["gw"]), np.asarray(r["gb"]),
                                        r["correct"], r["n"]]) \
        .treeReduce(lambda a, c: [a[0] + c[0], a[1] + c[1], a[2] + c[2], a[3] + c[3], a[4] + c[4]],
                    depth=2)
    return total[0], total[1].reshape(d, N_CLASSES), total[2], int(total[3]), int(total[4])


def train(train_rows: DataFrame, val_rows: DataFrame, epochs: int = 20, loss: str = "focal",
          lr: float = 0.01, seed: int = 42):
    """Train for ``epochs`` full-batch Adam steps; returns the weights after
    each epoch and per-epoch metrics rows ``(epoch, split, n_rows,
    n_correct, loss_sum)``."""
    spark = train_rows.sparkSession
    checkpoint_root(spark)
    train_rows = train_rows.select("features", "label").checkpoint()
    val_rows = val_rows.select("features", "label").checkpoint()
    d = len(train_rows.first()["features"])
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, 0.01, size=(d, N_CLASSES))
    b = np.zeros(N_CLASSES)
    opt = Adam(lr=lr)
    weights, metrics = [], []
    for epoch in range(1, epochs + 1):
        lv, gw, gb, corr, n = _pass_batched(train_rows, w, b, loss)
        w, b = opt.step([w, b], [gw / max(n, 1), gb / max(n, 1)])
        metrics.append((epoch, "train", n, corr, lv))
        vl, _, _, vc, vn = _pass_batched(val_rows, w, b, loss)
        metrics.append((epoch, "val", vn, vc, vl))
        weights.append((w.copy(), b.copy()))
    return weights, metrics


def score_epochs(rows: DataFrame, weights) -> DataFrame:
    """Logits of every row under the weights of every epoch, in one pass."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)
            out = []
            for e, (w, b) in enumerate(weights, start=1):
                z = x @ w + b
                out.append(pd.DataFrame({"window_id": pdf["window_id"].to_numpy(),
                                         "epoch": np.full(len(x), e, dtype="int32"),
                                         "scores": list(z)}))
            yield pd.concat(out, ignore_index=True)

    return rows.select("window_id", "features").mapInPandas(
        run, "window_id long, epoch int, scores array<double>")

