"""Multilayer perceptrons trained on shards of rows, with averaged weights.

The rows of each model (one for each held-out fold, one for all rows) are dealt
into shards of bounded size.  In a pass every task takes Adam steps over one
shard; then the weights of a model's shards are averaged and the next pass goes
on from there.  Only weights, whose size the network fixes, reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorspark.functions.keys import hash32
from sensorspark.models.common import TEST_FOLD, softmax_rows
from sensorspark.session import staged

#: Rows that one task trains on.
SHARD_ROWS = 32_768
#: Weight vectors that one task averages.
FAN_IN = 8
WEIGHTS = "model int, shard int, n long, loss double, weights binary"


def layers(flat: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's weights and offsets in one flat vector."""
    out, at = [], 0
    for n_in, n_out in zip(sizes, sizes[1:]):
        end = at + n_in * n_out
        out.append((flat[at:end].reshape(n_in, n_out), flat[end:end + n_out]))
        at = end + n_out
    return out


def initial_weights(sizes: list[int], seed: int) -> np.ndarray:
    """Normal weights scaled for rectifiers; offsets are zero."""
    rng = np.random.default_rng(seed)
    flat = np.zeros(sum((a + 1) * b for a, b in zip(sizes, sizes[1:])), np.float32)
    for w, _ in layers(flat, sizes):
        w[:] = rng.standard_normal(w.shape, np.float32) * np.sqrt(2 / len(w))
    return flat


def activations(x: np.ndarray, network) -> list[np.ndarray]:
    """The input of every layer, then the logits."""
    out = [x]
    for w, b in network[:-1]:
        out.append(np.maximum(out[-1] @ w + b, 0))
    w, b = network[-1]
    return [*out, out[-1] @ w + b]


def gradient(x: np.ndarray, y: np.ndarray, network, into) -> float:
    """Write the gradient of the mean log-loss to ``into``; returns the summed loss."""
    inputs = activations(x, network)
    p = softmax_rows(inputs.pop())
    own = np.arange(len(y)), y
    loss = -np.log(np.maximum(p[own], 1e-30)).sum()
    p[own] -= 1
    delta = p / len(y)
    for (w, _), (gw, gb), a in zip(network[::-1], into[::-1], inputs[::-1]):
        gw[:] = a.T @ delta
        gb[:] = delta.sum(0)
        delta = (delta @ w.T) * (a > 0)
    return float(loss)


def train_shard(x: np.ndarray, y: np.ndarray, weights: np.ndarray, sizes: list[int], epochs: int,
                seed: int, batch: int = 64, rate: float = 3e-4) -> tuple[np.ndarray, float]:
    """Adam over shuffled mini-batches; returns new weights and the last epoch's mean loss."""
    flat, grad = weights.copy(), np.zeros_like(weights)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    network, into = layers(flat, sizes), layers(grad, sizes)
    rng, step, loss = np.random.default_rng(seed), 0, 0.0
    for _ in range(epochs):
        order, loss = rng.permutation(len(y)), 0.0
        for i in range(0, len(y), batch):
            rows = order[i:i + batch]
            loss += gradient(x[rows], y[rows], network, into)
            step += 1
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad * grad - square)
            flat -= (rate / (1 - 0.9 ** step)) * mean / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return flat, loss / max(len(y), 1)


def _inputs(features) -> np.ndarray:
    """Features lie in [-1, 1] by definition; faulty cells are cut to that range."""
    return np.clip(np.stack(features), -1, 1).astype(np.float32)


def _average(pdf: pd.DataFrame) -> pd.DataFrame:
    share = pdf["n"] / pdf["n"].sum()
    weights = sum(np.frombuffer(w, np.float32) * np.float32(s) for w, s in zip(pdf["weights"], share))
    return pd.DataFrame({"model": pdf["model"][:1], "shard": pdf["shard"][:1] // FAN_IN,
                         "n": [pdf["n"].sum()], "loss": [(pdf["loss"] * share).sum()],
                         "weights": [weights.astype(np.float32).tobytes()]})


def train_folds(frame: DataFrame, folds: list[int], sizes: list[int], seed: int = 42, epochs: int = 5,
                tolerance: float = 0.02, most_passes: int = 40) -> dict[int, np.ndarray]:
    """Weights of a model for each held-out fold, and of one on all rows under -1.

    ``frame`` has ``window_id, features, label`` (from 0) and ``fold``.  Passes
    of ``epochs`` epochs go on until every model's mean loss is below
    ``tolerance`` or falls by less than a hundredth; ``most_passes`` without
    either raises an error.
    """
    spark = frame.sparkSession
    data = staged(frame.select("window_id", F.col("features").cast("array<float>").alias("features"),
                               "label", "fold"), "perceptron-rows")
    shards = -(-data.count() // SHARD_ROWS)
    keys = [*folds, TEST_FOLD]
    weights = {key: initial_weights(sizes, seed) for key in keys}
    losses = dict.fromkeys(keys, np.inf)
    open_keys = keys
    for number in range(most_passes):
        shared = spark.sparkContext.broadcast({key: weights[key] for key in open_keys})

        def run(batches, shared=shared, number=number):
            parts = [pdf for pdf in batches if len(pdf)]
            if parts:
                pdf = pd.concat(parts).sort_values("window_id")
                model, shard = int(pdf["model"].iloc[0]), int(pdf["shard"].iloc[0])
                new, loss = train_shard(_inputs(pdf["features"]), pdf["label"].to_numpy(),
                                        shared.value[model], sizes, epochs, seed + number)
                yield pd.DataFrame({"model": [model], "shard": [shard], "n": [len(pdf)], "loss": [loss],
                                    "weights": [new.tobytes()]})

        models = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(key).alias("model"))
                           for i, key in enumerate(open_keys)])
        dealt = (data.select("*", F.inline(models)).where(f"model = {TEST_FOLD} or model != fold")
                 .withColumn("shard", F.pmod(hash32(seed, "window_id"), F.lit(shards)).cast("int")))
        found = dealt.repartitionById(len(open_keys) * shards, (F.col("place") * shards + F.col("shard")).cast("int")) \
            .mapInPandas(run, WEIGHTS)
        left = shards
        while left > 1:
            found = found.groupBy("model", F.floor(F.col("shard") / FAN_IN)).applyInPandas(_average, WEIGHTS)
            left = -(-left // FAN_IN)
        still = []
        for row in found.toLocalIterator():
            weights[row["model"]] = np.frombuffer(row["weights"], np.float32)
            if tolerance < row["loss"] < 0.99 * losses[row["model"]]:
                still.append(row["model"])
            losses[row["model"]] = row["loss"]
        shared.unpersist()
        open_keys = still
        if not open_keys:
            return weights
    raise RuntimeError(f"no convergence in {most_passes} passes; losses {losses}")


def scorer(weights: np.ndarray, sizes: list[int]):
    """Class probabilities of a block of rows."""
    def proba(x: np.ndarray) -> np.ndarray:
        return softmax_rows(activations(_inputs(x), layers(weights, sizes))[-1].astype(float))
    return proba
