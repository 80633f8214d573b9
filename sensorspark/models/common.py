"""Shared pieces of the learners: training rows, folds and scoring passes.

Every learner reports the same table: one row per training window scored
out of fold (by a model that never saw that window's volunteer) and one row
per complete unlabelled window scored by a model fitted on all training
rows: ``window_id, scored ('oof' or 'test'), prediction, scores``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.functions import labels as L
from sensorspark.operators import splits
from sensorspark.sources.tables import complete, windows

CLASSES = L.CLASSES_7
OOF_FOLDS = 5
FOLD_SEED = 7
TEST_FOLD = -1

Proba = Callable[[np.ndarray], np.ndarray]


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labelled windows with a valid code and complete features;
    ``label`` is the code with posture changes read as 7."""
    w = windows(spark, root)
    return (w.where(L.valid_activity("activity") & complete(F.col("features")))
            .select("window_id", "subject_id", L.cap("activity").alias("label"), "features"))


def test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unlabelled windows with complete features."""
    w = windows(spark, root, labelled=False)
    return w.where(complete(F.col("features"))).select("window_id", "subject_id", "features")


def with_subject_folds(train: DataFrame, k: int = OOF_FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Add ``fold``: volunteers dealt round-robin into ``k`` folds."""
    return splits.group_folds(train, "subject_id", k=k, seed=seed)


def scoring_frame(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training rows (with their fold) and test rows (fold -1) in one frame."""
    return (train.select("window_id", "fold", "features", F.lit("oof").alias("scored"))
            .unionByName(test.select("window_id", F.lit(TEST_FOLD).alias("fold"), "features",
                                     F.lit("test").alias("scored"))))


SCORE_SCHEMA = "window_id long, scored string, prediction int, scores array<double>"


def score_by_fold(frame: DataFrame, models: dict[int, Proba], classes=None,
                  column: str = "scores", key: str = "window_id") -> DataFrame:
    """Score each row with the model of its fold in one Arrow pass.

    ``models`` maps a fold (or -1 for test rows) to a function returning
    class scores in ``classes`` order; the prediction is the class with the
    largest score, the first on ties.  ``key`` names the rows.  The models are parameters of bounded
    size shipped with the task.
    """
    classes = list(classes or CLASSES)
    schema = SCORE_SCHEMA.replace("scores", column).replace(
        "window_id long", f"{key} {frame.schema[key].dataType.simpleString()}")

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for fold, idx in pdf.groupby("fold").indices.items():
                model = models.get(int(fold))
                if model is None:
                    continue
                part = pdf.iloc[idx]
                x = np.stack(part["features"].to_numpy()).astype(float)
                p = model(x)
                pred = np.asarray(classes)[np.argmax(p, axis=1)]
                out.append(pd.DataFrame({key: part[key].to_numpy(),
                                         "scored": part["scored"].to_numpy(),
                                         "prediction": pred.astype("int32"),
                                         column: list(p)}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return frame.mapInPandas(run, schema)


def softmax_rows(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def expand_classes(p: np.ndarray, present, classes=None) -> np.ndarray:
    """Place scores of the ``present`` classes into the full class order
    (absent classes get 0)."""
    classes = list(classes or CLASSES)
    out = np.zeros((p.shape[0], len(classes)))
    for j, c in enumerate(present):
        out[:, classes.index(int(c))] = p[:, j]
    return out
