"""Forests that are grown below shared upper nodes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sensorspark.plans.learners import bagging
from sensorspark.sources.tables import FEATURE_COLS, N_FEATURES


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 9))
    y = (x[:, 0] + x[:, 1] > 0).astype(int) + (x[:, 2] > 1)
    return spark.createDataFrame(
        [(i, r.tolist(), int(c), i % 2, [int(i % 2 != 0), 1]) for i, (r, c) in enumerate(zip(x, y))],
        "window_id long, features array<double>, label int, fold int, draws array<int>").withColumn("row", F.xxhash64("window_id"))


def test_bagging_scores_every_window_once(spark, tmp_path):
    rng = np.random.default_rng(2)
    for name, size in (("activity_windows", 60), ("unlabeled_windows", 9)):
        activity = np.arange(size) % 2 + 1
        x = rng.normal(size=(size, N_FEATURES)) + 3 * activity[:, None]
        columns = {"window_id": np.arange(size), "subject_id": np.arange(size) // 10} | dict(zip(FEATURE_COLS, x.T))
        if name == "activity_windows":
            columns["activity"] = activity.astype("int32")
        pd.DataFrame(columns).to_parquet(tmp_path / f"{name}.parquet")
    rows = bagging(spark, str(tmp_path), bags=2, trees=3).collect()
    assert sorted((r["scored"], r["window_id"]) for r in rows) == [
        *(("oof", i) for i in range(60)), *(("test", i) for i in range(9))]
    assert np.mean([r["prediction"] == r["window_id"] % 2 + 1 for r in rows]) > 0.9
