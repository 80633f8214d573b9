"""Heart rhythms from made-up signals: regular, irregular, slow and noisy beats."""

from __future__ import annotations

import numpy as np

from sensorspark.operators.rhythm import N_FEATURES, beat_features, beat_places
from sensorspark.plans.rhythm import RHYTHMS, classify_rhythms


def heart(rng: np.random.Generator, code: int, seconds: float = 20) -> np.ndarray:
    """An invented signal: a short spike for each beat on a slow wave."""
    t = np.arange(int(seconds * 300)) / 300
    if code == 3:
        return rng.normal(size=len(t)) * 300
    gap = {0: 0.8, 1: 0.7, 2: 1.3}[code]
    beats = 0.4 + np.cumsum(gap + rng.normal(size=60) * (0.2 if code == 1 else 0.01))
    spikes = np.exp(-((t[:, None] - beats) / 0.015) ** 2).sum(1)
    return 500 * spikes + 20 * np.sin(t) + rng.normal(size=len(t)) * 5


def test_beats_are_found_where_they_are():
    signal = heart(np.random.default_rng(1), 0)
    gaps = np.diff(beat_places((signal - signal.mean()) / signal.std())) / 300
    assert len(gaps) > 20 and abs(gaps.mean() - 0.8) < 0.02 and gaps.std() < 0.05


def test_offset_and_scale_change_nothing():
    signal = np.round(heart(np.random.default_rng(2), 1))
    np.testing.assert_allclose(beat_features(signal), beat_features(7 * signal - 900), rtol=1e-6, atol=1e-9)
    for flat in (np.full(900, 4.0), np.array([]), np.arange(50.0), np.array([np.nan] * 400)):
        np.testing.assert_array_equal(beat_features(flat), np.zeros(N_FEATURES))


def test_rhythms_are_learned_from_labelled_records(spark, tmp_path):
    rng = np.random.default_rng(3)
    codes = [i % 4 for i in range(80)]
    rows = [(f"r{i}", heart(rng, code, 12 + i % 5).tolist()) for i, code in enumerate(codes)]
    rows += [("flat", [5.0] * 600), ("short", [1.0, 2.0]), ("null inside", [*heart(rng, 2).tolist(), None])]
    records = spark.createDataFrame(rows, "record_id string, signal array<double>")
    labels = spark.createDataFrame([(f"r{i}", RHYTHMS[c], c) for i, c in enumerate(codes) if i < 70],
                                   "record_id string, label string, code int")
    got = {r.record_id: r for r in classify_rhythms(records, labels, model_path=str(tmp_path / "m")).collect()}
    assert len(got) == len(rows)
    right = [got[f"r{i}"].prediction == RHYTHMS[c] for i, c in enumerate(codes)]
    assert np.mean(right[:70]) > 0.9 and np.mean(right[70:]) > 0.8
    assert all(abs(sum(r.scores) - 1) < 1e-9 and (r.scored == "oof") == (r.label is not None) for r in got.values())
    assert got["null inside"].prediction == "O"
    assert spark.read.parquet(str(tmp_path / "m")).count() == 4


def test_nothing_to_learn_from_leaves_all_equally_likely(spark):
    records = spark.createDataFrame([("a", [1.0] * 400)], "record_id string, signal array<double>")
    labels = spark.createDataFrame([], "record_id string, label string, code int")
    row = classify_rhythms(records, labels).first()
    assert row.scores == [0.25] * 4 and row.prediction == "N" and row.scored == "test"
