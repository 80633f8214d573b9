"""Predictions for windows without a label."""

from __future__ import annotations

import random

from sensorspark.plans import raw


def test_unlabelled_windows_of_labelled_sessions_are_predicted(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(s, w, s, None if w == 7 else 1 + w % 2, [3.0 * (w % 2) + rng.random(), rng.random()])
            for s in range(6) for w in range(12)]
    rows += [(9, 0, 9, None, [3.5, 0.5]), (9, 1, 9, None, [None, 0.5])]
    table = spark.createDataFrame(rows, "session_id long, window_no long, subject_id long, activity int, "
                                        "features array<double>")
    monkeypatch.setattr(raw, "window_features", lambda spark, root: table)
    got = raw.raw_to_prediction(spark, "").collect()
    test = {(r.session_id, r.window_no): r.prediction for r in got if r.scored == "test"}
    assert set(test) == {(s, 7) for s in range(6)} | {(9, 0)} and set(test.values()) == {2}
    assert len(got) == 6 * 12 + 1
