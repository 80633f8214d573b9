"""Each exact query against its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from sensorspark.plans import activity, drift, ecg, oracles, readings, trainlog
from tests.compare import assert_same

QUERIES = {
    "binarize_label": activity.binarize_label,
    "cap_label": activity.cap_label,
    "focus_labels": activity.focus_labels,
    "class_counts": activity.class_counts,
    "label_runs": activity.label_runs,
    "check_transitions": activity.check_transitions,
    "add_group_flag": activity.add_group_flag,
    "lag_context": activity.lag_context,
    "lead_context": activity.lead_context,
    "epoch_metrics": trainlog.epoch_metrics,
    "accuracy": trainlog.accuracy,
    "running_accuracy": trainlog.running_accuracy,
    "best_so_far": trainlog.best_so_far,
    "score_summary": trainlog.score_summary,
    "encode_labels": ecg.encode_labels,
    "reading_quality_report": readings.reading_quality_report,
    "label_readings": readings.label_readings,
    "subject_activity_time": readings.subject_activity_time,
    "jerk_and_magnitude": readings.jerk_and_magnitude,
    "sensor_windows": readings.sensor_windows,
    "gravity_angles": readings.gravity_angles,
    "window_statistics": readings.window_statistics,
    "feature_shift_report": drift.feature_shift_report,
}


def test_every_sql_has_a_query():
    assert set(oracles.ORACLES) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, oracles.ORACLES[name])


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_on_odd_rows(spark, odd_root, name):
    assert_same(QUERIES[name](spark, odd_root), odd_root, oracles.ORACLES[name])
