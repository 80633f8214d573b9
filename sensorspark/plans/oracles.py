"""Reference SQL for the queries whose result DuckDB can state exactly.

Each statement runs over the input tables registered as views under their
own names.  The statements live beside the queries they check; this
module only gathers them by query name.
"""

from __future__ import annotations

from sensorspark.plans import activity, drift, ecg, readings, trainlog

ORACLES: dict[str, str] = {
    "binarize_label": activity.BINARIZE_LABEL_SQL,
    "cap_label": activity.CAP_LABEL_SQL,
    "focus_labels": activity.FOCUS_LABELS_SQL,
    "class_counts": activity.CLASS_COUNTS_SQL,
    "label_runs": activity.LABEL_RUNS_SQL,
    "check_transitions": activity.CHECK_TRANSITIONS_SQL,
    "add_group_flag": activity.ADD_GROUP_FLAG_SQL,
    "lag_context": activity.LAG_CONTEXT_SQL,
    "lead_context": activity.LEAD_CONTEXT_SQL,
    "epoch_metrics": trainlog.EPOCH_METRICS_SQL,
    "accuracy": trainlog.ACCURACY_SQL,
    "running_accuracy": trainlog.RUNNING_ACCURACY_SQL,
    "best_so_far": trainlog.BEST_SO_FAR_SQL,
    "score_summary": trainlog.SCORE_SUMMARY_SQL,
    "encode_labels": ecg.ENCODE_LABELS_SQL,
    "reading_quality_report": readings.READING_QUALITY_REPORT_SQL,
    "label_readings": readings.LABEL_READINGS_SQL,
    "subject_activity_time": readings.SUBJECT_ACTIVITY_TIME_SQL,
    "jerk_and_magnitude": readings.JERK_AND_MAGNITUDE_SQL,
    "sensor_windows": readings.SENSOR_WINDOWS_SQL,
    "gravity_angles": readings.GRAVITY_ANGLES_SQL,
    "window_statistics": readings.WINDOW_STATISTICS_SQL,
    "feature_shift_report": drift.FEATURE_SHIFT_SQL,
}
