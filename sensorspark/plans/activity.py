"""Queries over the labelled activity windows: targets, context, runs, splits.

Each function takes ``(spark, root)`` where ``root`` is the folder holding
the tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.functions import labels as L
from sensorspark.functions.keys import normal
from sensorspark.operators import sequence, splits
from sensorspark.sources.tables import read_distinct, windows


def binarize_label(spark: SparkSession, root: str) -> DataFrame:
    """Task-one target: 1 for dynamic activity (codes 1-3), 0 for 4-12."""
    df = read_distinct(spark, root, "activity_windows")
    return df.select("window_id", "activity", L.binarize("activity").alias("dynamic"))


def cap_label(spark: SparkSession, root: str) -> DataFrame:
    """Task-two target: posture changes 7-12 collapse into 7; null stays null."""
    df = read_distinct(spark, root, "activity_windows")
    return df.select("window_id", "activity", L.cap("activity").alias("capped"))


def focus_labels(spark: SparkSession, root: str) -> DataFrame:
    """Specialist target: sitting 1, standing 2, other valid codes 0."""
    df = read_distinct(spark, root, "activity_windows")
    return df.select("window_id", "activity", L.focus("activity").alias("focus"))


def add_group_flag(spark: SparkSession, root: str) -> DataFrame:
    """Features followed by the true dynamic flag (1.0, 0.0 or null)."""
    w = windows(spark, root)
    flag = L.binarize("activity").cast("double")
    return w.select("window_id", F.concat("features", F.array(flag)).alias("features"))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Network input: one channel of single-precision features per window."""
    w = windows(spark, root)
    return w.select("window_id", F.col("activity").alias("label"),
                    F.array(F.col("features").cast("array<float>")).alias("x"))


def add_noise(spark: SparkSession, root: str, sigma: float = 0.1, seed: int = 42) -> DataFrame:
    """Every feature plus its own N(0, sigma^2) draw, keyed by
    ``(seed, window_id, position)``; nulls and NaNs are kept."""
    w = windows(spark, root)
    noisy = F.transform("features", lambda x, i: x + F.lit(sigma) * normal(seed, F.col("window_id"), i))
    return w.select("window_id", noisy.alias("features"))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Windows and distinct volunteers per activity code, plus a total row."""
    df = read_distinct(spark, root, "activity_windows")
    agg = df.rollup("activity").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.countDistinct("subject_id").alias("n_subjects"),
        F.grouping("activity").alias("_g"))
    return agg.select(F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.lit("class")).alias("level"),
                      "activity", "n_windows", "n_subjects")


def lag_context(spark: SparkSession, root: str) -> DataFrame:
    """Each window's features, then those of the previous two windows of its
    volunteer (the first window repeats itself): 1683 values."""
    w = windows(spark, root)
    out = sequence.context(w, "subject_id", "window_id", lags=(1, 2), keep=("activity",))
    return out.select("window_id", "subject_id", "activity", "context")


def lead_context(spark: SparkSession, root: str) -> DataFrame:
    """Each window's features, then those of the next window of its volunteer
    (the last window repeats itself): 1122 values."""
    w = windows(spark, root)
    out = sequence.context(w, "subject_id", "window_id", lags=(), lead=True)
    return out.select("window_id", "subject_id", "context")


def sequence_windows(spark: SparkSession, root: str, length: int = 10) -> DataFrame:
    """Samples of ten consecutive windows per volunteer, oldest first."""
    w = windows(spark, root)
    out = sequence.frames(w, "subject_id", "window_id", length=length, keep=("activity",))
    return out.select("window_id", "subject_id", "activity", "frames")


def _valid_sequence(spark: SparkSession, root: str) -> DataFrame:
    df = read_distinct(spark, root, "activity_windows")
    return df.where(L.valid_activity("activity")).select("subject_id", "window_id", "activity")


def label_runs(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of one activity per volunteer, with neighbouring runs."""
    r = sequence.runs(_valid_sequence(spark, root), "subject_id", "window_id", "activity")
    return r.select("subject_id", "run_no", "activity", "first_window_id", "last_window_id",
                    "length", "prev_activity", "next_activity")


def check_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of moves between consecutive runs, and how many enter a
    posture-change run that returns to where it came from."""
    r = sequence.runs(_valid_sequence(spark, root), "subject_id", "window_id", "activity")
    after = r.select("subject_id", (F.col("run_no") - 1).alias("run_no"),
                     F.col("next_activity").alias("_after"))
    moves = (r.where(F.col("next_activity").isNotNull())
             .join(after, ["subject_id", "run_no"], "left")
             .select(F.col("activity").alias("from_activity"),
                     F.col("next_activity").alias("to_activity"),
                     (F.col("next_activity").between(7, 12)
                      & F.col("_after").eqNullSafe(F.col("activity"))).alias("_flag")))
    return moves.groupBy("from_activity", "to_activity").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_flag")).alias("flagged"))


def _valid_windows(spark: SparkSession, root: str) -> DataFrame:
    df = read_distinct(spark, root, "activity_windows")
    return df.where(L.valid_activity("activity")).select("window_id", "subject_id", "activity")


def shuffle_rows(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded order of the labelled windows, cut into batches of 32."""
    df = read_distinct(spark, root, "activity_windows").select("window_id")
    return splits.shuffle_rows(df, "window_id", seed=seed).select("window_id", "position", "batch")


def holdout_split(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42,
                  by_subject: bool = False) -> DataFrame:
    """A fifth of the valid labelled windows held out as 'val'."""
    df = _valid_windows(spark, root)
    out = splits.holdout_split(df, "window_id", fraction, seed,
                               group="subject_id" if by_subject else None)
    return out.select("window_id", "split")


def stratified_folds(spark: SparkSession, root: str, k: int = 10, repeats: int = 2,
                     seed: int = 42) -> DataFrame:
    """Ten class-stratified folds, repeated twice with different orders."""
    df = _valid_windows(spark, root).withColumn("label", L.cap("activity"))
    out = splits.stratified_folds(df, "window_id", "label", k=k, repeats=repeats, seed=seed)
    return out.select("window_id", F.col("repeat").cast("int"), "fold")


def bootstrap_samples(spark: SparkSession, root: str, bags: int = 10, share: float = 0.9,
                      seed: int = 42) -> DataFrame:
    """Ten bootstrap samples of 90% size drawn with replacement."""
    df = _valid_windows(spark, root).select("window_id")
    return splits.bootstrap_samples(df, "window_id", bags=bags, share=share, seed=seed)


# -- reference SQL (DuckDB, tables as views) for the exact queries above ----

DISTINCT_WINDOWS = "(SELECT DISTINCT ON (window_id) * FROM activity_windows)"

BINARIZE_LABEL_SQL = f"""
SELECT window_id, activity,
       CASE WHEN activity BETWEEN 1 AND 3 THEN 1 WHEN activity BETWEEN 4 AND 12 THEN 0 END AS dynamic
FROM {DISTINCT_WINDOWS}
"""

CAP_LABEL_SQL = f"""
SELECT window_id, activity,
       CASE WHEN activity BETWEEN 1 AND 6 THEN activity WHEN activity BETWEEN 7 AND 12 THEN 7 END AS capped
FROM {DISTINCT_WINDOWS}
"""

FOCUS_LABELS_SQL = f"""
SELECT window_id, activity,
       CASE WHEN activity = 4 THEN 1 WHEN activity = 5 THEN 2
            WHEN activity BETWEEN 1 AND 12 THEN 0 END AS focus
FROM {DISTINCT_WINDOWS}
"""

CLASS_COUNTS_SQL = f"""
WITH w AS {DISTINCT_WINDOWS}
SELECT 'class' AS level, activity, count(*) AS n_windows, count(DISTINCT subject_id) AS n_subjects
FROM w GROUP BY activity
UNION ALL
SELECT 'total', CAST(NULL AS INTEGER), count(*), count(DISTINCT subject_id) FROM w
"""

LABEL_RUNS_SQL = f"""
WITH w AS (SELECT subject_id, window_id, activity FROM {DISTINCT_WINDOWS}
           WHERE activity BETWEEN 1 AND 12),
f AS (SELECT *, CASE WHEN lag(activity) OVER (PARTITION BY subject_id ORDER BY window_id)
                          IS NOT DISTINCT FROM activity THEN 0 ELSE 1 END AS start FROM w),
g AS (SELECT *, sum(start) OVER (PARTITION BY subject_id ORDER BY window_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no FROM f),
r AS (SELECT subject_id, CAST(run_no AS INTEGER) AS run_no, min(activity) AS activity,
             min(window_id) AS first_window_id, max(window_id) AS last_window_id,
             CAST(count(*) AS INTEGER) AS length
      FROM g GROUP BY subject_id, run_no)
SELECT subject_id, run_no, activity, first_window_id, last_window_id, length,
       lag(activity) OVER (PARTITION BY subject_id ORDER BY run_no) AS prev_activity,
       lead(activity) OVER (PARTITION BY subject_id ORDER BY run_no) AS next_activity
FROM r
"""

# The 561 feature columns as one DuckDB list, in column order.
FEATURE_LIST_SQL = "[" + ", ".join(f"f{i}" for i in range(1, 562)) + "]"

CHECK_TRANSITIONS_SQL = f"""
WITH runs AS ({LABEL_RUNS_SQL}),
m AS (SELECT a.activity AS from_activity, a.next_activity AS to_activity,
             (a.next_activity BETWEEN 7 AND 12 AND b.next_activity IS NOT DISTINCT FROM a.activity)
                 AS flag
      FROM runs a LEFT JOIN runs b ON b.subject_id = a.subject_id AND b.run_no = a.run_no + 1
      WHERE a.next_activity IS NOT NULL)
SELECT from_activity, to_activity, count(*) AS n, count(*) FILTER (WHERE flag) AS flagged
FROM m GROUP BY ALL
"""

ADD_GROUP_FLAG_SQL = f"""
SELECT window_id, list_concat({FEATURE_LIST_SQL},
       [CASE WHEN activity BETWEEN 1 AND 3 THEN 1.0 WHEN activity BETWEEN 4 AND 12 THEN 0.0 END])
       AS features
FROM {DISTINCT_WINDOWS}
"""

LAG_CONTEXT_SQL = f"""
WITH w AS (SELECT window_id, subject_id, activity, {FEATURE_LIST_SQL} AS f FROM {DISTINCT_WINDOWS})
SELECT window_id, subject_id, activity,
       list_concat(f, first_value(f) OVER (PARTITION BY subject_id ORDER BY window_id
                                           ROWS BETWEEN 1 PRECEDING AND CURRENT ROW),
                      first_value(f) OVER (PARTITION BY subject_id ORDER BY window_id
                                           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS context
FROM w
"""

LEAD_CONTEXT_SQL = f"""
WITH w AS (SELECT window_id, subject_id, {FEATURE_LIST_SQL} AS f FROM {DISTINCT_WINDOWS})
SELECT window_id, subject_id,
       list_concat(f, last_value(f) OVER (PARTITION BY subject_id ORDER BY window_id
                                          ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING)) AS context
FROM w
"""
