"""From raw readings to window features and predictions.

Samples are deduplicated, filtered and cut into windows of 561 features;
a classifier trained on the windows that segments label predicts the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.functions import labels as L
from sensorspark.models import common as C
from sensorspark.models import generative as GEN
from sensorspark.models.moments import grouped_moments
from sensorspark.operators import motion as M
from sensorspark.operators import sensors as S
from sensorspark.session import staged
from sensorspark.sources.tables import complete, read_table

def raw_window_features(spark: SparkSession, root: str) -> DataFrame:
    """The 561 features of every complete window of raw readings."""
    return M.window_features(S.samples(read_table(spark, root, "readings")))


def window_features(spark: SparkSession, root: str) -> DataFrame:
    """``(session_id, window_no, subject_id, activity, features)`` for every
    complete window.  ``activity`` is the most common segment label of the
    window's samples (lowest code on ties), null when none is covered."""
    smp = staged(S.samples(read_table(spark, root, "readings")), "samples")
    labels = S.window_rows(S.label_samples(smp, read_table(spark, root, "activity_segments")))
    votes = (labels.groupBy("session_id", "window_no", "activity")
             .agg(F.count(F.lit(1)).alias("c"), F.min("subject_id").alias("subject_id"))
             .groupBy("session_id", "window_no")
             .agg(F.min("subject_id").alias("subject_id"),
                  F.max(F.when(F.col("activity").isNotNull(), F.struct("c", -F.col("activity")))).alias("top"))
             .select("session_id", "window_no", "subject_id", (-F.col("top")["col2"]).cast("int").alias("activity")))
    return (M.window_features(smp).join(votes, ["session_id", "window_no"])
            .select("session_id", "window_no", "subject_id", "activity", "features"))


def feature_extraction_job(spark: SparkSession, root: str) -> DataFrame:
    """The labelled window feature table, from raw readings and segments."""
    return window_features(spark, root)


def raw_to_prediction(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Train linear discriminant analysis on labelled windows (capped codes)
    and predict every complete window without a label, whatever its session;
    labelled windows are scored out of fold over session folds."""
    from sensorspark.operators import splits

    feats = window_features(spark, root).persist()
    usable = feats.where(complete(F.col("features")))
    train = (usable.where(F.col("activity").isNotNull())
             .withColumn("label", L.cap("activity")).where(F.col("label").isNotNull()))
    train = splits.group_folds(train, "session_id", k=folds).persist()
    test = usable.where(F.col("activity").isNull())
    mom = grouped_moments(train, ["fold", "label"], full=True)
    models = GEN.fold_models(mom, "linear_discriminant")
    key = F.concat_ws(":", "session_id", "window_no").alias("window")
    frame = (train.select(key, "fold", "features", F.lit("oof").alias("scored"))
             .unionByName(test.select(key, F.lit(C.TEST_FOLD).alias("fold"), "features", F.lit("test").alias("scored"))))
    scored = C.score_by_fold(frame, models, key="window")
    part = F.split("window", ":")
    return scored.select(part[0].cast("long").alias("session_id"), part[1].cast("long").alias("window_no"),
                         "scored", "prediction", "scores")


def denoise_and_separate(spark: SparkSession, root: str) -> DataFrame:
    """Median filter and 20 Hz low-pass of every channel, then gravity and
    body acceleration split by a 0.3 Hz low-pass, per sample."""
    return M.filtered_samples(S.samples(read_table(spark, root, "readings")))
