"""Heart rhythms learned from labelled records: per record, and per window."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.models import common as C
from sensorspark.models import generative as GEN
from sensorspark.models.moments import grouped_moments
from sensorspark.operators import splits
from sensorspark.operators.rhythm import beat_features, rhythm_features
from sensorspark.session import job_path, staged
from sensorspark.sources import records as R

RHYTHMS = ["N", "A", "O", "~"]
CODES = list(range(len(RHYTHMS)))
FAMILY = "linear_discriminant"


def classify_rhythms(records: DataFrame, labels: DataFrame, folds: int = 5, seed: int = 42,
                     model_path: str | None = None) -> DataFrame:
    """Name the rhythm of each record ``(record_id, signal)``.

    ``labels`` holds ``record_id``, ``label`` and its ``code``.  Labelled records are scored
    by a discriminant that saw nothing of them, others by one fitted on all.
    Where there is nothing to learn from, all rhythms are equally likely.  The
    model's weights are written below ``model_path``.
    """
    spark = records.sparkSession
    known = staged(records.select("record_id", rhythm_features("signal").alias("features"))
                   .join(labels.select("record_id", "label", "code"), "record_id", "left"), "rhythm-features")
    train = known.where("code is not null").select("record_id", F.col("code").alias("label"), "features")
    train = staged(splits.stratified_folds(train, "record_id", "label", k=folds, repeats=1, seed=seed)
                   .drop("repeat"), "rhythm-folds")
    fitted = GEN.fold_params(grouped_moments(train, ["fold", "label"], full=True), FAMILY, CODES)
    if model_path and C.TEST_FOLD in fitted:
        model = fitted[C.TEST_FOLD]
        spark.createDataFrame([(RHYTHMS[c], w.tolist(), float(b)) for c, w, b in
                               zip(model["classes"], model["w"], model["b"])],
                              "rhythm string, weights array<double>, offset double") \
            .write.mode("overwrite").parquet(model_path)
    frame = known.join(train.select("record_id", "fold"), "record_id", "left").select(
        "record_id", F.coalesce("fold", F.lit(C.TEST_FOLD)).alias("fold"), "features",
        F.when(F.col("code").isNull(), "test").otherwise("oof").alias("scored"))
    models = {fold: GEN.lda_proba(params) for fold, params in fitted.items()}
    for fold in range(C.TEST_FOLD, folds):
        models.setdefault(fold, lambda x: np.full((len(x), len(CODES)), 1 / len(CODES)))
    scored = C.score_by_fold(frame, models, CODES, key="record_id")
    name = F.element_at(F.array(*map(F.lit, RHYTHMS)), F.col("prediction") + 1)
    return (scored.withColumn("prediction", name).join(known.select("record_id", "label"), "record_id")
            .select("record_id", "label", "scored", "prediction", "scores"))


def rhythm_classification_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Learn the four rhythms from labelled records and name that of every record.

    Saves the fitted model and the confusion of the labelled records, each
    scored by a model that did not see it.
    """
    out_dir = out_dir or job_path(spark, "rhythms", source=root)
    usable = R.records(spark, root).where(~F.col("conflict") & (F.size("signal") > 0))
    out = staged(classify_rhythms(usable, R.current_labels(spark, root), model_path=out_dir + "/model"), "rhythms")
    grid = spark.range(1).select(F.explode(F.array(*map(F.lit, RHYTHMS))).alias("label")).select(
        "label", F.explode(F.array(*map(F.lit, RHYTHMS))).alias("prediction"))
    counts = out.where("scored = 'oof'").groupBy("label", "prediction").count()
    (grid.join(counts, ["label", "prediction"], "left").na.fill(0).withColumnRenamed("count", "n")
     .write.mode("overwrite").parquet(out_dir + "/confusion"))
    return out


def window_network(windows: DataFrame) -> Callable[[], Callable]:
    """A network over windows ``(label, window)``: fixed beat features and a learned linear head.

    Returns a factory, as batch scoring expects; the network gives a logit for
    each of the four rhythms.
    """
    rows = windows.select(F.lit(0).alias("fold"), "label", rhythm_features("window").alias("features"))
    fitted = GEN.fold_params(grouped_moments(rows, ["fold", "label"], full=True), FAMILY, CODES).get(C.TEST_FOLD)

    def network() -> Callable:
        def logits(x: np.ndarray) -> np.ndarray:
            out = np.full((len(x), len(CODES)), -50.0)  # classes without a window never win
            if fitted:
                found = np.stack([beat_features(row) for row in x])
                out[:, fitted["classes"]] = found @ fitted["w"].T + fitted["b"]
            return out
        return logits

    return network
