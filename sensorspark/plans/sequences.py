"""Activities of whole recordings, each labelled as one sequence."""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.functions import labels as L
from sensorspark.models import common as C
from sensorspark.models import generative as GEN
from sensorspark.models import markov
from sensorspark.models.moments import grouped_moments
from sensorspark.operators import sequence
from sensorspark.operators.chains import best_path
from sensorspark.plans.jobs import _save_params
from sensorspark.session import job_path, staged
from sensorspark.sources import sinks
from sensorspark.sources.tables import N_FEATURES, windows

ORDER = ("scored", "subject_id", "window_id")


def _filled(df: DataFrame, means: list[float] | None = None) -> DataFrame:
    """Features within their documented range; gaps take the features' means, ``known`` is the share of others."""
    inside = F.transform("features", lambda x: F.when(
        x.isNotNull() & ~F.isnan(x), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x))))
    df = df.withColumn("features", inside)
    if means is None:
        return df.where(F.forall("features", lambda x: x.isNotNull()))
    known = F.size(F.filter("features", lambda x: x.isNotNull())) / F.lit(float(N_FEATURES))
    filled = F.zip_with("features", F.lit(means), lambda x, mean: F.coalesce(x, mean))
    return df.withColumns({"known": known, "features": filled})


def _moves(labelled: DataFrame) -> dict[int, np.ndarray]:
    """Counts of moves from class to class between neighbouring windows, by fold."""
    runs = sequence.runs(labelled, "subject_id", "window_id", "label").join(
        labelled.select("subject_id", "fold").distinct(), "subject_id")
    stays = runs.select("fold", "label", F.col("label").alias("next"), (F.col("length") - 1).alias("n"))
    goes = runs.select("fold", "label", F.col("next_label").alias("next"), F.lit(1).alias("n"))
    counts: dict[int, np.ndarray] = {}
    for row in stays.union(goes).where("label > 0 AND next > 0").groupBy("fold", "label", "next").agg(
            F.sum("n").alias("n")).collect():
        of_fold = counts.setdefault(row["fold"], np.zeros((len(C.CLASSES), len(C.CLASSES))))
        of_fold[C.CLASSES.index(row["label"]), C.CLASSES.index(row["next"])] += row["n"]
    return counts


def _evidence(frame: DataFrame, models: dict[int, markov.SequenceModel]) -> DataFrame:
    """Replace features by each class's evidence from the model of the row's fold."""
    def run(batches):
        for pdf in batches:
            found = np.zeros((len(pdf), len(C.CLASSES)))
            for fold, at in pdf.groupby("fold").indices.items():
                model = models[int(fold)]
                if model.weights.shape[1] == N_FEATURES:  # else there was nothing to learn from
                    found[at] = model.evidence(np.stack(pdf["features"].to_numpy()[at]), pdf["known"].to_numpy()[at])
            yield pdf[["scored", "subject_id", "window_id", "label", "fold"]].assign(evidence=list(found))

    return frame.select(*ORDER, F.col("label").cast("double"), "fold", "features", "known").mapInPandas(
        run, "scored string, subject_id long, window_id long, label double, fold int, evidence array<double>")


def sequence_activity_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Name the activity of every window, reading each volunteer's windows as one sequence.

    A window that looks like one activity among many of another is more often misread
    than real, so the windows before and after it have a say.  The model learns how
    activities look and how they follow one another.  Labelled windows are judged by a
    model that saw no label of their volunteer (``oof``), others by one fitted on all labels
    (``test``).  Windows without features take their activity from their neighbours.

    Saves the fitted model, and the test predictions one per line in ``window_id`` order.
    """
    out_dir = out_dir or job_path(spark, "sequence_activity", source=root)
    label = F.when(L.valid_activity("activity"), L.cap("activity"))
    labelled = staged(C.with_subject_folds(windows(spark, root).select(
        "window_id", "subject_id", label.alias("label"), "features")), "labelled-windows")
    whole = grouped_moments(_filled(labelled).withColumn("all", F.lit(0)), ["all"])
    means = (whole["s"][0] / whole["n"][0]).tolist() if len(whole) else [0.0] * N_FEATURES
    train = _filled(labelled, means)
    moments = grouped_moments(train.where("label IS NOT NULL AND known > 0"), ["fold", "label"], full=True)
    moves = _moves(labelled)
    folds = [r["fold"] for r in labelled.select("fold").distinct().collect()]
    none = np.zeros((len(C.CLASSES), len(C.CLASSES)))
    models = {out: markov.fit(GEN.class_stats(moments, [out], True),
                              sum((n for fold, n in moves.items() if fold != out), none), C.CLASSES)
              for out in [C.TEST_FOLD, *folds]}

    test = _filled(windows(spark, root, labelled=False), means).withColumns(
        {"scored": F.lit("test"), "fold": F.lit(C.TEST_FOLD), "label": F.lit(None).cast("int")})
    frame = _evidence(train.withColumn("scored", F.lit("oof")).unionByName(test), models)
    frame = staged(frame, "evidence")
    begins = frame.groupBy("scored", "subject_id").agg(F.min("window_id").alias("begin"))
    # Row numbers of sorted ranges put all sequences into one chain, however long each is.
    chain = staged(frame.join(begins, ["scored", "subject_id"]).withColumn("starts", F.col("window_id") == F.col("begin"))
                   .repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
                   .withColumn("place", F.monotonically_increasing_id()), "chain")

    def values(rows: pd.DataFrame) -> np.ndarray:
        return markov.links(rows, models)

    path = best_path(chain.select("place", "fold", "starts", "evidence"), values)
    chain.join(path, "place").select(
        "scored", "window_id", F.col("label").cast("int").alias("label"),
        F.element_at(F.lit(C.CLASSES), F.col("state") + 1).alias("prediction")).write.mode("overwrite").parquet(
        out_dir + "/predictions")
    stored = spark.read.parquet(out_dir + "/predictions")
    sinks.write_lines(stored.where("scored = 'test'"), "window_id", F.col("prediction").cast("string"),
                      out_dir + "/test_txt")
    _save_params(spark, asdict(models[C.TEST_FOLD]) | {"feature_means": means}, out_dir + "/model")
    return stored
