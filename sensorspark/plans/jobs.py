"""End-to-end activity jobs: the binary task and the seven-class task with
history, each scored out of fold and on the unlabelled windows, with the
outputs a data team keeps (prediction files, saved models, metrics)."""

from __future__ import annotations

import pickle
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.functions import arrays as A
from sensorspark.functions import labels as L
from sensorspark.models import common as C
from sensorspark.models import generative as GEN
from sensorspark.models import stacking as ST
from sensorspark.models.moments import grouped_moments
from sensorspark.operators import outputs as O
from sensorspark.operators import sequence
from sensorspark.plans.trainlog import append_metrics
from sensorspark.session import job_path, staged
from sensorspark.sources import sinks
from sensorspark.sources.tables import N_FEATURES, complete, read_distinct, windows

BINARY_CLASSES = [0, 1]


def _save_params(spark: SparkSession, params: dict, path: str) -> None:
    """Persist fitted parameters (a bounded blob) as a one-row table."""
    blob = pickle.dumps(params)
    spark.createDataFrame([(bytearray(blob),)], "params binary").write.mode("overwrite").parquet(path)


def _metrics_row(spark: SparkSession, run_id: str, name: str, value: float, n: int) -> DataFrame:
    return spark.createDataFrame([(run_id, 0, "oof", name, float(value), int(n))],
                                 "run_id string, epoch int, split string, metric string, "
                                 "value double, n_rows bigint")


def binary_predictions(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    """Static (0) against dynamic (1) by linear discriminant analysis on the
    561 features: out of fold over volunteer folds for the labelled table, and
    from the full model for the unlabelled one.  Windows without a valid code
    are scored too, but teach nothing.  Returns the scores and the full model's
    parameters."""
    w = windows(spark, root).where(complete(F.col("features")))
    label = F.when(L.valid_activity("activity"), L.binarize("activity"))
    train = C.with_subject_folds(w.select("window_id", "subject_id", "features", label.alias("label")))
    mom = grouped_moments(train.where("label is not null"), ["fold", "label"], full=True)
    params = GEN.fold_params(mom, "linear_discriminant", BINARY_CLASSES)
    models = {f: GEN.lda_proba(p) for f, p in params.items()}
    scored = C.score_by_fold(C.scoring_frame(train, C.test_rows(spark, root)), models,
                             classes=BINARY_CLASSES)
    out = scored.select("window_id", "scored", "prediction",
                        F.col("scores")[1].alias("p_dynamic"))
    return out.join(train.select("window_id", F.col("label").alias("_y")), "window_id", "left"), \
        params.get(C.TEST_FOLD)


def binary_activity_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Task one: label every window dynamic (1) or static (0).

    Writes test predictions one per line in window_id order, saves the
    fitted model and records the out-of-fold accuracy in a metrics table.
    """
    out_dir = out_dir or job_path(spark, "binary_activity", source=root)
    pred, params = binary_predictions(spark, root)
    pred.write.mode("overwrite").parquet(out_dir + "/predictions")
    stored = spark.read.parquet(out_dir + "/predictions")
    test = stored.where("scored = 'test'")
    sinks.write_lines(test, "window_id", F.col("prediction").cast("string"), out_dir + "/test_txt")
    if params is not None:
        _save_params(spark, params, out_dir + "/model")
    acc = stored.where("scored = 'oof' and _y is not null").agg(
        F.avg((F.col("prediction") == F.col("_y")).cast("double")).alias("a"),
        F.count(F.lit(1)).alias("n")).first()
    if acc["n"]:
        append_metrics(_metrics_row(spark, "binary_activity", "oof_accuracy", acc["a"], acc["n"]),
                       out_dir + "/metrics")
    return stored.select("window_id", "scored", "prediction", "p_dynamic")


#: Inputs of a window: its features and the dynamic flag.  Two earlier windows follow.
INPUTS = N_FEATURES + 1
STACK = [ST.Member("discriminant_now", "linear_discriminant", 0, INPUTS),
         ST.Member("discriminant_previous", "linear_discriminant", INPUTS, 2 * INPUTS),
         ST.Member("discriminant_second_previous", "linear_discriminant", 2 * INPUTS, 3 * INPUTS),
         ST.Member("naive_bayes", "gaussian_nb", 0, 3 * INPUTS)]


def _context_rows(df: DataFrame, means: list[float]) -> DataFrame:
    """Inputs of each window and its two predecessors.

    ``whole`` tells whether the window's own features are; gaps, which may lie in a
    predecessor, take the features' means, and an unknown flag is between both.
    """
    flag = F.coalesce(F.col("flag").cast("double"), F.lit(0.5))
    filled = F.zip_with("features", F.lit(means), lambda x, mean: F.coalesce(F.nanvl(x, F.lit(None)), mean))
    x = df.withColumn("whole", complete(F.col("features"))).withColumn("features", F.concat(filled, F.array(flag)))
    ctx = sequence.context(x, "subject_id", "window_id", lags=(1, 2),
                           keep=tuple(c for c in ("whole", "label", "fold") if c in x.columns))
    return ctx.withColumnRenamed("context", "features")


def multiclass_activity_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Task two: seven classes from each window's features and dynamic flag
    plus those of its two predecessors, by a stack of learners.

    The flag is the out-of-fold binary prediction for labelled windows and
    the binary run's output for unlabelled ones, so no window's own label
    reaches its inputs.  Every distinct window has a row; windows without a
    valid code teach nothing.  Writes test predictions in window_id order, the
    out-of-fold confusion matrix, the fitted stack and each learner's accuracy.
    """
    out_dir = out_dir or job_path(spark, "multiclass_activity", source=root)
    bin_pred, _ = binary_predictions(spark, root)
    oof_flag = bin_pred.where("scored = 'oof'").select("window_id", F.col("prediction").alias("flag"))
    run_flag = O.binary_flags(read_distinct(spark, root, "model_outputs"), name="flag")

    lab = windows(spark, root).join(oof_flag, "window_id", "left").withColumn(
        "label", F.when(L.valid_activity("activity"), L.cap("activity")))
    lab = staged(C.with_subject_folds(lab), "labelled-windows")
    unl = windows(spark, root, labelled=False).join(run_flag, "window_id", "left")
    whole = grouped_moments(lab.where(complete(F.col("features"))).withColumn("all", F.lit(0)), ["all"])
    means = (whole["s"][0] / whole["n"][0]).tolist() if len(whole) else [0.0] * N_FEATURES
    lab_ctx = staged(_context_rows(lab.select("window_id", "subject_id", "features", "flag", "label", "fold"), means),
                     "labelled-context")
    unl_ctx = staged(_context_rows(unl.select("window_id", "subject_id", "features", "flag"), means), "test-context")

    stack = ST.fit_stack(lab_ctx.where("whole and label is not null").select("fold", "label", "features"), STACK, C.CLASSES)
    models = {fold: stack.model(fold) for fold in stack.meta} if stack else {}
    frame = (lab_ctx.where("whole").select("window_id", "fold", "features", F.lit("oof").alias("scored"))
             .unionByName(unl_ctx.where("whole").select(
                 "window_id", F.lit(C.TEST_FOLD).alias("fold"), "features", F.lit("test").alias("scored"))))
    size = len(C.CLASSES)
    shares = C.score_by_fold(frame, models, range(size * (1 + len(STACK))), column="shares")
    every = (lab_ctx.select("window_id", F.lit("oof").alias("scored"), "label", "fold")
             .unionByName(unl_ctx.select("window_id", F.lit("test").alias("scored")), allowMissingColumns=True))
    every.join(shares.select("window_id", "scored", "shares"), ["window_id", "scored"], "left").write.mode(
        "overwrite").parquet(out_dir + "/scores")

    def best(learner: int):
        """The class with the largest share: the stack's for 0, then each member's."""
        return F.element_at(F.lit(C.CLASSES), A.argmax(F.slice("shares", learner * size + 1, size)) + 1)

    scored = spark.read.parquet(out_dir + "/scores")
    result = scored.select("window_id", "scored", F.when(F.col("shares").isNotNull(), best(0)).alias("prediction"),
                           F.slice("shares", 1, size).alias("scores"))
    result.write.mode("overwrite").parquet(out_dir + "/predictions")
    stored = spark.read.parquet(out_dir + "/predictions")
    test = stored.where("scored = 'test' AND prediction IS NOT NULL")
    sinks.write_lines(test, "window_id", F.col("prediction").cast("string"), out_dir + "/test_txt")

    from sensorspark.plans.learners import confusion_long
    oof = scored.where("label IS NOT NULL AND shares IS NOT NULL")
    confusion_long(oof.select("label", best(0).alias("prediction"))).write.mode("overwrite").parquet(
        out_dir + "/confusion")
    names = ["stack", *[member.name for member in STACK]]
    right = oof.groupBy("fold").agg(F.count("*").alias("n"), *[
        F.avg((best(i) == F.col("label")).cast("double")).alias(name) for i, name in enumerate(names)])
    mean = right.agg(F.sum("n").alias("n"), *[F.avg(name).alias(name) for name in names]).first()
    if mean["n"]:
        rows = [_metrics_row(spark, "multiclass_activity", f"mean_fold_accuracy_{name}", mean[name], mean["n"])
                for name in names]
        append_metrics(reduce(DataFrame.unionByName, rows), out_dir + "/metrics")
    if stack:
        _save_params(spark, stack.weights(), out_dir + "/model")
    return stored.select("window_id", "scored", "prediction", "scores")
