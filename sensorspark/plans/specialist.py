"""The specialist jobs: train the three-class sitting/standing model on
rebalanced windows, validate each epoch, score unlabelled windows each
epoch, and batch-score ECG windows with an externally trained network."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorspark.functions import arrays as A
from sensorspark.models import specialist as SP
from sensorspark.operators import resampling as RS
from sensorspark.operators import splits
from sensorspark.plans.resample import specialist_rows
from sensorspark.plans.trainlog import append_metrics
from sensorspark.session import job_path
from sensorspark.models.common import test_rows

RUN_PREFIX = "specialist"


def _metrics_frame(spark: SparkSession, run_id: str, metrics) -> DataFrame:
    rows = [(run_id, e, s, int(n), int(c), float(lv)) for e, s, n, c, lv in metrics]
    return spark.createDataFrame(
        rows, "run_id string, epoch int, split string, n_rows long, n_correct long, loss_sum double")


def _fit(spark: SparkSession, root: str, loss: str, epochs: int, seed: int):
    rows = specialist_rows(spark, root)
    split = splits.holdout_split(rows, "window_id", 0.2, seed)
    train_rows = RS.adasyn(split.where("split = 'train'").drop("split"), seed)
    val_rows = split.where("split = 'val'").drop("split")
    return SP.train(train_rows, val_rows, epochs=epochs, loss=loss, seed=seed)


def train_specialist(spark: SparkSession, root: str, loss: str = "focal", epochs: int = 20,
                     seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Hold out a fifth of the windows (before rebalancing, so no synthetic
    row leaks a validation row), rebalance the rest with ADASYN and train
    the softmax specialist; returns per-epoch accuracy and mean loss per
    split, also appended to the run metrics table."""
    out_dir = out_dir or job_path(spark, "specialist", source=root)
    run_id = f"{RUN_PREFIX}-{loss}"
    _, metrics = _fit(spark, root, loss, epochs, seed)
    m = _metrics_frame(spark, run_id, metrics)
    long = m.select("run_id", "epoch", "split", F.col("n_rows"), F.explode(F.array(
        F.struct(F.lit("accuracy").alias("metric"), (F.col("n_correct") / F.col("n_rows")).alias("value")),
        F.struct(F.lit("loss").alias("metric"), (F.col("loss_sum") / F.col("n_rows")).alias("value"))
    )).alias("m")).select("run_id", "epoch", "split", "m.metric", "m.value", "n_rows")
    append_metrics(long, out_dir + "/metrics")
    return m.select("run_id", "epoch", "split", "n_rows", "n_correct",
                    (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
                    (F.col("loss_sum") / F.col("n_rows")).alias("mean_loss"))


def specialist_job(spark: SparkSession, root: str, loss: str = "focal", epochs: int = 20,
                   seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Train the specialist and score every complete unlabelled window after
    each epoch: three logits, the class and its softmax confidence, written
    partitioned by epoch."""
    out_dir = out_dir or job_path(spark, "specialist_scores", source=root)
    weights, metrics = _fit(spark, root, loss, epochs, seed)
    scored = SP.score_epochs(test_rows(spark, root), weights)
    out = scored.select(F.lit(f"{RUN_PREFIX}-{loss}").alias("run_id"), "epoch", "window_id", "scores",
                        A.argmax("scores").alias("prediction"),
                        F.array_max(A.softmax("scores")).alias("confidence"))
    out.write.mode("overwrite").partitionBy("epoch").parquet(out_dir + "/scores")
    _metrics_frame(spark, f"{RUN_PREFIX}-{loss}", metrics).write.mode("overwrite").parquet(
        out_dir + "/epochs")
    stored = spark.read.parquet(out_dir + "/scores")
    return stored.select("run_id", F.col("epoch").cast("int"), "window_id", "scores",
                         "prediction", "confidence")


# -- batch inference of a one-dimensional network over ECG windows ----------

def score_windows(windows: DataFrame, network: Callable[[], Callable], size: int,
                  batch_size: int = 256) -> DataFrame:
    """Logits of each window from ``network`` (a factory of a numpy or ONNX
    callable, built once per Python worker) through ``predict_batch_udf``,
    then class, confidence and probabilities."""
    def make():
        fn = network()
        return lambda x: fn(np.asarray(x, dtype=np.float32).reshape(len(x), -1).astype(float))

    udf = predict_batch_udf(make, return_type=T.ArrayType(T.DoubleType()),
                            batch_size=batch_size, input_tensor_shapes=[[size]])
    out = windows.withColumn("logits", udf(F.col("window")))
    return out.select(*[c for c in windows.columns if c != "window"],
                      A.argmax("logits").alias("prediction"),
                      F.array_max(A.softmax("logits")).alias("confidence"),
                      A.softmax("logits").alias("probs"))


def score_signal_model(spark: SparkSession, root: str, network: Callable[[], Callable] | None = None,
                       onnx_path: str | None = None) -> DataFrame:
    """Batch-score every labelled ECG window (scaled records, class-dependent
    strides) with a trained network: an ONNX file run by onnxruntime, a numpy
    callable factory, or else one whose head is learned here from four fifths
    of the records.  ``held_out`` marks windows of records it did not see."""
    from sensorspark.operators import signals as G
    from sensorspark.plans.ecg import BASE_STRIDE, FOUR_CLASS_DIVISORS, WINDOW_SIZE
    from sensorspark.plans.rhythm import window_network
    from sensorspark.sources import records as R

    if onnx_path:
        def network():
            import onnxruntime as ort

            sess = ort.InferenceSession(onnx_path)
            name = sess.get_inputs()[0].name
            return lambda x: sess.run(None, {name: x[:, None, :].astype(np.float32)})[0]
    r = G.zscore(R.labelled_records(spark, root), "signal")
    w = G.slide_windows(r, "signal", "code", WINDOW_SIZE,
                        G.class_strides(BASE_STRIDE, FOUR_CLASS_DIVISORS))
    held_out = (F.pmod(F.xxhash64("record_id"), F.lit(5)) == 0) | F.lit(network is not None)
    w = w.select("record_id", "start", F.col("code").alias("label"), held_out.alias("held_out"), "window")
    return score_windows(w, network or window_network(w.where(~F.col("held_out"))), WINDOW_SIZE)
