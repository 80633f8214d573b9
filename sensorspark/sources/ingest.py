"""Ingest jobs: read with a fixed schema, validate, drop repeats, set bad rows
aside and write clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.functions import arrays as A
from sensorspark.operators.outputs import SPECIALISTS
from sensorspark.session import job_path
from sensorspark.sources.tables import features_array, read_table

MODELS = ["binary", "base", *SPECIALISTS]


def _window_rows(spark: SparkSession, root: str, labelled: bool) -> DataFrame:
    name = "activity_windows" if labelled else "unlabeled_windows"
    df = read_table(spark, root, name).dropDuplicates(["window_id"])
    feats = features_array()
    bad = ~F.forall(feats, lambda x: x.isNotNull() & ~F.isnan(x) & (x >= -1.0) & (x <= 1.0))
    if labelled:
        bad = bad | ~F.coalesce(F.col("activity").between(1, 12), F.lit(False))
        activity = F.col("activity")
    else:
        activity = F.lit(None).cast("int")
    return df.select("window_id", "subject_id", F.lit(labelled).alias("labelled"),
                     activity.alias("activity"), feats.alias("features"), bad.alias("_bad"))


def ingest_feature_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate both feature tables into one observation table.

    Writes rows with status 'ok' as the clean observation table, rows with
    status 'bad' to a quarantine table, and a small report of read,
    repeated, bad and kept rows.  Returns the validated table as written.
    """
    out_dir = out_dir or job_path(spark, "observations", source=root)
    both = _window_rows(spark, root, True).unionByName(_window_rows(spark, root, False))
    # A window id in both tables marks both rows bad; the labelled one is kept.
    clash = both.groupBy("window_id").agg(F.count(F.lit(1)).alias("_copies"))
    j = both.join(clash, "window_id")
    status = F.when(F.col("_bad") | (F.col("_copies") > 1), F.lit("bad")).otherwise(F.lit("ok"))
    table = (j.where(F.col("labelled") | (F.col("_copies") == 1))
             .select("window_id", "subject_id", "labelled", "activity", "features",
                     status.alias("status")))
    table.write.mode("overwrite").partitionBy("status").parquet(out_dir + "/validated")
    stored = spark.read.parquet(out_dir + "/validated")
    stored.where("status = 'ok'").drop("status").write.mode("overwrite").parquet(out_dir + "/clean")
    stored.where("status = 'bad'").drop("status").write.mode("overwrite").parquet(out_dir + "/quarantine")
    read = (read_table(spark, root, "activity_windows").select(F.lit(True).alias("labelled"))
            .unionByName(read_table(spark, root, "unlabeled_windows").select(F.lit(False).alias("labelled")))
            .groupBy("labelled").agg(F.count(F.lit(1)).alias("n_read")))
    kept = stored.groupBy("labelled").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.count_if(F.col("status") == "bad").alias("n_bad"))
    (read.join(kept, "labelled", "left")
     .withColumn("n_repeated", F.col("n_read") - F.col("n_distinct"))
     .withColumn("n_kept", F.col("n_distinct") - F.col("n_bad"))
     .write.mode("overwrite").parquet(out_dir + "/report"))
    return stored.select("window_id", "subject_id", "labelled", "activity", "features", "status")


def ingest_model_outputs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate earlier model outputs against the windows they score.

    One row per ``(model, epoch, window_id)``; rows with different
    predictions or scores collapse into one bad row.  Accepted rows are
    written partitioned by model and epoch, bad rows with their reason to a
    quarantine table.
    """
    out_dir = out_dir or job_path(spark, "model_outputs", source=root)
    out = read_table(spark, root, "model_outputs").distinct()
    known = read_table(spark, root, "unlabeled_windows").select("window_id").distinct() \
        .withColumn("_known", F.lit(True))
    g = out.groupBy("model", "epoch", "window_id").agg(
        F.min("run_id").alias("run_id"),
        F.collect_set(F.struct("prediction", "scores")).alias("_vs"))
    one = F.size("_vs") == 1
    pred = F.when(one, F.col("_vs")[0]["prediction"])
    scores = F.when(one, F.col("_vs")[0]["scores"])
    j = g.join(known, "window_id", "left")
    m = F.col("model")
    spec_ok = (F.coalesce(F.col("epoch").between(1, 20), F.lit(False)) & F.coalesce(F.size(scores) == 3, F.lit(False))
               & F.coalesce(A.all_finite(scores), F.lit(False)))
    reason = (F.when(~one, F.lit("conflict"))
              .when(F.col("_known").isNull(), F.lit("orphan"))
              .when(~m.isin(*MODELS), F.lit("unknown_model"))
              .when((m == "binary") & ~F.coalesce(pred.isin(0, 1), F.lit(False)), F.lit("bad_prediction"))
              .when((m == "base") & ~F.coalesce(pred.between(1, 12), F.lit(False)), F.lit("bad_prediction"))
              .when(m.isin(*SPECIALISTS) & ~spec_ok, F.lit("bad_scores")))
    table = j.select("model", "epoch", "window_id", "run_id", pred.alias("prediction"),
                     scores.alias("scores"),
                     F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
                     reason.alias("reason"))
    table.write.mode("overwrite").parquet(out_dir + "/validated")
    stored = spark.read.parquet(out_dir + "/validated")
    (stored.where("status = 'ok'").drop("status", "reason")
     .write.mode("overwrite").partitionBy("model", "epoch").parquet(out_dir + "/accepted"))
    stored.where("status = 'bad'").write.mode("overwrite").parquet(out_dir + "/quarantine")
    return stored.select("model", "epoch", "window_id", "run_id", "prediction", "scores", "status")
