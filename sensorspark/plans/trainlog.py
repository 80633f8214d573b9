"""Queries over the per-batch training log: epoch metrics, running and best
accuracy, box-plot summaries and an append-only metrics table.

A resumed run logs some epochs twice; for each ``(run_id, epoch)`` only the
highest attempt counts.  The log is first reduced to one row per
``(run_id, epoch, split, attempt)`` (a partial-plus-final hash aggregate),
and the attempt is chosen on that small table, so the choice never needs a
window over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorspark.session import job_path
from sensorspark.sources.tables import read_distinct


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_distinct(spark, root, "train_log")


def _attempt_sums(log: DataFrame) -> DataFrame:
    return log.groupBy("run_id", "epoch", "split", "attempt").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_correct").cast("long").alias("n_correct"),
        F.sum("loss_sum").alias("loss_total"),
        F.sum(F.when(F.col("loss_sum").isNotNull(), F.col("n_rows"))).cast("long").alias("loss_rows"),
        F.count_if(F.col("loss_sum").isNull()).alias("null_losses"))


def _latest(df: DataFrame) -> DataFrame:
    """Keep rows of the highest attempt per ``(run_id, epoch)``."""
    top = Window.partitionBy("run_id", "epoch")
    return df.withColumn("_top", F.max("attempt").over(top)).where(
        F.col("attempt") == F.col("_top")).drop("_top")


def epoch_sums(log: DataFrame) -> DataFrame:
    """One row per ``(run_id, epoch, split)`` from the attempt that counts."""
    return _latest(_attempt_sums(log)).select(
        "run_id", "epoch", "split", "attempt", "n_batches", "n_rows", "n_correct",
        F.try_divide(F.col("n_correct"), F.col("n_rows")).alias("accuracy"),
        F.try_divide(F.col("loss_total"), F.col("loss_rows")).alias("mean_loss"),
        "null_losses")


def epoch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows, correct predictions, accuracy and row-weighted mean loss per
    run, epoch and split."""
    return epoch_sums(_log(spark, root))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Training and validation accuracy of each run at its last epoch."""
    e = epoch_sums(_log(spark, root))
    last = Window.partitionBy("run_id")
    return (e.withColumn("_last", F.max("epoch").over(last))
            .where(F.col("epoch") == F.col("_last"))
            .select("run_id", "split", "epoch", "n_rows", "n_correct", "accuracy"))


def running_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative accuracy after each batch, reset every epoch."""
    log = _log(spark, root)
    chosen = _latest(log.groupBy("run_id", "epoch", "attempt").agg(F.count(F.lit(1)).alias("_n")))
    rows = log.join(chosen.select("run_id", "epoch", "attempt"), ["run_id", "epoch", "attempt"])
    w = (Window.partitionBy("run_id", "epoch", "split").orderBy("batch")
         .rowsBetween(Window.unboundedPreceding, 0))
    return rows.select(
        "run_id", "epoch", "split", "batch",
        F.sum("n_rows").over(w).cast("long").alias("cum_rows"),
        F.sum("n_correct").over(w).cast("long").alias("cum_correct"),
    ).withColumn("running_accuracy", F.try_divide(F.col("cum_correct"), F.col("cum_rows")))


def best_so_far(spark: SparkSession, root: str) -> DataFrame:
    """Validation accuracy and loss per epoch with the best of each so far."""
    e = epoch_sums(_log(spark, root)).where(F.col("split") == "val")
    w = (Window.partitionBy("run_id").orderBy("epoch")
         .rowsBetween(Window.unboundedPreceding, 0))
    best = F.max(F.struct(F.col("accuracy"), (-F.col("epoch")).alias("ne"))).over(w)
    return e.select(
        "run_id", "epoch", F.col("accuracy").alias("val_accuracy"),
        F.col("mean_loss").alias("val_loss"),
        F.max("accuracy").over(w).alias("best_accuracy"),
        F.min("mean_loss").over(w).alias("best_loss"),
        (-best["ne"]).cast("int").alias("best_epoch"))


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, quartiles and range of each run's per-epoch validation accuracy."""
    e = epoch_sums(_log(spark, root)).where(F.col("split") == "val")
    a = F.col("accuracy")
    return e.groupBy("run_id").agg(
        F.count(a).cast("int").alias("n_epochs"), F.avg(a).alias("mean"), F.min(a).alias("min"),
        F.percentile(a, 0.25).alias("q1"), F.percentile(a, 0.5).alias("median"),
        F.percentile(a, 0.75).alias("q3"), F.max(a).alias("max"))


def run_metrics_long(log: DataFrame) -> DataFrame:
    """Long metrics rows ``(run_id, epoch, split, metric, value, n_rows)``."""
    e = epoch_sums(log)
    return e.select("run_id", "epoch", "split", "n_rows", F.explode(F.array(
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
        F.struct(F.lit("loss").alias("metric"), F.col("mean_loss").alias("value")))).alias("m")
    ).select("run_id", "epoch", "split", "m.metric", "m.value", "n_rows")


def append_metrics(metrics: DataFrame, path: str) -> None:
    """Write metrics into a table partitioned by ``run_id``.

    Only the partitions of runs present in ``metrics`` are replaced (dynamic
    partition overwrite), so a rerun or a restarted run replaces its rows
    and never duplicates them, while other runs' rows stay.
    """
    (metrics.repartition("run_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def append_run_metrics(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append per-epoch accuracy and loss of every run to the metrics table
    and return the table as stored."""
    path = path or job_path(spark, "run_metrics", source=root)
    log = _log(spark, root)
    append_metrics(run_metrics_long(log), path)
    stored = spark.read.schema(
        "epoch int, split string, metric string, value double, n_rows bigint, run_id string"
    ).parquet(path)
    runs = log.select("run_id").distinct()
    return (stored.join(runs, "run_id", "left_semi")
            .select("run_id", "epoch", "split", "metric", "value", "n_rows"))


# -- reference SQL (DuckDB, tables as views) --------------------------------

LATEST_LOG = """
log AS (SELECT DISTINCT ON (run_id, attempt, epoch, batch, split) * FROM train_log),
top AS (SELECT run_id, epoch, max(attempt) AS attempt FROM log GROUP BY run_id, epoch),
l AS (SELECT log.* FROM log JOIN top USING (run_id, epoch, attempt))
"""

EPOCH_METRICS_SQL = f"""
WITH {LATEST_LOG}
SELECT run_id, epoch, split, attempt, count(*) AS n_batches,
       CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_correct) AS BIGINT) AS n_correct,
       sum(n_correct) / sum(n_rows) AS accuracy,
       sum(loss_sum) / sum(CASE WHEN loss_sum IS NOT NULL THEN n_rows END) AS mean_loss,
       count(*) FILTER (WHERE loss_sum IS NULL) AS null_losses
FROM l GROUP BY run_id, epoch, split, attempt
"""

ACCURACY_SQL = f"""
WITH e AS ({EPOCH_METRICS_SQL})
SELECT run_id, split, epoch, n_rows, n_correct, accuracy FROM e
WHERE epoch = (SELECT max(epoch) FROM e AS e2 WHERE e2.run_id = e.run_id)
"""

RUNNING_ACCURACY_SQL = f"""
WITH {LATEST_LOG},
c AS (SELECT run_id, epoch, split, batch,
             CAST(sum(n_rows) OVER w AS BIGINT) AS cum_rows,
             CAST(sum(n_correct) OVER w AS BIGINT) AS cum_correct
      FROM l WINDOW w AS (PARTITION BY run_id, epoch, split ORDER BY batch
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, cum_correct / cum_rows AS running_accuracy FROM c
"""

BEST_SO_FAR_SQL = f"""
WITH e AS ({EPOCH_METRICS_SQL}),
v AS (SELECT run_id, epoch, accuracy AS val_accuracy, mean_loss AS val_loss,
             max(accuracy) OVER w AS best_accuracy, min(mean_loss) OVER w AS best_loss
      FROM e WHERE split = 'val'
      WINDOW w AS (PARTITION BY run_id ORDER BY epoch
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, (SELECT min(v2.epoch) FROM v AS v2 WHERE v2.run_id = v.run_id AND v2.epoch <= v.epoch
           AND v2.val_accuracy = v.best_accuracy) AS best_epoch
FROM v
"""

SCORE_SUMMARY_SQL = f"""
WITH e AS ({EPOCH_METRICS_SQL})
SELECT run_id, CAST(count(accuracy) AS INTEGER) AS n_epochs, avg(accuracy) AS mean,
       min(accuracy) AS min, quantile_cont(accuracy, 0.25) AS q1,
       quantile_cont(accuracy, 0.5) AS median, quantile_cont(accuracy, 0.75) AS q3,
       max(accuracy) AS max
FROM e WHERE split = 'val' GROUP BY run_id
"""
