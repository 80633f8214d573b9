"""How new volunteers' windows differ from the training windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorspark.functions.arrays import all_finite
from sensorspark.session import staged
from sensorspark.sources.tables import N_FEATURES, windows


def _cells(rows: DataFrame, train: int) -> DataFrame:
    """One row per finite cell; ``train`` and ``new`` say which table it counts for."""
    cells = rows.select(F.posexplode("features").alias("f", "value"))
    return cells.where(all_finite(F.array("value"))).select(
        "f", "value", F.lit(train).alias("train"), F.lit(1 - train).alias("new"))


def distribution_distance(counts: DataFrame) -> DataFrame:
    """Largest distance of the two distributions of each ``f``, as ``ks``.

    ``counts`` holds ``(f, value, train, new)`` with one row per distinct
    value.  Values are dealt into ordered ranges and summed within each; only
    the ranges' totals are put in order per feature.
    """
    ranges = staged(counts.repartitionByRange("f", "value").withColumn("part", F.spark_partition_id()), "ranges")
    sides = ("train", "new")
    totals = ranges.groupBy("f", "part").agg(*[F.sum(s).alias(f"{s}_here") for s in sides])
    before = Window.partitionBy("f").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("f", "part", *[
        c for s in sides for c in (F.coalesce(F.sum(f"{s}_here").over(before), F.lit(0)).alias(f"{s}_before"),
                                   F.sum(f"{s}_here").over(Window.partitionBy("f")).alias(f"{s}_all"))])
    upto = Window.partitionBy("f", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    sums = ranges.select("f", "part", *[F.sum(s).over(upto).alias(s) for s in sides]).join(totals, ["f", "part"])
    share = {s: (F.col(s) + F.col(f"{s}_before")) / F.when(F.col(f"{s}_all") > 0, F.col(f"{s}_all")) for s in sides}
    return sums.groupBy("f").agg(F.max(F.abs(share["train"] - share["new"])).alias("ks"))


def feature_shift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: counts, means and deviations in the labelled and the
    unlabelled windows, the shift of the mean in training deviations, and the
    exact Kolmogorov-Smirnov distance.  Cells without a finite value are left out."""
    cells = staged(_cells(windows(spark, root), 1).unionByName(_cells(windows(spark, root, labelled=False), 0)),
                   "cells")
    aggregates = []
    for side in ("train", "new"):
        value = F.when(F.col(side) == 1, F.col("value"))
        flat = F.min(value) == F.max(value)
        aggregates += [F.count(value).alias(f"n_{side}"),
                       F.when(flat, F.min(value)).otherwise(F.avg(value)).alias(f"mean_{side}"),
                       F.when(flat, 0.0).otherwise(F.stddev_pop(value)).alias(f"sd_{side}")]
    stats = cells.groupBy("f").agg(*aggregates)
    counts = cells.groupBy("f", "value").agg(F.sum("train").alias("train"), F.sum("new").alias("new"))
    features = spark.range(N_FEATURES).select(F.col("id").cast("int").alias("f"))
    return features.join(stats, "f", "left").join(distribution_distance(counts), "f", "left").select(
        F.concat(F.lit("f"), F.col("f") + 1).alias("feature"),
        *[F.coalesce(f"n_{s}", F.lit(0)).cast("long").alias(f"n_{s}") for s in ("train", "new")],
        "mean_train", "mean_new", "sd_train", "sd_new",
        ((F.col("mean_new") - F.col("mean_train")) / F.when(F.col("sd_train") > 0, F.col("sd_train"))).alias("shift"),
        "ks")


# -- reference SQL (DuckDB, tables as views) --------------------------------

_SIDE = """SELECT {train} AS train, feature, value FROM (
  UNPIVOT (SELECT DISTINCT ON (window_id) COLUMNS('^f[0-9]+$') FROM {table}) ON COLUMNS(*) INTO NAME feature VALUE value)
  WHERE isfinite(value)"""
FEATURE_SHIFT_SQL = f"""
WITH cells AS ({_SIDE.format(train=1, table="activity_windows")}
               UNION ALL {_SIDE.format(train=0, table="unlabeled_windows")}),
stats AS (SELECT feature, count(*) FILTER (train = 1) AS n_train, count(*) FILTER (train = 0) AS n_new,
                 avg(value) FILTER (train = 1) AS mean_train, avg(value) FILTER (train = 0) AS mean_new,
                 stddev_pop(value) FILTER (train = 1) AS sd_train, stddev_pop(value) FILTER (train = 0) AS sd_new
          FROM cells GROUP BY feature),
steps AS (SELECT feature, sum(train) OVER upto AS a, sum(1 - train) OVER upto AS b FROM cells
          WINDOW upto AS (PARTITION BY feature ORDER BY value))
SELECT stats.*, (mean_new - mean_train) / sd_train AS shift, max(abs(a / n_train - b / n_new)) AS ks
FROM stats JOIN steps USING (feature) GROUP BY ALL
"""
