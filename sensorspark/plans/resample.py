"""Rebalancing queries for the sitting/standing specialist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.functions import labels as L
from sensorspark.operators import resampling as RS
from sensorspark.sources.tables import complete, windows


def specialist_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid windows with complete features, labelled 1 (sitting),
    2 (standing) or 0 (any other activity)."""
    w = windows(spark, root)
    return (w.where(L.valid_activity("activity") & complete(F.col("features")))
            .select("window_id", L.focus("activity").alias("label"), "features"))


def adasyn(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Adaptive synthetic oversampling of the specialist's three classes."""
    return RS.adasyn(specialist_rows(spark, root), seed).select(*RS.OUT_COLS)


def smote(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Synthetic rows spread evenly over each smaller class."""
    return RS.smote(specialist_rows(spark, root), seed).select(*RS.OUT_COLS)


def replace_class_rows(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Training windows with the original sitting and standing rows swapped
    for their oversampled sets (originals plus synthetic rows); every other
    activity keeps its original rows and codes."""
    w = windows(spark, root).where(L.valid_activity("activity") & complete(F.col("features")))
    grown = RS.adasyn(specialist_rows(spark, root), seed).where(F.col("label") > 0)
    kept = w.where(~F.col("activity").isin(L.SITTING, L.STANDING)).select(
        "window_id", F.lit(None).cast("long").alias("parent_id"), "activity", "features",
        F.lit(False).alias("synthetic"))
    swapped = grown.select("window_id", "parent_id", L.restore("label").alias("activity"),
                           "features", "synthetic")
    return kept.unionByName(swapped)
