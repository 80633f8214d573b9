"""Rows with features are never broadcast, however small Spark takes them to be."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorspark.operators import splits


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    return spark.range(8).select(F.col("id").alias("window_id"), (F.col("id") % 3).alias("subject_id"),
                                 F.array(F.rand(1), F.rand(2)).alias("features"))


def plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_folds_are_broadcast_to_the_rows(spark, rows):
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # no side is small enough by itself
    try:
        found = splits.group_folds(rows, "subject_id", k=2)
        assert "SortMergeJoin" not in plan(found)
        assert found.count() == 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
