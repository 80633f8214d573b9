"""Headerless text files of one value per line, matched to rows by line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorspark.functions import labels as L
from sensorspark.operators.ranking import key_positions
from sensorspark.session import staged

#: A line without a value.
MISSING = "NA"


def numbered_values(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, value)`` of a text file, or of a folder of ordered parts.

    Spark splits large files, so lines are counted per split; only the splits'
    sizes are put in order, and each line adds its split's offset.
    """
    lines = staged(spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id")), "lines")
    # Ids are consecutive within a split, since one task reads it from start to end.
    splits = lines.groupBy("file", "start").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "start", (F.coalesce(F.sum("n").over(before), F.lit(0))
                                              - F.col("first") + 1).alias("offset"))
    return lines.join(offsets, ["file", "start"]).select((F.col("id") + F.col("offset")).alias("line_no"), "value")


def align_prediction_files(windows: DataFrame, files: dict[str, str]) -> DataFrame:
    """Give each value of the prediction files back to its window.

    ``files`` maps ``binary``, ``base``, ``specialist`` and ``confidence`` to
    paths; line i of each belongs to the i-th distinct ``window_id``.  A file
    with another number of lines is refused with a ``ValueError``.
    """
    spark = windows.sparkSession
    ids = windows.select("window_id").where("window_id is not null").distinct()
    out = staged(key_positions(ids, "window_id", pos_col="_at")
                 .select((F.col("_at") + 1).alias("line_no"), "window_id"), "window-lines")
    expected = out.count()
    for name, path in files.items():
        values = staged(numbered_values(spark, path), name)
        if values.count() != expected:
            raise ValueError(f"{path} has {values.count()} lines for {expected} windows")
        value = F.when(F.trim("value") != MISSING, F.trim("value"))
        out = out.join(values.select("line_no", value.alias(name)), "line_no")
    return out.select("line_no", "window_id", F.col("binary").cast("int"), F.col("base").cast("int"),
                      L.restore(F.col("specialist").cast("int")).alias("specialist"),
                      F.col("confidence").cast("double"))
