"""Folders of raw ECG uploads, decoded into one labelled signal per record.

A folder holds a list of its records (``RECORDS``), their labels
(``REFERENCE.csv``) and one MAT file of level 4 per record.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.functions.labels import RHYTHM_LABELS
from sensorspark.session import job_path
from sensorspark.sources.tables import read_table

#: Number formats of a MAT file of level 4, by the tens digit of its type.
NUMBERS = {0: "<f8", 1: "<f4", 2: "<i4", 3: "<i2", 4: "<u2", 5: "u1"}
SIGNAL_FILE = r"\.mat$"


def first_row(content: bytes | None, name: bytes = b"val") -> np.ndarray | None:
    """Row 0 of the matrix called ``name``, or None.

    The whole file must be sound: one that ends within any matrix, or that has
    no such matrix or an empty one, gives None.
    """
    content, at, found = content or b"", 0, None
    while at < len(content):
        if len(content) - at < 20:
            return None
        kind, rows, columns, imaginary, name_length = np.frombuffer(content, "<i4", 5, at).tolist()
        number = NUMBERS.get(kind // 10) if kind % 10 in (0, 1) else None
        if number is None or min(rows, columns, name_length) < 0:
            return None
        start = at + 20 + name_length
        width = np.dtype(number).itemsize
        at = start + rows * columns * width * (2 if imaginary else 1)
        if at > len(content):
            return None
        if found is None and content[start - name_length:start].rstrip(b"\0") == name:
            found = np.frombuffer(content, number, rows * columns, start)[::max(rows, 1)].astype(float)
    return found if found is not None and len(found) else None


def _decode(batches):
    for batch in batches:
        signals = [first_row(content) for content in batch.column("content").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("folder"), batch.column("record_id"), pa.array(signals, pa.list_(pa.float64()))],
            ["folder", "record_id", "signal"])


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _lines(files: DataFrame, name: str) -> DataFrame:
    """``(folder, line)`` for the lines that are not blank of each folder's file ``name``."""
    lines = F.explode(F.split(F.col("content").cast("string"), r"\r\n|\n|\r"))
    return (files.where(F.col("name") == name).select("folder", lines.alias("line"))
            .select("folder", _trimmed(F.col("line")).alias("line")).where("line != ''"))


def decode_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and unlisted files of a table of ``(path, content)``.

    Records are ``(folder, record_id, label, signal, status)``, one per name
    that a folder lists.  ``status`` is the first that applies of ``missing``,
    ``corrupt``, ``unlabelled`` and ``ok``.  Labels are found by name; a name
    with two different labels has none.
    """
    files = (uploads.where(F.col("path").isNotNull()).dropDuplicates(["path"])
             .withColumn("folder", F.regexp_extract("path", r"^(?s)(.*)/[^/]*$", 1))
             .withColumn("name", F.substring_index("path", "/", -1)))
    listed = _lines(files, "RECORDS").select("folder", F.col("line").alias("record_id")).distinct()
    given = F.split("line", ",", 2)
    labels = (_lines(files, "REFERENCE.csv")
              .select("folder", _trimmed(given[0]).alias("record_id"),
                      F.coalesce(_trimmed(F.get(given, F.lit(1))), F.lit("")).alias("label"))
              .groupBy("folder", "record_id").agg(F.min("label").alias("label"), F.max("label").alias("_other"))
              .where(F.col("label").isin(RHYTHM_LABELS) & (F.col("label") == F.col("_other"))).drop("_other"))
    matrices = files.where(F.col("name").rlike(SIGNAL_FILE)).select(
        "folder", F.regexp_replace("name", SIGNAL_FILE, "").alias("record_id"), "content")
    signals = matrices.mapInArrow(_decode, "folder string, record_id string, signal array<double>")
    keys = ["folder", "record_id"]
    status = (F.when(F.col("_found").isNull(), "missing").when(F.col("signal").isNull(), "corrupt")
              .when(F.col("label").isNull(), "unlabelled").otherwise("ok"))
    records = (listed.join(signals.withColumn("_found", F.lit(True)), keys, "left").join(labels, keys, "left")
               .select(*keys, "label", "signal", status.alias("status")))
    return records, matrices.select(keys).join(listed, keys, "left_anti")


def load_record_uploads(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Decode the uploaded folders below ``root``.

    Writes usable records with their signals and the others with their status
    (one folder per status), and the files that no folder lists.
    """
    out_dir = out_dir or job_path(spark, "record_uploads", source=root)
    records, unlisted = decode_uploads(read_table(spark, root, "ecg_files"))
    records.write.mode("overwrite").partitionBy("status").parquet(out_dir + "/records")
    unlisted.write.mode("overwrite").parquet(out_dir + "/unlisted")
    return (spark.read.schema(records.schema).parquet(out_dir + "/records")
            .select("folder", "record_id", "label", "signal", "status"))
