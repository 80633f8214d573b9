"""ECG records, manifest and revised rhythm labels.

Label rows are revised over time.  The current label of a record is the
one of its highest version among valid rows (trimmed, upper-cased N, A, O
or ~); when that version holds two different labels the record has none.
All of it is one two-stage hash aggregate per record id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.functions import labels as L
from sensorspark.sources.tables import read_table


def clean_labels(raw: DataFrame) -> DataFrame:
    """``(record_id, label, version, labeled_at, valid)`` with trimmed ids and
    normalised labels; exact repeats once."""
    return raw.distinct().select(
        F.trim("record_id").alias("record_id"),
        L.clean_rhythm("label").alias("label"), "version", "labeled_at",
    ).withColumn("valid", F.col("label").isNotNull())


def label_state(clean: DataFrame) -> DataFrame:
    """Per record: its valid versions, and the labels and latest time of the
    highest one.  This state merges associatively, so batches can be folded
    in any order."""
    valid = clean.where("valid")
    per_version = valid.groupBy("record_id", "version").agg(
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max("labeled_at").alias("labeled_at"))
    return per_version.groupBy("record_id").agg(
        F.array_sort(F.collect_set("version")).alias("versions"),
        F.max(F.struct("version", "labels", "labeled_at")).alias("top"))


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two label states record by record."""
    u = a.unionByName(b)
    both = u.groupBy("record_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"),
        F.max(F.col("top.version")).alias("_v"),
        F.collect_list("top").alias("_tops"))
    tops = F.filter("_tops", lambda t: t["version"] == F.col("_v"))
    merged_top = F.struct(
        F.col("_v").alias("version"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(tops, lambda t: t["labels"])))).alias("labels"),
        F.array_max(F.transform(tops, lambda t: t["labeled_at"])).alias("labeled_at"))
    return both.select("record_id", "versions", merged_top.alias("top"))


def current_from_state(state: DataFrame) -> DataFrame:
    """The current-label table: label null on conflict."""
    conflict = F.size("top.labels") > 1
    return state.select(
        "record_id",
        F.when(~conflict, F.col("top.labels")[0]).alias("label"),
        F.col("top.version").alias("version"),
        F.col("top.labeled_at").alias("labeled_at"),
        F.size("versions").cast("int").alias("n_versions"),
        conflict.alias("conflict"))


def current_labels(spark: SparkSession, root: str) -> DataFrame:
    """``(record_id, label, code)`` for records with one current valid label."""
    cur = current_from_state(label_state(clean_labels(read_table(spark, root, "record_labels"))))
    return cur.where(~F.col("conflict")).select(
        "record_id", "label", L.rhythm_code("label").alias("code"))


def records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records by trimmed id: ``(record_id, signal, conflict)``.

    Copies of a record count once; rows of one id whose signals differ are
    marked ``conflict`` (compared through a 64-bit hash of the signal).
    """
    raw = read_table(spark, root, "ecg_records").select(
        F.trim("record_id").alias("record_id"), "signal")
    h = F.coalesce(F.xxhash64("signal"), F.lit(0))
    return raw.groupBy("record_id").agg(
        F.first("signal").alias("signal"),
        (F.min(h) != F.max(h)).alias("conflict"),
        F.max(F.col("signal").isNull().cast("int")).alias("_anynull"),
        F.min(F.col("signal").isNull().cast("int")).alias("_allnull"),
    ).select("record_id",
             F.when(F.col("_anynull") == F.col("_allnull"), F.col("signal")).alias("signal"),
             (F.col("conflict") | (F.col("_anynull") != F.col("_allnull"))).alias("conflict"))


def manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "record_manifest").select(
        F.trim("record_id").alias("record_id")).distinct()


def labelled_records(spark: SparkSession, root: str, listed: bool = False) -> DataFrame:
    """Records with a non-null signal and one current valid label:
    ``(record_id, signal, label, code)``."""
    r = records(spark, root).where(F.col("signal").isNotNull() & ~F.col("conflict"))
    if listed:
        r = r.join(manifest(spark, root), "record_id", "left_semi")
    return r.join(current_labels(spark, root), "record_id").select(
        "record_id", "signal", "label", "code")
