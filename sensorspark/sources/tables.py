"""Explicit schemas and readers for the project's tables.

Every reader passes a fixed ``StructType`` so nothing is inferred, and
Parquet column pruning and predicate pushdown reach the scan.  Feature
columns ``f1``..``f561`` are folded into one ``array<double>`` as early as
possible: a single array column keeps whole-stage code generation alive
(it stops above 100 fields) and lets window and join operators move one
value instead of 561.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_FEATURES = 561
FEATURE_COLS = [f"f{i}" for i in range(1, N_FEATURES + 1)]
SENSOR_CHANNELS = ["acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z"]
ACC = ["acc_x", "acc_y", "acc_z"]
GYRO = ["gyro_x", "gyro_y", "gyro_z"]

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def window_schema(labelled: bool) -> T.StructType:
    head = [("window_id", _L), ("subject_id", _L)]
    if labelled:
        head.append(("activity", _I))
    return _schema(*head, *[(c, _D) for c in FEATURE_COLS])


SCHEMAS: dict[str, T.StructType] = {
    "activity_codes": _schema(("code", _I), ("name", _S), ("kind", _S)),
    "readings": _schema(
        ("subject_id", _L), ("session_id", _L), ("seq", _L), ("ts", _TS),
        ("received_at", _TS), *[(c, _D) for c in SENSOR_CHANNELS]),
    "activity_segments": _schema(
        ("segment_id", _L), ("session_id", _L), ("subject_id", _L),
        ("activity", _I), ("start_seq", _L), ("end_seq", _L)),
    "activity_windows": window_schema(True),
    "unlabeled_windows": window_schema(False),
    "model_outputs": _schema(
        ("run_id", _S), ("model", _S), ("epoch", _I), ("window_id", _L),
        ("prediction", _I), ("scores", T.ArrayType(_D))),
    "train_log": _schema(
        ("run_id", _S), ("attempt", _I), ("epoch", _I), ("batch", _I),
        ("split", _S), ("n_rows", _I), ("n_correct", _I), ("loss_sum", _D),
        ("logged_at", _TS)),
    "ecg_records": _schema(
        ("record_id", _S), ("recorded_at", _TS), ("signal", T.ArrayType(_D))),
    "ecg_files": _schema(("path", _S), ("content", T.BinaryType())),
    "record_manifest": _schema(("record_id", _S)),
    "record_labels": _schema(
        ("record_id", _S), ("label", _S), ("version", _I), ("labeled_at", _TS)),
}

# Columns whose equality makes two rows copies of each other, per table.
# Deduplicating on the key hashes a few columns instead of every column.
COPY_KEYS: dict[str, list[str]] = {
    "activity_windows": ["window_id"],
    "unlabeled_windows": ["window_id"],
    "activity_segments": ["segment_id"],
    "train_log": ["run_id", "attempt", "epoch", "batch", "split"],
    "ecg_records": ["record_id"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its fixed schema."""
    from sensorspark.session import ship_package

    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_distinct(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with exact repeats counted once.

    Tables whose rows are copies whenever a key matches are deduplicated on
    that key (a cheap hash aggregate); others fall back to full-row
    ``distinct``.
    """
    df = read_table(spark, root, name)
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df.distinct()


def features_array(cols: list[str] | None = None) -> Column:
    """``array<double>`` of the feature columns in order."""
    return F.array(*[F.col(c) for c in (cols or FEATURE_COLS)])


def complete(features: Column) -> Column:
    """True when no element of the array is null or NaN."""
    return F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x))


def windows(spark: SparkSession, root: str, labelled: bool = True) -> DataFrame:
    """Distinct windows as ``(window_id, subject_id[, activity], features)``."""
    name = "activity_windows" if labelled else "unlabeled_windows"
    head = ["window_id", "subject_id"] + (["activity"] if labelled else [])
    # Folded first: copies are dropped with one value to carry instead of 561.
    return read_table(spark, root, name).select(*head, features_array().alias("features")).dropDuplicates(COPY_KEYS[name])
