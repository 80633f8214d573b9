"""Queries over ECG records: label merge, ingest, signal operators and the
windowed training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.functions import labels as L
from sensorspark.operators import signals as G
from sensorspark.operators import splits
from sensorspark.session import job_path, scratch_path, staged
from sensorspark.sources import records as R
from sensorspark.sources.tables import read_table

# Window length in samples (10 s at 300 Hz) and base stride of the
# training sets.
WINDOW_SIZE = 3000
BASE_STRIDE = 500
# Stride divisors by class code N, A, O, ~ for the four-class set, and by
# N, A for the clean binary set.
FOUR_CLASS_DIVISORS = [1, 6, 2, 20]
BINARY_DIVISORS = [1, 7]
# Further training sets: class per rhythm code N, A, O, ~ (None leaves the
# records out) and the stride of each class.
PRESETS = {"clean": ([0, 1, None, None], [500, 71]),
           "rest": ([0, 1, 0, 0], [500, 50]),
           "validated": ([0, 1, 2, 3], [500, 83, 250, 25])}
# Filters applied by ``filter_signal``: a first difference and a smoother.
FILTER_BANK = [[1.0, 0.0, -1.0], [0.25, 0.5, 0.25]]
# Attention weights of ``attention_pool``.
ATTENTION_W, ATTENTION_V = 0.01, 1.0


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Current rhythm label of each record as a four-class code and an
    atrial-fibrillation flag."""
    cur = R.current_labels(spark, root)
    return cur.select("record_id", "label", "code",
                      (F.col("label") == "A").cast("int").alias("is_af"))


def label_revision_merge(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Upsert revised labels into the current-label table.

    The table stores a mergeable state per record (its valid versions and
    the labels of the highest one), so merging the same rows again, or the
    rows in any order or in batches, gives the same table.  Rejected rows go
    to a quarantine table.  Returns the current labels of this input's
    records.
    """
    path = path or job_path(spark, "current_labels", source=root)
    clean = R.clean_labels(read_table(spark, root, "record_labels"))
    clean.where(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(path + "/quarantine")
    new_state = R.label_state(clean)
    state_path = path + "/state"
    try:
        old = spark.read.parquet(state_path)
        merged = R.merge_states(old, new_state)
    except Exception as exc:  # first merge: no table yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        merged = new_state
    staged = scratch_path(spark, "label-state")
    merged.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(state_path)
    state = spark.read.parquet(state_path).join(
        clean.where("valid").select("record_id").distinct(), "record_id", "left_semi")
    return R.current_from_state(state)


def ingest_signal_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate records against the manifest and labels.

    Writes ok records with their signals as a table, the rest to a
    quarantine table with their status, and the listed ids that have no
    record.  Returns one status row per distinct record id.
    """
    out_dir = out_dir or job_path(spark, "signal_records", source=root)
    recs = R.records(spark, root)
    listed = R.manifest(spark, root).withColumn("_listed", F.lit(True))
    labels = R.current_labels(spark, root).select("record_id", "label")
    j = recs.join(listed, "record_id", "left").join(labels, "record_id", "left")
    status = (F.when(F.col("conflict"), F.lit("conflict"))
              .when(F.col("_listed").isNull(), F.lit("unlisted"))
              .when(F.col("label").isNull(), F.lit("unlabelled"))
              .when(F.col("signal").isNull(), F.lit("undecodable"))
              .when(F.size("signal") == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    table = j.select("record_id", "label",
                     F.when(~F.col("conflict"), F.size("signal")).cast("int").alias("n_samples"),
                     status.alias("status"), "signal")
    table.write.mode("overwrite").partitionBy("status").parquet(out_dir + "/records")
    stored = spark.read.parquet(out_dir + "/records")
    (R.manifest(spark, root).join(recs, "record_id", "left_anti")
     .write.mode("overwrite").parquet(out_dir + "/missing"))
    return stored.select("record_id", "label", "n_samples", "status")


def filter_labels(spark: SparkSession, root: str) -> DataFrame:
    """Records whose current label is normal (0) or atrial fibrillation (1)."""
    r = R.labelled_records(spark, root).where(F.col("label").isin("N", "A"))
    return r.select("record_id", "code", F.size("signal").alias("n_samples"))


def zscore_records(spark: SparkSession, root: str) -> DataFrame:
    """Each record standardised by its own mean and population deviation."""
    r = R.records(spark, root).where(F.col("signal").isNotNull() & ~F.col("conflict"))
    return G.zscore(r, "signal").select("record_id", "signal")


def slide_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows of 3000 samples with the four-class strides 500, 83, 250, 25."""
    r = R.labelled_records(spark, root)
    w = G.slide_windows(r, "signal", "code", WINDOW_SIZE,
                        G.class_strides(BASE_STRIDE, FOUR_CLASS_DIVISORS))
    return w.select("record_id", F.col("code").alias("label"), "start", "window")


def _signals(spark: SparkSession, root: str) -> DataFrame:
    return R.records(spark, root).where(
        F.col("signal").isNotNull() & ~F.col("conflict")).select("record_id", "signal")


def filter_signal(spark: SparkSession, root: str, stride: int = 2) -> DataFrame:
    """Each record through each filter of the bank with stride 2 and zero
    'same' padding."""
    r = _signals(spark, root).where(F.size("signal") > 0)
    banks = F.array(*[F.struct(F.lit(i).alias("filter"),
                               G.filter_signal("signal", k, stride).alias("values"))
                      for i, k in enumerate(FILTER_BANK)])
    return r.select("record_id", F.inline(banks))


def max_downsample(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Each record max-pooled in blocks of k with zero padding."""
    r = _signals(spark, root).where(F.size("signal") > 0)
    return r.select("record_id", G.max_downsample("signal", k).alias("values"))


def segment_pool(spark: SparkSession, root: str, seg: int = 300) -> DataFrame:
    """Segment means of each record; uneven lengths are rejected."""
    r = _signals(spark, root)
    means = G.segment_means("signal", seg)
    return r.select("record_id",
                    F.when(means.isNull(), F.lit("uneven")).otherwise(F.lit("ok")).alias("status"),
                    means.alias("means"))


def attention_pool(spark: SparkSession, root: str, seg: int = 300) -> DataFrame:
    """One attention-pooled value per record from its segment means."""
    r = _signals(spark, root).select("record_id", G.segment_means("signal", seg).alias("m"))
    r = r.where(F.col("m").isNotNull())
    return r.select("record_id", F.size("m").cast("int").alias("n_segments"),
                    G.attention_pool("m", ATTENTION_W, ATTENTION_V).alias("pooled"))


def three_way_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Labelled records split 80/10/10 into train, validation and test."""
    r = R.labelled_records(spark, root).select("record_id")
    return splits.three_way_split(r, "record_id", 0.2, 0.5, seed).select("record_id", "split")


def shard_split(spark: SparkSession, root: str, shards: int = 10, seed: int = 42) -> DataFrame:
    """Normal and AF records dealt into client shards, each split 80/20."""
    r = R.labelled_records(spark, root).where(F.col("label").isin("N", "A")).select("record_id")
    return splits.shard_split(r, "record_id", shards, 0.2, seed).select("record_id", "shard", "split")


def _spread(records: DataFrame, name: str) -> DataFrame:
    """Store records in enough parts to keep all cores busy: their windows take far more room than they do."""
    parts = 4 * records.sparkSession.sparkContext.defaultParallelism
    return staged(records.repartition(parts, "record_id"), name)


def _write_windows(windows: DataFrame, records: DataFrame, by: list[str], path: str) -> None:
    """Write ``windows``, cut from the stored ``records``, with a folder for each value of ``by``.

    Each folder is written by itself, as Spark would otherwise sort all windows by
    ``by``.  Neighbouring windows share most samples: stored plainly, the repeats
    lie where the codec finds them.
    """
    windows.where(F.lit(False)).write.mode("overwrite").partitionBy(*by).parquet(path)
    for row in records.select(*by).distinct().collect():  # a few folder names
        part = windows
        for name in by:
            part = part.where(F.col(name) == row[name]).drop(name)
        (part.write.mode("append").option("compression", "zstd").option("parquet.enable.dictionary", "false")
         .parquet("/".join([path, *[f"{name}={row[name]}" for name in by]])))


def prepare_signal_dataset(spark: SparkSession, root: str, out_dir: str | None = None,
                           seed: int = 42) -> DataFrame:
    """Four-class training windows: scaled records, a tenth of records held
    out as 'test', class-dependent strides.  Writes the windows partitioned
    by split and window counts per split and label."""
    out_dir = out_dir or job_path(spark, "signal_dataset", source=root)
    r = R.labelled_records(spark, root, listed=True)
    r = _spread(splits.holdout_split(r, "record_id", 0.1, seed, held="test", rest="train"), "split-records")
    w = G.slide_windows(G.zscore(r, "signal"), "signal", "code", WINDOW_SIZE,
                        G.class_strides(BASE_STRIDE, FOUR_CLASS_DIVISORS))
    out = w.select("record_id", "split", F.col("code").alias("label"), "start", "window")
    _write_windows(out, r, ["split"], out_dir + "/windows")
    stored = spark.read.schema(out.schema).parquet(out_dir + "/windows")
    (stored.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_windows"))
     .write.mode("overwrite").parquet(out_dir + "/counts"))
    return stored.select("record_id", "split", "label", "start", "window")


def signal_dataset_presets(spark: SparkSession, root: str, out_dir: str | None = None,
                           seed: int = 42) -> DataFrame:
    """Three further training sets: clean binary, atrial fibrillation against
    the rest, and four classes with a validation part.

    Records are split by id alone; the signals are read once for all sets.
    Writes the windows by preset and split, and record and window counts."""
    out_dir = out_dir or job_path(spark, "signal_presets", source=root)
    records = staged(R.labelled_records(spark, root, listed=True), "labelled-records")
    parts = []
    for name, (classes, strides) in PRESETS.items():
        label = F.element_at(F.array(*[F.lit(c).cast("int") for c in classes]), F.col("code") + 1)
        ids = records.select("record_id", label.alias("label")).where("label is not null")
        ids = (splits.three_way_split(ids, "record_id", 0.2, 0.5, seed) if name == "validated" else
               splits.holdout_split(ids, "record_id", 0.1, seed, held="test", rest="train"))
        stride = F.element_at(F.array(*[F.lit(s) for s in strides]), F.col("label") + 1)
        parts.append(ids.select("record_id", F.lit(name).alias("preset"), "split", "label", stride.alias("stride")))
    chosen = parts[0].unionByName(parts[1]).unionByName(parts[2])
    chosen = _spread(records.select("record_id", "signal").join(chosen.hint("merge"), "record_id"), "chosen-records")
    w = G.slide_windows(G.zscore(chosen, "signal"), "signal", "label", WINDOW_SIZE, F.col("stride"))
    out = w.select("preset", "record_id", "split", "label", "start", "window")
    _write_windows(out, chosen, ["preset", "split"], out_dir + "/windows")
    stored = spark.read.schema(out.schema).parquet(out_dir + "/windows").select(out.columns)
    (stored.groupBy("preset", "split", "label", "record_id").count().groupBy("preset", "split", "label")
     .agg(F.count("*").alias("n_records"), F.sum("count").alias("n_windows"))
     .write.mode("overwrite").parquet(out_dir + "/counts"))
    return stored


def sharded_signal_dataset(spark: SparkSession, root: str, out_dir: str | None = None,
                           shards: int = 10, seed: int = 42) -> DataFrame:
    """Clean binary windows spread over client shards, each split 80/20;
    written as one folder per shard and split."""
    out_dir = out_dir or job_path(spark, "sharded_dataset", source=root)
    r = R.labelled_records(spark, root, listed=True).where(F.col("label").isin("N", "A"))
    r = _spread(splits.shard_split(r, "record_id", shards, 0.2, seed), "shard-records")
    w = G.slide_windows(G.zscore(r, "signal"), "signal", "code", WINDOW_SIZE,
                        G.class_strides(BASE_STRIDE, BINARY_DIVISORS))
    out = w.select("record_id", "shard", "split", F.col("code").alias("label"), "start", "window")
    _write_windows(out, r, ["shard", "split"], out_dir + "/windows")
    stored = spark.read.schema(out.schema).parquet(out_dir + "/windows")
    return stored.select("record_id", F.col("shard").cast("int"), "split", "label", "start", "window")


# -- reference SQL (DuckDB, tables as views) --------------------------------

CURRENT_LABELS = """
cl AS (SELECT DISTINCT trim(record_id) AS record_id, upper(trim(label)) AS label, version
       FROM record_labels WHERE upper(trim(label)) IN ('N', 'A', 'O', '~')),
topv AS (SELECT record_id, max(version) AS version FROM cl GROUP BY record_id),
cur AS (SELECT record_id, min(label) AS label FROM cl JOIN topv USING (record_id, version)
        GROUP BY record_id HAVING count(DISTINCT label) = 1)
"""

ENCODE_LABELS_SQL = f"""
WITH {CURRENT_LABELS}
SELECT record_id, label,
       CASE label WHEN 'N' THEN 0 WHEN 'A' THEN 1 WHEN 'O' THEN 2 WHEN '~' THEN 3 END AS code,
       CASE WHEN label = 'A' THEN 1 ELSE 0 END AS is_af
FROM cur
"""
