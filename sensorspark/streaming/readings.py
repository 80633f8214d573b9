"""Structured Streaming jobs over raw readings.

Every micro-batch is written to folders of its own, named by the batch and
the day of the samples.  A batch that runs again after a stop replaces just
those folders, so no earlier batch can be lost or counted twice, and the work
of a batch grows with the batch and the days it touches, not with the table.
Readers keep the copy of each sample that was received first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.operators import sensors as S
from sensorspark.session import job_path, ship_package
from sensorspark.sources.tables import ACC, GYRO, SCHEMAS, SENSOR_CHANNELS, table_path

SAMPLE_COLS = ["subject_id", "session_id", "seq", "ts", "received_at", *SENSOR_CHANNELS]
SAMPLE_LOG = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["readings"]]
                       + ["batch long", "day date"])
MINUTE_COLS = ["subject_id", "minute", "n", "dropped", "mean_acc", "max_gyro"]
MINUTE_LOG = ("subject_id long, minute timestamp_ntz, n long, dropped long, mean_acc double, max_gyro double, "
              "batch long")
CLOCK_LOG = "clock timestamp_ntz, batch long"
#: Minutes after the start of a minute within which its samples are on time.
ON_TIME_MINUTES = 61


def reading_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The readings below ``root`` as a stream, whether they are a file or a folder."""
    ship_package(spark)
    reader = spark.readStream.schema(SCHEMAS["readings"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    table = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, "readings"))
    files = table.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(table) and files.getFileStatus(table).isDirectory():
        return reader.parquet(table_path(root, "readings"))
    # A file stream watches a folder; the glob keeps it to the readings files.
    return reader.option("pathGlobFilter", "readings*.parquet").parquet(root)


def _write_batch(rows: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    """Write one batch's part of a log, in place of what the same batch wrote before."""
    folder = f"{path}/batch={batch_id}"
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(*partitions) if partitions else writer).parquet(folder)


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def append_samples(batch: DataFrame, batch_id: int, table: str) -> None:
    """Add a micro-batch to the sample log, without its own repeats."""
    first = S.samples(batch).select(*SAMPLE_COLS, F.to_date("ts").alias("day"))
    _write_batch(first, batch_id, table, "day")


def _drain(source: DataFrame, each_batch, checkpoint: str) -> None:
    """Run the stream until no input is left."""
    (source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_dedupe(spark: SparkSession, source: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Drain the stream into the sample log; returns one row per sample."""
    _drain(source, lambda batch, batch_id: append_samples(batch, batch_id, table), checkpoint)
    return S.samples(_read_log(spark, table, SAMPLE_LOG)).select(*SAMPLE_COLS)


def stream_readings_dedupe(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean sample table: one row per ``(session_id, seq)``, the copy
    received first; no sample is dropped for lateness."""
    out_dir = out_dir or job_path(spark, "sample_log", source=root)
    return run_dedupe(spark, reading_stream(spark, root), out_dir + "/samples", out_dir + "/_checkpoint")


def _minute(ts: str = "ts") -> Column:
    return F.date_trunc("minute", ts).cast("timestamp_ntz")


def _due(minute: Column) -> Column:
    """The last moment at which a sample of the minute is on time."""
    return minute + F.make_dt_interval(mins=F.lit(ON_TIME_MINUTES))


def minute_stats(samples: DataFrame) -> DataFrame:
    """Per volunteer and minute: on-time and late samples, and the mean
    acceleration and largest rotation magnitude of those on time."""
    on_time = F.col("received_at") <= _due(_minute())
    return samples.groupBy("subject_id", _minute().alias("minute")).agg(
        F.count_if(on_time).alias("n"), F.count_if(~on_time).alias("dropped"),
        F.avg(F.when(on_time, S.magnitude(ACC))).alias("mean_acc"),
        F.max(F.when(on_time, S.magnitude(GYRO))).alias("max_gyro"))


def publish_minutes(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Publish the minutes that this batch completes, and new late counts.

    The clock is the latest arrival so far.  A minute is complete once the
    clock has passed its last on-time moment; after that only its late samples
    are counted on.  Only the days of those minutes are read again.
    """
    spark = batch.sparkSession
    append_samples(batch, batch_id, out_dir + "/samples")
    log = _read_log(spark, out_dir + "/samples", SAMPLE_LOG).where(F.col("batch") <= batch_id)
    mine = log.where(F.col("batch") == batch_id)
    before = None
    if batch_id > 0:
        before = (_read_log(spark, out_dir + "/clock", CLOCK_LOG).where(F.col("batch") < batch_id)
                  .agg(F.max("clock")).first()[0])
    latest = mine.agg(F.max("received_at")).first()[0]
    clock = max((t for t in (before, latest) if t is not None), default=None)
    _write_batch(spark.createDataFrame([(clock,)], "clock timestamp_ntz"), batch_id, out_dir + "/clock")

    passed = _due(_minute()) < F.lit(clock).cast("timestamp_ntz")
    changed = mine.where(passed).select("subject_id", _minute().alias("minute"))
    if before is not None:
        # Minutes that became due since the last batch; their days bound what is read.
        ended = passed & (_due(_minute()) >= F.lit(before).cast("timestamp_ntz"))
        first_day = F.to_date(F.lit(before).cast("timestamp_ntz") - F.make_dt_interval(mins=F.lit(ON_TIME_MINUTES)))
        changed = changed.unionByName(log.where((F.col("day") >= first_day) & ended)
                                      .select("subject_id", _minute().alias("minute")))
    changed = changed.distinct().withColumn("day", F.to_date("minute"))
    rows = log.withColumn("minute", _minute()).join(changed, ["subject_id", "minute", "day"], "left_semi")
    _write_batch(minute_stats(S.samples(rows)), batch_id, out_dir + "/minutes")


def stream_minute_stats(spark: SparkSession, root: str, out_dir: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Minute summaries per volunteer, with samples up to an hour late.

    The minutes that are complete are published as the stream runs (the
    highest batch holds a minute's current late count).  The result adds those
    still open when the input ends.
    """
    out_dir = out_dir or job_path(spark, "minute_log", source=root)
    _drain(reading_stream(spark, root, files_per_trigger),
           lambda batch, batch_id: publish_minutes(batch, batch_id, out_dir), out_dir + "/_checkpoint")
    latest = F.max_by(F.struct(*MINUTE_COLS[2:]), "batch").alias("s")
    published = (_read_log(spark, out_dir + "/minutes", MINUTE_LOG).groupBy("subject_id", "minute").agg(latest)
                 .select("subject_id", "minute", "s.*"))
    clock = _read_log(spark, out_dir + "/clock", CLOCK_LOG).agg(F.max("clock")).first()[0]
    open_since = F.lit(clock).cast("timestamp_ntz") - F.make_dt_interval(mins=F.lit(ON_TIME_MINUTES))
    still_open = (_read_log(spark, out_dir + "/samples", SAMPLE_LOG)
                  .where((F.col("day") >= F.to_date(open_since)) & (_minute() >= open_since)))
    return published.unionByName(minute_stats(S.samples(still_open))).select(*MINUTE_COLS)
