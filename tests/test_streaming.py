"""The streaming jobs end in the same table as the batch computation, and a
rerun on the same checkpoint changes nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from sensorspark.operators import sensors as S
from sensorspark.sources.tables import SCHEMAS, read_table
from sensorspark.streaming import readings as stream


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_dedupe_matches_batch_and_survives_rerun(spark, sf001):
    out_dir = tempfile.mkdtemp(prefix="stream-test-")
    first = stream.stream_readings_dedupe(spark, sf001, out_dir=out_dir)
    cols = ["session_id", "seq", "received_at", "acc_x", "gyro_z"]
    want = _rows(S.samples(read_table(spark, sf001, "readings")), cols)
    assert _rows(first, cols) == want
    again = stream.stream_readings_dedupe(spark, sf001, out_dir=out_dir)
    assert _rows(again, cols) == want


def test_minute_stats_count_every_sample_once(spark, sf001):
    out_dir = tempfile.mkdtemp(prefix="stream-test-")
    stats = stream.stream_minute_stats(spark, sf001, out_dir=out_dir)
    total = stats.agg({"n": "sum", "dropped": "sum"}).first()
    n_samples = S.samples(read_table(spark, sf001, "readings")).count()
    assert total["sum(n)"] + total["sum(dropped)"] == n_samples
    assert stats.select("subject_id", "minute").distinct().count() == stats.count()


def test_batches_late_copies_and_a_stop_equal_the_batch_result(spark, sf001):
    """Readings arrive in several files; the second run of a batch replaces the first."""
    readings = read_table(spark, sf001, "readings").orderBy("received_at", "session_id", "seq").toArrow()
    root, out_dir = tempfile.mkdtemp(prefix="stream-test-"), tempfile.mkdtemp(prefix="stream-test-")
    os.makedirs(f"{root}/readings.parquet")
    size = len(readings) // 5 + 1
    parts = [readings.slice(i * size, size) for i in range(5)]
    # A late second copy of samples that an earlier batch holds.
    parts[4] = pa.concat_tables([parts[4], parts[0].slice(0, 50).set_column(
        readings.schema.get_field_index("received_at"), "received_at",
        pa.array([parts[4]["received_at"][-1].as_py()] * 50, readings.schema.field("received_at").type))])

    def add(i):
        pq.write_table(parts[i], f"{root}/readings.parquet/part-{i}.parquet")

    for i in range(3):
        add(i)
        stream.stream_minute_stats(spark, root, out_dir=out_dir)
    # As after a stop between writing a batch and committing it.
    third = spark.read.schema(SCHEMAS["readings"]).parquet(f"{root}/readings.parquet/part-2.parquet")
    stream.publish_minutes(third, 2, out_dir)
    add(3)
    add(4)
    got = stream.stream_minute_stats(spark, root, out_dir=out_dir, files_per_trigger=1)
    want = stream.minute_stats(S.samples(read_table(spark, root, "readings")))
    exact = ["subject_id", "minute", "n", "dropped", "max_gyro"]
    key = lambda row: tuple(str(v) for v in row)
    assert sorted(_rows_of(got, exact), key=key) == sorted(_rows_of(want, exact), key=key)
    samples = stream.run_dedupe(spark, stream.reading_stream(spark, root, 1), out_dir + "/again", out_dir + "/_again")
    cols = ["session_id", "seq", "received_at"]
    assert _rows(samples, cols) == _rows(S.samples(read_table(spark, root, "readings")), cols)


def _rows_of(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]
