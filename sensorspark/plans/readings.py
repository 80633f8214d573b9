"""Queries over raw readings: quality, labels, windows and sensor features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.operators import sensors as S
from sensorspark.sources.tables import ACC, GYRO, SENSOR_CHANNELS, read_table

# Bin ranges of the eight spectral bands: 0-7, 8-15, ..., 56-63.
N_BANDS, BAND_WIDTH = 8, 8
AR_ORDER = 4


def _samples(spark: SparkSession, root: str, with_counts: bool = False) -> DataFrame:
    return S.samples(read_table(spark, root, "readings"), with_counts)


def _any_null(cols: list[str]):
    return F.greatest(*[F.col(c).isNull() for c in cols])


def reading_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per session: repeats, gaps, drop-outs, saturation and late arrival."""
    s = _samples(spark, root, with_counts=True)
    sat = F.greatest(*[F.abs(F.col(c)) >= S.SATURATION_G for c in ACC])
    late = F.col("received_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR")
    g = s.groupBy("session_id").agg(
        F.min("subject_id").alias("subject_id"),
        F.sum("n_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_samples"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count_if(_any_null(GYRO)).alias("gyro_nulls"),
        F.count_if(_any_null(ACC)).alias("acc_nulls"),
        F.count_if(F.coalesce(sat, F.lit(False))).alias("saturated"),
        F.count_if(late).alias("late"),
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    return g.select(
        "session_id", "subject_id", "n_rows", "n_samples",
        (F.col("n_rows") - F.col("n_samples")).alias("n_repeats"), "first_seq", "last_seq",
        (F.col("last_seq") - F.col("first_seq") + 1 - F.col("n_samples")).alias("n_missing"),
        "gyro_nulls", "acc_nulls", "saturated", "late", "start_ts", "end_ts")


def label_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every sample with the activity of the segment that covers it."""
    segs = read_table(spark, root, "activity_segments")
    return S.label_samples(_samples(spark, root), segs)


def subject_activity_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds per volunteer, day and labelled activity (null if unlabelled)."""
    lab = label_readings(spark, root)
    return (lab.groupBy("subject_id", F.to_date("ts").alias("day"), "activity")
            .agg(F.count(F.lit(1)).alias("samples"))
            .withColumn("seconds", F.col("samples") / S.RATE_HZ))


def sensor_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every 128-sample half-overlapping window of each session, with how
    many of its samples are present and complete."""
    s = _samples(spark, root)
    complete = F.greatest(*[F.col(c).isNull() for c in SENSOR_CHANNELS]) == F.lit(False)
    counts = S.window_rows(s).groupBy("session_id", "window_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_present"),
        F.count_if(complete).cast("int").alias("n_complete"),
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    grid = S.session_bounds(s).where(F.col("max_seq") >= S.WINDOW - 1).select(
        "session_id", "subject_id",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.floor((F.col("max_seq") - (S.WINDOW - 1)) / S.STEP).cast("long"))
                  ).alias("window_no"))
    return (grid.join(counts, ["session_id", "window_no"], "left")
            .select("session_id", "subject_id", "window_no",
                    (F.col("window_no") * S.STEP).alias("start_seq"),
                    F.coalesce("n_present", F.lit(0)).alias("n_present"),
                    F.coalesce("n_complete", F.lit(0)).alias("n_complete"),
                    (F.coalesce("n_complete", F.lit(0)) == S.WINDOW).alias("complete"),
                    "start_ts", "end_ts"))


def jerk_and_magnitude(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: acceleration and rotation magnitudes and the jerk of each
    acceleration axis from the sample at ``seq - 1``."""
    s = _samples(spark, root)
    prev = s.select("session_id", (F.col("seq") + 1).alias("seq"),
                    *[F.col(c).alias("_p_" + c) for c in ACC])
    j = s.join(prev, ["session_id", "seq"], "left")
    return j.select(
        "session_id", "seq", S.magnitude(ACC).alias("acc_mag"), S.magnitude(GYRO).alias("gyro_mag"),
        *[((F.col(c) - F.col("_p_" + c)) * S.RATE_HZ).alias("jerk_" + c[-1]) for c in ACC])


def window_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Time-domain statistics of each channel over each complete window."""
    w = S.per_channel(S.complete_windows(_samples(spark, root)))
    st = S.array_stats(w, "vals")
    return st.select("session_id", "window_no", "channel", "n", "mean", "sd", "median", "mad",
                     "min", "max", "energy", "iqr")


def _clean_channel_windows(spark: SparkSession, root: str) -> DataFrame:
    w = S.per_channel(S.complete_windows(_samples(spark, root)))
    return w.where(F.forall("vals", lambda x: x.isNotNull()))


def spectral_features(spark: SparkSession, root: str) -> DataFrame:
    """Peak bin, mean frequency and eight band energies of each channel over
    each complete window."""
    w = _clean_channel_windows(spark, root).withColumn("m", S.dft_magnitudes("vals"))
    idx = F.sequence(F.lit(0), F.lit(63))
    total = F.aggregate("m", F.lit(0.0), lambda a, x: a + x)
    weighted = F.aggregate(F.zip_with("m", idx, lambda x, f: x * f), F.lit(0.0), lambda a, x: a + x)
    bands = F.array(*[
        F.aggregate(F.slice("m", b * BAND_WIDTH + 1, BAND_WIDTH), F.lit(0.0), lambda a, x: a + x * x)
        for b in range(N_BANDS)])
    return w.select(
        "session_id", "window_no", "channel",
        (F.array_position("m", F.array_max("m")) - 1).cast("int").alias("peak_bin"),
        F.when(total > 0, weighted / total).alias("mean_freq"),
        bands.alias("bands"))


def ar_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Order-4 Burg coefficients of each channel over each complete window."""
    w = _clean_channel_windows(spark, root)
    return w.select("session_id", "window_no", "channel",
                    S.burg_udf(AR_ORDER)("vals").alias("coefs"))


def gravity_angles(spark: SparkSession, root: str) -> DataFrame:
    """Angles of each window's mean acceleration to the device axes and to
    the session's mean acceleration."""
    s = _samples(spark, root).where(F.col("acc_x").isNotNull() & F.col("acc_y").isNotNull()
                                    & F.col("acc_z").isNotNull())
    sess = s.groupBy("session_id").agg(*[F.avg(c).alias("s" + c[-1]) for c in ACC])
    win = (S.window_rows(s).groupBy("session_id", "window_no")
           .agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias("w" + c[-1]) for c in ACC])
           .where(F.col("_n") == S.WINDOW))
    j = win.join(sess, "session_id")
    wn = F.sqrt(F.col("wx") ** 2 + F.col("wy") ** 2 + F.col("wz") ** 2)
    sn = F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2)

    def angle(dot, norm):
        return F.when(norm > 0, F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot / norm))))

    dot_s = F.col("wx") * F.col("sx") + F.col("wy") * F.col("sy") + F.col("wz") * F.col("sz")
    return j.select("session_id", "window_no",
                    angle(F.col("wx"), wn).alias("angle_x"), angle(F.col("wy"), wn).alias("angle_y"),
                    angle(F.col("wz"), wn).alias("angle_z"), angle(dot_s, wn * sn).alias("angle_session"))


def approx_magnitude_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of acceleration
    magnitude per volunteer (rank error about 1/accuracy)."""
    s = _samples(spark, root).where(F.col("acc_x").isNotNull() & F.col("acc_y").isNotNull()
                                    & F.col("acc_z").isNotNull())
    q = F.percentile_approx(S.magnitude(ACC), [0.5, 0.9, 0.99], accuracy)
    g = s.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("subject_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))



# -- reference SQL (DuckDB, tables as views) --------------------------------

FIRST_COPIES = """
s AS (SELECT DISTINCT ON (session_id, seq) * FROM readings
      ORDER BY session_id, seq, received_at, subject_id, ts, acc_x, acc_y, acc_z,
               gyro_x, gyro_y, gyro_z)
"""

READING_QUALITY_REPORT_SQL = f"""
WITH {FIRST_COPIES},
n AS (SELECT session_id, count(*) AS n_rows FROM readings GROUP BY session_id)
SELECT session_id, min(subject_id) AS subject_id, min(n.n_rows) AS n_rows, count(*) AS n_samples,
       min(n.n_rows) - count(*) AS n_repeats, min(seq) AS first_seq, max(seq) AS last_seq,
       max(seq) - min(seq) + 1 - count(*) AS n_missing,
       count(*) FILTER (WHERE gyro_x IS NULL OR gyro_y IS NULL OR gyro_z IS NULL) AS gyro_nulls,
       count(*) FILTER (WHERE acc_x IS NULL OR acc_y IS NULL OR acc_z IS NULL) AS acc_nulls,
       count(*) FILTER (WHERE abs(acc_x) >= 16 OR abs(acc_y) >= 16 OR abs(acc_z) >= 16) AS saturated,
       count(*) FILTER (WHERE received_at > ts + INTERVAL 1 HOUR) AS late,
       min(ts) AS start_ts, max(ts) AS end_ts
FROM s JOIN n USING (session_id) GROUP BY session_id
"""

LABEL_READINGS_SQL = f"""
WITH {FIRST_COPIES},
seg AS (SELECT DISTINCT ON (segment_id) * FROM activity_segments),
m AS (SELECT s.session_id, s.seq, s.subject_id, s.ts, g.activity, g.segment_id,
             row_number() OVER (PARTITION BY s.session_id, s.seq
                                ORDER BY g.start_seq DESC NULLS LAST, g.segment_id) AS rk
      FROM s LEFT JOIN seg g ON g.session_id = s.session_id
                            AND s.seq BETWEEN g.start_seq AND g.end_seq)
SELECT session_id, seq, subject_id, ts, activity, segment_id FROM m WHERE rk = 1
"""

SUBJECT_ACTIVITY_TIME_SQL = f"""
WITH lab AS ({LABEL_READINGS_SQL})
SELECT subject_id, CAST(ts AS DATE) AS day, activity, count(*) AS samples, count(*) / 50.0 AS seconds
FROM lab GROUP BY ALL
"""

JERK_AND_MAGNITUDE_SQL = f"""
WITH {FIRST_COPIES}
SELECT a.session_id, a.seq,
       sqrt(a.acc_x * a.acc_x + a.acc_y * a.acc_y + a.acc_z * a.acc_z) AS acc_mag,
       sqrt(a.gyro_x * a.gyro_x + a.gyro_y * a.gyro_y + a.gyro_z * a.gyro_z) AS gyro_mag,
       (a.acc_x - p.acc_x) * 50.0 AS jerk_x, (a.acc_y - p.acc_y) * 50.0 AS jerk_y,
       (a.acc_z - p.acc_z) * 50.0 AS jerk_z
FROM s a LEFT JOIN s p ON p.session_id = a.session_id AND p.seq = a.seq - 1
"""

WINDOW_MEMBERS = """
x AS (SELECT *, seq // 64 AS window_no FROM {src}
      UNION ALL SELECT *, seq // 64 - 1 AS window_no FROM {src} WHERE seq >= 64)
"""

SENSOR_WINDOWS_SQL = f"""
WITH {FIRST_COPIES},
b AS (SELECT session_id, min(subject_id) AS subject_id, max(seq) AS max_seq FROM s GROUP BY session_id),
g AS (SELECT session_id, subject_id, CAST(unnest(range(0, (max_seq - 127) // 64 + 1)) AS BIGINT) AS window_no
      FROM b WHERE max_seq >= 127),
{WINDOW_MEMBERS.format(src="s")},
c AS (SELECT session_id, window_no, count(*) AS n_present,
             count(*) FILTER (WHERE acc_x IS NOT NULL AND acc_y IS NOT NULL AND acc_z IS NOT NULL
                              AND gyro_x IS NOT NULL AND gyro_y IS NOT NULL AND gyro_z IS NOT NULL)
                 AS n_complete,
             min(ts) AS start_ts, max(ts) AS end_ts
      FROM x GROUP BY session_id, window_no)
SELECT g.session_id, g.subject_id, g.window_no, g.window_no * 64 AS start_seq,
       CAST(coalesce(c.n_present, 0) AS INTEGER) AS n_present,
       CAST(coalesce(c.n_complete, 0) AS INTEGER) AS n_complete,
       coalesce(c.n_complete, 0) = 128 AS complete, c.start_ts, c.end_ts
FROM g LEFT JOIN c USING (session_id, window_no)
"""

GRAVITY_ANGLES_SQL = f"""
WITH {FIRST_COPIES},
a AS (SELECT * FROM s WHERE acc_x IS NOT NULL AND acc_y IS NOT NULL AND acc_z IS NOT NULL),
sess AS (SELECT session_id, avg(acc_x) AS sx, avg(acc_y) AS sy, avg(acc_z) AS sz
         FROM a GROUP BY session_id),
{WINDOW_MEMBERS.format(src="a")},
w AS (SELECT session_id, window_no, avg(acc_x) AS wx, avg(acc_y) AS wy, avg(acc_z) AS wz
      FROM x GROUP BY session_id, window_no HAVING count(*) = 128),
j AS (SELECT *, sqrt(wx * wx + wy * wy + wz * wz) AS wn, sqrt(sx * sx + sy * sy + sz * sz) AS sn
      FROM w JOIN sess USING (session_id))
SELECT session_id, window_no,
       CASE WHEN wn > 0 THEN acos(greatest(-1.0, least(1.0, wx / wn))) END AS angle_x,
       CASE WHEN wn > 0 THEN acos(greatest(-1.0, least(1.0, wy / wn))) END AS angle_y,
       CASE WHEN wn > 0 THEN acos(greatest(-1.0, least(1.0, wz / wn))) END AS angle_z,
       CASE WHEN wn * sn > 0 THEN acos(greatest(-1.0, least(1.0,
            (wx * sx + wy * sy + wz * sz) / (wn * sn)))) END AS angle_session
FROM j
"""

WINDOW_STATISTICS_SQL = f"""
WITH {FIRST_COPIES},
{WINDOW_MEMBERS.format(src="s")},
full_windows AS (SELECT session_id, window_no FROM x GROUP BY session_id, window_no
                 HAVING count(*) = 128),
v AS (SELECT session_id, window_no,
             unnest(['acc_x', 'acc_y', 'acc_z', 'gyro_x', 'gyro_y', 'gyro_z']) AS channel,
             unnest([acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z]) AS value
      FROM x JOIN full_windows USING (session_id, window_no)),
m AS (SELECT session_id, window_no, channel, quantile_cont(value, 0.5) AS med
      FROM v GROUP BY ALL)
SELECT session_id, window_no, channel, CAST(count(value) AS INTEGER) AS n, avg(value) AS mean,
       stddev_pop(value) AS sd, min(med) AS median, quantile_cont(abs(value - med), 0.5) AS mad,
       min(value) AS min, max(value) AS max, avg(value * value) AS energy,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
FROM v JOIN m USING (session_id, window_no, channel)
GROUP BY session_id, window_no, channel
"""
