"""Raw 50 Hz readings: deduplication, segment labels, windows and features.

Readings arrive in chunks, out of order, sometimes twice.  A sample is a
distinct ``(session_id, seq)``; its earliest-received copy stands for it.
All per-sample work keys on ``(session_id, seq)`` and all per-window work on
``(session_id, window_no)``, so one long session (one volunteer records
far more than others) is spread over many tasks instead of one.  Windows
hold at most 128 samples, so collecting a window's samples into one array
is bounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorspark.sources.tables import ACC, GYRO, SENSOR_CHANNELS

RATE_HZ = 50.0
WINDOW = 128
STEP = 64
SATURATION_G = 16.0


def samples(readings: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per ``(session_id, seq)``: the copy received first.

    A hash aggregate with map-side combine: copies meet at one task per key,
    never a whole session.  ``with_counts`` adds ``n_copies``.
    """
    payload = ["received_at", "subject_id", "ts", *SENSOR_CHANNELS]
    agg = [F.min(F.struct(*[F.col(c) for c in payload])).alias("_s")]
    if with_counts:
        agg.append(F.count(F.lit(1)).alias("n_copies"))
    out = readings.groupBy("session_id", "seq").agg(*agg)
    cols = ["session_id", "seq", *[F.col("_s." + c).alias(c) for c in payload]]
    if with_counts:
        cols.append("n_copies")
    return out.select(*cols)


def magnitude(cols: list[str]) -> Column:
    """Euclidean norm; null if any component is null."""
    total = None
    for c in cols:
        sq = F.col(c) * F.col(c)
        total = sq if total is None else total + sq
    return F.sqrt(total)


def label_samples(smp: DataFrame, segments: DataFrame, bucket: int = 1024) -> DataFrame:
    """Attach the covering segment's activity and id to every sample.

    The range condition ``start_seq <= seq <= end_seq`` is turned into an
    equi-join on ``(session_id, seq div bucket)``: each segment is copied to
    the few buckets it spans.  Among covering segments the one with the
    largest ``start_seq`` wins, then the smaller ``segment_id``.
    """
    segs = segments.dropDuplicates(["segment_id"]).where(F.col("end_seq") >= F.col("start_seq"))
    segs = segs.select(
        "session_id", "segment_id", "activity", "start_seq", "end_seq",
        F.explode(F.sequence(F.floor(F.col("start_seq") / bucket).cast("long"),
                             F.floor(F.col("end_seq") / bucket).cast("long"))).alias("_b"))
    s = smp.withColumn("_b", F.floor(F.col("seq") / bucket).cast("long"))
    cond = ((s["session_id"] == segs["session_id"]) & (s["_b"] == segs["_b"])
            & (segs["start_seq"] <= s["seq"]) & (s["seq"] <= segs["end_seq"]))
    j = s.join(segs, cond, "left").select(
        s["session_id"], s["seq"], s["subject_id"], s["ts"],
        F.struct(segs["start_seq"].alias("st"), (-segs["segment_id"]).alias("nid"),
                 segs["activity"].alias("activity"), segs["segment_id"].alias("segment_id")
                 ).alias("_w"))
    best = j.groupBy("session_id", "seq").agg(
        F.first("subject_id").alias("subject_id"), F.first("ts").alias("ts"),
        F.max("_w").alias("_w"))
    return best.select("session_id", "seq", "subject_id", "ts",
                       F.col("_w.activity").alias("activity"),
                       F.col("_w.segment_id").alias("segment_id"))


def window_rows(smp: DataFrame) -> DataFrame:
    """Each sample under the (up to two) half-overlapping windows that hold it:
    window ``k`` covers ``seq`` in ``[64k, 64k + 127]``."""
    k = F.floor(F.col("seq") / STEP).cast("long")
    ks = F.filter(F.array(k, k - 1), lambda x: x >= 0)
    return smp.withColumn("window_no", F.explode(ks))


def session_bounds(smp: DataFrame) -> DataFrame:
    return smp.groupBy("session_id").agg(
        F.max("seq").alias("max_seq"), F.first("subject_id").alias("subject_id"))


def complete_windows(smp: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """Windows whose 128 samples are all present, as one row each with the
    samples in ``seq`` order: ``(session_id, window_no, subject_id, rows)``.

    ``channels`` restricts the sensor values carried in ``rows``.
    """
    channels = channels or SENSOR_CHANNELS
    rows = window_rows(smp)
    grouped = rows.groupBy("session_id", "window_no").agg(
        F.first("subject_id").alias("subject_id"),
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.struct("seq", *channels))).alias("rows"))
    return grouped.where(F.col("_n") == WINDOW).drop("_n")


def channel_values(rows: str, channel: str) -> Column:
    return F.transform(rows, lambda r: r[channel])


def _sorted_at(sorted_vals: Column, n: Column, p: float) -> Column:
    """Linear interpolation at position ``p (n - 1)`` of sorted values."""
    pos = F.lit(p) * (n - 1)
    lo = F.floor(pos).cast("int")
    hi = F.least(lo + 1, n - 1)
    frac = pos - lo
    a = F.element_at(sorted_vals, lo + 1)
    b = F.element_at(sorted_vals, hi + 1)
    return a + frac * (b - a)


def array_stats(df: DataFrame, vals: str, prefix: str = "") -> DataFrame:
    """Add n, mean, sd (population), median, mad, min, max, energy and iqr of
    an array of values (nulls ignored); all null when there are none.

    Intermediate statistics get their own columns so that lambdas never
    recompute an aggregate per element.
    """
    v = F.filter(vals, lambda x: x.isNotNull())
    out = df.withColumn("_v", v).withColumn("_n", F.size("_v"))
    n = F.col("_n")
    has = n > 0
    out = out.withColumn("_s", F.array_sort("_v"))
    out = out.withColumn("_mean", F.when(has, F.aggregate("_v", F.lit(0.0), lambda a, x: a + x) / n))
    out = out.withColumn("_med", F.when(has, _sorted_at(F.col("_s"), n, 0.5)))
    out = out.withColumn("_dev", F.array_sort(F.transform("_v", lambda x: F.abs(x - F.col("_med")))))
    out = out.select(
        "*",
        n.cast("int").alias(prefix + "n"),
        F.col("_mean").alias(prefix + "mean"),
        F.when(has, F.sqrt(F.aggregate("_v", F.lit(0.0), lambda a, x: a + (x - F.col("_mean")) * (x - F.col("_mean"))) / n)).alias(prefix + "sd"),
        F.col("_med").alias(prefix + "median"),
        F.when(has, _sorted_at(F.col("_dev"), n, 0.5)).alias(prefix + "mad"),
        F.when(has, F.element_at("_s", 1)).alias(prefix + "min"),
        F.when(has, F.element_at("_s", -1)).alias(prefix + "max"),
        F.when(has, F.aggregate("_v", F.lit(0.0), lambda a, x: a + x * x) / n).alias(prefix + "energy"),
        F.when(has, _sorted_at(F.col("_s"), n, 0.75) - _sorted_at(F.col("_s"), n, 0.25)).alias(prefix + "iqr"),
    )
    return out.drop("_v", "_n", "_s", "_mean", "_med", "_dev")


def per_channel(windows: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """One row per ``(session_id, window_no, channel)`` with its 128 values."""
    channels = channels or SENSOR_CHANNELS
    arr = F.array(*[F.struct(F.lit(c).alias("channel"), channel_values("rows", c).alias("vals"))
                    for c in channels])
    return windows.select("session_id", "window_no", "subject_id", F.inline(arr))


# -- frequency domain and autoregression: numpy over Arrow batches ---------

@F.pandas_udf(T.ArrayType(T.DoubleType()))
def dft_magnitudes(vals: pd.Series) -> pd.Series:
    """|DFT| of each 128-sample window for bins 0..63 (mean not removed),
    computed for a whole Arrow batch at once."""
    out = pd.Series([None] * len(vals), dtype=object)
    ok = [i for i, v in enumerate(vals) if v is not None and len(v) > 0]
    if ok:
        x = np.stack([np.asarray(vals.iloc[i], dtype=float) for i in ok])
        mags = np.abs(np.fft.fft(x, axis=1))[:, : x.shape[1] // 2]
        for j, i in enumerate(ok):
            out.iloc[i] = mags[j]
    return out


def burg(x: np.ndarray, order: int) -> np.ndarray | None:
    """Burg's method: coefficients ``a`` with ``x_t ~ sum_k a_k x_(t-k)``.

    Returns None for a constant input.
    """
    x = np.asarray(x, dtype=float)
    if not len(x) or x.min() == x.max():
        return None
    x = x - x.mean()
    f = x.copy()
    b = x.copy()
    a = np.zeros(0)
    for m in range(order):
        ef = f[m + 1:]
        eb = b[m:-1]
        den = np.dot(ef, ef) + np.dot(eb, eb)
        if den == 0:
            k = 0.0
        else:
            k = -2.0 * np.dot(ef, eb) / den
        a = np.concatenate([a + k * a[::-1], [k]]) if m else np.array([k])
        f_new = ef + k * eb
        b_new = eb + k * ef
        f[m + 1:] = f_new
        b[m + 1:] = b_new
    return -a


def burg_udf(order: int):
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _burg(vals: pd.Series) -> pd.Series:
        out = []
        for v in vals:
            c = None if v is None else burg(v, order)
            out.append(None if c is None else c.tolist())
        return pd.Series(out, dtype=object)
    return _burg
