"""Filtered motion signals and the 561 features of each window of readings.

Readings are filtered by their place in time, so a gap never joins samples that
are far apart: every filter averages the samples that are present around a
place, by weights that are all positive.  It reaches ``HALO`` samples at most.
Sessions are therefore cut into chunks with that much of their neighbours, and
a chunked session gives what one pass would.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorspark.operators.sensors import RATE_HZ, STEP, WINDOW
from sensorspark.sources.tables import SENSOR_CHANNELS

#: Samples of a chunk, a whole number of window steps.
CHUNK = 64 * STEP
#: Weights that keep 1/sqrt(2) of a 20 Hz wave at 50 samples a second, and of a 0.3 Hz wave.
NOISE_WEIGHTS = np.array([0.081, 0.838, 0.081])
GRAVITY_WEIGHTS = np.hanning(123)[1:-1]
#: How far a feature looks: median, noise filter, gravity filter and derivative.
HALO = 1 + 1 + len(GRAVITY_WEIGHTS) // 2 + 1
#: Less than any sensor resolves; what varies less is constant.
TINY = 1e-9
AR_ORDER = 4
#: First and last bin of the bands in which the energy of a spectrum is measured.
BANDS = [(i, i + width) for width, end in ((8, 64), (16, 64), (24, 48)) for i in range(0, end, width)]
SIGNALS = ["body_acc_x", "body_acc_y", "body_acc_z", "grav_acc_x", "grav_acc_y", "grav_acc_z",
           "gyro_x", "gyro_y", "gyro_z"]


def _smoothed(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted mean of the samples around each one; missing samples stay missing."""
    present = ~np.isnan(values)
    total = np.convolve(np.where(present, values, 0.0), weights, "same")
    weight = np.convolve(present.astype(float), weights, "same")
    return np.where(present, total / np.where(present, weight, 1.0), np.nan)


def _median_of_three(values: np.ndarray) -> np.ndarray:
    """Median of each sample and its neighbours; missing ones count as the sample itself."""
    before, after = np.append(np.nan, values[:-1]), np.append(values[1:], np.nan)
    return np.median([np.where(np.isnan(before), values, before), values,
                      np.where(np.isnan(after), values, after)], 0)


def separate(readings: np.ndarray) -> np.ndarray:
    """Body acceleration, gravity and rotation (nine columns) of readings on a full time grid.

    ``readings`` has a row for each place in time and six columns, with NaN
    where a value is missing.
    """
    calm = np.stack([_smoothed(_median_of_three(v), NOISE_WEIGHTS) for v in readings.T], 1)
    gravity = np.stack([_smoothed(v, GRAVITY_WEIGHTS) for v in calm[:, :3].T], 1)
    body = calm[:, :3] - gravity
    body[np.abs(body) < TINY] = 0.0
    return np.concatenate([body, gravity, calm[:, 3:]], 1)


def _derivative(signals: np.ndarray) -> np.ndarray:
    """Change per second from the sample before; after a gap, to the sample that follows."""
    change = np.diff(signals, axis=0) * RATE_HZ
    edge = np.full((1, signals.shape[1]), np.nan)
    back, ahead = np.concatenate([edge, change]), np.concatenate([change, edge])
    return np.where(np.isnan(back), ahead, back)


def _where(kept: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.where(kept, values, np.nan)


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a / b``, undefined where ``b`` is nought."""
    return _where(b != 0, a / np.where(b != 0, b, 1.0))


def burg_coefficients(signals: np.ndarray, order: int = AR_ORDER) -> np.ndarray:
    """Autoregression coefficients of each row by Burg's method; none for constant rows."""
    ahead = behind = signals - signals.mean(1, keepdims=True)
    found = np.empty((len(signals), 0))
    for _ in range(order):
        a, b = ahead[:, 1:], behind[:, :-1]
        energy = (a * a + b * b).sum(1, keepdims=True)
        k = -2 * (a * b).sum(1, keepdims=True) / np.where(energy > 0, energy, 1.0)
        found = np.concatenate([found + k * found[:, ::-1], k], 1)
        ahead, behind = a + k * b, b + k * a
    return _where(np.ptp(signals, 1)[:, None] > TINY, -found)


def _summary(s: np.ndarray) -> list[np.ndarray]:
    """What every signal (windows, samples, axes) is described by, in time or frequency."""
    low, middle, high = np.percentile(s, [25, 50, 75], axis=1)
    energy = (s ** 2).mean(1)
    share = _ratio(s ** 2, (s ** 2).sum(1, keepdims=True))
    disorder = -(share * np.log(np.where(share > 0, share, 1.0))).sum(1) / np.log(s.shape[1])
    return [s.mean(1), s.std(1), np.median(np.abs(s - middle[:, None]), axis=1), s.max(1), s.min(1),
            np.abs(s).mean(1).sum(1, keepdims=True), energy, high - low, disorder]


def _in_time(s: np.ndarray) -> list[np.ndarray]:
    """Summary, autoregression, and the correlation of each pair of axes."""
    windows, samples, axes = s.shape
    rows = s.transpose(0, 2, 1).reshape(-1, samples)
    out = [*_summary(s), burg_coefficients(rows).reshape(windows, -1)]
    if axes == 3:
        apart = s - s.mean(1, keepdims=True)
        spread = np.where(np.ptp(s, 1) > TINY, s.std(1), 0.0)
        out += [_ratio((apart[..., i] * apart[..., j]).mean(1), spread[:, i] * spread[:, j])[:, None]
                for i, j in ((0, 1), (0, 2), (1, 2))]
    return out


def _in_frequency(s: np.ndarray) -> list[np.ndarray]:
    """Summary, peak, mean frequency, shape and, for three axes, band energies of the spectrum."""
    m = np.abs(np.fft.rfft(s, axis=1))[:, :s.shape[1] // 2]
    apart, spread = m - m.mean(1, keepdims=True), m.std(1)
    shape = np.stack([_ratio((apart ** 3).mean(1), spread ** 3), _ratio((apart ** 4).mean(1), spread ** 4)], 2)
    bins = np.arange(m.shape[1])[:, None]
    out = [*_summary(m), m.argmax(1).astype(float), _ratio((m * bins).sum(1), m.sum(1)), shape.reshape(len(m), -1)]
    if m.shape[2] == 3:
        out += [np.stack([(m[:, i:j, axis] ** 2).mean(1) for i, j in BANDS], 1) for axis in range(3)]
    return out


def _angle(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Angle between vectors in radians, a row each."""
    cosine = _ratio((a * b).sum(1), np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
    return np.arccos(np.clip(cosine, -1, 1))[:, None]


def features(body: np.ndarray, gravity: np.ndarray, gyro: np.ndarray, body_jerk: np.ndarray,
             gyro_jerk: np.ndarray) -> np.ndarray:
    """The 561 features of each window, from its signals (windows, samples, axes).

    In order: the five signals and their magnitudes in time, then the spectra of
    body acceleration, its jerk and rotation, those of the magnitudes but
    gravity's, and angles with gravity.  What is undefined is NaN.
    """
    def size(signals: np.ndarray) -> np.ndarray:
        return np.linalg.norm(signals, axis=2, keepdims=True)

    out = []
    for signals in (body, gravity, body_jerk, gyro, gyro_jerk):
        out += _in_time(signals)
    for signals in (body, gravity, body_jerk, gyro, gyro_jerk):
        out += _in_time(size(signals))
    for signals in (body, body_jerk, gyro):
        out += _in_frequency(signals)
    for signals in (body, body_jerk, gyro, gyro_jerk):
        out += _in_frequency(size(signals))
    down = gravity.mean(1)
    out += [_angle(signals.mean(1), down) for signals in (body, body_jerk, gyro, gyro_jerk)]
    out += [_angle(np.broadcast_to(axis, down.shape), down) for axis in np.eye(3)]
    return np.concatenate(out, 1)


def _chunks(samples: DataFrame, chunk: int, after: int):
    """Samples by chunk, each with ``after`` samples that follow it and the filters' reach around both."""
    first = F.greatest(F.floor((F.col("seq") - after - HALO) / chunk), F.lit(0))
    return (samples.select("session_id", "seq", *SENSOR_CHANNELS, F.explode(F.sequence(
        first, F.floor((F.col("seq") + HALO) / chunk))).alias("chunk")).groupBy("session_id", "chunk"))


def _grid(table: pa.Table, start: int, stop: int) -> np.ndarray:
    """Readings at every place from ``start`` to ``stop``, NaN where there are none."""
    grid = np.full((stop - start, len(SENSOR_CHANNELS)), np.nan)
    place = table["seq"].to_numpy() - start
    for i, channel in enumerate(SENSOR_CHANNELS):
        grid[place, i] = table[channel].to_numpy()
    return grid


def filtered_samples(samples: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Body acceleration, gravity and rotation of every sample, without noise.

    Missing values stay null; other channels and samples do not suffer.
    """
    def run(table: pa.Table) -> pa.Table:
        begin = table["chunk"][0].as_py() * chunk
        signals = separate(_grid(table, begin - HALO, begin + chunk + HALO))
        place = table["seq"].to_numpy()
        own = place[(place >= begin) & (place < begin + chunk)]
        columns = [pa.array(v, from_pandas=True) for v in signals[own - begin + HALO].T]
        return pa.table([pa.array([table["session_id"][0].as_py()] * len(own), pa.int64()), pa.array(own), *columns],
                        ["session_id", "seq", *SIGNALS])

    return _chunks(samples, chunk, 0).applyInArrow(
        run, "session_id long, seq long, " + ", ".join(f"{name} double" for name in SIGNALS))


def window_features(samples: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``(session_id, window_no, features)`` for every window whose samples are all complete.

    Window k covers the samples from ``64 k`` on.  ``chunk`` must be a multiple of 64.
    """
    def run(table: pa.Table) -> pa.Table:
        number = table["chunk"][0].as_py()
        begin = number * chunk - HALO
        readings = _grid(table, begin, begin + chunk + STEP + 2 * HALO)
        signals = separate(readings)
        signals = np.concatenate([signals, _derivative(signals[:, :3]), _derivative(signals[:, 6:])], 1)
        place = HALO + np.arange(0, chunk, STEP)[:, None] + np.arange(WINDOW)
        whole = np.flatnonzero(~np.isnan(readings).any(1)[place].any(1))
        body, gravity, gyro, body_jerk, gyro_jerk = np.split(signals[place[whole]], 5, axis=2)
        found = features(body, gravity, gyro, body_jerk, gyro_jerk) if len(whole) else np.empty((0, 561))
        lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, 561, dtype=np.int32),
                                         pa.array(found.ravel(), from_pandas=True))
        return pa.table([pa.array([table["session_id"][0].as_py()] * len(whole), pa.int64()),
                         pa.array(whole + number * (chunk // STEP)), lists], ["session_id", "window_no", "features"])

    return _chunks(samples, chunk, STEP).applyInArrow(run, "session_id long, window_no long, features array<double>")
