"""Filters and window features of raw readings: gaps, chunks, laws and single values."""

from __future__ import annotations

import numpy as np
import pytest

from sensorspark.operators import motion
from sensorspark.operators.sensors import burg
from sensorspark.sources.tables import SENSOR_CHANNELS

SCHEMA = "session_id long, seq long, " + ", ".join(f"{c} double" for c in SENSOR_CHANNELS)


@pytest.fixture(scope="module")
def readings() -> dict[int, np.ndarray]:
    """Invented sessions: moving with gaps and nulls, and lying still."""
    rng = np.random.default_rng(5)
    t = np.arange(1500)[:, None]
    moving = np.sin(t / np.array([9, 7, 11, 5, 6, 8])) * 0.4 + rng.normal(size=(1500, 6)) / 20
    moving[:, :3] += [0.2, -0.9, 0.3]
    moving[400:700] = np.nan  # no samples at all
    moving[900:905, 3:] = np.nan
    return {7: moving, 8: np.tile([0.6, 0.0, -0.8, 0.1, 0.0, 0.0], (300, 1))}


@pytest.fixture(scope="module")
def samples(spark, readings):
    rows = [(session, i, *[None if np.isnan(v) else float(v) for v in row]) for session, values in readings.items()
            for i, row in enumerate(values) if not np.isnan(row).all()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_filters_do_not_depend_on_chunks_or_gaps(samples, readings):
    found = []
    for chunk in (4096, 128):
        rows = motion.filtered_samples(samples, chunk).collect()
        assert len(rows) == 1200 + 300
        found.append({(r.session_id, r.seq): [np.nan if v is None else v for v in r[2:]] for r in rows})
    keys = sorted(found[0])
    whole, cut = (np.array([f[k] for k in keys]) for f in found)
    np.testing.assert_allclose(whole, cut, atol=1e-12)
    assert np.isnan(whole).sum() == 5 * 3
    # Samples before a gap do not change when those after it do.
    alone = motion.separate(readings[7][:400])
    np.testing.assert_allclose(alone, whole[:400], atol=1e-12)
    np.testing.assert_allclose(whole[-300:, :3], 0, atol=0)
    np.testing.assert_allclose(whole[-300:, 3:6], readings[8][:, :3], atol=1e-12)


def test_filters_pass_slow_waves_and_stop_fast_ones():
    t = np.arange(4000) / 50
    for weights, corner in ((motion.NOISE_WEIGHTS, 20.0), (motion.GRAVITY_WEIGHTS, 0.3)):
        kept = [np.hypot(*[motion._smoothed(wave(2 * np.pi * f * t), weights)[2000] for wave in (np.sin, np.cos)])
                for f in (corner / 10, corner, min(24.9, corner * 6))]
        assert kept[0] > 0.97 and kept[1] == pytest.approx(0.707, abs=0.02) and kept[2] < 0.7


def test_features_keep_their_laws(samples, readings):
    rows = motion.window_features(samples, 128).collect()
    found = {(r.session_id, r.window_no): np.array([np.nan if v is None else v for v in r.features]) for r in rows}
    want = {(s, k) for s, values in readings.items() for k in range(len(values) // 64)
            if len(values) >= 64 * k + 128 and not np.isnan(values[64 * k:64 * k + 128]).any()}
    assert set(found) == want and len(want) > 12
    whole = {(r.session_id, r.window_no): r.features for r in motion.window_features(samples).collect()}
    for (session, k), f in found.items():
        f = np.append(np.nan, f)  # counted from 1
        values = readings[session][64 * k:64 * k + 128]
        assert len(f) == 562 and len(whole[session, k]) == 561
        np.testing.assert_allclose(f[1:], np.array(whole[session, k], float), atol=1e-6)
        np.testing.assert_allclose(f[1:4] + f[41:44], values[:, :3].mean(0), atol=0.05)
        np.testing.assert_allclose(f[121:124], values[:, 3:].mean(0), atol=0.05)
        for mean, std, energy in ((1, 4, 17), (41, 44, 57), (121, 124, 137)):
            np.testing.assert_allclose(f[energy:energy + 3], f[mean:mean + 3] ** 2 + f[std:std + 3] ** 2, atol=1e-9)
        down = f[41:44]
        np.testing.assert_allclose(f[559:562], np.arccos(down / np.linalg.norm(down)), atol=1e-9)
    still = np.append(np.nan, found[8, 0])
    assert not still[1:23].any() and np.isnan(still[26:41]).all()
    assert not np.isnan(found[7, 0]).any()


def test_single_features_match_their_definitions():
    rng = np.random.default_rng(1)
    body, gravity, gyro, body_jerk, gyro_jerk = rng.normal(size=(5, 2, 128, 3))
    found = motion.features(body, gravity, gyro, body_jerk, gyro_jerk)
    f, x = np.append(np.nan, found[1]), body[1]
    np.testing.assert_allclose(f[26:38], np.concatenate([burg(x[:, i], 4) for i in range(3)]), atol=1e-9)
    np.testing.assert_allclose(f[38:41], np.corrcoef(x.T)[[0, 0, 1], [1, 2, 2]], atol=1e-9)
    np.testing.assert_allclose(f[16], np.abs(x).sum() / 128)
    np.testing.assert_allclose(f[201], np.linalg.norm(x, axis=1).mean())
    wave = np.abs([[sum(x[t, i] * np.exp(-2j * np.pi * k * t / 128) for t in range(128)) for k in range(64)]
                   for i in range(3)])
    np.testing.assert_allclose(f[266:269], wave.mean(1))
    np.testing.assert_array_equal(f[291:294], wave.argmax(1))
    np.testing.assert_allclose(f[294:297], wave @ np.arange(64) / wave.sum(1))
    z = (wave[2] - wave[2].mean()) / wave[2].std()
    np.testing.assert_allclose(f[301:303], [(z ** 3).mean(), (z ** 4).mean()])
    np.testing.assert_allclose(f[303:317], [(wave[0][i:j] ** 2).mean() for i, j in
                                            [(8 * k, 8 * k + 8) for k in range(8)] +
                                            [(16 * k, 16 * k + 16) for k in range(4)] + [(0, 24), (24, 48)]])
    np.testing.assert_allclose(f[545], np.abs(np.fft.fft(np.linalg.norm(gyro_jerk[1], axis=1)))[:64].max())
