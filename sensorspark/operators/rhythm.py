"""Features of a single-lead heart signal of any length.

They describe when the heart beats, how the wave is shaped and where its
energy lies.  A constant added to the signal, or a positive factor, changes
none of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATE_HZ = 300
#: Samples over which steepness is averaged, and the least between two beats.
STEEP, APART = RATE_HZ // 10, RATE_HZ // 4
#: Edges in Hz of the bands whose share of the energy is measured.
BAND_EDGES = [0, 1, 5, 15, 40, RATE_HZ // 2 + 1]
N_FEATURES = 7 + len(BAND_EDGES) - 1


def beat_places(wave: np.ndarray) -> np.ndarray:
    """Where the wave is steepest within each beat."""
    steep = np.convolve(np.abs(np.diff(wave)), np.ones(STEEP) / STEEP, "same")
    inner = steep[1:-1]
    peaks = 1 + np.flatnonzero((inner > steep.mean() + steep.std()) & (inner >= steep[:-2]) & (inner > steep[2:]))
    beats: list[int] = []
    for place in peaks.tolist():
        if not beats or place - beats[-1] >= APART:
            beats.append(place)
        elif steep[place] > steep[beats[-1]]:
            beats[-1] = place
    return np.array(beats)


def beat_features(signal: np.ndarray) -> np.ndarray:
    """Beat intervals and their change, beats a second, shape, and share of energy by band.

    All are 0 for a signal that is flat or shorter than a second.
    """
    signal = signal[~np.isnan(signal)]
    if len(signal) < RATE_HZ or signal.min() == signal.max():
        return np.zeros(N_FEATURES)
    wave = (signal - signal.mean()) / signal.std()
    beats = beat_places(wave)
    gaps = np.diff(beats) / RATE_HZ if len(beats) > 1 else np.zeros(1)
    change = np.abs(np.diff(gaps)).mean() if len(gaps) > 1 else 0.0
    energy = np.abs(np.fft.rfft(wave)) ** 2
    at = np.searchsorted(np.fft.rfftfreq(len(wave), 1 / RATE_HZ), BAND_EDGES)
    bands = [energy[i:j].sum() / energy.sum() for i, j in zip(at, at[1:])]
    return np.array([gaps.mean(), gaps.std(), gaps.std() / gaps.mean() if gaps.any() else 0.0, change,
                     len(beats) * RATE_HZ / len(wave), (wave ** 4).mean() ** 0.25, (wave ** 3).mean(), *bands])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def rhythm_features(signals: pd.Series) -> pd.Series:
    return pd.Series([None if s is None else beat_features(np.asarray(s, dtype=float)) for s in signals])
