"""Moments merged in a tree against numpy over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from sensorspark.models import moments


@pytest.mark.parametrize("full", [False, True])
@pytest.mark.parametrize("fanout", [2, 32])
def test_moments_do_not_depend_on_how_rows_are_spread(spark, monkeypatch, full, fanout):
    monkeypatch.setattr(moments, "FANOUT", fanout)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 8))
    # One group holds most rows, one a single row, one has no name.
    group = np.where(np.arange(300) == 7, 2, np.where(np.arange(300) % 10 == 0, 0, 1))
    rows = [(None if g == 0 else int(g), row.tolist()) for g, row in zip(group, x)]
    df = spark.createDataFrame(rows, "g int, features array<double>").repartition(11)
    got = moments.grouped_moments(df, ["g"], full=full)
    assert len(got) == 3 and sorted(got["n"]) == sorted(np.bincount(group))
    for _, row in got.iterrows():
        part = x[group == (0 if row["g"] != row["g"] or row["g"] is None else row["g"])]
        assert row["n"] == len(part)
        np.testing.assert_allclose(row["s"], part.sum(0))
        np.testing.assert_allclose(row["q"], (part.T @ part).ravel() if full else (part ** 2).sum(0))


def test_no_rows_have_no_moments(spark):
    nothing = spark.createDataFrame([], "g int, features array<double>")
    assert list(moments.grouped_moments(nothing, ["g"]).columns) == ["g", "n", "s", "q"]
