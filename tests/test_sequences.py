"""Best paths against a plain walk, and activities read as sequences."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorspark.operators.chains import best_path
from sensorspark.plans.sequences import sequence_activity_job


def plain_path(links):
    value, came = links[0][0], []
    for link in links[1:]:
        ways = value[:, None] + link
        came.append(ways.argmax(0))
        value = ways.max(0)
    states = [int(value.argmax())]
    for before in reversed(came):
        states.append(int(before[states[-1]]))
    return states[::-1]


@pytest.mark.parametrize("n", [1, 8, 9, 100])
def test_blocks_find_the_same_path_as_one_walk(spark, n):
    rng = np.random.default_rng(n)
    links = rng.normal(size=(n, 3, 3))
    places = np.sort(rng.choice(5000, n, replace=False))
    chain = spark.createDataFrame([(int(p), link.ravel().tolist()) for p, link in zip(places, links)],
                                  "place long, link array<double>").repartition(3)
    got = sorted(best_path(chain, bits=3).collect())
    assert [r.place for r in got] == places.tolist()
    assert [r.state for r in got] == plain_path(links)
    assert [r.before for r in got] == [0, *[r.state for r in got[:-1]]]


def test_an_empty_chain_has_no_path(spark):
    assert best_path(spark.createDataFrame([], "place long, link array<double>")).count() == 0


def test_windows_of_a_volunteer_are_read_as_one_sequence(spark, sf001, tmp_path):
    root = os.path.join(os.path.dirname(sf001), "sf0.1")
    got = sequence_activity_job(spark, root, str(tmp_path)).toPandas()
    ids = {name: spark.read.parquet(f"{root}/{name}.parquet").select("window_id").distinct().count()
           for name in ("activity_windows", "unlabeled_windows")}
    assert got.groupby("scored").size().to_dict() == {"oof": ids["activity_windows"], "test": ids["unlabeled_windows"]}
    assert not got.duplicated(["scored", "window_id"]).any() and got["prediction"].between(1, 7).all()
    oof = got[got["label"].notna()]
    assert (oof["label"] == oof["prediction"]).mean() > 0.95
    lines = [r.value for r in spark.read.text(str(tmp_path / "test_txt")).withColumn(
        "at", F.monotonically_increasing_id()).orderBy("at").collect()]
    assert len(lines) == ids["unlabeled_windows"]


def test_odd_windows_all_get_an_activity(spark, odd_root, tmp_path):
    got = sequence_activity_job(spark, odd_root, str(tmp_path))
    assert got.count() > 0 and got.where("prediction IS NULL").count() == 0
