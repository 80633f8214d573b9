"""The neighbour searches against all distances."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pytest

from sensorspark.models.neighbors import BLOCK_ROWS, _Nearest, approx_knn, knn


def test_approximate_neighbours_are_mostly_the_true_ones(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 10)) * 2
    ref = centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 10)) / 2
    ref[:400] = ref[0]  # many copies of one row
    query = centres[rng.integers(0, 12, 120)] + rng.normal(size=(120, 10)) / 2
    schema = "{} long, features array<double>"
    sides = [spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], schema.format(name))
             for rows, name in ((query, "qid"), (ref, "rid"))]
    got: dict[int, list] = {}
    for r in approx_knn(*sides, 5, cell_rows=50, probes=6, block_rows=64).orderBy("qid", "rank").collect():
        got.setdefault(r.qid, []).append((r["rank"], r.distance, r.rid))
    found = 0
    for i, row in enumerate(query):
        apart = np.sqrt(((ref - row) ** 2).sum(1))
        assert [rank for rank, _, _ in got[i]] == [1, 2, 3, 4, 5]
        assert len({rid for _, _, rid in got[i]}) == 5
        np.testing.assert_allclose([d for _, d, _ in got[i]], [apart[rid] for _, _, rid in got[i]])
        found += len({rid for _, _, rid in got[i]} & set(np.lexsort((np.arange(1500), apart))[:5].tolist()))
    assert found >= 0.9 * 5 * 120


def test_queries_with_too_few_rows_nearby_are_searched_everywhere(spark):
    ref = [(i, [float(i % 40), 0.0]) for i in range(80)]
    query = spark.createDataFrame([(1, [0.0, 0.0]), (2, [39.0, 1.0])], "qid long, features array<double>")
    got = approx_knn(query, spark.createDataFrame(ref, "rid long, features array<double>"), 12,
                     cell_rows=2, probes=2, copies=1).groupBy("qid").count().collect()
    assert {r.qid: r["count"] for r in got} == {1: 12, 2: 12}


@pytest.mark.parametrize("same_group", [True, False])
def test_rows_of_allowed_groups_are_found_over_many_blocks(spark, same_group):
    x = np.random.default_rng(5).integers(0, 4, (60, 3)).astype(float)  # many rows at equal distances
    group = np.arange(60) % 3
    rows = [(i, int(group[i]), x[i].tolist()) for i in range(60)]
    query = spark.createDataFrame(rows, "qid long, qgroup int, features array<double>")
    ref = spark.createDataFrame(rows, "rid long, rgroup int, features array<double>")
    got: dict[int, list] = {}
    for r in knn(query, ref, 4, 7, exclude_self=True, same_group=same_group).orderBy("qid", "rank").collect():
        got.setdefault(r.qid, []).append(r.rid)
    for i in range(60):
        allowed = [j for j in range(60) if j != i and (group[i] == group[j]) == same_group]
        assert got[i] == sorted(allowed, key=lambda j: (((x[i] - x[j]) ** 2).sum(), j))[:4]


def test_only_matches_are_shuffled(spark, capsys):
    rows = [(i, [float(i), 0.0]) for i in range(40)]
    found = knn(spark.createDataFrame(rows, "qid long, features array<double>"),
                spark.createDataFrame(rows, "rid long, features array<double>"), 2, block_rows=8)
    found.explain()
    assert set(re.findall(r"hashpartitioning\((\w+)", capsys.readouterr().out)) == {"qid"}


def test_comparing_blocks_takes_little_memory():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(2, BLOCK_ROWS, 8))
    ids, none = np.arange(len(x)), np.zeros(len(x))
    tracemalloc.start()
    nearest = _Nearest(x, ids, none, 5, False, None)
    nearest.add(y, ids, none, none)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    query, ref, apart, _ = nearest.columns()
    exact = np.sort(np.sqrt(((y - x[700]) ** 2).sum(1)))[:5]
    assert np.allclose(apart[query == 700], exact)
