"""The searches over vectors against plain loops, odd and repeated rows included."""

from __future__ import annotations

import numpy as np
import pytest

from sensorspark.llm import negatives, topk
from sensorspark.llm.vectors import whole_vectors
from sensorspark.session import staged

SCHEMA = "vec_id long, embedding array<float>, label long, score string"


@pytest.fixture(scope="module")
def table(spark):
    """Clusters of vectors with copies, repeated ids, nulls and another length."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) / 3).tolist(), i % 6 if i % 5 else (i + 1) % 6, "x")
            for i in range(900)]
    rows += [(1000 + i, rows[10][1], i % 2, "x") for i in range(300)]
    rows += [(20, rows[21][1], 3, "x"), (20, rows[20][1], 2, "x"), (33, rows[34][1], 3, "x"),
             (1400, None, 1, "x"), (1401, [1.0, None] * 4, 1, "x"), (1402, [float("nan")] * 8, 1, "x"),
             (1403, [0.5] * 8, None, "x"), (1410, [0.5] * 3, 1, "x"), (1411, [0.25] * 3, 1, "x"),
             (1412, [0.4] * 3, 2, "x"), (1413, [], 2, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def plain_search(rows, query_id, query, allowed, k):
    """Best score of each allowed id; ties to the smaller one."""
    scores = {}
    for vec_id, v, label in rows:
        if vec_id != query_id and len(v) == len(query) and allowed(label):
            score = int(np.dot(v, query))
            scores[vec_id] = max(score, scores.get(vec_id, score))
    return sorted(((-s, i) for i, s in scores.items()))[:k]


def test_hard_negatives_match_a_plain_search(table):
    rows = whole_vectors(table, keep=["label"]).where("label is not null")
    got = {tuple(r) for r in negatives.hard_negatives(rows, rows.where("vec_id % 10 = 0"), block_rows=40).collect()}
    plain = [tuple(r) for r in rows.collect()]
    anchors = {}
    for vec_id, v, label in sorted(plain):
        if vec_id % 10 == 0:
            anchors.setdefault(vec_id, (v, label))
    want = set()
    for anchor, (v, label) in anchors.items():
        others = [(s, i) for s, i in plain_search(plain, anchor, v, lambda other: other != label, None)]
        for s, positive in plain_search(plain, anchor, v, lambda other: other == label, 5):
            inside = [(-n, i) for n, i in others if 50 * -s <= 100 * -n <= 95 * -s]
            want |= {(anchor, positive, rank + 1, i, -s, n) for rank, (n, i) in enumerate(inside[:3])}
    assert len(want) > 300
    assert got == want


def test_a_tree_leaves_out_what_cannot_match(table):
    rows = whole_vectors(table, keep=["label"]).where("label is not null and size(v) = 8")
    index = negatives.LabelledIndex(rows, 40)
    close = "array(0.9 * aggregate(v, 0D, (a, x) -> a + x * x)) as least"
    queries = rows.where("vec_id = 7").selectExpr("vec_id as query_id", "v", "label", close, "array(1e9D) as most")
    assert 0 < index._candidates(queries).count() < index.blocks.count() / 2


def test_only_the_list_of_blocks_is_broadcast(table):
    rows = whole_vectors(table, keep=["label"]).where("label is not null and size(v) = 8")
    index = negatives.LabelledIndex(rows, 40)
    queries = staged(rows.where("vec_id = 7").selectExpr(
        "vec_id as query_id", "v", "label", "array(-1e9D) as least", "array(1e9D) as most"), "queries")
    plan = index._candidates(queries)._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_no_rows_give_no_negatives(table):
    rows = whole_vectors(table, keep=["label"])
    assert negatives.hard_negatives(rows.limit(0), rows).isEmpty()
    assert negatives.hard_negatives(rows, rows.limit(0)).isEmpty()


def test_repeated_rows_hold_one_place_in_the_top(table):
    rows = whole_vectors(table)
    got = {(r.query_id, r["rank"]): (-r.score, r.vec_id)
           for r in topk.top_matches(rows, rows.where("vec_id % 20 = 0")).collect()}
    plain = [(i, v, None) for i, v in rows.collect()]
    want = {}
    for query_id in {i for i, _, _ in plain if i % 20 == 0}:
        query = min(v for i, v, _ in plain if i == query_id)
        if query:
            want |= {(query_id, rank + 1): found for rank, found in
                     enumerate(plain_search(plain, query_id, query, lambda _: True, 5))}
    assert got == want
