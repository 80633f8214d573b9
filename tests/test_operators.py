"""Hand-worked cases and properties of the operators, on rows built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorspark.functions import arrays as A
from sensorspark.functions import labels as L
from sensorspark.models.neighbors import knn
from sensorspark.operators import signals, splits
from sensorspark.operators.ranking import hash_positions, key_positions


def test_label_maps(spark):
    df = spark.createDataFrame([(c,) for c in [1, 3, 4, 5, 6, 7, 12, None, 0, 13]], "a int")
    rows = df.select(L.binarize("a").alias("b"), L.cap("a").alias("c"), L.focus("a").alias("f")).collect()
    assert [r.b for r in rows] == [1, 1, 0, 0, 0, 0, 0, None, None, None]
    assert [r.c for r in rows] == [1, 3, 4, 5, 6, 7, 7, None, None, None]
    assert [r.f for r in rows] == [0, 0, 1, 2, 0, 0, 0, None, None, None]


def test_softmax_is_safe_for_huge_logits(spark):
    df = spark.createDataFrame([([1000.0, 1000.0, 0.0],)], "s array<double>")
    r = df.select(A.softmax("s").alias("p"), A.argmax("s").alias("k")).first()
    assert r.k == 0
    assert r.p[0] == pytest.approx(0.5) and r.p[1] == pytest.approx(0.5)
    assert sum(r.p) == pytest.approx(1.0)


def test_shard_sizes_larger_first(spark):
    df = spark.range(10).withColumnRenamed("id", "rid")
    out = splits.shard_split(df, "rid", shards=4, test_fraction=0.2)
    sizes = sorted((r["count"] for r in out.groupBy("shard").count().collect()), reverse=True)
    assert sizes == [3, 3, 2, 2]
    per = {r.shard: r["count"] for r in out.groupBy("shard").count().collect()}
    assert per[0] == 3 and per[1] == 3
    tests = {r.shard: r["count"] for r in out.where("split = 'test'").groupBy("shard").count().collect()}
    assert all(tests[s] == math.ceil(0.2 * per[s]) for s in per)


def test_holdout_exact_size_and_repeatable(spark):
    df = spark.range(8528).withColumnRenamed("id", "rid")
    out = splits.holdout_split(df, "rid", 0.1, seed=5, held="test", rest="train")
    assert out.where("split = 'test'").count() == 853
    again = splits.holdout_split(df.repartition(13), "rid", 0.1, seed=5, held="test", rest="train")
    assert sorted(r.rid for r in out.where("split='test'").collect()) == \
        sorted(r.rid for r in again.where("split='test'").collect())


def test_positions_are_dense_and_partition_free(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r.k: r.position for r in hash_positions(df, 1, ["k"]).collect()}
    b = {r.k: r.position for r in hash_positions(df.repartition(11), 1, ["k"]).collect()}
    assert a == b and sorted(a.values()) == list(range(5000))
    kp = key_positions(df.where("k % 3 = 0"), "k").collect()
    assert all(r.position == r.k // 3 for r in kp)


def test_stratified_folds_balance(spark):
    rows = [(i, i % 3) for i in range(301)]
    df = spark.createDataFrame(rows, "rid long, label int")
    out = splits.stratified_folds(df, "rid", "label", k=10, repeats=2)
    assert out.count() == 602
    counts = out.groupBy("repeat", "label", "fold").count().collect()
    by = {}
    for r in counts:
        by.setdefault((r.repeat, r.label), []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 10 for v in by.values())


def test_bootstrap_counts_sum_to_sample_size(spark):
    df = spark.range(1000).withColumnRenamed("id", "rid")
    out = splits.bootstrap_samples(df, "rid", bags=3, share=0.9)
    sums = {r.bag: r.s for r in out.groupBy("bag").agg(F.sum("count").alias("s")).collect()}
    assert sums == {0: 900, 1: 900, 2: 900}
    share = out.where("bag = 0").count() / 1000
    assert abs(share - (1 - math.exp(-0.9))) < 0.03


def test_zscore(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([5.0, 5.0],), ([],)], "s array<double>")
    rows = signals.zscore(df, "s").collect()
    assert rows[0].s == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert rows[1].s == [0.0, 0.0]
    assert rows[2].s == []


def test_slide_windows_strict_bound(spark):
    df = spark.createDataFrame([("a", 0, [float(i) for i in range(10)]), ("b", 0, [1.0] * 4)],
                               "rid string, code int, signal array<double>")
    out = signals.slide_windows(df, "signal", "code", 4, [2])
    assert [r.start for r in out.where("rid = 'a'").orderBy("start").collect()] == [0, 2, 4]
    assert out.where("rid = 'b'").count() == 0


def test_class_strides():
    assert signals.class_strides(500, [1, 6, 2, 20]) == [500, 83, 250, 25]


def test_filter_and_pool(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 5.0], [-1.0, -2.0, -3.0])],
                               "a array<double>, b array<double>")
    r = df.select(signals.filter_signal("a", [1.0, 0.0, -1.0], 2).alias("f"),
                  signals.max_downsample("b", 2).alias("m")).first()
    assert r.f == [-2.0, -2.0, 4.0]
    assert r.m == [-1.0, 0.0]


def test_segment_means(spark):
    df = spark.createDataFrame([([1.0] * 1686,), ([1.0] * 561,)], "s array<double>")
    rows = df.select(signals.segment_means("s", 281).alias("m")).collect()
    assert len(rows[0].m) == 6 and rows[1].m is None


def test_knn_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    q = rng.normal(size=(40, 6))
    r = np.round(rng.normal(size=(90, 6)), 1)
    r[10] = r[11]  # an exact tie between two reference rows
    qdf = spark.createDataFrame([(i, q[i].tolist()) for i in range(40)], "qid long, features array<double>")
    rdf = spark.createDataFrame([(i, r[i].tolist()) for i in range(90)], "rid long, features array<double>")
    for block in (7, 4096):
        got = knn(qdf, rdf, 5, block_rows=block).collect()
        got = {(x.qid, x.rank): x.rid for x in got}
        for i in range(40):
            d = np.sqrt(((r - q[i]) ** 2).sum(1))
            order = np.lexsort((np.arange(90), d))[:5]
            assert [got[(i, k + 1)] for k in range(5)] == list(order)


def test_focal_loss_value():
    from sensorspark.models.specialist import FOCAL_ALPHA, FOCAL_GAMMA
    p = 0.5
    assert -FOCAL_ALPHA[2] * (1 - p) ** FOCAL_GAMMA * math.log(p) == pytest.approx(0.207944, abs=1e-6)


def test_focal_gradient_matches_finite_differences():
    from sensorspark.models.specialist import loss_and_grad
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(8, 4)), rng.integers(0, 3, size=8)
    w, b = rng.normal(size=(4, 3)), rng.normal(size=3)
    for loss in ("focal", "xent"):
        _, gw, _, _ = loss_and_grad(x, y, w, b, loss)
        eps = 1e-6
        w2 = w.copy()
        w2[1, 2] += eps
        num = (loss_and_grad(x, y, w2, b, loss)[0] - loss_and_grad(x, y, w, b, loss)[0]) / eps
        assert num == pytest.approx(gw[1, 2], rel=1e-4, abs=1e-6)


@pytest.mark.parametrize("partitions", ["2", "8"])
def test_knn_join_gives_every_query_five_rows(spark, sf001, partitions):
    from sensorspark.plans import learners

    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        out = learners.knn_join(spark, sf001)
        per = {r.window_id: r["count"] for r in out.groupBy("window_id").count().collect()}
        n_query = learners.C.test_rows(spark, sf001).count()
        assert len(per) == n_query and set(per.values()) == {5}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_burg_recovers_an_ar2_process():
    from sensorspark.operators.sensors import burg

    rng = np.random.default_rng(4)
    x = np.zeros(5000)
    for t in range(2, len(x)):
        x[t] = 0.6 * x[t - 1] - 0.3 * x[t - 2] + rng.normal()
    a = burg(x, 4)
    assert a[0] == pytest.approx(0.6, abs=0.05) and a[1] == pytest.approx(-0.3, abs=0.05)
    assert abs(a[2]) < 0.05 and abs(a[3]) < 0.05
    assert burg(np.ones(128), 4) is None


def test_constant_channels_have_no_coefficients():
    from sensorspark.operators.sensors import burg

    assert all(burg(np.full(128, x), 4) is None for x in (-0.921, 0.0, 1 / 3))


def test_flat_record_is_standardised_to_zeros(spark):
    flat = spark.createDataFrame([([0.1] * 7,)], "s array<double>")
    assert A.with_zscore(flat, "s").first().s == [0.0] * 7


def test_stream_reads_a_folder_of_readings(spark, sf001, tmp_path):
    from sensorspark.sources.tables import read_table
    from sensorspark.streaming.readings import reading_stream

    part = read_table(spark, sf001, "readings").limit(50)
    part.write.parquet(str(tmp_path / "readings.parquet"))
    query = (reading_stream(spark, str(tmp_path)).writeStream.format("memory").queryName("folder_rows")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("folder_rows").count() == 50
