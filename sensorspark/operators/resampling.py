"""Synthetic oversampling of smaller classes (SMOTE and ADASYN).

New rows lie on the segment between a parent row and one of its nearest
same-class rows.  Neighbours come from the blocked exact search of
:mod:`sensorspark.models.neighbors`; the parent's few neighbour ids travel
with it as a bounded list, and every random choice is a keyed hash of
``(seed, parent, t)``, so the output is repeatable on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorspark.functions.keys import uniform
from sensorspark.models.neighbors import knn
from sensorspark.operators.ranking import hash_positions
from sensorspark.session import staged

K_NEIGHBORS = 5
OUT_COLS = ["window_id", "parent_id", "neighbor_id", "label", "features", "synthetic"]


def _originals(rows: DataFrame) -> DataFrame:
    return rows.select("window_id", F.lit(None).cast("long").alias("parent_id"),
                       F.lit(None).cast("long").alias("neighbor_id"), "label", "features",
                       F.lit(False).alias("synthetic"))


def _deficits(rows: DataFrame) -> DataFrame:
    """Per class: its count and ``G`` = majority count - its count (0 for
    the majority itself; a small table, one row per class)."""
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    every = Window.partitionBy()
    top = F.max(F.struct("n_c", (-F.col("label")).alias("nl"))).over(every)
    return counts.withColumn("t", top).select(
        "label", "n_c", (F.col("t.n_c") - F.col("n_c")).alias("G"),
        (F.col("label") == -F.col("t.nl")).alias("_major"))


def same_class_neighbors(rows: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """``(window_id, nbrs)``: ids of each row's ``k`` nearest rows of its own
    class in rank order."""
    q = rows.select(F.col("window_id").alias("qid"), F.col("label").alias("qgroup"), "features")
    r = rows.select(F.col("window_id").alias("rid"), F.col("label").alias("rgroup"), "features")
    nb = knn(q, r, k, exclude_self=True, same_group=True)
    return nb.groupBy("qid").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "rid"))), lambda s: s["rid"]).alias("nbrs")
    ).withColumnRenamed("qid", "window_id")


def _synthesize(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """New rows from ``plan``: ``(window_id, n_new)`` per parent."""
    nbrs = same_class_neighbors(rows)
    parents = (rows.join(plan.where(F.col("n_new") > 0), "window_id")
               .join(nbrs, "window_id", "left"))
    t = F.explode(F.sequence(F.lit(0), F.col("n_new") - 1)).alias("t")
    draws = parents.select("window_id", "label", "features", "nbrs", t)
    m = F.coalesce(F.size("nbrs"), F.lit(0))
    pick = F.floor(uniform(seed, "window_id", "t", F.lit(1)) * m).cast("int")
    draws = draws.withColumn("neighbor_id", F.when(m > 0, F.element_at("nbrs", pick + 1))) \
        .withColumn("u", uniform(seed, "window_id", "t", F.lit(2)))
    other = rows.select(F.col("window_id").alias("neighbor_id"), F.col("features").alias("_xj"))
    j = draws.join(other, "neighbor_id", "left")
    new = F.when(F.col("_xj").isNull(), F.col("features")).otherwise(
        F.zip_with("features", "_xj", lambda a, b: a + F.col("u") * (b - a)))
    return j.select(F.lit(None).cast("long").alias("window_id"),
                    F.col("window_id").alias("parent_id"), "neighbor_id", "label",
                    new.alias("features"), F.lit(True).alias("synthetic"))


def smote(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Grow every class to the majority's count with new rows spread evenly
    over its rows: each row parents ``floor(G / n)`` or one more."""
    rows = staged(rows, "resampled-rows")
    d = _deficits(rows)
    ranked = hash_positions(rows.select("window_id", "label"), seed, ["window_id"],
                            partition_cols=["label"], pos_col="_pos", bounded_groups=True)
    plan = ranked.join(F.broadcast(d), "label").select(
        "window_id",
        F.when(F.col("_major"), F.lit(0)).otherwise(
            F.floor(F.col("G") / F.col("n_c")) +
            F.when(F.col("_pos") < F.pmod(F.col("G"), F.col("n_c")), 1).otherwise(0)
        ).cast("int").alias("n_new"))
    return _originals(rows).unionByName(_synthesize(rows, plan, seed))


def adasyn(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Adaptive synthetic oversampling: a row of a smaller class parents
    ``round-half-even(G r_i / sum r)`` new rows, where ``r_i`` is the share
    of its five nearest other rows that belong to another class.  A class
    whose rows all have ``r = 0`` is grown evenly as by SMOTE."""
    rows = staged(rows, "resampled-rows")
    q = rows.select(F.col("window_id").alias("qid"), "features")
    r = rows.select(F.col("window_id").alias("rid"), F.col("label").alias("rlabel"), "features")
    nb = knn(q, r, K_NEIGHBORS, exclude_self=True)
    own = rows.select(F.col("window_id").alias("qid"), F.col("label").alias("_own"))
    ratio = (nb.join(own, "qid").groupBy("qid")
             .agg(F.avg((F.col("rlabel") != F.col("_own")).cast("double")).alias("r_i"))
             .withColumnRenamed("qid", "window_id"))
    d = _deficits(rows)
    with_r = rows.select("window_id", "label").join(ratio, "window_id", "left") \
        .withColumn("r_i", F.coalesce("r_i", F.lit(0.0)))
    sums = with_r.groupBy("label").agg(F.sum("r_i").alias("_sr"))
    ranked = hash_positions(with_r, seed, ["window_id"], partition_cols=["label"], pos_col="_pos")
    plan = (ranked.join(F.broadcast(d), "label").join(F.broadcast(sums), "label")
            .select("window_id", F.when(F.col("_major"), F.lit(0))
                    .when(F.col("_sr") > 0, F.bround(F.col("G") * F.col("r_i") / F.col("_sr")))
                    .otherwise(F.floor(F.col("G") / F.col("n_c"))
                               + F.when(F.col("_pos") < F.pmod(F.col("G"), F.col("n_c")), 1).otherwise(0))
                    .cast("int").alias("n_new")))
    return _originals(rows).unionByName(_synthesize(rows, plan, seed))
