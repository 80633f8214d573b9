"""Seeded orders, holdout splits, shards, folds and bootstrap samples.

Every assignment depends only on the seed and key values (see
:mod:`sensorspark.functions.keys`), so it is the same on any partitioning
and survives recomputation after a lost executor.  Exact sizes come from
the bucketed ranks of :mod:`sensorspark.operators.ranking`, never from a
single-task global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorspark.functions.keys import hash32, uniform
from sensorspark.operators.ranking import hash_positions


def shuffle_rows(df: DataFrame, key: str, seed: int = 42, batch_size: int = 32) -> DataFrame:
    """A seeded permutation: ``position`` 0..n-1 and ``batch = position div size``."""
    out = hash_positions(df, seed, [key], pos_col="position")
    return out.withColumn("batch", F.floor(F.col("position") / F.lit(batch_size)).cast("long"))


def _ceil_share(n, fraction: float):
    return F.ceil(n * F.lit(float(fraction)) - F.lit(1e-9)).cast("long")


def holdout_split(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42,
                  group: str | None = None, held: str = "val", rest: str = "train") -> DataFrame:
    """Unstratified holdout with exactly ``ceil(n * fraction)`` held rows.

    With ``group`` whole groups go to one side: groups are ordered by size
    class (largest first) then by seeded hash, and a prefix of that order
    whose midpoint stays below the target is held out, so the held share
    misses the target by at most half of one small group.
    """
    if group is None:
        ranked = hash_positions(df, seed, [key], pos_col="_pos", total_col="_n")
        return (ranked.withColumn("split", F.when(
            F.col("_pos") < _ceil_share(F.col("_n"), fraction), F.lit(held)).otherwise(F.lit(rest)))
            .drop("_pos", "_n"))
    groups = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    chosen = _group_prefix(groups, group, seed, fraction)
    return (df.join(chosen, group, "left")
            .withColumn("split", F.when(F.col("_held"), F.lit(held)).otherwise(F.lit(rest)))
            .drop("_held"))


def _group_prefix(groups: DataFrame, group: str, seed: int, fraction: float) -> DataFrame:
    """Mark a size-ordered, seeded prefix of groups holding about ``fraction``
    of the rows.  The table has one row per group, an aggregate."""
    ordered = groups.withColumn("_class", F.floor(F.log2(F.col("_size").cast("double")))) \
        .withColumn("_h", hash32(seed, group))
    w = Window.orderBy(F.desc("_class"), "_h", group)
    cum = (ordered
           .withColumn("_before", F.coalesce(F.sum("_size").over(
               w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
           .withColumn("_n", F.sum("_size").over(Window.partitionBy())))
    target = _ceil_share(F.col("_n"), fraction)
    return cum.select(group, ((F.col("_before") + F.col("_size") / 2.0) < target).alias("_held"))


def three_way_split(df: DataFrame, key: str, held_fraction: float = 0.2,
                    test_share: float = 0.5, seed: int = 42) -> DataFrame:
    """``h = ceil(held_fraction * n)`` rows held out, ``ceil(test_share * h)``
    of them 'test' and the rest 'val'; all others 'train'."""
    ranked = hash_positions(df, seed, [key], pos_col="_pos", total_col="_n")
    h = _ceil_share(F.col("_n"), held_fraction)
    t = F.ceil(h * F.lit(float(test_share)) - F.lit(1e-9)).cast("long")
    return (ranked.withColumn("split", F.when(F.col("_pos") < t, F.lit("test"))
                              .when(F.col("_pos") < h, F.lit("val")).otherwise(F.lit("train")))
            .drop("_pos", "_n"))


def shard_split(df: DataFrame, key: str, shards: int = 10, test_fraction: float = 0.2,
                seed: int = 42) -> DataFrame:
    """Deal rows in seeded order into ``shards`` near-equal shards, larger
    shards first, then hold out ``ceil(test_fraction * k)`` of each shard."""
    ranked = hash_positions(df, seed, [key], pos_col="_pos", total_col="_n")
    p, n = F.col("_pos"), F.col("_n")
    q = F.floor(n / F.lit(shards)).cast("long")
    r = n - q * F.lit(shards)
    big = r * (q + 1)
    shard = F.when(p < big, F.floor(p / (q + 1))).otherwise(
        r + F.floor((p - big) / F.greatest(q, F.lit(1)))).cast("int")
    start = F.when(F.col("shard") < r, F.col("shard") * (q + 1)).otherwise(
        big + (F.col("shard") - r) * q)
    size = F.when(F.col("shard") < r, q + 1).otherwise(q)
    return (ranked.withColumn("shard", shard)
            .withColumn("split", F.when(p - start < _ceil_share(size, test_fraction),
                                        F.lit("test")).otherwise(F.lit("train")))
            .drop("_pos", "_n"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 10, repeats: int = 1,
                     seed: int = 42, group: str | None = None) -> DataFrame:
    """``k`` folds per repeat that keep class shares.

    Within each ``(repeat, label)`` rows are ranked by a repeat-specific
    seeded hash and dealt round-robin, so per class the fold counts differ
    by at most one.  With ``group``, whole groups are dealt round-robin in
    seeded order instead (class balance is then best effort).
    """
    reps = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat")
    if group is None:
        rows = df.select("*", reps)
        ranked = hash_positions(
            rows.withColumn("_rs", F.lit(seed) + F.col("repeat")),
            seed, ["_rs", key], partition_cols=["repeat", label], pos_col="_pos")
        return ranked.withColumn("fold", F.pmod(F.col("_pos"), F.lit(k)).cast("int")) \
            .drop("_pos", "_rs")
    groups = df.select(group).distinct().select("*", reps)
    ranked = hash_positions(groups.withColumn("_rs", F.lit(seed) + F.col("repeat")),
                            seed, ["_rs", group], partition_cols=["repeat"], pos_col="_pos")
    folds = ranked.select(group, "repeat", F.pmod(F.col("_pos"), F.lit(k)).cast("int").alias("fold"))
    return df.join(F.broadcast(folds), group)  # one short row for each group


def bootstrap_samples(df: DataFrame, key: str, bags: int = 10, share: float = 0.9,
                      seed: int = 42) -> DataFrame:
    """``bags`` samples of ``floor(share * n)`` uniform draws with replacement.

    Draws are generated as a distributed range, mapped to row positions by
    a seeded uniform and counted per ``(bag, position)``; counts per bag sum
    to the sample size exactly.  One row per ``(bag, key)`` drawn.
    """
    spark = df.sparkSession
    ranked = hash_positions(df.select(key), seed, [key], pos_col="_pos")
    n = df.count()
    m = int(share * n + 1e-9)
    if n == 0 or m == 0:
        return spark.createDataFrame([], f"bag int, {key} bigint, count int")
    draws = spark.range(bags * m).select(
        (F.col("id") / F.lit(m)).cast("long").cast("int").alias("bag"),
        F.floor(uniform(seed, F.col("id")) * F.lit(n)).cast("long").alias("_pos"))
    counts = draws.groupBy("bag", "_pos").agg(F.count(F.lit(1)).cast("int").alias("count"))
    return counts.join(ranked, "_pos").select("bag", key, "count")


def group_folds(df: DataFrame, group: str, k: int = 5, seed: int = 7) -> DataFrame:
    """One fold per group (round-robin over a seeded order of groups)."""
    return stratified_folds(df, key=group, label=group, k=k, repeats=1, seed=seed,
                            group=group).drop("repeat")
