"""Exact top-k search by inner product over a pivot-distance index.

One more coordinate gives all vectors the same length, so the largest inner
product becomes the smallest distance.  Vectors are keyed by their nearest
pivot and the distance to it, and sorted into annuli.  A query first searches
its own annulus; the triangle inequality then names the annuli that could
still hold something better, and only those are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorspark.llm.vectors import best_places, matrix, whole_vectors
from sensorspark.session import ship_package, staged
from sensorspark.sources.tables import table_path

#: Vectors that serve as pivots, and vectors in one annulus at most.
PIVOTS, ANNULUS = 32, 4096
#: Queries that are compared with an annulus at a time.
QUERY_PACK = 512
QUERY = "query_id long, v array<double>, pivot int, apart double, norm double"
INDEX = "pivot int, low double, high double, ids array<long>, vectors binary"


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with the other ``vectors``.

    Both sides are ``(vec_id, v)`` with whole-number components.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``.  Rows with the query's own id are no candidates.  Queries meet
    vectors of their own length only.  Fewer candidates give fewer rows.
    Rows that repeat a ``vec_id`` count as one with its best score, and a repeated
    query is searched for once, with its smallest vector.  An empty table gives
    no rows.  Products must stay below 2 ** 53.  Pivots are a seeded sample; they decide
    how much is skipped, never the result.
    """
    lengths = [r[0] for r in vectors.select(F.size("v").alias("n")).distinct().collect()]
    found = [_top_matches(vectors.where(F.size("v") == n), queries.where(F.size("v") == n), k)
             for n in lengths if n > 0]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = vectors.sparkSession
    ship_package(spark)
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    longest = vectors.select(F.max(norm)).first()[0] or 0.0
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("v").toArrow()
    pivots = matrix(sample["v"].combine_chunks())
    pivot_norms = (pivots ** 2).sum(1)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(0, longest - pivot_norms))])

    def distances(values: np.ndarray, last: np.ndarray) -> np.ndarray:
        values = np.column_stack([values, last])
        squares = (values ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * values @ pivots.T
        return np.sqrt(np.maximum(0, squares))

    def keyed(batches):
        for batch in batches:
            values = matrix(batch.column(1))
            apart = distances(values, np.sqrt(np.maximum(0, longest - (values ** 2).sum(1))))
            pivot = apart.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(pivot.astype(np.int32)),
                 pa.array(apart[np.arange(len(pivot)), pivot])], ["vec_id", "v", "pivot", "apart"])

    def annuli(batches):
        for batch in batches:
            pivot, apart = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            edges = np.concatenate([[0], np.flatnonzero(np.diff(pivot)) + 1, [len(pivot)]])
            for begin, end in zip(edges[:-1], edges[1:]):
                for i in range(begin, end, ANNULUS):
                    j = min(i + ANNULUS, end)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pivot[i:i + 1], pa.int32()), pa.array(apart[i:i + 1]),
                         pa.array(apart[j - 1:j]),
                         pa.array([batch.column(0)[i:j].to_pylist()], pa.list_(pa.int64())),
                         pa.array([matrix(batch.column(1)[i:j]).tobytes()], pa.binary())],
                        ["pivot", "low", "high", "ids", "vectors"])

    index = (vectors.select("vec_id", "v").mapInArrow(keyed, "vec_id long, v array<double>, pivot int, apart double")
             .repartitionByRange("pivot", "apart").sortWithinPartitions("pivot", "apart").mapInArrow(annuli, INDEX))
    index = staged(index.withColumn("annulus", F.monotonically_increasing_id()), "annuli")

    def placed(batches):
        for batch in batches:
            values = matrix(batch.column(1))
            apart = distances(values, np.zeros(len(values)))
            n = len(pivots)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), n)),
                 pa.array(np.tile(np.arange(n, dtype=np.int32), len(values))), pa.array(apart.ravel()),
                 pa.array(np.repeat((values ** 2).sum(1), n))], ["query_id", "pivot", "apart", "norm"])

    queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("v").alias("v"))
    to_pivots = queries.mapInArrow(placed, "query_id long, pivot int, apart double, norm double")
    rings = index.select("annulus", "pivot", "low", "high")
    gap = F.greatest(F.col("low") - F.col("apart"), F.col("apart") - F.col("high"), F.lit(0.0))
    packs = max(1, queries.count() // QUERY_PACK)

    def compare(pairs: DataFrame) -> DataFrame:
        """The best of each pair of query and annulus; queries come in bounded packs."""
        packed = (pairs.join(queries, "query_id")
                  .groupBy("annulus", F.pmod(F.xxhash64("query_id"), F.lit(packs)).alias("pack"))
                  .agg(F.collect_list("query_id").alias("queries"), F.collect_list("v").alias("qs")))

        def run(batches):
            for batch in batches:
                for i in range(len(batch)):
                    query_ids, qs, ids = (batch.column(c)[i].values for c in (0, 1, 2))
                    ids = ids.to_numpy()
                    repeated = len(np.unique(ids)) < len(ids)
                    held = np.frombuffer(batch.column(3)[i].as_buffer(), np.float64).reshape(len(ids), -1)
                    rows = []
                    for query_id, scores in zip(query_ids.to_pylist(), matrix(qs) @ held.T):
                        own = ids != query_id
                        best = best_places(scores[own], ids[own], k, repeated)
                        rows.append((np.full(len(best), query_id), ids[own][best],
                                     scores[own][best].astype(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)],
                                                     ["query_id", "vec_id", "score"])

        return packed.join(index.select("annulus", "ids", "vectors"), "annulus").select(
            "queries", "qs", "ids", "vectors").mapInArrow(run, "query_id long, vec_id long, score long")

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(scores: DataFrame) -> DataFrame:
        scores = scores.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return scores.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    nearest = to_pivots.groupBy("query_id").agg(F.min_by("pivot", "apart").alias("pivot"),
                                                F.min("apart").alias("apart"))
    own = nearest.join(rings, "pivot").groupBy("query_id").agg(F.min_by("annulus", gap).alias("annulus"))
    own = staged(own, "first-annuli")
    first = staged(best(compare(own)), "first-matches")
    bound = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    # Same distance as the k-th best so far; a little slack covers rounding.
    reach = F.sqrt(F.greatest(F.col("norm") + longest - 2 * F.col("least"), F.lit(0.0))) * (1 + 1e-9) + 1e-3
    others = (to_pivots.join(bound, "query_id", "left").join(rings, "pivot")
              .where(F.col("least").isNull() | (gap <= reach)).select("query_id", "annulus")
              .join(own, ["query_id", "annulus"], "left_anti"))
    return best(first.drop("rank").unionByName(compare(others))).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Best matches of every fiftieth vector among all others."""
    vectors = staged(whole_vectors(spark.read.parquet(table_path(root, "embeddings"))), "whole-vectors")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))
