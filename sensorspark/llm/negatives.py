"""Hard negatives by search windows over a tree of split points.

A negative is hard when it scores nearly as high as a true match, and too
likely a missed match when it scores higher still; so each anchor looks for
the best rows of other labels within a window of scores.

One more coordinate gives all vectors the same length, which turns a window of
scores into a ring of distances around the anchor.  Each node of the tree
holds split points, and every row belongs to the nearest.  A node also keeps
the range of distances from each split point to the rows of each sibling;
siblings whose ranges cannot meet the ring are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorspark.llm.vectors import best_places, matrix
from sensorspark.session import ship_package, staged

#: Split points of a node, rows compared at a time, and leaves of a tree at most.
FANOUT, BLOCK_ROWS, LEAVES = 16, 4096, 4096
#: Rows that a tree is fitted on, for each of its leaves.
SAMPLE_PER_LEAF = 16
#: Anchors that are compared with a block at a time.
QUERY_PACK = 512
#: Room for rounding in comparisons of distances.
SLACK = 1e-3
BLOCK = "leaf int, low double, high double, ids array<long>, labels array<long>, vectors binary"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T))


class SplitTree:
    """Multiway tree of split points, fitted on a sample; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, leaves: int, longest: float):
        """``longest`` is the square of the greatest length of any row."""
        self.longest = longest
        self.points: list[np.ndarray] = []
        #: For each node, what lies under each split point: a node, or ``~leaf``.
        self.under: list[list[int]] = []
        self.leaves = 0
        self._grow(self.lifted(sample), leaves)

    def lifted(self, values: np.ndarray) -> np.ndarray:
        """Rows with the coordinate that gives them all the greatest length."""
        return np.column_stack([values, np.sqrt(np.maximum(0, self.longest - (values ** 2).sum(1)))])

    def _grow(self, rows: np.ndarray, room: int) -> int:
        """Add what lies under a split point: a node, or a leaf when there is nothing to split."""
        points = self._split_points(rows[:3 * FANOUT], min(FANOUT, room)) if len(rows) else rows
        if self.points and len(points) < 2:
            self.leaves += 1
            return -self.leaves
        node, nearest = len(self.points), _distances(rows, points).argmin(1)
        self.points.append(points)
        self.under.append([])
        self.under[node] = [self._grow(rows[nearest == j] if len(points) > 1 else rows[:0], room // len(points))
                            for j in range(len(points))]
        return node

    @staticmethod
    def _split_points(rows: np.ndarray, most: int) -> np.ndarray:
        """Rows far apart from each other, each the farthest from those before."""
        chosen, apart = [0], _distances(rows, rows[:1])[:, 0]
        while len(chosen) < most and apart.max() > SLACK:
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, _distances(rows, rows[chosen[-1:]])[:, 0])
        return rows[chosen]

    def descend(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each node: the rows that pass it, their distances to its points, and the nearest."""
        waiting = [(0, np.arange(len(values)))]
        while waiting:
            node, rows = waiting.pop()
            apart = _distances(values[rows], self.points[node])
            nearest = apart.argmin(1)
            yield node, rows, apart, nearest
            waiting += [(below, rows[nearest == j]) for j, below in enumerate(self.under[node])
                        if below >= 0 and (nearest == j).any()]

    def place(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each row, and the distance to that leaf's split point."""
        leaf, own = np.zeros(len(values), np.int32), np.zeros(len(values))
        for node, rows, apart, nearest in self.descend(values):
            below = np.array(self.under[node])[nearest]
            leaf[rows], own[rows] = ~below, apart[np.arange(len(rows)), nearest]
        return leaf, own

    def empty_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest distance by node, split point and sibling, before any row is seen."""
        shape = (len(self.points), FANOUT, FANOUT)
        return np.full(shape, np.inf), np.full(shape, -np.inf)

    def search(self, values: np.ndarray, inner: np.ndarray, outer: np.ndarray, low: np.ndarray,
               high: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """Leaves that may hold rows at a distance from ``inner`` to ``outer``.

        Yields the queries, the leaf, their distances to its split point, and the
        least distance at which it may hold a row.
        """
        waiting = [(0, np.arange(len(values)))]
        while waiting:
            node, rows = waiting.pop()
            n = len(self.points[node])
            apart = _distances(values[rows], self.points[node])
            least = np.maximum(apart[:, :, None] - high[node, :n, :n], low[node, :n, :n] - apart[:, :, None]).max(1)
            most = (apart[:, :, None] + high[node, :n, :n]).min(1)
            meets = (least <= outer[rows, None]) & (most >= inner[rows, None])
            for j, below in enumerate(self.under[node]):
                if meets[:, j].any():
                    left = rows[meets[:, j]]
                    if below >= 0:
                        waiting.append((below, left))
                    else:
                        yield left, ~below, apart[meets[:, j], j], least[meets[:, j], j]


class LabelledIndex:
    """All rows of a table ``(vec_id, v, label)`` in blocks below the leaves of a split tree.

    Vectors hold whole numbers and have one length.  The tree is fitted on a
    seeded sample of at most ``LEAVES * SAMPLE_PER_LEAF`` rows; it decides how
    much a search can leave out, never what it finds.
    """

    def __init__(self, rows: DataFrame, block_rows: int = BLOCK_ROWS):
        ship_package(rows.sparkSession)
        norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
        total, longest = rows.agg(F.count("*"), F.max(norm)).first()
        leaves = min(LEAVES, -(-total // block_rows) * 4)
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(leaves * SAMPLE_PER_LEAF).select("v").toArrow()
        self.tree = SplitTree(matrix(sample["v"].combine_chunks()), leaves, longest)
        self.blocks = staged(self._blocks(rows, block_rows).withColumn("block", F.monotonically_increasing_id()), "leaf-blocks")
        self.low, self.high = self._ranges(rows)

    def _ranges(self, rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Distance ranges between siblings, merged on the cluster to one row for each pair."""
        tree = self.tree

        def measure(batches):
            low, high = tree.empty_ranges()
            for batch in batches:
                for node, _, apart, nearest in tree.descend(tree.lifted(matrix(batch.column(0)))):
                    for j in np.unique(nearest):
                        of = apart[nearest == j]
                        n = of.shape[1]
                        low[node, :n, j] = np.minimum(low[node, :n, j], of.min(0))
                        high[node, :n, j] = np.maximum(high[node, :n, j], of.max(0))
            seen = np.flatnonzero(high.ravel() >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(low.ravel()[seen]), pa.array(high.ravel()[seen])],
                                             ["place", "low", "high"])

        found = (rows.select("v").mapInArrow(measure, "place long, low double, high double")
                 .groupBy("place").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow())
        low, high = tree.empty_ranges()
        low.ravel()[found["place"].to_numpy()] = found["low"].to_numpy()
        high.ravel()[found["place"].to_numpy()] = found["high"].to_numpy()
        return low - SLACK, high + SLACK

    def _blocks(self, rows: DataFrame, block_rows: int) -> DataFrame:
        """Rows of one leaf at similar distances from its split point, together."""
        tree = self.tree

        def keyed(batches):
            for batch in batches:
                leaf, apart = tree.place(tree.lifted(matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(apart)],
                                                 ["vec_id", "v", "label", "leaf", "apart"])

        def blocks(batches):
            for batch in batches:
                leaf, apart = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 4))
                edges = [0, *(np.flatnonzero(np.diff(leaf)) + 1), len(leaf)]
                for begin, end in zip(edges, edges[1:]):
                    for i in range(begin, end, block_rows):
                        part = batch.slice(i, min(block_rows, end - i))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(leaf[i:i + 1]), pa.array(apart[i:i + 1]),
                             pa.array(apart[i + len(part) - 1:i + len(part)]),
                             pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                             pa.array([part.column(2).to_pylist()], pa.list_(pa.int64())),
                             pa.array([matrix(part.column(1)).tobytes()], pa.binary())],
                            ["leaf", "low", "high", "ids", "labels", "vectors"])

        return (rows.select("vec_id", "v", F.col("label").cast("long"))
                .mapInArrow(keyed, "vec_id long, v array<double>, label long, leaf int, apart double")
                .repartitionByRange("leaf", "apart").sortWithinPartitions("leaf", "apart").mapInArrow(blocks, BLOCK))

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows of each query in each of its score windows.

        ``queries`` holds ``query_id``, ``v``, ``label`` and the arrays ``least`` and
        ``most``, the bounds of its windows.  Returns ``query_id``, ``place`` (of the
        window, from 0), ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
        smaller ``vec_id``.
        """
        nearest = staged(self._candidates(queries).groupBy("query_id").agg(F.min_by("block", "near").alias("block")),
                         "first-blocks")
        ranked = Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "vec_id")

        def best(found: DataFrame) -> DataFrame:
            return (found.groupBy("query_id", "place", "vec_id").agg(F.max("score").alias("score"))
                    .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))

        first = staged(best(self._compare(nearest, queries, k, same_label)), "first-matches")
        # What stands k-th so far lifts the lower end of a window.
        held = (first.where(F.col("rank") == k).groupBy("query_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("place", F.col("score").cast("double")))).alias("held")))
        tighter = staged(queries.join(held, "query_id", "left").withColumn(
            "least", F.transform("least", lambda x, i: F.coalesce(F.col("held")[i], x))).drop("held"), "queries")
        others = self._candidates(tighter).select("query_id", "block").join(nearest, ["query_id", "block"], "left_anti")
        return best(first.drop("rank").unionByName(self._compare(others, tighter, k, same_label)))

    def _candidates(self, queries: DataFrame) -> DataFrame:
        """``(query_id, block, near)`` for every block that may hold a row in one of a query's windows."""
        tree, low, high = self.tree, self.low, self.high

        def reach(batches):
            for batch in batches:
                values = np.column_stack([matrix(batch.column(1)), np.zeros(len(batch))])
                reached = (values ** 2).sum(1) + tree.longest
                outer, inner = (np.sqrt(np.maximum(0, reached - 2 * batch.column(i).to_numpy())) for i in (2, 3))
                outer, inner = outer * (1 + 1e-9) + SLACK, inner * (1 - 1e-9) - SLACK
                for rows, leaf, apart, near in tree.search(values, inner, outer, low, high):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(np.full(len(rows), leaf, np.int32)),
                         *map(pa.array, (apart, near, inner[rows], outer[rows]))],
                        ["query_id", "leaf", "apart", "near", "inner", "outer"])

        # The queries' file is small and their reach is not, so they are dealt to several tasks first.
        met = (queries.where(F.size("least") > 0).select("query_id", "v", F.array_min("least"), F.array_max("most"))
               .repartition(1 + queries.count() // QUERY_PACK, "query_id")
               .mapInArrow(reach, "query_id long, leaf int, apart double, near double, inner double, outer double"))
        # One short row for each block; the other side has one for each query and leaf, far more than its plan tells.
        blocks = F.broadcast(self.blocks.select("leaf", "block", "low", "high"))
        near = F.greatest("near", "inner", F.col("apart") - F.col("high") - SLACK, F.col("low") - F.col("apart") - SLACK)
        return (met.join(blocks, "leaf").withColumn("near", near)
                .where("near <= outer").where(F.col("apart") + F.col("high") + SLACK >= F.col("inner"))
                .select("query_id", "block", "near"))

    def _compare(self, pairs: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The best of each pair of query and block, by window; queries come in bounded packs."""
        packs = max(1, queries.count() // QUERY_PACK)
        packed = (pairs.join(queries, "query_id")
                  .groupBy("block", F.pmod(F.xxhash64("query_id"), F.lit(packs)).alias("pack"))
                  .agg(*[F.collect_list(c).alias(c) for c in ("query_id", "label", "v", "least", "most")]))

        def run(batches):
            for batch in batches:
                for i in range(len(batch)):
                    query_ids, of, v, least, most, ids, labels = (batch.column(c)[i].values for c in range(7))
                    ids, labels = ids.to_numpy(), labels.to_numpy()
                    held = np.frombuffer(batch.column(7)[i].as_buffer(), np.float64).reshape(len(ids), -1)
                    repeated = len(np.unique(ids)) < len(ids)
                    found = []
                    for query_id, label, low, high, scores in zip(
                            query_ids.to_pylist(), of.to_pylist(), least.to_pylist(), most.to_pylist(),
                            matrix(v) @ held.T):
                        allowed = (ids != query_id) & ((labels == label) == same_label)
                        for place, (a, b) in enumerate(zip(low, high)):
                            rows = np.flatnonzero(allowed & (scores >= a) & (scores <= b))
                            rows = rows[best_places(scores[rows], ids[rows], k, repeated)]
                            found.append((np.full(len(rows), query_id), np.full(len(rows), place, np.int32),
                                          ids[rows], scores[rows].astype(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                     ["query_id", "place", "vec_id", "score"])

        return (packed.join(self.blocks.select("block", "ids", "labels", "vectors"), "block")
                .select("query_id", "label", "v", "least", "most", "ids", "labels", "vectors")
                .mapInArrow(run, "query_id long, place int, vec_id long, score long"))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as its own label does.

    Both tables are ``(vec_id, v, label)`` with whole-number components.  A score
    is an inner product.  An anchor's positives are its best rows of the same
    label.  For each, the best rows of other labels are returned that score from
    ``low`` to ``high`` percent of the positive's score: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``,
    ``negative_score``.  Ties go to the smaller ``vec_id``.  ``block_rows`` rows are
    compared at a time.

    Rows with a null label or vector take no part.  Rows that repeat a
    ``vec_id`` count as one with its best score; a repeated anchor is searched for
    once, with its smallest vector.  Anchors meet vectors of their own length.
    An empty table, and positives below zero, give no rows.  Products must stay
    below 2 ** 46.
    """
    rows = rows.select("vec_id", "v", "label").dropna()
    anchors = (anchors.select("vec_id", "v", "label").dropna().groupBy(F.col("vec_id").alias("query_id"))
               .agg(F.min(F.struct("v", "label")).alias("of")).select("query_id", "of.v", F.col("of.label").cast("long").alias("label")))
    lengths = [r[0] for r in rows.select(F.size("v").alias("n")).where("n > 0").distinct().collect()]
    out = rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for n in lengths:
        index = LabelledIndex(rows.where(F.size("v") == n), block_rows)
        queries = staged(anchors.where(F.size("v") == n), "anchors")
        whole = queries.select("*", F.array(F.lit(float("-inf"))).alias("least"),
                               F.array(F.lit(float("inf"))).alias("most"))
        matches = staged(index.search(whole, positives, True).where("score >= 0").select(
            "query_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score")), "positives")
        window = F.sort_array(F.collect_list(F.struct(
            "place", F.ceil(F.col("positive_score") * low / 100).cast("double").alias("least"),
            F.floor(F.col("positive_score") * high / 100).cast("double").alias("most"))))
        windows = matches.groupBy("query_id").agg(window.alias("w")).select("query_id", "w.least", "w.most")
        found = index.search(staged(queries.join(windows, "query_id"), "windows"), negatives, False)
        out = out.unionByName(found.join(matches, ["query_id", "place"]).select(
            F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")))
    return out
