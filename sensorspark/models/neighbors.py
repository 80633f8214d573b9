"""K-nearest-neighbour search as a blocked join, exact or over an inverted index.

Both sides are written as blocks of bounded size.  Tasks read the blocks that
they compare, compute a pair's distance matrix with numpy and keep only each
query's ``k`` best candidates, so the shuffle carries these and never a row's
features.  A final per-query ``row_number() <= k`` (ties by reference id)
merges the tasks' results.  Distances of the survivors are recomputed exactly
in double precision so that ties break the same way at any block size.

The approximate search deals reference rows to cells around sampled centres
and compares a query with the cells nearest to it only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorspark.functions import arrays as A
from sensorspark.functions.keys import hash64
from sensorspark.session import ship_package, staged

BLOCK_ROWS = 4096
#: Pairs whose exact distances are computed at a time.
SLICE = 8192
#: Queries that are compared with a reference block at a time; their distances take a few copies.
STRIP = 512
#: Cells of the approximate search; their centres are sent to every task.
MOST_CELLS = 4096
NEIGHBOR_SCHEMA = "qid long, rid long, distance double, rlabel int"


class _Nearest:
    """The ``k`` nearest reference rows of each query of a block, among the rows seen so far."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, groups: np.ndarray, k: int,
                 exclude_self: bool, same_group: bool | None):
        self.x, self.ids, self.groups, self.k = x, ids, groups, k
        self.exclude_self, self.same_group = exclude_self, same_group
        self.norms = (x * x).sum(1)
        self.kth = np.full(len(x), np.inf)  # squared distance of what stands k-th
        self.found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))

    def _close(self, strip: slice, y: np.ndarray, ids: np.ndarray, groups: np.ndarray):
        """Places of the strip's queries and of the reference rows that may be among their nearest."""
        apart = self.norms[strip, None] + (y * y).sum(1)[None, :] - 2.0 * self.x[strip] @ y.T
        if self.exclude_self:
            apart[self.ids[strip, None] == ids[None, :]] = np.inf
        if self.same_group is not None:
            apart[(self.groups[strip, None] == groups[None, :]) != self.same_group] = np.inf
        most = self.kth[strip]
        if len(y) >= self.k and np.isinf(most).any():
            most = np.minimum(most, np.partition(apart, self.k - 1, axis=1)[:, self.k - 1])
        # Everything within a small tolerance of the k-th place, then exact distances and id order.
        at, col = np.nonzero((apart <= (most + 1e-9 * (1.0 + np.abs(most)))[:, None]) & (apart < np.inf))
        return at + strip.start, col

    def add(self, y: np.ndarray, ids: np.ndarray, groups: np.ndarray, labels: np.ndarray) -> None:
        close = [self._close(slice(i, i + STRIP), y, ids, groups) for i in range(0, len(self.x), STRIP)]
        at, col = (np.concatenate(c) for c in zip(*close))
        exact = [np.sqrt(((y[col[i:i + SLICE]] - self.x[at[i:i + SLICE]]) ** 2).sum(1))
                 for i in range(0, len(at), SLICE)]
        at, ids, exact, labels = (np.concatenate(c) for c in zip(
            self.found, (at, ids[col], np.concatenate([np.empty(0), *exact]), labels[col])))
        order = np.lexsort((ids, exact, at))
        place = np.arange(len(at)) - np.searchsorted(at[order], at[order])
        order, place = order[place < self.k], place[place < self.k]
        self.found = at[order], ids[order], exact[order], labels[order]
        last = order[place == self.k - 1]
        self.kth[at[last]] = exact[last] ** 2

    def columns(self) -> list[np.ndarray]:
        """Query, reference row, distance and label of every match."""
        at, ids, apart, labels = self.found
        return [self.ids[at], ids, apart, labels]


def _packed(rows: DataFrame, block_rows: int, name: str) -> DataFrame:
    """``(id, grp, rlabel, features)`` in blocks of at most ``block_rows`` rows, written once."""
    def pack(batches):
        waiting, n = [], 0
        for batch in batches:
            while len(batch):
                part = batch.slice(0, block_rows - n)
                batch, n = batch.slice(len(part)), n + len(part)
                waiting.append(part)
                if n == block_rows:
                    yield block(waiting)
                    waiting, n = [], 0
        if waiting:
            yield block(waiting)

    def block(parts) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, groups, labels = (pa.array([table[c].to_pylist()], pa.list_(pa.int64())) for c in range(3))
        values = table["features"].chunk(0).flatten().to_numpy(zero_copy_only=False)
        return pa.RecordBatch.from_arrays([ids, groups, labels, pa.array([values.tobytes()], pa.binary())],
                                          ["ids", "groups", "labels", "rows"])

    blocks = rows.hint("rebalance").mapInArrow(
        pack, "ids array<long>, groups array<long>, labels array<long>, rows binary")
    return staged(blocks.withColumn("block", F.monotonically_increasing_id()), name)


def knn(query: DataFrame, ref: DataFrame, k: int, block_rows: int = BLOCK_ROWS,
        exclude_self: bool = False, same_group: bool | None = None) -> DataFrame:
    """The ``k`` nearest reference rows of every query row.

    ``query`` has ``qid, features`` and optionally ``qgroup``; ``ref`` has
    ``rid, features`` and optionally ``rlabel`` and ``rgroup``.  With
    ``same_group=False`` a reference row is only a candidate for queries of
    another group (e.g. another fold); with ``True`` only for queries of the
    same group (e.g. the same class).  ``exclude_self`` drops ``rid == qid``.
    Returns ``qid, rid, rank (1-based), distance, rlabel``.
    """
    ship_package(query.sparkSession)
    qg = F.col("qgroup") if "qgroup" in query.columns else F.lit(0)
    rg = F.col("rgroup") if "rgroup" in ref.columns else F.lit(0)
    rl = F.col("rlabel") if "rlabel" in ref.columns else F.lit(None)
    q = _packed(query.select(F.col("qid").cast("long"), qg.cast("long").alias("grp"), F.lit(None).cast("long").alias("rlabel"),
                             F.col("features").cast("array<double>")), block_rows, "query-blocks")
    r = _packed(ref.select(F.col("rid").cast("long"), rg.cast("long").alias("grp"), rl.cast("long").alias("rlabel"),
                           F.col("features").cast("array<double>")), block_rows, "reference-blocks")
    # Each task reads some blocks of both sides, so no row is shuffled once for every block it meets.
    pairs = q.select("block", "ids", "groups", "rows").crossJoin(
        r.select("ids", "groups", "labels", "rows").toDF("ref_ids", "ref_groups", "ref_labels", "ref_rows")
        .hint("shuffle_replicate_nl"))

    def search(batches):
        block, nearest = None, None
        for batch in batches:
            for i in range(len(batch)):
                ids, groups, ref_ids, ref_groups, labels = (
                    batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in (1, 2, 4, 5, 6))
                x, y = (np.frombuffer(batch.column(c)[i].as_buffer()).reshape(n, -1)
                        for c, n in ((3, len(ids)), (7, len(ref_ids))))
                if batch.column(0)[i].as_py() != block:
                    if nearest:
                        yield matches(nearest)
                    block = batch.column(0)[i].as_py()
                    nearest = _Nearest(x.copy(), ids.copy(), groups.copy(), k, exclude_self, same_group)
                nearest.add(y, ref_ids, ref_groups, labels.astype(float))
        if nearest:
            yield matches(nearest)

    def matches(nearest: _Nearest) -> pa.RecordBatch:
        *columns, labels = nearest.columns()
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(labels, pa.float64(), from_pandas=True).cast(pa.int32())],
            ["qid", "rid", "distance", "rlabel"])

    return _ranked(pairs.mapInArrow(search, NEIGHBOR_SCHEMA), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy("distance", "rid")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _best_of_blocks(query: DataFrame, ref: DataFrame, k: int, repeated: bool = False) -> DataFrame:
    """Compare the sides wherever their ``cell``, ``qb`` and ``rb`` agree, and merge the blocks' best.

    Set ``repeated`` if a query may meet a reference row in several cells.
    """
    # Both sides travel in one frame; each group holds one query block and one reference block.
    q = query.select(F.lit(True).alias("is_q"), F.col("qid").alias("id"), "grp", F.lit(None).cast("int").alias("rlabel"),
                     F.col("features").alias("feat"), "cell", "qb", "rb")
    r = ref.select(F.lit(False).alias("is_q"), F.col("rid").alias("id"), "grp", "rlabel",
                   F.col("features").alias("feat"), "cell", "qb", "rb")
    both = q.unionByName(r)

    def block_group(pdf: pd.DataFrame) -> pd.DataFrame:
        sides = [pdf[pdf["is_q"]], pdf[~pdf["is_q"]]]
        if sides[0].empty or sides[1].empty:
            return pd.DataFrame({"qid": [], "rid": [], "distance": [], "rlabel": []})
        (x, ids, groups), (y, ref_ids, ref_groups) = (
            (np.stack(side["feat"].to_numpy()).astype(float), side["id"].to_numpy(), side["grp"].to_numpy())
            for side in sides)
        nearest = _Nearest(x, ids, groups, k, False, None)
        nearest.add(y, ref_ids, ref_groups, sides[1]["rlabel"].to_numpy(dtype=float, na_value=np.nan))
        return pd.DataFrame(dict(zip(("qid", "rid", "distance", "rlabel"), nearest.columns())))

    cands = both.groupBy("cell", "qb", "rb").applyInPandas(block_group, NEIGHBOR_SCHEMA)
    if repeated:
        cands = cands.groupBy("qid", "rid").agg(F.min("distance").alias("distance"), F.first("rlabel").alias("rlabel"))
    return _ranked(cands, k)


def _centres(ref: DataFrame, n: int) -> np.ndarray:
    """A seeded sample of the reference rows, one for each cell."""
    rows = ref.orderBy(hash64(17, "rid"), "rid").limit(n).select("features").toPandas()
    return np.stack(rows["features"].to_numpy()).astype(float)


def _in_cells(rows: DataFrame, centres: np.ndarray, n: int) -> DataFrame:
    """Each row once for each of the ``n`` cells whose centres are nearest, as ``cell``."""
    norms = (centres ** 2).sum(1)

    @F.pandas_udf("array<int>")
    def nearest(features: pd.Series) -> pd.Series:
        x = np.stack(features.to_numpy()).astype(float)
        apart = norms - 2 * x @ centres.T
        return pd.Series(list(np.argpartition(apart, n - 1, axis=1)[:, :n].astype("int32")))

    return rows.withColumn("cell", F.explode(nearest("features")))


def approx_knn(query: DataFrame, ref: DataFrame, k: int, cell_rows: int = 1024, probes: int = 12,
               copies: int = 2, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """About the ``k`` nearest reference rows of every query row, as :func:`knn` returns them.

    Reference rows belong to the ``copies`` nearest of at most ``MOST_CELLS`` cells,
    of ``cell_rows`` rows on average, and a query looks into ``probes`` cells.  Large
    cells are cut into blocks.  A query that finds fewer than ``k`` rows is
    answered by the exact search.
    """
    query, ref = staged(query, "knn-queries"), staged(ref, "knn-index")
    n = min(MOST_CELLS, ref.count() // cell_rows)
    if n <= probes:
        return knn(query, ref, k, block_rows)
    centres = _centres(ref, n)
    dealt_ref = staged(_in_cells(ref.select("rid", "features"), centres, copies).select("rid", "cell"), "ref-cells")
    dealt_query = staged(_in_cells(query, centres, probes).select("qid", "cell"), "query-cells")

    def blocks(dealt: DataFrame, name: str) -> DataFrame:  # one row for each cell
        return dealt.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    sizes = F.broadcast(blocks(dealt_query, "query_blocks").join(blocks(dealt_ref, "ref_blocks"), "cell"))
    q = dealt_query.join(sizes, "cell").join(query, "qid").select(
        "qid", F.lit(0).cast("long").alias("grp"), "features", "cell",
        F.pmod(hash64(11, "qid"), F.col("query_blocks")).alias("qb"),
        F.explode(F.sequence(F.lit(0), F.col("ref_blocks") - 1)).alias("rb"))
    label = F.col("rlabel") if "rlabel" in ref.columns else F.lit(None).cast("int").alias("rlabel")
    r = dealt_ref.join(sizes, "cell").join(ref, "rid").select(
        "rid", F.lit(0).cast("long").alias("grp"), label, "features", "cell",
        F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("qb"),
        F.pmod(hash64(13, "rid"), F.col("ref_blocks")).alias("rb"))
    found = staged(_best_of_blocks(q, r, k, repeated=copies > 1), "near-rows")
    short = query.join(found.groupBy("qid").count().where(F.col("count") == k), "qid", "left_anti")
    if short.isEmpty():
        return found
    return found.join(short.select("qid"), "qid", "left_anti").unionByName(knn(short, ref, k, block_rows))


def vote(neighbors: DataFrame, ks: list[int], classes: list[int]) -> DataFrame:
    """Uniform votes among the ``k`` nearest for each ``k``: shares of each
    class (over the neighbours used) and the class with most votes, the
    lowest on ties.  Returns ``qid, k, prediction, scores``."""
    nb = neighbors.select("qid", "rank", "rlabel",
                          F.explode(F.array(*[F.lit(x) for x in ks])).alias("k"))
    nb = nb.where(F.col("rank") <= F.col("k"))
    counts = nb.groupBy("qid", "k").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("rlabel") == c).alias(f"_c{c}") for c in classes])
    votes = F.array(*[F.col(f"_c{c}").cast("double") for c in classes])
    shares = F.transform(votes, lambda v: v / F.col("_n"))
    return counts.select(
        "qid", F.col("k").cast("int").alias("k"),
        F.element_at(F.array(*[F.lit(c) for c in classes]), A.argmax(votes) + 1).alias("prediction"),
        shares.alias("scores"))
