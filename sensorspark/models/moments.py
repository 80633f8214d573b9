"""Per-group sufficient statistics computed on the cluster.

Generative learners (naive Bayes, discriminant analysis) need, per class,
the row count, the feature sums and either the per-feature sums of squares
or the full Gram matrix.  Each task reduces its rows to one small partial
per group.  Partials are then merged in a tree: at most ``FANOUT`` of them
meet in one task, and the tree grows with the number of tasks.  Only the
final per-group statistics (bounded by groups x features^2) reach the
driver as model parameters.

A Gram matrix is larger than the few rows it may stand for, so a partial
carries rows as they are until they would take more room than their matrix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorspark.session import staged

FANOUT = 32


class Moments:
    """Count, sums and second moments of rows of ``d`` features."""

    def __init__(self, d: int, full: bool):
        self.d, self.full = d, full
        self.n, self.s, self.q = 0, np.zeros(d), None
        self.rows, self.waiting = [], 0

    def add(self, x: np.ndarray) -> None:
        self.n += len(x)
        self.s += x.sum(0)
        self._keep(x)

    def _keep(self, x: np.ndarray) -> None:
        self.rows.append(x)
        self.waiting += len(x)
        if not self.full or self.waiting > self.d // 2:
            self._settle()

    def _settle(self) -> None:
        x = np.concatenate([np.empty((0, self.d)), *self.rows])
        second = x.T @ x if self.full else (x * x).sum(0)
        self.q = second if self.q is None else self.q + second
        self.rows, self.waiting = [], 0

    def pack(self) -> dict[str, object]:
        """Sums, half of the symmetric matrix (null while there is none) and the waiting rows."""
        half = None
        if self.q is not None:
            half = (self.q[np.triu_indices(self.d)] if self.full else self.q).tobytes()
        return {"n": self.n, "s": self.s.tobytes(), "q": half, "rows": b"".join(x.tobytes() for x in self.rows)}

    def merge(self, n: int, s: bytes, q: bytes | None, rows: bytes) -> None:
        """Add what another partial packed."""
        self.n += n
        self.s += np.frombuffer(s)
        if q is not None:
            other = np.frombuffer(q)
            if self.full:
                upper = np.zeros((self.d, self.d))
                upper[np.triu_indices(self.d)] = other
                other = upper + np.triu(upper, 1).T
            self.q = other if self.q is None else self.q + other
        if rows:
            self._keep(np.frombuffer(rows).reshape(-1, self.d))

    def second(self) -> np.ndarray:
        self._settle()
        return self.q.ravel()


def grouped_moments(df: DataFrame, keys: list[str], features: str = "features",
                    full: bool = False) -> pd.DataFrame:
    """Row count ``n``, sums ``s`` (d) and ``q``: sums of squares (d) or the
    flattened Gram matrix (d*d) per group, as a small pandas frame."""
    src = df.select(*keys, F.col(features).cast("array<double>").alias("features"))
    packed = "n long, s binary, q binary, rows binary"
    schema = ", ".join([*[f"{k} {src.schema[k].dataType.simpleString()}" for k in keys], "part int", packed])

    def rows_of(found: dict, part: int, like: pa.Schema) -> pa.Table:
        types = [(k, like.field(k).type) for k in keys] + [
            ("part", pa.int32()), ("n", pa.int64()), *[(c, pa.binary()) for c in ("s", "q", "rows")]]
        return pa.Table.from_pylist([dict(zip(keys, key), part=part, **moments.pack())
                                     for key, moments in found.items()], pa.schema(types))

    def partial(batches):
        found, like = {}, None
        for batch in batches:
            if not batch.num_rows:
                continue
            like = batch.schema
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            members: dict = {}
            for at, key in enumerate(zip(*[batch.column(k).to_pylist() for k in keys])):
                members.setdefault(key, []).append(at)
            for key, at in members.items():
                found.setdefault(key, Moments(x.shape[1], full)).add(x[at])
        if found:
            yield from rows_of(found, TaskContext.get().partitionId(), like).to_batches(max_chunksize=1)

    def merged(rows) -> Moments:
        total = None
        for row in rows:
            total = total or Moments(len(row["s"]) // 8, full)
            total.merge(row["n"], row["s"], row["q"], row["rows"])
        return total

    def combine(table: pa.Table) -> pa.Table:
        first = table.slice(0, 1).to_pylist()[0]
        total = merged(row for batch in table.to_batches(max_chunksize=1) for row in batch.to_pylist())
        return rows_of({tuple(first[k] for k in keys): total}, first["part"], table.schema)

    parts = staged(src.mapInArrow(partial, schema), "moments")
    last = parts.agg(F.max("part")).first()[0] or 0
    while last:
        parts = parts.withColumn("part", F.floor(F.col("part") / FANOUT).cast("int")).groupBy(
            *keys, "part").applyInArrow(combine, schema)
        last //= FANOUT
    out = []
    for row in parts.collect():
        total = merged([row.asDict()])
        out.append({**{k: row[k] for k in keys}, "n": total.n, "s": total.s, "q": total.second()})
    return pd.DataFrame(out, columns=[*keys, "n", "s", "q"])
