"""Exact dense positions without a single-task global sort.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  Here rows are first cut into at most ``2**bits`` buckets that
are monotone in the sort order; each bucket is ranked on its own (one
window partition per bucket) and a small table of bucket sizes gives each
bucket's offset.  That table has at most ``2**bits`` rows per group, so it
is broadcast with a proven size bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorspark.functions.keys import hash32

DEFAULT_BITS = 12


def _positions(df: DataFrame, bucket: Column, order: Sequence[Column],
               partition_cols: Sequence[str], pos_col: str, total_col: str | None,
               bounded_groups: bool) -> DataFrame:
    parts = list(partition_cols)
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)).cast("long"))
    if total_col:
        offsets = offsets.withColumn(
            total_col, F.sum("_size").over(Window.partitionBy(*parts)).cast("long"))
    offsets = offsets.drop("_size")
    inner = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    ranked = tagged.withColumn("_inner", F.row_number().over(inner) - 1)
    # The rows lie as a merge needs them.  Left to choose, Spark may broadcast them: it takes long arrays for short ones.
    offsets = F.broadcast(offsets) if bounded_groups else offsets.hint("merge")
    out = ranked.join(offsets, [*parts, "_bucket"])
    return (out.withColumn(pos_col, (F.col("_offset") + F.col("_inner")).cast("long"))
            .drop("_bucket", "_offset", "_inner"))


def hash_positions(df: DataFrame, seed: int, key_cols: Sequence[str],
                   partition_cols: Sequence[str] = (), pos_col: str = "position",
                   total_col: str | None = None, bits: int = DEFAULT_BITS,
                   bounded_groups: bool = True, hash_col: str | None = None) -> DataFrame:
    """Seeded random order: 0-based position by ``(hash(seed, keys), keys)``.

    The order depends only on the seed and the key values, never on the
    partitioning.  ``partition_cols`` restarts positions per group;
    ``total_col`` adds the group size.
    """
    h = hash32(seed, *key_cols)
    tmp = hash_col or "_h"
    df = df.withColumn(tmp, h)
    bucket = F.shiftright(F.col(tmp), 32 - bits)
    out = _positions(df, bucket, [F.col(tmp), *[F.col(k) for k in key_cols]],
                     partition_cols, pos_col, total_col, bounded_groups)
    return out if hash_col else out.drop(tmp)


def key_positions(df: DataFrame, key_col: str, pos_col: str = "position",
                  total_col: str | None = None, bits: int = DEFAULT_BITS) -> DataFrame:
    """0-based position in ascending order of one numeric key (unique keys).

    Buckets are equal-width slices of ``[min, max]``; the two bounds are one
    small aggregate.
    """
    bounds = df.agg(F.min(key_col).alias("lo"), F.max(key_col).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return df.withColumn(pos_col, F.lit(None).cast("long"))
    width = max(1, (int(hi) - int(lo) + 1 + (1 << bits) - 1) >> bits)
    bucket = F.floor((F.col(key_col) - F.lit(int(lo))) / F.lit(width)).cast("long")
    return _positions(df, bucket, [F.col(key_col)], [], pos_col, total_col, True)
