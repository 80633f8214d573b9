"""Array expressions for logits, probabilities and signals.

All of these are higher-order SQL functions (``transform``, ``aggregate``)
that run inside whole-stage code generation, with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_finite(col) -> Column:
    """True when every element is non-null, not NaN and not infinite."""
    return F.forall(_c(col), lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) < F.lit(float("inf"))))


def argmax(col) -> Column:
    """0-based position of the largest element, the first one on ties."""
    c = _c(col)
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")


def softmax(col) -> Column:
    """Probabilities ``exp(s - max) / sum(exp(s - max))``; never overflows."""
    c = _c(col)
    m = F.array_max(c)
    exps = F.transform(c, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda e: e / total)


def log_softmax(col) -> Column:
    """``s - max - log(sum(exp(s - max)))`` elementwise."""
    c = _c(col)
    m = F.array_max(c)
    lse = F.log(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return F.transform(c, lambda x: x - m - lse)


def array_sum(col) -> Column:
    return F.aggregate(_c(col), F.lit(0.0), lambda acc, x: acc + x)


def with_zscore(df, col: str, out: str | None = None):
    """Replace (or add as ``out``) each sample by ``(x - mean) / sd`` with the
    record's mean and population deviation.

    The statistics are computed once per record in their own columns
    before the element-wise ``transform``; referring to an aggregate inside
    the lambda would recompute it for every sample.  A flat record becomes
    zeros, an empty one stays empty and a null one stays null.
    """
    out = out or col
    c = F.col(col)
    n = F.size(c).cast("double")
    stats = F.aggregate(c, F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("q")),
                        lambda acc, x: F.struct((acc["s"] + x).alias("s"),
                                                (acc["q"] + x * x).alias("q")))
    tmp = df.withColumn("_zs", stats).withColumn("_zm", F.try_divide(F.col("_zs.s"), n))
    # Two-pass variance for accuracy: sum of squared deviations from the mean.
    squares = F.aggregate(c, F.lit(0.0), lambda acc, x: acc + (x - F.col("_zm")) * (x - F.col("_zm")))
    tmp = tmp.withColumn("_zv", F.try_divide(squares, n))
    # Rounding leaves a residue in the variance of a flat record, so it is told by its range.
    tmp = tmp.withColumn("_zsd", F.when(F.array_min(c) < F.array_max(c), F.sqrt("_zv")))
    z = F.when(c.isNull(), F.lit(None)).when(F.size(c) == 0, c).otherwise(
        F.transform(c, lambda x: F.when(F.col("_zsd") > 0, (x - F.col("_zm")) / F.col("_zsd"))
                    .otherwise(F.lit(0.0))))
    return tmp.withColumn(out, z).drop("_zs", "_zm", "_zv", "_zsd")
