"""Signal operators on ``array<double>`` records.

A record is one row holding its whole signal (tens of thousands of
samples at most), so each operator is an array expression evaluated inside
whole-stage code generation: no shuffle, no Python.  Work is spread over
records, which is the dimension that grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorspark.functions import arrays as A


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _at(signal: Column, idx: Column, n: Column) -> Column:
    """Sample ``idx`` (0-based) or 0.0 outside ``[0, n)``: zero padding."""
    return F.when((idx >= 0) & (idx < n), F.element_at(signal, idx + 1)).otherwise(F.lit(0.0))


def zscore(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Standardise each record by its own mean and population deviation."""
    return A.with_zscore(df, col, out)


def class_strides(base_stride: int, divisors: Sequence[int]) -> list[int]:
    """Stride per class code: the base stride floor-divided by its divisor."""
    return [base_stride // d for d in divisors]


def slide_windows(df: DataFrame, signal: str, label: str, size: int,
                  strides: Sequence[int] | int | Column) -> DataFrame:
    """Cut each record into windows of ``size`` samples.

    Starts are ``0, s, 2s, ...`` strictly below ``length - size`` (a window
    that would end on the last sample is not cut, and a record of at most
    ``size`` samples gives none).  ``strides`` is one stride (a number or a
    column), or one per class code ``0..K-1`` of ``label``.  Adds ``start`` and ``window``.
    """
    if isinstance(strides, int):
        stride = F.lit(strides)
    elif isinstance(strides, Column):
        stride = strides
    else:
        stride = F.element_at(F.array(*[F.lit(s) for s in strides]), F.col(label) + 1)
    n = F.size(signal)
    starts = F.when(n > size, F.sequence(F.lit(0), n - F.lit(size + 1), stride)) \
        .otherwise(F.array().cast("array<int>"))
    out = df.withColumn("start", F.explode(starts))
    return out.withColumn("window", F.slice(signal, F.col("start") + 1, F.lit(size)))


def same_padding(length: Column, kernel: int, stride: int):
    """Output length ``ceil(L/s)`` and left padding of a 'same' convolution."""
    out = F.ceil(length / F.lit(stride)).cast("int")
    pad = F.greatest((out - 1) * stride + kernel - length, F.lit(0))
    return out, F.floor(pad / 2).cast("int")


def filter_signal(signal, kernel: Sequence[float], stride: int = 1, bias: float = 0.0,
                  padding: str = "same") -> Column:
    """Cross-correlate a signal with one kernel (not flipped), as a
    convolution layer does, with zero 'same' or no ('valid') padding."""
    s = _c(signal)
    n = F.size(s)
    k = len(kernel)
    if padding == "same":
        out, left = same_padding(n, k, stride)
    else:
        out = F.greatest(F.floor((n - k) / F.lit(stride)) + 1, F.lit(0)).cast("int")
        left = F.lit(0)

    def value(i):
        base = i * stride - left
        terms = [F.lit(float(w)) * _at(s, base + t, n) for t, w in enumerate(kernel) if w != 0]
        total = terms[0] if terms else F.lit(0.0)
        for term in terms[1:]:
            total = total + term
        return total + F.lit(float(bias))

    idx = F.when(out > 0, F.sequence(F.lit(0), out - 1)).otherwise(F.array().cast("array<int>"))
    return F.when(s.isNull(), F.lit(None)).otherwise(F.transform(idx, value))


def max_downsample(signal, k: int = 2) -> Column:
    """Maximum of each block of ``k`` samples after ``k - 1`` zero padding
    (``(k - 1) div 2`` on the left); the zeros take part."""
    s = _c(signal)
    n = F.size(s)
    left = (k - 1) // 2
    out = F.ceil(n / F.lit(k)).cast("int")

    def value(j):
        return F.greatest(*[_at(s, j * k + t - left, n) for t in range(k)]) if k > 1 \
            else _at(s, j - left, n)

    idx = F.when(out > 0, F.sequence(F.lit(0), out - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, value)


def segment_means(signal, seg: int) -> Column:
    """Means of consecutive ``seg``-sample segments; null unless the length
    is a positive multiple of ``seg``."""
    s = _c(signal)
    n = F.size(s)
    even = (n > 0) & (F.pmod(n, F.lit(seg)) == 0)
    idx = F.sequence(F.lit(0), (n / F.lit(seg)).cast("int") - 1)
    means = F.transform(idx, lambda i: A.array_sum(F.slice(s, i * seg + 1, F.lit(seg))) / F.lit(seg))
    return F.when(even, means)


def attention_pool(means, w: float, v: float) -> Column:
    """Softmax attention over segment values with score ``tanh(w m) v``."""
    m = _c(means)
    scores = F.transform(m, lambda x: F.tanh(F.lit(w) * x) * F.lit(v))
    weights = A.softmax(scores)
    return A.array_sum(F.zip_with(weights, m, lambda a, x: a * x))
