"""Vectors of whole numbers, shared by the searches over them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(table: DataFrame, scale: int = 256, keep: Sequence[str] = ()) -> DataFrame:
    """``(vec_id, v)`` with components ``floor(scale * x)``, and the columns in ``keep``.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return (table.where(F.col("embedding").isNotNull()).where(usable)
            .select(F.col("vec_id").cast("long"), F.transform(
                "embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"), *keep))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length, a row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_places(scores: np.ndarray, ids: np.ndarray, k: int, repeated: bool = False) -> np.ndarray:
    """Places of the ``k`` best scores, ties to smaller ids.

    Set ``repeated`` if an id may occur more than once; only its best place counts.
    """
    if repeated:
        order = np.lexsort((ids, -scores))
        return order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]
