"""The best sequence of states along a chain of any length.

The textbook search (Viterbi, 1967) walks a chain from end to end.  Here the chain is
cut into blocks.  For each block a task finds the value of the best way through it from
every state to every state, which is a small table, and these tables are themselves a
shorter chain.  Once the best states at the ends of the blocks are known, the blocks
are walked on their own.  No task holds more than ``2 ** BLOCK_BITS`` links.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorspark.session import staged

BLOCK_BITS = 12


def _through(links: np.ndarray) -> np.ndarray:
    """Best value from each state before ``links`` to each state after them, up to a constant."""
    while len(links) > 1:
        even = len(links) // 2 * 2
        joined = (links[0:even:2, :, :, None] + links[1:even:2, None, :, :]).max(2)
        joined -= joined.max((1, 2), keepdims=True)
        links = np.concatenate([joined, links[even:]])
    return links[0]


def _walk(links: np.ndarray, start: int, end: int | None) -> np.ndarray:
    """States after each link on the best way from ``start`` (to ``end``, where given)."""
    value, came = links[0][start], []
    for link in links[1:]:
        ways = value[:, None] + link
        came.append(ways.argmax(0))
        value = ways.max(0)
    states = [int(value.argmax()) if end is None else end]
    for before in reversed(came):
        states.append(int(before[states[-1]]))
    return np.array(states[::-1])


def _stored(pdf: pd.DataFrame) -> np.ndarray:
    flat = np.stack(pdf["link"].to_numpy())
    size = int(round(flat.shape[1] ** 0.5))
    return flat.reshape(-1, size, size)


def best_path(chain: DataFrame, links: Callable[[pd.DataFrame], np.ndarray] = _stored,
              bits: int = BLOCK_BITS) -> DataFrame:
    """``(place, before, state)``: the best state after each link, and the one before it.

    ``chain`` has a row per link, ordered by the unique whole number ``place``, which may
    have gaps.  ``links`` gives an array ``(rows, states, states)`` for some rows: the value
    of going from one state to another, which must be finite.  Ties go to the smaller
    state.  The chain starts in state 0, so its first link should not depend on the state
    before it.
    """
    path = "place long, before int, state int"

    def summary(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        return pd.DataFrame({"place": [pdf["block"].iloc[0]], "link": [_through(links(pdf)).ravel()]})

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        first = pdf.iloc[0]
        end = None if pd.isna(first["block_state"]) else int(first["block_state"])
        states = _walk(links(pdf), int(first["block_before"]), end)
        return pd.DataFrame({"place": pdf["place"], "before": np.append(int(first["block_before"]), states[:-1]),
                             "state": states})

    if len(chain.limit((1 << bits) + 1).select("place").collect()) <= 1 << bits:
        whole = chain.withColumns({"block": F.lit(0), "block_before": F.lit(0), "block_state": F.lit(None).cast("int")})
        return whole.groupBy("block").applyInPandas(walk, path)
    blocks = chain.withColumn("block", F.shiftright("place", bits))
    ends = best_path(staged(blocks.groupBy("block").applyInPandas(
        summary, "place long, link array<double>"), "blocks"), bits=bits)
    ends = ends.toDF("block", "block_before", "block_state")
    return blocks.join(ends, "block").groupBy("block").applyInPandas(walk, path)
