"""Word hashing shared by the operators that compare runs of words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose hashes a task remembers before it starts its memory anew.
REMEMBERED_WORDS = 1_000_000
#: Odd multipliers of the window hashes.
STEPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """64-bit hash of each word (bytes), remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_sums(hashes: np.ndarray, width: int, step: int = STEPS[0]) -> np.ndarray:
    """Sum of every run of ``width`` word hashes, each times ``step`` to the number of words after it."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    factor = np.uint64(step)
    for j in range(1, width):
        out *= factor
        out += hashes[j:j + n]
    return out


def window_hashes(hashes: np.ndarray, width: int, step: int = STEPS[0]) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes, by start."""
    return mixed(window_sums(hashes, width, step))


def mixed(out: np.ndarray) -> np.ndarray:
    """Spread window sums over all bits, in place."""
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


class Remembered(dict):
    """Values by text, computed once while there is room.

    The room is counted in bytes, so long texts cannot fill a worker's memory;
    when it is used up, the memory starts anew.
    """

    def __init__(self, compute: Callable[[str], object], size: int = 96 << 20):
        self.compute, self.size, self.room = compute, size, size

    def __missing__(self, text: str) -> object:
        value = self.compute(text)
        need = 2 * len(text) + 150  # about what a text, a small value and their entry take
        if need <= self.size:  # longer texts are computed each time
            if need > self.room:
                self.clear()
                self.room = self.size
            self.room -= need
            self[text] = value
        return value


def text_slices(batch: pa.RecordBatch, column: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, so that memory does not follow its rows."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
                     .astype(np.int64))
    start = 0
    while start < len(batch):
        begun = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, begun + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


class HashFilter:
    """A bitmap of fixed size that tells which hashes may be in a set.

    It never misses a member; others pass by chance, so what passes still
    needs the exact join.  The size does not depend on the set, which makes
    it safe to send to every task.
    """

    def __init__(self, words: np.ndarray, bits: int):
        self.words, self.bits = words, bits

    @classmethod
    def of(cls, members: DataFrame, column: str, bits: int = 24) -> HashFilter:
        """Build the filter of ``members[column]`` (long) with ``2 ** bits`` bits.

        The bits are merged on the cluster; at most ``2 ** bits / 64`` rows
        reach the driver.
        """
        place = F.col(column).bitwiseAND((1 << bits) - 1)
        table = (members.where(F.col(column).isNotNull())
                 .select(F.shiftright(place, 6).alias("at"),
                         F.expr(f"shiftleft(1L, cast(({column} & 63) as int))").alias("bit"))
                 .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
        words = np.zeros(1 << (bits - 6), np.int64)
        words[table["at"].to_numpy()] = table["bits"].to_numpy()
        return cls(words.view(np.uint64), bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64((1 << self.bits) - 1)
        word = self.words[(place >> np.uint64(6)).astype(np.int64)]
        return (word >> (place & np.uint64(63))) & np.uint64(1) == 1
