"""Near-duplicate documents by SimHash fingerprints within a few bits.

Fingerprints are matched by a generalised pigeonhole: the 64 bits are split
into parts of correlated bits, and each part gets its own small radius.  If
the radii plus one sum to the distance plus one, two fingerprints within the
distance agree within the radius in at least one part.  A dynamic programme
over estimated candidate counts picks the parts and radii.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm.components import connected_components
from sensorspark.llm.words import text_bytes
from sensorspark.session import ship_package, staged
from sensorspark.sources.tables import table_path

BITS = 64
#: Fingerprints that the candidate counts are estimated from.
SAMPLED_FINGERPRINTS = 2048
#: Cost of sending one probe, in comparisons of two fingerprints.
PROBE_COST = 30


def fingerprint(text: bytes | None, width: int = 4) -> int:
    """SimHash of the text's word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1) - 1
    start = end - length
    n = max(1, len(words) - width + 1)
    end = end[-n:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(start[:n].tolist(), end.tolist())),
                         np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 65536):
        octets = hashes[i:i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``(doc_id, fp)`` of every row; ``fp`` holds the 64 bits as a signed long."""
    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t, width) for t in text_bytes(batch.column("text"))],
                              np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             ["doc_id", "fp"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fp long")


def _grouped_bits(bits: np.ndarray, parts: int) -> list[int]:
    """Masks of ``parts`` groups of bits, correlated bits together."""
    centred = bits - bits.mean(0)
    norm = np.sqrt((centred ** 2).sum(0))
    norm[norm == 0] = 1
    related = np.abs((centred / norm).T @ (centred / norm))
    left, masks = list(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [left.pop(0)]
        while len(group) < size:
            best = max(left, key=lambda i: related[i, group].sum())
            left.remove(best)
            group.append(best)
        masks.append(sum(1 << i for i in group))
    return masks


def plan_parts(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, int]]:
    """``(mask, radius)`` of each part to probe for ``total`` fingerprints.

    Any plan finds every pair within ``distance``; the estimates only decide
    how much work that takes.
    """
    total = max(total, 1)
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    apart = sample[:, None] ^ sample[None, :] if len(sample) > 1 else np.zeros((1, 1), np.uint64)
    best: tuple[float, list[tuple[int, int]]] = (float("inf"), [])
    for parts in range(1, distance + 2):
        masks = _grouped_bits(bits, parts) if len(sample) else [
            sum(1 << i for i in range(k, BITS, parts)) for k in range(parts)]
        # cheapest[s]: cost and radii so far when the radii plus one sum to s
        cheapest: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}
        for mask in masks:
            size = mask.bit_count()
            near = np.bincount(np.bitwise_count(apart & np.uint64(mask)).ravel(), minlength=BITS + 1)
            near[0] -= len(apart)  # a fingerprint with itself
            costs = [0.0]
            for radius in range(min(distance, size) + 1):
                variants = sum(comb(size, r) for r in range(radius + 1))
                share = max(near[:radius + 1].sum() / max(1, near.sum()), variants / 2.0 ** size)
                costs.append(total * variants * PROBE_COST + share * total * total)
            options: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for used, (cost, chosen) in cheapest.items():
                for more, extra in enumerate(costs[:distance + 2 - used]):
                    if cost + extra < options.get(used + more, (float("inf"),))[0]:
                        options[used + more] = (cost + extra,
                                                chosen + ([(mask, more - 1)] if more else []))
            cheapest = options
        best = min(best, cheapest.get(distance + 1, best), key=lambda x: x[0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(mask: int, radius: int) -> list[int]:
    """Every way to flip at most ``radius`` bits of ``mask``."""
    places = [1 << i for i in range(BITS) if mask >> i & 1]
    return [_signed(sum(c)) for r in range(radius + 1) for c in combinations(places, r)]


def near_pairs(distinct: DataFrame, distance: int = 4, crowd: int | None = None) -> DataFrame:
    """``(a, b)`` links that join all fingerprints of ``distinct`` within ``distance`` bits.

    ``distinct`` has one row per fingerprint ``fp``.  Pairs come from the
    parts' buckets.  Where more fingerprints share a bucket than there are
    ways to flip half the distance, comparing all of them would cost more
    than meeting halfway: each sends itself to every value within half the
    distance, and those that meet at a value are linked to the smallest of
    them.  Both ways are exact, so no bucket is cut short; ``crowd`` moves the
    size at which the second takes over.
    """
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fp")).limit(SAMPLED_FINGERPRINTS).toArrow()
    values = sample["fp"].to_numpy().astype(np.int64).view(np.uint64)
    parts = plan_parts(values, total, distance)
    key = [F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("key"))
           for k, (mask, _) in enumerate(parts)]
    held = distinct.select(F.explode(F.array(*key)).alias("k"), "fp").select("k.part", "k.key", "fp")
    flips = F.array(*[F.struct(F.lit(k).alias("part"), F.lit(_signed(mask)).alias("mask"),
                               F.lit(flip).alias("flip"))
                      for k, (mask, radius) in enumerate(parts) for flip in _flips(mask, radius)])
    probes = distinct.select(F.explode(flips).alias("k"), F.col("fp").alias("a")).select(
        "k.part", F.col("a").bitwiseAND(F.col("k.mask")).bitwiseXOR(F.col("k.flip")).alias("key"), "a")

    halves = _flips((1 << BITS) - 1, distance // 2)
    crowded = staged(held.groupBy("part", "key").count()
                     .where(F.col("count") > (crowd or len(halves))).select("part", "key"),
                     "crowded-buckets")
    links = None
    if not crowded.isEmpty():
        dense = staged(probes.join(crowded, ["part", "key"], "left_semi").select("a").distinct(),
                       "crowded-fingerprints")
        near, far = (dense.select("a", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
                     .select(F.col("a").bitwiseXOR(F.col("flip")).alias("at"), "a")
                     for flips in (halves, _flips((1 << BITS) - 1, distance - distance // 2)))
        least = near.groupBy("at").agg(F.min("a").alias("b"))
        links = far.join(least, "at").where("a != b").select("a", "b").distinct()
        held = held.join(crowded, ["part", "key"], "left_anti")
    pairs = (probes.join(held.withColumnRenamed("fp", "b"), ["part", "key"])
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    return pairs if links is None else pairs.unionByName(links)


def near_duplicate_groups(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``distance`` bits, the row's own
    included.  Null and empty texts have fingerprint 0 and link like any
    other.  Copies are merged before the search, so their number does not
    matter.  Rows that repeat a ``doc_id`` each keep their row; a null
    ``doc_id`` takes part in the search but names a component only where
    no other does.  Other columns are ignored; no rows give no rows.
    """
    prints = staged(fingerprints(docs, width), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = near_pairs(distinct.select("fp"), distance)
    groups = connected_components(links)
    reached = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    least = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    names = reached.join(least, "component").select("fp", "component_id")
    return prints.join(names, "fp").select("doc_id", "fp", "component_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
