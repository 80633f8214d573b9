"""Removal of passages that also stand earlier in the corpus.

Seeds are winnowed anchors: of every 13 consecutive 8-word hashes the
smallest is an anchor, so each run of 20 words holds one, and equal runs hold
the same one.  Only anchors that occur twice can seed a repeat.  Around these
the match is extended both ways to whole 20-word windows, which are compared
by their content; runs of matched windows make up the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorspark.llm.words import STEPS, HashFilter, WordHashes, text_bytes, window_hashes
from sensorspark.session import ship_package, staged
from sensorspark.sources.tables import table_path

ANCHOR_WORDS = 8


def _version() -> Column:
    """Tells apart different texts under one ``doc_id``."""
    return F.hash("text").alias("version")


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    span, out = 1, values
    while 2 * span <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return pick(out[:-rest], out[rest:]) if rest else out


def _anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor hashes of a text, one per place, and the anchor of each window."""
    values = window_hashes(hashes, ANCHOR_WORDS)
    reach = width - ANCHOR_WORDS + 1
    least = _sliding(values, reach, np.minimum)
    edge = np.zeros(reach - 1, np.uint64)
    return values[_sliding(np.concatenate([edge, least, edge]), reach, np.maximum) == values], least


def _anchor_counts(docs: DataFrame, width: int) -> DataFrame:
    def run(batches):
        seen = WordHashes()
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in text_bytes(batch.column(0)):
                words = (text or b"").split()
                if len(words) >= width:
                    found.append(_anchors(seen.of(words), width)[0])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)],
                                             ["anchor", "n"])

    return docs.select("text").mapInArrow(run, "anchor long, n long")


def _windows(docs: DataFrame, width: int, seeds: HashFilter) -> DataFrame:
    """Windows around seeds, each kept once per batch, at its first place.

    The other places in the batch are repeats for certain.  They come as
    runs of starts (``at`` to ``until``) with no need to meet other rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def run(batches):
        seen = WordHashes()
        for batch in batches:
            ids = batch.column(0).fill_null(-2 ** 63).to_numpy(zero_copy_only=False)
            parts = []
            versions = batch.column(2).to_numpy()
            for doc_id, version, text in zip(ids, versions, text_bytes(batch.column(1))):
                words = (text or b"").split()
                if len(words) < width:
                    continue
                hashes = seen.of(words)
                at = np.flatnonzero(shared.value.may_hold(_anchors(hashes, width)[1]))
                if len(at):
                    parts.append((window_hashes(hashes, width)[at], window_hashes(
                        hashes, width, STEPS[1])[at].astype(np.uint32),
                        np.full(len(at), doc_id), np.full(len(at), version), at.astype(np.int32)))
            if not parts:
                continue
            key, tag, doc, version, at = map(np.concatenate, zip(*parts))
            order = np.lexsort((at, version, doc, tag, key))
            key, tag, doc, version, at = key[order], tag[order], doc[order], version[order], at[order]
            again = np.concatenate([[False], (key[1:] == key[:-1]) & (tag[1:] == tag[:-1])
                                    & (_changes(doc, version) | (at[1:] != at[:-1]))])
            first = ~again
            yield _window_rows(key[first], tag[first], doc[first], version[first], at[first], at[first] * 0)
            order = np.lexsort((at[again], version[again], doc[again]))
            doc, version, at = doc[again][order], version[again][order], at[again][order]
            begins = np.flatnonzero(np.concatenate(
                [[True], _changes(doc, version) | (at[1:] > at[:-1] + 1)])[:len(at)])
            ends = np.concatenate([begins[1:], [len(at)]])[:len(begins)] - 1
            runs = doc[begins]
            yield _window_rows(runs.view(np.uint64), at[begins], runs, version[begins], at[begins], at[ends] + 1)

    return docs.select("doc_id", "text", _version()).mapInArrow(
        run, "key long, tag int, doc_id long, version int, at int, until int")


def _changes(doc: np.ndarray, version: np.ndarray) -> np.ndarray:
    return (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])


def _window_rows(key, tag, doc, version, at, until) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(tag.view(np.int32)), pa.array(doc), pa.array(version),
         pa.array(at.astype(np.int32)), pa.array(until.astype(np.int32))],
        ["key", "tag", "doc_id", "version", "at", "until"])


def repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """``(doc_id, version, runs)``: window starts whose words also start earlier.

    ``runs`` is an array of ``(at, until)``, ``until`` exclusive.  A window is
    ``width`` consecutive words; earlier means a smaller ``doc_id``, or an
    earlier start in the same document.  ``version`` is a hash of the text, which
    also orders different texts of one ``doc_id``.
    """
    if width < ANCHOR_WORDS:
        raise ValueError(f"windows need at least {ANCHOR_WORDS} words")
    ship_package(docs.sparkSession)
    seeds = staged(_anchor_counts(docs, width).groupBy("anchor").agg(F.sum("n").alias("n"))
                   .where("n > 1").select("anchor"), "repeated-anchors")
    windows = _windows(docs, width, HashFilter.of(seeds, "anchor", 26))
    # A key has at most one row for each batch of documents, whatever repeats.
    same = Window.partitionBy("key", "tag")
    place = F.struct("doc_id", "version", "at")
    first = F.min(F.when(F.col("until") == 0, place)).over(same)
    late = windows.withColumn("first", first).where((F.col("until") > 0) | (place != F.col("first")))
    return late.groupBy("doc_id", "version").agg(F.collect_list(F.struct(
        "at", F.greatest("until", F.col("at") + 1).alias("until"))).alias("runs"))


def drop_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove every word of ``docs`` that lies in a repeated window.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words
    left, joined by one space.  Windows are judged on the input, not on what
    is left.  Words are separated by ASCII white space.  Null and empty texts
    have no words.  Rows equal in ``doc_id`` and text are copies of one
    document: they do not remove each other, and what is removed from one is
    removed from all.  Different texts under one ``doc_id`` are documents of
    their own.  Texts of any length are read whole.  Other columns are ignored;
    no rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    late = repeated_passages(docs, width).withColumnsRenamed({"doc_id": "late_id", "version": "late_version"})
    joined = docs.select("*", _version()).join(
        late.hint("shuffle_hash"), (F.coalesce("doc_id", F.lit(-2 ** 63)) == F.col("late_id"))
        & (F.col("version") == F.col("late_version")), "left").select("doc_id", "text", "runs.at", "runs.until")

    def run(batches):
        for batch in batches:
            rows = []
            for text, at, until in zip(text_bytes(batch.column(1)), batch.column(2), batch.column(3)):
                words = (text or b"").split()
                gone = 0
                if at.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, at.values.to_numpy(), 1)
                    ends = np.minimum(until.values.to_numpy() + width - 1, len(words))
                    np.add.at(edges, ends, -1)
                    left = np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()
                    gone = len(words) - len(left)
                    rows.append((len(words), gone, b" ".join([words[i] for i in left])))
                else:
                    rows.append((len(words), gone, b" ".join(words)))
            n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated passages, as a digest."""
    kept = drop_repeats(spark.read.parquet(table_path(root, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
