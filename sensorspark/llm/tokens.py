"""Token ids in packed binary blocks, for training jobs to read at random.

Every id takes as many bits as the largest id of the vocabulary needs.  A
file of the written table holds consecutive blocks in ``doc_id`` order, each
with whole documents, the offset of its first id and the ends of its
documents, so one id or one document is found without unpacking the rest.
Spark commits the files, which makes them safe against lost tasks on any
storage that it can write.
"""

from __future__ import annotations

import os
import re
import threading
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorspark.session import scratch_path, ship_package
from sensorspark.sources.tables import table_path

#: Ids after which a block is closed; a longer document has its own block.
BLOCK_IDS = 1 << 20
#: Texts that are encoded together.
BATCH_TEXTS = 1024
#: Bytes of the pieces of text whose ids a worker remembers before it starts anew.
REMEMBERED_BYTES = 200 << 20
#: A worker that stands idle for so many seconds gives that memory back.
IDLE_SECONDS = 3.0
BLOCK = ("shard int, block int, first long, bits int, doc_ids array<long>, ends array<long>, "
         "packed binary")
#: Texts are cut into words at single spaces, which byte-level vocabularies
#: never merge across.  White space next to a space, or outside ASCII, could
#: join it; texts with those are cut only where no white space comes before.
UNUSUAL = "\\s |  | \\s|^ | $|[\x00\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
WORD = re.compile(r" ?\S+")
PIECE = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Fixed-width little-endian packing of ids below ``2 ** bits``."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    out = []
    for i in range(0, len(ids), 1 << 16):  # a multiple of eight ids ends on a whole byte
        octets = ids[i:i + (1 << 16)].astype("<u4").view(np.uint8).reshape(-1, 4)
        out.append(np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits],
                               bitorder="little").tobytes())
    return b"".join(out)


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block; reads only their bytes."""
    if stop <= start:
        return np.empty(0, np.uint32)
    low, high = start * bits // 8, -(-stop * bits // 8)
    octets = np.frombuffer(packed, np.uint8, high - low, low)
    if bits in (8, 16, 32):
        return octets.view(f"<u{bits // 8}").astype(np.uint32)
    flat = np.unpackbits(octets, bitorder="little")[start * bits - 8 * low:]
    flat = flat[:(stop - start) * bits].reshape(-1, bits)
    wide = np.zeros((stop - start, 32), np.uint8)
    wide[:, :bits] = flat
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class Encoder:
    """Token ids of whole texts; frequent pieces are encoded once."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.model._resize_cache(0)  # `known` serves repeats; a second memory only costs
        self.forget()
        #: Held while a task encodes.
        self.in_use = threading.Lock()
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def forget(self) -> None:
        """Give back the memory of pieces."""
        self.known: dict[str, bytes] = {}
        self.room = REMEMBERED_BYTES

    def rest(self) -> None:
        """Let the next task use what is known, unless none comes soon."""
        def forget_if_idle():
            if self.in_use.acquire(blocking=False):
                self.forget()
                self.in_use.release()

        timer = threading.Timer(IDLE_SECONDS, forget_if_idle)
        timer.daemon = True
        timer.start()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece.  Single words share one call, a line each."""
        words = [piece for piece in pieces if WORD.fullmatch(piece)]
        ids = np.array(self.tokenizer.encode_batch_fast(
            ["\n".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(4 * np.flatnonzero(ids == self.line_end[0]), 4 * len(ids)).tolist()
        if len(self.line_end) != 1 or len(ends) != max(1, len(words)):
            raise ValueError("the vocabulary has no id for the end of a line")
        packed = ids.tobytes()
        found = dict(zip(words, [packed[i:j] for i, j in zip([0] + [e + 4 for e in ends], ends)]))
        others = [piece for piece in pieces if piece not in found]
        found.update(zip(others, [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(
            others, add_special_tokens=False)]))
        return [found[piece] for piece in pieces]

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Ids of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        plain = pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")
        odd = np.flatnonzero(pc.match_substring_regex(texts, UNUSUAL))
        if len(odd):
            cut = {}
            for i in odd.tolist():
                text = texts[i].as_py()
                cut[i] = [text] if OTHER_SPACE.search(text) else PIECE.findall(text)
            spans = np.split(np.arange(len(texts)), np.union1d(odd, odd + 1))
            plain = pa.concat_arrays([
                pa.array([cut[span[0]]], plain.type) if span[0] in cut else plain.slice(span[0], len(span))
                for span in spans if len(span)])
        coded = plain.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [piece for piece in distinct if piece not in self.known]
        if new and self.room < 0:
            self.forget()
            new = distinct
        if new:
            ids = self._encode_pieces(new)
            self.known.update(zip(new, ids))
            self.room -= sum(map(len, new)) + sum(map(len, ids)) + 180 * len(new)  # with their entries
        found = list(map(self.known.__getitem__, distinct))
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, begin = np.frombuffer(b"".join(found), "<u4"), np.cumsum(size) - size
        codes = coded.indices.to_numpy()
        sizes = size[codes]
        ends = np.cumsum(sizes)
        out = ids[np.repeat(begin[codes] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        edges = np.concatenate([[0], ends])[plain.offsets.to_numpy() - plain.offsets[0].as_py()]
        return [out[i:j] for i, j in zip(edges[:-1].tolist(), edges[1:].tolist())]


@cache
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(tokenizer_file)


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                       vocabulary: int) -> DataFrame:
    """Encode ``docs`` into packed blocks below ``path``; returns the table.

    ``end_id`` follows each document.  Null and empty texts hold that id
    alone.  Rows that repeat a ``doc_id`` stand next to each other; null ids
    come first.  Other columns are ignored.  The tokenizer file must be
    readable on the executors.
    """
    bits = max(1, (max(vocabulary - 1, end_id)).bit_length())
    end = np.array([end_id], "<u4")

    def run(batches):
        codec = encoder(tokenizer_file)
        with codec.in_use:
            yield from blocks(codec, batches)
        codec.rest()

    def blocks(codec, batches):
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        ids, ends, held, size = [], [], [], 0

        def close():
            packed = pack_ids(np.concatenate(held), bits)
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([first]),
                 pa.array([bits], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int64())), pa.array([packed], pa.binary())],
                ["shard", "block", "first", "bits", "doc_ids", "ends", "packed"])

        for batch in batches:
            for i in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(i, BATCH_TEXTS)
                for doc_id, encoded in zip(part.column(0).to_pylist(), codec.encode(part.column(1))):
                    held += (encoded, end)
                    size += len(encoded) + 1
                    ids.append(doc_id)
                    ends.append(size)
                    if size >= BLOCK_IDS:
                        yield close()
                        block, first = block + 1, first + size
                        ids, ends, held, size = [], [], [], 0
        if ids:
            yield close()

    spark = docs.sparkSession
    ship_package(spark)
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(run, BLOCK).write.option("compression", "none").parquet(path)
    return spark.read.schema(BLOCK).parquet(path)


def read_token_documents(blocks: DataFrame) -> DataFrame:
    """Documents of a block table: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it.  The checksum is
    taken over the ids as little-endian unsigned 32-bit integers.
    """
    shards = blocks.groupBy("shard").agg(
        F.min(F.element_at("doc_ids", 1)).alias("least"),
        F.sum(F.element_at("ends", -1)).alias("ids"))  # one row for each task that wrote
    before = Window.orderBy(F.asc_nulls_first("least")).rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                at, starts, sums = 0, [], []
                for stop in row["ends"]:
                    ids = unpack_ids(row["packed"], row["bits"], at, stop)
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                    starts.append(at)
                    at = stop
                starts, ends = np.array(starts, np.int64), np.array(row["ends"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ends), pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]),
                     pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    read = blocks.mapInArrow(run, "shard int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("place") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def tokenise(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2,
             vocabulary: int = 50_257, path: str | None = None) -> DataFrame:
    """Write ``docs`` as packed blocks and return what the files hold per document."""
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = path or scratch_path(spark, "token-blocks")
    return read_token_documents(write_token_blocks(docs, path, tokenizer_file, end_id, vocabulary))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token blocks of all documents, read back as one row per document."""
    return tokenise(spark.read.parquet(table_path(root, "documents")))
