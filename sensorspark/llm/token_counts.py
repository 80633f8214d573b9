"""Token counts of texts by byte-pair merging, without making any token ids.

A word starts as one symbol for each of its bytes, and every merge takes one
away: the count is the number of bytes less the merges.  The tokenizer file
gives the merge ranks and cuts texts into words; nothing is looked up beyond
that.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm.words import Remembered, text_slices
from sensorspark.session import ship_package
from sensorspark.sources.tables import table_path


class MergeCounter:
    """Counts the tokens of a text under one tokenizer file.

    The file must hold a byte-level vocabulary, so that every byte is a symbol,
    with words that end at white space.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalise = tokenizer.normalizer.normalize_str
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        symbols, word_end = model["vocab"], model["end_of_word_suffix"] or ""
        #: Rank of the merge of two adjacent symbols, and the merged symbol by rank.
        self.ranks = {(symbols[a] << 32) + symbols[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [symbols[a + b] for a, b in model["merges"]]
        self.inner = {c: symbol for c, symbol in symbols.items() if len(c) == 1}
        self.last = {c: symbols[c + word_end] for c in self.inner}

    def word_tokens(self, word: str) -> int:
        """Tokens of one word, given as a character for each byte.

        The adjacent pairs wait in a heap by rank, then place.  A merge unlinks
        the right symbol and puts the two pairs that it changes into the heap.
        """
        symbols = [self.inner[c] for c in word[:-1]] + [self.last[word[-1]]]
        count = len(symbols)
        places, rank_of = count.bit_length(), self.ranks.get
        heap = []
        for i, (a, b) in enumerate(zip(symbols, symbols[1:])):
            rank = rank_of((a << 32) + b)
            if rank is not None:
                heap.append((rank << places) + i)
        heapify(heap)
        before, after = list(range(-1, count)), list(range(1, count + 1))
        symbols.append(-1)  # no merge holds this one
        while heap:
            rank, left = heap[0] >> places, heappop(heap) & ((1 << places) - 1)
            right = after[left]
            if rank_of((symbols[left] << 32) + symbols[right]) != rank:
                continue  # one of the two has merged since
            count -= 1
            symbol = symbols[left] = self.merged[rank]
            symbols[right] = -1
            right = after[left] = after[right]
            before[right] = left
            rank = rank_of((symbol << 32) + symbols[right])
            if rank is not None:
                heappush(heap, (rank << places) + left)
            left = before[left]
            rank = rank_of((symbols[left] << 32) + symbol) if left >= 0 else None
            if rank is not None:
                heappush(heap, (rank << places) + left)
        return count

    def text_tokens(self, text: str, word_tokens: Callable[[str], int] | None = None) -> int:
        """Tokens of a text; a special token's own string counts as one.

        ``word_tokens`` may answer for words that it has seen.
        """
        word_tokens = word_tokens or self.word_tokens
        for special in self.special:
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + sum([self.text_tokens(part, word_tokens) for part in parts])
        return sum([word_tokens(word) for word, _ in self.cut(self.normalise(text))])


@cache
def merge_counter(tokenizer_file: str) -> MergeCounter:
    """One counter for all tasks of a Python worker; its size is that of the vocabulary."""
    return MergeCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts hold no token.  Repeated rows each get their row, an
    empty table gives none, and other columns are ignored.  Long texts cost time
    in proportion to their length.  The tokenizer file must be readable on the
    executors.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        counter = merge_counter(tokenizer_file)
        words = Remembered(counter.word_tokens)
        spaced = Remembered(lambda text: counter.text_tokens(text, words.__getitem__))
        for batch in batches:
            for part in text_slices(batch, 1):
                texts = pc.fill_null(part.column(1), "")
                split = pc.ascii_split_whitespace(texts)
                coded = split.flatten().dictionary_encode()
                counts = np.array(list(map(spaced.__getitem__, coded.dictionary.to_pylist())), np.int64)
                total = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy()])])
                total = total[split.offsets.to_numpy() - split.offsets[0].as_py()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(np.diff(total), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_file: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(spark.read.parquet(table_path(root, "documents")), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
