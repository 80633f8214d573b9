"""Phrases whose words stand together far more often than apart.

Every phrase is the start of a suffix of some piece of text, so counting
phrases means counting how suffixes begin.  Suffixes are cut after the longest
phrase, dealt to groups by their first words, and each group builds its own
part of the suffix tree: the count of a phrase is the total of the leaves below
it.  First words that would overfill a group are told apart by the next word.

Texts are turned into word numbers once and kept as a table, which later
steps read instead of the texts.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorspark.llm.words import HashFilter, mixed, text_slices
from sensorspark.session import ship_package, staged
from sensorspark.sources.tables import table_path

#: Words of the longest phrase.
DEPTH = 4
#: Suffixes that a group should hold; a first word keeps to an eighth of them.
GROUP_SUFFIXES = 1 << 21
#: The bins that beginnings of suffixes are tallied in, as a power of two.
START_BITS = 14
#: Marks that end a piece of text.
BREAKS = r"[.,;:!?\n\x0b\f\r]+"
BLOCK = "lang string, words array<string>, counts array<long>, numbers binary"
KEYS = [f"w{i + 1}" for i in range(DEPTH)]
NODE = ", ".join(f"{key} long" for key in KEYS) + ", n long"
STEP = np.uint64(0x9E3779B97F4A7C15)


def _word_blocks(docs: DataFrame) -> DataFrame:
    """Texts as places in lists of their distinct words, by language; -1 ends a piece."""

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, 1):
                texts = pc.replace_substring_regex(pc.ascii_lower(part.column(1)), BREAKS, " . ")
                texts = pc.binary_join_element_wise(texts, ".", " ")  # no phrase goes on in the next text
                langs = part.column(0).dictionary_encode()
                for at, lang in enumerate(langs.dictionary.to_pylist()):
                    of = texts.filter(pc.equal(langs.indices, at))
                    coded = pc.ascii_split_whitespace(of).flatten().dictionary_encode()
                    words, numbers = coded.dictionary, coded.indices.to_numpy()
                    # A full stop cannot be a word, so it marks the breaks.
                    number = np.arange(len(words), dtype=np.int32)
                    stop = pc.index(words, ".").as_py()
                    number[stop:] -= 1
                    number[stop] = -1
                    blank = pc.index(words, "").as_py()
                    if blank >= 0:  # before leading white space
                        numbers = numbers[numbers != blank]
                    numbers = number[numbers]
                    words = pc.filter(words, pc.not_equal(words, "."))
                    counts = np.bincount(numbers[numbers >= 0], minlength=len(words))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]), pa.array([words.to_pylist()], pa.list_(pa.string())),
                         pa.array([counts], pa.list_(pa.int64())), pa.array([numbers.tobytes()], pa.binary())],
                        ["lang", "words", "counts", "numbers"])

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, BLOCK)


def _word_key(salt: int) -> Column:
    return F.xxhash64(F.lit(str(salt)), "lang", "word")


def _unique_salt(counts: DataFrame, least: int) -> int:
    """A salt under which no frequent word shares its key with any other word."""
    for salt in count():
        shared = (counts.groupBy(_word_key(salt).alias("key")).agg(F.count("*").alias("words"), F.max("n").alias("n"))
                  .where((F.col("n") >= least) & ((F.col("words") > 1) | (F.col("key") == 0))))
        if shared.isEmpty():
            return salt


class _Suffixes:
    """Reads suffixes from word blocks: a key for each of their words, 0 where they end.

    Words that are rare everywhere end a suffix, as no frequent phrase holds them.
    """

    def __init__(self, salt: int, frequent: HashFilter):
        self.salt, self.frequent = salt, frequent

    def keys(self, lang: str, words: list[str], numbers: bytes) -> np.ndarray:
        """Key of each word of a block in turn, 0 for breaks and rare words."""
        seed = 42  # where Spark's own hash of several columns starts
        for part in (str(self.salt), lang):
            seed = xxhash.xxh64_intdigest(part, seed)
        keys = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))
        keys[~self.frequent.may_hold(keys)] = 0
        return np.append(keys, np.uint64(0))[np.frombuffer(numbers, np.int32)]

    def read(self, lang: str, words: list[str], numbers: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Distinct suffixes of two words or more, a column each, and how often they occur."""
        keys = np.concatenate([self.keys(lang, words, numbers), np.zeros(DEPTH - 1, np.uint64)])
        start = np.flatnonzero((keys[:-1] != 0) & (keys[1:] != 0))
        columns = np.stack([keys[start + i] if i < 2 else keys[np.minimum(start + i, len(keys) - 1)]
                            for i in range(DEPTH)])
        for i in range(2, DEPTH):
            columns[i][columns[i - 1] == 0] = 0
        return _merged(columns, np.ones(len(start), np.int64))


def _merged(columns: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, each once, with their summed counts."""
    if not len(n):
        return columns, n
    order = np.lexsort(columns[::-1])
    columns = columns[:, order]
    starts = np.flatnonzero(np.append(True, (columns[:, 1:] != columns[:, :-1]).any(0)))
    return columns[:, starts], np.add.reduceat(n[order], starts)


def _start_hashes(columns: np.ndarray) -> list[np.ndarray]:
    """Hash of the first word, of the first two, and so on; that of one word is its key."""
    sums = [columns[0]]
    for column in columns[1:]:
        sums.append(sums[-1] * STEP + column)
    return [sums[0], *map(mixed, sums[1:])]


def _crowded_starts(blocks: DataFrame, suffixes: _Suffixes, counts: DataFrame, most: int) -> list[HashFilter]:
    """For one word, two and so on: the beginnings that more than ``most`` suffixes share.

    Beginnings are tallied in a fixed number of bins, so a task sends no more
    than those.  What shares a bin with a crowded one is only split further than
    needed.
    """
    found = counts.where(F.col("n") > most).select(_word_key(suffixes.salt).alias("hash"))
    if found.isEmpty():
        return []
    crowded = [HashFilter.of(found, "hash")]
    while len(crowded) < DEPTH - 1:

        def tally(batches, known=tuple(crowded)):
            bins = np.zeros(1 << START_BITS)
            for batch in batches:
                for row in batch.to_pylist():
                    columns, n = suffixes.read(row["lang"], row["words"], row["numbers"])
                    starts = _start_hashes(columns)
                    for depth, of in enumerate(known):
                        inside = of.may_hold(starts[depth])
                        starts, n = [s[inside] for s in starts], n[inside]
                    at = starts[len(known)] & np.uint64(len(bins) - 1)
                    bins += np.bincount(at.astype(np.int64), n, len(bins))
            full = np.flatnonzero(bins)
            yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(bins[full].astype(np.int64))], ["hash", "n"])

        found = staged(blocks.select("lang", "words", "numbers").mapInArrow(tally, "hash long, n long")
                       .groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") > most), "crowded-starts")
        if found.isEmpty():
            break
        crowded.append(HashFilter.of(found, "hash", START_BITS))
    return crowded


def _phrase_counts(blocks: DataFrame, suffixes: _Suffixes, crowded: list[HashFilter], groups: int,
                   least: int) -> DataFrame:
    """Phrases of two words or more that occur ``least`` times, as the keys of their words, with counts."""

    def deal(batches):
        """Suffixes of a block by group; ``told`` is how many of their words chose the group."""
        for batch in batches:
            for row in batch.to_pylist():
                columns, n = suffixes.read(row["lang"], row["words"], row["numbers"])
                starts = _start_hashes(columns)
                group, told, inside = starts[0].copy(), np.ones(len(n), np.int64), np.ones(len(n), bool)
                for depth, of in enumerate(crowded):
                    inside &= of.may_hold(starts[depth])
                    group[inside] = starts[depth + 1][inside]
                    told[inside] += 1
                place = (group % np.uint64(groups)).astype(np.int64) * (DEPTH + 1) + told
                order = np.argsort(place, kind="stable")
                place, rows = place[order], np.vstack([columns, n.view(np.uint64)])[:, order]
                edges = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else []
                parts = [rows[:, i:j].tobytes() for i, j in zip(edges, [*edges[1:], len(place)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place[edges] // (DEPTH + 1), pa.int64()), pa.array(place[edges] % (DEPTH + 1), pa.int64()),
                     pa.array(parts, pa.binary())], ["group", "told", "suffixes"])

    def subtree(table: pa.Table) -> pa.Table:
        """Totals of all nodes below the words that chose the group, and partial ones of those above."""
        found = []
        for told in pc.unique(table["told"]).to_pylist():
            parts = table.filter(pc.equal(table["told"], told))["suffixes"].to_pylist()
            rows = np.concatenate([np.frombuffer(p, np.uint64).reshape(DEPTH + 1, -1) for p in parts], 1)
            columns, n = _merged(rows[:-1], rows[-1].view(np.int64))
            for depth in range(2, DEPTH + 1):
                changes = (columns[:depth, 1:] != columns[:depth, :-1]).any(0)
                starts = np.flatnonzero(np.append(True, changes))
                totals = np.add.reduceat(n, starts)
                kept = (columns[depth - 1, starts] != 0) & ((totals >= least) | (depth < told))
                nodes = columns[:, starts[kept]].view(np.int64)
                nodes[depth:] = 0
                found.append(np.vstack([nodes, totals[kept]]))
        return pa.table(list(np.concatenate(found, 1)), [*KEYS, "n"])

    nodes = (blocks.select("lang", "words", "numbers").mapInArrow(deal, "group long, told long, suffixes binary")
             .groupBy("group").applyInArrow(subtree, NODE))
    words = F.filter(F.array(*KEYS), lambda key: key != 0)
    return (nodes.groupBy(*KEYS).agg(F.sum("n").alias("a")).where(F.col("a") >= least)
            .select(words.alias("words"), "a"))


def _scored(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """``(words, a, l, r, score)`` by the cut that scores lowest, the earliest of equal ones."""
    size = F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("first"),
        F.slice("words", F.col("k") + 1, size - F.col("k")).alias("rest"))
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0)) div "
                   "(cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    return (cuts.join(frequencies.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
            .join(frequencies.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
            .withColumn("score", score).groupBy("words")
            .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
            .select("words", "cut.a", "cut.l", "cut.r", "cut.score"))


def _on_their_own(phrases: DataFrame, share: int) -> DataFrame:
    """Phrases of which less than ``share`` percent stand inside one longer phrase."""
    shorter = F.expr("""flatten(transform(sequence(2, size(words) - 1), n ->
        transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))""")
    holders = (phrases.where(F.size("words") > 2).select(F.explode(shorter).alias("words"), "a")
               .groupBy("words").agg(F.max("a").alias("longer")))
    held = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * share
    return phrases.join(holders, "words", "left").where(F.col("longer").isNull() | ~held).select("words")


def mine_collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000,
                      group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of each language by how much their words belong together.

    ``docs`` holds ``lang`` and ``text``.  Letters A to Z count as small ones.
    Words end at spaces and tabs; phrases have two to four words and do not cross
    line ends or the marks ``. , ; : ! ?``.  A phrase of ``a >= least`` occurrences is cut
    where twice ``a`` over the occurrences ``l`` and ``r`` of both parts is lowest; that
    share, in millionths, is its score.  Phrases are left out if a longer one holds
    ``share`` percent of them.  ``n`` counts the words of the language.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to
    the more frequent phrase, then to the one that sorts first.  A null ``lang`` is
    ``und``, null and empty texts hold no words, repeated rows count each time, and
    an empty table gives no rows.  Memory follows ``group_suffixes``, save that one
    text is read at once.
    """
    ship_package(docs.sparkSession)
    blocks = staged(_word_blocks(docs), "word-blocks")
    each = F.explode(F.arrays_zip("words", "counts")).alias("of")
    counts = staged(blocks.select("lang", each).groupBy("lang", F.col("of.words").alias("word"))
                    .agg(F.sum("of.counts").alias("n")), "word-counts")
    salt = _unique_salt(counts, least)
    frequent = staged(counts.where(F.col("n") >= least).withColumn("key", _word_key(salt)), "frequent-words")
    total = frequent.agg(F.sum("n")).first()[0] or 0
    suffixes = _Suffixes(salt, HashFilter.of(frequent, "key"))
    crowded = _crowded_starts(blocks, suffixes, counts, group_suffixes // 8)
    groups = 2 * total // group_suffixes + 1
    phrases = staged(_phrase_counts(blocks, suffixes, crowded, groups, least), "phrases")

    frequencies = frequent.select(F.array("key").alias("words"), "n").unionByName(
        phrases.select("words", F.col("a").alias("n")))
    kept = staged(_scored(phrases, frequencies).join(_on_their_own(phrases, share), "words", "left_semi"), "scored")
    spelled = (kept.select("words", F.posexplode("words").alias("at", "key"))
               .join(frequent.select("key", "lang", "word"), "key").groupBy("words")
               .agg(F.first("lang").alias("lang"), F.array_join(F.transform(
                   F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.join(spelled, "words").withColumn("rank", F.row_number().over(best).cast("long"))
            .where(F.col("rank") <= top)
            .join(counts.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of all documents, by language."""
    return mine_collocations(spark.read.parquet(table_path(root, "documents")))
