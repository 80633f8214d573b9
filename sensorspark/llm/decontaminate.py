"""Benchmark questions in training text, also when their values were changed.

Both sides are read as templates: numbers, names and units become typed
placeholders.  Short template windows are hash-joined, and what they line up
is kept only if each value of the question stands for one value of the
document throughout.  The same windows are also joined word for word, which
finds questions that are mostly names and numbers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm.words import STEPS, HashFilter, mixed, text_bytes, window_hashes, window_sums
from sensorspark.session import ship_package, staged
from sensorspark.sources.tables import table_path

WINDOW = 5
#: Words of a window that must be ordinary words, not placeholders.
LEAST_PLAIN = 3
UNITS = frozenset(
    b"mm cm m km in ft yd mi mg g kg lb lbs oz ml l mph kmh ms s sec min h hr "
    b"meters metres kilometers kilometres feet inches miles grams kilograms pounds ounces liters litres "
    b"seconds minutes hours days weeks months years dollars cents euros percent degrees".split())
NUMBER = re.compile("(?:[$€£]|)[+-]?[0-9][0-9.,:/]*(?:%|°|[A-Za-z]{1,3})?$".encode())
EDGES, CLOSING = b"\"'`()[]{}<>.,;:!?*_|#&~-", b"\"'`)]*_"
#: Flags in the low bits of a word's code.
CAPITAL, ENDS, SLOT, FLAGS = 1, 2, 4, 7
NAME_CODE, NUMBER_CODE, UNIT_CODE = (xxhash.xxh64_intdigest(k) & ~FLAGS for k in (" name", " number", " unit"))
#: What each word of a window is multiplied by in its sum.
POWERS = np.array([pow(STEPS[0], WINDOW - 1 - j, 1 << 64) for j in range(WINDOW)], np.uint64)
WINDOWS = "key long, id long, at int, width int, level int, sizes array<int>, names int, slots array<string>"
TYPES = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.int32(),
         pa.list_(pa.string()))


def _plain(core: bytes) -> bytes:
    """A word in lower case."""
    return core.lower() if core.isascii() else core.decode("utf-8", "replace").lower().encode()


class _Codes(dict):
    """Code of each word: a hash of its plain form and flags; 0 for bare symbols."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        core = word.strip(EDGES)
        ends = 0 if core and word[-1] == core[-1] else ENDS * (word.rstrip(CLOSING)[-1:] in (b".", b"!", b"?", b":"))
        plain = _plain(core)
        if not core:
            code = 0
        elif not core[:1].isalpha() and NUMBER.match(core):
            code = NUMBER_CODE | SLOT | ends
        elif plain in UNITS:
            code = UNIT_CODE | SLOT | ends
        else:
            capital = core[:1].isupper() or (core[0] > 127 and core.decode("utf-8", "replace")[0].isupper())
            code = (xxhash.xxh64_intdigest(plain) & ~FLAGS) | ends | (CAPITAL * capital)
        self[word] = code
        return code


def _template(words: list[bytes], codes: _Codes) -> tuple[np.ndarray, ...]:
    """Places of the words that count, their own and template hashes, which are slots, and which may be names.

    A capitalised word that starts a sentence may be a name or an ordinary word.
    """
    coded = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    places = np.flatnonzero(coded)
    coded = coded[places]
    flags = (coded & np.uint64(FLAGS)).astype(np.int64)
    begins = np.concatenate([[True], flags[:-1] & ENDS > 0])[:len(flags)]
    own = coded & ~np.uint64(FLAGS)
    for i in np.flatnonzero(flags & SLOT).tolist():
        own[i] = xxhash.xxh64_intdigest(_plain(words[places[i]].strip(EDGES))) & ~FLAGS
    capital = flags & CAPITAL > 0
    name = capital & ~begins
    return (places, own, np.where(name, np.uint64(NAME_CODE), coded & ~np.uint64(FLAGS)), name | (flags & SLOT > 0),
            capital & begins)


def _readings(template: np.ndarray, slots: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, hash and names of each reading of the windows that have enough plain words.

    ``slots`` counts each window's placeholders.  Every word in ``opening`` is
    read both as it is and as a name; the bits of ``names`` tell which were.
    """
    sums = window_sums(template, WINDOW)
    at = np.flatnonzero(slots <= WINDOW - LEAST_PLAIN)
    sums, taken, names = sums[at], slots[at], np.zeros(len(at), np.int64)
    for j in range(WINDOW):
        more = np.flatnonzero(opening[at + j] & (taken < WINDOW - LEAST_PLAIN))
        if len(more):
            start = at[more]
            changed = sums[more] + (np.uint64(NAME_CODE) - template[start + j]) * POWERS[j]
            at, sums = np.concatenate([at, start]), np.concatenate([sums, changed])
            taken = np.concatenate([taken, taken[more] + 1])
            names = np.concatenate([names, names[more] | 1 << j])
    return at, mixed(sums), names


def _per_window(marked: np.ndarray) -> np.ndarray:
    """Number of marked words in each window."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return total[WINDOW:] - total[:-WINDOW]


def template_windows(texts: DataFrame, wanted: HashFilter | None = None, widths: Sequence[int] = ()) -> DataFrame:
    """Windows of ``(id, text)`` rows: each by its own words, and as a template with the values in its slots.

    Windows with too many placeholders have no template, as it would fit
    anywhere.  ``slots`` has a place for each word, null for plain ones; the
    bits of ``names`` mark the words at the start of a sentence that are read
    as names.  ``level`` is 0 for windows that keep enough plain words even if
    all such words are names, 1 for others with a template, else 2; ``sizes``
    counts the text's windows up to each level.  A text shorter than a window
    is one window of its own ``width``.

    With ``wanted``, only windows that may be in that set are returned, and
    the shorter ``widths`` are searched for in every text.
    """
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(wanted)
    most = WINDOW - LEAST_PLAIN

    def run(batches):
        codes, wanted = _Codes(), shared.value
        for batch in batches:
            rows = []
            for row_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                words = (text or b"").split()
                places, own, template, slot, opening = _template(words, codes)
                for width in ([len(own)] if 0 < len(own) < WINDOW else []) if wanted is None else widths:
                    hashes = window_hashes(own, width, STEPS[1])
                    hits = range(len(hashes)) if wanted is None else np.flatnonzero(wanted.may_hold(hashes)).tolist()
                    rows += [(int(hashes[i:i + 1].view(np.int64)[0]), row_id, i, width, 2, [0, 0, 1], 0,
                              [None] * WINDOW) for i in hits]
                if len(own) < WINDOW:
                    continue
                slots = _per_window(slot)
                level = np.where(slots > most, 2, np.where(slots + _per_window(opening) > most, 1, 0))
                sizes = np.cumsum(np.bincount(level, minlength=3)).tolist()
                at, hashes, names = _readings(template, slots, opening)
                at = np.concatenate([np.arange(len(level)), at])
                hashes = np.concatenate([window_hashes(own, WINDOW, STEPS[1]), hashes])
                names = np.concatenate([np.full(len(level), -1), names])
                hits = np.arange(len(at)) if wanted is None else np.flatnonzero(wanted.may_hold(hashes))
                for start, key, named in zip(at[hits].tolist(), hashes[hits].view(np.int64).tolist(),
                                             names[hits].tolist()):
                    values = [words[places[start + j]].strip(EDGES).decode("utf-8", "replace").lower()
                              if named >= 0 and (slot[start + j] or named >> j & 1) else None for j in range(WINDOW)]
                    rows.append((key, row_id, start, WINDOW, int(level[start]), sizes, max(named, 0), values))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(TYPES), TYPES)],
                [field.split()[0] for field in WINDOWS.split(", ")])

    return texts.mapInArrow(run, WINDOWS)


def _fitting(windows: list[dict]) -> tuple[list[dict], bool]:
    """The windows of one line whose values agree, and whether any value differs from the item's.

    A value of the item that stands for two values of the document breaks the
    line.  Words that start a sentence may be no names at all, so where they
    disagree only the windows that read them as such are left out.
    """
    sure: dict[str, set[str]] = {}
    maybe: dict[str, dict[int, str]] = {}
    pairs = [[(w["names"] >> j & 1, w["item_at"] + j, a, b)
              for j, (a, b) in enumerate(zip(w["item_slots"], w["slots"])) if a is not None] for w in windows]
    for named, at, a, b in chain.from_iterable(pairs):
        if named:
            maybe.setdefault(a, {})[at] = b
        else:
            sure.setdefault(a, set()).add(b)
    if any(len(values) > 1 for values in sure.values()):
        return [], False
    chosen = {}
    for value, found in maybe.items():
        held = [found[at] for at in sorted(found)]
        chosen[value] = min(sure[value]) if value in sure else value if value in held else max(held, key=held.count)
    fit = [i for i, own in enumerate(pairs) if all(not named or chosen[a] == b for named, _, a, b in own)]
    return [windows[i] for i in fit], any(a != b for i in fit for _, _, a, b in pairs[i])


def _judge_lines(batches):
    """Reduce each line to the places of the item that it holds."""
    for batch in batches:
        places, changed = [], []
        for windows in batch.column("windows").to_pylist():
            fit, differs = _fitting(windows)
            places.append(sorted({(w["item_at"], w["level"]) for w in fit}))
            changed.append(differs)
        place = pa.struct([("at", pa.int32()), ("level", pa.int32())])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([[{"at": a, "level": v} for a, v in p] for p in places], pa.list_(place)),
             pa.array(changed, pa.bool_())], ["doc_id", "item_id", "sizes", "places", "changed"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, passage: int = 20) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other values.

    Returns one row for each ``doc_id`` and ``item_id``: ``share`` of the item's
    windows found in line and with consistent slots, ``n_windows``,
    and ``changed``, true when a value differs from the item's.  A pair counts
    when it reaches ``share``, or when ``passage`` words of the item are found.
    Windows of mostly names and numbers are only found word for word, so they
    are left out of the share where that makes it larger.  So are those that
    hold too few plain words once the words at the start of a sentence are
    names, as long as they are at most half of the rest.

    An item under five words is found wherever these words stand in a row, so
    an item of one word is in every document with that word.  Null texts and
    texts without words match nothing on either side.  Repeated benchmark rows count once; repeated documents give
    one row.  Other columns are ignored; an empty table gives no rows.
    """
    items = staged(template_windows(
        benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string"))
        .distinct()), "benchmark-windows")
    widths = [r["width"] for r in items.where(F.col("width") < WINDOW).select("width").distinct().collect()]
    found = template_windows(docs.select(F.col("doc_id").cast("long").alias("id"),
                                         F.col("text").cast("string")), HashFilter.of(items, "key"), widths)
    # Spark sees the size of the written item table and broadcasts it if it is small.
    lined = found.select("key", F.col("id").alias("doc_id"), "at", "slots", F.col("names").alias("doc_names")).join(
        items.select("key", F.col("id").alias("item_id"), F.col("at").alias("item_at"), "level", "sizes", "names",
                     F.col("slots").alias("item_slots")), "key").select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("line"), "sizes",
        F.struct("item_at", "level", F.col("names").bitwiseOR(F.col("doc_names")).alias("names"),
                 "item_slots", "slots").alias("window"))
    lines = lined.groupBy("doc_id", "item_id", "line").agg(
        F.max("sizes").alias("sizes"), F.collect_set("window").alias("windows")).drop("line").mapInArrow(
        _judge_lines, "doc_id long, item_id long, sizes array<int>, "
                      "places array<struct<at: int, level: int>>, changed boolean")
    pairs = lines.where(F.size("places") > 0).groupBy("doc_id", "item_id").agg(
        F.max("sizes").alias("sizes"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        F.max("changed").alias("changed"))
    firm, usable, whole = (F.col("sizes")[level] for level in range(3))
    in_firm, in_usable = (F.size(F.filter("places", lambda p: p["level"] <= most)) for most in range(2))
    return (pairs.select("doc_id", "item_id", F.greatest(
        F.size("places") / whole, F.when(usable > 0, in_usable / usable),
        F.when((firm > 0) & (2 * firm >= usable), in_firm / firm)).alias("share"),
        F.size("places").alias("n_windows"), "changed")
        .where((F.col("share") >= share) | (F.col("n_windows") > passage - WINDOW)))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds an item of the benchmark table."""
    return find_leaks(spark.read.parquet(table_path(root, "documents")),
                      spark.read.parquet(table_path(root, "benchmark")))
