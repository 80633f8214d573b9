"""Language of a text from word frequencies, backing off to character n-grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorspark.llm.words import text_slices
from sensorspark.session import ship_package
from sensorspark.sources.tables import table_path

UNKNOWN = "und"
LONGEST_GRAM = 4
REMEMBERED_WORDS = 200_000


def _grams(word: str, size: int) -> list[str]:
    marked = f" {word} "
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


def _letters(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    text = text.lower()
    if text.isalpha():
        return [text]
    if text[:-1].isalpha():
        return [text[:-1]]
    return "".join([c if c.isalpha() else " " for c in text]).split()


class LanguageModel:
    """Log share of each language in every known word and character n-gram."""

    def __init__(self, languages: list[str], counts: list[tuple[str, str, int]]):
        """``counts`` holds ``(language, word, occurrences)``."""
        self.languages = languages
        #: Row of each entry: words first, then n-grams by length.
        self.places: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
        words = self.places[0]
        at = [words.setdefault(word, len(words)) for _, word, _ in counts]
        table = np.zeros((len(words), len(languages)))
        np.add.at(table, (at, [languages.index(language) for language, _, _ in counts]),
                  [n for _, _, n in counts])
        tables = [table]
        for size in range(1, LONGEST_GRAM + 1):
            grams, start = self.places[size], sum(map(len, tables))
            entries = [(grams.setdefault(gram, start + len(grams)) - start, row)
                       for word, row in words.items() for gram in _grams(word, size)]
            found = np.zeros((len(grams), len(languages)))
            if entries:
                gram_rows, word_rows = np.array(entries).T
                np.add.at(found, gram_rows, table[word_rows])
            tables.append(found)
        self.scores = np.concatenate([self._shares(t) for t in tables])

    @staticmethod
    def _shares(counts: np.ndarray) -> np.ndarray:
        """Log share of each language in an entry, were all languages equally common."""
        if not counts.size:
            return counts
        rates = np.log((counts + 0.5) / (counts.sum(0) + 0.5 * len(counts)))
        return rates - np.logaddexp.reduce(rates, axis=1, keepdims=True)

    def entries(self, word: str) -> list[int]:
        """The row of a known word, or of its longest n-grams that are known."""
        known = self.places[0].get(word)
        if known is not None:
            return [known]
        for size in range(LONGEST_GRAM, 0, -1):
            found = self.places[size]
            rows = [found[gram] for gram in _grams(word, size) if gram in found]
            if rows:
                return rows
        return []


class _Scorer:
    """Remembers the scores of each white-space token; row 0 has no letters."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.row: dict[str, int] = {}
        self.rows = np.zeros((1, len(self.model.languages)))

    def _learn(self, tokens: set[str]) -> None:
        """Score new tokens together: n-gram scores are averaged within a word."""
        if len(self.row) + len(tokens) > REMEMBERED_WORDS:
            self.forget()
        rows, weights, starts = [], [], []
        for token in tokens:
            words = _letters(token)
            if not words:
                self.row[token] = 0
                continue
            self.row[token] = len(self.rows) + len(starts)
            starts.append(len(rows))
            for word in words:
                found = self.model.entries(word)
                rows += found or [-1]
                weights += [1 / len(found)] * len(found) if found else [0.0]
        if starts:
            new = np.add.reduceat(self.model.scores[rows] * np.array(weights)[:, None], starts)
            self.rows = np.concatenate([self.rows, new])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        if not self.model.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        split = [(text or "").split() for text in texts]
        distinct = set().union(*split)
        new = distinct.difference(self.row)
        self._learn(new if len(self.row) + len(new) <= REMEMBERED_WORDS else distinct)
        out = []
        for tokens in split:
            rows = np.fromiter(map(self.row.__getitem__, tokens), np.int64, len(tokens))
            total = self.rows[rows].sum(0)
            best = int(total.argmax())
            out.append((self.model.languages[best], float(1 / np.exp(total - total[best]).sum()))
                       if rows.any() else (UNKNOWN, 0.0))
        return out


def fit_languages(labelled: DataFrame, rows: int = 200) -> LanguageModel:
    """Learn from ``(text, lang)`` rows: every word of about ``rows`` texts of each language.

    A hash of the text chooses them, so the model does not depend on how the
    table is stored; copies count once, and a language with fewer texts gives
    all it has.  Rows without a text or language are left out.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    place = F.xxhash64("text").bitwiseAND((1 << 31) - 1) / (1 << 31)
    sample = (labelled.join(F.broadcast(labelled.groupBy("lang").count()), "lang")  # a row for each language
              .where(place * F.col("count") < rows).dropDuplicates(["lang", "text"]))
    counts = (sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
              .where("word != ''").groupBy("lang", "word").count().orderBy("lang", "word").toArrow())
    found = list(zip(*(counts[name].to_pylist() for name in ("lang", "word", "count"))))
    return LanguageModel(sorted({language for language, _, _ in found}), found)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    The columns named in ``keep`` are passed through, which saves joining them
    back.

    A text that is null or has no letter, and any text under a model that
    learned from no row, is ``und`` with score 0.  Ties go to the language
    that sorts first.  Repeated rows each get their row; other columns are
    ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        scorer = _Scorer(shared.value)
        for batch in batches:
            found = [f for part in text_slices(batch, 1, 1 << 20) for f in scorer.predict(part.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), *batch.columns[2:]],
                ["doc_id", "lang_pred", "score", *keep])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("_text"), *keep)
    fields = [T.StructField("doc_id", T.LongType()), T.StructField("lang_pred", T.StringType()),
              T.StructField("score", T.DoubleType()), *rows.schema.fields[2:]]
    return rows.mapInArrow(run, T.StructType(fields))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    The quarter that is held out is chosen by a checksum of ``doc_id``.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
