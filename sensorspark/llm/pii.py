"""Personal data in text: fixed patterns, and a semi-Markov model beside them.

Patterns find well-formed addresses and numbers.  The model is a conditional
random field over whole segments of words: features describe a candidate as a
whole, and a dynamic programme over segments of bounded length chooses
boundaries and kinds together.  It learns from what the patterns and quoted
secrets mark in a sample of the texts, and adds spans that the patterns miss.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.session import ship_package
from sensorspark.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
#: Words of one segment at most, and of one stretch that is decoded together.
LONGEST, STRETCH = 4, 60
#: A stretch begins two words before a word with a digit or an @ and ends after the last.
WORD = re.compile(r"\S+")
EDGES = "\"'`()[]{}<>,;:!?*|#&%$."
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed emails, IP addresses, card and phone numbers, by kind and start."""
    if not TELLING.search(text):
        return []
    spans: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            spans.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def stretches(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words around digits and @ signs; each word is trimmed of edge symbols."""
    out: list[list[tuple[int, int]]] = []
    at = 0
    while (hit := TELLING.search(text, at)) is not None:
        begin = hit.start()
        for _ in range(3):  # the word itself and two before it
            begin = max(text.rfind(" ", 0, begin), text.rfind("\n", max(0, begin - 200), begin))
            if begin <= at:
                begin = at
                break
        run, at = [], len(text)
        quiet = 0
        for m in WORD.finditer(text, begin):
            telling = TELLING.search(m[0]) is not None
            quiet = 0 if telling or m.end() <= hit.start() else quiet + 1
            if quiet > 1 or len(run) == STRETCH:
                at = m.start()
                break
            word = m[0]
            left = len(word) - len(word.lstrip(EDGES))
            right = len(word.rstrip(EDGES))
            if left < right:
                run.append((m.start() + left, m.start() + right))
        if run:
            out.append(run)
    return out


def segment_features(text: str, run: list[tuple[int, int]], i: int, j: int) -> list[str]:
    """Features of words ``i`` to ``j`` of a run as one segment."""
    span = text[run[i][0]:run[j - 1][1]]
    digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
    before = text[run[i - 1][0]:run[i - 1][1]].lower() if i else ""
    shape = re.sub(r"(.)\1+", r"\1", re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", span)))[:12]
    hexadecimal = len(span) >= 16 and digits >= 4 and letters >= 4 and span.isalnum()
    found = ["any", f"words={j - i}", f"digits={min(digits, 20)}", f"shape={shape}",
             f"at={span.count('@')}", f"dots={min(span.count('.'), 4)}", f"plus={span[0] == '+'}",
             f"plain={digits == 0 and '@' not in span}", f"hex={hexadecimal}",
             f"named={before.endswith(('=', ':', 'token', 'key', 'secret', 'password'))}"]
    numbers = re.sub("[^0-9]", "", span)
    if 16 <= len(numbers) <= 19 and not letters:
        found.append(f"luhn={luhn(numbers)}")
    return found


class SegmentModel:
    """Semi-Markov conditional random field; kind 0 is no personal data, one word long."""

    def __init__(self) -> None:
        self.place: dict[str, int] = {}
        self.weights = np.zeros((0, len(KINDS) + 1))

    def _scores(self, text: str, run: list[tuple[int, int]]) -> dict[tuple[int, int], np.ndarray]:
        return {(i, j): self.weights[[self.place[f] for f in segment_features(text, run, i, j)
                                      if f in self.place]].sum(0)
                for i in range(len(run)) for j in range(i + 1, min(i + LONGEST, len(run)) + 1)}

    def fit(self, examples: list[tuple[str, list[Span]]], passes: int = 8, rate: float = 0.2) -> SegmentModel:
        """Maximise the likelihood of the marked segments by stochastic gradient steps."""
        cases = []
        for text, spans in examples:
            for run in stretches(text):
                gold, i = [], 0
                while i < len(run):
                    kind, j = 0, i + 1
                    for name, start, end in spans:
                        if start < run[i][1] and run[i][0] < end:
                            while j < len(run) and run[j][0] < end:
                                j += 1
                            kind = KINDS.index(name) + 1 if j - i <= LONGEST else 0
                            j = j if kind else i + 1
                            break
                    gold.append((i, j, kind))
                    i = j
                rows = {(i, j): [self.place.setdefault(f, len(self.place))
                                 for f in segment_features(text, run, i, j)]
                        for i in range(len(run)) for j in range(i + 1, min(i + LONGEST, len(run)) + 1)}
                cases.append((len(run), rows, gold))
        self.weights = np.zeros((len(self.place), len(KINDS) + 1))
        for _ in range(passes):
            for n, rows, gold in cases:
                scores = {s: self.weights[r].sum(0) for s, r in rows.items()}
                for (i, j), score in scores.items():
                    if j - i > 1:
                        score[0] = -np.inf
                ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                ahead[0] = back[n] = 0.0
                total = {s: np.logaddexp.reduce(score) for s, score in scores.items()}
                for i, j in sorted(scores, key=lambda s: s[1]):
                    ahead[j] = np.logaddexp(ahead[j], ahead[i] + total[i, j])
                for i, j in sorted(scores, key=lambda s: -s[0]):
                    back[i] = np.logaddexp(back[i], back[j] + total[i, j])
                for (i, j), score in scores.items():
                    np.subtract.at(self.weights, rows[i, j], rate * np.exp(ahead[i] + score + back[j] - ahead[n]))
                for i, j, kind in gold:
                    np.add.at(self.weights[:, kind], rows[i, j], rate)
        return self

    def spans(self, text: str) -> list[Span]:
        """The best segmentation of every stretch of the text."""
        out: list[Span] = []
        for run in stretches(text) if len(self.weights) else []:
            scores = self._scores(text, run)
            best: list[tuple[float, int, int]] = [(0.0, 0, 0)]
            for j in range(1, len(run) + 1):
                choices = []
                for i in range(max(0, j - LONGEST), j):
                    score = scores[i, j]
                    kind = int(score.argmax()) if j - i == 1 else int(score[1:].argmax()) + 1
                    choices.append((best[i][0] + float(score[kind]), i, kind))
                best.append(max(choices))
            j, found = len(run), []
            while j:
                _, i, kind = best[j]
                if kind:
                    found.append((KINDS[kind - 1], run[i][0], run[j - 1][1]))
                j = i
            out += reversed(found)
        return out


SECRET = re.compile(r"""(?:token|key|secret|password)\s*[=:]\s*["']?([A-Za-z0-9_-]{16,})""", re.IGNORECASE)


def fit_segments(docs: DataFrame, rows: int = 1_000) -> SegmentModel:
    """Learn from about ``rows`` texts that hold a digit or an @ (a seeded sample).

    Patterns mark what is personal in them; excerpts of 400 characters are kept.
    """
    telling = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    total = telling.count()
    sample = telling.sample(fraction=min(1.0, rows / total), seed=3) if total > rows else telling
    excerpt = F.regexp_extract("text", r"(?s).{0,150}[0-9@].{0,250}", 0)
    examples = []
    for (text,) in sample.select(excerpt).collect():
        spans = pattern_spans(text)
        spans += [("secret", *m.span(1)) for m in SECRET.finditer(text)]
        examples.append((text, spans))
    return SegmentModel().fit(sorted(examples))


def find_personal_data(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """Personal data in each text: ``doc_id``, ``base`` and ``added`` spans.

    Both are arrays of ``(kind, start, end)`` in code points, sorted by kind
    and start.  ``base`` holds what the patterns find; ``added`` what the model
    finds outside of those.  Null and empty texts have none.  Repeated rows
    each get their row; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(spans: list[Span]) -> list[dict]:
        ordered = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
        return [{"kind": k, "start": i, "end": j} for k, i, j in ordered]

    def run(batches):
        for batch in batches:
            base, added = [], []
            for text in batch.column(1).to_pylist():
                found = pattern_spans(text or "")
                more = shared.value.spans(text) if text and TELLING.search(text) else []
                base.append(rows(found))
                added.append(rows([s for s in more if all(s[2] <= f[1] or f[2] <= s[1] for f in found)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, kind), pa.array(added, kind)],
                                             ["doc_id", "base", "added"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, base {spans}, added {spans}")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest of the patterns' spans, and all spans of every document."""
    docs = spark.read.parquet(table_path(root, "documents"))
    found = find_personal_data(docs, fit_segments(docs))

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    order = F.array(*map(F.lit, KINDS))
    both = F.flatten(F.transform(order, lambda k: F.array_sort(F.filter(
        F.concat("base", "added"), lambda s: s["kind"] == k))))
    counts = [F.size(F.array_remove(F.transform("base", lambda s: s["kind"] == kind), False))
              .cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(text(F.col("base")), 256).alias("base_sha256"),
                        text(both).alias("spans"))
