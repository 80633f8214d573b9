"""Document rates that bring a corpus to target domain weights.

Labelled documents teach a classifier how likely each domain is for any
document, so a document may belong to several domains in part.  Projected
gradient steps then find nonnegative rates under which the expected tokens
of every domain meet their targets.
"""

from __future__ import annotations

import json
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm.licenses import BETWEEN
from sensorspark.session import staged
from sensorspark.sources.tables import table_path

#: Share of all tokens that each domain should have.
TARGETS = {"good": 0.92, "poor": 0.07, "toxic": 0.01}
#: What stands between runs of symbols.
NO_SYMBOL = r"[0-9A-Za-z\x80-\x{10FFFF}\s]+"


def label_domain(quality: Column, toxic: Column) -> Column:
    """Domain of a labelled document; null where a label is missing."""
    return F.when(toxic == 1, "toxic").when(quality == 1, "good").when(quality == 0, "poor")


def _features(text: Column) -> Column:
    """Distinct words and runs of symbols of a text."""
    text = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.array_distinct(F.concat(F.split(text, BETWEEN), F.split(text, NO_SYMBOL)))


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str],
                rows: int = 20_000) -> tuple[dict[str, list[float]], list[float]]:
    """Log odds of each feature in each domain, and each domain's score without any.

    ``labels`` holds ``(doc_id, domain)``.  About ``rows`` labelled documents
    are read, and each distinct text counts once, in its most frequent domain.
    Features that clearly mark a domain are kept: those at least twice as
    common there as overall.  The rest would only add noise.
    """
    labels = labels.where(F.col("domain").isin(domains)).dropDuplicates(["doc_id"])
    total = labels.count()
    if total > rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(rows / total * (1 << 20)))
    labels = staged(labels.select("doc_id", "domain"), "domain-labels")
    found = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")  # about `rows` small rows
    found = staged(found.groupBy("text").agg(F.mode("domain", True).alias("domain")), "labelled-texts")
    sizes = {r["domain"]: r["count"] for r in found.groupBy("domain").count().collect()}
    size = [sizes.get(d, 0) for d in domains]
    everything = max(1, sum(size))
    counts = [F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)]
    n = sum(F.col(f"n{i}") for i in range(len(domains)))
    expected = [n * (s / everything) for s in size]
    lift = F.greatest(*[F.col(f"n{i}") / (e + 1) for i, e in enumerate(expected)])
    surprise = sum((F.col(f"n{i}") - e) ** 2 / (e + 1) for i, e in enumerate(expected))
    best = (found.select("domain", F.explode_outer(_features(F.col("text"))).alias("feature"))
            .where("feature != ''").groupBy("feature").agg(*counts).withColumn("surprise", surprise)
            .where((F.col("surprise") > 30) & (lift >= 2)).orderBy(F.desc("surprise"), "feature").collect())
    scores = [log((s + 1) / (everything + len(domains))) for s in size]
    evidence = {}
    for row in best:
        rates = [(row[f"n{i}"] + 0.5) / (s + 1) for i, s in enumerate(size)]
        evidence[row["feature"]] = [log(r / (1 - r)) for r in rates]
        scores = [score + log(1 - r) for score, r in zip(scores, rates)]
    return evidence, scores


def domain_posteriors(docs: DataFrame, evidence: dict[str, list[float]], prior: list[float]) -> DataFrame:
    """``doc_id``, ``tokens`` and ``p``, the share of each domain, for each document."""
    # One literal, however many features there are.
    known = docs.sparkSession.range(1).select(F.explode(F.from_json(
        F.lit(json.dumps(evidence)), "map<string, array<double>>"))).toDF("feature", "weights")
    words = docs.select("doc_id", _features(F.col("text")).alias("features"),
                        (F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))) > 0).alias("filled"),
                        F.size(F.split(F.trim(F.coalesce(F.col("text").cast("string"), F.lit(""))),
                                       r"\s+")).alias("tokens"))
    placed = words.select("doc_id", F.when(F.col("filled"), F.col("tokens")).otherwise(0).alias("tokens"),
                          F.posexplode_outer("features").alias("at", "feature"))
    rows = placed.where((F.coalesce("at", F.lit(0)) == 0) | F.col("feature").isin(list(evidence))).join(
        F.broadcast(known), "feature", "left")
    sums = [F.coalesce(F.sum(F.get("weights", F.lit(i))), F.lit(0.0)) + p for i, p in enumerate(prior)]
    scored = rows.groupBy("doc_id").agg(
        F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("tokens")).otherwise(0)).alias("tokens"),
        F.array(*sums).alias("s"))
    top = scored.select("doc_id", "tokens", "s", F.array_max("s").alias("top"))
    odds = top.select("doc_id", "tokens", F.transform("s", lambda x: F.exp(x - F.col("top"))).alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return odds.select("doc_id", "tokens", total.alias("total"), "odds").select(
        "doc_id", "tokens", F.transform("odds", lambda x: x / F.col("total")).alias("p"))


def solve_rates(posteriors: DataFrame, targets: list[float], budget: float | None = None,
                tolerance: float = 1e-4, steps: int = 60) -> DataFrame:
    """Add ``rate``: nonnegative rates that meet the domains' token totals.

    Minimises the squared gap between expected and target totals from rates
    of one, so rates stay as even as the targets allow.  Each step is one
    pass that sums a few numbers; its direction is scaled by the second
    moments of the documents whose rate can still move.  ``budget`` is the
    tokens wanted in all: by default what keeps the domain with the largest
    target as it is.  Stops at a relative gap of ``tolerance``, when no step
    narrows the gap further, or after ``steps`` passes.
    """
    k = len(targets)
    mass = [F.col("tokens") * F.col("p")[i] for i in range(k)]

    def sums(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        held = posteriors.withColumn("rate", rate)
        free = F.when(F.col("rate") > 0, 1.0).otherwise(0.0)
        row = held.agg(*[F.sum(F.col("rate") * m) for m in mass],
                       *[F.sum(free * m * F.col("p")[j]) for m in mass for j in range(k)]).first()
        values = np.array([x or 0.0 for x in row])
        return values[:k], values[k:].reshape(k, k)

    rate: Column = F.lit(1.0)
    totals, moments = sums(rate)
    wanted = np.array(targets) / (sum(targets) or 1.0)
    if budget is None:
        main = int(wanted.argmax())
        budget = totals[main] / (wanted[main] or 1.0)
    goal, size = wanted * budget, 1.0
    gap = np.linalg.norm(totals - goal)
    for _ in range(steps):
        if gap <= tolerance * max(1.0, budget) or size < 1e-3:
            break
        ridge = np.eye(k) * (1e-9 * np.trace(moments) + 1e-12)
        move = size * np.linalg.solve(moments + ridge, totals - goal)
        shift = sum(F.col("p")[i] * float(m) for i, m in enumerate(move))
        trial = F.greatest(F.lit(0.0), rate - shift)
        new_totals, new_moments = sums(trial)
        new_gap = np.linalg.norm(new_totals - goal)
        if new_gap < gap:
            rate, totals, moments, gap, size = trial, new_totals, new_moments, new_gap, min(1.0, 2 * size)
        else:
            size /= 2
    return posteriors.withColumn("rate", rate)


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS,
                 budget: float | None = None) -> DataFrame:
    """How often each document should be read to meet the target weights.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  Returns ``doc_id``,
    ``tokens``, ``p_<domain>`` for each domain, ``rate`` and ``copies``: the
    rate as a whole number, rounded up or down by a hash of ``doc_id`` so that
    it is right on average.  Rates within 0.02 of a whole number become that.

    Null and empty texts have no tokens and the domains' overall shares.
    Without labels every domain is equally likely.  Rows that repeat a
    ``doc_id`` are summed up in one row.  Other columns are ignored; no rows
    give no rows.
    """
    domains = list(targets)
    known = labels.select("doc_id", label_domain(F.col("quality"), F.col("toxic")).alias("domain"))
    posteriors = staged(domain_posteriors(docs, *fit_domains(docs, known, domains)), "domain-posteriors")
    rated = solve_rates(posteriors, list(targets.values()), budget)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return rated.select("doc_id", "tokens", *[F.col("p")[i].alias(f"p_{d}") for i, d in enumerate(domains)],
                        "rate", F.when(F.abs(F.col("rate") - F.round("rate")) <= 0.02, F.round("rate"))
                        .otherwise(F.floor(F.col("rate") + chance)).cast("long").alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Reading rate of every document under the default targets."""
    return mixing_rates(spark.read.parquet(table_path(root, "documents")),
                        spark.read.parquet(table_path(root, "labels")))
