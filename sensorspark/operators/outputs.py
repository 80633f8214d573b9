"""Reading earlier model outputs: base labels, specialist decisions, overrides.

Outputs arrive with exact repeats and, rarely, conflicting rows for one
window.  Every helper here counts a repeat once and leaves a conflicting
window out, by one hash aggregate per ``(model, epoch, window_id)``: no
window function over the data and no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorspark.functions import arrays as A
from sensorspark.functions import labels as L

SPECIALISTS = ["cnn", "resnet"]
FINAL_EPOCH = 20


def _unique(df: DataFrame, keys: list[str], value) -> DataFrame:
    """One row per ``keys`` whose rows agree on ``value``; others dropped.

    A null value counts as a value of its own, so ``[3, null]`` conflicts.
    """
    return (df.groupBy(*keys)
            .agg(F.collect_set(F.struct(value.alias("v"))).alias("_vs"))
            .where(F.size("_vs") == 1)
            .select(*keys, F.col("_vs")[0]["v"].alias("value")))


def base_labels(outputs: DataFrame, capped: bool = True, name: str = "base") -> DataFrame:
    """``(window_id, <name>)``: the base run's prediction, 8-12 read as 7.

    Rows with a null prediction are ignored; a window whose rows disagree is
    left out.
    """
    rows = outputs.where((F.col("model") == "base") & F.col("prediction").isNotNull())
    u = _unique(rows, ["window_id"], F.col("prediction"))
    label = L.cap_prediction("value") if capped else F.col("value")
    return u.select("window_id", label.alias(name))


def binary_flags(outputs: DataFrame, name: str = "binary") -> DataFrame:
    """``(window_id, <name>)``: the binary run's prediction; conflicts left out."""
    rows = outputs.where(F.col("model") == "binary")
    return _unique(rows, ["window_id"], F.col("prediction")).select(
        "window_id", F.col("value").alias(name))


def specialist_scores(outputs: DataFrame, models=None, epoch: int | None = None,
                      finite: bool = True) -> DataFrame:
    """``(model, epoch, window_id, scores)`` of the specialists.

    Only rows with exactly three scores (all finite when ``finite``) count;
    a key whose rows hold different scores is left out.
    """
    models = models or SPECIALISTS
    rows = outputs.where(F.col("model").isin(*models) & (F.size("scores") == 3))
    rows = rows.where(A.all_finite("scores") if finite
                      else F.forall("scores", lambda x: x.isNotNull()))
    if epoch is not None:
        rows = rows.where(F.col("epoch") == epoch)
    return _unique(rows, ["model", "epoch", "window_id"], F.col("scores")).withColumnRenamed(
        "value", "scores")


def decisions(scores: DataFrame) -> DataFrame:
    """Add ``focus`` (arg-max class), ``specialist`` (as an activity code),
    ``probs`` and ``confidence`` (largest softmax probability)."""
    probs = A.softmax("scores")
    return (scores.withColumn("focus", A.argmax("scores"))
            .withColumn("specialist", L.restore("focus"))
            .withColumn("probs", probs)
            .withColumn("confidence", F.array_max("probs")))


def final_decisions(outputs: DataFrame, model: str, epoch: int = FINAL_EPOCH) -> DataFrame:
    """``(window_id, specialist, confidence)`` of one specialist at one epoch."""
    d = decisions(specialist_scores(outputs, [model], epoch))
    return d.select("window_id", "specialist", "confidence")


def override_pass(current: DataFrame, spec: DataFrame, label: str, threshold: float,
                  budget: int | None, frm: int = L.STANDING, to: int = L.SITTING) -> DataFrame:
    """Candidate changes of one pass, ranked by confidence then window_id.

    A window is eligible when its ``label`` is ``frm``, the specialist says
    ``to`` and its confidence is strictly above ``threshold``.  With a
    ``budget`` only the top ``budget`` changes are returned (a top-k: each
    partition keeps its best k before one small merge).
    Returns ``(window_id, confidence, rank)``.
    """
    eligible = (current.where(F.col(label) == frm).join(spec, "window_id")
                .where((F.col("specialist") == to) & (F.col("confidence") > threshold))
                .select("window_id", "confidence"))
    ordered = eligible.orderBy(F.desc("confidence"), F.asc("window_id"))
    if budget is not None:
        ordered = ordered.limit(budget)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("confidence"), F.asc("window_id"))
    return ordered.withColumn("rank", F.row_number().over(w))


def chained_overrides(base: DataFrame, outputs: DataFrame, passes, budget: int | None = 10,
                      epoch: int = FINAL_EPOCH) -> DataFrame:
    """Apply override passes in order, each seeing the previous labels.

    ``passes`` is a list of ``(model, threshold)``.  Returns one row per
    change: ``window_id, pass, model, confidence, rank``.
    """
    current = base.select("window_id", F.col("base").alias("label"))
    changes = None
    for i, (model, threshold) in enumerate(passes, start=1):
        spec = final_decisions(outputs, model, epoch)
        picked = override_pass(current, spec, "label", threshold, budget)
        picked = picked.select("window_id", F.lit(i).alias("pass"), F.lit(model).alias("model"),
                               "confidence", F.col("rank").cast("int"))
        changes = picked if changes is None else changes.unionByName(picked)
        moved = picked.select("window_id", F.lit(True).alias("_moved"))
        current = (current.join(moved, "window_id", "left")
                   .withColumn("label", F.when(F.col("_moved"), F.lit(L.SITTING))
                               .otherwise(F.col("label"))).drop("_moved"))
    return changes
