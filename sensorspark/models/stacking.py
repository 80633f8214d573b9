"""Stacks of generative learners, nested without leaks from one pass of statistics.

A row's own label must not reach its prediction, not even through the scores
that the second learner is trained on.  So the second learner of fold ``o`` sees
each row of another fold ``i`` with scores of models that knew neither ``o`` nor
``i``.  The statistics of the base learners add up over folds, which gives all
those models from a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorspark.models import generative as GEN
from sensorspark.models.common import TEST_FOLD, Proba
from sensorspark.models.moments import grouped_moments

META_FAMILY = "linear_discriminant"
#: Lower shares say no more than "not this class".
LEAST_SHARE = 1e-6


@dataclass(frozen=True)
class Member:
    """A base learner: one of the generative families on some of the inputs."""

    name: str
    family: str
    begin: int
    end: int


class Stack:
    """Fitted stack; ``model(fold)`` scores rows of ``fold``, or new rows for ``TEST_FOLD``."""

    def __init__(self, members: Sequence[Member]):
        self.members = list(members)
        #: By member and the folds it does not know, and by outer fold.
        self.base: dict[tuple[Member, frozenset[int]], Proba] = {}
        self.meta: dict[int, Proba] = {}
        self.fitted: dict[str, dict] = {}

    def weights(self) -> dict[str, dict]:
        """Parameters of the models that score new rows, by name; ``stack`` is the upper one."""
        return self.fitted

    def base_scores(self, x: np.ndarray, unseen: frozenset[int]) -> np.ndarray:
        """Class shares of every member that knew none of the folds ``unseen``, side by side."""
        return np.concatenate([self.base[member, unseen](x[:, member.begin:member.end])
                               for member in self.members], 1)

    def model(self, fold: int) -> Proba:
        """The stack's class shares, followed by those of each member."""
        unseen = frozenset({fold} - {TEST_FOLD})

        def shares(x: np.ndarray) -> np.ndarray:
            found = self.base_scores(x, unseen)
            return np.concatenate([self.meta[fold](_evidence(found)), found], 1)
        return shares


def _evidence(shares: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(shares, LEAST_SHARE))


def fit_stack(train: DataFrame, members: Sequence[Member], classes: Sequence[int]) -> Stack | None:
    """Fit ``members`` and the learner above them on ``(fold, label, features)``.

    Returns None if there are fewer than three folds, which nesting needs.
    """
    folds = sorted(int(r["fold"]) for r in train.select("fold").distinct().collect())
    if len(folds) < 3:
        return None
    unseen = {frozenset({a, b} - {TEST_FOLD}) for a in [TEST_FOLD, *folds] for b in [TEST_FOLD, *folds]}
    stack = Stack(members)
    for member in members:
        full, fit, proba = GEN.FAMILIES[member.family]
        part = train.select("fold", "label", F.slice("features", member.begin + 1, member.end - member.begin).alias("features"))
        moments = grouped_moments(part, ["fold", "label"], full=full)
        for out in unseen:
            params = fit(GEN.class_stats(moments, out, full)) | {"all": list(classes)}
            stack.base[member, out] = proba(params)
            if not out:
                stack.fitted[member.name] = params

    def nested(batches):
        for pdf in batches:
            for fold, rows in pdf.groupby("fold").indices.items():
                x = np.stack(pdf["features"].to_numpy()[rows]).astype(float)
                for outer in [TEST_FOLD, *folds]:
                    if outer != fold:
                        shares = stack.base_scores(x, frozenset({int(fold), outer} - {TEST_FOLD}))
                        yield pd.DataFrame({"outer": outer, "label": pdf["label"].to_numpy()[rows],
                                            "features": list(_evidence(shares))})

    seen = train.select("fold", "label", "features").mapInPandas(nested, "outer int, label int, features array<double>")
    _, fit, proba = GEN.FAMILIES[META_FAMILY]
    for outer, moments in grouped_moments(seen, ["outer", "label"], full=True).groupby("outer"):
        stats = GEN.class_stats(moments.assign(fold=TEST_FOLD), frozenset(), True)
        params = fit(stats) | {"all": list(classes)}
        stack.meta[int(outer)] = proba(params)
        if outer == TEST_FOLD:
            stack.fitted["stack"] = params
    return stack
