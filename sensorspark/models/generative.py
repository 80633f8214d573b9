"""Gaussian naive Bayes and linear / quadratic discriminant analysis.

All three are fitted from per-(fold, class) moments computed in one pass
over the data (:mod:`sensorspark.models.moments`).  The model of "every fold
but f" is the total minus fold f, so ``k`` out-of-fold models and the full
model cost one scan, not ``k + 1``.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pandas as pd

from sensorspark.models.common import TEST_FOLD, Proba, expand_classes, softmax_rows

NB_SMOOTHING = 1e-9
QDA_SHRINK = 0.3


def class_stats(mom: pd.DataFrame, held_out: Collection[int], full: bool):
    """Per class (n, sum, second moment) over all folds except those ``held_out``."""
    stats = {}
    for label, grp in mom.groupby("label"):
        keep = grp[~grp["fold"].isin(held_out)]
        if keep.empty or keep["n"].sum() == 0:
            continue
        n = int(keep["n"].sum())
        s = np.sum(np.stack(keep["s"].to_numpy()), axis=0)
        q = np.sum(np.stack(keep["q"].to_numpy()), axis=0)
        if full:
            d = s.shape[0]
            q = q.reshape(d, d)
        stats[int(label)] = (n, s, q)
    return stats


def nb_fit(stats: dict) -> dict:
    """Class priors, means and population variances with variance
    smoothing of ``1e-9`` times the largest feature variance."""
    classes = sorted(stats)
    n_tot = sum(stats[c][0] for c in classes)
    s_tot = sum(stats[c][1] for c in classes)
    q_tot = sum(stats[c][2] for c in classes)
    overall_var = q_tot / n_tot - (s_tot / n_tot) ** 2
    eps = NB_SMOOTHING * float(np.max(overall_var))
    means = np.stack([stats[c][1] / stats[c][0] for c in classes])
    var = np.stack([np.maximum(stats[c][2] / stats[c][0] - (stats[c][1] / stats[c][0]) ** 2, 0.0)
                    for c in classes]) + eps
    prior = np.array([stats[c][0] / n_tot for c in classes])
    return {"classes": classes, "log_prior": np.log(prior), "mean": means, "var": var}


def nb_proba(params: dict) -> Proba:
    classes, mean, var, lp = params["classes"], params["mean"], params["var"], params["log_prior"]
    norm = -0.5 * np.sum(np.log(2 * np.pi * var), axis=1)

    def proba(x: np.ndarray) -> np.ndarray:
        ll = (lp + norm)[None, :] - 0.5 * (
            (x ** 2) @ (1 / var).T - 2 * x @ (mean / var).T + np.sum(mean ** 2 / var, axis=1)[None, :])
        return expand_classes(softmax_rows(ll), classes, params.get("all"))
    return proba


def lda_fit(stats: dict) -> dict:
    """Class means and one pooled covariance; a pseudo-inverse handles its
    singular directions."""
    classes = sorted(stats)
    n_tot = sum(stats[c][0] for c in classes)
    means = np.stack([stats[c][1] / stats[c][0] for c in classes])
    scatter = sum(stats[c][2] - stats[c][0] * np.outer(means[i], means[i])
                  for i, c in enumerate(classes))
    cov = scatter / max(n_tot - len(classes), 1)
    inv = np.linalg.pinv(cov, rcond=1e-10, hermitian=True)
    w = means @ inv
    b = -0.5 * np.sum(w * means, axis=1) + np.log([stats[c][0] / n_tot for c in classes])
    return {"classes": classes, "w": w, "b": b}


def lda_proba(params: dict) -> Proba:
    def proba(x: np.ndarray) -> np.ndarray:
        return expand_classes(softmax_rows(x @ params["w"].T + params["b"]), params["classes"],
                              params.get("all"))
    return proba


def qda_fit(stats: dict, shrink: float = QDA_SHRINK) -> dict:
    """One covariance per class, shrunk toward a scaled identity so that
    small classes stay invertible."""
    classes = sorted(stats)
    n_tot = sum(stats[c][0] for c in classes)
    parts = []
    for c in classes:
        n, s, q = stats[c]
        mu = s / n
        cov = (q - n * np.outer(mu, mu)) / max(n - 1, 1)
        d = cov.shape[0]
        scale = max(float(np.trace(cov)) / d, 1e-6)
        cov = (1 - shrink) * cov + shrink * scale * np.eye(d)
        sign, logdet = np.linalg.slogdet(cov)
        parts.append((mu, np.linalg.inv(cov), logdet, np.log(n / n_tot)))
    return {"classes": classes, "parts": parts}


def qda_proba(params: dict) -> Proba:
    def proba(x: np.ndarray) -> np.ndarray:
        cols = []
        for mu, inv, logdet, lp in params["parts"]:
            diff = x - mu
            cols.append(lp - 0.5 * logdet - 0.5 * np.sum((diff @ inv) * diff, axis=1))
        return expand_classes(softmax_rows(np.stack(cols, axis=1)), params["classes"],
                              params.get("all"))
    return proba


FAMILIES = {
    "gaussian_nb": (False, nb_fit, nb_proba),
    "linear_discriminant": (True, lda_fit, lda_proba),
    "quadratic_discriminant": (True, qda_fit, qda_proba),
}


def fold_params(mom: pd.DataFrame, family: str, classes=None) -> dict[int, dict]:
    """Fitted parameters per held-out fold plus the full model (key -1).

    A fold whose training rows are empty gets no model, so its rows are
    not scored.
    """
    full, fit, _ = FAMILIES[family]
    if mom.empty:
        return {}
    folds = sorted(int(f) for f in mom["fold"].unique())
    params = {}
    for f in folds + [None]:
        stats = class_stats(mom, [] if f is None else [f], full)
        if stats:
            params[TEST_FOLD if f is None else f] = fit(stats)
    for p in params.values():
        p["all"] = classes
    return params


def fold_models(mom: pd.DataFrame, family: str, classes=None) -> dict[int, Proba]:
    """One scoring function per held-out fold plus the full model (key -1)."""
    make = FAMILIES[family][2]
    return {f: make(p) for f, p in fold_params(mom, family, classes).items()}
