"""Label maps as single column expressions.

Each map is one ``CASE`` expression, so Catalyst folds a chain of them into
one projection.  Codes outside the valid range, and nulls, map to null:
a missing label must never turn into a real class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity codes: 1-3 dynamic (walking, upstairs, downstairs), 4-6 static
# (sitting, standing, lying), 7-12 posture changes.
SITTING, STANDING = 4, 5
TRANSITION_CAP = 7
CLASSES_7 = [1, 2, 3, 4, 5, 6, 7]

# ECG rhythm labels in code order: normal, atrial fibrillation, other, noisy.
RHYTHM_LABELS = ["N", "A", "O", "~"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_activity(col) -> Column:
    return _c(col).between(1, 12)


def binarize(col) -> Column:
    """1 for dynamic codes 1-3, 0 for 4-12, else null."""
    c = _c(col)
    return F.when(c.between(1, 3), F.lit(1)).when(c.between(4, 12), F.lit(0))


def cap(col) -> Column:
    """Codes 1-6 as they are, posture changes 7-12 collapsed into 7, else null."""
    c = _c(col)
    return F.when(c.between(1, 6), c).when(c.between(7, 12), F.lit(TRANSITION_CAP))


def cap_prediction(col) -> Column:
    """Read a predicted code with 8-12 as 7; other values pass through."""
    c = _c(col)
    return F.when(c.between(8, 12), F.lit(TRANSITION_CAP)).otherwise(c)


def focus(col) -> Column:
    """Specialist classes: sitting 1, standing 2, other valid codes 0, else null."""
    c = _c(col)
    return (F.when(c == SITTING, F.lit(1)).when(c == STANDING, F.lit(2))
            .when(c.between(1, 12), F.lit(0)))


def restore(col) -> Column:
    """Specialist class position back to an activity code: 0, 4 or 5."""
    c = _c(col)
    return (F.when(c == 0, F.lit(0)).when(c == 1, F.lit(SITTING))
            .when(c == 2, F.lit(STANDING)))


def clean_rhythm(col) -> Column:
    """Trimmed, upper-cased rhythm label, or null when it is not N, A, O or ~."""
    c = F.upper(F.trim(_c(col)))
    return F.when(c.isin(*RHYTHM_LABELS), c)


def rhythm_code(col) -> Column:
    """N 0, A 1, O 2, ~ 3."""
    c = _c(col)
    expr = None
    for i, lab in enumerate(RHYTHM_LABELS):
        expr = (F.when(c == lab, F.lit(i)) if expr is None
                else expr.when(c == lab, F.lit(i)))
    return expr
