"""Label helpers shared by the solvers."""

from __future__ import annotations

import numpy as np


def renumber_by_first_member(labels: np.ndarray, order: np.ndarray | None = None) -> np.ndarray:
    """Renumber clusters 0, 1, ... in the order of their earliest member.

    ``order`` gives each point's rank (for example its day of year); by default the row order.
    """
    labels = np.asarray(labels)
    if order is None:
        order = np.arange(len(labels))
    first = {}
    for pos in np.argsort(order, kind="stable"):
        lab = labels[pos]
        if lab not in first:
            first[lab] = len(first)
    return np.array([first[lab] for lab in labels], dtype=np.int64)


def n_distinct_rows(x: np.ndarray) -> int:
    """Number of distinct rows of a matrix, by exact equality."""
    if len(x) == 0:
        return 0
    return int(np.unique(np.ascontiguousarray(x), axis=0).shape[0])
