"""Principal components of one series' standardised day matrix (numpy, runs inside a task)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Components:
    variance_ratio: np.ndarray  # all components, decreasing
    cumulative_ratio: np.ndarray
    n_components: int  # kept components
    loadings: np.ndarray  # (n_components, n_features), unit rows, sign-fixed
    scores: np.ndarray  # (n_days, n_components)


def fix_signs(loadings: np.ndarray) -> np.ndarray:
    """Flip each loading so that its entry of largest absolute value is positive (lowest index on a tie)."""
    out = loadings.copy()
    for j in range(out.shape[0]):
        idx = int(np.argmax(np.abs(out[j])))
        if out[j, idx] < 0:
            out[j] = -out[j]
    return out


def principal_components(z: np.ndarray, variance: float = 0.95) -> Components:
    """Keep the fewest components whose cumulative variance share is strictly above ``variance``.

    Uses the singular value decomposition of the centred matrix, which equals the eigen
    decomposition of its covariance without squaring its condition number.
    """
    z = np.asarray(z, dtype=np.float64)
    centred = z - z.mean(axis=0)
    _, s, vt = np.linalg.svd(centred, full_matrices=False)
    eig = s**2
    total = eig.sum()
    if total <= 0.0:
        empty = np.zeros((0, z.shape[1]))
        return Components(np.zeros(0), np.zeros(0), 0, empty, np.zeros((z.shape[0], 0)))
    ratio = eig / total
    cumulative = np.cumsum(ratio)
    above = np.nonzero(cumulative > variance)[0]
    p = int(above[0]) + 1 if above.size else len(ratio)
    loadings = fix_signs(vt[:p])
    scores = centred @ loadings.T
    return Components(ratio, cumulative, p, loadings, scores)
