"""Distance sums from each day to each cluster of one series (numpy, runs inside a task).

Medoids and silhouettes only need, for every day, the *sum* of its Euclidean distances to the
members of each cluster. The distance matrix of a series (365 x 365) lives only inside the task
and is never emitted.
"""

from __future__ import annotations

import numpy as np

_NEAR = 1e-4


def pairwise_distances(x: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows.

    Squared distances come from one matrix product (|a|^2 + |b|^2 - 2 a.b). Where that loses
    precision by cancellation (pairs much closer than their norms, below ``_NEAR`` of
    |a|^2 + |b|^2), the distance is recomputed from the differences, so every entry keeps a relative
    error far below the 1e-9 used to settle ties. The diagonal is exactly 0.
    """
    x = np.asarray(x, dtype=np.float64)
    sq = np.einsum("ij,ij->i", x, x)
    scale = sq[:, None] + sq[None, :]
    d2 = scale - 2.0 * (x @ x.T)
    ii, jj = np.nonzero(d2 < _NEAR * scale)
    if len(ii):
        diff = x[ii] - x[jj]
        d2[ii, jj] = np.einsum("ij,ij->i", diff, diff)
    np.fill_diagonal(d2, 0.0)
    return np.sqrt(np.maximum(d2, 0.0))


def cross_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices, as exact as ``pairwise_distances``."""
    scale = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b)
    d2 = scale - 2.0 * (a @ b.T)
    ii, jj = np.nonzero(d2 < _NEAR * scale)
    d2[ii, jj] = np.einsum("ij,ij->i", a[ii] - b[jj], a[ii] - b[jj])
    return np.sqrt(np.maximum(d2, 0.0))


def cluster_sums(dist: np.ndarray, labels: np.ndarray, n_clusters: int,
                 weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Return (sums, sizes): sums[i, c] is the summed distance from row i to the members of c."""
    onehot = np.zeros((len(labels), n_clusters))
    onehot[np.arange(len(labels)), labels] = 1.0 if weights is None else weights
    return dist @ onehot, onehot.sum(axis=0)


def silhouette_parts(sums: np.ndarray, sizes: np.ndarray, labels: np.ndarray):
    """Per-row cohesion a, separation b, silhouette s and the cluster giving b.

    a is the mean distance to the other members of the row's cluster, b the lowest mean distance to
    another non-empty cluster (lowest number on a tie). s is 0 for a singleton or when max(a, b) is 0.
    """
    n = len(labels)
    rows = np.arange(n)
    own_size = sizes[labels]
    a = np.where(own_size > 1, sums[rows, labels] / np.maximum(own_size - 1, 1), 0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        means = sums / sizes[None, :]
    means[:, sizes == 0] = np.inf
    means[rows, labels] = np.inf
    nearest = np.argmin(means, axis=1)
    b = means[rows, nearest]
    denom = np.maximum(a, b)
    with np.errstate(divide="ignore", invalid="ignore"):
        s = np.where((own_size > 1) & (denom > 0) & np.isfinite(b), (b - a) / denom, 0.0)
    return a, b, s, nearest


def silhouette_score(x: np.ndarray, labels: np.ndarray, dist: np.ndarray | None = None,
                     weights: np.ndarray | None = None) -> float:
    """Mean Euclidean silhouette of a labelling with 2 or more clusters; a row may stand for several points."""
    labels = np.asarray(labels, dtype=np.int64)
    if dist is None:
        dist = pairwise_distances(x)
    sums, sizes = cluster_sums(dist, labels, int(labels.max()) + 1, weights)
    _, _, s, _ = silhouette_parts(sums, sizes, labels)
    return float(np.average(s, weights=weights))
