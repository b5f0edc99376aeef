"""k-means for one series' day scores (numpy, runs inside a task).

k-means++ seeding (Arthur and Vassilvitskii 2007) with greedy local trials, then Lloyd steps run
until the labels stop changing, so the returned labels are a fixed point: every day sits in the
cluster whose mean is nearest. The best of ``n_init`` starts by within-cluster sum of squares wins.
"""

from __future__ import annotations

import numpy as np


def _sq_dist(x: np.ndarray, centres: np.ndarray, x_sq: np.ndarray | None = None) -> np.ndarray:
    """Squared Euclidean distances from every row to every centre, by matrix products."""
    if x_sq is None:
        x_sq = np.einsum("ij,ij->i", x, x)
    c_sq = np.einsum("ij,ij->i", centres, centres)
    return np.maximum(x_sq[:, None] - 2.0 * (x @ centres.T) + c_sq[None, :], 0.0)


def kmeans_plus_plus(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    n = x.shape[0]
    trials = 2 + int(np.log(k))
    centres = np.empty((k, x.shape[1]))
    centres[0] = x[rng.integers(n)]
    closest = _sq_dist(x, centres[:1])[:, 0]
    for c in range(1, k):
        pot = closest.sum()
        if pot <= 0.0:
            centres[c] = x[rng.integers(n)]
            continue
        draws = rng.random(trials) * pot
        cand = np.minimum(np.searchsorted(np.cumsum(closest), draws), n - 1)
        cand_dist = np.minimum(closest[None, :], _sq_dist(x, x[cand]).T)
        best = int(np.argmin(cand_dist.sum(axis=1)))
        centres[c] = x[cand[best]]
        closest = cand_dist[best]
    return centres


def _means(x: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    onehot = np.zeros((k, len(labels)))
    onehot[labels, np.arange(len(labels))] = 1.0
    counts = onehot.sum(axis=1)
    return (onehot @ x) / np.maximum(counts, 1.0)[:, None]


def lloyd(x: np.ndarray, centres: np.ndarray, max_iter: int = 300) -> tuple[np.ndarray, float]:
    """Lloyd steps from the given centres; empty clusters take the day farthest from its centre."""
    k = centres.shape[0]
    labels = None
    for _ in range(max_iter):
        d2 = _sq_dist(x, centres)
        new = np.argmin(d2, axis=1)
        counts = np.bincount(new, minlength=k)
        relocated = False
        for c in np.nonzero(counts == 0)[0]:
            own = d2[np.arange(len(new)), new]
            movable = counts[new] > 1
            if not movable.any():
                break
            far = int(np.argmax(np.where(movable, own, -1.0)))
            counts[new[far]] -= 1
            new[far] = c
            counts[c] = 1
            relocated = True
        if labels is not None and not relocated and np.array_equal(new, labels):
            break
        labels = new
        centres = _means(x, labels, k)
    centres = _means(x, labels, k)
    inertia = float(_sq_dist(x, centres)[np.arange(len(labels)), labels].sum())
    return labels, inertia


def kmeans(x: np.ndarray, k: int, n_init: int = 10, seed: int = 42, max_iter: int = 300) -> np.ndarray:
    """Labels (0..k-1, solver order) of the best of ``n_init`` k-means++ starts."""
    x = np.asarray(x, dtype=np.float64)
    rng = np.random.default_rng(seed)
    best_labels, best_inertia = None, np.inf
    for _ in range(n_init):
        labels, inertia = lloyd(x, kmeans_plus_plus(x, k, rng), max_iter)
        if inertia < best_inertia:
            best_labels, best_inertia = labels, inertia
    return best_labels


def weighted_kmeans(x: np.ndarray, weights: np.ndarray, k: int, n_init: int = 10, seed: int = 42, max_iter: int = 300) -> np.ndarray:
    """Centres of the best of ``n_init`` starts over points that stand for ``weights`` points each."""
    rng, best, lowest = np.random.default_rng(seed), x[:k], np.inf
    for _ in range(n_init):
        centres = x[rng.choice(len(x), 1, p=weights / weights.sum())]
        while len(centres) < k:
            gap = weights * _sq_dist(x, centres).min(axis=1)
            centres = np.vstack([centres, x[rng.choice(len(x), p=gap / gap.sum())]])
        labels = None
        for _ in range(max_iter):
            gaps = _sq_dist(x, centres)
            previous, labels = labels, gaps.argmin(axis=1)
            if previous is not None and np.array_equal(previous, labels):
                break
            share = np.eye(k)[labels] * weights[:, None]
            size = share.sum(axis=0)[:, None]
            centres = np.where(size > 0, share.T @ x / np.maximum(size, 1e-300), centres)
        inertia = float((weights * gaps.min(axis=1)).sum())
        if inertia < lowest:
            best, lowest = centres, inertia
    return best
