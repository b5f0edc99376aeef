"""Agglomerative Ward clustering of one series' day scores (numpy, runs inside a task).

Repeatedly merges the two clusters A, B with the lowest nA*nB/(nA+nB)*|cA - cB|^2 (Ward 1963).
The merge costs are kept as a matrix of twice that value, which starts as the squared Euclidean
distances and is updated by the Lance-Williams recurrence.
"""

from __future__ import annotations

import numpy as np


def ward_cuts(x: np.ndarray, ks, sizes: np.ndarray | None = None) -> dict[int, np.ndarray]:
    """Labels (a representative member index per cluster) of the Ward cut at every k in ``ks``.

    Uses the nearest-neighbour chain: Ward linkage is reducible, so merging reciprocal nearest
    neighbours as the chain finds them gives the same hierarchy as always merging the globally
    cheapest pair (no ties assumed), in O(n^2) time. The merges are then replayed in order of
    cost to cut the tree at each k, so the cuts are nested. Memory is one n x n cost matrix. With
    ``sizes``, each row stands for so many points at its place.
    """
    x = np.asarray(x, dtype=np.float64)
    n = x.shape[0]
    wanted = sorted({k for k in ks if 1 <= k <= n}, reverse=True)
    if not wanted:
        return {}
    sq = np.einsum("ij,ij->i", x, x)
    cost = np.maximum(sq[:, None] + sq[None, :] - 2.0 * (x @ x.T), 0.0)
    size = np.ones(n) if sizes is None else np.asarray(sizes, dtype=np.float64)
    if sizes is not None:
        size = size.copy()
        cost *= 2.0 * size[:, None] * size[None, :] / (size[:, None] + size[None, :])
    np.fill_diagonal(cost, np.inf)
    alive = np.ones(n, dtype=bool)
    merges = []
    chain: list[int] = []
    for _ in range(n - 1):
        while True:
            if not chain:
                chain.append(int(np.nonzero(alive)[0][0]))
            a = chain[-1]
            row = cost[a]
            b = int(np.argmin(row))
            if len(chain) > 1 and row[chain[-2]] <= row[b]:
                b = chain[-2]
            if len(chain) > 1 and b == chain[-2]:
                break
            chain.append(b)
        chain.pop()
        chain.pop()
        i, j = min(a, b), max(a, b)
        merges.append((cost[i, j], i, j))
        ni, nj = size[i], size[j]
        merged = ((ni + size) * cost[i] + (nj + size) * cost[j] - size * cost[i, j]) / (ni + nj + size)
        merged[~alive] = np.inf
        merged[i] = merged[j] = np.inf
        cost[i, :] = merged
        cost[:, i] = merged
        cost[j, :] = np.inf
        cost[:, j] = np.inf
        size[i] = ni + nj
        alive[j] = False
    order = sorted(range(len(merges)), key=lambda m: merges[m][0])
    parent = np.arange(n)

    def find(p: int) -> int:
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p

    cuts: dict[int, np.ndarray] = {}
    clusters = n
    if n in wanted:
        cuts[n] = np.arange(n)
    for m in order:
        _, i, j = merges[m]
        ri, rj = find(i), find(j)
        parent[max(ri, rj)] = min(ri, rj)
        clusters -= 1
        if clusters in wanted:
            cuts[clusters] = np.array([find(p) for p in range(n)])
        if clusters <= wanted[-1]:
            break
    return cuts
