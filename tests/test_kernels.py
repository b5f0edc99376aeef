"""Per-series numeric kernels: hand-derived cases, brute-force references and invariants."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyday.functions.distances import cluster_sums, pairwise_distances, silhouette_parts, silhouette_score
from keyday.functions.kmeans import kmeans
from keyday.functions.labels import n_distinct_rows, renumber_by_first_member
from keyday.functions.mixture import bic, gaussian_mixture, mixture_parameter_count
from keyday.functions.pca import principal_components
from keyday.functions.ward import ward_cuts


def partition(labels):
    groups = {}
    for i, lab in enumerate(labels):
        groups.setdefault(lab, []).append(i)
    return sorted(tuple(g) for g in groups.values())


# ---- small hand-derived cases ----------------------------------------------------------------

def test_ward_small_case():
    cuts = ward_cuts(np.array([[0.0], [1.0], [4.0], [6.0], [20.0]]), [2, 3])
    assert partition(cuts[3]) == [(0, 1), (2, 3), (4,)]
    assert partition(cuts[2]) == [(0, 1, 2, 3), (4,)]


def test_silhouette_small_case_is_not_squared():
    x = np.array([[0.0], [1.0], [4.0], [6.0]])
    assert silhouette_score(x, np.array([0, 0, 1, 1])) == pytest.approx(0.653734, abs=1e-6)


def test_bic_small_case():
    assert mixture_parameter_count(2, 2) == 11
    assert bic(-1000.0, 11, 365) == pytest.approx(2064.898871, abs=1e-6)


def test_medoid_is_not_the_day_nearest_the_mean():
    x = np.array([[0.0], [1.0], [2.0], [3.0], [20.0]])
    mean_dist = pairwise_distances(x).mean(axis=1)
    assert int(np.argmin(mean_dist)) == 2
    assert int(np.argmin(np.abs(x[:, 0] - x[:, 0].mean()))) == 3


def test_renumber_by_first_member():
    assert renumber_by_first_member(np.array([7, 3, 7, 1]), np.array([3, 1, 4, 2])).tolist() == [2, 0, 2, 1]


# ---- Ward against a brute-force merge --------------------------------------------------------

def brute_force_ward(x, k):
    clusters = [[i] for i in range(len(x))]
    while len(clusters) > k:
        best = None
        for a, b in itertools.combinations(range(len(clusters)), 2):
            ca, cb = x[clusters[a]].mean(axis=0), x[clusters[b]].mean(axis=0)
            na, nb = len(clusters[a]), len(clusters[b])
            cost = na * nb / (na + nb) * float(((ca - cb) ** 2).sum())
            if best is None or cost < best[0]:
                best = (cost, a, b)
        _, a, b = best
        clusters[a] = clusters[a] + clusters[b]
        del clusters[b]
    return sorted(tuple(sorted(c)) for c in clusters)


@settings(max_examples=40, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=6, max_value=14))
def test_ward_matches_brute_force_and_cuts_nest(seed, n):
    x = np.random.default_rng(seed).normal(size=(n, 3))
    cuts = ward_cuts(x, [2, 3, 4, 5])
    for k in (2, 3, 4, 5):
        assert partition(cuts[k]) == brute_force_ward(x, k)
    for k in (2, 3, 4):
        coarse = {i: lab for i, lab in enumerate(cuts[k])}
        for group in partition(cuts[k + 1]):
            assert len({coarse[i] for i in group}) == 1


def greedy_ward_cuts(x: np.ndarray, ks) -> dict[int, np.ndarray]:
    """Reference: always merge the globally cheapest pair, updating costs by Lance-Williams."""
    x = np.asarray(x, dtype=np.float64)
    n = x.shape[0]
    wanted = {k for k in ks if 1 <= k <= n}
    cuts: dict[int, np.ndarray] = {}
    owner = np.arange(n)
    if n in wanted:
        cuts[n] = owner.copy()
    if not wanted or n <= min(wanted):
        return cuts
    diff = x[:, None, :] - x[None, :, :]
    cost = np.einsum("ijk,ijk->ij", diff, diff)
    del diff
    np.fill_diagonal(cost, np.inf)
    size = np.ones(n)
    clusters = n
    stop = min(wanted)
    while clusters > stop:
        flat = int(np.argmin(cost))
        i, j = divmod(flat, n)
        if i > j:
            i, j = j, i
        ni, nj = size[i], size[j]
        nk = size
        merged = ((ni + nk) * cost[i] + (nj + nk) * cost[j] - nk * cost[i, j]) / (ni + nj + nk)
        merged[i] = np.inf
        merged[j] = np.inf
        alive = np.isfinite(cost[i]) | np.isfinite(cost[j])
        merged[~alive] = np.inf
        cost[i, :] = merged
        cost[:, i] = merged
        cost[j, :] = np.inf
        cost[:, j] = np.inf
        size[i] = ni + nj
        size[j] = 0
        owner[owner == j] = i
        clusters -= 1
        if clusters in wanted:
            cuts[clusters] = owner.copy()
    return cuts


@settings(max_examples=60, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=6, max_value=90))
def test_chain_ward_gives_the_greedy_cuts(seed, n):
    x = np.random.default_rng(seed).normal(size=(n, 4))
    greedy, chain = greedy_ward_cuts(x, [2, 3, 4, 5]), ward_cuts(x, [2, 3, 4, 5])
    for k in (2, 3, 4, 5):
        assert partition(greedy[k]) == partition(chain[k])


# ---- k-means ---------------------------------------------------------------------------------

@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=2, max_value=5))
def test_kmeans_is_a_fixed_point_with_k_clusters(seed, k):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(60, 4))
    x[10:20] = x[0]  # repeated days
    labels = kmeans(x, k, n_init=3, seed=42)
    assert len(np.unique(labels)) == k
    means = np.array([x[labels == c].mean(axis=0) for c in range(k)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)


def test_kmeans_with_few_distinct_days_still_gives_k_clusters():
    x = np.repeat(np.array([[0.0, 0.0], [5.0, 5.0], [9.0, 0.0]]), 40, axis=0)
    assert n_distinct_rows(x) == 3
    assert len(np.unique(kmeans(x, 3))) == 3


def test_kmeans_is_deterministic_and_order_free_after_renumbering():
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, (40, 2)), rng.normal(10, 1, (40, 2))])
    a = renumber_by_first_member(kmeans(x, 2))
    perm = rng.permutation(len(x))
    b = renumber_by_first_member(kmeans(x[perm], 2), perm)
    assert partition(a) == partition(b[np.argsort(perm)])


# ---- mixture ---------------------------------------------------------------------------------

def test_mixture_labels_and_likelihood():
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(0, 1, (100, 2)), rng.normal(8, 1, (100, 2))])
    labels, ll = gaussian_mixture(x, 2)
    assert partition(labels) == [tuple(range(100)), tuple(range(100, 200))]
    again, ll2 = gaussian_mixture(x, 2)
    assert np.array_equal(labels, again) and ll == ll2
    assert math.isfinite(ll)
    labels5, _ = gaussian_mixture(x, 5)
    assert len(np.unique(labels5)) <= 5


# ---- principal components --------------------------------------------------------------------

@settings(max_examples=20, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_pca_invariants(seed):
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(80, 12)) @ rng.normal(size=(12, 12))
    comp = principal_components(z, 0.95)
    p = comp.n_components
    assert comp.cumulative_ratio[p - 1] > 0.95
    assert p == 1 or comp.cumulative_ratio[p - 2] <= 0.95
    assert np.allclose(comp.loadings @ comp.loadings.T, np.eye(p), atol=1e-9)
    for row in comp.loadings:
        assert row[np.argmax(np.abs(row))] > 0
    assert np.allclose(comp.scores.mean(axis=0), 0, atol=1e-9)
    cov = np.cov(comp.scores.T) if p > 1 else np.zeros((1, 1))
    assert np.allclose(cov - np.diag(np.diag(cov)), 0, atol=1e-8)


# ---- distance sums and silhouettes -----------------------------------------------------------

def test_silhouette_parts_match_definition():
    rng = np.random.default_rng(9)
    x = rng.normal(size=(30, 3))
    labels = np.array([i % 3 for i in range(30)])
    labels[0] = 3  # a singleton cluster scores 0
    dist = pairwise_distances(x)
    sums, sizes = cluster_sums(dist, labels, 4)
    a, b, s, nearest = silhouette_parts(sums, sizes, labels)
    for i in range(30):
        own = [j for j in range(30) if labels[j] == labels[i] and j != i]
        if not own:
            assert s[i] == 0
            continue
        ai = np.mean([dist[i, j] for j in own])
        others = {c: np.mean([dist[i, j] for j in range(30) if labels[j] == c])
                  for c in set(labels) if c != labels[i]}
        bi = min(others.values())
        assert a[i] == pytest.approx(ai) and b[i] == pytest.approx(bi)
        assert nearest[i] == min(c for c, v in others.items() if v == bi)
        assert s[i] == pytest.approx((bi - ai) / max(ai, bi))


# ---- planted regimes -------------------------------------------------------------------------

def planted_station(r: int):
    """Three well-separated kinds of day for station ``r``, laid out as 194-value profiles.

    The values are made up for the test by a fixed arithmetic rule; ``regime`` is the answer.
    """
    d = np.arange(365)[:, None, None]
    hr = np.arange(24)[None, :, None]
    v = np.arange(8)[None, None, :]
    regime = np.where((d[:, 0, 0] < 59) | (d[:, 0, 0] >= 334) | np.isin(d[:, 0, 0], (190, 191)), 0,
                      np.where((d[:, 0, 0] >= 151) & (d[:, 0, 0] < 243), 2, 1))
    x = (7919 * (192 * d + 8 * hr + v + 1) + 104729 * r) % 1000003
    value = np.where((hr + v) % 3 == regime[:, None, None], 100, 0) + (x * x % 1000003) % 25
    hourly = value.transpose(0, 2, 1).reshape(365, 192).astype(float)  # measure-major: 24 * v + h
    dates = np.datetime64("2025-01-01") + np.arange(365)
    months = dates.astype("datetime64[M]").astype(int) % 12 + 1
    dom = (dates - dates.astype("datetime64[M]")).astype(int) + 1
    features = np.column_stack([hourly, months, dom]).astype(float)
    return features, regime


def standardise(features):
    mean, sd = features.mean(axis=0), features.std(axis=0)
    const = features.min(axis=0) == features.max(axis=0)
    return np.where(const, 0.0, (features - mean) / np.where(const, 1.0, sd))


def test_planted_regimes_are_recovered_by_all_three_methods():
    from keyday.operators.clustering import series_candidates

    features, regime = planted_station(0)
    comp = principal_components(standardise(features))
    assert comp.n_components == 2
    days = np.arange(1, 366)
    cands = series_candidates(comp.scores, days, ("kMeans", "GMM", "HAC"), (2, 3, 4, 5), 10, 42)
    chosen = {c["algorithm"]: c for c in cands if c["selected"]}
    for method in ("kMeans", "GMM", "HAC"):
        assert chosen[method]["k"] == 3
        assert chosen[method]["labels"].tolist() == regime.tolist()
    assert chosen["kMeans"]["score"] == pytest.approx(0.988330, abs=1e-6)
