"""Gaussian mixture with full covariances for one series' day scores (numpy, runs inside a task).

Expectation-maximisation (Dempster, Laird and Rubin 1977) started from one seeded k-means
partition, with ``reg`` added to every covariance diagonal, Cholesky factors and log-sum-exp for
stability. Stops when the mean log-likelihood gains less than ``tol`` or after ``max_iter`` steps.
"""

from __future__ import annotations

import math

import numpy as np

from keyday.functions.kmeans import kmeans

_EPS = 10 * np.finfo(np.float64).eps


def _precision_cholesky(cov: np.ndarray) -> np.ndarray:
    d = cov.shape[0]
    jitter = 0.0
    for _ in range(8):
        try:
            low = np.linalg.cholesky(cov + jitter * np.eye(d))
            return np.linalg.inv(low).T
        except np.linalg.LinAlgError:
            jitter = 1e-6 if jitter == 0.0 else jitter * 10
    raise np.linalg.LinAlgError("covariance is not positive definite")


def _m_step(x: np.ndarray, resp: np.ndarray, reg: float):
    n, d = x.shape
    nk = resp.sum(axis=0) + _EPS
    means = (resp.T @ x) / nk[:, None]
    prec = np.empty((resp.shape[1], d, d))
    for c in range(resp.shape[1]):
        diff = x - means[c]
        cov = (resp[:, c, None] * diff).T @ diff / nk[c]
        cov.flat[:: d + 1] += reg
        prec[c] = _precision_cholesky(cov)
    return nk / n, means, prec


def _weighted_log_prob(x: np.ndarray, weights, means, prec) -> np.ndarray:
    n, d = x.shape
    out = np.empty((n, len(weights)))
    for c in range(len(weights)):
        y = (x - means[c]) @ prec[c]
        log_det = np.log(np.diag(prec[c])).sum()
        out[:, c] = -0.5 * (d * math.log(2 * math.pi) + np.einsum("ij,ij->i", y, y)) + log_det
    return out + np.log(weights)[None, :]


def _log_norm(wlp: np.ndarray) -> np.ndarray:
    top = wlp.max(axis=1, keepdims=True)
    return (top + np.log(np.exp(wlp - top).sum(axis=1, keepdims=True)))[:, 0]


def gaussian_mixture(x: np.ndarray, n: int, seed: int = 42, reg: float = 1e-6,
                     max_iter: int = 100, tol: float = 1e-3) -> tuple[np.ndarray, float]:
    """Return (labels in solver order, total log-likelihood of the data under the fit)."""
    x = np.asarray(x, dtype=np.float64)
    init = kmeans(x, n, n_init=1, seed=seed)
    resp = np.zeros((len(x), n))
    resp[np.arange(len(x)), init] = 1.0
    weights, means, prec = _m_step(x, resp, reg)
    lower = -np.inf
    for _ in range(max_iter):
        previous = lower
        wlp = _weighted_log_prob(x, weights, means, prec)
        norm = _log_norm(wlp)
        lower = float(norm.mean())
        weights, means, prec = _m_step(x, np.exp(wlp - norm[:, None]), reg)
        if abs(lower - previous) < tol:
            break
    wlp = _weighted_log_prob(x, weights, means, prec)
    return np.argmax(wlp, axis=1), float(_log_norm(wlp).sum())


def mixture_parameter_count(n: int, p: int) -> int:
    """Free parameters of an n-component full-covariance mixture in p dimensions."""
    return n * p * (p + 1) // 2 + n * p + n - 1


def bic(log_likelihood: float, n_params: int, n_points: int) -> float:
    """Bayesian information criterion (Schwarz 1978)."""
    return -2.0 * log_likelihood + n_params * math.log(n_points)


def start_mixture(x: np.ndarray, weights: np.ndarray, centres: np.ndarray, reg: float = 1e-6) -> np.ndarray:
    """A mixture as one flat array, shares then means then covariances, from the points nearest to each centre."""
    near = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    return _flat_mixture(x, np.eye(len(centres))[near] * weights[:, None], reg)


def _flat_mixture(x: np.ndarray, resp: np.ndarray, reg: float) -> np.ndarray:
    products = np.einsum("ic,ij,ik->cjk", resp, x, x, optimize=True)
    return maximised(np.concatenate([resp.sum(axis=0), (resp.T @ x).ravel(), products.ravel()]), resp.shape[1], x.shape[1], reg)


def expected(x: np.ndarray, mixture: np.ndarray, n: int) -> np.ndarray:
    """What a part of the data adds to an EM step, so that parts can be summed.

    The log-likelihood, the points for which each component is the most probable, and the sums of
    responsibilities, of points and of their products.
    """
    d = x.shape[1]
    shares, means, covariances = np.split(mixture, [n, n + n * d])
    prec = np.stack([_precision_cholesky(cov) for cov in covariances.reshape(n, d, d)])
    wlp = _weighted_log_prob(x, shares, means.reshape(n, d), prec)
    norm = _log_norm(wlp)
    resp = np.exp(wlp - norm[:, None])
    products = [((resp[:, c, None] * x).T @ x).ravel() for c in range(n)]
    return np.concatenate([[norm.sum()], np.bincount(wlp.argmax(axis=1), minlength=n), resp.sum(axis=0), (resp.T @ x).ravel(), *products])


def maximised(sums: np.ndarray, n: int, d: int, reg: float = 1e-6) -> np.ndarray:
    """The mixture that the summed responsibilities, points and products give."""
    size, points, products = np.split(sums, [n, n + n * d])
    size = size + _EPS
    means = points.reshape(n, d) / size[:, None]
    covariances = products.reshape(n, d, d) / size[:, None, None] - means[:, :, None] * means[:, None, :] + reg * np.eye(d)
    return np.concatenate([size / size.sum(), means.ravel(), covariances.ravel()])
