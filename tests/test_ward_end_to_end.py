"""Ward representative days of one real series against an independent numpy computation.

The check recomputes everything from the hourly calendar rows with plain numpy: z-scores,
principal components from the covariance eigenvectors, Ward merges by recomputing cluster centres
at every step, silhouettes and medoids from full distance matrices.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyday.constants import MEASURES
from keyday.plans import sensor_queries as q


def ward_by_centres(x, k):
    clusters = [[i] for i in range(len(x))]
    centres = [x[i].copy() for i in range(len(x))]
    while len(clusters) > k:
        c = np.array(centres)
        n = np.array([len(m) for m in clusters], dtype=float)
        d2 = ((c[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        cost = n[:, None] * n[None, :] / (n[:, None] + n[None, :]) * d2
        np.fill_diagonal(cost, np.inf)
        a, b = divmod(int(np.argmin(cost)), len(clusters))
        a, b = min(a, b), max(a, b)
        merged = clusters[a] + clusters[b]
        centres[a] = x[merged].mean(axis=0)
        clusters[a] = merged
        del clusters[b], centres[b]
    labels = np.empty(len(x), dtype=int)
    for lab, members in enumerate(sorted(clusters, key=min)):
        labels[members] = lab
    return labels


def silhouette(d, labels):
    s = []
    for i in range(len(labels)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


@pytest.mark.parametrize("pick", [0, 1, 2])
def test_hac_representative_days_match_independent_numpy(spark, sf001, pick):
    cal = q.hourly_calendar(spark, sf001)
    series = sorted(tuple(r) for r in cal.select("sensor_id", "obs_year").distinct().collect())[pick]
    rows = (cal.where((F.col("sensor_id") == series[0]) & (F.col("obs_year") == series[1]))
            .orderBy("day_of_year", "hour").collect())
    days = 365
    values = np.array([[r[m] for m in MEASURES] for r in rows]).reshape(days, 24, len(MEASURES))
    month = np.array([rows[24 * d]["month"] for d in range(days)], dtype=float)
    dom = np.array([rows[24 * d]["day_of_month"] for d in range(days)], dtype=float)
    features = np.column_stack([values.transpose(0, 2, 1).reshape(days, -1), month, dom])
    const = features.max(axis=0) == features.min(axis=0)
    sd = features.std(axis=0)
    z = np.where(const, 0.0, (features - features.mean(axis=0)) / np.where(const, 1.0, sd))

    cov = np.cov(z.T)
    eig, vec = np.linalg.eigh(cov)
    eig, vec = eig[::-1], vec[:, ::-1]
    p = int(np.argmax(np.cumsum(eig) / eig.sum() > 0.95)) + 1
    x = (z - z.mean(axis=0)) @ vec[:, :p]

    dx = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    best = None
    for k in (2, 3, 4, 5):
        labels = ward_by_centres(x, k)
        score = silhouette(dx, labels)
        if best is None or score > best[0]:
            best = (score, k, labels)
    _, k, labels = best

    dz = np.sqrt(((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2))
    expected = []
    for c in range(k):
        members = np.nonzero(labels == c)[0]
        mean = dz[np.ix_(members, members)].mean(axis=1)
        medoid = members[np.nonzero(mean <= mean.min() * (1 + 1e-9))[0][0]]
        expected.append((c, int(month[medoid]), int(dom[medoid]), len(members)))

    got = (q.hac_representative_days(spark, sf001)
           .where((F.col("sensor_id") == series[0]) & (F.col("obs_year") == series[1]))
           .orderBy("Cluster").collect())
    assert [(r["Cluster"], r["Month"], r["Day"], r["Total_Days"]) for r in got] == expected
