"""Laws of the jobs without reference SQL, checked from their rows or against plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyday.constants import EXTREME_SUFFIX, MEASURES, STATUS_BLOCK, STATUS_INSUFFICIENT, STATUS_SINGLE, STATUS_TRANS
from keyday.functions.distances import silhouette_score
from keyday.plans import request_queries, sensor_queries as q

KEYS = ["sensor_id", "obs_year"]
MONTH_OF_DAY = np.array([(np.datetime64("2025-01-01") + d).astype("datetime64[M]").astype(int) % 12 + 1
                         for d in range(365)])


def by_series(rows, value):
    out = {}
    for r in rows:
        out.setdefault((r["sensor_id"], r["obs_year"]), {})[r["day_of_year"]] = r[value]
    return out


@pytest.fixture(scope="module")
def pc(spark, sf001):
    return {k: np.vstack([v[d] for d in sorted(v)])
            for k, v in by_series(q.pca_scores(spark, sf001).collect(), "pc").items()}


def test_season_silhouette_matches_numpy(spark, sf001, pc):
    for r in q.silhouette_given_labels(spark, sf001).collect():
        labels = np.floor((MONTH_OF_DAY % 12) / 3).astype(int)
        assert r["silhouette"] == pytest.approx(silhouette_score(pc[(r["sensor_id"], r["obs_year"])], labels), abs=1e-9)


def test_pca_loadings_orthonormal_and_count_minimal(spark, sf001):
    loads = {}
    for r in q.pca_loadings(spark, sf001).collect():
        loads.setdefault((r["sensor_id"], r["obs_year"]), []).append((r["component"], np.array(r["loading"])))
    for rows in loads.values():
        m = np.array([v for _, v in sorted(rows, key=lambda t: t[0])])
        assert np.allclose(m @ m.T, np.eye(len(m)), atol=1e-9)
        assert all(row[np.argmax(np.abs(row))] > 0 for row in m)
    var = q.pca_explained_variance(spark, sf001).collect()
    per = {}
    for r in var:
        per.setdefault((r["sensor_id"], r["obs_year"]), []).append(r)
    for rows in per.values():
        rows.sort(key=lambda r: r["component"])
        assert rows[-1]["cumulative_ratio"] > 0.95
        assert len(rows) == 1 or rows[-2]["cumulative_ratio"] <= 0.95
        assert all(r["n_components"] == len(rows) for r in rows)


def test_auto_labels_are_the_selected_candidates(spark, sf001):
    scores = q.kmeans_candidate_scores(spark, sf001).where("selected").select(*KEYS, "k", "score")
    auto = q.kmeans_auto_labels(spark, sf001)
    every = q.kmeans_labels(spark, sf001)
    joined = auto.join(scores, KEYS + ["k"]).join(every.withColumnRenamed("cluster", "c2"), KEYS + ["k", "day_of_year"])
    assert joined.count() == auto.count()
    assert joined.where(F.col("cluster") != F.col("c2")).count() == 0
    days = q.kmeans_days_with_score(spark, sf001).join(scores.withColumnRenamed("score", "s"), KEYS + ["k"]).collect()
    for r in days:
        assert len(r["clusters"]) == 365 and len(set(r["clusters"])) == r["k"]
        assert r["score"] == round(r["s"], 2) or abs(r["score"] - r["s"]) <= 0.005 + 1e-12


def test_cross_tabulation_and_chosen_k_sums(spark, sf001):
    cross = q.method_cross_tabulation(spark, sf001)
    sums = cross.groupBy(*KEYS, "method_a", "method_b").agg(F.sum("n_days").alias("n")).collect()
    assert sums and all(r["n"] == 365 for r in sums)
    n_series = q.hac_representative_days(spark, sf001).select(*KEYS).distinct().count()
    per_alg = q.chosen_k_summary(spark, sf001).groupBy("algorithm").agg(F.sum("n_series").alias("n")).collect()
    assert {r["algorithm"]: r["n"] for r in per_alg} == {"kMeans": n_series, "GMM": n_series, "HAC": n_series}


def test_weather_outputs_against_plain_python(spark, sf001):
    cal = q.hourly_calendar(spark, sf001).collect()
    labels = by_series(q.ward_auto_labels(spark, sf001).collect(), "cluster")
    readings = {}
    for r in cal:
        readings.setdefault((r["sensor_id"], r["obs_year"]), {})[(r["day_of_year"], r["hour"])] = r
    means = {(r["sensor_id"], r["obs_year"], r["cluster"], r["measure"], r["hour"]): r
             for r in q.cluster_mean_profiles(spark, sf001).collect()}
    rep = q.hac_representative_days(spark, sf001).collect()
    errors = {(r["sensor_id"], r["obs_year"], r["measure"]): r for r in q.representation_error(spark, sf001).collect()}
    hours = q.representative_day_hourly_weather(spark, sf001).collect()
    for key, lab in labels.items():
        read = readings[key]
        for c in set(lab.values()):
            members = [d for d, v in lab.items() if v == c]
            for m in MEASURES:
                for h in (0, 13):
                    expected = np.mean([read[(d, h)][m] for d in members])
                    got = means[key + (c, m, h)]
                    assert got["mean_value"] == pytest.approx(expected) and got["n_days"] == len(members)
        series_rep = [r for r in rep if (r["sensor_id"], r["obs_year"]) == key]
        for m in MEASURES:
            annual = np.mean([v[m] for v in read.values()])
            weighted = 0.0
            for r in series_rep:
                day = [d for d in range(1, 366) if MONTH_OF_DAY[d - 1] == r["Month"]
                       and (np.datetime64("2025-01-01") + d - 1).astype(object).day == r["Day"]][0]
                weighted += r["Total_Days"] * np.mean([read[(day, h)][m] for h in range(24)])
            e = errors[key + (m,)]
            assert e["annual_mean"] == pytest.approx(annual) and e["weighted_mean"] == pytest.approx(weighted / 365)
        series_hours = [r for r in hours if (r["sensor_id"], r["obs_year"]) == key]
        assert len(series_hours) == 24 * len(series_rep)
        assert sum(r["weight"] for r in series_hours) == 24 * 365


def expected_status(counts, t=3):
    core = [m for m in range(1, 13) if counts[m - 1] > t]
    extreme = [m for m in range(1, 13) if 1 <= counts[m - 1] <= t]
    if not core:
        return STATUS_INSUFFICIENT, extreme
    if len(core) == 1:
        base = STATUS_SINGLE
    else:
        steps = [b - a for a, b in zip(core, core[1:])] + [core[0] + 12 - core[-1]]
        base = STATUS_BLOCK if sum(s > 1 for s in steps) <= 1 else STATUS_TRANS
    return (base + EXTREME_SUFFIX if extreme else base), extreme


def test_continuity_of_every_method_follows_the_labels(spark, sf001):
    labels = q.cluster_days_all_methods(spark, sf001).collect()
    counts = {}
    for r in labels:
        key = (r["sensor_id"], r["obs_year"], r["algorithm"], r["cluster"])
        counts.setdefault(key, [0] * 12)[MONTH_OF_DAY[r["day_of_year"] - 1] - 1] += 1
    rows = q.continuity_status_all_methods(spark, sf001).collect()
    assert len(rows) == len(counts)
    for r in rows:
        status, extreme = expected_status(counts[(r["sensor_id"], r["obs_year"], r["algorithm"], r["cluster"])])
        assert r["status"] == status and r["extreme_months"] == extreme
    summary = {r["status"]: r for r in q.continuity_status_summary(spark, sf001).collect()}
    hac = [r for r in rows if r["algorithm"] == "HAC"]
    assert sum(s["n_clusters"] for s in summary.values()) == len(hac)
    extreme_days = q.extreme_event_days(spark, sf001).collect()
    per = {}
    for r in extreme_days:
        per.setdefault((r["sensor_id"], r["obs_year"], r["cluster"], r["month"]), []).append(r["month_count"])
    for v in per.values():
        assert len(v) == v[0]


def test_radar_ring_closes(spark, sf001):
    pts = q.seasonal_radar_profile(spark, sf001).collect()
    ring = {}
    for r in pts:
        ring.setdefault((r["sensor_id"], r["obs_year"], r["cluster"]), {})[r["point"]] = r
    for p in ring.values():
        assert sorted(p) == list(range(13))
        assert p[0]["n_days"] == p[12]["n_days"] and p[0]["month"] == p[12]["month"] == 1
        assert p[3]["angle"] == pytest.approx(np.pi / 2)


def test_requested_analyses_follow_each_requests_threshold(spark, sf001):
    norm = {r["request_id"]: r for r in request_queries.request_method_normalization(spark, sf001).collect()}
    rows = request_queries.requested_analyses(spark, sf001).collect()
    assert rows
    for r in rows:
        req = norm[r["request_id"]]
        assert req["status"] == "ok" and r["Algorithm"] in req["methods_clean"]
    per = {}
    for r in rows:
        per.setdefault((r["request_id"], r["Algorithm"]), []).append(r["Total_Days"])
    assert all(sum(v) == 365 for v in per.values())


def test_request_statuses_are_kept_as_a_side_output(spark, sf001):
    import tempfile

    from keyday.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="requests-")
    requests = read_table(spark, sf001, "analysis_requests")
    served = request_queries.serve_requests(spark, requests, read_table(spark, sf001, "weather_file_lines"),
                                            read_table(spark, sf001, "hourly_obs"), root)
    served.count()
    status = spark.read.parquet(f"{root}/request_status")
    expected = request_queries.request_method_normalization(spark, sf001)
    cols = ["request_id", "status", "threshold"]
    assert sorted(map(tuple, status.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))
