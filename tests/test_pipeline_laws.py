"""Laws the fitted jobs must obey on the real tables, checked from their returned rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyday.functions.distances import pairwise_distances, silhouette_score
from keyday.plans import sensor_queries as q

KEYS = ["sensor_id", "obs_year"]
MONTH_DAYS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


@pytest.fixture(scope="module")
def pc(spark, sf001):
    rows = q.pca_scores(spark, sf001).collect()
    out = {}
    for r in rows:
        out.setdefault((r["sensor_id"], r["obs_year"]), {})[r["day_of_year"]] = np.array(r["pc"])
    return {k: np.vstack([v[d] for d in sorted(v)]) for k, v in out.items()}


def labels_by_series(rows, count_col="k"):
    out = {}
    for r in rows:
        out.setdefault((r["sensor_id"], r["obs_year"], r[count_col]), {})[r["day_of_year"]] = r["cluster"]
    return {k: np.array([v[d] for d in sorted(v)]) for k, v in out.items()}


def test_kmeans_labels_are_fixed_points(spark, sf001, pc):
    labs = labels_by_series(q.kmeans_labels(spark, sf001).collect())
    assert labs
    for (s, y, k), lab in labs.items():
        x = pc[(s, y)]
        assert len(np.unique(lab)) == k
        first = [int(np.nonzero(lab == c)[0][0]) for c in range(k)]
        assert first == sorted(first)
        means = np.array([x[lab == c].mean(axis=0) for c in range(k)])
        d = ((x[:, None, :] - means[None]) ** 2).sum(axis=2)
        assert np.all(d[np.arange(len(x)), lab] <= d.min(axis=1) * (1 + 1e-9) + 1e-12)


def test_candidate_scores_equal_recomputed_silhouettes(spark, sf001, pc):
    for method, scores_fn, labels_fn in (("kMeans", q.kmeans_candidate_scores, q.kmeans_labels),
                                         ("HAC", q.ward_candidate_scores, q.ward_labels)):
        labs = labels_by_series(labels_fn(spark, sf001).collect())
        scores = scores_fn(spark, sf001).collect()
        per_series = {}
        for r in scores:
            x = pc[(r["sensor_id"], r["obs_year"])]
            lab = labs[(r["sensor_id"], r["obs_year"], r["k"])]
            assert r["score"] == pytest.approx(silhouette_score(x, lab, pairwise_distances(x)), abs=1e-9)
            per_series.setdefault((r["sensor_id"], r["obs_year"]), []).append(r)
        for rows in per_series.values():
            chosen = [r for r in rows if r["selected"]]
            assert len(chosen) == 1
            best = max(r["score"] for r in rows)
            assert chosen[0]["k"] == min(r["k"] for r in rows if r["score"] == best)


def test_ward_cuts_nest(spark, sf001):
    labs = labels_by_series(q.ward_labels(spark, sf001).collect())
    for (s, y, k), lab in labs.items():
        if (s, y, k - 1) in labs:
            coarse = labs[(s, y, k - 1)]
            for c in np.unique(lab):
                assert len(np.unique(coarse[lab == c])) == 1


def test_gmm_bic_formula_and_selection(spark, sf001, pc):
    rows = q.gmm_candidate_bic(spark, sf001).collect()
    for r in rows:
        p = pc[(r["sensor_id"], r["obs_year"])].shape[1]
        n = r["n"]
        assert r["n_params"] == n * p * (p + 1) // 2 + n * p + n - 1
        assert r["bic"] == pytest.approx(-2 * r["log_likelihood"] + r["n_params"] * np.log(365), rel=1e-12)
    auto = q.gmm_auto_labels(spark, sf001)
    assert auto.groupBy(*KEYS).agg(F.countDistinct("cluster").alias("c"), F.first("n").alias("n")) \
        .where("c > n").count() == 0


def test_representative_days_laws(spark, sf001):
    rep = q.combined_representative_days(spark, sf001)
    per = rep.groupBy(*KEYS, "Algorithm").agg(F.sum("Total_Days").alias("t"), F.count("*").alias("n")).collect()
    assert per and all(r["t"] == 365 and 2 <= r["n"] <= 5 for r in per)
    labels = q.cluster_days_all_methods(spark, sf001).withColumn(
        "Month", F.month(F.date_add(F.to_date(F.lit("2025-01-01")), F.col("day_of_year") - 1))).withColumn(
        "Day", F.dayofmonth(F.date_add(F.to_date(F.lit("2025-01-01")), F.col("day_of_year") - 1)))
    members = rep.join(labels.withColumnRenamed("algorithm", "Algorithm").withColumnRenamed("cluster", "Cluster"),
                       KEYS + ["Algorithm", "Cluster", "Month", "Day"], "left_anti")
    assert members.count() == 0


def test_monthly_counts_laws(spark, sf001):
    counts = q.monthly_cluster_counts(spark, sf001)
    per_month = counts.groupBy(*KEYS, "month").agg(F.sum("n_days").alias("n")).collect()
    assert all(r["n"] == MONTH_DAYS[r["month"] - 1] for r in per_month)
    assert counts.groupBy(*KEYS, "cluster").count().where("count != 12").count() == 0


def test_day_silhouettes_average_to_the_series_silhouette(spark, sf001):
    days = q.day_silhouette_values(spark, sf001).groupBy(*KEYS).agg(F.avg("s").alias("m"))
    whole = q.silhouette_given_labels(spark, sf001)
    rows = days.join(whole, KEYS).collect()
    assert rows and all(r["m"] == pytest.approx(r["silhouette"], abs=1e-12) for r in rows)


def test_report_lines_shape(spark, sf001):
    lines = q.continuity_report_lines(spark, sf001)
    rep = q.hac_representative_days(spark, sf001)
    counts = rep.groupBy(*KEYS).agg(F.count("*").alias("c")).collect()
    n_clusters = {(r["sensor_id"], r["obs_year"]): r["c"] for r in counts}
    for (s, y), c in n_clusters.items():
        got = [r["line"] for r in lines.where((F.col("sensor_id") == s) & (F.col("obs_year") == y))
               .orderBy("line_no").collect()]
        assert len(got) == 4 + 1 + 5 * c + 1
        assert got[0] == "=" * 72 and got[2] == "=" * 72 and got[3] == "" and got[4] == "## ALGORITHM: HAC"
        assert got[-1] == "-" * 72
        assert got[5].startswith("  ▶ Cluster 0: Represented by Date ")


def test_seasonal_weights(spark, sf001):
    rows = q.seasonal_representative_days(spark, sf001).collect()
    assert rows
    assert {r["Cluster"]: r["Total_Days"] for r in rows} == {0: 90, 1: 92, 2: 92, 3: 91}


def test_odd_tables_run_the_whole_pipeline(spark, odd):
    rep = q.combined_representative_days(spark, odd)
    per = rep.groupBy(*KEYS, "Algorithm").agg(F.sum("Total_Days").alias("t")).collect()
    assert all(r["t"] == 365 for r in per)
