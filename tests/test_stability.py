"""Agreement indices against a brute-force pair count; the shifted chain without shift is the plain one."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyday.operators import agreement
from keyday.plans.feed import KEYS, FeedAnalysis, SeriesAnalysis
from keyday.plans.stability_queries import _shifted_calendar
from keyday.sources.tables import read_table


def brute_force(a, b):
    n = len(a)
    same = sum(1 for i, j in itertools.combinations(range(n), 2) if (a[i] == a[j]) == (b[i] == b[j]))
    return same / (n * (n - 1) / 2)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2)), min_size=5, max_size=40))
def test_rand_index_matches_pair_count(spark, pairs):
    a = [p[0] for p in pairs]
    b = [p[1] for p in pairs]
    df = spark.createDataFrame([(0, x, y) for x, y in pairs], "k int, cluster_a int, cluster_b int")
    cont = df.groupBy("k", "cluster_a", "cluster_b").agg(F.count("*").alias("n_days"))
    row = agreement.rand_indices(cont, ["k"]).collect()[0]
    assert row["n_days"] == len(pairs)
    assert row["rand_index"] == pytest.approx(brute_force(a, b))


def test_identical_partitions_agree_fully(spark):
    df = spark.createDataFrame([(0, i % 3, (i % 3) + 10, 1) for i in range(30)],
                               "k int, cluster_a int, cluster_b int, n_days long")
    row = agreement.rand_indices(df, ["k"]).collect()[0]
    assert row["rand_index"] == pytest.approx(1.0) and row["adjusted_rand_index"] == pytest.approx(1.0)


def test_shift_with_no_instantaneous_measure_changes_nothing(spark, sf001):
    raw = read_table(spark, sf001, "hourly_obs")
    none = read_table(spark, sf001, "weather_measures").withColumn("instantaneous", F.lit(False))
    shifted = SeriesAnalysis(_shifted_calendar(raw, none), KEYS)
    plain = FeedAnalysis(raw)
    cols = KEYS + ["day_of_year", "features"]
    a = sorted(map(tuple, plain.profiles.select(*cols).collect()))
    b = sorted(map(tuple, shifted.profiles.select(*cols).collect()))
    assert a == b


def test_file_vs_sensor_rand_index_matches_pair_count(spark, sf001):
    from keyday.plans.feed import FileAnalysis
    from keyday.plans.stability_queries import file_vs_sensor_comparison

    rows = file_vs_sensor_comparison(spark, sf001).collect()
    assert rows
    file_labels = {(r["series"], r["day_of_year"]): r["cluster"] for r in
                   FileAnalysis.from_tables(spark, sf001).labels(["HAC"]).collect()}
    sensor_labels = {(r["sensor_id"], r["obs_year"], r["day_of_year"]): r["cluster"] for r in
                     FeedAnalysis.from_tables(spark, sf001).labels(["HAC"]).collect()}
    for r in rows:
        a = [file_labels[(r["series"], d)] for d in range(1, 366)]
        b = [sensor_labels[(r["sensor_id"], r["obs_year"], d)] for d in range(1, 366)]
        assert r["rand_index"] == pytest.approx(brute_force(a, b))
        assert r["file_k"] == len(set(a)) and r["sensor_k"] == len(set(b))


def test_file_vs_sensor_comparison_cleans_the_readings_once(spark, sf001):
    from keyday.plans.stability_queries import file_vs_sensor_comparison

    plan = file_vs_sensor_comparison(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # The readings are partitioned by series inside the kept profiles only, which this plan shows as a relation in memory.
    assert "InMemoryRelation" in plan
    assert not [line for line in plan.splitlines() if "RepartitionByExpression" in line]
