"""A series' results depend only on its own readings: not on other series, row order or partitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from keyday.plans.feed import FeedAnalysis
from keyday.sources.tables import read_table

KEYS = ["sensor_id", "obs_year"]


def representative_rows(raw):
    f = FeedAnalysis(raw)
    rep = f.representative_days(f.labels())
    return sorted(tuple(r) for r in rep.select(*KEYS, "Algorithm", "Cluster", "Month", "Day", "Total_Days").collect())


def test_results_ignore_other_series_order_and_partitions(spark, sf001):
    raw = read_table(spark, sf001, "hourly_obs")
    full = representative_rows(raw)
    one = full[0][0]
    alone = representative_rows(raw.where(F.col("sensor_id") == one))
    assert alone == [r for r in full if r[0] == one]

    shuffled = raw.orderBy(F.rand(7)).repartition(5)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert representative_rows(shuffled) == full
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_z_scores_have_mean_zero_and_unit_deviation_or_are_zero(spark, sf001):
    z = FeedAnalysis.from_tables(spark, sf001, reuse=False).z.select(*KEYS, "z").collect()
    series = {}
    for r in z:
        series.setdefault((r["sensor_id"], r["obs_year"]), []).append(r["z"])
    assert series
    for rows in series.values():
        m = np.array(rows)
        assert m.shape == (365, 194)
        for col in m.T:
            if np.all(col == 0):
                continue
            assert abs(col.mean()) < 1e-9 and abs(col.std() - 1) < 1e-9
