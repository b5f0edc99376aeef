"""Continuity grading from monthly counts: hand-derived cases and an exhaustive count."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyday.constants import EXTREME_SUFFIX, STATUS_BLOCK, STATUS_INSUFFICIENT, STATUS_SINGLE, STATUS_TRANS
from keyday.operators import continuity


def counts_row(**months):
    return [int(months.get(f"m{m}", 0)) for m in range(1, 13)]


CASES = [
    ({}, STATUS_INSUFFICIENT, []),
    ({"m1": 3, "m7": 1}, STATUS_INSUFFICIENT, [1, 7]),
    ({"m6": 4}, STATUS_SINGLE, []),
    ({"m6": 30, "m7": 3}, STATUS_SINGLE + EXTREME_SUFFIX, [7]),
    ({"m1": 4, "m12": 4}, STATUS_BLOCK, []),
    ({f"m{m}": 10 for m in range(1, 13)}, STATUS_BLOCK, []),
    ({"m1": 31, "m7": 2, "m11": 20, "m12": 31}, STATUS_BLOCK + EXTREME_SUFFIX, [7]),
    ({"m4": 20, "m10": 20}, STATUS_TRANS, []),
    ({"m3": 10, "m4": 3, "m5": 10}, STATUS_TRANS + EXTREME_SUFFIX, [4]),
]


def test_small_cases(spark):
    rows = [(i, 0, counts_row(**c)) for i, (c, _, _) in enumerate(CASES)]
    wide = spark.createDataFrame(rows, "series int, cluster int, counts array<int>")
    out = {r["series"]: r for r in continuity.continuity(wide, ["series"], ()).collect()}
    for i, (_, status, extremes) in enumerate(CASES):
        assert out[i]["status"] == status, i
        assert out[i]["extreme_months"] == extremes, i


def test_gaps_example(spark):
    wide = spark.createDataFrame([(0, 0, counts_row(m1=31, m7=2, m11=20, m12=31))],
                                 "series int, cluster int, counts array<int>")
    row = continuity.continuity(wide, ["series"], ()).collect()[0]
    assert row["core_months"] == [1, 11, 12]
    assert row["gaps"] == [10] and row["n_gaps"] == 1


def test_every_set_of_core_months(spark):
    """The 4,095 non-empty sets of core months: 12 single, 121 continuous, 3,962 discontinuous."""
    sets = spark.range(1, 4096).select(
        F.col("id").alias("series"), F.lit(0).alias("cluster"),
        F.transform(F.sequence(F.lit(0), F.lit(11)),
                    lambda b: F.when(F.floor(F.col("id") / F.pow(F.lit(2), b)) % 2 == 1, F.lit(10)).otherwise(F.lit(0)))
        .alias("counts"))
    out = continuity.continuity(sets, ["series"], ()).groupBy("status").count().collect()
    got = {r["status"]: r["count"] for r in out}
    assert got == {STATUS_SINGLE: 12, STATUS_BLOCK: 121, STATUS_TRANS: 3962}


def test_threshold_column(spark):
    wide = spark.createDataFrame([(0, 0, counts_row(m1=4, m2=2), 3), (1, 0, counts_row(m1=4, m2=2), 1),
                                  (2, 0, counts_row(m1=4, m2=2), 4)],
                                 "series int, cluster int, counts array<int>, threshold int")
    out = {r["series"]: r for r in continuity.continuity(wide, ["series"], (), "threshold").collect()}
    assert out[0]["core_months"] == [1] and out[0]["extreme_months"] == [2]
    assert out[1]["core_months"] == [1, 2] and out[1]["extreme_months"] == []
    assert out[2]["core_months"] == [] and out[2]["status"] == STATUS_INSUFFICIENT
