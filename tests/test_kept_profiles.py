"""Steps that share one table of profiles read it instead of cleaning the readings again."""

from __future__ import annotations

from keyday.constants import MEASURES
from keyday.plans.feed import KEYS, SeriesAnalysis


def test_seasons_come_from_the_kept_profiles(spark, capsys):
    # Readings made up for the test.
    rows = [(1, 2019, day, hour, month, 1, *[float(day + hour)] * len(MEASURES)) for day, month in ((1, 1), (121, 5)) for hour in range(24)]
    schema = "sensor_id long, obs_year int, day_of_year int, hour int, month int, day_of_month int, "
    analysis = SeriesAnalysis(spark.createDataFrame(rows, schema + ", ".join(f"{name} double" for name in MEASURES)), KEYS)
    capsys.readouterr()
    analysis.seasons.explain()
    assert "InMemoryTableScan" in capsys.readouterr().out
    assert {(r["day_of_year"], r["cluster"]) for r in analysis.seasons.collect()} == {(1, 0), (121, 1)}
    analysis.z.unpersist()


def test_readings_come_from_the_kept_profiles(spark, capsys):
    # Readings made up for the test.
    rows = [(1, 2019, day, hour, 1, day, *[float(100 * at + day + hour) for at in range(len(MEASURES))]) for day in (1, 2) for hour in range(24)]
    schema = "sensor_id long, obs_year int, day_of_year int, hour int, month int, day_of_month int, "
    analysis = SeriesAnalysis(spark.createDataFrame(rows, schema + ", ".join(f"{name} double" for name in MEASURES)), KEYS)
    capsys.readouterr()
    analysis.hours.explain()
    assert "InMemoryTableScan" in capsys.readouterr().out
    assert sorted(map(tuple, analysis.hours.select(*analysis.calendar.columns).collect())) == rows
    analysis.z.unpersist()
