"""Simulation input: fixed numbers of days, matched days, detail lost, and weather files, against plain recomputation."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from keyday.constants import FEED_COLUMNS
from keyday.operators.typical_months import typical_months
from keyday.plans.feed import FeedAnalysis
from keyday.sources import weather_files
from keyday.sources.tables import job_folder
from keyday.sources.weather_writer import read_weather_files, write_weather_files


@pytest.fixture(scope="module")
def analysis(spark, sf001):
    return FeedAnalysis.from_tables(spark, sf001)


def test_typical_months_match_recomputation(spark):
    rng, rows = np.random.default_rng(5), []
    for sensor, year in [(1, 2019), (1, 2020), (2, 2019), (3, 2021)]:
        times = pd.date_range(f"{year}-01-01", f"{year}-12-31 23:00", freq="h")
        frame = pd.DataFrame({"station_id": 7, "sensor_id": sensor, "obs_time": times})
        for column in FEED_COLUMNS:
            frame[column] = np.round(rng.normal(sensor, 2, len(times)) + np.repeat(rng.normal(0, 3, len(times) // 24), 24), 1)
        rows.append(frame)
    hours = pd.concat(rows, ignore_index=True)
    hours = hours[~((hours["sensor_id"] == 2) & (hours["obs_time"] == "2019-03-05 04:00"))]  # no candidate for March
    got = {r.month: (r.obs_year, r.sensor_id) for r in typical_months(spark.createDataFrame(hours)).collect()}

    time = hours["obs_time"].dt
    hours = hours[~((time.month == 2) & (time.day == 29))]
    time = hours["obs_time"].dt
    daily = hours.groupby([time.month.rename("month"), time.year.rename("year"), "sensor_id", time.day.rename("day")])[list(FEED_COLUMNS)].mean().round(6)
    for month, pool in daily.groupby("month"):
        gaps = {}
        for (year, sensor), own in pool.groupby(["year", "sensor_id"]):
            if (month, sensor) == (3, 2):
                continue
            rest = pool.drop(index=2, level="sensor_id") if month == 3 else pool
            gaps[year, sensor] = sum(np.mean([abs((own[c] <= v).mean() - (rest[c] <= v).mean()) for v in own[c]]) for c in FEED_COLUMNS)
        assert got[month] == min(gaps, key=lambda key: (round(gaps[key], 9), key))
    assert not typical_months(spark.createDataFrame(hours[hours["obs_time"].dt.month > 1])).collect()


def test_no_weather_file_reads_back_as_no_lines(spark):
    path = job_folder(spark, "none")
    write_weather_files(spark.createDataFrame([], "series string, line_no int, line string"), path)
    assert read_weather_files(spark, path).collect() == []


def test_lines_of_files_are_not_moved_to_find_the_valid_files(spark, capsys):
    # A line made up for the test.
    lines = spark.createDataFrame([("a.epw", 1, "LOCATION,made up")], "file_name string, line_no int, line string")
    capsys.readouterr()
    weather_files.hourly_readings(lines).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
