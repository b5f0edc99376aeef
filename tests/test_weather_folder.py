"""A real folder of weather files: scanning, validation, parsing and the folder job's outputs."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from keyday.sources import weather_files

HEADER = [
    # A made-up location header and the other seven header lines of the format.
    "LOCATION,Testville,-,XXX,synthetic,000000,-33.9,151.2,10.0,6.0",
    "DESIGN CONDITIONS,0",
    "TYPICAL/EXTREME PERIODS,0",
    "GROUND TEMPERATURES,0",
    "HOLIDAYS/DAYLIGHT SAVINGS,No,0,0,0",
    "COMMENTS 1,a",
    "COMMENTS 2,b",
    "DATA PERIODS,1,1,Data,Sunday,1/1,12/31",
]


def data_row(year, month, day, hour, seed):
    # Weather values made up for the test from a smooth rule plus a small wobble.
    doy = (dt.date(2025, month, day) - dt.date(2025, 1, 1)).days if (month, day) != (2, 29) else 59
    season = math.cos(2 * math.pi * (doy - 15 + seed * 40) / 365)
    sun = max(0.0, math.sin(math.pi * (hour - 6) / 12))
    dbt = round(15 + 10 * season + 6 * sun + ((doy * 7 + hour * 3 + seed) % 11) / 10, 1)
    dpt = round(dbt - 5 - ((doy + hour) % 5), 1)
    rh = 40 + (doy * 3 + hour) % 50
    ghr = int(700 * sun * (0.6 + 0.4 * season))
    dnr = int(500 * sun)
    dhr = int(150 * sun)
    wd = (doy * 13 + hour * 7 + seed) % 360
    ws = round(((doy + 3 * hour) % 70) / 10, 1)
    fields = [str(year), str(month), str(day), str(hour), "60", "?9?9?9?9E0?9?9?9",
              str(dbt), str(dpt), str(rh), "101325", "0", "0", "300", str(ghr), str(dnr), str(dhr),
              "0", "0", "0", "0", str(wd), str(ws), "5", "5", "20.0", "77777", "9", "999999999",
              "0", "0.1", "0", "88", "0.2", "0.0", "1.0"]
    return fields


def year_rows(seed, leap=False):
    rows = []
    start = dt.date(2024 if leap else 2025, 1, 1)
    days = 366 if leap else 365
    for i in range(days):
        d = start + dt.timedelta(days=i)
        for h in range(1, 25):
            rows.append(data_row(1999 + d.month % 2, d.month, d.day, h, seed))
    return rows


def write_file(folder, name, rows, crlf=False):
    end = "\r\n" if crlf else "\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(end.join(HEADER + [",".join(r) for r in rows]) + end)


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="epw-folder-")
    write_file(path, "my site.v2.epw", year_rows(1))
    write_file(path, "a+b.epw", year_rows(2), crlf=True)
    write_file(path, "Zürich [x].epw", year_rows(3))
    write_file(path, "leap.epw", year_rows(4, leap=True))
    write_file(path, "short.epw", year_rows(5)[:-1])
    repeated = year_rows(6)
    repeated[10] = list(repeated[9])
    write_file(path, "repeat.epw", repeated)
    bad = year_rows(7)
    bad[100][6] = "abc"
    write_file(path, "bad value.epw", bad)
    write_file(path, "upper.EPW", year_rows(8))
    with open(os.path.join(path, "notes.txt"), "w") as f:
        f.write("not a weather file\n")
    return path


@pytest.fixture(scope="module")
def lines(spark, folder):
    return weather_files.scan_folder(spark, folder).persist()


def test_inventory_names_series_after_files(lines):
    inv = {r["file_name"]: r for r in weather_files.inventory(lines).collect()}
    assert set(inv) == {"my site.v2.epw", "a+b.epw", "Zürich [x].epw", "leap.epw", "short.epw",
                        "repeat.epw", "bad value.epw"}
    assert inv["my site.v2.epw"]["series"] == "my site.v2"
    assert inv["a+b.epw"]["series"] == "a+b"
    assert inv["my site.v2.epw"]["n_lines"] == 8 + 8760


def test_rejects_with_every_reason(lines):
    rej = {r["file_name"]: r["reasons"] for r in weather_files.rejects(lines).collect()}
    assert rej == {
        "leap.epw": ["bad_calendar", "row_count"],
        "short.epw": ["row_count"],
        "repeat.epw": ["repeated_hour"],
        "bad value.epw": ["non_numeric"],
    }


def test_parse_gives_one_row_per_hour(lines):
    parsed = weather_files.hourly_readings(lines)
    counts = {r["series"]: r["count"] for r in parsed.groupBy("series").count().collect()}
    assert counts == {"my site.v2": 8760, "a+b": 8760, "Zürich [x]": 8760}
    keys = parsed.groupBy("series", "day_of_year", "hour").count().where("count > 1").count()
    assert keys == 0
    first = parsed.where((F.col("series") == "a+b") & (F.col("day_of_year") == 1) & (F.col("hour") == 0)).collect()[0]
    expected = data_row(1999 + 1, 1, 1, 1, 2)
    assert first["DBT"] == float(expected[6]) and first["WD"] == float(expected[20])
    assert first["WS"] == float(expected[21]) and first["source_year"] == 2000


def test_crlf_file_parses_like_lf(spark, lines):
    parsed = weather_files.hourly_readings(lines)
    a = parsed.where(F.col("series") == "a+b").drop("series")
    assert a.where(F.col("WS").isNull()).count() == 0


def test_location_header(spark, lines):
    stations = spark.createDataFrame([(1, "000000"), (2, "000000"), (3, "123456")],
                                     "station_id long, wmo_code string")
    rows = {r["file_name"]: r for r in weather_files.location_headers(lines, stations).collect()}
    r = rows["my site.v2.epw"]
    assert (r["city"], r["region"], r["wmo_code"], r["latitude"], r["elevation_m"]) == ("Testville", "-", "000000",
                                                                                          -33.9, 6.0)
    assert r["matched_stations"] == 2 and r["station_id"] is None


def test_landing_folder_stream_parses_whole_files(spark, folder, lines):
    from keyday.streaming import weather_files as file_streams

    root = tempfile.mkdtemp(prefix="epw-stream-")
    stream = file_streams.folder_file_stream(spark, folder)
    file_streams.ingest_weather_files(stream, f"{root}/readings", f"{root}/rejects", f"{root}/ck")
    got = file_streams.read_readings(spark, f"{root}/readings")
    expected = weather_files.hourly_readings(lines)
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    rejected = {r["file_name"] for r in spark.read.parquet(f"{root}/rejects").collect()}
    assert rejected == {"leap.epw", "short.epw", "repeat.epw", "bad value.epw"}


def test_copied_lines_change_nothing(spark, lines):
    doubled = lines.unionByName(lines)
    assert sorted(map(tuple, weather_files.rejects(doubled).collect())) == \
        sorted(map(tuple, weather_files.rejects(lines).collect()))
    a = weather_files.hourly_readings(lines)
    b = weather_files.hourly_readings(doubled)
    assert b.count() == a.count() and sorted(map(tuple, b.collect())) == sorted(map(tuple, a.collect()))
    stations = spark.createDataFrame([(1, "000000")], "station_id long, wmo_code string")
    assert weather_files.location_headers(doubled, stations).count() == \
        weather_files.location_headers(lines, stations).count()
