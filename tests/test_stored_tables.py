"""Stored tables stay true after reruns, and jobs survive tables in part files and unreadable numbers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from keyday.sources import weather_files
from keyday.sources.tables import read_table


def test_over_long_integers_reject_one_file_only(spark, sf0001):
    lines = read_table(spark, sf0001, "weather_file_lines")
    names = [r.file_name for r in weather_files.hourly_readings(lines).join(
        weather_files.inventory(lines), "series").select("file_name").distinct().orderBy("file_name").collect()]

    def with_field(i: int, file_name: str):
        fields = F.split("line", ",")
        changed = F.array_join(F.concat(F.slice(fields, 1, i), F.array(F.lit("99999999999")), F.slice(fields, i + 2, 40)), ",")
        return F.when((F.col("file_name") == file_name) & (F.col("line_no") == 20), changed).otherwise(F.col("line"))

    month = lines.withColumn("line", with_field(1, names[0]))
    found = {r.file_name: r.reasons for r in weather_files.rejects(month).collect()}
    assert "bad_calendar" in found[names[0]]
    assert weather_files.hourly_readings(month).select("series").distinct().count() == len(names) - 1
    year = lines.withColumn("line", with_field(0, names[0]))
    assert weather_files.hourly_readings(year).where("source_year is null").count() == 1
