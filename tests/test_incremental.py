"""Streams and stored jobs: arrival in many batches, restarts without loss or repeats, reruns."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from keyday.plans import sensor_queries
from keyday.sources.tables import read_table
from keyday.streaming import weather_files as file_streams
from tests.conftest import normalized_rows


def land_in_batches(raw, folder, n_batches=4):
    """Write the feed into ``folder`` as several files, in received_at order."""
    ordered = raw.withColumn("_b", F.ntile(n_batches).over(Window.orderBy("received_at", "sensor_id", "obs_time")))
    for b in range(1, n_batches + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"batch={b:03d}"))


def test_weather_file_stream_parses_each_file_once(spark, sf001):
    lines = read_table(spark, sf001, "weather_file_lines")
    landing = tempfile.mkdtemp(prefix="landing-")
    names = [r[0] for r in lines.select("file_name").distinct().collect()]
    for i, name in enumerate(sorted(names)):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(landing, f"f={i:03d}"))
    root = tempfile.mkdtemp(prefix="stream-")
    stream = file_streams.line_table_stream(spark, landing + "/*")
    file_streams.ingest_weather_files(stream, f"{root}/readings", f"{root}/rejects", f"{root}/ck")
    got = file_streams.read_readings(spark, f"{root}/readings")
    from keyday.sources import weather_files
    expected = weather_files.hourly_readings(lines)
    cols = expected.columns
    assert normalized_rows([r.asDict() for r in got.collect()], cols) == \
        normalized_rows([r.asDict() for r in expected.collect()], cols)
    rejects = spark.read.parquet(f"{root}/rejects").select("file_name", "reasons").collect()
    assert {r["file_name"] for r in rejects} == {r["file_name"] for r in weather_files.rejects(lines).collect()}
    # A restart on the same checkpoint parses no file again and changes nothing.
    before = sorted(map(tuple, got.collect()))
    again = file_streams.ingest_weather_files(file_streams.line_table_stream(spark, landing + "/*"),
                                              f"{root}/readings", f"{root}/rejects", f"{root}/ck")
    assert again.lastProgress is None or again.lastProgress["numInputRows"] == 0
    assert sorted(map(tuple, file_streams.read_readings(spark, f"{root}/readings").collect())) == before


def test_stored_sensor_year_days_restart_and_rerun(spark, sf001):
    raw = read_table(spark, sf001, "hourly_obs")
    root = tempfile.mkdtemp(prefix="stored-")
    table = sensor_queries.store_sensor_year_days(spark, raw, root)
    first = sorted(map(tuple, spark.read.parquet(table).drop("bucket").collect()))
    assert first
    # A restart skips every stored series and changes nothing.
    sensor_queries.store_sensor_year_days(spark, raw, root)
    assert sorted(map(tuple, spark.read.parquet(table).drop("bucket").collect())) == first
    # A rerun of one series replaces its rows and keeps all others.
    one = spark.read.parquet(table).select("sensor_id", "obs_year").distinct().limit(1)
    sensor_queries.store_sensor_year_days(spark, raw, root, rerun=one)
    assert sorted(map(tuple, spark.read.parquet(table).drop("bucket").collect())) == first
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    assert rejects and all(r["reasons"] for r in rejects)
