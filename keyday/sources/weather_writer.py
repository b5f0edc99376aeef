"""Writing weather files: one text file per series, in a folder named after its keys.

A rerun of some series replaces only their files. ``read_weather_files`` returns the lines of the
files, numbered, so that ``weather_files`` can parse what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.constants import EPW_FIELDS, MEASURES
from keyday.sources.weather_files import DATA_FIELDS

#: What the format writes for a missing value, by field number.
MISSING = {9: "999999", 10: "9999", 11: "9999", 12: "9999", 16: "999999", 17: "999999", 18: "999999", 19: "9999", 22: "99",
           23: "99", 24: "9999", 25: "99999", 26: "9", 27: "999999999", 28: "999", 29: ".999", 30: "999", 31: "99", 32: "999",
           33: "999", 34: "99"}


def write_weather_files(lines: DataFrame, path: str, keys=("series",), placed: bool = False) -> None:
    """Writes rows of ``keys``, ``line_no`` and ``line`` as one file per value of ``keys``.

    ``placed`` says that the lines are partitioned by ``keys`` already, so they are written where they lie.
    """
    ordered = (lines if placed else lines.repartition(*keys)).sortWithinPartitions(*keys, "line_no")
    (ordered.select(*keys, F.col("line").alias("value")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).text(path))


def read_weather_files(spark: SparkSession, path: str, keys=("series",)) -> DataFrame:
    """The lines of written weather files: ``keys``, ``line_no`` from 1, and ``line``; none if no series was written."""
    if not set(keys) <= set(spark.read.text(path).columns):  # without a file there are no folders named after keys
        return spark.createDataFrame([], ", ".join([*(f"{key} string" for key in keys), "line_no int, line string"]))
    schema = ", ".join(["value string", *(f"{key} string" for key in keys)])
    whole = spark.read.schema(schema).text(path, wholetext=True)
    lines = whole.select(*keys, F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("_i", "line"))
    return lines.select(*keys, (F.col("_i") + 1).alias("line_no"), "line")


def data_line(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """The data line of an hour (0 to 23) from the measures' columns; all other fields are marked as missing."""
    values = {0: year, 1: month, 2: day, 3: hour + 1, 4: F.lit(60), 5: F.lit("?"),
              **{i: F.col(measure) for i, measure in zip(EPW_FIELDS, MEASURES)},
              **{i: F.lit(code) for i, code in MISSING.items()}}
    return F.concat_ws(",", *[values[i].cast("string") for i in range(DATA_FIELDS)])


def header_lines(name: Column, stations_row: dict[str, Column], comment: str) -> Column:
    """The eight header lines of a full year; commas and line breaks in texts become spaces."""
    text = lambda value: F.regexp_replace(F.coalesce(value, F.lit("-")), r"[,\r\n]", " ")
    number = lambda value: F.coalesce(value.cast("string"), F.lit(""))
    texts = [text(value) for value in (name, *(stations_row[c] for c in ("region_name", "country_code", "data_source", "wmo_code")))]
    numbers = [number(stations_row[c]) for c in ("latitude", "longitude", "utc_offset_hours", "elevation_m")]
    return F.array(F.concat_ws(",", F.lit("LOCATION"), *texts, *numbers), *map(F.lit, [
        "DESIGN CONDITIONS,0", "TYPICAL/EXTREME PERIODS,0", "GROUND TEMPERATURES,0", "HOLIDAYS/DAYLIGHT SAVINGS,No,0,0,0",
        f"COMMENTS 1,{comment}", "COMMENTS 2,", "DATA PERIODS,1,1,Data,Sunday, 1/ 1,12/31"]))
