"""EnergyPlus weather (EPW) files as a distributed table of lines.

A folder of weather files is read into (file_name, line_no, line) with a fixed schema: every
file is one whole-text record split into numbered lines, so line numbers are exact and each line
keeps its source file. Everything after that is column expressions and per-file aggregates.

A weather file has eight header lines, then one 35-field comma-separated row per hour:
0 year, 1 month, 2 day, 3 hour 1..24, then the measures at the fields in ``EPW_FIELDS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.constants import EPW_FIELDS, MEASURES

LINES_SCHEMA = "file_name string, line_no int, line string"
HEADER_LINES = 8
DATA_FIELDS = 35
HOURS_PER_YEAR = 8760
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


def scan_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read every file of ``folder`` matching ``pattern`` as numbered lines, keeping its file name.

    Each file becomes one record (``wholetext``), which bounds a task by one file, never by the
    folder. Line endings are split on line feed only, so a carriage return stays on its line, as
    in the stored lines table.
    """
    text = (spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
            .select(F.col("_metadata.file_name").alias("_raw_name"), "value"))
    name = F.url_decode(F.regexp_replace(F.col("_raw_name"), r"\+", "%2B"))
    lines = text.select(name.alias("file_name"),
                        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("_i", "line"))
    return lines.select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def series_name(file_name: Column) -> Column:
    """The file name without its last extension: the text before the last dot."""
    return F.regexp_extract(file_name, r"^(.*)\.[^.]*$", 1)


def epw_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``.epw`` files only (case-sensitive), with ``series`` and the trailing CR removed."""
    return (lines.where(F.col("file_name").endswith(".epw"))
            .select("file_name", series_name(F.col("file_name")).alias("series"), "line_no",
                    F.regexp_replace("line", "\r$", "").alias("line")))


def inventory(lines: DataFrame) -> DataFrame:
    """One row per weather file: file_name, series and its number of lines."""
    return epw_lines(lines).groupBy("file_name", "series").agg(F.count(F.lit(1)).alias("n_lines"))


def _line_checks(lines: DataFrame) -> DataFrame:
    """Every line of every weather file with its fields and per-line checks (no shuffle)."""
    base = epw_lines(lines)
    fields = F.split("line", ",", -1)
    parsed = base.select("*", fields.alias("_f"), F.size(fields).alias("_nf"))
    is_data = (F.col("line_no") > HEADER_LINES) & (F.col("line") != "")
    whole = F.col("_nf") == DATA_FIELDS

    def field(i: int) -> Column:
        return F.trim(F.get(F.col("_f"), i))

    numeric = F.lit(True)
    for i in EPW_FIELDS:
        numeric = numeric & field(i).rlike(_DECIMAL)
    month, day, hour = (F.when(field(i).rlike(_INTEGER), field(i).try_cast("int")) for i in (1, 2, 3))
    # Non-leap calendar; any non-leap year gives the same ordinals.
    date = F.try_make_timestamp_ntz(F.lit(2025), month, day, F.lit(0), F.lit(0), F.lit(0))
    date_ok = date.isNotNull() & hour.between(1, 24)
    return parsed.select(
        "file_name", "series", "line_no", "line", "_f",
        is_data.alias("is_data"),
        (is_data & whole).alias("is_row"),
        (is_data & whole & ~numeric).alias("bad_number"),
        (is_data & whole & ~date_ok).alias("bad_date"),
        F.when(is_data & whole & date_ok, F.struct(month.alias("m"), day.alias("d"), hour.alias("h")))
        .alias("mdh"),
        F.when(F.col("line_no") == 1, F.col("line").startswith("LOCATION,")).alias("header_ok"),
    )


def file_status(lines: DataFrame) -> DataFrame:
    """Per weather file: series and the sorted list of reasons it cannot give a full year.

    Every test is an aggregate that copies of a line (rows equal in file and line number) cannot
    change: flags take a maximum, counts count distinct line numbers. The aggregates combine
    partial results, and the distinct counts are spread over line numbers, so a file of any size
    never lands whole in one task.
    """
    p = _line_checks(lines)
    agg = p.groupBy("file_name", "series").agg(
        F.max(F.coalesce(F.col("header_ok"), F.lit(False))).alias("_header"),
        F.count_distinct(F.when(F.col("is_data"), F.col("line_no"))).alias("_n_data"),
        F.max(F.col("is_data") & ~F.col("is_row")).alias("_short"),
        F.max("bad_number").alias("_bad_number"),
        F.max("bad_date").alias("_bad_date"),
        F.count_distinct(F.when(F.col("mdh").isNotNull(), F.col("line_no"))).alias("_n_mdh"),
        F.count_distinct("mdh").alias("_n_mdh_distinct"),
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("_bad_date"), F.lit("bad_calendar")),
        F.when(~F.col("_header"), F.lit("bad_header")),
        F.when(F.col("_short"), F.lit("field_count")),
        F.when(F.col("_bad_number"), F.lit("non_numeric")),
        F.when(F.col("_n_mdh") > F.col("_n_mdh_distinct"), F.lit("repeated_hour")),
        F.when(F.col("_n_data") != HOURS_PER_YEAR, F.lit("row_count")),
    ))
    return agg.select("file_name", "series", reasons.alias("reasons"))


def rejects(lines: DataFrame) -> DataFrame:
    """Weather files that cannot give a full year, with every reason."""
    return file_status(lines).where(F.size("reasons") > 0)


def hourly_readings(lines: DataFrame) -> DataFrame:
    """The hourly rows of every valid weather file, keyed by series, day of year and hour.

    Only the numbers of valid files (8,760 rows each) are hash-partitioned by series, where copies
    of a line are dropped without a further shuffle; the days and fits after that run inside
    this partitioning. The names of the valid files are sent to the lines, which stay where they are until then.
    """
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    valid = file_status(lines).where(F.size("reasons") == 0).select("file_name")

    def field(i: int) -> Column:
        return F.trim(F.get(F.col("_f"), i))

    month, day = field(1).try_cast("int"), field(2).try_cast("int")
    date = F.try_make_timestamp_ntz(F.lit(2025), month, day, F.lit(0), F.lit(0), F.lit(0))
    rows = _line_checks(lines).where("is_row").join(F.broadcast(valid), "file_name", "left_semi").select(
        "series", "file_name", "line_no",
        F.dayofyear(date).alias("day_of_year"),
        (field(3).try_cast("int") - 1).alias("hour"),
        month.alias("month"),
        day.alias("day_of_month"),
        F.when(field(0).rlike(_INTEGER), field(0).try_cast("int")).alias("source_year"),
        *[field(i).try_cast("double").alias(m) for m, i in zip(MEASURES, EPW_FIELDS)],
    )
    return rows.repartition(n, "series").dropDuplicates(["series", "file_name", "line_no"]).drop("file_name", "line_no")


def location_headers(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """The LOCATION header of every weather file, matched to the station catalogue by WMO code."""
    first = (epw_lines(lines).where((F.col("line_no") == 1) & F.col("line").startswith("LOCATION,"))
             .dropDuplicates(["file_name"]))  # copies of line 1 give one header
    f = F.split("line", ",", -1)

    def text(i: int) -> Column:
        return F.get(f, i)

    def number(i: int) -> Column:
        v = F.trim(F.get(f, i))
        return F.when(v.rlike(_DECIMAL), v.cast("double"))

    headers = first.select(
        "file_name", "series", text(1).alias("city"), text(2).alias("region"), text(3).alias("country"),
        text(4).alias("source"), text(5).alias("wmo_code"), number(6).alias("latitude"),
        number(7).alias("longitude"), number(8).alias("utc_offset_hours"), number(9).alias("elevation_m"))
    codes = stations.where(F.col("wmo_code").isNotNull() & (F.col("wmo_code") != "-")).groupBy("wmo_code").agg(
        F.count(F.lit(1)).alias("matched_stations"), F.min("station_id").alias("_station_id"))
    out = headers.join(codes, "wmo_code", "left")
    n = F.coalesce(F.col("matched_stations"), F.lit(0)).cast("long")
    return out.select("file_name", "series", "city", "region", "country", "source", "wmo_code",
                      "latitude", "longitude", "utc_offset_hours", "elevation_m",
                      n.alias("matched_stations"),
                      F.when(n == 1, F.col("_station_id")).alias("station_id"))
