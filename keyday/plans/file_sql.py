r"""Reference SQL (DuckDB) for the weather-file jobs whose result SQL can state exactly."""

from __future__ import annotations

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"


def _int_field(i: int) -> str:
    """0-based field ``i`` of the split line as an integer, or NULL."""
    return (f"CASE WHEN regexp_full_match(trim(f[{i + 1}]), '{_INTEGER}') "
            f"THEN TRY_CAST(trim(f[{i + 1}]) AS INTEGER) END")


_NUMERIC = " AND ".join(f"regexp_full_match(trim(f[{i + 1}]), '{_DECIMAL}')" for i in (6, 7, 8, 13, 14, 15, 20, 21))

_LINES = r"""
_l AS (
  SELECT file_name, regexp_extract(file_name, '^(.*)\.[^.]*$', 1) AS series, line_no,
         regexp_replace(line, '\r$', '') AS line
  FROM weather_file_lines WHERE suffix(file_name, '.epw')),
_f AS (
  SELECT *, string_split(line, ',') AS f, len(string_split(line, ',')) AS nf,
         line_no > 8 AND line <> '' AS is_data
  FROM _l)"""

_CHECKS = _LINES + f""",
_c AS (
  SELECT *, is_data AND nf = 35 AS is_row,
         {_int_field(1)} AS m, {_int_field(2)} AS d, {_int_field(3)} AS h
  FROM _f),
_k AS (
  SELECT *,
         is_row AND NOT ({_NUMERIC}) AS bad_number,
         is_row AND NOT (TRY_CAST(printf('2025-%02d-%02d', m, d) AS DATE) IS NOT NULL AND m BETWEEN 1 AND 12
                         AND d BETWEEN 1 AND 31 AND h BETWEEN 1 AND 24) AS bad_date
  FROM _c),
_status AS (
  SELECT file_name, any_value(series) AS series,
         list_filter([
           CASE WHEN bool_or(coalesce(bad_date, false)) THEN 'bad_calendar' END,
           CASE WHEN NOT coalesce(bool_or(line_no = 1 AND starts_with(line, 'LOCATION,')), false) THEN 'bad_header' END,
           CASE WHEN bool_or(is_data AND NOT is_row) THEN 'field_count' END,
           CASE WHEN bool_or(coalesce(bad_number, false)) THEN 'non_numeric' END,
           CASE WHEN count(CASE WHEN is_row AND NOT bad_date THEN [m, d, h] END)
                     > count(DISTINCT CASE WHEN is_row AND NOT bad_date THEN [m, d, h] END) THEN 'repeated_hour' END,
           CASE WHEN count(*) FILTER (WHERE is_data) <> 8760 THEN 'row_count' END],
           lambda x: x IS NOT NULL) AS reasons
  FROM _k GROUP BY file_name)"""

EPW_FILE_INVENTORY = "WITH" + _LINES + """
SELECT file_name, any_value(series) AS series, count(*) AS n_lines FROM _l GROUP BY file_name"""

EPW_FILE_REJECTS = "WITH" + _CHECKS + """
SELECT file_name, series, reasons FROM _status WHERE len(reasons) > 0"""

EPW_HOURLY_PARSE = "WITH" + _CHECKS + """
SELECT k.series, CAST(dayofyear(make_date(2025, k.m, k.d)) AS INTEGER) AS day_of_year, k.h - 1 AS hour,
       k.m AS month, k.d AS day_of_month,
       CASE WHEN regexp_full_match(trim(f[1]), '""" + _INTEGER + """') THEN TRY_CAST(trim(f[1]) AS INTEGER) END
         AS source_year,
       CAST(trim(f[7]) AS DOUBLE) AS DBT, CAST(trim(f[8]) AS DOUBLE) AS DPT, CAST(trim(f[9]) AS DOUBLE) AS RH,
       CAST(trim(f[14]) AS DOUBLE) AS GHR, CAST(trim(f[15]) AS DOUBLE) AS DNR, CAST(trim(f[16]) AS DOUBLE) AS DHR,
       CAST(trim(f[22]) AS DOUBLE) AS WS, CAST(trim(f[21]) AS DOUBLE) AS WD
FROM _k k JOIN _status s USING (file_name)
WHERE len(s.reasons) = 0 AND k.is_row"""


def _number(i: int) -> str:
    return (f"CASE WHEN regexp_full_match(trim(f[{i + 1}]), '{_DECIMAL}') "
            f"THEN CAST(trim(f[{i + 1}]) AS DOUBLE) END")


EPW_LOCATION_HEADERS = "WITH" + _LINES + f""",
_h AS (
  SELECT file_name, series, string_split(line, ',') AS f FROM _l
  WHERE line_no = 1 AND starts_with(line, 'LOCATION,')),
_codes AS (
  SELECT wmo_code, count(*) AS n, min(station_id) AS station_id FROM weather_stations
  WHERE wmo_code IS NOT NULL AND wmo_code <> '-' GROUP BY wmo_code)
SELECT h.file_name, h.series, f[2] AS city, f[3] AS region, f[4] AS country, f[5] AS source, f[6] AS wmo_code,
       {_number(6)} AS latitude, {_number(7)} AS longitude, {_number(8)} AS utc_offset_hours,
       {_number(9)} AS elevation_m, coalesce(c.n, 0) AS matched_stations,
       CASE WHEN c.n = 1 THEN c.station_id END AS station_id
FROM _h h LEFT JOIN _codes c ON c.wmo_code = h.f[6]"""

FILE_STATUS_CTE = _CHECKS

SQL = {
}
