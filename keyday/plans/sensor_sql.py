"""Reference SQL (DuckDB) for the sensor-feed jobs whose result SQL can state exactly.

Each constant is a complete query over the tables registered as views under their own names.
They restate the jobs' definitions independently, row by row, for tests to compare against.
"""

from __future__ import annotations

# Winning deliveries: distinct rows at the latest received_at of each sensor and hour; an hour
# with two distinct rows there is conflicting.
_WINNERS = """
_top AS (
  SELECT DISTINCT o.sensor_id, o.obs_time, o.station_id, o.dbt, o.dpt, o.rh, o.ghr, o.dnr, o.dhr,
         o.ws, o.wd, o.quality_flags, o.received_at
  FROM hourly_obs o
  JOIN (SELECT sensor_id, obs_time, max(received_at) AS t FROM hourly_obs GROUP BY sensor_id, obs_time) l
    ON o.sensor_id = l.sensor_id AND o.obs_time = l.obs_time AND o.received_at = l.t),
_hour AS (SELECT sensor_id, obs_time, count(*) AS n_top FROM _top GROUP BY sensor_id, obs_time),
_win AS (SELECT t.* FROM _top t JOIN _hour h USING (sensor_id, obs_time) WHERE h.n_top = 1),
_deliv AS (SELECT sensor_id, obs_time, count(*) AS n_deliveries FROM hourly_obs GROUP BY sensor_id, obs_time)"""

_MEASURE_COLUMNS = ("dbt", "dpt", "rh", "ghr", "dnr", "dhr", "ws", "wd")


def _null_measure(prefix: str = "") -> str:
    """SQL test that any of the eight measures is null, columns optionally qualified."""
    return "(" + " OR ".join(f"{prefix}{c} IS NULL" for c in _MEASURE_COLUMNS) + ")"


_NULL_MEASURE = _null_measure()

_LEAP = "((obs_year % 4 = 0 AND obs_year % 100 <> 0) OR obs_year % 400 = 0)"

_STATUS = _WINNERS + f""",
_series AS (
  SELECT sensor_id, CAST(year(obs_time) AS INTEGER) AS obs_year, count(*) AS n_hours,
         count(*) FILTER (WHERE obs_time = date_trunc('hour', obs_time)) AS n_slots,
         bool_or(n_top > 1) AS any_conflict
  FROM _hour GROUP BY ALL),
_nulls AS (
  SELECT sensor_id, CAST(year(obs_time) AS INTEGER) AS obs_year, bool_or({_NULL_MEASURE}) AS any_null
  FROM _win GROUP BY ALL),
_status AS (
  SELECT s.sensor_id, s.obs_year, s.n_hours,
         list_filter([CASE WHEN any_conflict THEN 'conflicting_hour' END,
                      CASE WHEN {_LEAP} THEN 'leap_year' END,
                      CASE WHEN n_slots < CASE WHEN {_LEAP} THEN 8784 ELSE 8760 END THEN 'missing_hours' END,
                      CASE WHEN coalesce(any_null, false) THEN 'null_measure' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM _series s LEFT JOIN _nulls n USING (sensor_id, obs_year))"""

_CALENDAR = _STATUS + """,
_cal AS (
  SELECT w.sensor_id, CAST(year(w.obs_time) AS INTEGER) AS obs_year,
         CAST(dayofyear(w.obs_time) AS INTEGER) AS day_of_year, CAST(hour(w.obs_time) AS INTEGER) AS hour,
         CAST(month(w.obs_time) AS INTEGER) AS month, CAST(day(w.obs_time) AS INTEGER) AS day_of_month,
         w.dbt AS DBT, w.dpt AS DPT, w.rh AS RH, w.ghr AS GHR, w.dnr AS DNR, w.dhr AS DHR, w.ws AS WS, w.wd AS WD
  FROM _win w JOIN _status s ON w.sensor_id = s.sensor_id AND CAST(year(w.obs_time) AS INTEGER) = s.obs_year
  WHERE len(s.reasons) = 0 AND w.obs_time = date_trunc('hour', w.obs_time))"""

_PROFILES = _CALENDAR + """,
_prof AS (
  SELECT sensor_id, obs_year, day_of_year, min(month) AS month, min(day_of_month) AS day_of_month,
         list(DBT ORDER BY hour) || list(DPT ORDER BY hour) || list(RH ORDER BY hour) || list(GHR ORDER BY hour)
         || list(DNR ORDER BY hour) || list(DHR ORDER BY hour) || list(WS ORDER BY hour) || list(WD ORDER BY hour)
         || [CAST(min(month) AS DOUBLE), CAST(min(day_of_month) AS DOUBLE)] AS features
  FROM _cal GROUP BY sensor_id, obs_year, day_of_year)"""

_STATS = _PROFILES + """,
_cells AS (
  SELECT sensor_id, obs_year, day_of_year, unnest(features) AS value,
         CAST(unnest(range(len(features))) AS INTEGER) AS position
  FROM _prof),
_stats AS (
  SELECT sensor_id, obs_year, position, avg(value) AS mean, stddev_pop(value) AS stddev_pop,
         min(value) AS min_value, max(value) AS max_value
  FROM _cells GROUP BY ALL)"""

_Z = _STATS + """,
_z AS (
  SELECT c.sensor_id, c.obs_year, c.day_of_year,
         list(CASE WHEN s.min_value = s.max_value THEN 0.0 ELSE (c.value - s.mean) / s.stddev_pop END
              ORDER BY c.position) AS z
  FROM _cells c JOIN _stats s USING (sensor_id, obs_year, position)
  GROUP BY ALL),
_zs AS (
  SELECT z.*, p.month, p.day_of_month, CAST(floor((p.month % 12) / 3) AS INTEGER) AS cluster
  FROM _z z JOIN _prof p USING (sensor_id, obs_year, day_of_year))"""

_PAIR_SUMS = _Z + """,
_sums AS (
  SELECT a.sensor_id, a.obs_year, a.day_of_year, b.cluster, a.cluster = b.cluster AS own,
         count(*) AS n_members, sum(list_distance(a.z, b.z)) AS sum_distance
  FROM _zs a JOIN _zs b ON a.sensor_id = b.sensor_id AND a.obs_year = b.obs_year
  GROUP BY ALL),
_medoid AS (
  SELECT s.sensor_id, s.obs_year, s.cluster, min(s.day_of_year) AS day_of_year, any_value(m.mean) AS mean_distance,
         any_value(s.n_members) AS n_members
  FROM _sums s JOIN (SELECT sensor_id, obs_year, cluster, min(sum_distance / n_members) AS mean
                     FROM _sums WHERE own GROUP BY ALL) m USING (sensor_id, obs_year, cluster)
  WHERE s.own AND s.sum_distance / s.n_members <= m.mean * (1 + 1e-9)
  GROUP BY ALL)"""

WINNERS_CTE = _WINNERS
STATUS_CTE = _STATUS

HOURLY_OBS_DEDUP = "WITH" + _WINNERS + """
SELECT w.sensor_id, w.obs_time, w.station_id, w.dbt, w.dpt, w.rh, w.ghr, w.dnr, w.dhr, w.ws, w.wd,
       w.quality_flags, w.received_at, d.n_deliveries
FROM _win w JOIN _deliv d USING (sensor_id, obs_time)"""

CLEAN_HOURLY_TABLE = "WITH" + _WINNERS + """
SELECT sensor_id, obs_time, station_id, dbt, dpt, rh, ghr, dnr, dhr, ws, wd, quality_flags, received_at
FROM _win"""

HOURLY_OBS_SERIES_REJECTS = "WITH" + _STATUS + """
SELECT sensor_id, obs_year, n_hours, reasons FROM _status WHERE len(reasons) > 0"""

SERIES_COMPLETENESS_AUDIT = "WITH" + _STATUS + f""",
_raw AS (
  SELECT sensor_id, CAST(year(obs_time) AS INTEGER) AS obs_year, min(station_id) AS station_id,
         count(*) AS n_rows FROM hourly_obs GROUP BY ALL),
_distinct AS (
  SELECT sensor_id, CAST(year(obs_time) AS INTEGER) AS obs_year, count(*) AS n_distinct
  FROM (SELECT DISTINCT * FROM hourly_obs) GROUP BY ALL),
_corrected AS (
  SELECT sensor_id, CAST(year(obs_time) AS INTEGER) AS obs_year, count(*) FILTER (WHERE n > 1) AS n_corrected_hours
  FROM (SELECT sensor_id, obs_time, count(*) AS n FROM (SELECT DISTINCT * FROM hourly_obs) GROUP BY ALL)
  GROUP BY ALL),
_cells AS (
  SELECT sensor_id, CAST(year(obs_time) AS INTEGER) AS obs_year,
         sum(CAST(dbt IS NULL AS BIGINT) + CAST(dpt IS NULL AS BIGINT) + CAST(rh IS NULL AS BIGINT)
             + CAST(ghr IS NULL AS BIGINT) + CAST(dnr IS NULL AS BIGINT) + CAST(dhr IS NULL AS BIGINT)
             + CAST(ws IS NULL AS BIGINT) + CAST(wd IS NULL AS BIGINT)) AS n_null_cells
  FROM _win GROUP BY ALL)
SELECT r.sensor_id, r.obs_year, r.station_id, r.n_rows, r.n_rows - d.n_distinct AS n_repeats,
       CAST(s.n_hours AS BIGINT) AS n_hours,
       CAST(CASE WHEN {_LEAP.replace('obs_year', 'r.obs_year')} THEN 8784 ELSE 8760 END AS BIGINT) AS expected_hours,
       c.n_corrected_hours, coalesce(x.n_null_cells, 0) AS n_null_cells, len(s.reasons) = 0 AS valid
FROM _raw r JOIN _distinct d USING (sensor_id, obs_year) JOIN _corrected c USING (sensor_id, obs_year)
JOIN _status s USING (sensor_id, obs_year) LEFT JOIN _cells x USING (sensor_id, obs_year)"""

MISSING_CODE_AUDIT = "WITH" + _WINNERS + """,
_long AS (
  UNPIVOT (SELECT sensor_id, CAST(year(obs_time) AS INTEGER) AS obs_year, dbt, dpt, rh, ghr, dnr, dhr, ws, wd FROM _win)
  ON dbt, dpt, rh, ghr, dnr, dhr, ws, wd INTO NAME column_name VALUE value)
SELECT l.sensor_id, l.obs_year, m.code AS measure, count(*) AS n_coded
FROM _long l JOIN weather_measures m ON l.column_name = m.column_name
WHERE l.value = m.missing_code GROUP BY ALL"""

HOURLY_CALENDAR = "WITH" + _CALENDAR + """
SELECT * FROM _cal"""

INSTANTANEOUS_MEASURE_SHIFT = "WITH" + _CALENDAR + """,
_h AS (SELECT *, (day_of_year - 1) * 24 + hour AS hour_of_year FROM _cal),
_w AS (SELECT *, max(hour_of_year) OVER (PARTITION BY sensor_id, obs_year) AS last_hour FROM _h),
_prev AS (
  SELECT a.sensor_id, a.obs_year, a.hour_of_year, b.DBT, b.DPT, b.RH, b.WS, b.WD
  FROM _w a JOIN _w b ON a.sensor_id = b.sensor_id AND a.obs_year = b.obs_year
   AND b.hour_of_year = CASE WHEN a.hour_of_year = 0 THEN a.last_hour ELSE a.hour_of_year - 1 END)
SELECT h.sensor_id, h.obs_year, CAST(h.hour_of_year AS INTEGER) AS hour_of_year, p.DBT, p.DPT, p.RH,
       h.GHR, h.DNR, h.DHR, p.WS, p.WD
FROM _h h JOIN _prev p USING (sensor_id, obs_year, hour_of_year)"""

MEASURE_DAY_HOUR_MATRIX = "WITH" + _CALENDAR + """,
_long AS (UNPIVOT _cal ON DBT, DPT, RH, GHR, DNR, DHR, WS, WD INTO NAME measure VALUE value)
SELECT sensor_id, obs_year, measure, day_of_year, list(value ORDER BY hour) AS "values"
FROM _long GROUP BY sensor_id, obs_year, measure, day_of_year"""

DAILY_PROFILES = "WITH" + _PROFILES + """
SELECT sensor_id, obs_year, day_of_year, month, day_of_month, features FROM _prof"""

SERIES_FEATURE_STATISTICS = "WITH" + _STATS + """
SELECT sensor_id, obs_year, position, mean, stddev_pop, min_value, max_value FROM _stats"""

CONSTANT_FEATURE_COUNT = "WITH" + _STATS + """
SELECT sensor_id, obs_year, CAST(count(*) FILTER (WHERE min_value = max_value) AS INTEGER) AS n_constant,
       coalesce(list(position ORDER BY position) FILTER (WHERE min_value = max_value), []) AS constant_positions
FROM _stats GROUP BY sensor_id, obs_year"""

DEGENERATE_SERIES_CHECK = "WITH" + _PROFILES + """,
_d AS (SELECT sensor_id, obs_year, CAST(count(DISTINCT features) AS INTEGER) AS n_distinct_days
       FROM _prof GROUP BY ALL)
SELECT sensor_id, obs_year, n_distinct_days, list_filter([2, 3, 4, 5], lambda k: k <= n_distinct_days) AS feasible_ks,
       n_distinct_days >= 2 AS analysable
FROM _d"""

CLUSTER_MEMBERS = "WITH" + _PROFILES + """
SELECT sensor_id, obs_year, CAST(floor((month % 12) / 3) AS INTEGER) AS cluster, day_of_year, month, day_of_month
FROM _prof"""

CLUSTER_WEIGHTS = "WITH" + _PROFILES + """
SELECT sensor_id, obs_year, CAST(floor((month % 12) / 3) AS INTEGER) AS cluster, count(*) AS n_days
FROM _prof GROUP BY ALL"""

WITHIN_CLUSTER_DISTANCES = "WITH" + _Z + """
SELECT a.sensor_id, a.obs_year, a.cluster, a.day_of_year AS day_a, b.day_of_year AS day_b,
       list_distance(a.z, b.z) AS distance
FROM _zs a JOIN _zs b ON a.sensor_id = b.sensor_id AND a.obs_year = b.obs_year AND a.cluster = b.cluster
 AND a.day_of_year < b.day_of_year"""

DAY_CLUSTER_MEAN_DISTANCES = "WITH" + _PAIR_SUMS + """
SELECT sensor_id, obs_year, day_of_year, cluster, own, n_members, sum_distance,
       sum_distance / n_members AS mean_distance
FROM _sums"""

CLUSTER_MEDOIDS = "WITH" + _PAIR_SUMS + """
SELECT sensor_id, obs_year, cluster, day_of_year,
       CAST(month(DATE '2025-01-01' + (day_of_year - 1)) AS INTEGER) AS month,
       CAST(day(DATE '2025-01-01' + (day_of_year - 1)) AS INTEGER) AS day_of_month, mean_distance
FROM _medoid"""

SEASONAL_REPRESENTATIVE_DAYS = "WITH" + _PAIR_SUMS + """
SELECT sensor_id, obs_year, cluster AS Cluster,
       CAST(month(DATE '2025-01-01' + (day_of_year - 1)) AS INTEGER) AS Month,
       CAST(day(DATE '2025-01-01' + (day_of_year - 1)) AS INTEGER) AS Day, n_members AS Total_Days
FROM _medoid"""

STREAM_LATE_ARRIVAL_AUDIT = """
SELECT o.station_id,
       CASE WHEN s.station_id IS NOT NULL THEN CAST(greatest(floor(
         (epoch_us(o.received_at) - epoch_us(o.obs_time) + s.utc_offset_hours * 3.6e9) / 8.64e10), 0) AS BIGINT)
       END AS lateness_days,
       count(*) AS n_rows
FROM hourly_obs o LEFT JOIN weather_stations s ON o.station_id = s.station_id
GROUP BY ALL"""

STREAM_SERIES_READINESS = "WITH" + _STATUS + """,
_first AS (
  SELECT sensor_id, CAST(year(obs_time) AS INTEGER) AS obs_year, max(t) AS ready_at
  FROM (SELECT sensor_id, obs_time, min(received_at) AS t FROM hourly_obs GROUP BY ALL) GROUP BY ALL)
SELECT s.sensor_id, s.obs_year, CAST(s.n_hours AS BIGINT) AS n_hours, len(s.reasons) = 0 AS ready,
       CASE WHEN len(s.reasons) = 0 THEN f.ready_at END AS ready_at
FROM _status s JOIN _first f USING (sensor_id, obs_year)"""

STREAM_SENSOR_DAY_PROFILES = "WITH" + _WINNERS + f""",
_day AS (
  SELECT h.sensor_id, CAST(h.obs_time AS DATE) AS obs_date,
         count(*) FILTER (WHERE h.n_top = 1 AND NOT {_null_measure("w.")}) AS good,
         count(*) AS n
  FROM _hour h LEFT JOIN _win w USING (sensor_id, obs_time)
  WHERE h.obs_time = date_trunc('hour', h.obs_time) GROUP BY ALL),
_vals AS (
  SELECT sensor_id, CAST(obs_time AS DATE) AS obs_date, min(station_id) AS station_id,
         max(received_at) AS last_received_at,
         list(dbt ORDER BY obs_time) || list(dpt ORDER BY obs_time) || list(rh ORDER BY obs_time)
         || list(ghr ORDER BY obs_time) || list(dnr ORDER BY obs_time) || list(dhr ORDER BY obs_time)
         || list(ws ORDER BY obs_time) || list(wd ORDER BY obs_time) AS "values"
  FROM _win WHERE obs_time = date_trunc('hour', obs_time) GROUP BY ALL)
SELECT v.sensor_id, v.obs_date, v.station_id, v."values", v.last_received_at
FROM _vals v JOIN _day d USING (sensor_id, obs_date) WHERE d.good = 24 AND d.n = 24"""

SQL = {
    "hourly_obs_dedup": HOURLY_OBS_DEDUP,
    "hourly_obs_series_rejects": HOURLY_OBS_SERIES_REJECTS,
    "series_completeness_audit": SERIES_COMPLETENESS_AUDIT,
    "missing_code_audit": MISSING_CODE_AUDIT,
    "hourly_calendar": HOURLY_CALENDAR,
    "instantaneous_measure_shift": INSTANTANEOUS_MEASURE_SHIFT,
    "measure_day_hour_matrix": MEASURE_DAY_HOUR_MATRIX,
    "daily_profiles": DAILY_PROFILES,
    "series_feature_statistics": SERIES_FEATURE_STATISTICS,
    "constant_feature_count": CONSTANT_FEATURE_COUNT,
    "degenerate_series_check": DEGENERATE_SERIES_CHECK,
    "cluster_members": CLUSTER_MEMBERS,
    "cluster_weights": CLUSTER_WEIGHTS,
    "within_cluster_distances": WITHIN_CLUSTER_DISTANCES,
    "day_cluster_mean_distances": DAY_CLUSTER_MEAN_DISTANCES,
    "cluster_medoids": CLUSTER_MEDOIDS,
    "seasonal_representative_days": SEASONAL_REPRESENTATIVE_DAYS,
}
