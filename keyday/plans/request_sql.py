"""Reference SQL (DuckDB) for cleaning analysis requests."""

from __future__ import annotations

from keyday.plans import file_sql, sensor_sql

REQUEST_METHOD_NORMALIZATION = "WITH" + file_sql.FILE_STATUS_CTE + """,
_files AS (SELECT file_name AS target_file, len(reasons) AS n_file_reasons FROM _status),""" + (
    sensor_sql.STATUS_CTE.replace("_status AS (", "_sstatus AS (")) + """,
_r AS (
  SELECT request_id, target_kind, file_name, sensor_id, obs_year,
         coalesce(methods, []) AS m, CAST(coalesce(threshold_days, 3) AS INTEGER) AS threshold
  FROM analysis_requests),
_rc AS (
  SELECT *,
    list_filter(['kMeans', 'GMM', 'HAC'],
                lambda c: list_contains(list_transform(m, lambda e: lower(trim(e))), lower(c))) AS methods_clean,
    list_filter(m, lambda e, i: e IS NOT NULL AND lower(trim(e)) NOT IN ('kmeans', 'gmm', 'hac')
                               AND list_position(m, e) = i) AS unknown_methods
  FROM _r)
SELECT c.request_id, c.methods_clean, c.unknown_methods, c.threshold,
  CASE WHEN NOT ((c.target_kind = 'file' AND f.target_file IS NOT NULL)
                 OR (c.target_kind = 'sensor_year' AND s.sensor_id IS NOT NULL)) THEN 'unknown_target'
       WHEN coalesce(f.n_file_reasons, len(s.reasons), 0) > 0 THEN 'rejected_series'
       WHEN c.threshold < 0 THEN 'bad_threshold'
       WHEN len(c.methods_clean) = 0 THEN 'no_method'
       ELSE 'ok' END AS status
FROM _rc c
LEFT JOIN _files f ON c.target_kind = 'file' AND c.file_name = f.target_file
LEFT JOIN _sstatus s ON c.target_kind = 'sensor_year' AND c.sensor_id = s.sensor_id AND c.obs_year = s.obs_year"""

SQL = {"request_method_normalization": REQUEST_METHOD_NORMALIZATION}
