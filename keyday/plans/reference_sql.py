"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Keys are job names; each query reads the tables registered as views under their own names.
"""

from __future__ import annotations

from keyday.plans import file_sql, request_sql, sensor_sql


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (sensor_sql, file_sql, request_sql):
        out.update(module.SQL)
    return out
