"""Approximate percentiles: every value is a reading whose rank is within 0.005 * n of q * n."""

from __future__ import annotations

from keyday.plans import sensor_queries
from keyday.plans.sensor_sql import WINNERS_CTE
from tests.conftest import duckdb_rows

READINGS = "WITH" + WINNERS_CTE + """,
_long AS (
  UNPIVOT (SELECT station_id, dbt, dpt, rh, ghr, dnr, dhr, ws, wd FROM _win)
  ON dbt, dpt, rh, ghr, dnr, dhr, ws, wd INTO NAME column_name VALUE value)
SELECT l.station_id, m.code AS measure, l.value
FROM _long l JOIN weather_measures m ON l.column_name = m.column_name
WHERE l.value IS NOT NULL AND l.value <> m.missing_code"""


def test_percentiles_within_rank_error(spark, sf001):
    rows, _ = duckdb_rows(sf001, READINGS)
    values = {}
    for r in rows:
        values.setdefault((r["station_id"], r["measure"]), []).append(r["value"])
    got = sensor_queries.hourly_measure_percentiles_approx(spark, sf001).collect()
    assert {(r["station_id"], r["measure"]) for r in got} == set(values)
    for r in got:
        vals = values[(r["station_id"], r["measure"])]
        n = len(vals)
        assert r["n_readings"] == n
        assert r["value"] in vals
        below = sum(1 for v in vals if v < r["value"])
        at_or_below = sum(1 for v in vals if v <= r["value"])
        assert below <= (r["q"] + 0.005) * n
        assert at_or_below >= (r["q"] - 0.005) * n
