"""The written outputs and the monthly matrix, rebuilt in plain Python from labels and representative days."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from keyday.constants import MONTH_ABBR
from keyday.plans import sensor_queries
from keyday.plans.feed import FileAnalysis

MONTHS = [(dt.date(2025, 1, 1) + dt.timedelta(day)).month for day in range(365)]
METHODS = ("kMeans", "GMM", "HAC")


@pytest.fixture(scope="module")
def counts(spark, sf0001):
    """Days by month for every series, method and cluster of the weather files."""
    found = defaultdict(Counter)
    for row in FileAnalysis.from_tables(spark, sf0001).labels().collect():
        found[row.series, row.algorithm, row.cluster][MONTHS[row.day_of_year - 1]] += 1
    return found


def lines_by_series(rows) -> dict[str, list[str]]:
    found = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.series, row.line_no)):
        found[row.series].append(row.line)
    return found


def status(days: Counter) -> tuple[str, str]:
    """Status and extreme months of a cluster, from its days by month."""
    core = [month for month in range(1, 13) if days[month] > 3]
    extreme = [month for month in range(1, 13) if 0 < days[month] <= 3]
    gaps = sum((after - month - 1) % 12 > 0 for month, after in zip(core, core[1:] + core[:1]))
    if not core:
        text = "Discontinuous / Insufficient Core Baseline Data"
    elif len(core) == 1:
        text = "Continuous Seasonal Continuity (Single Month Spanned)"
    else:
        text = "Continuous Seasonal Continuity Block" if gaps <= 1 else "Trans-seasonal / Discontinuous Block"
    listed = ", ".join(f"{MONTH_ABBR[month - 1]} ({days[month]} days)" for month in extreme)
    return text + (" (with Extreme Event Days)" if core and extreme else ""), listed


def test_monthly_matrix_counts_the_labels(spark, sf0001):
    want = defaultdict(Counter)
    clusters = defaultdict(set)
    for row in sensor_queries.ward_auto_labels(spark, sf0001).collect():
        want[row.sensor_id, row.obs_year, MONTHS[row.day_of_year - 1]][f"HAC_{row.cluster}"] += 1
        clusters[row.sensor_id, row.obs_year].add(f"HAC_{row.cluster}")
    found = {(r.sensor_id, r.obs_year, r.month): (r.month_name, r.counts)
             for r in sensor_queries.monthly_distribution_matrix(spark, sf0001).collect()}
    assert want and found == {(sensor, year, month): (MONTH_ABBR[month - 1], {name: want[sensor, year, month][name] for name in names})
                              for (sensor, year), names in clusters.items() for month in range(1, 13)}
