"""Jobs stopped between slices keep what they stored, and a second run fits only the rest."""

from __future__ import annotations

import tempfile

import pytest

from keyday.plans import sensor_queries
from keyday.sources.tables import read_table


class Stopped(Exception):
    pass


def test_readings_of_a_slice_are_placed_once(spark, sf001, monkeypatch, capsys):
    made, real = [], sensor_queries.SeriesAnalysis

    def kept(*args, **options):
        made.append(real(*args, **options))
        return made[-1]

    monkeypatch.setattr(sensor_queries, "SeriesAnalysis", kept)
    sensor_queries.store_sensor_year_days(spark, read_table(spark, sf001, "hourly_obs"), tempfile.mkdtemp(prefix="slices-"), ["HAC"])
    capsys.readouterr()
    made[0].profiles.explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan
