"""Cleaning the sensor feed: re-sends, corrections, ties, and merges in any batches."""

from __future__ import annotations

import datetime as dt
import tempfile

from keyday.sources import sensor_feed

SCHEMA = ("sensor_id bigint, station_id bigint, obs_time timestamp_ntz, dbt double, dpt double, rh double, "
          "ghr double, dnr double, dhr double, ws double, wd double, quality_flags string, received_at timestamp_ntz")


def t(h, day=1):
    return dt.datetime(2019, 1, day, h)


def row(sensor, hour, dbt, received, **kw):
    # Readings made up for the test.
    vals = dict(dpt=1.0, rh=50.0, ghr=0.0, dnr=0.0, dhr=0.0, ws=2.0, wd=90.0, flags="A")
    vals.update(kw)
    return (sensor, 7, t(hour), dbt, vals["dpt"], vals["rh"], vals["ghr"], vals["dnr"], vals["dhr"],
            vals["ws"], vals["wd"], vals["flags"], received)


ROWS = [
    row(1, 0, 10.0, t(1)), row(1, 0, 10.0, t(1)),                           # exact re-send
    row(1, 1, 11.0, t(2)), row(1, 1, 11.5, t(5, 2)),                        # later correction wins
    row(1, 2, 12.0, t(3)), row(1, 2, 12.5, t(3)),                           # tie of distinct rows
    row(1, 3, None, t(9)), row(1, 3, 13.0, t(4)),                           # null in the winner stays
    row(1, 4, 14.0, t(5)), row(1, 4, 14.0, t(5)), row(1, 4, 1.0, t(2)),    # identical tie is no conflict
    row(2, 0, 20.0, t(6, 3)),                                               # a delivery weeks later
]


def feed(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_dedup_rules(spark):
    out = {(r["sensor_id"], r["obs_time"].hour): r for r in sensor_feed.dedup(feed(spark)).collect()}
    assert set(out) == {(1, 0), (1, 1), (1, 3), (1, 4), (2, 0)}
    assert out[(1, 0)]["n_deliveries"] == 2
    assert out[(1, 1)]["dbt"] == 11.5
    assert out[(1, 3)]["dbt"] is None
    assert out[(1, 4)]["dbt"] == 14.0 and out[(1, 4)]["n_deliveries"] == 3


def test_series_reasons(spark):
    rej = {(r["sensor_id"], r["obs_year"]): r["reasons"] for r in sensor_feed.series_rejects(feed(spark)).collect()}
    assert rej[(1, 2019)] == ["conflicting_hour", "missing_hours", "null_measure"]
    assert rej[(2, 2019)] == ["missing_hours"]


def test_off_hour_readings_do_not_fill_a_missing_hour(spark):
    # A made-up full year for one sensor with one hour missing and one reading at half past.
    base = dt.datetime(2019, 1, 1)
    rows = [row(5, 0, 1.0, base)[:2] + (base + dt.timedelta(hours=h),) + row(5, 0, 1.0, base)[3:]
            for h in range(8760) if h != 100]
    rows.append(row(5, 0, 1.0, base)[:2] + (base + dt.timedelta(hours=100, minutes=30),) + row(5, 0, 1.0, base)[3:])
    raw = spark.createDataFrame(rows, SCHEMA)
    rej = sensor_feed.series_rejects(raw).collect()
    assert len(rej) == 1 and rej[0]["reasons"] == ["missing_hours"] and rej[0]["n_hours"] == 8760
    assert sensor_feed.hourly_calendar(raw).count() == 0


def test_a_large_feed_is_shuffled_once_into_more_partitions(spark, monkeypatch, capsys):
    monkeypatch.setattr(sensor_feed, "ROWS_PER_PARTITION", 1)
    current = sensor_feed.dedup(feed(spark))
    capsys.readouterr()
    current.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert current.rdd.getNumPartitions() == len(ROWS)
