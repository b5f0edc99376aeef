"""Cleaning the raw hourly sensor feed into one current reading per sensor and hour.

Re-sent batches repeat rows exactly, and corrections arrive as further rows for the same sensor
and hour. The latest ``received_at`` wins; two different rows tied at the latest time make the
hour *conflicting*, and it gives no reading. A series is one sensor over one calendar year.

Plan shape: the readings are hash-partitioned by series once, before anything is sorted, and carry only the
columns that later steps use. Deliveries of an hour meet in that partition, and every later per-series step
(validation, calendar, daily profiles, fits) reuses it without another shuffle. The number of
partitions follows the size of the feed, so a task sorts its readings in memory however large the feed is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyday.constants import FEED_COLUMNS, MEASURES, SERIES_KEYS

FEED_PAYLOAD = ("station_id",) + FEED_COLUMNS + ("quality_flags", "received_at")
DEDUP_COLUMNS = ("sensor_id", "obs_time") + FEED_PAYLOAD
READING = ("station_id",) + FEED_COLUMNS  # what the steps on series need of a delivery
ROWS_PER_PARTITION = 250_000  # about 28 sensor-years


def _row_hash(cols) -> Column:
    """64-bit hash of a row that also tells which fields are null."""
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])


def delivery_states(raw: DataFrame) -> DataFrame:
    """Every raw row as a one-delivery state of its (sensor, hour).

    A state holds the latest ``received_at``, the highest and lowest row hash at that time, the
    earliest ``received_at`` and the delivery count. States merge associatively (``merge_states``),
    so the current reading can be folded from any split of the feed into batches.
    """
    h = _row_hash(FEED_PAYLOAD)
    return raw.select(
        "sensor_id", "obs_time",
        F.lit(1).cast("long").alias("n_deliveries"),
        h.alias("h_hi"), h.alias("h_lo"),
        F.col("received_at").alias("first_received_at"),
        *[F.col(c) for c in FEED_PAYLOAD],
    )


STATE_COLUMNS = ("sensor_id", "obs_time", "n_deliveries", "h_hi", "h_lo", "first_received_at") + FEED_PAYLOAD


def merge_states(states: DataFrame, placed_by=()) -> DataFrame:
    """Fold states of the same (sensor, hour) into one: the latest delivery time wins.

    Among states at the latest time the highest and lowest hashes are kept; when they differ,
    distinct rows tie at the latest time and the hour is conflicting. The aggregate is partial
    (map-side) first, so repeated deliveries collapse before any shuffle. ``placed_by`` names columns that follow
    from the key; states already partitioned by them are merged where they lie, and the columns are kept.
    """
    payload = F.struct(*[F.col(c) for c in FEED_PAYLOAD])
    agg = states.groupBy(*placed_by, "sensor_id", "obs_time").agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.max(F.struct(F.col("received_at"), F.col("h_hi").alias("h"))).alias("_hi"),
        F.max(F.struct(F.col("received_at"), F.bitwise_not("h_lo").alias("h"))).alias("_lo"),
        F.min("first_received_at").alias("first_received_at"),
        F.max_by(payload, F.col("received_at")).alias("_w"),
    )
    return agg.select(
        "sensor_id", "obs_time", "n_deliveries",
        F.col("_hi.h").alias("h_hi"), F.bitwise_not(F.col("_lo.h")).alias("h_lo"),
        "first_received_at",
        *[F.col(f"_w.{c}").alias(c) for c in FEED_PAYLOAD],
        *placed_by,
    )


def with_flags(states: DataFrame) -> DataFrame:
    """Add obs_year and ``conflicting`` to merged states."""
    return states.withColumn("obs_year", F.year("obs_time")).withColumn(
        "conflicting", F.col("h_hi") != F.col("h_lo"))


def series_partitions(raw: DataFrame) -> int:
    """Partition count for series-keyed work: the session's shuffle partitions, or more for a large feed.

    Given explicitly, so adaptive execution does not merge partitions that are small in bytes but
    carry the CPU-heavy per-series fits.
    """
    return max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-raw.count() // ROWS_PER_PARTITION))


def hours_by_series(raw: DataFrame, payload=READING, placed_by=(), **extra: Column) -> DataFrame:
    """One row per sensor and hour, hash-partitioned by series: the winning delivery and whether the hour conflicts.

    Columns: sensor_id, obs_year, obs_time, n_deliveries, conflicting and the winner's ``payload``. ``extra``
    names further aggregates over an hour's deliveries, which also show their row hash ``h``. ``placed_by`` names
    columns, the same for all deliveries of an hour, by which the rows are partitioned instead; they are kept.
    """
    carried = [c for c in payload if c != "received_at"]
    rows = raw.select(*placed_by, "sensor_id", F.year("obs_time").alias("obs_year"), "obs_time", _row_hash(FEED_PAYLOAD).alias("h"),
                      "received_at", *carried).repartition(series_partitions(raw), *(placed_by or SERIES_KEYS))
    hours = rows.groupBy(*placed_by, *SERIES_KEYS, "obs_time").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.max(F.struct("received_at", "h")).alias("_hi"),
        F.max(F.struct("received_at", F.bitwise_not("h").alias("h"))).alias("_lo"),
        F.max_by(F.struct(*payload), "received_at").alias("_w"),
        *[column.alias(name) for name, column in extra.items()])
    return hours.select(*placed_by, *SERIES_KEYS, "obs_time", "n_deliveries", (F.col("_hi.h") != F.bitwise_not("_lo.h")).alias("conflicting"),
                        *[F.col(f"_w.{c}").alias(c) for c in payload], *extra)


def dedup(raw: DataFrame) -> DataFrame:
    """The current reading of every sensor and hour; conflicting hours give no row."""
    return hours_by_series(raw, FEED_PAYLOAD).where(~F.col("conflicting")).select(*DEDUP_COLUMNS, "n_deliveries")


def current_hours(raw: DataFrame) -> DataFrame:
    """``dedup`` with only the columns of ``READING``, for steps on measures: flags and delivery times stay behind."""
    return hours_by_series(raw).where(~F.col("conflicting")).select("sensor_id", "obs_time", *READING)


def is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def expected_hours(year: Column) -> Column:
    return F.when(is_leap(year), F.lit(8784)).otherwise(F.lit(8760)).cast("long")


def _any_null_measure() -> Column:
    cond = F.lit(False)
    for c in FEED_COLUMNS:
        cond = cond | F.col(c).isNull()
    return cond


def on_the_hour() -> Column:
    return F.col("obs_time") == F.date_trunc("hour", F.col("obs_time"))


def series_status(hours: DataFrame, **extra: Column) -> DataFrame:
    """Validation of every series from per-hour rows: n_hours and the sorted list of reasons.

    Reasons: conflicting_hour, leap_year, missing_hours, null_measure (alphabetical). A series
    with no reason is valid. n_hours counts distinct obs_time; a year is complete when every one
    of its on-the-hour slots appears. ``extra`` names further aggregates over the hours.
    """
    agg = hours.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.count_if(on_the_hour()).alias("_n_slots"),
        F.count_if(F.col("conflicting")).alias("_n_conflicting"),
        F.count_if(~F.col("conflicting") & _any_null_measure()).alias("_n_null"),
        F.sum("n_deliveries").alias("n_rows"),
        F.min("station_id").alias("station_id"),
        *[column.alias(name) for name, column in extra.items()],
    )
    year = F.col("obs_year")
    reasons = F.array_compact(F.array(
        F.when(F.col("_n_conflicting") > 0, F.lit("conflicting_hour")),
        F.when(is_leap(year), F.lit("leap_year")),
        F.when(F.col("_n_slots") < expected_hours(year), F.lit("missing_hours")),
        F.when(F.col("_n_null") > 0, F.lit("null_measure")),
    ))
    return agg.select(*SERIES_KEYS, "station_id", "n_rows", "n_hours",
                      F.col("_n_null").alias("n_null_hours"), reasons.alias("reasons"), *extra)


def series_rejects(raw: DataFrame) -> DataFrame:
    """Series that cannot give a full 8,760-hour year, with every reason."""
    status = series_status(hours_by_series(raw))
    return status.where(F.size("reasons") > 0).select(*SERIES_KEYS, "n_hours", "reasons")


def valid_readings(raw: DataFrame, skip: DataFrame | None = None) -> DataFrame:
    """Winning readings of valid series only, partitioned by series.

    Validity needs every hour of a series, so it is computed with window aggregates over the
    series partition the rows already sit in: no join and no further shuffle, whatever the
    number of series. Series listed in ``skip`` (sensor_id, obs_year) are left out after the
    rows are partitioned by series, so that anti join needs no shuffle of the readings either.
    """
    from pyspark.sql import Window

    hours = hours_by_series(raw)
    if skip is not None:
        hours = hours.join(skip.select(*SERIES_KEYS).distinct(), list(SERIES_KEYS), "left_anti")
    w = Window.partitionBy(*SERIES_KEYS)
    flagged = hours.select(
        "*",
        F.count_if(on_the_hour()).over(w).alias("_n_hours"),
        F.max(F.col("conflicting").cast("int")).over(w).alias("_any_conflict"),
        F.max((~F.col("conflicting") & _any_null_measure()).cast("int")).over(w).alias("_any_null"),
    )
    year = F.col("obs_year")
    valid = ((F.col("_n_hours") >= expected_hours(year)) & ~is_leap(year)
             & (F.col("_any_conflict") == 0) & (F.col("_any_null") == 0))
    keep = valid & ~F.col("conflicting") & on_the_hour()
    return flagged.where(keep).drop("_n_hours", "_any_conflict", "_any_null")


def hourly_calendar(raw: DataFrame, with_station: bool = False, skip: DataFrame | None = None) -> DataFrame:
    """Valid readings stamped with day of year, hour, month and day of month, measures renamed."""
    readings = valid_readings(raw, skip)
    return readings.select(
        *(("station_id",) if with_station else ()),
        *SERIES_KEYS,
        F.dayofyear("obs_time").alias("day_of_year"),
        F.hour("obs_time").alias("hour"),
        F.month("obs_time").alias("month"),
        F.dayofmonth("obs_time").alias("day_of_month"),
        *[F.col(src).alias(dst) for src, dst in zip(FEED_COLUMNS, MEASURES)],
    )


def completeness_audit(raw: DataFrame) -> DataFrame:
    """How complete and how dirty every sensor-year of the feed is, valid or not."""
    hours = hours_by_series(raw, n_distinct=F.size(F.collect_set("h")))
    null_cells = sum(F.col(c).isNull().cast("long") for c in FEED_COLUMNS)
    out = series_status(hours, _n_distinct_rows=F.sum("n_distinct"), n_corrected_hours=F.count_if(F.col("n_distinct") >= 2),
                        n_null_cells=F.sum(F.when(~F.col("conflicting"), null_cells)))
    return out.select(
        *SERIES_KEYS,
        "station_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") - F.col("_n_distinct_rows")).cast("long").alias("n_repeats"),
        F.col("n_hours").cast("long").alias("n_hours"),
        expected_hours(F.col("obs_year")).alias("expected_hours"),
        F.col("n_corrected_hours").cast("long").alias("n_corrected_hours"),
        F.coalesce(F.col("n_null_cells"), F.lit(0)).cast("long").alias("n_null_cells"),
        (F.size("reasons") == 0).alias("valid"),
    )


def measure_dictionary_codes(measures: DataFrame) -> DataFrame:
    """The measure dictionary reduced to (code, column_name, missing_code, instantaneous)."""
    return measures.select("measure_no", "code", "column_name", "missing_code", "instantaneous")


def _long_readings(readings: DataFrame, keys) -> DataFrame:
    """Unpivot the eight feed measures into (keys..., column_name, value)."""
    return readings.unpivot(list(keys), list(FEED_COLUMNS), "column_name", "value")


def missing_code_audit(raw: DataFrame, measures: DataFrame) -> DataFrame:
    """Count winning readings equal to their measure's missing-value code, per series and measure.

    The dictionary has one row per measure and does not grow, so the join broadcasts it.
    """
    readings = dedup(raw).withColumn("obs_year", F.year("obs_time"))
    long = _long_readings(readings, ("sensor_id", "obs_year"))
    codes = F.broadcast(measure_dictionary_codes(measures))
    hits = long.join(codes, "column_name").where(F.col("value") == F.col("missing_code"))
    return hits.groupBy("sensor_id", "obs_year", F.col("code").alias("measure")).agg(
        F.count(F.lit(1)).alias("n_coded"))


PERCENTILE_LEVELS = (0.004, 0.01, 0.02, 0.5, 0.98, 0.99, 0.996)


def measure_percentiles(raw: DataFrame, measures: DataFrame, levels=PERCENTILE_LEVELS,
                        accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of every measure per station, over all winning readings.

    Nulls and missing-value codes are left out. ``percentile_approx`` keeps a bounded sketch per
    group (rank error about 1/accuracy), so a station holding a large share of the feed costs no
    more memory than a small one, and it returns real readings.
    """
    readings = dedup(raw)
    long = _long_readings(readings, ("station_id",))
    codes = F.broadcast(measure_dictionary_codes(measures))
    kept = (long.join(codes, "column_name")
            .where(F.col("value").isNotNull() & (F.col("value") != F.col("missing_code"))))
    agg = kept.groupBy("station_id", F.col("code").alias("measure")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx("value", list(levels), accuracy).alias("_values"))
    return agg.select(
        "station_id", "measure",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in levels]).alias("q"),
                                  F.col("_values").alias("value"))).alias("_i", "_qv"),
        "n_readings",
    ).select("station_id", "measure", F.col("_qv.q").alias("q"), "n_readings",
             F.col("_qv.value").alias("value"))


def instantaneous_shift(raw: DataFrame, measures: DataFrame) -> DataFrame:
    """Valid series with instantaneous measures moved one hour later, the last hour wrapping to the first.

    Which measures move comes from the dictionary's ``instantaneous`` flag, read on the driver (8 rows).
    A per-series window over the hour index does the move; it runs inside the series partitioning.
    """
    from pyspark.sql import Window

    flags = {r["code"]: bool(r["instantaneous"]) for r in measures.select("code", "instantaneous").collect()}
    cal = hourly_calendar(raw).withColumn(
        "hour_of_year", (F.col("day_of_year") - 1) * 24 + F.col("hour"))
    w = Window.partitionBy(*SERIES_KEYS).orderBy("hour_of_year")
    last = Window.partitionBy(*SERIES_KEYS).orderBy("hour_of_year").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    out = []
    for m in MEASURES:
        if flags.get(m, False):
            out.append(F.coalesce(F.lag(m, 1).over(w), F.last(m).over(last)).alias(m))
        else:
            out.append(F.col(m))
    return cal.select(*SERIES_KEYS, "hour_of_year", *out)
