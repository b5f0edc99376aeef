"""Daily profiles and their per-series standardisation.

A daily profile lays out one day of a series as 194 numbers: index ``24 * v + h`` holds measure
``v`` at hour ``h`` (measure-major), then month and day of month. Every step here groups by the
series keys (plus day or position), so on input partitioned by series it runs without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyday.constants import CANDIDATE_KS, HOURS, MEASURES


def _field_getter(name: str):
    return lambda cell: cell[name].cast("double")


def day_hour_matrix(calendar: DataFrame, keys) -> DataFrame:
    """One row per (series, measure, day): ``values`` holds the 24 hourly readings in hour order.

    The hours are gathered per day first (inside the series partitioning) and split into measures
    afterwards, so no per-measure copy of the readings is shuffled.
    """
    keys = list(keys)
    days = calendar.groupBy(*keys, "day_of_year").agg(
        F.array_sort(F.collect_list(F.struct("hour", *MEASURES))).alias("_cells"))
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.transform("_cells", _field_getter(m)).alias("values"))
                     for m in MEASURES])
    return days.select(*keys, "day_of_year", F.inline(rows)).select(*keys, "measure", "day_of_year", "values")


def daily_profiles(calendar: DataFrame, keys) -> DataFrame:
    """One row per (series, day) with the 194-value ``features`` array, month and day_of_month."""
    keys = list(keys)
    days = calendar.groupBy(*keys, "day_of_year").agg(
        F.min("month").alias("month"),
        F.min("day_of_month").alias("day_of_month"),
        F.array_sort(F.collect_list(F.struct("hour", *MEASURES))).alias("_cells"),
    )
    parts = [F.transform("_cells", _field_getter(m)) for m in MEASURES]
    calendar_part = F.array(F.col("month").cast("double"), F.col("day_of_month").cast("double"))
    return days.select(*keys, "day_of_year", "month", "day_of_month",
                       F.concat(*parts, calendar_part).alias("features"))


def hours_of(profiles: DataFrame, keys) -> DataFrame:
    """The hourly readings that ``daily_profiles`` laid out: one row per series, day and hour with the eight measures."""
    hours = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda hour: F.struct(
        hour.alias("hour"), *[F.get("features", hour + HOURS * at).alias(name) for at, name in enumerate(MEASURES)]))
    return profiles.select(*keys, "day_of_year", "month", "day_of_month", F.inline(hours))


def feature_statistics(profiles: DataFrame, keys) -> DataFrame:
    """Mean, population deviation, minimum and maximum of every profile position of every series."""
    keys = list(keys)
    cells = profiles.select(*keys, F.posexplode("features").alias("position", "value"))
    return cells.groupBy(*keys, "position").agg(
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev_pop"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def standardize(profiles: DataFrame, keys) -> DataFrame:
    """Add ``z``: each position as a z-score within its series; constant positions give 0.

    Constancy is tested as min = max, never by a deviation near 0, so a column of equal values
    always gives exact zeros and never divides by zero.
    """
    keys = list(keys)
    stats = feature_statistics(profiles, keys)
    per_series = stats.groupBy(*keys).agg(
        F.array_sort(F.collect_list(
            F.struct("position", "mean", "stddev_pop", "min_value", "max_value"))).alias("_stats"))
    joined = profiles.join(per_series, keys)
    z = F.zip_with(
        "features", "_stats",
        lambda v, s: F.when(s["min_value"] == s["max_value"], F.lit(0.0))
        .otherwise((v - s["mean"]) / s["stddev_pop"]))
    return joined.select(*[c for c in profiles.columns], z.alias("z"))


def constant_positions(profiles: DataFrame, keys) -> DataFrame:
    """Per series, the profile positions whose values never change over the year."""
    keys = list(keys)
    stats = feature_statistics(profiles, keys)
    const = stats.groupBy(*keys).agg(
        F.array_sort(F.collect_list(
            F.when(F.col("min_value") == F.col("max_value"), F.col("position")))).alias("constant_positions"))
    return const.select(*keys, F.size("constant_positions").alias("n_constant"), "constant_positions")


def feasible_cluster_counts(z_profiles: DataFrame, keys, ks=CANDIDATE_KS) -> DataFrame:
    """Per series, the number of distinct z arrays and the candidate cluster counts it supports."""
    keys = list(keys)
    distinct = z_profiles.groupBy(*keys).agg(F.count_distinct("z").cast("int").alias("n_distinct_days"))
    ks_arr = F.array(*[F.lit(int(k)) for k in sorted(ks)])
    feasible = F.filter(ks_arr, lambda k: k <= F.col("n_distinct_days"))
    return distinct.select(*keys, "n_distinct_days", feasible.alias("feasible_ks"),
                           (F.size(feasible) > 0).alias("analysable"))


def season_of_month(month: Column) -> Column:
    """Meteorological season of a month: 0 Dec-Feb, 1 Mar-May, 2 Jun-Aug, 3 Sep-Nov."""
    return F.floor((month % 12) / 3).cast("int")


def season_labels(profiles: DataFrame, keys) -> DataFrame:
    """Meteorological season of every day as a cluster label (see ``season_of_month``)."""
    keys = list(keys)
    return profiles.select(*keys, "day_of_year", season_of_month(F.col("month")).alias("cluster"))
