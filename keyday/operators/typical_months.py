"""Choosing, for every station and calendar month, the measured month that is most like all others.

A candidate is one sensor's month of one year with every hour. For each measure, the distribution of
its daily means is compared with that of all the station's candidates for the same month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyday.constants import FEED_COLUMNS
from keyday.operators.calendar import month_length
from keyday.sources.tables import checkpoint_root

CANDIDATE = ["station_id", "month", "sensor_id", "obs_year"]
TIE = 1e-9


def daily_means(hours: DataFrame) -> DataFrame:
    """Daily means of the candidates: ``CANDIDATE``, ``day`` and the eight measures; 29 February is left out.

    ``hours`` has one current reading per sensor and hour.
    """
    complete = F.lit(True)
    for column in FEED_COLUMNS:
        complete = complete & F.col(column).isNotNull()
    time = F.col("obs_time")
    days = (hours.where(complete & (time == F.date_trunc("hour", time)) & ~((F.month(time) == 2) & (F.dayofmonth(time) == 29)))
            .groupBy("station_id", F.month(time).alias("month"), "sensor_id", F.year(time).alias("obs_year"), F.dayofmonth(time).alias("day"))
            .agg(F.count("*").alias("n_hours"), *[F.round(F.avg(c), 6).alias(c) for c in FEED_COLUMNS]))
    n_hours = F.sum("n_hours").over(Window.partitionBy(*CANDIDATE))
    return days.withColumn("n_hours", n_hours).where(F.col("n_hours") == 24 * month_length(F.col("month"))).drop("n_hours")


def distribution_gaps(days: DataFrame) -> DataFrame:
    """``gap`` of every candidate: over the measures, the sum of the mean distance to the pool's distribution.

    The pool is counted by value first, and the values of a busy station are ranked in bins of one unit whose
    totals are added up separately, so its days are never sorted in one task.
    """
    pool = ["station_id", "month", "measure"]
    values = days.unpivot([*CANDIDATE, "day"], list(FEED_COLUMNS), "measure", "value")
    counts = values.groupBy(*pool, F.floor("value").alias("bin"), "value").agg(F.count("*").alias("n"))
    up_to, whole = Window.partitionBy(*pool).orderBy("bin"), Window.partitionBy(*pool)
    bins = counts.groupBy(*pool, "bin").agg(F.sum("n").alias("n"))
    bins = bins.select(*pool, "bin", (F.sum("n").over(up_to) - F.col("n")).alias("below"), F.sum("n").over(whole).alias("all"))
    in_bin = F.sum("n").over(Window.partitionBy(*pool, "bin").orderBy("value"))
    shares = (counts.withColumn("in_bin", in_bin).join(bins, [*pool, "bin"])
              .select(*pool, "value", ((F.col("below") + F.col("in_bin")) / F.col("all")).alias("share")))
    own = F.cume_dist().over(Window.partitionBy(*CANDIDATE, "measure").orderBy("value"))
    ranked = values.withColumn("own", own).join(shares, [*pool, "value"])
    distance = F.abs(F.col("own") - F.col("share"))
    return (ranked.groupBy(*CANDIDATE, "measure").agg(F.avg(distance).alias("gap"))
            .groupBy(*CANDIDATE).agg(F.sum("gap").alias("gap")))


def typical_months(hours: DataFrame) -> DataFrame:
    """``CANDIDATE`` rows: the source of each month, for stations that have one for all twelve.

    Candidates whose gaps tie go by the earliest year, then the lowest sensor.
    """
    checkpoint_root(hours.sparkSession)
    gaps = distribution_gaps(daily_means(hours).checkpoint())  # several passes read the daily means
    lowest = F.min("gap").over(Window.partitionBy("station_id", "month"))
    chosen = (gaps.withColumn("lowest", lowest).where(F.col("gap") <= F.col("lowest") + TIE)
              .groupBy("station_id", "month").agg(F.min(F.struct("obs_year", "sensor_id")).alias("first")))
    n_months = F.count("*").over(Window.partitionBy("station_id"))
    return chosen.withColumn("n_months", n_months).where("n_months = 12").select("station_id", "month", "first.sensor_id", "first.obs_year")
