"""How robust the representative days are: across years of one sensor, and to the time alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.constants import HOURS, MEASURES
from keyday.operators import agreement
from keyday.plans.feed import KEYS, FeedAnalysis, SeriesAnalysis
from keyday.sources import sensor_feed
from keyday.sources.tables import read_table


def cluster_stability_across_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and pair of its valid years: how alike the two years' Ward partitions of the
    calendar are, as Rand and adjusted Rand indices over the 365 days matched by day of year.

    A sensor whose years give very different partitions has representative days that depend on
    the year chosen.
    """
    labels = FeedAnalysis.from_tables(spark, data_dir).labels(["HAC"]).select(*KEYS, "day_of_year", "cluster")
    a = labels.select("sensor_id", F.col("obs_year").alias("year_a"), "day_of_year",
                      F.col("cluster").alias("cluster_a"))
    b = labels.select("sensor_id", F.col("obs_year").alias("year_b"), "day_of_year",
                      F.col("cluster").alias("cluster_b"))
    paired = a.join(b, ["sensor_id", "day_of_year"]).where(F.col("year_a") < F.col("year_b"))
    contingency = paired.groupBy("sensor_id", "year_a", "year_b", "cluster_a", "cluster_b").agg(
        F.count(F.lit(1)).alias("n_days"))
    return agreement.rand_indices(contingency, ["sensor_id", "year_a", "year_b"])


def _shifted_calendar(raw: DataFrame, measures: DataFrame) -> DataFrame:
    shifted = sensor_feed.instantaneous_shift(raw, measures)
    date = F.date_add(F.to_date(F.lit("2025-01-01")), F.floor(F.col("hour_of_year") / 24).cast("int"))
    return shifted.select(
        *KEYS,
        (F.floor(F.col("hour_of_year") / 24) + 1).cast("int").alias("day_of_year"),
        (F.col("hour_of_year") % 24).cast("int").alias("hour"),
        F.month(date).alias("month"), F.dayofmonth(date).alias("day_of_month"),
        *MEASURES)


def representative_day_shift_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid sensor-year: Ward representative days with readings as delivered and with the
    instantaneous measures moved one hour later, and whether the two sets of days agree.

    Whether the original tool shifted those measures is not known; this shows what the choice
    changes.
    """
    raw = read_table(spark, data_dir, "hourly_obs")
    plain = FeedAnalysis(raw)
    shifted = SeriesAnalysis(_shifted_calendar(raw, read_table(spark, data_dir, "weather_measures")), KEYS)

    def days(analysis) -> DataFrame:
        rep = analysis.representative_days(analysis.labels(["HAC"]))
        return rep.groupBy(*KEYS).agg(
            F.array_sort(F.collect_list(F.struct("Month", "Day", "Total_Days"))).alias("days"))

    a = days(plain).withColumnRenamed("days", "days_plain")
    b = days(shifted).withColumnRenamed("days", "days_shifted")
    out = a.join(b, KEYS, "full")
    return out.select(*KEYS, F.size("days_plain").alias("n_clusters_plain"),
                      F.size("days_shifted").alias("n_clusters_shifted"),
                      (F.col("days_plain") == F.col("days_shifted")).alias("same_days"),
                      "days_plain", "days_shifted")


def _mean_dry_bulb(analysis: SeriesAnalysis, name: str) -> DataFrame:
    """Annual mean dry-bulb temperature of each series, from the kept profiles, so that the readings are not cleaned twice."""
    hours = F.slice("features", MEASURES.index("DBT") * HOURS + 1, HOURS)
    return analysis.z.select(*analysis.keys, F.explode(hours).alias("value")).groupBy(*analysis.keys).agg(F.avg("value").alias(name))


def file_vs_sensor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid weather file matched to exactly one station by its header's station code, and per
    valid sensor-year of that station: how alike the file's and the year's Ward partitions of the
    calendar are (Rand and adjusted Rand index by day of year), their numbers of clusters, and the
    two annual mean dry-bulb temperatures.

    It shows whether a typical-year file stands for the years actually measured at its site.
    """
    from keyday.plans.feed import FileAnalysis
    from keyday.sources import weather_files

    lines = read_table(spark, data_dir, "weather_file_lines")
    stations = read_table(spark, data_dir, "weather_stations")
    matched = weather_files.location_headers(lines, stations).where(F.col("station_id").isNotNull()).select(
        "series", "station_id")
    files = FileAnalysis(lines)
    sensors = FeedAnalysis(read_table(spark, data_dir, "hourly_obs"))
    file_labels = files.labels(["HAC"]).select("series", "day_of_year", F.col("cluster").alias("cluster_a"))
    sensor_labels = sensors.labels(["HAC"]).select(*KEYS, "day_of_year", F.col("cluster").alias("cluster_b"))
    # A sensor belongs to one station; two columns of the feed give the link.
    sensor_station = sensors.raw.select("sensor_id", "station_id").distinct()
    valid_years = sensor_labels.select(*KEYS).distinct().join(sensor_station, "sensor_id")
    pairs = matched.join(valid_years, "station_id")
    joined = (pairs.join(file_labels, "series")
              .join(sensor_labels, KEYS + ["day_of_year"]))
    keys = ["series", "station_id", *KEYS]
    contingency = joined.groupBy(*keys, "cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("n_days"))
    agree = agreement.rand_indices(contingency, keys)
    k_file = file_labels.groupBy("series").agg(F.count_distinct("cluster_a").cast("int").alias("file_k"))
    k_sensor = sensor_labels.groupBy(*KEYS).agg(F.count_distinct("cluster_b").cast("int").alias("sensor_k"))
    dbt_file, dbt_sensor = _mean_dry_bulb(files, "file_mean_dbt"), _mean_dry_bulb(sensors, "sensor_mean_dbt")
    out = agree.join(k_file, "series").join(k_sensor, KEYS).join(dbt_file, "series").join(dbt_sensor, KEYS)
    return out.select("series", "station_id", *KEYS, "file_k", "sensor_k", "rand_index", "adjusted_rand_index",
                      "file_mean_dbt", "sensor_mean_dbt")
