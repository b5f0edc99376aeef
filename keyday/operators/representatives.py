"""From day labels to weighted representative days and monthly cluster counts.

Labels carry only (series, labelling, day_of_year, cluster); month and day of month follow from
the day of year on a non-leap calendar, so no join back to the profiles is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyday.constants import MEASURES, METHOD_RANK
from keyday.operators.calendar import day_of_month_of_day, month_abbr, month_of_day
from keyday.operators.distances import day_cluster_sums, medoids


def cluster_weights(labels: DataFrame, keys, labelling=()) -> DataFrame:
    """Days per non-empty cluster."""
    keys, labelling = list(keys), list(labelling)
    return labels.groupBy(*keys, *labelling, "cluster").agg(F.count(F.lit(1)).alias("n_days"))


def representative_days(z_profiles: DataFrame, labels: DataFrame, keys, labelling=("algorithm",)) -> DataFrame:
    """Per cluster: its medoid in z space as Month and Day, and Total_Days, the cluster size.

    Columns: keys, labelling..., Cluster, Month, Day, Total_Days, day_of_year, mean_distance.
    """
    keys, labelling = list(keys), list(labelling)
    sums = day_cluster_sums(z_profiles, labels, keys, "z", labelling, own_only=True)
    med = medoids(sums, keys, labelling)
    return med.select(
        *keys, *labelling,
        F.col("cluster").alias("Cluster"),
        month_of_day(F.col("day_of_year")).alias("Month"),
        day_of_month_of_day(F.col("day_of_year")).alias("Day"),
        F.col("n_members").cast("long").alias("Total_Days"),
        "day_of_year", "mean_distance",
    )


def with_method_rank(rep: DataFrame, algorithm_col: str = "Algorithm") -> DataFrame:
    rank = F.coalesce(*[F.when(F.col(algorithm_col) == m, F.lit(r)) for m, r in METHOD_RANK.items()])
    return rep.withColumn("method_rank", rank.cast("int"))


def monthly_counts_wide(labels: DataFrame, keys, labelling=()) -> DataFrame:
    """Per cluster, ``counts``: its days in each month 1..12, zeros included (one aggregate)."""
    keys, labelling = list(keys), list(labelling)
    month = month_of_day(F.col("day_of_year"))
    return labels.groupBy(*keys, *labelling, "cluster").agg(
        F.array(*[F.count_if(month == m) for m in range(1, 13)]).alias("counts"))


def monthly_counts_long(wide: DataFrame, keys, labelling=()) -> DataFrame:
    """One row per cluster and month 1..12 with ``n_days``."""
    keys, labelling = list(keys), list(labelling)
    return wide.select(*keys, *labelling, "cluster",
                       F.posexplode("counts").alias("_i", "n_days")).select(
        *keys, *labelling, "cluster", (F.col("_i") + 1).alias("month"),
        F.col("n_days").cast("long").alias("n_days"))


def monthly_matrix(wide: DataFrame, keys, algorithm_col: str = "algorithm") -> DataFrame:
    """One row per series and month: ``counts`` maps "{algorithm}_{cluster}" to that month's days."""
    keys = list(keys)
    name = F.concat(F.col(algorithm_col), F.lit("_"), F.col("cluster").cast("string"))
    long = wide.select(*keys, name.alias("_name"), F.posexplode("counts").alias("_i", "_n"))
    agg = long.groupBy(*keys, (F.col("_i") + 1).alias("month")).agg(
        F.map_from_entries(F.collect_list(F.struct("_name", F.col("_n").cast("long")))).alias("counts"))
    return agg.select(*keys, "month", month_abbr(F.col("month")).alias("month_name"), "counts")


def label_lookup(labels: DataFrame, keys) -> DataFrame:
    """One row per series: ``day_cluster``, the cluster of day i at position i (1-based)."""
    keys = list(keys)
    per_series = labels.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("day_of_year", "cluster"))).alias("_l"))
    return per_series.select(*keys, F.transform("_l", lambda x: x["cluster"]).alias("day_cluster"))


def medoid_lookup(rep: DataFrame, keys) -> DataFrame:
    """One row per series: a map from each medoid day to its (cluster, month, day, weight)."""
    keys = list(keys)
    entry = F.struct(F.col("Cluster").alias("cluster"), F.col("Month").alias("month"),
                     F.col("Day").alias("day_of_month"), F.col("Total_Days").alias("weight"))
    return rep.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("day_of_year", entry))).alias("medoids"))


def cluster_mean_profiles(calendar: DataFrame, labels: DataFrame, keys) -> DataFrame:
    """Average reading of each measure and hour over each cluster's member days, in original units.

    The labels travel as one small array per series and join on the series keys only, so the
    hourly rows stay in their series partitioning (no hour-level shuffle).
    """
    keys = list(keys)
    joined = calendar.join(label_lookup(labels, keys), keys).withColumn(
        "cluster", F.element_at("day_cluster", F.col("day_of_year")))
    long = joined.unpivot(keys + ["cluster", "day_of_year", "hour"], list(MEASURES), "measure", "value")
    # A valid series has exactly one reading per day, hour and measure, so the row count of a
    # (cluster, measure, hour) group is its number of member days.
    return long.groupBy(*keys, "cluster", "measure", "hour").agg(
        F.avg("value").alias("mean_value"),
        F.count(F.lit(1)).alias("n_days"))


def representative_hours(calendar: DataFrame, rep: DataFrame, keys) -> DataFrame:
    """The 24 hourly readings of every representative day, with its weight.

    The medoids travel as one small map per series and join on the series keys only, so the
    hourly rows stay in their series partitioning.
    """
    keys = list(keys)
    joined = calendar.drop("month", "day_of_month").join(medoid_lookup(rep, keys), keys)
    med = F.element_at("medoids", F.col("day_of_year"))
    hit = joined.withColumn("_m", med).where(F.col("_m").isNotNull())
    return hit.select(*keys, F.col("_m.cluster").alias("cluster"), "hour", "day_of_year",
                      F.col("_m.month").alias("month"), F.col("_m.day_of_month").alias("day_of_month"),
                      F.col("_m.weight").alias("weight"), *MEASURES)


def representation_error(calendar: DataFrame, rep: DataFrame, keys) -> DataFrame:
    """How well the weighted representative days reproduce each measure's annual mean."""
    keys = list(keys)
    long = calendar.unpivot(keys + ["day_of_year", "hour"], list(MEASURES), "measure", "value")
    annual = long.groupBy(*keys, "measure").agg(F.avg("value").alias("annual_mean"))
    hours = representative_hours(calendar, rep, keys)
    med_long = hours.unpivot(keys + ["cluster", "weight", "hour"], list(MEASURES), "measure", "value")
    daily = med_long.groupBy(*keys, "measure", "cluster").agg(
        F.avg("value").alias("_day_mean"), F.first("weight").alias("_w"))
    weighted = daily.groupBy(*keys, "measure").agg(
        (F.sum(F.col("_day_mean") * F.col("_w")) / F.lit(365.0)).alias("weighted_mean"))
    out = annual.join(weighted, keys + ["measure"])
    return out.select(*keys, "measure", "annual_mean", "weighted_mean",
                      F.abs(F.col("weighted_mean") - F.col("annual_mean")).alias("abs_error"))
