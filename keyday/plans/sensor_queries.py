"""Jobs over the hourly sensor feed, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is the folder holding the tables as ``{name}.parquet``. "Valid series" are the
sensor-years with a full, clean non-leap year (see ``hourly_obs_series_rejects``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.constants import METHODS
from keyday.operators import clustering, continuity, distances, gaps, profiles, reduction, representatives
from keyday.operators.calendar import day_of_month_of_day, month_of_day
from keyday.plans import slices
from keyday.plans.feed import KEYS, FeedAnalysis, SeriesAnalysis
from keyday.sources import keyed_tables, sensor_feed
from keyday.sources.tables import checkpoint_root, job_folder, read_table


def _feed(spark, data_dir, **kw) -> FeedAnalysis:
    return FeedAnalysis.from_tables(spark, data_dir, features=False, **kw)


def _single(spark, data_dir) -> FeedAnalysis:
    """An analysis whose intermediate tables are each read once, so nothing is checkpointed."""
    return FeedAnalysis.from_tables(spark, data_dir, reuse=False)


# ---- feed cleaning and audits ----------------------------------------------------------------

def hourly_obs_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current reading per sensor and hour: re-sends collapse, the latest correction wins."""
    return sensor_feed.dedup(read_table(spark, data_dir, "hourly_obs"))


def hourly_obs_series_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-years that cannot give a full 8,760-hour year, with every reason."""
    return sensor_feed.series_rejects(read_table(spark, data_dir, "hourly_obs"))


def series_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete and how dirty the feed of every sensor-year is."""
    return sensor_feed.completeness_audit(read_table(spark, data_dir, "hourly_obs"))


def missing_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings carrying their measure's missing-value code, per series and measure."""
    return sensor_feed.missing_code_audit(read_table(spark, data_dir, "hourly_obs"),
                                          read_table(spark, data_dir, "weather_measures"))


def hourly_measure_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate design-condition percentiles of every measure per station."""
    return sensor_feed.measure_percentiles(read_table(spark, data_dir, "hourly_obs"),
                                           read_table(spark, data_dir, "weather_measures"))


def instantaneous_measure_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid series with instantaneous measures moved one hour later (optional alignment)."""
    return sensor_feed.instantaneous_shift(read_table(spark, data_dir, "hourly_obs"),
                                           read_table(spark, data_dir, "weather_measures"))


def gap_filled_sensor_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings of every sensor-year that is whole or lacks only short runs of hours, which are filled."""
    return gaps.fill_gaps(read_table(spark, data_dir, "hourly_obs"))


# ---- calendar and profiles ---------------------------------------------------------------------

def hourly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of a valid series with day of year, hour, month and day of month."""
    return _single(spark, data_dir).calendar


def measure_day_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure of each valid series as a day-by-hour matrix, one row per measure and day."""
    return profiles.day_hour_matrix(_single(spark, data_dir).calendar, KEYS)


def daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 194-value profile of every day of every valid series."""
    return _single(spark, data_dir).profiles


def series_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation, minimum and maximum of every profile position per series."""
    return profiles.feature_statistics(_single(spark, data_dir).profiles, KEYS)


def standardized_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles as z-scores within their series."""
    return _single(spark, data_dir).z.drop("features")


def constant_feature_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile positions that never change over a series' year."""
    return profiles.constant_positions(_single(spark, data_dir).profiles, KEYS)


def degenerate_series_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which candidate cluster counts a series supports, given its distinct days."""
    return profiles.feasible_cluster_counts(_single(spark, data_dir).z, KEYS)


# ---- principal components ----------------------------------------------------------------------

def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept components per series with their variance shares."""
    comp = reduction.pca_components(_single(spark, data_dir).z, KEYS)
    return comp.select(*KEYS, "component", "variance_ratio", "cumulative_ratio", "n_components")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit loading vector of every kept component, sign fixed."""
    comp = reduction.pca_components(_single(spark, data_dir).z, KEYS)
    return comp.select(*KEYS, "component", "loading")


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every standardised day projected on its series' kept components."""
    return _single(spark, data_dir).pc


# ---- season labels as a stand-in for solver labels ---------------------------------------------

def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season label of every day with its calendar date."""
    f = _single(spark, data_dir)
    return f.profiles.select(*KEYS, profiles.season_of_month(F.col("month")).alias("cluster"),
                             "day_of_year", "month", "day_of_month")


def cluster_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per season cluster."""
    return representatives.cluster_weights(_single(spark, data_dir).seasons, KEYS)


def within_cluster_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between every two days of each season cluster, in z space."""
    f = _feed(spark, data_dir)
    return distances.member_pairs(f.z, f.seasons, KEYS, "z")


def day_cluster_mean_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean z distance from every day to every season cluster."""
    f = _feed(spark, data_dir)
    sums = distances.day_cluster_sums(f.z, f.seasons, KEYS, "z")
    return distances.mean_distances(sums).select(*KEYS, "day_of_year", "cluster", "own", "n_members",
                                                  "sum_distance", "mean_distance")


def cluster_medoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medoid day of each season cluster in z space."""
    f = _feed(spark, data_dir)
    rep = representatives.representative_days(f.z, f.seasons, KEYS, ())
    return rep.select(*KEYS, F.col("Cluster").alias("cluster"), "day_of_year",
                      F.col("Month").alias("month"), F.col("Day").alias("day_of_month"), "mean_distance")


def seasonal_representative_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real day that best stands for each meteorological season, with its weight."""
    f = _feed(spark, data_dir)
    rep = representatives.representative_days(f.z, f.seasons, KEYS, ())
    return rep.select(*KEYS, "Cluster", "Month", "Day", "Total_Days")


def _season_silhouettes(f: FeedAnalysis) -> DataFrame:
    sums = distances.day_cluster_sums(f.pc, f.seasons, KEYS, "pc")
    return distances.silhouette_values(sums, KEYS)


def silhouette_given_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the season labelling in principal-component space."""
    return distances.mean_silhouette(_season_silhouettes(_feed(spark, data_dir)), KEYS)


def day_silhouette_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's silhouette with cohesion, separation and nearest other cluster."""
    return _season_silhouettes(_feed(spark, data_dir))


# ---- clustering --------------------------------------------------------------------------------

def _labels_of(spark, data_dir, method: str, count_name: str = "k") -> DataFrame:
    fits = _feed(spark, data_dir).fits([method], emit="all")
    return fits.select(*KEYS, F.col("k").alias(count_name), "day_of_year", "cluster")


def _candidates_of(spark, data_dir, method: str) -> DataFrame:
    fits = _feed(spark, data_dir).fits([method], emit="all")
    return clustering.candidate_table(fits, KEYS)


def _auto_of(spark, data_dir, method: str, count_name: str = "k") -> DataFrame:
    labels = _feed(spark, data_dir).labels([method])
    return labels.select(*KEYS, F.col("k").alias(count_name), "day_of_year", "cluster")


def kmeans_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means labels of every valid series for k = 2..5."""
    return _labels_of(spark, data_dir, "kMeans")


def kmeans_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of every k-means candidate, the chosen k marked."""
    return _candidates_of(spark, data_dir, "kMeans").select(*KEYS, "k", "score", "selected")


def kmeans_auto_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means labels at the k with the best silhouette."""
    return _auto_of(spark, data_dir, "kMeans")


def gmm_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-mixture labels of every valid series for n = 2..5 components."""
    return _labels_of(spark, data_dir, "GMM", "n")


def gmm_candidate_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood, parameter count and BIC of every mixture candidate, the chosen n marked."""
    cand = _candidates_of(spark, data_dir, "GMM")
    return cand.select(*KEYS, F.col("k").alias("n"), "log_likelihood", "n_params", "bic", "selected")


def gmm_auto_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixture labels at the n with the lowest BIC."""
    return _auto_of(spark, data_dir, "GMM", "n")


def ward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward cuts of every valid series at k = 2..5."""
    return _labels_of(spark, data_dir, "HAC")


def ward_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of every Ward cut, the chosen k marked."""
    return _candidates_of(spark, data_dir, "HAC").select(*KEYS, "k", "score", "selected")


def ward_auto_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward labels at the k with the best silhouette."""
    return _auto_of(spark, data_dir, "HAC")


def cluster_days_all_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of all three methods from one shared reduction per series, in long form."""
    labels = _feed(spark, data_dir).labels()
    return labels.select(*KEYS, "algorithm", "day_of_year", "cluster")


def kmeans_days_with_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: chosen k, its silhouette rounded half-to-even to 2 places, and the 365 labels."""
    labels = _feed(spark, data_dir).labels(["kMeans"])
    agg = labels.groupBy(*KEYS).agg(
        F.first("k").alias("k"), F.first("score").alias("_score"),
        F.array_sort(F.collect_list(F.struct("day_of_year", "cluster"))).alias("_l"))
    return agg.select(*KEYS, "k", F.bround("_score", 2).alias("score"),
                      F.transform("_l", lambda x: x["cluster"]).alias("clusters"))


def chosen_k_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many series ended with each number of clusters, per method."""
    labels = _feed(spark, data_dir).labels()
    per_series = labels.groupBy(*KEYS, "algorithm").agg(
        F.count_distinct("cluster").cast("int").alias("n_clusters"))
    return per_series.groupBy("algorithm", "n_clusters").agg(F.count(F.lit(1)).alias("n_series"))


def method_cross_tabulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days shared by each pair of clusters of two methods on the same series."""
    labels = _feed(spark, data_dir).labels()
    wide = labels.groupBy(*KEYS, "day_of_year").pivot("algorithm", ["kMeans", "GMM", "HAC"]).agg(
        F.first("cluster"))
    pairs = [("kMeans", "GMM"), ("kMeans", "HAC"), ("GMM", "HAC")]
    stacked = wide.select(*KEYS, F.explode(F.array(*[
        F.struct(F.lit(a).alias("method_a"), F.lit(b).alias("method_b"),
                 F.col(a).alias("cluster_a"), F.col(b).alias("cluster_b")) for a, b in pairs])).alias("_p"))
    return stacked.groupBy(*KEYS, "_p.method_a", "_p.method_b", "_p.cluster_a", "_p.cluster_b").agg(
        F.count(F.lit(1)).alias("n_days"))


# ---- representative days, monthly counts and continuity ----------------------------------------

def hac_representative_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representative days from Ward clustering with silhouette-chosen k."""
    f = _feed(spark, data_dir)
    rep = f.representative_days(f.labels(["HAC"]))
    return rep.select(*KEYS, "Algorithm", "Cluster", "Month", "Day", "Total_Days")


def combined_representative_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representative days of the three methods stacked, with the method rank."""
    f = _feed(spark, data_dir)
    rep = representatives.with_method_rank(f.representative_days(f.labels()))
    return rep.select(*KEYS, "Algorithm", "Cluster", "Month", "Day", "Total_Days", "method_rank")


def monthly_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of each Ward cluster in each month, all twelve months listed."""
    f = _feed(spark, data_dir)
    wide = f.monthly_wide(f.labels(["HAC"]))
    return representatives.monthly_counts_long(wide, KEYS, ("algorithm",))


def monthly_distribution_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-cluster day counts per series (Ward), rows Jan..Dec."""
    f = _feed(spark, data_dir)
    return representatives.monthly_matrix(f.monthly_wide(f.labels(["HAC"])), KEYS)


def _hac_continuity(f: FeedAnalysis) -> DataFrame:
    return f.continuity(f.labels(["HAC"]))


def core_and_extreme_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core and extreme months of each Ward cluster, threshold 3 days."""
    c = _hac_continuity(_feed(spark, data_dir))
    return c.select(*KEYS, "algorithm", "cluster", "core_months", "extreme_months")


def circular_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks between successive core months of each Ward cluster, round the year."""
    c = _hac_continuity(_feed(spark, data_dir))
    return c.select(*KEYS, "algorithm", "cluster", F.size("core_months").alias("n_core"), "gaps", "n_gaps")


def seasonal_continuity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuity status and extreme months of each Ward cluster."""
    c = _hac_continuity(_feed(spark, data_dir))
    return c.select(*KEYS, "algorithm", "cluster", "status", "extreme_months")


def continuity_status_all_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuity of every cluster of every method."""
    f = _feed(spark, data_dir)
    c = f.continuity(f.labels())
    return c.select(*KEYS, "algorithm", "cluster", "status", "extreme_months", "core_months")


def continuity_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters and series under each continuity status (Ward)."""
    c = _hac_continuity(_feed(spark, data_dir))
    return c.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_clusters"),
        F.count_distinct(*KEYS).alias("n_series"))


def continuity_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text continuity report (Ward) of every valid series, as numbered lines."""
    f = _feed(spark, data_dir)
    return continuity.report_lines(f.report_input(f.labels(["HAC"])), KEYS, ["HAC"])


def seasonal_radar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radar-chart data: twelve monthly counts per Ward cluster on a closed ring."""
    f = _feed(spark, data_dir)
    return continuity.radar_points(f.monthly_wide(f.labels(["HAC"])), KEYS)


def extreme_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member days that fall in an extreme month of their Ward cluster."""
    f = _feed(spark, data_dir)
    labels = f.labels(["HAC"])
    cont = f.continuity(labels).select(*KEYS, "cluster", "counts", "extreme_months")
    days = labels.select(*KEYS, "cluster", "day_of_year").withColumn("month", month_of_day(F.col("day_of_year")))
    hit = days.join(cont, KEYS + ["cluster"]).where(F.array_contains("extreme_months", F.col("month")))
    return hit.select(*KEYS, "cluster", "day_of_year", "month",
                      day_of_month_of_day(F.col("day_of_year")).alias("day_of_month"),
                      F.element_at("counts", F.col("month")).cast("long").alias("month_count"))


def cluster_mean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average hourly weather of each Ward cluster per measure and hour."""
    f = FeedAnalysis.from_tables(spark, data_dir)
    return representatives.cluster_mean_profiles(f.hours, f.labels(["HAC"]), KEYS)


def representative_day_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather of each Ward representative day with its weight."""
    f = FeedAnalysis.from_tables(spark, data_dir)
    rep = f.representative_days(f.labels(["HAC"]))
    return representatives.representative_hours(f.hours, rep, KEYS)


def representation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the weighted representative days against each measure's annual mean (Ward)."""
    f = FeedAnalysis.from_tables(spark, data_dir)
    rep = f.representative_days(f.labels(["HAC"]))
    return representatives.representation_error(f.hours, rep, KEYS)


# ---- the stored sensor-year job ----------------------------------------------------------------

def store_sensor_year_days(spark: SparkSession, raw: DataFrame, output_root: str, methods=METHODS,
                           rerun: DataFrame | None = None, series_per_slice: int = slices.SERIES_PER_SLICE,
                           longest_gap: int = 0) -> str:
    """Analyse the valid sensor-years of ``raw`` and store their representative days.

    The results table (``{output_root}/representative_days``) is keyed by series, method and
    cluster and partitioned by year and sensor bucket. The series are analysed and stored in slices.
    Series already stored are skipped, so a restart after a stop fits only the slices that are
    missing; series listed in ``rerun`` (sensor_id, obs_year) are recomputed and all their earlier
    rows replaced. Rejected series go to ``{output_root}/rejects`` with their reasons and lose
    earlier results, and the others continue. With ``longest_gap``, runs of so many missing hours are
    filled first (see ``operators.gaps``), and only the years that cannot be repaired are rejected.
    """
    table, rejects_path = f"{output_root}/representative_days", f"{output_root}/rejects"
    partitions = ["obs_year", "bucket"]
    stored = keyed_tables.read_or_none(spark, table)
    done = None
    if stored is not None:
        done = stored.select(*KEYS).distinct()
        if rerun is not None:
            done = done.join(rerun.select(*KEYS), KEYS, "left_anti")
        checkpoint_root(spark)
        done = done.checkpoint()
    bucket = keyed_tables.sensor_bucket(F.col("sensor_id"))
    hours = sensor_feed.hours_by_series(raw)
    if done is not None:
        hours = hours.join(done, KEYS, "left_anti")
    checkpoint_root(spark)
    status = sensor_feed.series_status(hours).withColumn("bucket", bucket)
    if longest_gap:
        status = status.drop("reasons").join(gaps.gap_status(raw, longest_gap), KEYS)
        calendar = gaps.filled_calendar(raw, longest_gap)
        calendar = calendar.join(done, KEYS, "left_anti") if done is not None else calendar
    else:
        calendar = sensor_feed.hourly_calendar(raw, skip=done)
    status = status.checkpoint()
    rejected = status.where(F.size("reasons") > 0).select(*KEYS, "bucket", "n_hours", "reasons")
    keyed_tables.upsert(spark, rejected, rejects_path, KEYS, partitions, replace_keys=status.select(*KEYS, "bucket"))
    if stored is not None:
        keyed_tables.upsert(spark, stored.limit(0), table, KEYS, partitions, replace_keys=rejected)
    for readings in slices.slices_of(calendar, KEYS, series_per_slice):
        # Stored readings have lost their place, so they are partitioned by series once for all steps of the analysis.
        placed = readings.repartition(sensor_feed.series_partitions(readings), *KEYS)
        analysis = SeriesAnalysis(placed, KEYS, methods, reuse="checkpoint", features=False)
        rep = analysis.representative_days(analysis.labels()).select(
            *KEYS, "Algorithm", "Cluster", "Month", "Day", "Total_Days").withColumn("bucket", bucket)
        keyed_tables.upsert(spark, rep, table, KEYS, partitions,
                            replace_keys=readings.select(*KEYS).distinct().withColumn("bucket", bucket))
        analysis.z.unpersist()
    return table


def sensor_year_representative_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full job on the raw feed: clean, validate, cluster three ways, store representative days."""
    table = store_sensor_year_days(spark, read_table(spark, data_dir, "hourly_obs"),
                                   job_folder(spark, "sensor_year_days"))
    schema = "sensor_id bigint, obs_year int, Algorithm string, Cluster int, Month int, Day int, Total_Days bigint"
    return keyed_tables.read_or_empty(spark, table, schema)
