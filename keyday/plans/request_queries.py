"""Serving analysis requests in bulk.

A request names a target (a weather file or a sensor-year), a list of method names as typed by a
user, and a day threshold for continuity. Requests are cleaned and graded first; the valid ones
are served together: every distinct target is fitted once, with only the methods asked for it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.constants import METHODS, THRESHOLD_DAYS
from keyday.operators import clustering, continuity, representatives
from keyday.plans.feed import KEYS, FeedAnalysis, FileAnalysis
from keyday.sources import sensor_feed, weather_files
from keyday.sources.tables import job_folder, read_table


def _canonical(entry: Column) -> Column:
    norm = F.lower(F.trim(entry))
    out = None
    for m in METHODS:
        cond = norm == F.lit(m.lower())
        out = F.when(cond, F.lit(m)) if out is None else out.when(cond, F.lit(m))
    return out


def normalize_requests(requests: DataFrame, lines: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per request: methods_clean, unknown_methods, threshold and status.

    status, first that applies: unknown_target, rejected_series, bad_threshold, no_method, ok.
    The targets are checked against the validation of every weather file and every sensor-year.
    """
    methods = F.coalesce(F.col("methods"), F.array().cast("array<string>"))
    clean = F.filter(F.array(*[F.lit(m) for m in METHODS]),
                     lambda m: F.exists(methods, lambda e: _canonical(e) == m))
    unknown = F.array_distinct(F.filter(methods, lambda e: e.isNotNull() & _canonical(e).isNull()))
    req = requests.select(
        "request_id", "target_kind", "file_name", "sensor_id", "obs_year",
        clean.alias("methods_clean"), unknown.alias("unknown_methods"),
        F.coalesce(F.col("threshold_days"), F.lit(THRESHOLD_DAYS)).cast("int").alias("threshold"))
    files = weather_files.file_status(lines).select(
        F.col("file_name").alias("_file"), F.col("series"), F.size("reasons").alias("_file_reasons"))
    series = sensor_feed.series_status(sensor_feed.hours_by_series(raw)).select(
        F.col("sensor_id").alias("_sensor"), F.col("obs_year").alias("_year"),
        F.size("reasons").alias("_series_reasons"))
    is_file = F.col("target_kind") == "file"
    is_sensor = F.col("target_kind") == "sensor_year"
    joined = (req.join(files, is_file & (F.col("file_name") == F.col("_file")), "left")
              .join(series, is_sensor & (F.col("sensor_id") == F.col("_sensor"))
                    & (F.col("obs_year") == F.col("_year")), "left"))
    known = (is_file & F.col("_file").isNotNull()) | (is_sensor & F.col("_sensor").isNotNull())
    rejected = F.coalesce(F.col("_file_reasons"), F.col("_series_reasons"), F.lit(0)) > 0
    status = (F.when(~known, F.lit("unknown_target"))
              .when(rejected, F.lit("rejected_series"))
              .when(F.col("threshold") < 0, F.lit("bad_threshold"))
              .when(F.size("methods_clean") == 0, F.lit("no_method"))
              .otherwise(F.lit("ok")))
    return joined.select("request_id", "target_kind", "file_name", "sensor_id", "obs_year", "series",
                         "methods_clean", "unknown_methods", "threshold", status.alias("status"))


def targeted_inputs(requests: DataFrame, lines: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Only the weather-file lines and feed rows of the requested targets.

    Validation and fitting of requests then cost in proportion to what is requested, not to the
    whole feed; the target lists are small and the filters are semi joins.
    """
    files = requests.where(F.col("target_kind") == "file").select("file_name").distinct()
    sensor_years = requests.where(F.col("target_kind") == "sensor_year").select(
        F.col("sensor_id").alias("_sensor"), F.col("obs_year").alias("_year")).distinct()
    lines_t = lines.join(files, "file_name", "left_semi")
    raw_t = raw.join(sensor_years, (F.col("sensor_id") == F.col("_sensor"))
                     & (F.year("obs_time") == F.col("_year")), "left_semi")
    return lines_t, raw_t


def request_method_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned analysis requests with canonical methods, threshold and one status each."""
    requests = read_table(spark, data_dir, "analysis_requests")
    lines_t, raw_t = targeted_inputs(requests, read_table(spark, data_dir, "weather_file_lines"),
                                     read_table(spark, data_dir, "hourly_obs"))
    norm = normalize_requests(requests, lines_t, raw_t)
    return norm.select("request_id", "methods_clean", "unknown_methods", "threshold", "status")


def _serve(analysis, keys, wanted: DataFrame, asks: DataFrame) -> DataFrame:
    """Representative days and continuity per (request, method, cluster) for one kind of target.

    ``wanted`` has keys and ``methods`` (union of methods asked per target); ``asks`` has keys,
    request_id, the method and the request's threshold.
    """
    z = analysis.z.join(wanted, keys)
    fits = clustering.fit_candidates(z, keys, METHODS, analysis.ks, emit="selected", methods_col="methods",
                                     point_col="z")
    labels = clustering.selected_labels(fits, keys).persist(StorageLevel.MEMORY_AND_DISK)
    rep = analysis.representative_days(labels)
    wide = representatives.monthly_counts_wide(labels, keys, ("algorithm",))
    per_request = wide.join(asks, keys + ["algorithm"])
    cont = continuity.continuity(per_request, keys, ("algorithm",), "threshold")
    cont = cont.select(*keys, "request_id", F.col("algorithm").alias("Algorithm"),
                       F.col("cluster").alias("Cluster"), "status", "extreme_months")
    out = cont.join(rep, keys + ["Algorithm", "Cluster"])
    return out.select("request_id", "Algorithm", "Cluster", "Month", "Day", "Total_Days", "status",
                      "extreme_months")


def requested_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representative days and continuity for every valid request's methods and threshold."""
    return serve_requests(spark, read_table(spark, data_dir, "analysis_requests"),
                          read_table(spark, data_dir, "weather_file_lines"),
                          read_table(spark, data_dir, "hourly_obs"),
                          job_folder(spark, "requested_analyses"))


def serve_requests(spark: SparkSession, requests: DataFrame, all_lines: DataFrame, all_raw: DataFrame,
                   output_root: str) -> DataFrame:
    """Serve a table of requests; the status of every request is written to
    ``{output_root}/request_status`` as a side output, and the served rows are returned."""
    lines_t, raw_t = targeted_inputs(requests, all_lines, all_raw)
    # The requested targets' rows are read once: validation and fitting both use them.
    lines = lines_t.persist(StorageLevel.MEMORY_AND_DISK)
    raw = raw_t.persist(StorageLevel.MEMORY_AND_DISK)
    # One row per request, kept once: the status side output and the serving both read it.
    norm = normalize_requests(requests, lines, raw).persist(StorageLevel.MEMORY_AND_DISK)
    run = uuid.uuid4().hex
    (norm.select("request_id", "methods_clean", "unknown_methods", "threshold", "status")
     .write.mode("append").parquet(f"{output_root}/request_status/run_id={run}"))
    # One row per accepted request and method; materialised before the fits are planned, so its
    # true size guides the joins.
    ok = norm.where(F.col("status") == "ok").select(
        "request_id", "target_kind", "series", "sensor_id", "obs_year", "threshold",
        F.explode("methods_clean").alias("algorithm")).persist(StorageLevel.MEMORY_AND_DISK)
    ok.count()

    file_asks = ok.where(F.col("target_kind") == "file").select("series", "request_id", "algorithm", "threshold")
    file_wanted = file_asks.groupBy("series").agg(F.collect_set("algorithm").alias("methods"))
    file_lines = lines.join(
        file_wanted.select(F.col("series").alias("_series")),
        weather_files.series_name(F.col("file_name")) == F.col("_series"), "left_semi")
    files = _serve(FileAnalysis(file_lines), ["series"], file_wanted, file_asks)

    sensor_asks = ok.where(F.col("target_kind") == "sensor_year").select(
        *KEYS, "request_id", "algorithm", "threshold")
    sensor_wanted = sensor_asks.groupBy(*KEYS).agg(F.collect_set("algorithm").alias("methods"))
    sensor_raw = raw.join(sensor_wanted.select(F.col("sensor_id").alias("_sensor"), F.col("obs_year").alias("_year")),
                          (F.col("sensor_id") == F.col("_sensor")) & (F.year("obs_time") == F.col("_year")),
                          "left_semi")
    sensors = _serve(FeedAnalysis(sensor_raw), KEYS, sensor_wanted, sensor_asks)
    return files.unionByName(sensors)
