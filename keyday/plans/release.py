"""Publishing the outputs of a weather folder together.

A run writes all its outputs to a folder of its own, a release, which nobody reads yet. Then one small file
is added to the list of published series, and names the release that each of them is read from now on.
Readers look the series up there. So they see the whole old set or the whole new one, and a run that
stops before its last step changes nothing for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.plans.file_queries import run_folder_job
from keyday.sources import exports, weather_files
from keyday.sources.tables import job_folder, read_table

OUTPUTS = ("representative_days", "monthly_distribution", "continuity_report")
PUBLISHED = "series string, release string, version long"


def published_series(spark: SparkSession, root: str) -> DataFrame:
    """The release that each published series is read from; series whose file broke have none and are left out."""
    entries = exports.read_or_none(spark, PUBLISHED, f"{root}/published")
    entries = entries if entries is not None else spark.createDataFrame([], PUBLISHED)
    return entries.groupBy("series").agg(F.max_by("release", "version").alias("release"), F.max("version").alias("version")).where(
        "release <> ''")


def prepare_release(spark: SparkSession, lines: DataFrame, root: str, release: str, rerun: DataFrame | None = None, **options) -> None:
    """Write the outputs of all series that are not published yet, or that ``rerun`` lists, into ``release``.

    Started again under the same name, it goes on where it stopped. ``options`` go to ``run_folder_job``.
    """
    done = published_series(spark, root).select("series")
    if rerun is not None:
        done = done.join(rerun.select("series"), "series", "left_anti")
    named = lines.withColumn("series", weather_files.series_name(F.col("file_name")))
    run_folder_job(spark, named.join(done, "series", "left_anti").drop("series"), f"{root}/releases/{release}", **options)


def publish_release(spark: SparkSession, root: str, release: str) -> None:
    """Make every series of a finished release visible at once, and hide those whose files it rejected."""
    folder = f"{root}/releases/{release}"
    before = published_series(spark, root)
    version = (before.agg(F.max("version")).first()[0] or 0) + 1
    done = exports.read_done(spark, f"{folder}/_done")
    done = done.select("series").distinct() if done is not None else before.select("series").limit(0)
    gone = exports.read_rejects(spark, f"{folder}/rejects").select("series").join(before, "series", "left_semi").distinct()
    entries = done.withColumn("release", F.lit(release)).unionByName(gone.withColumn("release", F.lit("")))
    # A single file, so that the commit of the write shows all series in the same moment.
    entries.withColumn("version", F.lit(version).cast("long")).coalesce(1).write.mode("append").parquet(f"{root}/published")


def published_text(spark: SparkSession, root: str, output: str) -> DataFrame:
    """The published file of every series for one of ``OUTPUTS``: ``series`` and ``lines``."""
    current = published_series(spark, root)
    if not current.head(1):
        return spark.createDataFrame([], "series string, lines array<string>")
    # Several releases are several tables to Spark, so series and release are read from the paths, which are escaped twice.
    files = spark.read.option("recursiveFileLookup", True).text(f"{root}/releases/*/{output}", wholetext=True)
    path = F.col("_metadata.file_path")
    series = _unescaped(_unescaped(F.regexp_extract(path, r"/series=([^/]*)/[^/]*$", 1)))
    release = F.regexp_extract(path, r"/releases/([^/]+)/[^/]+/series=[^/]*/[^/]*$", 1)
    return (files.select(series.alias("series"), release.alias("release"), F.split(F.regexp_replace("value", "\n$", ""), "\n").alias("lines"))
            .join(current, ["series", "release"]).select("series", "lines"))


def _unescaped(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def release_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines, clusters and days of every published file, to see at a glance that the outputs of a series agree."""
    def total(texts: Column, to_number) -> Column:
        return F.aggregate(texts, F.lit(0).cast("long"), lambda sum_, text: sum_ + to_number(text))

    def cells(line: Column) -> Column:
        return F.slice(F.split(line, ","), 2, 1_000_000)

    lines, rows = F.col("lines"), F.expr("slice(lines, 2, size(lines))")
    covered = F.filter(lines, lambda line: line.contains("Total Days Covered"))
    counts = {
        "representative_days": (F.size(rows), total(rows, lambda line: F.element_at(F.split(line, ","), -1).cast("long"))),
        "monthly_distribution": (F.size(cells(lines[0])), total(rows, lambda line: total(cells(line), lambda cell: cell.cast("long")))),
        "continuity_report": (F.size(F.filter(lines, lambda line: line.contains("▶"))),
                              total(covered, lambda line: F.regexp_extract(line, r": (\d+) days", 1).cast("long"))),
    }
    parts = [published_text(spark, root, output).select(
        "series", F.lit(output).alias("output"), F.size("lines").cast("long").alias("n_lines"),
        clusters.cast("long").alias("n_clusters"), days.alias("total_days")) for output, (clusters, days) in counts.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def epw_folder_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse a folder of weather files, publish all outputs together, and sum up what readers now see."""
    root = job_folder(spark, "weather_release")
    prepare_release(spark, read_table(spark, data_dir, "weather_file_lines"), root, "first")
    publish_release(spark, root, "first")
    return release_summary(spark, root)
