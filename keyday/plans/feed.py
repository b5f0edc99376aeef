"""The analysis chain of a keyed table of hourly readings, built lazily step by step.

hourly readings -> daily profiles -> z-scores -> principal components -> clusterings ->
representative days, monthly counts and continuity.

Two inputs feed it: the raw sensor feed (a series is a sensor-year) and a folder of weather files
(a series is a file). Each property is a lazy DataFrame; Spark plans the whole chain when a
result is asked for.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from keyday.constants import CANDIDATE_KS, METHODS, SERIES_KEYS, THRESHOLD_DAYS
from keyday.operators import clustering, continuity, profiles, reduction, representatives
from keyday.sources import sensor_feed, weather_files
from keyday.sources.tables import checkpoint_root, read_table

KEYS = list(SERIES_KEYS)


class SeriesAnalysis:
    """Representative-day analysis of every series of an hourly table.

    ``calendar`` has the key columns, day_of_year, hour, month, day_of_month and the eight measures,
    with exactly one row per series, day and hour. ``features=False`` leaves the plain profiles out of ``z``,
    which halves what is kept of it.
    """

    def __init__(self, calendar: DataFrame, keys, methods=METHODS, ks=CANDIDATE_KS, reuse="persist", features=True):
        self.calendar = calendar
        self.keys = list(keys)
        self.methods = clustering.check_methods(methods)
        self.ks = tuple(ks)
        self.reuse = reuse
        self.features = features
        self._labels: dict = {}

    @cached_property
    def profiles(self) -> DataFrame:
        return profiles.daily_profiles(self.calendar, self.keys)

    @cached_property
    def z(self) -> DataFrame:
        """Standardised profiles, still in the series partitioning of the hourly rows.

        With ``reuse`` they are persisted (memory, then local disk): the fits and the medoid search
        both read them, and each would otherwise rebuild them from the raw readings.
        """
        z = profiles.standardize(self.profiles, self.keys)
        z = z if self.features else z.drop("features")
        return z.persist(StorageLevel.MEMORY_AND_DISK) if self.reuse else z

    @cached_property
    def pc(self) -> DataFrame:
        return reduction.pca_scores(self.z, self.keys)

    @cached_property
    def seasons(self) -> DataFrame:
        """Season of every day, read from the kept ``z`` if there is one, so that the readings are not cleaned twice."""
        return profiles.season_labels(self.z if self.reuse else self.profiles, self.keys)

    @cached_property
    def hours(self) -> DataFrame:
        """The readings of ``calendar``, taken from the kept ``z`` if it has them, so that the feed is not cleaned again."""
        return profiles.hours_of(self.z, self.keys) if self.reuse and self.features else self.calendar

    def fits(self, methods=None, emit: str = "all") -> DataFrame:
        """Candidate labels fitted from z, reduced inside each series' task (no shuffle of z)."""
        return clustering.fit_candidates(self.z, self.keys, methods or self.methods, self.ks, emit=emit,
                                         point_col="z")

    def labels(self, methods=None) -> DataFrame:
        """Selected labels of every method: keys, algorithm, k, day_of_year, cluster, n_clusters, score.

        The labels of each method list are fitted once and shared by every output built from
        them (representative days, monthly counts, continuity). ``reuse="persist"`` keeps them
        cached, so one query plans the hourly shuffles once and a lost executor refits only its
        own series; ``reuse="checkpoint"`` writes them to the shared checkpoint folder and cuts the
        lineage, for jobs that write several outputs in separate Spark jobs.
        """
        key = tuple(methods or self.methods)
        if key not in self._labels:
            labels = clustering.selected_labels(self.fits(list(key), emit="selected"), self.keys)
            if self.reuse == "checkpoint":
                checkpoint_root(labels.sparkSession)
                labels = labels.checkpoint()
            elif self.reuse:
                labels = labels.persist(StorageLevel.MEMORY_AND_DISK)
            self._labels[key] = labels
        return self._labels[key]

    def representative_days(self, labels: DataFrame) -> DataFrame:
        rep = representatives.representative_days(self.z, labels, self.keys, ("algorithm",))
        return rep.withColumnRenamed("algorithm", "Algorithm")

    def monthly_wide(self, labels: DataFrame) -> DataFrame:
        return representatives.monthly_counts_wide(labels, self.keys, ("algorithm",))

    def continuity(self, labels: DataFrame, threshold=THRESHOLD_DAYS) -> DataFrame:
        return continuity.continuity(self.monthly_wide(labels), self.keys, ("algorithm",), threshold)

    def report_input(self, labels: DataFrame, threshold=THRESHOLD_DAYS, rep: DataFrame | None = None) -> DataFrame:
        """Representative days joined to their cluster's monthly counts, status and extreme months."""
        rep = self.representative_days(labels) if rep is None else rep
        cont = (self.continuity(labels, threshold)
                .withColumnRenamed("algorithm", "Algorithm").withColumnRenamed("cluster", "Cluster"))
        return rep.join(cont.select(*self.keys, "Algorithm", "Cluster", "counts", "status", "extreme_months"),
                        self.keys + ["Algorithm", "Cluster"])


class FeedAnalysis(SeriesAnalysis):
    """Every valid sensor-year of a raw hourly feed."""

    def __init__(self, raw: DataFrame, methods=METHODS, ks=CANDIDATE_KS, reuse="persist",
                 skip: DataFrame | None = None, features=True):
        self.raw = raw
        super().__init__(sensor_feed.hourly_calendar(raw, skip=skip), KEYS, methods, ks, reuse, features)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, **kw) -> "FeedAnalysis":
        return cls(read_table(spark, data_dir, "hourly_obs"), **kw)


class FileAnalysis(SeriesAnalysis):
    """Every valid weather file of a folder, given as its table of lines."""

    def __init__(self, lines: DataFrame, methods=METHODS, ks=CANDIDATE_KS, reuse="persist"):
        self.lines = lines
        readings = weather_files.hourly_readings(lines).drop("source_year")
        super().__init__(readings, ["series"], methods, ks, reuse)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, **kw) -> "FileAnalysis":
        return cls(read_table(spark, data_dir, "weather_file_lines"), **kw)

