"""Per-series file outputs: one folder ``series=<name>/`` per series under each output root.

Files are written by Spark's partitioned writers with dynamic partition overwrite, so a rerun of
some series replaces exactly their folders and leaves all others alone, and every write commits
atomically through the output committer (a failed or retried task leaves no partial file).
Each series is gathered into one task first, so each folder holds exactly one file. A series that
lost its result keeps a file with one blank row, which the readers here leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keyday.constants import METHODS
from keyday.operators.calendar import month_abbr
from keyday.sources.keyed_tables import NOTHING_WRITTEN

REP_COLUMNS = ("Algorithm", "Cluster", "Month", "Day", "Total_Days")
REP_SCHEMA = "Algorithm string, Cluster int, Month int, Day int, Total_Days long, series string"
LINES_SCHEMA = "value string, series string"
REJECTS_SCHEMA = "file_name string, reasons array<string>, series string"


def _one_file_per_series(df: DataFrame, order) -> DataFrame:
    return df.repartition("series").sortWithinPartitions("series", *order)


def write_representative_days_csv(rep: DataFrame, path: str, methods=METHODS) -> None:
    """CSV per series with header Algorithm,Cluster,Month,Day,Total_Days, methods in order, no index."""
    rank = F.coalesce(*[F.when(F.col("Algorithm") == m, F.lit(i)) for i, m in enumerate(methods)])
    out = rep.select("series", *REP_COLUMNS, rank.alias("_rank"))
    (_one_file_per_series(out, ["_rank", "Cluster"]).drop("_rank")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).partitionBy("series").csv(path))


def read_representative_days_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-series CSVs back; ``series`` comes from the folder names, as text."""
    df = spark.read.schema(REP_SCHEMA).option("header", True).csv(path)
    return df.where("Algorithm is not null").select("series", *REP_COLUMNS)


def write_lines(lines: DataFrame, path: str) -> None:
    """Text file per series from rows (series, line_no, line), lines in line_no order."""
    out = lines.select("series", "line_no", F.col("line").alias("value"))
    (_one_file_per_series(out, ["line_no"]).drop("line_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("series").option("encoding", "UTF-8").text(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read per-series text files back as (series, line_no, line).

    Each file is read whole and split, so line numbers are exact whatever the file's size.
    """
    df = spark.read.schema(LINES_SCHEMA).text(path, wholetext=True).where(F.trim(F.translate("value", "\n", "")) != "")
    parts = df.select("series", F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n"))
                      .alias("_i", "line"))
    return parts.select("series", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def monthly_distribution_lines(wide: DataFrame, methods=METHODS) -> DataFrame:
    """CSV lines of the month-by-cluster matrix per series: header, then Jan..Dec.

    ``wide`` has series, algorithm, cluster and ``counts`` (12 monthly counts). Columns are
    "{method}_{cluster}", methods in the given order and clusters ascending; the header's first
    cell is empty.
    """
    rank = F.coalesce(*[F.when(F.col("algorithm") == m, F.lit(i)) for i, m in enumerate(methods)])
    cols = wide.groupBy("series").agg(F.array_sort(F.collect_list(
        F.struct(rank.alias("r"), F.col("cluster").alias("c"),
                 F.concat(F.col("algorithm"), F.lit("_"), F.col("cluster").cast("string")).alias("name"),
                 F.col("counts").alias("counts")))).alias("_cols"))
    header = F.concat(F.lit(","), F.array_join(F.transform("_cols", lambda c: c["name"]), ","))
    month_lines = F.transform(
        F.sequence(F.lit(1), F.lit(12)),
        lambda m: F.concat(month_abbr(m), F.lit(","), F.array_join(
            F.transform("_cols", lambda c: F.element_at(c["counts"], m).cast("string")), ",")))
    all_lines = F.concat(F.array(header), month_lines)
    return cols.select("series", F.posexplode(all_lines).alias("_i", "line")).select(
        "series", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def read_done(spark: SparkSession, path: str) -> DataFrame | None:
    """Series recorded as complete in a manifest table, or None when there is none yet."""
    return read_or_none(spark, "series string", path)


def read_or_none(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Rejected files by series; a series given without a file name is no longer rejected."""
    (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("series").parquet(path))


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The files that are rejected now: series, file_name and reasons."""
    df = read_or_none(spark, REJECTS_SCHEMA, path)
    df = df if df is not None else spark.createDataFrame([], REJECTS_SCHEMA)
    return df.where("file_name is not null").select("series", "file_name", "reasons")


def record_done(series: DataFrame, path: str) -> None:
    """Append completed series to the manifest (small: one row per series)."""
    series.select("series").write.mode("append").parquet(path)
