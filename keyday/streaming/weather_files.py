"""Structured Streaming job that parses weather files as they land in a folder.

A landing folder of raw files is read with ``wholetext``, so each file arrives whole in exactly one
micro-batch and is parsed from all of its lines. Each batch writes the hourly rows of its valid
files and the rejects of the others, partitioned by series with dynamic partition overwrite, so
replaying a batch after a restart rewrites the same folders and never duplicates rows. The
stream's checkpoint records which files were taken, so each file is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyday.sources import weather_files

LINES_SCHEMA = "file_name string, line_no int, line string"


def folder_file_stream(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Files landing in ``folder`` as a stream of whole files: (file_name, text).

    A file arrives as one binary record, so it is always parsed from all of its lines. The
    streaming file source can hand the same whole file to a micro-batch more than once;
    ``file_lines`` keeps one copy per file name within each batch.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = (spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", pattern)
             .load(folder))
    return files.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
                        F.decode("content", "UTF-8").alias("text"))


def file_lines(files: DataFrame) -> DataFrame:
    """Whole files (file_name, text) as numbered lines, one copy of each file."""
    one = files.dropDuplicates(["file_name"])
    lines = one.select("file_name",
                       F.posexplode(F.split(F.regexp_replace("text", r"\n$", ""), "\n")).alias("_i", "line"))
    return lines.select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def line_table_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """Parquet files of (file_name, line_no, line) landing in ``folder`` as a stream.

    Each landing file must hold every line of the weather files it contains.
    """
    return spark.readStream.schema(LINES_SCHEMA).option("pathGlobFilter", pattern).parquet(folder)


def ingest_weather_files(lines: DataFrame, readings_table: str, rejects_table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Parse each arriving weather file once into hourly rows; list rejected files on the side.

    ``lines`` is a stream of (file_name, line_no, line) or of whole files (file_name, text).
    """
    whole_files = "text" in lines.columns

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        if whole_files:
            batch = file_lines(batch)
        batch = batch.persist()
        readings = weather_files.hourly_readings(batch)
        (readings.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("series").parquet(readings_table))
        rejects = weather_files.rejects(batch)
        (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("series").parquet(rejects_table))
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_readings(spark: SparkSession, readings_table: str) -> DataFrame:
    from keyday.sources.keyed_tables import read_or_none
    schema = ("day_of_year int, hour int, month int, day_of_month int, source_year int, DBT double, "
              "DPT double, RH double, GHR double, DNR double, DHR double, WS double, WD double, series string")
    df = read_or_none(spark, readings_table, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select("series", "day_of_year", "hour", "month", "day_of_month", "source_year",
                     "DBT", "DPT", "RH", "GHR", "DNR", "DHR", "WS", "WD")
