"""Published sets of outputs, and the batch job's alignment and strict mode."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyday.plans import release
from keyday.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    """The folder's files, and copies of the valid ones under names with odd characters."""
    table = read_table(spark, sf0001, "weather_file_lines")
    names = F.explode(F.array(F.lit(""), F.lit("a=b+c %41 ü ")))
    return table.withColumn("name", names).select(F.concat("name", "file_name").alias("file_name"), "line_no", "line").checkpoint()


def seen(spark, root) -> list[tuple]:
    return sorted((row.series, output, tuple(row.lines)) for output in release.OUTPUTS
                  for row in release.published_text(spark, root, output).collect())


def test_readers_see_the_old_set_until_the_new_one_is_whole(spark, lines):
    root = tempfile.mkdtemp(prefix="release-")
    release.prepare_release(spark, lines, root, "one", methods=["HAC"])
    assert seen(spark, root) == []
    release.publish_release(spark, root, "one")
    first = seen(spark, root)
    series = sorted({row[0] for row in first})
    assert len(series) > 1 and len(first) == 3 * len(series)

    again, broken = series[0], series[-1]
    rerun = spark.createDataFrame([(again,), (broken,)], "series string")
    is_again, is_broken = (F.col("file_name") == f"{name}.epw" for name in (again, broken))
    fields = F.split("line", ",")
    warmer = F.array_join(F.concat(F.slice(fields, 1, 6), F.array((fields[2].cast("int") * 1.5).cast("string")), F.slice(fields, 8, 40)), ",")
    changed = lines.withColumn("line", F.when(is_again & (F.col("line_no") > 8), warmer).otherwise(F.col("line"))).where(
        ~is_broken | (F.col("line_no") < 4000))
    release.prepare_release(spark, changed, root, "two", rerun, methods=["HAC"])
    assert seen(spark, root) == first  # a run stopped here has changed nothing
    release.publish_release(spark, root, "two")
    second = seen(spark, root)
    assert [row for row in second if row[0] != again] == [row for row in first if row[0] not in (again, broken)]
    assert [row for row in second if row[0] == again] != [row for row in first if row[0] == again]


def test_summary_counts_agree(spark, sf0001):
    rows = release.epw_folder_release(spark, sf0001).toPandas()
    assert (rows.total_days == 1095).all() and (rows.groupby("series").size() == 3).all()
    assert (rows.groupby("series").n_clusters.nunique() == 1).all()
    wanted = {"representative_days": rows.n_clusters + 1, "monthly_distribution": 13, "continuity_report": 5 * rows.n_clusters + 10}
    for output, count in wanted.items():
        assert (rows.n_lines == count)[rows.output == output].all()
