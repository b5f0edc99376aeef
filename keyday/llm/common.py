"""Helpers shared by the corpus operators: reading texts in tasks and graph components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.session import ship
from keyday.sources.tables import checkpoint_root

WORD = r"[^\x20\x09-\x0D]"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def run_batches(df: DataFrame, work: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the executors of a local session.

    Python workers live on from task to task, so each task gives back the memory that Arrow holds in reserve.
    """
    ship(df.sparkSession)

    def work_and_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(work_and_release, schema)


@contextmanager
def batches_of(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Jobs that run inside hand rows to Python in batches of at most about ``most_bytes``.

    A batch stands in the executor's memory several times, on both sides and on the way.
    """
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, str(most_bytes))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def texts_of(column: pa.Array, at_once: int = 256) -> Iterator[str]:
    """The texts of a column, of which only a few stand in memory as Python strings; a null is an empty text."""
    for start in range(0, len(column), at_once):
        for text in column.slice(start, at_once).to_pylist():
            yield text or ""


def text_bytes(column: pa.Array) -> list[bytes]:
    """The values of a binary column; a null is an empty text."""
    return [value or b"" for value in column.to_pylist()]


def with_text_bytes(docs: DataFrame, *others: str, text_col: str = "text") -> DataFrame:
    """The named columns and the text as UTF-8 bytes in column ``body``."""
    return docs.select(*others, F.col(text_col).cast("binary").alias("body"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so a lost executor loses no finished work."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph, named by its smallest node.

    ``links`` has long columns ``a`` and ``b``. Returns ``node`` and ``component``; nodes without a
    link to another node do not appear. Alternates the large-star and small-star steps, which reach
    a star per component in a number of passes that grows with the logarithm of its diameter. Each
    step finds a node's smallest neighbour with a partial aggregate and joins it back, so a node
    with very many links is never gathered in one place.
    """

    def smallest(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias(name))

    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both, "low").withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = smallest(large, "low")
        joined = large.join(low, "a")
        small = (joined.select("a", F.col("low").alias("b"))
                 .unionByName(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))))
        links = checkpointed(small.distinct())
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
