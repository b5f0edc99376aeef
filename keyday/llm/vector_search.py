"""Exact nearest vectors by inner product, with the three phases of the uniform threshold algorithm.

A score is the sum of its parts over blocks of dimensions. Each block is a list of its own:

1. Every task gathers the best candidates of each list. The k-th best of their whole scores is a safe
   cutoff, since at least k vectors reach it.
2. The cutoff goes back to the tasks. A vector that reaches it has at least one part of cutoff / lists
   or more, so only such entries are collected.
3. The scores of these entries are resolved from all their parts, and those below the cutoff go.

The queries are taken in blocks of fixed size, each searched against all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyday.llm.common import run_batches
from keyday.sources.tables import job_folder, read_table

SCALE = 256
LISTS = 2
QUERIES_AT_ONCE = 2048
ROWS_AT_ONCE = 4096
EXACT = 2**53  # whole numbers up to here are exact as doubles
LONGS = -2**63, 2**63 - 1
PAIRS = "query_id long, vec_id long, score long"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` as doubles, without vectors that are null or hold null, infinite or no number."""
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(bad, F.lit(False))))


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """floor(256 x) of every component, one row per vector, cut or filled with zeros to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[row[place < width], place[place < width]] = np.floor(SCALE * values[place < width])
    return out


def list_parts(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Parts of all scores, one matrix of queries by rows for each block of dimensions; always exact.

    Doubles serve while every sum fits them. Larger components are multiplied as Python integers.
    """
    edges = [queries.shape[1] * i // LISTS for i in range(LISTS + 1)]
    spans = [slice(a, b) for a, b in zip(edges, edges[1:])]
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, queries.shape[1]) < EXACT:
        return np.stack([queries[:, span] @ rows[:, span].T for span in spans])
    whole = np.frompyfunc(int, 1, 1)
    q, r = whole(queries), whole(rows)
    return np.stack([q[:, span] @ r[:, span].T for span in spans])


def whole_scores(parts: np.ndarray) -> np.ndarray:
    """Sums over the lists; those beyond the range of a long stand at its end, and -inf stays for no score."""
    scores = parts.sum(0)
    return np.where(scores == -np.inf, scores, np.clip(scores, *LONGS)) if scores.dtype == object else scores


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest values in each row, in no order."""
    return np.argpartition(-scores, k - 1, axis=1)[:, :k] if scores.shape[1] > k else np.tile(
        np.arange(scores.shape[1]), (len(scores), 1))


def as_pairs(query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(vec_ids), pa.array(scores.astype(np.int64))],
                                      ["query_id", "vec_id", "score"])


def search_parts(queries: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some rows and the parts of their scores; a query is no candidate of its own."""
    query_ids, query_vectors, _ = queries.value
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            ids = batch.column(0)[at:at + ROWS_AT_ONCE].to_numpy()
            parts = list_parts(query_vectors, whole_numbers(batch.column(1)[at:at + ROWS_AT_ONCE], query_vectors.shape[1]))
            parts[:, query_ids[:, None] == ids] = -np.inf
            yield ids, parts


def gathered_scores(rows: DataFrame, queries: Broadcast, k: int) -> DataFrame:
    """First phase: whole scores of each task's best candidates in every list, the k highest of each query."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids = queries.value[0]
        best = np.full((len(query_ids), k), -np.inf)
        for _, parts in search_parts(queries, batches):
            listed = np.zeros(parts.shape[1:], bool)
            for part in parts:
                np.put_along_axis(listed, best_of(part, k), True, axis=1)
            scores = np.where(listed, whole_scores(parts), -np.inf)
            both = np.concatenate([best, np.take_along_axis(scores, best_of(scores, k), axis=1)], axis=1)
            best = np.take_along_axis(both, best_of(both, k), axis=1)
        query, place = np.nonzero(best > -np.inf)
        yield as_pairs(query_ids[query], np.zeros(len(query), np.int64), best[query, place])

    return run_batches(rows, work, PAIRS)


def resolved_pairs(rows: DataFrame, queries: Broadcast, k: int) -> DataFrame:
    """Second and third phase: entries with a part that the cutoff asks for, their scores, each task's k best."""

    def best_pairs(query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[keep], ids[keep], scores[keep]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, _, cutoffs = queries.value
        held = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for ids, parts in search_parts(queries, batches):
            query, row = np.nonzero((parts * LISTS >= cutoffs[:, None]).any(0))
            scores = whole_scores(parts[:, query, row])
            enough = (scores >= cutoffs[query]) & (scores > -np.inf)
            held = best_pairs(*map(np.concatenate, zip(held, (query[enough], ids[row[enough]], scores[enough]))))
        yield as_pairs(query_ids[held[0]], held[1], held[2])

    return run_batches(rows, work, PAIRS)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner products for every row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), the row's id and ``score``, the product of the vectors with every
    component turned into floor(256 x). Ties go to the smaller id. A query gets all rows if there are fewer.

    Vectors that are null or hold a null or non-finite component take no part, nor do rows without an
    id. Rows with the query's id are not its candidates. Repeated rows are candidates each; queries that
    share an id are searched once, with the smallest vector. Of vectors of different lengths, the longer
    one counts as far as the shorter goes. Scores beyond the range of a long stand at its end.
    """
    spark = vectors.sparkSession
    folder = job_folder(spark, "vector_search")
    rows = usable(vectors, id_col, vector_col)
    asked = usable(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    asked.write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    blocks = -(-asked.count() // QUERIES_AT_ONCE)
    highest = Window.partitionBy("query_id").orderBy(F.desc("score"))
    found = spark.createDataFrame([], PAIRS)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        ids, vector = part.column("id").to_numpy(), part.column("vector").combine_chunks()
        width = int(np.diff(vector.offsets.to_numpy()).max(initial=0))
        block_queries = ids, whole_numbers(vector, width), np.full(len(ids), -np.inf)
        first = spark.sparkContext.broadcast(block_queries)
        cutoffs = {row.query_id: row.score for row in gathered_scores(rows, first, k).withColumn(
            "place", F.row_number().over(highest)).where(F.col("place") == k).collect()}
        cutoffs = {query: score for query, score in cutoffs.items() if abs(score) < EXACT}  # without one, all entries count
        block_queries[2][:] = [cutoffs.get(query, -np.inf) for query in ids.tolist()]
        second = spark.sparkContext.broadcast(block_queries)
        resolved_pairs(rows, second, k).write.mode("append").parquet(f"{folder}/pairs")
        first.unpersist(), second.unpersist()
        found = spark.read.parquet(f"{folder}/pairs")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("vec_id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, to spot-check what an index returns."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
