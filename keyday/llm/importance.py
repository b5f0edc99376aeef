"""Choosing documents that look like a target text: importance resampling over hashed phrases.

Every run of one to three words falls into one of 10,000 buckets. A bucket's gain says how much more
frequent it is in the target than in the corpus, and a document's weight is the sum of gains over its
runs. The sum is taken bit by bit. A document's bucket counts are cut into planes, one for each binary
digit, with a bit for every bucket; so are the gains. Two planes share ``popcount(a AND b)`` buckets,
and that number times the planes' powers of two is their exact part of the weight.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zlib import crc32

from keyday.llm.common import run_batches, text_bytes, with_text_bytes
from keyday.sources.tables import job_folder, read_table

BUCKETS = 10_000
PLANE_BYTES = BUCKETS // 8
LONGEST_RUN = 3
DRAW_SEED = 42
PLANES_AT_ONCE = 4096

# Bytes of words: A-Z as a-z, digits, a-z and everything beyond ASCII. The others part words.
WORD_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256))


def run_buckets(text: bytes, longest: int = LONGEST_RUN) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words joined by a space."""
    words = text.translate(WORD_BYTES).split()
    sums = list(map(crc32, words))
    found, spaced = [sums], [b" " + word for word in words]
    for length in range(2, longest + 1):
        sums = list(map(crc32, spaced[length - 1:], sums))  # goes on from the run that lacks the last word
        found.append(sums)
    return len(words), np.array(sum(found, []), np.uint32) % BUCKETS


def count_planes(buckets: np.ndarray) -> bytes:
    """The bucket counts as planes of 10,000 bits, lowest digit first; no bytes for no buckets."""
    counts = np.bincount(buckets, minlength=BUCKETS)
    digits = int(counts.max()).bit_length()
    return np.packbits((counts >> np.arange(digits)[:, None]) & 1 == 1, axis=1, bitorder="little").tobytes()


def plane_counts(planes: np.ndarray) -> np.ndarray:
    """The bucket counts of a document's planes."""
    digits = np.unpackbits(planes.reshape(-1, PLANE_BYTES), axis=1, bitorder="little").astype(np.int64)
    return (digits << np.arange(len(digits))[:, None]).sum(0)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signed gains as planes in two's complement, and the value of each plane: the last one is negative."""
    width = int(np.abs(gains).max()).bit_length() + 1
    planes = np.packbits((gains >> np.arange(width)[:, None]) & 1 == 1, axis=1, bitorder="little")
    values = 1 << np.arange(width)
    values[-1] *= -1
    return planes, values


def weights(planes: list[bytes], gains: np.ndarray) -> np.ndarray:
    """The exact sum of gains over every document's buckets, from its planes."""
    owner = np.repeat(np.arange(len(planes)), [len(document) // PLANE_BYTES for document in planes])
    digit = np.arange(len(owner)) - np.searchsorted(owner, owner)
    rows = np.frombuffer(b"".join(planes), np.uint8).reshape(-1, PLANE_BYTES)
    out = np.zeros(len(planes), np.int64)
    signed, values = gain_planes(gains)
    for at in range(0, len(rows), PLANES_AT_ONCE):
        part = slice(at, at + PLANES_AT_ONCE)
        words = np.pad(rows[part], ((0, 0), (0, -PLANE_BYTES % 8))).view(np.uint64)
        sums = np.zeros(len(words), np.int64)
        for plane, value in zip(np.pad(signed, ((0, 0), (0, -PLANE_BYTES % 8))).view(np.uint64), values):
            sums += value * np.bitwise_count(words & plane).sum(1, np.int64)
        np.add.at(out, owner[part], sums << digit[part])
    return out


def document_planes(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: ``id``, ``n_words``, ``n_features`` and its bucket counts as ``planes``."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [run_buckets(text) for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([len(b) for _, b in found], pa.int64()),
                pa.array([count_planes(b) for _, b in found], pa.binary())], ["id", "n_words", "n_features", "planes"])

    return run_batches(with_text_bytes(docs, F.col(id_col).cast("long").alias("id")), work,
                       "id long, n_words long, n_features long, planes binary")


def bucket_totals(planes: DataFrame) -> np.ndarray:
    """How often all documents together hold each bucket: 10,000 numbers, summed in the tasks first."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for document in batch.column(0):
                total += plane_counts(np.frombuffer(document.as_buffer(), np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(total)], ["bucket", "total"])

    out = np.zeros(BUCKETS, np.int64)
    for row in run_batches(planes.select("planes"), work, "bucket int, total long").groupBy("bucket").sum("total").collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency, one added to every bucket."""
    sizes = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * sizes[0] / ((s + 1) * sizes[1])))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def luck(doc_id: int | None, seed: int = DRAW_SEED) -> int:
    """A document's Gumbel noise in thousandths, which turns the highest scores into a weighted draw."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", percent: int = 5, least_words: int = 20,
              seed: int = DRAW_SEED) -> DataFrame:
    """Draws ``percent`` of the documents, preferring those that resemble the texts of ``target``.

    One row per document: its id, ``n_features`` (runs of words), ``weight``, ``score`` (weight and noise)
    and ``rank``, from 1 for the highest score; documents that are not drawn have none. Only documents
    of ``least_words`` words or more take part in the draw. Ties go to the smaller id.

    Null and empty texts have no runs and weight 0. Repeated rows are separate documents with one score.
    A missing id counts as an empty one in the noise and comes first among ties. With an empty target
    the gains only even out the corpus.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "importance")
    document_planes(docs, id_col).write.parquet(f"{folder}/planes")
    planes = spark.read.parquet(f"{folder}/planes")
    wanted = document_planes(target.select(F.lit(0).alias("id"), "text"), "id")
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_totals(planes), bucket_totals(wanted)))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = weights(batch.column(3).to_pylist(), gains.value)
            noise = np.array([luck(doc_id, seed) for doc_id in batch.column(0).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight), pa.array(weight + noise)],
                                             ["id", "n_words", "n_features", "weight", "score"])

    run_batches(planes, work, "id long, n_words long, n_features long, weight long, score long").write.parquet(
        f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    return ranked(scores, f"{folder}/order", percent, least_words).select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def ranked(scores: DataFrame, folder: str, percent: int, least_words: int) -> DataFrame:
    """``scores`` with the rank of the drawn documents.

    The candidates are sorted into ranges and written there once, so a row's rank is its place in its
    part file after all earlier ones. No task sees more than its range.
    """
    part = F.spark_partition_id()
    able = scores.where(F.col("n_words") >= least_words)
    (able.orderBy(F.desc("score"), F.asc_nulls_first("id"))
     .select("id", "n_words", "n_features", "weight", "score", part.alias("part"),
             F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")).write.parquet(folder))
    order = scores.sparkSession.read.parquet(folder)
    sizes = order.groupBy("part").count().orderBy("part").collect()
    before = np.concatenate(([0], np.cumsum([row["count"] for row in sizes], dtype=np.int64))).tolist()
    starts = scores.sparkSession.createDataFrame([(row.part, start) for row, start in zip(sizes, before)], "part int, start long")
    rank = F.col("start") + F.col("place") + 1
    drawn = order.join(F.broadcast(starts), "part").withColumn("rank", F.when(rank <= percent * before[-1] // 100, rank))
    rest = scores.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(*scores.columns, "rank").unionByName(rest)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of all documents and a draw of 5% of them that resembles the benchmark texts."""
    return resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
