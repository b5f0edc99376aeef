"""Collocations: phrases whose words meet more often than their parts suggest.

Phrases are counted by dynamic itemset counting. The corpus lies in shards that are scanned in a
cycle. Words are counted from the start; a longer phrase joins in as soon as the two phrases that it
extends by a word have reached the threshold, and counts until it has seen every shard once. So short
and long phrases are counted in the same scans, and no phrase is counted that cannot be frequent.

The scans count phrases by 64-bit keys, and learn from bitmaps of fixed size which keys have reached the
threshold. Equal keys or bits can only raise a count. So the scans find every frequent phrase, and a last
scan counts those found by their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyday.llm.common import run_batches, text_bytes, with_text_bytes
from keyday.sources.tables import job_folder, read_table

UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
ENDS = b".,;:!?\x0b\x0c\r"
FOLDED = bytes.maketrans(UPPER + b"\t" + ENDS, LOWER + b" " + b"\n" * len(ENDS))
UNKNOWN_LANGUAGE = "und"

FILTER_BITS = 1 << 26
BITS_A_ROW = 1 << 15  # of Spark's bitmap functions
MIX = np.uint64(0x9E3779B97F4A7C15)

BLOCK_BYTES = 2 << 20
BLOCKS = "shard int, lang string, n_words long, words array<binary>, ids binary"
LENGTH_BITS = 7  # of a key; the others are a hash of language and words


class Phrases(NamedTuple):
    """Different phrases of one length in a block."""

    spelled: np.ndarray  # a row of word numbers each
    keys: np.ndarray
    counts: np.ndarray
    parts: tuple[np.ndarray, ...]  # keys of the two phrases that each one extends


def word_ids(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Different words of some texts, and the texts as positions in that list; -1 ends a piece."""
    folded = b"\n".join(texts).translate(FOLDED).replace(b"\n", b" \n ")
    tokens = pc.split_pattern(pa.array([folded], pa.large_binary()), " ").flatten().dictionary_encode()
    words, ids = tokens.dictionary, tokens.indices.to_numpy(zero_copy_only=False)
    end, nothing = (pc.index(words, pa.scalar(token, words.type)).as_py() for token in (b"\n", b""))
    ids = ids[ids != nothing]
    return words.cast(pa.binary()), np.where(ids == end, -1, ids).astype(np.int32)


def text_runs(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in runs of at most ``BLOCK_BYTES``, or of one text."""
    sizes = np.cumsum([len(text) for text in texts]) // BLOCK_BYTES
    for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
        yield texts[at[0]:at[-1] + 1]


def shard_blocks(docs: DataFrame, shards: int) -> DataFrame:
    """The texts as blocks of one language each, with the words written once and dealt to shards in turn."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in batches:
            for lang in batch.column(0).unique():
                for texts in text_runs(text_bytes(batch.column(1).filter(pc.equal(batch.column(0), lang)))):
                    words, ids = word_ids(texts)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([turn % shards], pa.int32()), pa.array([lang.as_py()]), pa.array([int((ids >= 0).sum())]),
                        pa.ListArray.from_arrays([0, len(words)], words), pa.array([ids.tobytes()])],
                        ["shard", "lang", "n_words", "words", "ids"])
                    turn += 1

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    return run_batches(with_text_bytes(docs, lang), work, BLOCKS)


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    at = (keys ^ (keys >> np.uint64(32))) & np.uint64(FILTER_BITS - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrases_of(words: pa.Array, ids: np.ndarray, lang: str, reached: np.ndarray, longest: int) -> Iterator[Phrases]:
    """The words of a block, then for each length the phrases of which both parts are marked in ``reached``.

    Phrases are told apart by their parts, so equal keys do no harm here.
    """
    seed, length_bits = xxhash.xxh32_intdigest(lang), np.uint64(LENGTH_BITS)
    word_hash = np.array([xxhash.xxh64_intdigest(word, seed) for word in words.to_pylist()], np.uint64)
    keys, starts = word_hash & ~length_bits | np.uint64(1), ids.astype(np.int64)
    spelled = np.arange(len(words))[:, None]
    yield Phrases(spelled, keys, np.bincount(ids[ids >= 0], minlength=len(words)), (keys, keys))
    for length in range(2, longest + 1):
        can_start = (starts >= 0) & marked(reached, keys)[starts]
        at = np.flatnonzero(can_start[:-1] & can_start[1:])
        if not len(at):
            return
        found = pa.array(starts[at] * len(keys) + starts[at + 1]).dictionary_encode()
        local, pairs = found.indices.to_numpy(), found.dictionary.to_numpy()
        left, right = pairs // len(keys), pairs % len(keys)
        starts = np.full(len(ids), -1, np.int64)
        starts[at] = local
        spelled = np.column_stack([spelled[left], spelled[right, -1]])
        parts = keys[left], keys[right]
        mixed = (parts[0] ^ (parts[0] >> np.uint64(29))) * MIX + word_hash[spelled[:, -1]]
        keys = mixed & ~length_bits | np.uint64(length)
        yield Phrases(spelled, keys, np.bincount(local, minlength=len(pairs)), parts)


def scan(blocks: DataFrame, reached: Broadcast, longest: int, work_on: Callable[[Phrases, pa.Array], list], schema: str) -> DataFrame:
    """Columns that ``work_on`` makes of every block's phrases and words, after the block's language."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, ids in zip(*batch.columns):
                ids = np.frombuffer(ids.as_buffer(), np.int32)
                for phrases in phrases_of(words.values, ids, lang.as_py(), reached.value[0], longest):
                    columns = work_on(phrases, words.values)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(columns[0])), *columns], names)

    names = [field.split()[0] for field in schema.split(", ")]
    return run_batches(blocks.select("lang", "words", "ids"), work, schema)


def counts_by_key(blocks: DataFrame, reached: Broadcast, with_words: bool, longest: int) -> DataFrame:
    """``key`` and ``total`` of the phrases to count in one shard: a part of theirs has reached the threshold lately."""

    def active(phrases: Phrases, _: pa.Array) -> list:
        if phrases.spelled.shape[1] == 1:
            on = phrases.counts > 0 if with_words else np.zeros(len(phrases.keys), bool)
        else:
            on = marked(reached.value[1], phrases.parts[0]) | marked(reached.value[1], phrases.parts[1])
        return [pa.array(phrases.keys[on].view(np.int64)), pa.array(phrases.counts[on])]

    return scan(blocks, reached, longest, active, "lang string, key long, total long").drop("lang")


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for every key in a bitmap of ``FILTER_BITS`` bits; never more than 8 MB reach the driver."""
    out = np.zeros((FILTER_BITS // BITS_A_ROW, BITS_A_ROW // 8), np.uint8)
    bit = F.col("key").bitwiseXOR(F.shiftrightunsigned("key", 32)).bitwiseAND(FILTER_BITS - 1)
    rows = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", BITS_A_ROW.bit_length() - 1).alias("row")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND(BITS_A_ROW - 1)).alias("bits"))
    for row in rows.collect():
        out[row.row] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def frequent_keys(blocks: DataFrame, folder: str, shards: int, min_count: int, longest: int) -> DataFrame:
    """Keys of all phrases found ``min_count`` times or more, by cyclic scans.

    A phrase counts in the ``shards`` scans after the later of its parts reached the threshold, in the
    scan ``since``. One of n words has seen all shards after n cycles at the latest; what is rarer then
    goes. The counts after every scan are written to a new sub-folder of ``folder``.
    """
    spark, nothing = blocks.sparkSession, np.zeros(FILTER_BITS // 8, np.uint8)
    reached, state = (nothing, nothing), spark.createDataFrame([], "key long, total long, since int")
    length = F.col("key").bitwiseAND(LENGTH_BITS)
    for step in range(longest * shards):
        shared = spark.sparkContext.broadcast(reached)
        found = counts_by_key(blocks.where(F.col("shard") == step % shards), shared, step < shards, longest)
        (found.withColumn("since", F.lit(None).cast("int")).unionByName(state)
         .groupBy("key").agg(F.sum("total").alias("total"), F.min("since").alias("since"))
         .where((F.col("total") >= min_count) | (length * shards > step + 1))
         .withColumn("since", F.coalesce("since", F.when(F.col("total") >= min_count, F.lit(step))))
         .write.parquet(f"{folder}/counts-{step}"))
        shared.unpersist()
        state = spark.read.parquet(f"{folder}/counts-{step}")
        extended = state.where(F.col("since").isNotNull() & (length < longest))
        reached = bitmap(extended), bitmap(extended.where(F.col("since") > step - shards))
        if step + 1 >= shards and not reached[1].any():
            break
    return state.where(F.col("total") >= min_count)


def frequent_phrases(blocks: DataFrame, folder: str, shards: int, min_count: int = 30, longest: int = 4) -> DataFrame:
    """Every phrase of 1 to ``longest`` words found ``min_count`` times or more: lang, phrase, length, total."""
    frequent = blocks.sparkSession.sparkContext.broadcast(
        (bitmap(frequent_keys(blocks, folder, shards, min_count, longest)),))

    def spelled_out(phrases: Phrases, words: pa.Array) -> list:
        on = np.flatnonzero(marked(frequent.value[0], phrases.keys) & (phrases.counts > 0))
        spelled = [words.take(pa.array(column)) for column in phrases.spelled[on].T]
        return [pc.binary_join_element_wise(*spelled, b" ").cast(pa.string()),
                pa.repeat(pa.scalar(len(spelled), pa.int32()), len(on)), pa.array(phrases.counts[on])]

    found = scan(blocks, frequent, longest, spelled_out, "lang string, phrase string, length int, total long")
    (found.groupBy("lang", "phrase").agg(F.max("length").alias("length"), F.sum("total").alias("total"))
     .where(F.col("total") >= min_count).write.parquet(f"{folder}/frequent"))
    return blocks.sparkSession.read.parquet(f"{folder}/frequent")


def scored_phrases(frequent: DataFrame, cover_percent: int = 80) -> DataFrame:
    """Frequent phrases of two words or more with their weakest cut: lang, phrase, a, l, r, score.

    A cut splits a phrase into two parts found ``l`` and ``r`` times; its score is the share of the
    parts that the phrase makes up, floor(2,000,000 a / (l + r)). A phrase goes if a longer frequent one
    that holds it accounts for ``cover_percent`` of its places.
    """
    words = F.split("phrase", " ")
    several = frequent.where("length > 1").select("lang", "phrase", "length", F.col("total").alias("a"), words.alias("words"))

    def joined(first: str, count: str):
        return F.expr(f"array_join(slice(words, {first}, {count}), ' ')")

    inner = (several.where("length > 2")
             .select("lang", "a", "words", "length", F.explode(F.expr("sequence(2, length - 1)")).alias("size"))
             .select("lang", "a", "words", "size", F.explode(F.expr("sequence(1, length - size + 1)")).alias("first"))
             .select("lang", joined("first", "size").alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = several.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * cover_percent))

    cuts = (kept.select("*", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", joined("1", "k").alias("left"), joined("k + 1", "length - k").alias("right")))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("total").alias(name)), ["lang", part])
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, cover_percent: int = 80, top: int = 2000,
                 shards: int = 3) -> DataFrame:
    """The ``top`` collocations of every language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut and ``n`` all words of the language.
    Ties go to the more frequent phrase, then to the one that comes first in byte order. A-Z are
    lower-cased, and phrases do not cross ``.,;:!?`` or line ends. More shards let longer phrases start
    earlier, for more and smaller jobs.

    Null and empty texts hold no words; texts without a language form one of their own, ``und``.
    Repeated rows count each time. A corpus without frequent phrases gives no rows.
    """
    folder = job_folder(docs.sparkSession, "collocations")
    shard_blocks(docs, shards).write.partitionBy("shard").parquet(f"{folder}/shards")
    blocks = docs.sparkSession.read.schema(BLOCKS).parquet(f"{folder}/shards")
    scored = scored_phrases(frequent_phrases(blocks, folder, shards, min_count, longest), cover_percent)
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in every language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
