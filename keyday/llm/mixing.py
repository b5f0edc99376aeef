"""Mixing the sources of a corpus to target weights, by Sainte-Laguë apportionment.

Every source's documents stand in seeded order and are cut into blocks of equal size in words. The
blocks of the mix go to the sources, and then to the shards of each source, by highest quotients
``weight / (2 * seats + 1)``. Shards take their quota of blocks from the front of the seeded order,
after as many whole repeats as the quota allows. So every count is an integer, and a rerun takes
the same words.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyday.llm.common import WORD, checkpointed
from keyday.sources.tables import read_table

MIX_SEED = 20240229
MOST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{WORD}++")), F.lit(0)).cast("long")


def target_words(sizes: list[int], weights: list[float], most_repeats: int) -> list[float]:
    """Words each source should give: shares of the whole by weight, at most ``most_repeats`` times its size.

    What a full source cannot take is shared among the others by weight, until none is above its limit.
    """
    total, limits = float(sum(sizes)), [float(most_repeats * size) for size in sizes]
    targets, free = [0.0] * len(sizes), {i for i, size in enumerate(sizes) if size}
    while free:
        rest = total - sum(targets[i] for i in range(len(sizes)) if i not in free)
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > limits[i]}
        for i in full or free:
            targets[i] = limits[i] if full else weights[i] * unit
        free -= full or free
    return targets


def apportion(weights: list[float], limits: list[int], seats: int) -> list[int]:
    """Sainte-Laguë seats: the highest quotients win, ties go to the earlier entry, none exceeds its limit.

    Starts just below the seats that a common divisor gives, so that few are left to hand out one by one.
    """
    w, most = np.asarray(weights, float), np.asarray(limits, np.int64)
    seats = min(seats, int(most[w > 0].sum()))
    low, high = 0.0, 1.0
    won = lambda scale: np.minimum(np.floor(w * scale + 0.5).astype(np.int64), most)
    while won(high).sum() < seats:
        high *= 2
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if won(middle).sum() <= seats else (low, middle)
    out = won(low * (1 - 1e-9))
    queue = [(-w[i] / (2 * out[i] + 1), i) for i in range(len(w)) if w[i] > 0 and out[i] < most[i]]
    heapq.heapify(queue)
    for _ in range(seats - int(out.sum())):
        _, i = heapq.heappop(queue)
        out[i] += 1
        if out[i] < most[i]:
            heapq.heappush(queue, (-w[i] / (2 * out[i] + 1), i))
    return out.tolist()


def plan_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", weights: tuple[float, ...] = (1, 2, 3),
             most_repeats: int = 3, block_words: int = 16, shard_words: int = 1_000_000, most_shards: int = 4096,
             seed: int = MIX_SEED) -> DataFrame:
    """How many words the mix takes from every document.

    Returns the id, ``source``, ``size`` (words), ``source_size``, ``target`` and ``taken``. Sources in
    code-point order, null last, have the given weights in turn. The mix is as large as the corpus.
    A source gives at most ``most_repeats`` times its size, and so does each document. ``taken`` counts
    repeats: 250 of 100 words means the whole text twice and its first 50 words once more.

    A source is spread over shards of at least ``shard_words`` words and about a ``most_shards``-th of
    the corpus, so a hot source is never in one task. The list of sources, which a person weighs, is
    read on the driver; more than ``MOST_SOURCES`` raise an error. Texts without words have size 0 and
    give nothing. Repeated rows are separate documents.
    """
    spark = docs.sparkSession
    sized = checkpointed(docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                                     word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).limit(MOST_SOURCES + 1).collect()
    if len(sources) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources to weigh; group them first")
    sources.sort(key=lambda row: (row.source is None, (row.source or "").encode()))
    sizes = [row.source_size for row in sources]
    targets = target_words(sizes, [float(weights[i % len(weights)]) for i in range(len(sources))], most_repeats)
    quotas = apportion(targets, [most_repeats * -(-size // block_words) for size in sizes],
                       round(sum(sizes) / block_words))
    shard_words = max(shard_words, -(-sum(sizes) // most_shards))
    plan = spark.createDataFrame([(row.source, no, row.source_size, target, max(1, -(-row.source_size // shard_words)))
                                  for no, (row, target) in enumerate(zip(sources, targets))],
                                 "plan_source string, no int, source_size long, target double, shards long")

    placed = (sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
              .withColumn("draw", F.xxhash64(F.lit(seed), "id", "size"))
              .withColumn("shard", F.pmod("draw", "shards")))
    shards: dict[int, list] = {}
    for row in placed.groupBy("no", "shard").agg(F.sum("size").alias("words")).orderBy("no", "shard").collect():
        shards.setdefault(row.no, []).append(row)
    quota = [(no, row.shard, row.words, seats * block_words) for no, rows in shards.items()
             for row, seats in zip(rows, apportion([row.words for row in rows],
                                                   [most_repeats * -(-row.words // block_words) for row in rows],
                                                   quotas[no]))]
    quota = spark.createDataFrame(quota, "no int, shard long, shard_size long, quota long")

    before = Window.partitionBy("no", "shard").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    repeats = F.least(F.floor(F.col("quota") / F.greatest("shard_size", F.lit(1))), F.lit(most_repeats))
    rest = F.when(repeats < most_repeats, F.col("quota") - repeats * F.col("shard_size")).otherwise(0)
    return (placed.join(quota, ["no", "shard"]).withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                    (repeats * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start"))))
                    .cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: each text as often as the mix takes it.

    Whole repeats give whole rows. Where the mix ends inside a document, one more row holds its first
    words. A document of which nothing is taken goes; so does one without an id, which the plan cannot
    name. ``n_chars``, if present, is the length of the text returned.
    """
    plan = (plan_mix(docs, id_col, source_col, **options).where("taken > 0")
            .groupBy(id_col).agg(F.max("size").alias("mix_size"), F.max("taken").alias("mix_taken")))
    part = F.col("mix_taken") - F.col("mix_copy") * F.col("mix_size")
    first_words = F.concat(F.lit(rf"^(?:[\x20\x09-\x0D]*+{WORD}++){{"), part, F.lit("}+"))
    out = (docs.join(plan, id_col)
           .withColumn("mix_copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("mix_taken") / F.col("mix_size")) - 1)))
           .withColumn("text", F.when(part >= F.col("mix_size"), F.col("text"))
                       .otherwise(F.regexp_substr("text", first_words))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from every document, so that sources meet their weights."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken")
