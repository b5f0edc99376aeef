"""Toxic documents by class-conditional Kneser-Ney models.

Two character models of words, one learned from toxic and one from ordinary labelled documents, give
each word two log-likelihoods. Both models back off to the same lower-order model, built from the
continuation counts of both classes. So a rare spelling gets its smoothing from all texts, and only
what one class uses more than the other tells them apart. Characters rather than whole words let the
models know an insult in a form they have not seen.

A word's evidence is the difference of its log-likelihoods. A document is compared by its strongest
words, by how many are strong, and by sums over its words divided by the root of their number, which
keeps the noise of short and long texts alike. A logistic curve, fitted on labelled documents that the counts have not
seen, turns these into the score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from heapq import nlargest
from math import log, log1p

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.llm.common import checkpointed, run_batches, texts_of
from keyday.sources.tables import read_table

ORDER = 6
DISCOUNT = 0.75
FOLDS = 5
CALIBRATION_ROWS = 20_000
WORDS_KEPT = 100_000
STRONG = 2.0
RIDGE = 0.3
MEASURED = ["top", "top_three", "whole", "n_strong", "strong", "n_words"]

LETTERS = r"[\p{L}\p{Nl}\p{No}]+"  # what words_of finds, as Java writes it

words_of = re.compile(r"[^\W\d_]+").findall


def fold(doc_id: Column) -> Column:
    """Fold of a labelled document; fold 0 is held out and never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def grams(word: str) -> list[str]:
    """For each character of ``<word>`` after the first: it and up to ``ORDER - 1`` characters before it."""
    marked = f"<{word}>"
    return [marked[max(0, i - ORDER):i] for i in range(2, len(marked) + 1)]


def labelled_documents(docs: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """``id`` and ``toxic`` of the documents that may be learned from; of exact copies with one label, the first."""
    known = labels.where("toxic in (0, 1)").groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64("text").alias("copy")).where(fold(F.col("id")) > 0)
    return texts.join(known, "id").groupBy("copy", "toxic").agg(F.min("id").alias("id")).select("id", "toxic")


def word_counts(docs: DataFrame, labelled: DataFrame, id_col: str) -> DataFrame:
    """``word``, and in how many toxic and ordinary documents it stands: ``toxic`` and ``ordinary``.

    ``fit_toxic`` and ``fit_ordinary`` leave out the last fold. Only the different words of a text are
    sent to its label, and tasks add up their words before those are shuffled.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0)))
    texts = docs.select(F.col(id_col).alias("id"), F.array_join(words, " ").alias("words")).where(fold(F.col("id")) > 0)
    found = (texts.join(labelled, "id").where("words <> ''")
             .select(F.explode(F.split("words", " ")).alias("word"), "toxic", (fold(F.col("id")) < FOLDS - 1).cast("int").alias("fit")))
    return found.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"),
        F.sum(F.col("fit") * F.col("toxic")).alias("fit_toxic"), F.sum(F.col("fit") * (1 - F.col("toxic"))).alias("fit_ordinary"))


def gram_counts(words: DataFrame) -> DataFrame:
    """Counts of every gram (see ``grams``) of counted words: ``gram``, ``toxic``, ``ordinary``."""
    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    gram = F.transform(F.sequence(F.lit(2), F.length(marked)), lambda end: F.substring(
        marked, F.greatest(F.lit(1), end - ORDER + 1), F.least(end, F.lit(ORDER))))
    return (words.select(F.explode(gram).alias("gram"), "toxic", "ordinary")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def without_last(gram: str) -> Column:
    return F.expr(f"left({gram}, length({gram}) - 1)")


def backoff_probabilities(counts: DataFrame) -> DataFrame:
    """Interpolated Kneser-Ney probability of a character after a context, shared by both classes.

    ``rest`` is a gram without its first character. Its count is the number of different characters
    seen before it.
    """
    tails = (counts.select("gram", F.explode(F.sequence(F.lit(1), F.length("gram") - 1)).alias("i"))
             .select(F.expr("substring(gram, i)").alias("longer")).distinct()
             .groupBy(F.expr("substring(longer, 2)").alias("rest")).agg(F.count("*").alias("before")))
    tails = tails.withColumn("context", without_last("rest"))
    contexts = tails.groupBy("context").agg(F.sum("before").alias("all"), F.count("*").alias("kinds"))
    terms = checkpointed(tails.join(contexts, "context").select(
        "rest", (F.greatest(F.col("before") - DISCOUNT, F.lit(0.0)) / F.col("all")).alias("own"),
        (DISCOUNT * F.col("kinds") / F.col("all")).alias("passed")))
    level = terms.where("length(rest) = 1").select("rest", (F.col("own") + F.col("passed") / 65536).alias("p"))
    levels = level
    for size in range(2, ORDER):
        shorter = level.select(F.col("rest").alias("shorter"), "p")
        level = (terms.where(F.length("rest") == size).withColumn("shorter", F.expr("substring(rest, 2)"))
                 .join(shorter, "shorter").select("rest", (F.col("own") + F.col("passed") * F.col("p")).alias("p")))
        levels = levels.unionByName(level)
    return levels


def evidence(counts: DataFrame) -> DataFrame:
    """Log-likelihood differences: ``key`` is a seen gram, or ``context`` + NUL for what follows it unseen.

    Both classes pass their unseen characters on to the same model, so there only the passed-on
    shares differ.
    """
    contexts = counts.withColumn("context", without_last("gram")).groupBy("context").agg(*[
        f(label) for label in ("toxic", "ordinary")
        for f in (lambda c: F.sum(c).alias(f"{c}_all"), lambda c: F.sum((F.col(c) > 0).cast("long")).alias(f"{c}_kinds"))])

    def passed(label: str) -> Column:
        share = DISCOUNT * F.col(f"{label}_kinds") / F.col(f"{label}_all")
        return F.when(F.col(f"{label}_all") > 0, share).otherwise(1.0)

    contexts = contexts.select("context", "toxic_all", "ordinary_all", passed("toxic").alias("toxic_passed"),
                               passed("ordinary").alias("ordinary_passed"))

    def likelihood(label: str) -> Column:
        own = F.greatest(F.col(label) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{label}_all"), F.lit(1))
        return own + F.col(f"{label}_passed") * F.col("p")

    seen = (counts.withColumn("context", without_last("gram")).withColumn("rest", F.expr("substring(gram, 2)"))
            .join(contexts, "context").join(backoff_probabilities(counts), "rest")
            .select(F.col("gram").alias("key"), F.log(likelihood("toxic") / likelihood("ordinary")).alias("value"),
                    (F.col("toxic") + F.col("ordinary")).alias("n")))
    unseen = contexts.select(F.concat("context", F.lit("\0")).alias("key"),
                             F.log(F.col("toxic_passed") / F.col("ordinary_passed")).alias("value"),
                             (F.col("toxic_all") + F.col("ordinary_all")).alias("n"))
    return seen.unionByName(unseen)


def evidence_table(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All evidence as values and hashed keys; it grows with the number of different grams.

    A key stands at its hash modulo the largest power of two that is no longer than the table, or in
    the next free place after it. A zero marks a free place.
    """
    found = evidence(counts).select(F.xxhash64("key").alias("key"), F.col("value").cast("float").alias("value")).toArrow()
    keys, values = found["key"].to_numpy().view(np.uint64), found["value"].to_numpy()
    size = 1 << (2 * len(keys)).bit_length()
    home = (keys & np.uint64(size - 1)).astype(np.int64)
    order, steps = np.lexsort((keys, home)), np.arange(len(keys))
    at = np.maximum.accumulate(home[order] - steps) + steps
    # Places past the end take what the last ones push on, and one stays free to end every search.
    length = max(size, int(at[-1]) + 1 if len(at) else 0) + 1
    table, hashed = np.zeros(length, np.float32), np.zeros(length, np.uint64)
    table[at], hashed[at] = values[order], keys[order]
    return table, hashed


class WordEvidence(dict):
    """Evidence of words, kept for words seen before."""

    def __init__(self, values: np.ndarray, keys: np.ndarray) -> None:
        super().__init__()
        self.values_at, self.keys_at = memoryview(values), memoryview(keys)
        self.mask = (1 << (len(keys) - 1).bit_length() - 1) - 1

    def _find(self, key: str) -> float | None:
        hashed = xxhash.xxh64_intdigest(key, 42)
        at = hashed & self.mask
        while (key_there := self.keys_at[at]) != hashed:
            if not key_there:
                return None
            at += 1
        return self.values_at[at]

    def __missing__(self, word: str) -> float:
        if len(self) >= WORDS_KEPT:
            self.clear()
        total, found = 0.0, grams(word)
        for gram in found:
            value = self._find(gram)
            total += value if value is not None else self._find(gram[:-1] + "\0") or 0.0
        self[word] = total
        return total

    def features(self, text: str) -> tuple[float, ...]:
        """What ``MEASURED`` names; zeros for a text without a word.

        The strongest word, the mean of the three strongest, the normalised sum, how many words are over
        ``STRONG``, the normalised sum of what they have over it, and the number of words (both as logarithms).
        """
        found = list(map(self.__getitem__, words_of(text.lower())))
        if not found:
            return (0.0,) * len(MEASURED)
        top, over, root = nlargest(3, found), [value - STRONG for value in found if value > STRONG], len(found) ** 0.5
        return top[0], sum(top) / len(top), sum(found) / root, log1p(len(over)), sum(over) / root, log(len(found))


def fit_curve(features: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic curve with a small ridge, by Newton steps; the last one is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([RIDGE] * features.shape[1] + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def calibration_sample(labelled: DataFrame) -> tuple[DataFrame, float]:
    """At most half of ``CALIBRATION_ROWS`` documents of each class from the last fold, picked by a hash of the id.

    The number is the logarithm by which this raises the odds of the toxic class.
    """
    last = labelled.where(fold(F.col("id")) == FOLDS - 1)
    totals = {row["toxic"]: row["count"] for row in last.groupBy("toxic").count().collect()}
    picked = [last.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_ROWS // 2) for label in (0, 1)]
    kept = [min(totals.get(label, 0), CALIBRATION_ROWS // 2) for label in (0, 1)]
    raised = log(kept[1] / kept[0]) - log(totals[1] / totals[0]) if all(kept) else 0.0
    return picked[0].unionByName(picked[1]), raised


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> Callable[[], Callable[[str | None], float]]:
    """Learns from labelled documents outside fold 0; the result, called in a task, gives a scorer of texts.

    The curve is fitted on a sample of the last fold, measured by counts without that fold. The scorer then
    uses the counts of every labelled document. Without documents of both classes every text scores 0.
    """
    spark, labelled = docs.sparkSession, checkpointed(labelled_documents(docs, labels, id_col))
    words = checkpointed(word_counts(docs, labelled, id_col))
    fitting = words.select("word", F.col("fit_toxic").alias("toxic"), F.col("fit_ordinary").alias("ordinary"))
    partial = spark.sparkContext.broadcast(evidence_table(checkpointed(gram_counts(fitting.where("toxic + ordinary > 0")))))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words = WordEvidence(*partial.value)
        for batch in batches:
            found = np.array([known_words.features(text or "") for text in batch.column(0).to_pylist()])
            found = found.reshape(-1, len(MEASURED)).astype(float)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T.copy()), batch.column(1)], [*MEASURED, "toxic"])

    rows, raised = calibration_sample(labelled)
    texts = docs.select(F.col(id_col).alias("id"), "text").join(F.broadcast(rows), "id").select("text", "toxic")
    sample = run_batches(texts, measure, ", ".join(f"{name} double" for name in MEASURED) + ", toxic int").toPandas()
    weights = None
    if sample["toxic"].nunique() == 2:
        weights = fit_curve(sample[MEASURED].to_numpy(), sample["toxic"].to_numpy())
        weights[-1] -= raised
    partial.unpersist()
    shared = spark.sparkContext.broadcast(evidence_table(checkpointed(gram_counts(words))))

    def scorer() -> Callable[[str | None], float]:
        if weights is None:
            return lambda text: 0.0
        known_words = WordEvidence(*shared.value)

        def score(text: str | None) -> float:
            odds = weights[:-1] @ known_words.features(text or "") + weights[-1]
            return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

        return score

    return scorer


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every document.

    Null and empty texts and texts without letters count as one without evidence. Labels that are
    null, or of documents that are not there, are passed over. Repeated rows repeat.
    """
    scorer = learn(docs, labels, id_col)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([score(text) for text in texts_of(batch.column(1))], pa.float64())],
                [id_col, "score"])

    scores = run_batches(docs.select(F.col(id_col).cast("long"), "text"), work, f"{id_col} long, score double")
    return scores.select(id_col, F.coalesce(fold(F.col(id_col)) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that score below 0.5; columns unchanged. Each task passes its rows on unshuffled."""
    scorer, column = learn(docs, labels, id_col), docs.columns.index("text")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            yield batch.filter(pa.array([score(text) < 0.5 for text in texts_of(batch.column(column))], pa.bool_()))

    return run_batches(docs, work, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones, to keep abuse out of training data."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
