"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured and one bit for each
rule that failed. A policy is a versioned set of rules, so applying it, or asking what a rule alone
removes, is bitwise arithmetic on the ledger and never reads a text again. Everything is DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.sources.tables import read_table

WINDOW_WORDS = 5
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Name of each rule and when a document fails it; the position is the rule's bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 AND 2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 40 * n_words",
}

#: Rules of each policy version. A version never changes; a new choice of rules gets a new name.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def rule_mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def measurements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words, characters, symbols, lines and repeats of every text; a null text has none."""
    shift = lambda name, value: F.call_function(name, value, F.col("bits"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    df = docs.select(F.col(id_col).cast("long").alias("id"), F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
                     (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                     lines.alias("lines"))
    df = df.select("id", "n_symbols", F.size("words").cast("long").alias("n_words"),
                   F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                   F.size("lines").cast("long").alias("n_lines"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    starts = F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW_WORDS)
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW_WORDS)])
    df = df.withColumn("windows", F.when(F.col("n_words") >= WINDOW_WORDS, F.transform(starts, window))
                       .otherwise(F.array().cast("array<long>"))).drop("hashes")

    # Each hash gives up its low bits to its position, so that one sort brings equal windows together.
    df = df.withColumn("bits", F.length(F.bin(F.size("windows"))))
    placed = F.transform("windows", lambda h, i: shift("shiftleft", shift("shiftright", h)).bitwiseOR(i.cast("long")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("placed", F.when(repeats, F.sort_array(placed)).otherwise(F.array().cast("array<long>")))
    same = lambda x, i: F.coalesce(shift("shiftright", F.get("placed", i)) == shift("shiftright", x), F.lit(False))
    position = lambda x: x - shift("shiftleft", shift("shiftright", x))
    found = F.transform(F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1)), position)
    df = df.withColumn("found", F.sort_array(found))
    covered = F.transform("found", lambda at, i: F.least(F.lit(WINDOW_WORDS).cast("long"),
                                                         F.coalesce(at - F.get("found", i - 1), F.lit(WINDOW_WORDS))))
    return df.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                     F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of every document and ``failures``, a bit for each rule it fails.

    Null and empty texts fail ``few_words``. Repeated rows repeat.
    """
    failures = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measurements(docs, id_col, text_col).withColumn("failures", failures.cast("long"))


def fails(policy: str) -> Column:
    """Whether a ledger row fails a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule removes."""
    mask = rule_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(rule_mask([rule])).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    return (patterns.select("bits", "n", F.explode(rules).alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("removed_alone")))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of every document, to filter out junk."""
    return rule_ledger(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", fails("base").alias("base_failed"),
        (~fails("v1")).alias("kept"), "failures")
