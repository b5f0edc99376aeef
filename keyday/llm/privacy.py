"""Personal data in texts, and the words that give it away.

Addresses, network addresses, card numbers and phone numbers are found by pattern. These are the
protected entities. Most stand in one document only, so corpus co-occurrence is measured for all that
an entity shares with others (its units): its value, its mail domain or number prefix, and its kind.
Of the ``-log2 P(unit)`` bits that name a unit, a term leaves ``-log2 P(unit | term)`` unknown. The
largest share that it discloses is compared with two thresholds. Terms over the higher one are
removed, terms over the lower one are generalised. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyday.llm.common import WORD, checkpointed
from keyday.sources.tables import read_table

# Possessive forms of the patterns match the same texts without backtracking. The address pattern
# starts only where a run of its characters starts, or where the last match ended.
LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
SPANS = "array<struct<start:int,no:int,stop:int,value:string>>"
KINDS = [*PATTERNS, "remove", "generalise"]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
MIN_DOCUMENTS = 3
GENERALISE_AT = 0.85
REMOVE_AT = 0.95


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits carries a valid check digit."""

    def counted(i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda total, i: total + counted(i))
    return total % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"),
    "card": lambda value: F.when(F.length(digits(value)).between(14, 19), passes_luhn(digits(value))).otherwise(False),
    "phone": lambda value: F.length(digits(value)).between(10, 15),
}


# What an entity has in common with its neighbours: mail domain, network, card issuer, area code.
SHARED: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lower(F.substring_index(value, "@", -1)),
    "ip": lambda value: F.substring_index(value, ".", 2),
    "card": lambda value: F.left(digits(value), F.lit(6)),
    "phone": lambda value: F.left(digits(value), F.lit(4)),
}


def units(spans: Column) -> Column:
    """The different units of protected spans: each value, what it shares with its neighbours, and its kind."""

    def of_kind(no: int, kind: str) -> Column:
        values = F.transform(F.filter(spans, lambda s: s["no"] == no), lambda s: s["value"])
        return F.flatten(F.transform(values, lambda value: F.array(
            F.lit(kind), F.concat(F.lit(f"{kind} in "), SHARED[kind](value)), F.concat(F.lit(f"{kind} "), value))))

    return F.array_distinct(F.concat(*[of_kind(no, kind) for no, kind in enumerate(PATTERNS)]))


def placed_matches(text: Column, pattern: str, no: int) -> Column:
    """Leftmost non-overlapping matches as ``SPANS``, placed in code points."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        stop = start + F.length(part["value"])
        match = F.struct(start.alias("start"), F.lit(no).alias("no"), stop.alias("stop"), part["value"].alias("value"))
        grown = F.when(part["value"].isNull(), state["out"]).otherwise(F.array_append(state["out"], match))
        return F.struct(stop.alias("at"), grown.cast(SPANS).alias("out"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out")), add, lambda s: s["out"])


def protected_spans(text: Column) -> Column:
    """All valid matches of all kinds, by start and then kind."""

    def of_kind(no: int, kind: str) -> Column:
        valid = F.filter(placed_matches(text, PATTERNS[kind], no), lambda match: VALID[kind](match["value"]))
        return F.when(F.contains(text, F.lit(SIGNS[kind])), valid).otherwise(F.array().cast(SPANS))

    return F.sort_array(F.concat(*[of_kind(no, kind) for no, kind in enumerate(PATTERNS)]))


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["no"]], s["start"], s["stop"])), ",")


def disclosing_terms(found: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Spans of terms that disclose a protected entity of their document: ``row`` and ``terms``.

    A pair of unit (see ``units``) and term counts once per document and needs ``MIN_DOCUMENTS`` of
    them; rarer pairs say nothing about the corpus. Term frequencies cover all documents.
    """
    named = found.where("size(spans) > 0")
    unit_rows = named.select("row", F.explode(units(F.col("spans"))).alias("unit"))
    common = unit_rows.groupBy("unit").agg(F.count("*").alias("with_unit")).where(F.col("with_unit") >= MIN_DOCUMENTS)
    unit_rows = checkpointed(unit_rows.join(common, "unit"))

    total = float(max(found.count(), 1))

    def frequencies(texts: DataFrame, column: str, name: str) -> DataFrame:
        split = F.array_distinct(F.split(F.lower(F.col(column)), r"[\x20\x09-\x0D]+"))
        return texts.select(F.explode(split).alias("term")).groupBy("term").agg(F.count("*").alias(name))

    # No unit is rarer than MIN_DOCUMENTS, so a term over the lower threshold has at least this share
    # of its documents among those with personal data. All other terms can be left out beforehand.
    least = (MIN_DOCUMENTS / total) ** (1 - GENERALISE_AT) * (1 - 1e-9)
    terms = checkpointed(frequencies(named, "text", "named").where(F.col("named") >= MIN_DOCUMENTS)
                         .join(frequencies(docs, text_col, "with_term"), "term")
                         .where(F.col("named") >= least * F.col("with_term")).select("term", "with_term"))

    parts = F.arrays_zip(F.split("text", f"{WORD}++", -1).alias("gap"),
                         F.regexp_extract_all("text", F.lit(f"{WORD}++"), 0).alias("word"))
    words = (named.dropDuplicates(["row"])
             .select("row", "spans", F.posexplode(parts).alias("i", "part")).select("row", "spans", "i", "part.*"))
    upto = F.sum(F.length("gap") + F.coalesce(F.length("word"), F.lit(0))).over(Window.partitionBy("row").orderBy("i"))
    words = (words.withColumn("stop", upto.cast("int")).where("word is not null")
             .withColumn("start", F.col("stop") - F.length("word"))
             .where(~F.exists("spans", lambda s: (s["start"] < F.col("stop")) & (s["stop"] > F.col("start"))))
             .select("row", F.lower("word").alias("term"), "start", "stop"))
    words = checkpointed(words.join(terms, "term"))

    pairs = (words.select("row", "term", "with_term").distinct().join(unit_rows, "row").groupBy("unit", "term")
             .agg(F.count("*").alias("together"), F.first("with_unit").alias("with_unit"), F.first("with_term").alias("with_term"))
             .where(F.col("together") >= MIN_DOCUMENTS))
    known = F.log2(total / F.col("with_unit"))
    left = F.log2(F.col("with_term") / F.least("together", "with_term"))
    shares = checkpointed(pairs.withColumn("share", F.when(known > 0, (known - left) / known).otherwise(0.0))
                          .where(F.col("share") >= GENERALISE_AT).select("unit", "term", "share"))
    no = F.when(F.col("share") >= REMOVE_AT, KINDS.index("remove")).otherwise(KINDS.index("generalise"))
    return (words.join(unit_rows, "row").join(shares, ["unit", "term"]).groupBy("row", "start", "stop")
            .agg(F.max("share").alias("share"))
            .groupBy("row").agg(F.collect_list(F.struct("start", no.alias("no"), "stop", F.lit("").alias("value"))
                                               .cast(SPANS[6:-1])).alias("terms")))


def find_private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Protected entities of every text (``base``) and all spans to sanitise (``spans``), as ``SPANS``.

    Spans of disclosing terms never overlap a protected one. A null text counts as empty. Repeated
    rows get equal results; so do rows without an id that have equal texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), protected_spans(text).alias("spans"))
    found = checkpointed(spans.select("id", F.xxhash64("id", "text").alias("row"), "spans",
                                      F.when(F.size("spans") > 0, F.col("text")).alias("text")))
    return (found.join(disclosing_terms(found, docs, text_col), "row", "left")
            .select(F.col("id").alias(id_col), F.col("spans").alias("base"),
                    F.sort_array(F.concat("spans", F.coalesce("terms", F.array().cast(SPANS)))).alias("spans")))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced: a protected entity by its kind, a generalised term by ``[term]``.

    Removed terms leave nothing. ``spans`` must not overlap, as those of one kind never do.
    """
    masks = F.array(*[F.lit(f"[{kind}]") for kind in PATTERNS], F.lit(""), F.lit("[term]"))

    def add(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), s["start"] - state["at"]))
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"),
                        F.concat(state["out"], kept, F.when(s["start"] >= state["at"], masks[s["no"]]).otherwise("")).alias("out"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                       lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, with counts per kind, to mask it before training."""
    found = find_private_spans(read_table(spark, data_dir, "documents"))

    def count(no: int, kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["no"] == no)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(no, kind) for no, kind in enumerate(PATTERNS)], F.sha2(spelled(F.col("base")), 256).alias("base_sha256"),
                        spelled(F.col("spans")).alias("spans"))
