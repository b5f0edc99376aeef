"""Tool calls of conversations, linked to their results and written as canonical JSON.

Calls and results meet in a hash join on their identifiers. A call may build on an earlier call's
result; following these links gives a topological order in which every result stands after its call
and before the calls that build on it. Arguments are validated against the tool's parameters.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyday.llm.common import checkpointed

KEY = ["conv_id", "call_id"]

#: Parameter types and the value types that satisfy them, as ``schema_of_variant`` names them.
TYPES = {"string": "STRING", "boolean": "BOOLEAN", "integer": r"BIGINT|DECIMAL\(\d+,0\)", "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL.*",
         "object": "OBJECT.*", "array": "ARRAY.*"}


def call_levels(calls: DataFrame) -> DataFrame:
    """``level`` of every call: the number of calls it builds on, one after the other; null in a cycle.

    Each pass doubles the distance that a call looks back, so a chain of n calls takes log2(n) passes.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    at = calls.select(*KEY, "after").join(known.withColumn("found", F.lit(True)), ["conv_id", "after"], "left")
    at = checkpointed(at.select(*KEY, F.when(F.col("found"), F.col("after")).alias("after"),
                                F.when(F.col("found"), 1).otherwise(0).cast("long").alias("level")))
    waiting = None
    while (left := at.where("after is not null").count()) != waiting and left:
        waiting = left
        back = at.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("further"), F.col("level").alias("more"))
        at = checkpointed(at.join(back, ["conv_id", "after"], "left")
                          .select(*KEY, F.col("further").alias("after"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")))
    return at.select(*KEY, F.when(F.col("after").isNull(), F.col("level")).alias("level"))


def argument_problems(types: Column, parameters: Column) -> Column:
    """What is wrong with arguments of the given value types; empty if they satisfy the parameters."""

    def check(p: Column) -> Column:
        given = types[p["parameter"]]
        wanted = F.coalesce(*[F.when(p["type"] == name, F.lit(f"^({pattern})$")) for name, pattern in TYPES.items()], F.lit(""))
        return (F.when(given.isNull() & p["required"], F.concat(F.lit("missing "), p["parameter"]))
                .when(given.isNotNull() & ~F.regexp_like(given, wanted), F.concat(p["parameter"], F.lit(" is not "), p["type"])))

    names = F.transform(parameters, lambda p: p["parameter"])
    unknown = F.transform(F.array_except(F.map_keys(types), names), lambda name: F.concat(F.lit("unknown "), name))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(types.isNull(), F.array(F.lit("arguments are no object")))
            .otherwise(F.array_sort(F.concat(F.array_compact(F.transform(parameters, check)), unknown))))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call and per result: ``conv_id``, ``call_id``, ``place``, ``kind``, ``problems`` and ``json``.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments`` (JSON text) and ``after``, the
    call whose result it uses, or null. ``results`` has ``conv_id``, ``call_id``, ``turn`` and ``content``.
    ``tools`` has a row for each parameter: ``name``, ``parameter``, ``type``, ``required``.

    Sorting a conversation by ``place`` and ``call_id`` is a topological order. ``place`` is null for calls
    in a cycle and for results without a call. Problems name those, calls without a result, and arguments
    that do not fit. ``json`` has sorted keys and no white space, with arguments that are not valid JSON as
    text. Of rows that repeat an identifier, the earliest turn counts. Rows without an identifier go.
    """

    def first(rows: DataFrame, *values: str) -> DataFrame:
        picked = F.min(F.struct("turn", *values)).alias("first")
        return rows.where("conv_id is not null and call_id is not null").groupBy(*KEY).agg(picked).select(*KEY, "first.*")

    one = checkpointed(first(calls, "name", "arguments", "after"))
    parameters = tools.groupBy("name").agg(F.collect_set(F.struct("parameter", "type", "required")).alias("parameters"))
    ready = (one.join(call_levels(one), KEY).join(parameters, "name", "left")
             .withColumn("parsed", F.try_parse_json("arguments")))
    types = F.transform_values(F.col("parsed").try_cast("map<string,variant>"), lambda _, value: F.schema_of_variant(value))
    ready = ready.select(*KEY, "name", "arguments", "parsed", "level", types.alias("types"), "parameters")
    linked = ready.join(first(results, "content").select(*KEY, "content", F.lit(True).alias("answered")), KEY, "full")

    is_call = F.col("level").isNotNull() | F.col("name").isNotNull() | F.col("arguments").isNotNull()
    linked = linked.withColumn("called", is_call).withColumn("answered", F.coalesce("answered", F.lit(False)))
    quoted = lambda name: F.regexp_extract(F.to_json(F.array(name)), r"(?s)^\[(.*)\]$", 1)
    call = F.concat(F.lit('{"arguments":'), F.coalesce(F.to_json("parsed"), quoted("arguments")), F.lit(',"id":'),
                    quoted("call_id"), F.lit(',"name":'), quoted("name"), F.lit("}"))
    result = F.concat(F.lit('{"content":'), quoted("content"), F.lit(',"id":'), quoted("call_id"), F.lit("}"))
    issues = F.concat(argument_problems(F.col("types"), F.col("parameters")),
                      F.when(F.col("level").isNull(), F.array(F.lit("cycle"))).otherwise(F.array().cast("array<string>")),
                      F.when(~F.col("answered"), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>")))
    none = F.array().cast("array<string>")
    event = lambda kind, place, problems, json: F.struct((2 * F.col("level") + place).alias("place"), F.lit(kind).alias("kind"),
                                                         problems.alias("problems"), json.alias("json"))
    events = F.array(F.when(F.col("called"), event("call", 0, issues, call)),
                     F.when(F.col("answered"), event("result", 1, F.when(F.col("called"), none).otherwise(F.array(F.lit("no call"))), result)))
    return linked.select(*KEY, F.explode(F.array_compact(events)).alias("event")).select(*KEY, "event.*")
