"""Linking tool calls with their results, for chat training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripstar.sources.tables import materialize

#: What a value of each schema type looks like once parsed.
_PARSED_AS = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
}


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level`` of the calls that can be put in order.

    A call comes one level after the last of those it needs. Calls on a cycle, and
    those that need them, get no level. Chains of calls that need one other each are
    followed in steps that double, so a chain of n calls takes about log2(n) rounds of
    joins; calls that need several are settled in further rounds, one for each such
    call on the longest way.
    """
    key = ["conv_id", "call_id"]
    ids = calls.where("conv_id is not null and call_id is not null").select(*key).distinct()
    needs = calls.select(*key, F.explode("needs").alias("needed")).distinct().join(ids.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"])
    needs = materialize(needs.withColumn("n", F.count("*").over(Window.partitionBy(*key))), "needs")

    chains = needs.where("n = 1").select(*key, F.col("needed").alias("up"), F.lit(1).cast("long").alias("far"))
    longest = chains.groupBy("conv_id").count().agg(F.max("count").alias("n")).first()
    for _ in range(((longest and longest.n) or 0).bit_length()):
        ahead = chains.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("far").alias("more"))
        further = chains.join(ahead, ["conv_id", "up"], "left")
        chains = materialize(further.select(*key, F.coalesce("next", "up").alias("up"), (F.col("far") + F.coalesce("more", F.lit(0))).alias("far")), "chains")

    heads = chains.select("conv_id", F.col("call_id").alias("needed"), "up", "far")
    several = needs.where("n > 1").join(heads, ["conv_id", "needed"], "left")
    several = materialize(several.select(*key, F.coalesce("up", "needed").alias("up"), (F.coalesce("far", F.lit(0)) + 1).alias("far")), "several")
    levels = new = materialize(ids.join(needs, key, "left_anti").withColumn("level", F.lit(0).cast("long")), "levels")
    waiting = several.groupBy(*key).agg(F.count("*").alias("open"), F.lit(0).cast("long").alias("level"))
    while not new.isEmpty() and not waiting.isEmpty():
        met = several.join(new.select("conv_id", F.col("call_id").alias("up"), "level"), ["conv_id", "up"])
        met = met.groupBy(*key).agg(F.count("*").alias("met"), F.max(F.col("level") + F.col("far")).alias("reached"))
        left = waiting.join(met, key, "left").select(*key, (F.col("open") - F.coalesce("met", F.lit(0))).alias("open"), F.greatest("level", "reached").alias("level"))
        waiting = materialize(left, "waiting")
        new = waiting.where("open = 0").select(*key, "level")
        waiting = waiting.where("open > 0")
        levels = levels.union(new)
    chained = chains.join(levels.select("conv_id", F.col("call_id").alias("up"), "level"), ["conv_id", "up"])
    return levels.union(chained.select(*key, F.col("level") + F.col("far"))).withColumn("level", F.col("level").cast("int"))


def with_faults(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``calls`` with ``faults``: what breaks the schema of the call's tool, or null.

    Schemas have a row per tool and parameter, with its ``type`` and whether it is
    ``required``. Faults are sorted: ``not an object``, ``unknown tool``, or names of
    parameters with ``missing``, ``unknown`` or ``not <type>``.
    """
    wanted = schemas.groupBy(F.col("tool").alias("_tool")).agg(F.collect_set(F.struct("parameter", "type", "required")).alias("_wanted"))
    # Stored, so that Spark knows its size and need not shuffle the calls by tool.
    wanted = materialize(wanted.where("_tool is not null"), "schemas")
    given = F.expr("transform_values(from_json(arguments, 'map<string, variant>'), (k, v) -> schema_of_variant(v))")

    def fault(p: Column) -> Column:
        kind: Column = F.lit(".*")
        for name, pattern in _PARSED_AS.items():
            kind = F.when(p["type"] == name, pattern).otherwise(kind)
        found = F.try_element_at("_given", p["parameter"])
        return F.when(found.isNull() & p["required"], F.concat(p["parameter"], F.lit(" missing"))).when(
            found.isNotNull() & ~F.regexp_like(found, F.concat(F.lit("^"), kind, F.lit("$"))), F.concat(p["parameter"], F.lit(" not "), p["type"])
        )

    strange = F.array_except(F.map_keys("_given"), F.col("_wanted.parameter"))
    plain = F.array(F.when(F.col("_wanted").isNull(), "unknown tool"), F.when(F.col("_given").isNull(), "not an object"))
    broken = F.concat(F.transform("_wanted", fault), F.transform(strange, lambda k: F.concat(k, F.lit(" unknown"))))
    faults = F.array_sort(F.array_distinct(F.array_compact(F.coalesce(broken, plain))))
    joined = calls.join(wanted, F.col("tool") == F.col("_tool"), "left").withColumn("_given", given)
    return joined.select(*calls.columns, F.when(F.size(faults) > 0, faults).alias("faults"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call with its result, and per result without a call.

    ``calls`` has conv_id, call_id, turn, tool, arguments (JSON) and needs (ids of
    the calls whose results it uses); ``results`` has conv_id, call_id and content.
    Within a conversation, rows in the order of ``level``, ``turn`` and ``call_id`` have
    every call after those that it needs. ``json`` is canonical: keys sorted, no white
    space, absent values left out; arguments that aren't JSON stay text.

    ``status`` is the first that fits of: ``no call``, ``repeated id`` (different calls
    or results under one id; each pair is returned), ``cycle``, ``bad arguments``,
    ``no result``, ``ok``. Repeated equal rows count once. A null identifier matches
    nothing. Other columns are ignored.
    """
    key = ["conv_id", "call_id"]
    levels = call_levels(calls)
    calls = calls.select(*key, "turn", "tool", "arguments", "needs").distinct()
    results = results.select(*key, "content", F.lit(True).alias("answered")).distinct()
    many = calls.select(*key).unionAll(results.select(*key)).groupBy(*key).agg(F.count("*").alias("n"))
    linked = with_faults(calls, schemas).withColumn("called", F.lit(True)).join(results, key, "full")
    linked = linked.join(levels, key, "left").join(many.where("n > 2").withColumn("repeated", F.lit(True)).drop("n"), key, "left")
    status = (
        F.when(F.col("called").isNull(), "no call")
        .when(F.col("repeated"), "repeated id")
        .when(F.col("level").isNull() & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull(), "cycle")
        .when(F.col("faults").isNotNull() & F.col("called"), "bad arguments")
        .when(F.col("answered").isNull(), "no result")
        .otherwise("ok")
    )
    text = F.when(F.try_parse_json("arguments").isNull(), F.col("arguments"))
    body = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), text.alias("arguments_text"), F.col("call_id").alias("id"), F.col("content").alias("result"), "tool"))
    return linked.select(*key, "level", "turn", "tool", status.alias("status"), "faults", body.alias("json"))


def format_chats(calls: DataFrame, results: DataFrame, schemas: DataFrame, messages: DataFrame) -> DataFrame:
    """The rows of ``link_calls``, and one with status ``message`` for each turn that is neither call nor result.

    ``messages`` has conv_id, turn, role and text, each of which may be null; ``json``
    holds role and text. Repeated equal rows count once; other columns are ignored.
    """
    linked = link_calls(calls, results, schemas)
    plain = messages.select("conv_id", "turn", "role", "text").distinct()
    rows = plain.select("conv_id", "turn", F.lit("message").alias("status"), F.to_json(F.struct("role", "text")).alias("json"))
    return linked.unionByName(rows, allowMissingColumns=True)
