"""Link tool calls in conversations with their results and write them as canonical messages.

Calls and results meet in a join on conversation and identifier. A call may build on an earlier
one; its ``step`` is the number of calls it builds on, one upon the other, so that conversation,
``step`` and ``turn`` put every call after those it needs. Steps are found by doubling: each
round, a call looks twice as far back, so a chain takes rounds in the logarithm of its length.
Arguments are checked against the parameters of their tool, and messages are JSON with sorted
keys and without spaces.

``problems`` lists what is wrong with a call, in order: ``repeated_id``, ``no_result``,
``repeated_result``, ``missing_earlier`` (it builds on a call that isn't there), ``circular``
(its step is null), ``unknown_tool``, ``not_an_object``, ``missing:<name>``, ``unknown:<name>``
and ``type:<name>``. Calls without conversation or identifier are left unlinked. A result whose call
isn't there, or that names none, is a row of its own with the problem ``no_call``. The message of a
call with several results has the first as ``result`` and the others, in order, as ``repeats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.llm.store import stored

KEY = ["conv_id", "call_id"]


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step, missing_earlier) for each identifier in ``calls``, which also has
    ``after``, the identifier of the call it builds on; of repeated calls the smallest counts."""
    known = calls.where("conv_id is not null and call_id is not null").groupBy(KEY).agg(F.min("after").alias("up"))
    parents = known.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("there"))
    linked = known.join(parents, ["conv_id", "up"], "left")
    there = F.col("there").isNotNull()
    steps = stored(linked.select(*KEY, F.when(there, F.col("up")).alias("up"), F.when(there, 1).otherwise(0).cast("long").alias("step"),
                                 (F.col("up").isNotNull() & ~there).alias("missing_earlier")), "call-steps")
    waiting, before = steps.where("up is not null").count(), None
    while waiting and waiting != before:
        further = steps.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        done, open_ = steps.where("up is null"), steps.where("up is not null")
        moved = open_.join(further, ["conv_id", "up"]).select(*KEY, F.col("next").alias("up"), (F.col("step") + F.col("more")).alias("step"), "missing_earlier")
        steps = stored(done.union(moved), "call-steps")
        before, waiting = waiting, steps.where("up is not null").count()
    # Whatever still waits runs in a circle.
    return steps.select(*KEY, F.when(F.col("up").isNull(), F.col("step")).alias("step"), "missing_earlier")


def argument_problems(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add ``value``, the parsed arguments, and ``argument_problems`` to ``calls``. ``parameters``
    has a row for each (tool, name) with its ``type`` (string, integer, number, boolean, array or
    object) and whether it is ``required``."""
    schemas = parameters.groupBy("tool").agg(F.sort_array(F.collect_list(F.struct("name", "type", "required"))).alias("schema"))
    checked = calls.join(schemas, "tool", "left").withColumn("value", F.try_parse_json("arguments"))
    # The raw text of each argument tells its type: strings keep their quotes in a map of variants.
    checked = checked.withColumn("given", F.expr("try_cast(value as map<string, variant>)"))
    kind = F.expr("""transform(map_entries(given), a -> struct(a.key as name, case
        when schema_of_variant(a.value) = 'STRING' then 'string'
        when schema_of_variant(a.value) = 'BIGINT' then 'integer'
        when schema_of_variant(a.value) = 'BOOLEAN' then 'boolean'
        when schema_of_variant(a.value) like 'ARRAY%' then 'array'
        when schema_of_variant(a.value) like 'OBJECT%' then 'object'
        when schema_of_variant(a.value) = 'VOID' then 'null'
        else 'number' end as type))""")
    checked = checked.withColumn("given", kind)
    found = F.expr("""case when schema is null then array('unknown_tool') when given is null then array('not_an_object') else concat(
        transform(filter(schema, p -> p.required and not exists(given, a -> a.name = p.name)), p -> concat('missing:', p.name)),
        transform(filter(given, a -> not exists(schema, p -> p.name = a.name)), a -> concat('unknown:', a.name)),
        transform(filter(given, a -> exists(schema, p -> p.name = a.name and p.type <> a.type
            and not (p.type = 'number' and a.type = 'integer'))), a -> concat('type:', a.name))) end""")
    return checked.withColumn("argument_problems", found).drop("schema", "given")


def link_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call of ``calls`` (conv_id, turn, call_id, tool, arguments, after), linked with
    ``results`` (conv_id, turn, call_id, content): its step, problems and canonical message. Results
    without a call follow, one row each."""
    given = F.sort_array(F.collect_list(F.struct("turn", "content")))
    answers = results.where("conv_id is not null and call_id is not null").groupBy(KEY).agg(given.alias("given")).select(
        *KEY, F.col("given")[0]["content"].alias("result"), F.size("given").alias("results"),
        F.when(F.size("given") > 1, F.expr("transform(slice(given, 2, size(given) - 1), r -> r.content)")).alias("repeats"))
    copies = calls.groupBy(KEY).agg(F.count("*").alias("calls"))
    rows = argument_problems(calls.select("conv_id", "turn", "call_id", "tool", "arguments"), parameters)
    for side in (answers, copies, call_steps(calls)):
        rows = rows.join(side, KEY, "left")
    flags = {"repeated_id": F.col("calls") > 1, "no_result": F.col("results").isNull(), "repeated_result": F.col("results") > 1,
             "missing_earlier": F.col("missing_earlier"), "circular": F.col("calls").isNotNull() & F.col("step").isNull()}
    problems = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in flags.items()]))
    message = F.struct(F.struct("value", F.col("call_id").alias("id"), F.col("tool").alias("name")).alias("call"), "result", "repeats")
    canonical = F.to_json(F.try_parse_json(F.to_json(message.dropFields("call.value").withField("call.arguments", F.col("value")))))
    linked = rows.select("conv_id", "step", "turn", "call_id", F.concat(problems, "argument_problems").alias("problems"), canonical.alias("message"))
    alone = F.struct(F.struct(F.col("call_id").alias("id")).alias("call"), F.col("content").alias("result"))
    return linked.unionByName(results.join(calls.select(KEY), KEY, "left_anti").select(
        "conv_id", F.lit(None).cast("long").alias("step"), "turn", "call_id", F.array(F.lit("no_call")).alias("problems"), F.to_json(alone).alias("message")))
