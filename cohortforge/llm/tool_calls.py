"""Linking the tool calls of conversations to their results, checked and ordered for training.

Calls and results are joined by their identifier within a conversation. An identifier may return in later turns: a result or a use
then belongs to the latest call before it. A call may use the result of another by
giving ``result:<call id>`` as an argument; such calls come after the ones they use. Arguments are checked against the
tools' parameters. Each exchange becomes one line of canonical JSON: keys in order, no white space. No step gathers a conversation
in one task, so conversations may be of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.session import shared_root

NAME = ["conv_id", "call_id"]
# ``at`` is a struct of the turn, so that null turns are equal in joins.
KEY = [*NAME, "at"]
USE, CALL, RESULT = 0, 1, 2  # in this order within a turn

# Spark's name for a value's kind, as a prefix, and the JSON schema types that accept it.
_ACCEPTED = {
    "BIGINT": ["integer", "number"],
    "DECIMAL": ["number"],
    "DOUBLE": ["number"],
    "STRING": ["string"],
    "BOOLEAN": ["boolean"],
    "OBJECT": ["object"],
    "ARRAY": ["array"],
    "VOID": ["null"],
}


def _arguments(calls: DataFrame) -> DataFrame:
    """One row per top-level argument of each call: (conv_id, call_id, at, tool, parameter, kind, uses).

    A number without a fraction is whole, however it is written.
    """
    objects = calls.where("schema_of_variant(parsed) like 'OBJECT%'")
    return calls.sparkSession.sql(
        """SELECT conv_id, call_id, at, tool, key AS parameter,
                  if(schema_of_variant(value) rlike '^(DECIMAL|DOUBLE)' AND try_variant_get(value, '$', 'double') % 1 = 0,
                     'BIGINT', schema_of_variant(value)) AS kind,
                  regexp_extract(try_variant_get(value, '$', 'string'), '^result:(.+)$', 1) AS uses
           FROM {objects}, LATERAL variant_explode(parsed)""",
        objects=objects,
    )


def argument_problems(calls: DataFrame, arguments: DataFrame, tools: DataFrame) -> DataFrame:
    """What is wrong with each call's arguments, if anything: (conv_id, call_id, at, problem)."""
    known = tools.groupBy("tool").agg(F.count_if("required").alias("required"))
    accepted = F.lit(False)
    for kind, types in _ACCEPTED.items():
        accepted = accepted | (F.col("kind").startswith(kind) & F.col("type").isin(types))
    checked = arguments.join(tools, ["tool", "parameter"], "left").groupBy(*KEY).agg(
        F.count_if(F.col("type").isNull()).alias("unknown"),
        F.count_if(F.col("type").isNotNull() & ~accepted).alias("mistyped"),
        F.count_if("required").alias("given"),
    )
    problem = (
        F.when(F.col("required").isNull(), "unknown tool")
        .when(F.coalesce(~F.expr("schema_of_variant(parsed)").startswith("OBJECT"), F.lit(True)), "arguments are no JSON object")
        .when(F.col("unknown") > 0, "unknown parameter")
        .when(F.col("mistyped") > 0, "wrong type")
        .when(F.coalesce("given", F.lit(0)) < F.col("required"), "missing parameter")
    )
    return calls.join(known, "tool", "left").join(checked, KEY, "left").select(*KEY, problem.alias("problem"))


def latest_calls(events: DataFrame) -> DataFrame:
    """The latest call before each use or result of an identifier: (conv_id, call_id, at, kind, latest); no row if there is none.

    ``events`` has distinct rows (conv_id, call_id, at, kind). They are cut into ranges, and each range takes over the last call of those
    before it, so an identifier may be used any number of times. The ranges are read twice and therefore checkpointed.
    """
    order = [*KEY, "kind"]
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = events.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()).checkpoint()
    call = F.when(F.col("kind") == CALL, F.struct(*KEY))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    edges = events.groupBy("part").agg(F.max(call).alias("end")).select("part", F.last("end", True).over(before).alias("edge"))
    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("call", F.last(call, True).over(so_far)).join(F.broadcast(edges), "part")
    found = found.withColumn("call", F.coalesce("call", "edge")).where(F.col("kind") != CALL)
    same = (F.col("call.conv_id") == F.col("conv_id")) & (F.col("call.call_id") == F.col("call_id"))
    return found.where(same).select(*order, F.col("call.at").alias("latest"))


def call_steps(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """The round in which each call can run, once all calls whose results it uses have run: (conv_id, call_id, at, step).

    ``uses`` has the key of each call and that of a call it uses (used, used_at). Takes as many rounds as the longest chain of uses.
    Calls in a circle, or after one, get no row.
    """
    used = ["conv_id", "used", "used_at"]
    uses = uses.checkpoint()
    waiting = uses.select(*KEY).distinct()
    ready = calls.select(*KEY).join(waiting, KEY, "left_anti")
    steps, number = ready.withColumn("step", F.lit(0)), 0
    while True:
        uses = uses.join(ready.toDF(*used), used, "left_anti").checkpoint()
        held = uses.select(*KEY).distinct()
        ready = waiting.join(held, KEY, "left_anti").checkpoint()
        if ready.isEmpty():
            return steps
        number += 1
        steps = steps.union(ready.withColumn("step", F.lit(number)))
        waiting = held


def linked_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or unclaimed result: (conv_id, call_id, step, turn, problem, exchange).

    - ``calls``: conv_id, turn, call_id, tool, arguments (JSON text).
    - ``results``: conv_id, turn, call_id, content.
    - ``tools``: tool, parameter, type (a JSON schema type), required; one row per parameter.

    Ordering a conversation by step, turn and call_id puts every call after those it uses. ``exchange`` is canonical JSON of the call and
    its result, and null where ``problem`` says why there is none. Exact copies count once. A result answers the latest call under its
    identifier that is not after it. Further results of a call, and different calls that share identifier and turn, so that nobody can tell
    whose the results are, get rows of their own with the problem "repeated identifier". Results of unknown calls hold nothing up. Rows with
    a null conversation or identifier cannot be linked and get the problem "no identifier". Empty tables give no rows; other columns are not read.
    """
    shared_root(calls.sparkSession)
    nameless = calls.select(*NAME, "turn").union(results.select(*NAME, "turn")).where("conv_id is null or call_id is null")
    at = F.struct("turn").alias("at")
    every_call = calls.dropna(subset=NAME).select(*NAME, at, F.struct("tool", "arguments").alias("call")).distinct()
    calls = every_call.groupBy(*KEY).agg(F.min("call").alias("call"), F.count("*").alias("alike"))
    further_calls = every_call.join(calls.where("alike > 1").withColumnRenamed("call", "first"), KEY).where("call != first")
    calls = calls.select(*KEY, "alike", "call.*").withColumn("parsed", F.try_parse_json("arguments"))
    results = results.dropna(subset=NAME).select(*NAME, at, "content").distinct()
    arguments = _arguments(calls)
    uses = arguments.where("uses != ''").select(*KEY, "uses").distinct()

    # Most identifiers have one call. Only where there are more does the order of turns decide.
    names = calls.groupBy(*NAME).agg(F.min("at").alias("first_at"), F.count("*").alias("calls"))
    kinds = [(calls.select(*KEY), CALL), (results.select(*KEY), RESULT), (uses.select("conv_id", F.col("uses").alias("call_id"), "at"), USE)]
    events = [rows.withColumn("kind", F.lit(kind)) for rows, kind in kinds]
    latest = latest_calls(events[0].union(events[1]).union(events[2]).distinct().join(names.where("calls > 1").select(*NAME), NAME, "left_semi"))
    belongs = lambda kind: latest.where(F.col("kind") == kind).drop("kind")
    used = uses.join(names.withColumnRenamed("call_id", "uses"), ["conv_id", "uses"])
    used = used.join(belongs(USE).withColumnRenamed("call_id", "uses"), ["conv_id", "uses", "at"], "left")
    used = used.select(*KEY, F.col("uses").alias("used"), F.coalesce("latest", "first_at").alias("used_at"))
    results = results.join(names, NAME, "left").join(belongs(RESULT), KEY, "left")
    early = F.coalesce(F.col("at.turn") < F.col("first_at.turn"), F.lit(False))
    result = F.struct(early.alias("early"), F.col("at.turn").alias("turn"), "content").alias("result")
    results = results.select(*NAME, F.coalesce("latest", "first_at").alias("at"), result)
    answers = results.where("at is not null").groupBy(*KEY).agg(F.min("result").alias("result"))
    further_results = results.join(answers.withColumnRenamed("result", "answer"), KEY).where("result != answer")

    linked = calls.join(answers, KEY, "left").join(call_steps(calls, used), KEY, "left")
    linked = linked.join(argument_problems(calls, arguments, tools), KEY, "left").withColumn("turn", F.col("at.turn"))
    problem = (
        F.when(F.col("alike") > 1, "repeated identifier")
        .when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("step").isNull(), "circular use")
        .when(F.col("result").isNull(), "no result")
        .when(F.col("result.early"), "result before call")
    )
    parts = [("arguments", _canonical("parsed")), ("id", _quoted("call_id")), ("name", _quoted("tool")), ("result", _quoted("result.content"))]
    line = F.concat(F.lit("{"), F.concat_ws(",", *(F.concat(F.lit(f'"{k}":'), v) for k, v in parts)), F.lit("}"))
    rows = linked.select(*NAME, "step", "turn", problem.alias("problem"), line.alias("exchange"))
    rows = rows.withColumn("exchange", F.when(F.col("problem").isNull(), F.col("exchange")))
    unlinked = [
        (further_calls, "at.turn", "repeated identifier"),
        (further_results, "result.turn", "repeated identifier"),
        (results.where("at is null"), "result.turn", "no call"),
        (nameless, "turn", "no identifier"),
    ]
    for others, turn, why in unlinked:
        rows = rows.union(others.select(*NAME, F.lit(None).cast("int"), turn, F.lit(why), F.lit(None).cast("string")))
    return rows


# JSON strings, which stay as they are, and zeros that end a fraction.
_STRING_OR_ZEROS = r'''("(?:[^"\\]++|\\.)*+")|(\.\d*?[1-9])0+(?!\d)|\.0+(?!\d)'''


def _canonical(parsed: str) -> Column:
    """The value as JSON, with keys in order and equal numbers written alike (from ten million on, as long as they use an exponent or none)."""
    return F.regexp_replace(F.to_json(parsed), _STRING_OR_ZEROS, "$1$2")


def _quoted(column: str) -> Column:
    """The column's text as a JSON string, or null."""
    array = F.to_json(F.array(F.col(column)))
    return array.substr(F.lit(2), F.length(array) - 2)
