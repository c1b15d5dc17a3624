"""Tool calls of conversations: linked to results, checked, ordered, in canonical JSON.

Calls and results meet in a hash join on conversation and call id.  A call whose arguments
refer to another call's result (``"$result:ID"``) comes after it: steps are handed out in
rounds, each taking the calls whose references all have a step.  Arguments are checked
against the tools' schemas one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodlens.session import checkpoint_root

REFERENCE = r'"\$result:([^"]+)"'
#: JSON schema types and the types that parsed values report.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
         "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def _steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)``; calls on a cycle, or behind one, get no step."""
    key = ["conv_id", "call_id"]
    left = calls.select(key).distinct().checkpoint()
    waits = (calls.select(*key, F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))).alias("on"))
             .distinct().join(left.select("conv_id", F.col("call_id").alias("on")), ["conv_id", "on"]).checkpoint())
    done, step = None, 0
    while not waits.isEmpty():
        ready = left.join(waits, key, "left_anti").withColumn("step", F.lit(step)).checkpoint()
        if ready.isEmpty():
            break
        done = ready if done is None else done.union(ready)
        left = left.join(ready, key, "left_anti").checkpoint()
        waits = waits.join(ready.select("conv_id", F.col("call_id").alias("on")), ["conv_id", "on"], "left_anti") \
            .select(*waits.columns).checkpoint()
        step += 1
    rest = left.withColumn("step", F.lit(step) if waits.isEmpty() else F.lit(None).cast("int"))
    return rest if done is None else done.union(rest)


def _errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``(conv_id, call_id, turn, errors)`` for calls whose arguments break their schema."""
    key = ["conv_id", "call_id", "turn"]
    parsed = calls.where("parsed is not null and schema_of_variant(parsed) like 'OBJECT%'")
    given = parsed.select(*key, "name", F.explode(F.map_entries(F.from_json("arguments", "map<string,variant>"))).alias("e")) \
        .select(*key, "name", F.col("e")["key"].alias("parameter"), F.schema_of_variant(F.col("e")["value"]).alias("type"))
    wanted = schemas.select("name", "parameter", F.col("type").alias("wanted"), "required")
    patterns = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    wrong = (given.join(wanted, ["name", "parameter"], "left")
             .select(*key, F.when(F.col("wanted").isNull(), F.concat(F.lit("unexpected "), "parameter"))
                     .when(~F.regexp_like("type", F.concat(F.lit("^("), patterns[F.col("wanted")], F.lit(")$"))),
                           F.concat(F.lit("wrong type "), "parameter")).alias("error")).where("error is not null"))
    lacking = (parsed.join(wanted.where("required"), "name").join(given.select(*key, "parameter"), [*key, "parameter"], "left_anti")
               .select(*key, F.concat(F.lit("missing "), "parameter").alias("error")))
    known = schemas.select("name").distinct()
    others = (calls.where("parsed is null or schema_of_variant(parsed) not like 'OBJECT%'")
              .select(*key, F.lit("arguments are not a JSON object").alias("error"))
              .union(calls.join(known, "name", "left_anti").select(*key, F.lit("unknown tool"))))
    return (wrong.union(lacking).union(others).groupBy(key)
            .agg(F.array_sort(F.collect_set("error")).alias("errors")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call and result that share a conversation and call id.

    ``calls(conv_id, call_id, turn, name, arguments)`` holds JSON arguments,
    ``results(conv_id, call_id, content)`` the answers, and ``schemas(name, parameter,
    type, required)`` a row per tool parameter.  Returns ``conv_id``, ``call_id``, ``turn``,
    ``step`` (0 for calls that refer to no other; null on a cycle), ``answered``,
    ``errors`` (empty when the arguments are valid) and ``message``: the call and its result
    as canonical JSON, with sorted keys and no spaces.

    Results without a call are left out, calls without a result stay.  Rows with a null
    ``conv_id`` or ``call_id`` cannot be linked and are left out.  References to calls that
    do not exist are ignored.  Repeated calls or results give a row for each pair.
    Arguments that are not a JSON object are serialised as null.  Other columns are ignored.
    """
    checkpoint_root(calls.sparkSession)
    key = ["conv_id", "call_id"]
    parsed = (calls.where("conv_id is not null and call_id is not null")
              .select(*key, "turn", "name", "arguments", F.try_parse_json("arguments").alias("parsed")))
    numbered = parsed.withColumn("turn", F.coalesce("turn", F.lit(-1)))
    linked = numbered.join(results.select(*key, "content", F.lit(True).alias("answered")), key, "left")
    message = F.to_json(F.struct(
        F.when(F.schema_of_variant("parsed").startswith("OBJECT"), F.col("parsed")).alias("arguments"),
        F.col("call_id").alias("id"), "name", F.col("content").alias("result")), {"ignoreNullFields": "false"})
    return (linked.join(_steps(numbered), key)
            .join(_errors(numbered, schemas), [*key, "turn"], "left")
            .select(*key, F.when(F.col("turn") >= 0, F.col("turn")).alias("turn"), "step",
                    F.coalesce("answered", F.lit(False)).alias("answered"),
                    F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), message.alias("message")))
