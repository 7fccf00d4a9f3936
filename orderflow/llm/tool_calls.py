"""Linking of tool calls with their results for chat training data."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.work import WorkTables

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


RULES = {"type", "enum", "required", "properties", "additionalProperties", "items"}
NOTES = {"$schema", "$id", "$comment", "title", "description", "default", "examples"}


def check_schema(schema: dict, at: str = "arguments") -> None:
    """Raises ValueError for a schema with a rule that :func:`schema_problem` does not apply."""
    if not isinstance(schema, dict):
        raise ValueError(f"the schema of {at} is not an object")
    if unknown := sorted(set(schema) - RULES - NOTES):
        raise ValueError(f"the schema of {at} has the unsupported rule {unknown[0]}")
    if wrong := [kind for kind in _kinds(schema) if kind not in TYPES]:
        raise ValueError(f"the schema of {at} has the unknown type {wrong[0]}")
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"the schema of {at} has a schema for additional properties, which is not supported")
    for name, inner in schema.get("properties", {}).items():
        check_schema(inner, f"{at}.{name}")
    if "items" in schema:
        check_schema(schema["items"], f"{at}[]")


def _kinds(schema: dict) -> list[str]:
    kinds = schema.get("type", [])
    return [kinds] if isinstance(kinds, str) else kinds


def _is_a(value: object, kind: str) -> bool:
    return isinstance(value, TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def schema_problem(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value breaks a JSON schema of types, enums, required and known fields, and items."""
    kinds = _kinds(schema)
    if kinds and not any(_is_a(value, kind) for kind in kinds):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := sorted(set(schema.get("required", ())) - set(value)):
            return f"{at}.{missing[0]} is missing"
        if schema.get("additionalProperties") is False and (unknown := sorted(set(value) - set(known))):
            return f"{at}.{unknown[0]} is unknown"
        return next((p for k in sorted(known) if k in value and (p := schema_problem(value[k], known[k], f"{at}.{k}"))), None)
    if isinstance(value, list) and "items" in schema:
        return next((p for i, v in enumerate(value) if (p := schema_problem(v, schema["items"], f"{at}[{i}]"))), None)
    return None


def canonical_json(value: object) -> str:
    """JSON with sorted keys, no spaces and no escapes that are not needed."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _rendered(row: dict, schemas: dict[str, dict]) -> tuple[str | None, str | None]:
    """The call with its result as canonical JSON, and what is wrong with it."""
    if row["name"] not in schemas:
        return None, "unknown tool"
    try:
        arguments = json.loads(row["arguments"] or "")
        text = canonical_json({"arguments": arguments, "id": row["call_id"], "name": row["name"], "result": row["content"]})
        text.encode()  # half of a surrogate pair is no text
    except (ValueError, RecursionError):
        return None, "arguments are not JSON"
    problem = schema_problem(arguments, schemas[row["name"]])
    return (None, problem) if problem else (text, row["problem"])


def call_depths(calls: DataFrame, work: WorkTables) -> DataFrame:
    """How many calls each call waits for, one after the other; null for calls in or behind a circle.

    Every round doubles the distance that a call sees, so a chain of any
    length takes the logarithm of its length in rounds.
    """
    ids = ["conv_id", "call_id"]
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("steps"))
    reach = work.keep(calls.select(*ids, "after").join(known, ["conv_id", "after"], "left")
                      .select(*ids, F.when(F.col("steps").isNotNull(), F.col("after")).alias("up"), F.coalesce("steps", F.lit(0)).cast("long").alias("depth")))
    for _ in range(math.ceil(math.log2(reach.count() + 1)) + 1):
        if reach.where("up is not null").isEmpty():
            break
        further = reach.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        after = work.keep(reach.join(further, ["conv_id", "up"], "left")
                          .select(*ids, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
        work.drop(reach)
        reach = after
    return reach.select(*ids, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict], work: WorkTables) -> DataFrame:
    """Joins tool calls with their results and writes each pair as canonical JSON.

    ``calls`` has conv_id, call_id, turn, name, arguments (JSON) and after,
    the id of a call of the same conversation that must come first, or null.
    ``results`` has conv_id, call_id, turn and content.  ``schemas`` has the
    JSON schema of every tool's arguments.

    Rows are in the order of conversation, depth (how many calls come first),
    turn and id, so every call follows the one it depends on.  A call with an
    unknown tool, bad arguments, no result or a circle of dependencies has
    that as its problem; without a problem it has its JSON.  Of rows that
    repeat an id the smallest counts.  Calls without an id are left out, as
    are results without a call; a predecessor that does not exist is ignored.

    A schema may use RULES, and NOTES without effect; one with any other rule
    raises ValueError before anything runs.

    Returns conv_id, depth, turn, call_id, name, json and problem.
    """
    for name, schema in schemas.items():
        check_schema(schema, name)
    ids = ["conv_id", "call_id"]
    one = lambda table, *columns: (table.where("conv_id is not null and call_id is not null").groupBy(*ids)
                                   .agg(F.min(F.struct(*columns)).alias("one")).select(*ids, "one.*"))
    calls = work.keep(one(calls, "turn", "name", "arguments", "after"))
    answers = one(results, F.col("turn").alias("answered"), "content")
    problem = F.when(F.col("depth").isNull(), "circle of dependencies").when(F.col("answered").isNull(), "no result")
    linked = (calls.join(answers, ids, "left").join(call_depths(calls, work), ids).withColumn("problem", problem)
              .select("conv_id", "depth", "turn", "call_id", "name", "arguments", "content", "problem"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_rendered(row, schemas) for row in batch.select(["call_id", "name", "arguments", "content", "problem"]).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array([None if p else t for t, p in texts], pa.string()), pa.array([p for _, p in texts], pa.string())],
                names=["conv_id", "depth", "turn", "call_id", "name", "json", "problem"])

    types = dict(linked.dtypes)
    order = ["conv_id", "depth", "turn", "call_id"]
    return (linked.mapInArrow(render, ", ".join(f"{c} {types[c]}" for c in [*order, "name"]) + ", json string, problem string")
            .repartitionByRange(*order).sortWithinPartitions(*order))
