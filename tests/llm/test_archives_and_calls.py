"""Damaged archives and tool calls, both made up for the tests."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from orderflow.llm.fixity import audit_replicas, read_warc, write_warc
from orderflow.llm.tool_calls import link_tool_calls


def test_audit_finds_the_changed_records(spark, scratch, work):
    pages = spark.range(3000).repartition(3, "id").select(
        F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.repeat(F.col("id").cast("string"), 400).alias("html"))
    damaged = pages.withColumn("html", F.when(F.col("page_id").isin(7, 2100), F.overlay("html", F.lit("#"), F.lit(3))).otherwise(F.col("html")))
    for name, table in (("kept", pages), ("same", pages), ("damaged", damaged)):
        write_warc(table, f"{scratch}/{name}")
    kept = read_warc(spark, f"{scratch}/kept", work)
    assert kept.count() == 3000
    assert audit_replicas(kept, read_warc(spark, f"{scratch}/same", work), work).collect() == []
    found = audit_replicas(kept, read_warc(spark, f"{scratch}/damaged", work), work).collect()
    assert {(r.record_id, r.problem) for r in found} == {("urn:page:7", "changed"), ("urn:page:2100", "changed")}


def test_audit_of_missing_and_odd_records(spark, scratch, work):
    pages = spark.createDataFrame([(1, "u\r\n", "body é\r\n\r\n"), (None, None, None), (3, "v", "")], "page_id long, url string, html string").coalesce(1)
    for name, table in (("kept", pages), ("short", pages.where("page_id = 1")), ("none", pages.limit(0))):
        write_warc(table, f"{scratch}/{name}")
    kept, short, none = (read_warc(spark, f"{scratch}/{name}", work) for name in ("kept", "short", "none"))
    assert [r.problem for r in audit_replicas(kept, short, work).collect()].count("missing") == 2
    assert {r.problem for r in audit_replicas(none, kept, work).collect()} == {"extra"}
    assert audit_replicas(none, none, work).collect() == []


def _record(name, body, version="1.0", length=None):
    return (f"WARC/{version}\r\nContent-Length: {len(body) if length is None else length}\r\nX-Note: {'n' * 500}\r\n"
            f"warc-record-id: <{name}>\r\n\r\n").encode() + body + b"\r\n\r\n"


def test_archives_of_other_writers(spark, scratch, work):
    # made-up records: one holds a whole record, one has bytes that are no text
    records = [_record("a", b"one"), _record("b", b"x" + _record("inner", b"two") + b"WARC/1.WARC/1."), _record("c", b"\xff\x00\r\n\r\n", "1.1"), _record("d", b"")]
    lost = [records[0], records[1][:-9] + records[1][-8:], *records[2:]]
    longer = [records[0].replace(b"Length: 3", b"Length: 3000"), *records[1:]]
    for folder, content in (("kept", records), ("lost", lost), ("longer", longer)):
        os.mkdir(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/crawl-1.warc", "wb") as plain, gzip.open(f"{scratch}/{folder}/crawl-2.warc.gz", "wb") as packed:
            plain.write(b"".join(content))
            packed.write(b"".join(records))
    kept, lost, longer = (read_warc(spark, f"{scratch}/{name}", work) for name in ("kept", "lost", "longer"))
    offsets = [sum(map(len, records[:i])) for i in range(4)]
    assert sorted((r.archive, r.offset, r.size, r.record_id) for r in kept.collect()) == [
        (name, offset, len(record), key) for name in ("crawl-1.warc", "crawl-2.warc.gz") for offset, record, key in zip(offsets, records, "abcd")]
    assert [(r.archive, r.record_id, r.problem) for r in audit_replicas(kept, longer, work).collect()] == [("crawl-1.warc", "a", "changed")]
    found = {(r.archive, r.record_id, r.problem) for r in audit_replicas(kept, lost, work).collect()}
    assert ("crawl-1.warc", "b", "changed") in found and not {r[1] for r in found} & set("acd")


SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                   "properties": {"a": {"type": "integer"}, "b": {"type": "array", "items": {"enum": ["x"]}}}}}


def test_calls_are_linked_ordered_and_checked(spark, work):
    good = '{"b": ["x"], "a": 1}'
    calls = [("c", "3", 1, "add", good, "2"), ("c", "2", 2, "add", good, "1"), ("c", "1", 3, "add", good, None), ("c", "1", 3, "add", good, None),
             ("c", "4", 4, "add", '{"a": true}', "gone"), ("c", "5", 5, "add", "{", None), ("c", "6", 6, "drop", good, None), ("c", "7", 7, "add", good, None),
             ("c", "8", 8, "add", good, "9"), ("c", "9", 9, "add", good, "8"), ("c", None, 9, "add", good, None), ("d", "1", 1, "add", '{"a": 1, "z": 0}', None),
             ("d", "2", 1, "add", None, None), ("d", "3", 1, "add", '{"a": 1, "b": ["y"]}', None)]
    results = [("c", str(i), 10, "é" if i == 1 else None) for i in (1, 2, 3, 4, 5, 6, 8, 9)] + [("d", str(i), 1, "r") for i in (1, 2, 3)] + [("x", "1", 1, "r")]
    calls = spark.createDataFrame(calls, "conv_id string, call_id string, turn int, name string, arguments string, after string")
    results = spark.createDataFrame(results, "conv_id string, call_id string, turn int, content string")
    found = link_tool_calls(calls, results, SCHEMAS, work).collect()
    by_id = {(r.conv_id, r.call_id): r for r in found}
    assert len(found) == len(by_id) == 12
    assert [r.call_id for r in found if r.json] == ["1", "2", "3"]
    assert by_id["c", "1"].json == '{"arguments":{"a":1,"b":["x"]},"id":"1","name":"add","result":"é"}'
    assert json.loads(by_id["c", "3"].json)["result"] is None
    assert {k[0] + k[1]: r.problem for k, r in by_id.items() if r.problem} == {
        "c4": "arguments.a is not of type integer", "c5": "arguments are not JSON", "c6": "unknown tool", "c7": "no result",
        "c8": "circle of dependencies", "c9": "circle of dependencies", "d1": "arguments.z is unknown", "d2": "arguments are not JSON",
        "d3": "arguments.b[0] is not an allowed value"}
    assert link_tool_calls(calls.limit(0), results, SCHEMAS, work).collect() == []


def test_long_chain_of_calls(spark, work):
    calls = spark.range(500).select(F.lit(1).alias("conv_id"), F.col("id").alias("call_id"), (500 - F.col("id")).alias("turn"), F.lit("add").alias("name"),
                                    F.lit('{"a":1}').alias("arguments"), (F.col("id") - 1).alias("after"))
    results = calls.select("conv_id", "call_id", "turn", F.lit("r").alias("content"))
    assert [r.call_id for r in link_tool_calls(calls, results, SCHEMAS, work).collect()] == list(range(500))


def test_arguments_of_several_types_and_broken_text(spark, work):
    schemas = {"find": {"type": "object", "description": "made up", "properties": {"key": {"type": ["string", "null"]}}}}
    arguments = ['{"key":null}', '{"key":"a"}', '{"key":1}', '{"key":"\\ud800"}']
    calls = spark.createDataFrame([(1, i, i, "find", a, None) for i, a in enumerate(arguments)],
                                  "conv_id long, call_id long, turn int, name string, arguments string, after long")
    results = calls.select("conv_id", "call_id", "turn", F.lit("r").alias("content"))
    assert [r.problem for r in link_tool_calls(calls, results, schemas, work).collect()] == [
        None, None, "arguments.key is not of type string or null", "arguments are not JSON"]


@pytest.mark.parametrize("rule", [{"minimum": 0}, {"type": "text"}, {"additionalProperties": {}}, {"items": {"pattern": "a"}}])
def test_schemas_with_other_rules_are_refused(spark, work, rule):
    with pytest.raises(ValueError):
        link_tool_calls(None, None, {"find": {"properties": {"key": rule}}}, work)
