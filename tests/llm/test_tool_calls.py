"""Tool calls: order, checks and canonical lines.  All conversations are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from linkforge.llm.tool_calls import FURTHER, NO_CALL, canonical, check_arguments, check_schema, fault, link_calls

TOOLS = {
    "search": {"type": "object", "required": ["query"], "properties": {"query": {"type": "string"}, "n": {"type": "integer"}}, "additionalProperties": False}
}


@pytest.mark.parametrize(
    ("value", "wrong"),
    [
        ({"query": "a", "n": 2}, None), ({"query": {"$result": "x"}}, None), ({}, "query is missing"), ({"query": 1}, "type string"),
        ({"query": "a", "n": True}, "type integer"), ({"query": "a", "m": 1}, "m is unknown"), ([], "type object"),
    ],
)
def test_schema(value, wrong):
    found = fault(value, TOOLS["search"])
    assert found is None if wrong is None else wrong in found


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        ({"minimum": 2}, 2, 1), ({"exclusiveMaximum": 2}, 1.5, 2), ({"multipleOf": 0.1}, 0.3, 0.35), ({"minLength": 2}, "éa", "é"),
        ({"pattern": "^a"}, "ab", "ba"), ({"maxItems": 1}, [1], [1, 2]), ({"uniqueItems": True}, [1, True], [1, 1.0]),
        ({"const": 1}, 1, True), ({"enum": [0, "a"]}, 0, False), ({"anyOf": [{"type": "string"}, {"minimum": 3, "type": "number"}]}, 3, 2),
        ({"oneOf": [{"minimum": 1}, {"maximum": 5}]}, 6, 3), ({"allOf": [{"minimum": 1}, {"maximum": 5}]}, 3, 6), ({"not": {"type": "null"}}, 1, None),
        ({"$ref": "#/$defs/a", "$defs": {"a": {"items": {"$ref": "#/$defs/a"}, "type": "array"}}}, [[], [[]]], [[1]]),
        ({"additionalProperties": {"type": "string"}, "properties": {"n": {}}}, {"n": 1, "m": "a"}, {"m": 1}),
        ({"patternProperties": {"^x": {"type": "string"}}, "additionalProperties": False}, {"xa": "a"}, {"a": "a"}),
    ],
)
def test_schema_keywords(schema, good, bad):
    check_schema(schema)
    assert fault(good, schema) is None
    assert fault(bad, schema) is not None


@pytest.mark.parametrize("schema", [{"properties": {"a": {"contains": {}}}}, {"exclusiveMinimum": True}, {"items": [{}]}, {"$ref": "other.json"}])
def test_schemas_that_cannot_be_applied_raise_an_error(schema):
    with pytest.raises(ValueError, match="schema: "):
        check_schema(schema)


def ask(*ids):
    return json.dumps({"query": "é", "n": 1} | {f"x{i}": {"$result": i} for i in ids})


def test_links_and_order(spark):
    calls = [
        (1, 1, "a", "search", ask()), (1, 3, "b", "search", ask("c", "a")), (1, 5, "c", "search", ask("a", "lost")),
        (1, 5, "c", "search", ask("a", "lost")), (1, 7, "d", "search", ask("e")), (1, 8, "e", "search", ask("d")),
        (1, 9, "f", "search", ask("e")), (2, 1, "a", "other", "{}"), (2, 2, "b", "search", "{"), (2, 3, None, "search", None),
        (None, 1, "a", None, "NaN"), (3, 1, "x", "search", json.dumps({"query": "long " * 50_000})),
    ]
    results = [(1, 2, "a", "one"), (1, 4, "a", "two"), (1, 4, "c", None), (2, 9, "zz", "lost"), (None, 1, "a", "x")]
    table = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string")
    answers = spark.createDataFrame(results, "conv_id long, turn long, call_id string, text string").withColumn("level", F.lit("clash"))
    rows = link_calls(table.withColumn("level", F.lit("clash")), answers, TOOLS).collect()
    left = sorted((str(r.conv_id), r.call_id, r.result_turn, r.status) for r in rows if r.status in (FURTHER, NO_CALL))
    assert left == [("1", "a", 4, FURTHER), ("2", "zz", 9, NO_CALL), ("None", "a", 1, NO_CALL)]
    assert '{"arguments":null,"id":"zz","name":null,"result":"lost"}' in [r.line for r in rows]
    rows = [r for r in rows if r.status not in (FURTHER, NO_CALL)]
    assert len(rows) == len(calls)
    found = {(r.conv_id, r.call_id): r for r in rows}
    levels = {key[1]: r.level for key, r in found.items() if key[0] == 1}
    assert levels == {"a": 0, "c": 1, "b": 2, "d": None, "e": None, "f": None}
    assert found[1, "a"].result_turn == 2 and found[1, "c"].result_turn == 4 and found[None, "a"].result_turn is None
    assert found[1, "a"].line == '{"arguments":{"n":1,"query":"é"},"id":"a","name":"search","result":"one"}'
    assert found[1, "a"].status == "valid" and found[2, "a"].status == "unknown tool"
    assert found[2, "b"].status == found[2, None].status == found[None, "a"].status == "arguments: no JSON"
    assert all(canonical(json.loads(r.line)) == r.line for r in rows)
    assert [r.status for r in link_calls(table.limit(0), answers, TOOLS).collect()] == [NO_CALL] * len(results)
    assert link_calls(table.limit(0), answers.limit(0), TOOLS).count() == 0


def test_arguments_without_a_utf8_form_or_nested_too_deeply_are_no_json():
    # Made-up arguments.
    tools = {"search": {"type": "object"}}
    for text in ('{"query": "\\ud800"}', '{"a":' * 3000 + "1" + "}" * 3000):
        assert check_arguments("search", text, tools) == (None, "arguments: no JSON", [])
