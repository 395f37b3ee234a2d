"""Link tool calls of conversations with their results and order them.

Calls and results meet by a hash join on conversation and call id.  A call whose
arguments refer to another call's result, as ``{"$result": "<call id>"}``, comes
after it.  Arguments are checked against the tool's JSON schema, and each call with
its result becomes one line of canonical JSON.  Results that belong to no call, or
to one that has a result already, get lines of their own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from fractions import Fraction
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.session import written


REFERENCE = "$result"
# Statuses of results that have a row of their own.
NO_CALL = "result without a call"
FURTHER = "further result"
TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float),
}


def canonical(value: object) -> str:
    """JSON with sorted names and no blanks, so that equal values give equal text."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"), allow_nan=False)


def references(value: object) -> set[str]:
    """Ids of the calls whose results a value refers to."""
    found, waiting = set(), [value]
    while waiting:
        item = waiting.pop()
        if isinstance(item, dict):
            if isinstance(item.get(REFERENCE), str):
                found.add(item[REFERENCE])
            waiting += item.values()
        elif isinstance(item, list):
            waiting += item
    return found


def _form(value: object) -> object:
    """Equal for equal JSON values only; true is no 1."""
    if isinstance(value, list):
        return "array", tuple(map(_form, value))
    if isinstance(value, dict):
        return "object", frozenset((k, _form(v)) for k, v in value.items())
    return ("boolean", value) if isinstance(value, bool) else value


# Schema keywords that compare a value of one type with a limit.
LIMITS = {
    "minimum": ("number", lambda value, least: value >= least),
    "maximum": ("number", lambda value, most: value <= most),
    "exclusiveMinimum": ("number", lambda value, below: value > below),
    "exclusiveMaximum": ("number", lambda value, above: value < above),
    "multipleOf": ("number", lambda value, step: Fraction(str(value)) % Fraction(str(step)) == 0),
    "minLength": ("string", lambda value, least: len(value) >= least),
    "maxLength": ("string", lambda value, most: len(value) <= most),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value) is not None),
    "minItems": ("array", lambda value, least: len(value) >= least),
    "maxItems": ("array", lambda value, most: len(value) <= most),
    "uniqueItems": ("array", lambda value, unique: not unique or len(set(map(_form, value))) == len(value)),
    "minProperties": ("object", lambda value, least: len(value) >= least),
    "maxProperties": ("object", lambda value, most: len(value) <= most),
}
# Keywords that hold one schema, a list of them, or one for each name.
ONE, SEVERAL, NAMED = {"items", "additionalProperties", "not"}, {"anyOf", "oneOf", "allOf"}, {"properties", "patternProperties", "$defs", "definitions"}
# Keywords that describe values without limiting them.
NOTES = {"title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "format", "$schema", "$comment"}


def _is(value: object, kind: str) -> bool:
    return isinstance(value, TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool))


def _referred(root: dict, pointer: str) -> dict | bool:
    """The part of a schema that a ``$ref`` names."""
    if pointer != "#" and not pointer.startswith("#/"):
        raise ValueError(f"schema: {pointer} is outside the schema")
    for name in pointer.split("/")[1:]:
        name = unquote(name).replace("~1", "/").replace("~0", "~")
        root = root[int(name) if isinstance(root, list) else name]
    return root


def check_schema(schema: dict | bool, root: dict | None = None) -> None:
    """Raise an error for a schema that ``fault`` can't apply in full."""
    if isinstance(schema, bool):
        return
    if not isinstance(schema, dict):
        raise ValueError(f"schema: {schema!r} is no schema")
    root = schema if root is None else root
    for name, value in schema.items():
        if name in ONE:
            check_schema(value, root)
        elif name in SEVERAL or name in NAMED:
            for part in value if name in SEVERAL else value.values():
                check_schema(part, root)
        elif name == "$ref":
            _referred(root, value)
        elif name in LIMITS:
            if not _is(value, {"pattern": "string", "uniqueItems": "boolean"}.get(name, "number")):
                raise ValueError(f"schema: {name} can't be {value!r}")
        elif name not in NOTES | {"type", "enum", "const", "required"}:
            raise ValueError(f"schema: {name} is not supported")
    for pattern in [schema.get("pattern", ""), *schema.get("patternProperties", {})]:
        re.compile(pattern)


def fault(value: object, schema: dict | bool, at: str = "arguments", root: dict | None = None) -> str | None:
    """The first breach of a JSON schema that passes ``check_schema``, or None.

    A reference to a result fits any schema.
    """
    if isinstance(value, dict) and REFERENCE in value:
        return None
    if isinstance(schema, bool):
        return None if schema else f"{at}: not allowed"
    root = schema if root is None else root
    kinds = schema.get("type", list(TYPES))
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if not any(_is(value, k) for k in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    allowed = [schema["enum"]] if "enum" in schema else []
    allowed += [[schema["const"]]] if "const" in schema else []
    if not all(_form(value) in map(_form, values) for values in allowed):
        return f"{at}: not among the allowed values"
    for name, (kind, fits) in LIMITS.items():
        if name in schema and _is(value, kind) and not fits(value, schema[name]):
            return f"{at}: breaks {name} {schema[name]}"
    whole = [*schema.get("allOf", []), *([_referred(root, schema["$ref"])] if "$ref" in schema else [])]
    if found := next((f for part in whole if (f := fault(value, part, at, root))), None):
        return found
    # What a reference stands for is open, so it may fit one schema only or miss one.
    fitting = {name: sum(fault(value, part, at, root) is None for part in schema[name]) for name in ("anyOf", "oneOf") if name in schema}
    if 0 in fitting.values() or fitting.get("oneOf", 1) > 1 and not references(value):
        return f"{at}: fits {'none' if 0 in fitting.values() else 'several'} of the alternatives"
    if "not" in schema and fault(value, schema["not"], at, root) is None and not references(value):
        return f"{at}: fits an excluded schema"
    if isinstance(value, list):
        return next((f for i, x in enumerate(value) if (f := fault(x, schema.get("items", {}), f"{at}[{i}]", root))), None)
    if isinstance(value, dict):
        known, patterns, others = schema.get("properties", {}), schema.get("patternProperties", {}), schema.get("additionalProperties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}: {name} is missing"
        for name in sorted(value):
            own = [known[name]] if name in known else []
            own += [part for pattern, part in patterns.items() if re.search(pattern, name)]
            if not own and others is False:
                return f"{at}: {name} is unknown"
            if found := next((f for part in own or [others] if (f := fault(value[name], part, f"{at}.{name}", root))), None):
                return found
    return None


def check_arguments(name: str | None, text: str | None, tools: dict[str, dict]) -> tuple[str | None, str, list[str]]:
    """Canonical arguments, status and references of a call.

    Text that is no JSON, has no UTF-8 form or is nested too deeply gives no arguments.
    """
    try:
        value = json.loads(text or "")
        plain = canonical(value)
        plain.encode()  # fails for half of a surrogate pair, which JSON can escape
        status = (fault(value, tools[name]) or "valid") if name in tools else "unknown tool"
    except (ValueError, RecursionError):
        return None, "arguments: no JSON", []
    return plain, status, sorted(references(value))


def dependency_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` from ``conv_id, call_id, needs``: 0 for calls that need none.

    Others come one level after the last call that they need; references to calls
    that the conversation lacks don't count.  Calls in or behind a cycle have no row.
    Takes a round of joins for each level.
    """
    key = ["conv_id", "call_id"]
    ids = written(calls.select(*key).distinct(), "call-ids")
    needs = calls.select(*key, F.explode("needs").alias("needed")).distinct()
    open_needs = written(needs.join(ids.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left_semi"), "needs")
    done = ready = written(ids.join(open_needs, key, "left_anti").withColumn("level", F.lit(0)), "level")
    level = 0
    while not ready.isEmpty() and not open_needs.isEmpty():
        level += 1
        left = open_needs.join(ready.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_anti")
        left = written(left, "needs")
        ready = open_needs.select(*key).distinct().join(left, key, "left_anti").withColumn("level", F.lit(level))
        ready, open_needs = written(ready, "level"), left
        done = done.union(ready)
    return done


def link_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per call with its order, its result and its canonical JSON line, and one per result left over.

    ``calls`` has ``conv_id, turn, call_id, name, arguments``, ``results`` has
    ``conv_id, turn, call_id, text``, and ``tools`` the argument schema of each tool.
    Returns ``conv_id, turn, call_id, level, status, result_turn, line``.  Within a
    conversation, ``level`` and then ``turn`` give an order in which every call follows
    those it needs; ``level`` is null in a cycle.  ``status`` is ``valid`` or says what is
    wrong.  Of several results of a call the earliest counts; without one, or with a
    null id, ``result_turn`` is null.  Repeated calls stay.

    Every other result has a row with null ``turn`` and ``level``: its status is
    ``FURTHER`` if its call has an earlier one, and ``NO_CALL`` if there is no such call.
    A tool's schema with a keyword that isn't supported raises an error.
    """
    for schema in tools.values():
        check_schema(schema)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("name").to_pylist(), batch.column("arguments").to_pylist(), strict=True)
            found = [check_arguments(name, text, tools) for name, text in rows]
            kinds = {"plain": pa.string(), "status": pa.string(), "needs": pa.list_(pa.string())}
            batch = batch.select(["conv_id", "turn", "call_id", "name"])
            for i, (name, kind) in enumerate(kinds.items()):
                batch = batch.append_column(name, pa.array([f[i] for f in found], kind))
            yield batch

    typed = [F.col(c).cast("long") for c in ("conv_id", "turn")] + [F.col(c).cast("string") for c in ("call_id", "name", "arguments")]
    checked = calls.select(*typed).mapInArrow(
        check, "conv_id long, turn long, call_id string, name string, plain string, status string, needs array<string>"
    )
    checked = written(checked, "checked-calls")
    key = ["conv_id", "call_id"]
    levels = dependency_levels(checked.filter("conv_id is not null and call_id is not null").select(*key, "needs"))
    typed = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("call_id").cast("string"), F.col("text").cast("string")]
    results = written(results.select(*typed, F.monotonically_increasing_id().alias("number")), "results")
    first = written(results.groupBy(*key).agg(F.min(F.struct("turn", "text", "number")).alias("result")), "first-results")
    called = checked.select(*key).distinct().withColumn("called", F.lit(True))
    left = results.join(first.select(*key, F.col("result.number").alias("first")), key, "left").join(written(called, "called"), key, "left")
    left = left.withColumn("status", F.when(F.col("called").isNull(), NO_CALL).when(F.col("number") != F.col("first"), FURTHER))
    left = left.filter("status is not null").withColumnRenamed("turn", "result_turn")
    # Written tables have exchanges of their own in the joins, so a hot conversation can be split.
    linked = checked.join(written(levels, "levels"), key, "left").join(first, key, "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("call_id", "name", "plain", "text")), strict=True)
            lines = [
                # The arguments are canonical already and come first by name.
                f'{{"arguments":{"null" if p is None else p},{canonical({"id": i, "name": n, "result": r})[1:]}'
                for i, n, p, r in rows
            ]
            yield batch.select(kept).append_column("line", pa.array(lines, pa.string()))

    kept = ["conv_id", "turn", "call_id", "level", "status", "result_turn"]
    ready = linked.withColumns({"result_turn": F.col("result.turn"), "text": F.col("result.text")})
    ready = ready.select(*kept, "name", "plain", "text")
    ready = ready.unionByName(left.select("conv_id", "call_id", "status", "result_turn", "text"), allowMissingColumns=True)
    return ready.mapInArrow(
        write, "conv_id long, turn long, call_id string, level int, status string, result_turn long, line string"
    )
