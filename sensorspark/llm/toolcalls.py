"""Tool calls of conversations, linked to their results as canonical JSON."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorspark.session import ship_package, staged

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}
#: An argument ``{"$result": "<call id>"}`` stands for the result of another call.
REFERENCE = r'"\$result"\s*:\s*"([^"\\]+)"'


def argument_error(arguments: object, schema: dict | None) -> str | None:
    """Why ``arguments`` do not fit ``schema``, or None.

    A schema maps each argument to its type; a trailing ``?`` makes it
    optional.  References to results fit any type.
    """
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are no object"
    for name in sorted(arguments):
        if name not in schema:
            return f"unexpected argument {name}"
    for name, kind in sorted(schema.items()):
        if name not in arguments:
            if not kind.endswith("?"):
                return f"missing argument {name}"
            continue
        value, kind = arguments[name], kind.rstrip("?")
        reference = isinstance(value, dict) and set(value) == {"$result"}
        if not reference and (not isinstance(value, TYPES[kind])
                              or isinstance(value, bool) and kind != "boolean"):
            return f"argument {name} is no {kind}"
    return None


def canonical(value: object) -> str:
    """JSON with sorted keys and no spare white space."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def read_arguments(text: str | None) -> tuple[object, str | None]:
    """The arguments in ``text``, or the text itself and why it cannot be read and written again."""
    try:
        arguments = json.loads(text or "")
        canonical({"arguments": arguments}).encode()
        return arguments, None
    except RecursionError:
        return text, "arguments nested too deeply"
    except UnicodeEncodeError:  # an escape for half a character
        return text, "arguments hold half a character"
    except ValueError:
        return text, "malformed JSON"


def _levels(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, level)``: 0 without references, else above all calls referred to.

    Each pass settles the calls whose references are settled.  Calls that
    refer to each other in a circle are never settled and get no row.
    """
    keys = ["conv_id", "call_id"]
    uses = calls.select(*keys, F.explode(F.array_distinct(F.regexp_extract_all(
        "arguments", F.lit(REFERENCE), F.lit(1)))).alias("used"))
    known = calls.select("conv_id", F.col("call_id").alias("used"))
    waiting = staged(uses.join(known, ["conv_id", "used"], "left_semi"), "call-references")
    settled = staged(calls.select(*keys).join(waiting, keys, "left_anti")
                     .withColumn("level", F.lit(0)), "call-levels")
    done, level = settled, 0
    while not waiting.isEmpty():
        open_ = staged(waiting.join(settled.select("conv_id", F.col("call_id").alias("used")),
                                    ["conv_id", "used"], "left_anti"), "call-references")
        level += 1
        settled = staged(waiting.select(*keys).distinct().join(open_, keys, "left_anti")
                         .withColumn("level", F.lit(level)), "call-levels")
        if settled.isEmpty():
            break
        done, waiting = done.unionByName(settled), open_
    return done


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict[str, str]]) -> DataFrame:
    """One row for each tool call, with its result, in an order that can be replayed.

    ``messages`` has ``conv_id``, ``turn``, ``role`` (``call`` or ``result``; others
    are ignored), ``call_id``, ``name`` and ``text``: the arguments as JSON, or the
    result.  Returns ``conv_id``, ``level``, ``turn``, ``call_id``, ``error`` and
    ``json``.  Sorted by ``level`` and ``turn``, every call of a conversation comes
    after the calls whose results it uses.

    A repeated call or result counts once, at its earliest turn.  Results
    without a call are left out.  ``error`` names the first fault: arguments
    that cannot be read (they stay text), arguments that do not fit the schema, a reference in a circle
    (``level`` is null), or no result.  Rows without ``conv_id`` or ``call_id``
    cannot be linked and are left out.  Other columns are ignored, and an empty
    table gives no rows.
    """
    ship_package(messages.sparkSession)
    keys = ["conv_id", "call_id"]
    rows = messages.select("conv_id", "turn", "role", "call_id", "name", "text").where(
        "conv_id is not null and call_id is not null")
    earliest = F.min(F.struct("turn", "name", "text"))
    calls = staged(rows.where("role = 'call'").groupBy(*keys).agg(earliest.alias("m")).select(
        *keys, "m.turn", "m.name", F.col("m.text").alias("arguments")), "tool-calls")
    results = rows.where("role = 'result'").groupBy(*keys).agg(earliest.alias("m")).select(
        *keys, F.col("m.text").alias("result"), F.lit(True).alias("answered"))
    linked = calls.join(results, keys, "left").join(_levels(calls), keys, "left")

    def run(batches):
        for batch in batches:
            errors, lines = [], []
            for row in batch.to_pylist():
                arguments, error = read_arguments(row["arguments"])
                error = error or argument_error(arguments, schemas.get(row["name"]))
                if error is None and row["level"] is None:
                    error = "circular reference"
                if error is None and not row["answered"]:
                    error = "no result"
                errors.append(error)
                lines.append(canonical({"arguments": arguments, "id": str(row["call_id"]),
                                        "name": row["name"], "result": row["result"]}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("level"), batch.column("turn"), batch.column("call_id"),
                 pa.array(errors, pa.string()), pa.array(lines, pa.string())],
                ["conv_id", "level", "turn", "call_id", "error", "json"])

    kinds = dict(linked.dtypes)
    return linked.mapInArrow(run, f"conv_id {kinds['conv_id']}, level int, turn {kinds['turn']}, "
                                  f"call_id {kinds['call_id']}, error string, json string")
