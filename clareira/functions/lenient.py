"""Lenient fallback decoder for the few payloads that the strict decoder rejects."""

import ast
import json
import re
import sys
import warnings
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECIMAL = re.compile(r"[+-]?\s*[0-9][0-9_]*")
_TYPE_NAMES = {str: "string", int: "integer", type(None): "null"}
_PARSE_ERRORS = (ValueError, SyntaxError, RecursionError, MemoryError)


def _parse_json_pairs(text: str) -> tuple:
    pairs = json.loads(text, object_pairs_hook=tuple)
    if not isinstance(pairs, tuple):
        raise ValueError("not an object")
    return pairs


def _parse_python_pairs(text: str) -> tuple:
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        tree = ast.parse(text, mode="eval").body
    if not isinstance(tree, ast.Dict) or not all(
        isinstance(k, ast.Constant) for k in tree.keys
    ):
        raise ValueError("not a dict literal")

    def parse_value(node: ast.expr):
        if isinstance(node, ast.Constant) and not isinstance(node.value, int):
            return node.value
        if not _DECIMAL.fullmatch(ast.get_source_segment(text, node)):
            raise ValueError("not a text, a decimal integer or None")
        return ast.literal_eval(node)

    return tuple(
        (key.value, parse_value(node)) for key, node in zip(tree.keys, tree.values)
    )


def _parse_object(payload: bytes | None) -> dict[str, str | int | None] | None:
    """Parse a flat JSON object or dict literal with unique keys, without executing any code."""
    for parse_pairs in (_parse_json_pairs, _parse_python_pairs):
        try:
            pairs = parse_pairs((payload or b"").decode("utf-8").strip(" \t\r\n"))
        except _PARSE_ERRORS:
            continue
        is_flat = all(
            type(name) is str and type(value) in _TYPE_NAMES for name, value in pairs
        )
        return dict(pairs) if is_flat and len(dict(pairs)) == len(pairs) else None
    return None


def _is_utf8_encodable(text: str) -> bool:
    """Check that ``text`` has no lone surrogates, which escapes can produce but UTF-8 forbids."""
    return not re.search("[\ud800-\udfff]", text)


def parse_record(
    payload: bytes | None, fields: Sequence[str]
) -> list[str | None] | None:
    """Return the values of ``fields`` as strings, or None unless the keys match exactly."""
    record = _parse_object(payload)
    if record is None or record.keys() != set(fields):
        return None
    values = [None if record[name] is None else str(record[name]) for name in fields]
    return values if all(_is_utf8_encodable(value or "") for value in values) else None


def read_schema(payload: bytes | None) -> list[str] | None:
    """Return the payload's fields as ``name:type``, sorted by name, or None if parsing fails."""
    record = _parse_object(payload)
    if record is None or not all(map(_is_utf8_encodable, record)):
        return None
    return [f"{name}:{_TYPE_NAMES[type(record[name])]}" for name in sorted(record)]


def infer_payload_schema(payload: Column | str) -> Column:
    """Apply :func:`read_schema` to a column of payloads."""

    @arrow_udf("array<string>")
    def infer_schema(payloads: pa.Array) -> pa.Array:
        return pa.array(map(read_schema, payloads.to_pylist()), pa.list_(pa.string()))

    return infer_schema(payload)


def parse_values_lenient(payload: Column | str, fields: Sequence[str]) -> Column:
    """Apply :func:`parse_record` to a column of payloads, returning an array of strings."""

    @arrow_udf("array<string>")
    def decode(payloads: pa.Array) -> pa.Array:
        records = [
            parse_record(raw_payload, fields) for raw_payload in payloads.to_pylist()
        ]
        return pa.array(records, pa.list_(pa.string()))

    return decode(payload)
