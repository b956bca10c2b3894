"""Fallback parser for objects that Spark's JSON parser rejects; the only repair step that needs Python workers.

Handles Python dictionary literals and valid JSON that exceeds Spark's limits on nesting depth or key length.
"""

from __future__ import annotations

import ast
import json
import math
import sys
import warnings
from collections.abc import Iterator
from typing import NoReturn

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARSED_OBJECT_TYPE = pa.struct(
    {
        "form": pa.string(),
        "repaired_json": pa.string(),
        "key_count": pa.int32(),
        "note": pa.string(),
    }
)


def _is_json_compatible(value: object) -> bool:
    if isinstance(value, dict):
        return all(
            isinstance(key, str) and _is_json_compatible(item)
            for key, item in value.items()
        )
    if isinstance(value, list):
        return all(map(_is_json_compatible, value))
    if isinstance(value, float):
        return math.isfinite(value)
    return value is None or isinstance(value, (str, int))


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _parse_json(text: str) -> object:
    """Parse JSON, keeping numbers as the bytes of their source text to avoid precision loss."""
    return json.loads(
        text,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_json_constant,
    )


def _parse_literal(text: str) -> object:
    value = ast.literal_eval(text.strip())
    return value if _is_json_compatible(value) else None


def _iter_json_chunks(root: object) -> Iterator[bytes]:
    """Yield chunks of key-sorted JSON for a value of any nesting depth. Bytes values are emitted verbatim."""
    stack = [root]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            tokens = [
                token
                for key in sorted(value)
                for token in (b",", key, b":", value[key])
            ]
            stack += reversed([b"{", *tokens[1:], b"}"])
        elif isinstance(value, list):
            tokens = [token for item in value for token in (b",", item)]
            stack += reversed([b"[", *tokens[1:], b"]"])
        elif isinstance(value, bytes):
            yield value
        else:
            yield json.dumps(value, ensure_ascii=False).encode(
                errors="backslashreplace"
            )


def _read(text: str) -> dict | None:
    for source_format, parse in {
        "json": _parse_json,
        "literal": _parse_literal,
    }.items():
        try:
            value = parse(text)
        except (SyntaxError, ValueError, TypeError, MemoryError, RecursionError):
            continue
        if isinstance(value, dict):
            repaired_json = b"".join(_iter_json_chunks(value))
            note = (
                value["note"].encode(errors="replace")
                if isinstance(value.get("note"), str)
                else None
            )
            return {
                "form": source_format,
                "repaired_json": repaired_json,
                "key_count": len(value),
                "note": note,
            }
    return None


def _parse_batch(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    with warnings.catch_warnings(action="ignore", category=SyntaxWarning):
        parsed_objects = [_read(text) for text in encoded.dictionary.to_pylist()]
    return pa.array(parsed_objects, _PARSED_OBJECT_TYPE).take(encoded.indices)


def parse_object(text: Column) -> Column:
    """Parse a JSON object or a JSON-compatible dictionary literal into a struct; return null for any other ``text``.

    The fields are ``form`` (json or literal), ``repaired_json`` (the same content as key-sorted JSON),
    ``key_count`` and ``note`` (the member of that name, if it is a string). The text is parsed, never executed.
    """
    return F.arrow_udf(_parse_batch, from_arrow_type(_PARSED_OBJECT_TYPE))(text)
