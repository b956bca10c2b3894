"""Strict JSON handling based on Spark's variant type.

``from_json`` coerces numbers to strings and cannot distinguish a missing member from a null one. A variant
preserves both distinctions and serializes its keys in sorted order. It stores numbers only up to 38 digits or as
doubles, so free-form content goes through :func:`escape_lossy_numbers` before parsing and is unescaped on write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureloom.functions.evaluation import evaluate_once
from featureloom.functions.times import ISO_FORMAT

_OBJECT_START = r'\A\s*\{\s*["}]'
_SENTINEL = uuid.uuid4().hex
_WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": ISO_FORMAT}

# A lossy number has an exponent or exceeds decimal precision. Once escaped, it is prefixed with the marker.
_LOSSY_NUMBER_PATTERN = r"-?(?:[\d.]{39}|[\d.]++[eE])"
_NUMBER_MARKER = (
    "\N{OBJECT REPLACEMENT CHARACTER}"
    + uuid.uuid5(uuid.NAMESPACE_URL, "featureloom:number").hex
)
_LOSSY_NUMBER_PREFIX_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LOSSY_NUMBER_PATTERN})[-+.\deE]++)*+)'
)
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?=\s*[,\]}])"

# Maps the Spark type names of parsed JSON values to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def build_object_schema(*variant_fields: str, **nested_schemas: str) -> str:
    """Build a DDL struct schema from untyped ``variant_fields`` and explicitly typed ``nested_schemas``."""
    field_types = dict.fromkeys(variant_fields, "variant") | nested_schemas
    return (
        "struct<"
        + ",".join(f"`{name}`:{data_type}" for name, data_type in field_types.items())
        + ">"
    )


def with_json_object(
    df: DataFrame, text: Column, name: str, schema: str = "variant"
) -> DataFrame:
    """Add column ``name`` with ``text`` parsed as ``schema``, or null unless it is exactly one JSON object.

    For duplicate keys, the last value wins. This relies on a session setting; see ``session.configure_session``.
    """
    # The parser ignores trailing content after the first value. Parsing ``[text, sentinel]`` and finding
    # the sentinel at index 1 proves that the text was exactly one value.
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL}":0}}]'))
    parsed_df = df.withColumn(
        "_sealed", F.when(text.rlike(_OBJECT_START), F.try_parse_json(wrapped_json))
    )
    has_sentinel = F.try_variant_get(
        "_sealed", f"$[1].{_SENTINEL}", "variant"
    ).isNotNull()
    value = F.when(has_sentinel, F.try_variant_get("_sealed", "$[0]", schema))
    return parsed_df.withColumn(name, evaluate_once(value)).drop("_sealed")


def _has_lossy_number(text: Column) -> Column:
    """Check whether JSON ``text`` may contain a number that a variant cannot preserve exactly."""
    return text.rlike(rf"[:,\[]\s*{_LOSSY_NUMBER_PATTERN}")


def escape_lossy_numbers(text: Column) -> Column:
    """Replace each lossy number in JSON ``text`` with a marker-prefixed string. Invalid JSON stays invalid."""
    escaped = F.regexp_replace(
        text, _LOSSY_NUMBER_PREFIX_PATTERN + _NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    return F.when(_has_lossy_number(text), escaped).otherwise(text)


def extract_member_json(document: Column, path: str, member: Column) -> Column:
    """Serialize ``member``, parsed from ``path`` in ``document``, as key-sorted JSON without precision loss.

    The JSON text ``document`` is reparsed only in the rare case that it contains a lossy number.
    """
    lossless_json = serialize_json(
        F.try_variant_get(
            F.try_parse_json(escape_lossy_numbers(document)), path, "variant"
        )
    )
    return F.coalesce(
        F.when(_has_lossy_number(document), lossless_json), F.to_json(member)
    )


def json_type(member: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``; null if the member is missing."""
    type_map = F.create_map(
        *(F.lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return type_map[F.regexp_extract(F.schema_of_variant(member), r"\A[A-Z]+", 0)]


def is_missing_or_null(member: Column) -> Column:
    """Check whether a member is missing or an explicit JSON null."""
    return member.isNull() | F.is_variant_null(member)


def as_string(member: Column) -> Column:
    """Return the member if it is a JSON string, otherwise null. Other types are not coerced."""
    return F.when(F.schema_of_variant(member) == "STRING", member.try_cast("string"))


def as_number(member: Column) -> Column:
    """Return the member as a double if it is a JSON number, otherwise null. Other types are not coerced."""
    # Casting the JSON text is faster than casting the variant, and quotes make strings fail the cast.
    # A number that overflows a double is serialized as "Infinity" and fails too, so it needs a fallback.
    overflow_fallback = F.when(
        F.schema_of_variant(member) == "DOUBLE", member.try_cast("double")
    )
    return F.coalesce(F.to_json(member).try_cast("double"), overflow_fallback)


def as_whole_number(member: Column) -> Column:
    """Return the member as a bigint if it has a 64-bit integer value, such as ``3`` or ``3.0``, otherwise null."""
    # Numbers are serialized without trailing zeros, unless the input used exponent notation.
    long_value = member.try_cast("bigint")
    is_integral_double = (F.schema_of_variant(member) == "DOUBLE") & (
        member.try_cast("double") == long_value
    )
    return F.coalesce(
        F.to_json(member).try_cast("bigint"), F.when(is_integral_double, long_value)
    )


def empty_object() -> Column:
    """Return the empty JSON object ``{}`` as a variant."""
    return F.parse_json(F.lit("{}"))


def serialize_json(value: Column) -> Column:
    """Serialize to JSON, keeping nulls and restoring escaped numbers. Timestamps are ISO-8601 UTC with microseconds."""
    return F.regexp_replace(
        F.to_json(value, _WRITE_OPTIONS), f'"{_NUMBER_MARKER}([-+.0-9eE]++)"', "$1"
    )


def deserialize_json(text: Column, schema: StructType) -> Column:
    """Parse JSON produced by :func:`serialize_json`. Intended only for text written by this library."""
    return F.from_json(text, schema, {"timestampNTZFormat": ISO_FORMAT})
