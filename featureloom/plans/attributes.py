"""Compute features from free-form event attributes and convert legacy-format attributes to JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.evaluation import build_struct
from featureloom.functions.json_values import (
    as_string,
    build_object_schema,
    escape_lossy_numbers,
    serialize_json,
    with_json_object,
)
from featureloom.functions.numbers import safe_ratio
from featureloom.functions.python_literals import parse_object
from featureloom.functions.times import DAY
from featureloom.plans.features import (
    resolve_anchor,
    filter_attributable,
    in_window,
    frequency_sort_key,
)


def compute_dominant_attributes(
    events: DataFrame, attribute_names: Sequence[str] = ("device", "region")
) -> DataFrame:
    """Return each entity's most frequent string value of each attribute over the last 24 hours.

    Ties are broken the same way as for the dominant category. Only events in the window are parsed.
    """
    window_events = filter_attributable(events).filter(
        in_window(resolve_anchor(events), DAY)
    )
    parsed = with_json_object(
        window_events,
        F.col("attributes_json"),
        "attributes",
        build_object_schema(*attribute_names),
    )
    attribute_cols = [
        as_string(F.col("attributes")[name]).alias(name) for name in attribute_names
    ]
    counts = (
        parsed.unpivot(["entity_id", "event_ts"], attribute_cols, "attribute", "value")
        .filter("value IS NOT NULL")
        .groupBy("entity_id", "attribute", "value")
        .agg(F.count("*").alias("events"), F.min("event_ts").alias("first_ts"))
    )
    return counts.groupBy("entity_id", "attribute").agg(
        F.sum("events").alias("events"),
        F.count("*").alias("distinct_values"),
        F.min(frequency_sort_key("value"))["value"].alias("dominant_value"),
        safe_ratio(F.max("events"), F.sum("events")).alias("share"),
    )


def with_repaired_attributes(events: DataFrame) -> DataFrame:
    """Add the ``form`` of each row's attributes and, if parseable, ``repaired_json``, ``key_count`` and ``note``.

    A legacy consumer stored attributes as Python literals. ``form`` is one of missing, json, literal or
    unreadable. Only strings that the JVM cannot parse are sent to the Python workers.
    """
    raw_text = F.col("attributes_json")
    parsed = F.col("_json")
    note = F.try_variant_get(parsed, "$.note", "variant")
    json_fields = {
        "form": F.lit("json"),
        "repaired_json": serialize_json(parsed),
        "key_count": F.size(parsed.cast("map<string,variant>")),
        # Escaped numbers are also stored as strings, but are serialized without quotes.
        "note": F.when(serialize_json(note).startswith('"'), as_string(note)),
    }
    parse_result = F.when(parsed.isNotNull(), build_struct(json_fields)).otherwise(
        parse_object(F.when(parsed.isNull(), raw_text))
    )
    parsed_events = with_json_object(
        events, escape_lossy_numbers(raw_text), "_json"
    ).withColumn("_object", parse_result)
    fallback_form = F.when(raw_text.isNull() | (raw_text == ""), "missing").otherwise(
        "unreadable"
    )
    return parsed_events.select(*events.columns, "_object.*").withColumn(
        "form", F.coalesce("form", fallback_form)
    )


def build_repair_report(repaired_events: DataFrame) -> DataFrame:
    """Report :func:`with_repaired_attributes` per event, with the key count and ``note`` to validate the JSON."""
    return repaired_events.select(
        "event_id", "form", "repaired_json", "key_count", "note"
    )
