"""Event migration to the schema version that consumers support.

A version is migrated only if one of these rules applies:

* ``relabel``: blank and 1.x versions use the target schema, at most with extra attributes. Only
  ``schema_version`` changes.
* ``flatten_device``: major version 2 changed the ``device`` attribute to an object. Its ``kind``
  field becomes ``device``, and its other fields become attributes named ``device_<field>``.

Events with any other version have an unknown schema, so they are left unchanged and marked ``held``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.json_values import with_json_object
from featureloom.plans.attributes import with_repaired_attributes
from featureloom.plans.messages import is_supported_version
from featureloom.schemas import DEFAULT_SCHEMA_VERSION
from featureloom.settings import DEFAULT_SETTINGS, Settings

_JSON_OBJECT_TYPE = "map<string,variant>"


def _upgrade_rule(version: Column) -> Column:
    normalized_version = F.trim(F.coalesce(version, F.lit("")))
    major = F.regexp_extract(normalized_version, r"\A(\d+)\.\d+\.\d+\z", 1)
    return F.when((normalized_version == "") | (major == "1"), "relabel").when(
        major == "2", "flatten_device"
    )


def _flatten_device_attribute(attributes: Column) -> Column:
    """Return the attributes as JSON with ``device`` flattened, or null on a key collision."""
    device = attributes["device"].try_cast(_JSON_OBJECT_TYPE)
    flattened_keys = F.transform(
        F.map_keys(device),
        lambda key: F.when(key == "kind", "device").otherwise(
            F.concat(F.lit("device_"), key)
        ),
    )
    other_attributes = F.map_filter(attributes, lambda key, _: key != "device")
    flattened = F.map_concat(
        other_attributes, F.map_from_arrays(flattened_keys, F.map_values(device))
    )
    has_collision = F.arrays_overlap(flattened_keys, F.map_keys(other_attributes))
    converted = F.when(device.isNull(), attributes).when(~has_collision, flattened)
    return F.to_json(F.to_variant_object(converted))


def upgrade_events(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the events with unsupported schema versions, upgraded where it is safe to do so.

    Adds ``from_version``, the matching ``rule`` (if any) and an ``outcome`` of ``upgraded``, or
    ``held`` if the event was left unchanged.
    """
    if DEFAULT_SCHEMA_VERSION not in settings.versions:
        raise ValueError(
            f"events can only be converted to version {DEFAULT_SCHEMA_VERSION}"
        )
    version = F.col("schema_version")
    attributes_json = F.col("attributes_json")
    unsupported = events.filter(~is_supported_version(settings)).withColumn(
        "rule", _upgrade_rule(version)
    )
    parsed = with_json_object(
        with_repaired_attributes(unsupported),
        F.col("repaired_json"),
        "_members",
        _JSON_OBJECT_TYPE,
    )
    needs_flattening = F.expr("rule = 'flatten_device' AND form != 'missing'")
    converted = parsed.withColumn(
        "_flat", F.when(needs_flattening, _flatten_device_attribute(F.col("_members")))
    )
    can_upgrade = F.isnotnull("rule") & (~needs_flattening | F.isnotnull("_flat"))
    return converted.withColumns(
        {
            "from_version": version,
            "outcome": F.when(can_upgrade, "upgraded").otherwise("held"),
            "schema_version": F.when(can_upgrade, DEFAULT_SCHEMA_VERSION).otherwise(
                version
            ),
            "attributes_json": F.coalesce("_flat", attributes_json),
        }
    ).select(*events.columns, "from_version", "rule", "outcome")
