"""Topic profiling: backlog per partition and the observed message schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions.json_values import json_type, with_json_object
from featureloom.functions.numbers import zero_if_null
from featureloom.operators.skew import salted_lookup_join
from featureloom.plans.messages import parse_schema_version, drop_redeliveries

_JSON_OBJECT_TYPE = "map<string,variant>"


def build_partition_report(records: DataFrame) -> DataFrame:
    """Report backlog, redeliveries and key skew per partition, without shuffling message values."""
    value_bytes = zero_if_null(F.octet_length("message_value")).alias("value_bytes")
    delivery_counts = records.groupBy(
        *schemas.RECORD_KEY, "broker_ts", "message_key", value_bytes
    ).count()
    key_stats = delivery_counts.groupBy("partition_id", "message_key").agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("records"),
        F.min("message_offset").alias("first_offset"),
        F.max("message_offset").alias("last_offset"),
        F.max("broker_ts").alias("last_broker_ts"),
        F.sum("value_bytes").alias("value_bytes"),
    )
    has_key = F.isnotnull("message_key")
    record_count = F.col("records")
    return key_stats.groupBy("partition_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("records").alias("records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.max("last_broker_ts").alias("last_broker_ts"),
        F.sum("value_bytes").alias("value_bytes"),
        zero_if_null(F.sum(F.when(~has_key, record_count))).alias("keyless"),
        F.count("message_key").alias("distinct_keys"),
        F.min(F.when(has_key, F.struct(-record_count, "message_key")))[
            "message_key"
        ].alias("top_key"),
        zero_if_null(F.max(F.when(has_key, record_count))).alias("top_key_records"),
    )


def _level_struct(level: str | None, fields: Column) -> Column:
    return F.struct(F.lit(level).cast("string").alias("level"), fields.alias("fields"))


def count_fields(records: DataFrame) -> DataFrame:
    """Count the records containing each field, by schema version, nesting level and JSON type.

    All JSON objects are counted, including invalid events. An extra row per version, with a null
    level, holds the total object count.
    """
    parsed = with_json_object(
        drop_redeliveries(records), F.col("message_value"), "event", _JSON_OBJECT_TYPE
    )
    json_objects = parsed.filter("event IS NOT NULL").select(
        "broker_ts",
        "event",
        parse_schema_version(F.col("event")["schema_version"]).alias("schema_version"),
        F.col("event")["metadata"].try_cast(_JSON_OBJECT_TYPE).alias("metadata"),
    )
    levels = F.array(
        _level_struct(None, F.lit(None).cast(_JSON_OBJECT_TYPE)),
        _level_struct("event", F.col("event")),
        _level_struct("metadata", F.col("metadata")),
        _level_struct(
            "attributes", F.col("metadata")["attributes"].try_cast(_JSON_OBJECT_TYPE)
        ),
    )
    return (
        json_objects.fillna({"schema_version": "(invalid)"})
        .select("broker_ts", "schema_version", F.inline(levels))
        .select("*", F.explode_outer("fields").alias("field_name", "member"))
        .filter("level IS NULL OR field_name IS NOT NULL")
        .groupBy(
            "schema_version",
            "level",
            "field_name",
            json_type(F.col("member")).alias("json_type"),
        )
        .agg(F.count("*").alias("records"), F.min("broker_ts").alias("first_seen"))
    )


def compute_field_shares(field_counts: DataFrame) -> DataFrame:
    """Convert :func:`count_fields` output to the fraction of each version's objects containing each field."""
    totals = field_counts.filter("level IS NULL").selectExpr(
        "schema_version", "records AS objects"
    )
    return salted_lookup_join(
        field_counts.filter("level IS NOT NULL"), totals, ["schema_version"]
    ).selectExpr(
        "schema_version",
        "level",
        "field_name",
        "json_type",
        "records",
        "records / objects AS share",
        "first_seen",
    )
