"""Data quality checks for the event store and feature history, individually and as a combined report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from featureloom import schemas
from featureloom.functions.numbers import zero_if_null
from featureloom.functions.times import instant, seconds_between
from featureloom.operators.rows import newest, combine_summaries
from featureloom.operators.skew import salted_lookup_join
from featureloom.plans.features import filter_attributable
from featureloom.plans.messages import is_supported_version
from featureloom.settings import DEFAULT_SETTINGS, Settings

REQUIRED_COLUMNS = (*schemas.EVENT_HEADER_SCHEMA.names, "session_id", "page")

# The action that the compatibility check recommends for each status.
RECOMMENDED_ACTIONS = {
    "ok": "All observed schema versions are supported.",
    "warning": "Block new producers until the unsupported schema versions are remediated.",
}


def is_missing(column: str) -> Column:
    """Return whether an event column is null or an empty string. Whitespace is not trimmed."""
    if schemas.EVENT_SCHEMA[column].dataType == schemas.TEXT:
        return F.expr(f"coalesce({column}, '') = ''")
    return F.isnull(column)


def summarize_events(events: DataFrame) -> DataFrame:
    """Return one row with the event count, distinct entity count and event time range."""
    entity_stats = events.groupBy("entity_id").agg(
        F.count("*").alias("events"),
        F.min("event_ts").alias("first"),
        F.max("event_ts").alias("last"),
    )
    return entity_stats.agg(
        zero_if_null(F.sum("events")).alias("total_events"),
        F.count("entity_id").alias("distinct_entities"),
        F.min("first").alias("min_event_ts"),
        F.max("last").alias("max_event_ts"),
    )


def summarize_history(history: DataFrame) -> DataFrame:
    """Return one row with snapshot and entity counts for the history as stored and for its latest run."""
    latest_as_of_ts = instant(newest(history, "as_of_ts"))
    entity_stats = history.groupBy("entity_id").agg(
        F.count("*").alias("stored"),
        F.count_if(F.col("as_of_ts") == latest_as_of_ts).alias("in_latest_run"),
    )
    return entity_stats.agg(
        zero_if_null(F.sum("stored")).alias("total_feature_snapshots"),
        F.count("entity_id").alias("distinct_entities"),
        latest_as_of_ts.alias("latest_as_of_ts"),
        zero_if_null(F.sum("in_latest_run")).alias("latest_snapshot_entities"),
        F.count_if(F.col("in_latest_run") > 0).alias("latest_distinct_entities"),
    )


def _fingerprint_columns() -> list[Column | str]:
    product_id = F.coalesce("product_id", F.lit("")).alias("product_id")
    return ["entity_id", "event_type", "event_ts", "session_id", product_id]


def find_potential_duplicates(events: DataFrame) -> DataFrame:
    """Find groups of events with the same fingerprint, likely one event submitted under several ids."""
    groups = events.groupBy(*_fingerprint_columns()).agg(
        F.count("*").alias("copies"), F.min("event_id").alias("first_event_id")
    )
    return groups.filter("copies > 1").selectExpr(
        "first_event_id", "* EXCEPT (first_event_id)", "copies - 1 AS surplus"
    )


def _count_duplicates(
    events: DataFrame, key_columns: list[Column | str], output_col: str
) -> DataFrame:
    groups = events.groupBy(*key_columns).count()
    return groups.agg(zero_if_null(F.sum(F.col("count") - 1)).alias(output_col))


def _compute_version_stats(events: DataFrame, settings: Settings) -> DataFrame:
    """Summarize the observed schema versions in one row. A blank version is neither compatible nor incompatible."""
    version_counts = (
        events.filter("schema_version != ''").groupBy("schema_version").count()
    )
    aggregations = [
        F.sort_array(F.collect_list("schema_version")).alias("schema_versions_seen")
    ]
    is_supported = is_supported_version(settings)
    for prefix, condition in {
        "compatible": is_supported,
        "incompatible": ~is_supported,
    }.items():
        versions = F.collect_list(F.when(condition, F.col("schema_version")))
        aggregations.append(F.sort_array(versions).alias(f"{prefix}_versions"))
        aggregations.append(
            zero_if_null(F.sum(F.when(condition, F.col("count")))).alias(
                f"{prefix}_event_count"
            )
        )
    return version_counts.agg(*aggregations)


def _compute_validation_stats(events: DataFrame, settings: Settings) -> list[DataFrame]:
    missing_counts = (
        F.count_if(is_missing(name)).alias(f"null_{name}_count")
        for name in REQUIRED_COLUMNS
    )
    return [
        _count_duplicates(events, ["event_id"], "duplicate_event_id_count"),
        _count_duplicates(
            events, _fingerprint_columns(), "potential_duplicate_event_count"
        ),
        events.agg(*missing_counts),
        _compute_version_stats(events, settings),
    ]


def _validation_fields() -> list[Column | str]:
    count_columns = [
        "duplicate_event_id_count",
        "potential_duplicate_event_count",
        *(f"null_{name}_count" for name in REQUIRED_COLUMNS),
    ]
    all_checks_pass = F.greatest(*count_columns, "incompatible_event_count") == 0
    return [
        F.when(all_checks_pass, "ok").otherwise("warning").alias("status"),
        *count_columns,
        F.col("incompatible_event_count").alias("unsupported_schema_version_count"),
        "schema_versions_seen",
        F.col("incompatible_versions").alias("unsupported_schema_versions"),
    ]


def validation_summary(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with a status and counts of duplicates, missing required fields and unsupported versions."""
    return combine_summaries(*_compute_validation_stats(events, settings)).select(
        *_validation_fields()
    )


def _compatibility_fields(settings: Settings) -> list[Column | str]:
    is_compatible = F.col("incompatible_event_count") == 0
    action = F.when(is_compatible, RECOMMENDED_ACTIONS["ok"]).otherwise(
        RECOMMENDED_ACTIONS["warning"]
    )
    return [
        F.lit(settings.versions).cast("array<string>").alias("supported_versions"),
        "schema_versions_seen",
        "compatible_versions",
        "incompatible_versions",
        "compatible_event_count",
        "incompatible_event_count",
        F.when(is_compatible, "ok").otherwise("warning").alias("status"),
        action.alias("recommended_action"),
    ]


def schema_compatibility(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with the compatible and incompatible versions observed and a recommended action."""
    return _compute_version_stats(events, settings).select(
        *_compatibility_fields(settings)
    )


def lag_status(lag_seconds: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Classify a lag as ``ok``, ``warning`` or ``error``; a null lag is ``unavailable``."""
    return (
        F.when(lag_seconds.isNull(), "unavailable")
        .when(lag_seconds >= settings.error_lag_seconds, "error")
        .when(lag_seconds >= settings.warning_lag_seconds, "warning")
        .otherwise("ok")
    )


def _freshness_fields(
    max_event_ts_col: str, max_snapshot_ts_col: str, settings: Settings
) -> list[Column]:
    lag = F.abs(seconds_between(F.col(max_snapshot_ts_col), F.col(max_event_ts_col)))
    return [
        lag_status(lag, settings).alias("status"),
        F.col(max_event_ts_col).alias("raw_event_max_ts"),
        F.col(max_snapshot_ts_col).alias("feature_max_ts"),
        lag.alias("lag_seconds"),
        F.lit(settings.warning_lag_seconds).cast("long").alias("warning_lag_seconds"),
        F.lit(settings.error_lag_seconds).cast("long").alias("error_lag_seconds"),
    ]


def check_freshness(
    events: DataFrame, history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with the lag between the latest event and the latest snapshot, and its status.

    Wall-clock time is not used, so a completely stalled feed still reports ``ok``.
    """
    max_timestamps = combine_summaries(
        events.selectExpr("max(event_ts) AS newest_event"),
        history.selectExpr("max(as_of_ts) AS newest_snapshot"),
    )
    return max_timestamps.select(
        *_freshness_fields("newest_event", "newest_snapshot", settings)
    )


def entity_freshness(
    events: DataFrame, history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each entity with events, compute how far its latest snapshot lags behind its latest event."""
    latest_snapshot_times = history.groupBy("entity_id").agg(
        F.max("as_of_ts").alias("as_of_ts")
    )
    event_times = filter_attributable(events).select("entity_id", "event_ts")
    last_event_ts = F.max("event_ts")
    latest_as_of_ts = F.max("as_of_ts")
    lag = seconds_between(latest_as_of_ts, F.greatest(last_event_ts, latest_as_of_ts))
    by_entity = salted_lookup_join(
        event_times, latest_snapshot_times, ["entity_id"]
    ).groupBy("entity_id")
    return by_entity.agg(
        last_event_ts.alias("last_event_ts"),
        latest_as_of_ts.alias("latest_as_of_ts"),
        lag.alias("lag_seconds"),
        F.expr("count_if(as_of_ts IS NULL OR event_ts > as_of_ts)").alias(
            "unseen_events"
        ),
    ).withColumn("status", lag_status(F.col("lag_seconds"), settings))


def compute_store_metrics(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return the row counts of the event store, the history and the training set, one metric per row."""
    counts = combine_summaries(
        events.selectExpr("count(*) AS raw_events_total"),
        history.selectExpr(
            "count(*) AS feature_snapshots_total",
            "count(DISTINCT entity_id) AS training_dataset_rows",
        ),
    )
    return counts.unpivot([], None, "metric", "value")


def build_report(
    events: DataFrame,
    history: DataFrame,
    reconciliation: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build a single-row report with a struct per check. Statistics shared between checks are computed once."""
    sections = {
        "raw_events": summarize_events(events),
        "features": summarize_history(history),
        "reconciliation": reconciliation,
    }
    stats = combine_summaries(
        *(
            section.select(F.struct("*").alias(name))
            for name, section in sections.items()
        ),
        *_compute_validation_stats(events, settings),
    )
    freshness_fields = _freshness_fields(
        "raw_events.max_event_ts", "features.latest_as_of_ts", settings
    )
    return stats.select(
        "raw_events",
        "features",
        F.struct(*_validation_fields()).alias("validations"),
        F.struct(*_compatibility_fields(settings)).alias("schema_compatibility"),
        F.struct(*freshness_fields).alias("freshness"),
        "reconciliation",
    )


def unpivot_report_metrics(full_report: DataFrame) -> DataFrame:
    """Unpivot the numeric fields of :func:`build_report` into ``section``, ``metric``, ``value`` rows for charting."""
    metric_exprs = [
        f"struct('{section.name}' AS section, '{field.name}' AS metric, double({section.name}.{field.name}) AS value)"
        for section in full_report.schema
        for field in section.dataType
        if isinstance(field.dataType, NumericType)
    ]
    return full_report.select(F.inline(F.array(*map(F.expr, metric_exprs))))


def select_key_metrics(full_report: DataFrame) -> DataFrame:
    """Select the key metrics from :func:`build_report` output as one flat row."""
    missing_count_sql = " + ".join(
        f"validations.null_{name}_count" for name in REQUIRED_COLUMNS
    )
    return full_report.selectExpr(
        "raw_events.total_events",
        "raw_events.distinct_entities",
        "raw_events.max_event_ts",
        "features.total_feature_snapshots",
        "features.latest_as_of_ts",
        "features.latest_snapshot_entities",
        "validations.status AS validation_status",
        "validations.potential_duplicate_event_count",
        f"{missing_count_sql} AS missing_field_count",
        "schema_compatibility.status AS compatibility_status",
        "schema_compatibility.incompatible_event_count",
        "freshness.status AS freshness_status",
        "freshness.lag_seconds",
        "reconciliation.status AS reconciliation_status",
        "reconciliation.checked_entities",
        "reconciliation.online_entities_found",
        "reconciliation.mismatch_count",
    )
