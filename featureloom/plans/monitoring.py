"""Monitoring time series: null rates, version rollout, lateness, volume and feature drift.

Every window function here runs after an aggregation, over one row per hour, day or run.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions.numbers import finite_or_null
from featureloom.functions.times import (
    HOUR,
    MICROSECOND,
    floor_to,
    from_micros,
    micros_between,
    to_micros,
)
from featureloom.operators.quantiles import exact_quantiles
from featureloom.plans.history import filter_current_version
from featureloom.plans.messages import is_supported_version
from featureloom.plans.quality import REQUIRED_COLUMNS, is_missing
from featureloom.settings import DEFAULT_SETTINGS, Settings

LATENESS_LIMITS_SECONDS = {"late_5m": 300, "late_30m": 1800, "late_24h": 86400}
BASELINE_DAYS = 7
# Inclusive upper bounds of the drift histogram bins; larger values go into a final overflow bin.
DRIFT_BIN_EDGES = (0, 0.25, 0.5, 1, 2, 5, 20, 100, 1000)

_INGEST_DATE_SQL = "CAST(ingested_at AS DATE) AS ingest_date"


def compute_null_rates(events: DataFrame) -> DataFrame:
    """Compute the missing-value rate of each event column per ingestion date."""
    columns = schemas.EVENT_SCHEMA.names
    daily_counts = events.groupBy(F.expr(_INGEST_DATE_SQL)).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(is_missing(name)).alias(name) for name in columns),
    )
    return daily_counts.unpivot(
        ["ingest_date", "row_count"], columns, "column_name", "missing"
    ).select(
        "ingest_date",
        "column_name",
        F.col("column_name").isin(*REQUIRED_COLUMNS).alias("required"),
        "row_count",
        "missing",
        F.expr("missing / row_count AS missing_rate"),
    )


def compute_version_rollout(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each schema version's daily event count, entity count and share, and its first ingestion time."""
    by_day_and_version = events.filter("schema_version != ''").groupBy(
        F.expr(_INGEST_DATE_SQL), "schema_version"
    )
    daily_stats = by_day_and_version.agg(
        F.count("*").alias("events"),
        F.count_distinct("entity_id").alias("entities"),
        F.min("ingested_at").alias("first"),
    )
    return daily_stats.select(
        "ingest_date",
        "schema_version",
        is_supported_version(settings).alias("supported"),
        "events",
        "entities",
        (
            F.col("events") / F.sum("events").over(Window.partitionBy("ingest_date"))
        ).alias("share"),
        F.min("first")
        .over(Window.partitionBy("schema_version"))
        .alias("first_ingested_at"),
    )


def compute_arrival_lateness(events: DataFrame) -> DataFrame:
    """Summarize the delay from event time to ingestion time per event date. Quantiles are exact."""
    delays = events.filter("event_ts IS NOT NULL").select(
        F.col("event_ts").cast("date").alias("event_date"),
        micros_between(F.col("event_ts"), F.col("ingested_at")).alias("delay"),
    )
    delay = F.col("delay")
    late_counts = (
        F.count_if(delay >= seconds * 1_000_000).alias(name)
        for name, seconds in LATENESS_LIMITS_SECONDS.items()
    )
    daily_stats = delays.groupBy("event_date").agg(
        F.count("*").alias("events"),
        F.count_if(delay < 0).alias("early"),
        *late_counts,
        F.max(delay).alias("max"),
    )
    quantiles = {"median": Fraction(1, 2), "p99": Fraction(99, 100)}
    return daily_stats.join(
        exact_quantiles(delays, ["event_date"], "delay", quantiles), "event_date"
    ).select(
        "event_date",
        "events",
        "early",
        *LATENESS_LIMITS_SECONDS,
        *(
            (F.col(name) / 1e6).alias(f"{name}_delay_seconds")
            for name in [*quantiles, "max"]
        ),
    )


def compute_ingest_volume(events: DataFrame) -> DataFrame:
    """Count events per ingestion hour, zero-filling gaps, and compare with the same hour of previous days."""
    hour_micros = HOUR // MICROSECOND
    hourly_counts = events.groupBy(
        floor_to(to_micros(F.col("ingested_at")), HOUR).alias("busy_hour")
    ).agg(F.count("*").alias("events"), F.count_distinct("entity_id").alias("entities"))
    time_window = Window.orderBy("busy_hour")
    fill_end = F.coalesce(
        F.lead("busy_hour").over(time_window) - hour_micros, "busy_hour"
    )
    gap_filled = (
        hourly_counts.withColumns(
            {"total_events": F.sum("events").over(time_window), "until": fill_end}
        )
        .withColumn(
            "hour", F.explode(F.sequence("busy_hour", "until", F.lit(hour_micros)))
        )
        .select(
            from_micros(F.col("hour")).alias("hour_start"),
            F.expr("if(hour = busy_hour, events, 0) AS events"),
            F.expr("if(hour = busy_hour, entities, 0) AS entities"),
            "total_events",
        )
    )
    same_hour_window = Window.partitionBy(F.hour("hour_start")).orderBy("hour_start")
    baseline = F.avg("events").over(same_hour_window.rowsBetween(-BASELINE_DAYS, -1))
    with_baseline = gap_filled.withColumn("baseline", baseline)
    return with_baseline.withColumn("volume_ratio", F.try_divide("events", "baseline"))


def unpivot_numeric_features(snapshots: DataFrame) -> DataFrame:
    """Unpivot the numeric features into ``feature`` and ``value`` rows. Non-finite values become null."""
    numeric_columns = [
        F.col(name).cast("double").alias(name)
        for name in schemas.NUMERIC_FEATURE_COLUMNS
    ]
    unpivoted = snapshots.unpivot(
        ["as_of_ts", "feature_version"], numeric_columns, "feature", "value"
    )
    return unpivoted.withColumn("value", finite_or_null(F.col("value")))


def compute_feature_drift(history: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each numeric feature between consecutive runs.

    Bin counts use add-one smoothing so that an empty bin does not make the index infinite.
    """
    bin_index = F.expr(" + ".join(f"int(value > {edge}D)" for edge in DRIFT_BIN_EDGES))
    num_bins = len(DRIFT_BIN_EDGES) + 1
    bin_shares = (
        F.expr(f"(count_if(bin = {n}) + 1) / (count(value) + {num_bins})")
        for n in range(num_bins)
    )
    run_stats = (
        unpivot_numeric_features(filter_current_version(history))
        .withColumn("bin", bin_index)
        .groupBy("as_of_ts", "feature")
        .agg(
            F.count("value").alias("entities"),
            F.avg("value").alias("mean"),
            F.array(*bin_shares).alias("shares"),
        )
    )
    feature_window = Window.partitionBy("feature").orderBy("as_of_ts")
    with_previous = run_stats.withColumn(
        "previous", F.lag(F.struct("as_of_ts", "mean", "shares")).over(feature_window)
    )
    psi_terms = F.zip_with(
        "shares", "previous.shares", lambda p, q: (p - q) * F.log(p / q)
    )
    return with_previous.filter("previous IS NOT NULL").select(
        "as_of_ts",
        "feature",
        F.col("previous.as_of_ts").alias("previous_as_of_ts"),
        "entities",
        "mean",
        F.col("previous.mean").alias("previous_mean"),
        F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias("psi"),
    )
