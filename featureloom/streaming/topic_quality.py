"""Hourly data quality metrics for the messages on a topic.

Redeliveries are detected with a ledger table of records rather than streaming deduplication state,
which could never be evicted without a bound on how late a duplicate may arrive. Each micro-batch
reads back only the hours it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from featureloom import schemas
from featureloom.functions.times import hour_start, instant, seconds_between
from featureloom.plans import messages
from featureloom.schemas import COUNT, TEXT, TIME
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.files import Location
from featureloom.sources.table import BatchId, TableSpec, Table
from featureloom.streaming.runner import StreamRun

_ISSUE_COLUMNS = ("invalid", "unsupported", "blank_fields", "late")
_LEDGER_SPEC = TableSpec(
    schemas.build_schema(
        hour_start=TIME,
        **dict.fromkeys([*schemas.RECORD_KEY, "deliveries"], COUNT),
        **dict.fromkeys(_ISSUE_COLUMNS, BooleanType()),
    ),
    cluster=["hour_start"],
)
_HOURLY_COUNTS_SPEC = TableSpec(
    schemas.build_schema(
        hour_start=TIME,
        **dict.fromkeys(["deliveries", "records", *_ISSUE_COLUMNS], COUNT),
        status=TEXT,
    ),
    key=["hour_start"],
)


def _build_issue_flags(settings: Settings) -> list[Column]:
    is_valid = F.isnull("reason")
    lag_seconds = seconds_between(F.col("event_ts"), F.col("broker_ts"))
    conditions = [
        ~is_valid,
        is_valid
        & ~messages.is_supported_version(settings)
        & (F.col("schema_version") != ""),
        is_valid
        & F.expr("'' IN (event_id, entity_id, schema_version, session_id, page)"),
        is_valid & (lag_seconds >= settings.error_lag_seconds),
    ]
    return [
        condition.alias(name)
        for condition, name in zip(conditions, _ISSUE_COLUMNS, strict=True)
    ]


def _aggregate_by_hour(ledger_df: DataFrame) -> DataFrame:
    records_df = ledger_df.groupBy(
        "hour_start", *schemas.RECORD_KEY, *_ISSUE_COLUMNS
    ).agg(F.sum("deliveries").alias("deliveries"))
    hourly_df = records_df.groupBy("hour_start").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("records"),
        *(F.count_if(name).alias(name) for name in _ISSUE_COLUMNS),
    )
    return hourly_df.withColumn(
        "status",
        F.expr("if(invalid + unsupported + blank_fields = 0, 'ok', 'warning')"),
    )


def monitor_topic(
    records_df: DataFrame,
    target: Location,
    run: StreamRun,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain one row of counts per hour of broker time under ``target``, and return the rows.

    A message is late if its broker timestamp is at least ``settings.error_lag_seconds`` after its event
    time. Late messages alone do not trigger a warning.
    """
    ledger_table = Table(target / "state", _LEDGER_SPEC)
    hourly_table = Table(target / "hours", _HOURLY_COUNTS_SPEC)
    broker_hour = hour_start(F.col("broker_ts")).alias("hour_start")
    flagged_df = messages.decode(records_df).select(
        broker_hour, *schemas.RECORD_KEY, *_build_issue_flags(settings)
    )

    def update_hourly_counts(batch_df: DataFrame, batch_id: BatchId) -> None:
        entries_df = ledger_table.append(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("deliveries")),
            batch_id,
        )
        affected_hours = [
            instant(start_ts)
            for (start_ts,) in entries_df.select("hour_start").distinct().collect()
        ]
        hourly_table.upsert(
            _aggregate_by_hour(
                ledger_table.stored().filter(F.col("hour_start").isin(affected_hours))
            ),
            batch_id,
        )

    run.for_each_batch(flagged_df, update_hourly_counts)
    return hourly_table.current()
