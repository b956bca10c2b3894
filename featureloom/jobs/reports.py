"""Health reports, which must be produced even when the stores they describe are unreadable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.jobs.damage import FeatureStores, ReadResult
from featureloom.operators.rows import create_literal_df
from featureloom.plans import quality, reconciliation
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.exports import read_jsonl, write_jsonl, write_parquet
from featureloom.sources.files import Location

# Reasons why reconciliation could not run. Alert rules match on these exact strings.
OFFLINE_UNREADABLE = "offline feature store not ready"
ONLINE_UNREADABLE = "unable to read online feature store"
NOTHING_ONLINE = "no online feature snapshots found"


def _build_verdict_with_reason(
    history: ReadResult, online: ReadResult, settings: Settings
) -> DataFrame:
    """Build the reconciliation summary, adding a ``reason`` if it could not run and any read error as ``cause``."""
    cause = history.error or online.error
    is_skipped = F.col("status") == "skipped"
    status_columns = {
        "reason": F.when(
            is_skipped, ONLINE_UNREADABLE if online.error else NOTHING_ONLINE
        ),
        "cause": F.lit(cause).cast("string"),
    }
    if cause:
        status_columns["checked_entities"] = F.lit(0).cast("long")
    if history.error:
        status_columns |= {
            "status": F.lit("unavailable"),
            "reason": F.lit(OFFLINE_UNREADABLE),
        }
    return reconciliation.summarize_reconciliation(
        history.rows, online.rows, settings
    ).withColumns(status_columns)


def reconcile(
    stores: FeatureStores, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the online/offline reconciliation summary, with ``reason`` and ``cause`` if the check could not run.

    The status is ``unavailable`` if the history is unreadable, and ``skipped`` if the online store is unreadable.
    """

    def build_summary(history: ReadResult, online: ReadResult) -> DataFrame:
        summary = _build_verdict_with_reason(history, online, settings)
        return create_literal_df(stores.spark, summary.collect(), summary.schema)

    return stores.run(build_summary)


def write_reconciliation(
    stores: FeatureStores, target: Location, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite ``target`` with the :func:`reconcile` summary as a single JSON record and return it."""
    summary = reconcile(stores, settings)
    write_jsonl(summary, target)
    return summary


def write_quality_report(
    events: DataFrame,
    stores: FeatureStores,
    target: Location,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite ``target`` with the full quality report as a single JSON record and return it as written."""

    def write_report(history: ReadResult, online: ReadResult) -> DataFrame:
        report = quality.build_report(
            events,
            history.rows,
            _build_verdict_with_reason(history, online, settings),
            settings,
        )
        write_jsonl(report, target)
        return read_jsonl(target, report.schema)

    return stores.run(write_report)


def write_metrics(events: DataFrame, history: DataFrame, target: Location) -> DataFrame:
    """Overwrite the metrics table at ``target`` with the current row counts and return it."""
    return write_parquet(quality.compute_store_metrics(events, history), target)
