"""Serve feature lookups from whichever feature stores are readable."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featureloom.jobs.damage import FeatureStores, ReadResult
from featureloom.operators.rows import create_literal_df
from featureloom.plans import serving
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.exports import write_parquet
from featureloom.sources.files import Location


def _mark_missing_as_failed(results: DataFrame, history: ReadResult) -> DataFrame:
    """Mark ``missing`` lookups as ``failed`` if the history is unreadable, since absence cannot be confirmed."""
    return results.replace("missing", "failed", "source") if history.error else results


def write_lookup_results(
    requests: DataFrame,
    stores: FeatureStores,
    target: Location,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite ``target`` with the lookup results for ``requests`` and return them. Unreadable stores are skipped."""

    def run_lookups(history: ReadResult, online: ReadResult) -> DataFrame:
        results = serving.answer(
            requests,
            serving.resolve_served_features(history.rows, online.rows, settings),
        )
        return write_parquet(_mark_missing_as_failed(results, history), target)

    return stores.run(run_lookups)


def lookup_entity(
    entity_id: str, stores: FeatureStores, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Look up the features of a single entity. Unreadable stores are skipped."""

    def run_lookup(history: ReadResult, online: ReadResult) -> DataFrame:
        result = _mark_missing_as_failed(
            serving.answer_one(entity_id, history.rows, online.rows, settings), history
        )
        return create_literal_df(stores.spark, result.collect(), result.schema)

    return stores.run(run_lookup)
