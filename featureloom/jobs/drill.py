"""Simulate store outages by running the regular lookup and report jobs against stub stores."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.jobs import lookups, reports
from featureloom.jobs.damage import FeatureStores
from featureloom.jobs.parallel import run_concurrently
from featureloom.operators.rows import (
    create_literal_df,
    combine_summaries,
    union_by_name,
)
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.exports import read_parquet, write_parquet
from featureloom.sources.files import Location

# (scenario name prefix, ``FeatureStores`` field, schema) for each store.
_STORES = [
    ("online", "online", schemas.ONLINE_ENTRY_SCHEMA),
    ("offline", "history", schemas.STORED_SNAPSHOT_SCHEMA),
]
_SOURCES = ("online", "offline", "missing", "failed")
_VERDICT_COLUMNS = (
    "status",
    "reason",
    "cause",
    "checked_entities",
    "online_entities_found",
    "mismatch_count",
)


def _build_scenarios(
    stores: FeatureStores, stub_dir: Location
) -> dict[str, FeatureStores]:
    """Build the healthy scenario and variants with one store replaced by an empty or corrupt stub in ``stub_dir``."""
    scenarios = {"healthy": stores}
    for name, field, schema in _STORES:
        stub_locations = {
            state: stub_dir / f"{name}_{state}" for state in ("empty", "damaged")
        }
        write_parquet(
            create_literal_df(stores.spark, [], schema), stub_locations["empty"]
        )
        (stub_locations["damaged"] / "part-00000.parquet").write_text(
            "This file stands in for a damaged store.\n"
        )
        for state, location in stub_locations.items():
            scenarios[f"{name}_{state}"] = replace(
                stores, **{field: partial(read_parquet, location, schema)}
            )
    return scenarios


def simulate_outages(
    requests: DataFrame,
    stores: FeatureStores,
    output: Location,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per scenario with its lookup counts by source and its reconciliation result.

    Each scenario's lookup results and report are written under ``output``. The real ``stores`` are never modified.
    """

    def run_scenario(scenario: str, scenario_stores: FeatureStores) -> DataFrame:
        results = lookups.write_lookup_results(
            requests, scenario_stores, output / scenario / "answers", settings
        )
        report = reports.write_reconciliation(
            scenario_stores, output / scenario / "reconciliation", settings
        )
        counts = (
            F.count_if(F.col("source") == source).alias(f"{source}_answers")
            for source in _SOURCES
        )
        return combine_summaries(
            results.agg(F.lit(scenario).alias("scenario"), *counts),
            report.select(*_VERDICT_COLUMNS),
        )

    scenarios = _build_scenarios(stores, output / "stand_ins").items()
    return union_by_name(
        *run_concurrently(
            stores.spark, *(partial(run_scenario, *scenario) for scenario in scenarios)
        )
    )
