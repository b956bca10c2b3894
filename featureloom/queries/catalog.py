"""Registry of queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from featureloom.queries import (
    features,
    history,
    ingest,
    quality,
    serving,
    streams,
    training,
    warehouse,
    workflows,
)


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name and excluding imports."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = collect_public_functions(
    ingest, features, history, serving, training, quality, warehouse, workflows, streams
)
