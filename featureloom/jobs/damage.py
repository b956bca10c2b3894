"""Graceful degradation when a feature store is unreadable."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featureloom import schemas
from featureloom.operators.rows import create_literal_df
from featureloom.sources.datasets import load_strictly
from featureloom.sources.stores import Stores

Result = TypeVar("Result")

_READ_ERRORS = (PySparkException, Py4JJavaError, ValueError)


class ReadResult(NamedTuple):
    """A store's rows, or an empty DataFrame and the ``error`` message if the read failed."""

    rows: DataFrame
    error: str | None = None


def _summarize_error(error: Exception) -> str:
    message = str(error.java_exception if isinstance(error, Py4JJavaError) else error)
    return message.strip().partition("\n")[0] or type(error).__name__


@dataclass(frozen=True)
class FeatureStores:
    """Lazy loaders for the offline history and the online store. Either may raise when called."""

    spark: SparkSession
    history: Callable[[], DataFrame]
    online: Callable[[], DataFrame]

    @classmethod
    def of(cls, stores: Stores) -> FeatureStores:
        """Create loaders for a deployment's stores."""
        return cls(stores.root.spark, stores.history.stored, stores.online.current)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> FeatureStores:
        """Create loaders for the tables in ``data_dir``. A table that is missing or lacks columns is unreadable."""
        load_table = partial(load_strictly, spark, data_dir)
        return cls(
            spark,
            partial(load_table, "feature_snapshots"),
            partial(load_table, "online_features"),
        )

    def run(self, job: Callable[[ReadResult, ReadResult], Result]) -> Result:
        """Run ``job`` on the offline history and the online store. It must complete all reads before returning.

        Healthy stores incur no extra scan. If the job fails, both stores are fully scanned and the job is
        retried with empty DataFrames in place of the unreadable ones. Any other failure is re-raised.
        """
        try:
            return job(ReadResult(self.history()), ReadResult(self.online()))
        except _READ_ERRORS:
            history_result = self._examine(self.history, schemas.STORED_SNAPSHOT_SCHEMA)
            online_result = self._examine(self.online, schemas.ONLINE_ENTRY_SCHEMA)
            if not (history_result.error or online_result.error):
                raise
        return job(history_result, online_result)

    def _examine(
        self, load_store: Callable[[], DataFrame], schema: StructType
    ) -> ReadResult:
        try:
            df = load_store()
            df.write.format("noop").mode("append").save()
        except _READ_ERRORS as error:
            return ReadResult(
                create_literal_df(self.spark, [], schema), _summarize_error(error)
            )
        return ReadResult(df)
