"""Models that predict an entity's purchases in the next 24 hours, trained on stored snapshots.

Each is a Spark ML pipeline that takes raw feature values, so a saved model needs no separate preprocessing.
A gap between the training and test periods keeps training label windows from leaking into the test period.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.times import HOUR, interval, seconds_between
from featureloom.operators.rows import get_latest_per_key, union_by_name
from featureloom.plans import serving
from featureloom.plans.features import resolve_anchor
from featureloom.plans.history import filter_current_version
from featureloom.plans.training import is_label_window_complete, with_forward_labels
from featureloom.schemas import FEATURE_COLUMNS, NUMERIC_FEATURE_COLUMNS
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.exports import write_parquet
from featureloom.sources.files import Location
from featureloom.sources.scratch import staged

# How long before the latest event the training period ends and the test period begins.
TRAIN_END_OFFSET = 120 * HOUR
TEST_START_OFFSET = 96 * HOUR

_REG_PARAM = 0.01
_TOLERANCE = 1e-3


def _sanitize_sql(expression: str) -> str:
    """Return SQL that replaces null, negative and implausibly large values of ``expression`` with 0."""
    return f"if({expression} BETWEEN 0 AND 1e15, {expression}, 0)"


_FEATURE_INPUTS = {
    f"log_{name}": f"log1p({_sanitize_sql(name)})" for name in NUMERIC_FEATURE_COLUMNS
}
_IDLE_INPUT = {"log_idle_hours": f"log1p({_sanitize_sql('idle_seconds')} / 3600)"}


@dataclass(frozen=True)
class Evaluation:
    """A model's test set ``predictions`` and its ``quality`` metrics, alongside simple baselines."""

    predictions: DataFrame
    quality: Mapping[str, float | None]


def _fit(
    examples: DataFrame,
    feature_exprs: Mapping[str, str],
    estimator: Estimator,
    weight: str = "1D",
) -> PipelineModel:
    """Fit ``estimator`` to the ``label`` column. ``feature_exprs`` and ``weight`` are SQL expressions."""
    # Two synthetic inactive examples with negligible weight keep the fit defined for single-class or empty input.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1e-6 AS weight"
    )
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in feature_exprs.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        estimator.setWeightCol("weight").setRegParam(_REG_PARAM),
    ]
    return Pipeline(stages=stages).fit(
        union_by_name(examples.withColumn("weight", F.expr(weight)), prior)
    )


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def _split_train_test(
    history: DataFrame, events: DataFrame, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split current-version snapshots with a complete label window into training and test sets by time."""
    anchor = resolve_anchor(events)
    eligible = history.filter(is_label_window_complete("as_of_ts", anchor))
    labelled = with_forward_labels(
        filter_current_version(eligible), events, "as_of_ts", sample_from=eligible
    )
    idle_seconds = seconds_between(F.col("last_active_ts"), F.col("as_of_ts")).alias(
        "idle_seconds"
    )
    examples = staged(
        labelled.select(
            "entity_id",
            "as_of_ts",
            *FEATURE_COLUMNS,
            idle_seconds,
            F.col(label_col).alias("label"),
        )
    )
    return (
        examples.filter(F.col("as_of_ts") <= anchor - interval(TRAIN_END_OFFSET)),
        examples.filter(F.col("as_of_ts") >= anchor - interval(TEST_START_OFFSET)),
    )


def _compute_squared_errors(
    train: DataFrame, scored: DataFrame, prediction_col: str
) -> dict[str, float | None]:
    mean_label = train.agg(F.avg("label")).collect()[0][0]
    errors = scored.agg(
        F.count("*").alias("test_examples"),
        F.avg((F.col("label") - F.col(prediction_col)) ** 2).alias(
            "mean_squared_error"
        ),
        F.avg((F.col("label") - F.lit(mean_label)) ** 2).alias(
            "mean_squared_error_of_training_mean"
        ),
    )
    return errors.collect()[0].asDict()


def _compute_roc_auc(scored: DataFrame, score_col: str) -> float:
    predictions = scored.selectExpr(
        "double(label) AS label", f"double({score_col}) AS rawPrediction"
    )
    return BinaryClassificationEvaluator().evaluate(predictions)


def _save_model(
    model: PipelineModel, evaluation: Evaluation, target: Location
) -> Evaluation:
    model.write().overwrite().save((target / "model").path)
    (target / "quality.json").write_text(json.dumps(evaluation.quality, indent=2))
    return evaluation


def train_propensity(
    history: DataFrame, events: DataFrame, target: Location
) -> Evaluation:
    """Train a 24-hour purchase propensity model and save it with its metrics under ``target``."""
    train, test = _split_train_test(history, events, "purchased_next_24h")
    model = _fit(
        train, _FEATURE_INPUTS | _IDLE_INPUT, LogisticRegression(tol=_TOLERANCE)
    )
    scored = _score(model, test)
    metrics = _compute_squared_errors(train, scored, "score") | {
        "roc_auc": _compute_roc_auc(scored, "score"),
        "roc_auc_of_sessions_alone": _compute_roc_auc(scored, "sessions_24h"),
    }
    return _save_model(
        model,
        Evaluation(scored.select("entity_id", "as_of_ts", "label", "score"), metrics),
        target,
    )


def train_spend(history: DataFrame, events: DataFrame, target: Location) -> Evaluation:
    """Train a 24-hour spend regression model and save it with its metrics under ``target``.

    Spend is a sum over sessions, so its mean and variance both grow linearly with the session count.
    Inverse-variance weighting keeps a few high-volume shared ids from dominating the fit.
    """
    train, test = _split_train_test(history, events, "purchase_value_next_24h")
    sessions = _sanitize_sql("sessions_24h")
    feature_exprs = {"sessions": sessions} | _IDLE_INPUT
    model = _fit(
        train,
        feature_exprs,
        LinearRegression(solver="normal"),
        weight=f"1 / (1D + {sessions})",
    )
    predictions = model.transform(test).selectExpr(
        "entity_id", "as_of_ts", "label", "greatest(prediction, 0) AS prediction"
    )
    return _save_model(
        model,
        Evaluation(
            predictions, _compute_squared_errors(train, predictions, "prediction")
        ),
        target,
    )


def train_scorer(history: DataFrame, events: DataFrame, target: Location) -> None:
    """Train a purchase model on feature values only, using all complete label windows, and save it to ``target``."""
    eligible = history.filter(
        is_label_window_complete("as_of_ts", resolve_anchor(events))
    )
    snapshots = get_latest_per_key(eligible, ["entity_id", "as_of_ts"], ["write_seq"])
    labelled = with_forward_labels(snapshots, events, "as_of_ts", sample_from=eligible)
    # Most snapshots come from inactive entities and are identical, so collapse duplicates into one weighted row.
    examples = staged(
        labelled.groupBy(
            *NUMERIC_FEATURE_COLUMNS, F.col("purchased_next_24h").alias("label")
        ).count()
    )
    model = _fit(
        examples,
        _FEATURE_INPUTS,
        LogisticRegression(tol=_TOLERANCE),
        weight="double(count)",
    )
    model.write().overwrite().save(target.path)


def score_both_stores(
    requests: DataFrame,
    online: DataFrame,
    history: DataFrame,
    model_location: Location,
    target: Location,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each requested entity on its online and offline features, then write and return both scores.

    Differing scores indicate online/offline skew that affects what the entity is shown.
    """
    scorer = PipelineModel.load(model_location.path)
    entities = serving.fetch_online(
        serving.get_requested_entities(requests), online, settings
    )
    df = entities.join(serving.get_latest_offline(history), "entity_id", "left")
    for store in ("online", "offline"):
        scored = _score(
            scorer,
            df.withColumns({name: F.col(store)[name] for name in FEATURE_COLUMNS}),
        )
        df = scored.select(
            *df.columns,
            F.when(F.isnotnull(store), F.col("score")).alias(f"{store}_score"),
        )
    as_of = F.coalesce("online.as_of_ts", "offline.as_of_ts").alias("as_of_ts")
    return write_parquet(
        df.select(
            "entity_id",
            serving.serving_source(),
            as_of,
            "online_score",
            "offline_score",
        ),
        target,
    )
