"""Streaming inference on passenger messages, with a fixed or continuously retrained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabfit.core.workspace import pin_as_parquet
from tabfit.ml.forest import DEFAULT_SETTINGS, ForestSettings
from tabfit.operators.merge import get_latest_per_key
from tabfit.plans.maintenance import REPORT_ORDER, apply_latest_labels
from tabfit.plans.preparation import OUTCOME, PASSENGER_ID
from tabfit.plans.registry import ModelRegistry
from tabfit.plans.survival import SurvivalModel
from tabfit.sources.stored import KeyedTable
from tabfit.streaming.ingest import get_passenger_table
from tabfit.streaming.runtime import (
    MESSAGE_ID,
    MESSAGE_ORDER,
    StreamConfig,
    for_each_batch,
    for_each_batch_with_id,
)

_PASSTHROUGH_COLUMNS = (PASSENGER_ID, *MESSAGE_ORDER)


def score_passengers(
    messages: DataFrame, model: SurvivalModel, path: str, config: StreamConfig
) -> StreamingQuery:
    """Score each passenger's latest message and upsert the prediction into the passenger table."""
    table = get_passenger_table(messages.sparkSession, path)
    table.create(_build_prediction_schema(messages))

    def score_batch(batch_df: DataFrame) -> None:
        # Avoid scoring messages that are superseded within the same batch.
        table.absorb(
            model.score(
                get_latest_per_key(batch_df, table.key, table.order),
                _PASSTHROUGH_COLUMNS,
            )
        )

    return for_each_batch(
        messages.filter(F.col(PASSENGER_ID).isNotNull()), score_batch, config
    )


def retrain_on_reports(
    reports: DataFrame,
    train_df: DataFrame,
    registry: ModelRegistry,
    path: str,
    config: StreamConfig,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Publish exactly one new model per batch with labelled reports, even if it is replayed.

    Each passenger's latest labelled report is stored at ``path``, and every model is trained on
    ``train_df`` with all those labels applied. An empty registry is first seeded with a model
    trained on the unmodified ``train_df``. The trigger interval limits how often the job retrains.
    """
    latest_reports = KeyedTable(
        reports.sparkSession, path, [PASSENGER_ID], REPORT_ORDER
    )
    latest_reports.create(reports.schema)
    if not registry.version():
        registry.publish(SurvivalModel.fit(train_df, settings))

    def retrain(batch_df: DataFrame, batch_id: int) -> None:
        cause = f"batch {batch_id} of {config.checkpoint}"
        if registry.last_cause() != cause and not batch_df.isEmpty():
            latest_reports.absorb(batch_df)
            relabelled_df = pin_as_parquet(
                apply_latest_labels(train_df, latest_reports.read())
            )
            registry.publish(SurvivalModel.fit(relabelled_df, settings), cause)

    return for_each_batch_with_id(
        reports.filter(F.col(OUTCOME).isNotNull()), retrain, config
    )


def get_scored_message_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`score_with_latest_model`, with one row per message."""
    return KeyedTable(spark, path, [MESSAGE_ID], ["model_version"])


def score_with_latest_model(
    messages: DataFrame, registry: ModelRegistry, path: str, config: StreamConfig
) -> StreamingQuery:
    """Score every message, using the latest published model for each micro-batch.

    Scoring never blocks on training. ``model_version`` records which model made each prediction.
    A message redelivered after a model update gets the newer model's prediction.
    """
    if not registry.version():
        raise ValueError("publish a model before scoring starts")
    table = get_scored_message_table(messages.sparkSession, path)
    table.create(_build_prediction_schema(messages).add("model_version", "integer"))

    def score_batch(batch_df: DataFrame) -> None:
        version = registry.version()
        scored_df = registry.load(version).score(batch_df, _PASSTHROUGH_COLUMNS)
        table.absorb(scored_df.withColumn("model_version", F.lit(version)))

    return for_each_batch(messages, score_batch, config)


def _build_prediction_schema(messages: DataFrame) -> StructType:
    passthrough_schema = StructType(
        [messages.schema[name] for name in _PASSTHROUGH_COLUMNS]
    )
    return passthrough_schema.add(OUTCOME, "string").add("probability", "double")
