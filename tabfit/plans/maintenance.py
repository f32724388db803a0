"""Update stored training data, statistics and predictions. Every job is safe to rerun."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.core.workspace import materialize
from tabfit.ml.forest import DEFAULT_SETTINGS, ForestSettings
from tabfit.operators.lookup import lookup
from tabfit.operators.merge import get_latest_per_key
from tabfit.operators.schema import require_columns
from tabfit.operators.summary import merge_summaries, summarise
from tabfit.plans.preparation import OUTCOME, PASSENGER_ID
from tabfit.plans.survival import SurvivalRun, predict_survival
from tabfit.sources.stored import StoredTable

# When a passenger has multiple reports, the last in this sort order takes precedence.
REPORT_ORDER = ("reported_at", "report_id")

_AUDIT_COLUMNS = ("old_label", "report_id")


def merge_delivery(passengers_table: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch by passenger ID and return the stored rows with their ``merge_action``."""
    return passengers_table.merge(batch_df, PASSENGER_ID)


def apply_latest_labels(passengers_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Apply each passenger's latest non-null reported label, leaving other values unchanged."""
    return _apply_latest_labels_with_audit(passengers_df, reports_df).drop(
        *_AUDIT_COLUMNS
    )


def merge_reports(passengers_table: StoredTable, reports_df: DataFrame) -> DataFrame:
    """Persist the labels produced by :func:`apply_latest_labels`.

    Returns the stored rows with their ``old_label`` and the applied ``report_id``, if any.
    """
    audit_df = _apply_latest_labels_with_audit(passengers_table.read(), reports_df)
    passengers_table.replace(audit_df.drop(*_AUDIT_COLUMNS))
    return audit_df


def add_to_summary(
    summary_table: StoredTable,
    batch_df: DataFrame,
    columns: Sequence[str],
    batch_id: str,
) -> None:
    """Merge a batch into a stored summary, unless ``batch_id`` has already been processed.

    Previous batches are not reread.
    """
    if batch_id in summary_table.tags():
        return
    require_columns(batch_df, columns)
    summary_df = summarise(batch_df, columns)
    if summary_table.exists():
        summary_df = merge_summaries(summary_table.read(), summary_df)
    summary_table.replace(summary_df, tag=batch_id)


def refresh_predictions(
    predictions_table: StoredTable,
    train_df: DataFrame,
    test_df: DataFrame,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> SurvivalRun:
    """Refit the full pipeline on ``train_df`` and upsert the predictions for ``test_df``.

    Passenger IDs must be unique in ``test_df``. Each stored row has ``survived`` and
    ``previous_prediction``, the value stored before this run.
    """
    run = predict_survival(train_df, test_df, [settings])
    new_df = run.predictions.select(PASSENGER_ID, OUTCOME)
    predictions_table.create(new_df.schema)
    previous_df = predictions_table.read().select(
        PASSENGER_ID, F.col(OUTCOME).alias("previous_prediction")
    )
    merged_df = new_df.join(previous_df, PASSENGER_ID, "full")
    predictions_table.replace(
        merged_df.withColumn(OUTCOME, F.coalesce(OUTCOME, "previous_prediction"))
    )
    return run


def _apply_latest_labels_with_audit(
    passengers_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    labelled_reports_df = reports_df.filter(F.col(OUTCOME).isNotNull()).select(
        PASSENGER_ID, OUTCOME, *REPORT_ORDER
    )
    latest_reports_df = get_latest_per_key(
        labelled_reports_df, [PASSENGER_ID], REPORT_ORDER
    )
    labels_df = materialize(
        latest_reports_df.select(
            PASSENGER_ID, "report_id", F.col(OUTCOME).alias("_reported")
        )
    )
    joined_df = lookup(
        passengers_df.withColumn("old_label", F.col(OUTCOME)), labels_df, [PASSENGER_ID]
    )
    return joined_df.withColumn(OUTCOME, F.coalesce("_reported", OUTCOME)).drop(
        "_reported"
    )
