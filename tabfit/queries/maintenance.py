"""Load and update stored tables. Each query recreates them in the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.core.workspace import new_scratch_path, pin_as_parquet
from tabfit.operators.merge import MERGE_ACTION_COLUMN, upsert
from tabfit.operators.summary import compute_column_statistics
from tabfit.plans import maintenance
from tabfit.plans.quarantine import QUARANTINE, load_exports
from tabfit.queries.common import sql_statistics
from tabfit.queries.splitting import COMBINE_LABELLED_TEST_SQL
from tabfit.sources.stored import StoredTable
from tabfit.sources.tables import (
    ATTRIBUTE_COLUMNS,
    TEST_SCHEMA,
    TRAIN_SCHEMA,
    read_table,
)


def csv_quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from the raw CSV exports and return the quarantined malformed lines."""
    lines = read_table(spark, data_dir, "manifest_lines")
    schemas = {"train": TRAIN_SCHEMA, "test": TEST_SCHEMA}
    tables = load_exports(lines, schemas, new_scratch_path(spark, "exports"))
    return tables[QUARANTINE].read().select("line_id", "dataset", "reason", "raw_line")


# Split each record into raw fields and unquoted strings aligned with the training schema.
MANIFEST_RECORDS_SUBQUERY = """
SELECT *, regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS written,
       [nullif(if(starts_with(f, '"'),
                  replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f), '')
        for f in written] AS texts,
       if(dataset = 'train', texts, [texts[1], NULL] || texts[2:]) AS fields
FROM (SELECT * FROM manifest_lines
      QUALIFY line_id > min(line_id) OVER (PARTITION BY dataset, file_id))
WHERE dataset IN ('train', 'test') AND regexp_matches(raw_line, '[^\\x00-\\x20]')
"""
MANIFEST_NUMERIC_FIELDS = {
    name: (
        position,
        f"try_cast(regexp_extract(fields[{position}], '^{pattern}$') AS {sql_type})",
    )
    for name, position, sql_type, pattern in (
        ("passenger_id", 1, "bigint", r"[+-]?\d+"),
        ("survived", 2, "int", r"[+-]?\d+"),
        ("pclass", 3, "int", r"[+-]?\d+"),
        ("age", 6, "double", r"[+-]?(\d+\.?\d*|\.\d+)"),
        ("sibsp", 7, "int", r"[+-]?\d+"),
        ("parch", 8, "int", r"[+-]?\d+"),
        ("fare", 10, "double", r"[+-]?(\d+\.?\d*|\.\d+)"),
    )
}
_INVALID_NUMBER_PREDICATE = " OR ".join(
    f"(fields[{position}] IS NOT NULL AND {cast_expr} IS NULL)"
    for position, cast_expr in MANIFEST_NUMERIC_FIELDS.values()
)
CSV_QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, dataset,
       CASE WHEN regexp_full_match(written[-1], '"([^"]|"")*') THEN 'open_quote'
            WHEN len(written) <> if(dataset = 'train', 12, 11) THEN 'field_count'
            WHEN {_INVALID_NUMBER_PREDICATE} THEN 'bad_number' END AS reason,
       raw_line
FROM ({MANIFEST_RECORDS_SUBQUERY}) WHERE reason IS NOT NULL
"""


def merge_later_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental batch into the stored training table and return the result."""
    passengers = _create_stored_train_table(spark, data_dir)
    return maintenance.merge_delivery(
        passengers, read_table(spark, data_dir, "passengers_later")
    )


MERGE_LATER_DELIVERY_SQL = """
SELECT *, 'kept' AS merge_action FROM passengers_train
WHERE passenger_id NOT IN (SELECT passenger_id FROM passengers_later)
UNION ALL BY NAME
SELECT *, if(passenger_id IN (SELECT passenger_id FROM passengers_train), 'replaced', 'inserted')
           AS merge_action
FROM passengers_later
"""


def merge_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge outcome reports into the training table and return each row's old and new label."""
    passengers = _create_stored_train_table(spark, data_dir)
    audit = maintenance.merge_reports(
        passengers, read_table(spark, data_dir, "outcome_reports")
    )
    return audit.select("passenger_id", "old_label", "survived", "report_id")


MERGE_LATE_LABELS_SQL = """
WITH deciding AS (
    SELECT * FROM outcome_reports WHERE survived IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1
)
SELECT passenger_id, t.survived AS old_label, coalesce(d.survived, t.survived) AS survived,
       report_id
FROM passengers_train t LEFT JOIN deciding d USING (passenger_id)
"""


def update_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the incremental batch to a stored summary and return null counts, means and modes."""
    summary = StoredTable(spark, new_scratch_path(spark, "summary"))
    for name in ("passengers_train", "passengers_later"):
        maintenance.add_to_summary(
            summary, read_table(spark, data_dir, name), ATTRIBUTE_COLUMNS, name
        )
    return compute_column_statistics(summary.read(), ATTRIBUTE_COLUMNS).drop(
        "mode_count"
    )


UPDATE_FILL_VALUES_SQL = f"""
WITH stacked AS ({COMBINE_LABELLED_TEST_SQL}) {sql_statistics("stacked", "row_count")}
"""


def retrain_and_upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the incremental batch and late labels, and compare old and new predictions."""
    train = read_table(spark, data_dir, "passengers_train")
    test = read_table(spark, data_dir, "passengers_test")
    predictions = StoredTable(spark, new_scratch_path(spark, "predictions"))
    maintenance.refresh_predictions(predictions, train, test)

    merged = upsert(
        train, read_table(spark, data_dir, "passengers_later"), "passenger_id"
    )
    relabelled = maintenance.apply_latest_labels(
        merged.drop(MERGE_ACTION_COLUMN), read_table(spark, data_dir, "outcome_reports")
    )
    updated_train = pin_as_parquet(relabelled.select(*train.columns))
    training_run = maintenance.refresh_predictions(predictions, updated_train, test)
    return predictions.read().select(
        "passenger_id",
        F.col("previous_prediction").alias("first_prediction"),
        "survived",
        (F.col("previous_prediction") != F.col("survived")).alias("changed"),
        F.lit(training_run.training_rows.count()).cast("bigint").alias("training_rows"),
    )


def _create_stored_train_table(spark: SparkSession, data_dir: str) -> StoredTable:
    passengers = StoredTable(spark, new_scratch_path(spark, "passengers"))
    passengers.replace(read_table(spark, data_dir, "passengers_train"))
    return passengers
