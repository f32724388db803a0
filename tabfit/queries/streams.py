"""Streaming queries on the boarding feed. Each runs to completion and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from tabfit.core.workspace import new_scratch_path
from tabfit.operators.imputation import FillValues
from tabfit.plans.survival import SurvivalModel
from tabfit.queries.common import (
    PASSENGER_CATEGORICAL_COLUMNS,
    PASSENGER_TYPES,
    sql_impute_columns,
    sql_unpivot,
    sql_statistics,
)
from tabfit.queries.features import DERIVED_FEATURE_EXPRS
from tabfit.sources.stored import StoredTable
from tabfit.sources.tables import ATTRIBUTE_COLUMNS, MESSAGE_SCHEMA, read_table
from tabfit.streaming import ingest, monitors, scoring
from tabfit.streaming.runtime import StreamConfig, read_parquet_stream

_DEDUPLICATED_MESSAGES_CTE = (
    "messages AS (SELECT DISTINCT ON (message_id) * FROM boarding_feed)"
)


def stream_daily_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the feed per day and column."""
    feed, path, config = _set_up_stream_job(spark, data_dir)
    monitors.monitor_daily_nulls(
        feed, ATTRIBUTE_COLUMNS, path, config
    ).awaitTermination()
    return monitors.get_daily_null_table(spark, path).read()


STREAM_DAILY_NULL_PROFILE_SQL = f"""
WITH {_DEDUPLICATED_MESSAGES_CTE}
SELECT make_timestamp(epoch_us(coalesce(sent_at, received_at)))::date AS event_day, column_name,
       count(*) AS message_count, count(*) - count(column_value) AS null_count,
       2 * null_count > message_count AS too_sparse
FROM ({sql_unpivot("messages", ATTRIBUTE_COLUMNS, "sent_at, received_at")}) GROUP BY 1, 2
"""


def stream_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, means and modes across all messages in the feed."""
    feed, path, config = _set_up_stream_job(spark, data_dir)
    monitors.monitor_fill_values(
        feed, ATTRIBUTE_COLUMNS, path, config
    ).awaitTermination()
    statistics = StoredTable(spark, path).read()
    return statistics.withColumnRenamed("row_count", "message_count").drop("mode_count")


STREAM_FILL_VALUES_SQL = (
    f"WITH {_DEDUPLICATED_MESSAGES_CTE} {sql_statistics('messages', 'message_count')}"
)


def stream_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in the feed that are absent from the training set."""
    feed, path, config = _set_up_stream_job(spark, data_dir)
    train = read_table(spark, data_dir, "passengers_train")
    query = monitors.monitor_unseen_categories(
        feed, train, PASSENGER_CATEGORICAL_COLUMNS, path, config
    )
    query.awaitTermination()
    return monitors.get_unseen_category_table(spark, path).read()


STREAM_UNSEEN_CATEGORIES_SQL = f"""
WITH {_DEDUPLICATED_MESSAGES_CTE}
SELECT column_name, column_value AS category, count(*) AS message_count,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({sql_unpivot("messages", PASSENGER_CATEGORICAL_COLUMNS, "received_at")}) arrived
ANTI JOIN ({sql_unpivot("passengers_train", PASSENGER_CATEGORICAL_COLUMNS)}) known
    USING (column_name, column_value)
WHERE column_value IS NOT NULL GROUP BY 1, 2
"""


def stream_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each message's missing values from training statistics and derive its features."""
    feed, path, config = _set_up_stream_job(spark, data_dir)
    train = read_table(spark, data_dir, "passengers_train")
    fill_values = FillValues.fit(
        train, exclude=["passenger_id", "survived", "ticket", "cabin"]
    )
    messages = feed.drop("sent_at", "received_at", "cabin")
    ingest.prepare_messages(messages, fill_values, path, config).awaitTermination()
    return spark.read.parquet(path)


STREAM_PREPARE_FEATURES_SQL = f"""
WITH {_DEDUPLICATED_MESSAGES_CTE}, filled AS (
    SELECT message_id, passenger_id, {sql_impute_columns(PASSENGER_TYPES, "passengers_train")}
    FROM messages
)
SELECT * EXCLUDE (full_name, ticket, cabin), {DERIVED_FEATURE_EXPRS} FROM filled
"""


def stream_upsert_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected records into the test set and return the result."""
    feed, path, config = _set_up_stream_job(spark, data_dir)
    test = read_table(spark, data_dir, "passengers_test")
    ingest.upsert_passengers(feed, test, path, config).awaitTermination()
    return ingest.get_passenger_table(spark, path).read().drop("sent_at")


STREAM_UPSERT_PASSENGERS_SQL = """
WITH deciding AS (
    SELECT * FROM boarding_feed WHERE passenger_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
)
SELECT * FROM passengers_test ANTI JOIN deciding USING (passenger_id)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at, received_at) FROM deciding
"""


def stream_score_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each passenger's latest message with a model trained before the stream starts."""
    feed, path, config = _set_up_stream_job(spark, data_dir)
    model = SurvivalModel.fit(read_table(spark, data_dir, "passengers_train"))
    scoring.score_passengers(feed, model, path, config).awaitTermination()
    predictions = ingest.get_passenger_table(spark, path).read()
    return predictions.select("passenger_id", "message_id", "probability", "survived")


def _set_up_stream_job(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str, StreamConfig]:
    """Return the feed as a streaming DataFrame, the output table path and the stream config."""
    feed = read_parquet_stream(
        spark, f"{data_dir}/boarding_feed.parquet", MESSAGE_SCHEMA
    )
    scratch_dir = new_scratch_path(spark, "stream")
    return feed, f"{scratch_dir}/table", StreamConfig(f"{scratch_dir}/checkpoint")
