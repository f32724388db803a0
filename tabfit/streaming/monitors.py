"""Data quality monitors for passenger messages: nulls, column statistics and unseen categories.

Running totals live in Spark's state store, and each batch writes only the totals it changed. Counts
never decrease, so the stored row with the highest count is current, even after a batch is replayed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabfit.core.literals import create_literal_df
from tabfit.core.workspace import materialize
from tabfit.functions.columns import column
from tabfit.operators.frequencies import category_counts, unpivot_columns
from tabfit.operators.profile import profile_nulls
from tabfit.operators.summary import (
    update_statistics,
    compute_column_statistics,
    summarise,
)
from tabfit.plans.preparation import MAX_NULL_FRACTION
from tabfit.sources.stored import KeyedTable, StoredTable
from tabfit.streaming.runtime import (
    MESSAGE_ID,
    StreamConfig,
    for_each_batch,
    deduplicate_messages,
)

# Messages containing only the most frequent known categories are dropped before any shuffle.
MAX_COMMON_CATEGORIES = 1000

_SECONDS_PER_DAY = 24 * 60 * 60


def get_daily_null_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`monitor_daily_nulls`."""
    return KeyedTable(spark, path, ["event_day", "column_name"], ["message_count"])


def monitor_daily_nulls(
    messages: DataFrame,
    columns: Sequence[str],
    path: str,
    config: StreamConfig,
    max_null_fraction: float = MAX_NULL_FRACTION,
) -> StreamingQuery:
    """Count messages and nulls per column and UTC day.

    The day comes from ``sent_at``, falling back to ``received_at``. ``too_sparse`` flags columns
    that the model's preprocessing would drop on that day.
    """
    event_day = _to_utc_date(F.coalesce("sent_at", "received_at")).alias("event_day")
    # Shuffle only non-null flags rather than the full values.
    non_null_flags = [
        F.when(column(name).isNotNull(), True).alias(name) for name in columns
    ]
    deduplicated_df = deduplicate_messages(
        messages.select(MESSAGE_ID, event_day, *non_null_flags), config
    )
    profile_df = profile_nulls(deduplicated_df, columns, by=["event_day"]).select(
        "event_day",
        "column_name",
        F.col("row_count").alias("message_count"),
        "null_count",
        (F.col("null_fraction") > max_null_fraction).alias("too_sparse"),
    )
    table = get_daily_null_table(messages.sparkSession, path)
    table.create(profile_df.schema)
    return for_each_batch(profile_df, table.absorb, config)


def monitor_fill_values(
    messages: DataFrame, columns: Sequence[str], path: str, config: StreamConfig
) -> StreamingQuery:
    """Maintain running column statistics over all messages in the ``StoredTable`` at ``path``."""
    spark = messages.sparkSession
    deduplicated_df = deduplicate_messages(
        messages.select(MESSAGE_ID, *map(column, columns)), config
    )
    summary_df = summarise(deduplicated_df, columns)
    table = StoredTable(spark, path)
    if not table.exists():
        table.replace(
            compute_column_statistics(
                create_literal_df(spark, [], summary_df.schema), columns
            )
        )

    def merge_batch_statistics(batch_df: DataFrame) -> None:
        table.replace(
            update_statistics(
                table.read(), compute_column_statistics(batch_df, columns)
            )
        )

    return for_each_batch(summary_df, merge_batch_statistics, config)


def get_unseen_category_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`monitor_unseen_categories`."""
    return KeyedTable(spark, path, ["column_name", "category"], ["message_count"])


def monitor_unseen_categories(
    messages: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str],
    path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Track message counts and first and last arrival times for categories not in ``train_df``.

    Messages are aggregated by category before the anti join with the training vocabulary, so the
    join has no hot key and the vocabulary can be any size.
    """
    vocabulary_df = materialize(category_counts(train_df, columns))
    uncommon_df = _filter_out_common_categories(messages, vocabulary_df, columns)
    counts_df = (
        unpivot_columns(
            deduplicate_messages(uncommon_df, config), columns, keep=["received_at"]
        )
        .filter(F.col("column_value").isNotNull())
        .groupBy("column_name", F.col("column_value").alias("category"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    table = get_unseen_category_table(messages.sparkSession, path)
    table.create(counts_df.schema)

    def upsert_unseen_categories(batch_df: DataFrame) -> None:
        table.absorb(batch_df.join(vocabulary_df, table.key, "anti"))

    return for_each_batch(counts_df, upsert_unseen_categories, config)


def _filter_out_common_categories(
    messages: DataFrame, vocabulary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Set the most frequent known categories to null and drop messages with no category left."""
    top_categories = vocabulary_df.orderBy(
        F.desc("row_count"), "column_name", "category"
    ).take(MAX_COMMON_CATEGORIES)
    masked_columns = []
    for name in columns:
        category = column(name).cast("string")
        is_common = category.isin(
            [row.category for row in top_categories if row.column_name == name]
        )
        masked_columns.append(F.when(~is_common, category).alias(name))
    masked_df = messages.select(MESSAGE_ID, "received_at", *masked_columns)
    return masked_df.filter(F.coalesce(*map(column, columns)).isNotNull())


def _to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
