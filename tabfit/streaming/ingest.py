"""Streaming ingestion: load CSV files as typed rows, and append or upsert passenger messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabfit.core.literals import to_struct_type
from tabfit.operators.imputation import FillValues
from tabfit.plans.preparation import PASSENGER_ID, add_derived_features
from tabfit.sources.csv import read_lines, typed
from tabfit.sources.stored import KeyedTable
from tabfit.streaming.runtime import (
    FILES_PER_BATCH,
    MESSAGE_ORDER,
    StreamConfig,
    append_to_parquet,
    path_to_glob,
    create_file_stream_reader,
    for_each_batch,
    deduplicate_messages,
)


def ingest_csv(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    path: str,
    config: StreamConfig,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Stream CSV files with headers from ``source_dir`` and append their rows to a Parquet table.

    Parsing matches ``read_csv``, and ``source_file`` records each row's input file. The source
    directory does not need to exist yet.
    """
    schema = to_struct_type(schema)
    raw_df = read_lines(
        create_file_stream_reader(spark, files_per_batch),
        path_to_glob(source_dir),
        schema.names,
    )
    typed_df = raw_df.select(
        *typed(schema), F.col("_metadata.file_path").alias("source_file")
    )
    return append_to_parquet(typed_df, path, config)


def prepare_messages(
    messages: DataFrame, fill_values: FillValues, path: str, config: StreamConfig
) -> StreamingQuery:
    """Impute missing values, derive features, deduplicate and append to a Parquet table."""
    prepared_df = add_derived_features(fill_values.apply(messages)).drop(
        "full_name", "ticket"
    )
    return append_to_parquet(deduplicate_messages(prepared_df, config), path, config)


def get_passenger_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table with one row per passenger, taken from their latest message."""
    return KeyedTable(spark, path, [PASSENGER_ID], MESSAGE_ORDER)


def upsert_passengers(
    messages: DataFrame, initial_df: DataFrame, path: str, config: StreamConfig
) -> StreamingQuery:
    """Upsert messages into the passenger table at ``path``, skipping null passenger ids.

    A new table is seeded with ``initial_df``. Its rows get null ordering columns, so any message
    overwrites them. A late-arriving older message never overwrites a newer one.
    """
    table = get_passenger_table(messages.sparkSession, path)
    if not table.exists():
        null_ordering = {
            name: F.lit(None).cast(messages.schema[name].dataType)
            for name in MESSAGE_ORDER
        }
        table.replace(initial_df.withColumns(null_ordering))
    return for_each_batch(
        messages.filter(F.col(PASSENGER_ID).isNotNull()), table.absorb, config
    )
