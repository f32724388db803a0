"""Passenger table schemas and a reader for a directory of ``<name>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession

_ATTRIBUTE_SCHEMA = (
    "pclass int, full_name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)

TRAIN_SCHEMA = f"passenger_id bigint, survived int, {_ATTRIBUTE_SCHEMA}"
TEST_SCHEMA = f"passenger_id bigint, {_ATTRIBUTE_SCHEMA}"
MESSAGE_SCHEMA = (
    f"message_id bigint, sent_at timestamp, received_at timestamp, {TEST_SCHEMA}"
)
REPORT_SCHEMA = (
    "report_id bigint, passenger_id bigint, survived int, "
    "reported_at timestamp, received_at timestamp"
)

# All passenger columns except the id and the label.
ATTRIBUTE_COLUMNS = tuple(field.split()[0] for field in _ATTRIBUTE_SCHEMA.split(","))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a Parquet file or directory in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
