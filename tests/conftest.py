"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tabfit.ml.forest import ForestSettings, TrainingSet
from tests.made_up import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # Enlarge the code cache because a single JVM compiles thousands of queries.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: spark.createDataFrame(
        make_arrow_table(schema, rows), schema
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that sets a Spark config value for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def fitted(monkeypatch) -> list[ForestSettings]:
    """Record the settings of every forest trained during a test."""
    recorded_settings = []
    original_fit = TrainingSet.fit

    def record_and_fit(training_set, settings, seed):
        recorded_settings.append(settings)
        return original_fit(training_set, settings, seed)

    monkeypatch.setattr(TrainingSet, "fit", record_and_fit)
    return recorded_settings


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with edge-case values for each column type."""
    return write_tables(tmp_path_factory.mktemp("odd"), rows=600)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), rows=0)
