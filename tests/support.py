"""Shared test helpers."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabfit.sources.tables import read_table


def data_dir(name: str) -> str:
    """Return the path of a test dataset directory, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_passenger_tables(
    spark: SparkSession, input_dir: str, *names: str
) -> list[DataFrame]:
    """Read the ``passengers_<name>`` table from ``input_dir`` for each name."""
    return [read_table(spark, input_dir, f"passengers_{name}") for name in names]


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table in ``input_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by value for a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match ``expected``, ignoring order and comparing floats approximately."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(map(tuple, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows, strict=True):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} instead of {want}"


def assert_matches_sql(actual: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the column names and rows match the result of ``sql`` in DuckDB."""
    expected = run_sql(sql, input_dir)
    assert actual.columns == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))


def compute_pairwise_auc(scores: Sequence[float], is_positive: Sequence[bool]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    scores, is_positive = np.asarray(scores, float), np.asarray(is_positive, bool)
    negatives = scores[~is_positive]
    concordance = [
        np.mean((score > negatives) + (score == negatives) / 2)
        for score in scores[is_positive]
    ]
    return float(np.mean(concordance))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 1, 0)
        return (2, float(f"{value:.9g}") if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))
