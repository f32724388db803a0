"""Tests for dropping sparse columns and imputing missing values."""

import json
import math
from dataclasses import asdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabfit.operators.cleaning import Cleaning, drop_sparse_columns
from tabfit.operators.imputation import FillValues, impute_missing
from tabfit.operators.summary import (
    compute_column_statistics,
    extract_fill_values,
    summarise,
)
from tests.support import assert_rows, count_jobs, collect_sorted_rows

SAMPLE_DATE = date(2024, 3, 1)


@pytest.fixture
def gappy(table):
    return table(
        "i int, n double, tie string, sparse string, empty double, flag boolean, day date",
        [
            (1, 1.0, "y", "q", None, True, SAMPLE_DATE),
            (4, math.nan, "x", None, None, None, SAMPLE_DATE),
            (3, None, None, None, None, True, SAMPLE_DATE),
            (None, 3.0, None, None, None, False, None),
        ],
    )


def test_imputation_strategy_depends_on_column_type(gappy):
    imputed_df = impute_missing(gappy)
    assert imputed_df.dtypes == gappy.dtypes
    assert_rows(
        imputed_df,
        [
            (1, 1.0, "y", "q", None, True, SAMPLE_DATE),
            (4, 2.0, "x", "q", None, True, SAMPLE_DATE),
            (3, 2.0, "x", "q", None, True, SAMPLE_DATE),
            (2, 3.0, "x", "q", None, False, None),
        ],
    )
    assert_rows(impute_missing(imputed_df), collect_sorted_rows(imputed_df))


@pytest.mark.parametrize(
    ("data_type", "values", "mean"),
    [
        ("int", [-2, -3, -3, -3], -2),
        ("tinyint", [127, 127, 126], 126),
        ("bigint", [2**63 - 1, 2**63 - 4], 2**63 - 3),
        ("float", [0.5, 1.0], 0.75),
        ("decimal(4,2)", [Decimal("0.01"), Decimal("0.02")], Decimal("0.02")),
        ("decimal(4,2)", [Decimal("-0.02"), Decimal("-0.03")], Decimal("-0.03")),
        (
            "decimal(36,0)",
            [Decimal(10**35 + 1), Decimal(10**35 + 2)],
            Decimal(10**35 + 2),
        ),
    ],
)
def test_imputed_mean_preserves_column_precision(table, data_type, values, mean):
    df = table(f"x {data_type}", [(value,) for value in [*values, None]])
    assert_rows(impute_missing(df), [(value,) for value in [*values, mean]])


def test_keeps_column_exactly_at_null_threshold(gappy):
    assert drop_sparse_columns(gappy, 0.5).columns == ["i", "n", "tie", "flag", "day"]
    assert drop_sparse_columns(gappy, exempt=["empty", "i"]).columns == ["i", "empty"]
    assert drop_sparse_columns(gappy.limit(0)).columns == gappy.columns
    with pytest.raises(ValueError, match="fraction"):
        drop_sparse_columns(gappy, 5)


def test_cleaning_respects_exempt_and_untouched_columns(gappy):
    cleaning = Cleaning.fit(gappy, 0.25, exempt=["sparse"], untouched=["tie"])
    assert cleaning.nulls.by_column["n"] == 1
    assert cleaning.dropped == ["empty"]
    cleaned_df = cleaning.apply(gappy).select("tie", "sparse")
    assert_rows(cleaned_df, [("y", "q"), ("x", "q"), (None, "q"), (None, "q")])


def test_modes_of_non_null_columns_are_fitted_only_for_future_data(gappy):
    df = gappy.withColumn("name", F.lit("x"))
    assert "name" in Cleaning.fit(df).fill_values.by_column
    assert "name" not in Cleaning.fit(df, for_later_rows=False).fill_values.by_column


def test_cleaning_round_trips_through_json(gappy):
    cleaning = Cleaning.fit(
        gappy.withColumn("price", F.col("i").cast("decimal(5,2)")), 0.5
    )
    assert Cleaning.from_dict(json.loads(json.dumps(asdict(cleaning)))) == cleaning


def test_fill_values_error_reports_missing_column(gappy):
    with pytest.raises(ValueError, match="lacks.*'tie'"):
        FillValues.fit(gappy).apply(gappy.drop("tie"))


def test_cleaning_handles_special_column_names(table):
    df = table("a int, b string", [(2, "x"), (None, None)]).toDF("a.b", "column_name")
    assert_rows(Cleaning.fit(df, 0.5).apply(df), [(2, "x"), (2, "x")])


def test_job_count_is_independent_of_column_count(spark):
    def count_fit_jobs(columns_per_type: int) -> int:
        value = F.nullifzero(F.col("id") % 100)
        dtypes = ["int", "string"] * columns_per_type
        df = spark.range(1000).select(
            [value.cast(t).alias(f"c{i}") for i, t in enumerate(dtypes)]
        )
        return count_jobs(spark, lambda: Cleaning.fit(df))

    assert count_fit_jobs(20) == count_fit_jobs(1)


def test_fill_values_from_summary_match_direct_imputation(gappy):
    statistics = compute_column_statistics(
        summarise(gappy, gappy.columns), gappy.columns
    )
    assert_rows(
        extract_fill_values(statistics).apply(gappy),
        collect_sorted_rows(impute_missing(gappy)),
    )
