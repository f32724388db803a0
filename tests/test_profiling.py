"""Tests for data profiling, value frequencies and sketches."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabfit.operators import frequencies, profile
from tabfit.operators.schema import ColumnRoles
from tabfit.queries import profiling
from tabfit.queries.common import PASSENGER_STRING_COLUMNS
from tests.support import (
    assert_rows,
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def test_profile_nulls_supports_any_column_name_and_type(spark):
    df = spark.sql("VALUES (array(1), 'x', 1), (NULL, '', NULL)").toDF(
        "a.b", "row_count", "`"
    )
    expected = [("a.b", 2, 1, 0.5), ("row_count", 2, 0, 0.0), ("`", 2, 1, 0.5)]
    assert_rows(profile.profile_nulls(df), expected)


def test_profiles_scan_once_and_prune_unused_columns(spark):
    assert (
        get_physical_plan(profiling.null_profile(spark, data_dir("sf0.001"))).count(
            "FileScan"
        )
        == 1
    )
    plan = get_physical_plan(profiling.value_counts(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_count" in plan and "fare" not in plan


def test_null_can_be_most_frequent_but_is_never_the_mode(table):
    df = table(
        "tie string, flag boolean, empty string",
        [
            ("y", True, None),
            ("x", False, None),
            (None, True, None),
            (None, False, None),
        ],
    )
    assert_rows(
        frequencies.most_frequent_values(df, df.columns),
        [
            ("tie", None, 2),
            ("flag", "true", 2),
            ("flag", "false", 2),
            ("empty", None, 4),
        ],
    )
    assert_rows(
        frequencies.column_modes(df, df.columns),
        [("tie", "x", 1), ("flag", "false", 2), ("empty", None, 0)],
    )


def test_column_roles_are_inferred_from_schema(table):
    df = table("id int, n decimal(5,1), s string, y string, b boolean, d date", [])
    assert ColumnRoles.of(df, "y", ["id", "d"]) == ColumnRoles("y", ("s",), ("n", "b"))
    with pytest.raises(ValueError, match="unsupported.*'d'"):
        ColumnRoles.of(df, "y", ["id"])
    with pytest.raises(ValueError, match="lacks.*'z'"):
        ColumnRoles.of(df, "z")


def test_describe_roles_without_categorical_columns(table):
    roles_df = profile.describe_roles(table("y int, x int", [(1, 2)]), "y")
    assert_rows(roles_df, [("y", 0, "label", None), ("x", 1, "numeric", None)])


def test_approx_category_counts_include_empty_strings_and_exclude_nulls(spark):
    df = spark.range(0, 200_000, numPartitions=300).select(
        F.col("id").cast("string").alias("unique"),
        F.when(F.col("id") % 2 == 0, "").alias("blank"),
        F.lit(None).cast("string").alias("empty"),
    )
    estimates_df = frequencies.approx_category_counts(df, df.columns)
    counts_by_column = {row[0]: row[1:] for row in collect_sorted_rows(estimates_df)}
    assert counts_by_column["unique"] == (200_000, pytest.approx(200_000, rel=0.03))
    assert counts_by_column["blank"] == (100_000, 1)
    assert counts_by_column["empty"] == (0, 0)


def test_approx_category_counts_on_passenger_tables(spark):
    input_dir = data_dir("sf0.01")
    estimates = collect_sorted_rows(profiling.approx_category_counts(spark, input_dir))
    assert {name for name, *_ in estimates} == set(PASSENGER_STRING_COLUMNS)
    union_sql = "(FROM passengers_train UNION ALL BY NAME FROM passengers_test)"
    for name, value_count, estimate in estimates:
        exact = run_sql(
            f"SELECT count({name}), count(DISTINCT {name}) FROM {union_sql}", input_dir
        )
        [(non_null_count, distinct_count)] = collect_sorted_rows(exact)
        assert (value_count, estimate) == (
            non_null_count,
            pytest.approx(distinct_count, rel=0.05, abs=1),
        )


def assert_within_sketch_bounds(estimates: dict[str, int], exact: Counter) -> None:
    total = exact.total()
    assert {
        value for value, count in exact.items() if count >= 0.004 * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact[value] >= 0.002 * total
        assert abs(estimate - exact[value]) <= 0.001 * total


def test_approx_frequent_values_on_high_cardinality_column(table):
    heavy_hitters = {"hot": 40_000, "": 480, "just in": 480, "just out": 239}
    values = [*Counter(heavy_hitters).elements()]
    values += [f"rare {i}" for i in range(120_000 - len(values))]
    random.Random(1).shuffle(values)
    df = table(
        "v string", [(value,) for value in [*values, *[None] * 50_000]]
    ).repartition(3)

    estimates = collect_sorted_rows(frequencies.approx_frequent_values(df, ["v"]))
    assert_within_sketch_bounds(
        {value: count for _, value, count in estimates}, Counter(values)
    )


def test_approx_frequent_values_on_training_table(spark, odd_tables):
    for input_dir in (data_dir("sf0.001"), data_dir("sf0.1"), odd_tables):
        estimates = collect_sorted_rows(
            profiling.approx_frequent_values(spark, input_dir)
        )
        counts_sql = (
            f"FROM ({profiling.VALUE_COUNTS_SQL}) WHERE column_value IS NOT NULL"
        )
        exact = collect_sorted_rows(run_sql(counts_sql, input_dir))
        for name in PASSENGER_STRING_COLUMNS:
            assert_within_sketch_bounds(
                {
                    value: n
                    for column_name, value, n in estimates
                    if column_name == name
                },
                Counter(
                    {value: n for column_name, value, n in exact if column_name == name}
                ),
            )


def test_sketches_on_empty_tables(spark, empty_tables):
    assert_rows(profiling.approx_frequent_values(spark, empty_tables), [])
    zero_counts = [(name, 0, 0) for name in PASSENGER_STRING_COLUMNS]
    assert_rows(profiling.approx_category_counts(spark, empty_tables), zero_counts)


def test_null_filter_is_pushed_down_to_scan(spark):
    null_rows_df = profiling.rows_with_nulls(spark, data_dir("sf0.001"))
    assert "PushedFilters: [Or(" in get_physical_plan(null_rows_df)
