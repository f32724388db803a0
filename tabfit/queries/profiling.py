"""Data profiling queries: null counts, means, value frequencies and train/test drift."""

from pyspark.sql import DataFrame, SparkSession

from tabfit.operators import comparison, frequencies, profile
from tabfit.operators.schema import get_discrete_columns, get_numeric_columns
from tabfit.queries.common import (
    SURVEY_COLUMNS,
    SURVEY_BOOLEAN_TYPES,
    SURVEY_ID_COLUMNS,
    SURVEY_LABEL_COLUMN,
    SURVEY_NUMERIC_TYPES,
    SURVEY_STRING_TYPES,
    PASSENGER_CATEGORICAL_COLUMNS,
    PASSENGER_NUMERIC_COLUMNS,
    PASSENGER_STRING_COLUMNS,
    sql_unpivot,
    sql_union_per_column,
    sql_nan_to_null,
)
from tabfit.sources.tables import read_table

INSPECTED_COLUMNS = (
    "survived",
    "pclass",
    "full_name",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
)

_SURVEY_DISCRETE_COLUMNS = (
    SURVEY_LABEL_COLUMN,
    *SURVEY_STRING_TYPES,
    *SURVEY_BOOLEAN_TYPES,
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null fraction of each survey column."""
    return profile.profile_nulls(read_table(spark, data_dir, "voyage_surveys"))


NULL_PROFILE_SQL = sql_union_per_column(
    SURVEY_COLUMNS,
    """SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,
              null_count / nullif(row_count, 0) AS null_fraction
       FROM voyage_surveys""",
)


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training rows with nulls in ``INSPECTED_COLUMNS`` for review before imputation."""
    train = read_table(spark, data_dir, "passengers_train")
    incomplete_rows = profile.find_rows_with_nulls(train, INSPECTED_COLUMNS)
    return incomplete_rows.select("passenger_id", "null_columns", "null_count")


_NULL_COLUMN_NAME_EXPRS = ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in INSPECTED_COLUMNS
)
ROWS_WITH_NULLS_SQL = f"""
SELECT passenger_id, concat_ws(',', {_NULL_COLUMN_NAME_EXPRS}) AS null_columns,
       len(string_split(null_columns, ','))::int AS null_count
FROM passengers_train WHERE null_columns <> ''
"""


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric survey column, excluding IDs."""
    surveys = read_table(spark, data_dir, "voyage_surveys")
    return profile.column_means(
        surveys, get_numeric_columns(surveys, exclude=SURVEY_ID_COLUMNS)
    )


_NUMERIC_EXPR_TEMPLATE = sql_nan_to_null("{c}")
COLUMN_MEANS_SQL = sql_union_per_column(
    SURVEY_NUMERIC_TYPES,
    f"""SELECT '{{c}}' AS column_name, count({_NUMERIC_EXPR_TEMPLATE}) AS value_count, avg({_NUMERIC_EXPR_TEMPLATE}) AS mean
        FROM voyage_surveys""",
)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey column's modelling role and, if categorical, its cardinality."""
    surveys = read_table(spark, data_dir, "voyage_surveys")
    return profile.describe_roles(
        surveys, SURVEY_LABEL_COLUMN, exclude=SURVEY_ID_COLUMNS
    )


COLUMN_ROLES_SQL = f"""
WITH sizes AS (
    SELECT column_name, count(DISTINCT column_value) AS category_count
    FROM ({sql_unpivot("voyage_surveys", SURVEY_STRING_TYPES)}) GROUP BY 1
)
SELECT column_name, (list_position({list(SURVEY_COLUMNS)}, column_name) - 1)::int AS column_position,
       CASE WHEN column_name = 'would_return' THEN 'label'
            WHEN column_name IN ('response_id', 'passenger_id') THEN 'excluded'
            WHEN column_type = 'VARCHAR' THEN 'categorical'
            WHEN regexp_matches(column_type, '^(INTEGER|BIGINT|DOUBLE|DECIMAL|BOOLEAN)')
                THEN 'numeric'
            ELSE 'unsupported' END AS column_role,
       CASE WHEN column_role = 'categorical' THEN coalesce(category_count, 0) END AS category_count
FROM (DESCRIBE voyage_surveys) LEFT JOIN sizes USING (column_name)
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each value in the training set's string columns."""
    train = read_table(spark, data_dir, "passengers_train")
    return frequencies.value_counts(train, PASSENGER_STRING_COLUMNS)


VALUE_COUNTS_SQL = f"""
SELECT column_name, column_value, count(*) AS row_count
FROM ({sql_unpivot("passengers_train", PASSENGER_STRING_COLUMNS)}) GROUP BY ALL
"""


def most_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of each discrete survey column, including ties and nulls."""
    surveys = read_table(spark, data_dir, "voyage_surveys")
    return frequencies.most_frequent_values(surveys, get_discrete_columns(surveys))


MOST_FREQUENT_VALUES_SQL = f"""
SELECT column_name, column_value, count(*) AS row_count
FROM ({sql_unpivot("voyage_surveys", _SURVEY_DISCRETE_COLUMNS)}) GROUP BY 1, 2
QUALIFY row_count = max(row_count) OVER (PARTITION BY column_name)
"""


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each string or boolean survey column, breaking ties deterministically."""
    surveys = read_table(spark, data_dir, "voyage_surveys")
    return frequencies.column_modes(surveys, get_discrete_columns(surveys))


COLUMN_MODES_SQL = f"""
WITH modes AS (
    SELECT column_name, column_value, count(*) AS n
    FROM ({sql_unpivot("voyage_surveys", _SURVEY_DISCRETE_COLUMNS)})
    WHERE column_value IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, column_value) = 1
)
SELECT column_name, column_value AS mode_value, coalesce(n, 0) AS mode_count
FROM unnest({list(_SURVEY_DISCRETE_COLUMNS)}) AS names(column_name) LEFT JOIN modes USING (column_name)
"""


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column across the training and test sets."""
    train = read_table(spark, data_dir, "passengers_train").select(
        *PASSENGER_STRING_COLUMNS
    )
    test = read_table(spark, data_dir, "passengers_test").select(
        *PASSENGER_STRING_COLUMNS
    )
    return frequencies.approx_category_counts(
        train.unionByName(test), PASSENGER_STRING_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent values (mode candidates) of the training set's string columns."""
    train = read_table(spark, data_dir, "passengers_train")
    return frequencies.approx_frequent_values(train, PASSENGER_STRING_COLUMNS)


def compare_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null counts, means and ranges between the training and test sets."""
    train = read_table(spark, data_dir, "passengers_train")
    test = read_table(spark, data_dir, "passengers_test")
    return comparison.compare_profiles(train, test, exclude=["passenger_id"])


COMPARE_TRAIN_TEST_SQL = "\nUNION ALL\n".join(
    sql_union_per_column(
        columns,
        f"""SELECT '{split}' AS mark, '{{c}}' AS column_name, count(*) AS row_count,
                   count(*) - count({{c}}) AS null_count,
                   avg({expr}) AS mean, min({expr}) AS min_value, max({expr}) AS max_value
            FROM passengers_{split}""",
    )
    for split in ("train", "test")
    for columns, expr in (
        (PASSENGER_NUMERIC_COLUMNS, _NUMERIC_EXPR_TEMPLATE),
        (PASSENGER_STRING_COLUMNS, "NULL::double"),
    )
)


def category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train/test category frequencies and flag categories unseen in training."""
    train = read_table(spark, data_dir, "passengers_train")
    test = read_table(spark, data_dir, "passengers_test")
    return comparison.compute_category_shift(train, test, PASSENGER_CATEGORICAL_COLUMNS)


CATEGORY_SHIFT_SQL = f"""
WITH cells AS (
    {sql_unpivot("passengers_train", PASSENGER_CATEGORICAL_COLUMNS, "true AS in_train")}
    UNION ALL
    {sql_unpivot("passengers_test", PASSENGER_CATEGORICAL_COLUMNS, "false AS in_train")}
), counts AS (
    SELECT column_name, column_value AS category,
           count(*) FILTER (in_train) AS train_count, count(*) FILTER (NOT in_train) AS test_count
    FROM cells WHERE column_value IS NOT NULL GROUP BY 1, 2
)
SELECT *, train_count / nullif(sum(train_count) OVER same_column, 0) AS train_share,
       test_count / nullif(sum(test_count) OVER same_column, 0) AS test_share,
       train_count = 0 AS unseen
FROM counts WINDOW same_column AS (PARTITION BY column_name)
"""
