"""Queries that drop sparse columns and impute missing values."""

from pyspark.sql import DataFrame, SparkSession

from tabfit.core.literals import create_literal_df
from tabfit.operators import cleaning
from tabfit.operators.imputation import FillValues, impute_missing
from tabfit.operators.schema import get_discrete_columns, get_numeric_columns
from tabfit.queries.common import (
    SURVEY_ANSWER_TYPES,
    SURVEY_BOOLEAN_TYPES,
    SURVEY_ID_COLUMNS,
    SURVEY_LABEL_COLUMN,
    SURVEY_NUMERIC_TYPES,
    SURVEY_STRING_TYPES,
    SURVEY_DATETIME_COLUMNS,
    PASSENGER_TYPES,
    sql_impute_columns,
    sql_impute_column,
)
from tabfit.queries.profiling import NULL_PROFILE_SQL
from tabfit.sources.tables import read_table

THRESHOLD_PERCENTS = (5, 50)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which survey columns are kept under strict and lenient null fraction thresholds."""
    surveys_df = read_table(spark, data_dir, "voyage_surveys")
    null_counts = cleaning.NullCounts.of(surveys_df)
    report_rows = []
    for percent in THRESHOLD_PERCENTS:
        retained_columns = cleaning.drop_sparse_columns(
            surveys_df, percent / 100, [SURVEY_LABEL_COLUMN], null_counts
        ).columns
        report_rows += [
            (percent, name, null_counts.fraction(name), name in retained_columns)
            for name in surveys_df.columns
        ]
    schema = (
        "threshold_percent int, column_name string, null_fraction double, kept boolean"
    )
    return create_literal_df(spark, report_rows, schema)


DROP_SPARSE_COLUMNS_SQL = f"""
SELECT threshold_percent, column_name, null_fraction,
       column_name = 'would_return' OR 100 * null_count <= threshold_percent * row_count AS kept
FROM (SELECT unnest([5, 50]) AS threshold_percent, * FROM ({NULL_PROFILE_SQL}))
"""


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each numeric survey column with its mean, cast to the column's type."""
    surveys_df = read_table(spark, data_dir, "voyage_surveys")
    numeric_df = surveys_df.select(
        "response_id", *get_numeric_columns(surveys_df, exclude=SURVEY_ID_COLUMNS)
    )
    return impute_missing(numeric_df, exclude=SURVEY_ID_COLUMNS)


IMPUTE_MEANS_SQL = f"""
SELECT response_id, {sql_impute_columns(SURVEY_NUMERIC_TYPES, "voyage_surveys")} FROM voyage_surveys
"""


def impute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each string and boolean survey column with its mode."""
    surveys_df = read_table(spark, data_dir, "voyage_surveys")
    discrete_df = surveys_df.select(
        "response_id", *get_discrete_columns(surveys_df, exclude=[SURVEY_LABEL_COLUMN])
    )
    return impute_missing(discrete_df, exclude=SURVEY_ID_COLUMNS)


IMPUTE_MODES_SQL = f"""
SELECT response_id, {sql_impute_columns(SURVEY_STRING_TYPES | SURVEY_BOOLEAN_TYPES, "voyage_surveys")}
FROM voyage_surveys
"""


def impute_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full survey table with missing answers imputed according to column type."""
    surveys_df = read_table(spark, data_dir, "voyage_surveys")
    return impute_missing(surveys_df, exclude=[*SURVEY_ID_COLUMNS, SURVEY_LABEL_COLUMN])


IMPUTE_ALL_SQL = f"""
SELECT * REPLACE ({sql_impute_columns(SURVEY_ANSWER_TYPES, "voyage_surveys")}) FROM voyage_surveys
"""


def impute_test_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the test set with fill values fitted on the training set only."""
    train_df = read_table(spark, data_dir, "passengers_train")
    fill_values = FillValues.fit(train_df, exclude=["passenger_id", "survived"])
    return fill_values.apply(read_table(spark, data_dir, "passengers_test"))


IMPUTE_TEST_FROM_TRAIN_SQL = f"""
SELECT passenger_id, {sql_impute_columns(PASSENGER_TYPES, "passengers_train")} FROM passengers_test
"""


def clean_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the survey table and restore its original schema, with dropped columns set to null."""
    surveys_df = read_table(spark, data_dir, "voyage_surveys")
    fitted_cleaning = cleaning.Cleaning.fit(
        surveys_df,
        untouched=[*SURVEY_ID_COLUMNS, SURVEY_LABEL_COLUMN],
        for_later_rows=False,
    )
    return fitted_cleaning.apply(surveys_df).to(surveys_df.schema)


_IMPUTED_ANSWER_EXPRS = {
    name: sql_impute_column(name, sql_type, "voyage_surveys")
    for name, sql_type in SURVEY_ANSWER_TYPES.items()
}
_CLEANED_ANSWER_EXPRS = ",\n".join(
    f"""CASE WHEN (SELECT 20 * (count(*) - count({name})) <= count(*) FROM voyage_surveys)
             THEN {_IMPUTED_ANSWER_EXPRS.get(name, name)} END AS {name}"""
    for name in (*SURVEY_DATETIME_COLUMNS, *SURVEY_ANSWER_TYPES)
)
CLEAN_ANY_TABLE_SQL = f"SELECT * REPLACE ({_CLEANED_ANSWER_EXPRS}) FROM voyage_surveys"
