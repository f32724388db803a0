"""Mergeable table summaries for computing null counts, means and modes incrementally.

A summary has a totals row for each column, whose ``value`` is null, and a row for each distinct
value of the string and boolean columns. The value counts are needed because a mode cannot be
updated from the previous mode alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.columns import column
from tabfit.operators.frequencies import column_names, mode_from_counts
from tabfit.operators.imputation import FillValues
from tabfit.operators.profile import numeric_or_null
from tabfit.operators.schema import get_discrete_columns

_SUMMARY_KEY_COLUMNS = ("column_name", "value")
_ADDITIVE_COLUMNS = ("row_count", "null_count", "number_count", "number_total")


def summarise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise ``columns`` in a single aggregation, so ``df`` can be a streaming DataFrame."""
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    discrete_columns = get_discrete_columns(df)
    stack_rows: list[tuple[Column, ...]] = []
    for name in columns:
        is_null = column(name).isNull()
        stack_rows.append(
            (F.lit(name), null_string, is_null, numeric_or_null(df.schema[name]))
        )
        if name in discrete_columns:
            stack_rows.append(
                (
                    F.when(~is_null, name),
                    column(name).cast("string"),
                    is_null,
                    null_double,
                )
            )

    stack_expr = F.stack(
        F.lit(len(stack_rows)), *(expr for row in stack_rows for expr in row)
    )
    return (
        df.select(stack_expr.alias(*_SUMMARY_KEY_COLUMNS, "is_null", "number"))
        .filter(F.col("column_name").isNotNull())
        .groupBy(*_SUMMARY_KEY_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_null").alias("null_count"),
            F.count("number").alias("number_count"),
            F.sum("number").alias("number_total"),
        )
    )


def merge_summaries(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two summaries without rereading their source tables."""
    combined_df = left_df.unionByName(right_df)
    return combined_df.groupBy(*_SUMMARY_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    )


def compute_column_statistics(
    summary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the row count, null count, mean, mode and mode count of each column."""
    column_names_df = column_names(summary_df.sparkSession, columns)
    padded_df = summary_df.unionByName(column_names_df, allowMissingColumns=True)
    is_totals_row = F.col("value").isNull()
    return padded_df.groupBy("column_name").agg(
        F.zeroifnull(F.sum(F.when(is_totals_row, F.col("row_count")))).alias(
            "row_count"
        ),
        F.zeroifnull(F.sum("null_count")).alias("null_count"),
        F.try_divide(F.sum("number_total"), F.sum("number_count")).alias("mean"),
        mode_from_counts("value", "row_count").alias("mode_value"),
        F.zeroifnull(F.max(F.when(~is_totals_row, F.col("row_count")))).alias(
            "mode_count"
        ),
    )


def update_statistics(previous_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Update column statistics using the statistics of only the summary rows that changed.

    Counts never decrease, so the new mode is either the previous mode or a value whose count
    changed. The update is idempotent.
    """
    combined_df = previous_df.unionByName(updates_df)
    return combined_df.groupBy("column_name").agg(
        F.max("row_count").alias("row_count"),
        F.max("null_count").alias("null_count"),
        F.max_by("mean", "row_count").alias("mean"),
        mode_from_counts("mode_value", "mode_count").alias("mode_value"),
        F.max("mode_count").alias("mode_count"),
    )


def extract_fill_values(statistics_df: DataFrame) -> FillValues:
    """Collect the means and modes from :func:`compute_column_statistics` as fill values."""
    values = {
        row.column_name: row.mode_value if row.mean is None else row.mean
        for row in statistics_df.collect()
    }
    return FillValues(
        {name: value for name, value in values.items() if value is not None}
    )
